"""A suffix array over many sequences of integer symbols, built with sorts and joins.

Each suffix is a row with its `doc` and `pos`, its first `symbol`, and `left`, the number of symbols
remaining in its sequence. A document may contain several sequences, each at consecutive positions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.rows import lookup, with_row_number, with_ordered_id
from vitrine.operators.projection import union_tables
from vitrine.operators.skew import balanced_join
from vitrine.storage import ScratchSpace

# Number of prefix-doubling steps between sorts. A sort key holds at most 2 ** DOUBLINGS_PER_SORT ranks.
DOUBLINGS_PER_SORT = 4

_SUFFIX_COLUMNS = ("doc", "pos", "left", "ranks")


def rank_suffixes(symbols: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Rank all suffixes by prefix doubling (Manber and Myers 1993), replacing `symbol` with `ranks`.

    Each doubling extends a suffix's key with the key of the suffix one key length ahead. Sorting dominates
    the cost, so keys are compacted to single ranks only after several doublings (Dementiev et al. 2008).
    `ranks` holds the key before each compaction, up to the first key that covers the whole suffix. These
    arrays sort in suffix order and are equal only for identical suffixes. Fully covered sequences are
    excluded from later iterations.
    """
    passthrough_columns = [name for name in symbols.columns if name != "symbol"]
    sequence_window = Window.partitionBy("doc", "end")
    pending = symbols.withColumns(
        {
            "end": F.col("pos") + F.col("left"),
            "ranks": F.array().cast("array<array<long>>"),
        }
    )
    results, prefix_length, covered_length = [], 1, 0
    while True:
        pending = pending.withColumns(
            {
                "key": F.array("symbol"),
                "size": F.first("left").over(sequence_window.orderBy("pos")),
            }
        )
        for _ in range(DOUBLINGS_PER_SORT):
            next_key = F.lead("key", prefix_length).over(sequence_window.orderBy("pos"))
            pending = pending.withColumn(
                "key", F.concat("key", F.coalesce(next_key, F.array()))
            )
            prefix_length = 2 * prefix_length
        ranks = F.when(
            F.col("left") > covered_length, F.concat("ranks", F.array("key"))
        ).otherwise(F.col("ranks"))
        pending = scratch.save(pending.withColumn("ranks", ranks).drop("symbol"))
        covered_length = prefix_length
        results.append(
            pending.filter(F.col("size") <= covered_length).select(
                *passthrough_columns, "ranks"
            )
        )
        pending = pending.filter(F.col("size") > covered_length)
        if pending.isEmpty():
            return union_tables(results)
        pending = lookup(
            pending,
            with_ordered_id(
                pending.select("key").distinct(), ["key"], "symbol", scratch
            ),
            "key",
        )


def _common_prefix_length(a: Column, b: Column) -> Column:
    """Return the length of the common prefix of two unequal arrays."""
    return (
        F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False).cast(
            "int"
        )
        - 1
    )


def common_prefixes(
    pairs: DataFrame, suffixes: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Compute the longest common prefix length (`lcp`) of unequal suffixes `a` and `b` for each `index`.

    The first pair of differing keys gives the number of matching ranks. If a rank represents more than one
    symbol, both suffixes advance past the match and are compared again using finer-grained keys.
    """
    results = []
    pairs = pairs.withColumn("lcp", F.lit(0))
    while True:
        level = F.col("level")
        matched_length = _common_prefix_length(
            F.get("a.ranks", level), F.get("b.ranks", level)
        ) * F.pow(2**DOUBLINGS_PER_SORT, level)
        # A suffix with no key at this level is a prefix of the other suffix.
        step = F.coalesce(matched_length.cast("int"), F.least("a.left", "b.left"))
        with_step = pairs.withColumn(
            "level", _common_prefix_length(F.col("a.ranks"), F.col("b.ranks"))
        ).withColumn("step", step)
        advanced = scratch.save(
            with_step.selectExpr(
                "index",
                "lcp + step AS lcp",
                "IF(level > 0 AND step < least(a.left, b.left),"
                " array(struct(a.doc, a.pos + step AS pos), struct(b.doc, b.pos + step AS pos)), NULL) AS onward",
            )
        )
        results.append(advanced.filter("onward IS NULL").drop("onward"))
        next_positions = advanced.select("index", "lcp", F.inline("onward"))
        if next_positions.isEmpty():
            return union_tables(results)
        next_suffixes = balanced_join(
            next_positions, suffixes.select(*_SUFFIX_COLUMNS), ["doc", "pos"]
        )
        suffix = F.struct(*_SUFFIX_COLUMNS)
        pairs = next_suffixes.groupBy("index", "lcp").agg(
            F.min(suffix).alias("a"), F.max(suffix).alias("b")
        )


def find_previous_occurrences(symbols: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Find each suffix's longest prefix of `need` to `reach` symbols that also occurs at a smaller (doc, pos).

    `need` and `reach` are additional input columns, and `need` is null where a suffix is too short. Whether a
    prefix falls in that range must depend only on its own symbols. Returns `doc`, `pos`, the prefix's `length`
    and the `source` (doc, pos) of its first occurrence.
    """
    suffixes = rank_suffixes(symbols, scratch)
    eligible = suffixes.filter("need IS NOT NULL")
    # Deduplicate identical suffixes, keeping the first occurrence.
    distinct_suffixes = eligible.groupBy("ranks", "need", "reach").agg(
        F.min(F.struct(*_SUFFIX_COLUMNS)).alias("a")
    )
    suffix_array, count = with_row_number(
        distinct_suffixes, ["ranks"], "index", scratch
    )
    adjacent_pairs = suffix_array.join(
        suffix_array.selectExpr("index + 1 AS index", "a AS b"), "index"
    )
    with_lcp = scratch.save(
        suffix_array.join(
            common_prefixes(adjacent_pairs, suffixes, scratch), "index", "left"
        )
    )

    entries = scratch.save(_with_lcp_intervals(with_lcp, count))
    interval_keys = ["length", "interval"]
    first_occurrences = entries.groupBy(*interval_keys).agg(
        F.min("place").alias("source")
    )
    match = F.struct("length", "source")
    matches = (
        balanced_join(entries, first_occurrences, interval_keys)
        .groupBy("ranks")
        .agg(
            F.max(match).alias("longest"),
            F.max(F.when(F.expr("source <> place"), match)).alias("elsewhere"),
        )
    )
    occurrences = balanced_join(eligible, scratch.save(matches), "ranks").selectExpr(
        "doc",
        "pos",
        "IF(longest.source = struct(doc, pos), elsewhere, longest) AS earlier",
    )
    return occurrences.filter("earlier IS NOT NULL").select("doc", "pos", "earlier.*")


def _with_lcp_intervals(entries: DataFrame, count: int) -> DataFrame:
    """Assign each entry to one LCP interval per requested `length`: the entries sharing a prefix of that length.

    An interval is identified by its first index. Its size is unbounded, so blocks are scanned independently
    and the last interval start is forward-filled from the preceding blocks.
    """
    num_blocks = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with_starts = entries.withColumn(
        "length", F.explode(F.sequence("need", "reach"))
    ).withColumns(
        {
            "block": F.expr(f"index DIV {count // num_blocks + 1}"),
            "start": F.expr("IF(lcp >= length, NULL, index)"),
        }
    )
    preceding_window = (
        Window.partitionBy("length")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_starts = with_starts.groupBy("length", "block").agg(
        F.max("start").alias("start")
    )
    inherited_starts = last_starts.select(
        "length", "block", F.max("start").over(preceding_window).alias("inherited")
    )
    latest_start = F.max("start").over(
        Window.partitionBy("length", "block").orderBy("index")
    )
    return with_starts.join(inherited_starts, ["length", "block"]).select(
        "ranks",
        "length",
        F.struct("a.doc", "a.pos").alias("place"),
        F.coalesce(latest_start, "inherited").alias("interval"),
    )
