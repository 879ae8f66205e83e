"""Mix data sources according to target weights, with exact token budgets.

Each source is shuffled by a hash key and read in that order, over multiple epochs if needed, until its budget
is met. Full epochs include every document; prefix sums of the token counts determine the last epoch's cutoff.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.columns import col, quoted
from vitrine.llm.rows import packed, unpack_row
from vitrine.storage import materialize

WORD = r"[^\x20\x09-\x0D]+"
_WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"

# Split each source into this many key ranges per shuffle partition, so a skewed source is spread across all tasks.
RANGES_PER_PARTITION = 4


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def plan_mix(docs: DataFrame, weights: DataFrame, size: Column, **options) -> DataFrame:
    """Compute how many tokens each document contributes to the mix.

    `weights` has the columns `source` and `weight`, and `size` is a document's token count. The budget of
    `total` tokens (default: the corpus size) is allocated to sources by weight. Each source is capped at
    `max_epochs` (default: 3) times its size, and any shortfall is redistributed to the others by weight.

    Adds `size`, `source_size`, `target` (the source's budget) and `taken` (tokens used, including repeats),
    replacing existing columns with the same names. For each source, `taken` sums to the rounded target.
    The result depends on `seed`, not on partitioning. `id_column` and `source_column` can also be set.

    A null source is treated as a regular source. Sources without a positive weight contribute nothing, and
    multiple weights for a source are summed. A null or negative size counts as 0. Rows with duplicate or null
    ids are separate documents, ordered by content hash. Empty input produces an empty plan. Very long
    documents are truncated at the budget boundary like any other.
    """
    plan = _build_plan(docs, weights, size, **options)
    return unpack_row(
        plan,
        **{name: F.col(name) for name in ("size", "source_size", "target", "taken")},
    )


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    *,
    text_column: str = "text",
    length_column: str = "n_chars",
    **options,
) -> DataFrame:
    """Build the mixed dataset with the columns of `docs`, using words as tokens. See `plan_mix` for options.

    A document appears once per epoch that includes it; documents without words are dropped. At most one
    row per source is truncated at a word boundary to fit the budget. Its `length_column`, if present, is
    updated to match.
    """
    text = F.col("row")[text_column]
    num_words = F.col("words")
    copies = (
        _build_plan(docs, weights, word_count(col(text_column)), **options)
        .filter("taken > 0")
        .withColumn("before", F.explode(F.expr("sequence(0L, taken - 1, size)")))
        .withColumn("words", F.expr("int(least(size, taken - before))"))
    )
    prefix = F.array_join(
        F.slice(F.split(text, F.lit(_WORD_END), num_words + 1), 1, num_words), ""
    )
    truncated = F.col("row").withField(quoted(text_column), prefix)
    if length_column in docs.columns:
        truncated = truncated.withField(
            quoted(length_column),
            F.length(prefix).cast(docs.schema[length_column].dataType),
        )
    return unpack_row(
        copies.withColumn(
            "row", F.when(num_words < F.col("size"), truncated).otherwise(F.col("row"))
        )
    )


def _build_plan(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    *,
    total: float | None = None,
    max_epochs: int = 3,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    if max_epochs < 1 or (total is not None and total < 0):
        raise ValueError(
            "max_epochs must be at least 1, and total must not be negative"
        )
    num_ranges = RANGES_PER_PARTITION * int(
        docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    row_hash = F.xxhash64(F.col("row").cast("string"))
    keyed = (
        packed(
            docs,
            id=col(id_column),
            source=_null_safe_key(source_column),
            size=F.greatest(size.cast("long"), F.lit(0)),
        )
        .withColumn(
            "key",
            F.shiftrightunsigned(
                F.xxhash64(F.lit(seed), "id", F.when(F.isnull("id"), row_hash)), 32
            ),
        )
        .withColumn("range", F.shiftright(F.col("key") * num_ranges, 32))
    )
    range_sizes = materialize(
        keyed.groupBy("source", "range").agg(F.sum("size").alias("range_size")),
        "mix-ranges",
    )
    targets = _allocate_token_budgets(range_sizes, weights, total, max_epochs)
    offsets = range_sizes.withColumn(
        "offset", _exclusive_prefix_sum("range_size", ["source"], ["range"])
    ).join(targets, "source")

    with_offsets = keyed.join(offsets, ["source", "range"]).withColumns(
        {
            "before": F.col("offset")
            + _exclusive_prefix_sum(
                "size", ["source", "range"], ["key", "id", row_hash]
            ),
            "budget": F.round("target").cast("long"),
        }
    )
    tokens_taken = F.expr(
        "IF(size = 0, 0, budget DIV source_size * size + least(size, greatest(0, budget % source_size - before)))"
    )
    return with_offsets.select(
        "row", "size", "source_size", "target", tokens_taken.alias("taken")
    )


def _null_safe_key(source_column: str) -> Column:
    """Wrap the source in a struct so that null sources match in joins."""
    return F.struct(col(source_column).cast("string").alias("name"))


def _exclusive_prefix_sum(
    value_column: str, partition_by: list[str], order_by: list[str | Column]
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value_column).over(window) - F.col(value_column)


def _allocate_token_budgets(
    range_sizes: DataFrame, weights: DataFrame, total: float | None, max_epochs: int
) -> DataFrame:
    """Allocate budgets by water-filling: raise the tokens per unit weight until uncapped sources cover the remainder."""
    grouped_weights = weights.filter("weight > 0 AND NOT isnan(weight)").groupBy(
        _null_safe_key("source").alias("source")
    )
    sizes = range_sizes.groupBy("source").agg(F.sum("range_size").alias("source_size"))
    sources = materialize(
        sizes.join(
            grouped_weights.agg(F.sum("weight").alias("weight")), "source", "left"
        ),
        "mix-sources",
    )
    weight = F.coalesce("weight", F.lit(0)).cast("double")
    capacity = F.col("source_size") * max_epochs

    allocation, prev_capped = F.lit(0.0), -1
    while True:
        is_capped = allocation > capacity
        corpus_size, capped_tokens, uncapped_weight, num_capped = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, capacity).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
            F.count_if(is_capped),
        ).first()
        if not uncapped_weight or num_capped <= prev_capped:
            return sources.select(
                "source",
                "source_size",
                F.least(allocation, capacity.cast("double")).alias("target"),
            )
        allocation = (
            weight
            * float((corpus_size if total is None else total) - capped_tokens)
            / uncapped_weight
        )
        prev_capped = num_capped
