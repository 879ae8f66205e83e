"""Similarity joins that find all high-scoring text pairs without a cross join.

The algorithm follows Pass-Join (Li, Deng, Wang and Feng, 2011). A score threshold allows at most d
insertions and deletions. If one text is split into d + 1 segments, one of them must occur unchanged
in the other text, at one of a few known offsets. Indexed texts are therefore keyed by their segments
and probe texts by their substrings at those offsets, and an equi-join yields the candidate pairs.

A segment that many texts share, such as a common genus, produces a skewed bucket. Instead of joining
that bucket directly, the shared segment is removed and the remaining text is segmented recursively,
with boundaries placed where the texts differ most. This introduces no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.columns import col
from vitrine.functions.similarity import needed_in_common, similarity
from vitrine.operators.ordering import keep_first
from vitrine.operators.projection import union_tables
from vitrine.operators.skew import balanced_join, ensure_parallelism
from vitrine.storage import ScratchSpace, materialize

# Above this many indexed texts, splitting a bucket again is cheaper than checking its pairs.
MAX_BUCKET_SIZE = 250
# With up to this many segments, the character count filter prunes nearly all of a bucket's pairs in the join.
FEW_SEGMENTS = 8
# Minimum work that another pass must save, measured in buckets of the maximum size.
MIN_PASS_BENEFIT = 100
# Up to this many edits, Spark's bounded edit distance rejects a pair faster than scoring does.
QUICK_CHECK_EDITS = 30


def similar_pairs(
    df: DataFrame,
    column: str,
    threshold: int,
    within: str | None = None,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return all pairs `a` < `b` of a column's distinct texts whose `score` meets the threshold.

    With `within`, texts are paired only where that column is equal; it is returned as `group`.
    """
    with ScratchSpace(df.sparkSession, "similar") as scratch:
        texts = scratch.save(_summarize_texts(df, column, within))
        pairs = _find_similar_pairs(texts, texts, threshold, max_bucket_size, scratch)
        a = F.least("probe", "indexed")
        b = F.greatest("probe", "indexed")
        ordered_pairs = pairs.select(
            *(["group"] if within else []), a.alias("a"), b.alias("b"), "score"
        )
        return materialize(ordered_pairs, "pairs")


def similar_across(
    left: DataFrame,
    right: DataFrame,
    column: str,
    threshold: int,
    within: str | None = None,
) -> DataFrame:
    """Return all pairs of a `left` text `a` and a `right` text `b` whose `score` meets the threshold.

    With `within`, texts are paired only where that column is equal; it is returned as `group`.
    """
    with ScratchSpace(left.sparkSession, "similar") as scratch:
        probes, index = (
            scratch.save(_summarize_texts(side, column, within))
            for side in (left, right)
        )
        pairs = _find_similar_pairs(probes, index, threshold, MAX_BUCKET_SIZE, scratch)
        renamed_pairs = pairs.selectExpr(
            *(["group"] if within else []), "probe AS a", "indexed AS b", "score"
        )
        return materialize(renamed_pairs, "pairs")


def best_matches(
    df: DataFrame,
    column: str,
    choices: DataFrame,
    choice_col: str,
    threshold: int,
    prefer: list[str],
) -> DataFrame:
    """Return the `choices` row with the highest `score` for each distinct text, if it meets the threshold.

    Ties are broken by the lowest values of the `prefer` columns. Searching at a high threshold is far
    cheaper, so only texts without a close match are retried at the requested threshold.
    """
    with ScratchSpace(df.sparkSession, "similar") as scratch:
        unmatched = scratch.save(_summarize_texts(df, column))
        index = scratch.save(_summarize_texts(choices, choice_col))
        matches = []
        for cutoff in dict.fromkeys([max(threshold, 92), threshold]):
            matches.append(
                scratch.save(
                    _find_similar_pairs(
                        unmatched, index, cutoff, MAX_BUCKET_SIZE, scratch
                    )
                )
            )
            unmatched = unmatched.join(
                matches[-1].select(F.col("probe").alias("text")), "text", "anti"
            )
        pairs = union_tables(matches).select(
            F.col("probe").alias(column), F.col("indexed").alias(choice_col), "score"
        )
        best = keep_first(
            balanced_join(pairs, choices, choice_col),
            column,
            [F.desc("score"), *prefer],
        )
        return materialize(best, "matches")


def _summarize_texts(
    df: DataFrame, column: str, within: str | None = None
) -> DataFrame:
    """Return the distinct texts, each with an ID, its length and its packed character counts."""
    group = col(within) if within else F.lit(0)
    texts = df.select(group.alias("group"), col(column).alias("text")).distinct()
    codes = F.transform(
        F.regexp_extract_all("text", F.lit("(?s)."), 0), lambda char: F.ascii(char) % 32
    )
    return texts.withColumn("codes", codes).select(
        "group",
        "text",
        F.monotonically_increasing_id().alias("id"),
        F.length("text").alias("length"),
        _letter_counts(F.filter("codes", lambda code: code < 16)).alias("low_letters"),
        _letter_counts(F.filter("codes", lambda code: code >= 16)).alias(
            "high_letters"
        ),
    )


def _letter_counts(codes: Column) -> Column:
    """Pack character counts into sixteen saturating 4-bit counters, where n set bits mean n occurrences."""

    def increment(counters: Column, code: Column) -> Column:
        low_bit, mask = (
            F.call_function("shiftleft", F.lit(bits).cast("bigint"), code % 16 * 4)
            for bits in (1, 15)
        )
        return counters.bitwiseOR(
            F.shiftleft(counters, 1).bitwiseOR(low_bit).bitwiseAND(mask)
        )

    return F.aggregate(codes, F.lit(0).cast("bigint"), increment)


def _find_similar_pairs(
    probes: DataFrame,
    index: DataFrame,
    threshold: int,
    max_bucket_size: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the (`probe`, `indexed`) pairs that meet the threshold. A self-join returns each pair once."""
    if not 0 < threshold <= 100:
        raise ValueError("A similarity threshold must be between 1 and 100")
    self_join = probes is index
    bucket_counts = scratch.save(
        index.groupBy(F.xxhash64("group", "length").alias("bucket")).count()
    )
    entries = _build_index_entries(index, threshold, self_join)
    expanded_probes = _expand_probes(probes, bucket_counts, threshold, self_join)
    candidates = union_tables(
        _generate_candidates(entries, expanded_probes, max_bucket_size, scratch)
    )
    if self_join:
        candidates = candidates.filter("lost > gained OR id < indexed_id")
    return (
        candidates.selectExpr("id", "indexed_id", "lost + gained AS edits")
        .distinct()
        .join(probes.selectExpr("id", "group", "text AS probe"), "id")
        .join(index.selectExpr("id AS indexed_id", "text AS indexed"), "indexed_id")
        .filter(
            f"edits > {QUICK_CHECK_EDITS} OR levenshtein(probe, indexed, edits) >= 0"
        )
        .select(
            "group",
            "probe",
            "indexed",
            similarity(col("probe"), col("indexed")).alias("score"),
        )
        .filter(F.col("score") >= threshold)
    )


def _generate_candidates(
    entries: DataFrame, probes: DataFrame, max_bucket_size: int, scratch: ScratchSpace
) -> Iterator[DataFrame]:
    """Yield the candidate pairs to score, as one DataFrame per segmentation depth."""
    # Segmenting saves nothing when there are fewer candidates than segments, as for a rare very long text.
    has_few_candidates = F.col("partners") <= F.col("lost") + F.col("gained")
    yield _join_candidates(probes.filter(has_few_candidates), entries)
    probes = probes.filter(~has_few_candidates).drop("partners")
    while True:
        entries = scratch.save(_segment_index_entries(entries))
        probes = _segment_probes(probes)
        skewed_buckets = scratch.save(_find_skewed_buckets(entries, max_bucket_size))
        [skew_cost] = skewed_buckets.agg(
            F.sum((F.col("count") / max_bucket_size) ** 2)
        ).first()
        if (skew_cost or 0) < MIN_PASS_BENEFIT:
            yield _join_candidates(probes, entries)
            return
        bounds = scratch.save(
            _adaptive_segment_bounds(
                balanced_join(entries, skewed_buckets, "bucket", "semi")
            )
        )
        yield _join_candidates(probes, balanced_join(entries, bounds, "bucket", "anti"))
        entries = balanced_join(entries, bounds, "bucket")
        probes = _repartition_texts(
            scratch.save(balanced_join(probes, bounds, "bucket", broadcast="right"))
        )


def _find_skewed_buckets(entries: DataFrame, max_bucket_size: int) -> DataFrame:
    """Return the buckets that are cheaper to split again than to join, with their `count`.

    Splitting shuffles each probe row once per new substring. Where pairs are cheap to check, the size limit
    is scaled by this fan-out.
    """
    segments = F.col("segments")
    fanout = F.when(segments <= FEW_SEGMENTS, ((segments + 1) / 2) ** 2).otherwise(1)
    return (
        entries.groupBy("bucket", "segments")
        .count()
        .filter(F.col("count") > max_bucket_size * fanout)
        .drop("segments")
    )


def _repartition_texts(texts: DataFrame) -> DataFrame:
    """Repartition even small inputs across the cores, since each text explodes into dozens of rows."""
    return ensure_parallelism(texts, "id", bytes_per_task=16 << 10)


def _max_match_length(length: Column, threshold: int) -> Column:
    return F.floor(
        length.cast("bigint") * (401 - 2 * threshold) / (2 * threshold - 1)
    ).cast("int")


def _uniform_segment_bounds(length: Column, threshold: int, self_join: bool) -> Column:
    """Return the boundaries of d + 1 equal segments, where d is the most edits allowed for any match."""
    total_length = length + (
        length if self_join else _max_match_length(length, threshold)
    )
    segments = F.floor(total_length * (201 - 2 * threshold) / 200) + 1
    return F.transform(
        F.sequence(F.lit(0), segments), lambda i: (i * length / segments).cast("int")
    )


def _adaptive_segment_bounds(entries: DataFrame) -> DataFrame:
    """Compute boundaries for each bucket that spread character variability evenly across segments.

    A position's variability is the probability that two texts differ there. Buckets that vary too
    little to benefit from another split are excluded.
    """
    chars = entries.select(
        "bucket", "segments", F.posexplode(F.split("rest", "")).alias("at", "letter")
    )
    positions = (
        chars.groupBy("bucket", "segments", "at", "letter")
        .count()
        .groupBy("bucket", "segments", "at")
        .agg(F.expr("1 - sum(pow(count, 2)) / pow(sum(count), 2) AS varies"))
        .withColumn(
            "so_far", F.sum("varies").over(Window.partitionBy("bucket").orderBy("at"))
        )
    )
    buckets = positions.groupBy("bucket", "segments").agg(
        F.collect_list("so_far").alias("sums"),
        F.expr("max(so_far) / segments AS share"),
    )
    inner_bounds = "transform(sequence(1, segments - 1, 1), k -> size(filter(sums, s -> s <= k * share)))"
    bounds = f"concat(array(0), IF(segments > 1, {inner_bounds}, array()), array(size(sums))) AS cuts"
    # Each varying character shrinks a bucket about tenfold; the total reduction must exceed twice the probe fan-out.
    should_split = "share > 1 AND pow(10, share) > 2 * pow((segments + 1) / 2, 2)"
    return buckets.filter(should_split).selectExpr("bucket", bounds)


def _build_index_entries(
    index: DataFrame, threshold: int, self_join: bool
) -> DataFrame:
    """Build the initial index entries, bucketed by group and length only."""
    length = F.col("length")
    return _repartition_texts(index).select(
        F.col("id").alias("indexed_id"),
        F.col("low_letters").alias("indexed_low"),
        F.col("high_letters").alias("indexed_high"),
        _uniform_segment_bounds(length, threshold, self_join).alias("cuts"),
        F.xxhash64("group", length).alias("bucket"),
        F.col("text").alias("rest"),
    )


def _expand_probes(
    probes: DataFrame, bucket_counts: DataFrame, threshold: int, self_join: bool
) -> DataFrame:
    """Explode each probe into one row per possible match length that exists in the index.

    `lost` and `gained` are the deletions and insertions allowed to turn a text of that length into the probe.
    """
    length = F.col("length")
    match_length = F.col("sought")
    min_length = (
        length
        if self_join
        else F.floor(length * (2 * threshold - 1) / (401 - 2 * threshold))
    )
    match_lengths = F.sequence(
        min_length.cast("int"), _max_match_length(length, threshold)
    )
    min_common = needed_in_common(length + match_length, threshold)
    return (
        _repartition_texts(probes)
        .withColumn("sought", F.explode(match_lengths))
        .withColumn("bucket", F.xxhash64("group", match_length))
        .transform(balanced_join, bucket_counts, "bucket", broadcast="right")
        .filter(min_common <= F.least(length, match_length))
        .select(
            "id",
            "low_letters",
            "high_letters",
            F.col("count").alias("partners"),
            (match_length - min_common).alias("lost"),
            (length - min_common).alias("gained"),
            _uniform_segment_bounds(match_length, threshold, self_join).alias("cuts"),
            "bucket",
            F.col("text").alias("rest"),
        )
    )


def _cut(df: DataFrame, segment: Column, offset: Column) -> DataFrame:
    """Remove one segment from each row's `rest` and hash it into the bucket key."""
    rest = F.col("rest")
    start, end = (F.col("cuts")[i] + offset for i in (segment, segment + 1))
    return df.withColumns(
        {
            "bucket": F.xxhash64(
                "bucket", segment, F.substr(rest, start + 1, end - start)
            ),
            "rest": F.concat(F.left(rest, start), F.substr(rest, end + 1)),
        }
    ).drop("cuts")


def _segment_index_entries(entries: DataFrame) -> DataFrame:
    df = entries.withColumn("segments", F.size("cuts") - 1)
    df = df.withColumn(
        "segment", F.explode(F.sequence(F.lit(0), F.col("segments") - 1))
    )
    return _cut(df, F.col("segment"), F.lit(0)).drop("segment")


def _segment_probes(probes: DataFrame) -> DataFrame:
    """Explode each probe into one row per candidate segment and offset.

    In any match, some unchanged segment is preceded by exactly as many edits as segments.
    """
    df = probes.withColumn("lost_before", F.explode(F.sequence(F.lit(0), "lost")))
    df = df.withColumn("gained_before", F.explode(F.sequence(F.lit(0), "gained")))
    deletions = F.col("lost_before")
    insertions = F.col("gained_before")
    return _cut(df, deletions + insertions, insertions - deletions).drop(
        "lost_before", "gained_before"
    )


def _join_candidates(probes: DataFrame, entries: DataFrame) -> DataFrame:
    """Join on the bucket and prune pairs whose character counts alone require too many edits."""
    min_deletions = "bit_count(indexed_low & ~low_letters) + bit_count(indexed_high & ~high_letters)"
    min_insertions = "bit_count(low_letters & ~indexed_low) + bit_count(high_letters & ~indexed_high)"
    joined = balanced_join(
        probes.drop("rest"), entries.drop("rest", "cuts"), "bucket", broadcast="right"
    )
    candidates = joined.filter(
        f"{min_deletions} <= lost AND {min_insertions} <= gained"
    )
    return candidates.select("id", "indexed_id", "lost", "gained")
