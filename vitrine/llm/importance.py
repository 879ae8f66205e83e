"""Select documents that resemble a target dataset by importance resampling (Xie et al. 2023).

Hashed word n-grams are counted over the full corpus and the full target. The per-bucket log ratios are held in
one lookup array, so document weights are computed without a join or a shuffle. Adding Gumbel noise and taking
the top scores then samples without replacement, and a radix sort gives the exact ranks.

Logarithms are stored as fixed-point integers (thousandths), so results do not depend on summation order.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.columns import col
from vitrine.llm.hashed_ngrams import HashedNgrams
from vitrine.llm.pre_tokens import iter_text_chunks, sums
from vitrine.llm.radix_sort import POSITION_COLUMN, radix_sort
from vitrine.llm.rows import kept, packed, unpack_row, create_scratch
from vitrine.parallel import pickle_module_by_value

pickle_module_by_value(__name__)

SCALE = 1000


def bucket_counts(
    df: DataFrame, ngrams: HashedNgrams, text_column: str = "text"
) -> list[int]:
    """Count the features in each bucket across all texts. Each partition emits at most one row per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(ngrams.buckets, np.int64)
        for texts in iter_text_chunks(batch[0] for batch in batches):
            for buckets, _ in ngrams.of(texts):
                np.add.at(counts, buckets, 1)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = df.select(col(text_column)).mapInArrow(
        count_partition, "bucket long, count long"
    )
    totals = dict(partial_counts.groupBy("bucket").sum("count").collect())
    return [totals.get(bucket, 0) for bucket in range(ngrams.buckets)]


def bucket_log_ratios(corpus_counts: list[int], target_counts: list[int]) -> list[int]:
    """Return each bucket's target-to-corpus log probability ratio, scaled and floored, with add-one smoothing."""
    corpus_total = sum(corpus_counts) + len(corpus_counts)
    target_total = sum(target_counts) + len(target_counts)
    ratios = (
        (t + 1.0) * corpus_total / ((c + 1.0) * target_total)
        for c, t in zip(corpus_counts, target_counts)
    )
    return [math.floor(SCALE * math.log(ratio)) for ratio in ratios]


def importance_weights(
    docs: DataFrame,
    target: DataFrame,
    ngrams: HashedNgrams = HashedNgrams(),
    *,
    text_column: str = "text",
    target_column: str = "text",
) -> DataFrame:
    """Add each text's `n_words`, `n_features` and `weight`, the floored mean log ratio of its features.

    Texts are never truncated. A text with no words, including a null or empty one, has weight 0. Duplicate
    features and rows count once per occurrence. An empty target is treated as uniform, and empty input gives
    empty output. The added columns overwrite any with the same name, and all other columns pass through.
    """
    counts = bucket_counts(docs, ngrams, text_column), bucket_counts(
        target, ngrams, target_column
    )
    log_ratios = np.array(bucket_log_ratios(*counts))
    output_columns = ["n_words", "n_features", "weight"]

    @F.arrow_udf("n_words long, n_features long, weight long")
    def compute_weights(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for features in map(ngrams.of, iter_text_chunks(batches)):
            sizes = [np.diff(offsets) for _, offsets in features]
            total = sum(
                sums(log_ratios[buckets], offsets) for buckets, offsets in features
            )
            num_features = sum(sizes)
            yield pa.StructArray.from_arrays(
                [sizes[0], num_features, total // np.maximum(num_features, 1)],
                output_columns,
            )

    # Mark the UDF as nondeterministic so the optimizer does not re-evaluate it for each output column.
    rows = packed(docs, weighed=compute_weights.asNondeterministic()(col(text_column)))
    return unpack_row(rows, **{name: F.col("weighed")[name] for name in output_columns})


def resample(
    weighted: DataFrame,
    fraction: float,
    *,
    min_words: int = 0,
    seed: int = 0,
    id_column: str = "doc_id",
) -> DataFrame:
    """Add a `score`, the `weight` plus Gumbel noise derived from the id, and a `rank` for the sampled rows.

    Samples the top-scoring `fraction` of the rows with at least `min_words` words, rounding the count down.
    Ranks start at 1 and are null for unsampled rows. Ties go to the smaller id, which must be an integer. A null
    id is hashed as an empty string and sorts last in ties. Rows with the same id get the same noise but distinct
    ranks. Empty input gives empty output, and the added columns overwrite any with the same name. The input is
    materialized once, so drop unneeded columns first.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("The share must lie between 0 and 1")
    spark = weighted.sparkSession
    doc_id = col(id_column).cast("long")
    with create_scratch(spark, "resampling") as scratch:
        score = F.col("weight") + _gumbel_noise(doc_id, seed)
        eligible = F.col("n_words") >= min_words
        row_id = F.monotonically_increasing_id()
        scored = scratch.save(
            packed(weighted, id=doc_id, score=score, eligible=eligible, number=row_id)
        )

        sort_keys = {
            "falling": -F.col("score"),
            "unnamed": F.isnull("id").cast("int"),
            "id": F.coalesce("id", F.lit(0)),
        }
        candidates = (
            scored.filter("eligible AND score IS NOT NULL")
            .withColumns(sort_keys)
            .select("number", *sort_keys)
        )
        ordered, count = radix_sort(candidates, list(sort_keys), scratch)
        sampled = ordered.filter(
            F.col(POSITION_COLUMN) < math.floor(Fraction(str(fraction)) * count)
        ).select("number", POSITION_COLUMN)
        ranked = unpack_row(
            scored.join(sampled, "number", "left"),
            score=F.col("score"),
            rank=F.col(POSITION_COLUMN) + 1,
        )
        return kept(spark, ranked, "resampled")


def _gumbel_noise(doc_id: Column, seed: int) -> Column:
    digest = F.sha2(F.concat_ws("", F.lit(f"{seed}:"), doc_id.cast("string")), 256)
    uniform = (F.conv(F.left(digest, F.lit(8)), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-SCALE * F.log(-F.log(uniform)))
