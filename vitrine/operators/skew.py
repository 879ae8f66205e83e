"""Data skew handling: size estimates, hot key detection and salted joins.

Nothing here forces a broadcast of user data. A side is broadcast only when Spark's own size check
allows it; otherwise, hot keys are salted across many tasks.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce
from operator import and_
from typing import Literal, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.columns import ROW_ORDER, ColumnNames, as_list, col, select_columns

SAMPLE_SHARE = 0.01
# Roughly how much larger rows are in a shuffle than in a columnar file.
SHUFFLE_EXPANSION_FACTOR = 8
MIN_TASK_BYTES = 128 << 10
# Maximum number of 64-bit rows in a key hash bitmap, regardless of input size.
BITMAP_WORDS = 1 << 22

SAMPLED_ROWS = "_sampled_rows"

# Lazily supplies the `key_sample` of a DataFrame.
Sampler = Callable[[], DataFrame]

_HASH = "_key_hash"
_PIECES = "_key_pieces"
_SALT = "_salt"


def get_conf_bytes(spark: SparkSession, name: str) -> int:
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(name).lower()
    ).groups()
    return int(number) * 1024 ** " kmgtp".index(unit or " ")


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total stored size of the plan's inputs. Unknown sizes are treated as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def fits_one_task(df: DataFrame) -> bool:
    """Return whether the whole input is small enough that no key can overload a task."""
    limit = get_conf_bytes(
        df.sparkSession, "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    )
    return estimate_input_bytes(df) * SHUFFLE_EXPANSION_FACTOR <= limit


def fits_broadcast(df: DataFrame) -> bool:
    return estimate_input_bytes(df) <= get_conf_bytes(
        df.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )


def ensure_parallelism(
    df: DataFrame, by: str, bytes_per_task: int = MIN_TASK_BYTES
) -> DataFrame:
    """Repartition by a unique column if the scan has too few splits to use the available cores.

    Call this before expensive per-row work. Large inputs are already parallel and are not shuffled.
    """
    if df.isStreaming:
        return df
    spark = df.sparkSession
    input_bytes = estimate_input_bytes(df)
    num_splits = (
        input_bytes // get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes") + 1
    )
    num_tasks = min(
        spark.sparkContext.defaultParallelism, input_bytes // bytes_per_task
    )
    return df.repartition(num_tasks, col(by)) if num_tasks > 2 * num_splits else df


def prefilter_by_keys(
    existing: DataFrame, incoming: DataFrame, keys: list[str]
) -> DataFrame:
    """Return a superset of the `existing` rows that share a key with `incoming`.

    If `incoming` is much smaller, nearly all unmatched rows are dropped during the scan, before any shuffle.
    The filter uses the incoming keys if they can be broadcast, and a bitmap of their hashes otherwise.
    """
    if fits_broadcast(existing):
        return existing
    if fits_broadcast(incoming):
        return existing.join(select_columns(incoming, keys), keys, "semi")
    if estimate_input_bytes(incoming) >= estimate_input_bytes(existing):
        return existing
    bitmap = Bitmap(BITMAP_WORDS)
    return existing.join(
        F.broadcast(bitmap.of(incoming, key_hash(keys))),
        bitmap.holds(key_hash(keys)),
        "semi",
    )


class Bitmap(NamedTuple):
    """A set of hashes stored as a DataFrame of at most `words` rows. Lookups may give false positives."""

    words: int

    def _place(self, hash_col: Column) -> tuple[Column, Column]:
        return F.pmod(F.shiftright(hash_col, 6), self.words), F.pmod(hash_col, 64).cast(
            "int"
        )

    def of(self, df: DataFrame, hash_col: Column) -> DataFrame:
        word, bit = self._place(hash_col)
        bits = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
        return df.groupBy(word.alias("_word")).agg(bits.alias("_bits"))

    def holds(self, hash_col: Column) -> Column:
        """Return the join condition that tests a hash for membership in the bitmap."""
        word, bit = self._place(hash_col)
        return (word == col("_word")) & (F.bit_get("_bits", bit) == 1)


def key_hash(keys: ColumnNames) -> Column:
    return F.xxhash64(*(col(name).cast("string") for name in as_list(keys)))


def key_sample(df: DataFrame, keys: ColumnNames) -> DataFrame:
    """Sample the rows and return each distinct key with its row count in `SAMPLED_ROWS`."""
    sample = select_columns(df, as_list(keys)).sample(SAMPLE_SHARE, seed=0)
    return sample.groupBy(*map(col, sample.columns)).agg(
        F.count("*").cast("double").alias(SAMPLED_ROWS)
    )


def find_hot_keys(
    df: DataFrame, keys: ColumnNames, sampler: Sampler | None = None
) -> dict[int, int]:
    """Map the `key_hash` of each key that would fill several shuffle partitions to its number of salts.

    Large inputs are sampled eagerly. There can be no more hot keys than shuffle partitions.
    """
    if df.isStreaming or fits_one_task(df):
        return {}
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if sampler:
        sample = sampler().select(key_hash(keys).alias(_HASH), SAMPLED_ROWS)
    else:
        sample = df.select(
            key_hash(keys).alias(_HASH), F.lit(1).alias(SAMPLED_ROWS)
        ).sample(SAMPLE_SHARE, seed=0)
    top_keys = (
        sample.rollup(_HASH)
        .agg(F.sum(SAMPLED_ROWS).alias("rows"))
        .orderBy(F.desc("rows"))
        .take(num_partitions + 1)
    )
    counts = dict(top_keys)
    total = counts.pop(None, 0)
    partitions_per_key = {
        key: int(count * num_partitions // total) for key, count in counts.items()
    }
    return {
        key: 2 * key_partitions
        for key, key_partitions in partitions_per_key.items()
        if key_partitions > 1
    }


def balanced_join(
    left: DataFrame,
    right: DataFrame,
    on: ColumnNames,
    how: str = "inner",
    null_safe: bool = False,
    sampler: Sampler | None = None,
    broadcast: Literal["any", "right", "none"] = "any",
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join that handles key skew in `left`.

    Rows of a hot key get one of several salts, and the matching `right` rows are replicated once per
    salt. The result has the columns of `left`, then the non-key columns of `right`. Passing a `sampler`
    avoids the extra scan of `left` for hot keys.

    `broadcast` controls which side may be broadcast if it is small. Exclude a side produced by `explode`:
    Spark's size estimate ignores the added rows.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"Cannot balance a join of type {how!r}")
    keys = as_list(on)
    can_broadcast = broadcast != "none" and fits_broadcast(right)
    hot = {} if can_broadcast else find_hot_keys(left, keys, sampler)
    if hot:
        left, right = _salted(left, right, keys, hot)
        keys = [*keys, _SALT]
    if broadcast != "any":
        right = right.hint("broadcast" if can_broadcast else "merge")

    right_keys = {key: f"_partner_{i}" for i, key in enumerate(keys)}
    conditions = [
        col(key).eqNullSafe(col(right_key)) if null_safe else col(key) == col(right_key)
        for key, right_key in right_keys.items()
    ]
    joined = left.join(
        right.withColumnsRenamed(right_keys), reduce(and_, conditions), how
    )
    return joined.drop(_SALT, *right_keys.values())


def _salted(
    left: DataFrame, right: DataFrame, keys: list[str], hot: dict[int, int]
) -> tuple[DataFrame, DataFrame]:
    if any(left.schema[key].dataType != right.schema[key].dataType for key in keys):
        raise TypeError(f"The join keys {keys} must have the same types on both sides")
    hot_keys_df = left.sparkSession.createDataFrame(
        pa.table({_HASH: [*hot], _PIECES: [*hot.values()]})
    )
    num_salts = F.coalesce(_PIECES, F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.withColumn(_HASH, key_hash(keys)).join(
            F.broadcast(hot_keys_df), _HASH, "left"
        )
        return joined.withColumn(_SALT, salt).drop(_HASH, _PIECES)

    # Unlike a random salt, a row's hash and partition ID stay the same when a failed task is retried.
    hashable_cols = [
        name for name, dtype in left.dtypes if not re.search("map<|variant", dtype)
    ]
    identity_cols = [ROW_ORDER] if ROW_ORDER in left.columns else hashable_cols
    return (
        add_salt(
            left,
            F.pmod(
                F.xxhash64(F.spark_partition_id(), *map(col, identity_cols)), num_salts
            ),
        ),
        add_salt(right, F.explode(F.sequence(F.lit(0), num_salts - 1))),
    )
