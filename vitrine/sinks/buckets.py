"""Read and write bucketed Parquet folders, so that joins and key lookups avoid shuffling the stored rows.

Spark only reads bucketing metadata from its catalog, so a folder is registered as an external table just
long enough to write it or plan its scan. The bucket spec is persisted in the folder itself.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from vitrine.columns import col, select_columns, quoted
from vitrine.operators.skew import SHUFFLE_EXPANSION_FACTOR, estimate_input_bytes
from vitrine.storage import HadoopFileSystem, literal_path

# Bucket counts are powers of this factor, so a growing table uses only a few distinct counts.
GROWTH = 8
# Approximate upper limit on the shuffle read size of a task that writes one bucket.
BUCKET_BYTES = 128 << 20
# Maximum number of keys to collect for predicate pushdown.
MAX_PUSHDOWN_KEYS = 1000

_LAYOUT_FILE = "_BUCKETS.json"

# A row group is read if any pushed-down key matches its Bloom filter, so the false positive rate must be far
# below 1 / `MAX_PUSHDOWN_KEYS`. Parquet keeps the smallest candidate filter size that achieves this.
_BLOOM_FILTER_OPTIONS = {"adaptive.enabled": True, "max.bytes": 4 << 20}
_BLOOM_FILTER_COLUMN_OPTIONS = {
    "enabled": True,
    "fpp": 0.05 / MAX_PUSHDOWN_KEYS,
    "candidates.number": 12,
}


def estimate_bucket_count(rows: DataFrame) -> int:
    """Estimate a bucket count from the input size, without greatly exceeding the number of shuffle partitions."""
    shuffle_bytes = estimate_input_bytes(rows) * SHUFFLE_EXPANSION_FACTOR
    min_buckets = min(
        shuffle_bytes / BUCKET_BYTES,
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    count = GROWTH
    while count < min_buckets:
        count *= GROWTH
    return count


def count_in(files: HadoopFileSystem, keys: list[str], folder: str) -> int:
    """Return a folder's bucket count, or 0 if it is not bucketed by these keys."""
    layout = (
        files.read_json(path)
        if files.exists(path := f"{folder}/{_LAYOUT_FILE}")
        else {}
    )
    return layout["buckets"] if layout.get("keys") == keys else 0


def aligned(rows: DataFrame, keys: list[str], count: int) -> DataFrame:
    """Repartition the rows into one partition per bucket, or return them unchanged if `count` is 0."""
    return rows.repartition(count, *map(col, keys)) if count else rows


def write(rows: DataFrame, folder: str, keys: list[str], count: int) -> None:
    """Write one file per bucket, sorted by key, with a Bloom filter on each key column whose name has no dot."""
    spark = rows.sparkSession
    fs = HadoopFileSystem(spark)
    settings = _BLOOM_FILTER_OPTIONS | {
        f"{name}#{key}": value
        for key in keys
        for name, value in _BLOOM_FILTER_COLUMN_OPTIONS.items()
    }
    options = {
        f"parquet.bloom.filter.{name}": value for name, value in settings.items()
    }
    writer = aligned(rows, keys, count).write.bucketBy(count, keys).sortBy(keys)
    with _temp_table_name(spark) as table_name:
        writer.saveAsTable(table_name, "parquet", path=fs.qualified(folder), **options)
    fs.write_json(f"{folder}/{_LAYOUT_FILE}", {"keys": keys, "buckets": count})


def scan(
    spark: SparkSession, folders: Sequence[str], keys: StructType, count: int
) -> DataFrame:
    """Read the key columns of sibling folders with one task per bucket. Every folder must have `count` buckets."""
    parent = literal_path(
        HadoopFileSystem(spark).qualified(posixpath.dirname(folders[0]))
    )
    glob = f"{parent}/{{{','.join(map(posixpath.basename, folders))}}}".replace(
        "\\", "\\\\"
    ).replace("'", "\\'")
    columns = ", ".join(map(quoted, keys.names))
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({keys.toDDL()}) USING parquet"
            f" CLUSTERED BY ({columns}) SORTED BY ({columns}) INTO {count} BUCKETS LOCATION '{glob}'"
        )
        return spark.table(table_name)


def build_pushdown_filter(incoming_df: DataFrame, keys: list[str]) -> Column | None:
    """Build a pushdown predicate that matches every incoming key, or return None if there are too many keys."""
    key_rows = select_columns(incoming_df, keys).take(MAX_PUSHDOWN_KEYS + 1)
    if len(key_rows) > MAX_PUSHDOWN_KEYS:
        return None
    return reduce(
        and_, (col(key).isin(list({row[key] for row in key_rows})) for key in keys)
    )


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit. Its data files are not deleted."""
    table_name = f"spark_catalog.default.vitrine_buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
