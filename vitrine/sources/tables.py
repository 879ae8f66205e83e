"""Read a directory of Parquet tables, one per export of the collection databases."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators.ordering import with_order

# A row's position in export order, assigned at ingestion.
ROW_ID = "row_id"

TableLoader = Callable[[str], DataFrame]


def with_arrival_order(df: DataFrame) -> DataFrame:
    """Use `row_id` as the row order, if the column exists."""
    return with_order(df, ROW_ID) if ROW_ID in df.columns else df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return with_arrival_order(spark.read.parquet(f"{folder}/{name}.parquet"))


def make_table_loader(spark: SparkSession, folder: str) -> TableLoader:
    """Return a memoized function that loads a table by name."""
    return cache(partial(read_table, spark, folder))
