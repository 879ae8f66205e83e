"""Shared helpers for corpus operators: document keys, pass-through columns, lookup joins and row numbering."""

from collections.abc import Callable
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.columns import ColumnNames, as_list, col
from vitrine.operators.skew import balanced_join, fits_broadcast
from vitrine.session import side_session
from vitrine.storage import ScratchSpace

# Maximum number of fixed-width rows to broadcast.
MAX_BROADCAST_ROWS = 250_000

# `monotonically_increasing_id` stores the row index within a partition in this many low bits.
_LOCAL_BITS = 33


def document_key(id_column: str, text_column: str) -> Column:
    """Build a key that identifies a document even with duplicate or null ids. Keys sort by id, nulls last."""
    return F.struct(
        col(id_column).isNull().alias("anonymous"),
        col(id_column).alias("id"),
        F.xxhash64(col(text_column)).alias("text_hash"),
    )


def packed(df: DataFrame, **columns: Column) -> DataFrame:
    """Pack the input columns into a `row` struct to avoid name collisions, and add `columns` alongside it."""
    return df.select(
        F.struct(*map(col, df.columns)).alias("row"),
        *(value.alias(name) for name, value in columns.items()),
    )


def unpack_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Unpack the `row` struct and append `columns`, replacing existing columns with the same names."""
    passthrough = [
        name for name in df.schema["row"].dataType.names if name.lower() not in columns
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in passthrough),
        *(value.alias(name) for name, value in columns.items()),
    )


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Captured in a lambda, it would be re-evaluated per element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def create_scratch(spark: SparkSession, label: str) -> ScratchSpace:
    """Create scratch space for a multi-step job, cleaning up shuffle files as soon as each step is materialized."""
    return ScratchSpace(
        side_session(
            spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
        ),
        label,
    )


def kept(spark: SparkSession, result: DataFrame, label: str) -> DataFrame:
    """Materialize a result so that it outlives the job's scratch space, and return it in the caller's session."""
    return ScratchSpace(spark, label).save(result)


def lookup(
    rows: DataFrame,
    stored: DataFrame,
    on: ColumnNames,
    how: str = "inner",
    most: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join a narrow, materialized lookup table, broadcasting it if small enough and salting hot keys otherwise."""
    if fits_broadcast(stored) or stored.count() <= most:
        return rows.join(F.broadcast(stored), as_list(on), how)
    return balanced_join(rows, stored, on, how)


def with_ordered_id(
    df: DataFrame, order_by: list[str], name: str, scratch: ScratchSpace
) -> DataFrame:
    """Add a non-consecutive id that increases in sort order. The result is materialized to keep the ids stable."""
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return scratch.save(ordered.withColumn(name, F.monotonically_increasing_id()))


def with_row_number(
    df: DataFrame, order_by: list[str], name: str, scratch: ScratchSpace
) -> tuple[DataFrame, int]:
    """Add consecutive 0-based row numbers in sort order, and return the result with its row count.

    Each range partition is numbered locally. Only partition sizes are collected, to compute the global offsets.
    """
    with_ids = with_ordered_id(df, order_by, name, scratch).withColumn(
        "_range", F.shiftright(name, _LOCAL_BITS)
    )
    sizes = dict(sorted(with_ids.groupBy("_range").count().collect()))
    starts = accumulate(sizes.values(), initial=0)
    offsets = [
        start - (partition_id << _LOCAL_BITS)
        for partition_id, start in zip(sizes, starts)
    ]
    offset_table = pa.table(
        {
            "_range": pa.array(list(sizes), pa.int64()),
            "_shift": pa.array(offsets, pa.int64()),
        }
    )
    joined = with_ids.join(
        F.broadcast(df.sparkSession.createDataFrame(offset_table)), "_range"
    )
    return joined.withColumn(name, F.col(name) + F.col("_shift")).drop(
        "_range", "_shift"
    ), sum(sizes.values())
