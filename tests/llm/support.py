"""Helpers for building small synthetic test corpora."""

import random

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXT_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "key",
    "id",
    "doc",
    "count",
    "range",
    "number",
    "hash",
    "scan",
    "edit",
    "_salt",
    "a.b",
)


def create_df(spark, schema, rows, num_partitions=3):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).coalesce(num_partitions)


def with_conflicting_columns(df, *extra_names):
    """Add columns with potentially conflicting names, each holding its own name as a literal."""
    return df.withColumns(
        {name: F.lit(name) for name in (*CONFLICTING_COLUMN_NAMES, *extra_names)}
    )


def extra_columns_preserved(rows):
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES)


def records(df):
    return df.toArrow().to_pylist()


def words(seed, count):
    """Generate random words that are effectively unique to the seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(count)
    ]


def generate_text(seed, count):
    return " ".join(words(seed, count))
