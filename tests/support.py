"""Helpers for building small DataFrames and for checking results against plain Python or SQL."""

import math
import uuid
from contextlib import contextmanager
from fractions import Fraction
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vitrine.columns import ROW_ORDER

# Treat every input as large, which disables broadcast joins and enables hot key detection.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

NULL_MARKERS = {
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
}


@contextmanager
def overridden(spark, settings):
    """Temporarily override the Spark session configuration."""
    original_conf = spark.conf.getAll
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name in settings:
            (
                spark.conf.set(name, original_conf[name])
                if name in original_conf
                else spark.conf.unset(name)
            )


def mock_remote_uri(spark, local_dir):
    """Return a ViewFS URI for a local directory. Only Hadoop can open it, and file concatenation is unsupported."""
    name = uuid.uuid4().hex
    spark.sparkContext._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{name}.link./store", local_dir.as_uri()
    )
    return f"viewfs://{name}/store"


@contextmanager
def treated_as_large(spark):
    """Force the large-input code paths, sampling every row so that hot keys are detected in tiny tables."""
    with overridden(spark, LARGE_DATA_CONF), patch(
        "vitrine.operators.skew.SAMPLE_SHARE", 1.0
    ):
        yield


def table(spark, schema, rows):
    """Create a DataFrame from tuples, or scalars for a single column, recording the input order in `ROW_ORDER`."""
    full_schema = StructType.fromDDL(schema).add(ROW_ORDER, "long")
    rows = [
        (*(row if isinstance(row, tuple) else (row,)), index)
        for index, row in enumerate(rows)
    ]
    columns = list(zip(*rows)) or [[]] * len(full_schema)
    return spark.createDataFrame(
        pa.table(
            [list(column) for column in columns], schema=to_arrow_schema(full_schema)
        )
    )


def collect_ordered(df, *columns):
    """Collect rows sorted by `ROW_ORDER` as tuples, or as scalars for a single column."""
    rows = df.orderBy(ROW_ORDER).drop(ROW_ORDER).select(*columns or "*").collect()
    return [row[0] if len(row) == 1 else tuple(row) for row in rows]


def to_multiset(rows):
    """Convert rows or a DataFrame to sorted tuples for order-independent comparison."""
    rows = rows.drop(ROW_ORDER).collect() if hasattr(rows, "collect") else rows
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def get_physical_plan(df):
    """Return the physical plan, which is the final adaptive plan once the DataFrame has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def read_raw_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(query, data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df, query, data_dir):
    actual = df.toArrow()
    expected = run_sql(query, data_dir)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_rows, expected_rows = (
        to_multiset(row.values() for row in result.to_pylist())
        for result in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert all(map(_values_match, row, expected_row)), [
            (a, b) for a, b in zip(row, expected_row) if a != b
        ] + [row]
    assert len(actual_rows) == len(expected_rows)


def _values_match(a, b):
    return (
        math.isclose(a, b, rel_tol=1e-9)
        if isinstance(a, float) and isinstance(b, float)
        else a == b
    )


def cleaned(value):
    text = " ".join((value or "").split())
    return None if text in NULL_MARKERS or text in ("none", "Null") else text


def reference_similarity(a, b):
    """Compute the similarity score from the longest common subsequence, using plain dynamic programming."""
    prev_row = [0] * (len(b) + 1)
    for x in a:
        row = [0]
        for j, y in enumerate(b):
            row.append(prev_row[j] + 1 if x == y else max(prev_row[j + 1], row[j]))
        prev_row = row
    return 100 if a == b else round(Fraction(200 * prev_row[-1], len(a) + len(b)))


def reference_connected_components(edges):
    """Map each node to the smallest node in its connected component."""
    components = {}
    for a, b in edges:
        small, large = sorted(
            (components.setdefault(a, {a}), components.setdefault(b, {b})), key=len
        )
        if small is not large:
            large |= small
            components.update(dict.fromkeys(small, large))
    return {node: min(component) for node, component in components.items()}


def with_read_counter(df):
    """Return an equivalent DataFrame and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)
    return (
        df.where(
            F.udf(lambda: rows_read.add(1) or True, "boolean").asNondeterministic()()
        ),
        rows_read,
    )


def get_final_plan(df):
    """Execute the query and return its final adaptive plan."""
    df.collect()
    return get_physical_plan(df).partition("Initial Plan")[0]
