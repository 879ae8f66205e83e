import re

import duckdb
import pytest

from tests.support import (
    LARGE_DATA_CONF,
    to_multiset,
    get_final_plan,
    overridden,
    table,
)
from vitrine.operators.skew import estimate_input_bytes
from vitrine.sinks import buckets
from vitrine.sinks.parquet_table import AppendTable, InsertOnlyTable

SCHEMA = "`Cat No` string, n bigint"
STORED = 90_000


def create_numbered_df(spark, *range_args):
    return spark.range(*range_args).selectExpr(
        "concat('No. ', id) AS `Cat No`", "id AS n", "id AS _row_order"
    )


def walk_plan(plan):
    yield plan
    name = plan.nodeName()
    subplans = (
        [plan.executedPlan()]
        if name == "AdaptiveSparkPlan"
        else [plan.plan()] if "QueryStage" in name else []
    )
    for child in [
        *subplans,
        *(plan.children().apply(n) for n in range(plan.children().size())),
    ]:
        yield from walk_plan(child)


def find_parquet_scans(df, below=""):
    """Return a collected DataFrame's Parquet scans under plan nodes whose name contains `below`."""
    roots = [
        node
        for node in walk_plan(df._jdf.queryExecution().executedPlan())
        if below in node.nodeName()
    ]
    return {
        scan.id(): scan
        for root in roots
        for scan in walk_plan(root)
        if "Scan parquet" in scan.nodeName()
    }.values()


@pytest.fixture(scope="module")
def register(spark, tmp_path_factory):
    sink = InsertOnlyTable(
        spark, str(tmp_path_factory.mktemp("it's a register")), "Cat No", SCHEMA
    )
    for start in range(3):
        sink.insert_new(create_numbered_df(spark, start, STORED, 3))
    return sink


@pytest.mark.parametrize("partitions", ["3", "40"])
def test_stored_keys_are_never_shuffled(spark, register, partitions):
    with overridden(
        spark, LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": partitions}
    ):
        new_df = register.absent(
            register.candidates(create_numbered_df(spark, STORED - 2000, STORED + 50))
        )
        assert sorted(row.n for row in new_df.collect()) == list(
            range(STORED, STORED + 50)
        )
    assert len(find_parquet_scans(new_df)) == 1 and not find_parquet_scans(
        new_df, below="ShuffleQueryStage"
    )


def test_small_batch_skips_most_stored_rows(spark, register, as_if_large):
    new_df = register.absent(
        table(
            spark, SCHEMA, [("No. 4711", 1), *((f"No. 50{n}x", 2) for n in range(200))]
        )
    )
    assert len(new_df.collect()) == 200
    [scan] = find_parquet_scans(new_df)
    assert 0 < scan.metrics().apply("numOutputRows").value() < STORED / 4
    assert scan.metrics().apply("numFiles").value() == 24


def test_single_key_lookup_prunes_to_one_bucket(spark, register, as_if_large):
    assert "SelectedBucketsCount: 1 out of 8" in get_final_plan(
        register.absent(table(spark, SCHEMA, [("new", 1)]))
    )


def test_bloom_filters_are_sized_per_file_and_catalog_stays_empty(spark, register):
    query = "SELECT bloom_filter_length / num_values FROM parquet_metadata(?) WHERE path_in_schema = 'Cat No'"
    bytes_per_key = duckdb.execute(query, [f"{register.name}/v*/*.parquet"]).fetchall()
    assert len(bytes_per_key) == 24 and all(1 < size < 20 for [size] in bytes_per_key)
    assert not [entry for entry in spark.catalog.listTables() if not entry.isTemporary]


def test_bucket_count_scales_with_table_size_and_unbucketed_versions_are_read(
    spark, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr(buckets, "GROWTH", 3)
    AppendTable(spark, str(tmp_path), SCHEMA).append(create_numbered_df(spark, 10))
    sink = InsertOnlyTable(spark, str(tmp_path), ["Cat No", "n"])
    assert sink.insert_new(create_numbered_df(spark, 20)).rows_inserted == 10
    monkeypatch.setattr(buckets, "BUCKET_BYTES", 100)
    assert [
        sink.insert_new(create_numbered_df(spark, end)).rows_inserted
        for end in (1500, 1600)
    ] == [1480, 100]

    bucket_ids = [
        {
            re.search(r"_(\d+)\.c", p.name)[1]
            for p in tmp_path.glob(f"v00000{n}/*.parquet")
        }
        for n in (2, 3)
    ]
    assert list(map(len, bucket_ids)) == [3, 9] and to_multiset(
        sink.read()
    ) == to_multiset(create_numbered_df(spark, 1600))


def test_bucket_count_is_estimated_from_shuffle_size(spark, register, monkeypatch):
    monkeypatch.setattr(
        buckets, "BUCKET_BYTES", estimate_input_bytes(register.read()) // 4
    )
    with overridden(spark, {"spark.sql.shuffle.partitions": "200"}):
        assert buckets.estimate_bucket_count(register.read()) == 64
