import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    LARGE_DATA_CONF,
    to_multiset,
    collect_ordered,
    with_read_counter,
    overridden,
    get_physical_plan,
    table,
)
from vitrine.columns import ROW_ORDER, MissingColumnError, data_columns
from vitrine.operators.lookups import (
    JOIN_TYPES,
    Lookup,
    drop_orphans,
    lookup_chain,
    lookup_join,
)
from vitrine.operators.skew import (
    balanced_join,
    find_hot_keys,
    prefilter_by_keys,
    ensure_parallelism,
)

RECORDS = [("a", "x", "1"), ("a", None, "2"), (None, None, "3"), ("b", "y", "4")] + [
    ("a", "x", "hot")
] * 9
LOOKUP = [("a", "x", "p"), ("a", "x", "p"), (None, None, "q"), ("c", None, "r")]


@pytest.mark.parametrize("large", [False, True])
@pytest.mark.parametrize("how", JOIN_TYPES)
def test_lookup_join_matches_pandas_merge(spark, request, how, large):
    if large:
        request.getfixturevalue("as_if_large")
    records_df = table(spark, "k string, mine string, note string", RECORDS)
    lookup_df = table(spark, "k string, theirs string, note string", LOOKUP)
    joined_df = lookup_join(records_df, lookup_df, ["k", "mine"], ["k", "theirs"], how)
    expected = pd.DataFrame(RECORDS, columns=data_columns(records_df)).merge(
        pd.DataFrame(LOOKUP, columns=data_columns(lookup_df)),
        how,
        left_on=["k", "mine"],
        right_on=["k", "theirs"],
    )
    assert data_columns(joined_df) == list(expected.columns)
    assert to_multiset(joined_df) == to_multiset(
        expected.astype(object).where(expected.notna(), None).values
    )


def test_joins_string_keys_to_numeric_keys(spark):
    joined_df = lookup_join(
        table(spark, "a string", ["7", "A1"]), table(spark, "b int", [7]), "a", "b"
    )
    assert collect_ordered(joined_df) == [("7", 7), ("A1", None)]


def test_one_to_many_matches_preserve_lookup_order(spark):
    lookup_df = table(spark, "k int, v string", [(1, "z"), (2, "y"), (1, "a")])
    assert collect_ordered(
        lookup_join(table(spark, "k int", [2, 1]), lookup_df, "k", "k"), "v"
    ) == ["y", "z", "a"]


def test_rejects_missing_join_key_and_unsupported_join_type(spark):
    df = table(spark, "k int", [])
    with pytest.raises(MissingColumnError):
        lookup_join(df, df, "k", "absent")
    with pytest.raises(ValueError, match="cross"):
        lookup_join(df, df, "k", "k", "cross")


def test_duplicate_parent_keys_do_not_duplicate_child_rows(spark):
    child_df = table(spark, "k int", [1, 1, 2, None])
    assert collect_ordered(
        drop_orphans(child_df, table(spark, "k int", [1, 1, None]), "k")
    ) == [1, 1]


@pytest.fixture
def skewed(spark):
    """Return a 300,000-row fact table with a third of its rows on key 0, and a lookup table covering every key."""
    fact_df = spark.range(300_000, numPartitions=32).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS k"
    )
    return fact_df, spark.range(300_000).selectExpr("id AS k", "-id AS v")


@pytest.mark.parametrize("clustered", [False, True])
def test_hot_key_is_distributed_across_partitions(spark, skewed, clustered):
    fact_df, lookup_df = skewed
    fact_df = fact_df.repartition("k") if clustered else fact_df
    with overridden(spark, LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": "32"}):
        assert len(find_hot_keys(fact_df, "k")) == 1
        joined_df = balanced_join(fact_df, lookup_df, "k").where("v = -k")
        partition_counts = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_counts) == 300_000
    assert max(partition_counts) < 30_000


def test_small_inputs_are_neither_sampled_nor_salted(skewed):
    assert "_salt" not in get_physical_plan(balanced_join(*skewed, "k"))


def test_repartitions_only_scans_with_too_few_splits(spark):
    df = spark.range(10**6, numPartitions=1).toDF(ROW_ORDER)
    if spark.sparkContext.defaultParallelism > 2:
        assert "Exchange" in get_physical_plan(ensure_parallelism(df, ROW_ORDER))
    assert "Exchange" not in get_physical_plan(
        ensure_parallelism(spark.range(10**12).toDF(ROW_ORDER), ROW_ORDER)
    )


def test_prefilters_existing_keys_at_scan_when_batch_is_too_large_to_broadcast(
    spark, as_if_large
):
    existing_df = spark.range(200_000)
    incoming_df = spark.range(199_000, 203_000)
    candidate_ids = {
        row.id for row in prefilter_by_keys(existing_df, incoming_df, ["id"]).collect()
    }
    assert set(range(199_000, 200_000)) <= candidate_ids and len(candidate_ids) < 1100


def test_lookup_chain_samples_input_once_and_salts_hot_key_introduced_by_lookup(
    spark, as_if_large
):
    records_df, read_counter = with_read_counter(
        spark.range(6000, numPartitions=4).toDF("entry")
    )
    lookups = [
        Lookup(
            spark.range(6000).selectExpr("id AS entry", "id + 1 AS filed"),
            "entry",
            "entry",
        ),
        Lookup(
            spark.range(1, 6001).selectExpr("id", "IF(id % 2 = 0, 0, id) AS name"),
            "filed",
            "id",
        ),
        Lookup(
            spark.range(6001).selectExpr("id AS name", "-id AS genus"), "name", "name"
        ),
    ]
    joined_df = lookup_chain(records_df, lookups)
    assert read_counter.value == 6000
    partition_counts = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count_if(F.expr("genus = -name")).alias("n"))
        .collect()
    )
    assert (
        sum(row.n for row in partition_counts) == 6000
        and max(row.n for row in partition_counts) < 2400
    )
    assert read_counter.value == 12_000


def test_lookup_chain_matches_sequential_joins_with_suffixed_keys_and_unmatched_lookup_rows(
    spark, as_if_large
):
    records_df = table(spark, "k string, mine string, note string", RECORDS)
    lookups = [
        Lookup(
            table(spark, "k string, theirs string, note string", LOOKUP),
            "k",
            "k",
            "outer",
        ),
        Lookup(
            table(spark, "code string, meaning int", [("p", 1), ("r", 2), (None, 3)]),
            "note_y",
            "code",
            "inner",
        ),
    ]
    assert to_multiset(lookup_chain(records_df, lookups)) == to_multiset(
        lookup_join(lookup_join(records_df, *lookups[0]), *lookups[1])
    )
