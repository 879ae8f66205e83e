import random
from itertools import accumulate

import pytest

from tests.support import to_multiset, collect_ordered, get_physical_plan, table
from vitrine.columns import ROW_ORDER, MissingColumnError
from vitrine.operators.audit import audit_keys
from vitrine.operators.cleaning import split_rows
from vitrine.operators.ordering import (
    merge_continuation_rows,
    forward_fill,
    keep_first,
    with_order,
)
from vitrine.plans.steps import pal_fix_synonyms


def create_shuffled_df(spark, schema, rows, num_partitions):
    """Create a shuffled DataFrame whose row positions mix dense and sparse values across the 64-bit range."""
    rng = random.Random(num_partitions)
    positions = {-(2**63), 2**63 - 1}
    while len(positions) < len(rows):
        positions.add(rng.randrange(-(2**63), 2**63) >> rng.choice([0, 20, 44, 56]))
    positioned_rows = [
        (position, *row) for position, row in zip(sorted(positions), rows)
    ]
    shuffled_df = table(
        spark,
        f"spot bigint, {schema}",
        rng.sample(positioned_rows, len(positioned_rows)),
    )
    return with_order(shuffled_df, "spot").drop("spot").repartition(num_partitions)


def test_keep_first_preserves_whole_rows_and_groups_null_keys(spark):
    df = table(
        spark, "k string, v int", [("k", None), (None, 2), ("k", 3), (None, 4)]
    ).repartition(3)
    deduped_df = keep_first(df, "k")
    assert (
        collect_ordered(deduped_df)
        == collect_ordered(keep_first(deduped_df, "k"))
        == [("k", None), (None, 2)]
    )
    assert "row_number(), 1, Partial" in get_physical_plan(deduped_df)


def test_keep_first_requires_key_and_row_order(spark):
    df = table(spark, "k string", [])
    with pytest.raises(ValueError, match="key"):
        keep_first(df, None)
    with pytest.raises(MissingColumnError):
        keep_first(df, "absent")
    with pytest.raises(ValueError, match="order"):
        keep_first(df.drop(ROW_ORDER), "k")


def test_keep_first_returns_first_token_of_split_row(spark):
    tokens_df = split_rows(
        table(spark, "k int, c string", [(1, "z/a/m"), (1, "b")]), "c", "/"
    )
    assert collect_ordered(keep_first(tokens_df.repartition(4), "k")) == [(1, "z")]


def test_forward_fill_propagates_empty_strings_and_keeps_leading_nulls(spark):
    df = table(spark, "c string", [None, "a", None, "", None])
    assert collect_ordered(forward_fill(df, "c")) == [None, "a", "a", "", ""]


@pytest.mark.parametrize("partitions", [1, 7])
def test_forward_fill_spans_any_gap_without_global_window(spark, partitions):
    rng = random.Random(1)
    values = [number if rng.random() < 0.02 else None for number in range(3000)]
    filled_df = forward_fill(
        create_shuffled_df(spark, "c int", [(value,) for value in values], partitions),
        "c",
    )
    assert collect_ordered(filled_df) == list(
        accumulate(values, lambda acc, x: acc if x is None else x)
    )
    assert "SinglePartition, ENSURE_REQUIREMENTS" not in get_physical_plan(filled_df)


@pytest.mark.parametrize("partitions", [1, 7])
def test_merge_preserves_row_order_across_blocks(spark, partitions):
    keys = {5: "b", 900: "a", 1500: "b"}
    rows = [(keys.get(n), n if n > 1600 else None, str(n)) for n in range(2000)]
    source_df = create_shuffled_df(
        spark, "k string, late int, note string", rows, partitions
    )
    notes = ",".join(map(str, range(900, 1500))), ",".join(
        map(str, [*range(5, 900), *range(1500, 2000)])
    )
    assert collect_ordered(
        merge_continuation_rows(source_df, "k", {"note": ","}, "n")
    ) == [
        ("a", None, notes[0], 600),
        ("b", 1601, notes[1], 1395),
    ]


def test_fix_synonyms_keeps_empty_remarks_and_merges_values_across_rows(spark):
    df = table(
        spark,
        "other int, catalogNumber string, `Species name` string, Author string",
        [
            (0, None, "lost", None),
            (None, "1", "Aus", "L."),
            (2, None, None, "Mill."),
            (3, "2", None, None),
            (4, None, "Bus", None),
        ],
    )
    assert collect_ordered(pal_fix_synonyms(df)) == [
        ("1", 2, "Aus", "L.", "Aus, L. | Mill."),
        ("2", 3, "", "", " | Bus"),
    ]


def test_audit_counts_null_keys_as_duplicates(spark):
    assert to_multiset(audit_keys(table(spark, "k string", ["k", "k", None]), "k")) == [
        (3, 1, 2, 2)
    ]


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame with three keys, one of them hot, and the sorted values for each key."""
    rng = random.Random(3)
    groups = {
        "hot": rng.sample(range(10**6), 2000),
        "even": [4, 1, 3, 2],
        "single": [7],
    }
    rows = [
        (key, value, None if value % 3 else str(value))
        for key, values in groups.items()
        for value in values
    ]
    return table(spark, "k string, v int, note string", rows), {
        key: sorted(values) for key, values in groups.items()
    }


def test_merge_handles_record_spanning_entire_blocks(spark):
    df = with_order(
        spark.range(400_000).selectExpr(
            "id", "IF(id = 0, 'k', NULL) AS k", "'name' AS note"
        ),
        "id",
    )
    [record] = merge_continuation_rows(df, "k", {"note": ","}, "n").collect()
    assert record.n == 400_000 and record.note == ",".join(["name"] * 400_000)


@pytest.mark.parametrize("large", [False, True])
def test_merge_matches_sequential_result_for_recurring_and_hot_keys(
    spark, request, large
):
    if large:
        request.getfixturevalue("as_if_large")
    rng = random.Random(4)
    expected = {}
    current_key = "open"
    keys = [None] * 4 + ["hot"] * 6 + ["hot ", "a", " a", "b"]
    rows = [
        (rng.choice(keys), rng.choice([n, *[None] * 9]), rng.choice([str(n), None]))
        for n in range(400)
    ]
    rows.insert(0, (None, None, "leading"))
    for row_key, value, note in rows:
        current_key = row_key or current_key
        first_value, notes, count = expected.get(current_key, (None, [], 0))
        expected[current_key] = (
            value if first_value is None else first_value,
            notes + [note] * bool(note),
            count + 1,
        )

    source_df = create_shuffled_df(spark, "k string, v int, note string", rows, 3)
    merged = merge_continuation_rows(
        source_df, "k", {"note": ","}, "n", open_key="open", key_group="alike"
    ).collect()
    assert {row.k: (row.v, row.note.split(","), row.n) for row in merged} == expected
    assert (
        len({(row.k.strip(), row.alike) for row in merged})
        == len({row.alike for row in merged})
        == 4
    )
