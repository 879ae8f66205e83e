"""Tests for the row counts a publish run reports and the number of source scans they require."""

import copy
from dataclasses import astuple

import pytest
from pyspark.sql import functions as F

from tests.support import to_multiset, with_read_counter, table
from vitrine import Recipe, publish, register_step, step
from vitrine.datasets import COLLECTIONS
from vitrine.operators.counting import RowCounter
from vitrine.plans.dataset import DatasetPlan
from vitrine.plans.lineage import trace_rows
from vitrine.plans.sharing import SharedSources
from vitrine.plans.spec import DatasetSpec
from vitrine.sources.tables import make_table_loader
from vitrine.storage import ScratchSpace

NUMBERS = ["1", " 1", "2", "x3", "", None]


def pins(name, *steps, **constants):
    defaults = {"institutionCode": "EXM", "collectionCode": name} | constants
    base_steps = [
        step("clean_whitespace"),
        step("drop_empty_rows", column_to_check="catalogNumber"),
    ]
    return {
        "dataset": name,
        "occurrence": {
            "extract": {"table": "pins"},
            "mapping": {"pin": "catalogNumber"},
            "defaults": defaults,
            "transformations": [*base_steps, *steps, step("generate_occ_id_triplet")],
            "load": {"write_to_file": True, "targetFilePath": name},
        },
    }


def counts(publication, output="occurrence"):
    return list(map(astuple, publication.outputs[output].steps))


def test_publish_reports_row_counts_for_files_steps_joins_and_archive(spark, spec, out):
    [result] = publish(spark, [spec], output_root=str(out))
    assert counts(result) == [
        ("read", 4, 4),
        ("drop_empty_rows", 4, 3),
        ("drop_duplicate_rows", 3, 2),
        ("join_species", 2, 2),
    ]
    assert counts(result, "multimedia") == [
        ("read", 3, 3),
        ("drop_orphans", 3, 2),
        ("archive", 2, 1),
    ]
    counts_by_file = {
        path.rpartition("/")[2]: n
        for files in result.rows_per_file.values()
        for path, n in files.items()
    }
    assert counts_by_file == {
        "drawers_1.csv": 2,
        "drawers_2.csv": 2,
        "species.csv": 1,
        "pictures.csv": 3,
    }


def test_datasets_with_different_constants_read_and_count_shared_source_in_one_pass(
    spark, out
):
    source_df, rows_read = with_read_counter(table(spark, "pin string", NUMBERS))
    deduplicate = step("drop_duplicate_rows", key="catalogNumber")
    drop_matched = step(
        "drop_matched_string", column_to_check="catalogNumber", string_to_match="x"
    )
    specs = [pins("a"), pins("b", deduplicate), pins("c", deduplicate, drop_matched)]
    results = publish(
        spark, specs, tables={"pins": source_df}.get, output_root=str(out)
    )

    assert rows_read.value == len(NUMBERS)
    assert [[rows_out for *_, rows_out in counts(result)] for result in results] == [
        [6, 4],
        [6, 4, 3],
        [6, 4, 3, 2],
    ]
    assert to_multiset(spark.read.csv(str(out / "c"), header=True)) == [
        (f"EXM:c:{n}", n, "EXM", "c") for n in "12"
    ]


@pytest.mark.parametrize(
    ("steps", "constants"),
    [
        ([], {"note": " untidy  text "}),
        ([], {"catalogNumber": "overwritten"}),
        ([step("addprefix", target_column="collectionCode", prefix="in ")], {}),
        (
            [step("move_values", source="catalogNumber", target="added", values=["2"])],
            {},
        ),
    ],
)
def test_deferring_constants_does_not_change_results(spark, steps, constants):
    spec = DatasetSpec.parse(pins("a", *steps, **constants))
    plan = DatasetPlan(spark, spec, {"pins": table(spark, "pin string", NUMBERS)}.get)
    reordered_df = plan.cleaned("occurrence")
    expected_df = plan.stages("occurrence")[-1]
    assert reordered_df.columns == expected_df.columns and to_multiset(
        reordered_df
    ) == to_multiset(expected_df)


def test_collections_reuse_shared_exports_and_lookups(spark, small_data_dir):
    specs = list(map(DatasetSpec.parse, copy.deepcopy(COLLECTIONS[:5])))
    load_table = make_table_loader(spark, small_data_dir)
    loaded_tables = []
    with ScratchSpace(spark, "test") as scratch:
        shared_sources = SharedSources(specs, scratch)
        for spec in specs:
            plan = DatasetPlan(
                spark,
                spec,
                lambda name: loaded_tables.append(name) or load_table(name),
                shared_sources,
            )
            source_paths = [
                path for path in plan.media().inputFiles() if small_data_dir in path
            ]
            assert all("cryptogam_specimens" in path for path in source_paths)
    assert [name for name in set(loaded_tables) if loaded_tables.count(name) > 1] == [
        "cryptogam_specimens"
    ]


def test_recipe_row_counts_are_computed_in_one_pass(spark):
    source_df, rows_read = with_read_counter(table(spark, "pin string", NUMBERS))
    report_df = Recipe.parse(
        pins("a", step("drop_duplicate_rows", key="catalogNumber"))["occurrence"]
    ).row_counts(source_df)
    assert [row[2:] for row in to_multiset(report_df)] == [
        (6, 6, 0),
        (6, 6, 0),
        (6, 4, 2),
        (4, 3, 1),
        (3, 3, 0),
    ]
    assert rows_read.value == len(NUMBERS)


def test_rerun_tasks_are_logged_and_not_double_counted(spark, caplog):
    counter = RowCounter("read", spark.range(1000, numPartitions=4))
    # A global sort runs upstream tasks twice, because it first samples the keys for range partitioning.
    counter.rows.orderBy(F.desc("id")).write.format("noop").mode("append").save()
    assert counter.total == 1000 and "4 tasks of the step read ran twice" in caplog.text


def test_step_pruned_by_optimizer_is_still_counted(spark):
    counter = RowCounter("read", spark.range(7))
    assert counter.rows.join(spark.range(3).filter("false"), "id").collect() == []
    assert counter.total == 7


def test_custom_step_with_limit_does_not_truncate_upstream_counts(spark, out):
    @register_step()
    def first_two(df):
        return df.limit(2)

    source_df = spark.range(5000, numPartitions=1).selectExpr("string(id) AS pin")
    [result] = publish(
        spark,
        [pins("a", step("first_two"))],
        tables={"pins": source_df}.get,
        output_root=str(out),
    )
    assert counts(result) == [
        ("read", 5000, 5000),
        ("drop_empty_rows", 5000, 5000),
        ("first_two", 5000, 2),
    ]


def test_lineage_scans_source_once_each_for_input_duplicates_and_output(
    spark, as_if_large
):
    source_df, rows_read = with_read_counter(
        table(spark, "n long, pin string", [(n, str(n // 2)) for n in range(100)])
    )
    spec = DatasetSpec.parse(
        pins("moths", step("drop_duplicate_rows", key="catalogNumber"))
    )
    lineage_df = trace_rows(
        DatasetPlan(spark, spec, lambda name: source_df), "n"
    ).select("n", "outcome", "kept")
    assert to_multiset(lineage_df) == [
        (n, "repeat" if n % 2 else "published", n - n % 2) for n in range(100)
    ]
    assert rows_read.value == 3 * 100
