"""Tests for the physical plan properties that jobs rely on to scale to large inputs."""

import re

import pytest

from tests.support import get_physical_plan
from vitrine.datasets import COLLECTIONS, fossils, zoology
from vitrine.jobs import cleaning, holdings, intake, lookups, quality
from vitrine.plans.dataset import DatasetPlan
from vitrine.plans.spec import DatasetSpec
from vitrine.sources import deliveries
from vitrine.sources.tables import read_table, make_table_loader

ROW_WISE_JOBS = [
    cleaning.apply_recipe,
    cleaning.build_event_date,
    cleaning.clean_coordinates,
    cleaning.dynamic_properties,
    cleaning.normalize_timestamps,
    cleaning.split_collectors,
    cleaning.trim_token,
    intake.audit_export_files,
    intake.read_partial_exports,
    quality.decimal_coordinates,
    quality.invalid_event_dates,
]


@pytest.mark.parametrize("job", ROW_WISE_JOBS, ids=lambda job: job.__name__)
def test_row_wise_jobs_scan_once_without_shuffles_or_python_udfs(
    spark, small_data_dir, job
):
    plan = get_physical_plan(job(spark, small_data_dir))
    assert plan.count("FileScan") == 1
    assert not re.search("Exchange|Python", plan)


@pytest.mark.parametrize("spec", COLLECTIONS, ids=lambda spec: spec["dataset"])
def test_large_datasets_broadcast_only_hot_keys(
    spark, small_data_dir, as_if_large, spec
):
    dataset = DatasetPlan(
        spark, DatasetSpec.parse(spec), make_table_loader(spark, small_data_dir)
    )
    plans = get_physical_plan(dataset.occurrences()) + get_physical_plan(
        dataset.media()
    )
    assert set(re.findall(r"BroadcastHashJoin \[(\w+)", plans)) <= {"_key_hash"}
    assert not re.search("NestedLoop|Cartesian|Python|SinglePartition", plans)


@pytest.mark.parametrize("counted", [False, True])
def test_dataset_scan_pushes_down_filters_and_prunes_columns(
    spark, small_data_dir, capsys, counted
):
    dataset = DatasetPlan(
        spark,
        DatasetSpec.parse(zoology.FISH),
        make_table_loader(spark, small_data_dir),
        counted=counted,
    )
    dataset.occurrences().explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(source_file,fish)" in plan
    assert "life_stage" not in plan


def test_small_lookup_is_broadcast_in_outer_join(spark, small_data_dir):
    assert "SortMergeJoin" not in get_physical_plan(
        lookups.lookup_join_outer(spark, small_data_dir)
    )


def test_per_file_and_overall_sketches_share_one_scan(spark, small_data_dir):
    audit_df = holdings.approx_key_audit(spark, small_data_dir)
    audit_df.collect()
    assert (
        get_physical_plan(audit_df).partition("Initial Plan")[0].count("FileScan") == 1
    )


def test_status_filter_does_not_reparse_files(spark, small_data_dir):
    unpacked_df = deliveries.unpack_deliveries(
        read_table(spark, small_data_dir, "export_files"), {"Type": "type"}
    )
    filters = [
        line
        for line in get_physical_plan(
            deliveries.rejected_files(unpacked_df)
        ).splitlines()
        if " Filter " in line
    ]
    assert filters and not any("file_bytes" in line for line in filters)


def test_numbered_fossil_rows_share_one_shuffle_for_merge_and_deduplication(
    spark, small_data_dir
):
    spec = DatasetSpec.parse(fossils.ANIMAL_FOSSILS)
    plan = get_physical_plan(
        DatasetPlan(
            spark, spec, make_table_loader(spark, small_data_dir), counted=True
        ).occurrences()
    )
    first_key, *continuation_keys = re.findall(
        r"Exchange hashpartitioning\((\w+)", plan
    )
    assert first_key == "numberGroup" and set(continuation_keys) <= {
        "_block",
        "_parent",
        "_groupingexpression",
    }
