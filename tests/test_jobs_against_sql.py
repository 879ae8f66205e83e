"""Check that every job expressible in SQL returns exactly the result of its reference query."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from tests.support import assert_matches_sql, treated_as_large
from vitrine.jobs import (
    cleaning,
    cleaning_sql,
    holdings,
    holdings_sql,
    loading,
    loading_sql,
    lookups,
    lookups_sql,
    maps,
    maps_sql,
    names,
    names_sql,
    publishing,
    publishing_sql,
    quality,
    quality_sql,
    streams,
    streams_sql,
)

EXPECTED = {
    cleaning.build_event_date: cleaning_sql.EVENT_DATES,
    cleaning.normalize_timestamps: cleaning_sql.EDIT_TIMES,
    cleaning.trim_token: cleaning_sql.TRIMMED_VALUES,
    cleaning.standardize_sex: cleaning_sql.SEX_LABELS,
    cleaning.standardize_life_stage: cleaning_sql.LIFE_STAGE_LABELS,
    cleaning.merge_similar_columns: cleaning_sql.MERGED_LOCALITIES,
    cleaning.clean_coordinates: cleaning_sql.CLEAN_COORDINATES,
    cleaning.dynamic_properties: cleaning_sql.PACKED_PROPERTIES,
    cleaning.split_collectors: cleaning_sql.COLLECTOR_NAMES,
    cleaning.repair_place_columns: cleaning_sql.REPAIRED_PLACES,
    cleaning.filter_by_pattern: cleaning_sql.SHEETS_WITH_DIRECTIONS,
    cleaning.keep_first_per_key: cleaning_sql.VOUCHER_SHEETS,
    cleaning.forward_fill: cleaning_sql.FILLED_NUMBERS,
    cleaning.collapse_synonyms: cleaning_sql.MERGED_FOSSILS,
    cleaning.apply_recipe: cleaning_sql.RECIPE_IMAGES,
    cleaning.custom_step: cleaning_sql.WITHHELD_LOCALITIES,
    cleaning.step_row_counts: cleaning_sql.ROWS_PER_STEP,
    lookups.lookup_join_inner: lookups_sql.SHEETS_WITH_TAXA,
    lookups.lookup_join_right: lookups_sql.ENTRIES_WITH_SPECIMENS,
    lookups.lookup_join_outer: lookups_sql.CATALOGUE_AND_NAMES,
    lookups.lookup_join_composite: lookups_sql.LABELS_IN_CHECKLIST,
    lookups.lookup_match_audit: lookups_sql.LOOKUP_OUTCOMES,
    publishing.publish_algae: publishing_sql.ALGAE,
    publishing.publish_fungi: publishing_sql.FUNGI,
    publishing.publish_mosses: publishing_sql.MOSSES,
    publishing.publish_vascular_plants: publishing_sql.VASCULAR_PLANTS,
    publishing.publish_pollen: publishing_sql.POLLEN,
    publishing.publish_plant_fossils: publishing_sql.PLANT_FOSSILS,
    publishing.publish_animal_fossils: publishing_sql.ANIMAL_FOSSILS,
    publishing.publish_fish: publishing_sql.FISH,
    publishing.publish_herptiles: publishing_sql.HERPTILES,
    publishing.publish_invertebrates: publishing_sql.INVERTEBRATES,
    publishing.publish_invertebrate_types: publishing_sql.INVERTEBRATE_TYPES,
    publishing.publish_birds: publishing_sql.BIRDS,
    publishing.publish_mammals: publishing_sql.MAMMALS,
    publishing.publish_cryptogam_media: publishing_sql.CRYPTOGAM_MEDIA,
    publishing.publish_herbarium_media: publishing_sql.HERBARIUM_MEDIA,
    publishing.publish_fossil_media: publishing_sql.FOSSIL_MEDIA,
    publishing.publish_zoology_media: publishing_sql.ZOOLOGY_MEDIA,
    publishing.publish_all_datasets: publishing_sql.DATASET_COUNTS,
    publishing.publish_without_media: publishing_sql.OUTPUTS_WITHOUT_MEDIA,
    publishing.export_archive: publishing_sql.ARCHIVED_RECORDS,
    publishing.publication_run_report: publishing_sql.ROWS_PER_PUBLISHING_STEP,
    publishing.publish_all_or_nothing: publishing_sql.RECOVERED_FISH,
    maps.species_occurrence_grid: maps_sql.SPECIMENS_PER_GRID_CELL,
    publishing.occurrence_index: publishing_sql.MUSEUM_INDEX,
    publishing.published_term_audit: publishing_sql.TERM_VIOLATIONS,
    publishing.publishable_specimens: publishing_sql.PUBLISHABLE_SPECIMENS,
    publishing.trace_source_rows: publishing_sql.ROW_OUTCOMES,
    loading.write_delimited: loading_sql.WRITTEN_FIELDS,
    loading.load_new_keys: loading_sql.SHEET_REGISTER,
    loading.load_new_keys_into_database: loading_sql.SHEET_REGISTER,
    loading.resume_interrupted_load: loading_sql.IMAGE_REGISTER,
    loading.upsert_latest_version: loading_sql.LATEST_SHEETS,
    quality.decimal_coordinates: quality_sql.DECIMAL_POSITIONS,
    quality.coordinate_outliers: quality_sql.COORDINATE_OUTLIERS,
    quality.invalid_event_dates: quality_sql.DATE_ISSUES,
    quality.vocabulary_review: quality_sql.VOCABULARY_MAPPINGS,
    quality.duplicate_record_conflicts: quality_sql.CONFLICTING_DUPLICATES,
    quality.duplicate_gatherings: quality_sql.SHARED_COLLECTING_EVENTS,
    quality.orphan_media: quality_sql.ORPHAN_IMAGES,
    quality.shared_image_conflicts: quality_sql.CONFLICTING_FILE_REFS,
    holdings.holdings_summary: holdings_sql.HOLDINGS_BY_TAXON,
    holdings.digitization_progress: holdings_sql.MONTHLY_PROGRESS,
    holdings.key_audit: holdings_sql.KEY_COUNTS,
    holdings.catalogue_number_gaps: holdings_sql.NUMBER_GAPS,
    holdings.field_completeness: holdings_sql.FIELD_PROFILE,
    names.determination_history: names_sql.DETERMINATIONS,
    names.resolve_accepted_names: names_sql.ACCEPTED_NAMES,
    names.fossil_synonym_groups: names_sql.SYNONYM_GROUPS,
    streams.stream_publish_sheets: publishing_sql.ROUTED_SHEETS,
    streams.stream_new_keys: streams_sql.FIRST_SEEN_ANIMALS,
    streams.stream_media_match: streams_sql.RELEASED_IMAGES,
    streams.stream_collapse_synonyms: streams_sql.ASSEMBLED_FOSSILS,
    streams.stream_monthly_entries: streams_sql.MONTHLY_ENTRIES,
}


@pytest.fixture(scope="module", params=["data_dir", "odd_data_dir", "empty_data_dir"])
def comparisons(request, spark):
    """Run the selected comparisons for one dataset in a thread pool, since they spend most of their time waiting.

    The dataset with edge cases and skew is run through the large-data code paths.
    """
    folder = request.getfixturevalue(request.param)
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    jobs = [
        params["job"]
        for params in selected_params
        if params["comparisons"] == request.param
    ]

    def compare(job):
        assert_matches_sql(job(spark, folder), EXPECTED[job], folder)

    conf_context = (
        treated_as_large(spark) if request.param == "odd_data_dir" else nullcontext()
    )
    with conf_context, ThreadPoolExecutor(4) as pool:
        yield {job: pool.submit(compare, job) for job in jobs}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(comparisons, job):
    comparisons[job].result()
