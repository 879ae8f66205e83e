"""Data quality reports on the raw records, for curators to act on before publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.columns import ROW_ORDER, computed_once
from vitrine.datasets.herbarium import LATITUDE_PARTS, LONGITUDE_PARTS
from vitrine.functions import vocabulary
from vitrine.functions.coordinates import distance_km
from vitrine.functions.dates import parse_utc
from vitrine.functions.text import clean, is_non_empty, tidy, nullify_markers
from vitrine.operators import audit, cleaning
from vitrine.operators.cleaning import select_clean
from vitrine.operators.date_guessing import guess_dates
from vitrine.operators.filters import drop_blank
from vitrine.operators.groups import lower_medians, sorted_lists
from vitrine.operators.ordering import keep_first
from vitrine.operators.projection import union_with_source
from vitrine.operators.skew import balanced_join
from vitrine.sources.tables import read_table
from vitrine.storage import materialize

_DATE_PARTS = {"year": "startar", "month": "startmanad", "day": "startdag"}


def decimal_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each sheet's degrees, minutes and seconds to decimal degrees, with a parse status."""
    sheets = cleaning.parse_coordinates(
        read_table(spark, data_dir, "herbarium_sheets"), LATITUDE_PARTS, LONGITUDE_PARTS
    )
    return sheets.select("row_id", "decimalLatitude", "decimalLongitude", "status")


def coordinate_outliers(
    spark: SparkSession,
    data_dir: str,
    farther_than_km: float = 500,
    smallest_group: int = 5,
) -> DataFrame:
    """Flag sheets far from their province's median coordinates, e.g. in the wrong hemisphere."""
    sheets = cleaning.parse_coordinates(
        read_table(spark, data_dir, "herbarium_sheets"), LATITUDE_PARTS, LONGITUDE_PARTS
    )
    region_keys = ["country", "province"]
    coordinate_cols = ["decimalLatitude", "decimalLongitude"]
    georeferenced = sheets.filter("status = 'ok'").withColumns(
        {name: F.lower(clean(name)) for name in region_keys}
    )
    points = materialize(
        georeferenced.select("row_id", *region_keys, *coordinate_cols), "points"
    ).dropna()

    median_cols = ["centre_latitude", "centre_longitude"]
    medians = lower_medians(points, region_keys, coordinate_cols).toDF(
        *region_keys, *median_cols, "n_rows"
    )
    with_medians = balanced_join(
        points, medians.filter(F.col("n_rows") >= smallest_group), region_keys
    )
    distance = distance_km(*map(F.col, coordinate_cols + median_cols)).alias(
        "distance_km"
    )
    return with_medians.select("row_id", *region_keys, *median_cols, distance).filter(
        F.col("distance_km") > farther_than_km
    )


def invalid_event_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event dates that are malformed, impossible, or later than the record's creation date."""
    sheets = read_table(spark, data_dir, "herbarium_sheets")
    date_parts = select_clean(
        sheets, "row_id", "skapad", catalogNumber="herbarium_number", **_DATE_PARTS
    )
    with_event_date = cleaning.build_date(date_parts, *_DATE_PARTS, into="eventDate")

    date = F.col("eventDate")
    start_date = date.try_cast("date")
    issue = (
        F.when(date == "", None)
        .when(~date.rlike(r"\A\d{4}(?:-\d\d){0,2}\z"), "malformed")
        .when(
            date.startswith("0000") | date.contains("-00") | start_date.isNull(),
            "impossible",
        )
        .when(start_date > parse_utc(F.col("skapad")).cast("date"), "after_entry")
    )
    validated = with_event_date.select(
        "row_id", "catalogNumber", "eventDate", issue.alias("issue")
    )
    return computed_once(validated, "issue").dropna(subset="issue")


def guess_free_form_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a date for each sheet creation or update timestamp that matches no known format."""
    sheets = read_table(spark, data_dir, "herbarium_sheets")
    timestamps = sheets.unpivot(
        ["row_id", "source_file"],
        ["skapad", "uppdaterat"],
        "column_name",
        "typed_value",
    )
    inferred_dates = guess_dates(timestamps, "typed_value", habits_by="source_file")
    return inferred_dates.filter(clean("typed_value").isNotNull()).drop("source_file")


def interpret_label_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse event dates transcribed from labels, such as `12/5 -45`, `12.V.1945` or `ca. maj 1945`.

    Day/month order is inferred per source file.
    """
    labels = read_table(spark, data_dir, "label_dates").drop(ROW_ORDER)
    return guess_dates(
        labels.filter(clean("label_date").isNotNull()),
        "label_date",
        "source_file",
        every_text=True,
    )


def vocabulary_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the vocabulary mapping, row count and match score of each raw sex and life stage value."""
    specimens = read_table(spark, data_dir, "zoology_specimens")

    def build_mappings(field: str, terms: vocabulary.Vocabulary) -> DataFrame:
        value = F.col("typed_value")
        match = F.col("match")
        value_counts = specimens.groupBy(
            vocabulary.spelling(F.col(field)).alias("typed_value")
        ).count()
        match_type = F.when(value == match.key, "exact").when(
            match.score > terms.score_above, "fuzzy"
        )
        return (
            value_counts.filter(value != "")
            .withColumn("match", vocabulary.best_match(value, terms))
            .select(
                value,
                F.col("count").alias("n_rows"),
                match.key.alias("best_key"),
                match.score.alias("score"),
                vocabulary.resolve_label(match, terms).alias("standard_value"),
                match_type.otherwise("unmatched").alias("match_type"),
            )
        )

    vocabularies = {"sex": vocabulary.SEX, "life_stage": vocabulary.LIFE_STAGE}
    return union_with_source(
        {field: build_mappings(field, terms) for field, terms in vocabularies.items()},
        "field_name",
    )


def duplicate_record_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate zoology catalog numbers and conflicting fields, before deduplication keeps the first row."""
    compared_cols = ["scientific_name", "recorded_by", "locality", "date_identified"]
    specimens = select_clean(
        read_table(spark, data_dir, "zoology_specimens"),
        "row_id",
        "source_file",
        catalogNumber="catalog_number",
        **dict(zip(compared_cols, compared_cols)),
    )
    return audit.find_conflicting_duplicates(
        specimens.dropna(subset="catalogNumber"),
        ["source_file", "catalogNumber"],
        compared_cols,
        stamp="row_id",
    )


def duplicate_gatherings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sheets with the same collector, field number and date, and count their distinct taxa."""
    sheets = select_clean(
        read_table(spark, data_dir, "herbarium_sheets"),
        ROW_ORDER,
        "art_id",
        number="herbarium_number",
        collector="collector",
        fieldNumber="insamlingsnummer",
        **_DATE_PARTS,
    )
    event_keys = ["collector", "fieldNumber", "eventDate"]
    sheet_events = (
        cleaning.build_date(
            keep_first(sheets.dropna(subset="number"), "number"),
            *_DATE_PARTS,
            into="eventDate",
        )
        .transform(computed_once, "eventDate")
        .filter(
            "collector IS NOT NULL AND eventDate <> '' AND fieldNumber RLIKE '[0-9]'"
        )
        .withColumns({name: F.lower(name) for name in ("collector", "fieldNumber")})
        .select(*event_keys, "number", "art_id")
        .transform(materialize, "gatherings")
    )
    shared_events = (
        sheet_events.groupBy(event_keys)
        .agg(F.count("*").alias("n_sheets"), F.count_distinct("art_id").alias("n_taxa"))
        .filter("n_sheets > 1")
    )
    return sorted_lists(
        balanced_join(sheet_events, shared_events, event_keys),
        shared_events.columns,
        "number",
        "catalog_numbers",
    )


def orphan_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """List herbarium images that match no sheet, suggesting a catalog number if only case or whitespace differs."""
    sheets = read_table(spark, data_dir, "herbarium_sheets").select(
        F.col("herbarium_number").alias("number")
    )
    catalog_numbers = drop_blank(
        cleaning.tidy_text(cleaning.null_markers(sheets)), "number"
    ).distinct()
    normalized_lookup = catalog_numbers.groupBy(F.lower("number").alias("loose")).agg(
        F.min("number").alias("suggested_number")
    )

    output_cols = ["row_id", "herbarienummer", "webb_file_ref_large"]
    images = read_table(spark, data_dir, "herbarium_images")
    images = images.select(
        *output_cols, nullify_markers("herbarienummer").alias("number")
    )
    orphans = balanced_join(images, catalog_numbers, "number", "anti").withColumn(
        "loose", F.lower(tidy("number"))
    )
    reason = (
        F.when(~is_non_empty(F.col("loose")), "no_number")
        .when(F.col("suggested_number").isNotNull(), "near_match")
        .otherwise("no_sheet")
    )
    with_suggestions = balanced_join(orphans, normalized_lookup, "loose", "left")
    return with_suggestions.select(
        *output_cols, reason.alias("reason"), "suggested_number"
    )


def shared_image_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find image files linked to multiple sheets, and list the links lost when deduplicating by file."""
    images = read_table(spark, data_dir, "herbarium_images")
    image_links = (
        select_clean(
            images, "row_id", file_ref="webb_file_ref_large", number="herbarienummer"
        )
        .dropna()
        .groupBy("file_ref", "number")
        .agg(F.count("*").alias("repeats"), F.min("row_id").alias("first_row"))
    )
    conflicts = (
        image_links.groupBy("file_ref")
        .agg(
            F.sum("repeats").alias("n_rows"),
            F.count("*").alias("n_numbers"),
            F.min_by("number", "first_row").alias("kept_number"),
        )
        .filter("n_numbers > 1")
    )
    dropped_links = balanced_join(image_links, conflicts, "file_ref").filter(
        "number <> kept_number"
    )
    return sorted_lists(dropped_links, conflicts.columns, "number", "lost_numbers")


def diff_sheet_exports(old: DataFrame, new: DataFrame) -> DataFrame:
    """List the sheets to insert, delete or update between two exports with one row per `catalogNumber`.

    An insert-only load would miss the deletes and updates. Extra whitespace does not count as a change.
    """
    text_cols = {name: name for name in ("collector", "country", "locality")}
    old, new = (
        select_clean(df, "catalogNumber", "row_id", "art_id", **text_cols)
        for df in (old, new)
    )
    return audit.compare_exports(
        old, new, "catalogNumber", ["art_id", *text_cols], stamp="row_id"
    )
