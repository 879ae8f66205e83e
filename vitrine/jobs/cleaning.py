"""Jobs that apply a single cleaning rule or a short recipe to a raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.columns import ROW_ORDER, assign_columns, col, require_columns
from vitrine.datasets import common, cryptogams, herbarium
from vitrine.functions.text import is_non_empty
from vitrine.operators import cleaning, filters, ordering
from vitrine.operators.projection import rename_columns
from vitrine.operators.skew import ensure_parallelism
from vitrine.plans import steps
from vitrine.plans.recipe import Recipe, step
from vitrine.plans.registry import register_step
from vitrine.sinks.transaction import replace_parquet
from vitrine.sources.tables import read_table
from vitrine.storage import resolve_output_folder

# Regex for the delimiters between collector names.
COLLECTOR_SEPARATORS = ";| & | et "


def build_event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a full or partial ISO collection date for each herbarium sheet."""
    sheets = read_table(spark, data_dir, "herbarium_sheets")
    with_event_date = cleaning.build_date(
        sheets, "startar", "startmanad", "startdag", into="eventDate"
    )
    return with_event_date.select("row_id", "eventDate")


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each sheet's modification timestamp to one UTC format, preserving unparseable values."""
    sheets = cleaning.normalize_timestamps(
        read_table(spark, data_dir, "herbarium_sheets"), "uppdaterat"
    )
    return sheets.selectExpr("row_id", "uppdaterat AS modified")


def trim_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing colons, dashes and placeholder zeros from zoology location and date columns."""
    specimens = read_table(spark, data_dir, "zoology_specimens").selectExpr(
        "row_id",
        "water_body AS waterBody",
        "coll_month AS month",
        "date_identified AS dateIdentified",
        "created_date AS modified",
    )
    tokens_by_column = {
        "waterBody": [":"],
        "month": ["00"],
        "dateIdentified": ["-"],
        "modified": ["00", "-"],
    }
    for column, tokens in tokens_by_column.items():
        for token in tokens:
            specimens = cleaning.trim_token(specimens, column, token)
    return specimens


def standardize_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a standardized label alongside each zoology specimen's free-text sex value."""
    specimens = read_table(spark, data_dir, "zoology_specimens")
    return steps.clean_column_sex(specimens.select("row_id", "sex"))


def standardize_life_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each zoology specimen's free-text life stage with a standardized label."""
    specimens = read_table(spark, data_dir, "zoology_specimens")
    return steps.clean_column_lifestage(
        specimens.selectExpr("row_id", "life_stage AS lifeStage")
    )


def merge_similar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each zoology specimen's locality and verbatim locality, omitting near-duplicate text."""
    specimens = read_table(spark, data_dir, "zoology_specimens").select(
        "row_id", "locality", "verbatim_locality"
    )
    merged = cleaning.merge_similar(
        specimens, "locality", "verbatim_locality", into="merged_locality"
    )
    return merged.select("row_id", "merged_locality")


def clean_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove empty minute and second marks from cryptogam coordinate strings."""
    specimens = read_table(spark, data_dir, "cryptogam_specimens")
    return steps.update_coordinates(specimens, "webbkoordinat").select(
        "row_id", "verbatimCoordinates"
    )


def dynamic_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the zoology columns that have no Darwin Core term into one JSON column."""
    column_mapping = {
        "expedition_name": "expeditionName",
        "end_day": "endDay",
        "end_month": "endMonth",
        "end_year": "endYear",
        "preservation": "preservation",
        "synonyms": "synonyms",
        "station_number": "stationNumber",
        # No export has this column so far, so it is ignored.
        "vessel": "vessel",
    }
    specimens = rename_columns(
        read_table(spark, data_dir, "zoology_specimens"), column_mapping
    )
    return steps.create_dynamicproperties(specimens, column_mapping.values()).select(
        "row_id", "dynamicProperties"
    )


def split_collectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each sheet's collector list into one row per name."""
    collectors = read_table(spark, data_dir, "herbarium_sheets").select(
        "row_id", "collector"
    )
    exploded = cleaning.split_rows(
        collectors, "collector", COLLECTOR_SEPARATORS, number="token_no"
    )
    return exploded.selectExpr("row_id", "token_no", "collector AS collector_name")


def repair_place_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move misplaced zoology location values to the correct columns and standardize unknown locations."""
    return (
        read_table(spark, data_dir, "zoology_specimens")
        .transform(cleaning.move_values, "water_body", "continent", steps.OCEANS)
        .transform(
            cleaning.move_values,
            "state_province",
            "locationRemarks",
            ["UNKNOWN COUNTRY"],
        )
        .transform(
            cleaning.replace_values, ["continent", "country"], "Unkown", "Unknown"
        )
        .select(
            "row_id",
            "continent",
            "country",
            "state_province",
            "water_body",
            "locationRemarks",
        )
    )


def filter_by_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sheets whose locality has a distance and bearing, excluding those marked doubtful or unclear."""
    return (
        read_table(spark, data_dir, "herbarium_sheets")
        .transform(filters.filter_by_pattern, "locality", "[0-9]+ k?m [NS][EW]? of")
        .transform(
            filters.filter_by_pattern, "label_comments", "doubtful|unclear", keep=False
        )
        .select("row_id", "herbarium_number", "locality", "label_comments")
    )


def keep_first_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sheets by taxon, keeping the first in export order as the voucher specimen."""
    vouchers = ordering.keep_first(
        read_table(spark, data_dir, "herbarium_sheets"), "art_id"
    )
    return vouchers.select(
        "row_id", "art_id", "source_file", "herbarium_number", "collector", "locality"
    )


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each fossil record's catalogue ID into its continuation rows."""
    filled = ordering.forward_fill(
        read_table(spark, data_dir, "fossil_records"), "catalogue_id", "filled_id"
    )
    return filled.select("row_id", "catalogue_id", "filled_id")


def select_animal_fossil_rows(fossils: DataFrame, *columns: str) -> DataFrame:
    """Select the row order, `catalogNumber` and `columns` of animal fossils, converting null markers to null."""
    animal_fossils = fossils.filter(F.col("source_file") == "animal_fossils")
    return cleaning.null_markers(
        animal_fossils.selectExpr(ROW_ORDER, "catalogue_id AS catalogNumber", *columns)
    )


def collapse_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each animal fossil's rows into one record with an ordered list of synonyms."""
    columns = ["genus", "type_status", "identified_by", "species_name"]
    fossils = select_animal_fossil_rows(
        read_table(spark, data_dir, "fossil_records"), *columns, "author"
    )
    records = steps.pal_fix_synonyms(fossils, "species_name", "author", count="n_rows")
    return records.select("catalogNumber", "n_rows", *columns, "taxonRemarks")


# Columns named `photographer`, `creator` and `scanner_id` are absent from the export and ignored.
IMAGE_RECIPE = {
    "mapping": {
        "source_file": "collectionCode",
        "catalog_number": "catalogNumber",
        "image_file_name": "identifier",
        "image_path": "thumb_path",
        "thumb_path": "image_path",
        "photographer": "creator",
    },
    "defaults": {"institutionCode": "MUS", "thumb_file_name": "pending"},
    "transformations": [
        common.BUILD_ID,
        step("addprefix", target_column="identifier", prefix="Full_size/"),
        common.DROP_MISSING_CATALOG_NUMBER,
        step("drop_columns", columns_to_drop=["coll_cat_id", "scanner_id"]),
    ],
    "load": {
        "dwc_fields": "row_id occurrenceID identifier creator image_path thumb_path thumb_file_name".split()
    },
}


def apply_recipe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the zoology image export using a recipe of renames, constants, transformations and output fields."""
    return (
        Recipe.parse(IMAGE_RECIPE)
        .apply(read_table(spark, data_dir, "zoology_images"))
        .drop(ROW_ORDER)
    )


@register_step(keeps_rows=True)
def withhold(
    df: DataFrame, when_column: str, columns: list[str], text: str
) -> DataFrame:
    """Mask sensitive `columns` with `text` in rows where `when_column` is non-empty."""
    require_columns(df, when_column, *columns)
    is_sensitive = is_non_empty(col(when_column))
    return assign_columns(
        df, {name: F.when(is_sensitive, text).otherwise(col(name)) for name in columns}
    )


WITHHOLDING_RECIPE = {
    "mapping": cryptogams.SPECIMEN_MAPPING,
    "transformations": [
        common.CLEAN_WHITESPACE,
        step(
            "withhold",
            when_column="typeStatus",
            columns=["locality", "verbatimCoordinates"],
            text="withheld",
        ),
        common.DROP_MISSING_CATALOG_NUMBER,
    ],
    "load": {
        "dwc_fields": [
            "row_id",
            "catalogNumber",
            "typeStatus",
            "locality",
            "verbatimCoordinates",
        ]
    },
}


def custom_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask the locality and coordinates of cryptogam type specimens using a custom registered step."""
    specimens = read_table(spark, data_dir, "cryptogam_specimens")
    return Recipe.parse(WITHHOLDING_RECIPE).apply(specimens).drop(ROW_ORDER)


SHEET_RECIPE = {
    "transformations": [
        common.CLEAN_WHITESPACE | {"label": "tidy"},
        step("drop_empty_rows", column_to_check="herbarium_number")
        | {"label": "drop_blank"},
        herbarium.DROP_POLLEN,
        step("drop_duplicate_rows", key="herbarium_number") | {"label": "drop_repeats"},
    ]
}


def step_row_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned sheets to Parquet and return the input, output and dropped row counts per step."""
    sheets = cleaning.null_markers(
        ensure_parallelism(read_table(spark, data_dir, "herbarium_sheets"), ROW_ORDER)
    )
    folder = resolve_output_folder(spark, output_dir, "sheets")
    return Recipe.parse(SHEET_RECIPE).row_counts(
        sheets, lambda df: replace_parquet(df.drop(ROW_ORDER), folder)
    )
