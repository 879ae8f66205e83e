"""Aggregate reports and data profiles of collection holdings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.columns import ROW_ORDER, computed_once, text_columns
from vitrine.functions.dates import utc_month
from vitrine.functions.text import clean, extract_first_match
from vitrine.operators import profile
from vitrine.operators.audit import audit_keys
from vitrine.operators.cleaning import select_clean
from vitrine.operators.groups import rank_in_groups
from vitrine.operators.ordering import keep_first
from vitrine.sources.tables import read_table

# Placeholder for rolled-up grouping columns in subtotal and total rows.
ROLLUP_LABEL = "*"


def _flag_imaged_specimens(
    specimens: DataFrame, images: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Keep the first specimen per non-null key, with `imaged` true if a complete image row matches, else null."""
    imaged_keys = (
        images.dropna().select(*join_keys, F.lit(True).alias("imaged")).distinct()
    )
    return keep_first(specimens.dropna(subset=join_keys), join_keys).join(
        imaged_keys, join_keys, "left"
    )


def holdings_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count zoology specimens, types, imaged specimens and distinct names by genus, family, collection and overall."""
    specimens = select_clean(
        read_table(spark, data_dir, "zoology_specimens"),
        ROW_ORDER,
        "source_file",
        number="catalog_number",
        family="taxon_family",
        genus="genus",
        name="scientific_name",
        type_status="type_status",
    )
    images = read_table(spark, data_dir, "zoology_images")
    images = select_clean(
        images, "source_file", number="catalog_number", file="image_file_name"
    )
    rollup_cols = ["source_file", "family", "genus"]
    counts_by_name = (
        _flag_imaged_specimens(specimens, images, ["source_file", "number"])
        .fillna("", ["family", "genus"])
        .groupBy(*rollup_cols, "name")
        .agg(
            F.count("*").alias("n_specimens"),
            F.count("type_status").alias("n_types"),
            F.count("imaged").alias("n_imaged"),
        )
    )
    count_cols = ["n_specimens", "n_types", "n_imaged"]
    totals = counts_by_name.rollup(*rollup_cols).agg(
        F.bit_count(F.grouping_id()).alias("summed_over"),
        *(F.sum(name).alias(name) for name in count_cols),
        F.count_distinct("name").alias("n_names"),
    )
    grain = F.get(F.lit(["genus", "family", "collection", "total"]), "summed_over")
    return totals.fillna(ROLLUP_LABEL, rollup_cols).select(
        grain.alias("grain"), *rollup_cols, *count_cols, "n_names"
    )


def digitization_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sheets and imaged sheets by entry month, with the running total and cumulative imaged share."""
    sheets = read_table(spark, data_dir, "herbarium_sheets")
    sheets = select_clean(sheets, ROW_ORDER, "skapad", number="herbarium_number")
    images = read_table(spark, data_dir, "herbarium_images")
    images = select_clean(images, number="herbarienummer", file="webb_file_ref_large")
    monthly = (
        _flag_imaged_specimens(sheets, images, ["number"])
        .withColumn("entry_month", utc_month(F.col("skapad")))
        .transform(computed_once, "entry_month")
        .groupBy("entry_month")
        .agg(F.count("*").alias("n_sheets"), F.count("imaged").alias("n_imaged"))
        .dropna()
    )
    # Only about 7,000 distinct months can be parsed, so this unpartitioned window stays small at any scale.
    window = Window.orderBy("entry_month").rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("n_sheets").over(window)
    return monthly.withColumns(
        {"total_sheets": total, "imaged_share": F.sum("n_imaged").over(window) / total}
    )


def key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, distinct catalogue numbers and duplicates in each zoology export."""
    return audit_keys(
        read_table(spark, data_dir, "zoology_specimens"),
        "catalog_number",
        by="source_file",
    )


def catalogue_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each zoology export's catalogue numbers, which may indicate specimens that were never entered."""
    number = (
        extract_first_match(clean("catalog_number"), r"\A\d{1,18}\z")
        .cast("bigint")
        .alias("number")
    )
    catalog_numbers = read_table(spark, data_dir, "zoology_specimens").select(
        "source_file", number
    )
    ranked = rank_in_groups(
        catalog_numbers.filter("number > 0").distinct(),
        "source_file",
        "number",
        previous="number",
    )
    gaps = ranked.selectExpr(
        "source_file",
        "coalesce(previous, 0) + 1 AS first_missing",
        "number - 1 AS last_missing",
    )
    return gaps.withColumn(
        "n_missing", F.expr("last_missing - first_missing + 1")
    ).filter("n_missing > 0")


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness of each string column per zoology export."""
    specimens = read_table(spark, data_dir, "zoology_specimens")
    return profile.completeness(
        specimens, "source_file", text_columns(specimens.drop("source_file"))
    )


def approx_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of herbarium numbers, collectors and localities, per file and overall."""
    columns = {
        "distinct_numbers": "herbarium_number",
        "distinct_collectors": "collector",
        "distinct_localities": "locality",
    }
    sheets = select_clean(
        read_table(spark, data_dir, "herbarium_sheets"), "source_file", **columns
    )
    grain = (
        F.when(F.col("source_file").isNull(), "total").otherwise("file").alias("grain")
    )
    return (
        profile.estimate_distinct(sheets, "source_file", columns)
        .select(grain, "*")
        .fillna(ROLLUP_LABEL)
    )


def approx_frequent_values(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find frequent values in herbarium columns to detect placeholders and skewed keys."""
    columns = ["herbarium_number", "insamlingsnummer", "collector", "locality"]
    sheets = read_table(spark, data_dir, "herbarium_sheets")
    cleaned = select_clean(
        sheets, F.col("art_id").cast("string"), **dict(zip(columns, columns))
    )
    return profile.frequent_values(cleaned, cleaned.columns, min_share)


def approx_elevation_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th elevation percentiles per plant taxon, within a relative rank error of 0.001."""
    sheets = select_clean(
        read_table(spark, data_dir, "herbarium_sheets"),
        "art_id",
        elevation="altitud_min_m",
    )
    valid_sheets = sheets.filter(
        F.col("art_id").isNotNull()
        & F.col("elevation").rlike(r"\A-?\d{1,5}(?:\.\d+)?\z")
    )
    probabilities = {"low_m": 0.05, "median_m": 0.5, "high_m": 0.95}
    quantiles = F.percentile_approx(
        F.col("elevation").cast("double"), [*probabilities.values()], accuracy=1000
    )
    return valid_sheets.groupBy("art_id").agg(
        F.count("*").alias("n_values"),
        *(quantiles[i].alias(name) for i, name in enumerate(probabilities)),
    )
