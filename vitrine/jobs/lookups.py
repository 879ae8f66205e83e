"""Jobs that join specimens to checklists and catalogues and audit the match results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.lookups import lookup_join
from vitrine.operators.skew import balanced_join
from vitrine.sources.tables import make_table_loader


def lookup_join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join sheets to the taxon checklist, returning both the label and checklist values."""
    load_table = make_table_loader(spark, data_dir)
    joined = lookup_join(
        load_table("herbarium_sheets"),
        load_table("herbarium_taxa"),
        "art_id",
        "art_id",
        "inner",
    )
    return joined.select(
        "row_id",
        "herbarium_number",
        "art_id",
        "familj_x",
        "auktor_x",
        "slakte_plus_art",
        "auktor_y",
        "familj_y",
    )


def lookup_join_right(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right join cryptogam specimens to the catalogue, keeping entries that have no specimens."""
    load_table = make_table_loader(spark, data_dir)
    specimens = load_table("cryptogam_specimens")
    catalog = load_table("cryptogam_catalog")
    joined = lookup_join(specimens, catalog, "katalog_id", "katalog_id", "right")
    return joined.select(
        "katalog_id",
        "katalognamns_id",
        "row_id",
        "source_file",
        "registreringsnummer_text",
    )


def lookup_join_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the cryptogam catalogue to the name list, keeping unmatched rows from both sides."""
    load_table = make_table_loader(spark, data_dir)
    catalog = load_table("cryptogam_catalog")
    names = load_table("cryptogam_names")
    joined = lookup_join(catalog, names, "katalognamns_id", "namn_id", "outer")
    return joined.select("katalog_id", "katalognamns_id", "namn_id", "namn", "auktor")


def lookup_join_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join sheets to the taxon checklist on the composite key of genus and epithet."""
    load_table = make_table_loader(spark, data_dir)
    sheets = load_table("herbarium_sheets")
    taxa = load_table("herbarium_taxa")
    joined = lookup_join(sheets, taxa, ["genus", "specie"], ["slakte", "epitet"])
    return joined.select(
        "row_id", "genus", "specie", "art_id_x", "art_id_y", "slakte_plus_art"
    )


def lookup_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cryptogam specimens that are unmatched or fan out in the two name lookups. Null keys never match here.

    Each table is pre-aggregated to counts per join key, so the fan-out is computed without materializing its rows.
    """
    load_table = make_table_loader(spark, data_dir)
    name_counts = (
        load_table("cryptogam_names")
        .groupBy(F.col("namn_id").alias("katalognamns_id"))
        .count()
    )
    catalog_matches = (
        balanced_join(
            load_table("cryptogam_catalog"), name_counts, "katalognamns_id", "left"
        )
        .groupBy("katalog_id")
        .agg(F.coalesce(F.sum("count"), F.lit(0)).alias("paths"))
    )
    specimen_counts = (
        load_table("cryptogam_specimens").groupBy("source_file", "katalog_id").count()
    )
    match_count = F.col("paths")
    outcome = (
        F.when(F.col("katalog_id").isNull(), "null_key")
        .when(match_count.isNull(), "no_entry")
        .when(match_count == 0, "no_name")
        .when(match_count == 1, "matched")
        .otherwise("multiplied")
    )
    return (
        specimen_counts.join(catalog_matches, "katalog_id", "left")
        .groupBy("source_file", outcome.alias("outcome"))
        .agg(
            F.sum("count").alias("n_rows"),
            F.count("katalog_id").alias("n_keys"),
            F.coalesce(F.sum(F.col("count") * match_count), F.lit(0)).alias("n_paths"),
        )
    )
