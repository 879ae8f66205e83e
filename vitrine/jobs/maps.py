"""Aggregate published occurrences into grid counts for distribution maps."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.columns import computed_once
from vitrine.datasets import cryptogams, herbarium
from vitrine.functions.coordinates import parse_grid_cell
from vitrine.functions.text import (
    SPACE_PATTERN,
    clean,
    extract_first_match,
    null_to_empty,
)
from vitrine.operators.projection import union_tables
from vitrine.operators.skew import balanced_join
from vitrine.parallel import run_concurrently
from vitrine.plans.dataset import DatasetPlan
from vitrine.plans.spec import DatasetSpec
from vitrine.sources.tables import make_table_loader
from vitrine.storage import materialize

BOTANY_DATASETS = (*cryptogams.DATASETS, *herbarium.DATASETS)
UNKNOWN_DECADE = -1


def species_occurrence_grid(
    spark: SparkSession, data_dir: str, specs: Sequence[dict] = BOTANY_DATASETS
) -> DataFrame:
    """Count specimens in the five botanical datasets by name, grid cell and decade (see `count_specimens_by_cell`)."""
    load_table = make_table_loader(spark, data_dir)

    def load_gridded_occurrences(spec: dict) -> DataFrame:
        return assign_grid_cells(
            DatasetPlan(spark, DatasetSpec.parse(spec), load_table).occurrences()
        )

    return count_specimens_by_cell(
        union_tables(
            run_concurrently(
                spark, [partial(load_gridded_occurrences, spec) for spec in specs]
            )
        )
    )


def assign_grid_cells(occurrences: DataFrame) -> DataFrame:
    """Return the ID, cleaned name, one-degree `grid_cell` and `decade` of each occurrence with valid coordinates."""
    has_combined_coordinates = "verbatimCoordinates" in occurrences.columns
    coordinates = (
        F.col("verbatimCoordinates")
        if has_combined_coordinates
        else F.concat("verbatimLatitude", "verbatimLongitude")
    )
    decade = (
        extract_first_match(F.col("year"), r"\A(\d{3})\d(?:\.0)?\z", 1).cast("int") * 10
    )
    gridded_df = occurrences.select(
        "occurrenceID",
        null_to_empty(clean("scientificName")).alias("scientificName"),
        parse_grid_cell(F.regexp_replace(coordinates, SPACE_PATTERN, "")).alias(
            "grid_cell"
        ),
        F.coalesce(decade, F.lit(UNKNOWN_DECADE)).alias("decade"),
    )
    return computed_once(gridded_df, "grid_cell").dropna(subset="grid_cell")


def count_specimens_by_cell(gridded_df: DataFrame) -> DataFrame:
    """Count distinct specimens per grid cell and decade, by name (`n_specimens`) and in total (`effort_specimens`).

    The total measures sampling effort, which distinguishes a cell where a species is absent from an unsampled one.
    A specimen published under several names counts once per name, but only once in the total.
    """
    cell_keys = ["grid_cell", "decade"]
    grouped = gridded_df.groupingSets(
        [["scientificName", *cell_keys], cell_keys], "scientificName", *cell_keys
    )
    counts_df = materialize(
        grouped.agg(F.count_distinct("occurrenceID").alias("n_specimens")), "grid"
    )
    effort_df = counts_df.filter("scientificName IS NULL").selectExpr(
        *cell_keys, "n_specimens AS effort_specimens"
    )
    return balanced_join(
        counts_df.filter("scientificName IS NOT NULL"), effort_df, cell_keys
    )
