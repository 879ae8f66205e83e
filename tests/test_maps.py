from pyspark.sql import functions as F

from tests.support import to_multiset, collect_ordered, table
from vitrine.functions.coordinates import parse_grid_cell
from vitrine.jobs.maps import count_specimens_by_cell, assign_grid_cells

GRID_CELL_CASES = {
    "59°20'15''N18°3'E": "59N 18E",
    "059.0°99.9''n,000°w": "59N 0W",
    "0°S/179°E": "0S 179E",
    "89°N100°E": "89N 100E",
    "90°N18°E": None,
    "59°N180°E": None,
    "0059°N18°E": None,
    "59.5°N18°E": None,
    "18°E59°N": None,
    "59°ſ18°E": None,
    "59°N18°E?": None,
    "59°N": None,
    "": None,
}


def test_grid_cell_requires_complete_valid_coordinates(spark):
    cells_df = table(spark, "text string", GRID_CELL_CASES).withColumn(
        "square", parse_grid_cell(F.col("text"))
    )
    assert dict(collect_ordered(cells_df)) == GRID_CELL_CASES


def test_specimen_is_counted_once_per_name_and_once_in_sampling_effort(spark):
    coordinates = ("59° 20' N", "18°\xa0E")
    occurrences = [
        ("a", "Poa  annua", "1947", *coordinates),
        ("a", "Poa annua", "1940.0", *coordinates),
        ("a", "Poa alpina", "1947", *coordinates),
        ("b", "NA", "1949", *coordinates),
        ("c", "Poa annua", "47", *coordinates),
        ("d", "Poa annua", "1947", "59° N", ""),
    ]
    columns = [
        "occurrenceID",
        "scientificName",
        "year",
        "verbatimLatitude",
        "verbatimLongitude",
    ]
    schema = ", ".join(f"{column} string" for column in columns)
    assert to_multiset(
        count_specimens_by_cell(assign_grid_cells(table(spark, schema, occurrences)))
    ) == [
        ("", "59N 18E", 1940, 1, 2),
        ("Poa alpina", "59N 18E", 1940, 1, 2),
        ("Poa annua", "59N 18E", -1, 1, 1),
        ("Poa annua", "59N 18E", 1940, 1, 2),
    ]
