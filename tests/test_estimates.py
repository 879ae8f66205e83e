"""Check sketch error bounds and model accuracy on held-out herbarium sheets."""

import logging
import math
import random
import re
from collections import Counter, defaultdict
from statistics import mean

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tests.support import to_multiset, cleaned, collect_ordered, read_raw_rows, table
from vitrine.jobs import holdings
from vitrine.learning import clues
from vitrine.operators.date_guessing import guess_dates
from vitrine.operators.profile import frequent_values


@pytest.fixture(params=["data_dir", "odd_data_dir", "empty_data_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_tolerance(spark, folder):
    sheets = read_raw_rows(folder, "herbarium_sheets")
    groups = {("total", "*"): sheets}
    for sheet in sheets:
        groups.setdefault(("file", sheet["source_file"]), []).append(sheet)
    result = {
        tuple(row[:2]): row[2:]
        for row in holdings.approx_key_audit(spark, folder).collect()
    }
    assert result.keys() == groups.keys()
    for group, (row_count, *estimates) in result.items():
        assert row_count == len(groups[group])
        for column, estimate in zip(
            ["herbarium_number", "collector", "locality"], estimates
        ):
            assert estimate == pytest.approx(
                len({cleaned(s[column]) for s in groups[group]} - {None}),
                rel=0.05,
                abs=2,
            )


def test_finds_all_frequent_values(spark, folder):
    sheets = read_raw_rows(folder, "herbarium_sheets")
    columns = [
        "herbarium_number",
        "insamlingsnummer",
        "collector",
        "locality",
        "art_id",
    ]
    counts = Counter(
        (column, value)
        for s in sheets
        for column in columns
        if (value := cleaned(str(s[column])))
    )
    estimates = {
        tuple(row[:2]): row[2]
        for row in holdings.approx_frequent_values(spark, folder).collect()
    }
    tolerance = len(sheets) / 1000
    assert {
        value for value, count in counts.items() if count >= 2 * tolerance
    } <= estimates.keys()
    assert all(
        counts[value] >= tolerance >= abs(counts[value] - estimate)
        for value, estimate in estimates.items()
    )


def test_frequent_values_stay_within_error_bound_when_sketch_overflows(spark):
    value_expr = "CASE WHEN id % 500 = 0 THEN 'in' WHEN id % 1100 = 1 THEN 'out' ELSE string(id) END AS c"
    [(_, value, row_count)] = to_multiset(
        frequent_values(
            spark.range(10**6, numPartitions=5).selectExpr(value_expr), "c", 0.002
        )
    )
    assert value == "in" and row_count == pytest.approx(2000, abs=500)


def test_elevation_quantiles_are_within_one_percent_rank_error(spark, folder):
    elevations = defaultdict(list)
    for sheet in read_raw_rows(folder, "herbarium_sheets"):
        text = cleaned(sheet["altitud_min_m"]) or ""
        if sheet["art_id"] is not None and re.fullmatch(
            r"-?[0-9]{1,5}(\.[0-9]+)?", text
        ):
            elevations[sheet["art_id"]].append(float(text))
    result = to_multiset(holdings.approx_elevation_ranges(spark, folder))
    assert [row[:2] for row in result] == to_multiset(
        (taxon, len(values)) for taxon, values in elevations.items()
    )
    for taxon, count, *quantiles in result:
        for probability, value in zip((0.05, 0.5, 0.95), quantiles):
            min_rank = max(math.floor((probability - 0.01) * count), 1)
            assert (
                value
                in sorted(elevations[taxon])[
                    min_rank - 1 : math.ceil((probability + 0.01) * count)
                ]
            )


def split_by_role(result_df, labels):
    """Verify the train/test/predict split, then return training labels and held-out (label, result row) pairs."""
    rows = {row.row_id: row for row in result_df.collect()}
    roles = {
        row_id: "predict" if label is None else "train" if row_id % 5 else "test"
        for row_id, label in labels.items()
    }
    assert {row_id: row.row_role for row_id, row in rows.items()} == roles
    train_labels = {
        row_id: label for row_id, label in labels.items() if roles[row_id] == "train"
    }
    return train_labels, [
        (label, rows[row_id])
        for row_id, label in labels.items()
        if roles[row_id] == "test"
    ]


def great_circle_km(a, b):
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    cosine = math.sin(lat_a) * math.sin(lat_b) + math.cos(lat_a) * math.cos(
        lat_b
    ) * math.cos(lon_a - lon_b)
    return 6371 * math.acos(min(1, cosine))


def test_estimates_are_null_without_training_rows(spark):
    df = table(
        spark,
        "id int, fact string, clue string",
        [(5, "held out", "a"), (6, None, "a")],
    )
    result_df = clues.estimate_from_features(
        df, "id", "fact", ["clue"], clues.commonest_label
    )
    assert to_multiset(result_df.select("estimate", "risk")) == [(None, None)] * 2


def test_position_estimates_ignore_outliers_and_average_across_antimeridian(spark):
    points = [(-17.0, 179.9), (-17.0, -179.9), (17.0, 179.9), None]
    schema = "id int, at struct<latitude: double, longitude: double>, clue string"
    df = table(spark, schema, zip(range(1, 5), points, "aaaa"))
    for row in clues.estimate_from_features(
        df, "id", "at", ["clue"], clues.densest_position
    ).collect():
        assert great_circle_km(row.estimate, (-17, 180)) < 1


def test_parses_free_form_dates(spark):
    expected = {
        "5 March 2011": ("2011-03-05", "day", False),
        "Oct. 3rd, 1999 10:15 pm": ("1999-10-03", "day", False),
        "den 14 maj 2002": ("2002-05-14", "day", False),
        "12.VIII.1931": ("1931-08-12", "day", False),
        "2011.04.03": ("2011-04-03", "day", False),
        "2024-01-02T10:00": ("2024-01-02", "day", False),
        "25.12.2003": ("2003-12-25", "day", False),
        "12-25-2003": ("2003-12-25", "day", False),
        "3/4/99": ("1999-04-03", "day", False),
        "05-Mar-11?": ("2011-03-05", "day", True),
        "2014-05-00": ("2014-05", "month", False),
        "2023-02-30": ("2023-02", "month", False),
        "7/1988": ("1988-07", "month", False),
        "2010-13-01": ("2010", "year", False),
        "before 2000": ("2000", "year", True),
        "09:36:49": (None, None, False),
        "maybe 2005": ("2005", "year", True),
        "marked 1999": ("1999", "year", False),
        "decade 1990": ("1990", "year", True),
        "insamlad i 1999": ("1999", "year", False),
        "12 May 45": ("1945-05-12", "day", False),
        "12/5 -07": ("2007-05-12", "day", False),
        "20\xa0 IV 51": ("1951-04-20", "day", False),
        "VII.1963": ("1963-07", "month", False),
        "sep 66": ("1966-09", "month", False),
        "20140500": ("2014-05", "month", False),
        "17-30 augusti 1948": ("1948-08", "month", False),
        "3 May": (None, None, False),
    }
    df = table(
        spark,
        "g int, c string",
        [(1, text) for text in [*expected, "2020-01-01", None]],
    )
    parsed_rows = collect_ordered(
        guess_dates(df, "c", "g"), "c", "guessed_date", "precision", "hedged"
    )
    assert {row[0]: row[1:] for row in parsed_rows} == expected


def test_day_month_order_is_inferred_per_source(spark):
    raw_dates = [
        ("us", "12/25/2003"),
        ("us", "03.04.2011"),
        ("se", "25.12.2003"),
        ("se", "03.04.2011"),
    ]
    parsed_df = guess_dates(
        table(spark, "g string, c string", raw_dates), "c", "g"
    ).filter("c = '03.04.2011'")
    assert collect_ordered(parsed_df, "guessed_date") == ["2011-03-04", "2011-04-03"]
