"""Tests for report jobs using small synthetic inputs and hand-computed results."""

import pytest

from tests.odd_tables import write_tables_from_rows
from tests.support import to_multiset, table
from vitrine.datasets import cryptogams, fossils, herbarium, zoology
from vitrine.jobs import holdings, intake, lookups, names, publishing, quality
from vitrine.operators.audit import compare_exports, count_pattern_violations


def rows_of(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


TABLES = {
    "zoology_specimens": rows_of(
        "source_file catalog_number taxon_family genus scientific_name type_status",
        ("birds", "2", "Paridae", "Parus", "Parus a", "Holotype"),
        ("birds", " 2", "Other", "Other", "Parus b", None),
        ("birds", "005", "Paridae", None, "Parus a", "None"),
        ("birds", None, "Paridae", "Parus", "Parus c", None),
        ("fish", "1", "Gadidae", "Gadus", None, None),
        ("shells", "s.n.", None, None, None, None),
    ),
    "zoology_images": rows_of(
        "source_file catalog_number image_file_name",
        ("birds", "2", "a"),
        ("birds", "2", "b"),
        ("fish", "1", "NA"),
    ),
    "herbarium_sheets": rows_of(
        "herbarium_number herbarium art_id collector insamlingsnummer startar startmanad startdag skapad",
        ("S1", None, 1, "A. Berg", "7", "1950", "5", "2", "2020-01-05"),
        (
            "S2 ",
            "Pollensamlingen",
            2,
            "a. berg",
            "7",
            "1950",
            "05",
            "2.0",
            "2020-02-01 00:30:00+0100",
        ),
        ("S3", None, None, None, None, "19??", None, None, "2020-03-01"),
        ("S4", None, None, None, None, "1951", "2", "30", "some day"),
        (None, None, None, None, None, "2021", None, None, "2020-06-01"),
    ),
    "herbarium_taxa": rows_of("art_id slakte_plus_art", (1, "Aus bus"), (1, "Aus cus")),
    "herbarium_images": rows_of(
        "herbarienummer webb_file_ref_large",
        ("S2", "x"),
        (" s1", "x"),
        ("S9", "x"),
        ("S9", "x"),
        ("NA", "y"),
    ),
    "fossil_records": rows_of(
        "source_file catalogue_id",
        *(
            ("animal_fossils", number)
            for number in (None, "F1", "NA", "F1 ", None, "F1", " ")
        ),
    ),
    "cryptogam_specimens": rows_of(
        "source_file registreringsnummer_text katalog_id",
        *(
            ("algae", f"A{n}", catalog_id)
            for n, catalog_id in enumerate([None, 9, 1, 2, 3, 3], 1)
        ),
    ),
    "cryptogam_catalog": rows_of(
        "katalog_id katalognamns_id", (1, 99), (2, 10), (3, 10), (3, 10)
    ),
    "cryptogam_names": rows_of("namn_id namn", (10, "Ulva")),
    "cryptogam_determinations": rows_of(
        "registreringsnummer artnamn_med_auktor aartal",
        ("A1", "New", "1990"),
        ("A1", "Old", "1950.0"),
        ("A1", "New", "1990"),
        ("A1", "Undated", "?"),
        ("Z", "X", None),
    ),
}

EXPECTED = {
    holdings.holdings_summary: [
        ("genus", "birds", "Paridae", "Parus", 1, 1, 1, 1),
        ("genus", "birds", "Paridae", "", 1, 0, 0, 1),
        ("family", "birds", "Paridae", "*", 2, 1, 1, 1),
        ("collection", "birds", "*", "*", 2, 1, 1, 1),
        ("genus", "fish", "Gadidae", "Gadus", 1, 0, 0, 0),
        ("family", "fish", "Gadidae", "*", 1, 0, 0, 0),
        ("collection", "fish", "*", "*", 1, 0, 0, 0),
        ("genus", "shells", "", "", 1, 0, 0, 0),
        ("family", "shells", "", "*", 1, 0, 0, 0),
        ("collection", "shells", "*", "*", 1, 0, 0, 0),
        ("total", "*", "*", "*", 4, 1, 1, 1),
    ],
    holdings.catalogue_number_gaps: [("birds", 1, 1, 1), ("birds", 3, 4, 2)],
    holdings.key_audit: [
        ("birds", 4, 3, 4, 1),
        ("fish", 1, 1, 1, 0),
        ("shells", 1, 1, 1, 0),
    ],
    holdings.digitization_progress: [
        ("2020-01", 2, 1, 2, 0.5),
        ("2020-03", 1, 0, 3, 1 / 3),
    ],
    quality.orphan_media: [
        (2, " s1", "x", "near_match", "S1"),
        (3, "S9", "x", "no_sheet", None),
        (4, "S9", "x", "no_sheet", None),
        (5, "NA", "y", "no_number", None),
    ],
    quality.invalid_event_dates: [
        (3, "S3", "19??", "malformed"),
        (4, "S4", "1951-02-30", "impossible"),
        (5, None, "2021", "after_entry"),
    ],
    quality.duplicate_gatherings: [("a. berg", "7", "1950-05-02", 2, 2, "S1 | S2")],
    quality.shared_image_conflicts: [("x", 4, 3, "S2", "S9 | s1")],
    quality.duplicate_record_conflicts: [("birds", "2", 2, 1, 2, "scientific_name")],
    lookups.lookup_match_audit: [
        ("algae", "null_key", 1, 0, 0),
        ("algae", "no_entry", 1, 1, 0),
        ("algae", "no_name", 1, 1, 0),
        ("algae", "matched", 1, 1, 1),
        ("algae", "multiplied", 2, 1, 4),
    ],
    names.determination_history: [
        ("A1", 1, "Undated", None, None, None, False),
        ("A1", 2, "Old", None, 1950, "Undated", False),
        ("A1", 3, "New", None, 1990, "Old", True),
    ],
}


@pytest.fixture(scope="module")
def made(tmp_path_factory):
    return write_tables_from_rows(tmp_path_factory.mktemp("made"), **TABLES)


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_report_matches_expected_rows(spark, made, job):
    assert to_multiset(job(spark, made)) == to_multiset(EXPECTED[job])


def test_lineage_covers_every_source_row(spark, made):
    specs = [
        zoology.BIRDS,
        zoology.FISH,
        *herbarium.DATASETS,
        fossils.ANIMAL_FOSSILS,
        cryptogams.ALGAE,
    ]
    assert [
        row[1:] for row in to_multiset(publishing.trace_source_rows(spark, made, specs))
    ] == [
        *(
            (n, "algae", "published", f"HB:Algae:A{n}", n, 1 if n < 5 else 2)
            for n in range(1, 7)
        ),
        (1, "animal_fossils", "no_number", None, None, 0),
        (2, "animal_fossils", "published", "MUS:PAL:F1", 2, 1),
        (3, "animal_fossils", "folded", "MUS:PAL:F1", 2, 0),
        (4, "animal_fossils", "repeat", "MUS:PAL:F1", 2, 0),
        (5, "animal_fossils", "repeat", "MUS:PAL:F1", 2, 0),
        (6, "animal_fossils", "folded", "MUS:PAL:F1", 2, 0),
        (7, "animal_fossils", "no_number", None, None, 0),
        (1, "vascular_plants", "published", "HB:VascularPlants:S1", 1, 2),
        (2, "pollen", "published", "MUS:POLLENREFERENCE:S2", 2, 1),
        (3, "vascular_plants", "published", "HB:VascularPlants:S3", 3, 1),
        (4, "vascular_plants", "published", "HB:VascularPlants:S4", 4, 1),
        (5, "vascular_plants", "no_number", None, None, 0),
        (1, "birds", "published", "MUS:Birds:2", 1, 1),
        (2, "birds", "repeat", "MUS:Birds:2", 1, 0),
        (3, "birds", "published", "MUS:Birds:005", 3, 1),
        (4, "birds", "no_number", None, None, 0),
        (5, "fish", "published", "MUS:MUS-Fish:1", 5, 1),
        (6, None, "no_dataset", None, None, 0),
    ]


def test_coordinates_require_valid_latitude_and_longitude(spark, tmp_path):
    sheets = rows_of(
        " ".join(herbarium.LATITUDE_PARTS + herbarium.LONGITUDE_PARTS),
        ("59", "30", None, "N", " 18 ", "15.0", "0", "w"),
        ("90", None, None, "s", "180", None, None, "E"),
        ("90", None, "1", "N", "18", None, None, "E"),
        ("59", "60", None, "N", "18", None, None, "E"),
        ("59", None, None, "E", "18", None, None, "N"),
        ("59", None, None, "N", None, None, None, None),
        ("NA", " ", None, None, None, None, None, "None"),
    )
    assert to_multiset(
        quality.decimal_coordinates(
            spark, write_tables_from_rows(tmp_path, herbarium_sheets=sheets)
        )
    ) == [
        (1, 59.5, -18.25, "ok"),
        (2, -90.0, 180.0, "ok"),
        *((row_id, None, None, "invalid") for row_id in (3, 4, 5, 6)),
        (7, None, None, "missing"),
    ]


def test_synonym_chains_resolve_to_accepted_name_broken_link_or_cycle(spark, tmp_path):
    links = [
        (1, None),
        (2, 1),
        (3, 2),
        (3, 6),
        (3, None),
        (4, 99),
        (5, 4),
        (6, 6),
        (7, 6),
        (None, 1),
    ]
    data_dir = write_tables_from_rows(
        tmp_path, cryptogam_names=rows_of("namn_id ersatt_av_id", *links)
    )
    assert to_multiset(names.resolve_accepted_names(spark, data_dir)) == [
        (1, "accepted", 1, 0),
        (2, "synonym", 1, 1),
        (3, "synonym", 1, 2),
        (4, "broken", None, None),
        (5, "broken", None, None),
        (6, "loop", None, None),
        (7, "loop", None, None),
    ]


def test_lookup_joins_are_null_safe_and_fan_out_on_duplicate_keys(spark, tmp_path):
    data_dir = write_tables_from_rows(
        tmp_path,
        herbarium_sheets=rows_of(
            "art_id familj", (1, "typed"), (None, None), (2, None)
        ),
        herbarium_taxa=rows_of(
            "art_id familj",
            (1, "listed"),
            (1, "listed"),
            (None, "unkeyed"),
            (3, "unused"),
        ),
        cryptogam_specimens=rows_of("katalog_id", (1,), (None,), (9,)),
        cryptogam_catalog=rows_of(
            "katalog_id katalognamns_id", (1, 10), (1, 10), (None, None), (2, 11)
        ),
        cryptogam_names=rows_of(
            "namn_id namn", (10, "Ulva"), (None, "Unkeyed"), (12, "Unused")
        ),
    )
    inner_join_df = lookups.lookup_join_inner(spark, data_dir).select(
        "row_id", "art_id", "familj_x", "familj_y"
    )
    assert to_multiset(inner_join_df) == [
        (1, 1, "typed", "listed"),
        (1, 1, "typed", "listed"),
        (2, None, None, "unkeyed"),
    ]
    right_join_df = lookups.lookup_join_right(spark, data_dir).select(
        "katalog_id", "katalognamns_id", "row_id"
    )
    assert to_multiset(right_join_df) == [
        (None, None, 2),
        (1, 10, 1),
        (1, 10, 1),
        (2, 11, None),
    ]
    assert to_multiset(lookups.lookup_join_outer(spark, data_dir).drop("auktor")) == [
        (None, None, None, "Unkeyed"),
        (None, None, 12, "Unused"),
        (1, 10, 10, "Ulva"),
        (1, 10, 10, "Ulva"),
        (2, 11, None, None),
    ]


def test_compare_exports_reports_added_removed_and_changed_rows(spark):
    schema = "k string, a string, b string, n int"
    old_df = table(
        spark,
        schema,
        [("same", "x", None, 1), ("gone", "x", "y", 2), ("edited", "x", None, 3)],
    )
    new_df = table(
        spark,
        schema,
        [("same", "x", None, 4), ("new", None, None, 5), ("edited", "X", "", 6)],
    )
    assert to_multiset(compare_exports(old_df, new_df, "k", ["a", "b"], "n")) == [
        ("edited", "changed", "a,b", 3, 6),
        ("gone", "removed", None, 2, None),
        ("new", "added", None, None, 5),
    ]


def test_counts_pattern_violations_per_term(spark):
    published_df = table(
        spark,
        "occurrenceID string, scientificName string, eventDate string, individualCount string",
        [
            ("A:B:1", "Parus major", "1950-05", "3"),
            ("A:B:", "parus", "1950-13", "3.0"),
            ("A:B:1 a", "", "", ""),
        ],
    )
    assert to_multiset(
        count_pattern_violations(published_df, publishing.TERM_PATTERNS)
    ) == [
        ("eventDate", 3, 1, 1, "1950-13"),
        ("individualCount", 3, 1, 1, "3.0"),
        ("occurrenceID", 3, 0, 2, "A:B:"),
        ("scientificName", 3, 1, 1, "parus"),
    ]


def test_read_exports_accepts_list_of_paths(spark, made, tmp_path):
    (tmp_path / "a b.csv").write_text(
        "Collector;Catalogue ID\nÅsa;1\n", encoding="latin1"
    )
    df = intake.read_exports(
        spark, made, paths=[str(tmp_path / "a b.csv")], encoding="latin1", delimiter=";"
    )
    assert to_multiset(df.select("file_id", "catalogNumber", "recordedBy")) == [
        (1, "1", "Åsa")
    ]
    with pytest.raises(FileNotFoundError):
        intake.read_exports(spark, made, paths=[str(tmp_path / "absent.csv")])
