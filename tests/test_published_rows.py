"""Tests for each kind of dataset recipe against hand-computed rows. All specimens are synthetic."""

import pytest

from tests.odd_tables import write_tables_from_rows
from tests.support import to_multiset
from vitrine.datasets import cryptogams, fossils, herbarium, zoology
from vitrine.plans.dataset import DatasetPlan
from vitrine.plans.spec import DatasetSpec
from vitrine.sources.tables import make_table_loader


def rows(source_file, columns, *values):
    return [
        {"source_file": source_file} | dict(zip(columns.split(), row)) for row in values
    ]


@pytest.fixture
def published(spark, tmp_path):
    """Return a function that collects a dataset's selected occurrence columns and each image's ID and file."""

    def collect_outputs(spec, columns, **tables):
        plan = DatasetPlan(
            spark,
            DatasetSpec.parse(spec),
            make_table_loader(spark, write_tables_from_rows(tmp_path, **tables)),
        )
        images = "multimedia" in spec and plan.media().selectExpr(
            "occurrenceID", "split_part(identifier, '&id=', 2)"
        )
        return to_multiset(plan.occurrences().select(columns.split())), to_multiset(
            images or ()
        )

    return collect_outputs


def test_algae_fan_out_on_name_join_and_keep_only_matching_full_size_images(published):
    specimen_columns = (
        "registreringsnummer_text katalog_id lokal insamlingsaar insamlingsmaanad"
    )
    images = [
        ("A1", "a.jpg"),
        ("A1", "tumme/a.jpg"),
        ("A1", "historia.jpg"),
        ("A2", None),
        ("F1", "f.jpg"),
    ]
    assert published(
        cryptogams.ALGAE,
        "occurrenceID locality eventDate scientificName",
        cryptogam_specimens=[
            *rows(
                "algae",
                specimen_columns,
                (" A1", 1, "near\t shore", "1901.0", "5"),
                ("A2", 9, "None"),
                (" ", 1),
            ),
            *rows("fungi", specimen_columns, ("F1", 1)),
        ],
        cryptogam_catalog=rows("", "katalog_id katalognamns_id", (1, 10), (1, 11)),
        cryptogam_names=rows(
            "", "namn_id namn", (10, "Ulva  ficta"), (11, "NA"), (None, "Nomen nullum")
        ),
        cryptogam_images=rows("", "fk_registreringsnummer webbsoekvaeg1", *images),
    ) == (
        [
            ("HB:Algae:A1", "near shore", "1901-05", ""),
            ("HB:Algae:A1", "near shore", "1901-05", "Ulva  ficta"),
            ("HB:Algae:A2", "", "", "Nomen nullum"),
        ],
        [("HB:Algae:A1", "a.jpg")],
    )


@pytest.mark.parametrize(
    ("dataset", "expected"),
    [
        (
            herbarium.VASCULAR_PLANTS,
            (
                [("1", "59° 20' N", "Poa ficta"), ("3", "", "")],
                [("HB:VascularPlants:3", "b")],
            ),
        ),
        (
            herbarium.POLLEN,
            ([("2", "", "Poa ficta")], [("MUS:POLLENREFERENCE:2", "a")]),
        ),
    ],
)
def test_sheets_are_split_by_dataset_and_shared_image_keeps_first_reference(
    published, dataset, expected
):
    sheet_columns = "herbarium_number herbarium art_id latitud_grader latitud_minuter latitud_riktning"
    sheets = [
        ("1", "Main", 7, "59", "20 ", "N"),
        ("2", "Old Pollensamlingen", 7),
        ("3", None, 8),
        (None, "Main"),
    ]
    assert expected == published(
        dataset,
        "catalogNumber verbatimLatitude scientificName",
        herbarium_sheets=rows("sheets_1", sheet_columns, *sheets),
        herbarium_taxa=rows("", "art_id slakte_plus_art", (7, "Poa ficta")),
        herbarium_images=rows(
            "",
            "herbarienummer webb_file_ref_large",
            ("2", "a"),
            ("1", "a"),
            ("3", "b"),
            ("1", ""),
        ),
    )


def test_animal_fossils_merge_continuation_rows_and_keep_lowest_catalog_number_variant(
    published,
):
    records = [
        (None, "Lost"),
        ("7 ", "Later spelling", None, "Sweden"),
        ("7", "Aus", "L.", None, "3", "a.jpg/thumb_a.jpg"),
        (None, "Bus", None, "Asia", "11"),
        ("8", None, None, "Indian Ocean"),
        ("7", None, "Mill."),
    ]
    columns = "catalogue_id species_name author country coll_month associated_media"
    assert published(
        fossils.ANIMAL_FOSSILS,
        "occurrenceID taxonRemarks continent waterBody country month",
        fossil_records=rows("animal_fossils", columns, *records),
    ) == (
        [
            ("MUS:PAL:7", "Aus, L. | Bus | Mill.", "Asia", "", "", "03"),
            ("MUS:PAL:8", "", "", "Indian Ocean", "", ""),
        ],
        [("MUS:PAL:7", "a.jpg")],
    )


def test_fish_clear_placeholders_and_zero_days_but_keep_duplicates_and_images_without_files(
    published,
):
    fish = [
        ("1", "UNKNOWN COUNTRY", ":Baltic :", "1988", "11", "00", "1990--"),
        ("1", "Peru", "Unkown"),
        ("NA",),
    ]
    columns = "catalog_number country water_body coll_year coll_month coll_day date_identified"
    assert published(
        zoology.FISH,
        "catalogNumber country waterBody eventDate dateIdentified",
        zoology_specimens=rows("fish", columns, *fish),
        zoology_images=[
            *rows(
                "fish",
                "catalog_number image_file_name",
                (" 1", "a.jpg"),
                ("1", None),
                ("2", "orphan.jpg"),
            ),
            *rows("herptiles", "catalog_number image_file_name", ("1", "frog.jpg")),
        ],
    ) == (
        [("1", "", "Baltic", "1988-11", "1990"), ("1", "Peru", "", "", "")],
        [("MUS:MUS-Fish:1", ""), ("MUS:MUS-Fish:1", "Full_size/a.jpg")],
    )


def test_birds_are_deduplicated_with_normalized_life_stage_and_timestamp(published):
    birds = [
        ("5", "ADLT", "2014-05-00"),
        ("5 ", "juvenile"),
        ("6", "egg", "spring"),
        (" ",),
        (None, "adult"),
    ]
    occurrences, _ = published(
        zoology.BIRDS,
        "occurrenceID lifeStage modified",
        zoology_specimens=rows(
            "birds", "catalog_number life_stage created_date", *birds
        ),
    )
    assert occurrences == [
        ("MUS:Birds:", "", ""),
        ("MUS:Birds:5", "adult", "2014-05-01T00:00:00.000Z"),
        ("MUS:Birds:6", "", "spring"),
    ]
