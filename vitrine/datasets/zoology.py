"""Dataset specs for the six zoology collections. Small differences between their recipes affect the published output."""

from __future__ import annotations

from vitrine.datasets import common
from vitrine.datasets.common import (
    BUILD_ID,
    DROP_DUPLICATES,
    DROP_MISSING_CATALOG_NUMBER,
    CLEAN_WHITESPACE,
)
from vitrine.plans.recipe import step

# Maps source columns to Darwin Core terms.
SPECIMEN_MAPPING = {
    "catalog_number": "catalogNumber",
    "basis_of_record": "basisOfRecord",
    "scientific_name": "scientificName",
    "taxon_family": "family",
    "type_status": "typeStatus",
    "recorded_by": "recordedBy",
    "individual_count": "individualCount",
    "coll_year": "year",
    "coll_month": "month",
    "coll_day": "day",
    "end_year": "endYear",
    "end_month": "endMonth",
    "end_day": "endDay",
    "date_identified": "dateIdentified",
    "state_province": "stateProvince",
    "water_body": "waterBody",
    "verbatim_locality": "verbatimLocality",
    "life_stage": "lifeStage",
}
_VERTEBRATE_MAPPING = SPECIMEN_MAPPING | {
    "continent": "higherGeography",
    "created_date": "modified",
}
_INVERTEBRATE_MAPPING = SPECIMEN_MAPPING | {"cataloged_date": "modified"}

# Output columns, in order. A dataset has either higherGeography or continent.
FIELDS = """
    occurrenceID institutionCode collectionCode catalogNumber basisOfRecord scientificName genus family
    typeStatus recordedBy individualCount year month day eventDate dateIdentified modified
    higherGeography continent country stateProvince waterBody locality verbatimLocality preservation
"""
_BIRD_AND_MAMMAL_FIELDS = (
    FIELDS + "kingdom endYear endMonth endDay synonyms sex lifeStage"
)

# Placeholder values that cataloguers enter for unknown locations.
UNKNOWN_PLACE = ["UNKNOWN", "Unkown", "Unknown", "N/A"]
UNKNOWN_COUNTRY = ["UNKNOWN COUNTRY", "UNDETERMINED COUNTRY"]


def _build_trim_step(column: str, token: str) -> dict:
    return step("trim_value", column=column, value=token)


def _build_place_cleanup_steps(*extra_columns: str) -> list[dict]:
    columns = ["stateProvince", "waterBody", *extra_columns]
    return [
        step(
            "replace_values",
            columns_to_replace="country",
            to_replace=UNKNOWN_PLACE + UNKNOWN_COUNTRY,
        ),
        step("replace_values", columns_to_replace=columns, to_replace=UNKNOWN_PLACE),
        _build_trim_step("waterBody", ":"),
    ]


# The source uses 00 for an unknown month or day, and a bare dash for an unknown part of a date string.
_EVENT_DATE_STEPS = [
    _build_trim_step("month", "00"),
    _build_trim_step("day", "00"),
    common.BUILD_EVENT_DATE,
]
_ALL_DATE_STEPS = [*_EVENT_DATE_STEPS, _build_trim_step("dateIdentified", "-")]
_CONVERT_MODIFIED_TO_UTC = step("convert_date_columns", date_column="modified")
_CLEAN_LIFE_STAGE = step("clean_column_lifestage")


def _build_spec(
    name: str,
    collection_code: str,
    column_mapping: dict[str, str],
    steps: list[dict],
    fields: str = FIELDS,
    image_tag: str | None = None,
    **constants: str,
) -> dict:
    codes = {"institutionCode": "MUS", "collectionCode": collection_code}
    spec = common.build_dataset_metadata(name)
    spec["occurrence"] = {
        "extract": common.build_extract_config("zoology_specimens", name),
        "mapping": column_mapping,
        "defaults": codes | constants,
        "transformations": steps,
        "load": common.targets(name, "occurrence", fields),
    }
    if image_tag:
        internal_columns = [
            "row_id",
            "source_file",
            "coll_cat_id",
            "image_path",
            "thumb_path",
            "thumb_file_name",
        ]
        spec["multimedia"] = {
            "extract": common.build_extract_config("zoology_images", name),
            "mapping": {
                "catalog_number": "catalogNumber",
                "image_file_name": "identifier",
            },
            "defaults": codes | {"type": "StillImage", "license": common.MEDIA_LICENSE},
            "transformations": [
                CLEAN_WHITESPACE,
                BUILD_ID,
                common.build_image_url_step(image_tag, "Full_size/"),
                step("drop_unmapped_columns"),
            ],
            "unmapped": [*internal_columns, *codes, "catalogNumber"],
            "load": common.targets(name, "multimedia"),
        }
    return spec


FISH = _build_spec(
    "fish",
    "MUS-Fish",
    _VERTEBRATE_MAPPING,
    [
        CLEAN_WHITESPACE,
        BUILD_ID,
        *_build_place_cleanup_steps("higherGeography"),
        *_ALL_DATE_STEPS,
        DROP_MISSING_CATALOG_NUMBER,
    ],
    image_tag="fish",
)
HERPTILES = _build_spec(
    "herptiles",
    "MUS-Herps",
    _VERTEBRATE_MAPPING,
    [
        BUILD_ID,
        *_build_place_cleanup_steps("higherGeography"),
        *_ALL_DATE_STEPS,
        CLEAN_WHITESPACE,
        DROP_MISSING_CATALOG_NUMBER,
    ],
    fields=FIELDS + "synonyms",
    image_tag="herps",
)
INVERTEBRATES = _build_spec(
    "invertebrates",
    "EVmain",
    _INVERTEBRATE_MAPPING,
    [
        CLEAN_WHITESPACE,
        BUILD_ID,
        *_build_place_cleanup_steps(),
        *_ALL_DATE_STEPS,
        DROP_MISSING_CATALOG_NUMBER,
    ],
    image_tag="ev",
)
INVERTEBRATE_TYPES = _build_spec(
    "invertebrate_types",
    "EVtype",
    _INVERTEBRATE_MAPPING,
    [
        CLEAN_WHITESPACE,
        BUILD_ID,
        *_build_place_cleanup_steps(),
        *_EVENT_DATE_STEPS,
        _CONVERT_MODIFIED_TO_UTC,
        DROP_MISSING_CATALOG_NUMBER,
    ],
    image_tag="et",
    basisOfRecord="PreservedSpecimen",
)
BIRDS = _build_spec(
    "birds",
    "Birds",
    _VERTEBRATE_MAPPING | {"expedition_name": "eventRemarks"},
    [
        DROP_MISSING_CATALOG_NUMBER,
        CLEAN_WHITESPACE,
        BUILD_ID,
        _CLEAN_LIFE_STAGE,
        *_ALL_DATE_STEPS,
        _build_trim_step("modified", "00"),
        _build_trim_step("modified", "-"),
        _CONVERT_MODIFIED_TO_UTC,
        DROP_DUPLICATES,
    ],
    fields=_BIRD_AND_MAMMAL_FIELDS + " eventRemarks",
    kingdom="Animalia",
)
MAMMALS = _build_spec(
    "mammals",
    "Mammals",
    _VERTEBRATE_MAPPING,
    [
        CLEAN_WHITESPACE,
        BUILD_ID,
        _CLEAN_LIFE_STAGE,
        *_ALL_DATE_STEPS,
        _CONVERT_MODIFIED_TO_UTC,
        DROP_MISSING_CATALOG_NUMBER,
        DROP_DUPLICATES,
    ],
    fields=_BIRD_AND_MAMMAL_FIELDS,
    kingdom="Animalia",
)

DATASETS_WITH_IMAGES = (FISH, HERPTILES, INVERTEBRATES, INVERTEBRATE_TYPES)
DATASETS = (*DATASETS_WITH_IMAGES, BIRDS, MAMMALS)
