"""Dataset specs for vascular plants and pollen, split from one herbarium export by sub-collection."""

from __future__ import annotations

from vitrine.datasets import common
from vitrine.plans.recipe import step

POLLEN_COLLECTION = "Pollensamlingen"

# Maps source columns to Darwin Core terms.
SHEET_MAPPING = {
    "herbarium_number": "catalogNumber",
    "uppdaterat": "modified",
    "familj": "family",
    "specie": "specificEpithet",
    "auktor": "scientificNameAuthorship",
    "infraspec_taxa1": "infraspecificEpithet",
    "type_status": "typeStatus",
    "basionym": "originalNameUsage",
    "collector": "recordedBy",
    "insamlingsnummer": "fieldNumber",
    "startar": "year",
    "startmanad": "month",
    "startdag": "day",
    "province": "stateProvince",
    "parish": "municipality",
    "label_comments": "occurrenceRemarks",
    "altitud_min_m": "minimumElevationInMeters",
    "altitud_max_m": "maximumElevationInMeters",
}
IMAGE_MAPPING = {
    "herbarienummer": "catalogNumber",
    "imaged_by": "creator",
    "webb_file_ref_large": "identifier",
}

# Options for reading herbarium sheet records from files; the caller supplies the paths.
SHEET_READ_OPTIONS = {
    "delimiter": ";",
    "encoding": "utf-8",
    "dtype": {"row_id": "int", "art_id": "int"},
    "order_by": "row_id",
}

# Source columns for degrees, minutes, seconds and direction.
LATITUDE_PARTS = (
    "latitud_grader",
    "latitud_minuter",
    "latitud_sekunder",
    "latitud_riktning",
)
LONGITUDE_PARTS = (
    "longitud_grader",
    "longitud_minuter",
    "longitud_sekunder",
    "longitud_riktning",
)

# Output columns, in order.
FIELDS = """
    type modified institutionID institutionCode collectionID collectionCode catalogNumber occurrenceID
    basisOfRecord typeStatus occurrenceRemarks recordedBy fieldNumber year month day eventDate country
    stateProvince municipality locality habitat minimumElevationInMeters maximumElevationInMeters
    verbatimLatitude verbatimLongitude kingdom family genus specificEpithet scientificNameAuthorship
    infraspecificEpithet scientificName originalNameUsage
"""
MEDIA_FIELDS = "occurrenceID identifier creator license"

_POLLEN_FILTER_PARAMS = {
    "column_to_check": "herbarium",
    "string_to_match": POLLEN_COLLECTION,
}
KEEP_POLLEN = step("select_matched_string", **_POLLEN_FILTER_PARAMS) | {
    "label": "keep_pollen"
}
DROP_POLLEN = step("drop_matched_string", **_POLLEN_FILTER_PARAMS) | {
    "label": "drop_pollen"
}


def _build_coordinate_step(source_columns: tuple[str, ...], target_column: str) -> dict:
    degrees, minutes, seconds, direction = source_columns
    return step(
        "generate_dms_coordinates_column",
        degrees_column_name=degrees,
        minutes_column_name=minutes,
        seconds_column_name=seconds,
        direction_column_name=direction,
        dms_column_name=target_column,
    )


def _build_spec(
    name: str,
    filters: list[dict],
    institution_code: str,
    collection_code: str,
    institution_id: str = "",
) -> dict:
    codes = {"institutionCode": institution_code, "collectionCode": collection_code}
    constants = {
        "institutionID": institution_id,
        "collectionID": "",
        "type": "PhysicalObject",
        "basisOfRecord": "PreservedSpecimen",
        "kingdom": "Plantae",
    }
    return common.build_dataset_metadata(name) | {
        "occurrence": {
            "extract": {"table": "herbarium_sheets"},
            "mapping": SHEET_MAPPING,
            "defaults": codes | constants,
            "transformations": [
                common.CLEAN_WHITESPACE,
                *filters,
                common.BUILD_ID,
                common.BUILD_EVENT_DATE,
                _build_coordinate_step(LATITUDE_PARTS, "verbatimLatitude"),
                _build_coordinate_step(LONGITUDE_PARTS, "verbatimLongitude"),
            ],
            "load": common.targets(name, "occurrence", FIELDS, keyed_table=False),
        },
        "names": {
            "extract": {"table": "herbarium_taxa"},
            "mapping": {"slakte_plus_art": "scientificName"},
        },
        "merges": [{"source": "names", "left_on": "art_id", "right_on": "art_id"}],
        "multimedia": {
            "extract": {"table": "herbarium_images"},
            "mapping": IMAGE_MAPPING,
            "defaults": codes | {"license": common.MEDIA_LICENSE},
            "transformations": [
                common.DROP_DUPLICATES,
                common.DROP_MISSING_IDENTIFIER,
                common.build_image_url_step("fbo"),
                common.BUILD_ID,
            ],
            "load": common.targets(name, "multimedia", MEDIA_FIELDS, keyed_table=False),
        },
    }


VASCULAR_PLANTS = _build_spec(
    "vascular_plants",
    [common.DROP_MISSING_CATALOG_NUMBER, DROP_POLLEN],
    "HB",
    "VascularPlants",
    "urn:example:hb",
)
POLLEN = _build_spec(
    "pollen",
    [KEEP_POLLEN, common.DROP_MISSING_CATALOG_NUMBER],
    "MUS",
    "POLLENREFERENCE",
)

DATASETS = (VASCULAR_PLANTS, POLLEN)
