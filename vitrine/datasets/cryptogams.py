"""Dataset specs for algae, fungi and mosses, which share a source schema, an image export and two chained lookups."""

from __future__ import annotations

from vitrine.datasets import common

# Maps source columns to Darwin Core terms.
SPECIMEN_MAPPING = {
    "registreringsnummer_text": "catalogNumber",
    "aendrad_datum": "modified",
    "lokal": "locality",
    "habitat_substrat": "habitat",
    "land": "country",
    "provins": "stateProvince",
    "distrikt": "municipality",
    "webbkoordinat": "verbatimCoordinates",
    "insamlare": "recordedBy",
    "insamlingsnummer": "recordNumber",
    "insamlingsaar": "year",
    "insamlingsmaanad": "month",
    "insamlingsdag": "day",
    "typ": "typeStatus",
    "annan_etikettinformation": "occurrenceRemarks",
    "namn_med_auktor": "originalNameUsage",
}
NAME_MAPPING = {
    "namn": "scientificName",
    "auktor": "scientificNameAuthorship",
    "slaekte": "genus",
}
IMAGE_MAPPING = {
    "fk_registreringsnummer": "catalogNumber",
    "fotograf": "creator",
    "bildtext": "description",
    "webbsoekvaeg1": "identifier",
}

# Output columns, in order.
FIELDS = """
    occurrenceID institutionCode collectionCode institutionID collectionID catalogNumber modified
    basisOfRecord typeStatus occurrenceRemarks recordedBy recordNumber year month day eventDate country
    stateProvince municipality locality verbatimCoordinates habitat kingdom originalNameUsage genus
    scientificName scientificNameAuthorship
"""
MEDIA_FIELDS = "occurrenceID identifier creator description license"


def _build_spec(name: str, collection_code: str, **constants: str) -> dict:
    codes = {"institutionCode": "HB", "collectionCode": collection_code}
    defaults = {
        "basisOfRecord": "PreservedSpecimen",
        "institutionID": "",
        "collectionID": "",
        "kingdom": "",
    }
    return common.build_dataset_metadata(name) | {
        "occurrence": {
            "extract": common.build_extract_config("cryptogam_specimens", name),
            "mapping": SPECIMEN_MAPPING,
            "defaults": codes | defaults | constants,
            "transformations": [
                common.CLEAN_WHITESPACE,
                common.DROP_MISSING_CATALOG_NUMBER,
                common.BUILD_ID,
                common.BUILD_EVENT_DATE,
            ],
            "load": common.targets(name, "occurrence", FIELDS),
        },
        "catalog": {"extract": {"table": "cryptogam_catalog"}},
        "names": {"extract": {"table": "cryptogam_names"}, "mapping": NAME_MAPPING},
        "merges": [
            {"source": "catalog", "left_on": "katalog_id", "right_on": "katalog_id"},
            {"source": "names", "left_on": "katalognamns_id", "right_on": "namn_id"},
        ],
        "multimedia": {
            "extract": {"table": "cryptogam_images"},
            "mapping": IMAGE_MAPPING,
            "defaults": codes | {"license": common.MEDIA_LICENSE},
            "transformations": [
                # Exclude thumbnails and oversized copies.
                common.build_file_exclusion_step("tumme"),
                common.build_file_exclusion_step("stor"),
                common.DROP_MISSING_IDENTIFIER,
                common.build_image_url_step("kbo"),
                common.BUILD_ID,
            ],
            "load": common.targets(name, "multimedia", MEDIA_FIELDS),
        },
    }


ALGAE = _build_spec("algae", "Algae")
FUNGI = _build_spec("fungi", "HB-Fungi")
MOSSES = _build_spec(
    "mosses",
    "HB-Bryophytes",
    institutionID="HB",
    collectionID="urn:example:bryophytes",
    kingdom="Plantae",
)

DATASETS = (ALGAE, FUNGI, MOSSES)
