"""Plant and animal fossils. Animal records run over several rows and list their own images."""

from __future__ import annotations

from vitrine.datasets import common
from vitrine.plans.recipe import step

# Export columns and the Darwin Core terms that they hold.
RECORD_MAPPING = {
    "catalogue_id": "catalogNumber",
    "date_stamp": "modified",
    "taxon_class": "class",
    "taxon_order": "order",
    "taxon_family": "family",
    "species": "specificEpithet",
    "authority": "scientificNameAuthorship",
    "type_status": "typeStatus",
    "identified_by": "identifiedBy",
    "identified_year": "dateIdentified",
    "collector": "recordedBy",
    "coll_year": "year",
    "coll_month": "month",
    "coll_day": "day",
    "lithostratigraphy": "lithostratigraphicTerms",
    "period_max": "earliestPeriodOrLowestSystem",
    "epoch_max": "earliestEpochOrLowestSeries",
    "stage_max": "earliestAgeOrLowestStage",
    "period_min": "latestPeriodOrHighestSystem",
    "epoch_min": "latestEpochOrHighestSeries",
    "stage_min": "latestAgeOrHighestStage",
    "latitude": "verbatimLatitude",
    "longitude": "verbatimLongitude",
    "county_parish": "county",
    "region_state": "stateProvince",
    "water_body": "waterBody",
}

# The published columns, in order. Only animal records have taxonRemarks.
FIELDS = """
    occurrenceID institutionCode collectionCode catalogNumber basisOfRecord modified phylum class order
    family genus specificEpithet scientificNameAuthorship typeStatus taxonRemarks identifiedBy
    dateIdentified recordedBy year month day eventDate continent waterBody country stateProvince county
    locality verbatimLatitude verbatimLongitude lithostratigraphicTerms earliestPeriodOrLowestSystem
    earliestEpochOrLowestSeries earliestAgeOrLowestStage latestPeriodOrHighestSystem
    latestEpochOrHighestSeries latestAgeOrHighestStage dynamicProperties
"""

_CODES = {"institutionCode": "MUS", "collectionCode": "PAL"}

# Records share an ID only if their numbers differ in white space alone. Naming that group in the key changes
# no result, and lets the repeats be dropped in the shuffle that the fold has made.
_MERGE_SYNONYMS = step(
    "pal_fix_synonyms",
    species="species_name",
    author="author",
    number_group="numberGroup",
)
_DROP_MERGED_DUPLICATES = common.DROP_DUPLICATES | {
    "params": {"key": ["numberGroup", "occurrenceID"]}
}


def _build_spec(name: str, drop_repeats: dict, *folding: dict) -> dict:
    return common.build_dataset_metadata(name) | {
        "occurrence": {
            "extract": common.build_extract_config("fossil_records", name),
            "mapping": RECORD_MAPPING,
            "defaults": _CODES | {"basisOfRecord": "FossilSpecimen"},
            "transformations": [
                step("pal_move_continents"),
                step("pal_move_oceans"),
                common.BUILD_ID,
                step("pal_adhoc_transform", place="locality_name", site="site_name"),
                step("convert_date_columns", date_column="createdDate"),
                step("create_dynamicproperties", list_of_columns=["createdDate"]),
                *folding,
                common.BUILD_EVENT_DATE,
                common.CLEAN_WHITESPACE,
                drop_repeats,
                common.DROP_MISSING_CATALOG_NUMBER,
            ],
            "load": common.targets(name, "occurrence", FIELDS),
        }
    }


PLANT_FOSSILS = _build_spec("plant_fossils", common.DROP_DUPLICATES)
ANIMAL_FOSSILS = _build_spec(
    "animal_fossils",
    _DROP_MERGED_DUPLICATES,
    _MERGE_SYNONYMS | {"label": "fold_records"},
) | {
    "multimedia": {
        "extract": common.build_extract_config("fossil_records", "animal_fossils"),
        "mapping": {"catalogue_id": "catalogNumber", "associated_media": "identifier"},
        "defaults": _CODES | {"type": "StillImage", "license": common.MEDIA_LICENSE},
        "transformations": [
            common.CLEAN_WHITESPACE,
            common.DROP_MISSING_CATALOG_NUMBER,
            common.DROP_MISSING_IDENTIFIER,
            common.BUILD_ID,
            step("split_and_explode", column="identifier", delimiter="/")
            | {"label": "split_files"},
            common.build_file_exclusion_step("thumb"),
            common.build_image_url_step("pal"),
        ],
        "load": common.targets(
            "animal_fossils", "multimedia", "occurrenceID identifier type license"
        ),
    }
}

DATASETS = (PLANT_FOSSILS, ANIMAL_FOSSILS)
