"""Shared steps and config builders for the museum's dataset specs."""

from __future__ import annotations

from vitrine.plans.recipe import step

MEDIA_LICENSE = "http://creativecommons.org/licenses/by/4.0/legalcode"

CLEAN_WHITESPACE = step("clean_whitespace")
BUILD_ID = step("generate_occ_id_triplet")
DROP_MISSING_CATALOG_NUMBER = step(
    "drop_empty_rows", column_to_check="catalogNumber"
) | {"label": "drop_blank"}
DROP_MISSING_IDENTIFIER = step("drop_empty_rows", column_to_check="identifier") | {
    "label": "drop_no_file"
}
DROP_DUPLICATES = step("drop_duplicate_rows") | {"label": "drop_repeats"}
BUILD_EVENT_DATE = step(
    "create_date",
    col_year="year",
    col_month="month",
    col_day="day",
    col_date="eventDate",
)

_KEYS = {"occurrence": "occurrenceID", "multimedia": "identifier"}


def build_extract_config(table: str, source_file: str) -> dict:
    """Build an extract config that filters a shared table to one source file."""
    return {"table": table, "where": {"source_file": source_file}}


def build_image_url_step(dataset_tag: str, folder: str = "") -> dict:
    """Build a step that converts file names to media server URLs."""
    prefix = f"https://media.example.org/images?dataset={dataset_tag}&id={folder}"
    return step("addprefix", target_column="identifier", prefix=prefix)


def build_file_exclusion_step(keyword: str) -> dict:
    return step(
        "drop_matched_string", column_to_check="identifier", string_to_match=keyword
    ) | {"label": f"drop_{keyword}"}


def targets(
    dataset: str, output: str, fields: str = "", keyed_table: bool = True
) -> dict:
    """Build the load config for the outputs in the dataset's directory.

    The targets are tab-delimited text, an optional keyed table and, for occurrences, a Darwin Core Archive.
    """
    return {
        "dwc_fields": fields.split(),
        "database_table_pk_column": _KEYS[output],
        "write_to_file": True,
        "targetFilePath": f"{dataset}/text/{output}",
        "delimiter": "\t",
        "write_to_table": keyed_table,
        "tablePath": f"{dataset}/tables/{output}",
        "write_to_dwca": output == "occurrence",
        "dwcaPath": f"{dataset}/{dataset}.zip",
        # Portals fetch a single ZIP file, so write one even if the storage cannot concatenate part files.
        "one_writer": True,
    }


def build_dataset_metadata(dataset: str) -> dict:
    """Build a base spec with the dataset name and Darwin Core Archive metadata."""
    subject = dataset.replace("_", " ")
    return {
        "dataset": dataset,
        "dwca_metadata": {
            "dataset_name": f"Museum holdings: {subject}",
            "description": f"Specimen records of {subject}, from the museum's collection databases.",
            "citation": f"Example Museum of Natural History, holdings of {subject}. Occurrence dataset.",
            "rights": "CC BY 4.0",
            "license": "https://creativecommons.org/licenses/by/4.0/",
        },
    }
