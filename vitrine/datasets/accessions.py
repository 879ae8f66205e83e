"""Dataset spec for the accession register, which is ingested from many small delimited files."""

from __future__ import annotations

from vitrine.datasets import common

# Maps source file headers to Darwin Core terms.
HEADER_MAPPING = {
    "Catalogue ID": "catalogNumber",
    "Species name": "scientificName",
    "Collector": "recordedBy",
    "Insamlingsår": "year",
    "Locality": "locality",
    "Type": "typeStatus",
    "Comments": "occurrenceRemarks",
}

# Output columns, in order.
FIELDS = """
    occurrenceID institutionCode collectionCode catalogNumber basisOfRecord scientificName recordedBy
    year locality typeStatus occurrenceRemarks
"""

ACCESSIONS = common.build_dataset_metadata("accessions") | {
    "occurrence": {
        "extract": {"deliveries": "export_files"},
        "mapping": HEADER_MAPPING,
        "defaults": {
            "institutionCode": "MUS",
            "collectionCode": "Accessions",
            "basisOfRecord": "PreservedSpecimen",
        },
        "transformations": [
            common.CLEAN_WHITESPACE,
            common.DROP_MISSING_CATALOG_NUMBER,
            common.BUILD_ID,
            common.DROP_DUPLICATES,
        ],
        "load": common.targets("accessions", "occurrence", FIELDS),
    }
}
