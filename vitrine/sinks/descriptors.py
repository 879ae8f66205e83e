"""Build a Darwin Core Archive's `meta.xml` and `eml.xml`, following the public Darwin Core text guide."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields
from typing import NamedTuple
from urllib.parse import quote
from xml.etree.ElementTree import Element, SubElement, indent, tostring

from vitrine.parallel import pickle_module_by_value

pickle_module_by_value(__name__)

DARWIN_CORE = "http://rs.tdwg.org/dwc/terms/"
DUBLIN_CORE = "http://purl.org/dc/terms/"
LOCAL_TERMS = "urn:vitrine:terms/"

OCCURRENCE = DARWIN_CORE + "Occurrence"
MULTIMEDIA = "http://rs.gbif.org/terms/1.0/Multimedia"
CORE_KEY = "occurrenceID"

# Dublin Core terms used in occurrence and multimedia records.
DUBLIN_CORE_TERMS = frozenset(
    "accessRights audience bibliographicCitation contributor created creator description format "
    "identifier language license modified publisher references rightsHolder source title type".split()
)
# Darwin Core terms that describe a museum specimen, grouped by class.
DARWIN_CORE_TERMS = frozenset("""
    institutionID collectionID datasetID institutionCode collectionCode datasetName
    ownerInstitutionCode basisOfRecord informationWithheld dataGeneralizations dynamicProperties

    occurrenceID catalogNumber recordNumber recordedBy recordedByID individualCount organismQuantity
    organismQuantityType sex lifeStage reproductiveCondition behavior establishmentMeans
    occurrenceStatus preparations disposition associatedMedia associatedOccurrences
    associatedReferences associatedSequences associatedTaxa otherCatalogNumbers occurrenceRemarks
    organismID previousIdentifications materialSampleID

    eventID parentEventID fieldNumber eventDate eventTime startDayOfYear endDayOfYear year month day
    verbatimEventDate habitat samplingProtocol samplingEffort fieldNotes eventRemarks

    locationID higherGeography continent waterBody islandGroup island country countryCode
    stateProvince county municipality locality verbatimLocality minimumElevationInMeters
    maximumElevationInMeters verbatimElevation minimumDepthInMeters maximumDepthInMeters
    verbatimDepth locationAccordingTo locationRemarks decimalLatitude decimalLongitude geodeticDatum
    coordinateUncertaintyInMeters coordinatePrecision verbatimCoordinates verbatimLatitude
    verbatimLongitude verbatimCoordinateSystem verbatimSRS footprintWKT georeferencedBy
    georeferencedDate georeferenceProtocol georeferenceSources georeferenceRemarks

    earliestEonOrLowestEonothem latestEonOrHighestEonothem earliestEraOrLowestErathem
    latestEraOrHighestErathem earliestPeriodOrLowestSystem latestPeriodOrHighestSystem
    earliestEpochOrLowestSeries latestEpochOrHighestSeries earliestAgeOrLowestStage
    latestAgeOrHighestStage lowestBiostratigraphicZone highestBiostratigraphicZone
    lithostratigraphicTerms group formation member bed

    identificationID verbatimIdentification identificationQualifier typeStatus identifiedBy
    identifiedByID dateIdentified identificationReferences identificationRemarks

    taxonID scientificNameID scientificName acceptedNameUsage parentNameUsage originalNameUsage
    nameAccordingTo namePublishedIn namePublishedInYear higherClassification kingdom phylum class
    order family subfamily genus subgenus specificEpithet infraspecificEpithet taxonRank
    verbatimTaxonRank scientificNameAuthorship vernacularName nomenclaturalCode taxonomicStatus
    nomenclaturalStatus taxonRemarks
    """.split())


@dataclass(frozen=True)
class Metadata:
    """Dataset-level metadata for an archive."""

    dataset_name: str
    description: str
    citation: str
    rights: str
    license: str

    @classmethod
    def from_mapping(cls, values: Mapping[str, str]) -> Metadata:
        names = [field.name for field in fields(cls)]
        missing = [name for name in names if not str(values.get(name) or "").strip()]
        if missing:
            raise ValueError(f"The archive metadata lacks: {', '.join(missing)}")
        return cls(*(str(values[name]) for name in names))


class TableFiles(NamedTuple):
    row_type: str
    columns: Sequence[str]
    locations: Sequence[str] = ()


def get_term_uri(column: str) -> str:
    """Return the term URI for a column. Unknown names fall back to the local namespace."""
    for namespace, terms in (
        (DUBLIN_CORE, DUBLIN_CORE_TERMS),
        (DARWIN_CORE, DARWIN_CORE_TERMS),
    ):
        if column in terms:
            return namespace + column
    return LOCAL_TERMS + quote(column, safe="")


def build_meta_xml(tables: Sequence[TableFiles], terms: Mapping[str, str]) -> bytes:
    """Build `meta.xml` with each table's dialect, key and terms. The core comes first, followed by its extensions."""
    archive = Element(
        "archive", xmlns="http://rs.tdwg.org/dwc/text/", metadata="eml.xml"
    )
    for position, table in enumerate(tables):
        element = SubElement(
            archive,
            "extension" if position else "core",
            rowType=table.row_type,
            encoding="UTF-8",
            fieldsTerminatedBy="\\t",
            fieldsEnclosedBy='"',
            linesTerminatedBy="\\n",
            ignoreHeaderLines="1",
        )
        files = SubElement(element, "files")
        for location in table.locations:
            SubElement(files, "location").text = location
        SubElement(
            element,
            "coreid" if position else "id",
            index=str(table.columns.index(CORE_KEY)),
        )
        for index, column in enumerate(table.columns):
            SubElement(
                element,
                "field",
                index=str(index),
                term=terms.get(column) or get_term_uri(column),
            )
    return _serialize_xml(archive)


def build_eml_xml(metadata: Metadata) -> bytes:
    """Build `eml.xml`, which describes the dataset in Ecological Metadata Language (EML)."""
    root = Element(
        "eml:eml",
        {"xmlns:eml": "https://eml.ecoinformatics.org/eml-2.2.0"},
        packageId=str(uuid.uuid5(uuid.NAMESPACE_URL, metadata.dataset_name)),
        system="uuid",
    )
    text_by_path = {
        "dataset/title": metadata.dataset_name,
        "dataset/abstract/para": metadata.description,
        "dataset/intellectualRights/para": metadata.rights,
        "dataset/licensed/licenseName": metadata.rights,
        "dataset/licensed/url": metadata.license,
        "additionalMetadata/metadata/gbif/citation": metadata.citation,
    }
    for path, text in text_by_path.items():
        node = root
        for tag in path.split("/"):
            child = node.find(tag)
            node = SubElement(node, tag) if child is None else child
        node.text = text
    return _serialize_xml(root)


def describe(
    tables: Mapping[str, TableFiles],
    metadata: Metadata,
    terms: Mapping[str, str],
    locations: Mapping[str, list[str]],
) -> dict[str, bytes]:
    """Build `meta.xml` and `eml.xml` from each table's file locations. Extensions with no files are omitted."""
    if not locations.get(next(iter(tables))):
        raise ValueError(
            "An archive cannot hold media without the occurrences that they belong to"
        )
    included = [
        table._replace(locations=locations[name])
        for name, table in tables.items()
        if locations.get(name)
    ]
    return {
        "meta.xml": build_meta_xml(included, terms),
        "eml.xml": build_eml_xml(metadata),
    }


def _serialize_xml(root: Element) -> bytes:
    indent(root)
    return tostring(root, encoding="UTF-8", xml_declaration=True)
