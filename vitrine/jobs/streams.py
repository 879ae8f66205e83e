"""Streaming jobs backfilled from the stored tables. Each job returns its output table.

Source tables are replayed in several batches, and every job is stopped and restarted between batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.columns import ROW_ORDER
from vitrine.datasets import herbarium
from vitrine.datasets.accessions import HEADER_MAPPING
from vitrine.functions.dates import utc_month
from vitrine.jobs.cleaning import select_animal_fossil_rows
from vitrine.operators.cleaning import select_clean
from vitrine.operators.projection import union_with_source
from vitrine.plans.steps import SYNONYM_SEPARATORS, with_synonym_remarks
from vitrine.session import bind_to_session, side_session
from vitrine.sinks.parquet_table import InsertOnlyTable
from vitrine.sources.tables import read_table
from vitrine.storage import ScratchSpace
from vitrine.streaming.datasets import OccurrenceStream
from vitrine.streaming.files import FileIngestor
from vitrine.streaming.keys import insert_new_keys
from vitrine.streaming.media import MediaMatcher
from vitrine.streaming.records import RecordAssembler
from vitrine.streaming.replay import TableReplay, backfill
from vitrine.streaming.totals import RunningTotals


def _create_replay(
    spark: SparkSession, data_dir: str, table_name: str, *columns: str
) -> TableReplay:
    return TableReplay(
        read_table(spark, data_dir, table_name).select(
            "row_id", "source_file", *columns
        ),
        by="row_id",
    )


def stream_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest accession files as they arrive, skipping duplicate files and quarantining invalid ones."""
    replay = TableReplay(read_table(spark, data_dir, "export_files"), by="file_id")
    ingestor = FileIngestor(spark, ScratchSpace(spark, "intake").path, HEADER_MAPPING)
    backfill([replay], ingestor.writer(replay.stream))
    return ingestor.records().drop("typeStatus", "occurrenceRemarks", ROW_ORDER)


def stream_publish_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean incoming herbarium sheets, add scientific names, and route them to the vascular plant or pollen dataset."""
    replay = TableReplay(read_table(spark, data_dir, "herbarium_sheets"), by="row_id")
    tables = {
        "herbarium_sheets": replay.stream,
        "herbarium_taxa": read_table(spark, data_dir, "herbarium_taxa"),
    }
    output_dir = ScratchSpace(spark, "sheets").path
    outputs = {
        spec["dataset"]: OccurrenceStream(
            spark, spec, tables.get, f"{output_dir}/{spec['dataset']}"
        )
        for spec in herbarium.DATASETS
    }
    backfill([replay], *(output.writer() for output in outputs.values()))
    columns = "row_id occurrenceID scientificName eventDate verbatimLatitude verbatimLongitude locality".split()
    return union_with_source(
        {name: output.stored().select(columns) for name, output in outputs.items()},
        "dataset",
    )


def stream_new_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an insert-only table of zoology specimens, keeping the first record seen for each key."""
    columns = {
        "catalogNumber": "catalog_number",
        "scientificName": "scientific_name",
        "recordedBy": "recorded_by",
        "locality": "locality",
    }
    replay = _create_replay(spark, data_dir, "zoology_specimens", *columns.values())
    specimens = select_clean(
        replay.stream, ROW_ORDER, "row_id", "source_file", **columns
    )
    key_columns = ["source_file", "catalogNumber"]
    schema = specimens.select(
        *key_columns, "row_id", "scientificName", "recordedBy", "locality"
    ).schema
    table = InsertOnlyTable(
        spark, ScratchSpace(spark, "animals").path, key_columns, schema
    )
    backfill([replay], insert_new_keys(specimens, table))
    return table.read()


def stream_media_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each zoology image as soon as it has a matching specimen, regardless of arrival order."""
    image_replay = _create_replay(
        spark, data_dir, "zoology_images", "catalog_number", "image_file_name"
    )
    specimen_replay = _create_replay(
        spark, data_dir, "zoology_specimens", "catalog_number"
    )
    images = select_clean(
        image_replay.stream,
        "row_id",
        "source_file",
        catalogNumber="catalog_number",
        identifier="image_file_name",
    )
    specimens = select_clean(
        specimen_replay.stream, "source_file", catalogNumber="catalog_number"
    )
    matcher = MediaMatcher(
        images.dropna(), specimens, specimens.columns, ScratchSpace(spark, "media").path
    )
    backfill([image_replay, specimen_replay], matcher.writer())
    return matcher.released()


def stream_collapse_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble animal fossil records whose synonyms may arrive in later batches."""
    columns = ["genus", "type_status", "species_name", "author"]
    replay = _create_replay(spark, data_dir, "fossil_records", "catalogue_id", *columns)
    fossils = with_synonym_remarks(
        select_animal_fossil_rows(replay.stream, *columns), "species_name", "author"
    )
    assembler = RecordAssembler(
        fossils.drop("species_name", "author"),
        "catalogNumber",
        SYNONYM_SEPARATORS,
        ScratchSpace(spark, "fossils").path,
    )
    backfill([replay], assembler.writer())
    return assembler.table.read().select(
        "catalogNumber", "n_rows", "genus", "type_status", "taxonRemarks"
    )


def stream_monthly_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cryptogam records by collection and entry month, including arbitrarily late data."""
    # Use few state partitions: each writes files in every batch, and there are only a few thousand months.
    stream_spark = side_session(spark, {"spark.sql.shuffle.partitions": "4"})
    replay = _create_replay(
        stream_spark,
        data_dir,
        "cryptogam_specimens",
        "skapad_datum",
        "registreringsnummer_text",
        "katalog_id",
    )
    month = F.coalesce(utc_month(F.col("skapad_datum")), F.lit("unknown")).alias(
        "entry_month"
    )
    entries = select_clean(
        replay.stream,
        "source_file",
        month,
        "katalog_id",
        number="registreringsnummer_text",
    )
    null_counts = [
        F.count_if(F.col("number").isNull()).alias("n_unnumbered"),
        F.count_if(F.col("katalog_id").isNull()).alias("n_unfiled"),
    ]
    totals = RunningTotals(
        entries,
        ["source_file", "entry_month"],
        null_counts,
        ScratchSpace(spark, "entries").path,
    )
    backfill([replay], totals.writer())
    return bind_to_session(spark, totals.table.read())
