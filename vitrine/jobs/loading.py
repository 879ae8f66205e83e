"""Jobs that load records into text files, keyed tables and databases. Each job returns the stored result."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from contextlib import closing
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.columns import ROW_ORDER, ColumnNames
from vitrine.datasets import cryptogams, herbarium
from vitrine.functions.dates import parse_utc, utc_text
from vitrine.operators.cleaning import compose_id, select_clean
from vitrine.operators.projection import (
    rename_columns,
    select_fields,
    union_with_source,
)
from vitrine.parallel import run_concurrently
from vitrine.sinks import delimited
from vitrine.sinks.connections import DatabaseAddress
from vitrine.sinks.database import DatabaseTable
from vitrine.sinks.keyed import KeyedTable
from vitrine.sinks.parquet_table import InsertOnlyTable, UpsertTable
from vitrine.sources.delimited import read_delimited
from vitrine.sources.tables import read_table
from vitrine.storage import HadoopFileSystem, ScratchSpace, resolve_output_folder

log = logging.getLogger(__name__)


def write_delimited(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delimiter: str = "\t",
    encoding: str = "utf-8",
    single_file: bool = False,
) -> DataFrame:
    """Write selected cryptogam fields as delimited text and read them back in a lossless round trip."""
    fields = "row_id catalogNumber recordedBy locality verbatimCoordinates occurrenceRemarks dynamicProperties"
    specimens = rename_columns(
        read_table(spark, data_dir, "cryptogam_specimens"), cryptogams.SPECIMEN_MAPPING
    )
    selected = select_fields(specimens, fields.split())
    path = f"{resolve_output_folder(spark, output_dir, 'text')}/cryptogams.txt"
    written_path = delimited.write_delimited(
        selected, path, delimiter, encoding, single_file=single_file
    )
    return delimited.read_delimited_output(
        spark, written_path, selected.drop(ROW_ORDER).schema, delimiter, encoding
    )


def convert_sheet_exports(
    spark: SparkSession,
    paths: ColumnNames,
    output_dir: str | None = None,
    encoding: str = "utf-16",
    target_encodings: Sequence[str] = ("cp1252", "utf-8"),
) -> DataFrame:
    """Transcode the label columns of tab-delimited herbarium exports without substituting characters.

    Records that cannot be encoded are quarantined unchanged in that encoding's `set_aside` folder. Returns each
    record's `status` per `target_encoding`: `written`, with the values read back from the output, or `unwritable`,
    with its lowest unencodable code point in `bad_code_point`.
    """
    root = resolve_output_folder(spark, output_dir, "encodings")
    text_cols = ["recordedBy", "locality", "occurrenceRemarks"]
    for target in target_encodings:
        delimited.validate_text_format(
            spark, root, target, single_file=False, one_writer=False
        )
    sheets = read_delimited(
        spark, paths, "\t", encoding, types={"row_id": "int"}, markers=()
    )

    def transcode(labels: DataFrame, target: str) -> DataFrame:
        path = f"{root}/{target}/text"
        quarantine_path = f"{root}/{target}/set_aside"
        delimited.write_delimited(labels, path, ";", target, set_aside=quarantine_path)
        dfs_by_status = {
            "written": delimited.read_delimited_output(
                spark, path, labels.schema, ";", target
            ),
            "unwritable": spark.read.parquet(quarantine_path).select(
                "row_id", delimited.BAD_CODE_POINT
            ),
        }
        return union_with_source(dfs_by_status, "status").select(
            "row_id", "status", delimited.BAD_CODE_POINT, *text_cols
        )

    with ScratchSpace(spark, "labels") as scratch:
        labels = scratch.save(
            rename_columns(sheets, herbarium.SHEET_MAPPING).select("row_id", *text_cols)
        )
        results = run_concurrently(
            spark, [partial(transcode, labels, target) for target in target_encodings]
        )
    return union_with_source(dict(zip(target_encodings, results)), "target_encoding")


SHEET_REGISTER_SCHEMA = "catalogNumber string, row_id bigint, collector string, country string, curator_note string, load_no int"
REGISTER_TABLE_DDL = """
    catalogNumber TEXT PRIMARY KEY, row_id BIGINT, collector TEXT, country TEXT, curator_note TEXT, load_no INT
"""


def load_new_keys(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: KeyedTable | None = None,
) -> DataFrame:
    """Populate the sheet register in three overlapping loads, each inserting only new catalogue numbers.

    The last two herbarium files are loaded first, followed by the full export twice. `table` defaults to
    a Parquet table in the output folder. A `DatabaseTable` with the columns of `REGISTER_TABLE_DDL` is written
    in one transaction per batch (1,000 rows by default).
    """
    if table is None:
        table = InsertOnlyTable(
            spark,
            resolve_output_folder(spark, output_dir, "register"),
            "catalogNumber",
            SHEET_REGISTER_SCHEMA,
        )
    sheets = select_clean(
        read_table(spark, data_dir, "herbarium_sheets"),
        "*",
        catalogNumber="herbarium_number",
    )
    initial_batch = sheets.filter(F.col("source_file").isin("sheets_4", "sheets_5"))
    for load_no, batch in enumerate([initial_batch, sheets, sheets], 1):
        table.insert_new(batch.withColumn("load_no", F.lit(load_no)))
    if not isinstance(table, DatabaseTable):
        return table.read()
    stored = table.fetch(sheets, table.columns())
    return stored.withColumns(
        {"row_id": stored.row_id.cast("bigint"), "load_no": stored.load_no.cast("int")}
    )


def load_new_keys_into_database(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run `load_new_keys` against an SQLite table in the output folder."""
    table = _sqlite_table(
        spark, output_dir, "register", "catalogNumber", REGISTER_TABLE_DDL
    )
    return load_new_keys(spark, data_dir, table=table)


def resume_interrupted_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    commits: int = 4,
    stop_after: int = 2,
) -> DataFrame:
    """Simulate failure recovery by interrupting the image load in one batch and then rerunning it."""
    folder = resolve_output_folder(spark, output_dir, "images")
    schema = "identifier string, row_id bigint, catalogNumber string, creator string"
    images = select_clean(
        read_table(spark, data_dir, "herbarium_images"),
        "row_id",
        ROW_ORDER,
        identifier="webb_file_ref_large",
        catalogNumber="herbarienummer",
        creator="imaged_by",
    )

    commit_counter = count()

    def inject_failure(batch: DataFrame) -> None:
        if next(commit_counter) == stop_after:
            raise InterruptedError(f"Stopped after {stop_after} of {commits} commits")

    try:
        InsertOnlyTable(
            spark, folder, "identifier", schema, commits, inject_failure
        ).insert_new(images)
    except InterruptedError as exc:
        log.info("%s; starting again", exc)
    table = InsertOnlyTable(spark, folder, "identifier", schema, commits)
    table.insert_new(images)
    return table.read()


def upsert_latest_version(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the herbarium files one at a time, keeping the most recently modified version of each sheet."""
    table = UpsertTable(
        spark,
        resolve_output_folder(spark, output_dir, "sheets"),
        key="catalogNumber",
        newer_by=["modified", "row_id"],
        schema="catalogNumber string, row_id bigint, modified string, art_id bigint, collector string, "
        "locality string",
    )
    sheets = read_table(spark, data_dir, "herbarium_sheets")
    modified = utc_text(parse_utc(F.col("uppdaterat"))).alias("modified")
    versions = select_clean(sheets, "*", modified, catalogNumber="herbarium_number")
    with ScratchSpace(spark, "deliveries") as scratch:
        for batch in scratch.save_apart(
            versions.select("source_file", *table.columns()), "source_file"
        ):
            table.merge(batch)
    return table.read()


# The catalogue database compares IDs case-insensitively and catalogue numbers numerically: 007 is a duplicate of 7.
CATALOGUE_TABLE_DDL = """
    occurrenceID TEXT COLLATE NOCASE PRIMARY KEY,
    row_id INTEGER NOT NULL,
    collectionCode TEXT NOT NULL,
    catalogNumber INTEGER NOT NULL,
    scientificName TEXT NOT NULL,
    individualCount INTEGER,
    year INTEGER,
    locality TEXT,
    UNIQUE (collectionCode, catalogNumber)
"""


def _sqlite_table(
    spark: SparkSession, output_dir: str | None, name: str, key: str, columns_ddl: str
) -> DatabaseTable:
    """Get or create an SQLite table. No server is needed, but the folder must be mounted on all executors."""
    fs = HadoopFileSystem(spark)
    folder = resolve_output_folder(spark, output_dir, "database")
    if not (path := fs.mounted_path(f"{folder}/museum.db")):
        raise ValueError(
            f"An SQLite file cannot be kept in {folder}; pass the `table` of a database"
        )
    fs.make_folder(folder)
    connect = DatabaseAddress("sqlite", path).connector()
    with closing(connect()) as connection:
        connection.execute(f"CREATE TABLE IF NOT EXISTS {name} ({columns_ddl})")
    return DatabaseTable(connect, name, key, "sqlite", connections=4)


def load_with_database_rules(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: DatabaseTable | None = None,
) -> DataFrame:
    """Load zoology specimens that have a catalogue number into a database and return a row-level reconciliation.

    `outcome` is `stored`, `coerced` if type coercion changed a value, or `skipped` if an index or
    constraint rejected the row; `warning` describes the change or names the violated constraint.
    `table` must have the columns of `CATALOGUE_TABLE_DDL` and defaults to an SQLite table in the output folder.
    """
    table = table or _sqlite_table(
        spark, output_dir, "occurrence", "occurrenceID", CATALOGUE_TABLE_DDL
    )
    records = _build_animal_records(
        read_table(spark, data_dir, "zoology_specimens"), year="coll_year"
    )
    table.insert_new(records)
    return table.reconcile(records, stamp="row_id")


def load_hand_typed_additions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: DatabaseTable | None = None,
) -> DataFrame:
    """Load the zoology additions like `load_with_database_rules`, expecting many coerced or skipped rows.

    A catalogue number may appear as `7`, `007` or `7.0`, and its first row often lacks the required name, so
    a later row is stored instead. The additions are loaded into a separate table for review before any merge.
    """
    table = table or _sqlite_table(
        spark, output_dir, "addition", "occurrenceID", CATALOGUE_TABLE_DDL
    )
    records = _build_animal_records(read_table(spark, data_dir, "zoology_additions"))
    table.insert_new(records)
    return table.reconcile(records, stamp="row_id")


def _build_animal_records(df: DataFrame, **extra_cols: str) -> DataFrame:
    specimens = select_clean(
        df,
        "row_id",
        ROW_ORDER,
        F.col("source_file").alias("collectionCode"),
        catalogNumber="catalog_number",
        scientificName="scientific_name",
        individualCount="individual_count",
        locality="locality",
        **extra_cols,
    )
    return compose_id(
        specimens.dropna(subset="catalogNumber"),
        ["collectionCode", "catalogNumber"],
        "occurrenceID",
    )
