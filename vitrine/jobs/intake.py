"""Jobs that ingest and validate the raw delimited files of the accession register."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.columns import ROW_ORDER, ColumnNames
from vitrine.datasets.accessions import HEADER_MAPPING
from vitrine.functions.values import typed
from vitrine.sinks.transaction import replace_parquet
from vitrine.sources import deliveries
from vitrine.sources.delimited import build_record_filter
from vitrine.sources.tables import read_table
from vitrine.storage import resolve_output_folder

log = logging.getLogger(__name__)

# Maps the header of each non-string column to its target column name and data type.
TYPED_HEADERS = {
    "Antal": ("individualCount", "integer"),
    "Djup m.": ("depth_m", "double"),
    "Utlånad": ("on_loan", "boolean"),
}


def read_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    paths: ColumnNames | None = None,
    **read_options,
) -> DataFrame:
    """Read all export files into one table, aligning columns by header name, and report rejected files.

    Files come from the `export_files` table unless `paths` is given, in which case the `encoding`,
    `delimiter` and `skip_lines` options can be set. A missing path raises an error. The output table
    contains the records plus one row per rejected file, identified by its status.
    """
    if paths is None:
        files = read_table(spark, data_dir, "export_files")
    else:
        files = deliveries.list_deliveries(spark, paths, **read_options)
    parsed = deliveries.unpack_deliveries(files, HEADER_MAPPING)
    stored = replace_parquet(
        parsed, resolve_output_folder(spark, output_dir, "records")
    )
    deliveries.report_rejections(deliveries.rejected_files(stored))
    return deliveries.get_accepted_records(stored).drop(ROW_ORDER)


def audit_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the read status and record count of each export file."""
    return deliveries.audit_deliveries(read_table(spark, data_dir, "export_files"))


def read_typed_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read and cast counts, depths and loan flags. Values that fail to cast are set to null and counted.

    The stored table also includes `bad_text`, which maps each column that failed to cast to its raw value.
    """
    types = dict(TYPED_HEADERS.values())
    header_mapping = {"Catalogue ID": "catalogNumber"} | dict(zip(TYPED_HEADERS, types))
    files = read_table(spark, data_dir, "export_files")
    records = deliveries.get_accepted_records(
        deliveries.unpack_deliveries(files, header_mapping)
    ).drop(ROW_ORDER)

    converted = records.withColumns(
        {"as_typed": F.struct(*types)}
        | {name: typed(F.col(name), data_type) for name, data_type in types.items()}
    )
    cast_errors = [
        F.when(F.col(name).isNull(), F.col("as_typed")[name]) for name in types
    ]
    bad_text = F.map_filter(
        F.map_from_arrays(F.lit([*types]), F.array(*cast_errors)),
        lambda _, text: text.isNotNull(),
    )
    flagged = converted.withColumn("bad_text", bad_text).withColumn(
        "bad_values", F.size("bad_text")
    )

    folder = resolve_output_folder(spark, output_dir, "records")
    stored = replace_parquet(flagged.drop("as_typed"), folder)
    if invalid_count := stored.filter("bad_values > 0").count():
        log.warning(
            "%d record(s) have values that do not fit their type; see bad_text in %s",
            invalid_count,
            folder,
        )
    return stored.drop("bad_text")


def infer_export_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each export file to detect schema drift."""
    return deliveries.infer_delivery_types(read_table(spark, data_dir, "export_files"))


def read_partial_exports(
    spark: SparkSession,
    data_dir: str,
    skip: tuple[int, ...] = (1, 2, 5),
    limit: int = 10,
) -> DataFrame:
    """Preview each file: exclude the record numbers in `skip`, then return the first `limit` records."""
    header_mapping = {
        header: HEADER_MAPPING[header]
        for header in ("Catalogue ID", "Species name", "Locality")
    }
    files = read_table(spark, data_dir, "export_files")
    records = deliveries.get_accepted_records(
        deliveries.unpack_deliveries(files, header_mapping)
    )
    return records.filter(build_record_filter(F.col("record_no"), skip, limit)).drop(
        ROW_ORDER
    )
