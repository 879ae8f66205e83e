"""Streaming ingestion of delimited file deliveries."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from vitrine.operators.ordering import with_order
from vitrine.sinks.parquet_table import AppendTable, InsertOnlyTable
from vitrine.sources import deliveries
from vitrine.streaming.batches import build_batch_writer


class FileIngestor:
    """Stores the records of each new file, skips duplicate files and tracks rejected ones.

    A file is a duplicate if an earlier one had the same name and content. `columns` maps source
    header names to output column names.
    """

    def __init__(self, spark: SparkSession, folder: str, columns: Mapping[str, str]):
        self._columns = columns
        columns_ddl = "".join(f", `{name}` string" for name in columns.values())
        self._unpacked = AppendTable(
            spark,
            f"{folder}/records",
            f"file_id bigint, file_name string, status string, record_no bigint{columns_ddl}",
        )
        self._seen = InsertOnlyTable(
            spark,
            f"{folder}/files",
            ["file_name", "digest"],
            "file_name string, digest string, file_id bigint",
        )

    def writer(self, files_df: DataFrame) -> DataStreamWriter:
        return build_batch_writer(files_df, self._unpacked, self._ingest)

    def _ingest(self, files_df: DataFrame, tag: str) -> None:
        # Deduplicate by digest to avoid shuffling file contents for the comparison.
        digests_df = with_order(
            files_df.withColumn("digest", F.sha2("file_bytes", 256)), "file_id"
        )
        new_files_df = self._seen.append(
            self._seen.absent(self._seen.candidates(digests_df)), tag
        )
        self._unpacked.append(
            deliveries.unpack_deliveries(
                files_df.join(new_files_df, "file_id", "semi"), self._columns
            ),
            tag,
        )

    def records(self) -> DataFrame:
        return deliveries.get_accepted_records(self._unpacked.read())

    def rejected(self) -> DataFrame:
        return deliveries.rejected_files(self._unpacked.read())
