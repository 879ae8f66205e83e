"""Assemble records whose continuation rows may arrive in later micro-batches."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from vitrine.columns import ROW_ORDER, col, data_columns
from vitrine.operators.ordering import merge_continuation_rows
from vitrine.sinks.parquet_table import UpsertTable
from vitrine.storage import HadoopFileSystem
from vitrine.streaming.batches import build_batch_writer


class RecordAssembler:
    """Incrementally maintains a table equal to `merge_continuation_rows` over all rows received.

    Rows must arrive in order. Each micro-batch is merged on its own, then combined with the existing
    records it continues and upserted. The only other state is the key of the record that was still
    open at the end of the batch.
    """

    def __init__(
        self, rows: DataFrame, key: str, separators: Mapping[str, str], table_path: str
    ):
        self._rows = rows
        self._key = key
        self._joined = separators
        self._files = HadoopFileSystem(rows.sparkSession)
        schema = (
            rows.drop(ROW_ORDER).withColumn("n_rows", F.lit(0).cast("bigint")).schema
        )
        self.table = UpsertTable(
            rows.sparkSession, table_path, key, newer_by="n_rows", schema=schema
        )

    def writer(self) -> DataStreamWriter:
        return build_batch_writer(self._rows, self.table, self._extend)

    def _open_key_file(self, tag: str) -> str:
        return f"{self.table.name}/_open_keys/{tag}.json"

    def _extend(self, rows: DataFrame, tag: str) -> None:
        committed_tags = [version.tag for version in self.table.versions.committed()]
        if tag in committed_tags:
            return
        open_key = (
            self._files.read_json(self._open_key_file(committed_tags[-1]))["key"]
            if committed_tags
            else None
        )
        [last_key] = (
            rows.dropna(subset=self._key)
            .agg(F.max_by(col(self._key), ROW_ORDER))
            .first()
        )
        self._files.write_json(
            self._open_key_file(tag),
            {"key": open_key if last_key is None else last_key},
        )

        incoming_df = merge_continuation_rows(
            rows, self._key, self._joined, count="n_rows", open_key=open_key
        )
        existing_df = self.table.current_for(incoming_df).select(
            col(self._key), F.struct("*").alias("_stored")
        )
        existing_record = F.col("_stored")
        merged_columns = {
            name: (
                F.concat_ws(self._joined[name], existing_record[name], col(name))
                if name in self._joined
                else F.coalesce(existing_record[name], col(name))
            )
            for name in data_columns(rows)
        }
        merged_columns["n_rows"] = F.coalesce(
            existing_record["n_rows"], F.lit(0)
        ) + F.col("n_rows")
        self.table.append(
            incoming_df.join(existing_df, self._key, "left").withColumns(
                merged_columns
            ),
            tag,
        )
