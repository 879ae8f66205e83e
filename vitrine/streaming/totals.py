"""Compute running totals and upsert them after every micro-batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from vitrine.columns import ColumnNames, as_list
from vitrine.sinks.parquet_table import UpsertTable
from vitrine.streaming.batches import build_batch_writer


class RunningTotals:
    """Maintains a row count (`n_rows`) and additional aggregates per group in Spark's state store.

    State is never evicted, so use a low-cardinality grouping key, such as month. Each micro-batch
    writes only the groups it updated.
    """

    def __init__(
        self,
        rows: DataFrame,
        by: ColumnNames,
        aggregates: list[Column],
        table_path: str,
    ):
        self._totals = rows.groupBy(*as_list(by)).agg(
            F.count("*").alias("n_rows"), *aggregates
        )
        self.table = UpsertTable(
            rows.sparkSession, table_path, by, "n_rows", self._totals.schema
        )

    def writer(self) -> DataStreamWriter:
        return build_batch_writer(self._totals, self.table, self._store).outputMode(
            "update"
        )

    def _store(self, updates_df: DataFrame, tag: str) -> None:
        # A replayed batch must be recomputed to restore Spark's state, so it is not skipped based on
        # its tag. Upserting the same totals again is idempotent.
        self.table.append(updates_df)
