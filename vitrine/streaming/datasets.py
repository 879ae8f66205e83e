"""Publish occurrences from a stream, using the same specs as the batch jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from vitrine.columns import ROW_ORDER
from vitrine.operators.ordering import source_position
from vitrine.plans.dataset import DatasetPlan
from vitrine.plans.registry import Section
from vitrine.plans.spec import CORE, DatasetSpec
from vitrine.sinks.parquet_table import AppendTable
from vitrine.sources.tables import ROW_ID, TableLoader
from vitrine.streaming.batches import build_batch_writer


class OccurrenceStream:
    """Appends a dataset's occurrences, each with its source `row_id`, to a Parquet table.

    `tables` returns a stream for the occurrence source and static tables for the lookups. The recipe
    must use only row-level steps, as deduplication and aggregation need the whole export. Lookups are
    joined per micro-batch, so that a batch's hot keys are split when a lookup is too large to broadcast.
    """

    def __init__(
        self, spark: SparkSession, spec: Section, tables: TableLoader, folder: str
    ):
        self._plan = DatasetPlan(spark, DatasetSpec.parse(spec), tables)
        self._cleaned = self._plan.cleaned(CORE)
        self._table = AppendTable(spark, folder, self._published(self._cleaned).schema)

    def writer(self) -> DataStreamWriter:
        return build_batch_writer(
            self._cleaned,
            self._table,
            lambda batch_df, tag: self._table.append(self._published(batch_df), tag),
        )

    def _published(self, cleaned_df: DataFrame) -> DataFrame:
        occurrences_df = self._plan.occurrences(self._plan.with_lookups(cleaned_df))
        return occurrences_df.withColumn(ROW_ID, source_position(occurrences_df)).drop(
            ROW_ORDER
        )

    def stored(self) -> DataFrame:
        return self._table.read()
