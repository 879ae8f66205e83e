"""Run a batch step on each micro-batch with `foreachBatch`."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from vitrine.sinks.parquet_table import AppendTable


def build_batch_writer(
    stream_df: DataFrame,
    target: AppendTable,
    write_batch: Callable[[DataFrame, str], None],
) -> DataStreamWriter:
    """Return a writer that calls `write_batch(batch_df, tag)` for each micro-batch.

    The checkpoint is stored in the target table's directory, alongside the commits tagged with its batch IDs.
    """
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: write_batch(batch_df, f"batch{batch_id}")
    )
    return writer.option("checkpointLocation", f"{target.name}/_checkpoint")
