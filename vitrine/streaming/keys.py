"""Insert-only streaming writes, deduplicated by key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from vitrine.sinks.parquet_table import InsertOnlyTable
from vitrine.streaming.batches import build_batch_writer


def insert_new_keys(stream_df: DataFrame, table: InsertOnlyTable) -> DataStreamWriter:
    """Return a writer that inserts the first row for each key not already in the table.

    The table itself serves as the deduplication state. Unlike `dropDuplicates`, this also picks the
    first row within a batch, and accounts for rows written by batch loads.
    """
    return build_batch_writer(
        stream_df,
        table,
        lambda batch_df, tag: table.append(
            table.absent(table.candidates(batch_df)), tag
        ),
    )
