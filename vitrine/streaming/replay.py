"""Backfill a streaming job from a stored table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from vitrine.columns import ROW_ORDER
from vitrine.operators.skew import estimate_input_bytes, ensure_parallelism
from vitrine.sources.tables import with_arrival_order
from vitrine.storage import HadoopFileSystem, ScratchSpace

MIN_DELIVERIES = 3
# Target on-disk size of each delivery. Larger tables are split into more deliveries.
DELIVERY_BYTES = 256 << 30


class TableReplay:
    """Replays a table as a file stream, range-partitioned on column `by` into ordered deliveries."""

    def __init__(self, rows: DataFrame, by: str, deliveries: int | None = None):
        spark = rows.sparkSession
        rows = rows.drop(ROW_ORDER)
        deliveries = deliveries or max(
            MIN_DELIVERIES, estimate_input_bytes(rows) // DELIVERY_BYTES
        )
        self._files = HadoopFileSystem(spark)
        self._folder = ScratchSpace(spark, "replay").path
        bounds = rows.approxQuantile(
            by, [n / deliveries for n in range(deliveries)], 0.01
        )[1:]
        delivery_id = F.size(
            F.filter(
                F.lit([*map(int, bounds)]).cast("array<long>"),
                lambda bound: F.col(by) > bound,
            )
        )
        partitioned_df = ensure_parallelism(rows, by).withColumn(
            "delivery", delivery_id
        )
        partitioned_df.write.partitionBy("delivery").parquet(f"{self._folder}/pending")
        self._pending = [
            n for n in range(deliveries) if self._files.exists(self._staged(n))
        ]

        self._files.make_folder(f"{self._folder}/arrived")
        reader = spark.readStream.schema(rows.schema).option(
            "recursiveFileLookup", True
        )
        self.stream = with_arrival_order(reader.parquet(f"{self._folder}/arrived"))

    def _staged(self, delivery_id: int) -> str:
        return f"{self._folder}/pending/delivery={delivery_id}"

    def deliver_next(self) -> bool:
        """Move the next staged partition into the stream's source directory. Return False if none remain."""
        if not self._pending:
            return False
        delivery_id = self._pending.pop(0)
        self._files.rename(
            self._staged(delivery_id), f"{self._folder}/arrived/{delivery_id}"
        )
        return True


def run_available_now(*writers: DataStreamWriter) -> None:
    """Resume each query from its checkpoint, process all available data and stop, as a scheduled job would."""
    queries = [writer.trigger(availableNow=True).start() for writer in writers]
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def backfill(replays: Sequence[TableReplay], *writers: DataStreamWriter) -> None:
    """Replay the tables one delivery at a time, restarting the queries for each delivery."""
    while [replay for replay in replays if replay.deliver_next()]:
        run_available_now(*writers)
