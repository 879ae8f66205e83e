"""Buffer streaming images until a matching specimen arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from vitrine.columns import ROW_ORDER, ColumnNames, as_list, select_columns
from vitrine.operators.projection import union_with_source
from vitrine.operators.skew import balanced_join, prefilter_by_keys
from vitrine.sinks.parquet_table import AppendTable, InsertOnlyTable
from vitrine.streaming.batches import build_batch_writer


class MediaMatcher:
    """Emits each image exactly once, as soon as a specimen with the same join key has arrived.

    Images may stay unmatched indefinitely, so a stream-stream join would accumulate unbounded state
    in a single partition for a hot key. Instead, an unmatched image is written to a table once and
    emitted by the micro-batch in which its specimen first appears.
    """

    def __init__(
        self, images: DataFrame, specimens: DataFrame, key: ColumnNames, base_path: str
    ):
        spark = images.sparkSession
        self._keys = as_list(key)
        images = images.drop(ROW_ORDER)
        specimens = select_columns(specimens, self._keys)
        self._arrivals = union_with_source(
            {"image": images, "specimen": specimens}, "_kind"
        ).dropna(subset=self._keys)
        self._known = InsertOnlyTable(
            spark, f"{base_path}/specimens", self._keys, specimens.schema
        )
        self._early = AppendTable(spark, f"{base_path}/early", images.schema)
        self._released = AppendTable(spark, f"{base_path}/released", images.schema)

    def writer(self) -> DataStreamWriter:
        return build_batch_writer(self._arrivals, self._released, self._match)

    def _match(self, batch_df: DataFrame, tag: str) -> None:
        keys = self._keys
        images = batch_df.filter("_kind = 'image'").drop("_kind")
        specimens = select_columns(
            batch_df.filter("_kind = 'specimen'"), keys
        ).distinct()
        new_keys = self._known.append(self._known.absent(specimens), tag)
        known_keys = prefilter_by_keys(self._known.read(), images, keys)
        buffered_matches = balanced_join(
            prefilter_by_keys(self._early.read(), new_keys, keys),
            new_keys,
            keys,
            "semi",
        )
        self._released.append(
            balanced_join(images, known_keys, keys, "semi").unionByName(
                buffered_matches
            ),
            tag,
        )
        self._early.append(balanced_join(images, known_keys, keys, "anti"), tag)

    def released(self) -> DataFrame:
        return self._released.read()

    def waiting(self) -> DataFrame:
        return balanced_join(self._early.read(), self._known.read(), self._keys, "anti")
