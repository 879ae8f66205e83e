"""Base class and deduplication helpers for target tables with a unique key."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from dataclasses import dataclass, field
from threading import RLock
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from vitrine.columns import (
    ROW_ORDER,
    col,
    select_columns,
    quoted,
    require_columns,
    text_col,
)
from vitrine.functions.text import is_non_empty
from vitrine.operators.ordering import keep_first
from vitrine.operators.skew import Bitmap, fits_one_task, key_hash
from vitrine.storage import ScratchSpace

log = logging.getLogger(__name__)

# Maximum size of the duplicate-key bitmap, in words. False positives only cause more rows to be shuffled.
REPEAT_WORDS = 1 << 19


@dataclass(frozen=True)
class LoadReport:
    """Metrics for one load. `warnings` counts the target's warnings by kind, each with a sample message."""

    rows_offered: int
    distinct_keys: int
    rows_inserted: int
    warnings: dict[str, int] = field(default_factory=dict)


class KeyCounts(NamedTuple):
    """Counts of total rows, rows whose first key column is not blank, and distinct keys."""

    rows: int
    filled: int
    distinct: int


class CountedRows:
    """A DataFrame wrapper that memoizes counts and deduplication per set of key columns, for reuse across targets.

    Safe to use from multiple threads.
    """

    def __init__(self, rows: DataFrame):
        self.rows, self._lock = rows, RLock()
        self._censuses: dict[tuple[str, ...], KeyCounts] = {}
        self._first_rows: dict[tuple[str, ...], DataFrame] = {}

    @classmethod
    def of(cls, rows: DataFrame | CountedRows) -> CountedRows:
        return rows if isinstance(rows, cls) else cls(rows)

    def count(self) -> int:
        with self._lock:
            return (
                next(iter(self._censuses.values())).rows
                if self._censuses
                else self.rows.count()
            )

    def census(self, *keys: str) -> KeyCounts:
        with self._lock:
            if keys not in self._censuses:
                count_exprs = (
                    F.count("*"),
                    F.count_if(is_non_empty(text_col(keys[0]))),
                    F.count_distinct(*map(col, keys)),
                )
                self._censuses[keys] = KeyCounts(*self.rows.agg(*count_exprs).first())
            return self._censuses[keys]

    def first_rows(self, *keys: str) -> DataFrame:
        """Return the first row per key, skipping the full-row shuffle if there are no duplicates."""
        with self._lock:
            if keys not in self._first_rows:
                deduped_df = keep_first(self.rows, keys)
                counts = self.census(*keys)
                duplicate_count = counts.rows - counts.distinct
                self._first_rows[keys] = (
                    self._for_targets(deduped_df, keys, duplicate_count)
                    if duplicate_count
                    else self.rows
                )
            return self._first_rows[keys]

    def _for_targets(
        self, deduped_df: DataFrame, keys: tuple[str, ...], duplicate_count: int
    ) -> DataFrame:
        """Return the same rows as `deduped_df`. Subclasses may use a plan that is cheaper for targets to read."""
        return deduped_df


class MaterializedRows(CountedRows):
    """Rows that are cheap to rescan, so deduplication only needs to shuffle potential duplicates.

    A bitmap of duplicate keys identifies those rows. With `reused`, their deduplicated result is materialized.
    """

    def __init__(self, rows: DataFrame, scratch: ScratchSpace, reused: bool):
        super().__init__(rows)
        self._scratch = scratch
        self._keep = scratch.save if reused else lambda rows: rows

    def _for_targets(
        self, deduped_df: DataFrame, keys: tuple[str, ...], duplicate_count: int
    ) -> DataFrame:
        # Non-string keys can be equal even when their string representations, and therefore their hashes, differ.
        if fits_one_task(self.rows) or any(
            self.rows.schema[key].dataType != StringType() for key in keys
        ):
            return self._keep(deduped_df)
        bitmap = Bitmap(min(duplicate_count, REPEAT_WORDS))
        hashed_key = key_hash(keys)
        duplicate_hashes_df = (
            self.rows.groupBy(hashed_key.alias("hash")).count().filter("count > 1")
        )
        bitmap_df = F.broadcast(
            self._scratch.save(bitmap.of(duplicate_hashes_df, F.col("hash")))
        )
        unique_df, possible_duplicates_df = (
            self.rows.join(bitmap_df, bitmap.holds(hashed_key), how)
            for how in ("anti", "semi")
        )
        return unique_df.union(self._keep(keep_first(possible_duplicates_df, keys)))


class KeyedTable(ABC):
    """A target table with at most one row per key."""

    name: str
    keys: list[str]

    @abstractmethod
    def columns(self) -> list[str]:
        """Return the column names of the existing table."""

    @abstractmethod
    def _insert_absent(self, candidates_df: DataFrame) -> tuple[int, dict[str, int]]:
        """Insert candidate rows whose key is not in the table. Return the inserted row count and any warnings."""

    def _storable(self, incoming_df: DataFrame) -> DataFrame:
        """Drop rows with a null key and data columns that are not in the target table."""
        allowed_columns = {*self.columns(), ROW_ORDER}
        projected_df = select_columns(
            incoming_df,
            [name for name in incoming_df.columns if name in allowed_columns],
        )
        require_columns(projected_df, *self.keys)
        return projected_df.dropna(subset=[quoted(key) for key in self.keys])

    def candidates(self, incoming_df: DataFrame) -> DataFrame:
        """Return the first row per non-null key, projected to the target table's columns."""
        return keep_first(self._storable(incoming_df), self.keys)

    def _worth_offering(self, incoming: CountedRows) -> DataFrame:
        """Deduplicate by key, since a table that accepts every new key only needs the first row of each."""
        return incoming.first_rows(*self.keys)

    def insert_new(self, incoming: DataFrame | CountedRows) -> LoadReport:
        """Insert the first valid row of each new key. Existing rows are never updated, so the load is idempotent."""
        incoming = CountedRows.of(incoming)
        candidates_df = self._storable(self._worth_offering(incoming))
        counts = incoming.census(*self.keys)
        report = LoadReport(
            counts.rows, counts.distinct, *self._insert_absent(candidates_df)
        )
        log.log(
            logging.WARNING if report.warnings else logging.INFO,
            "Loaded %s: %s",
            self.name,
            report,
        )
        return report
