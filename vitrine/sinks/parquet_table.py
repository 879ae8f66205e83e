"""Parquet tables with atomic, append-only commits, for targets that need no database."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable
from contextlib import nullcontext
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitrine.columns import ColumnNames, as_list, col, select_columns, quoted
from vitrine.operators.counting import RowCounter
from vitrine.operators.ordering import keep_first
from vitrine.operators.projection import empty_table, union_tables
from vitrine.operators.skew import (
    fits_broadcast,
    estimate_input_bytes,
    prefilter_by_keys,
)
from vitrine.sinks import buckets
from vitrine.sinks.keyed import KeyedTable
from vitrine.sinks.replacing import StagingArea
from vitrine.sinks.versions import COMMIT_MARKER, VersionedFolder
from vitrine.storage import HadoopFileSystem, ScratchSpace

Schema = StructType | str | None
BatchValidator = Callable[[DataFrame], None] | None

_SCHEMA_FILE = "_schema.json"


class AppendTable:
    """A table that is the union of its committed versions. An interrupted write leaves it unchanged.

    `schema` creates the table if it does not exist. An existing table keeps its own schema.
    `before_commit` is called with each batch after it is written, and can reject the batch by raising.
    With a transaction's `staging` area, the table accepts one batch, visible only once the transaction commits.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema = None,
        before_commit: BatchValidator = None,
        staging: StagingArea | None = None,
    ):
        self.spark = spark
        self.name = path
        self._before_commit = before_commit
        self._staging = staging
        self.versions = VersionedFolder(spark, path)
        self._files = HadoopFileSystem(spark)
        schema_path = f"{path}/{_SCHEMA_FILE}"
        if schema is None or self._files.exists(schema_path):
            self.schema = StructType.fromJson(self._files.read_json(schema_path))
            return
        self.schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).toNullable()
        if staging:
            staging.add_file(schema_path, json.dumps(self.schema.jsonValue()).encode())
        else:
            self._files.write_json(schema_path, self.schema.jsonValue())

    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def _scan(self, *paths: str) -> DataFrame:
        if not paths:
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _conform(self, df: DataFrame) -> DataFrame:
        """Conform to the table schema, dropping extra columns and filling missing ones with nulls."""
        return df.to(self.schema)

    def read(self) -> DataFrame:
        return self._scan(*(version.path for version in self.versions.committed()))

    def last_commit(self) -> DataFrame:
        return self._scan(*(version.path for version in self.versions.committed()[-1:]))

    def append(self, df: DataFrame, tag: str = "") -> DataFrame:
        """Commit rows and return them as stored. The write is skipped if the tag is already committed.

        An empty batch creates a version only if it is tagged.
        """
        if tag and (
            committed_paths := [
                v.path for v in self.versions.committed() if v.tag == tag
            ]
        ):
            return self._scan(*committed_paths)
        return self._commit(df, tag)[0]

    def _commit(self, df: DataFrame, tag: str = "") -> tuple[DataFrame, int | None]:
        """Commit a batch and return the stored rows and their count, which is None for a tagged batch."""
        with (
            nullcontext(self._staging)
            if self._staging
            else ScratchSpace(self.spark, "_draft", self.name)
        ) as scratch:
            staged_path = f"{scratch.path}/rows"
            counter = RowCounter("commit", self._conform(df), observed=not tag)
            self._write(counter.rows, staged_path)
            count = (
                None if tag else counter.observed() or self._scan(staged_path).count()
            )
            if count == 0:
                return self._scan(), 0
            if self._before_commit:
                self._before_commit(self._scan(staged_path))
            path = self.versions.next_path(tag)
            if self._staging:
                self._staging.add(staged_path, path)
                self._staging.add_file(f"{path}/{COMMIT_MARKER}", b"")
                return self._scan(staged_path), count
            self._files.rename(staged_path, path)
            self._files.write(f"{path}/{COMMIT_MARKER}", b"")
        return self._scan(path), count

    def _write(self, df: DataFrame, folder: str) -> None:
        df.write.parquet(folder)


class InsertOnlyTable(AppendTable, KeyedTable):
    """A keyed table whose existing rows are immutable and are never shuffled to detect new keys.

    Each version is bucketed and sorted by the key, with Bloom filters; see `vitrine.sinks.buckets`.
    A load is hash-partitioned by key into `commits_per_load` commits, so that a restart has less to redo.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: ColumnNames,
        schema: Schema = None,
        commits_per_load: int = 1,
        before_commit: BatchValidator = None,
        staging: StagingArea | None = None,
    ):
        super().__init__(spark, path, schema, before_commit, staging)
        self.keys = as_list(key)
        self.commits_per_load = commits_per_load
        self._buckets_of = cache(partial(buckets.count_in, self._files, self.keys))

    def absent(self, candidates: DataFrame) -> DataFrame:
        """Return the candidates whose key is not in the table. Keys are unique on both sides, so there is no skew.

        The candidates are repartitioned to match the stored buckets. If they are few, their keys are also pushed
        down to the scan, which then skips the buckets, row groups and pages that cannot contain them.
        """
        keys = self.keys
        existing_df = select_columns(self.read(), self.keys)
        if not estimate_input_bytes(existing_df) or fits_broadcast(existing_df):
            return candidates.join(existing_df, keys, "anti")
        key_filter = (
            buckets.build_pushdown_filter(candidates, keys)
            if estimate_input_bytes(candidates) < estimate_input_bytes(existing_df)
            else None
        )

        paths_by_bucket_count = defaultdict(list)
        new_df = candidates
        for version in self.versions.committed():
            paths_by_bucket_count[self._buckets_of(version.path)].append(version.path)
        for bucket_count, paths in sorted(paths_by_bucket_count.items(), reverse=True):
            keys_df = (
                buckets.scan(self.spark, paths, existing_df.schema, bucket_count)
                if bucket_count
                else select_columns(self._scan(*paths), keys)
            )
            keys_df = (
                prefilter_by_keys(keys_df, candidates, keys)
                if key_filter is None
                else keys_df.filter(key_filter)
            )
            if bucket_count < max(paths_by_bucket_count):
                # Join only the keys against versions with fewer buckets, so full rows are shuffled just once.
                keys_df = keys_df.join(
                    buckets.aligned(
                        select_columns(candidates, keys), keys, bucket_count
                    ),
                    keys,
                    "semi",
                )
            else:
                new_df = buckets.aligned(new_df, keys, bucket_count)
            # The optimizer would push a plain anti join below the repartition, and then shuffle the stored side.
            joined_df = new_df.join(
                keys_df.withColumn("_stored", F.lit(True)), keys, "left"
            )
            new_df = select_columns(
                joined_df.filter(F.isnull("_stored")), candidates.columns
            )
        return new_df

    def _write(self, df: DataFrame, folder: str) -> None:
        previous_counts = [
            self._buckets_of(version.path) for version in self.versions.committed()[-1:]
        ]
        buckets.write(
            df,
            folder,
            self.keys,
            max([buckets.estimate_bucket_count(df), *previous_counts]),
        )

    def _insert_absent(self, candidates: DataFrame) -> tuple[int, dict[str, int]]:
        new_df = self._conform(self.absent(candidates))
        if self.commits_per_load == 1:
            return self._commit(new_df)[1], {}
        commit_no = F.pmod(
            F.xxhash64(*map(col, self.keys)), F.lit(self.commits_per_load)
        )
        with ScratchSpace(self.spark, "load") as scratch:
            batches = scratch.save_apart(
                new_df.withColumn("commit_no", commit_no), "commit_no"
            )
            return sum(self._commit(batch_df)[1] for batch_df in batches), {}


class UpsertTable(AppendTable):
    """A keyed table in which a row replaces the stored one only if it is newer.

    Rows are ranked by the `newer_by` columns, with nulls oldest. A merge writes only new and updated
    rows, never the whole table, and reads deduplicate to the latest row for each key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: ColumnNames,
        newer_by: ColumnNames,
        schema: Schema = None,
    ):
        super().__init__(spark, path, schema)
        self.keys = as_list(key)
        self.newer_by = as_list(newer_by)

    def _newest(self, df: DataFrame, *tiebreakers: str) -> DataFrame:
        return keep_first(
            df, self.keys, [col(name).desc() for name in [*self.newer_by, *tiebreakers]]
        )

    def history(self) -> DataFrame:
        """Return all committed rows, including superseded ones."""
        return super().read()

    def read(self) -> DataFrame:
        return self._newest(self.history())

    def current_for(self, source_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in `source_df`. Other keys may also be included."""
        return self._newest(prefilter_by_keys(self.history(), source_df, self.keys))

    def merge(self, source_df: DataFrame, tag: str = "") -> None:
        """Insert new keys and update outdated ones. Merges are idempotent and order-independent."""
        incoming_df = self._conform(source_df).dropna(
            subset=[quoted(key) for key in self.keys]
        )
        existing_df = select_columns(
            prefilter_by_keys(self.history(), incoming_df, self.keys),
            [*self.keys, *self.newer_by],
        )
        latest_df = self._newest(
            union_tables([incoming_df, existing_df.withColumn("_stored", F.lit(True))]),
            "_stored",
        )
        self.append(latest_df.filter(F.col("_stored").isNull()), tag)
