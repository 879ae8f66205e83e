"""All-or-nothing replacement of multiple outputs using a two-phase commit.

First, every output is fully written to a hidden staging folder next to its target. A failure in this phase removes
the staged data and leaves all targets unchanged. Then a single journal records every rename. Writing it is the
commit point: staged data now survives a crash, and `recover_transactions` needs only the target paths to apply
the remaining renames. Readers can see a mix of old and new outputs only while those renames are in progress.
"""

from __future__ import annotations

import logging
import posixpath
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import asdict
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from vitrine.sinks.replacing import Replacement, StagingArea, list_hidden_siblings
from vitrine.storage import HadoopFileSystem

log = logging.getLogger(__name__)

# A listener is called with one of these events and the target path. Raising interrupts the transaction at that point.
WRITTEN, REPLACED = "written", "replaced"
Listener = Callable[[str, str], None]

_JOURNAL = "_JOURNAL.json"
_FINISHED = "_FINISHED.json"


def log_event(event: str, target: str) -> None:
    log.debug("%s is %s", target, event)


class Transaction:
    """Commits all staged outputs when the `with` block exits without an error. Can be shared between threads."""

    def __init__(self, spark: SparkSession, listener: Listener = log_event):
        self._spark = spark
        self._files = HadoopFileSystem(spark)
        self._listener = listener
        self._drafts: list[StagingArea] = []
        self._written: list[Replacement] = []

    def __enter__(self) -> Self:
        return self

    @contextmanager
    def staging(self, target: str) -> Iterator[StagingArea]:
        """Yield a staging area for one output."""
        staging = StagingArea(self._spark, target)
        self._drafts.append(staging)
        yield staging
        self._listener(WRITTEN, target)
        self._written.append(staging.replacement)

    def __exit__(self, kind: type | None, *exc_details) -> None:
        if not self._drafts:
            return
        journal_path = f"{self._drafts[0].path}/{_JOURNAL}"
        try:
            if kind is None:
                for staging in self._drafts:
                    staging.keep()
                _record(self._files, journal_path, self._written)
                _apply_replacements(
                    self._files, journal_path, self._written, self._listener
                )
        finally:
            if not self._files.exists(journal_path):
                for staging in self._drafts:
                    staging.remove()


def recover_transactions(spark: SparkSession, *targets: str) -> None:
    """Roll forward any transaction on these targets that was interrupted after its commit point."""
    fs = HadoopFileSystem(spark)
    for target in targets:
        for journal_path in list_hidden_siblings(fs, target, f"draft-*/{_JOURNAL}"):
            replacements = [
                Replacement(**entry)
                for entry in fs.read_json(journal_path)["replacements"]
            ]
            log.warning(
                "Finishing the interrupted replacement of %s",
                [r.target for r in replacements],
            )
            _apply_replacements(fs, journal_path, replacements, log_event)


@contextmanager
def within(
    transaction: Transaction | None, spark: SparkSession, *targets: str
) -> Iterator[Transaction]:
    """Yield the given transaction, or run recovery on the targets and start a new one."""
    if transaction:
        yield transaction
    else:
        recover_transactions(spark, *targets)
        with Transaction(spark) as new_transaction:
            yield new_transaction


def stage_parquet(df: DataFrame, path: str, transaction: Transaction) -> None:
    """Write a Parquet table that replaces the output at `path` when the transaction commits."""
    with transaction.staging(path) as staging:
        df.write.parquet(f"{staging.path}/rows")
        staging.replace_by_folder(f"{staging.path}/rows")


def replace_parquet(df: DataFrame, path: str) -> DataFrame:
    """Replace the output at `path` with a Parquet table and return a DataFrame that reads it."""
    with within(None, df.sparkSession, path) as transaction:
        stage_parquet(df, path, transaction)
    return df.sparkSession.read.schema(df.schema).parquet(path, pathGlobFilter="part-*")


def _record(
    fs: HadoopFileSystem, journal_path: str, replacements: list[Replacement]
) -> None:
    fs.write_json(journal_path, {"replacements": list(map(asdict, replacements))})


def _apply_replacements(
    fs: HadoopFileSystem,
    journal_path: str,
    replacements: list[Replacement],
    listener: Listener,
) -> None:
    for replacement in replacements:
        if replacement.clear:
            for move in replacement.clear:
                _move_idempotently(fs, *move)
            # Journal the clear step as done: replaying it after the install would remove the new output.
            replacement.clear = []
            _record(fs, journal_path, replacements)
        for move in replacement.install:
            _move_idempotently(fs, *move)
        listener(REPLACED, replacement.target)
    fs.rename(journal_path, posixpath.join(posixpath.dirname(journal_path), _FINISHED))


def _move_idempotently(fs: HadoopFileSystem, source: str, destination: str) -> None:
    """Perform or resume a rename. Object stores move a folder file by file, so it may be partially moved."""
    if not fs.exists(destination):
        fs.make_folder(posixpath.dirname(destination))
        fs.rename(source, destination)
    elif fs.is_folder(source) and fs.is_folder(destination):
        for name in fs.names(source):
            _move_idempotently(fs, f"{source}/{name}", f"{destination}/{name}")
    elif fs.exists(source):
        raise FileExistsError(f"{source} cannot be moved, because {destination} exists")
