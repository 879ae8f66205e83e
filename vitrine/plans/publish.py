"""Entry point that runs dataset specs, publishing raw exports to files, tables and archives."""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from vitrine.columns import ROW_ORDER, data_columns, require_columns
from vitrine.operators.counting import StepCount, step_counts
from vitrine.operators.ordering import get_order_column
from vitrine.operators.projection import select_fields
from vitrine.parallel import run_concurrently
from vitrine.plans.dataset import DatasetPlan
from vitrine.plans.recipe import SpecError
from vitrine.plans.registry import Section
from vitrine.plans.sharing import SharedSources
from vitrine.plans.spec import (
    CORE,
    MEDIA,
    DatabaseTarget,
    DatasetSpec,
    TableTarget,
    Target,
    TextTarget,
    dataset_name,
)
from vitrine.sinks.archive import (
    MEDIA_KEY,
    ArchiveReport,
    validate_archive_format,
    write_archive,
)
from vitrine.sinks.connections import Credentials
from vitrine.sinks.database import DatabaseTable
from vitrine.sinks.delimited import validate_text_format, write_delimited
from vitrine.sinks.descriptors import CORE_KEY
from vitrine.sinks.keyed import CountedRows, LoadReport, MaterializedRows
from vitrine.sinks.parquet_table import InsertOnlyTable
from vitrine.sinks.replacing import find_stale_outputs
from vitrine.sinks.transaction import (
    Listener,
    Transaction,
    recover_transactions,
    log_event,
)
from vitrine.sources.deliveries import report_rejections
from vitrine.sources.tables import TableLoader
from vitrine.storage import HadoopFileSystem, ScratchSpace

log = logging.getLogger(__name__)


class DatasetError(RuntimeError):
    """Raised when a dataset fails to publish. The original exception is chained."""

    def __init__(self, dataset: str, cause: Exception):
        super().__init__(f"Dataset {dataset!r} failed: {cause}")
        self.dataset = dataset


@dataclass(frozen=True)
class OutputReport:
    """Columns, per-step row counts and per-target results for one output table. `text` is the text output's path."""

    columns: list[str]
    rows: int
    text: str | None = None
    table: LoadReport | None = None
    database: LoadReport | None = None
    steps: list[StepCount] = field(default_factory=list)

    @classmethod
    def from_json(cls, data: dict) -> OutputReport:
        load_reports = {
            name: data[name] and LoadReport(**data[name])
            for name in ("table", "database")
        }
        return cls(
            **data
            | load_reports
            | {"steps": [StepCount(**step) for step in data.get("steps", ())]}
        )


@dataclass(frozen=True)
class Publication:
    """Summary of the outputs written for one dataset.

    Per source, `rejected_files` counts rejected files by status and `rows_per_file` counts rows in accepted files.
    `leftovers` maps hidden directories of stale outputs to their size in bytes; the caller may expire them.
    """

    dataset: str
    outputs: dict[str, OutputReport]
    archive: ArchiveReport | None
    rejected_files: dict[str, dict[str, int]]
    rows_per_file: dict[str, dict[str, int]] = field(default_factory=dict)
    leftovers: dict[str, int] = field(default_factory=dict)

    @classmethod
    def from_json(cls, data: dict) -> Publication:
        outputs = {
            name: OutputReport.from_json(output)
            for name, output in data["outputs"].items()
        }
        archive = data["archive"] and ArchiveReport(**data["archive"])
        return cls(**data | {"outputs": outputs, "archive": archive})


def publish(
    spark: SparkSession,
    specs: Sequence[Section],
    *,
    tables: TableLoader | None = None,
    output_root: str = "",
    credentials: Credentials | None = None,
    progress_folder: str | None = None,
    media_only: bool = False,
    max_concurrency: int = 4,
    listener: Listener = log_event,
) -> list[Publication]:
    """Validate all specs, then publish each dataset. Reruns never duplicate rows.

    Sources shared by several specs are read and cleaned once. A dataset's files, Parquet tables and archive are
    replaced in one transaction: a failed write changes none of them, and the next run first completes any
    interrupted commit. Databases cannot participate in the transaction, so they are loaded after all other
    outputs are staged and before the commit. If a database load fails, only its committed batches remain.

    Args:
        tables: loader for the specs' table sources; defaults to the session catalog.
        output_root: base directory for relative target paths.
        credentials: required only if a spec writes to a database server.
        progress_folder: checkpoint directory for completed datasets, which are skipped on a restart with the
            same directory. Use a new one for each new export.
        media_only: write only the media targets, e.g. when only the images have changed.
        max_concurrency: maximum number of datasets processed concurrently. A failed dataset does not stop the
            others, but fails the run at the end.
        listener: notified when each target is staged next to its path (`written`) and committed (`replaced`).
    """
    fs, parsed_specs = HadoopFileSystem(spark), _parse_specs(spark, specs, output_root)
    recover_transactions(
        spark, *(path for spec in parsed_specs for path in spec.paths())
    )
    parsed_specs = (
        [spec.media_only() for spec in parsed_specs] if media_only else parsed_specs
    )
    filenames = [
        f"{_fingerprint(raw_spec, output_root, media_only)}.json" for raw_spec in specs
    ]
    completed = set(fs.names(progress_folder) if progress_folder else ())

    def prepare_task(spec: DatasetSpec, filename: str) -> Callable[[], Publication]:
        checkpoint_path = progress_folder and f"{progress_folder}/{filename}"
        if filename in completed:
            return lambda: Publication.from_json(fs.read_json(checkpoint_path))
        with _wrap_dataset_errors(spec.name):
            job = _DatasetJob(
                DatasetPlan(spark, spec, tables, shared, counted=True), credentials
            )
        return partial(run_job, job, checkpoint_path)

    def run_job(job: _DatasetJob, checkpoint_path: str | None) -> Publication:
        with (
            _wrap_dataset_errors(job.spec.name),
            Transaction(spark, listener) as transaction,
        ):
            publication = job.run(transaction)
            if checkpoint_path:
                with transaction.staging(checkpoint_path) as staging:
                    staging.add_file(
                        checkpoint_path, json.dumps(asdict(publication)).encode()
                    )
        log.info("Published %s", job.spec.name)
        stale = {
            folder: size
            for path in job.spec.paths()
            for folder, size in find_stale_outputs(spark, path).items()
        }
        return replace(publication, leftovers=stale)

    with ScratchSpace(spark, "shared-sources") as scratch:
        shared = SharedSources(
            [
                spec
                for spec, name in zip(parsed_specs, filenames)
                if name not in completed
            ],
            scratch,
        )
        tasks = run_concurrently(
            spark,
            [partial(prepare_task, *pair) for pair in zip(parsed_specs, filenames)],
            max_concurrency,
        )
        return run_concurrently(spark, tasks, max_concurrency)


def _parse_specs(
    spark: SparkSession, specs: Sequence[Section], output_root: str
) -> list[DatasetSpec]:
    parsed_specs, seen_paths = [], set()
    for raw_spec in specs:
        with _wrap_dataset_errors(dataset_name(raw_spec)):
            spec = DatasetSpec.parse(raw_spec, output_root)
            _validate_output_formats(spark, spec)
            for path in spec.paths():
                if path in seen_paths:
                    raise SpecError(f"Another output is also written to {path}")
                seen_paths.add(path)
        parsed_specs.append(spec)
    return parsed_specs


def _validate_output_formats(spark: SparkSession, spec: DatasetSpec) -> None:
    for target in (*spec.targets[CORE], *spec.targets[MEDIA]):
        if isinstance(target, TextTarget):
            validate_text_format(
                spark,
                target.path,
                target.encoding,
                target.single_file,
                target.one_writer,
            )
    if spec.archive:
        validate_archive_format(
            spark, spec.archive.path, spec.archive.volumes, spec.archive.one_writer
        )


def _fingerprint(*settings: object) -> str:
    return hashlib.sha256(json.dumps(settings, default=str).encode()).hexdigest()


@contextmanager
def _wrap_dataset_errors(dataset: str) -> Iterator[None]:
    try:
        yield
    except Exception as cause:
        raise DatasetError(dataset, cause) from cause


class _DatasetJob:
    """Publishing job for one dataset. The constructor validates columns and database targets; only `run` writes."""

    def __init__(self, plan: DatasetPlan, credentials: Credentials | None):
        self.plan = plan
        self.spec = plan.spec
        self.credentials = credentials
        output_dfs = {
            CORE: plan.occurrences(),
            MEDIA: select_fields(plan.all_media, plan.fields(MEDIA)),
        }
        keyed_dfs = [(output_dfs[CORE], CORE_KEY)] if self.spec.archive else []
        for output, targets in self.spec.targets.items():
            keyed_dfs += [
                (output_dfs[output], target.key)
                for target in targets
                if not isinstance(target, TextTarget)
            ]
            for target in targets:
                if isinstance(target, DatabaseTarget):
                    self._database(target).candidates(output_dfs[output])
        for df, key in keyed_dfs:
            require_columns(df, key)
            get_order_column(df)

    def run(self, transaction: Transaction) -> Publication:
        """Materialize each cleaned table once in scratch storage, then write all targets from it."""
        plan, spark = self.plan, self.plan.spark
        with ScratchSpace(spark, "publish") as scratch:
            needs_core = self.spec.targets[CORE] or self.spec.archive
            fields = plan.fields(CORE) if needs_core else [CORE_KEY]
            records_df = scratch.save(
                select_fields(plan.records, fields and [*fields, CORE_KEY])
            )
            outputs = (
                {CORE: self._shared(CORE, plan.occurrences(records_df), scratch)}
                if needs_core
                else {}
            )

            def materialize_media() -> None:
                outputs[MEDIA] = self._shared(
                    MEDIA, scratch.save(plan.media(records_df)), scratch
                )
                if self.spec.archive and MEDIA_KEY in outputs[MEDIA].rows.columns:
                    outputs[MEDIA].census(MEDIA_KEY)

            dedup_tasks = (
                [partial(outputs[CORE].first_rows, CORE_KEY)]
                if self.spec.archive
                else []
            )
            run_concurrently(spark, [materialize_media, *dedup_tasks])
            return self._deliver(outputs, transaction)

    def _shared(self, output: str, df: DataFrame, scratch: ScratchSpace) -> CountedRows:
        """Wrap an output so its deduplicated rows are materialized only if multiple targets read them."""
        num_consumers = sum(
            isinstance(target, TableTarget) for target in self.spec.targets[output]
        )
        num_consumers += output == CORE and self.spec.archive is not None
        return MaterializedRows(df, scratch, reused=num_consumers > 1)

    def _deliver(
        self, outputs: dict[str, CountedRows], transaction: Transaction
    ) -> Publication:
        spark = self.plan.spark
        results = {name: {} for name in outputs}

        def write(name: str, target: Target) -> None:
            results[name].update(self._write(outputs[name], target, transaction))

        targets = [
            (name, target) for name in outputs for target in self.spec.targets[name]
        ]
        staged_writes = [
            partial(write, name, target)
            for name, target in targets
            if not isinstance(target, DatabaseTarget)
        ]
        db_writes = [
            partial(write, name, target)
            for name, target in targets
            if isinstance(target, DatabaseTarget)
        ]
        tasks = [
            partial(self._archive, outputs, transaction),
            self._rejections,
            *staged_writes,
        ]
        archive, rejection_counts, *_ = run_concurrently(spark, tasks)
        run_concurrently(spark, db_writes)

        reports = {
            name: OutputReport(
                data_columns(out.rows),
                out.count(),
                **results[name],
                steps=self._steps(name, archive),
            )
            for name, out in outputs.items()
        }
        rows_per_file = {
            name: source.rows_per_file
            for name, source in self.plan.opened.items()
            if source.rows_per_file
        }
        return Publication(
            self.spec.name, reports, archive, rejection_counts, rows_per_file
        )

    def _steps(self, output: str, archive: ArchiveReport | None) -> list[StepCount]:
        if output not in self.plan.opened:
            return []
        totals = [
            (counter.name, counter.total) for counter in self.plan.counters[output]
        ]
        steps = step_counts(
            [*totals, ("archive", archive.media_rows)]
            if archive and output == MEDIA
            else totals
        )
        for step in steps:
            log.info(
                "%s, %s, %s: %d rows in, %d out",
                self.spec.name,
                output,
                step.name,
                step.rows_in,
                step.rows_out,
            )
        return steps

    def _rejections(self) -> dict[str, dict[str, int]]:
        rejected_by_source = {
            name: source.rejected_files for name, source in self.plan.opened.items()
        }
        return {
            name: report_rejections(df)
            for name, df in rejected_by_source.items()
            if df is not None
        }

    def _write(
        self, output: CountedRows, target: Target, transaction: Transaction
    ) -> dict[str, str | LoadReport]:
        match target:
            case TextTarget():
                return {
                    "text": write_delimited(
                        output.rows, **asdict(target), transaction=transaction
                    )
                }
            case TableTarget(path, key):
                with transaction.staging(path) as staging:
                    schema = output.rows.drop(ROW_ORDER).schema
                    table = InsertOnlyTable(
                        self.plan.spark, path, key, schema, staging=staging
                    )
                    return {"table": table.insert_new(output)}
            case DatabaseTarget():
                return {"database": self._database(target).insert_new(output)}

    def _database(self, target: DatabaseTarget) -> DatabaseTable:
        connect = target.address.connector(self.credentials)
        dialect = target.address.dialect
        return DatabaseTable(
            connect,
            target.table,
            target.key,
            dialect,
            target.batch_size,
            target.connections,
        )

    def _archive(
        self, outputs: dict[str, CountedRows], transaction: Transaction
    ) -> ArchiveReport | None:
        if not (target := self.spec.archive):
            return None
        media = outputs[MEDIA] if MEDIA in self.spec.sources else None
        return write_archive(
            outputs[CORE], media, **vars(target), transaction=transaction
        )
