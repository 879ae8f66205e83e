"""Write occurrences and their media as a Darwin Core Archive, optionally split into self-contained volumes."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.columns import data_columns, require_columns
from vitrine.operators.filters import drop_blank
from vitrine.operators.projection import empty_table, union_with_source, text_schema
from vitrine.operators.skew import (
    SHUFFLE_EXPANSION_FACTOR,
    estimate_input_bytes,
    key_hash,
)
from vitrine.parallel import run_concurrently
from vitrine.sinks import zipping
from vitrine.sinks.delimited import csv_writer, format_header, format_record
from vitrine.sinks.descriptors import (
    CORE_KEY,
    MULTIMEDIA,
    OCCURRENCE,
    Metadata,
    TableFiles,
    describe,
)
from vitrine.sinks.keyed import CountedRows
from vitrine.sinks.splice import require_splicing
from vitrine.sinks.transaction import Transaction, within
from vitrine.storage import HadoopFileSystem

log = logging.getLogger(__name__)

MEDIA_KEY = "identifier"

_ROW_TYPES = {"occurrence": OCCURRENCE, "multimedia": MULTIMEDIA}


@dataclass(frozen=True)
class ArchiveReport:
    """An archive's location and its counts of written and dropped rows. `volumes` lists the volume paths, if any."""

    location: str
    core_rows: int
    repeated_core_rows: int
    media_rows: int
    media_without_identifier: int
    volumes: list[str] = field(default_factory=list)


def validate_archive_format(
    spark: SparkSession, path: str, volumes: int | None, one_writer: bool
) -> None:
    """Raise if the output format is invalid or the file system does not support it."""
    if volumes is not None and (volumes < 1 or _is_zip(path)):
        raise ValueError(
            f"Volumes need a count of at least 1 and a folder, not {volumes} and {path}"
        )
    if _is_zip(path) and not one_writer:
        require_splicing(spark, path, "volumes")


def write_archive(
    core: DataFrame | CountedRows,
    media: DataFrame | CountedRows | None,
    path: str,
    metadata: Mapping[str, str],
    terms: Mapping[str, str] | None = None,
    *,
    volumes: int | None = None,
    one_writer: bool = False,
    transaction: Transaction | None = None,
) -> ArchiveReport:
    """Write the first row per `occurrenceID` and the media rows that have an identifier.

    `media` must already be filtered to the core's IDs, e.g. with `drop_orphans`. The extension is omitted
    if it has no valid rows. `terms` maps non-standard columns to term URIs.

    The output format depends only on the arguments, never on data size or file system. Any existing archive
    is overwritten.

    - A path ending in `.zip` produces a single ZIP file. If the file system cannot concatenate files, this fails
      before anything is written, unless `one_writer` allows a single task to copy all compressed members.
    - With `volumes`, the path is a folder of at most that many ZIP files, each a complete archive. Rows are
      hash-partitioned by ID, so an occurrence and all its media go to the same volume in every run.
    - Any other path produces a folder containing the unpacked archive.
    """
    dataset_metadata = Metadata.from_mapping(metadata)
    core = CountedRows.of(core)
    spark = core.rows.sparkSession
    media = None if media is None else CountedRows.of(media)
    validate_archive_format(spark, path, volumes, one_writer)
    if media is None or MEDIA_KEY not in media.rows.columns:
        if media is not None:
            log.warning(
                "The media have no %s column and are left out of %s", MEDIA_KEY, path
            )
        media = CountedRows(empty_table(spark, text_schema([CORE_KEY, MEDIA_KEY])))
    require_columns(core.rows, CORE_KEY)
    require_columns(media.rows, CORE_KEY)

    core_counts, media_counts = run_concurrently(
        spark, [partial(core.census, CORE_KEY), partial(media.census, MEDIA_KEY)]
    )
    if core_counts.filled < core_counts.rows:
        raise ValueError(
            f"{core_counts.rows - core_counts.filled} core rows have no {CORE_KEY}"
        )
    tables = {"occurrence": core.first_rows(CORE_KEY)}
    if media_counts.filled:
        tables["multimedia"] = drop_blank(media.rows, MEDIA_KEY)
    table_specs = {
        name: TableFiles(_ROW_TYPES[name], data_columns(df))
        for name, df in tables.items()
    }
    content = _ArchiveContent(
        spark,
        tables,
        partial(describe, table_specs, dataset_metadata, dict(terms or {})),
        not core_counts.rows,
    )

    volume_names = []
    with within(transaction, spark, path) as txn, txn.staging(path) as staging:
        archive_dir = f"{staging.path}/archive"
        parts_dir = f"{staging.path}/parts"
        if volumes:
            volume_names = content.write_volumes(volumes, parts_dir, archive_dir)
            staging.replace_by_folder(archive_dir)
        elif _is_zip(path):
            staging.replace_by_file(content.write_zips(1, parts_dir)[0])
        else:
            content.write_unpacked(archive_dir)
            staging.replace_by_folder(archive_dir)

    report = ArchiveReport(
        location=path,
        core_rows=core_counts.distinct,
        repeated_core_rows=core_counts.rows - core_counts.distinct,
        media_rows=media_counts.filled,
        media_without_identifier=media_counts.rows - media_counts.filled,
        volumes=[f"{path}/{name}" for name in volume_names],
    )
    has_dropped_rows = report.repeated_core_rows or report.media_without_identifier
    log.log(logging.WARNING if has_dropped_rows else logging.INFO, "Wrote %s", report)
    return report


def _is_zip(path: str) -> bool:
    return path.lower().endswith(".zip")


@dataclass(frozen=True)
class _ArchiveContent:
    """An archive's tables, keyed by name with the core first, and a write method for each output format."""

    spark: SparkSession
    tables: dict[str, DataFrame]
    describe: zipping.DescriptorBuilder
    empty: bool

    def write_unpacked(self, output_dir: str) -> None:
        fs = HadoopFileSystem(self.spark)

        def write_table(name: str) -> list[str]:
            csv_writer(self.tables[name], "\t").csv(
                f"{output_dir}/{name}", header=True, compression="none"
            )
            return [
                "/".join(part.path.split("/")[-2:])
                for part in fs.part_files(f"{output_dir}/{name}")
            ]

        locations = run_concurrently(
            self.spark, [partial(write_table, name) for name in self.tables]
        )
        for name, document in self.describe(dict(zip(self.tables, locations))).items():
            fs.write(f"{output_dir}/{name}", document)

    def write_volumes(self, volumes: int, parts_dir: str, output_dir: str) -> list[str]:
        """Write the volumes and return their file names, numbered from 1. Volumes with no occurrences are skipped."""
        fs = HadoopFileSystem(self.spark)
        zip_paths = self.write_zips(volumes, parts_dir)
        names = [
            f"volume-{volume + 1:0{len(str(volumes))}d}.zip" for volume in zip_paths
        ]
        fs.make_folder(output_dir)
        for name, zip_path in zip(names, zip_paths.values()):
            fs.rename(zip_path, f"{output_dir}/{name}")
        return names

    def write_zips(self, volumes: int, output_dir: str) -> dict[int, str]:
        members = {
            name: zipping.deflate_lines(
                self._lines(df, volumes), format_header(df, "\t").encode()
            )
            for name, df in self.tables.items()
        }
        return zipping.write_zips(
            union_with_source(members, "table"), self.describe, volumes, output_dir
        )

    def _lines(self, df: DataFrame, volumes: int) -> DataFrame:
        """Return each row's `volume` and serialized `line`, with a single volume per partition.

        Each volume is spread across partitions by line hash rather than ID, so one specimen's media cause no skew.
        """
        if self.empty:
            return self.spark.range(1, numPartitions=1).selectExpr(
                "id AS volume", "binary('') AS line"
            )
        line = (
            F.concat(format_record(df, "\t"), F.lit("\n")).cast("binary").alias("line")
        )
        if volumes == 1:
            return df.select(F.lit(0).alias("volume"), line)
        shuffle_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        partitions_per_volume = (
            min(
                estimate_input_bytes(df)
                * SHUFFLE_EXPANSION_FACTOR
                // zipping.MEMBER_BYTES,
                shuffle_partitions,
            )
            // volumes
            + 1
        )
        partition_id = F.col("volume") * partitions_per_volume + F.pmod(
            F.xxhash64("line"), F.lit(partitions_per_volume)
        )
        lines_df = df.select(
            F.pmod(key_hash(CORE_KEY), F.lit(volumes)).alias("volume"), line
        )
        return lines_df.repartitionById(
            volumes * partitions_per_volume, partition_id.cast("int")
        )
