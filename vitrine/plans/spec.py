"""Parsing and validation of dataset specs, which are plain mappings such as those loaded from YAML or JSON.

The README describes the keys. All validation that needs no data happens here, so an
invalid spec fails before anything is written.
"""

from __future__ import annotations

import logging
import posixpath
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from typing import Any
from urllib.parse import urlparse

from vitrine.columns import ColumnNames
from vitrine.operators.lookups import JOIN_TYPES
from vitrine.plans.recipe import Recipe, SpecError
from vitrine.plans.registry import Section
from vitrine.sinks.connections import DatabaseAddress
from vitrine.sinks.database import BATCH_SIZE, DEFAULT_CONNECTIONS, DIALECTS
from vitrine.sinks.descriptors import Metadata
from vitrine.sources.encodings import charset

log = logging.getLogger(__name__)

CORE, MEDIA = "occurrence", "multimedia"

_NON_SOURCE_SECTIONS = ("dataset", "merges", "database", "dwca_metadata")
_TEXT_FILE_EXTENSIONS = (".csv", ".tsv", ".txt")
_PRIMARY_KEY_OPTION = "database_table_pk_column"


@dataclass(frozen=True)
class TextTarget:
    path: str
    delimiter: str
    encoding: str
    single_file: bool
    one_writer: bool
    set_aside: str | None


@dataclass(frozen=True)
class TableTarget:
    path: str
    key: str


@dataclass(frozen=True)
class DatabaseTarget:
    address: DatabaseAddress
    table: str
    key: str
    batch_size: int
    connections: int


@dataclass(frozen=True)
class ArchiveTarget:
    path: str
    metadata: Mapping[str, str]
    terms: Mapping[str, str]
    volumes: int | None
    one_writer: bool


Target = TextTarget | TableTarget | DatabaseTarget


@dataclass(frozen=True)
class Source:
    extract: Section
    recipe: Recipe


@dataclass(frozen=True)
class Merge:
    source: str
    left_on: ColumnNames
    right_on: ColumnNames
    how: str


@dataclass(frozen=True)
class DatasetSpec:
    name: str
    sources: Mapping[str, Source]
    merges: tuple[Merge, ...]
    targets: Mapping[str, tuple[Target, ...]]
    archive: ArchiveTarget | None

    @classmethod
    def parse(cls, spec: Section, output_root: str = "") -> DatasetSpec:
        """Parse and validate a spec. Relative target paths are resolved against `output_root`."""
        skip_unknown_steps = bool(spec.get("skip_unknown_steps"))
        sources = {
            name: Source(
                section.get("extract") or {}, Recipe.parse(section, skip_unknown_steps)
            )
            for name, section in spec.items()
            if name not in _NON_SOURCE_SECTIONS
            and isinstance(section, Mapping)
            and {"extract", "mapping"} & {*section}
        }
        if CORE not in sources:
            raise SpecError(f"There is no {CORE} source")
        for source in sources.values():
            charset(source.extract.get("encoding", "utf-8"))
        load_configs = {
            name: (spec.get(name) or {}).get("load") or {} for name in (CORE, MEDIA)
        }
        return cls(
            name=dataset_name(spec),
            sources=sources,
            merges=tuple(_parse_merges(spec.get("merges") or (), sources)),
            targets={
                name: tuple(_parse_targets(name, config, output_root))
                for name, config in load_configs.items()
            },
            archive=_archive(
                load_configs[CORE], spec.get("dwca_metadata") or {}, output_root
            ),
        )

    def paths(self) -> list[str]:
        """Return every file and directory path that the dataset is written to."""
        targets = [*self.targets[CORE], *self.targets[MEDIA], self.archive]
        quarantine_paths = [
            target.set_aside
            for target in targets
            if isinstance(target, TextTarget) and target.set_aside
        ]
        return [
            target.path
            for target in targets
            if target and not isinstance(target, DatabaseTarget)
        ] + quarantine_paths

    def used_sources(self) -> list[Source]:
        used_names = {CORE, MEDIA, *(merge.source for merge in self.merges)}
        return [
            source
            for name, source in self.sources.items()
            if name in used_names and source.extract
        ]

    def media_only(self) -> DatasetSpec:
        return replace(
            self, targets={CORE: (), MEDIA: self.targets[MEDIA]}, archive=None
        )


def dataset_name(spec: Section) -> str:
    return str(spec.get("dataset") or "unnamed")


def _get_required_values(section: Section, required_by: str, *keys: str) -> list[Any]:
    missing = [key for key in keys if not section.get(key)]
    if missing:
        raise SpecError(f"{required_by} needs {', '.join(missing)}")
    return [section[key] for key in keys]


def _resolve_path(root: str, path: str) -> str:
    return path if urlparse(path).scheme else posixpath.join(root, path)


def _parse_merges(
    entries: list[Section], sources: Mapping[str, Source]
) -> Iterator[Merge]:
    for entry in entries:
        if entry.get("source") not in sources:
            log.warning(
                "Skipping a merge with the unknown source %r", entry.get("source")
            )
            continue
        how = entry.get("how", "left")
        if how not in JOIN_TYPES:
            raise SpecError(f"A merge must be one of {JOIN_TYPES}, not {how!r}")
        yield Merge(
            entry["source"],
            *_get_required_values(entry, "A merge", "left_on", "right_on"),
            how,
        )


def _parse_targets(
    source_name: str, load_config: Section, root: str
) -> Iterator[Target]:
    if load_config.get("write_to_file"):
        path = load_config.get("targetFilePath") or f"{source_name}_output.csv"
        quarantine_path = load_config.get("set_aside_path")
        yield TextTarget(
            path=_resolve_path(root, path),
            delimiter=load_config.get("delimiter", ","),
            encoding=load_config.get("encoding", "utf-8"),
            single_file=load_config.get(
                "single_file", path.lower().endswith(_TEXT_FILE_EXTENSIONS)
            ),
            one_writer=bool(load_config.get("one_writer")),
            set_aside=quarantine_path and _resolve_path(root, quarantine_path),
        )
    if load_config.get("write_to_table"):
        path, key = _get_required_values(
            load_config, "write_to_table", "tablePath", _PRIMARY_KEY_OPTION
        )
        yield TableTarget(_resolve_path(root, path), key)
    if load_config.get("write_to_db"):
        dialect = load_config.get("database_dialect", "mysql")
        if dialect not in DIALECTS:
            raise SpecError(
                f"database_dialect must be one of {list(DIALECTS)}, not {dialect!r}"
            )
        server_keys = (
            () if dialect == "sqlite" else ("database_hostname", "database_port")
        )
        table, key, *address_parts = _get_required_values(
            load_config,
            "write_to_db",
            "database_table",
            _PRIMARY_KEY_OPTION,
            "database_name",
            *server_keys,
        )
        write_options = int(load_config.get("batch_size", BATCH_SIZE)), int(
            load_config.get("database_connections", DEFAULT_CONNECTIONS)
        )
        yield DatabaseTarget(
            DatabaseAddress(dialect, *address_parts), table, key, *write_options
        )


def _archive(
    load_config: Section, metadata: Section, root: str
) -> ArchiveTarget | None:
    if not load_config.get("write_to_dwca"):
        return None
    [path] = _get_required_values(load_config, "write_to_dwca", "dwcaPath")
    Metadata.from_mapping(metadata)
    volumes = (
        None
        if load_config.get("dwca_volumes") is None
        else int(load_config["dwca_volumes"])
    )
    terms = metadata.get("terms") or {}
    return ArchiveTarget(
        _resolve_path(root, path),
        metadata,
        terms,
        volumes,
        bool(load_config.get("one_writer")),
    )
