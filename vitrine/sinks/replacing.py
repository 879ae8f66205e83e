"""Stage an output next to its target and plan the renames that will commit it.

Spark's overwrite mode empties a folder before it writes, so a failed job leaves nothing and a mistyped
path wipes whatever was there. Here the target is unchanged until a `Transaction` applies the renames.
A folder output lists its entries in the `_OUTPUT.json` manifest. Only those are replaced by the next output, and
they are backed up to the hidden sibling folder `.NAME.replaced`. Concurrent writes to a path are not supported.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from vitrine.storage import HadoopFileSystem, ScratchSpace, literal_path

MANIFEST = "_OUTPUT.json"

Move = tuple[str, str]


@dataclass
class Replacement:
    """The renames for one target: `clear` backs up the previous output, then `install` moves the new one in."""

    target: str
    clear: list[Move] = field(default_factory=list)
    install: list[Move] = field(default_factory=list)


def list_hidden_siblings(fs: HadoopFileSystem, target: str, pattern: str) -> list[str]:
    """List the target's sibling paths that match `.NAME.` followed by a glob pattern."""
    parent, name = posixpath.split(fs.qualified(target))
    return fs.matching(literal_path(f"{parent}/.{name}.") + pattern)


def find_stale_outputs(spark: SparkSession, target: str) -> dict[str, int]:
    """Return a target's backup and leftover staging folders with their sizes, for the caller to expire."""
    fs = HadoopFileSystem(spark)
    return {
        path: fs.size(path)
        for path in list_hidden_siblings(fs, target, "{replaced,draft-*}")
    }


class StagingArea(ScratchSpace):
    """A hidden staging folder next to a target, with the `replacement` plan that commits its contents."""

    def __init__(self, spark: SparkSession, target: str):
        self._files = HadoopFileSystem(spark)
        self.replacement = Replacement(target)
        self._target = self._files.qualified(target)
        parent, name = posixpath.split(self._target)
        super().__init__(spark, f".{name}.draft", parent)
        backup_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        self._replaced = posixpath.join(parent, f".{name}.replaced", backup_id)

    def replace_by_file(self, staged_path: str) -> None:
        """Plan for a staged file to replace an existing file, or a folder containing only a previous output."""
        if self._holds_other_content():
            raise IsADirectoryError(
                f"Expected a file path, but {self._target} is a folder"
            )
        self._swap(staged_path)

    def replace_by_folder(self, staged_path: str) -> None:
        """Plan for a staged folder's entries to replace the previous output, preserving unmanaged content."""
        entries = self._files.names(staged_path)
        self._files.write(
            f"{staged_path}/{MANIFEST}", json.dumps({"entries": entries}).encode()
        )
        if not self._holds_other_content():
            return self._swap(staged_path)
        managed, unmanaged = self._contents()
        # A reader would treat unmanaged part files as part of the new output.
        if conflicts := sorted(
            name
            for name in unmanaged
            if name in entries or name.startswith(("part-", "volume-"))
        ):
            raise FileExistsError(
                f"{self._target} already holds {conflicts}, which no earlier output put there"
            )
        # Move the old manifest out last and the new one in first, so every output entry present is always listed.
        to_back_up = [*sorted(managed), MANIFEST] if self._has_manifest() else []
        self.replacement.clear += [
            (f"{self._target}/{name}", f"{self._replaced}/{name}")
            for name in to_back_up
        ]
        self.replacement.install += [
            (f"{staged_path}/{name}", f"{self._target}/{name}")
            for name in [MANIFEST, *entries]
        ]

    def add(self, staged_path: str, destination: str) -> None:
        """Plan to add a staged file or folder inside the target. The destination must not exist yet."""
        self.replacement.install.append(
            (staged_path, self._files.qualified(destination))
        )

    def add_file(self, destination: str, content: bytes) -> None:
        staged_path = f"{self.path}/{uuid.uuid4().hex}"
        self._files.write(staged_path, content)
        self.add(staged_path, destination)

    def _swap(self, staged_path: str) -> None:
        if self._files.exists(self._target):
            self.replacement.clear.append((self._target, self._replaced))
        self.replacement.install.append((staged_path, self._target))

    def _has_manifest(self) -> bool:
        return self._files.is_folder(self._target) and self._files.exists(
            f"{self._target}/{MANIFEST}"
        )

    def _contents(self) -> tuple[set[str], set[str]]:
        """Split the target folder's entries into managed (listed in the manifest) and unmanaged ones."""
        manifest_entries = (
            self._files.read_json(f"{self._target}/{MANIFEST}")["entries"]
            if self._has_manifest()
            else ()
        )
        existing_entries = set(self._files.names(self._target)) - {MANIFEST}
        return existing_entries.intersection(
            manifest_entries
        ), existing_entries.difference(manifest_entries)

    def _holds_other_content(self) -> bool:
        """Return whether the target is a folder with unmanaged entries or no manifest."""
        return (
            bool(self._contents()[1])
            if self._has_manifest()
            else self._files.is_folder(self._target)
        )
