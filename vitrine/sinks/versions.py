"""Versioned table folders with atomic commits.

Every write goes to a new numbered subfolder, which becomes visible only once it contains a `_COMMITTED` marker.
Earlier versions are immutable. Concurrent writes to a folder are not supported.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import SparkSession

from vitrine.storage import HadoopFileSystem

COMMIT_MARKER = "_COMMITTED"

_VERSION_PATTERN = re.compile(r"v(\d+)(?:-(.+))?")


class Version(NamedTuple):
    number: int
    tag: str
    path: str


class VersionedFolder:
    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._files = HadoopFileSystem(spark)
        self._known_committed: set[Version] = set()

    def _started(self) -> list[Version]:
        matches = filter(
            None, map(_VERSION_PATTERN.fullmatch, self._files.names(self.path))
        )
        return sorted(
            Version(int(match[1]), match[2] or "", f"{self.path}/{match[0]}")
            for match in matches
        )

    def committed(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        self._known_committed = {
            version
            for version in self._started()
            if version in self._known_committed
            or self._files.exists(f"{version.path}/{COMMIT_MARKER}")
        }
        return sorted(self._known_committed)

    def next_path(self, tag: str = "") -> str:
        number = max((version.number for version in self._started()), default=0) + 1
        return f"{self.path}/v{number:06d}" + (f"-{tag}" if tag else "")
