"""Atomic, versioned outputs on a plain file system.

Each write goes to a new numbered directory and becomes visible only once its commit marker exists.
If a job fails midway, the previous version stays current and its readers are unaffected.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from callsieve.sources.files import HadoopFileSystem, MissingTableError

# The Spark-managed checkpoint directory, stored alongside a stream's tables.
CHECKPOINT = "checkpoint"

_COMMIT_MARKER = "_COMMITTED"
_VERSION_FOLDER_PATTERN = re.compile(r"version=(\d+)-\w+")


@dataclass(frozen=True)
class Version:
    """A committed write: a full snapshot if ``whole`` is true, otherwise a delta on earlier versions."""

    number: int
    folder: str
    whole: bool
    notes: dict[str, Any]


class VersionedFolder:
    """The version history of one output. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._files = HadoopFileSystem(spark)
        self._finished: dict[str, Version] = {}

    def commit(
        self,
        write_data: Callable[[str], object],
        version_number: int | None = None,
        whole: bool = True,
        **notes: Any,
    ) -> Version:
        """Call ``write_data`` with a new version directory, then commit it with ``notes`` as metadata.

        Only one commit per version number is ever read, so a retry must write the same data.
        """
        if version_number is None:
            latest = next(self.history(), None)
            version_number = latest.number + 1 if latest else 0
        version_dir = (
            f"{self.path}/version={version_number:09d}-{uuid.uuid4().hex[:12]}"
        )
        write_data(version_dir)
        self._files.create_text(
            f"{version_dir}/{_COMMIT_MARKER}",
            json.dumps({"whole": whole, "notes": notes}),
        )
        return Version(version_number, version_dir, whole, notes)

    def exists(self, before: int | None = None) -> bool:
        return next(self.history(before), None) is not None

    def latest(self) -> Version:
        for version in self.history():
            return version
        raise self._missing()

    def in_force(self, before: int | None = None) -> list[Version]:
        """Return the versions that make up the output, now or prior to version ``before``, newest first."""
        versions = []
        for version in self.history(before):
            versions.append(version)
            if version.whole:
                break
        return versions

    def history(self, before: int | None = None) -> Iterator[Version]:
        """Yield committed versions, newest first, reading their commit markers lazily."""
        for name in sorted(self._files.names_in(self.path), reverse=True):
            match = _VERSION_FOLDER_PATTERN.fullmatch(name)
            if match and (before is None or int(match[1]) < before):
                version = self._read_marker(int(match[1]), f"{self.path}/{name}")
                if version:
                    before = version.number
                    yield version

    def _read_marker(self, version_number: int, version_dir: str) -> Version | None:
        marker = f"{version_dir}/{_COMMIT_MARKER}"
        if version_dir not in self._finished and self._files.exists(marker):
            self._finished[version_dir] = Version(
                version_number, version_dir, **json.loads(self._files.read_text(marker))
            )
        return self._finished.get(version_dir)

    def _missing(self) -> MissingTableError:
        return MissingTableError(
            f"Nothing is stored at {self.path}; run the job that builds it first"
        )


def find_superseded_folders(spark: SparkSession, root: str) -> Iterator[str]:
    """Recursively yield the superseded version directories under ``root`` that are safe to delete.

    Versions active just before the latest commit are excluded: a running reader or a replayed batch may need them.
    """
    output = VersionedFolder(spark, root)
    min_retained_version = 0
    if output.exists():
        latest = output.latest()
        min_retained_version = [latest, *output.in_force(before=latest.number)][
            -1
        ].number
    for name in sorted(HadoopFileSystem(spark).folders_in(root)):
        match = _VERSION_FOLDER_PATTERN.fullmatch(name)
        if match and int(match[1]) < min_retained_version:
            yield f"{output.path}/{name}"
        elif not match and name != CHECKPOINT:
            yield from find_superseded_folders(spark, f"{output.path}/{name}")
