"""Atomic publishing of multiple tables as versioned releases.

A job writes all its tables to a new numbered folder, then writes a marker file. Readers use the
latest folder that has the marker, so they never see a partial refresh, and a failed job leaves
the previous release active. Releases older than the active one can be deleted.
"""

import re
from dataclasses import dataclass

from pyspark.sql import SparkSession

from shelfcast.runtime import files

_RELEASE_PATTERN = re.compile(r"release-([0-9]+)")
_PUBLISHED_MARKER = "_PUBLISHED"


@dataclass(frozen=True)
class ReleaseStore:
    """Versioned releases stored under one folder. Supports only one writer at a time."""

    spark: SparkSession
    folder: str

    def draft(self) -> str:
        """Return the next release's path, numbered after all existing ones, published or not."""
        return self._path(max(self._numbers(), default=0) + 1)

    def publish(self, draft_path: str) -> None:
        """Mark a fully written draft as published."""
        files.write_text(self.spark, files.join(draft_path, _PUBLISHED_MARKER), "")

    def latest(self) -> str | None:
        """Return the path of the latest published release, if there is one."""
        for version in sorted(self._numbers(), reverse=True):
            if files.exists(
                self.spark, files.join(self._path(version), _PUBLISHED_MARKER)
            ):
                return self._path(version)
        return None

    def table(self, name: str) -> str:
        """Return the path of a table in the latest published release."""
        release_path = self.latest()
        if release_path is None:
            raise FileNotFoundError(f"nothing has been published in {self.folder}")
        return files.join(release_path, name)

    def _numbers(self) -> list[int]:
        matches = map(
            _RELEASE_PATTERN.fullmatch, files.list_names(self.spark, self.folder)
        )
        return [int(match[1]) for match in matches if match]

    def _path(self, version: int) -> str:
        return files.join(self.folder, f"release-{version:06d}")
