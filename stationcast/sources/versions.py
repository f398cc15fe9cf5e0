"""Atomic commits on plain file systems.

Spark first writes its output to a new folder under `data/`. The output is then committed by a
small numbered JSON manifest under `_versions/`, and readers use the highest version. A job that
fails midway therefore leaves the previous version intact. Nothing is ever overwritten or deleted.
"""

import json
from bisect import bisect_left
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession

from stationcast.sources import files


class StaleVersionError(RuntimeError):
    """Another writer committed since this version was read. A conflict check, not a lock."""


@dataclass(frozen=True)
class VersionStore:
    """The version manifests of one location. Each lists its `folders` relative to that location."""

    spark: SparkSession
    location: str

    def latest(self) -> int:
        """Return the latest version number, or 0 if nothing has been committed.

        Version numbers are contiguous, so exponential search needs only O(log n) existence checks.
        """

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def describe(self, version: int) -> dict:
        """Read the manifest for `version`."""
        if not version:
            raise FileNotFoundError(f"Nothing is published at {self.location}")
        return json.loads(files.read_text(self.spark, self._file(version)))

    def publish(self, version: int, manifest: dict) -> None:
        """Commit `manifest` as `version`, raising `StaleVersionError` if that version exists."""
        try:
            files.create_text_atomically(
                self.spark, self._file(version), json.dumps(manifest, indent=1)
            )
        except FileExistsError as error:
            raise StaleVersionError(
                f"{self.location} already has version {version}"
            ) from error

    def new_folder(self) -> str:
        """Generate a unique relative path for a new data folder."""
        return f"data/{uuid4().hex}"

    def path(self, folder: str) -> str:
        """Return the full path of a relative folder."""
        return f"{self.location.rstrip('/')}/{folder}"

    def holds_other_files(self) -> bool:
        """Return whether the location contains files that this store does not manage."""
        return bool(
            set(files.list_names(self.spark, self.location)) - {"data", "_versions"}
        )

    def superseded(self) -> list[str]:
        """List the folders referenced only by older versions, for a retention policy to delete."""
        folder_sets = [
            set(self.describe(n)["folders"]) for n in range(1, self.latest() + 1)
        ]
        return (
            sorted(map(self.path, set().union(*folder_sets) - folder_sets[-1]))
            if folder_sets
            else []
        )

    def _file(self, version: int) -> str:
        return self.path(f"_versions/{version:010d}.json")
