"""Snapshot versioning for a lake's published tables.

Data is written once, to a new immutable directory. A version is a small manifest listing each
table's directories, minus any files that later writes have replaced. It is committed by renaming
the manifest directory to the version number. A reader pinned to one version sees a complete,
consistent snapshot of all tables for as long as it needs.
"""

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from chandlery.sources import files

_LIST, _RETIRED = "tables.json", "retired.json"


class ConcurrentWriteError(RuntimeError):
    """Raised when another job commits first. No data is lost, and the job can be retried."""


@dataclass(frozen=True)
class Version:
    """A snapshot of each table's `folders` and the `retired` files to exclude, by table name.

    Version 0 is the state of the lake before the first commit.
    """

    number: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    retired: dict[str, list[str]] = field(default_factory=dict)

    def copy(self, version_number: int) -> "Version":
        """Return a version with the given number and shallow copies of both mappings."""
        return Version(version_number, dict(self.folders), dict(self.retired))


class VersionHistory:
    """The log of committed versions stored in a directory."""

    def __init__(self, spark: SparkSession, directory: str):
        self.spark, self.folder = spark, directory

    def latest_number(self) -> int:
        """Find the latest version number by exponential search, since numbers are contiguous."""
        low, high = 0, 1
        while self._exists(high):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self._exists(mid) else (low, mid)
        return low

    def version(self, version_number: int | None = None) -> Version:
        """Load a committed version, defaulting to the latest."""
        version_number = (
            self.latest_number() if version_number is None else version_number
        )
        if version_number and not self._exists(version_number):
            raise ValueError(
                f"version {version_number} has not been published in {self.folder}"
            )
        return Version(
            version_number,
            self._listed(version_number, _LIST),
            self._listed(version_number, _RETIRED),
        )

    def publish(self, version: Version) -> None:
        """Commit a version atomically, failing if its number was taken by a conflicting commit."""
        if not self._exists(version.number):
            # A rename cannot overwrite a directory, so at most one concurrent writer succeeds.
            staging_dir = f"{self.folder}/_{uuid.uuid4().hex}"
            files.write_text(
                self.spark, f"{staging_dir}/{_LIST}", json.dumps(version.folders)
            )
            if version.retired:
                files.write_text(
                    self.spark, f"{staging_dir}/{_RETIRED}", json.dumps(version.retired)
                )
            files.rename(self.spark, staging_dir, f"{self.folder}/{version.number}")
        if self.version(version.number) != version:
            raise ConcurrentWriteError(
                f"another job has published version {version.number}"
            )

    def _listed(self, version_number: int, file_name: str) -> dict[str, list[str]]:
        path = f"{self.folder}/{version_number}/{file_name}"
        file_exists = version_number and files.exists(self.spark, path)
        return json.loads(files.read_text(self.spark, path)) if file_exists else {}

    def _exists(self, version_number: int) -> bool:
        return files.exists(self.spark, f"{self.folder}/{version_number}/{_LIST}")
