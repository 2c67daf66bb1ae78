"""Path utilities for Hadoop-compatible file systems, and a commit log for job outputs."""

import json
import uuid
from dataclasses import dataclass
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class MissingInputError(FileNotFoundError):
    """Raised when a job can't start because a required input doesn't exist."""


@dataclass(frozen=True)
class Location:
    """A file or directory accessed using the session's Hadoop configuration."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    @property
    def path(self) -> JavaObject:
        """The Hadoop ``Path``."""
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @property
    def file_system(self) -> JavaObject:
        """The Hadoop ``FileSystem`` for this path."""
        return self.path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self.file_system.exists(self.path)

    def make_folder(self) -> str:
        """Create this directory if it doesn't exist and return its fully qualified URI."""
        self.file_system.mkdirs(self.path)
        return self.file_system.makeQualified(self.path).toString()

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths under this directory that match a glob pattern."""
        depth = pattern.count("/") + 1
        matches = self.file_system.globStatus((self / pattern).path) or []
        return sorted(
            "/".join(m.getPath().toString().split("/")[-depth:]) for m in matches
        )

    def move_to(self, target: "Location") -> None:
        """Move this file or directory within its file system. ``target`` must not exist."""
        self.file_system.mkdirs(target.path.getParent())
        if target.exists() or not self.file_system.rename(self.path, target.path):
            raise OSError(f"{self.uri} can't be renamed to {target.uri}")

    def copy_to(self, target: "Location") -> None:
        """Copy a small file or directory to any file system. ``target`` must not exist."""
        copy = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").copy
        copy_args = self.file_system, self.path, target.file_system, target.path
        if target.exists() or not copy(
            *copy_args, False, self.spark._jsc.hadoopConfiguration()
        ):
            raise OSError(f"{self.uri} can't be copied to {target.uri}")

    def read_text(self) -> str:
        """Return the contents of a small text file."""
        stream = self.file_system.open(self.path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self.file_system.create(self.path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class CommitLog:
    """A log of versioned JSON records, the latest of which describes an output's current state.

    Data is written to a new directory first, then committed by renaming its record into place. If
    a job fails at any point, readers still see the last committed state. Assumes a single writer
    per output.
    """

    def __init__(self, output: Location) -> None:
        self.folder = output / "_commits"

    def latest(self) -> dict[str, Any] | None:
        """Return the latest record, including its ``version``, or None if the log is empty."""
        # Versions are contiguous, so exponential search finds the latest without a file listing.
        low, high = 0, 1
        while self._record(high).exists():
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self._record(mid).exists() else (low, mid)
        return json.loads(self._record(low).read_text()) if low else None

    def add(
        self, record: dict[str, Any], after: dict[str, Any] | None
    ) -> dict[str, Any]:
        """Commit ``record`` as the version following ``after``, failing on a write conflict."""
        record = {**record, "version": after["version"] + 1 if after else 1}
        temp = self.folder / f"draft-{uuid.uuid4().hex}"
        target = self._record(record["version"])
        temp.write_text(json.dumps(record, indent=1))
        if target.exists() or not temp.file_system.rename(temp.path, target.path):
            raise FileExistsError(f"Another writer has already committed {target.uri}")
        return record

    def _record(self, version: int) -> Location:
        return self.folder / f"{version:08d}.json"
