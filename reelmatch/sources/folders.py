"""Folder listings and completion markers on any Hadoop-compatible file system."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

_COMPLETE = "_COMPLETE"


@dataclass(frozen=True)
class Folder:
    """A path on a Hadoop-compatible file system. The path may not exist yet."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str | int) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def hadoop(self):
        """Return the Hadoop `FileSystem` and `Path` objects for this folder."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, for use in path comparisons."""
        file_system, path = self.hadoop()
        return file_system.makeQualified(path).toString()

    def exists(self) -> bool:
        file_system, path = self.hadoop()
        return file_system.exists(path)

    def is_file(self) -> bool:
        file_system, path = self.hadoop()
        return file_system.isFile(path)

    def names(self) -> list[str]:
        """List the names of the folder's immediate children."""
        if not self.exists():
            return []
        file_system, path = self.hadoop()
        return [status.getPath().getName() for status in file_system.listStatus(path)]

    def versions(self) -> list[int]:
        """List the sub-folder version numbers in ascending order, including incomplete versions."""
        return sorted(int(name) for name in self.names() if name.isdigit())

    def newest_complete(self, below: int | None = None) -> int | None:
        """Return the latest complete version, or None. `below` is an exclusive upper bound."""
        versions = (v for v in reversed(self.versions()) if below is None or v < below)
        return next((v for v in versions if (self / v).is_complete()), None)

    def touch(self, name: str) -> None:
        """Create an empty marker file in the folder."""
        file_system, path = (self / name).hadoop()
        file_system.create(path, True).close()

    def mark_complete(self) -> None:
        """Write the completion marker. Readers ignore a version until this marker exists."""
        self.touch(_COMPLETE)

    def is_complete(self) -> bool:
        return (self / _COMPLETE).exists()
