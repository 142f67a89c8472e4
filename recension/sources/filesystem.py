"""Hadoop FileSystem wrapper for file operations that the DataFrame API does not provide."""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import SparkSession


class Location:
    """A file or directory path on any file system that Spark can access."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._text = str(path).rstrip("/")

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self._text}/{name}")

    def hidden_child(self) -> Location:
        """Return a unique hidden path in this directory, which Spark's readers ignore."""
        return self / f".{uuid.uuid4().hex}"

    def absolute(self) -> str:
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._system.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last entry name matching a glob pattern, without fetching the other names."""
        sorted_statuses = self._system.globStatus((self / pattern)._path)
        return sorted_statuses[-1].getPath().getName() if sorted_statuses else None

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, content: str | bytes) -> None:
        """Atomically create a small file in this directory."""
        temp_file = self.hidden_child()
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        try:
            temp_file.move_to(self / name)
        except OSError:
            temp_file.remove()
            raise

    def move_to(self, target: Location) -> None:
        """Rename this path to `target`, failing if the target already exists."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def remove(self) -> None:
        """Delete this path recursively. Use only on uniquely named paths the caller created in the same run."""
        self._system.delete(self._path, True)

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._text)

    @cached_property
    def _system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())
