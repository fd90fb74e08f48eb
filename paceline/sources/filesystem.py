"""Basic file operations using Spark's Hadoop FileSystem API."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def normalize_uri(column: str) -> Column:
    """Normalize a URI column, since Spark emits both ``file:/a`` and ``file:///a``."""
    return F.regexp_replace(column, r"^(\w+):///", "$1:/").alias(column)


class Folder:
    """A directory on a Hadoop-compatible file system. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._new_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def join(self, name: str) -> str:
        """Return the full path of ``name``."""
        return f"{self.path}/{name}"

    def uri(self) -> str:
        """Return the directory's fully qualified, URL-encoded URI."""
        return self._files.makeQualified(self._new_path(self.path)).toUri().toString()

    def exists(self, name: str = "") -> bool:
        """Return whether ``name`` exists. Defaults to the directory itself."""
        return self._files.exists(self._at(name))

    def size(self, name: str) -> int:
        """Return the total size of ``name`` in bytes, including subdirectories."""
        return self._files.getContentSummary(self._at(name)).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match ``pattern``."""
        depth = pattern.count("/") + 1
        matches = self._files.globStatus(self._at(pattern)) or []
        return sorted(
            "/".join(entry.getPath().toString().split("/")[-depth:])
            for entry in matches
        )

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file. It must not already exist."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a small binary file. It must not already exist."""
        stream = self._files.create(self._at(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a directory, or move it into ``new_name`` if that is an existing directory."""
        self._files.rename(self._at(name), self._at(new_name))

    def move(self, name: str, new_name: str) -> None:
        """Move a directory to a path that must not exist, creating parents as needed."""
        target = self._at(new_name)
        self._files.mkdirs(target.getParent())
        if self.exists(new_name) or not self._files.rename(self._at(name), target):
            raise OSError(f"cannot move {self.join(name)} to {self.join(new_name)}")

    def remove(self, name: str) -> None:
        """Recursively delete ``name`` if it exists."""
        self._files.delete(self._at(name), True)

    def _at(self, name: str) -> Any:
        return self._new_path(self.join(name))
