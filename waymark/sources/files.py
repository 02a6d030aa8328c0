"""Utilities for small files on any file system that Spark is configured to use."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class HadoopFolder:
    """A directory accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path_class(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._path_class(self._root, name)

    def full_path(self) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        return self._files.makeQualified(self._root).toString()

    def names(self, pattern: str) -> list[str]:
        """Return the base name of every path that matches a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._files.globStatus(self._child(pattern)) or []
        ]

    def sizes(self, pattern: str) -> list[int]:
        """Return the size in bytes of every file that matches a glob pattern."""
        return [
            status.getLen()
            for status in self._files.globStatus(self._child(pattern)) or []
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name that matches a glob pattern, or None if nothing matches."""
        statuses = self._files.globStatus(self._child(pattern))
        return statuses[-1].getPath().getName() if statuses else None

    def read_text(self, name: str) -> str:
        """Read the contents of a UTF-8 file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it. Never overwrites an existing file."""
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        target_path = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(target_path.toString())

    @contextmanager
    def temporary_child(self) -> Iterator[str]:
        """Yield a temporary subdirectory path and delete it recursively on exit."""
        temp_dir = self._child(f"waymark-{uuid.uuid4().hex}")
        try:
            yield temp_dir.toString()
        finally:
            self._files.delete(temp_dir, True)
