"""File utilities for any Hadoop-compatible file system that Spark can access."""

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``path``. Handles metadata only, not table data."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def matching_names(self, folder: str, pattern: str) -> list[str]:
        """List the names in ``folder`` that match a glob, or ``[]`` if the folder is missing."""
        if not self.exists(folder):
            return []
        glob_filter = getattr(self._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
        entries = self._system.listStatus(self._path(folder), glob_filter)
        return [entry.getPath().getName() for entry in entries]

    def below(self, folder: str) -> Iterator[str]:
        """Recursively yield the paths of all files under ``folder``."""
        for entry in self._system.listStatus(self._path(folder)):
            path = entry.getPath().toString()
            yield from self.below(path) if entry.isDirectory() else [path]

    def set_modified(self, path: str, mtime_ms: int) -> None:
        self._system.setTimes(self._path(path), mtime_ms, -1)

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a uniquely named folder under ``parent`` and delete it when the context exits."""
        temp_path = self._path(f"{parent}/temporary-{uuid.uuid4().hex}")
        self._system.mkdirs(temp_path)
        try:
            yield temp_path.toString()
        finally:
            self._system.delete(temp_path, True)

    def session_folder(self, parent: str) -> str:
        """Create a uniquely named folder under ``parent`` that is deleted when the JVM exits."""
        session_path = self._path(f"{parent}/session-{uuid.uuid4().hex}")
        self._system.mkdirs(session_path)
        self._system.deleteOnExit(session_path)
        return session_path.toString()

    def move(self, source: str, target: str) -> None:
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Write ``text`` to a new file, failing if the file already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def remembered(self, path: str, compute_value: Callable[[], Any]) -> Any:
        """Return the JSON value cached at ``path``, computing and storing it on the first call."""
        if not self.exists(path):
            temp_path = f"{path}.{uuid.uuid4().hex}"
            self.create_text(temp_path, json.dumps(compute_value()))
            self.move(temp_path, path)
        return json.loads(self.read_text(path))
