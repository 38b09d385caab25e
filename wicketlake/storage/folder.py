"""Read and write small metadata files on any file system available to the Spark session."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder for commit and run metadata. Not used to read or write table data."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._new_path(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)
        self.path: str = self._path.toString()
        """The fully qualified path, so that executors and the catalog resolve it the same way."""

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def uri(self) -> str:
        """Return the path as a percent-encoded URI."""
        return self._path.toUri().toASCIIString()

    def last(self, suffix: str) -> str | None:
        """Return the lexicographically last file name ending in ``suffix``, or None."""
        matches = self._fs.globStatus(self._child(f"*{suffix}"))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read(self, name: str) -> Any | None:
        """Parse a JSON file, or return None if it does not exist."""
        if not self._fs.exists(self._child(name)):
            return None
        stream = self._fs.open(self._child(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, name: str, content: Any) -> None:
        """Create a JSON file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._child(f"_{uuid4().hex}.draft")
        target_path = self._child(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            self._fs.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name}")

    def temporary_child(self, prefix: str) -> "TemporaryFolder":
        return TemporaryFolder(self._spark, self.path, prefix)

    @contextmanager
    def working_child(self, prefix: str) -> Iterator["Folder"]:
        """Create a uniquely named subfolder and delete it when the ``with`` block exits."""
        child = self.temporary_child(prefix)
        try:
            yield child
        finally:
            child.remove()

    def _child(self, name: str) -> Any:
        return self._new_path(self._path, name)


class TemporaryFolder(Folder):
    """A new, uniquely named subfolder that is deleted on application exit or by ``remove``."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex}")
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)
