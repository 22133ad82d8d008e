"""Small-file I/O and directory listing on any file system that Spark can read."""

from __future__ import annotations

import re
import uuid
from urllib.parse import quote

from pyspark.sql import SparkSession


class Files:
    """A wrapper around the Hadoop file system for `location`, with no delete or overwrite operations."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        """Check whether a file or directory exists at the path."""
        return self._system.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def task_uri(self, path: str) -> str:
        """Return the path as a URI that Python tasks can pass to `pyarrow.fs.FileSystem.from_uri`."""
        return quote(re.sub("^s3[an]:", "s3:", self.qualified(path)), safe=":/@")

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern."""
        return [
            status.getPath().toString()
            for status in self._system.globStatus(self._path(pattern)) or ()
        ]

    def last_matching(self, pattern: str) -> str | None:
        """Return the last path that matches a glob pattern, without fetching the others from the JVM."""
        statuses = self._system.globStatus(self._path(pattern))
        return statuses[-1].getPath().toString() if statuses else None

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a small UTF-8 file atomically."""
        self.publish(path, text.encode())

    def publish(self, path: str, content: bytes) -> None:
        """Create a file atomically, so that readers never see a partial write."""
        temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self._rename(temp_path, path)

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._system.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Move a file or directory, creating parent directories as needed. The target must not exist."""
        self.make_folder(target.rpartition("/")[0])
        self._rename(source, target)

    def _rename(self, source: str, target: str) -> None:
        if self.exists(target):
            raise FileExistsError(target)
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"cannot move {source} to {target}")
