"""Hadoop file system operations that DataFrame readers and writers do not provide."""

from __future__ import annotations

import threading
import uuid
from contextlib import closing

from pyspark.sql import SparkSession

# HDFS rejects a rename onto an existing file, but local disks and object stores may not. On those,
# this lock prevents races between writers, though only within one application.
_RENAME_LOCK = threading.Lock()


class Files:
    """Wrapper around the Hadoop FileSystem for `location`, using the session's configuration."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return `path` as a fully qualified URI, independent of the working directory."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def count(self, pattern: str) -> int:
        """Count the files and directories that match a glob pattern."""
        return len(self._fs.globStatus(self._path(pattern)) or ())

    def paths(self, pattern: str) -> list[str]:
        """List the files and directories that match a glob pattern."""
        return [
            status.getPath().toString()
            for status in self._fs.globStatus(self._path(pattern)) or ()
        ]

    def sizes(self, pattern: str) -> dict[str, int]:
        """Return the size in bytes of each file that matches a glob pattern, keyed by path."""
        return {
            status.getPath().toString(): status.getLen()
            for status in self._fs.globStatus(self._path(pattern)) or ()
        }

    def read_text(self, path: str) -> str:
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. Never overwrites an existing file."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        with closing(self._fs.create(self._path(temp_path), False)) as stream:
            stream.write(text.encode())
        self.move(temp_path, path)

    def move(self, temp_path: str, path: str) -> None:
        """Rename a newly written file or directory to its final path, which must not exist."""
        target = self._path(path)
        self._fs.mkdirs(target.getParent())
        with _RENAME_LOCK:
            if self._fs.exists(target) or not self._fs.rename(
                self._path(temp_path), target
            ):
                raise FileExistsError(path)

    def remove(self, folder: str) -> None:
        """Recursively delete a directory created by this run."""
        self._fs.delete(self._path(folder), True)
