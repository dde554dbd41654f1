"""Directory operations on any Hadoop file system that Spark is configured to access."""

from __future__ import annotations

from contextlib import ExitStack
from uuid import uuid4

from pyspark.sql import SparkSession

COMPRESSION = "zstd"
"""Compression codec for landing files and tables. Every row is written once per layer."""


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for `location`."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
        self._scala = getattr(spark._jvm, "scala.Predef")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return the sorted names of non-hidden entries, or [] if the directory is missing."""
        if not self.exists(directory):
            return []
        paths = self._file_util.stat2Paths(
            self._system.listStatus(self._path(directory))
        )
        # Fetch all paths from the JVM as one string; a Py4J call per path would be much slower.
        listing = self._scala.genericWrapArray(paths).mkString("\0")
        names = (path.rpartition("/")[2] for path in listing.split("\0"))
        return sorted(
            name for name in names if name and not name.startswith(("_", "."))
        )

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def modified(self, path: str) -> int:
        """Return the modification time in epoch milliseconds.

        For a directory, this is when its list of entries last changed.
        """
        return self._system.getFileStatus(self._path(path)).getModificationTime()

    def absolute(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def uri_path(self, path: str) -> str:
        """Return the absolute, URL-encoded path as it appears in `_metadata.file_path`."""
        return self._system.makeQualified(self._path(path)).toUri().getRawPath()

    def make_folder(self, directory: str) -> None:
        if not self._system.mkdirs(self._path(directory)):
            raise OSError(f"cannot create {directory}")

    def write(self, path: str, content: bytes) -> None:
        """Write a new file, failing if the path already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        self.make_folder(target.rsplit("/", 1)[0])
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"cannot move {source} to {target}")

    def temporary_folder(self, parent: str, exit_stack: ExitStack | None = None) -> str:
        """Create a unique directory, deleted when `exit_stack` closes or the application exits."""
        temp_dir = f"{parent.rstrip('/')}/varve-{uuid4().hex}"
        self.make_folder(temp_dir)
        self._system.deleteOnExit(self._path(temp_dir))
        if exit_stack is not None:
            exit_stack.callback(self._system.delete, self._path(temp_dir), True)
        return temp_dir
