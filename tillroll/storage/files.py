"""Small-file access through the Hadoop FileSystem API, so HDFS, S3 and local paths resolve as they do in Spark."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

# Write option that skips the _SUCCESS marker, for folders that are only read after the write returns.
NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


class Files:
    """Wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        sc = spark.sparkContext
        self._path = sc._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(sc._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the absolute path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def move(self, path: str, target: str) -> None:
        """Move a file or folder to ``target``, which must not already exist."""
        self._system.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._system.rename(
            self._path(path), self._path(target)
        ):
            raise OSError(f"Cannot move {path} to {target}")

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Yield a new, randomly named folder inside ``parent``. Only that folder is deleted on exit."""
        folder = f"{parent}/temporary-{uuid4().hex}"
        self.make_folder(folder)
        try:
            yield folder
        finally:
            self.remove(folder)

    def remove(self, folder: str) -> None:
        """Delete a folder recursively. Use only on folders that the caller named and created in this run."""
        self._system.delete(self._path(folder), True)

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder recursively."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def folder_names(self, path: str) -> list[str]:
        """Return the sorted names of the immediate subfolders of ``path``."""
        entries = self._system.listStatus(self._path(path))
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> bool:
        return self.create(path, text.encode("utf-8"))

    def create(self, path: str, content: bytes) -> bool:
        """Create a file atomically. Return False if the path already exists."""
        target = self._path(path)
        temp_path = self._path(target.getParent(), f".draft-{uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._system.exists(target) and self._system.rename(temp_path, target):
            return True
        self._system.delete(temp_path, False)
        return False
