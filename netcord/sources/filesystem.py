"""Lightweight metadata operations on any file system that Spark can write to."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper for the Hadoop file system at `location`, for which PySpark has no public API."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualify(self, path: str) -> str:
        return self._hadoop.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        self._hadoop.mkdirs(self._path(path))

    def list_paths(self, folder: str) -> list[str]:
        statuses = (
            self._hadoop.listStatus(self._path(folder)) if self.exists(folder) else []
        )
        return [status.getPath().toString() for status in statuses]

    def empty_files(self, folder: str) -> Iterator[tuple[str, int]]:
        """Recursively yield (path, modification time in ms) for each zero-byte file.

        Hidden files and directories are skipped, as they are in Spark.
        """
        for status in self._hadoop.listStatus(self._path(folder)):
            is_dir = status.isDirectory()
            if (is_dir or not status.getLen()) and status.getPath().getName()[
                0
            ] not in "._":
                path = status.getPath().toString()
                if is_dir:
                    yield from self.empty_files(path)
                else:
                    yield path, status.getModificationTime()

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Write a new text file, failing if it already exists."""
        stream = self._hadoop.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> None:
        """Move `source` to `target`, which must not exist."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._hadoop.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not rename {source} to {target}")

    def remove(self, path: str) -> None:
        self._hadoop.delete(self._path(path), True)

    def remove_at_exit(self, path: str) -> None:
        self._hadoop.deleteOnExit(self._path(path))
