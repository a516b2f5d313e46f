"""Basic file operations for any Hadoop-compatible file system."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


class SharedPath:
    """A path on the local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._files.getContentSummary(self._path).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the paths under this directory that match `pattern`."""
        glob_path = SharedPath(self._spark, f"{escape_glob(self._location)}/{pattern}")
        return [
            status.getPath().toString()
            for status in self._files.globStatus(glob_path._path) or []
        ]

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create(self, text: str = "", overwrite: bool = False) -> None:
        """Write `text` to a file. Fail if it already exists, unless `overwrite` is set."""
        stream = self._files.create(self._path, overwrite)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()

    def create_folder_until_exit(self) -> None:
        """Create a new directory that is deleted when the application exits."""
        if self.exists():
            raise FileExistsError(self._location)
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        """Recursively delete a scratch directory written by this application."""
        self._files.delete(self._path, True)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in `path`."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
