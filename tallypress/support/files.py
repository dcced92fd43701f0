"""Basic file operations on any Hadoop-compatible file system (HDFS, S3, local, ...)."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on the cluster's storage. Names passed to the methods are relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path_class(self.location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def holds(self, name: str) -> bool:
        return self._system.exists(self._resolve(name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._system.getContentSummary(self._resolve(name)).getLength()

    def count_entries(self, name: str) -> int:
        """Count the files and subfolders in a folder, non-recursively."""
        return len(self._system.listStatus(self._resolve(name)))

    def subfolders(self, name: str) -> list[str]:
        entries = (
            self._system.listStatus(self._resolve(name)) if self.holds(name) else []
        )
        return [
            f"{name}/{entry.getPath().getName()}"
            for entry in entries
            if entry.isDirectory()
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the last file name, in sort order, that matches a glob pattern, or ``None``."""
        matches = self._system.globStatus(self._resolve(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._resolve(temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or folder. Raises ``FileExistsError`` if ``new_name`` already exists."""
        source = self._resolve(name)
        target = self._resolve(new_name)
        if self.holds(new_name) or not self._system.rename(source, target):
            raise FileExistsError(self.path(new_name))

    def _resolve(self, name: str):
        return self._path_class(self.path(name))


class TemporaryFolder(Folder):
    """A uniquely named temporary folder. This is the only folder type that supports deletion."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._system.delete(self._path_class(self.location), True)
