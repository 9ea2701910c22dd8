"""Hadoop file system operations that the DataFrame API does not provide."""

import uuid

from pyspark.sql import SparkSession


class FileSystemClient:
    """Reads and writes small files and lists paths on the file system containing ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Qualify the path with its scheme and host so that it resolves to the same location outside Spark."""
        return self._system.makeQualified(self._path(path)).toString()

    def matching(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern."""
        return [
            status.getPath().toString()
            for status in self._system.globStatus(self._path(pattern)) or []
        ]

    def last_matching(self, pattern: str) -> str | None:
        """Return the lexicographically last path that matches a glob pattern, or ``None`` if there is no match."""
        statuses = self._system.globStatus(self._path(pattern))
        return statuses[-1].getPath().toString() if statuses else None

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> bool:
        """Create a text file atomically. If it already exists, leave it unchanged and return ``False``."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        is_created = not self.exists(path) and self._system.rename(
            temp_path, self._path(path)
        )
        if not is_created and not self.exists(path):
            raise OSError(f"Could not create {path}.")
        return is_created
