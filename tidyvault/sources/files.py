"""File utilities for any Hadoop-compatible file system (local, HDFS, S3, ...)."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopPath:
    """A path that is resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._fs.exists(self._path)

    def last_match(self) -> str | None:
        """Expand the path as a glob and return the last match in sort order, or None."""
        statuses = self._fs.globStatus(self._path)
        count = 0 if statuses is None else len(statuses)
        return statuses[count - 1].getPath().toString() if count else None

    def matches(self) -> list[str]:
        """Expand the path as a glob and return all matches in sort order."""
        return [
            status.getPath().toString()
            for status in self._fs.globStatus(self._path) or []
        ]

    def size_bytes(self) -> int:
        """Return the total size in bytes of all files at or under the path."""
        return self._fs.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Create a small file, failing if it already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        temp_file = HadoopPath(
            self._spark, f"{self._path.getParent().toString()}/.{uuid4().hex}"
        )
        temp_file.write_bytes(text.encode())
        if self.exists() or not self._fs.rename(temp_file._path, self._path):
            raise FileExistsError(
                f"{self._path.toString()} was written by someone else"
            )


class TemporaryFolder(HadoopPath):
    """A uniquely named directory, created on initialization and deleted on application exit."""

    def __init__(self, spark: SparkSession, parent_dir: str):
        self.location = f"{parent_dir.rstrip('/')}/tidyvault-{uuid4().hex}"
        super().__init__(spark, self.location)
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def discard(self) -> None:
        """Delete the directory immediately instead of on exit."""
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)
