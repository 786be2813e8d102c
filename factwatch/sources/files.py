"""Minimal directory operations for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A directory on HDFS, an object store or the local file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def names(self, subdir: str) -> list[str]:
        """List the entry names in a subdirectory, or return an empty list if it does not exist."""
        path = self._locate(subdir)
        if not self._files.exists(path):
            return []
        return [entry.getPath().getName() for entry in self._files.listStatus(path)]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last file name matching a glob pattern, if any."""
        matches = self._files.globStatus(self._locate(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def address(self, name: str) -> str:
        """Return an entry's fully qualified URI, which is independent of the session."""
        return self._files.makeQualified(self._locate(name)).toString()

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        """Write a small text file atomically. Return False if it already exists."""
        target_path = self._locate(name)
        temp_path = target_path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self._files.exists(target_path) and self._files.rename(
            temp_path, target_path
        )

    def _locate(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


class TemporaryTable(Folder):
    """A temporary Parquet table. Creation fails if the path exists, to protect existing data."""

    def __init__(self, rows: DataFrame, path: str) -> None:
        rows.write.parquet(path, mode="errorifexists")
        super().__init__(rows.sparkSession, path)

    def remove(self) -> None:
        """Delete the directory created by this instance."""
        self._files.delete(self._hadoop_path(self.path), True)
