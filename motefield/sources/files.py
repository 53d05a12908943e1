"""File and directory operations on any file system Spark is configured to access."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from motefield.session import temporary_settings

# Parquet rows expand to about 20x their on-disk size during a sort, and every open file buffers a row group.
_MAX_PARTITION_BYTES = 32 * 1024 * 1024
_PARTITIONED_WRITE_DEFAULTS = {
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    "spark.sql.files.maxPartitionBytes": str(_MAX_PARTITION_BYTES),
}


def write_parquet(df: DataFrame, path: str, partition: str | None = None) -> None:
    """Write ``df`` as Parquet to a new directory, optionally partitioned by the ``partition`` column.

    By default, Spark first sorts each task's rows by the partition column. This uses concurrent writers instead, with
    one open file per partition value. A task sorts its remaining rows only if it exceeds the writer limit, and small
    input splits keep that sort small. Settings explicitly configured on the session take precedence.
    """
    if partition is None:
        df.write.parquet(path)
        return
    spark = df.sparkSession
    missing_settings = {
        key: value
        for key, value in _PARTITIONED_WRITE_DEFAULTS.items()
        if spark.conf.get(key, None) is None
    }
    with temporary_settings(spark, missing_settings):
        df.write.option("parquet.block.size", _MAX_PARTITION_BYTES).parquet(
            path, partitionBy=partition
        )


def write_and_read_parquet(
    df: DataFrame, path: str, partition: str | None = None
) -> DataFrame:
    """Write ``df`` to a new directory and return a DataFrame backed by the written files."""
    write_parquet(df, path, partition)
    written_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return written_df.select(*df.columns) if partition else written_df


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class FileSystem:
    """Wrapper around the Hadoop file system for ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        hadoop_fs = spark._jvm.org.apache.hadoop.fs
        self._path = hadoop_fs.Path
        self._filter = hadoop_fs.GlobFilter
        self._system = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, so it resolves identically in any process."""
        return self._system.makeQualified(self._path(path)).toString()

    def uri(self, path: str) -> str:
        """Return the :meth:`qualified` path as a percent-encoded URI."""
        return self._system.makeQualified(self._path(path)).toUri().toASCIIString()

    def exists(self, path: str) -> bool:
        """Return whether the file or directory exists."""
        return self._system.exists(self._path(path))

    def names(self, directory: str, pattern: str = "*") -> list[str]:
        """Return the sorted entry names matching a glob pattern, or an empty list if the directory is missing."""
        if not self.exists(directory):
            return []
        entries = self._system.listStatus(self._path(directory), self._filter(pattern))
        return sorted(entry.getPath().getName() for entry in entries)

    def usage(self, path: str) -> tuple[int, int]:
        """Return the number of files at or under a path and their total size in bytes."""
        summary = self._system.getContentSummary(self._path(path))
        return summary.getFileCount(), summary.getLength()

    def create(self, path: str, text: str = "") -> None:
        """Create a small text file. Fails if the file already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        """Return the contents of a small text file."""
        stream = self._system.open(self._path(path))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._system.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory."""
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")
