"""CSV readers and writers for lossless exports and the fleet's plain log format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# RFC 4180 quoting with whitespace preserved.
_EXPORT_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
LOG_OPTIONS = {
    "header": "false",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timeZone": "UTC",
}


def write_export(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new directory as UTF-8 CSV files, each with a header line."""
    df.write.options(**_EXPORT_OPTIONS).csv(path, quoteAll=True)


def read_export(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of :func:`write_export`. Stored strings are never null, so empty fields become empty strings."""
    return (
        spark.read.schema(schema)
        .options(**_EXPORT_OPTIONS)
        .csv(path, multiLine=True, mode="FAILFAST")
        .fillna("")
    )


def append_log(df: DataFrame, path: str) -> None:
    """Append rows to a log directory as headerless CSV, with second-precision timestamps and nulls as empty fields."""
    df.write.mode("append").options(**LOG_OPTIONS).csv(path)


def read_log_text(spark: SparkSession, path: str) -> DataFrame:
    """Read each log ``line`` with its ``file_name``. Sort by ``block`` and ``place`` to order the lines of a file.

    Large files are read in parallel, with one task per block.
    """
    return spark.read.text(path, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    )
