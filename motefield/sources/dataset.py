"""Readers for a data directory containing one Parquet file or directory, ``<name>.parquet``, per input table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motefield.functions.aqi import AqiScale
from motefield.sources import schemas
from motefield.sources.files import FileSystem

TABLE_SCHEMAS = {
    "feed_polls": schemas.FEED_POLLS,
    "feed_readings": schemas.FEED_READINGS_SCHEMA,
    "stored_records": schemas.STORED_RECORDS_SCHEMA,
    "archive_records": schemas.ARCHIVE_RECORDS_SCHEMA,
    "aqi_bands": schemas.AQI_BANDS_SCHEMA,
    "panel_requests": schemas.PANEL_REQUESTS_SCHEMA,
    "fleet_polls": schemas.FLEET_POLLS_SCHEMA,
    "fleet_metrics": schemas.FLEET_METRICS_SCHEMA,
    "metrics_lines": schemas.METRICS_LINES_SCHEMA,
    "load_phases": schemas.LOAD_PHASES_SCHEMA,
    "load_requests": schemas.LOAD_REQUESTS_SCHEMA,
}

_ROW_GROUP_BYTES = 128 * 1024 * 1024
_MIN_TASK_BYTES = 64 * 1024
_MIN_SPEEDUP = 4


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, schema: str | None = None
) -> DataFrame:
    """Read an input table with its declared schema, or only the fields in ``schema`` if given."""
    return spark.read.schema(schema or TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_repartitioned(
    spark: SparkSession, data_dir: str, table_name: str, schema: str | None = None
) -> DataFrame:
    """Read a table like :func:`read_table`, for jobs with expensive per-row work before their first shuffle.

    Each Parquet row group is read by a single task, so a table with few files can leave most cores idle. Such tables
    are repartitioned first. Repartitioning is skipped for tiny tables and those with enough files or bytes.
    """
    df = read_table(spark, data_dir, table_name, schema)
    path = table_path(data_dir, table_name)
    file_count, total_bytes = FileSystem(spark, path).usage(path)
    scan_parallelism = max(1, file_count, total_bytes // _ROW_GROUP_BYTES)
    num_partitions = min(
        spark.sparkContext.defaultParallelism, total_bytes // _MIN_TASK_BYTES
    )
    if num_partitions < _MIN_SPEEDUP * scan_parallelism:
        return df
    quoted_columns = ("`{}`".format(column.replace("`", "``")) for column in df.columns)
    return df.repartition(
        num_partitions, df.metadataColumn("_metadata")["row_index"]
    ).select(*quoted_columns)


def read_scale(spark: SparkSession, data_dir: str) -> AqiScale:
    """Load the AQI scale from the data directory's ``aqi_bands`` table."""
    return AqiScale.from_table(read_table(spark, data_dir, "aqi_bands"))
