"""Spark session setup for the CLI, and the library's tuning settings."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

HOT_GROUP_ROWS = "spark.motefield.hotGroupRows"
TASK_GROUP_ROWS = "spark.motefield.taskGroupRows"
INTAKE_BYTES = "spark.motefield.intakeBytes"

_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Allow small cached results to be coalesced so that a small batch is not written as many tiny files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # The legacy INT96 encoding has no statistics, which prevents timestamp filters from skipping row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create or reuse a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("motefield").config(
        map={**_SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_hot_group_rows(spark: SparkSession) -> int:
    """Return the row count above which a group is treated as skewed and split across tasks in windows and joins."""
    return int(spark.conf.get(HOT_GROUP_ROWS, "100000"))


def get_task_group_rows(spark: SparkSession) -> int:
    """Return the maximum rows per group that an iterative algorithm may process in memory in a single task."""
    return int(spark.conf.get(TASK_GROUP_ROWS, "2000000"))


def get_intake_bytes(spark: SparkSession) -> int:
    """Return the approximate limit on input bytes per batch of the ingest service."""
    return int(spark.conf.get(INTAKE_BYTES, str(16 * 1024**3)))


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply session settings within a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
