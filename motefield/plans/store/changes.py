"""Detect new readings and track each sensor's latest event time as a high-water mark."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motefield.operators.skew import skew_aware_join
from motefield.plans.feed.readings import (
    as_text,
    get_latest_times_per_cycle,
    reading_time,
)
from motefield.sources.store import get_latest_event_times
from motefield.sources.tables import KeyedTable


def _with_record_key(readings: DataFrame) -> DataFrame:
    return readings.withColumns(
        {"sensor_id": as_text(F.col("sensor.id")), "event_time": reading_time()}
    )


def is_newer() -> Column:
    """Check that ``event_time`` is strictly after ``last_ts``. If ``last_ts`` is null, any non-null time passes."""
    return F.coalesce(
        F.col("event_time") > F.col("last_ts"), F.col("event_time").isNotNull()
    )


def filter_newer_than_stored(readings: DataFrame, last_seen: DataFrame) -> DataFrame:
    """Return readings that come from new sensors or are strictly later than their sensor's ``last_ts``.

    Adds ``sensor_id``, ``event_time`` and ``last_ts``. Readings without a valid timestamp are excluded; see
    :func:`filter_untimed_readings`.
    """
    return skew_aware_join(
        _with_record_key(readings), last_seen, ["sensor_id"], salt_by="id"
    ).filter(is_newer())


def filter_untimed_readings(readings: DataFrame) -> DataFrame:
    """Return readings without a valid timestamp, which cannot be compared with the store."""
    return readings.filter(reading_time().isNull()).withColumn(
        "reason", F.lit("bad_timestamp")
    )


class LastSeenTable(KeyedTable):
    """Tracks the latest event time per sensor.

    ``stored_ts`` is the value at initial load, ``last_ts`` is the current value, and ``writes`` counts the cycles
    that advanced it.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "sensor_id STRING, stored_ts TIMESTAMP, last_ts TIMESTAMP, writes BIGINT"
        )
        super().__init__(spark, path, schema, ["sensor_id"])

    def build(self, records: DataFrame) -> None:
        """Run the initial load from the store. This is the only time the store is read."""
        initial = get_latest_event_times(records).withColumns(
            {"stored_ts": F.col("last_ts"), "writes": F.lit(0).cast("long")}
        )
        self.append(initial, "initial-load")

    def merge_cycles(self, readings: DataFrame) -> None:
        """Merge one or more polling cycles in time order, upserting only sensors whose latest event time advances."""
        cycle_times = get_latest_times_per_cycle(
            _with_record_key(readings).filter(F.col("event_time").isNotNull())
        )
        existing = self.read().withColumnsRenamed(
            {"last_ts": "known_ts", "writes": "known_writes"}
        )
        has_newer_time = F.coalesce(
            F.col("cycle_ts") > F.greatest("last_ts", "known_ts"), F.lit(True)
        )
        self.upsert(
            cycle_times.join(existing, "sensor_id", "left")
            .filter(has_newer_time)
            .groupBy("sensor_id")
            .agg(
                F.max("stored_ts").alias("stored_ts"),
                F.max("cycle_ts").alias("last_ts"),
                (F.coalesce(F.max("known_writes"), F.lit(0)) + F.count("*")).alias(
                    "writes"
                ),
            )
        )
