"""Recover valid readings that ingest skipped because a later event time was already stored for the sensor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motefield.functions.aqi import STANDARD_SCALE, AqiScale
from motefield.functions.times import utc_day
from motefield.operators.skew import skew_aware_join
from motefield.plans.feed.readings import get_latest_times_per_cycle
from motefield.plans.store.archive import deduplicate_by_record_key
from motefield.plans.store.ingest import shape, get_valid_readings
from motefield.sources.store import RECORD_KEY, RecordStore
from motefield.sources.tables import DATE_COLUMN
from motefield.workspace import materialize, materialize_counted


def recover_late_readings(
    readings: DataFrame, store: RecordStore, scale: AqiScale = STANDARD_SCALE
) -> int:
    """Append valid readings from the retained feed that are missing from the store, and return the record count.

    Readings are deduplicated by sensor and event time, keeping the earliest valid poll cycle. Only readings blocked
    by a stored event time are recovered, so each sensor's latest time is unchanged and unprocessed cycles are left
    to ingest. All records are appended in a single commit.

    Expired records also count as missing, so the retained feed must not extend beyond the raw retention period.
    """
    deduped_df = deduplicate_by_record_key(
        get_valid_readings(readings, scale), F.asc("polled_at")
    )
    candidates_df = materialize(
        deduped_df.withColumn(DATE_COLUMN, utc_day("event_time")), "kept-feed"
    )
    missing_df = materialize(
        candidates_df.join(
            store.read_days_of(candidates_df), list(RECORD_KEY), "left_anti"
        ),
        "missing",
    )

    join_keys = ["sensor_id", "polled_at"]
    event_times_df = (
        store.read()
        .select(*join_keys, "event_time")
        .unionByName(missing_df.select(*join_keys), allowMissingColumns=True)
    )
    watermarks_df = get_latest_times_per_cycle(event_times_df).select(
        *join_keys, F.col("last_ts").alias("blocked_by")
    )
    blocked_df = skew_aware_join(
        missing_df, watermarks_df, join_keys, salt_by="event_time"
    ).filter(F.col("event_time") <= F.col("blocked_by"))
    recovered_df, recovered_count = materialize_counted(
        shape(blocked_df, "blocked_by"), "recovered"
    )
    if recovered_count:
        store.append(recovered_df)
    return recovered_count


def get_recovered_records(store: RecordStore) -> DataFrame:
    """Return the recovered records with a ``cause`` column of either ``late`` or ``clock_ahead``."""
    cause = F.when(F.col("blocked_by") > F.col("polled_at"), "clock_ahead").otherwise(
        "late"
    )
    return (
        store.read().filter(F.col("blocked_by").isNotNull()).withColumn("cause", cause)
    )
