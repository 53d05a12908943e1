"""Helpers for nested feed readings: field extraction, timestamp parsing, validation and deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motefield.functions.aqi import AqiScale
from motefield.functions.numbers import is_finite_number
from motefield.functions.times import parse_time
from motefield.sources.schemas import UNKNOWN

# Maps each flattened column name to its nested field path in a reading.
FIELD_PATHS = {
    "sensor_id": "sensor.id",
    "sensor_pin": "sensor.pin",
    "sensor_type_id": "sensor.sensor_type.id",
    "sensor_type_manufacturer": "sensor.sensor_type.manufacturer",
    "sensor_type_name": "sensor.sensor_type.name",
    "country": "location.country",
    "latitude": "location.latitude",
    "longitude": "location.longitude",
    "altitude": "location.altitude",
    "location_id": "location.id",
}


def flat_fields() -> list[Column]:
    """Return the nested sensor and location fields as top-level columns."""
    return [F.col(path).alias(name) for name, path in FIELD_PATHS.items()]


def as_text(value: Column) -> Column:
    """Cast a value to string, replacing null with the store's ``UNKNOWN`` placeholder."""
    return F.coalesce(value.cast("string"), F.lit(UNKNOWN))


def reading_time() -> Column:
    """Parse the sensor-reported timestamp, returning null if it is invalid."""
    return parse_time(F.col("timestamp"))


def has_measures() -> Column:
    """Check whether the reading has at least one measure. Never returns null."""
    return F.coalesce(F.array_size("sensordatavalues") > 0, F.lit(False))


def has_p2(measures: Column) -> Column:
    """Check whether the array contains ``P2``, the measure that the AQI is stored with."""
    return F.array_contains(measures["value_type"], "P2").eqNullSafe(True)


def lacks_name(measure: Column) -> Column:
    """Check whether a measure is null or has no name."""
    return F.coalesce(measure["value_type"], F.lit("")) == ""


def lacks_number(measure: Column) -> Column:
    """Check whether a measure's value cannot be stored as a finite double."""
    return ~is_finite_number(measure["value"])


def reading_rejection_reason(event_time: Column) -> Column:
    """Return the reason for rejecting an entire reading, given its parsed timestamp, or null if it is valid."""
    return F.when(~has_measures(), "no_measures").when(
        event_time.isNull(), "bad_timestamp"
    )


def measure_rejection_reason(measures: Column) -> Column:
    """Return the reason the store would reject these measures, or null if they are valid."""
    return F.when(F.exists(measures, lacks_name), "bad_name").when(
        F.exists(measures, lacks_number), "bad_value"
    )


def select_timed_readings(readings: DataFrame, *columns: str) -> DataFrame:
    """Select ``polled_at``, the numeric ``sensor_id``, ``event_time`` and any additional ``columns``."""
    sensor_id = F.col("sensor.id").alias("sensor_id")
    return readings.select(
        "polled_at", sensor_id, reading_time().alias("event_time"), *columns
    )


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate readings by ``id``, keeping the row from the earliest poll cycle.

    Spark applies the rank limit within each task before the shuffle, so heavily duplicated ids do not cause skew.
    """
    row_num = F.row_number().over(Window.partitionBy("id").orderBy("polled_at"))
    return (
        readings.withColumn("sighting", row_num)
        .filter(F.col("sighting") == 1)
        .drop("sighting")
    )


def get_latest_times_per_cycle(timed_readings: DataFrame) -> DataFrame:
    """Return the latest ``event_time`` values per ``sensor_id`` and ``polled_at``.

    ``cycle_ts`` is the maximum within the poll cycle and ``last_ts`` the maximum over all earlier cycles. Rows with a
    null ``polled_at`` sort first. Pre-aggregating limits the window to one row per cycle, regardless of reading volume.
    """
    previous_cycles = (
        Window.partitionBy("sensor_id")
        .orderBy("polled_at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        timed_readings.groupBy("sensor_id", "polled_at")
        .agg(F.max("event_time").alias("cycle_ts"))
        .withColumn("last_ts", F.max("cycle_ts").over(previous_cycles))
    )


def merge_readings(
    flat_readings: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    scale: AqiScale,
) -> DataFrame:
    """Merge flattened readings that share the same ``keys``.

    ``aqi`` is the group's maximum AQI and ``readings`` its row count. Columns other than the keys and
    ``sensordatavalues`` come from the first reading by ``order_by``, nulls last. ``lists`` holds the group's
    distinct measure arrays in that order, each with its count in ``copies``. Duplicates are counted before the
    arrays are collected, so repeated readings do not increase memory use.
    """
    other_columns = [
        name
        for name in flat_readings.columns
        if name not in (*keys, "sensordatavalues")
    ]
    sort_key = F.struct(
        *(
            field
            for name in order_by
            for field in (F.isnull(name).alias(f"no_{name}"), F.col(name))
        )
    )
    distinct_lists = flat_readings.groupBy(*keys, "sensordatavalues").agg(
        F.count("*").alias("copies"),
        F.min(F.struct(sort_key.alias("rank"), *other_columns)).alias("first"),
    )
    entry = F.struct(
        F.col("first.rank"), F.col("sensordatavalues").alias("measures"), "copies"
    )
    return (
        distinct_lists.groupBy(*keys)
        .agg(
            F.min("first").alias("first"),
            F.max(scale.of_reading(F.col("sensordatavalues"))).alias("aqi"),
            F.sum("copies").alias("readings"),
            F.sort_array(F.collect_list(entry)).alias("lists"),
        )
        .select(
            *keys,
            *(F.col("first")[name].alias(name) for name in other_columns),
            "aqi",
            "readings",
            "lists",
        )
    )
