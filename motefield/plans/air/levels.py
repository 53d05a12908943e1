"""Dust levels over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motefield.functions.aqi import STANDARD_SCALE, AqiScale, aqi_label
from motefield.functions.numbers import round_for_comparison
from motefield.functions.times import DAY, HOUR, MICROS, seconds_between, utc_day
from motefield.operators.clipping import sigma_clip
from motefield.operators.runs import with_streak_start
from motefield.operators.temporal import as_of_join, aggregate_trailing_window
from motefield.plans.history import (
    ABOVE_LOW_P1,
    POLLUTANTS,
    has_valid_p1,
    hour_start,
    aggregate_hourly_p1,
    is_known,
)
from motefield.sources.store import RECORD_KEY


def filter_non_negative_dust(records: DataFrame) -> DataFrame:
    """Keep records with at least one non-negative dust value, and replace negative dust values with null."""
    non_negative_cols = {
        name: F.when(F.col(name) >= 0, F.col(name)) for name in POLLUTANTS
    }
    return records.filter((F.col("p1") >= 0) | (F.col("p2") >= 0)).withColumns(
        non_negative_cols
    )


def with_aqi_from_means(means_df: DataFrame, scale: AqiScale) -> DataFrame:
    """Add ``p1_aqi``, ``p2_aqi`` and their maximum ``aqi``, computed from ``mean_p1`` and ``mean_p2``.

    The means are rounded down first so that a mean between two bands is not published as an AQI of 10.
    """
    return (
        means_df.withColumns(
            {
                f"{name}_aqi": F.floor(round_for_comparison(f"mean_{name}"))
                for name in POLLUTANTS
            }
        )
        .withColumns(
            {"p1_aqi": scale.p1(F.col("p1_aqi")), "p2_aqi": scale.p2(F.col("p2_aqi"))}
        )
        .withColumn("aqi", F.greatest("p1_aqi", "p2_aqi"))
    )


def daily_index(records: DataFrame, scale: AqiScale = STANDARD_SCALE) -> DataFrame:
    """Compute each location's daily AQI and dominant pollutant from its daily means."""
    # A bitmask with one bit per hour of the day counts distinct hours without a second aggregation.
    hour_bit = F.expr(
        f"shiftleft(1, int(pmod(unix_seconds(event_time), {DAY}) div {HOUR}))"
    )
    means_df = (
        filter_non_negative_dust(records)
        .groupBy("location_id", utc_day("event_time").alias("event_date"))
        .agg(
            F.avg("p1").alias("mean_p1"),
            F.avg("p2").alias("mean_p2"),
            F.bit_count(F.bit_or(hour_bit)).cast("long").alias("hours_covered"),
        )
    )
    p1_aqi = F.col("p1_aqi")
    dominant_pollutant = (
        F.when(p1_aqi == F.col("p2_aqi"), "both")
        .when(p1_aqi == F.col("aqi"), "P1")
        .otherwise("P2")
    )
    return with_aqi_from_means(means_df, scale).select(
        "location_id",
        "event_date",
        "mean_p1",
        "mean_p2",
        "aqi",
        dominant_pollutant.alias("driver"),
        aqi_label(F.col("aqi")).alias("range_label"),
        "hours_covered",
    )


def compute_rolling_aqi(
    records: DataFrame, scale: AqiScale = STANDARD_SCALE, window_seconds: int = DAY
) -> DataFrame:
    """Compute the sensor's trailing means and AQI at each dust record, applying ``scale`` without flooring."""
    counts = {
        f"{name}_count": F.col(name).isNotNull().cast("long") for name in POLLUTANTS
    }
    means = {f"mean_{name}": F.try_divide(name, f"{name}_count") for name in POLLUTANTS}
    dust_df = records.filter(F.col("p1").isNotNull() | F.col("p2").isNotNull()).select(
        *RECORD_KEY, *POLLUTANTS
    )
    totals_df = aggregate_trailing_window(
        dust_df.withColumns(counts),
        ["sensor_id"],
        "event_time",
        window_seconds * MICROS,
        [*POLLUTANTS, *counts],
    )
    return (
        totals_df.withColumns(means)
        .withColumns(
            {name: round_for_comparison(f"mean_{name}") for name in POLLUTANTS}
        )
        .select(
            *RECORD_KEY,
            *counts,
            *means,
            F.greatest(scale.p1(F.col("p1")), scale.p2(F.col("p2"))).alias("aqi"),
        )
    )


def find_pollution_episodes(
    records: DataFrame, threshold: float = ABOVE_LOW_P1, min_hours: int = 3
) -> DataFrame:
    """Find runs of consecutive hours in which a location's mean ``p1`` is at or above the threshold."""
    hourly_df = aggregate_hourly_p1(
        records.filter(has_valid_p1() & is_known("location_id")), ["location_id"]
    )
    return (
        with_streak_start(
            hourly_df.filter(round_for_comparison("p1") >= threshold),
            ["location_id"],
            "hour",
        )
        .groupBy("location_id", hour_start("streak_start").alias("start_time"))
        .agg(
            hour_start(F.max("hour") + 1).alias("end_time"),
            F.count("*").alias("hour_count"),
            F.max("p1").alias("peak_p1"),
            F.avg("p1").alias("mean_p1"),
        )
        .filter(F.col("hour_count") >= min_hours)
    )


def estimate_background_levels(
    records: DataFrame, num_sigmas: float = 3.0
) -> DataFrame:
    """Estimate each location's background ``p1`` and its spread, removing spikes and episodes by sigma clipping."""
    clipped_df = sigma_clip(records, ["location_id"], "p1", num_sigmas)
    return clipped_df.withColumnsRenamed({"mean": "background", "passes": "rounds"})


def with_humidity(records: DataFrame, max_age_seconds: int = 2 * HOUR) -> DataFrame:
    """As-of join each ``p1`` reading to its location's latest humidity, or null if older than ``max_age_seconds``.

    High humidity makes optical sensors over-read, so the two are best interpreted together.
    """
    id_cols = ["sensor_id", "event_time", "location_id"]
    dust_df = records.filter(F.col("p1").isNotNull()).select(*id_cols, "p1")
    humidity_df = records.filter(
        F.col("humidity").isNotNull() & is_known("location_id")
    ).select(*id_cols, "humidity")

    def get_if_recent(name: str) -> Column:
        return F.when(
            seconds_between("match.event_time", "event_time") <= max_age_seconds,
            F.col("match")[name],
        )

    return as_of_join(
        dust_df, humidity_df, ["location_id"], "event_time", ties=["sensor_id"]
    ).select(
        *dust_df.columns,
        get_if_recent("humidity").alias("humidity"),
        get_if_recent("sensor_id").alias("humidity_sensor_id"),
        get_if_recent("event_time").alias("humidity_time"),
    )
