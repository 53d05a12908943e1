"""Shared constants, filters and aggregations for jobs that read the stored records."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motefield.functions.geo import to_cartesian, parse_latitude, parse_longitude
from motefield.functions.times import HOUR, micros_to_datetime, period_number
from motefield.sources.schemas import UNKNOWN

# p1 thresholds at which the AQI leaves the Low band and enters the High band, and the sensor's upper limit (µg/m³).
ABOVE_LOW_P1 = 36
HIGH_P1 = 54
MAX_PLAUSIBLE_P1 = 500

POLLUTANTS = ("p1", "p2")
NEIGHBOURHOOD_KM = 5.0


def is_known(dimension: str) -> Column:
    """Check whether the dimension has a value other than the ``UNKNOWN`` placeholder."""
    return F.col(dimension) != UNKNOWN


def has_valid_p1() -> Column:
    """Check whether the record has a physically possible (non-negative) ``p1``."""
    return F.col("p1") >= 0


def filter_plausible_dust(records: DataFrame) -> DataFrame:
    """Keep records with a known location and a ``p1`` within the sensor's measurement range."""
    return records.filter(
        F.col("p1").between(0, MAX_PLAUSIBLE_P1) & is_known("location_id")
    )


def filter_positive_dust(records: DataFrame) -> DataFrame:
    """Keep records whose ``p1`` is plausible and strictly positive, so it can be log-transformed."""
    return records.filter((F.col("p1") > 0) & (F.col("p1") <= MAX_PLAUSIBLE_P1))


def get_latest_time(records: DataFrame, time_column: str = "event_time") -> datetime:
    """Return the maximum ``time_column``, or the epoch for empty input. As a literal, it allows predicate pushdown."""
    return micros_to_datetime(
        records.agg(F.unix_micros(F.max(time_column))).first()[0] or 0
    )


def aggregate_hourly_p1(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the mean ``p1`` per key and ``hour`` since the epoch.

    Each key yields at most one row per hour, regardless of skew in the input.
    """
    return records.groupBy(*keys, period_number("event_time", HOUR).alias("hour")).agg(
        F.avg("p1").alias("p1")
    )


def hour_start(hour: Column | str) -> Column:
    """Convert an epoch hour from :func:`aggregate_hourly_p1` to its start timestamp."""
    return F.timestamp_seconds((F.col(hour) if isinstance(hour, str) else hour) * HOUR)


def filter_valid_coordinates(df: DataFrame) -> DataFrame:
    """Parse the latitude and longitude strings as numbers and drop rows where either is invalid."""
    coordinates = {
        "latitude": parse_latitude(F.col("latitude")),
        "longitude": parse_longitude(F.col("longitude")),
    }
    return df.withColumns(coordinates).dropna(subset=list(coordinates))


def aggregate_dust_sites(records: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute each known location's ``mean_p1`` and latest position, in degrees and as Cartesian ``x``, ``y``, ``z``.

    Only records with a valid ``p1`` and valid coordinates are included. Records are pre-aggregated by their raw
    coordinate strings to avoid parsing the coordinates for every record.
    """
    partial_aggregates = (
        records.filter(has_valid_p1() & is_known("location_id"))
        .groupBy(*keys, "location_id", F.struct("latitude", "longitude").alias("text"))
        .agg(
            F.sum("p1").alias("total"),
            F.count("*").alias("records"),
            F.max(F.struct("event_time", "sensor_id", "latitude", "longitude")).alias(
                "latest"
            ),
        )
        .select(*keys, "location_id", "total", "records", "latest.*")
    )
    return (
        filter_valid_coordinates(partial_aggregates)
        .groupBy(*keys, "location_id")
        .agg(
            (F.sum("total") / F.sum("records")).alias("mean_p1"),
            F.max(F.struct("event_time", "sensor_id", "latitude", "longitude")).alias(
                "latest"
            ),
        )
        .select(*keys, "location_id", "mean_p1", "latest.latitude", "latest.longitude")
        .withColumns(to_cartesian(F.col("latitude"), F.col("longitude")))
    )
