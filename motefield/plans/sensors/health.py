"""Sensor version history and detection of outages, stuck values and spikes.

Records without a sensor ID are excluded because they come from many different devices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motefield.functions.numbers import round_for_comparison
from motefield.functions.times import DAY, HOUR, period_number, seconds_between
from motefield.operators.quantiles import with_median_and_mad
from motefield.operators.runs import find_runs
from motefield.plans.history import is_known
from motefield.sources.schemas import DIMENSIONS


def build_sensor_versions(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each sensor's location and hardware, with a validity period per version."""
    tracked_columns = [name for name in DIMENSIONS if name != "sensor_id"]
    sensor_records = records.filter(is_known("sensor_id")).select(
        *DIMENSIONS, "event_time"
    )
    return find_runs(
        sensor_records, ["sensor_id"], ["event_time"], tracked_columns
    ).select(
        "sensor_id",
        F.col("run_no").alias("version_no"),
        *tracked_columns,
        F.col("event_time").alias("valid_from"),
        F.col("next_start").alias("valid_to"),
        F.col("run_rows").alias("records"),
    )


def find_outages(records: DataFrame, max_gap_seconds: int = 3 * HOUR) -> DataFrame:
    """Find reporting gaps longer than ``max_gap_seconds``, including those still open at the end of the data.

    Such a gap cannot fit inside a time bucket of that length, so only each bucket's first and last records matter.
    The window therefore processes a few rows per sensor and day, regardless of the record count.
    """
    time_buckets = (
        records.filter(is_known("sensor_id"))
        .groupBy(
            "sensor_id", period_number("event_time", max_gap_seconds).alias("period")
        )
        .agg(
            F.min("event_time").alias("first_time"),
            F.max(F.struct("event_time", "location_id")).alias("last"),
        )
        .withColumn(
            "back_at",
            F.lead("first_time").over(
                Window.partitionBy("sensor_id").orderBy("period")
            ),
        )
    )
    max_event_time = records.agg(F.max("event_time")).scalar()
    return time_buckets.select(
        "sensor_id",
        F.col("last.event_time").alias("silent_from"),
        "back_at",
        seconds_between("last.event_time", F.coalesce("back_at", max_event_time)).alias(
            "silent_s"
        ),
        "last.location_id",
    ).filter(F.col("silent_s") > max_gap_seconds)


def find_stuck_runs(
    records: DataFrame, min_records: int = 6, min_duration_seconds: int = 3 * HOUR
) -> DataFrame:
    """Find runs of identical consecutive dust readings, such as those caused by a blocked fan."""
    dust = records.filter(is_known("sensor_id") & F.col("p1").isNotNull()).select(
        "sensor_id", "event_time", "p1", "p2"
    )
    return (
        find_runs(dust, ["sensor_id"], ["event_time"], ["p1", "p2"])
        .filter(
            (F.col("run_rows") >= min_records)
            & (seconds_between("event_time", "last_time") >= min_duration_seconds)
        )
        .select("sensor_id", "event_time", "last_time", "run_rows", "p1", "p2")
        .withColumnsRenamed({"event_time": "first_time", "run_rows": "records"})
    )


def find_spikes(
    records: DataFrame, threshold: float = 6.0, min_values: int = 8
) -> DataFrame:
    """Find ``p1`` values more than ``threshold`` median absolute deviations (MAD) from their sensor's daily median.

    The MAD is floored at 1 µg/m³ so that normal noise from a very stable sensor is not flagged.
    """
    dust = records.filter(is_known("sensor_id") & F.col("p1").isNotNull()).select(
        "sensor_id", "event_time", "p1", period_number("event_time", DAY).alias("day")
    )
    return (
        with_median_and_mad(dust, ["sensor_id", "day"], "p1")
        .withColumn("score", F.col("deviation") / F.greatest("mad", F.lit(1.0)))
        .filter(
            (F.col("population") >= min_values)
            & (round_for_comparison("score") > threshold)
        )
        .select(
            "sensor_id",
            "event_time",
            "p1",
            F.col("median").alias("median_p1"),
            "mad",
            "score",
        )
    )
