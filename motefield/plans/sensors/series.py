"""Resample and simplify sensor time series for analysis and plotting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motefield.operators.simplify import simplify
from motefield.plans.history import (
    has_valid_p1,
    hour_start,
    aggregate_hourly_p1,
    is_known,
)


def resample_hourly(records: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Resample each dust sensor's ``p1`` to one row per hour, from its first reading to its last.

    ``origin`` is ``measured``, ``filled`` (linearly interpolated) or ``missing`` (gap exceeds ``max_gap_hours``).
    """
    sensor_window = Window.partitionBy("sensor_id").orderBy("hour")
    step = F.col("step")
    steps = F.col("steps")
    p1 = F.col("p1")
    can_interpolate = steps - 1 <= max_gap_hours
    return (
        aggregate_hourly_p1(
            records.filter(has_valid_p1() & is_known("sensor_id")), ["sensor_id"]
        )
        .withColumns(
            {
                "steps": F.coalesce(
                    F.lead("hour").over(sensor_window) - F.col("hour"), F.lit(1)
                ),
                "next_p1": F.lead("p1").over(sensor_window),
            }
        )
        .withColumn("step", F.explode(F.sequence(F.lit(0), steps - 1)))
        .select(
            "sensor_id",
            hour_start(F.col("hour") + step).alias("hour_start"),
            F.when(step == 0, p1)
            .when(can_interpolate, p1 + (F.col("next_p1") - p1) * step / steps)
            .alias("p1"),
            F.when(step == 0, "measured")
            .when(can_interpolate, "filled")
            .otherwise("missing")
            .alias("origin"),
        )
    )


def simplify_series(records: DataFrame, tolerance: float = 5.0) -> DataFrame:
    """Return the records needed to plot each sensor's ``p1`` to within ``tolerance`` µg/m³."""
    return simplify(
        records.filter(F.col("p1").isNotNull()),
        ["sensor_id"],
        "event_time",
        "p1",
        tolerance,
    )
