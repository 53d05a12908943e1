"""Unsupervised anomaly detection that ranks sensors by their deviation from a healthy baseline.

There are no fault labels, but most sensors are healthy. Each sensor is described by a few features (symptoms).
The baseline centre and spread of each symptom are estimated across the network with outlier-robust statistics,
and sensors are scored by how far their symptoms deviate from that baseline.

* ``offset``: bias relative to neighbouring sensors, indicating miscalibration
* ``drift``: change in that bias over time, caused by ageing or fouling
* ``noise``: standard deviation of the hourly residuals against neighbouring sensors
* ``implausible``: fraction of values outside the measure's plausible range
* ``stuck``: longest run of observed hours in which no value changed
* ``silence``: fraction of the sensor's lifetime spent in outages

The first three are not computed for sensors without neighbours, because distant sites have different weather.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motefield.functions.geo import parse_latitude, parse_longitude
from motefield.functions.times import HOUR, period_number
from motefield.operators.ordered import OrderedGroups, row_number
from motefield.operators.skew import skew_aware_join
from motefield.plans.history import MAX_PLAUSIBLE_P1, POLLUTANTS, is_known
from motefield.workspace import materialize


class Symptom(NamedTuple):
    """Scoring settings. ``floor`` is the minimum spread, needed for symptoms absent from most healthy sensors."""

    floor: float
    two_sided: bool = False


SYMPTOMS = {
    "offset": Symptom(0.02, two_sided=True),
    "drift": Symptom(0.02, two_sided=True),
    "noise": Symptom(0.02),
    "implausible": Symptom(0.01),
    "stuck": Symptom(1.5),
    "silence": Symptom(0.1),
}
PLAUSIBLE_RANGES = {
    "p1": (0, MAX_PLAUSIBLE_P1),
    "p2": (0, 2 * MAX_PLAUSIBLE_P1),
    "temperature": (-70, 70),
    "humidity": (0, 100),
    "pressure": (30_000, 115_000),
}
# Placeholder measure for sensor-level symptoms.
ALL_MEASURES = "all"

# Neighbours are the other sensors in the same grid cell. Comparisons require enough neighbours and overlapping hours.
_CELL_DEGREES = 0.5
_MIN_NEIGHBOURS = 3
_MIN_COMPARED_HOURS = 24
_USUAL_GAP_HOURS = 3
# Interdecile range (p90 - p10) of a normal distribution, in standard deviations.
_NORMAL_DECILE_RANGE = 2.563
# Deviations up to _HEALTHY_SIGMAS are ignored; exceeding that by _EVEN_ODDS_SIGMAS gives a score of 0.5.
_HEALTHY_SIGMAS = 2.0
_EVEN_ODDS_SIGMAS = 3.0


def compute_symptoms(records: DataFrame) -> DataFrame:
    """Return the ``size`` of each computable ``symptom`` per sensor and measure, with the ``hours`` observed."""

    def unpivot_symptoms(wide_df: DataFrame) -> DataFrame:
        return wide_df.unpivot(
            ["sensor_id", "measure", "hours"], None, "symptom", "size"
        ).dropna(subset="size")

    sensor_records = records.filter(is_known("sensor_id"))
    return unpivot_symptoms(_compute_neighbour_symptoms(sensor_records)).union(
        unpivot_symptoms(_compute_history_symptoms(sensor_records))
    )


def fit_healthy_baseline(symptoms: DataFrame) -> DataFrame:
    """Estimate the median (``typical``) and spread (``scatter``) per measure and symptom; a few dozen rows at most."""
    deciles = F.percentile_approx("size", [0.1, 0.5, 0.9])
    min_spread = F.coalesce(
        *(
            F.when(F.col("symptom") == name, symptom.floor)
            for name, symptom in SYMPTOMS.items()
        )
    )
    spread = F.greatest((deciles[2] - deciles[0]) / _NORMAL_DECILE_RANGE, min_spread)
    return symptoms.groupBy("measure", "symptom").agg(
        deciles[1].alias("typical"), spread.alias("scatter")
    )


def rank_sensors(records: DataFrame) -> DataFrame:
    """Return each sensor's ``fault_score`` (0 to 1), rank (``place``, highest score first) and most anomalous symptom.

    Sensors that never reported a value get the maximum score.
    """
    symptoms = materialize(compute_symptoms(records), "symptoms")
    z_score = (F.col("size") - F.col("typical")) / F.col("scatter")
    is_two_sided = F.col("symptom").isin(
        [name for name, symptom in SYMPTOMS.items() if symptom.two_sided]
    )
    severity = F.sqrt(
        F.sum(F.greatest(F.col("sigmas") - _HEALTHY_SIGMAS, F.lit(0.0)) ** 2)
    )
    scores = (
        symptoms.join(
            F.broadcast(fit_healthy_baseline(symptoms)), ["measure", "symptom"]
        )
        .withColumn("sigmas", F.when(is_two_sided, F.abs(z_score)).otherwise(z_score))
        .groupBy("sensor_id")
        .agg(
            (severity / (severity + _EVEN_ODDS_SIGMAS)).alias("fault_score"),
            F.max(F.struct("sigmas", "symptom", "measure")).alias("worst"),
            F.max("hours").alias("hours"),
        )
    )
    sensors = records.filter(is_known("sensor_id")).select("sensor_id").distinct()
    scored_sensors = materialize(
        sensors.join(scores, "sensor_id", "left")
        .select(
            "sensor_id",
            "fault_score",
            "worst.symptom",
            "worst.measure",
            "worst.sigmas",
            "hours",
        )
        .fillna(
            {
                "fault_score": 1.0,
                "symptom": "no_values",
                "measure": ALL_MEASURES,
                "hours": 0,
            }
        ),
        "fault-scores",
    )
    with_sort_keys = scored_sensors.withColumns(
        {
            "all": F.lit(0),
            "by_score": -F.col("fault_score"),
            "by_evidence": -F.col("sigmas"),
        }
    )
    ordered_groups = OrderedGroups(
        with_sort_keys, ["all"], ["by_score", "by_evidence", "sensor_id"]
    )
    return ordered_groups.annotate(with_sort_keys, place=row_number()).select(
        "place", *scored_sensors.columns
    )


def _compute_history_symptoms(records: DataFrame) -> DataFrame:
    """Compute ``stuck`` and ``silence``. Pre-aggregating to one row per hour bounds the window partition size."""
    sensor_window = Window.partitionBy("sensor_id").orderBy("hour")
    hour = F.col("hour")
    values_hash = F.xxhash64(*PLAUSIBLE_RANGES)
    is_repeat = (
        F.col("only_values") == F.lag("only_values").over(sensor_window)
    ).eqNullSafe(True)
    max_hour = records.agg(F.max(period_number("event_time", HOUR))).scalar()
    gap = F.col("gap")
    return (
        records.dropna(how="all", subset=list(PLAUSIBLE_RANGES))
        .groupBy("sensor_id", period_number("event_time", HOUR).alias("hour"))
        .agg(
            F.when(F.min(values_hash) == F.max(values_hash), F.min(values_hash)).alias(
                "only_values"
            )
        )
        .withColumns(
            {
                "place": F.row_number().over(sensor_window),
                "repeats": is_repeat,
                "next": F.lead(hour).over(sensor_window),
            }
        )
        .withColumn(
            "since",
            F.max(F.when(~F.col("repeats"), F.col("place"))).over(sensor_window),
        )
        .withColumn("gap", F.coalesce("next", max_hour + 1) - hour)
        .groupBy("sensor_id", F.lit(ALL_MEASURES).alias("measure"))
        .agg(
            F.count("*").alias("hours"),
            F.max(F.col("place") - F.col("since") + 1.0).alias("stuck"),
            (
                F.sum(F.when(gap > _USUAL_GAP_HOURS, gap - 1).otherwise(0)) / F.sum(gap)
            ).alias("silence"),
        )
    )


def _compute_neighbour_symptoms(records: DataFrame) -> DataFrame:
    """Compute per-measure symptoms. Subtracting each sensor from its cell total avoids a pairwise self-join."""
    sensor_hours = materialize(_aggregate_sensor_hours(records), "sensor-hours")
    join_keys = ["cell", "measure", "hour"]
    cell_totals = materialize(
        sensor_hours.filter(F.col("cell").isNotNull())
        .groupBy(*join_keys)
        .agg(F.sum("level").alias("total"), (F.count("level") - 1).alias("neighbours"))
        .filter(F.col("neighbours") >= _MIN_NEIGHBOURS),
        "cell-totals",
    )
    compared_hour = F.when(F.col("residual").isNotNull(), F.col("hour"))
    residual_aggs = {
        "offset": F.avg("residual"),
        "drift": F.regr_slope("residual", "hour")
        * (F.max(compared_hour) - F.min(compared_hour)),
        "noise": F.stddev_pop("residual"),
    }
    has_enough_hours = F.count("residual") >= _MIN_COMPARED_HOURS
    return (
        skew_aware_join(sensor_hours, cell_totals, join_keys, salt_by="sensor_id")
        .withColumn(
            "residual",
            F.col("level") - (F.col("total") - F.col("level")) / F.col("neighbours"),
        )
        .groupBy("sensor_id", "measure")
        .agg(
            F.count("*").alias("hours"),
            (F.sum("implausible") / F.sum("values")).alias("implausible"),
            *(
                F.when(has_enough_hours, expr).alias(name)
                for name, expr in residual_aggs.items()
            ),
        )
    )


def _aggregate_sensor_hours(records: DataFrame) -> DataFrame:
    """Average plausible values per sensor, measure and hour. Dust is log-transformed so its errors are additive."""

    def summarise_measure(measure: str) -> Column:
        value = F.col(measure)
        is_plausible = value.between(*PLAUSIBLE_RANGES[measure])
        return F.struct(
            F.lit(measure).alias("measure"),
            F.count(value).alias("values"),
            F.count_if(~is_plausible).alias("implausible"),
            F.avg(
                F.when(is_plausible, F.log1p(value) if measure in POLLUTANTS else value)
            ).alias("level"),
        )

    lat, lon = F.col("north"), F.col("east")
    # Coordinates of (0, 0) mean the position was never set, so the sensor could be anywhere.
    has_position = (lat != 0) | (lon != 0)
    cell_id = F.floor(lat / _CELL_DEGREES) * round(720 / _CELL_DEGREES) + F.floor(
        lon / _CELL_DEGREES
    )
    return (
        records.withColumns(
            {
                "north": parse_latitude(F.col("latitude")),
                "east": parse_longitude(F.col("longitude")),
            }
        )
        .groupBy("sensor_id", period_number("event_time", HOUR).alias("hour"))
        .agg(
            F.max(F.when(has_position, cell_id)).alias("cell"),
            F.array(*map(summarise_measure, PLAUSIBLE_RANGES)).alias("summaries"),
        )
        .select("sensor_id", "hour", "cell", F.inline("summaries"))
        .filter(F.col("values") > 0)
    )
