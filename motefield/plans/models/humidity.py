"""Humidity correction for dust readings.

Particles swell in humid air, so optical sensors over-read by an amount that depends on the sensor model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motefield.functions.numbers import round_for_comparison
from motefield.functions.times import HOUR, period_number
from motefield.operators.skew import skew_aware_join
from motefield.plans.history import is_known, filter_positive_dust
from motefield.sources.store import RECORD_KEY
from motefield.workspace import materialize

# Reference relative humidity (%) that dust readings are normalised to.
STANDARD_HUMIDITY = 50.0


def build_observations(records: DataFrame) -> DataFrame:
    """Inner-join positive dust readings to the mean ``humidity`` for their location and hour."""
    join_keys = ["location_id", "hour"]
    located_records = records.filter(is_known("location_id")).withColumn(
        "hour", period_number("event_time", HOUR)
    )
    valid_humidity = located_records.filter(F.col("humidity").between(0, 100))
    hourly_humidity = valid_humidity.groupBy(*join_keys).agg(
        F.avg("humidity").alias("humidity")
    )
    dust = filter_positive_dust(located_records).select(
        *RECORD_KEY, *join_keys, "sensor_type_name", "p1"
    )
    return skew_aware_join(
        dust, hourly_humidity, join_keys, "inner", salt_by="p1"
    ).drop("hour")


def fit_humidity_response(
    observations: DataFrame, min_observations: int = 30
) -> DataFrame:
    """Fit a least-squares regression of log ``p1`` on humidity per sensor model.

    The coefficients and RMSE are null if there are too few observations or humidity is constant.
    """
    x, y = F.col("humidity"), F.col("log_p1")
    can_fit = (F.count("*") >= min_observations) & (
        round_for_comparison(F.min(x)) < round_for_comparison(F.max(x))
    )
    residual_variance = F.var_pop(y) - F.regr_slope(y, x) * F.covar_pop(y, x)
    return (
        observations.withColumn("log_p1", F.log("p1"))
        .groupBy("sensor_type_name")
        .agg(
            F.count("*").alias("observations"),
            F.when(can_fit, F.regr_intercept(y, x)).alias("intercept"),
            F.when(can_fit, F.regr_slope(y, x)).alias("slope"),
            F.when(can_fit, F.sqrt(F.greatest(residual_variance, F.lit(0.0)))).alias(
                "rmse"
            ),
        )
    )


def correct_for_humidity(
    records: DataFrame, standard_humidity: float = STANDARD_HUMIDITY
) -> DataFrame:
    """Return each observation with ``corrected_p1``, normalised to the standard humidity by its sensor model's slope.

    ``corrected_p1`` is null for sensor models with no fitted regression.
    """
    observations = materialize(build_observations(records), "damp-dust")
    slopes = materialize(
        fit_humidity_response(observations).select("sensor_type_name", "slope"),
        "humidity-slopes",
    )
    corrected_p1 = F.col("p1") * F.exp(
        F.col("slope") * (standard_humidity - F.col("humidity"))
    )
    with_slope = skew_aware_join(
        observations, slopes, ["sensor_type_name"], salt_by="sensor_id"
    )
    return with_slope.select(*observations.columns, corrected_p1.alias("corrected_p1"))
