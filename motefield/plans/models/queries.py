"""Query entry points that fit the models on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motefield.plans.models import faults, forecast, humidity, patterns
from motefield.sources.dataset import read_table
from motefield.workspace import new_scratch_path


def dust_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest one-hour-ahead forecasts on the last day, using a saved model trained on the preceding days."""
    records = read_table(spark, data_dir, "stored_records")
    return forecast.backtest_forecast(
        records, new_scratch_path(spark, "forecast-model")
    )


def pollution_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest six-hour-ahead pollution probabilities on the last day.

    The saved model is trained only on data available at the time of the first prediction.
    """
    records = read_table(spark, data_dir, "stored_records")
    return forecast.backtest_warning(records, new_scratch_path(spark, "warning-model"))


def daily_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group locations into four clusters by their daily dust profile."""
    return patterns.cluster_profiles(read_table(spark, data_dir, "stored_records"))


def expected_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed and expected dust level per location and hour."""
    return patterns.fit_site_and_hour_effects(
        read_table(spark, data_dir, "stored_records")
    )


def humidity_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of humidity on dust readings for each sensor model."""
    return humidity.fit_humidity_response(
        humidity.build_observations(read_table(spark, data_dir, "stored_records"))
    )


def humidity_corrected_dust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dust readings with known humidity, normalised to 50% relative humidity."""
    return humidity.correct_for_humidity(read_table(spark, data_dir, "stored_records"))


def sensor_fault_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sensors by how likely they are to be faulty or miscalibrated."""
    return faults.rank_sensors(read_table(spark, data_dir, "stored_records"))
