"""Query entry points that run the sensor analyses on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motefield.plans.sensors import health, series
from motefield.sources.dataset import read_table


def sensor_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's location and hardware history."""
    return health.build_sensor_versions(read_table(spark, data_dir, "stored_records"))


def sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reporting gaps longer than three hours."""
    return health.find_outages(read_table(spark, data_dir, "stored_records"))


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of identical consecutive readings for each dust sensor."""
    return health.find_stuck_runs(read_table(spark, data_dir, "stored_records"))


def spike_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dust readings that are outliers for their sensor and day."""
    return health.find_spikes(read_table(spark, data_dir, "stored_records"))


def hourly_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each sensor's dust series to hourly intervals, filling short gaps."""
    return series.resample_hourly(read_table(spark, data_dir, "stored_records"))


def series_simplify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each sensor's dust series for plotting."""
    return series.simplify_series(read_table(spark, data_dir, "stored_records"))
