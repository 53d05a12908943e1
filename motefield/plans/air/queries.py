"""Entry points that run the air quality analyses on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motefield.plans.air import levels, places, sketches
from motefield.sources.dataset import read_scale, read_table
from motefield.workspace import new_scratch_path


def daily_location_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's daily AQI from its daily mean dust levels."""
    return levels.daily_index(
        read_table(spark, data_dir, "stored_records"), read_scale(spark, data_dir)
    )


def aqi_rolling_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 24-hour means and AQI for every dust record."""
    return levels.compute_rolling_aqi(
        read_table(spark, data_dir, "stored_records"), read_scale(spark, data_dir)
    )


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of at least three hours in which a location stayed above the Low range."""
    return levels.find_pollution_episodes(read_table(spark, data_dir, "stored_records"))


def background_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each location's background dust level, excluding outliers."""
    return levels.estimate_background_levels(
        read_table(spark, data_dir, "stored_records")
    )


def dust_with_humidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each dust record with the most recent humidity reading at its location."""
    return levels.with_humidity(read_table(spark, data_dir, "stored_records"))


def country_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise coverage and dust levels by country and day, with totals."""
    return places.summarise_by_country(read_table(spark, data_dir, "stored_records"))


def worst_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most polluted locations per country and day."""
    return places.rank_most_polluted(read_table(spark, data_dir, "stored_records"))


def neighbour_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each location's dust level with that of its neighbours within five kilometres."""
    return places.compare_with_neighbours(read_table(spark, data_dir, "stored_records"))


def pollution_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each day's polluted locations into connected areas."""
    return places.find_hotspots(read_table(spark, data_dir, "stored_records"))


def approx_active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active sensors and locations per country from persisted daily sketches."""
    records = read_table(spark, data_dir, "stored_records")
    return sketches.estimate_active_sensors(
        sketches.update_activity(records, new_scratch_path(spark, "activity"))
    )


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quantiles of every measure per country."""
    return sketches.estimate_measure_quantiles(
        read_table(spark, data_dir, "stored_records")
    )
