"""Feed jobs that run against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motefield.plans.feed import drift, indexing, polls, quality, records
from motefield.sources.dataset import read_scale, read_repartitioned, read_table
from motefield.sources.feed import land_polls, read_polls
from motefield.workspace import new_scratch_path


def feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land poll responses and flatten them to one row per reading, quarantining unreadable responses."""
    scratch_dir = new_scratch_path(spark, "feed-scan")
    land_polls(
        read_repartitioned(spark, data_dir, "feed_polls"), f"{scratch_dir}/landing"
    )
    return polls.scan_polls(
        read_polls(spark, f"{scratch_dir}/landing"), f"{scratch_dir}/scanned"
    )


def feed_poll_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each poll's outcome: ``ok`` or its failure reason."""
    return polls.poll_outcomes(read_repartitioned(spark, data_dir, "feed_polls"))


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the paths and JSON types that occur in the feed."""
    return drift.detect_schema_drift(read_repartitioned(spark, data_dir, "feed_polls"))


def feed_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid readings and return the deduplicated quarantine table."""
    readings = read_repartitioned(spark, data_dir, "feed_readings")
    _clean_df, quarantine_df = quality.split_dead_letters(
        readings, new_scratch_path(spark, "dead-letters")
    )
    return quality.deduplicate_dead_letters(quarantine_df)


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute freshness and out-of-order metrics for each polling cycle."""
    return quality.compute_freshness(read_table(spark, data_dir, "feed_readings"))


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors and locations that account for roughly 1% of the feed or more."""
    return quality.find_heavy_hitters(read_table(spark, data_dir, "feed_readings"))


def aqi_per_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per feed measure, with the AQI for dust measures."""
    return indexing.index_measures(
        read_repartitioned(spark, data_dir, "feed_readings"),
        read_scale(spark, data_dir),
    )


def aqi_sql_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the AQI of each distinct dust value in the feed using the SQL functions."""
    return indexing.compute_dust_value_aqi(read_table(spark, data_dir, "feed_readings"))


def aqi_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the AQI per sensor and timestamp, with flattened sensor and location fields."""
    return indexing.compute_reading_aqi(
        read_table(spark, data_dir, "feed_readings"), read_scale(spark, data_dir)
    )


def aqi_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the feed's AQI values under the alternative band rules."""
    return indexing.compare_aqi_rules(
        read_repartitioned(spark, data_dir, "feed_readings"),
        read_scale(spark, data_dir),
    )


def mean_5min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-minute means per sensor and measure."""
    return records.window_means(read_table(spark, data_dir, "feed_readings"))


def records_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the feed to long-format time-series records, one row per measure."""
    return records.to_long_records(
        read_table(spark, data_dir, "feed_readings"), read_scale(spark, data_dir)
    )


def records_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into a date-partitioned wide table with one column per measure."""
    return records.upsert_wide_table(
        read_repartitioned(spark, data_dir, "feed_readings"),
        new_scratch_path(spark, "wide"),
    )
