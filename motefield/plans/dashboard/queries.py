"""Dashboard jobs that run against a data directory. Time ranges end at the latest stored record."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motefield.plans.dashboard import maps, panels, precomputed
from motefield.plans.history import get_latest_time
from motefield.plans.store.ingest import Ingest
from motefield.sources.dataset import read_scale, read_repartitioned, read_table
from motefield.sources.schemas import DEFAULT_SENSOR, UNKNOWN
from motefield.workspace import new_scratch_path


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all five panels for the default selection: AQI, the last 24 hours and the busiest location."""
    records = read_table(spark, data_dir, "stored_records")
    end_time = get_latest_time(records)
    selection = panels.Selection(
        panels.AQI_MEASURE,
        panels.get_busiest_location(records),
        end_time - timedelta(hours=24),
        end_time,
    )
    return panels.build_all_panels(records, selection, read_scale(spark, data_dir))


def feed_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed into an empty store and build panels for all measures over the 24 hours up to the last poll."""
    ingestor = Ingest(
        spark, new_scratch_path(spark, "feed-store"), read_scale(spark, data_dir)
    )
    ingestor.add_readings(
        read_repartitioned(spark, data_dir, "feed_readings"), one_cycle=True
    )
    records = ingestor.store.read()
    end_time = get_latest_time(
        read_table(spark, data_dir, "feed_readings"), "polled_at"
    )
    is_known_sensor = ~F.col("sensor_id").isin(DEFAULT_SENSOR, UNKNOWN)
    selection = panels.Selection(
        None,
        panels.get_busiest_location(records),
        end_time - timedelta(hours=24),
        end_time,
        is_known_sensor,
    )
    return panels.build_all_panels(records, selection, ingestor.scale).filter(
        F.col("value").isNotNull()
    )


def panel_export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export p1 values of at least 12 from the last 72 hours as CSV and read them back."""
    records = read_table(spark, data_dir, "stored_records")
    end_time = get_latest_time(records)
    selection = panels.Selection(
        "p1",
        time_from=end_time - timedelta(hours=72),
        time_to=end_time,
        data_filter="value >= 12",
    )
    return panels.export_csv(records, selection, new_scratch_path(spark, "export"))


def panel_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly time series for each measure and location."""
    return precomputed.build_binned_series(
        read_table(spark, data_dir, "stored_records"), read_scale(spark, data_dir)
    )


def panel_aqi_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's max and mean AQI over the last 6 hours, day and week."""
    records = read_table(spark, data_dir, "stored_records")
    return precomputed.aggregate_aqi_by_range(
        records, get_latest_time(records), read_scale(spark, data_dir)
    )


def panel_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's latest AQI, coordinates and AQI category."""
    return panels.build_map_panel(
        read_table(spark, data_dir, "stored_records"), scale=read_scale(spark, data_dir)
    )


def panel_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the options for the measure and location selectors."""
    return precomputed.get_selector_options(
        read_table(spark, data_dir, "stored_records")
    )


def panel_request_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each recorded panel request."""
    requests = read_table(spark, data_dir, "panel_requests")
    records = read_table(spark, data_dir, "stored_records")
    return precomputed.aggregate_panel_requests(
        requests, records, read_scale(spark, data_dir)
    )


def map_grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily dust levels per grid cell at three zoom levels."""
    return maps.aggregate_grid_cells(read_table(spark, data_dir, "stored_records"))


def map_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate dust levels between locations on a regular grid."""
    return maps.interpolate_surface(read_table(spark, data_dir, "stored_records"))
