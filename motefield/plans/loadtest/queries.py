"""Query entry points that run the load-test analyses on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motefield.plans.loadtest import capacity, latency
from motefield.sources.dataset import read_table
from motefield.workspace import new_scratch_path


def load_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each run against the latency objectives, write the JSON report and return its contents."""
    return latency.write_report(
        read_table(spark, data_dir, "load_requests"),
        new_scratch_path(spark, "load-report"),
    )


def endpoint_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request and latency metrics per run and endpoint."""
    return latency.summarise_by_endpoint(read_table(spark, data_dir, "load_requests"))


def phase_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic and latency metrics per run and phase (stage or pause)."""
    return latency.summarise_by_phase(
        read_table(spark, data_dir, "load_phases"),
        read_table(spark, data_dir, "load_requests"),
    )


def run_repeatability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's latency distribution with that of the previous run."""
    return latency.compare_consecutive_runs(
        read_table(spark, data_dir, "load_requests")
    )


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate latency percentiles per endpoint across all runs."""
    return latency.estimate_percentiles(read_table(spark, data_dir, "load_requests"))


def concurrent_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent users per run."""
    return capacity.compute_peak_concurrency(
        read_table(spark, data_dir, "load_requests")
    )


def load_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic, latency, CPU load and fleet size per group and minute."""
    return capacity.build_timeline(
        read_table(spark, data_dir, "load_requests"),
        read_table(spark, data_dir, "fleet_metrics"),
    )


def scale_out_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CPU load and latency before and after each new instance entered service."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("fleet_polls", "fleet_metrics", "load_requests")
    )
    return capacity.measure_scale_out_effect(*tables)


def instance_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the requests per minute at which an instance in each group reaches the scale-out threshold."""
    metrics = read_table(spark, data_dir, "fleet_metrics")
    requests = read_table(spark, data_dir, "load_requests")
    return capacity.estimate_instance_capacity(metrics, requests)
