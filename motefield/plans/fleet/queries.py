"""Entry points that run the fleet jobs against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motefield.plans.fleet import elasticity, inventory, logs, metrics, scaling
from motefield.sources.dataset import read_repartitioned, read_table
from motefield.sources.group_logs import GroupLogs
from motefield.workspace import materialize, new_scratch_path


def fleet_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per instance entry in each poll."""
    return inventory.listed_instances(read_table(spark, data_dir, "fleet_polls"))


def fleet_state_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every instance state change."""
    return inventory.find_state_changes(read_table(spark, data_dir, "fleet_polls"))


def fleet_size_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of running instances in each group over time."""
    return inventory.find_size_periods(read_table(spark, data_dir, "fleet_polls"))


def fleet_means_3min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute three-minute CPU and memory means for each instance."""
    return metrics.compute_period_means(
        metrics.select_utilisation_points(read_table(spark, data_dir, "fleet_metrics"))
    )


def fleet_sampler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fleet log as CSV and return its samples."""
    polls = read_table(spark, data_dir, "fleet_polls")
    points = read_table(spark, data_dir, "fleet_metrics")
    return metrics.write_fleet_log(polls, points, new_scratch_path(spark, "fleet-log"))


def fleet_log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and parsed fields of every log line, quarantining malformed lines."""
    lines = read_repartitioned(spark, data_dir, "metrics_lines")
    return logs.scan_lines(lines, new_scratch_path(spark, "log-scan")).drop("line")


def fleet_log_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each instance's CPU series and start and stop markers for each log, and return the markers."""
    return logs.write_plot_data(
        read_repartitioned(spark, data_dir, "metrics_lines"),
        new_scratch_path(spark, "log-plot"),
    )


def sampled_fleet_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each monitored group's log as CSV, read it back and return its start and stop markers."""
    polls = read_table(spark, data_dir, "fleet_polls")
    points = read_table(spark, data_dir, "fleet_metrics")
    group_logs = GroupLogs(spark, new_scratch_path(spark, "sampled-fleet"))
    group_logs.append(materialize(metrics.sample_fleet(polls, points), "fleet-samples"))
    return logs.build_group_markers(group_logs)


def sustained_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which a group's CPU load breached a threshold for long enough to raise an alarm."""
    return scaling.find_breaches(read_table(spark, data_dir, "fleet_metrics"))


def scaling_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scaling decisions using the default policy."""
    return scaling.compute_scaling_decisions(
        read_table(spark, data_dir, "fleet_metrics")
    )


def alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instance's high-CPU alerts after cooldown suppression."""
    return scaling.compute_instance_alerts(read_table(spark, data_dir, "fleet_metrics"))


def scaling_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the instance start or stop that followed each scaling decision, if any, and its delay."""
    decisions = scaling.compute_scaling_decisions(
        read_table(spark, data_dir, "fleet_metrics")
    )
    return elasticity.match_scaling_reactions(
        decisions, read_table(spark, data_dir, "fleet_polls")
    )


def fleet_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each group's instance hours and the savings from autoscaling compared with a fixed-size fleet."""
    return elasticity.usage(read_table(spark, data_dir, "fleet_polls"))
