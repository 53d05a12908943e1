"""CPU and memory metric aggregations, and the fleet log that joins them with instance states."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motefield.functions.times import (
    MICROS,
    MINUTE,
    add_seconds,
    period_number,
    period_start,
)
from motefield.operators.ordered import previous_non_null
from motefield.operators.skew import skew_aware_join
from motefield.operators.temporal import average_active_intervals
from motefield.plans.fleet.inventory import (
    PENDING,
    POLL_ORDER,
    RUNNING,
    listed_instances,
    extract_samples,
)
from motefield.sources.csv_files import append_log
from motefield.workspace import materialize

# The metric names that the monitoring agent reports.
CPU = "cpu_usage_user"
RAM = "mem_used_percent"

MEAN_SECONDS = 3 * MINUTE


def select_utilisation_points(metrics: DataFrame) -> DataFrame:
    """Select non-null CPU and memory data points, copying each value to a ``cpu`` or ``ram`` column."""
    name, value = F.col("metric_name"), F.col("value")
    return metrics.filter(name.isin(CPU, RAM) & value.isNotNull()).withColumns(
        {"cpu": F.when(name == CPU, value), "ram": F.when(name == RAM, value)}
    )


def select_group_cpu_points(metrics: DataFrame) -> DataFrame:
    """Select non-null CPU data points that belong to a group."""
    return metrics.filter(
        (F.col("metric_name") == CPU)
        & F.col("value").isNotNull()
        & F.col("group_name").isNotNull()
    )


def arrived_within(seconds: int) -> Column:
    """Check whether a data point's ingestion delay is between zero and ``seconds``, inclusive."""
    return (F.unix_micros("received_at") - F.unix_micros("ts")).between(
        0, seconds * MICROS
    )


def compute_period_means(
    points: DataFrame, period_seconds: int = MEAN_SECONDS
) -> DataFrame:
    """Compute each instance's mean CPU and memory use over tumbling windows, from :func:`select_utilisation_points`."""
    return points.groupBy(
        "instance_id", period_start("ts", period_seconds).alias("period_start")
    ).agg(
        F.avg("cpu").alias("cpu"),
        F.avg("ram").alias("ram"),
        F.count("cpu").alias("cpu_points"),
        F.count("ram").alias("ram_points"),
    )


def aggregate_group_minutes(metrics: DataFrame) -> DataFrame:
    """Compute ``mean_cpu`` and the number of reporting ``instances`` per group and ``minute`` since the epoch."""
    return (
        select_group_cpu_points(metrics)
        .groupBy("group_name", period_number("ts", MINUTE).alias("minute"))
        .agg(
            F.avg("value").alias("mean_cpu"),
            F.count_distinct("instance_id").alias("instances"),
        )
    )


def sample_fleet(
    polls: DataFrame, metrics: DataFrame, trailing_seconds: int = MEAN_SECONDS
) -> DataFrame:
    """Build fleet log samples from raw polls and metrics. See :func:`build_log_samples`."""
    return build_log_samples(
        extract_samples(polls),
        select_utilisation_points(metrics),
        trailing_seconds,
        like=listed_instances(polls),
    )


def build_log_samples(
    samples: DataFrame,
    points: DataFrame,
    trailing_seconds: int = MEAN_SECONDS,
    earlier_states: DataFrame | None = None,
    like: DataFrame | None = None,
) -> DataFrame:
    """Return the samples to log, each with its trailing CPU and memory means as of the poll time.

    A data point is included once it has been both measured and received, until it leaves the trailing window. Only
    pending instances, state changes, and running instances with both means are kept. ``earlier_states`` holds the
    last known ``state`` of each ``instance_id`` sampled before this batch.
    """
    interval_bounds = {
        "first": F.greatest("ts", "received_at"),
        "last": add_seconds("ts", trailing_seconds),
    }
    intervals = points.withColumns(interval_bounds)
    state = F.col("state")
    previous_state = F.col("state_before")
    with_means = average_active_intervals(
        samples,
        intervals,
        ["instance_id"],
        POLL_ORDER,
        ["ram", "cpu"],
        like=like,
        state_before=previous_non_null(state),
    )
    if earlier_states is not None:
        last_known_states = earlier_states.select(
            "instance_id", state.alias("earlier_state")
        )
        with_means = skew_aware_join(
            with_means,
            last_known_states,
            ["instance_id"],
            salt_by="poll_id",
            like=samples,
        )
        previous_state = F.coalesce(previous_state, "earlier_state")
    has_both_means = F.col("ram").isNotNull() & F.col("cpu").isNotNull()
    return (
        with_means.withColumn(
            "changed", F.coalesce(previous_state != state, F.lit(False))
        )
        .filter(
            (state == PENDING)
            | F.col("changed")
            | ((state == RUNNING) & has_both_means)
        )
        .select(
            "group_name",
            "poll_id",
            "instance_id",
            "polled_at",
            "state",
            "changed",
            "ram",
            "cpu",
        )
    )


def write_fleet_log(polls: DataFrame, metrics: DataFrame, log_dir: str) -> DataFrame:
    """Append the fleet samples to the CSV log, sorted by time within and across the new files, and return them."""
    samples = materialize(
        sample_fleet(polls, metrics).drop("group_name"), "fleet-samples"
    )
    sorted_samples = samples.orderBy(*POLL_ORDER, "instance_id")
    append_log(
        sorted_samples.select("polled_at", "instance_id", "state", "ram", "cpu"),
        log_dir,
    )
    return samples
