"""Capacity analysis: load-test traffic correlated with fleet metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motefield.functions.times import MICROS, MINUTE, period_number, seconds_between
from motefield.operators.ordered import OrderedGroups, running_sum
from motefield.operators.quantiles import quantile
from motefield.operators.temporal import aggregate_trailing_window
from motefield.plans.fleet.inventory import (
    PENDING,
    RUNNING,
    extract_samples_with_previous_state,
)
from motefield.plans.fleet.metrics import (
    MEAN_SECONDS,
    select_group_cpu_points,
    aggregate_group_minutes,
)
from motefield.plans.fleet.scaling import DEFAULT_SCALING_POLICY
from motefield.plans.loadtest.latency import (
    LATENCY,
    deduplicate_requests,
    build_latency_histogram,
)

_GROUP_MINUTE_KEYS = ["group_name", "minute"]
# Regression slopes at or below this threshold are treated as flat.
_MIN_SLOPE = 1e-6


def _with_minute(requests: DataFrame) -> DataFrame:
    return requests.withColumn("minute", period_number("ts", MINUTE))


def compute_peak_concurrency(requests: DataFrame) -> DataFrame:
    """Compute peak concurrent virtual users per run with a sweep line over each user's first and last request."""
    sessions = requests.groupBy("run_id", "user_id").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last")
    )
    is_arrival = F.col("edge") == 0
    session_events = (
        sessions.select("*", F.posexplode(F.array("first", "last")).alias("edge", "ts"))
        .groupBy("run_id", "ts")
        .agg(
            F.count_if(is_arrival).alias("arrived"),
            F.count_if(~is_arrival).alias("left"),
            F.sum(F.when(is_arrival, seconds_between("first", "last"))).alias(
                "seconds"
            ),
        )
    )
    running_counts = OrderedGroups(requests, ["run_id"], ["ts"]).annotate(
        session_events, staying=running_sum(F.col("arrived") - F.col("left"))
    )
    active_users = F.col("staying") + F.col("left")
    return running_counts.groupBy("run_id").agg(
        F.sum("arrived").alias("users"),
        F.max(active_users).alias("peak_users"),
        F.min(F.struct(-active_users, "ts"))["ts"].alias("peak_at"),
        (F.sum("seconds") / F.sum("arrived")).alias("mean_session_s"),
    )


def build_timeline(requests: DataFrame, metrics: DataFrame) -> DataFrame:
    """Aggregate traffic, latency, CPU load and fleet size per group and minute."""
    requests_with_minute = _with_minute(requests)
    traffic = (
        build_latency_histogram(requests_with_minute, _GROUP_MINUTE_KEYS)
        .groupBy(*_GROUP_MINUTE_KEYS)
        .agg(F.sum("weight").alias("requests"), quantile(LATENCY, 0.95).alias("p95_ms"))
    )
    user_counts = requests_with_minute.groupBy(*_GROUP_MINUTE_KEYS).agg(
        F.count_distinct("user_id").alias("users")
    )
    return (
        traffic.join(user_counts, _GROUP_MINUTE_KEYS)
        .join(aggregate_group_minutes(metrics), _GROUP_MINUTE_KEYS, "full")
        .fillna(0, ["requests", "users", "instances"])
        .withColumn("minute_start", F.timestamp_seconds(F.col("minute") * MINUTE))
        .select(
            "group_name",
            "minute_start",
            "requests",
            "users",
            "p95_ms",
            "mean_cpu",
            "instances",
        )
    )


def measure_scale_out_effect(
    polls: DataFrame,
    metrics: DataFrame,
    requests: DataFrame,
    window_seconds: int = MEAN_SECONDS,
) -> DataFrame:
    """Compute the group's mean CPU load and latency before and after each instance's pending-to-running transition."""
    transition_keys = ["instance_id", "poll_id", "group_name", "joined_at"]
    window_micros = window_seconds * MICROS
    # Windows are half-open, [start, end), so each is evaluated as a trailing window at its last microsecond.
    end_offsets = F.create_map(
        F.lit("before"), F.lit(-1), F.lit("after"), F.lit(window_micros - 1)
    )
    query_points = (
        extract_samples_with_previous_state(polls)
        .filter((F.col("state_before") == PENDING) & (F.col("state") == RUNNING))
        .withColumnRenamed("polled_at", "joined_at")
        .select(*transition_keys, F.explode(end_offsets).alias("side", "shift"))
        .withColumn(
            "ts", F.timestamp_micros(F.unix_micros("joined_at") + F.col("shift"))
        )
    )
    cpu = select_group_cpu_points(metrics).select(
        "group_name", "ts", F.col("value").alias("cpu")
    )
    responses = deduplicate_requests(
        requests.filter(F.col(LATENCY).isNotNull()), "group_name", "ts", LATENCY
    )
    latency = responses.select("group_name", "ts", F.col(LATENCY).alias("latency"))
    value_columns = ("cpu", "latency")
    count_columns = {
        f"{name}_count": F.col(name).isNotNull().cast("long") for name in value_columns
    }
    window_totals = aggregate_trailing_window(
        cpu.unionByName(latency, allowMissingColumns=True).withColumns(count_columns),
        ["group_name"],
        "ts",
        window_micros - 1,
        sums=[*value_columns, *count_columns],
        questions=query_points,
        like=cpu.select("group_name", "ts").union(requests.select("group_name", "ts")),
    )
    return window_totals.groupBy(*transition_keys).agg(
        *(
            F.max(
                F.when(F.col("side") == side, F.try_divide(name, f"{name}_count"))
            ).alias(f"{name}_{side}")
            for name in value_columns
            for side in ("before", "after")
        )
    )


def estimate_instance_capacity(
    metrics: DataFrame,
    requests: DataFrame,
    cpu_limit: float = DEFAULT_SCALING_POLICY.high_cpu,
) -> DataFrame:
    """Regress each group's CPU load on requests per instance per minute, and solve for the rate at ``cpu_limit``."""
    traffic = (
        _with_minute(requests)
        .groupBy(*_GROUP_MINUTE_KEYS)
        .agg(F.count_distinct("request_id").alias("requests"))
    )
    load_varies = F.min("load") < F.max("load")
    slope = F.col("cpu_per_request")
    return (
        aggregate_group_minutes(metrics)
        .join(traffic, _GROUP_MINUTE_KEYS, "left")
        .withColumn("load", F.coalesce("requests", F.lit(0)) / F.col("instances"))
        .groupBy("group_name")
        .agg(
            F.count("*").alias("observations"),
            F.when(load_varies, F.regr_intercept("mean_cpu", "load")).alias("idle_cpu"),
            F.when(load_varies, F.regr_slope("mean_cpu", "load")).alias(
                "cpu_per_request"
            ),
        )
        .withColumn(
            f"requests_at_{cpu_limit:g}".replace(".", "_"),
            F.when(slope > _MIN_SLOPE, (cpu_limit - F.col("idle_cpu")) / slope),
        )
    )
