"""Evaluation of the autoscaling policy against recorded CPU load."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motefield.functions.numbers import round_for_comparison
from motefield.functions.times import MINUTE
from motefield.operators.cooldown import apply_cooldown, apply_cooldown_in_memory
from motefield.operators.runs import with_streak_start
from motefield.plans.fleet.metrics import CPU, aggregate_group_minutes

SCALE_OUT = "scale_out"
SCALE_IN = "scale_in"


@dataclass(frozen=True)
class ScalingPolicy:
    """Add an instance after ``high_minutes`` above ``high_cpu``; remove one after ``low_minutes`` below ``low_cpu``."""

    high_cpu: float = 60.0
    high_minutes: int = 3
    low_cpu: float = 42.0
    low_minutes: int = 15
    cooldown_s: int = 150
    min_instances: int = 1
    max_instances: int = 5

    def __post_init__(self) -> None:
        if self.low_cpu > self.high_cpu:
            raise ValueError("the low threshold must not exceed the high one")
        if min(self.high_minutes, self.low_minutes) < 1:
            raise ValueError("a breach lasts at least one minute")


DEFAULT_SCALING_POLICY = ScalingPolicy()


def _find_breaching_minutes(metrics: DataFrame, policy: ScalingPolicy) -> DataFrame:
    """Return the minutes that breach a CPU threshold, with their streak start and the length needed for an alarm."""
    mean_cpu = round_for_comparison("mean_cpu")
    breach_kind = F.when(mean_cpu > policy.high_cpu, "high").when(
        mean_cpu < policy.low_cpu, "low"
    )
    breaching_minutes = (
        aggregate_group_minutes(metrics)
        .withColumn("kind", breach_kind)
        .filter(F.col("kind").isNotNull())
    )
    return with_streak_start(
        breaching_minutes.repartition("group_name"), ["group_name", "kind"], "minute"
    ).withColumn(
        "alarm_minutes",
        F.when(F.col("kind") == "high", policy.high_minutes).otherwise(
            policy.low_minutes
        ),
    )


def find_breaches(
    metrics: DataFrame, policy: ScalingPolicy = DEFAULT_SCALING_POLICY
) -> DataFrame:
    """Return the periods in which a group breached a threshold for long enough to raise an alarm."""
    streak_start = F.col("streak_start")
    return (
        _find_breaching_minutes(metrics, policy)
        .groupBy("group_name", "kind", "streak_start", "alarm_minutes")
        .agg(F.count("*").alias("minute_count"), F.avg("mean_cpu").alias("mean_cpu"))
        .filter(F.col("minute_count") >= F.col("alarm_minutes"))
        .select(
            "group_name",
            F.timestamp_seconds(streak_start * MINUTE).alias("start_time"),
            "kind",
            F.timestamp_seconds((streak_start + F.col("alarm_minutes")) * MINUTE).alias(
                "alarm_at"
            ),
            F.timestamp_seconds((streak_start + F.col("minute_count")) * MINUTE).alias(
                "end_time"
            ),
            "minute_count",
            "mean_cpu",
        )
    )


def compute_scaling_decisions(
    metrics: DataFrame, policy: ScalingPolicy = DEFAULT_SCALING_POLICY
) -> DataFrame:
    """Return each scaling decision with its time, action and whether the group's size limits allow it."""
    is_high = F.col("kind") == "high"
    instance_count = F.col("instances")
    within_limits = F.when(is_high, instance_count < policy.max_instances).otherwise(
        instance_count > policy.min_instances
    )
    signals = _find_breaching_minutes(metrics, policy).select(
        "group_name",
        F.timestamp_seconds((F.col("minute") + 1) * MINUTE).alias("decided_at"),
        F.when(is_high, SCALE_OUT).otherwise(SCALE_IN).alias("action"),
        "mean_cpu",
        "instances",
        within_limits.alias("within_limits"),
        (F.col("minute") - F.col("streak_start") + 1 - F.col("alarm_minutes")).alias(
            "since_alarm"
        ),
    )
    return _apply_cooldown(signals.filter(F.col("since_alarm") >= 0), policy).drop(
        "since_alarm"
    )


def _apply_cooldown(signals: DataFrame, policy: ScalingPolicy) -> DataFrame:
    """Drop scaling signals that fall within the cooldown period.

    If the cooldown expires before a new streak can raise an alarm, each streak emits signals at a fixed interval.
    Otherwise each group is scanned sequentially in one task, which is safe as it has at most one signal per minute.
    """
    interval_minutes = max(1, math.ceil(policy.cooldown_s / MINUTE))
    if interval_minutes <= min(policy.high_minutes, policy.low_minutes):
        return signals.filter(F.pmod("since_alarm", F.lit(interval_minutes)) == 0)
    return apply_cooldown_in_memory(
        signals, ["group_name"], "decided_at", policy.cooldown_s
    ).drop("suppressed")


def compute_instance_alerts(
    metrics: DataFrame, policy: ScalingPolicy = DEFAULT_SCALING_POLICY
) -> DataFrame:
    """Return each instance's high-CPU alerts after applying the cooldown, with the number each one suppressed."""
    high_cpu_points = metrics.filter(
        (F.col("metric_name") == CPU) & (F.col("value") > policy.high_cpu)
    )
    alerts = high_cpu_points.groupBy("instance_id", "ts").agg(
        F.max("value").alias("cpu")
    )
    return apply_cooldown(
        alerts, ["instance_id"], "ts", policy.cooldown_s, at_most=high_cpu_points
    )
