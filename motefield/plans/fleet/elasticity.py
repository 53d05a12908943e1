"""Elasticity analysis: how server groups respond to scaling decisions and how many instance hours that saves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motefield.functions.times import HOUR, MINUTE, seconds_between
from motefield.operators.ordered import OrderedGroups, next_row, running_sum
from motefield.operators.skew import skew_aware_join
from motefield.plans.fleet.inventory import (
    PENDING,
    POLL_ORDER,
    RUNNING,
    SHUTTING_DOWN,
    TERMINATED,
    count_running_instances,
    extract_samples_with_previous_state,
)
from motefield.plans.fleet.scaling import SCALE_IN, SCALE_OUT
from motefield.workspace import materialize


def match_scaling_reactions(
    decisions: DataFrame, polls: DataFrame, timeout_seconds: int = 10 * MINUTE
) -> DataFrame:
    """Match each scaling decision within the size limits to the instance start or stop that followed it.

    An instance starts when it becomes pending, or when it first appears after its group's first poll. Each transition
    matches at most one decision: the latest that is still unmatched. ``instance_id``, ``reacted_at`` and ``delay_s``
    are null if no transition matches within ``timeout_seconds``.
    """
    state = F.col("state")
    previous_state = F.col("state_before")
    is_new_instance = previous_state.isNull() & (
        F.col("polled_at") > F.col("watched_from")
    )
    is_start = is_new_instance | (
        (state == PENDING) & ~previous_state.eqNullSafe(PENDING)
    )
    is_stop = (previous_state == RUNNING) & state.isin(SHUTTING_DOWN, TERMINATED)
    first_polls = polls.groupBy("group_name").agg(
        F.min("polled_at").alias("watched_from")
    )
    transitions = (
        skew_aware_join(
            extract_samples_with_previous_state(polls),
            first_polls,
            ["group_name"],
            salt_by="poll_id",
            like=polls,
        )
        .withColumn("action", F.when(is_start, SCALE_OUT).when(is_stop, SCALE_IN))
        .filter(F.col("action").isNotNull())
        .select("group_name", "action", F.col("polled_at").alias("at"), "instance_id")
        .distinct()
    )
    allowed_decisions = decisions.filter("within_limits").select(
        "group_name", "action", F.col("decided_at").alias("at")
    )
    events = materialize(
        allowed_decisions.unionByName(transitions, allowMissingColumns=True),
        "scaling-events",
    )

    # Bracket matching: a decision opens, a transition closes, and adjacent events at the same depth form a pair.
    is_transition = F.col("instance_id").isNotNull()
    keys = ["group_name", "action"]
    order_by = ["at", "instance_id"]
    with_running_depth = OrderedGroups(events, keys, order_by).annotate(
        events, depth=running_sum(F.when(is_transition, -1).otherwise(1))
    )
    with_pair_depth = materialize(
        with_running_depth.withColumn(
            "depth", F.col("depth") + is_transition.cast("long")
        ),
        "scaling-events",
    )
    within_timeout = seconds_between("at", "move.at") <= timeout_seconds
    return (
        OrderedGroups(with_pair_depth, [*keys, "depth"], order_by)
        .annotate(with_pair_depth, move=next_row(*order_by))
        .filter(~is_transition)
        .withColumn("move", F.when(within_timeout, F.col("move")))
        .select(
            "group_name",
            F.col("at").alias("decided_at"),
            "action",
            "move.instance_id",
            F.col("move.at").alias("reacted_at"),
            seconds_between("at", "move.at").alias("delay_s"),
        )
    )


def usage(polls: DataFrame) -> DataFrame:
    """Compute each group's instance hours and the fraction saved compared with always running at peak size.

    A group's size is assumed to stay constant until its next poll.
    """
    hours = seconds_between("polled_at", "next.polled_at") / HOUR
    peak_instance_hours = F.col("peak_instances") * F.col("watched_hours")
    return (
        OrderedGroups(polls, ["group_name"], POLL_ORDER)
        .annotate_once(count_running_instances(polls), next=next_row("polled_at"))
        .withColumn("hours", F.coalesce(hours, F.lit(0.0)))
        .groupBy("group_name")
        .agg(
            F.sum("hours").alias("watched_hours"),
            F.sum(F.col("hours") * F.col("running")).alias("instance_hours"),
            F.max("running").alias("peak_instances"),
        )
        .withColumn(
            "saved_share", 1 - F.try_divide("instance_hours", peak_instance_hours)
        )
    )
