"""Event throttling: drop events that occur within a cooldown period of the last retained event.

Whether an event is retained depends on the previous retained event, so a window function cannot express this. Retained
events form a chain in which each points to the first event at least one cooldown later. Keys that fit in one task are
scanned in memory. Larger keys use pointer doubling with joins, where the number of iterations is logarithmic in the
chain's length.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motefield.functions.times import MICROS
from motefield.operators.ordered import OrderedGroups, group_sum, running_sum
from motefield.operators.skew import split_by_size
from motefield.shipping import runs_on_executors
from motefield.workspace import materialize


def apply_cooldown(
    events: DataFrame,
    keys: Sequence[str],
    time_column: str,
    seconds: float,
    at_most: DataFrame | None = None,
) -> DataFrame:
    """Retain each key's first event, then each event at least ``seconds`` after the last retained one.

    Events must be unique by their non-null keys and timestamp. Adds ``suppressed``, the number of events dropped after
    each retained event. See :func:`split_by_size` for ``at_most``.
    """
    small_groups, large_groups = split_by_size(events, keys, at_most)
    throttled = apply_cooldown_in_memory(small_groups, keys, time_column, seconds)
    return (
        throttled
        if large_groups is None
        else throttled.unionByName(
            _cooldown_by_pointer_doubling(
                large_groups, keys, time_column, _cooldown_micros(seconds)
            )
        )
    )


def apply_cooldown_in_memory(
    events: DataFrame, keys: Sequence[str], time_column: str, seconds: float
) -> DataFrame:
    """Throttle events like :func:`apply_cooldown`, but skip the size check. Each key must fit in one task."""
    gap = _cooldown_micros(seconds)

    @F.pandas_udf("array<int>")
    def find_retained_indices(times: pd.Series) -> pd.Series:
        return times.map(lambda sorted_times: _scan_cooldown(sorted_times, gap))

    non_key_columns = [name for name in events.columns if name not in keys]
    grouped = events.groupBy(*keys).agg(
        F.sort_array(
            F.collect_list(
                F.struct(F.unix_micros(time_column).alias("_at"), *non_key_columns)
            )
        ).alias("events")
    )
    retained_events = F.transform(
        "chain",
        lambda event_index, chain_index: F.col("events")[event_index].withField(
            "suppressed",
            (
                F.coalesce(F.get("chain", chain_index + 1), F.size("events"))
                - event_index
                - 1
            ).cast("long"),
        ),
    )
    return (
        grouped.withColumn("chain", find_retained_indices("events._at"))
        .select(*keys, F.inline(retained_events))
        .select(*events.columns, "suppressed")
    )


def _cooldown_micros(seconds: float) -> int:
    return max(1, round(seconds * MICROS))


@runs_on_executors
def _scan_cooldown(times: np.ndarray, gap: int) -> list[int]:
    successor = np.searchsorted(times, times + gap)
    retained_indices, index = [], 0
    while index < len(times):
        retained_indices.append(index)
        index = int(successor[index])
    return retained_indices


def _cooldown_by_pointer_doubling(
    events: DataFrame, keys: Sequence[str], time_column: str, gap: int
) -> DataFrame:
    linked_events = materialize(
        _with_successor(events, keys, time_column, gap), "cooldown"
    )
    nodes = linked_events.select(
        *keys,
        "_place",
        F.when(F.col("_successor") < F.col("_size"), F.col("_successor")).alias(
            "_jump"
        ),
        (F.col("_place") == 0).alias("_kept"),
    )
    while not nodes.where(F.col("_kept") & F.col("_jump").isNotNull()).isEmpty():
        targets = nodes.groupBy(*keys, F.col("_jump").alias("_place")).agg(
            F.max("_kept").alias("_reached")
        )
        active_nodes = (
            nodes.join(targets, [*keys, "_place"], "left")
            .where(F.col("_kept") | F.col("_reached").isNotNull())
            .withColumn("_kept", F.col("_kept") | F.col("_reached"))
        )
        next_pointers = nodes.select(
            *keys, F.col("_place").alias("_jump"), F.col("_jump").alias("_onward")
        )
        doubled = active_nodes.join(next_pointers, [*keys, "_jump"], "left")
        nodes = materialize(
            doubled.select(*keys, "_place", F.col("_onward").alias("_jump"), "_kept"),
            "cooldown",
        )
    return linked_events.join(
        nodes.where("_kept"), [*keys, "_place"], "left_semi"
    ).select(
        *events.columns, (F.col("_successor") - F.col("_place") - 1).alias("suppressed")
    )


def _with_successor(
    events: DataFrame, keys: Sequence[str], time_column: str, gap: int
) -> DataFrame:
    """Add each event's zero-based index and its successor's index: the number of events before its cooldown ends."""
    markers = events.withColumn(
        "_is_event", F.explode(F.array(F.lit(1), F.lit(0)))
    ).withColumn(
        "_at", F.unix_micros(time_column) + (1 - F.col("_is_event")).cast("long") * gap
    )
    with_counts = OrderedGroups(markers, keys, ["_at", "_is_event"]).annotate(
        markers,
        _seen=running_sum(F.col("_is_event")),
        _size=group_sum(F.col("_is_event")),
    )
    preceding_count = F.col("_seen") - F.col("_is_event")
    return with_counts.groupBy(*events.columns, "_size").agg(
        F.min(preceding_count).alias("_place"),
        F.max(preceding_count).alias("_successor"),
    )
