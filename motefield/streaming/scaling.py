"""Stateful streaming evaluation of the scaling policy."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import asdict, astuple, dataclass, field
from functools import partial
from types import SimpleNamespace

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from motefield.functions.times import MINUTE, period_number
from motefield.plans.fleet.metrics import arrived_within, select_group_cpu_points
from motefield.plans.fleet.scaling import (
    SCALE_IN,
    SCALE_OUT,
    DEFAULT_SCALING_POLICY,
    ScalingPolicy,
)
from motefield.shipping import runs_on_executors
from motefield.sources.tables import Table
from motefield.streaming.fleet import FLEET_METRICS_INPUT
from motefield.streaming.job import StatefulJob

_SUBTOTALS_SCHEMA = (
    "group_name STRING, minute BIGINT, total DOUBLE, points BIGINT, received_ms BIGINT"
)
_DECISIONS_SCHEMA = (
    "group_name STRING, decided_s BIGINT, action STRING, mean_cpu DOUBLE"
)
_STATE_SCHEMA = """
    minutes ARRAY<BIGINT>, totals ARRAY<DOUBLE>, points ARRAY<BIGINT>,
    closed_minute BIGINT, leaning STRING, streak BIGINT, decided_s BIGINT
"""
_FINAL_LABEL = "end-of-input"


class LiveScalingDecisions(StatefulJob):
    """Appends each scaling decision as soon as its one-minute window can receive no more points.

    Points are pre-aggregated per minute within each task, so a group's state function receives a few subtotals
    instead of raw points. An event-time timeout closes the windows of idle groups.
    """

    inputs = (FLEET_METRICS_INPUT,)
    emits_on_watermark = True

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        policy: ScalingPolicy = DEFAULT_SCALING_POLICY,
        lateness_seconds: int = 120,
    ):
        super().__init__(spark, folder)
        self.rules = SimpleNamespace(**asdict(policy), lateness_s=lateness_seconds)
        self.table = Table(
            spark,
            f"{folder}/decisions",
            "group_name STRING, decided_at TIMESTAMP, action STRING, mean_cpu DOUBLE",
        )

    def transform(self, metrics: DataFrame) -> DataFrame:
        """Pre-aggregate points within each task, then run one state machine per group."""
        if self.table.has_write(_FINAL_LABEL):
            raise RuntimeError(
                f"the job in {self.folder} has been finished; start a new one"
            )
        minute = period_number("ts", MINUTE)
        received_ms = F.unix_millis("received_at")
        return (
            select_group_cpu_points(
                metrics.where(arrived_within(self.rules.lateness_s))
            )
            .select(
                "group_name",
                minute.alias("minute"),
                "value",
                received_ms.alias("received_ms"),
            )
            .mapInPandas(_compute_subtotals, _SUBTOTALS_SCHEMA)
            .withColumn("received_at", F.timestamp_millis("received_ms"))
            .withWatermark("received_at", "1 second")
            .groupBy("group_name")
            .applyInPandasWithState(
                partial(_advance, self.rules),
                _DECISIONS_SCHEMA,
                _STATE_SCHEMA,
                "append",
                GroupStateTimeout.EventTimeTimeout,
            )
        )

    def store(self, batch_df: DataFrame, label: str) -> None:
        """Append the batch's decisions to the output table."""
        self.table.append(
            batch_df.withColumn("decided_at", F.timestamp_seconds("decided_s")).drop(
                "decided_s"
            ),
            label,
        )

    def finish(self) -> None:
        """Flush the open windows in the checkpointed state and append any resulting decisions."""
        if self.table.writes():
            state_df = self.spark.read.format("statestore").load(self.checkpoint)
            group_states = state_df.select("key.group_name", "value.groupState.*")
            self.store(
                group_states.mapInPandas(
                    partial(_flush_open_windows, self.rules), _DECISIONS_SCHEMA
                ),
                _FINAL_LABEL,
            )


@runs_on_executors
@dataclass
class _GroupScalingState:
    """Tracks a group's open one-minute windows, its current streak over closed windows, and its last decision time."""

    minutes: list[int] = field(default_factory=list)
    totals: list[float] = field(default_factory=list)
    points: list[int] = field(default_factory=list)
    closed_minute: int = 0
    leaning: str = ""
    streak: int = 0
    decided_s: int = -(2**62)

    def add(self, subtotals: pd.DataFrame) -> None:
        sums = {
            minute: (total, count)
            for minute, total, count in zip(self.minutes, self.totals, self.points)
        }
        for minute, total, count in zip(
            subtotals["minute"], subtotals["total"], subtotals["points"]
        ):
            running_total, running_count = sums.get(minute, (0.0, 0))
            sums[minute] = running_total + total, running_count + count
        self.minutes = sorted(sums)
        self.totals = [sums[minute][0] for minute in self.minutes]
        self.points = [sums[minute][1] for minute in self.minutes]

    def closes_at_ms(self, rules: SimpleNamespace) -> int:
        return ((self.minutes[0] + 1) * MINUTE + rules.lateness_s) * 1000

    def close_until(
        self, watermark_ms: float, rules: SimpleNamespace
    ) -> Iterator[tuple[int, str, float]]:
        while self.minutes and self.closes_at_ms(rules) <= watermark_ms:
            minute = self.minutes.pop(0)
            mean = self.totals.pop(0) / self.points.pop(0)
            rounded_mean = round(mean, 6)
            action = (
                SCALE_OUT
                if rounded_mean > rules.high_cpu
                else SCALE_IN if rounded_mean < rules.low_cpu else ""
            )
            extends_streak = action == self.leaning and minute == self.closed_minute + 1
            self.closed_minute, self.leaning, self.streak = (
                minute,
                action,
                self.streak + 1 if extends_streak else 1,
            )
            required_streak = {
                SCALE_OUT: rules.high_minutes,
                SCALE_IN: rules.low_minutes,
            }.get(action, math.inf)
            window_end_s = (minute + 1) * MINUTE
            if (
                self.streak >= required_streak
                and window_end_s - self.decided_s >= rules.cooldown_s
            ):
                self.decided_s = window_end_s
                yield window_end_s, action, mean


def _compute_subtotals(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in frames:
        yield pdf.groupby(["group_name", "minute"], as_index=False).agg(
            total=("value", "sum"),
            points=("value", "size"),
            received_ms=("received_ms", "max"),
        )


def _decisions_to_pandas(decisions: Iterable[tuple]) -> pd.DataFrame:
    return pd.DataFrame(
        decisions, columns=["group_name", "decided_s", "action", "mean_cpu"]
    )


def _advance(
    rules: SimpleNamespace,
    key: tuple[str],
    frames: Iterable[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    scaling_state = (
        _GroupScalingState(*state.get) if state.exists else _GroupScalingState()
    )
    watermark_ms = state.getCurrentWatermarkMs()
    if not state.hasTimedOut:
        for pdf in frames:
            scaling_state.add(pdf)
            watermark_ms = max(watermark_ms, pdf["received_ms"].max())
    decisions = [
        (*key, *decision) for decision in scaling_state.close_until(watermark_ms, rules)
    ]
    state.update(astuple(scaling_state))
    if scaling_state.minutes:
        state.setTimeoutTimestamp(scaling_state.closes_at_ms(rules))
    if decisions:
        yield _decisions_to_pandas(decisions)


def _flush_open_windows(
    rules: SimpleNamespace, frames: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    for pdf in frames:
        yield _decisions_to_pandas(
            (group_name, *decision)
            for group_name, minutes, totals, counts, *rest in pdf.itertuples(
                index=False
            )
            for decision in _GroupScalingState(
                list(minutes), list(totals), list(counts), *rest
            ).close_until(math.inf, rules)
        )
