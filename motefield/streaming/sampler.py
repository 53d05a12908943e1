"""Streaming job that samples fleet state and utilisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motefield.functions.times import MICROS
from motefield.operators.ordered import OrderedGroups, row_number
from motefield.plans.fleet.inventory import POLL_ORDER, extract_samples
from motefield.plans.fleet.metrics import (
    MEAN_SECONDS,
    select_utilisation_points,
    build_log_samples,
)
from motefield.sources.group_logs import GroupLogs
from motefield.sources.tables import KeyedTable
from motefield.streaming.carried import CarryoverState
from motefield.streaming.fleet import FLEET_POLLS_INPUT, FLEET_METRICS_INPUT
from motefield.streaming.job import StreamJob
from motefield.workspace import cached, materialize

_CARRYOVER_SCHEMA = """
    instance_id STRING, group_name STRING, polled_at TIMESTAMP, poll_id BIGINT, state STRING,
    ts TIMESTAMP, received_at TIMESTAMP, cpu DOUBLE, ram DOUBLE
"""


class FleetSampler(StreamJob):
    """Appends qualifying samples to each group's CSV log as polls and metric points arrive.

    Logs are append-only, so a sample is buffered until a point received after its poll confirms that all of its
    points have arrived. Only pending samples, and the points that they or later polls may need, are carried over.
    """

    inputs = (FLEET_POLLS_INPUT, FLEET_METRICS_INPUT)
    trigger_seconds = 1

    def __init__(self, spark: SparkSession, folder: str, log_dir: str | None = None):
        super().__init__(spark, folder)
        self.logs = GroupLogs(spark, log_dir or f"{folder}/logs")
        self.states = KeyedTable(
            spark,
            f"{folder}/states",
            "instance_id STRING, state STRING",
            ["instance_id"],
        )
        self.carried = CarryoverState(spark, f"{folder}/carried", _CARRYOVER_SCHEMA)

    def transform(self, polls: DataFrame, metrics: DataFrame) -> DataFrame:
        """Union samples and utilisation points. Arrival times of all metrics are included to track input progress."""
        points = select_utilisation_points(metrics).select(
            "instance_id", "ts", "received_at", "cpu", "ram"
        )
        arrival_times = metrics.select("received_at")
        combined_df = extract_samples(polls).unionByName(
            points, allowMissingColumns=True
        )
        return combined_df.unionByName(arrival_times, allowMissingColumns=True)

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        """Log the samples whose points have all arrived, then save the instance states and carryover rows."""
        self._advance(batch_df, label, input_ended=False)

    def finish(self) -> None:
        """Flush pending samples to the logs using the points received so far."""
        empty_df = self.carried.read().filter(F.lit(False))
        self._advance(empty_df, f"end-{self.carried.version()}", input_ended=True)

    def result(self) -> DataFrame:
        """Return all log lines; ``sample_no`` is the 1-based row number per group and instance."""
        lines = materialize(self.logs.read(), "log-lines")
        instance_groups = OrderedGroups(
            lines, ["group_name", "instance_id"], ["line_no"]
        )
        numbered_df = instance_groups.annotate(lines, sample_no=row_number())
        return numbered_df.select(
            "group_name", "instance_id", "sample_no", "logged_at", "state", "ram", "cpu"
        )

    def _advance(self, batch_df: DataFrame, label: str, input_ended: bool) -> None:
        watermarks = self.carried.marks(
            batch_df, label, polled=F.col("polled_at"), received=F.col("received_at")
        )
        poll_watermark, metric_watermark = (
            F.lit(watermark).cast("long") for watermark in watermarks.values()
        )
        is_sample = F.col("poll_id").isNotNull()
        is_point = F.col("ts").isNotNull()
        is_complete = F.lit(input_ended) | (
            F.unix_micros("polled_at") < metric_watermark
        ).eqNullSafe(True)
        with cached(
            batch_df.filter(is_sample | is_point).unionByName(
                self.carried.read(before=label)
            )
        ) as combined_df:
            ready_samples = combined_df.filter(is_sample & is_complete).select(
                "instance_id", "group_name", *POLL_ORDER, "state"
            )
            points = combined_df.filter(is_point).select(
                "instance_id", "ts", "received_at", "cpu", "ram"
            )
            previous_states = self.states.read(
                before=label, matching=ready_samples.select("instance_id")
            )
            with cached(
                build_log_samples(ready_samples, points, earlier_states=previous_states)
            ) as log_samples:
                self.logs.append(log_samples)
            latest_state = F.max(F.struct(*POLL_ORDER, "state"))["state"].alias("state")
            self.states.upsert(
                ready_samples.groupBy("instance_id").agg(latest_state), label
            )

            earliest_next_poll = F.when(
                poll_watermark.isNotNull(), F.least(poll_watermark, metric_watermark)
            )
            is_expired = (
                F.unix_micros("ts") + MEAN_SECONDS * MICROS < earliest_next_poll
            ).eqNullSafe(True)
            self.carried.save(
                combined_df.filter(
                    F.when(is_sample, ~is_complete).otherwise(~is_expired)
                ),
                watermarks,
                label,
            )
