"""Streaming jobs for the server fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motefield.functions.times import MINUTE
from motefield.operators.ordered import OrderedGroups, previous_row
from motefield.plans.fleet.inventory import POLL_ORDER, extract_samples
from motefield.plans.fleet.metrics import (
    arrived_within,
    select_utilisation_points,
    compute_period_means,
)
from motefield.sources import schemas
from motefield.sources.tables import KeyedTable
from motefield.streaming.job import StreamInput, StreamJob
from motefield.streaming.totals import IncrementalTotalsJob, deduplicate_stream

FLEET_POLLS_INPUT = StreamInput("fleet_polls", "polled_at", schemas.FLEET_POLLS_SCHEMA)
FLEET_METRICS_INPUT = StreamInput(
    "fleet_metrics", "received_at", schemas.FLEET_METRICS_SCHEMA
)


class LiveInstanceStates(StreamJob):
    """Track each instance's current state, when it entered that state and its number of transitions.

    The output table also serves as the job's state: an instance's row summarises all its earlier samples.
    """

    inputs = (FLEET_POLLS_INPUT,)

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        schema = """
            instance_id STRING, group_name STRING, state STRING,
            state_since TIMESTAMP, first_seen TIMESTAMP, last_seen TIMESTAMP, changes BIGINT
        """
        self.table = KeyedTable(spark, f"{job_dir}/table", schema, ["instance_id"])

    def transform(self, polls: DataFrame) -> DataFrame:
        """Extract instance samples from the polls."""
        return extract_samples(polls)

    def write_batch(self, batch: DataFrame, label: str) -> None:
        """Upsert the state of each instance in the batch."""
        prior_state = self.table.read(
            label, batch.select("instance_id")
        ).withColumnRenamed("last_seen", "polled_at")
        history = OrderedGroups(batch, ["instance_id"], POLL_ORDER).annotate(
            batch.unionByName(prior_state, allowMissingColumns=True),
            before=previous_row("state"),
        )
        state_changed = F.col("before.state") != F.col("state")
        last_changed_at = F.max(F.when(state_changed, F.col("polled_at")))
        latest_sample = F.max(F.struct(*POLL_ORDER, "group_name", "state"))
        updates = history.groupBy("instance_id").agg(
            latest_sample["group_name"].alias("group_name"),
            latest_sample["state"].alias("state"),
            F.coalesce(last_changed_at, F.max("state_since"), F.min("polled_at")).alias(
                "state_since"
            ),
            F.coalesce(F.min("first_seen"), F.min("polled_at")).alias("first_seen"),
            F.max("polled_at").alias("last_seen"),
            (F.coalesce(F.max("changes"), F.lit(0)) + F.count_if(state_changed)).alias(
                "changes"
            ),
        )
        self.table.upsert(updates, label)

    def result(self) -> DataFrame:
        """Return the current state of every instance."""
        return self.table.read()


class LiveFleetMeans(IncrementalTotalsJob):
    """Compute three-minute CPU and memory means, dropping duplicate and late data points.

    Lateness is evaluated per point, so it does not depend on batch boundaries. The watermark lags that threshold and
    only evicts deduplication state for points whose duplicates can no longer arrive on time.
    """

    inputs = (FLEET_METRICS_INPUT,)
    schema = "instance_id STRING, period_start TIMESTAMP, cpu DOUBLE, ram DOUBLE, cpu_points BIGINT, ram_points BIGINT"
    keys = ("instance_id", "period_start")
    dated_by = "period_start"
    means = {"cpu": "cpu_points", "ram": "ram_points"}

    def __init__(
        self, spark: SparkSession, job_dir: str, lateness_seconds: int = 10 * MINUTE
    ):
        super().__init__(spark, job_dir)
        self.lateness_seconds = lateness_seconds

    def transform(self, metrics: DataFrame) -> DataFrame:
        """Select and deduplicate the data points that arrived on time."""
        dedup_keys = ["instance_id", "ts", "cpu", "ram"]
        on_time = select_utilisation_points(
            metrics.filter(arrived_within(self.lateness_seconds))
        ).select(*dedup_keys)
        return deduplicate_stream(
            on_time.withWatermark("ts", f"{self.lateness_seconds + 1} seconds"),
            dedup_keys,
        )

    def summarise(self, df: DataFrame) -> DataFrame:
        """Compute the counts and means for each period."""
        return compute_period_means(df)
