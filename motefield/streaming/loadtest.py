"""Streaming jobs for monitoring load tests in real time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motefield.functions.times import MICROS, MINUTE, period_start, utc_day
from motefield.operators.temporal import aggregate_trailing_window
from motefield.plans.fleet.metrics import arrived_within, select_group_cpu_points
from motefield.plans.loadtest.latency import (
    LATENCY,
    DEFAULT_OBJECTIVES,
    LatencyObjectives,
    apdex,
)
from motefield.sources.tables import (
    DATE_COLUMN,
    DatePartitionedTable,
    KeyedTable,
    build_partition_filter,
)
from motefield.streaming.carried import CarryoverState
from motefield.streaming.fleet import FLEET_METRICS_INPUT
from motefield.streaming.job import StreamInput, StreamJob
from motefield.streaming.totals import IncrementalTotalsJob
from motefield.workspace import cached

_COMPACT_AFTER_BATCHES = 360
_REQUESTS_INPUT = StreamInput(
    "load_requests",
    "ts",
    "request_id BIGINT, run_id BIGINT, group_name STRING, ts TIMESTAMP, latency_ms DOUBLE",
)


class LiveApdex(IncrementalTotalsJob):
    """Computes request counts, timeouts and Apdex per run and minute.

    There is no watermark: each request is counted exactly once, even if it is late or duplicated. The stream is
    stateless. Processed ids are stored in a date-partitioned table, from which each batch reads only its time range.
    """

    inputs = (_REQUESTS_INPUT,)
    schema = """
        run_id BIGINT, minute_start TIMESTAMP, requests BIGINT, timeouts BIGINT,
        satisfied BIGINT, tolerating BIGINT, frustrated BIGINT, apdex DOUBLE
    """
    keys = ("run_id", "minute_start")
    dated_by = "minute_start"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        objectives: LatencyObjectives = DEFAULT_OBJECTIVES,
    ):
        super().__init__(spark, folder)
        self.objectives = objectives
        self.seen = DatePartitionedTable(
            spark,
            f"{folder}/seen",
            f"request_id BIGINT, ts TIMESTAMP, {DATE_COLUMN} DATE",
        )

    def transform(self, requests: DataFrame) -> DataFrame:
        """Add the minute start and UTC date to each request."""
        time_columns = {
            "minute_start": period_start("ts", MINUTE),
            DATE_COLUMN: utc_day("ts"),
        }
        return requests.drop("group_name").withColumns(time_columns)

    def store(self, batch_df: DataFrame, label: str) -> None:
        """Deduplicate requests within and across batches, then add the new ones to the totals.

        Rows that share a ``request_id`` are assumed to be exact duplicates with the same timestamp.
        """
        ts_micros = F.unix_micros("ts")
        days, *time_bounds = batch_df.agg(
            F.collect_set(DATE_COLUMN), F.min(ts_micros), F.max(ts_micros)
        ).first()
        in_time_range = F.col("ts").between(
            *(F.timestamp_micros(F.lit(bound).cast("long")) for bound in time_bounds)
        )
        processed_df = self.seen.read(before=label).filter(
            build_partition_filter(days) & in_time_range
        )
        with cached(
            batch_df.distinct().join(processed_df, "request_id", "left_anti")
        ) as new_requests:
            self.seen.append(
                new_requests.select("request_id", "ts", DATE_COLUMN), label
            )
            super().store(new_requests, label)
        self.seen.fold(_COMPACT_AFTER_BATCHES)

    def summarise(self, df: DataFrame) -> DataFrame:
        """Count total requests, timeouts and requests in each Apdex zone."""
        return df.groupBy(*self.keys).agg(
            F.count("*").alias("requests"),
            F.count_if(F.col(LATENCY).isNull()).alias("timeouts"),
            *(
                F.count_if(in_zone).alias(name)
                for name, in_zone in self.objectives.zones().items()
            ),
        )

    def complete(self, totals: DataFrame) -> DataFrame:
        """Add the Apdex score column."""
        return totals.withColumn("apdex", apdex(*map(F.col, self.objectives.zones())))


class SlowRequestContext(StreamJob):
    """Enriches each slow or timed-out request with its group's CPU load over the preceding minute.

    A stream-stream join would pair every slow request of a skewed group with all of its metric points in one task.
    Instead, a trailing window aggregates each batch together with the rows carried over from earlier batches:
    requests whose points may still arrive, and points that a request may still need. Results are written
    immediately and updated as late points arrive.
    """

    inputs = (_REQUESTS_INPUT, FLEET_METRICS_INPUT)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        slow_ms: float = DEFAULT_OBJECTIVES.apdex_ms,
        lookback_seconds: int = MINUTE,
        lateness_seconds: int = 2 * MINUTE,
    ):
        super().__init__(spark, folder)
        self.slow_ms = slow_ms
        self.lookback_seconds = lookback_seconds
        self.lateness_seconds = lateness_seconds
        request_schema = (
            "request_id BIGINT, group_name STRING, ts TIMESTAMP, latency_ms DOUBLE"
        )
        match_schema = (
            f"{request_schema}, points BIGINT, mean_cpu DOUBLE, max_cpu DOUBLE"
        )
        self.matches = KeyedTable(
            spark, f"{folder}/matches", match_schema, ["request_id"], dated_by="ts"
        )
        self.carried = CarryoverState(
            spark,
            f"{folder}/carried",
            f"{request_schema}, cpu DOUBLE, received_at TIMESTAMP",
        )

    def transform(self, requests: DataFrame, metrics: DataFrame) -> DataFrame:
        """Union requests and CPU points. Fast requests are retained here to track the request stream's progress."""
        points = select_group_cpu_points(
            metrics.filter(arrived_within(self.lateness_seconds))
        )
        return requests.select("request_id", "group_name", "ts", LATENCY).unionByName(
            points.select(
                "group_name", "ts", F.col("value").alias("cpu"), "received_at"
            ),
            allowMissingColumns=True,
        )

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        """Upsert the enriched requests, then carry over only the rows that later batches may need."""
        is_request = F.col("request_id").isNotNull()
        combined_df = batch_df.unionByName(self.carried.read(before=label))
        slow_requests = combined_df.filter(
            is_request & ~(F.col(LATENCY) <= self.slow_ms).eqNullSafe(True)
        ).distinct()
        points = combined_df.filter(~is_request)
        self.matches.upsert(
            self._with_context(slow_requests, points, like=combined_df), label
        )

        watermarks = self.carried.marks(
            batch_df,
            label,
            requests=F.when(is_request, F.col("ts")),
            points=F.col("received_at"),
        )
        ts_micros = F.unix_micros("ts")
        request_watermark = watermarks["requests"]
        if watermarks["points"] is not None:
            slow_requests = slow_requests.filter(
                ts_micros >= watermarks["points"] - self.lateness_seconds * MICROS
            )
            if request_watermark is not None:
                (min_request_micros,) = slow_requests.agg(
                    F.least(F.min(ts_micros), F.lit(request_watermark))
                ).first()
                points = points.filter(
                    ts_micros >= min_request_micros - self.lookback_seconds * MICROS
                )
        self.carried.save(slow_requests.union(points), watermarks, label)

    def result(self) -> DataFrame:
        """Return the enriched requests written so far."""
        return self.matches.read().drop(DATE_COLUMN)

    def _with_context(
        self, slow_requests: DataFrame, points: DataFrame, like: DataFrame
    ) -> DataFrame:
        cpu = F.col("cpu")
        enriched_df = aggregate_trailing_window(
            points.select(
                "group_name",
                "ts",
                F.lit(1).alias("points"),
                cpu.alias("total"),
                cpu.alias("max_cpu"),
            ),
            ["group_name"],
            "ts",
            self.lookback_seconds * MICROS,
            sums=["points", "total"],
            maxima=["max_cpu"],
            questions=slow_requests.drop("cpu", "received_at"),
            like=like,
        )
        cpu_stats = {
            "points": F.coalesce("points", F.lit(0)),
            "mean_cpu": F.col("total") / F.col("points"),
        }
        return enriched_df.withColumns(cpu_stats).drop("total")
