"""Latency metrics and SLO checks by run, endpoint and phase.

Timed-out requests have a null latency. Duplicate log entries for a request are counted once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motefield.functions.numbers import round_for_comparison
from motefield.functions.times import utc_day
from motefield.operators.intervals import IntervalIndex
from motefield.operators.ordered import (
    OrderedGroups,
    group_sum,
    previous_row,
    running_sum,
)
from motefield.operators.quantiles import (
    quantile,
    ranked_histogram,
    weight_where,
    weighted_mean,
)
from motefield.operators.skew import skew_aware_join
from motefield.workspace import materialize

LATENCY = "latency_ms"

_MIN_ERROR_STATUS = 400
# Approximate percentiles have a relative rank error of at most 1 / _PERCENTILE_ACCURACY.
_PERCENTILE_ACCURACY = 2500
_PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


@dataclass(frozen=True)
class LatencyObjectives:
    """The p95 and p99 latency limits for a run, and the Apdex "satisfied" threshold."""

    p95_ms: float = 75.0
    p99_ms: float = 100.0
    apdex_ms: float = 100.0

    def zones(self) -> dict[str, Column]:
        """Return a predicate for each Apdex zone. The tolerating zone extends to four times the threshold."""
        latency = F.col(LATENCY)
        return {
            "satisfied": latency <= self.apdex_ms,
            "tolerating": (latency > self.apdex_ms) & (latency <= 4 * self.apdex_ms),
            "frustrated": latency > 4 * self.apdex_ms,
        }


DEFAULT_OBJECTIVES = LatencyObjectives()


def apdex(satisfied: Column, tolerating: Column, frustrated: Column) -> Column:
    """Return the Apdex score for the three zone counts, or null if all are zero."""
    return F.try_divide(satisfied + tolerating / 2, satisfied + tolerating + frustrated)


def deduplicate_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """Return one row per request with the given columns. Assumes rows sharing a ``request_id`` are identical."""
    return requests.select("request_id", *columns).distinct()


def build_latency_histogram(
    requests: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Build a :func:`ranked_histogram` of latencies per key. ``extra_aggs`` may reference ``status_code``."""
    columns = ["request_id", *keys, LATENCY, *(["status_code"] if extra_aggs else [])]
    return ranked_histogram(
        requests.select(*columns), keys, LATENCY, *extra_aggs, distinct=True
    )


def report(
    requests: DataFrame, objectives: LatencyObjectives = DEFAULT_OBJECTIVES
) -> DataFrame:
    """Return each run's exact p95 and p99, whether they meet the objectives, and its Apdex score."""
    meets_slo = (round_for_comparison("p95_ms") <= objectives.p95_ms) & (
        round_for_comparison("p99_ms") <= objectives.p99_ms
    )
    return (
        build_latency_histogram(requests, ["run_id"])
        .groupBy("run_id")
        .agg(
            F.sum("weight").alias("requests"),
            F.max("population").alias("responses"),
            quantile(LATENCY, 0.95).alias("p95_ms"),
            quantile(LATENCY, 0.99).alias("p99_ms"),
            apdex(*map(weight_where, objectives.zones().values())).alias("apdex"),
        )
        .select(
            "run_id",
            "requests",
            "responses",
            "p95_ms",
            "p99_ms",
            meets_slo.eqNullSafe(True).alias("passed"),
            "apdex",
        )
    )


def write_report(
    requests: DataFrame,
    output_dir: str,
    objectives: LatencyObjectives = DEFAULT_OBJECTIVES,
) -> DataFrame:
    """Write :func:`report` to a new directory as JSON Lines, then read it back and return it."""
    report_df = report(requests, objectives)
    report_df.write.json(output_dir, ignoreNullFields=False)
    return requests.sparkSession.read.schema(report_df.schema).json(output_dir)


def summarise_by_endpoint(requests: DataFrame) -> DataFrame:
    """Compute request, timeout and error counts and exact latency statistics per run and endpoint."""
    keys = ["run_id", "endpoint"]
    error_count = F.count_if(F.col("status_code") >= _MIN_ERROR_STATUS).alias("errors")
    return (
        build_latency_histogram(requests, keys, error_count)
        .groupBy(*keys)
        .agg(
            F.sum("weight").alias("requests"),
            weight_where(F.col(LATENCY).isNull()).alias("timeouts"),
            F.sum("errors").alias("errors"),
            F.min(LATENCY).alias("min_ms"),
            weighted_mean(LATENCY).alias("mean_ms"),
            F.max(LATENCY).alias("max_ms"),
            quantile(LATENCY, 0.95).alias("p95_ms"),
            quantile(LATENCY, 0.99).alias("p99_ms"),
        )
    )


def summarise_by_phase(phases: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute planned and actual new users, request count and latency for each phase (stage or pause).

    Phases that cover the same interval of a run share a single aggregation.
    """
    interval_keys = ["run_id", "started_at", "duration_s"]
    intervals = IntervalIndex(
        phases.select(*interval_keys).distinct(),
        ["run_id"],
        "started_at",
        "duration_s",
        requests,
        "ts",
    )
    traffic = (
        build_latency_histogram(intervals.join(requests), interval_keys)
        .groupBy(*interval_keys)
        .agg(
            F.sum("weight").alias("requests"),
            weighted_mean(LATENCY).alias("mean_ms"),
            quantile(LATENCY, 0.95).alias("p95_ms"),
        )
    )
    arrivals = requests.groupBy("run_id", "user_id").agg(F.min("ts").alias("ts"))
    new_users = (
        intervals.join(arrivals)
        .groupBy(*interval_keys)
        .agg(F.count("*").alias("new_users"))
    )
    return skew_aware_join(
        phases,
        traffic.join(new_users, interval_keys, "left"),
        interval_keys,
        salt_by="phase_id",
    ).select(
        "phase_id",
        "run_id",
        "phase_name",
        F.coalesce(F.col("arrival_rate") * F.col("duration_s"), F.lit(0.0)).alias(
            "planned_users"
        ),
        F.coalesce("new_users", F.lit(0)).alias("new_users"),
        F.coalesce("requests", F.lit(0)).alias("requests"),
        "mean_ms",
        "p95_ms",
    )


def compare_consecutive_runs(requests: DataFrame) -> DataFrame:
    """Compare each run with its group's previous run by mean latency and Kolmogorov-Smirnov (KS) distance."""
    run_keys = ["group_name", "run_id"]
    histogram = materialize(
        deduplicate_requests(
            requests.filter(F.col(LATENCY).isNotNull()), *run_keys, "ts", LATENCY
        )
        .groupBy(*run_keys, LATENCY)
        .agg(F.count("*").alias("weight"), F.min("ts").alias("ts")),
        "latencies",
    )
    mean_latency = F.sum(F.col(LATENCY) * F.col("weight")) / F.sum("weight")
    run_stats = materialize(
        histogram.groupBy(*run_keys).agg(
            F.min("ts").alias("ts"),
            F.sum("weight").alias("responses"),
            mean_latency.alias("mean_ms"),
        ),
        "runs",
    )
    runs = (
        OrderedGroups(run_stats, ["group_name"], ["ts", "run_id"])
        .annotate(run_stats, before=previous_row("run_id", "mean_ms"))
        .select(
            *run_keys,
            "responses",
            "mean_ms",
            F.col("before.run_id").alias("previous_run_id"),
            F.col("before.mean_ms").alias("previous_mean_ms"),
        )
    )
    return runs.join(_compute_ks_distances(histogram, runs), run_keys, "left")


def _compute_ks_distances(histogram: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute the KS distance per run. Each histogram row is used in both its own run's comparison and the next's."""
    run_keys = ["group_name", "run_id"]
    next_runs = runs.filter(F.col("previous_run_id").isNotNull()).select(
        "group_name",
        F.col("previous_run_id").alias("run_id"),
        F.col("run_id").alias("next_run_id"),
    )
    comparisons = (
        skew_aware_join(histogram, next_runs, run_keys, salt_by=LATENCY)
        .select(
            "group_name",
            LATENCY,
            "weight",
            F.posexplode(F.array("run_id", "next_run_id")).alias("lent", "run_id"),
        )
        .filter(F.col("run_id").isNotNull())
    )
    paired_counts = comparisons.groupBy(*run_keys, LATENCY).agg(
        weight_where(F.col("lent") == 0).alias("own"),
        weight_where(F.col("lent") == 1).alias("other"),
    )
    cumulative_counts = OrderedGroups(comparisons, run_keys, [LATENCY]).annotate_once(
        paired_counts,
        own_so_far=running_sum(F.col("own")),
        own_total=group_sum(F.col("own")),
        other_so_far=running_sum(F.col("other")),
        other_total=group_sum(F.col("other")),
    )
    cdf_diff = F.abs(
        F.try_divide("own_so_far", "own_total")
        - F.try_divide("other_so_far", "other_total")
    )
    return cumulative_counts.groupBy(*run_keys).agg(F.max(cdf_diff).alias("distance"))


def estimate_percentiles(requests: DataFrame) -> DataFrame:
    """Estimate latency percentiles per endpoint with bounded-size sketches, daily and overall (null ``event_date``)."""
    responses = deduplicate_requests(
        requests.filter(F.col(LATENCY).isNotNull()), "endpoint", "ts", LATENCY
    )
    estimates = F.percentile_approx(
        LATENCY, list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    percentiles = [
        estimates[index].alias(name) for index, name in enumerate(_PERCENTILES)
    ]
    return (
        responses.withColumn("event_date", utc_day("ts"))
        .groupingSets(
            [["endpoint", "event_date"], ["endpoint"]], "endpoint", "event_date"
        )
        .agg(F.count("*").alias("responses"), *percentiles)
    )
