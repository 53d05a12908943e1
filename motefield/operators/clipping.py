"""Sigma clipping: the mean and standard deviation after iterative outlier removal."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motefield.operators.skew import find_hot_keys, salted_join, split_by_size
from motefield.shipping import runs_on_executors
from motefield.workspace import materialize

_RESULT_TYPES = {
    "mean": "DOUBLE",
    "spread": "DOUBLE",
    "kept": "BIGINT",
    "discarded": "BIGINT",
    "passes": "INT",
}


def sigma_clip(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    sigmas: float = 3.0,
    slack: float = 1e-6,
) -> DataFrame:
    """Discard values more than ``sigmas`` standard deviations plus ``slack`` from the mean, until convergence.

    Returns one row per key with non-null values: the final ``mean`` and ``spread`` (standard deviation), the ``kept``
    and ``discarded`` counts, and the number of ``passes`` that removed outliers. Values are pre-aggregated into a
    histogram. Keys whose distinct values fit in one task are clipped in memory; for larger keys, each pass is a
    distributed aggregation.
    """
    values = df.where(F.col(value_column).isNotNull()).select(
        *keys, F.col(value_column).alias("value")
    )
    histogram = values.groupBy(*keys, "value").agg(F.count("*").alias("weight"))
    small_groups, large_groups = split_by_size(histogram, keys, at_most=values)

    @F.pandas_udf(", ".join(f"{name} {dtype}" for name, dtype in _RESULT_TYPES.items()))
    def clip(distinct_values: pd.Series, weights: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_clip(*group, sigmas, slack) for group in zip(distinct_values, weights)],
            columns=list(_RESULT_TYPES),
        )

    clipped = (
        small_groups.groupBy(*keys)
        .agg(F.sort_array(F.collect_list(F.struct("value", "weight"))).alias("bins"))
        .select(*keys, clip("bins.value", "bins.weight").alias("result"))
        .select(*keys, "result.*")
    )
    return (
        clipped
        if large_groups is None
        else clipped.unionByName(_clip_iteratively(large_groups, keys, sigmas, slack))
    )


@runs_on_executors
def _clip(
    values: np.ndarray, weights: np.ndarray, sigmas: float, slack: float
) -> tuple[float, float, int, int, int]:
    total_count, passes = weights.sum(), 0
    while True:
        inlier_count = weights.sum()
        mean = (values * weights).sum() / inlier_count
        stddev = math.sqrt(((values - mean) ** 2 * weights).sum() / inlier_count)
        is_outlier = np.abs(values - mean) > sigmas * stddev + slack
        if not is_outlier.any():
            return mean, stddev, inlier_count, total_count - inlier_count, passes
        values = values[~is_outlier]
        weights = weights[~is_outlier]
        passes = passes + 1


def _clip_iteratively(
    histogram: DataFrame, keys: Sequence[str], sigmas: float, slack: float
) -> DataFrame:
    """Clip large groups by narrowing each key's bounds on every pass, since the inliers always form an interval."""
    histogram = materialize(histogram, "clipping")
    value, weight = F.col("value"), F.col("weight")
    active_keys = materialize(
        histogram.groupBy(*keys).agg(
            F.min("value").alias("lo"),
            F.max("value").alias("hi"),
            F.sum("weight").alias("total"),
            F.lit(0).alias("passes"),
        ),
        "clipping",
    )
    state_columns, converged = active_keys.columns, []
    hot_keys = find_hot_keys(histogram, keys)

    def get_inliers(bounds: DataFrame) -> DataFrame:
        return salted_join(histogram, bounds, hot_keys, "inner", "value").where(
            value.between(F.col("lo"), F.col("hi"))
        )

    mean = F.sum(value * weight) / F.sum(weight)
    deviation = F.abs(value - F.col("mean"))
    stddev = F.sqrt(F.sum(deviation**2 * weight) / F.sum(weight))
    while not active_keys.isEmpty():
        means = (
            get_inliers(active_keys)
            .groupBy(*state_columns)
            .agg(F.sum(weight).alias("kept"), mean.alias("mean"))
        )
        stats = materialize(
            get_inliers(materialize(means, "clipping"))
            .groupBy(*means.columns)
            .agg(stddev.alias("spread"), F.max(deviation).alias("furthest")),
            "clipping",
        )
        threshold = sigmas * F.col("spread") + slack
        has_outliers = F.col("furthest") > threshold
        converged.append(
            stats.where(~has_outliers).withColumn(
                "discarded", F.col("total") - F.col("kept")
            )
        )
        state_updates = {
            "lo": F.greatest("lo", F.col("mean") - threshold),
            "hi": F.least("hi", F.col("mean") + threshold),
            "passes": F.col("passes") + 1,
        }
        active_keys = (
            stats.where(has_outliers).withColumns(state_updates).select(*state_columns)
        )
    return reduce(DataFrame.unionByName, converged).select(*keys, *_RESULT_TYPES)
