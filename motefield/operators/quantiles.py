"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all of a group's distinct values in one task's memory. This module instead counts
each value, ranks the counts with a distributed running sum, and computes the quantile as a regular aggregate
that selects the one or two values at the target rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motefield.operators.ordered import OrderedGroups, group_sum, running_sum
from motefield.operators.skew import find_hot_keys, join_null_safe
from motefield.workspace import materialize


def ranked_histogram(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    *extra_aggs: Column,
    distinct: bool = False,
    like: DataFrame | None = None,
) -> DataFrame:
    """Build the input for :func:`quantile`: one row per key and distinct value of ``value_col``, including null.

    ``weight`` is the value's row count, ``rank`` is the cumulative non-null count up to and including it, and
    ``population`` is the key's total non-null count. ``extra_aggs`` are additional per-value aggregates. With
    ``distinct``, rows are deduplicated first. See :class:`OrderedGroups` for ``like``.
    """
    groups = OrderedGroups(df if like is None else like, keys, [value_col])
    df = groups.hot.shuffle_once(df)
    histogram = (
        (df.distinct() if distinct else df)
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("weight"), *extra_aggs)
    )
    non_null_weight = F.when(F.col(value_col).isNotNull(), F.col("weight")).otherwise(0)
    return groups.annotate_once(
        histogram,
        rank=running_sum(non_null_weight),
        population=group_sum(non_null_weight),
    )


def value_at(value_col: str, position: Column) -> Column:
    """Aggregate a ranked histogram to the value at the 0-based ``position`` in sort order."""
    return F.min(F.when(F.col("rank") > position, F.col(value_col)))


def quantile(value_col: str, probability: float) -> Column:
    """Aggregate a ranked histogram to a linearly interpolated quantile, or null if there are no values."""
    position = (F.col("population") - 1) * probability
    lower = value_at(value_col, F.floor(position))
    upper = value_at(value_col, F.ceil(position))
    return lower + (upper - lower) * F.max(position - F.floor(position))


def weight_where(condition: Column) -> Column:
    """Aggregate a ranked histogram to the number of rows whose value satisfies ``condition``."""
    return F.sum(F.when(condition, F.col("weight")).otherwise(0))


def weighted_mean(value_col: str) -> Column:
    """Aggregate a ranked histogram to the mean of its non-null values."""
    return F.try_divide(F.sum(F.col(value_col) * F.col("weight")), F.max("population"))


def with_median_and_mad(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add per-key ``population``, exact ``median`` and ``mad`` (median absolute deviation), and per-row ``deviation``.

    Non-skewed keys use one shuffle and regular windows. Hot keys are ranked in slices, and their statistics
    (one row per key) are attached with a broadcast join.
    """
    hot_keys = find_hot_keys(df, keys)
    deviation = F.abs(F.col(value_col) - F.col("median"))
    window = Window.partitionBy(*keys)
    non_skewed_df = (
        (df.filter(~hot_keys.matches) if hot_keys else df)
        .withColumns(
            {
                "population": F.count(value_col).over(window),
                "median": F.median(value_col).over(window),
            }
        )
        .withColumn("deviation", deviation)
        .withColumn("mad", F.median("deviation").over(window))
    )
    if not hot_keys:
        return non_skewed_df

    def with_stats(skewed_df: DataFrame, column: str, *aggs: Column) -> DataFrame:
        stats_df = materialize(
            ranked_histogram(skewed_df, keys, column).groupBy(*keys).agg(*aggs),
            "medians",
        )
        return join_null_safe(skewed_df, F.broadcast(stats_df), keys)

    population = F.max("population").alias("population")
    median_df = with_stats(
        df.filter(hot_keys.matches),
        value_col,
        population,
        quantile(value_col, 0.5).alias("median"),
    )
    deviation_df = median_df.withColumn("deviation", deviation)
    return non_skewed_df.unionByName(
        with_stats(deviation_df, "deviation", quantile("deviation", 0.5).alias("mad"))
    )
