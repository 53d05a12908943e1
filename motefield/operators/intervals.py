"""Range joins implemented as equi-joins, avoiding a per-key Cartesian product of rows and intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motefield.functions.numbers import floor_div
from motefield.functions.times import MICROS
from motefield.operators.ordered import OrderedGroups, group_sum, running_sum
from motefield.operators.skew import find_hot_keys, salted_join
from motefield.workspace import materialize

_WIDTH_STEP = 8


class IntervalIndex:
    """Index of ``[start, start + seconds)`` intervals, binned by time so rows are only compared with nearby intervals.

    Each interval uses the smallest bin width that covers its length, so it spans at most two bins. A row probes
    one bin per width in use, and there are at most a dozen widths. ``like`` is a proxy for the DataFrame that will
    be joined on its ``time`` column, and is used to detect skewed bins.
    """

    def __init__(
        self,
        intervals: DataFrame,
        keys: Sequence[str],
        start: str,
        seconds: str,
        like: DataFrame,
        time: str,
    ):
        self._start = start
        self._seconds = seconds
        self._time = time
        bin_width = F.pow(
            F.lit(_WIDTH_STEP), F.ceil(F.log(float(_WIDTH_STEP), seconds))
        ).cast("long")
        with_width_df = intervals.filter(F.col(seconds) > 0).withColumn(
            "_width", bin_width
        )
        self._widths = with_width_df.agg(F.collect_set("_width")).first()[0]
        first_bin = floor_div(F.unix_seconds(start), F.col("_width"))
        last_bin = floor_div(F.unix_seconds(start) + F.col(seconds), F.col("_width"))
        self._bins = with_width_df.withColumn(
            "_bin", F.explode(F.sequence(first_bin, last_bin))
        )
        self._hot = find_hot_keys(self._with_bins(like), [*keys, "_width", "_bin"])

    def join(self, df: DataFrame) -> DataFrame:
        """Inner join each row to every interval that has the same key and contains its timestamp."""
        elapsed_micros = F.unix_micros(self._time) - F.unix_micros(self._start)
        return (
            salted_join(self._with_bins(df), self._bins, self._hot, "inner", self._time)
            .filter(
                (elapsed_micros >= 0)
                & (elapsed_micros < F.col(self._seconds).cast("long") * MICROS)
            )
            .drop("_width", "_bin")
        )

    def _with_bins(self, df: DataFrame) -> DataFrame:
        exploded_df = df.withColumn(
            "_width", F.explode(F.lit(self._widths).cast("array<long>"))
        )
        return exploded_df.withColumn(
            "_bin", floor_div(F.unix_seconds(self._time), F.col("_width"))
        )


def range_summary(
    ranges: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    like: DataFrame | None = None,
) -> DataFrame:
    """Aggregate the points in each range. Ranges may overlap arbitrarily.

    ``ranges`` must be unique on the keys and the inclusive long bounds ``lo`` and ``hi``. ``points`` has the keys, a
    long ``at``, a non-null ``value`` and an int ``tie`` to break ties on ``at``. ``like`` is a proxy for ``points``
    used to plan partitioning. Each non-empty range is returned with ``points``, ``total``, ``highest`` and ``last_at``.

    Range boundaries split each key's axis into segments, and each point is aggregated once, into its segment.
    Segments roll up into a segment tree (aligned blocks of 1, 2, 4, ...); a range reads at most two blocks per level.
    """
    segments = materialize(
        _build_segments(ranges, points, keys, points if like is None else like),
        "segments",
    )
    tree_level = F.explode(F.sequence(F.lit(0), F.length(F.bin("segments")) - 1))
    blocks = (
        segments.filter(F.col("points") > 0)
        .withColumn("size", tree_level)
        .groupBy(*keys, "size", F.expr("shiftright(segment, size)").alias("block"))
        .agg(*_merge_summary_aggs())
    )

    first = F.expr("shiftright(first - 1, size) + 1")
    end = F.expr("shiftright(end, size)")
    boundary_blocks = F.array(
        F.when(first.bitwiseAND(1) == 1, first), F.when(end.bitwiseAND(1) == 1, end - 1)
    )
    range_blocks = (
        segments.groupBy(*keys, "lo", "hi", "segments")
        .agg(F.min("segment").alias("first"), F.max("segment").alias("end"))
        .withColumn("size", tree_level)
        .filter(first < end)
        .select(*keys, "lo", "hi", "size", F.explode(boundary_blocks).alias("block"))
    )
    return (
        range_blocks.join(blocks, [*keys, "size", "block"])
        .groupBy(*keys, "lo", "hi")
        .agg(*_merge_summary_aggs())
    )


def _merge_summary_aggs() -> list[Column]:
    """Return the aggregate expressions that merge partial summaries."""
    return [
        F.sum("points").alias("points"),
        F.sum("total").alias("total"),
        F.max("highest").alias("highest"),
        F.max("last_at").alias("last_at"),
    ]


def _build_segments(
    ranges: DataFrame, points: DataFrame, keys: Sequence[str], like: DataFrame
) -> DataFrame:
    """Return one row per range boundary, numbered in order, aggregating the points up to the next boundary."""
    boundaries = ranges.select(
        *keys, "lo", "hi", F.explode(F.array("lo", F.col("hi") + 1)).alias("at")
    ).withColumns(
        {"ends": F.lit(1), "is_point": F.lit(False), "tie": F.hash("lo", "hi")}
    )

    def union_with_boundaries(df: DataFrame) -> DataFrame:
        return boundaries.unionByName(
            df.withColumn("is_point", F.lit(True)), allowMissingColumns=True
        )

    combined_df = union_with_boundaries(points)
    return (
        OrderedGroups(union_with_boundaries(like), keys, ["at", "is_point", "tie"])
        .annotate(
            combined_df,
            segment=running_sum(F.col("ends")),
            segments=group_sum(F.col("ends")),
        )
        .filter(F.col("segment") > 0)
        .groupBy(*keys, "segment", "segments")
        .agg(
            F.max("lo").alias("lo"),
            F.max("hi").alias("hi"),
            F.count("value").alias("points"),
            F.sum("value").alias("total"),
            F.max("value").alias("highest"),
            F.max(F.when(F.col("value").isNotNull(), F.col("at"))).alias("last_at"),
        )
    )
