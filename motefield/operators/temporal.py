"""As-of joins and time window aggregations that avoid a per-key cross join.

The cost of a range join on a hot key is the product of its two sides, and Spark recomputes a sliding frame for
every row. These operators union both sides and process them in one ordered pass instead, so they cost only a sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motefield.functions.numbers import floor_div
from motefield.operators.ordered import (
    WindowFunction,
    OrderedGroups,
    previous_non_null,
    running_max,
    running_sum,
)
from motefield.operators.skew import skew_aware_join

# A value that is added and later subtracted is summed as two integers: its units and its trillionths. Integer sums
# are exact in floating point, so the value leaves no rounding error in later sums. This holds only below 2**53,
# so values are summed separately by magnitude, each scaled to at most _MAGNITUDE_BITS bits.
_FRACTION_UNITS = 1e12
_MAGNITUDE_BITS = 24

_MAX_BROADCAST_TIMESTAMPS = 100_000


def _union_by_name(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.unionByName(right, allowMissingColumns=True)


def _scale_factor(magnitude: int) -> float:
    return 2.0 ** (magnitude * _MAGNITUDE_BITS)


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    ties: Sequence[str],
) -> DataFrame:
    """Add ``match``: a struct of the key's latest ``right`` row at or before each ``left`` row's time, or null.

    Among ``right`` rows with the same timestamp, the greatest by the ``ties`` columns is chosen. ``left`` must have
    these columns too, so that many rows with the same timestamp can be split across partitions.
    """
    payload = F.struct(*(name for name in right.columns if name not in keys))
    candidates_df = right.select(
        *keys, time_col, *ties, payload.alias("_offer"), F.lit(False).alias("_asks")
    )
    combined_df = _union_by_name(left.withColumn("_asks", F.lit(True)), candidates_df)
    groups = OrderedGroups(combined_df, keys, [time_col, "_asks", *ties])
    return (
        groups.annotate(combined_df, match=previous_non_null(F.col("_offer")))
        .filter("_asks")
        .select(*left.columns, "match")
    )


def add_next_timestamp(
    df: DataFrame, after: Column, timestamps_df: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``: the earliest time in the single-column ``timestamps_df`` strictly later than ``after``.

    The time range is split into roughly as many bins as there are timestamps. Each row is joined to its bin, which
    lists the timestamps inside it and the first one after it.
    """
    micros_df = timestamps_df.select(
        F.unix_micros(timestamps_df.columns[0]).alias("at")
    ).distinct()
    count, min_ts, max_ts = micros_df.agg(
        F.count("at"), F.min("at"), F.max("at")
    ).first()
    if not count:
        return df.withColumn(output_col, F.lit(None).cast("timestamp"))

    def get_bin(ts: Column) -> Column:
        return floor_div(
            F.least(F.greatest(ts, F.lit(min_ts)), F.lit(max_ts)) - min_ts,
            (max_ts - min_ts) // count + 1,
        )

    timeline_df = micros_df.withColumn("all", F.lit(0))
    bins_df = (
        OrderedGroups(timeline_df, ["all"], ["at"])
        .annotate(timeline_df, before=previous_non_null(F.col("at")))
        .withColumn(
            "_bin",
            F.explode(F.sequence(get_bin(F.col("before")), get_bin(F.col("at")))),
        )
        .groupBy("_bin")
        .agg(F.collect_list("at").alias("_times"))
    )
    binned_df = df.withColumn("_bin", get_bin(F.unix_micros(after)))
    if count <= _MAX_BROADCAST_TIMESTAMPS:
        joined_df = binned_df.join(F.broadcast(bins_df), "_bin", "left")
    else:
        joined_df = skew_aware_join(binned_df, bins_df, ["_bin"], salt_by=df.columns[0])
    next_ts = F.array_min(F.filter("_times", lambda ts: ts > F.unix_micros(after)))
    return joined_df.select(*df.columns, F.timestamp_micros(next_ts).alias(output_col))


def aggregate_trailing_window(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    width_micros: int,
    sums: Sequence[str],
    maxima: Sequence[str] = (),
    questions: DataFrame | None = None,
    like: DataFrame | None = None,
) -> DataFrame:
    """For each query row, aggregate the ``sums`` and ``maxima`` columns over its key's ``[time - width, time]``.

    ``questions`` holds the query rows. If omitted, every row of ``df`` is a query and must be unique by key and time.

    Time is split into blocks of one window width, so a window is the tail of one block plus the head of the next.
    Each value is copied into the next block; a forward pass over the originals computes the heads and a backward
    pass over the copies computes the tails. Nothing is subtracted, so a very large value cannot cause precision
    loss in windows that exclude it. These passes scale by adding tasks rather than by growing each task.
    """
    block_cols = {
        "_block": floor_div(F.unix_micros(time_col), width_micros),
        "_offset": F.pmod(F.unix_micros(time_col), F.lit(width_micros)),
    }
    planning_df = (df if like is None else like).withColumns(block_cols)
    groups = OrderedGroups(
        planning_df, [*keys, "_block"], ["_offset", "_role"], fan_out=2
    )

    value_role, query_role, copy_role = 0, 1, 2
    if questions is None:
        tagged_df = df.withColumn("_role", F.lit([query_role, copy_role]))
    else:
        if groups.hot:
            agg_exprs = [
                *(F.sum(name).alias(name) for name in sums),
                *(F.max(name).alias(name) for name in maxima),
            ]
            df = df.groupBy(*keys, time_col).agg(*agg_exprs)
        tagged_df = _union_by_name(
            questions.withColumn("_role", F.lit([query_role])),
            df.withColumn("_role", F.lit([value_role, copy_role])),
        )
    is_copy = F.col("_role") == copy_role
    exploded_df = (
        tagged_df.withColumns(block_cols)
        .withColumn("_role", F.explode("_role"))
        .withColumn("_block", F.col("_block") + is_copy.cast("long"))
    )

    window_funcs, totals = {}, {}
    for name, running_agg in {
        **dict.fromkeys(sums, running_sum),
        **dict.fromkeys(maxima, running_max),
    }.items():
        window_funcs[f"_head_{name}"] = head = running_agg(
            F.when(~is_copy, F.col(name))
        )
        window_funcs[f"_tail_{name}"] = running_agg(
            F.when(is_copy, F.col(name)), backwards=True
        )
        totals[name] = head.merge(F.col(f"_head_{name}"), F.col(f"_tail_{name}"))
    result_df = (
        groups.annotate(exploded_df, **window_funcs)
        .filter(F.col("_role") == query_role)
        .withColumns(totals)
    )
    return result_df.select(*tagged_df.drop("_role").columns)


def average_active_intervals(
    df: DataFrame,
    intervals_df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    like: DataFrame | None = None,
    **window_funcs: WindowFunction,
) -> DataFrame:
    """Add the mean of each of ``value_cols`` over the key's intervals that contain the row's timestamp.

    The timestamp is the first of ``order_cols``. ``intervals_df`` has the keys, the values and the inclusive bounds
    ``first`` and ``last``. Each value is added at its interval's start and subtracted at its end, and has no effect
    outside the interval however large it is. Additional ``window_funcs`` are evaluated in the same pass and see
    interval boundaries as rows of nulls.
    """
    time_col, *tiebreakers = order_cols
    start_event, query_event, end_event = -1, 0, 1
    queries_df = df.withColumn("_edge", F.lit(query_event))
    ends_df = intervals_df.select(
        *keys, F.col("last").alias(time_col), F.lit(end_event).alias("_edge")
    )
    planning_df = _union_by_name(
        queries_df if like is None else like.withColumn("_edge", F.lit(query_event)),
        ends_df,
    )
    groups = OrderedGroups(planning_df, keys, [time_col, "_edge", *tiebreakers])

    def get_magnitude(name: str) -> Column:
        return F.floor(F.log2(F.greatest(F.abs(name), F.lit(1.0))) / _MAGNITUDE_BITS)

    magnitudes_row = intervals_df.agg(
        *(F.collect_set(get_magnitude(name)) for name in value_cols)
    ).first()
    magnitudes = {
        name: {0, *observed} for name, observed in zip(value_cols, magnitudes_row)
    }
    components = {
        f"_count_{name}": F.col(name).isNotNull().cast("long") for name in value_cols
    }
    for name in value_cols:
        for magnitude in magnitudes[name]:
            scaled = F.when(
                get_magnitude(name) == magnitude, F.col(name) / _scale_factor(magnitude)
            ).otherwise(0.0)
            components[f"_units{magnitude}_{name}"] = F.rint(scaled)
            components[f"_fraction{magnitude}_{name}"] = F.rint(
                (scaled - F.rint(scaled)) * _FRACTION_UNITS
            )
    intervals_df = intervals_df.filter(F.col("first") <= F.col("last")).withColumns(
        components
    )
    if groups.hot:
        intervals_df = intervals_df.groupBy(*keys, "first", "last").agg(
            *(F.sum(name).alias(name) for name in components)
        )
    boundaries = F.array(
        F.struct(F.col("first").alias(time_col), F.lit(start_event).alias("_edge")),
        F.struct(F.col("last").alias(time_col), F.lit(end_event).alias("_edge")),
    )
    deltas_df = intervals_df.select(*keys, *components, F.inline(boundaries))

    def compute_mean(name: str) -> Column:
        def compute_contribution(magnitude: int) -> Column:
            total = (
                F.col(f"_open_units{magnitude}_{name}")
                + F.col(f"_open_fraction{magnitude}_{name}") / _FRACTION_UNITS
            )
            return F.try_divide(total, F.col(f"_open_count_{name}")) * _scale_factor(
                magnitude
            )

        return sum(map(compute_contribution, magnitudes[name])).alias(name)

    active_sums = {
        f"_open{name}": running_sum(-F.col("_edge") * F.col(name))
        for name in components
    }
    return (
        groups.annotate(
            _union_by_name(queries_df, deltas_df), **active_sums, **window_funcs
        )
        .filter(F.col("_edge") == query_event)
        .select(*df.columns, *window_funcs, *map(compute_mean, value_cols))
    )
