"""Skew-tolerant window functions over ordered groups of any size.

``Window.partitionBy(key)`` sorts all rows of a key in one task. This module range-partitions hot keys into slices,
evaluates a regular window on each slice, and uses one summary row per slice to carry results across slice boundaries.
Boundaries are chosen over a single ordering of all hot keys, so each key gets slices in proportion to its row count.
Without hot keys, the plan is just a regular window.
"""

from __future__ import annotations

import json
import math
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import Enum
from functools import reduce
from itertools import takewhile

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from motefield.operators.skew import (
    PIECES_PER_TASK,
    HotKeys,
    has_key_hash,
    join_null_safe,
    key_hash,
    planning_sample,
)
from motefield.session import get_hot_group_rows, get_shuffle_partitions
from motefield.workspace import cached, materialize

_SLICES_PER_HOT_KEY = 4
_CANDIDATES_PER_SLICE = 16
# When tasks are sized by row count, each gets this multiple of the maximum size of an unsliced group.
_FULL_GROUPS_PER_TASK = 4


class _FrameExtent(Enum):
    """Which rows of the group a window frame covers."""

    EARLIER = "earlier"
    LATER = "later"
    ALL = "all"


@dataclass(frozen=True)
class WindowFunction:
    """A window function that can be evaluated per slice and merged. Created by the factory functions below."""

    value: Column
    reach: _FrameExtent
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    includes_own_row: bool = True
    # Optional fast path that computes the same result from the group's ascending window spec.
    shortcut: Callable[[WindowSpec], Column] | None = None


def _add(local: Column, carried: Column) -> Column:
    return F.coalesce(local + carried, local, carried)


def _last_non_null(value: Column) -> Column:
    return F.last(value, ignorenulls=True)


def running_sum(value: Column, backwards: bool = False) -> WindowFunction:
    """Return the cumulative sum including the current row, in reverse if ``backwards``. Null until the first value."""
    return WindowFunction(
        value, _FrameExtent.LATER if backwards else _FrameExtent.EARLIER, F.sum, _add
    )


def running_max(value: Column, backwards: bool = False) -> WindowFunction:
    """Return the cumulative maximum including the current row, in reverse if ``backwards``."""
    return WindowFunction(
        value,
        _FrameExtent.LATER if backwards else _FrameExtent.EARLIER,
        F.max,
        F.greatest,
    )


def row_number() -> WindowFunction:
    """Return the 1-based row number within the group, as a long."""
    return running_sum(F.lit(1))


def group_sum(value: Column) -> WindowFunction:
    """Return the sum over the whole group."""
    return WindowFunction(value, _FrameExtent.ALL, F.sum, _add)


def group_max(value: Column) -> WindowFunction:
    """Return the maximum over the whole group."""
    return WindowFunction(value, _FrameExtent.ALL, F.max, F.greatest)


def previous_non_null(value: Column) -> WindowFunction:
    """Return the last non-null value before the current row."""
    return WindowFunction(
        value, _FrameExtent.EARLIER, _last_non_null, F.coalesce, includes_own_row=False
    )


def next_non_null(value: Column) -> WindowFunction:
    """Return the first non-null value after the current row."""
    return WindowFunction(
        value, _FrameExtent.LATER, _last_non_null, F.coalesce, includes_own_row=False
    )


def previous_row(*columns: str) -> WindowFunction:
    """Return a struct of ``columns`` from the previous row, or null for the first row of a group."""
    return _adjacent_row(columns, _FrameExtent.EARLIER, F.lag)


def next_row(*columns: str) -> WindowFunction:
    """Return a struct of ``columns`` from the next row, or null for the last row of a group."""
    return _adjacent_row(columns, _FrameExtent.LATER, F.lead)


def _adjacent_row(
    columns: Sequence[str], extent: _FrameExtent, shift: Callable[[Column], Column]
) -> WindowFunction:
    def shift_row(window: WindowSpec) -> Column:
        # Shift each column separately to avoid shuffling a second copy of the columns.
        shifted = F.struct(
            *(shift(F.col(name)).over(window).alias(name) for name in columns)
        )
        return F.when(shift(F.lit(True)).over(window), shifted)

    return WindowFunction(
        F.struct(*columns),
        extent,
        _last_non_null,
        F.coalesce,
        includes_own_row=False,
        shortcut=shift_row,
    )


def _window_spec(
    partition_by: Sequence[str],
    order: Sequence[str],
    extent: _FrameExtent,
    includes_own_row: bool,
) -> WindowSpec:
    window = Window.partitionBy(*partition_by)
    if extent is _FrameExtent.ALL:
        return window.orderBy(*order).rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    direction = F.asc if extent is _FrameExtent.EARLIER else F.desc
    return window.orderBy(*map(direction, order)).rowsBetween(
        Window.unboundedPreceding, 0 if includes_own_row else -1
    )


class OrderedGroups:
    """Evaluates window functions over rows partitioned by ``keys`` and sorted by ``order``.

    Slice boundaries are planned from a sample of ``like``, which can be the DataFrame to annotate or a cheaper upstream
    one, since boundaries do not affect the result. It must contain the keys and the leading ``order`` columns. Rows
    that tie on all of those stay in the same slice, so aggregate or drop duplicates first.

    Spark sizes tasks by compressed shuffle bytes, which is a poor estimate of the memory needed for multiple sorts.
    Pass ``fan_out``, the approximate number of annotated rows per row of ``like``, to size tasks by row count instead.
    """

    def __init__(
        self,
        like: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        fan_out: int | None = None,
    ):
        self.keys = list(keys)
        self.order = list(order)
        self._cut_by = list(takewhile(lambda name: name in like.columns, order))
        with cached(planning_sample(like.select(*keys, *self._cut_by))) as sample:
            self.hot = HotKeys.in_sample(sample, keys)
            self._cuts = self._plan_cuts(sample) if self.hot else []
            self._tasks = self._plan_tasks(sample, fan_out) if fan_out else None

    def annotate(self, rows: DataFrame, **funcs: WindowFunction) -> DataFrame:
        """Add one column per window function. Hot-key rows are read a second time to compute slice summaries."""
        if not self._cuts:
            return self._windows(rows, self.keys, funcs)
        sliced_df = self._with_slice(rows)
        partition_by = [*self.keys, "_slice"]
        partial_df = self._windows(sliced_df, partition_by, funcs)
        return (
            join_null_safe(
                partial_df,
                F.broadcast(self._carries(sliced_df, funcs)),
                partition_by,
                "left",
            )
            .withColumns(
                {
                    name: func.merge(F.col(name), F.col(f"_carry_{name}"))
                    for name, func in funcs.items()
                }
            )
            .drop("_slice", *(f"_carry_{name}" for name in funcs))
        )

    def annotate_once(self, rows: DataFrame, **funcs: WindowFunction) -> DataFrame:
        """Like :meth:`annotate`, for input that is cheaper to materialize than to recompute."""
        return self.annotate(
            materialize(rows, "ordered") if self._cuts else rows, **funcs
        )

    def _plan_tasks(self, sample: DataFrame, fan_out: int) -> int | None:
        """Return a task count that bounds the rows per task, or None if the input is small enough to leave to Spark."""
        spark = sample.sparkSession
        estimated_rows = fan_out * sample.count() / self.hot.share
        required = math.ceil(
            estimated_rows / (_FULL_GROUPS_PER_TASK * get_hot_group_rows(spark))
        )
        default = get_shuffle_partitions(spark)
        return (
            max(required, default)
            if required > min(default, spark.sparkContext.defaultParallelism)
            else None
        )

    def _windows(
        self,
        rows: DataFrame,
        partition_by: Sequence[str],
        funcs: dict[str, WindowFunction],
    ) -> DataFrame:
        partitioned_df = (
            rows.repartition(self._tasks, *partition_by) if self._tasks else rows
        )
        return partitioned_df.withColumns(
            {name: self._local(func, partition_by) for name, func in funcs.items()}
        )

    def _position(self, rows: DataFrame) -> tuple[Column, StructType]:
        """Return a struct of the key hash and sort columns that round-trips through JSON, along with its schema."""
        dtypes = dict(rows.dtypes)
        fields = [key_hash(self.keys).alias("_key")]
        fields += [
            F.unix_micros(name).alias(name) if dtypes[name] == "timestamp" else name
            for name in self._cut_by
        ]
        # Match the schema of parsed JSON exactly, so comparing with a boundary needs no cast.
        schema = rows.select(*fields).schema.toNullable()
        return F.struct(*fields).cast(schema).alias("_position"), schema

    def _plan_cuts(self, sample: DataFrame) -> list[dict]:
        """Choose boundaries that split hot-key rows into similarly sized slices, sampling a few rows per slice.

        The slice count depends on the shuffle partitions and listed hot keys, which bounds the broadcast summaries.
        """
        num_slices = PIECES_PER_TASK * get_shuffle_partitions(
            sample.sparkSession
        ) + _SLICES_PER_HOT_KEY * len(self.hot.sizes)
        num_sampled = (
            sample.count()
            if self.hot.unlisted
            else sum(self.hot.sizes.values()) * self.hot.share
        )
        num_candidates = _CANDIDATES_PER_SLICE * num_slices
        (positions_json,) = (
            sample.filter(self.hot.matches)
            .select(self._position(sample)[0])
            .sample(min(1.0, num_candidates / num_sampled), seed=1)
            .limit(2 * num_candidates)
            .agg(F.to_json(F.sort_array(F.collect_list("_position"))))
            .first()
        )
        positions = json.loads(positions_json)
        step = max(1, math.ceil(len(positions) / num_slices))
        return positions[step::step]

    def _slice_ranges(self) -> dict[int, tuple[int, int]]:
        """Map the hash of each sliced key to its first and last slice index."""
        ranges: dict[int, tuple[int, int]] = {}
        for index, boundary in enumerate(self._cuts):
            ranges[boundary["_key"]] = (
                ranges.get(boundary["_key"], (index,))[0],
                index + 1,
            )
        return ranges

    def _with_slice(self, rows: DataFrame) -> DataFrame:
        """Add ``_slice``, the number of boundaries at or before the row, by binary search. Null for unsliced keys."""
        position, schema = self._position(rows)
        sliced_df = rows.select(
            "*",
            position,
            F.when(has_key_hash(self.keys, self._slice_ranges()), 0).alias("_slice"),
        )
        for bit in reversed(range(len(self._cuts).bit_length())):
            midpoints = F.from_json(
                F.lit(json.dumps(self._cuts[2**bit - 1 :: 2 ** (bit + 1)])),
                ArrayType(schema),
            )
            in_upper_half = F.when(
                F.get(midpoints, "_slice") <= F.col("_position"), 1
            ).otherwise(0)
            sliced_df = sliced_df.withColumn(
                "_slice", 2 * F.col("_slice") + in_upper_half
            )
        return sliced_df.drop("_position")

    def _local(self, func: WindowFunction, partition_by: Sequence[str]) -> Column:
        if func.shortcut:
            return func.shortcut(Window.partitionBy(*partition_by).orderBy(*self.order))
        return func.aggregate(func.value).over(
            _window_spec(partition_by, self.order, func.reach, func.includes_own_row)
        )

    def _summary(self, func: WindowFunction) -> Column:
        if func.aggregate is not _last_non_null:
            return func.aggregate(func.value)
        boundary_agg = F.max_by if func.reach is _FrameExtent.EARLIER else F.min_by
        return boundary_agg(
            func.value, F.when(func.value.isNotNull(), F.struct(*self.order))
        )

    def _carries(
        self, sliced_df: DataFrame, funcs: dict[str, WindowFunction]
    ) -> DataFrame:
        """For each slice of a hot key, compute what the key's other slices contribute to each window function."""

        def compute_carry(name: str, extent: _FrameExtent) -> Column:
            func = funcs[name]
            if extent is _FrameExtent.ALL:
                return func.merge(
                    compute_carry(name, _FrameExtent.EARLIER),
                    compute_carry(name, _FrameExtent.LATER),
                )
            other_slices = _window_spec(
                self.keys, ["_slice"], extent, includes_own_row=False
            )
            return func.aggregate(F.col(f"_summary_{name}")).over(other_slices)

        carry_cols = [
            compute_carry(name, func.reach).alias(f"_carry_{name}")
            for name, func in funcs.items()
        ]
        return self._summaries(sliced_df, funcs).select(
            *self.keys, "_slice", *carry_cols
        )

    def _summaries(
        self, sliced_df: DataFrame, funcs: dict[str, WindowFunction]
    ) -> DataFrame:
        """Return one summary row per hot-key slice, with null where the slice contributes nothing to a function.

        Only rows with a non-null value are read, which lets Spark prune union branches that have none.
        """
        summaries = {
            f"_summary_{name}": self._summary(func) for name, func in funcs.items()
        }
        has_value = reduce(
            operator.or_, (func.value.isNotNull() for func in funcs.values())
        )
        ranges_json = json.dumps(
            [[key, *bounds] for key, bounds in self._slice_ranges().items()]
        )
        range_col = F.explode(
            F.from_json(F.lit(ranges_json), "array<array<long>>")
        ).alias("_range")
        key, first_slice, last_slice = (F.col("_range")[i] for i in range(3))
        nonempty_slice = F.col("_filled")
        window = Window.partitionBy(*self.keys).orderBy("_filled")
        gap_filled_slices = F.sequence(
            F.coalesce(F.lag(nonempty_slice).over(window) + 1, first_slice).cast("int"),
            F.when(F.lead(nonempty_slice).over(window).isNull(), last_slice)
            .otherwise(nonempty_slice)
            .cast("int"),
        )
        return (
            sliced_df.filter(has_key_hash(self.keys, self._slice_ranges()) & has_value)
            .groupBy(*self.keys, F.col("_slice").alias("_filled"))
            .agg(*(summary.alias(name) for name, summary in summaries.items()))
            .join(
                F.broadcast(
                    sliced_df.sparkSession.range(1, numPartitions=1).select(range_col)
                ),
                key == key_hash(self.keys),
            )
            .withColumn("_slice", gap_filled_slices)
            .withColumn("_slice", F.explode("_slice"))
            .withColumns(
                {
                    name: F.when(F.col("_slice") == nonempty_slice, F.col(name))
                    for name in summaries
                }
            )
        )
