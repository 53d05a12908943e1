"""Douglas-Peucker simplification of time series, using vertical distance as the error.

Segments between retained points are independent. A segment that fits in one task is simplified in memory, and a
larger one is split until its parts fit.

Spiky data makes the recursion hundreds of levels deep, too deep for one pass over the data per level. Large segments
are therefore divided into chunks, and a single task traces the recursion over the chunks' bounding boxes. That task
only loads the points of chunks that may contain a split point, and never more than it can hold.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motefield.functions.numbers import floor_div
from motefield.operators.hulls import HullTree
from motefield.operators.ordered import OrderedGroups, group_sum, row_number
from motefield.operators.skew import join_null_safe, skew_aware_join, split_by_size
from motefield.session import get_task_group_rows
from motefield.shipping import runs_on_executors
from motefield.workspace import materialize

# Errors are compared in millionths so that floating-point noise does not affect ties.
_ERROR_UNITS = 1e6
# Chunks are sized so that this many fit in one task, unless that would produce too many bounding boxes.
_CHUNKS_PER_TASK = 8192
# Large segments are split into parts this many times smaller than the task limit, to increase parallelism.
_HEADROOM = 8
# A segment that still exceeds this many points after this many levels splits too unevenly to scan once per level.
_SCANNED_POINTS = 512
_SCANNED_LEVELS = 100


def simplify(
    points: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    tolerance: float,
) -> DataFrame:
    """Return the points needed to approximate each key's series within ``tolerance``; ties go to the earliest point.

    Points must be unique by key and time, with non-null values. ``skipped`` counts those dropped after each output row.
    """
    threshold = round(tolerance * _ERROR_UNITS)
    segment_keys = [*keys, "stretch"]
    pending_df = points.select(
        *keys,
        F.lit(0).cast("long").alias("stretch"),
        F.unix_micros(time_col).alias("t"),
        F.col(value_col).alias("v"),
        F.lit(False).alias("borrowed"),
    )
    simplified_dfs = []
    while True:
        small_df, large_df = split_by_size(pending_df, segment_keys)
        simplified_dfs.append(_simplify_in_memory(small_df, segment_keys, threshold))
        if large_df is None:
            break
        max_errors = materialize(_max_error_points(large_df, segment_keys), "simplify")
        simplified_dfs.append(
            _segment_endpoints(
                max_errors.where(F.col("error") <= threshold), segment_keys
            )
        )
        chunks = materialize(_chunk_points(large_df, segment_keys), "simplify")
        chunks_to_split = skew_aware_join(
            chunks,
            max_errors.where(F.col("error") > threshold),
            segment_keys,
            "inner",
            salt_by="from_t",
        )
        pending_df = materialize(
            _split(_with_split_points(chunks_to_split, segment_keys, threshold), keys),
            "simplify",
        )
    retained_df = reduce(DataFrame.unionByName, simplified_dfs).where(
        ~F.col("borrowed")
    )
    return retained_df.select(
        *keys,
        F.timestamp_micros("t").alias(time_col),
        F.col("v").alias(value_col),
        "skipped",
    )


def _max_error_points(points: DataFrame, segment_keys: Sequence[str]) -> DataFrame:
    """Return each segment's ``size``, ``first`` and ``last`` points, and maximum ``error`` with its point ``worst``."""
    point = F.struct("t", "v", "borrowed")
    endpoints = points.groupBy(*segment_keys).agg(
        F.min(point).alias("first"), F.max(point).alias("last")
    )
    first, last = F.col("first"), F.col("last")
    interpolated = first["v"] + (last["v"] - first["v"]) * (
        (F.col("t") - first["t"]) / (last["t"] - first["t"])
    )
    error = F.floor(F.abs(F.col("v") - interpolated) * _ERROR_UNITS + 0.5)
    return (
        skew_aware_join(points, endpoints, segment_keys, "inner", salt_by="t")
        .groupBy(*segment_keys, "first", "last")
        .agg(
            F.count("*").alias("size"),
            F.min(F.struct((-error).alias("rank"), "t", "v")).alias("worst"),
        )
        .withColumn("error", -F.col("worst.rank"))
    )


def _segment_endpoints(max_errors: DataFrame, segment_keys: Sequence[str]) -> DataFrame:
    first = F.col("first").withField("skipped", F.col("size") - 2)
    last = F.col("last").withField("skipped", F.lit(0).cast("long"))
    return max_errors.select(*segment_keys, F.inline(F.array(first, last)))


def _chunk_points(points: DataFrame, segment_keys: Sequence[str]) -> DataFrame:
    """Chunk consecutive ``points``, adding a bounding box and two ``extremes``. A segment's boxes fit in one task."""
    max_points = get_task_group_rows(points.sparkSession)
    chunk_size = F.greatest(
        F.ceil(F.col("size") * _HEADROOM / max_points),
        F.lit(max_points // _CHUNKS_PER_TASK),
    )
    min_point, max_point = (
        F.min_by(F.struct("t", "v"), F.struct(sign * F.col("v"), "t"))
        for sign in (1, -1)
    )
    return (
        OrderedGroups(points, segment_keys, ["t"])
        .annotate(points, place=row_number(), size=group_sum(F.lit(1)))
        .groupBy(*segment_keys, floor_div(F.col("place"), chunk_size).alias("chunk"))
        .agg(
            F.min("t").alias("from_t"),
            F.max("t").alias("to_t"),
            F.min("v").alias("low"),
            F.max("v").alias("high"),
            F.sort_array(F.array(min_point, max_point)).alias("extremes"),
            F.sort_array(F.collect_list(F.struct("t", "v", "borrowed"))).alias(
                "points"
            ),
        )
    )


def _with_split_points(
    chunks: DataFrame, segment_keys: Sequence[str], threshold: int
) -> DataFrame:
    """Add ``starts``, the start times of the new segments that overlap each chunk.

    Retraces the recursion, loading the chunks marked ``wanted`` by the previous pass, until none is ``missing``.
    """
    chunk_keys = [*segment_keys, "chunk"]
    max_points = get_task_group_rows(chunks.sparkSession)
    schema = f"{chunks.select(*chunk_keys).schema.toDDL()}, starts ARRAY<BIGINT>, wanted BOOLEAN, missing BOOLEAN"

    def trace_segment(boxes: pd.DataFrame) -> pd.DataFrame:
        boxes = boxes.sort_values("chunk", ignore_index=True)
        starts, visited = _trace_splits(boxes, threshold, max_points)
        return boxes[chunk_keys].assign(
            starts=starts, wanted=visited, missing=visited & ~boxes["wanted"]
        )

    point_cols = {
        axis: F.when(F.col("wanted"), F.col("points")[axis]).otherwise(
            F.col("extremes")[axis]
        )
        for axis in "tv"
    }
    flagged_chunks = chunks.withColumn("wanted", F.lit(False))
    while True:
        boxes = flagged_chunks.withColumns(
            {**point_cols, "points": F.size("points")}
        ).drop("extremes")
        traced_df = materialize(
            boxes.groupBy(*segment_keys).applyInPandas(trace_segment, schema),
            "simplify",
        )
        flagged_chunks = join_null_safe(chunks, traced_df, chunk_keys)
        if traced_df.where("missing").isEmpty():
            return flagged_chunks


def _split(chunks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Assign points to new segments. A split point starts one segment, and a ``borrowed`` copy ends the previous."""
    t = F.col("t")
    end = F.get("starts", F.col("part") + 1)
    return (
        chunks.select(
            *keys, "points", "starts", F.posexplode("starts").alias("part", "stretch")
        )
        .select(*keys, "stretch", end.alias("end"), F.inline("points"))
        .where(t.between(F.col("stretch"), F.coalesce("end", t)))
        .select(
            *keys,
            "stretch",
            "t",
            "v",
            (F.col("borrowed") | t.eqNullSafe(F.col("end"))).alias("borrowed"),
        )
    )


def _simplify_in_memory(
    points: DataFrame, segment_keys: Sequence[str], threshold: int
) -> DataFrame:
    @F.arrow_udf("array<long>")
    def count_skipped_udf(times: pa.Array, values: pa.Array) -> pa.Array:
        offsets = times.offsets.to_numpy() - times.offsets[0].as_py()
        skipped = _count_skipped(
            times.flatten().to_numpy(), values.flatten().to_numpy(), offsets, threshold
        )
        return pa.ListArray.from_arrays(offsets, skipped)

    return (
        points.groupBy(*segment_keys)
        .agg(
            F.sort_array(F.collect_list(F.struct("t", "v", "borrowed"))).alias("point")
        )
        .withColumn("skipped", count_skipped_udf("point.t", "point.v"))
        .select(*segment_keys, F.inline(F.arrays_zip("point", "skipped")))
        .where(F.col("skipped") >= 0)
        .select(*segment_keys, "point.*", "skipped")
    )


class _Point(NamedTuple):
    """A (time, value) pair of scalars or arrays."""

    t: np.ndarray
    v: np.ndarray


@runs_on_executors
def _error(point: _Point, first: _Point, last: _Point) -> np.ndarray:
    interpolated = first.v + (last.v - first.v) * (
        (point.t - first.t) / (last.t - first.t)
    )
    return np.floor(np.abs(point.v - interpolated) * _ERROR_UNITS + 0.5)


def _count_skipped(
    t: np.ndarray, v: np.ndarray, offsets: np.ndarray, threshold: int
) -> np.ndarray:
    """For concatenated series, return the number of points dropped after each retained point, or -1 for a dropped one.

    All unfinished segments of all series are processed together, one recursion level per pass.
    """
    left, right = offsets[:-1].astype(np.int64), offsets[1:].astype(np.int64) - 1
    keep_mask = np.zeros(len(t), dtype=bool)
    keep_mask[left] = keep_mask[right] = True
    for level in count():
        if level == _SCANNED_LEVELS:
            left, right = _split_by_hulls(t, v, left, right, threshold, keep_mask)
        if not (has_interior := right - left > 1).any():
            break
        left, right = left[has_interior], right[has_interior]
        sizes = right - left - 1
        starts = np.cumsum(sizes) - sizes
        interior_idx = np.arange(sizes.sum()) + np.repeat(left + 1 - starts, sizes)
        endpoints = (
            _Point(np.repeat(t[idx], sizes), np.repeat(v[idx], sizes))
            for idx in (left, right)
        )
        error = _error(_Point(t[interior_idx], v[interior_idx]), *endpoints)
        max_error = np.maximum.reduceat(error, starts)
        split_idx = np.minimum.reduceat(
            np.where(error == np.repeat(max_error, sizes), interior_idx, len(t)), starts
        )
        to_split = max_error > threshold
        keep_mask[split_idx[to_split]] = True
        left, right = np.concatenate(
            [left[to_split], split_idx[to_split]]
        ), np.concatenate([split_idx[to_split], right[to_split]])
    retained_idx = np.flatnonzero(keep_mask)
    skipped = np.full(len(t), -1, dtype=np.int64)
    skipped[retained_idx] = np.diff(retained_idx, append=len(t)) - 1
    return skipped


def _split_by_hulls(
    t: np.ndarray,
    v: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    threshold: int,
    keep_mask: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Split long segments using convex hulls, marking splits in ``keep_mask``. Return the remaining short segments."""
    is_long = right - left > _SCANNED_POINTS
    short_segments = list(zip(left[~is_long], right[~is_long]))
    for start, end in zip(left[is_long].tolist(), right[is_long].tolist()):
        hull_tree = HullTree(
            t[start : end + 1].tolist(), v[start : end + 1].tolist(), _ERROR_UNITS
        )
        stack = [(0, end - start)]
        while stack:
            first, last = stack.pop()
            if last - first <= _SCANNED_POINTS:
                short_segments.append((start + first, start + last))
                continue
            error, split_idx = hull_tree.farthest(first, last)
            if error > threshold:
                keep_mask[start + split_idx] = True
                stack += [(first, split_idx), (split_idx, last)]
    return tuple(np.array(short_segments, np.int64).reshape(-1, 2).T)


def _trace_splits(
    boxes: pd.DataFrame, threshold: int, max_points: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Trace a segment's recursion from its maximum-error point. Return each chunk's segment starts and a visited mask.

    Chunks whose points were not loaded are approximated by their extremes. Splits based on that approximation are not
    applied, but tracing them speculatively identifies which other chunks to load.
    """
    chunks = {name: column.to_numpy() for name, column in boxes.items()}
    first, farthest, last = (
        _Point(chunks[name][0]["t"], chunks[name][0]["v"])
        for name in ("first", "worst", "last")
    )
    split_times, visited = [first.t, farthest.t], np.zeros(len(boxes), dtype=bool)
    stack = [(farthest, last, True), (first, farthest, True)]
    while stack:
        first, last, is_exact = stack.pop()
        span = slice(*np.searchsorted(chunks["to_t"], [first.t, last.t]) + [0, 1])
        if chunks["points"][span].sum() <= max_points / _HEADROOM:
            continue
        farthest, scanned_chunks = _max_error_in_chunks(
            chunks, span, first, last, threshold
        )
        if (
            chunks["points"][np.union1d(np.flatnonzero(visited), scanned_chunks)].sum()
            > max_points
        ):
            break
        visited[scanned_chunks] = True
        is_exact = is_exact and chunks["wanted"][scanned_chunks].all()
        if farthest:
            split_times += [farthest.t] if is_exact else []
            stack += [(farthest, last, is_exact), (first, farthest, is_exact)]
    split_times = np.sort(split_times)
    bounds = zip(
        np.searchsorted(split_times, chunks["from_t"]),
        np.searchsorted(split_times, chunks["to_t"], side="right"),
    )
    return [split_times[max(0, start - 1) : stop] for start, stop in bounds], visited


def _max_error_in_chunks(
    chunks: dict[str, np.ndarray],
    span: slice,
    first: _Point,
    last: _Point,
    threshold: int,
) -> tuple[_Point | None, np.ndarray]:
    """Return the maximum-error point above ``threshold``, if any, and the indices of the chunks scanned.

    Uses branch and bound: a chunk's error is at most the largest error at its bounding box corners, so chunks are
    scanned in descending order of that bound until none can improve the result.
    """
    corners = (
        _Point(chunks[t][span], chunks[v][span])
        for t in ("from_t", "to_t")
        for v in ("low", "high")
    )
    upper_bounds = np.maximum.reduce(
        [_error(corner, first, last) for corner in corners]
    )
    farthest = None
    best_score = (threshold, np.inf)
    scanned_chunks = []
    while True:
        chunk_idx = span.start + upper_bounds.argmax()
        if (upper_bounds.max(), -chunks["from_t"][chunk_idx]) <= best_score:
            return farthest, np.array(scanned_chunks, dtype=int)
        scanned_chunks.append(chunk_idx)
        upper_bounds[chunk_idx - span.start] = -1
        t, v = chunks["t"][chunk_idx], chunks["v"][chunk_idx]
        errors = np.where(
            (t > first.t) & (t < last.t), _error(_Point(t, v), first, last), -1
        )
        max_idx = errors.argmax()
        if (errors[max_idx], -t[max_idx]) > best_score:
            farthest = _Point(t[max_idx], v[max_idx])
            best_score = (errors[max_idx], -t[max_idx])
