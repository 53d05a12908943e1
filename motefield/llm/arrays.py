"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from motefield.shipping import runs_on_executors

_VALUES_PER_BATCH = 64


@runs_on_executors
def each_value(column: pa.Array) -> Iterator:
    """Yield a column's values as Python objects, converting in batches to avoid a full copy in memory."""
    for start in range(0, len(column), _VALUES_PER_BATCH):
        yield from column.slice(start, _VALUES_PER_BATCH).to_pylist()


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def sizes_to_offsets(sizes) -> np.ndarray:
    """Return the start offsets of consecutive items with the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into a single array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def merge_spans(spans) -> list[tuple[int, int]]:
    """Sort half-open spans and merge those that overlap or are adjacent."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def outside_spans(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    """Return ``data`` with the given spans removed. The spans must be sorted and disjoint."""
    boundaries = [0, *(offset for span in spans for offset in span), len(data)]
    return b"".join(
        data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
