"""Burrows-Wheeler transforms (BWTs) of string collections, and BWT merging by interleave refinement.

The merge follows Holt and McMillan (2014): after pass ``h``, the rows of all shards are interleaved by their first
``h + 1`` symbols. As Egidi and Manzini (2017) observed, the pass that separates two adjacent rows gives the length of
their longest common prefix (LCP). Each pass here visits only the blocks that split in the previous pass, since no
other block can cause a split.

Symbols are byte values plus one. Zero is the string terminator. Terminators never compare equal, so matches cannot
cross string boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from motefield.llm.arrays import sizes_to_offsets, run_starts
from motefield.shipping import runs_on_executors

END = 0

_ALPHABET = 257
_SYMBOLS_PER_KEY = 5


@runs_on_executors
def transform(strings: Sequence[bytes]) -> np.ndarray:
    """Return the BWT: the symbol preceding each suffix, in suffix order. Row ``i`` is string ``i``'s terminator."""
    data = np.frombuffer(b"".join(strings), np.uint8).astype(np.uint16) + 1
    symbols = np.insert(
        data, sizes_to_offsets([len(string) for string in strings])[1:], END
    )
    result = np.empty_like(symbols)
    result[_suffix_ranks(symbols)] = np.roll(symbols, 1)
    return result


def _suffix_ranks(symbols: np.ndarray) -> np.ndarray:
    """Rank suffixes by prefix doubling, re-sorting only those that are still tied."""
    count = len(symbols)
    padded = np.pad(symbols, (0, _SYMBOLS_PER_KEY))
    keys = np.zeros(count, np.int64)
    unterminated = np.ones(count, bool)
    for offset in range(_SYMBOLS_PER_KEY):
        shifted = padded[offset : offset + count]
        keys = keys * _ALPHABET + shifted * unterminated
        unterminated &= shifted != END
    suffixes = _stable_argsort(keys)
    is_group_start = run_starts(keys[suffixes]) | ~unterminated[suffixes]
    ranks = np.empty(count, np.int64)
    rows = np.arange(count)
    depth = _SYMBOLS_PER_KEY
    while len(suffixes):
        ranks[suffixes] = np.maximum.accumulate(rows * is_group_start)
        tied = ~(is_group_start & np.append(is_group_start[1:], True))
        suffixes, rows = suffixes[tied], rows[tied]
        keys = ranks[suffixes] * count + ranks[suffixes + depth]
        order = _stable_argsort(keys)
        suffixes = suffixes[order]
        is_group_start = run_starts(keys[order])
        depth = 2 * depth
    return ranks


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort. Packs indices into spare key bits, since sorting values is several times faster."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    return np.sort(keys << index_bits | np.arange(len(keys))) & (1 << index_bits) - 1


class MergedShards:
    """BWT shards merged on their first ``depth`` symbols, without needing the original texts or suffix arrays.

    Rows are numbered consecutively across shards. ``block[row]`` is the start position, in merged order, of the rows
    that share its first ``depth`` symbols. ``common[position]`` is the LCP length with the previous position, capped
    at ``depth``.
    """

    def __init__(self, shards: Sequence[np.ndarray], depth: int):
        self.depth = depth
        self._before = np.concatenate(shards)
        starts = sizes_to_offsets([len(shard) for shard in shards])
        sorted_rows = np.concatenate(
            [
                np.argsort(shard, kind="stable") + start
                for shard, start in zip(shards, starts)
            ]
        )
        self._first = self._before[sorted_rows]
        # Last-to-first (LF) mapping: the row, in the same shard, of the suffix that is one symbol longer.
        self._longer = np.empty(len(sorted_rows), np.int32)
        self._longer[sorted_rows] = np.arange(len(sorted_rows))
        self.block = np.zeros(len(sorted_rows), np.int32)
        self.common = np.full(len(sorted_rows), depth, np.int32)
        self.common[:1] = 0
        self._refine()

    def _refine(self) -> None:
        rows = np.argsort(self._first, kind="stable")
        symbols = self._first[rows]
        rows, blocks = self._split(
            rows, np.cumsum(run_starts(symbols) | (symbols == END)), 0
        )
        for lcp_length in range(1, self.depth):
            prev_symbols = self._before.take(rows)
            order = np.argsort(prev_symbols, kind="stable")[
                len(rows) - np.count_nonzero(prev_symbols) :
            ]
            if not len(order):
                return
            lf_rows = self._longer.take(rows).take(order).astype(np.intp)
            rows, blocks = self._split(lf_rows, blocks.take(order), lcp_length)

    def _split(
        self, rows: np.ndarray, labels: np.ndarray, lcp_length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split blocks wherever the label changes, and return the affected rows and their new blocks.

        ``rows`` must list complete blocks in merged order.
        """
        old_blocks = self.block.take(rows)
        is_block_start = run_starts(old_blocks)
        subblock_starts = np.flatnonzero(is_block_start | run_starts(labels))
        is_first = is_block_start.take(subblock_starts)
        positions = (
            old_blocks.take(subblock_starts)
            + subblock_starts
            - np.maximum.accumulate(subblock_starts * is_first)
        )
        self.common[positions[~is_first]] = lcp_length
        sizes = np.diff(subblock_starts, append=len(rows))
        is_split = ~(is_first & np.append(is_first[1:], True))
        rows = rows[np.repeat(is_split, sizes)]
        blocks = np.repeat(positions[is_split].astype(np.int32), sizes[is_split])
        self.block[rows] = blocks
        return rows, blocks

    def repeated_rows(self) -> np.ndarray:
        """Return a boolean mask of the rows in intervals whose LCP length reaches ``depth``."""
        return np.append(self.common, 0)[self.block + 1] == self.depth

    def in_text_order(self, values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Reorder per-row values into text order, one per byte, by LF-mapping back from all terminators at once."""
        result = np.empty(lengths.sum(), values.dtype)
        rows = np.flatnonzero(self._first == END)
        positions = sizes_to_offsets(lengths)[1:]
        while len(rows):
            has_previous = self._before[rows] != END
            rows = self._longer[rows[has_previous]]
            positions = positions[has_previous] - 1
            result[positions] = values[rows]
        return result
