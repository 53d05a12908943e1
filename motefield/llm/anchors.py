"""Content-defined chunking that puts identical windows, wherever they occur, in chunks with the same anchor.

A window's anchor (minimizer) is the shorter, fixed-length substring with the minimum prefix hash (winnowing; Schleimer,
Wilkerson and Aiken, 2003). It depends only on the window's content, and consecutive windows usually share it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash

from motefield.llm.arrays import run_starts
from motefield.shipping import runs_on_executors

# Positions are packed into the low half of a 32-bit key, which limits the size of each block of text.
_POSITION_BITS = 16
MAX_WINDOW = 1 << _POSITION_BITS - 1

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@runs_on_executors
def anchored_pieces(data: bytes, window: int, anchor: int) -> Iterator[np.ndarray]:
    """Yield arrays with one column per chunk and four rows: start, end, anchor hash and anchor occurrence count.

    Every window of the text belongs to exactly one chunk, and each chunk is shorter than three window lengths.
    """
    for block_offset in range(0, len(data) - window + 1, MAX_WINDOW):
        block = data[block_offset : block_offset + MAX_WINDOW + window - 1]
        positions = _anchor_positions(block, window, anchor)
        starts = np.flatnonzero(run_starts(positions))
        digests = [
            xxhash.xxh3_64_intdigest(block[pos : pos + anchor])
            for pos in positions[starts].tolist()
        ]
        hashes = np.array(digests, np.uint64).view(np.int64)
        # Periodic text repeats the same anchor every few bytes; one chunk per occurrence would inflate the output.
        boundaries = np.flatnonzero(run_starts(hashes) | run_starts(starts // window))
        chunks = np.empty((4, len(boundaries)), np.int64)
        chunks[0], chunks[2] = starts[boundaries] + block_offset, hashes[boundaries]
        chunks[1, :-1], chunks[1, -1] = chunks[0, 1:] + (
            window - 1
        ), block_offset + len(block)
        chunks[3, :-1], chunks[3, -1] = (
            boundaries[1:] - boundaries[:-1],
            len(starts) - boundaries[-1],
        )
        yield chunks


def _anchor_positions(block: bytes, window: int, anchor: int) -> np.ndarray:
    num_positions = len(block) - anchor + 1
    prefixes = np.ndarray(num_positions, "<u8", block + bytes(8), strides=1)
    # For anchors shorter than eight bytes, the left shift discards the bytes past the end of the anchor.
    hashes = prefixes * (_MULTIPLIER << np.uint64(8 * max(0, 8 - anchor))) >> np.uint64(
        32 + _POSITION_BITS
    )
    min_keys = hashes.astype(np.uint32) << _POSITION_BITS | np.arange(
        num_positions, dtype=np.uint32
    )
    num_covered = 1
    num_candidates = window - anchor + 1
    while num_covered < num_candidates:
        step = min(num_covered, num_candidates - num_covered)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        num_covered = num_covered + step
    return min_keys.astype(np.uint16)
