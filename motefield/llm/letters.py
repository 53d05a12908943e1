"""Convert texts to arrays of lowercase letter code points, chunked to fit in the CPU cache."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from motefield.llm.arrays import sizes_to_offsets
from motefield.shipping import runs_on_executors

GAP = 0

_CHUNK_CHARS = 1 << 16
_CODE_POINTS = 0x110000
_UNSEEN = np.uint32(0xFFFFFFFF)
_SPACE = re.compile(r"\s")


@runs_on_executors
@dataclass(frozen=True)
class LetterChunk:
    """A batch of text segments. Segment ``i`` is ``codes[offsets[i]:offsets[i + 1]]`` and comes from text ``rows[i]``.

    Letters and combining marks keep their code points. All other characters map to :data:`GAP`, which also pads both
    ends of each segment.
    """

    rows: np.ndarray
    offsets: np.ndarray
    codes: np.ndarray


def letter_chunks(texts: Iterable[bytes]) -> Iterator[LetterChunk]:
    """Yield chunks of the UTF-8 texts in input order. Long texts are split on whitespace to keep words intact."""
    code_cache = np.full(_CODE_POINTS, _UNSEEN)
    row_indices, segments, size = [], [], 0
    for row_index, data in enumerate(texts):
        for segment in _split_text(data.decode(errors="replace").lower()):
            row_indices.append(row_index)
            segments.append(f" {segment} ")
            size += len(segment) + 2
            if size >= _CHUNK_CHARS:
                yield _build_chunk(row_indices, segments, code_cache)
                row_indices, segments, size = [], [], 0
    if row_indices:
        yield _build_chunk(row_indices, segments, code_cache)


def _split_text(text: str) -> Iterator[str]:
    start = 0
    while space := _SPACE.search(text, start + _CHUNK_CHARS):
        yield text[start : space.start()]
        start = space.end()
    yield text[start:]


def _build_chunk(
    row_indices: list[int], segments: list[str], code_cache: np.ndarray
) -> LetterChunk:
    code_points = np.frombuffer("".join(segments).encode("utf-32-le"), "<u4")
    codes = code_cache.take(code_points)
    if codes.max() == _UNSEEN:
        for code_point in np.unique(code_points[codes == _UNSEEN]).tolist():
            code_cache[code_point] = (
                code_point if unicodedata.category(chr(code_point))[0] in "LM" else GAP
            )
        codes = code_cache.take(code_points)
    return LetterChunk(
        np.array(row_indices),
        sizes_to_offsets([len(segment) for segment in segments]),
        codes,
    )
