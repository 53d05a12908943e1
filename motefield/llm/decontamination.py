"""Detect and remove benchmark contamination in training documents.

The benchmark's words are compiled into a suffix automaton, and each document is scanned against it map-side.
A benchmark too large for one automaton is processed in blocks: the matches for every block except the last are
materialized, then merged in during the final block's scan.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motefield.llm.arrays import each_value, merge_spans, outside_spans
from motefield.llm.automaton import SuffixAutomaton
from motefield.llm.frames import (
    pack_columns,
    stored,
    materialize_with_metrics,
    unpack_columns,
    to_utf8,
)
from motefield.operators.skew import skew_aware_join
from motefield.shipping import runs_on_executors

# Translation table that lowercases A-Z and maps non-alphanumeric ASCII characters to spaces.
_NORMALISE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
_WORD = re.compile(rb"[^ ]+")
_WINDOWS_PER_PASSAGE = 1000
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_MATCH_SCHEMA = f"n_words long, n_hit long, longest_match long, spans {_SPANS_TYPE}, items array<string>"
_ARROW_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "longest_match": pa.int64(),
        "spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
        "items": pa.list_(pa.string()),
        "cut_text": pa.binary(),
    }
)


@dataclass(frozen=True)
class ContaminationRule:
    """Matches of ``window`` words are removed; a document is contaminated if at least ``percent``% of its words match.

    ``block_words`` is the approximate number of benchmark words per automaton, which limits the data sent to each task.
    """

    window: int = 13
    percent: float = 5
    block_words: int = 400_000

    def __post_init__(self):
        if self.window < 1 or self.block_words < 1:
            raise ValueError("window and block_words must be positive")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    text_column: str = "text",
) -> DataFrame:
    """Match each document against a benchmark with ``item_id`` and ``text`` columns.

    Adds ``n_words``, ``n_hit`` (words covered by a matching window), ``longest_match`` (capped at the window size),
    ``spans`` (matched word ranges), ``items`` (sorted ids of the matched items), ``contaminated``, and ``clean_text``
    (the text with the spans removed).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased; null text has no words. An
    item shorter than the window must match in full, and an item with no words never matches. Item ids are deduplicated,
    and an item with a null id still matches but is omitted from ``items``. Each document row is evaluated independently.
    """
    passages, num_blocks = _build_passages(benchmark, rule)
    automata = (
        _build_automaton(passages.filter(F.col("block") == block), rule.window)
        for block in range(num_blocks)
    )
    packed = pack_columns(docs, data=to_utf8(text_column))
    prior_matches = [
        _matches_by_text(packed, next(automata)) for _ in range(num_blocks - 1)
    ]
    if prior_matches:
        by_digest = (
            reduce(DataFrame.union, prior_matches)
            .groupBy("digest")
            .agg(F.collect_list("matches").alias("earlier"))
        )
        keyed = packed.withColumns({"digest": F.sha2("data", 256), "salt": F.lit(0)})
        packed = skew_aware_join(keyed, by_digest, ["digest"], salt_by="salt")
    scanned = packed.select(
        "row",
        _scan(next(automata), F.col("earlier") if prior_matches else F.lit(None)).alias(
            "found"
        ),
    )
    n_hit = F.col("n_hit")
    annotated = scanned.select("row", "found.*").withColumns(
        {
            "longest_match": F.least("longest_match", F.lit(rule.window)),
            "contaminated": (n_hit > 0)
            & (100 * n_hit >= rule.percent * F.col("n_words")),
            "clean_text": F.coalesce(
                F.col("cut_text").cast("string"), f"row.{text_column}"
            ),
        }
    )
    return unpack_columns(
        annotated,
        "n_words",
        "n_hit",
        "longest_match",
        "spans",
        "items",
        "contaminated",
        "clean_text",
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    text_column: str = "text",
    length: str | None = None,
) -> DataFrame:
    """Drop contaminated documents and remove matched spans from the rest, preserving all columns.

    ``length`` optionally names a character count column, which is recomputed for rows whose text changed.
    """
    annotated = find_contamination(
        pack_columns(docs), benchmark, rule, f"row.{text_column}"
    )
    clean_row = F.col("row").withField(text_column, F.col("clean_text"))
    if length:
        clean_row = clean_row.withField(
            length, F.length("clean_text").cast(docs.schema[length].dataType)
        )
    output_rows = F.when(
        ~F.col("contaminated"),
        F.array(F.when(F.col("n_hit") > 0, clean_row).otherwise(F.col("row"))),
    )
    # Use explode instead of a filter: predicate pushdown would evaluate the scan UDF twice.
    return unpack_columns(annotated.select(F.explode(output_rows).alias("row")))


def _build_passages(
    benchmark: DataFrame, rule: ContaminationRule
) -> tuple[DataFrame, int]:
    """Split items into normalised, overlapping passages, and return them with a ``block`` id, plus the block count."""

    @F.arrow_udf("array<array<binary>>")
    def split_passages(texts: pa.Array) -> pa.Array:
        splits = [
            list(_split_with_overlap(data.translate(_NORMALISE).split(), rule.window))
            for data in each_value(texts)
        ]
        return pa.array(splits, pa.list_(pa.list_(pa.binary())))

    words = F.explode(split_passages(to_utf8("text"))).alias("words")
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), words)
    passages, metrics = materialize_with_metrics(
        items.distinct(), "benchmark", words=F.sum(F.size("words"))
    )
    num_blocks = max(1, math.ceil((metrics["words"] or 0) / rule.block_words))
    return (
        passages.withColumn(
            "block", F.pmod(F.xxhash64("item", "words"), F.lit(num_blocks))
        ),
        num_blocks,
    )


@runs_on_executors
def _split_with_overlap(words: list[bytes], window: int) -> Iterator[list[bytes]]:
    num_windows = max(len(words) - window + 1, 1) if words else 0
    for start in range(0, num_windows, _WINDOWS_PER_PASSAGE):
        yield words[start : start + _WINDOWS_PER_PASSAGE + window - 1]


def _build_automaton(block: DataFrame, window: int) -> SuffixAutomaton:
    return SuffixAutomaton(
        [
            (row["item"], [bytes(word) for word in row["words"]])
            for row in block.collect()
        ],
        window,
    )


def _matches_by_text(docs: DataFrame, automaton: SuffixAutomaton) -> DataFrame:
    matches = _scan(automaton, F.lit(None)).dropFields("cut_text")
    scanned = docs.select(F.sha2("data", 256).alias("digest"), matches.alias("matches"))
    return stored(scanned.distinct(), "benchmark-matches")


def _scan(automaton: SuffixAutomaton, prior_matches: Column) -> Column:
    @F.arrow_udf(f"{_MATCH_SCHEMA}, cut_text binary")
    def scan_batch(texts: pa.Array, prior_batch: pa.Array) -> pa.Array:
        pairs = zip(each_value(texts), each_value(prior_batch))
        return pa.array(
            [_match_document(automaton, data, prior or []) for data, prior in pairs],
            _ARROW_RESULT_TYPE,
        )

    return scan_batch("data", prior_matches.cast(f"array<struct<{_MATCH_SCHEMA}>>"))


def _match_document(
    automaton: SuffixAutomaton, data: bytes, prior_matches: list[dict]
) -> tuple:
    normalised = data.translate(_NORMALISE)
    words = normalised.split()
    spans, items, longest = automaton.scan(words)
    for matches in prior_matches:
        spans += [(span["start"], span["end"]) for span in matches["spans"]]
        items.update(matches["items"])
        longest = max(longest, matches["longest_match"])
    spans, clean_text = merge_spans(spans), None
    if spans:
        word_offsets = [word.span() for word in _WORD.finditer(normalised)]
        clean_text = outside_spans(
            data,
            [
                (word_offsets[start][0], word_offsets[end - 1][1])
                for start, end in spans
            ],
        )
    return (
        len(words),
        sum(end - start for start, end in spans),
        longest,
        spans,
        sorted(items - {None}),
        clean_text,
    )
