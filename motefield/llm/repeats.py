"""Exact substring deduplication across a corpus, using merged Burrows-Wheeler transforms (BWTs).

A BWT of the whole corpus would not fit in one task, and refining it across tasks would shuffle every byte once per
pass. Instead, the suffixes are first partitioned so that identical windows always stay together:

1. Split texts into pieces by anchor. Drop pieces whose anchor occurs only once, since they cannot contain a repeat.
2. Count and deduplicate the pieces. All pieces with the same anchor go to one bucket, distributed across its shards.
3. Compute each shard's BWT independently. Only the BWTs are shuffled further, not the texts or suffix arrays.
4. Merge each bucket's BWTs. The repeats are the intervals whose common prefix covers a full window.

A hot anchor, one with more text than the bucket size limit, is processed recursively with longer anchors. Once anchors
reach the window length, each has a single distinct piece, so bucket size does not grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motefield.llm.anchors import MAX_WINDOW, anchored_pieces
from motefield.llm.arrays import (
    each_value,
    merge_spans,
    sizes_to_offsets,
    outside_spans,
)
from motefield.llm.bwt import MergedShards, transform
from motefield.llm.frames import stored, materialize_with_metrics, to_utf8
from motefield.operators.skew import skew_aware_join
from motefield.session import get_shuffle_partitions
from motefield.shipping import runs_on_executors

# Composite key of a string: a hash of its document id or anchor, and a hash of its content.
_KEY_COLUMNS = ["owner", "digest"]
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_ARROW_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_TEXTS_PER_BATCH = 512


@runs_on_executors
@dataclass(frozen=True)
class RepeatSearchConfig:
    """``window`` is the minimum repeat length in bytes. The other settings affect partitioning, never the result."""

    window: int = 200
    anchor: int = 64
    bucket_bytes: int = 1 << 20
    shards: int = 4

    def __post_init__(self):
        if not 1 <= self.anchor <= self.window <= MAX_WINDOW:
            raise ValueError(f"need 1 <= anchor <= window <= {MAX_WINDOW}")


def remove_repeats(
    docs: DataFrame,
    config: RepeatSearchConfig = RepeatSearchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every byte covered by a window that also occurs elsewhere, in the same document or another one.

    Returns one row per input row: the id, ``n_bytes``, the maximal removed ``spans`` as half-open UTF-8 offsets, and
    the ``kept`` bytes, which may end mid-character. All occurrences are removed, so duplicate rows lose all their text.
    Null text is treated as empty, text shorter than the window is kept, and a null id is treated as a regular id.
    """
    strings = docs.select(
        F.col(id_column).alias("id"),
        F.xxhash64(id_column).alias("owner"),
        to_utf8(text_column).alias("data"),
    ).withColumns({"digest": F.xxhash64("data"), "copies": F.lit(1).cast("long")})

    @F.arrow_udf(f"n_bytes long, spans {_SPANS_TYPE}, kept binary")
    def remove_spans(data: pa.Array, repeated_spans: pa.Array) -> pa.Array:
        spans = [
            merge_spans((span["start"], span["end"]) for span in row or ())
            for row in each_value(repeated_spans)
        ]
        kept_bytes = pa.array(
            map(outside_spans, each_value(data), spans), pa.binary(), size=len(data)
        )
        sizes = pa.array([len(value) for value in each_value(data)], pa.int64())
        return pa.StructArray.from_arrays(
            [sizes, pa.array(spans, _ARROW_SPANS_TYPE), kept_bytes],
            ["n_bytes", "spans", "kept"],
        )

    return (
        strings.join(_find_repeated_spans(strings, config), _KEY_COLUMNS, "left")
        .select(
            F.col("id").alias(id_column), remove_spans("data", "spans").alias("cut")
        )
        .select(id_column, "cut.*")
    )


def _find_repeated_spans(strings: DataFrame, config: RepeatSearchConfig) -> DataFrame:
    """For each string containing a repeat, return the ``spans`` that cover its repeated windows. Spans may overlap."""
    candidates = stored(_find_candidate_pieces(strings, config), "cuts")
    pieces = stored(
        candidates.groupBy("anchor", "piece", "data").agg(
            F.sum("copies").alias("copies")
        ),
        "pieces",
    )
    piece_spans = stored(_spans_in_pieces(pieces, config), "piece-spans")
    matched = skew_aware_join(
        candidates.drop("data", "copies"),
        piece_spans,
        ["anchor", "piece"],
        "inner",
        salt_by="owner",
    )
    absolute_span = _span(F.col("at") + F.col("start"), F.col("at") + F.col("end"))
    spans = (
        matched.select(*_KEY_COLUMNS, "at", F.inline("spans"))
        .groupBy(*_KEY_COLUMNS)
        .agg(F.collect_set(absolute_span).alias("spans"))
    )
    return stored(spans, "spans")


def _span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _find_candidate_pieces(strings: DataFrame, config: RepeatSearchConfig) -> DataFrame:
    """Return the pieces whose anchor occurs more than once, each with its source string's key and its offset."""

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_anchor_batch(batch, config) for batch in batches)

    anchor_schema = (
        "owner long, digest long, start int, end int, anchor long, occurrences long"
    )
    anchors = stored(
        strings.select(*_KEY_COLUMNS, "data", "copies").mapInArrow(
            find_anchors, anchor_schema
        ),
        "anchors",
    )
    anchor_counts = anchors.groupBy("anchor").agg(
        F.sum("occurrences").alias("occurrences")
    )
    shared_anchors = stored(
        anchor_counts.filter(F.col("occurrences") > 1).select("anchor"),
        "shared-anchors",
    )
    candidate_ranges = (
        skew_aware_join(
            anchors, shared_anchors, ["anchor"], "left_semi", salt_by="owner"
        )
        .groupBy(*_KEY_COLUMNS)
        .agg(F.collect_set(F.struct("start", "end", "anchor")).alias("wanted"))
    )
    return (
        strings.select(*_KEY_COLUMNS, "data", "copies")
        .join(stored(candidate_ranges, "wanted-pieces"), _KEY_COLUMNS)
        .mapInArrow(
            _cut_pieces,
            "owner long, digest long, copies long, at int, anchor long, data binary",
        )
        .withColumn("piece", F.xxhash64("data"))
    )


def _anchor_batch(batch: pa.RecordBatch, config: RepeatSearchConfig) -> pa.RecordBatch:
    rows, chunks = [0], [np.empty((4, 0), np.int64)]
    for row, data in enumerate(each_value(batch["data"])):
        for chunk in anchored_pieces(data, config.window, config.anchor):
            rows.append(row)
            chunks.append(chunk)
    source_rows = np.repeat(rows, [chunk.shape[1] for chunk in chunks])
    start, end, anchor, occurrences = np.concatenate(chunks, axis=1)
    return pa.record_batch(
        {
            **{name: batch[name].take(source_rows) for name in _KEY_COLUMNS},
            "start": start.astype(np.int32),
            "end": end.astype(np.int32),
            "anchor": anchor,
            "occurrences": occurrences * batch["copies"].to_numpy()[source_rows],
        }
    )


def _cut_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for input_batch in batches:
        for offset in range(0, len(input_batch), _TEXTS_PER_BATCH):
            batch = input_batch.slice(offset, _TEXTS_PER_BATCH)
            texts = batch["data"].to_pylist()
            source_rows = np.repeat(
                np.arange(len(batch)), batch["wanted"].value_lengths()
            )
            starts, ends, anchors = batch["wanted"].flatten().flatten()
            ranges = zip(
                source_rows.tolist(),
                starts.to_numpy().tolist(),
                ends.to_numpy().tolist(),
            )
            data = pa.array(
                [texts[row][start:end] for row, start, end in ranges], pa.binary()
            )
            source_columns = {
                name: batch[name].take(source_rows)
                for name in (*_KEY_COLUMNS, "copies")
            }
            yield pa.record_batch(
                {**source_columns, "at": starts, "anchor": anchors, "data": data}
            )


def _spans_in_pieces(pieces: DataFrame, config: RepeatSearchConfig) -> DataFrame:
    """Return ``anchor``, ``piece`` and ``spans`` for each distinct piece that contains a repeat."""
    is_hot = (F.col("bytes") > config.bucket_bytes) & F.lit(
        config.anchor < config.window
    )
    unresolved_anchors, metrics = materialize_with_metrics(
        pieces.groupBy("anchor")
        .agg(F.sum(F.length("data")).alias("bytes"), F.min("copies").alias("fewest"))
        .filter(F.col("fewest") == 1),
        "undecided-anchors",
        bytes=F.sum(F.when(~is_hot, F.col("bytes"))),
        crowded=F.count_if(is_hot),
    )

    def filter_by_anchor(condition: Column) -> DataFrame:
        return skew_aware_join(
            pieces,
            unresolved_anchors.filter(condition).select("anchor"),
            ["anchor"],
            "left_semi",
            salt_by="piece",
        )

    duplicate_pieces = pieces.filter(F.col("copies") > 1)
    full_spans = duplicate_pieces.select(
        "anchor", "piece", F.array(_span(F.lit(0), F.length("data"))).alias("spans")
    )
    num_buckets = (metrics["bytes"] or 0) // config.bucket_bytes + 1
    spans = full_spans.unionByName(
        _merge_buckets(filter_by_anchor(~is_hot), num_buckets, config)
    )
    if not metrics["crowded"]:
        return spans
    hot_pieces = stored(
        filter_by_anchor(is_hot).withColumnsRenamed(
            {"anchor": "owner", "piece": "digest"}
        ),
        "crowded-pieces",
    )
    longer_anchor_config = replace(
        config, anchor=config.window - (config.window - config.anchor) // 16
    )
    hot_spans = _find_repeated_spans(
        hot_pieces, longer_anchor_config
    ).withColumnsRenamed({"owner": "anchor", "digest": "piece"})
    return spans.unionByName(hot_spans)


def _merge_buckets(
    pieces: DataFrame, num_buckets: int, config: RepeatSearchConfig
) -> DataFrame:
    def merge_bucket(shards: pa.Table) -> pa.Table:
        return _merge_shards(shards, config.window)

    # BWTs are CPU-heavy to process for their size, so set the partition count rather than sizing by bytes.
    num_partitions = min(num_buckets, get_shuffle_partitions(pieces.sparkSession))
    members_type = (
        "array<struct<anchor: long, piece: long, copies: long, length: long>>"
    )
    return (
        pieces.withColumns(
            {
                "bucket": F.pmod("anchor", F.lit(num_buckets)),
                "shard": F.pmod("piece", F.lit(config.shards)),
            }
        )
        .repartition(num_partitions, "bucket", "shard")
        .groupBy("bucket", "shard")
        .applyInArrow(
            _transform_shard, f"bucket long, transform binary, members {members_type}"
        )
        .repartition(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(merge_bucket, f"anchor long, piece long, spans {_SPANS_TYPE}")
    )


def _transform_shard(shard: pa.Table) -> pa.Table:
    strings = shard["data"].to_pylist()
    lengths = pa.array([len(string) for string in strings], pa.int64())
    members = (
        shard.select(["anchor", "piece", "copies"])
        .append_column("length", lengths)
        .to_struct_array()
    )
    return pa.table(
        {
            "bucket": shard["bucket"][:1],
            "transform": [transform(strings).tobytes()],
            "members": pa.ListArray.from_arrays(
                [0, len(shard)], members.combine_chunks()
            ),
        }
    )


def _merge_shards(shards: pa.Table, window: int) -> pa.Table:
    members = shards["members"].combine_chunks().flatten()
    anchors, pieces, copies, lengths = (field.to_numpy() for field in members.flatten())
    merged = MergedShards(
        [np.frombuffer(shard, np.uint16) for shard in shards["transform"].to_pylist()],
        window,
    )
    starts_repeat = merged.in_text_order(merged.repeated_rows(), lengths) & np.repeat(
        copies == 1, lengths
    )
    offsets = sizes_to_offsets(lengths)
    continues_run = np.append(False, starts_repeat) & np.append(starts_repeat, False)
    continues_run[offsets] = False
    run_starts = np.flatnonzero(starts_repeat & ~continues_run[:-1])
    run_ends = np.flatnonzero(starts_repeat & ~continues_run[1:])
    piece_indices = np.searchsorted(offsets, run_starts, side="right") - 1
    bounds = [
        (bound - offsets[piece_indices]).astype(np.int32)
        for bound in (run_starts, run_ends + window)
    ]
    matched_indices, span_counts = np.unique(piece_indices, return_counts=True)
    spans = pa.ListArray.from_arrays(
        sizes_to_offsets(span_counts),
        pa.StructArray.from_arrays(bounds, ["start", "end"]),
    )
    return pa.table(
        {
            "anchor": anchors[matched_indices],
            "piece": pieces[matched_indices],
            "spans": spans,
        }
    )
