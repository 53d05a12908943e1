"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002), bucketed by Golay-code keys.

The 64 bits are split cyclically into ``max_distance + 1`` segments (at least three). If two fingerprints are within
Hamming distance ``max_distance`` then, by the pigeonhole principle, some segment matches exactly and the next two
differ in at most two bits. A bucket key combines a segment with a Golay index of the next 23 bits, so such
fingerprints share a key.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motefield.llm import golay
from motefield.llm.arrays import each_value
from motefield.llm.components import label_components_by_min_node
from motefield.llm.frames import (
    array_literal,
    pack_columns,
    stored,
    materialize_with_metrics,
    unpack_columns,
    to_utf8,
)
from motefield.operators.skew import skew_aware_join
from motefield.shipping import runs_on_executors

_BITS = 64
_SEED = 42
_SHINGLES_PER_BATCH = 65_535


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings: words per shingle and the maximum Hamming distance between matching fingerprints.

    Buckets with more than ``bucket_size`` distinct fingerprints avoid pairwise comparison but give the same result.
    """

    shingle_words: int = 3
    max_distance: int = 2
    bucket_size: int = 64

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 <= self.max_distance <= 4:
            raise ValueError(
                "need at least one word per shingle and a distance from 0 to 4"
            )


def fingerprint(text_column: str | Column, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash as a long: the bits set in the XXH64 hashes of more than half of its shingles.

    Words are split on ASCII whitespace and A-Z is lowercased. Text shorter than a shingle is treated as one shingle;
    null text or text without words gives zero.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(data, shingle_words) for data in each_value(texts)],
            pa.int64(),
        )

    return simhash(to_utf8(text_column))


@runs_on_executors
def _fingerprint(data: bytes, shingle_words: int) -> int:
    words = data.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(width)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(_BITS, np.int64)
    for offset in range(0, num_shingles, _SHINGLES_PER_BATCH):
        batch = np.fromiter(
            hashes, "<u8", min(_SHINGLES_PER_BATCH, num_shingles - offset)
        )
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])


def near_duplicate_groups(
    docs: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's integer id, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Matches are transitive, and texts without words are matched like any others. Rows with the same id count as one
    document and share a component. Rows with a null id are excluded from matching and get a null component.
    """
    doc_id = F.col(id_column).cast("long").alias("id")
    fingerprints = stored(
        docs.select(
            doc_id, fingerprint(text_column, config.shingle_words).alias("fingerprint")
        ),
        "fingerprints",
    )
    rows_with_id = fingerprints.filter(F.col("id").isNotNull())
    distinct_fingerprints = stored(
        rows_with_id.groupBy("fingerprint").agg(F.min("id").alias("node")),
        "distinct-fingerprints",
    )
    doc_nodes = skew_aware_join(
        rows_with_id, distinct_fingerprints, ["fingerprint"], "inner", salt_by="id"
    )
    edges = build_fingerprint_edges(distinct_fingerprints, config).union(
        doc_nodes.filter(F.col("id") != F.col("node")).select("id", "node")
    )
    components = stored(
        label_components_by_min_node(edges).withColumnRenamed("node", "id"), "groups"
    )
    return fingerprints.join(components, "id", "left").select(
        F.col("id").alias(id_column),
        "fingerprint",
        F.coalesce("component", "id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each group and all rows with a null id.

    All columns are preserved. If several rows share the smallest id, only one is kept.
    """
    id_counts = (
        near_duplicate_groups(docs, config, id_column, text_column)
        .groupBy(id_column, "component_id")
        .count()
    )
    is_near_duplicate = F.col(id_column) != F.col("component_id")
    has_duplicate_id = F.col("count") > 1
    duplicates, metrics = materialize_with_metrics(
        id_counts.filter(is_near_duplicate | has_duplicate_id).select(
            F.col(id_column).alias("id"), is_near_duplicate.alias("later")
        ),
        "duplicates",
        repeated=F.count_if(~F.col("later")),
    )
    packed_docs = pack_columns(
        docs, id=F.col(id_column), digest=F.xxhash64(text_column)
    )
    deduplicated = packed_docs.join(duplicates, "id", "left_anti").select("row")
    if metrics["repeated"]:
        duplicate_id_rows = packed_docs.join(
            duplicates.filter(~F.col("later")), "id", "left_semi"
        )
        deduplicated = deduplicated.union(
            duplicate_id_rows.groupBy("id").agg(F.min_by("row", "digest")).drop("id")
        )
    return unpack_columns(deduplicated)


def build_fingerprint_edges(
    distinct_fingerprints: DataFrame, config: SimHashConfig
) -> DataFrame:
    """Build edges ``a``-``b`` connecting each distinct ``fingerprint``'s ``node`` to those within ``max_distance``."""
    keyed = _with_bucket_keys(distinct_fingerprints, config.max_distance)
    bucket_sizes = stored(
        keyed.groupBy("key").count().filter(F.col("count") > 1), "shared-keys"
    )
    members = stored(
        skew_aware_join(keyed, bucket_sizes, ["key"], "inner", salt_by="node"),
        "buckets",
    )
    small_buckets = members.filter(F.col("count") <= config.bucket_size).drop("count")
    candidates = small_buckets.withColumnsRenamed({"fingerprint": "other", "node": "b"})
    within_distance = (
        F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other")))
        <= config.max_distance
    )
    verified_pairs = small_buckets.join(candidates, "key").filter(
        (F.col("b") < F.col("node")) & within_distance
    )
    hot_bucket_members = (
        members.filter(F.col("count") > config.bucket_size)
        .select("fingerprint", "node")
        .distinct()
    )
    return verified_pairs.select(F.col("node").alias("a"), "b").union(
        _build_midpoint_edges(hot_bucket_members, config.max_distance)
    )


def _with_bucket_keys(distinct_fingerprints: DataFrame, max_distance: int) -> DataFrame:
    num_segments = max(max_distance + 1, 3)
    width = _BITS // num_segments

    def rotate_right(bits: int) -> Column:
        return F.shiftrightunsigned("fingerprint", bits).bitwiseOR(
            F.shiftleft("fingerprint", -bits % _BITS)
        )

    segment_bits = F.col("turned").bitwiseAND((1 << width) - 1)
    golay_word = F.shiftrightunsigned("turned", width).bitwiseAND(
        (1 << golay.WORD_BITS) - 1
    )
    rotations = F.posexplode(
        F.array(*(rotate_right(segment * width) for segment in range(num_segments)))
    )
    key = F.shiftleft(
        segment_bits * num_segments + F.col("segment"), golay.INDEX_BITS
    ) + F.col("index")
    return (
        distinct_fingerprints.select("*", rotations.alias("segment", "turned"))
        .withColumn("index", F.explode(golay.codeword_indices(golay_word)))
        .select("fingerprint", "node", key.alias("key"))
    )


def _build_midpoint_edges(
    hot_bucket_members: DataFrame, max_distance: int
) -> DataFrame:
    """Build the edges of a dense cluster with constant work per fingerprint.

    Two fingerprints are within ``max_distance`` if and only if they share a midpoint in Hamming space. Each midpoint
    has a bounded number of nearby fingerprints, and a star graph centred on the nearest one connects the same nodes
    as all pairwise edges.
    """
    flip_masks = (
        np.array(golay.flip_patterns(_BITS, (max_distance + 1) // 2), np.uint64)
        .view(np.int64)
        .tolist()
    )
    return (
        hot_bucket_members.withColumn(
            "flip", F.explode(array_literal(flip_masks, "array<long>"))
        )
        .groupBy(F.col("fingerprint").bitwiseXOR(F.col("flip")))
        .agg(
            F.min(F.struct(F.bit_count("flip").alias("away"), "node")).alias("hub"),
            F.collect_list("node").alias("nodes"),
        )
        .filter(F.col("hub.away") <= max_distance // 2)
        .select(
            F.explode(F.array_remove("nodes", F.col("hub.node"))).alias("a"),
            F.col("hub.node").alias("b"),
        )
    )
