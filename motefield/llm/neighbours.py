"""Approximate nearest neighbour search by inner product, using a permutation index (Amato and Savino, 2008).

Each vector is represented by its ranked list of nearest pivots and added to those pivots' posting lists. A query scans
the posting lists of its own pivots, ranks the vectors by Spearman's footrule, and scores the top fraction exactly.

Rows with the same nearest pivot form a cell. Cells are ordered by similarity and split into equal-sized blocks, each
with its own inverted index, so neither a hot pivot nor a heavily duplicated vector causes task skew. A query is routed
only to the blocks that contain the cells of its nearest pivots.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motefield.llm.arrays import sizes_to_offsets
from motefield.llm.frames import array_literal, stored
from motefield.operators.skew import skew_aware_join
from motefield.session import get_shuffle_partitions
from motefield.shipping import runs_on_executors

_VECTORS_PER_BATCH = 1024
_MIN_CANDIDATES_PER_NEIGHBOUR = 4


@dataclass(frozen=True)
class IndexShape:
    """Index settings: ``pivots`` rows are sampled as pivots, and each vector is indexed under its ``prefix`` nearest.

    Each task processes about ``block_rows`` indexed vectors and as many queries.
    """

    pivots: int = 1024
    prefix: int = 64
    block_rows: int = 8192

    def __post_init__(self):
        if not 1 <= self.prefix <= self.pivots < 2**15 or self.block_rows < 1:
            raise ValueError(
                "need 1 <= prefix <= pivots < 32768, and at least one row per block"
            )


@dataclass(frozen=True)
class SearchConfig:
    """Search settings: a query probes the blocks that contain the cells of its ``probes`` nearest pivots.

    ``share`` is the fraction of each probed block to score. The default scores every block in full (exact search).
    """

    probes: int | None = None
    share: float = 1.0

    def __post_init__(self):
        if (self.probes is not None and self.probes < 1) or not 0 <= self.share <= 1:
            raise ValueError("need at least one probe, and a share from 0 to 1")


def select_valid_vectors(
    df: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Select ``id`` and ``vector`` for rows with a non-null id and a finite, non-zero vector without nulls."""
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    vectors = df.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")
    )
    return vectors.filter(
        F.col("id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )


@dataclass(frozen=True)
class PermutationIndex:
    """An index of all valid vectors and their ranked nearest pivots, materialized in the shared directory.

    The cell of pivot ``i`` spans the positions from ``cell_offsets[i]`` up to the next offset. Vectors of different
    lengths are compared as if zero-padded. Duplicate rows are separate candidates.
    """

    shape: IndexShape
    pivots: np.ndarray
    entries: DataFrame
    cell_offsets: np.ndarray

    @classmethod
    def build(
        cls,
        df: DataFrame,
        config: IndexShape = IndexShape(),
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> PermutationIndex:
        """Build the index. The pivots are the distinct vectors with the smallest hashes, normalised to unit length."""
        vectors = select_valid_vectors(df, id_column, vector_column)
        distinct_vectors = vectors.groupBy(F.xxhash64("vector").alias("draw")).agg(
            F.min("vector").alias("vector")
        )
        sample = _to_matrix(
            distinct_vectors.orderBy("draw")
            .limit(config.pivots)
            .toArrow()["vector"]
            .combine_chunks()
        )
        pivots = _order_by_similarity(_normalise_rows(sample))
        entries = stored(
            vectors.withColumn("prefix", _nearest_pivots(pivots, config.prefix)),
            "permutations",
        )
        cell_sizes = dict(entries.groupBy(F.col("prefix")[0]).count().collect())
        return cls(
            config,
            pivots,
            entries,
            sizes_to_offsets([cell_sizes.get(cell, 0) for cell in range(len(pivots))]),
        )

    def search(self, queries: DataFrame, k: int, config: SearchConfig) -> DataFrame:
        """Find each query's ``k`` nearest neighbours among the candidates ``config`` selects by footrule distance.

        ``queries`` comes from :func:`select_valid_vectors`; if several vectors share an id, the smallest is used.
        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the double-precision inner product as ``score``. Ties
        go to the smaller id, and a query's own id is excluded from its results.
        """
        return self._nearest(_deduplicate_queries(queries), k, config).drop(
            "depth", "cell"
        )

    def reach_for_recall(
        self, queries: DataFrame, k: int, recall: float = 0.97, sample_size: int = 200
    ) -> SearchConfig:
        """Tune the search for a target ``recall``, using the exact neighbours of at most ``sample_size`` queries.

        Up to half of the allowed misses may come from cells that are not probed.
        """
        sampled_queries = _sample_queries(queries, sample_size)
        pivot_orders = sampled_queries.select(
            F.col("id").alias("query_id"), _nearest_pivots(self.pivots).alias("order")
        )
        exact_neighbours = self._nearest(sampled_queries, k, SearchConfig()).join(
            pivot_orders, "query_id"
        )
        positions = exact_neighbours.select(
            F.array_position("order", F.col("cell")), "depth"
        ).toArrow()
        if not len(positions):
            return SearchConfig()
        cell_ranks, depths = (column.to_numpy() for column in positions.columns)
        probes = np.quantile(cell_ranks, (1 + recall) / 2, method="higher")
        return SearchConfig(
            int(probes),
            float(np.quantile(np.where(cell_ranks <= probes, depths, 1.0), recall)),
        )

    def recall(
        self, queries: DataFrame, k: int, config: SearchConfig, sample_size: int = 1000
    ) -> float:
        """Measure the recall of :meth:`search` on at most ``sample_size`` queries; 1 if they have no neighbours."""
        sampled_queries = _sample_queries(queries, sample_size)
        retrieved = (
            self.search(sampled_queries, k, config)
            .select("query_id", "vec_id", F.lit(1.0).alias("found"))
            .distinct()
        )
        joined = self.search(sampled_queries, k, SearchConfig()).join(
            retrieved, ["query_id", "vec_id"], "left"
        )
        return joined.agg(F.coalesce(F.avg(F.zeroifnull("found")), F.lit(1.0))).first()[
            0
        ]

    def with_blocks(self, queries: DataFrame, config: SearchConfig) -> DataFrame:
        """Add the ``blocks`` that each query is routed to. The number of blocks determines the search cost."""

        def blocks_for_cell(cell: Column) -> Column:
            start = self._offset(cell)
            end = self._offset(cell + 1)
            return F.sequence(
                self._block_at(start), self._block_at(F.greatest(start, end - 1))
            )

        queries_with_cells = queries.withColumn(
            "cells", _nearest_pivots(self.pivots, config.probes)
        )
        blocks = F.array_distinct(F.flatten(F.transform("cells", blocks_for_cell)))
        return queries_with_cells.select(*queries.columns, blocks.alias("blocks"))

    def _offset(self, cell: Column) -> Column:
        return F.get(
            array_literal(self.cell_offsets.tolist(), "array<long>"), cell.cast("int")
        )

    def _block_at(self, position: Column) -> Column:
        num_entries = max(int(self.cell_offsets[-1]), 1)
        num_blocks = math.ceil(num_entries / self.shape.block_rows)
        return F.least(
            F.floor(position * (num_blocks / num_entries)), F.lit(num_blocks - 1)
        )

    def _entries_in_blocks(self) -> DataFrame:
        start = self._offset(F.col("prefix")[0])
        end = self._offset(F.col("prefix")[0] + 1)
        return self.entries.withColumn(
            "block", self._block_at(start + F.pmod(F.xxhash64("id"), end - start))
        )

    def _nearest(self, queries: DataFrame, k: int, config: SearchConfig) -> DataFrame:
        routed = self.with_blocks(
            queries.withColumn(
                "prefix", _nearest_pivots(self.pivots, self.shape.prefix)
            ),
            config,
        )
        query_blocks = stored(routed, "queries").select(
            "id", "vector", "prefix", F.explode("blocks").alias("block")
        )
        # Salt the queries of a hot block and replicate the block once per salt value.
        num_salts = F.ceil(F.count("*") / self.shape.block_rows).alias("parts")
        salt_counts = stored(
            query_blocks.groupBy("block").agg(num_salts), "block-loads"
        )
        query_side = skew_aware_join(
            query_blocks, salt_counts, ["block"], "inner", salt_by="id"
        )
        index_side = self._entries_in_blocks().join(salt_counts, "block")
        num_pivots = len(self.pivots)
        candidate_fraction = config.share

        def group_by_salted_block(df: DataFrame, salt: Column):
            # Both sides derive from salt_counts, so re-alias their columns to avoid ambiguous references.
            aliased_columns = [
                F.col(name).alias(name) for name in ("id", "vector", "prefix", "block")
            ]
            # The search is CPU-heavy for its input size, so set the partition count rather than sizing by bytes.
            num_partitions = get_shuffle_partitions(df.sparkSession)
            return (
                df.select(*aliased_columns, salt.alias("part"))
                .repartition(num_partitions, "block", "part")
                .groupBy("block", "part")
            )

        def search_block(block_queries: pa.Table, entries: pa.Table) -> pa.Table:
            return _search_block(
                block_queries, entries.sort_by("id"), num_pivots, k, candidate_fraction
            )

        candidates = (
            group_by_salted_block(query_side, F.pmod(F.xxhash64("id"), "parts"))
            .cogroup(
                group_by_salted_block(
                    index_side, F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
                )
            )
            .applyInArrow(
                search_block,
                "query_id long, vec_id long, score double, depth double, cell short",
            )
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), *candidates.columns[1:]
        ).filter(F.col("rank") <= k)


def _deduplicate_queries(queries: DataFrame) -> DataFrame:
    return queries.groupBy("id").agg(F.min("vector").alias("vector"))


def _sample_queries(queries: DataFrame, sample_size: int) -> DataFrame:
    return stored(
        _deduplicate_queries(queries).orderBy(F.xxhash64("id")).limit(sample_size),
        "sampled-queries",
    )


def _order_by_similarity(pivots: np.ndarray) -> np.ndarray:
    """Order the pivots greedily, following each with the most similar unvisited pivot."""
    unvisited = np.ones(len(pivots), bool)
    order = []
    current = 0
    while unvisited.any():
        order.append(current)
        unvisited[current] = False
        current = np.argmax(np.where(unvisited, pivots @ pivots[current], -np.inf))
    return pivots[order]


def _nearest_pivots(pivots: np.ndarray, count: int | None = None) -> Column:
    """Return the indices of the ``count`` pivots (default: all) nearest to the ``vector`` column, nearest first."""

    @F.arrow_udf("array<short>")
    def nearest_pivots(column: pa.Array) -> pa.Array:
        width = len(pivots[:count])
        flat_indices = np.concatenate(
            [np.empty(0, np.int16), *_pivot_prefixes(column, pivots, width)], axis=None
        )
        return pa.ListArray.from_arrays(
            np.arange(len(column) + 1) * width, flat_indices
        )

    return nearest_pivots("vector")


@runs_on_executors
def _pivot_prefixes(
    column: pa.Array, pivots: np.ndarray, width: int
) -> Iterator[np.ndarray]:
    for start in range(0, len(column) if width else 0, _VECTORS_PER_BATCH):
        distances = (
            -_normalise_rows(
                _to_matrix(column.slice(start, _VECTORS_PER_BATCH), pivots.shape[1])
            )
            @ pivots.T
        )
        nearest = np.sort(
            np.argpartition(distances, width - 1, axis=1)[:, :width], axis=1
        )
        order = np.argsort(
            np.take_along_axis(distances, nearest, axis=1), axis=1, kind="stable"
        )
        yield np.take_along_axis(nearest, order, axis=1).astype(np.int16)


def _to_matrix(column: pa.Array, width: int | None = None) -> np.ndarray:
    """Convert a list array to a matrix of doubles, with rows zero-padded or truncated to ``width``."""
    lengths = column.value_lengths().to_numpy()
    matrix = np.zeros((len(column), lengths.max(initial=width or 1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = column.flatten().to_numpy()
    return matrix[:, :width]


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    min_scale = np.finfo(float).smallest_subnormal
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True, initial=min_scale)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


class InvertedFiles:
    """An inverted index from each pivot to the rows whose prefix contains it and its rank in each of those prefixes."""

    def __init__(self, prefixes: np.ndarray, pivots: int):
        self._size, self._width = prefixes.shape
        postings = np.argsort(prefixes, axis=None, kind="stable")
        rows, ranks = np.divmod(postings, self._width)
        self._lengths = np.bincount(prefixes.ravel(), minlength=pivots)
        split_offsets = sizes_to_offsets(self._lengths)[1:-1]
        self._rows = np.split(rows, split_offsets)
        self._places = np.split(ranks.astype(np.int16), split_offsets)

    def footrule(self, prefix: np.ndarray) -> np.ndarray:
        """Compute each row's footrule distance to a query. A pivot missing from a prefix ranks just past its end."""
        pivot_ids = prefix.tolist()
        rows = np.concatenate([self._rows[pivot] for pivot in pivot_ids])
        query_ranks = np.arange(self._width, dtype=np.int16).repeat(
            self._lengths[prefix]
        )
        max_ranks = np.maximum(
            np.concatenate([self._places[pivot] for pivot in pivot_ids]), query_ranks
        )
        overlap_scores = np.bincount(rows, self._width - max_ranks, self._size).astype(
            np.int64
        )
        return self._width * (self._width + 1) - 2 * overlap_scores


def _search_block(
    queries: pa.Table, entries: pa.Table, pivots: int, k: int, candidate_fraction: float
) -> pa.Table:
    def get_prefixes(table: pa.Table) -> np.ndarray:
        return (
            table["prefix"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(table), -1)
        )

    results = [
        (
            np.empty(0, np.int64),
            np.empty(0, np.int64),
            np.empty(0),
            np.empty(0),
            np.empty(0, np.int16),
        )
    ]
    if len(queries) and len(entries):
        size = len(entries)
        ids = entries["id"].to_numpy()
        vectors = _to_matrix(entries["vector"].combine_chunks())
        index = InvertedFiles(get_prefixes(entries), pivots)
        cells = get_prefixes(entries)[:, 0]
        row_indices = np.arange(size)
        num_candidates = min(
            size,
            max(
                math.ceil(candidate_fraction * size), _MIN_CANDIDATES_PER_NEIGHBOUR * k
            ),
        )
        query_vectors = _to_matrix(queries["vector"].combine_chunks(), vectors.shape[1])
        for query_id, query, prefix in zip(
            queries["id"].to_numpy(), query_vectors, get_prefixes(queries)
        ):
            candidates = (
                np.sort(
                    np.partition(
                        index.footrule(prefix) * size + row_indices, num_candidates - 1
                    )[:num_candidates]
                )
                % size
            )
            ranks = np.flatnonzero(ids[candidates] != query_id)
            scores = np.einsum(
                "ij,j->i", vectors.take(candidates[ranks], axis=0), query
            )
            if len(scores) > k:
                top_k_mask = ~(scores < np.partition(scores, -k)[-k])
                ranks = ranks[top_k_mask]
                scores = scores[top_k_mask]
            top_k = np.lexsort((candidates[ranks], -scores))[:k]
            rows = candidates[ranks[top_k]]
            depths = (ranks[top_k] + 1) / size
            results.append(
                (
                    np.full(len(top_k), query_id),
                    ids[rows],
                    scores[top_k],
                    depths,
                    cells[rows],
                )
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))),
        ["query_id", "vec_id", "score", "depth", "cell"],
    )
