"""Tests for the permutation index, checked against brute-force nearest-neighbour search."""

import math

import numpy as np
import pytest

from motefield.llm.neighbours import (
    IndexShape,
    InvertedFiles,
    PermutationIndex,
    SearchConfig,
    select_valid_vectors,
)
from tests.comparison import collect_rows
from tests.llm.corpora import table, with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"


def test_inverted_files_compute_spearman_footrule():
    rng = np.random.default_rng(0)
    prefixes = np.array([rng.permutation(12)[:5] for _ in range(30)])
    ranks = np.full((30, 12), 5)
    np.put_along_axis(ranks, prefixes, np.arange(5), axis=1)
    assert (
        InvertedFiles(prefixes, 12).footrule(prefixes[7]).tolist()
        == np.abs(ranks - ranks[7]).sum(axis=1).tolist()
    )


@pytest.mark.parametrize("spread", [0.0, 0.4])
def test_meets_recall_target_while_scoring_under_half_of_vectors(spark, spread):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 24)) * np.exp(rng.normal(0, spread, (3000, 1)))
    vectors_df = table(spark, list(enumerate(vectors.tolist())), SCHEMA)
    index = PermutationIndex.build(
        vectors_df, IndexShape(pivots=256, prefix=32, block_rows=700)
    )
    queries_df = select_valid_vectors(vectors_df.filter("vec_id % 4 = 0"))
    search_config = index.reach_for_recall(queries_df, 10)
    neighbours = collect_rows(index.search(queries_df, 10, search_config))

    dot_products = vectors @ vectors.T
    np.fill_diagonal(dot_products, -np.inf)
    exact_pairs = {
        (query_id, vec_id)
        for query_id in range(0, 3000, 4)
        for vec_id in np.argsort(-dot_products[query_id])[:10]
    }
    recall = len(
        exact_pairs & {(query_id, vec_id) for query_id, _, vec_id, _ in neighbours}
    ) / len(exact_pairs)
    assert search_config.share < 0.5 and recall >= 0.9
    assert index.recall(queries_df, 10, search_config) == pytest.approx(recall)
    assert [score for *_, score in neighbours] == pytest.approx(
        [dot_products[query_id, vec_id] for query_id, _, vec_id, _ in neighbours]
    )


def test_handles_ties_invalid_vectors_and_too_few_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (4, [2.0, 5.0]),
        (2, [2.0, 5.0]),
        (3, [-1.0]),
        (None, [9.0, 9.0]),
    ]
    rows += enumerate(invalid_vectors, 10)
    vectors_df = with_conflicting_columns(
        table(spark, rows, SCHEMA), "vector", "prefix"
    )
    queries_df = select_valid_vectors(vectors_df.filter("vec_id % 10 = 0"))
    neighbours_df = PermutationIndex.build(vectors_df).search(
        queries_df, 20, SearchConfig(probes=1, share=0.1)
    )
    assert collect_rows(neighbours_df) == [
        (0, 1, 2, 2.0),
        (0, 2, 4, 2.0),
        (0, 3, 3, -1.0),
    ]


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark):
    noise_vectors = np.random.default_rng(2).normal(0, 0.1, (200, 3)).tolist()
    vectors_df = table(
        spark, list(enumerate([[0.3, 0.7, 0.9]] * 100 + noise_vectors)), SCHEMA
    )
    index = PermutationIndex.build(
        vectors_df, IndexShape(pivots=32, prefix=8, block_rows=100)
    )
    neighbours_df = index.search(
        select_valid_vectors(vectors_df.filter("vec_id = 1")),
        3,
        SearchConfig(probes=1, share=0.05),
    )
    assert collect_rows(neighbours_df, "rank", "vec_id") == [(1, 0), (2, 2), (3, 3)]


def test_queries_probe_few_blocks_on_clustered_data(spark, either_plan):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 32))
    vectors = (centres / np.linalg.norm(centres, axis=1, keepdims=True)).repeat(
        100, axis=0
    )
    vectors += rng.normal(0, 0.05, vectors.shape)
    vectors_df = table(spark, list(enumerate(vectors.tolist())), SCHEMA)
    index = PermutationIndex.build(
        vectors_df, IndexShape(pivots=256, prefix=16, block_rows=100)
    )
    queries_df = select_valid_vectors(vectors_df.filter("vec_id % 8 = 0"))
    search_config = index.reach_for_recall(queries_df, 10)

    dot_products = vectors @ vectors.T
    np.fill_diagonal(dot_products, -np.inf)
    exact_pairs = {
        (query_id, vec_id)
        for query_id in range(0, 4000, 8)
        for vec_id in np.argsort(-dot_products[query_id])[:10]
    }
    assert len(
        exact_pairs
        & set(
            collect_rows(
                index.search(queries_df, 10, search_config), "query_id", "vec_id"
            )
        )
    ) >= 0.9 * len(exact_pairs)
    assert (
        sum(
            len(row.blocks)
            for row in index.with_blocks(queries_df, search_config).collect()
        )
        < 0.2 * 500 * 40
    )


def test_empty_index_returns_no_neighbours(spark):
    index = PermutationIndex.build(table(spark, [], SCHEMA))
    queries_df = select_valid_vectors(table(spark, [(1, [1.0])], SCHEMA))
    assert (
        index.search(queries_df, 5, index.reach_for_recall(queries_df, 5)).count() == 0
    )
