"""Tests for source budget allocation and sampling, checked against hand-computed values."""

import math

import pytest
from pyspark.sql import functions as F

from motefield.llm.mixing import (
    MixConfig,
    cyclic_weights,
    mix_sources,
    named_weights,
    plan_mix,
)
from tests.comparison import approx_rows, collect_rows, collect_values
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    generate_text,
    table,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, source string"


def make_corpus(spark, doc_counts_by_source, num_partitions=3):
    sources = [
        source for source, count in doc_counts_by_source.items() for _ in range(count)
    ]
    return table(
        spark,
        [
            (doc_id, generate_text(doc_id, 10), source)
            for doc_id, source in enumerate(sources)
        ],
        SCHEMA,
        num_partitions,
    )


def test_redistributes_excess_budget_of_capped_sources(spark, either_plan):
    # A 2,000-word budget is split 1:2:3:1. "é" is capped immediately, "b" only after the excess is redistributed.
    plan_df = plan_mix(
        make_corpus(spark, {"b": 15, "Z": 150, None: 33, "é": 2}),
        MixConfig(cyclic_weights([1, 2, 3])),
    )
    source_stats_df = plan_df.groupBy("source", "source_size", "target").agg(
        F.sum(F.col("size") * F.col("copies")), F.min("copies"), F.max("copies")
    )
    assert collect_rows(source_stats_df) == approx_rows(
        [
            ("Z", 1500, 745.0, 740, 0, 1),
            ("b", 150, 450.0, 450, 3, 3),
            ("é", 20, 60.0, 60, 3, 3),
            (None, 330, 745.0, 740, 2, 3),
        ]
    )


def test_sampling_is_quality_weighted_and_deterministic(spark):
    quality = F.get(
        F.array(F.lit(4.0), F.lit(1.0), F.lit(math.nan), F.lit(None)),
        (F.col("doc_id") % 4).cast("int"),
    )
    config = MixConfig(named_weights({"a": 1}), share=0.05)
    sampled_ids, rerun_ids = (
        collect_values(
            mix_sources(make_corpus(spark, {"a": 8000}, n), config, quality), "doc_id"
        )
        for n in (2, 5)
    )
    assert sampled_ids == rerun_ids and len(sampled_ids) == 400
    assert {doc_id % 4 for doc_id in sampled_ids} == {0, 1}
    assert sum(doc_id % 4 == 0 for doc_id in sampled_ids) == pytest.approx(316, abs=25)


def test_skips_oversized_document_and_fills_remaining_budget_with_best_fit(spark):
    sizes = [30, 920, 5, 25, 20]
    docs_df = table(
        spark,
        [
            (doc_id, generate_text(doc_id, size), "a")
            for doc_id, size in enumerate(sizes)
        ],
        SCHEMA,
    )
    descending_quality = F.pow(1000.0, 2 - F.col("doc_id"))
    assert collect_values(
        mix_sources(
            docs_df, MixConfig(named_weights({"a": 1}), share=0.05), descending_quality
        ),
        "doc_id",
    ) == [0, 4]


def test_upsampling_edge_case_rows_preserves_columns(spark):
    rows = [
        (1, "a\tb\nc", "x"),
        (1, "a\tb\nc", "x"),
        (None, None, "x"),
        (3, "", "empty"),
        (4, "d " * 6, "unnamed"),
    ]
    docs_df = with_conflicting_columns(table(spark, rows, SCHEMA), "copies", "size")
    mixed_df = mix_sources(docs_df, MixConfig(named_weights({"x": 1, "empty": 5})))
    assert mixed_df.dtypes == docs_df.dtypes
    assert collect_values(mixed_df, "doc_id") == [None, None, 1, 1, 1, 1]
    assert_conflicting_columns_preserved(mixed_df)


def test_empty_input_returns_no_rows(spark):
    assert (
        mix_sources(
            make_corpus(spark, {}), MixConfig(cyclic_weights([1, 2, 3]))
        ).count()
        == 0
    )
