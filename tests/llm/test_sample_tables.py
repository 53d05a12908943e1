"""Integration tests for the built-in corpus queries and the pipeline, run on the sample tables."""

import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from motefield.llm import queries
from motefield.llm.frames import stored
from motefield.plans.statements import load_expected_sql
from tests.comparison import assert_same_rows, collect_rows, collect_values
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)


def test_benchmark_overlap_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(
                os.path.join(sample_dir, f"{name}.parquet")
            ).create_view(name)
        expected = connection.sql(
            load_expected_sql(queries.benchmark_overlap)
        ).to_arrow_table()
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_overlap(spark, sample_dir), expected)


@pytest.mark.parametrize(
    ("query", "truth", "right", "least"),
    [
        (queries.document_languages, "documents", "lang_pred = lang", 0.98),
        (queries.toxicity_scores, "labels", "predicted = toxic", 0.92),
    ],
)
def test_held_out_accuracy_meets_threshold(
    spark, sample_dir, query, truth, right, least
):
    held_out_df = (
        query(spark, sample_dir)
        .filter("held_out")
        .join(queries.read_corpus_table(spark, sample_dir, truth), "doc_id")
    )
    assert held_out_df.agg(F.avg(F.expr(right).cast("int"))).first()[0] >= least


def test_every_pipeline_stage_takes_effect(spark, sample_dir):
    input_df = queries.read_corpus_table(spark, sample_dir, "documents")
    edge_cases_df = spark.createDataFrame(
        [(-1, None, None, None, None), (-2, "", "en", None, 0)], input_df.schema
    )
    input_df = docs_df = with_conflicting_columns(input_df.union(edge_cases_df))
    id_counts_by_stage = [Counter(collect_values(docs_df, "doc_id"))]
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = stored(stage(spark, docs_df, sample_dir), name)
        id_counts_by_stage.append(Counter(collect_values(docs_df, "doc_id")))
    raw, non_toxic, deduplicated, decontaminated, mixed, sharded = id_counts_by_stage
    assert raw > non_toxic > deduplicated > decontaminated and len(
        decontaminated
    ) > 0.6 * len(raw)
    assert (
        set(mixed) < set(decontaminated)
        and 1 < max(mixed.values()) <= 3
        and sharded == mixed
    )
    assert not set(decontaminated) & set(
        collect_values(
            queries.benchmark_overlap(spark, sample_dir).filter("contaminated"),
            "doc_id",
        )
    )
    shard_sizes = [count for _, count in collect_rows(docs_df.groupBy("shard").count())]
    assert len(shard_sizes) == 8 and max(shard_sizes) - min(shard_sizes) <= 1
    assert_conflicting_columns_preserved(docs_df)


def test_pipeline_produces_no_shards_for_empty_tables(spark, sample_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        queries.read_corpus_table(spark, sample_dir, name).filter(
            "false"
        ).write.parquet(f"{tmp_path}/{name}.parquet")
    sharded_df = corpus_pipeline.run(spark, str(tmp_path))
    assert sharded_df.isEmpty() and sharded_df.columns[-2:] == ["shard", "slot"]
