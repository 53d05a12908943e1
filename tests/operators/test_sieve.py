"""Tests for the key Bloom filter, which allows false positives but never false negatives."""

import pytest
from pyspark.sql import functions as F

from motefield.operators import sieve
from motefield.operators.sieve import KeyBloomFilter
from tests.comparison import assert_same_rows


@pytest.fixture
def rows(spark):
    """Return a DataFrame in which every key, including null, appears twice."""
    return spark.range(20_000).select(
        "id", F.nullif(F.col("id") % 10_000, F.lit(0)).cast("string").alias("key")
    )


@pytest.mark.parametrize(
    ("most_words", "most_candidates"), [(2**20, 1100), (16, 20_000)]
)
def test_split_preserves_all_rows_without_false_negatives(
    rows, monkeypatch, most_words, most_candidates
):
    monkeypatch.setattr(sieve, "_MOST_WORDS", most_words)
    is_member = F.col("id") % 20 == 0
    bloom_filter = KeyBloomFilter(rows.filter(is_member), ["key"])
    assert_same_rows(
        bloom_filter.candidates(rows).union(bloom_filter.others(rows)), rows
    )
    assert bloom_filter.others(rows).filter(is_member).isEmpty()
    assert bloom_filter.candidates(rows).count() <= most_candidates


def test_empty_filter_matches_nothing_and_rejects_mismatched_key_types(rows):
    bloom_filter = KeyBloomFilter(rows.limit(0), ["key"])
    assert (
        bloom_filter.candidates(rows).count(),
        bloom_filter.others(rows).count(),
    ) == (0, 20_000)
    with pytest.raises(TypeError, match="same types"):
        bloom_filter.candidates(rows.withColumn("key", F.col("id")))
