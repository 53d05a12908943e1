"""Tests for shard assignment, checked against a sequential reference implementation."""

from bisect import bisect_left
from collections import Counter

import pytest
from pyspark.sql import functions as F

from motefield.llm.sharding import HashRing, assign_shards, write_shards
from tests.comparison import collect_rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_documents,
    with_conflicting_columns,
)


def make_doc_ids(spark, count):
    return spark.range(count, numPartitions=3).withColumnRenamed("id", "doc_id")


@pytest.mark.parametrize(
    "ring", [HashRing(8), HashRing(5, virtual_nodes=2, slack=0.1), HashRing(1)]
)
def test_assigns_each_key_to_first_clockwise_shard_with_capacity(spark, ring):
    docs_df = make_doc_ids(spark, 2003)
    ring_points = ring.points()
    capacity = ring.capacities(2003)
    load = Counter()
    expected = []
    for position, doc_id in collect_rows(
        docs_df.select(F.xxhash64("doc_id"), "doc_id")
    ):
        start_index = bisect_left(ring_points, (position,))
        shard = next(
            shard
            for _, shard in ring_points[start_index:] + ring_points
            if load[shard] < capacity[shard]
        )
        expected.append((doc_id, shard, load[shard]))
        load[shard] += 1
    assert collect_rows(assign_shards(docs_df, ring)) == sorted(expected)
    assert max(load.values()) <= (1 + ring.slack) * 2003 / ring.shards + 1


def test_adding_a_shard_reassigns_few_rows(spark):
    before, after = (
        collect_rows(
            assign_shards(make_doc_ids(spark, 9000), HashRing(num_shards)),
            "doc_id",
            "shard",
        )
        for num_shards in (8, 9)
    )
    assert sum(old != new for old, new in zip(before, after)) < 1.5 * 1000


def test_null_and_duplicate_keys_get_contiguous_slots_in_balanced_shards(
    spark, tmp_path, either_plan
):
    rows = [(7, "copy")] * 150 + [
        (None, None),
        (None, ""),
        (7, "other"),
        *enumerate("abcdefghij"),
    ]
    sharded_df = assign_shards(
        with_conflicting_columns(make_documents(spark, rows), "shard"), HashRing(4)
    )
    assert_conflicting_columns_preserved(sharded_df)
    write_shards(
        sharded_df.select("doc_id", "text", "shard", "slot"), str(tmp_path / "shards")
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_rows(written_df, "shard", "slot") == [
        (shard, slot) for shard in range(4) for slot in range(41 - shard // 3)
    ]
    assert Counter(collect_rows(written_df, "doc_id", "text")) == Counter(rows)


def test_handles_fewer_rows_than_shards(spark):
    assert collect_rows(
        assign_shards(make_doc_ids(spark, 2), HashRing(8)), "shard", "slot"
    ) == [(0, 0), (1, 0)]
    assert assign_shards(make_doc_ids(spark, 0), HashRing(8)).count() == 0
