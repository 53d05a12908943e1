"""Tests for hot key detection and skew-aware joins."""

import pytest
from pyspark.sql import functions as F

from motefield.operators import skew
from motefield.operators.ordered import OrderedGroups, row_number
from motefield.operators.skew import (
    find_hot_keys,
    skew_aware_join,
    split_by_size,
    salt_join_sides,
)
from motefield.session import temporary_settings
from tests.comparison import sort_rows, collect_rows, collect_values

SKEWED_KEYS = ["hot"] * 300 + [None] * 100 + ["cold"] * 40 + ["unknown"] * 5
NAMES_BY_KEY = {"hot": "H", None: "N", "cold": "C", "unused": "U"}
FORCE_SHUFFLE_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def rows(data):
    return data.write("rows", list(enumerate(SKEWED_KEYS)), "id BIGINT, key STRING")


@pytest.fixture
def names(data):
    return data.write("names", list(NAMES_BY_KEY.items()), "key STRING, name STRING")


def test_hot_keys_include_null(rows, crowded):
    hot_keys = find_hot_keys(rows, ["key"])
    assert collect_values(
        rows.filter(hot_keys.matches).select("key").distinct(), "key"
    ) == [None, "hot"]


def test_skew_aware_join_matches_rows_without_duplicates(rows, names, either_plan):
    expected = [
        (row_id, key, NAMES_BY_KEY.get(key)) for row_id, key in enumerate(SKEWED_KEYS)
    ]
    assert collect_rows(skew_aware_join(rows, names, ["key"], salt_by="id")) == expected
    assert collect_rows(
        skew_aware_join(rows, names, ["key"], "inner", salt_by="id")
    ) == sort_rows(row for row in expected if row[2])


def test_skew_aware_join_distributes_hot_key_across_partitions(
    spark, rows, names, crowded
):
    with temporary_settings(spark, FORCE_SHUFFLE_CONF):
        joined_df = skew_aware_join(rows, names, ["key"], salt_by="id").withColumn(
            "task", F.spark_partition_id()
        )
        assert (
            max(collect_values(joined_df.groupBy("task").count(), "count"))
            < len(SKEWED_KEYS) / 4
        )


def test_salt_count_scales_with_key_frequency(rows, crowded):
    salt_counts_df = rows.select(
        "key", find_hot_keys(rows, ["key"]).salts(rows_per_salt=30, most=100)
    ).distinct()
    assert collect_rows(salt_counts_df) == [
        (None, 4),
        ("cold", 1),
        ("hot", 16),
        ("unknown", 1),
    ]


@pytest.mark.parametrize("most_listed", [20_000, 1000])
def test_more_than_a_thousand_hot_keys_are_all_split(
    spark, crowded, monkeypatch, most_listed
):
    monkeypatch.setattr(skew, "_MOST_LISTED_KEYS", most_listed)
    df = spark.range(1200 * 50).withColumn("key", F.col("id") % 1200)
    groups = OrderedGroups(df, ["key"], ["id"])
    assert df.filter(groups.hot.salts(rows_per_salt=20, most=100) < 2).isEmpty()
    with temporary_settings(spark, FORCE_SHUFFLE_CONF):
        numbered_df = groups.annotate(df, place=row_number()).withColumn(
            "task", F.spark_partition_id()
        )
        assert numbered_df.filter("place != id DIV 1200 + 1").isEmpty()
        partitions_per_key_df = numbered_df.groupBy("key").agg(
            F.count_distinct("task").alias("tasks"), F.max("place")
        )
        assert (
            sum(
                num_partitions == 1
                for _, num_partitions, _ in collect_rows(partitions_per_key_df)
            )
            < 20
        )


def test_salted_join_produces_all_pairs_across_partitions(spark, rows, crowded):
    left_df, right_df = salt_join_sides(
        rows, rows.withColumnRenamed("id", "other"), ["key"], salt_by=["id"]
    )
    pairs_df = left_df.join(right_df, ["key", "_salt"]).withColumn(
        "task", F.spark_partition_id()
    )
    partition_sizes = collect_values(pairs_df.groupBy("task").count(), "count")
    assert (
        sum(partition_sizes) == 300**2 + 40**2 + 5**2
        and max(partition_sizes) < sum(partition_sizes) / 4
    )


def test_skew_aware_join_rejects_mismatched_key_types(rows):
    with pytest.raises(TypeError):
        skew_aware_join(
            rows, rows.select(F.col("id").cast("int")), ["id"], salt_by="key"
        )


def test_groups_are_split_by_exact_size(rows, crowded):
    small_df, large_df = split_by_size(rows, ["key"])
    assert (small_df.count(), large_df.count()) == (45, 400)
    assert split_by_size(small_df, ["key"], at_most=rows)[1] is None
