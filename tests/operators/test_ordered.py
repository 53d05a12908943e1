"""Tests for window functions, runs and quantiles over groups of any size."""

import math
import random
import statistics
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from motefield.operators import ordered
from motefield.operators.ordered import OrderedGroups
from motefield.operators.quantiles import (
    quantile,
    ranked_histogram,
    weighted_mean,
    with_median_and_mad,
)
from motefield.operators.runs import find_runs, with_streak_start
from motefield.session import temporary_settings
from tests.builders import timestamp_at
from tests.comparison import approx_rows, sort_rows, collect_rows, collect_values

GROUP_SIZES = {"hot": 400, None: 90, "small": 7, "single": 1}


def series(choices: list) -> dict[str | None, list]:
    rng = random.Random(1)
    return {key: rng.choices(choices, k=size) for key, size in GROUP_SIZES.items()}


def write_grouped_rows(data, groups: dict, value_type: str):
    rows = [
        (key, index, value)
        for key, values in groups.items()
        for index, value in enumerate(values)
    ]
    return data.write(
        "rows",
        random.Random(2).sample(rows, len(rows)),
        f"key STRING, place BIGINT, value {value_type}",
    )


def test_window_functions_match_brute_force_scan(data, either_plan):
    groups = series([None] * 30 + list(range(-5, 5))) | {"empty": [None] * 60}
    df = write_grouped_rows(data, groups, "BIGINT")
    value_col = F.col("value")
    annotated_df = OrderedGroups(df, ["key"], ["place"]).annotate(
        df,
        number=ordered.row_number(),
        sum_so_far=ordered.running_sum(value_col),
        sum_from_here=ordered.running_sum(value_col, backwards=True),
        max_so_far=ordered.running_max(value_col),
        total=ordered.group_sum(value_col),
        highest=ordered.group_max(value_col),
        latest=ordered.previous_non_null(value_col),
        soonest=ordered.next_non_null(value_col),
        previous=ordered.previous_row("value"),
        following=ordered.next_row("value"),
    )

    def aggregate_non_null(agg_fn, values):
        non_null = [value for value in values if value is not None]
        return agg_fn(non_null) if non_null else None

    expected = [
        (
            key,
            index,
            value,
            index + 1,
            aggregate_non_null(sum, values[: index + 1]),
            aggregate_non_null(sum, values[index:]),
            aggregate_non_null(max, values[: index + 1]),
            aggregate_non_null(sum, values),
            aggregate_non_null(max, values),
            aggregate_non_null(lambda non_null: non_null[-1], values[:index]),
            aggregate_non_null(lambda non_null: non_null[0], values[index + 1 :]),
            {"value": values[index - 1]} if index else None,
            {"value": values[index + 1]} if index + 1 < len(values) else None,
        )
        for key, values in groups.items()
        for index, value in enumerate(values)
    ]
    assert collect_rows(annotated_df) == sort_rows(expected)


def test_non_null_value_propagates_across_all_null_slices(data, crowded):
    df = write_grouped_rows(data, {"hot": [None] * 200 + [1] + [None] * 200}, "BIGINT")
    annotated_df = OrderedGroups(df, ["key"], ["place"]).annotate(
        df,
        latest=ordered.previous_non_null(F.col("value")),
        soonest=ordered.next_non_null(F.col("value")),
    )
    actual = [
        row[1:] for row in collect_rows(annotated_df, "place", "latest", "soonest")
    ]
    assert actual == [(None, 1)] * 200 + [(None, None)] + [(1, None)] * 200


def test_slicing_preserves_sort_order_of_edge_case_values(data, crowded):
    rng = random.Random(3)
    doubles = [None, -math.inf, -0.0, 0.0, 1e-300, math.inf, math.nan]
    strings = [None, "", '"', "\\", "é", "😀"]
    rows = [
        ("hot", rng.choice(doubles), rng.choice(strings), timestamp_at(n / 1e6))
        for n in range(500)
    ]
    df = data.write("rows", rows, "key STRING, a DOUBLE, b STRING, c TIMESTAMP")
    order = ["a", "b", "c"]
    actual_df = OrderedGroups(df, ["key"], order).annotate(
        df, number=ordered.row_number()
    )
    expected_df = df.withColumn(
        "number", F.row_number().over(Window.partitionBy("key").orderBy(*order))
    )
    assert collect_rows(actual_df, "c", "number") == collect_rows(
        expected_df, "c", "number"
    )


@pytest.mark.parametrize(
    "order",
    [["place"], ["value", "place"]],
    ids=["distinct", "tied-in-the-first-column"],
)
def test_hot_key_is_sorted_across_partitions(spark, data, crowded, order):
    df = write_grouped_rows(data, {"hot": [1] * 1000}, "BIGINT")
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        annotated_df = OrderedGroups(df, ["key"], order).annotate(
            df, number=ordered.row_number()
        )
        partition_sizes_df = annotated_df.groupBy(F.spark_partition_id()).agg(
            F.count_distinct("number").alias("rows")
        )
        assert max(collect_values(partition_sizes_df, "rows")) < 300


def test_find_runs_groups_consecutive_equal_values(data, either_plan):
    groups = series(["a", "a", "a", None, None, "b"])
    rows = [
        (key, timestamp_at(index), value)
        for key, values in groups.items()
        for index, value in enumerate(values)
    ]
    runs_df = find_runs(
        data.write("rows", rows, "key STRING, time TIMESTAMP, v STRING"),
        ["key"],
        ["time"],
        ["v"],
    )

    expected = []
    for key, values in groups.items():
        start, previous_run = 0, None
        for run_number, (value, run_values) in enumerate(groupby(values), 1):
            end = start + len(list(run_values))
            next_start = timestamp_at(end) if end < len(values) else None
            expected.append(
                (
                    key,
                    timestamp_at(start),
                    value,
                    run_number,
                    end - start,
                    timestamp_at(end - 1),
                    next_start,
                    previous_run,
                )
            )
            start, previous_run = end, {"v": value, "time": timestamp_at(start)}
    assert collect_rows(runs_df) == sort_rows(expected)


def test_missing_period_ends_streak(data):
    periods_df = data.write(
        "periods",
        [("a", 1), ("a", 2), ("a", 4), ("b", 5), ("b", 6)],
        "key STRING, hour BIGINT",
    )
    assert [
        row[-1] for row in collect_rows(with_streak_start(periods_df, ["key"], "hour"))
    ] == [1, 1, 4, 5, 5]


def test_quantiles_are_exact(data, either_plan):
    groups = series(
        [None, 0.0, -0.0, *np.random.default_rng(1).normal(size=150).tolist()]
    ) | {"empty": [None] * 3}
    levels = [0.0, 0.5, 0.95, 1.0]
    stats_df = (
        ranked_histogram(write_grouped_rows(data, groups, "DOUBLE"), ["key"], "value")
        .groupBy("key")
        .agg(weighted_mean("value"), *(quantile("value", level) for level in levels))
    )
    non_null_groups = {
        key: [value for value in values if value is not None]
        for key, values in groups.items()
    }
    assert collect_rows(stats_df) == approx_rows(
        (
            (key, np.mean(values), *np.quantile(values, levels))
            if values
            else (key, *[None] * 5)
        )
        for key, values in non_null_groups.items()
    )


def test_computes_median_and_median_absolute_deviation(data, either_plan):
    groups = series([value / 4 for value in range(-20, 200)])
    stats_df = with_median_and_mad(
        write_grouped_rows(data, groups, "DOUBLE"), ["key"], "value"
    )
    expected = []
    for key, values in groups.items():
        median = statistics.median(values)
        mad = statistics.median(abs(value - median) for value in values)
        expected += [
            (key, index, len(values), median, mad) for index in range(len(values))
        ]
    assert collect_rows(
        stats_df, "key", "place", "population", "median", "mad"
    ) == approx_rows(expected)
