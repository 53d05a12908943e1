"""Tests for operators that iterate to convergence, both within a single task and as distributed passes."""

import random
import statistics
from unittest.mock import patch

import numpy as np

from motefield.operators.clipping import sigma_clip
from motefield.operators.components import connected_components
from motefield.operators.cooldown import apply_cooldown
from motefield.operators.hulls import HullTree
from motefield.operators.simplify import simplify
from motefield.operators.two_way import fit_two_way
from motefield.session import TASK_GROUP_ROWS, temporary_settings
from motefield.workspace import materialize
from tests.builders import timestamp_at
from tests.comparison import approx_rows, sort_rows, collect_rows


def test_cooldown_starts_at_last_retained_event(data, either_plan):
    seconds_by_key = {
        "hot": sorted(random.Random(1).sample(range(0, 1500, 10), 90)),
        "few": [0, 100, 149, 150, 200, 320],
    }
    events_df = data.write(
        "events",
        [(key, timestamp_at(s)) for key in seconds_by_key for s in seconds_by_key[key]],
        "key STRING, time TIMESTAMP",
    )
    expected = []
    for key, seconds in seconds_by_key.items():
        suppressed_counts = {}
        for second in seconds:
            if suppressed_counts and second - max(suppressed_counts) < 150:
                suppressed_counts[max(suppressed_counts)] += 1
            else:
                suppressed_counts[second] = 0
        expected += [
            (key, timestamp_at(second), count)
            for second, count in suppressed_counts.items()
        ]
    assert collect_rows(apply_cooldown(events_df, ["key"], "time", 150)) == sort_rows(
        expected
    )


def test_sigma_clip_iterates_until_convergence(data, either_plan):
    inliers = [value / 10 for value in range(60)]
    groups = {"hot": inliers * 2 + [30.0, 900.0], None: [4.0] * 50, "single": [-1.0]}
    rows = [(key, value) for key, values in groups.items() for value in values] + [
        ("hot", None),
        ("empty", None),
    ]
    expected = []
    for key, values in groups.items():
        remaining, passes = values, 0
        while True:
            mean, stddev = statistics.fmean(remaining), statistics.pstdev(remaining)
            within_bounds = [
                value for value in remaining if abs(value - mean) <= 3 * stddev + 1e-6
            ]
            if within_bounds == remaining:
                break
            remaining, passes = within_bounds, passes + 1
        expected.append(
            (key, mean, stddev, len(remaining), len(values) - len(remaining), passes)
        )
    assert expected[0][-1] == 2
    assert collect_rows(
        sigma_clip(data.write("rows", rows, "key STRING, p1 DOUBLE"), ["key"], "p1")
    ) == approx_rows(expected)


def douglas_peucker(values: list[float], first: int, last: int) -> list[int]:
    def compute_error(index: int) -> float:
        interpolated = values[first] + (values[last] - values[first]) * (
            index - first
        ) / (last - first)
        return round(abs(values[index] - interpolated), 6)

    split_index = max(range(first + 1, last), key=compute_error, default=None)
    if split_index is None or compute_error(split_index) <= 5:
        return []
    return [
        *douglas_peucker(values, first, split_index),
        split_index,
        *douglas_peucker(values, split_index, last),
    ]


def test_simplify_matches_recursive_douglas_peucker(data, either_plan):
    rng = random.Random(3)
    noisy = [float(rng.randrange(12)) for _ in range(110)]
    noisy[30], noisy[70] = 200.0, -90.0
    series = {
        "noisy": noisy,
        "flat": [2.0] * 60,
        "tied": [0.0, 9.0, 9.0, 0.0],
        "pair": [1.0, 50.0],
        "single": [3.0],
    }
    rows = [
        (key, timestamp_at(index), value)
        for key, values in series.items()
        for index, value in enumerate(values)
    ]
    expected = []
    for key, values in series.items():
        retained_indices = sorted(
            {0, len(values) - 1, *douglas_peucker(values, 0, len(values) - 1)}
        )
        for index, next_index in zip(
            retained_indices, [*retained_indices[1:], len(values)]
        ):
            expected.append(
                (key, timestamp_at(index), values[index], next_index - index - 1)
            )
    points_df = data.write("points", rows, "key STRING, time TIMESTAMP, value DOUBLE")
    assert collect_rows(simplify(points_df, ["key"], "time", "value", 5)) == sort_rows(
        expected
    )


def test_simplify_takes_few_passes_on_long_series_of_equal_spikes(spark, data):
    values = np.random.default_rng(1).uniform(5, 20, 15_000).round(1)
    values[50::100] = 999.9
    rows = [
        (None, timestamp_at(second), value)
        for second, value in enumerate(values.tolist())
    ]
    points_df = data.write("points", rows, "key STRING, time TIMESTAMP, value DOUBLE")
    with (
        temporary_settings(spark, {TASK_GROUP_ROWS: "8000"}),
        patch(
            "motefield.operators.simplify.materialize", wraps=materialize
        ) as materialize_spy,
    ):
        distributed_df = simplify(points_df, ["key"], "time", "value", 5)
    assert 0 < materialize_spy.call_count < 12
    assert collect_rows(distributed_df) == collect_rows(
        simplify(points_df, ["key"], "time", "value", 5)
    )


def test_hull_tree_split_points_match_linear_scan():
    rng = random.Random(4)
    signal_fns = [
        lambda n: 100.0 * (n % 2),
        lambda n: float(rng.randrange(9)),
        lambda n: (-1) ** n * 0.995**n * 80,
    ]
    for signal_fn in signal_fns:
        values = [signal_fn(index) for index in range(400)]
        hull_tree = HullTree(list(range(400)), values, units=1e6)
        segments = [(0, 399)]
        split_indices = []
        while segments:
            first, last = segments.pop()
            if (
                last - first > 1
                and (farthest := hull_tree.farthest(first, last))[0] > 5e6
            ):
                split_indices.append(farthest[1])
                segments += [(first, farthest[1]), (farthest[1], last)]
        assert sorted(split_indices) == douglas_peucker(values, 0, 399)


def test_simplify_avoids_quadratic_scan_on_long_alternating_series(spark):
    points_df = spark.range(200_000).selectExpr(
        "0 AS key", "timestamp_seconds(id) AS time", "100D * (id % 2) AS value"
    )
    assert simplify(points_df, ["key"], "time", "value", 5).count() == 200_000


def test_connected_components_handles_long_path_star_and_multiple_graphs(
    data, either_plan
):
    path = random.Random(4).sample(range(100), 100)
    edges = [("large", a, b) for a, b in zip(path, path[1:])] + [
        ("large", 200, leaf) for leaf in range(201, 230)
    ]
    edges += [("small", 1, 2), ("small", 2, 1), ("small", 3, 4)]
    nodes_by_component = {}
    components_df = connected_components(
        data.write("edges", edges, "graph STRING, a BIGINT, b BIGINT"), ["graph"]
    )
    for graph, node, component in collect_rows(components_df):
        nodes_by_component.setdefault((graph, component), []).append(node)
    assert sorted(nodes_by_component.values()) == [
        list(range(100)),
        [1, 2],
        [3, 4],
        list(range(200, 230)),
    ]


def test_two_way_fit_matches_dense_least_squares(data, either_plan):
    rng = random.Random(5)
    cells_by_key = {
        "large": [
            (unit, period)
            for unit in range(30)
            for period in range(4)
            if rng.random() < 0.7
        ],
        "unconnected": [(0, 0), (0, 1), (1, 0), (1, 1), (2, 5), (3, 5), (3, 6)],
        "single": [(0, 0), (0, 1)],
    }
    rows, expected = [], []
    for key, cells in cells_by_key.items():
        values = [rng.gauss(unit / 10 + period, 1) for unit, period in cells]
        design_matrix = np.hstack([np.eye(30)[list(column)] for column in zip(*cells)])
        fitted = design_matrix @ np.linalg.lstsq(design_matrix, values)[0]
        rows += [(key, *cell, value) for cell, value in zip(cells, values)]
        expected += [(key, *cell, value) for cell, value in zip(cells, fitted)]
    df = data.write(
        "cells", rows, "key STRING, unit BIGINT, period BIGINT, value DOUBLE"
    )
    fitted_df = fit_two_way(df, ["key"], "unit", "period", "value")
    assert collect_rows(fitted_df, "key", "unit", "period", "fitted") == approx_rows(
        expected
    )
