"""Tests for temporal joins and windows against brute-force reference implementations."""

import random
from statistics import fmean

from motefield.functions.times import MICROS
from motefield.operators.intervals import IntervalIndex, range_summary
from motefield.operators.temporal import (
    as_of_join,
    average_active_intervals,
    add_next_timestamp,
    aggregate_trailing_window,
)
from tests.builders import timestamp_at
from tests.comparison import approx_rows, sort_rows, collect_rows


def generate_skewed_events(seed: int, count: int) -> list[tuple[int, str, int]]:
    """Generate (id, key, second) rows with one hot key and many duplicate (key, second) pairs."""
    rng = random.Random(seed)
    keys = rng.choices(["hot", "cold", f"only-{seed}"], [12, 2, 1], k=count)
    return [(row_id, key, rng.randrange(-50, 150)) for row_id, key in enumerate(keys)]


def write_events(data, name: str, rows: list[tuple[int, str, int]]):
    schema = f"{name}_no BIGINT, key STRING, time TIMESTAMP"
    return data.write(
        name,
        [(row_id, key, timestamp_at(second)) for row_id, key, second in rows],
        schema,
    )


def test_as_of_join_selects_latest_match_and_breaks_ties(data, either_plan):
    left_rows = generate_skewed_events(1, 200)
    right_rows = generate_skewed_events(2, 150)
    input_dfs = [
        write_events(data, *side).toDF("no", "key", "time")
        for side in (("row", left_rows), ("offer", right_rows))
    ]
    joined_df = as_of_join(*input_dfs, ["key"], "time", ["no"])
    expected = [
        (
            row_id,
            max(
                (
                    (right_second, right_id)
                    for right_id, right_key, right_second in right_rows
                    if right_key == key and right_second <= second
                ),
                default=[None],
            )[-1],
        )
        for row_id, key, second in left_rows
    ]
    assert collect_rows(joined_df, "no", "match.no") == expected


def test_next_timestamp_is_strictly_later(data, either_plan):
    rows = generate_skewed_events(10, 150)
    tick_seconds = [
        second for _, _, second in generate_skewed_events(11, 60) if 0 <= second < 120
    ]
    ticks_df = data.write(
        "ticks", [(timestamp_at(second),) for second in tick_seconds], "tick TIMESTAMP"
    )
    events_df = write_events(data, "row", rows)
    assert collect_rows(
        add_next_timestamp(events_df, events_df.time, ticks_df, "next"),
        "row_no",
        "next",
    ) == [
        (
            row_id,
            min(
                (timestamp_at(tick) for tick in tick_seconds if tick > second),
                default=None,
            ),
        )
        for row_id, _, second in rows
    ]


def test_trailing_window_bounds_are_inclusive(data, either_plan):
    values = {
        (key, second): None if row_id < 20 else float(row_id)
        for row_id, key, second in generate_skewed_events(3, 300)
    }
    rows = [
        (key, timestamp_at(second), value, value)
        for (key, second), value in values.items()
    ]
    df = data.write(
        "rows", rows, "key STRING, time TIMESTAMP, total DOUBLE, highest DOUBLE"
    )
    expected = []
    for key, second in values:
        window_values = [
            value
            for t in range(second - 10, second + 1)
            if (value := values.get((key, t))) is not None
        ]
        expected.append(
            (
                key,
                timestamp_at(second),
                sum(window_values) if window_values else None,
                max(window_values, default=None),
            )
        )
    assert collect_rows(
        aggregate_trailing_window(
            df, ["key"], "time", 10 * MICROS, ["total"], ["highest"]
        )
    ) == sort_rows(expected)


def test_large_value_causes_no_precision_loss_in_later_windows(data):
    rows = [
        ("a", timestamp_at(0), 1e30),
        ("a", timestamp_at(11), 0.1),
        ("a", timestamp_at(12), 0.25),
    ]
    df = data.write("rows", rows, "key STRING, time TIMESTAMP, total DOUBLE")
    totals_df = aggregate_trailing_window(df, ["key"], "time", 10 * MICROS, ["total"])
    assert collect_rows(totals_df, "total") == approx_rows([(0.1,), (0.35,), (1e30,)])


def test_averages_intervals_active_at_each_timestamp(data, either_plan):
    rows = generate_skewed_events(4, 150)
    intervals = [
        (key, second, second + row_id // 20 - 1, row_id / 7)
        for row_id, key, second in generate_skewed_events(5, 150)
    ]
    interval_rows = [
        (key, timestamp_at(start), timestamp_at(end), value)
        for key, start, end, value in intervals
    ]
    intervals_df = data.write(
        "spans",
        interval_rows,
        "key STRING, first TIMESTAMP, last TIMESTAMP, value DOUBLE",
    )
    means_df = average_active_intervals(
        write_events(data, "row", rows),
        intervals_df,
        ["key"],
        ["time", "row_no"],
        ["value"],
    )
    expected = []
    for row_id, key, second in rows:
        active_values = [
            value
            for interval_key, start, end, value in intervals
            if interval_key == key and start <= second <= end
        ]
        expected.append((row_id, fmean(active_values) if active_values else None))
    assert collect_rows(means_df, "row_no", "value") == approx_rows(expected)


def test_interval_index_finds_all_intervals_containing_timestamp(data, either_plan):
    durations = [-1, 0, 1, 7, 8, 9, 64, 65, 2**31 - 1]
    rows = generate_skewed_events(6, 100)
    intervals = [
        (*start_event, duration)
        for start_event, duration in zip(generate_skewed_events(7, 45), durations * 5)
    ]
    interval_rows = [
        (interval_id, key, timestamp_at(start), duration)
        for interval_id, key, start, duration in intervals
    ]
    intervals_df = data.write(
        "intervals",
        interval_rows,
        "interval_no BIGINT, key STRING, start TIMESTAMP, seconds INT",
    )
    events_df = write_events(data, "row", rows)
    joined_df = IntervalIndex(
        intervals_df, ["key"], "start", "seconds", events_df, "time"
    ).join(events_df)
    assert collect_rows(joined_df, "row_no", "interval_no") == [
        (row_id, interval_id)
        for row_id, key, second in rows
        for interval_id, interval_key, start, duration in intervals
        if interval_key == key and start <= second < start + duration
    ]


def test_range_summary_handles_overlapping_ranges(data, either_plan):
    points = [
        (key, second, float(row_id))
        for row_id, key, second in generate_skewed_events(8, 250)
    ]
    ranges = {
        (key, second, second + row_id)
        for row_id, key, second in generate_skewed_events(9, 90)
    } | {("hot", -(2**62), 2**62)}
    summary_df = range_summary(
        data.write("ranges", sorted(ranges), "key STRING, lo BIGINT, hi BIGINT"),
        data.write("points", points, "key STRING, at BIGINT, value DOUBLE"),
        ["key"],
    )
    expected = []
    for key, lo, hi in ranges:
        if points_in_range := [
            (second, value)
            for point_key, second, value in points
            if point_key == key and lo <= second <= hi
        ]:
            seconds, values = zip(*points_in_range)
            expected.append(
                (
                    key,
                    lo,
                    hi,
                    len(points_in_range),
                    sum(values),
                    max(values),
                    max(seconds),
                )
            )
    assert collect_rows(summary_df) == sort_rows(expected)
