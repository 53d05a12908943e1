"""Tests for instance listings, the fleet log and the scaling policy."""

import pytest

from motefield.plans.fleet import elasticity, inventory, logs, queries, scaling
from motefield.plans.fleet.metrics import RAM, sample_fleet, write_fleet_log
from motefield.plans.fleet.scaling import ScalingPolicy
from tests.builders import (
    timestamp_at,
    sensor_timestamp_at,
    make_fleet_poll,
    make_metric_point,
)
from tests.comparison import approx_rows, collect_rows, collect_values


def minutes(values: list[float | None]) -> list[dict]:
    return [
        make_metric_point("a", 60 * minute, value)
        for minute, value in enumerate(values)
    ]


def test_last_complete_entry_per_instance_is_effective(data):
    first = [("a", "pending"), None, (None, "running")]
    last = [("b", "running"), ("a", "running"), ("a", None)]
    polls = data.write(
        "fleet_polls",
        [
            make_fleet_poll(1, 0, first, None, [], last),
            make_fleet_poll(2, 5),
            {"poll_id": 3},
        ],
    )
    assert collect_rows(
        inventory.listed_instances(polls),
        "reservation_no",
        "instance_no",
        "instance_id",
        "effective",
    ) == [
        (1, 1, "a", False),
        (1, 2, None, False),
        (1, 3, None, False),
        (4, 1, "b", True),
        (4, 2, "a", True),
        (4, 3, "a", False),
    ]
    assert collect_rows(inventory.find_size_periods(polls)) == [
        ("web", 1, 2, timestamp_at(0), None, 1)
    ]


def test_fleet_log_uses_only_metrics_available_at_poll_time(data, tmp_path):
    states = {
        0: "pending",
        10: "running",
        20: "running",
        30: "running",
        200: "running",
        300: "terminated",
    }
    polls = [
        make_fleet_poll(second, second, [("a", state)])
        for second, state in (states | {310: "terminated"}).items()
    ]
    points = [
        make_metric_point("a", 15, 10.0),
        make_metric_point("a", 19, 30.0, delay=11),
        make_metric_point("a", 20, 80.0, delay=11),
    ]
    points += [
        make_metric_point("a", 25, 40.0, RAM),
        make_metric_point("a", 26, None),
        make_metric_point("a", 27, 99.0, "disk_used_percent"),
    ]
    write_fleet_log(
        data.write("fleet_polls", polls),
        data.write("fleet_metrics", points),
        f"{tmp_path}/log",
    )
    assert "".join(
        file.read_text() for file in sorted((tmp_path / "log").glob("*.csv"))
    ).splitlines() == [
        f"{sensor_timestamp_at(0)},a,pending,,",
        f"{sensor_timestamp_at(10)},a,running,,",
        f"{sensor_timestamp_at(30)},a,running,40.0,20.0",
        f"{sensor_timestamp_at(200)},a,running,40.0,80.0",
        f"{sensor_timestamp_at(300)},a,terminated,,",
    ]


def test_plot_markers_follow_file_order_and_are_offset_to_avoid_overlap(
    spark, tmp_path
):
    # Synthetic log with a header, malformed lines and a backward clock jump.
    lines = [
        "timestamp,instance_id,state,ram,cpu",
        f"{sensor_timestamp_at(9)},c,pending,,50",
        f"{sensor_timestamp_at(9)},a,running,1,61",
        "",
    ]
    lines += [
        f"{sensor_timestamp_at(9)},b,running,n/a,1",
        f"{sensor_timestamp_at(9)},b,running,,",
        "2024-03",
        f"{sensor_timestamp_at(2)},c,terminated,,41.5",
    ]
    (tmp_path / "fleet.csv").write_text("\n".join(lines))
    markers = logs.write_plot_data(
        logs.read_logs(spark, f"{tmp_path}/fleet.csv"), f"{tmp_path}/plot"
    )

    assert collect_rows(markers.drop("file_name")) == [
        ("a", timestamp_at(9), 61.0, 2.0, False, None, None, 1),
        ("b", timestamp_at(9), None, 4.0, False, None, None, 1),
        ("c", timestamp_at(9), 0.0, 0.0, True, timestamp_at(2), 41.5, 2),
    ]
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/plot/series"),
        "line_no",
        "status",
        "above_60",
        "line",
    ) == [
        (1, "header", None, None),
        (2, "ok", False, None),
        (3, "ok", True, None),
        (4, "blank", None, None),
        (5, "malformed", None, lines[4]),
        (6, "ok", None, None),
        (7, "malformed", None, "2024-03"),
        (8, "ok", False, None),
    ]


def test_minute_without_data_ends_breach(data):
    metrics = data.write(
        "fleet_metrics",
        minutes([70.0, 70.0, None, 61.0, 62.0, 63.0, 60.0] + [10.0] * 14),
    )
    assert collect_rows(scaling.find_breaches(metrics)) == [
        (
            "web",
            timestamp_at(180),
            "high",
            timestamp_at(360),
            timestamp_at(360),
            3,
            62.0,
        )
    ]


@pytest.mark.parametrize(
    ("policy", "decided_minutes"),
    [
        (ScalingPolicy(), [3, 6, 12]),
        (ScalingPolicy(cooldown_s=0), [3, 4, 5, 6, 7, 12]),
        (ScalingPolicy(high_minutes=1, low_minutes=1), [1, 4, 7, 10]),
        (ScalingPolicy(cooldown_s=540), [3, 12]),
    ],
)
def test_scaling_decisions_respect_cooldown(data, policy, decided_minutes):
    decisions = scaling.compute_scaling_decisions(
        data.write("fleet_metrics", minutes([90.0] * 7 + [10.0] * 2 + [90.0] * 3)),
        policy,
    )
    assert collect_values(decisions, "decided_at") == [
        timestamp_at(minutes=minute) for minute in decided_minutes
    ]


def test_scale_in_cannot_remove_last_instance(data):
    decisions = scaling.compute_scaling_decisions(
        data.write("fleet_metrics", minutes([41.9] * 15))
    )
    assert collect_rows(decisions) == [
        ("web", timestamp_at(minutes=15), "scale_in", 41.9, 1, False)
    ]


@pytest.mark.parametrize("settings", [{"low_cpu": 70}, {"high_minutes": 0}])
def test_invalid_scaling_policy_is_rejected(settings):
    with pytest.raises(ValueError):
        ScalingPolicy(**settings)


def test_scaling_reactions_and_usage_for_single_scale_out(data):
    instance_b_states = {
        0: None,
        200: "pending",
        1800: "running",
        2700: "terminated",
        3600: "terminated",
    }
    rows = [
        make_fleet_poll(second, second, [("a", "running"), ("b", state)])
        for second, state in instance_b_states.items()
    ]
    polls = data.write("fleet_polls", rows)
    decisions = scaling.compute_scaling_decisions(
        data.write("fleet_metrics", minutes([90] * 6))
    )
    assert collect_rows(elasticity.match_scaling_reactions(decisions, polls)) == [
        ("web", timestamp_at(180), "scale_out", "b", timestamp_at(200), 20.0),
        ("web", timestamp_at(360), "scale_out", None, None, None),
    ]
    assert collect_rows(elasticity.usage(polls)) == approx_rows(
        [("web", 1.0, 1.25, 2, 0.375)]
    )


def test_instance_launch_matches_one_decision_even_if_first_seen_running(
    data, either_plan
):
    new_instances = {
        0: [],
        400: [("b", "running")],
        900: [("b", "running"), ("c", "pending")],
    }
    polls = data.write(
        "fleet_polls",
        [
            make_fleet_poll(second, second, [("a", "running"), *instances])
            for second, instances in new_instances.items()
        ],
    )
    decisions = scaling.compute_scaling_decisions(
        data.write("fleet_metrics", minutes([90] * 9))
    )
    assert collect_rows(
        elasticity.match_scaling_reactions(decisions, polls),
        "decided_at",
        "instance_id",
    ) == [
        (timestamp_at(180), None),
        (timestamp_at(360), "b"),
        (timestamp_at(540), "c"),
    ]


@pytest.mark.parametrize("extreme", [1.8e19, -1.7e308])
def test_extreme_value_does_not_affect_means_of_later_windows(data, extreme):
    polls = data.write(
        "fleet_polls",
        [
            make_fleet_poll(second, second, [("a", "pending")])
            for second in (100, 200, 1000)
        ],
    )
    points = data.write(
        "fleet_metrics",
        [
            make_metric_point("a", 0, extreme),
            make_metric_point("a", 50, 120.25),
            make_metric_point("a", 990, 40.0),
        ],
    )
    means = collect_rows(sample_fleet(polls, points), "poll_id", "cpu")
    assert means == approx_rows([(100, extreme / 2), (200, 120.25), (1000, 40.0)])


def test_launch_markers_are_offset_independently_per_group(data):
    web_instances = [("a", "pending"), ("b", "pending")]
    data.write(
        "fleet_polls",
        [
            make_fleet_poll(1, 0, web_instances),
            make_fleet_poll(2, 0, [("c", "pending")], group="api"),
        ],
    )
    data.write("fleet_metrics", [])
    markers = data.run(queries.sampled_fleet_markers)
    assert collect_rows(markers, "group_name", "marker_cpu") == [
        ("api", 0.0),
        ("web", 0.0),
        ("web", 2.0),
    ]


def test_state_duration_spans_group_changes_and_gaps(data):
    observations = [
        (1, 0, "pending"),
        (2, 5, None),
        (3, 10, "pending"),
        (5, 30.5, "Running"),
        (4, 30.5, "running"),
    ]
    data.write(
        "fleet_polls",
        [
            make_fleet_poll(n, second, [("a", state)], group=str(n))
            for n, second, state in observations
        ],
    )
    assert collect_rows(data.run(queries.fleet_state_changes)) == [
        ("a", 4, "4", timestamp_at(30.5), "pending", "running", 30.5),
        ("a", 5, "5", timestamp_at(30.5), "running", "Running", 0.0),
    ]
