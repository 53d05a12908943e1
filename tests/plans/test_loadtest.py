"""Tests for load-test reports."""

import json

from motefield.plans.loadtest import capacity, latency, queries
from motefield.plans.loadtest.latency import LatencyObjectives
from motefield.session import HOT_GROUP_ROWS, temporary_settings
from tests.builders import (
    timestamp_at,
    make_fleet_poll,
    make_metric_point,
    make_request,
)
from tests.comparison import approx_rows, collect_rows
from tests.usage import logged_tasks


def runs(*latencies: list[float | None]) -> list[dict]:
    return [
        make_request(100 * run_id + i, 100 * run_id + i, latency_ms, run_id)
        for run_id, run_latencies in enumerate(latencies, 1)
        for i, latency_ms in enumerate(run_latencies)
    ]


def test_report_deduplicates_requests(data, tmp_path):
    requests = data.write(
        "load_requests", runs([50, 100, 101, 400, 401, None], [75], [None]) * 2
    )
    assert collect_rows(
        latency.write_report(requests, f"{tmp_path}/report")
    ) == approx_rows(
        [
            (1, 6, 5, 400.8, 400.96, False, 0.6),
            (2, 1, 1, 75.0, 75.0, True, 1.0),
            (3, 1, 0, None, None, False, None),
        ]
    )
    lines = [
        line
        for file in (tmp_path / "report").glob("*.json")
        for line in file.read_text().splitlines()
    ]
    assert {run["run_id"]: run["apdex"] for run in map(json.loads, lines)} == {
        1: 0.6,
        2: 1.0,
        3: None,
    }


def test_report_uses_custom_latency_objectives(data):
    report = latency.report(
        data.write("load_requests", runs([50, 300])),
        LatencyObjectives(300, 300, apdex_ms=25),
    )
    assert collect_rows(report, "passed", "apdex") == [(True, 0.25)]


def test_request_is_counted_in_each_overlapping_phase(data):
    phases = [
        (1, 1, "ramp", timestamp_at(0), 10, 0.5),
        (2, 1, None, timestamp_at(10), 5, None),
        (3, 1, "all", timestamp_at(0), 15, 1.0),
    ]
    phases += [
        (4, 2, "other run", timestamp_at(0), 15, 1.0),
        (5, 1, "no time", timestamp_at(0), 0, 1.0),
    ]
    requests = [
        make_request(1, 0, 10),
        make_request(2, 10, None),
        make_request(3, 12, 30, user=2),
        make_request(4, 15, 99, user=3),
    ]
    result = latency.summarise_by_phase(
        data.write("load_phases", phases), data.write("load_requests", requests)
    )
    assert collect_rows(
        result, "phase_id", "planned_users", "new_users", "requests", "mean_ms"
    ) == [
        (1, 5.0, 1, 1, 10.0),
        (2, 0.0, 1, 2, 30.0),
        (3, 15.0, 2, 3, 20.0),
        (4, 15.0, 0, 0, None),
        (5, 0.0, 0, 0, None),
    ]


def test_peak_concurrency_treats_session_bounds_as_inclusive(data):
    user_times = [(1, 0), (1, 10), (2, 10), (2, 30), (3, 10), (4, 30)]
    requests = data.write(
        "load_requests",
        [
            make_request(n, second, 1, user=user)
            for n, (user, second) in enumerate(user_times)
        ],
    )
    assert collect_rows(capacity.compute_peak_concurrency(requests)) == [
        (1, 4, 3, timestamp_at(10), 7.5)
    ]


def test_latency_distribution_distance_between_consecutive_runs(data):
    requests = data.write(
        "load_requests", runs([1, 2], [2, 1, 1, 2], [None], [2, 3, 3, 3], [9])
    )
    assert collect_rows(
        latency.compare_consecutive_runs(requests),
        "run_id",
        "previous_run_id",
        "distance",
    ) == [
        (1, None, None),
        (2, 1, 0.0),
        (4, 2, 0.75),
        (5, 4, 1.0),
    ]


def test_scale_out_effect_windows_are_end_exclusive(data):
    data.write(
        "fleet_polls",
        [
            make_fleet_poll(1, 0, [("b", "pending")]),
            make_fleet_poll(2, 200, [("b", "running")]),
        ],
    )
    cpu_by_second = {19: 1000.0, 20: 80.0, 199.5: 60.0, 200: 30.0, 380: 1000.0}
    data.write(
        "fleet_metrics",
        [
            make_metric_point("a", second, value)
            for second, value in cpu_by_second.items()
        ]
        * 2,
    )
    data.write(
        "load_requests",
        [
            make_request(1, 379, 40),
            make_request(1, 379, 40),
            make_request(2, 379, 10),
            make_request(3, 30, None),
        ],
    )
    assert collect_rows(data.run(queries.scale_out_effect)) == [
        ("b", 2, "web", timestamp_at(200), 70.0, 30.0, None, 25.0)
    ]
    data.assert_as_stated(queries.load_timeline)
    data.assert_as_stated(queries.instance_capacity)


def test_endpoint_metrics_group_by_exact_endpoint_and_include_error_latency(data):
    root_requests = [
        make_request(1, 0, 10),
        make_request(2, 1, 20, status_code=399),
        *[make_request(3, 2, 120, status_code=400)] * 2,
    ]
    other_requests = [
        make_request(4, 3, None),
        make_request(5, 4, None, endpoint=None),
        make_request(6, 5, 7, endpoint="//"),
    ]
    other_requests.append(make_request(7, 0, 9, run=2))
    data.write("load_requests", root_requests + other_requests)
    assert collect_rows(data.run(queries.endpoint_metrics)) == approx_rows(
        [
            (1, None, 1, 1, 0, None, None, None, None, None),
            (1, "/", 4, 1, 1, 10.0, 50.0, 120.0, 110.0, 118.0),
            (1, "//", 1, 0, 0, 7.0, 7.0, 7.0, 7.0, 7.0),
            (2, "/", 1, 0, 0, 9.0, 9.0, 9.0, 9.0, 9.0),
        ]
    )


def test_scale_out_effect_keeps_shuffle_rows_per_task_bounded_as_history_grows(
    spark, data, tmp_path
):
    data.write(
        "fleet_polls",
        [
            make_fleet_poll(1, 0, [("b", "pending")]),
            make_fleet_poll(2, 200, [("b", "running")]),
        ],
    )
    data.write("load_requests", [make_request(1, 379, 40)])
    for point_count in (2000, 8000):
        data.write(
            "fleet_metrics",
            [make_metric_point("a", 20 * i, float(i)) for i in range(point_count)],
        )
        with temporary_settings(spark, {HOT_GROUP_ROWS: "100"}), logged_tasks(
            spark, tmp_path / str(point_count)
        ) as tasks:
            assert collect_rows(data.run(queries.scale_out_effect)) == [
                ("b", 2, "web", timestamp_at(200), 5.0, 14.0, None, 40.0)
            ]
        assert max(task.shuffled_rows for task in tasks) < 1000
