"""End-to-end CLI tests, from argument parsing to output files."""

import json
import re
import shlex

import pytest

from motefield.cli import build_parser, main
from motefield.sources.feed import land_polls
from motefield.sources.store import read_records
from motefield.streaming.air import LiveMap
from motefield.streaming.replay import read_inbox_stream
from tests.builders import (
    make_archive_record,
    timestamp_at,
    make_fleet_poll,
    make_metric_point,
    make_poll,
    make_reading,
    make_record,
    make_request,
)
from tests.comparison import collect_rows, collect_values

PM_MEASURE = ("P2", "20")


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command with ``~`` replaced by the test's temporary directory."""
    return lambda command: main(shlex.split(command.replace("~", str(tmp_path))), spark)


def test_store_lifecycle(spark, data, tmp_path, run, capsys):
    data.write("stored_records", [make_record("5", 10, p2=1.0)])
    data.write(
        "archive_records",
        [
            make_archive_record(1, "5", 0, p2=2.0),
            make_archive_record(2, "5", 10, p2=3.0),
        ],
    )
    (tmp_path / "snapshot.json").write_text(
        json.dumps(
            [make_reading(1, 5, 10, PM_MEASURE), make_reading(2, 5, 20, PM_MEASURE)],
            indent=2,
        )
    )

    assert run("adopt --records ~/data/stored_records.parquet --store ~/store") == 0
    run("ingest --feed ~/snapshot.json --snapshots --store ~/store")
    assert "not_newer" in capsys.readouterr().out
    run(
        "merge-archive --archive ~/data/archive_records.parquet --store ~/store --report ~/report"
    )
    run("compact --store ~/store")
    run("apply-corrections --archive ~/data/archive_records.parquet --store ~/store")
    assert collect_values(read_records(spark, f"{tmp_path}/store"), "p2") == [
        2.0,
        3.0,
        20.0,
    ]
    run("backfill --store ~/store --target ~/indexed --swapped")
    assert collect_values(read_records(spark, f"{tmp_path}/indexed"), "aqi") == [
        1,
        1,
        2,
    ]
    assert (
        run(
            "deliver --store ~/store --sink ~/sink --outcomes ~/outcomes --batch-size 2"
        )
        == 0
    )
    assert capsys.readouterr().out.splitlines()[-3:] == [
        "1 days compacted",
        "1 records inserted or updated",
        "2 batches delivered",
    ]


def test_ingest_service_resumes_from_checkpoint(spark, data, tmp_path, run):
    readings = [
        make_reading(1, 5, 10, PM_MEASURE),
        make_reading(2, 5, 20, ("P2", "16.5")),
    ]
    for cycle in (1, 2):
        land_polls(
            data.write("feed_polls", [make_poll(cycle, readings[:cycle], cycle=cycle)]),
            f"{tmp_path}/feed",
        )
        run(
            "ingest-service --feed ~/feed --store ~/store --state ~/state --drain --continuous --sink ~/sink"
        )
    assert collect_rows(
        read_records(spark, f"{tmp_path}/store"), "polled_at", "aqi"
    ) == [(timestamp_at(1), 2), (timestamp_at(2), 1)]
    assert len(list((tmp_path / "sink").rglob("*.csv.gz"))) == 2


def test_late_readings_are_recovered_and_old_records_expire(
    data, tmp_path, run, capsys
):
    polls = [
        make_poll(1, [make_reading(1, 5, 0, PM_MEASURE)]),
        make_poll(2, [make_reading(2, 5, -86_400, ("signal", "-70"))], cycle=10),
    ]
    land_polls(data.write("feed_polls", polls), f"{tmp_path}/feed")
    run("ingest-service --feed ~/feed --store ~/store --state ~/state --drain")
    run("recover --feed ~/feed --store ~/store")
    run("selectors --store ~/store")
    run("expire --store ~/store --raw-days 1")
    assert re.search(
        "(?s)1 records recovered.*signal.*1 days summarised", capsys.readouterr().out
    )


def test_watch_fleet_rerun_does_not_duplicate_log_lines(spark, data, tmp_path, run):
    data.write(
        "fleet_polls", [make_fleet_poll(1, 0, [("a", "pending")])]
    ).write.parquet(f"{tmp_path}/polls/1")
    data.write("fleet_metrics", [make_metric_point("a", 0, 55.0)]).write.parquet(
        f"{tmp_path}/points/1"
    )
    for _ in range(2):
        run(
            "watch-fleet --polls ~/polls --metrics ~/points --logs ~/logs --state ~/state --drain --final"
        )
    (log_file,) = (tmp_path / "logs").rglob("*.csv")
    assert log_file.read_text() == "2024-03-01 00:00:00,a,pending,,55.0\n"
    run("group-markers --logs ~/logs --out ~/markers")
    assert collect_values(spark.read.parquet(f"{tmp_path}/markers"), "group_name") == [
        "web"
    ]


def test_dashboard_and_export(spark, data, tmp_path, run):
    data.write(
        "stored_records",
        [
            make_record("1", 0, p1=5.0),
            make_record("1", 60, p1=15.0),
            make_record("1", 120, p1=25.0),
        ],
    )
    selection = (
        "--store ~/data/stored_records.parquet --measure p1 --to '2024-03-01 00:01'"
    )
    run(f"dashboard {selection} --out ~/panels")
    assert collect_values(
        spark.read.parquet(f"{tmp_path}/panels").filter("panel = 'evolution'"), "value"
    ) == [5.0, 15.0]
    run(f"export {selection} --where 'value >= 12' --out ~/export")
    assert collect_values(
        spark.read.csv(f"{tmp_path}/export", header=True), "value"
    ) == ["15.0"]


def test_saved_models_forecast_from_latest_hour(spark, data, tmp_path, run):
    levels = {"clean": 5.0, "dusty": 80.0}
    rows = [
        make_record(name, timestamp_at(hours=hour), location_id=name, p1=levels[name])
        for name in levels
        for hour in range(30)
    ]
    data.write("stored_records", rows)
    run("train --store ~/data/stored_records.parquet --models ~/models")
    run(
        "outlook --store ~/data/stored_records.parquet --models ~/models --out ~/outlook"
    )
    assert collect_rows(spark.read.parquet(f"{tmp_path}/outlook")) == [
        (
            "clean",
            timestamp_at(hours=29),
            5.0,
            pytest.approx(5.0),
            pytest.approx(0.0, abs=0.05),
        ),
        (
            "dusty",
            timestamp_at(hours=29),
            80.0,
            pytest.approx(80.0),
            pytest.approx(1.0, abs=0.05),
        ),
    ]


def test_fleet_commands(spark, data, tmp_path, run):
    data.write(
        "fleet_polls",
        [
            make_fleet_poll(1, 0, [("a", "pending")]),
            make_fleet_poll(2, 70, [("a", "terminated")]),
        ],
    )
    data.write("fleet_metrics", [make_metric_point("a", 60, 55.0)])
    run(
        "sample-fleet --polls ~/data/fleet_polls.parquet --metrics ~/data/fleet_metrics.parquet --log ~/log"
    )
    run("log-markers --logs ~/log --one-log --out ~/plot")
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/plot/markers"), "started_at", "stop_cpu"
    ) == [(timestamp_at(0), 55.0)]
    run(
        "scaling --metrics ~/data/fleet_metrics.parquet --high-cpu 50 --high-minutes 1 --out ~/decisions"
    )
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/decisions"), "decided_at", "action"
    ) == [(timestamp_at(120), "scale_out")]


def test_load_report_exits_nonzero_on_slo_violation(data, run):
    data.write("load_requests", [make_request(1, 0, 90)])
    assert (
        run("load-report --requests ~/data/load_requests.parquet --out ~/strict") == 1
    )
    assert (
        run(
            "load-report --requests ~/data/load_requests.parquet --out ~/lenient --p95-ms 90"
        )
        == 0
    )


def test_runs_query_and_streaming_job_by_name(spark, data, tmp_path, run, capsys):
    data.write(
        "load_requests", [make_request(1, 0, 90), make_request(2, 1, 200)]
    ).write.parquet(f"{tmp_path}/inbox/1")
    run("query endpoint_metrics --data ~/data")
    assert "145.0" in capsys.readouterr().out
    run("live apdex --inbox ~/inbox --state ~/state --drain")
    run("live-table apdex --state ~/state --out ~/table")
    assert collect_values(spark.read.parquet(f"{tmp_path}/table"), "apdex") == [0.75]


@pytest.mark.parametrize(
    ("line", "message"),
    [
        ("scaling --metrics ~/missing", "Path does not exist"),
        ("scaling --metrics ~ --low-cpu 90", "must not exceed"),
        (
            "live slow_requests --inbox ~ --state ~/state",
            "load_requests, fleet_metrics",
        ),
    ],
)
def test_usage_error_prints_message_and_exits_with_code_2(run, capsys, line, message):
    with pytest.raises(SystemExit, match="2"):
        run(line)
    assert message in capsys.readouterr().err


def test_running_job_processes_new_files(spark, data, tmp_path):
    (tmp_path / "inbox").mkdir()
    job = LiveMap(spark, f"{tmp_path}/job")
    streaming_query = job.start(
        read_inbox_stream(spark, f"{tmp_path}/inbox", *job.inputs), every_seconds=0.2
    )
    try:
        for cycle, (event_seconds, value) in enumerate([(-10, "20"), (-20, "90")]):
            readings = data.write(
                "feed_readings",
                [make_reading(cycle, 5, event_seconds, ("P2", value), cycle=cycle)],
            )
            readings.write.parquet(f"{tmp_path}/written")
            (tmp_path / "written").rename(tmp_path / "inbox" / str(cycle))
            streaming_query.processAllAvailable()
            assert collect_rows(job.result(), "event_time", "aqi") == [
                (timestamp_at(-10), 2)
            ]
    finally:
        streaming_query.stop()


def test_trigger_interval_defaults_to_ten_seconds():
    assert (
        build_parser()
        .parse_args("ingest-service --feed a --store b --state c".split())
        .every
        == 10
    )


def test_help_lists_queries(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["query", "--help"])
    assert "pollution_hotspots" in capsys.readouterr().out
