"""Tests that streaming jobs produce the expected results regardless of batch boundaries, even if every batch is retried."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from motefield.plans.store.ingest import Ingest
from motefield.streaming import queries
from motefield.streaming.air import LiveDailyIndex, LiveMap
from motefield.streaming.feed import LiveWindowMeans, ReadingVerdicts, SilenceNotices
from motefield.streaming.fleet import LiveFleetMeans, LiveInstanceStates
from motefield.streaming.ingest import simulate_ingest_recovery
from motefield.streaming.loadtest import LiveApdex, SlowRequestContext
from motefield.streaming.replay import stage_deliveries, replay
from motefield.streaming.sampler import FleetSampler
from motefield.streaming.scaling import LiveScalingDecisions
from tests.builders import (
    timestamp_at,
    make_fleet_poll,
    make_metric_point,
    make_poll,
    make_reading,
    make_record,
    make_request,
)
from tests.comparison import collect_rows, collect_values


def unruly_readings(generator: random.Random) -> list[dict]:
    """Generate on-time, conflicting duplicate, late, future-dated and null-timestamp readings from intermittent sensors."""
    rows = []
    for cycle in range(0, 3600, 300):
        for sensor in generator.sample([1, 2, 3, 4, 5, None], 4):
            event_seconds = cycle - generator.choice(
                [0, 0, 100, 290, 291, 300, 600, 900, 901, -50]
            )
            measures = [
                (name, generator.choice(["5", "30", "11.5", "x"]))
                for name in ("P1", "P2", "P2", "")
            ]
            timestamp = generator.choice([event_seconds] * 9 + [None])
            reading = make_reading(
                10 * event_seconds + (sensor or 0),
                sensor,
                timestamp,
                *measures,
                location=sensor,
                cycle=cycle,
            )
            rows += [reading] * generator.choice([1, 1, 2])
    return rows


def unruly_points(generator: random.Random) -> list[dict]:
    """Generate metric points for high, low, then high load, including duplicates, late arrivals and null values."""
    rows = []
    for second in range(0, 2400, 15):
        value = (
            generator.uniform(10, 40)
            if 600 <= second < 2000
            else generator.uniform(65, 95)
        )
        name = generator.choice(["cpu_usage_user"] * 5 + ["mem_used_percent"])
        delays = [0, *generator.choices([-1, 5, 120, 121, 600, 601], k=2)]
        rows += [
            make_metric_point(generator.choice("ab"), second, value, name, delay)
            for delay in delays
        ]
    quiet_group_points = [
        make_metric_point("c", 60 * minute, 90.0, group="quiet") for minute in range(3)
    ]
    return [
        *rows,
        *quiet_group_points,
        make_metric_point("a", 30, None),
        make_metric_point("d", 30, 50.0, group=None),
    ]


def unruly_requests(generator: random.Random) -> list[dict]:
    latencies = [None, 20, 100, 101, 400, 401]
    rows = [
        make_request(second, second, generator.choice(latencies), second // 1000)
        for second in range(0, 2500, 15)
    ]
    return rows + generator.sample(rows, 30)


def unruly_listings(generator: random.Random) -> list[dict]:
    def generate_instances() -> list[tuple]:
        return [
            (
                generator.choice("abcd"),
                generator.choice(["pending", "running", "running", None]),
            )
            for _ in range(3)
        ]

    polls = [
        make_fleet_poll(poll_id, 50 * (poll_id // 2), generate_instances())
        for poll_id in range(40)
    ]
    return [*polls, make_fleet_poll(99, 0, [("gone", "running")])]


def unruly_records(generator: random.Random) -> list[dict]:
    values = [None, -1.0, 11.0, 12.0, 80.0]
    return [
        make_record(
            "1",
            timestamp_at(hours=hour),
            location_id=location,
            p1=generator.choice(values),
            p2=generator.choice(values),
        )
        for location, step in (("dense", 1), ("sparse", 110))
        for hour in (quarter / 4 for quarter in range(0, 400, step))
    ]


EDGE_CASE_BUILDERS = {
    "feed_readings": unruly_readings,
    "fleet_metrics": unruly_points,
    "load_requests": unruly_requests,
    "fleet_polls": unruly_listings,
    "stored_records": unruly_records,
}


def prepare_job(job_class, data, base_dir):
    for source in job_class.inputs:
        data.write(source.table, EDGE_CASE_BUILDERS[source.table](random.Random(1)))
    return job_class(data.spark, str(base_dir / "job"))


@pytest.mark.parametrize(
    ("job_class", "query"),
    [
        (ReadingVerdicts, queries.stream_changed_rows),
        (SilenceNotices, queries.stream_silent_sensors),
        (LiveWindowMeans, queries.stream_mean_5min),
        (LiveMap, queries.stream_aqi_map),
        (LiveDailyIndex, queries.stream_aqi_24h),
        (LiveInstanceStates, queries.stream_instance_states),
        (LiveFleetMeans, queries.stream_fleet_means),
        (FleetSampler, queries.stream_fleet_sampler),
        (LiveScalingDecisions, queries.stream_scaling_alerts),
        (LiveApdex, queries.stream_apdex),
        (SlowRequestContext, queries.stream_slow_request_context),
    ],
)
def test_output_is_exactly_once_despite_failure_after_each_write(
    spark, data, tmp_path, job_class, query
):
    class Interrupted(job_class):
        def write_batch(self, batch, label):
            super().write_batch(batch, label)
            raise InterruptedError("stopped before the progress was saved")

    job = prepare_job(job_class, data, tmp_path)
    for streams in stage_deliveries(job, data.path, deliveries=3):
        with pytest.raises(
            StreamingQueryException, match="before the progress was saved"
        ):
            Interrupted(spark, job.folder).drain(*streams)
        job.drain(*streams)
    job.finish()
    assert not job.result().isEmpty()
    data.assert_as_stated(query, job.result())


def test_very_late_record_updates_affected_windows(spark, data, tmp_path):
    rows = [
        make_record("1", timestamp_at(hours=hour), p1=float(hour))
        for hour in (1, 30, 200, 23)
    ]
    job = LiveDailyIndex(spark, f"{tmp_path}/job")
    for label, batch_rows in (("on-time", rows[:-1]), ("late", rows[-1:])):
        job.write_batch(job.transform(data.write("stored_records", batch_rows)), label)
    assert job.table.read_write("late").count() == 24
    data.write("stored_records", rows)
    data.assert_as_stated(queries.stream_aqi_24h, job.result())


def test_expired_readings_are_evicted_from_deduplication_state(spark, data, tmp_path):
    job = prepare_job(LiveWindowMeans, data, tmp_path)
    assert min(
        collect_values(replay(job, data.path, deliveries=4), "window_start")
    ) <= timestamp_at(0)
    assert min(
        collect_values(
            spark.read.format("statestore").load(job.checkpoint), "key.event_time"
        )
    ) > timestamp_at(900)


def test_state_retains_only_pending_requests_and_joinable_points(spark, data, tmp_path):
    data.write(
        "load_requests",
        [make_request(1, 479, 500), make_request(2, 480, 500), make_request(3, 590, 5)],
    )
    data.write(
        "fleet_metrics",
        [make_metric_point("a", second, 50.0) for second in (0, 419, 420, 600)],
    )
    job = SlowRequestContext(spark, f"{tmp_path}/job")
    replay(job, data.path, deliveries=1)
    assert collect_rows(job.carried.read(), "request_id", "ts") == [
        (None, timestamp_at(420)),
        (None, timestamp_at(600)),
        (2, timestamp_at(480)),
    ]


def test_points_are_evicted_in_batches_without_requests(spark, data, tmp_path):
    job = SlowRequestContext(spark, f"{tmp_path}/job")
    for batch_id, requests in enumerate([[make_request(1, 9000, 5)], [], []]):
        points = data.write(
            "fleet_metrics",
            [
                make_metric_point("a", 1000 * batch_id + second, 50.0)
                for second in range(100)
            ],
        )
        job.write_batch(
            job.transform(data.write("load_requests", requests), points),
            f"batch-{batch_id}",
        )
        assert job.carried.read().isEmpty()


def test_sampler_waits_for_metrics_and_preserves_special_characters(
    spark, data, tmp_path
):
    # Synthetic names that need escaping in a CSV line or a directory name.
    instances = [('a,"b"\r\n', "pending"), ("", "pending"), (" c\\", "pending")]
    data.write(
        "fleet_polls",
        [
            make_fleet_poll(1, 500, instances, group="ü/" * 200),
            make_fleet_poll(2, 600, instances[2:], group=""),
        ],
    )
    data.write(
        "fleet_metrics",
        [
            make_metric_point(" c\\", second, float(second))
            for second in (300, 419, 420, 600)
        ],
    )
    job = FleetSampler(spark, f"{tmp_path}/job")
    (streams,) = stage_deliveries(job, data.path, deliveries=1)
    job.drain(*streams)
    assert collect_rows(job.carried.read(), "poll_id", "ts") == [
        (None, timestamp_at(420)),
        (None, timestamp_at(600)),
        (2, None),
    ]
    for _ in range(2):
        job.finish()
    assert collect_rows(job.result().filter("cpu > 0"), "logged_at", "cpu") == [
        (timestamp_at(500), 419.5),
        (timestamp_at(600), 510.0),
    ]
    data.assert_as_stated(queries.stream_fleet_sampler, job.result())


def test_batch_reads_only_existing_rows_matching_its_keys(spark, data, tmp_path):
    job = LiveInstanceStates(spark, f"{tmp_path}/job")
    for batch_id, instance_ids in enumerate(["abc", "b"]):
        polls = [
            make_fleet_poll(
                batch_id,
                batch_id,
                [(instance_id, "running") for instance_id in instance_ids],
            )
        ]
        batch = job.transform(data.write("fleet_polls", polls))
        job.write_batch(batch, f"batch-{batch_id}")
    assert collect_rows(
        job.table.read(matching=batch.select("instance_id")), "instance_id", "last_seen"
    ) == [("b", timestamp_at(1))]
    assert job.table.read_write("batch-1").count() == 1


def test_apdex_stream_is_stateless(data, tmp_path):
    replay(prepare_job(LiveApdex, data, tmp_path), data.path)
    assert not (tmp_path / "job" / "checkpoint" / "state").exists()


def test_scaling_decision_is_emitted_only_after_minute_window_closes(data, tmp_path):
    points = [
        make_metric_point("a", 60 * minute, 90.0, group="quiet") for minute in range(3)
    ]
    data.write(
        "fleet_metrics",
        points + [make_metric_point("b", 60 * minute, 90.0) for minute in range(7)],
    )
    job = LiveScalingDecisions(data.spark, f"{tmp_path}/job")
    (streams,) = stage_deliveries(job, data.path, deliveries=1)
    job.drain(*streams)
    assert collect_rows(job.result(), "group_name", "decided_at") == [
        ("quiet", timestamp_at(180)),
        ("web", timestamp_at(180)),
    ]
    job.finish()
    assert collect_values(job.result(), "decided_at") == [
        timestamp_at(180),
        timestamp_at(180),
        timestamp_at(360),
    ]
    with pytest.raises(RuntimeError, match="finished"):
        job.drain(*streams)


def test_ingest_recovers_from_interruption_and_continues_after_failed_polls(
    spark, data, tmp_path
):
    first = make_reading(1, 5, 10, ("P2", "20"))
    second = make_reading(2, 5, 20, ("P2", "60"))
    # The second polling cycle contains only simulated failures.
    polls = [
        make_poll(1, [first]),
        make_poll(2, "[", cycle=10),
        make_poll(3, None, None, 10),
        make_poll(4, [first, second], cycle=20),
    ]
    data.write("feed_polls", [make_poll(0, []), *polls, make_poll(5, [], cycle=20)])
    store = simulate_ingest_recovery(
        spark, data.path, f"{tmp_path}/drill", deliveries=3
    )
    assert collect_rows(store.read(), "event_time", "polled_at", "aqi") == [
        (timestamp_at(10), timestamp_at(0), 2),
        (timestamp_at(20), timestamp_at(20), 5),
    ]
    outcomes = Ingest(spark, f"{tmp_path}/drill/store").outcomes.read()
    assert collect_values(outcomes, "outcome") == [
        "malformed",
        "no_response",
        "not_newer",
        "stored",
        "stored",
    ]
