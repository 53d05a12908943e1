"""Tests for ingestion and incremental detection of new readings."""

import pytest
from pyspark.errors import StreamingQueryException

from motefield.plans.feed.polls import scan_polls
from motefield.plans.store.changes import (
    LastSeenTable,
    filter_newer_than_stored,
    filter_untimed_readings,
)
from motefield.plans.store.ingest import Ingest, measure_count, run_cycle
from motefield.session import INTAKE_BYTES, temporary_settings
from motefield.sources.feed import land_polls, read_polls, stream_polls
from motefield.sources.store import RecordStore, get_latest_event_times
from motefield.streaming.ingest import LandingIngestService, RawIngestService
from tests.builders import timestamp_at, make_poll, make_reading, make_record
from tests.comparison import collect_rows, collect_values

PM_MEASURE = ("P2", "20")


@pytest.fixture
def store_dir(spark, data, tmp_path):
    """Return the path to a store where sensor 5 and the sensor without an ID were last seen at second 100."""
    data.write(
        "stored_records",
        [make_record("5", 50), make_record("5", 100), make_record("None", 100)],
    )
    RecordStore.writable_copy(spark, data.file("stored_records"), f"{tmp_path}/store")
    return f"{tmp_path}/store"


def test_run_cycle_appends_transformed_records_exactly_once(
    spark, data, store_dir, tmp_path
):
    duplicate = make_reading(
        1, 5, 101, ("P1", "30"), PM_MEASURE, altitude="", country=None
    )
    other_readings = [
        make_reading(2, 5, 101, ("humidity", "55"), location=8),
        make_reading(3, 6, 0, ("P1", "30")),
        make_reading(4, 6, 1),
    ]
    land_polls(
        data.write(
            "feed_polls",
            [
                make_poll(1, [*other_readings, duplicate]),
                make_poll(2, [duplicate], cycle=9),
            ],
        ),
        f"{tmp_path}/in",
    )

    appended = run_cycle(spark, f"{tmp_path}/in", store_dir).withColumn(
        "count", measure_count()
    )
    columns = [
        "sensor_id",
        "event_time",
        "location_id",
        "altitude",
        "country",
        "p1",
        "p2",
        "humidity",
        "aqi",
        "count",
    ]
    assert collect_rows(appended, *columns) == [
        ("5", timestamp_at(101), "7", "0", "None", 30.0, 20.0, 55.0, 3, 7),
        ("6", timestamp_at(0), "7", "3", "XA", 30.0, None, None, None, 1),
    ]
    assert collect_rows(
        appended.filter("sensor_id = '5'").selectExpr("posexplode(measures)"),
        "pos",
        "col.*",
    ) == [
        (0, "P1", "30", "DOUBLE", 2),
        (1, "P2", "20", "DOUBLE", 2),
        (2, "aqi", "3", "BIGINT", 2),
        (3, "humidity", "55", "DOUBLE", 1),
    ]
    assert run_cycle(spark, f"{tmp_path}/in", store_dir).count() == 0
    assert Ingest(spark, store_dir).set_aside.read().count() == 1

    land_polls(
        data.write(
            "feed_polls",
            [make_poll(3, [make_reading(5, 5, 102, PM_MEASURE)], cycle=19)],
        ),
        f"{tmp_path}/in",
    )
    assert collect_values(
        run_cycle(spark, f"{tmp_path}/in", store_dir), "event_time"
    ) == [timestamp_at(102)]
    assert RecordStore(spark, store_dir).read().count() == 6
    assert Ingest(spark, store_dir).set_aside.read().count() == 1


def test_interrupted_run_recovers_even_if_new_files_have_landed(
    spark, data, store_dir, tmp_path
):
    def interrupt(label):
        raise InterruptedError(label)

    polls = [
        make_poll(1, [make_reading(1, 5, 101, PM_MEASURE)]),
        make_poll(2, None, 503),
    ]
    land_polls(data.write("feed_polls", polls), f"{tmp_path}/in/[a]")
    with pytest.raises(InterruptedError):
        Ingest(spark, store_dir, on_stored=interrupt).add_files(f"{tmp_path}/in")
    land_polls(
        data.write("feed_polls", [make_poll(3, [make_reading(2, 5, 102, PM_MEASURE)])]),
        f"{tmp_path}/in/b c",
    )
    assert collect_values(
        run_cycle(spark, f"{tmp_path}/in", store_dir), "event_time"
    ) == [timestamp_at(102)]
    assert collect_values(Ingest(spark, store_dir).outcomes.read(), "outcome") == [
        "http_error",
        "stored",
        "stored",
    ]


def test_25_mb_response_and_corrupt_lines_are_not_dropped(spark, data, tmp_path):
    readings = [
        {**make_reading(i, i, 0, PM_MEASURE), "note": "x" * 25_000} for i in range(1000)
    ]
    land_polls(data.write("feed_polls", [make_poll(1, readings)]), f"{tmp_path}/in")
    # Synthetic, deliberately corrupt lines for the landing directory.
    corrupt_lines = [
        '{"poll_id": 2, "polled_at": "2024-03-01T00:00:00Z", "http_status": 200, "body": "[',
        '{"something": 1}',
    ]
    (tmp_path / "in" / "damaged.json").write_text("\n".join(corrupt_lines))

    assert (
        scan_polls(read_polls(spark, f"{tmp_path}/in"), f"{tmp_path}/scan").count()
        == 1000
    )
    assert (
        collect_values(
            spark.read.parquet(f"{tmp_path}/scan/outcome=damaged_line"), "body"
        )
        == corrupt_lines
    )
    assert run_cycle(spark, f"{tmp_path}/in", f"{tmp_path}/once").count() == 1000
    service = RawIngestService(Ingest(spark, f"{tmp_path}/served"), f"{tmp_path}/state")
    service.drain(stream_polls(spark, f"{tmp_path}/in"))
    assert service.result().count() == 1000
    assert collect_rows(service.ingest.set_aside.read(), "reason", "content") == [
        ("damaged_line", line) for line in corrupt_lines
    ]


def test_backlog_splits_on_cycle_boundaries_and_resumes_with_different_byte_limit(
    spark, data, tmp_path
):
    def interrupt_second_chunk(label):
        if label.endswith("-0-1"):
            raise InterruptedError(label)

    # Synthetic responses, one per file. A later cycle arrives between the pages of the first cycle.
    pages = [
        make_poll(1, [make_reading(1, 5, 101, PM_MEASURE)]),
        make_poll(2, [make_reading(2, 5, 102, PM_MEASURE)], cycle=300),
    ]
    for page in [
        *pages,
        make_poll(3, [make_reading(3, 5, 101, ("P1", "30"))]),
        make_poll(4, "busy", 503),
    ]:
        land_polls(data.write("feed_polls", [page]), f"{tmp_path}/in")
    failing_ingestor = Ingest(
        spark, f"{tmp_path}/store", on_stored=interrupt_second_chunk
    )
    with temporary_settings(spark, {INTAKE_BYTES: "1"}), pytest.raises(
        StreamingQueryException, match="Interrupted"
    ):
        LandingIngestService(failing_ingestor, f"{tmp_path}/state").drain(
            stream_polls(spark, f"{tmp_path}/in")
        )
    service = LandingIngestService(
        Ingest(spark, f"{tmp_path}/store"), f"{tmp_path}/state"
    )
    service.drain(stream_polls(spark, f"{tmp_path}/in"))

    assert collect_rows(service.result(), "event_time", "p1", "p2", "aqi") == [
        (timestamp_at(101), 30, 20, 3),
        (timestamp_at(102), None, 20, 2),
    ]
    assert collect_values(service.ingest.outcomes.read(), "outcome") == [
        "http_error",
        "stored",
        "stored",
    ]
    assert len(service.ingest.store.writes()) == 2


def test_cycle_split_across_batches_matches_single_batch_result(spark, data, store_dir):
    ingestor = Ingest(spark, store_dir)
    for cycle, seconds in [
        (0, [110]),
        (300, [130]),
        (300, [105, 120, 130]),
        (600, [125, 140]),
        (200, [115]),
    ]:
        page = [
            make_reading(1, 5, second, PM_MEASURE, cycle=cycle) for second in seconds
        ]
        ingestor.add_readings(data.write("feed_readings", page))
        ingestor.tidy(after_writes=3)
    appended = ingestor.store.read().filter("polled_at IS NOT NULL")
    assert collect_values(appended, "event_time") == [
        timestamp_at(second) for second in (110, 115, 120, 130, 140)
    ]
    assert collect_rows(
        ingestor.outcomes.read().groupBy("outcome").sum("row_count")
    ) == [("not_newer", 3), ("stored", 5)]
    assert (
        len(ingestor.outcomes.live_folders()) == len(ingestor.store.live_folders()) == 3
    )


def test_outcomes_account_for_all_rejected_and_skipped_input(spark, data, store_dir):
    readings = [
        make_reading(1, 5, 100, PM_MEASURE),
        make_reading(2, None, 99, PM_MEASURE),
        make_reading(3, None, 101, PM_MEASURE),
        *[make_reading(4, 5, "yesterday", PM_MEASURE)] * 2,
        make_reading(5, 5, 102),
        make_reading(6, 5, 103, PM_MEASURE),
        make_reading(7, 5, 103, ("P1", "NaN")),
        make_reading(8, 5, 104, ("", "1")),
    ]
    ingestor = Ingest(spark, store_dir)
    # The last two responses are simulated failures.
    ingestor.add_polls(
        data.write(
            "feed_polls",
            [make_poll(1, readings), make_poll(2, "[{"), make_poll(3, "busy", 503)],
        )
    )

    assert collect_rows(ingestor.outcomes.read(), "stage", "outcome", "row_count") == [
        ("poll", "http_error", 1),
        ("poll", "malformed", 1),
        ("reading", "bad_timestamp", 2),
        ("reading", "no_measures", 1),
        ("record", "bad_name", 1),
        ("record", "bad_value", 1),
        ("record", "not_newer", 2),
        ("record", "stored", 1),
    ]
    content_by_reason = dict(
        collect_rows(ingestor.set_aside.read(), "reason", "content")
    )
    assert (
        len(content_by_reason),
        content_by_reason["malformed"],
        content_by_reason["http_error"],
    ) == (6, "[{", "busy")
    assert (
        "yesterday" in content_by_reason["bad_timestamp"]
        and "NaN" in content_by_reason["bad_value"]
    )


def test_cycles_in_same_batch_are_evaluated_sequentially(
    spark, data, store_dir, either_plan
):
    first_cycle = [
        make_reading(second, 5, second, PM_MEASURE, cycle=0)
        for second in range(90, 150)
    ]
    rejected = [make_reading(1, 5, 900, ("P2", "?"), cycle=0)]
    second_cycle = [
        make_reading(second, 5, second, PM_MEASURE, cycle=300)
        for second in range(120, 200)
    ]
    ingestor = Ingest(spark, store_dir)
    label = ingestor.add_readings(
        data.write("feed_readings", first_cycle + rejected + second_cycle)
    )
    assert collect_rows(
        ingestor.store.read_write(label), "event_time", "polled_at"
    ) == [
        (timestamp_at(second), timestamp_at(0 if second < 150 else 300))
        for second in range(101, 200)
    ]


def test_interrupted_write_completes_on_retry_with_same_label(spark, data, store_dir):
    def interrupt(label):
        raise InterruptedError(label)

    readings = data.write(
        "feed_readings",
        [
            make_reading(1, 5, 101, PM_MEASURE, cycle=0),
            make_reading(2, 5, None, PM_MEASURE, cycle=0),
        ],
    )
    with pytest.raises(InterruptedError):
        Ingest(spark, store_dir, on_stored=interrupt).add_readings(readings, "cycle-1")
    ingestor = Ingest(spark, store_dir)
    assert ingestor.outcomes.writes() == []
    ingestor.add_readings(readings, "cycle-1")
    assert (ingestor.store.read().count(), ingestor.set_aside.read().count()) == (4, 1)
    assert collect_rows(ingestor.outcomes.read(), "outcome", "row_count") == [
        ("bad_timestamp", 1),
        ("stored", 1),
    ]


def test_only_strictly_later_readings_are_new(data):
    stored = data.write(
        "stored_records", [make_record("5", 100), make_record("None", 100)]
    )
    sensor_times = [
        (5, 99),
        (5, 100),
        (5, 101),
        (5, 102),
        (None, 100),
        (None, 101),
        (9, -9999),
        (9, "never"),
        (5, None),
    ]
    readings = data.write(
        "feed_readings",
        [
            make_reading(i, *sensor_time, cycle=0)
            for i, sensor_time in enumerate(sensor_times)
        ],
    )
    assert collect_values(
        filter_newer_than_stored(readings, get_latest_event_times(stored)), "id"
    ) == [2, 3, 5, 6]
    assert collect_values(
        filter_newer_than_stored(
            readings, get_latest_event_times(stored.filter("false"))
        ),
        "id",
    ) == list(range(7))
    assert collect_values(filter_untimed_readings(readings), "id") == [7, 8]


def test_last_seen_table_merge_is_idempotent(spark, data, tmp_path):
    table = LastSeenTable(spark, f"{tmp_path}/last-seen")
    table.build(
        data.write("stored_records", [make_record("5", 100), make_record("6", 100)])
    )
    observations = [(5, 110, 0), (6, 100, 0), (7, 1, 0), (5, 120, 300), (7, 0, 300)]
    readings = data.write(
        "feed_readings",
        [
            make_reading(1, sensor, time, cycle=cycle)
            for sensor, time, cycle in observations
        ],
    )
    for batch in (
        readings.filter(readings.polled_at == timestamp_at(0)),
        readings,
        readings,
    ):
        table.merge_cycles(batch)
    assert collect_rows(table.read()) == [
        ("5", timestamp_at(100), timestamp_at(120), 2),
        ("6", timestamp_at(100), timestamp_at(100), 0),
        ("7", None, timestamp_at(1), 1),
    ]
