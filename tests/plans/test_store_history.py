"""Tests for late reading recovery and record retention."""

from datetime import date

import pytest

from motefield.plans.store import queries
from motefield.plans.store.ingest import Ingest
from motefield.plans.store.maintenance import compact
from motefield.plans.store.recovery import recover_late_readings, get_recovered_records
from motefield.plans.store.retention import RetentionManager
from motefield.sources.store import RecordStore
from tests.builders import timestamp_at, make_reading, make_record
from tests.comparison import collect_rows, collect_values

PM_MEASURE = ("P2", "20")
HISTORY = [
    *(
        make_record(
            "1", timestamp_at(days=day, hours=hour), p1=float(day + hour), p2=1.0
        )
        for day in range(7)
        for hour in (0, 23)
    ),
    make_record("gone", timestamp_at(days=1), p1=5.0),
    make_record("gone", timestamp_at(days=1, hours=1), p1=7.0),
]


@pytest.fixture
def history(spark, data, tmp_path):
    data.write("stored_records", HISTORY)
    RecordStore.writable_copy(spark, data.file("stored_records"), f"{tmp_path}/store")
    return RetentionManager(spark, f"{tmp_path}/store")


def test_blocked_readings_are_recovered_exactly_once(spark, data, tmp_path):
    readings = [
        make_reading(1, 5, 100, PM_MEASURE, cycle=300),
        make_reading(2, 5, 50, ("P2", "?"), cycle=300),
        make_reading(2, 5, 50, PM_MEASURE, cycle=600),
        make_reading(2, 5, 50, ("P2", "99"), cycle=900),
        make_reading(3, 6, 9999, PM_MEASURE, cycle=300),
        make_reading(4, 6, 590, ("P1", "1"), cycle=600),
    ]
    ingestor = Ingest(spark, f"{tmp_path}/store")
    ingestor.store.append(data.write("stored_records", [make_record("5", 100)]))
    ingestor.add_readings(data.write("feed_readings", readings))
    last_seen_before = collect_rows(ingestor.store.last_seen())

    retained_feed = data.write(
        "feed_readings", [*readings, make_reading(5, 5, 1100, PM_MEASURE, cycle=1200)]
    )
    assert [recover_late_readings(retained_feed, ingestor.store) for _ in range(2)] == [
        2,
        0,
    ]
    columns = ["sensor_id", "event_time", "polled_at", "blocked_by", "cause", "aqi"]
    assert collect_rows(get_recovered_records(ingestor.store), *columns) == [
        ("5", timestamp_at(50), timestamp_at(600), timestamp_at(100), "late", 2),
        (
            "6",
            timestamp_at(590),
            timestamp_at(600),
            timestamp_at(9999),
            "clock_ahead",
            None,
        ),
    ]
    assert collect_rows(ingestor.store.last_seen()) == last_seen_before


def test_incremental_or_repeated_expiry_matches_single_run(history, data):
    assert history.expire(raw_days=5) == [date(2024, 3, 1), date(2024, 3, 2)]
    assert history.expire() == [date(2024, 3, 3), date(2024, 3, 4)]
    assert history.expire() == compact(history.store) == []
    assert history.store.read().count() == 7
    inactive_sensor_df = history.tiers().filter("sensor_id = 'gone'")
    assert collect_rows(inactive_sensor_df, "tier", "mean_value") == [
        ("raw", 7.0),
        ("summary", 5.0),
    ]
    data.assert_as_stated(queries.store_retention, history.tiers())


def test_failure_between_expiry_commits_does_not_double_count(
    spark, history, data, tmp_path, monkeypatch
):
    def raise_interrupted(*args, **kwargs):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(RecordStore, "replace", raise_interrupted)
        history.expire()
    assert history.summaries().isEmpty()

    new_readings = [
        make_reading(1, 1, 8 * 86_400, ("noise_dB", "40"), cycle=0),
        make_reading(2, 1, 20 * 86_400, PM_MEASURE, cycle=0),
    ]
    Ingest(spark, f"{tmp_path}/store").add_readings(
        data.write("feed_readings", new_readings)
    )
    history.expire(raw_days=20)
    assert collect_values(
        history.summaries().select("event_date").distinct(), "event_date"
    ) == [date(2024, 3, 1)]
    history.expire()
    assert collect_rows(history.summaries().groupBy("measure").sum("points")) == [
        ("aqi", 14),
        ("noise_dB", 1),
        ("p1", 15),
        ("p2", 14),
    ]
