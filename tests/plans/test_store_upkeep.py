"""Tests for archive imports, backfill and compaction."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from motefield.functions.aqi import AqiScale
from motefield.plans.store import maintenance
from motefield.plans.store.archive import apply_corrections, merge_first_writer_wins
from motefield.plans.store.ingest import Ingest, format_measures
from motefield.plans.store.maintenance import (
    CompactionMismatchError,
    backfill_aqi,
    compact,
    describe_days,
    with_index,
)
from motefield.session import temporary_settings
from motefield.sources.store import RecordStore
from tests.builders import (
    make_archive_record,
    timestamp_at,
    sensor_timestamp_at,
    make_reading,
    make_record,
)
from tests.comparison import assert_same_rows, collect_rows, collect_values
from tests.usage import logged_tasks

ARCHIVE = [
    make_archive_record(1, "5", 0, p1=1.0, p2=1.0),
    make_archive_record(2, "5", 0, p2=40.0),
    make_archive_record(3, "6", f"{sensor_timestamp_at(0)}.0000019", p1=3.0),
    make_archive_record(4, "6", f"{sensor_timestamp_at(0)}.000001", p1=3.0),
    make_archive_record(5, "6", f"{sensor_timestamp_at(0)}.0000011", p1=4.0),
    make_archive_record(6, "7", 0, p1=7.0, country="XB"),
    make_archive_record(7, "6", "2024-02-30 00:00:00"),
    make_archive_record(8, "6", None),
]


@pytest.fixture
def store(spark, tmp_path):
    return RecordStore(spark, f"{tmp_path}/store")


@pytest.fixture
def filled(store, data):
    rows = [
        make_record("5", 0, p1=1.0, p2=1.0),
        make_record("7", 0, p1=7.0),
        make_record("5", timestamp_at(days=1)),
    ]
    store.append(with_index(data.write("stored_records", rows)))
    return store


@pytest.fixture
def scattered(store, data):
    """Write two days of records in four appends to create small files, and return the records."""
    rows = [
        make_record(str(sensor), timestamp_at(hours=hour), p1=float(hour))
        for sensor in range(4)
        for hour in range(48)
    ]
    records = data.write("stored_records", rows)
    for sensor in range(4):
        store.append(records.filter(records.sensor_id == str(sensor)))
    return records


def test_merge_keeps_first_written_record(filled, data, tmp_path):
    archive = data.write("archive_records", ARCHIVE)
    report = merge_first_writer_wins(archive, filled, f"{tmp_path}/report")
    assert collect_rows(
        report, "row_id", "outcome", "holder_row_id", "existing.p1"
    ) == [
        (1, "duplicate", None, 1.0),
        (2, "conflict", None, 1.0),
        (3, "inserted", None, None),
        (4, "duplicate", 3, 3.0),
        (5, "conflict", 3, 3.0),
        (6, "conflict", None, 7.0),
        (7, "bad_time", None, None),
        (8, "bad_time", None, None),
    ]
    assert (
        merge_first_writer_wins(archive, filled, f"{tmp_path}/again")
        .filter("outcome = 'inserted'")
        .isEmpty()
    )
    assert collect_values(report.filter("row_id = 6"), "existing.country") == ["XA"]
    apply_corrections(archive, filled)
    assert filled.read().count() == 4


def test_upserts_latest_correction(filled, data):
    archive = data.write("archive_records", ARCHIVE)
    assert apply_corrections(archive, filled) == 2
    assert apply_corrections(archive, filled) == 0
    assert collect_rows(
        filled.read(),
        "sensor_id",
        "event_time",
        "country",
        "p1",
        "p2",
        "aqi",
        "correction",
    ) == [
        ("5", timestamp_at(0), "XA", None, 40.0, 3, "updated"),
        ("5", timestamp_at(days=1), "XA", None, None, None, None),
        ("6", timestamp_at(microseconds=1), "XA", 4.0, None, None, "inserted"),
        ("7", timestamp_at(0), "XA", 7.0, None, None, None),
    ]
    assert len(filled.retired_folders()) == 1


@pytest.mark.parametrize("corrects", [True, False])
def test_import_does_not_shuffle_unaffected_records(
    spark, store, data, tmp_path, corrects
):
    store.append(
        data.write(
            "stored_records",
            [make_record(str(sensor), 0, p1=1.0) for sensor in range(5000)],
        )
    )
    archive = data.write(
        "archive_records",
        [
            make_archive_record(row_id, str(row_id), 0, p1=2.0)
            for row_id in range(4990, 5005)
        ],
    )
    no_broadcast = temporary_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    with no_broadcast, logged_tasks(spark, tmp_path / "log") as tasks:
        if corrects:
            apply_corrections(archive, store)
        else:
            merge_first_writer_wins(archive, store, f"{tmp_path}/report")
    assert sum(task.shuffled_rows for task in tasks) < 500
    num_changed = 15 if corrects else 5
    assert collect_rows(store.read().groupBy("p1").count()) == [
        (1.0, 5005 - num_changed),
        (2.0, num_changed),
    ]


def test_backfill_and_corrections_keep_aqi_and_typed_measures_consistent(
    spark, data, tmp_path
):
    ingestor = Ingest(spark, f"{tmp_path}/store")
    formatted_measures = format_measures(F.col("measures"))
    reading = make_reading(1, 5, 0, ("P2", "1"), ("P2", "16.5"), ("x", "3"), cycle=0)
    ingestor.add_readings(data.write("feed_readings", [reading]))
    assert collect_values(
        backfill_aqi(ingestor.store.read(), f"{tmp_path}/same"), "aqi"
    ) == [10]
    assert collect_rows(
        with_index(ingestor.store.read(), AqiScale(continuous=True)),
        "aqi",
        formatted_measures,
    ) == [(1, "P2=16.5:DOUBLE;P2=1:DOUBLE;aqi=1:BIGINT;aqi=1:BIGINT;x=3:DOUBLE")]
    apply_corrections(
        data.write("archive_records", [make_archive_record(1, "5", 0, p2=40.0)]),
        ingestor.store,
    )
    assert collect_rows(ingestor.store.read(), "aqi", formatted_measures) == [
        (3, "P2=40.0:DOUBLE;aqi=3:BIGINT;x=3:DOUBLE")
    ]


def test_ancient_dates_from_unset_clocks_are_preserved(store, data, tmp_path):
    days = [date(1, 1, 1), date(1582, 10, 10)]

    def write_archive(sensor: str):
        return data.write(
            "archive_records",
            [make_archive_record(day.year, sensor, f"{day} 00:00:00") for day in days],
        )

    assert apply_corrections(write_archive("1"), store) == 2
    merge_first_writer_wins(write_archive("2"), store, f"{tmp_path}/report")
    assert compact(store) == days
    assert collect_rows(describe_days(store), "event_date", "records", "files") == [
        (day, 2, 1) for day in days
    ]


def test_backfill_adds_aqi_and_is_idempotent(data, tmp_path):
    rows = [
        make_record("1", 0, p1=40.0, p2=5.0),
        make_record("2", 0, p1=40.0),
        make_record("3", 0, p2=-1.0),
        make_record("4", 0),
    ]
    records = data.write("stored_records", rows)
    backfill_aqi(records, f"{tmp_path}/indexed")
    backfilled_df = backfill_aqi(records, f"{tmp_path}/indexed")
    assert_same_rows(backfilled_df.select(*records.columns), records)
    assert collect_rows(
        backfilled_df, "sensor_id", "p1_aqi", "p2_aqi", "aqi", "range_label"
    ) == [
        ("1", 4, 1, 4, "Medium"),
        ("2", 4, None, None, None),
        ("3", None, 10, 10, "Very High"),
        ("4", None, None, None, None),
    ]


def test_backfill_writes_date_partitions_without_buffering(spark, data, tmp_path):
    records = data.write(
        "stored_records",
        [
            make_record(str(sensor), timestamp_at(days=sensor % 7))
            for sensor in range(700)
        ],
    )
    with logged_tasks(spark, tmp_path / "log") as tasks:
        backfilled_df = backfill_aqi(records, f"{tmp_path}/indexed")
    assert max(task.memory for task in tasks) == 0
    assert_same_rows(backfilled_df.select(*records.columns), records)


def test_backfill_handles_more_partitions_than_open_writers_and_restores_session_config(
    spark, store, data, tmp_path
):
    rows = [
        make_record(str(sensor), timestamp_at(days=day))
        for sensor in range(3)
        for day in range(40)
    ]
    records = data.write("stored_records", rows)
    original_settings = spark.conf.getAll
    assert_same_rows(
        backfill_aqi(records, f"{tmp_path}/store").select(*records.columns), records
    )
    assert collect_rows(describe_days(store), "records", "files") == [(3, 1)] * 40
    assert spark.conf.getAll == original_settings


def test_compaction_preserves_records_and_is_idempotent(store, scattered):
    days = [date(2024, 3, 1), date(2024, 3, 2)]
    assert compact(store, target_bytes=1) == []
    assert compact(store) == days
    assert_same_rows(store.read().select(*scattered.columns), scattered)
    assert collect_rows(describe_days(store), "event_date", "records", "files") == [
        (day, 96, 1) for day in days
    ]
    assert compact(store) == []


def test_compaction_aborts_and_keeps_original_files_on_data_loss(
    store, scattered, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(
            maintenance,
            "_one_task_per_file",
            lambda records, files: records.filter("p1 > 0"),
        )
        with pytest.raises(CompactionMismatchError):
            compact(store)
    assert store.retired_folders() == []
    compact(store)
    assert_same_rows(store.read().select(*scattered.columns), scattered)
