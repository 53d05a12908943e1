"""Tests for atomic, idempotent writes to output tables."""

from datetime import date
from pathlib import Path

import pytest

from motefield.sources import tables
from motefield.sources.store import RecordStore, read_records
from motefield.sources.tables import (
    ConcurrentWriteError,
    DatePartitionedTable,
    KeyedTable,
    Table,
    day_of,
)
from tests.builders import timestamp_at, make_record
from tests.comparison import collect_rows, collect_values


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "table")


def test_labelled_write_is_idempotent(spark, path):
    table = Table(spark, path, "id BIGINT")
    assert collect_rows(table.read()) == []
    table.append(spark.range(2), "first")
    table.append(spark.range(2, 3), "second")
    Table(spark, path, "id BIGINT").append(spark.range(2), "first")
    assert collect_values(table.read(), "id") == [0, 1, 2]
    assert collect_values(table.read(before="second"), "id") == [0, 1]
    assert collect_values(table.read_write("second"), "id") == [2]


def test_rejects_path_traversal_in_label(spark, path):
    with pytest.raises(ValueError, match="label"):
        Table(spark, path, "id BIGINT").append(spark.range(1), "../elsewhere")


def test_write_failing_validation_is_not_committed_and_can_be_retried(spark, path):
    def fail_validation(staged_df):
        raise RuntimeError(f"{staged_df.count()} rows are too many")

    table = Table(spark, path, "id BIGINT")
    table.append(spark.range(1))
    with pytest.raises(RuntimeError, match="2 rows"):
        table.replace(spark.range(5, 7), "rewrite", check=fail_validation)
    assert collect_values(table.read(), "id") == [0]
    table.replace(spark.range(5, 7), "rewrite")
    assert collect_values(table.read(), "id") == [5, 6]


def test_rejects_write_after_concurrent_commit(spark, path):
    table = Table(spark, path, "id BIGINT")
    concurrent_writer = Table(spark, path, "id BIGINT")
    with pytest.raises(ConcurrentWriteError):
        table.replace(
            spark.range(3),
            check=lambda staged_df: concurrent_writer.append(spark.range(9, 10)),
        )
    assert collect_values(table.read(), "id") == [9]


def test_reads_commits_across_log_directories(spark, path, monkeypatch):
    monkeypatch.setattr(tables, "_COMMITS_PER_FOLDER", 2)
    table = Table(spark, path, "id BIGINT")
    for i in range(5):
        table.append(spark.range(i, i + 1))
    assert collect_values(Table(spark, path, "id BIGINT").read(), "id") == [
        0,
        1,
        2,
        3,
        4,
    ]


def test_table_reopens_from_snapshot_of_live_and_recent_writes(
    spark, path, monkeypatch
):
    monkeypatch.setattr(tables, "_COMMITS_PER_FOLDER", 4)
    monkeypatch.setattr(tables, "_REMEMBERED_WRITES", 2)
    schema = "id BIGINT, event_date DATE"
    table = DatePartitionedTable(spark, path, schema)
    for i in range(9):
        day = date(2024, 3, 2 if i else 1)
        table.replace(
            spark.sql(f"SELECT {i}L AS id, DATE'{day}' AS event_date"), f"w{i}"
        )
    reopened = DatePartitionedTable(spark, path, schema)
    assert [write.label for write in reopened.writes()] == [
        "w0",
        "w5",
        "w6",
        "w7",
        "w8",
    ]
    assert (
        collect_values(reopened.read(), "id"),
        collect_values(reopened.read(before="w6"), "id"),
    ) == ([0, 8], [0, 5])
    assert (
        reopened.version(),
        reopened.label_of(2),
        len(reopened.retired_folders()),
    ) == (9, "w2", 7)


def test_upsert_rewrites_only_affected_partitions(spark, data, path):
    schema = "id BIGINT, value STRING, event_date DATE"
    first_day = date(2024, 3, 1)
    second_day = date(2024, 3, 2)
    table = DatePartitionedTable(spark, path, schema)
    table.append(
        data.write(
            "old",
            [(1, "old", first_day), (2, "old", second_day), (3, "old", second_day)],
            schema,
        )
    )
    table.upsert(
        data.write("new", [(3, "new", second_day), (4, "new", second_day)], schema),
        ["id"],
    )
    assert collect_rows(table.read(), "id", "value") == [
        (1, "old"),
        (2, "old"),
        (3, "new"),
        (4, "new"),
    ]
    assert list(map(day_of, table.retired_folders())) == [second_day]


@pytest.mark.parametrize("dated_by", [None, "time"])
def test_keyed_table_keeps_latest_version_per_key_across_compactions(
    spark, data, path, dated_by
):
    schema = "id BIGINT, time TIMESTAMP, value BIGINT"
    table = KeyedTable(spark, path, schema, ["id"], dated_by, fold_after=2)
    expected = {}
    for step, (key, day, value) in enumerate(
        [(1, 0, 1), (None, 1, 2), (None, 1, None), (2, 1, 4), (1, 0, 5)]
    ):
        expected[key] = value
        table.upsert(
            data.write(f"step{step}", [(key, timestamp_at(days=day), value)], schema),
            f"step-{step}",
        )
        assert collect_rows(table.read(), "id", "value") == sorted(
            expected.items(), key=lambda item: item[0] or 0
        )
    assert collect_rows(table.read(before="step-3"), "id", "value") == [
        (None, None),
        (1, 1),
    ]
    assert len(table.live_folders()) == (3 if dated_by else 2)


def test_writable_copy_does_not_modify_source(spark, data, path):
    data.write(
        "stored_records",
        [make_record("1", 0, p1=1.0), make_record("1", timestamp_at(days=1), p1=2.0)],
    )
    source = data.file("stored_records")
    original_bytes = Path(source).read_bytes()
    store = RecordStore.writable_copy(spark, source, path)
    store.replace(store.read().filter("p1 = 2").replace(2.0, 3.0, "p1"))
    assert collect_values(read_records(spark, path), "p1") == [1.0, 3.0]
    assert Path(source).read_bytes() == original_bytes
    with pytest.raises(ValueError, match="not a copy"):
        RecordStore.writable_copy(spark, data.file("aqi_bands"), path)


def test_last_seen_matches_with_and_without_summary(spark, data, path):
    store = RecordStore(spark, path, summarise_after=2)
    for step, (sensor, second) in enumerate(
        [("1", 10), ("2", 20), ("1", 30), ("2", 5)]
    ):
        store.append(
            data.write("stored_records", [make_record(sensor, second)]), f"step-{step}"
        )
        store.summarise()
    assert (
        collect_rows(store.last_seen())
        == collect_rows(store.last_seen(before="step-3"))
        == [("1", timestamp_at(30)), ("2", timestamp_at(20))]
    )
    assert collect_rows(store.last_seen(before="step-1")) == [("1", timestamp_at(10))]
