"""Tests for batched record delivery."""

from dataclasses import dataclass, field

import pytest
from pyspark.sql import functions as F

from motefield.plans.statements import load_statement
from motefield.plans.store.delivery import DeliveryPolicy, Outbox, UndeliveredBatches
from motefield.session import temporary_settings
from motefield.shipping import runs_on_executors
from motefield.sources.batch_sink import FolderSink
from motefield.streaming.queries import ingest_delivery
from tests.builders import timestamp_at, make_poll, make_reading, make_record
from tests.comparison import assert_same_rows, collect_rows, run_sql, collect_values


@runs_on_executors
@dataclass
class UnreliableSink(FolderSink):
    """Sink that writes each batch but fails to acknowledge the first N attempts, where N is the first record's ``p1``."""

    calls: dict = field(default_factory=dict)

    def put(self, batch, records):
        super().put(batch, records)
        self.calls[batch] = self.calls.get(batch, 0) + 1
        if self.calls[batch] <= records["p1"][0].as_py():
            raise OSError("no acknowledgement")


class CrashingSink(FolderSink):
    """Sink that fails the job right after writing batch number 2."""

    def put(self, batch, records):
        super().put(batch, records)
        if batch.number == 2:
            raise RuntimeError("the job was stopped")


def test_batches_are_capped_at_98_records_and_sink_preserves_order(
    spark, data, tmp_path, either_plan
):
    sizes = {"few": 3, "full": 98, "over": 99, "None": 300}
    rows = [
        make_record(
            f"{location}-{i % 2}",
            i // 2,
            location_id=location,
            sensor_type_name='a,"b"\r\n',
            p1=i / 3,
        )
        for location, size in sizes.items()
        for i in reversed(range(size))
    ]
    records = data.write("stored_records", rows)
    sink = FolderSink((tmp_path / "sink").as_uri(), levels=2)
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "60"}
    ):
        outcomes = Outbox(spark, f"{tmp_path}/outcomes", sink).send(records, "all")

    assert collect_rows(
        outcomes,
        "series",
        "batch_no",
        "records",
        "first_time",
        "first_sensor_id",
        "last_time",
    ) == [
        ("None", 1, 98, timestamp_at(0), "None-0", timestamp_at(48)),
        ("None", 2, 98, timestamp_at(49), "None-0", timestamp_at(97)),
        ("None", 3, 98, timestamp_at(98), "None-0", timestamp_at(146)),
        ("None", 4, 6, timestamp_at(147), "None-0", timestamp_at(149)),
        ("few", 1, 3, timestamp_at(0), "few-0", timestamp_at(1)),
        ("full", 1, 98, timestamp_at(0), "full-0", timestamp_at(48)),
        ("over", 1, 98, timestamp_at(0), "over-0", timestamp_at(48)),
        ("over", 2, 1, timestamp_at(49), "over-0", timestamp_at(49)),
    ]
    delivered = sink.read(spark, records.schema)
    assert_same_rows(delivered.select(*records.columns), records)
    sorted_rows = collect_rows(
        delivered.filter("location_id = 'None'"), "batch_no", "place", "p1"
    )
    assert [p1 for *_, p1 in sorted_rows] == [i / 3 for i in range(300)]


def test_delivery_fails_after_ten_retries_of_a_batch(spark, data, tmp_path):
    records = data.write(
        "stored_records",
        [make_record(str(n), 0, location_id=str(n), p1=float(n)) for n in (0, 10, 11)],
    )
    sink = UnreliableSink((tmp_path / "sink").as_uri())
    outbox = Outbox(spark, f"{tmp_path}/outcomes", sink, DeliveryPolicy(first_wait_s=0))
    with pytest.raises(UndeliveredBatches, match="1 batches"):
        outbox.send(records, "all")
    assert collect_rows(
        outbox.outcomes.read(), "series", "attempts", "delivered", "error"
    ) == [
        ("0", 1, True, None),
        ("10", 11, True, None),
        ("11", 11, False, "OSError('no acknowledgement')"),
    ]
    resumed_outbox = Outbox(spark, f"{tmp_path}/outcomes", FolderSink(sink.folder))
    for _ in range(2):
        assert collect_rows(
            resumed_outbox.send(records, "all"), "series", "attempts"
        ) == [("0", 1), ("10", 11), ("11", 1)]
    assert_same_rows(sink.read(spark, records.schema).select(*records.columns), records)


def test_rerun_after_crash_delivers_each_record_exactly_once(spark, data, tmp_path):
    records = data.write("stored_records", [make_record("1", n) for n in range(300)])
    sink_uri = (tmp_path / "sink").as_uri()
    with pytest.raises(Exception, match="the job was stopped"):
        Outbox(spark, f"{tmp_path}/outcomes", CrashingSink(sink_uri)).send(
            records, "all"
        )
    Outbox(spark, f"{tmp_path}/outcomes", FolderSink(sink_uri)).send(records, "all")
    assert collect_values(
        FolderSink(sink_uri).read(spark, records.schema), "event_time"
    ) == [timestamp_at(n) for n in range(300)]


def test_ingest_delivers_only_new_records_with_aqi(data):
    data.write("stored_records", [make_record("0", 10)])
    initial_readings = [
        make_reading(sensor, sensor, 10, ("P2", " 20"), ("noise_dB", "40"))
        for sensor in range(121)
    ]
    later_readings = [make_reading(500, 1, 20, ("P1", "30"), ("P2", "1"))] * 2
    data.write(
        "feed_polls",
        [
            make_poll(1, initial_readings),
            make_poll(2, initial_readings + later_readings, cycle=300),
        ],
    )
    delivered = data.run(ingest_delivery)
    assert collect_rows(
        delivered.groupBy("batch_id", "polled_at").count(), "polled_at", "count"
    ) == [
        (timestamp_at(0), 22),
        (timestamp_at(0), 98),
        (timestamp_at(300), 1),
    ]
    assert collect_values(delivered.filter("sensor_id IN ('0', '1')"), "measures") == [
        "P1=30:DOUBLE;P1=30:DOUBLE;P2=1:DOUBLE;P2=1:DOUBLE;aqi=3:BIGINT;aqi=3:BIGINT",
        "P2= 20:DOUBLE;aqi=2:BIGINT;noise_dB=40:DOUBLE",
    ]


def test_sample_feed_delivery_matches_reference_sql(spark, sample_dir):
    delivered = ingest_delivery(spark, sample_dir)
    assert_same_rows(
        delivered.drop("batch_id"),
        run_sql(load_statement("motefield.streaming", "delivered_records"), sample_dir),
    )
    batches = collect_rows(
        delivered.groupBy("batch_id").agg(F.count("*"), F.count_distinct("polled_at"))
    )
    assert all(
        record_count <= 98 and cycle_count == 1
        for _, record_count, cycle_count in batches
    )
