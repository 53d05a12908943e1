"""Run the store jobs against a data directory. Jobs that write use a copy of its store in scratch space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motefield.plans.store import (
    archive,
    changes,
    delivery,
    ingest,
    maintenance,
    recovery,
    retention,
)
from motefield.sources.batch_sink import FolderSink
from motefield.sources.dataset import (
    read_scale,
    read_repartitioned,
    read_table,
    table_path,
)
from motefield.sources.feed import land_polls
from motefield.sources.files import FileSystem
from motefield.sources.schemas import MEASURES
from motefield.sources.store import RECORD_KEY, RecordStore, get_latest_event_times
from motefield.sources.tables import DATE_COLUMN
from motefield.workspace import new_scratch_path


def ingest_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw responses as one snapshot and return the appended records."""
    scratch_dir = new_scratch_path(spark, "ingest-cycle")
    feed_dir = f"{scratch_dir}/landing"
    store_dir = f"{scratch_dir}/store"
    land_polls(read_repartitioned(spark, data_dir, "feed_polls"), feed_dir)
    RecordStore.writable_copy(spark, table_path(data_dir, "stored_records"), store_dir)
    return ingest.run_cycle(
        spark, feed_dir, store_dir, read_scale(spark, data_dir)
    ).select(
        "sensor_id",
        F.unix_millis("event_time").alias("time_ms"),
        "location_id",
        "aqi",
        ingest.measure_count().alias("measure_count"),
    )


def ingest_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw responses cycle by cycle and return outcome counts for polls, readings and records."""
    store_dir = new_scratch_path(spark, "ingest-outcomes")
    RecordStore.writable_copy(spark, table_path(data_dir, "stored_records"), store_dir)
    ingestor = ingest.Ingest(spark, store_dir, read_scale(spark, data_dir))
    return ingestor.outcomes.read_write(
        ingestor.add_polls(read_repartitioned(spark, data_dir, "feed_polls"))
    ).drop("label", DATE_COLUMN)


def changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed rows newer than their sensor's latest stored record, and quarantine rows with invalid timestamps."""
    readings = read_table(spark, data_dir, "feed_readings")
    changes.filter_untimed_readings(readings).write.parquet(
        new_scratch_path(spark, "untimed")
    )
    newer_readings = changes.filter_newer_than_stored(
        readings, get_latest_event_times(read_table(spark, data_dir, "stored_records"))
    )
    return newer_readings.select("id", "polled_at", *RECORD_KEY, "last_ts")


def last_seen_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the last-seen table from the store, upsert the feed's cycles and return its rows."""
    table = changes.LastSeenTable(spark, new_scratch_path(spark, "last-seen"))
    table.build(read_table(spark, data_dir, "stored_records"))
    table.merge_cycles(read_table(spark, data_dir, "feed_readings"))
    return table.read()


def write_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver all stored records to a folder sink and return one row per delivered batch."""
    scratch_dir = new_scratch_path(spark, "delivery")
    sink = FolderSink(FileSystem(spark, scratch_dir).uri(f"{scratch_dir}/sink"))
    outbox = delivery.Outbox(spark, f"{scratch_dir}/outcomes", sink)
    outcomes = outbox.send(read_table(spark, data_dir, "stored_records"), "all")
    return outcomes.select(
        F.col("series").alias("location_id"),
        "batch_no",
        "records",
        "first_time",
        "first_sensor_id",
        "last_time",
    )


def archive_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an insert-only merge of the archive and return the outcome of each archive row."""
    scratch_dir = new_scratch_path(spark, "archive-merge")
    store = RecordStore.writable_copy(
        spark, table_path(data_dir, "stored_records"), f"{scratch_dir}/store"
    )
    report = archive.merge_first_writer_wins(
        read_table(spark, data_dir, "archive_records"), store, f"{scratch_dir}/report"
    )
    return report.select("row_id", *RECORD_KEY, "outcome", "holder_row_id")


def archive_corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the archive as corrections and return every stored record with its outcome."""
    store_dir = new_scratch_path(spark, "archive-corrections")
    store = RecordStore.writable_copy(
        spark, table_path(data_dir, "stored_records"), store_dir
    )
    archive.apply_corrections(read_table(spark, data_dir, "archive_records"), store)
    outcome = F.coalesce("correction", F.lit("unchanged")).alias("outcome")
    return store.read().select(*RECORD_KEY, "location_id", *MEASURES, outcome)


def aqi_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the AQI into a copy of the store and return the AQI columns for every record."""
    records = read_table(spark, data_dir, "stored_records")
    scale = read_scale(spark, data_dir)
    backfilled = maintenance.backfill_aqi(
        records, new_scratch_path(spark, "backfill"), scale
    )
    return backfilled.select(*RECORD_KEY, "p1_aqi", "p2_aqi", "aqi", "range_label")


def late_readings_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed, recover the valid late-arriving readings that were skipped, and return the recovered records."""
    store_dir = new_scratch_path(spark, "recovery")
    scale = read_scale(spark, data_dir)
    store = RecordStore.writable_copy(
        spark, table_path(data_dir, "stored_records"), store_dir
    )
    readings = read_repartitioned(spark, data_dir, "feed_readings")
    ingest.Ingest(spark, store_dir, scale).add_readings(readings)
    recovery.recover_late_readings(readings, store, scale)
    return recovery.get_recovered_records(store).select(
        *RECORD_KEY, "polled_at", "blocked_by", "cause", "aqi"
    )


def store_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up records outside the three-day retention window and return daily statistics for both storage tiers."""
    store_dir = new_scratch_path(spark, "retention")
    RecordStore.writable_copy(spark, table_path(data_dir, "stored_records"), store_dir)
    retention_manager = retention.RetentionManager(
        spark, store_dir, read_scale(spark, data_dir)
    )
    retention_manager.expire()
    return retention_manager.tiers()
