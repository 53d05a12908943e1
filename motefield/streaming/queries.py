"""Queries that replay each streaming job over the recorded tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motefield.plans.store.delivery import to_sink_records
from motefield.plans.store.ingest import Ingest, measure_count, format_measures
from motefield.sources.batch_sink import FolderSink
from motefield.sources.dataset import read_scale, table_path
from motefield.sources.files import FileSystem
from motefield.sources.schemas import DIMENSIONS
from motefield.sources.store import RECORD_KEY, RecordStore
from motefield.streaming.air import LiveDailyIndex, LiveMap
from motefield.streaming.feed import LiveWindowMeans, ReadingVerdicts, SilenceNotices
from motefield.streaming.fleet import LiveFleetMeans, LiveInstanceStates
from motefield.streaming.ingest import (
    IngestService,
    simulate_sink_recovery,
    simulate_ingest_recovery,
)
from motefield.streaming.loadtest import LiveApdex, SlowRequestContext
from motefield.streaming.replay import replay
from motefield.streaming.sampler import FleetSampler
from motefield.streaming.scaling import LiveScalingDecisions
from motefield.workspace import new_scratch_path


def ingest_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that streaming ingestion appends to a copy of the store."""
    folder = new_scratch_path(spark, "ingest-service")
    RecordStore.writable_copy(
        spark, table_path(data_dir, "stored_records"), f"{folder}/store"
    )
    service = IngestService(
        Ingest(spark, f"{folder}/store", read_scale(spark, data_dir)), folder
    )
    appended_df = replay(service, data_dir)
    return appended_df.select(
        *RECORD_KEY, "polled_at", "aqi", measure_count().alias("measure_count")
    )


def ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise records per sensor after ingesting into an empty store with a simulated mid-write failure."""
    store = simulate_ingest_recovery(
        spark,
        data_dir,
        new_scratch_path(spark, "recovery-drill"),
        read_scale(spark, data_dir),
    )
    return (
        store.read()
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("event_time").alias("distinct_times"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
    )


def ingest_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sink's contents after delivering each cycle's new records with a simulated mid-delivery failure."""
    folder = new_scratch_path(spark, "ingest-delivery")
    store = RecordStore.writable_copy(
        spark, table_path(data_dir, "stored_records"), f"{folder}/store"
    )
    sink = FolderSink(FileSystem(spark, folder).uri(f"{folder}/sink"))
    simulate_sink_recovery(
        spark, data_dir, f"{folder}/store", folder, sink, read_scale(spark, data_dir)
    )
    records = store.read()
    return sink.read(spark, to_sink_records(records).schema).select(
        "sensor_id",
        F.unix_millis("event_time").alias("time_ms"),
        "polled_at",
        *DIMENSIONS[1:],
        "measure_name",
        format_measures(
            F.from_json("measures", records.schema["measures"].dataType)
        ).alias("measures"),
        "batch_id",
    )


def stream_changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each reading as new, duplicate or late on arrival."""
    return replay(
        ReadingVerdicts(spark, new_scratch_path(spark, "reading-verdicts")), data_dir
    )


def stream_mean_5min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five-minute means of the readings that arrived on time."""
    return replay(
        LiveWindowMeans(spark, new_scratch_path(spark, "live-means")), data_dir
    )


def stream_silent_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sensor outage and recovery events."""
    return replay(
        SilenceNotices(spark, new_scratch_path(spark, "silence-notices")), data_dir
    )


def stream_aqi_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest AQI per location for the live map."""
    job = LiveMap(
        spark, new_scratch_path(spark, "live-map"), read_scale(spark, data_dir)
    )
    return replay(job, data_dir)


def stream_aqi_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's rolling 24-hour means and AQI at every hour boundary."""
    job = LiveDailyIndex(
        spark, new_scratch_path(spark, "live-daily-index"), read_scale(spark, data_dir)
    )
    return replay(job, data_dir)


def stream_instance_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table of current instance states."""
    return replay(
        LiveInstanceStates(spark, new_scratch_path(spark, "instance-states")), data_dir
    )


def stream_fleet_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three-minute means of the metric points that arrived on time."""
    return replay(
        LiveFleetMeans(spark, new_scratch_path(spark, "live-fleet-means")), data_dir
    )


def stream_fleet_sampler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that the streaming sampler writes to each group's log."""
    return replay(
        FleetSampler(spark, new_scratch_path(spark, "live-sampler")), data_dir
    )


def stream_scaling_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decisions from applying the scaling policy to the metrics stream."""
    return replay(
        LiveScalingDecisions(spark, new_scratch_path(spark, "live-scaling")), data_dir
    )


def stream_apdex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request counts, timeouts and Apdex per load test and minute."""
    return replay(LiveApdex(spark, new_scratch_path(spark, "live-apdex")), data_dir)


def stream_slow_request_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each slow request enriched with the preceding CPU load."""
    return replay(
        SlowRequestContext(spark, new_scratch_path(spark, "slow-requests")), data_dir
    )
