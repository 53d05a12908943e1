"""Streaming ingestion services, and fault-injection runs that exercise recovery from write and delivery failures."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motefield.functions.aqi import STANDARD_SCALE, AqiScale
from motefield.plans.store.delivery import DeliveryPolicy, Outbox, UndeliveredBatches
from motefield.plans.store.ingest import Ingest
from motefield.session import get_intake_bytes
from motefield.shipping import runs_on_executors
from motefield.sources import schemas
from motefield.sources.batch_sink import BatchId, BatchSink
from motefield.sources.files import write_and_read_parquet
from motefield.sources.store import RecordStore
from motefield.sources.tables import Table
from motefield.streaming.job import StreamInput, StreamJob
from motefield.streaming.replay import DEFAULT_NUM_DELIVERIES, stage_deliveries
from motefield.workspace import new_scratch_path


class IngestService(StreamJob):
    """Ingest a stream of parsed readings in ``polled_at`` order.

    The service is stateless: it identifies new readings by comparing them against the store.
    """

    inputs = (StreamInput("feed_readings", "polled_at", schemas.FEED_READINGS_SCHEMA),)

    def __init__(self, ingestor: Ingest, job_dir: str):
        super().__init__(ingestor.store.spark, job_dir)
        self.ingest = ingestor

    def transform(self, feed: DataFrame) -> DataFrame:
        """Return the stream unchanged; all processing happens per batch."""
        return feed

    def write_batch(self, batch: DataFrame, label: str) -> None:
        """Ingest the batch's poll cycles and periodically compact the accumulated writes."""
        self._add(batch, label)
        self.ingest.tidy()

    def _add(self, batch: DataFrame, label: str) -> None:
        self.ingest.add_readings(batch, label)

    def result(self) -> DataFrame:
        """Return the stored records that were written by ingestion."""
        return self.ingest.store.read().filter(F.col("polled_at").isNotNull())


class RawIngestService(IngestService):
    """Ingest a stream of raw polls."""

    inputs = (StreamInput("feed_polls", "polled_at", schemas.FEED_POLLS),)

    def _add(self, batch: DataFrame, label: str) -> None:
        self.ingest.add_polls(batch, label)


class LandingIngestService(RawIngestService):
    """Ingest from a landing directory, writing a backlog in chunks of whole poll cycles, oldest first.

    Each chunk holds as many cycles as fit the intake byte limit, and at least one, so the limit never changes a record.
    """

    def write_batch(self, batch: DataFrame, label: str) -> None:
        """Ingest the batch in chunks, resuming after the last committed chunk."""
        boundaries = self._cuts(batch, label)
        if not boundaries:
            super().write_batch(batch, label)
            return
        chunk_labels = [f"{label}-{index}" for index in range(len(boundaries) + 1)]
        committed_labels = {commit.label for commit in self.ingest.outcomes.writes()}
        start_index = max(
            (
                index + 1
                for index, name in enumerate(chunk_labels)
                if name in committed_labels
            ),
            default=0,
        )
        chunk_id = F.size(
            F.filter(
                F.lit(boundaries),
                lambda boundary: boundary <= F.unix_micros("polled_at"),
            )
        )
        chunks = write_and_read_parquet(
            batch.withColumn("part", chunk_id),
            new_scratch_path(self.spark, "backlog"),
            "part",
        )
        for index in range(start_index, len(chunk_labels)):
            super().write_batch(
                chunks.filter(F.col("part") == index).drop("part"), chunk_labels[index]
            )

    def _cuts(self, batch: DataFrame, label: str) -> list[int]:
        """Return the poll times, in microseconds, that start a new chunk. Retries reuse them even if the limit changes."""
        boundary_table = Table(self.spark, f"{self.folder}/cuts", "cycle BIGINT")
        if boundary_table.has_write(label):
            return sorted(
                row.cycle for row in boundary_table.read_write(label).collect()
            )
        if self.ingest.set_aside.has_write(label):
            return []
        payload_bytes = F.zeroifnull(
            F.sum(F.octet_length(F.coalesce("damaged", "body")))
        )
        cycle_sizes = (
            batch.groupBy(F.unix_micros("polled_at").alias("cycle"))
            .agg(payload_bytes)
            .orderBy("cycle")
        )
        boundaries = []
        chunk_bytes = 0
        max_bytes = get_intake_bytes(self.spark)
        for cycle, cycle_bytes in cycle_sizes.toLocalIterator():
            if chunk_bytes and chunk_bytes + cycle_bytes > max_bytes:
                boundaries.append(cycle)
                chunk_bytes = 0
            chunk_bytes += cycle_bytes
        if boundaries:
            boundary_table.append(
                self.spark.createDataFrame(pa.table({"cycle": boundaries})), label
            )
        return boundaries


def simulate_ingest_recovery(
    spark: SparkSession,
    data_dir: str,
    job_dir: str,
    scale: AqiScale = STANDARD_SCALE,
    deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> RecordStore:
    """Replay the polls in ``data_dir`` into a new store in ``job_dir``, injecting one failure mid-batch.

    The failure occurs after a batch's records are stored but before its outcome or the stream's checkpoint is
    committed. Run this to validate a new cluster or file system before using it for the production store.
    """
    failed_labels: list[str] = []

    def fail_once(label: str) -> None:
        if not failed_labels:
            failed_labels.append(label)
            raise InterruptedError("planned stop of the recovery drill")

    service = RawIngestService(
        Ingest(spark, f"{job_dir}/store", scale, on_stored=fail_once), job_dir
    )
    for streams in stage_deliveries(service, data_dir, deliveries):
        prior_failure_count = len(failed_labels)
        try:
            service.drain(*streams)
        except StreamingQueryException:
            if len(failed_labels) == prior_failure_count:
                raise
            service.drain(*streams)
    return service.ingest.store


@runs_on_executors
@dataclass
class _FailingSink:
    """A sink wrapper that accepts the first batch of each series and raises on the rest."""

    sink: BatchSink

    def put(self, batch_id: BatchId, records: pa.RecordBatch) -> None:
        if batch_id.number > 1:
            raise ConnectionError("planned outage of the delivery drill")
        self.sink.put(batch_id, records)


def simulate_sink_recovery(
    spark: SparkSession,
    data_dir: str,
    store_dir: str,
    job_dir: str,
    sink: BatchSink,
    scale: AqiScale = STANDARD_SCALE,
) -> None:
    """Replay the polls in ``data_dir`` into a store and deliver them to a sink, injecting one sink failure mid-cycle.

    The failure stops the service. A new instance resumes from the checkpoint in ``job_dir`` and completes the delivery.
    """

    def create_service(outbox: Outbox) -> RawIngestService:
        return RawIngestService(Ingest(spark, store_dir, scale, outbox=outbox), job_dir)

    outcome_dir = f"{job_dir}/deliveries"
    failing_service = service = create_service(
        Outbox(spark, outcome_dir, _FailingSink(sink), DeliveryPolicy(retries=0))
    )
    for streams in stage_deliveries(service, data_dir):
        try:
            service.drain(*streams)
        except StreamingQueryException as exc:
            if (
                service is not failing_service
                or UndeliveredBatches.__name__ not in str(exc)
            ):
                raise
            service = create_service(Outbox(spark, outcome_dir, sink))
            service.drain(*streams)
