"""Base classes for streaming jobs: checkpoint and output locations, triggers, and exactly-once writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from motefield.session import temporary_settings
from motefield.sources.tables import DATE_COLUMN, KeyedTable, Table

TRIGGER_SECONDS = 10

# Applied unless already set on the session. RocksDB keeps state off-heap; changelog checkpointing uploads only changes.
_STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_NO_DATA_BATCHES_KEY = "spark.sql.streaming.noDataMicroBatches.enabled"


class StreamInput(NamedTuple):
    """A job input: the source table, its arrival timestamp column and the schema of the required columns."""

    table: str
    arrival: str
    schema: str


class StreamJob(ABC):
    """A streaming query that commits each micro-batch under a label built from the query ID and batch ID.

    Spark replays a batch if the job stopped before it was checkpointed. The replay has the same label, so committed
    writes are skipped and only the missing ones are performed.
    """

    inputs: tuple[StreamInput, ...]
    output_mode = "append"
    # Whether to run no-data micro-batches when the watermark advances.
    emits_on_watermark = False
    trigger_seconds: float = TRIGGER_SECONDS

    def __init__(self, spark: SparkSession, job_dir: str):
        self.spark = spark
        self.folder = job_dir
        self.checkpoint = f"{job_dir}/checkpoint"

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, given one stream per entry in ``inputs``."""

    @abstractmethod
    def write_batch(self, batch: DataFrame, label: str) -> None:
        """Write one micro-batch of :meth:`transform`'s output. Must be idempotent, as a batch may be replayed."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output so far."""

    def finish(self) -> None:
        """Flush any pending output once the input has permanently ended."""

    def start(
        self, *streams: DataFrame, every_seconds: float | None = None
    ) -> StreamingQuery:
        """Start and return a query that runs on a processing-time trigger until stopped."""
        return self._start(
            streams, processingTime=f"{every_seconds or self.trigger_seconds} seconds"
        )

    def drain(self, *streams: DataFrame) -> None:
        """Process all available input, then stop."""
        self._start(streams, availableNow=True).awaitTermination()

    def _start(
        self, streams: tuple[DataFrame, ...], **trigger: str | bool
    ) -> StreamingQuery:
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._handle)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
        )
        default_conf = {
            **_STREAM_DEFAULTS,
            _NO_DATA_BATCHES_KEY: str(self.emits_on_watermark),
        }
        missing_conf = {
            key: value
            for key, value in default_conf.items()
            if self.spark.conf.get(key, None) is None
        }
        with temporary_settings(self.spark, missing_conf):
            return writer.start()

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        self.write_batch(batch, f"{query_id}-{batch_id}")


class StatefulJob(StreamJob):
    """A job that uses Spark's state store and writes its batches to a single ``table``."""

    table: Table

    def write_batch(self, batch: DataFrame, label: str) -> None:
        """Write the batch. An already committed batch is still evaluated so that Spark updates the state store."""
        if self.table.has_write(label):
            batch.write.format("noop").mode("append").save()
        else:
            self.store(batch, label)

    def store(self, batch: DataFrame, label: str) -> None:
        """Append a batch that has not been committed yet."""
        self.table.append(batch, label)

    def result(self) -> DataFrame:
        """Return the current contents of the output table."""
        return self.table.read().drop(DATE_COLUMN)


class StreamingAggregationJob(StatefulJob):
    """A streaming aggregation that upserts each batch's updated groups into a :class:`KeyedTable`."""

    output_mode = "update"
    schema: str
    keys: tuple[str, ...]
    dated_by: str | None = None

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.table = KeyedTable(
            spark, f"{job_dir}/table", self.schema, self.keys, self.dated_by
        )

    def store(self, batch: DataFrame, label: str) -> None:
        """Upsert the changed groups."""
        self.table.upsert(batch, label)
