"""Deliver records in batches to a sink that limits the number of records per call."""

from __future__ import annotations

import time
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from motefield.functions.numbers import floor_div
from motefield.functions.times import utc_day
from motefield.operators.ordered import OrderedGroups, row_number
from motefield.session import get_shuffle_partitions
from motefield.shipping import runs_on_executors
from motefield.sources.batch_sink import BatchId, BatchSink
from motefield.sources.schemas import DIMENSIONS, MEASURES
from motefield.sources.tables import DATE_COLUMN, DatePartitionedTable

_SORT_COLUMNS = ("event_time", "sensor_id")
_BATCH_KEYS = ["series", "batch_no"]
_BATCH_OUTCOME_SCHEMA = """
    series STRING, batch_no BIGINT, records INT, first_time TIMESTAMP, first_sensor_id STRING,
    last_time TIMESTAMP, batch_id STRING, attempts INT, error STRING
"""


class UndeliveredBatches(RuntimeError):
    """Some batches exhausted their retries. All others were sent; rerunning the delivery sends only the failed ones."""


@dataclass(frozen=True)
class DeliveryPolicy:
    """Batch size, retry limit and exponential backoff settings."""

    batch_size: int = 98
    retries: int = 10
    first_wait_s: float = 0.05
    longest_wait_s: float = 5.0


DEFAULT_DELIVERY_POLICY = DeliveryPolicy()


class Outbox:
    """Sends records to a ``sink`` in numbered batches and logs each batch's outcome to a table at ``path``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        sink: BatchSink,
        policy: DeliveryPolicy = DEFAULT_DELIVERY_POLICY,
    ):
        self.sink = sink
        self.policy = policy
        self.outcomes = DatePartitionedTable(
            spark,
            path,
            f"{_BATCH_OUTCOME_SCHEMA}, delivery STRING, delivered BOOLEAN, {DATE_COLUMN} DATE",
        )

    def send(
        self,
        records: DataFrame,
        delivery_id: str,
        series: Column | None = None,
        edition: int = 0,
    ) -> DataFrame:
        """Deliver records grouped by ``series`` (location by default) and ordered by event time and sensor.

        ``delivery_id`` identifies this set of records and may contain letters, digits and hyphens. Batches are keyed
        by delivery ID, series and batch number, so the call is idempotent: repeating it resumes an interrupted
        delivery without creating duplicates. If the records have changed, pass a new ``edition`` to resend all
        batches and overwrite those with the same IDs.
        Returns the outcomes of the delivered batches, or raises :class:`UndeliveredBatches`.
        """
        sink, policy = self.sink, self.policy

        def send_partition(
            chunks: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _send_batches(rows, delivery_id, sink, policy)
                for rows in _align_chunks_to_batches(chunks)
            )

        run_prefix = f"{delivery_id}-{edition}"
        run_labels = [
            commit.label
            for commit in self.outcomes.writes()
            if commit.label.rpartition("-")[0] == run_prefix
        ]
        keyed_records = records.withColumn(
            "series",
            (F.col("location_id") if series is None else series).cast("string"),
        )
        batches = _assign_batches(
            keyed_records,
            policy.batch_size,
            self._delivered(run_labels) if run_labels else None,
        )
        audit_columns = {
            "delivery": F.lit(delivery_id),
            "delivered": F.isnull("error"),
            DATE_COLUMN: utc_day(F.now()),
        }
        failure_metrics = Observation()
        send_results = batches.mapInArrow(
            send_partition, _BATCH_OUTCOME_SCHEMA
        ).withColumns(audit_columns)
        outcomes = send_results.observe(
            failure_metrics,
            F.count("error").alias("count"),
            F.min("error").alias("one"),
        )
        run_labels.append(
            self.outcomes.append(outcomes, f"{run_prefix}-{self.outcomes.version()}")
        )
        if failure_metrics.get.get("count"):
            raise UndeliveredBatches(
                "{count} batches could not be sent, one with {one}".format_map(
                    failure_metrics.get
                )
            )
        return self._delivered(run_labels)

    def _delivered(self, run_labels: list[str]) -> DataFrame:
        return reduce(
            DataFrame.union, map(self.outcomes.read_write, run_labels)
        ).filter("delivered")


def to_sink_records(records: DataFrame) -> DataFrame:
    """Flatten stored records for a sink, including the AQI and JSON-encoded typed measures when available."""
    ingest_columns = (
        ["aqi", F.to_json("measures").alias("measures"), "polled_at"]
        if "measures" in records.columns
        else []
    )
    return records.select(
        *DIMENSIONS, "measure_name", "event_time", *MEASURES, *ingest_columns
    )


def _assign_batches(
    records: DataFrame, batch_size: int, delivered: DataFrame | None
) -> DataFrame:
    """Add ``batch_no`` and the zero-based offset ``place``, keeping each batch contiguous within one partition.

    A non-skewed series stays in the partition where it was numbered. A hot series is numbered in slices whose
    boundaries may split a batch, so only hot-key rows are shuffled a second time.
    """
    groups = OrderedGroups(records, ["series"], _SORT_COLUMNS)

    def add_batch_columns(df: DataFrame) -> DataFrame:
        row_index = F.col("place") - 1
        batch_columns = {
            "batch_no": floor_div(row_index, batch_size) + 1,
            "place": F.pmod(row_index, F.lit(batch_size)),
        }
        return groups.annotate(df, place=row_number()).withColumns(batch_columns)

    num_partitions = get_shuffle_partitions(records.sparkSession)
    batches = add_batch_columns(
        records.filter(~groups.hot.matches).repartition(num_partitions, "series")
    )
    if groups.hot:
        hot_batches = add_batch_columns(records.filter(groups.hot.matches))
        batches = batches.union(hot_batches.repartition(num_partitions, *_BATCH_KEYS))
    if delivered is not None:
        batches = batches.join(delivered, _BATCH_KEYS, "left_anti").repartition(
            num_partitions, *_BATCH_KEYS
        )
    return batches.sortWithinPartitions("series", *_SORT_COLUMNS)


@runs_on_executors
def _align_chunks_to_batches(
    chunks: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Align Arrow chunks to delivery batch boundaries, since Spark may split a partition at any row."""
    pending = []
    for chunk in chunks:
        rows = pa.concat_batches([*pending, chunk])
        last_batch_start = len(rows) - 1 - rows["place"][-1].as_py()
        pending = [rows.slice(last_batch_start)]
        if last_batch_start:
            yield rows.slice(0, last_batch_start)
    yield from pending


def _send_batches(
    rows: pa.RecordBatch, delivery_id: str, sink: BatchSink, policy: DeliveryPolicy
) -> pa.RecordBatch:
    """Send consecutive batches and return one outcome row per batch."""
    offsets = np.flatnonzero(rows["place"].to_numpy() == 0)
    sizes = np.diff(offsets, append=len(rows))
    first_rows = rows.take(offsets)
    records = rows.drop_columns([*_BATCH_KEYS, "place"])
    batch_ids = [
        BatchId(delivery_id, row["series"], row["batch_no"])
        for row in first_rows.select(_BATCH_KEYS).to_pylist()
    ]
    batches = map(records.slice, offsets, sizes)
    attempts, errors = zip(
        *(_send_with_retry(sink, policy, *batch) for batch in zip(batch_ids, batches))
    )
    return pa.record_batch(
        {
            "series": first_rows["series"],
            "batch_no": first_rows["batch_no"],
            "records": pa.array(sizes, pa.int32()),
            "first_time": first_rows["event_time"],
            "first_sensor_id": first_rows["sensor_id"],
            "last_time": rows["event_time"].take(offsets + sizes - 1),
            "batch_id": [batch_id.name for batch_id in batch_ids],
            "attempts": pa.array(attempts, pa.int32()),
            "error": pa.array(errors, pa.string()),
        }
    )


def _send_with_retry(
    sink: BatchSink, policy: DeliveryPolicy, batch_id: BatchId, records: pa.RecordBatch
) -> tuple[int, str | None]:
    """Send one batch with exponential backoff. Returns the attempt count and the last error (None on success)."""
    attempts = 0
    while True:
        attempts += 1
        try:
            sink.put(batch_id, records)
        except OSError as error:
            if attempts > policy.retries:
                return attempts, repr(error)
            time.sleep(
                min(policy.first_wait_s * 2 ** (attempts - 1), policy.longest_wait_s)
            )
        else:
            return attempts, None
