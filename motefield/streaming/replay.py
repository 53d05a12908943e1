"""Replay recorded tables through a streaming job, for backfills and testing on historical data."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motefield.sources.dataset import read_repartitioned, read_table
from motefield.sources.files import FileSystem
from motefield.streaming.job import StreamInput, StreamJob

DEFAULT_NUM_DELIVERIES = 2


def read_inbox_stream(
    spark: SparkSession, folder: str, source: StreamInput
) -> DataFrame:
    """Read the Parquet files under a directory recursively as a stream.

    Producers should stage each delivery elsewhere and move its directory in, so a polling cycle arrives atomically.
    """
    return spark.readStream.schema(source.schema).parquet(
        folder, recursiveFileLookup=True
    )


def stage_deliveries(
    job: StreamJob, data_dir: str, deliveries: int = DEFAULT_NUM_DELIVERIES
) -> Iterator[list[DataFrame]]:
    """Load a job's input tables into inboxes in similarly sized deliveries, yielding the inbox streams after each.

    Deliveries are ordered by arrival time, use the same boundaries for all inputs, and never split rows with the
    same arrival time. Each contains as many files as Spark writes in parallel.
    """
    spark = job.spark
    fs = FileSystem(job.spark, job.folder)
    boundaries = _cuts(spark, data_dir, job.inputs[0], deliveries)
    folders = {source: f"{job.folder}/replay/{source.table}" for source in job.inputs}
    for source, folder in folders.items():
        delivery_index = sum(
            (
                (F.unix_micros(source.arrival) > boundary).cast("int")
                for boundary in boundaries
            ),
            F.lit(0),
        )
        df = read_repartitioned(spark, data_dir, source.table, source.schema)
        df.withColumn("delivery", delivery_index).write.parquet(
            f"{folder}/waiting", partitionBy="delivery"
        )
        fs.make_folder(f"{folder}/inbox")
    streams = [
        read_inbox_stream(spark, f"{folder}/inbox", source)
        for source, folder in folders.items()
    ]
    for delivery_index in range(deliveries):
        for folder in folders.values():
            if fs.exists(staging_path := f"{folder}/waiting/delivery={delivery_index}"):
                fs.move(staging_path, f"{folder}/inbox/{delivery_index}")
        yield streams


def replay(
    job: StreamJob, data_dir: str, deliveries: int = DEFAULT_NUM_DELIVERIES
) -> DataFrame:
    """Run a job over a data directory and return its result. The job stops and resumes between deliveries."""
    for streams in stage_deliveries(job, data_dir, deliveries):
        job.drain(*streams)
    job.finish()
    return job.result()


def _cuts(
    spark: SparkSession, data_dir: str, source: StreamInput, deliveries: int
) -> list[int]:
    """Return the arrival-time upper bound, in microseconds, of every delivery except the last."""
    percentiles = [i / deliveries for i in range(1, deliveries + 1)]
    upper_bounds = F.percentile_approx(F.unix_micros(source.arrival), percentiles, 100)
    return (
        read_table(spark, data_dir, source.table).agg(upper_bounds).first()[0] or []
    )[:-1]
