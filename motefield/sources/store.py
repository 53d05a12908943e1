"""The time-series store: date-partitioned Parquet with one record per sensor and event time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motefield.functions.times import utc_day
from motefield.sources import schemas
from motefield.sources.files import FileSystem
from motefield.sources.tables import (
    DatePartitionedTable,
    Table,
    build_time_range_filter,
    get_written_dates,
    build_partition_filter,
)

RECORD_KEY = ("sensor_id", "event_time")

# Ingest populates aqi, measures and polled_at; a backfill populates all four AQI columns. A correction records whether
# it inserted or updated the record, and recovery sets blocked_by to the stored event time that blocked the reading.
SCHEMA = f"""
    {schemas.STORED_RECORDS_SCHEMA},
    aqi INT, p1_aqi INT, p2_aqi INT, range_label STRING,
    measures ARRAY<STRUCT<name: STRING, value: STRING, type: STRING, copies: BIGINT>>,
    polled_at TIMESTAMP,
    correction STRING,
    blocked_by TIMESTAMP,
    event_date DATE
"""


class RecordStore(DatePartitionedTable):
    """A table of sensor records, with snapshots of each sensor's latest event time."""

    def __init__(self, spark: SparkSession, path: str, summarise_after: int = 16):
        super().__init__(spark, f"{path}/records", SCHEMA)
        self._origin = f"{path}/origin.txt"
        self._summary = Table(
            spark, f"{path}/last_seen", "sensor_id STRING, last_ts TIMESTAMP"
        )
        self._summarise_after = summarise_after

    @classmethod
    def writable_copy(
        cls, spark: SparkSession, source_path: str, path: str
    ) -> RecordStore:
        """Create or open a store at ``path`` as a shallow clone of the Parquet table at ``source_path``.

        The clone is copy-on-write, so it is available immediately regardless of table size: each date is read from
        the source until the store overwrites it. The source is never written to and must remain unchanged.
        """
        store = cls(spark, path)
        qualified_source = FileSystem(spark, source_path).qualified(source_path)
        if not store.exists():
            store.files.create(store._origin, qualified_source)
        if store._source() != qualified_source:
            raise ValueError(
                f"{path} holds a store that is not a copy of {source_path}"
            )
        return store

    def exists(self) -> bool:
        """Return whether the store has any commits or was created as a clone."""
        return bool(self.writes()) or self._source() is not None

    def read(self, before: str | None = None) -> DataFrame:
        """Read all records, optionally as they were when the commit labelled ``before`` was first attempted."""
        return super().read(before).unionByName(self.inherited(before))

    def read_days(self, dates: Sequence[date]) -> DataFrame:
        """Read the records for the given dates. A source without date partitions is pruned by ``event_time``."""
        return (
            super()
            .read_days(dates)
            .filter(build_time_range_filter("event_time", dates))
        )

    def inherited(self, before: str | None = None) -> DataFrame:
        """Return the records that a clone still reads from its source table."""
        empty_df = self.read_folders([])
        source_path = self._source()
        if source_path is None:
            return empty_df
        overwritten_dates = get_written_dates(
            self, (commit for commit in self.writes(before) if commit.replaces)
        )
        source_df = _with_event_date(
            self.spark.read.schema(schemas.STORED_RECORDS_SCHEMA).parquet(source_path)
        )
        return empty_df.unionByName(
            source_df.filter(~build_partition_filter(overwritten_dates)),
            allowMissingColumns=True,
        )

    def append(self, df: DataFrame, label: str | None = None) -> str:
        """Append records to their event date partitions."""
        return super().append(_with_event_date(df), label)

    def last_seen(self, before: str | None = None) -> DataFrame:
        """Return each sensor's latest event time as ``last_ts``, optionally prior to the commit labelled ``before``.

        Only the latest snapshot and subsequent commits are read, so the cost does not grow with the history.
        """
        version = self.version(before)
        snapshots = [
            snapshot
            for snapshot in self._summary.writes()
            if int(snapshot.label) <= version
        ]
        if not snapshots:
            return get_latest_event_times(self.read(before))
        snapshot_df = self._summary.read_folders([snapshots[-1].folder])
        new_commit_dirs = [
            commit.folder
            for commit in self.writes_since(int(snapshots[-1].label), before)
        ]
        return (
            get_latest_event_times(
                self.read_folders(new_commit_dirs)
                .select(*RECORD_KEY)
                .union(snapshot_df)
            )
            if new_commit_dirs
            else snapshot_df
        )

    def summarise(self) -> None:
        """Save a snapshot of :meth:`last_seen`, labelled with its commit count, if it has become costly to compute."""
        snapshots = self._summary.writes()
        new_commits = self.writes_since(int(snapshots[-1].label) if snapshots else 0)
        scans_history = any(commit.replaces for commit in new_commits) or (
            not snapshots and self._source() is not None
        )
        if scans_history or len(new_commits) >= self._summarise_after:
            self._summary.replace(self.last_seen(), label=str(self.version()))

    def _source(self) -> str | None:
        return (
            self.files.read_text(self._origin)
            if self.files.exists(self._origin)
            else None
        )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read records from the store at ``path``, or from a plain Parquet table with the store's columns."""
    store = RecordStore(spark, path)
    return (
        store.read()
        if store.exists()
        else spark.read.schema(schemas.STORED_RECORDS_SCHEMA).parquet(path)
    )


def get_latest_event_times(records: DataFrame) -> DataFrame:
    """Return the maximum ``event_time`` per sensor as ``last_ts``."""
    return records.groupBy("sensor_id").agg(F.max("event_time").alias("last_ts"))


def _with_event_date(records: DataFrame) -> DataFrame:
    return records.withColumn("event_date", utc_day("event_time"))
