"""Rewriting the store: adding the index to its history, and compacting its small files."""

from __future__ import annotations

from collections import Counter
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motefield.functions.aqi import STANDARD_SCALE, AqiScale, aqi_label
from motefield.functions.times import utc_day
from motefield.plans.feed.records import is_aqi_measure
from motefield.sources.schemas import FEED_NAMES
from motefield.sources.store import RECORD_KEY, RecordStore
from motefield.sources.tables import (
    build_time_range_filter,
    day_of,
    build_partition_filter,
)

TARGET_FILE_BYTES = 128 * 1024 * 1024

# The size assumed for records that a copy of a store has not written itself yet.
_ESTIMATED_RECORD_BYTES = 20


class CompactionMismatchError(RuntimeError):
    """The compacted files do not hold as many records as the files they were to replace."""


def with_index(records: DataFrame, scale: AqiScale = STANDARD_SCALE) -> DataFrame:
    """Add each pollutant's index, the record's ``aqi`` and its ``range_label``.

    A record with typed ``measures`` is rated by the worst of all its dust values, as ingest rated it, and the index
    entries among those measures are brought up to date.
    """
    has_lists = "measures" in records.columns

    def rated(column: str) -> Column:
        name = F.lit(FEED_NAMES[column])
        of_column = scale.of_measure(name, F.col(column).cast("float"))
        if not has_lists:
            return of_column
        values = F.filter("measures", lambda measure: measure["name"] == name)[
            "value"
        ].cast("array<float>")
        return F.coalesce(
            F.array_max(
                F.transform(values, lambda value: scale.of_measure(name, value))
            ),
            of_column,
        )

    def reindexed(measure: Column) -> Column:
        return F.when(
            is_aqi_measure(measure),
            measure.withField("value", F.col("aqi").cast("string")),
        ).otherwise(measure)

    indexed = (
        records.withColumns({"p1_aqi": rated("p1"), "p2_aqi": rated("p2")})
        .withColumn(
            "aqi", F.when(F.col("p2").isNotNull(), F.greatest("p1_aqi", "p2_aqi"))
        )
        .withColumn("range_label", aqi_label(F.col("aqi")))
    )
    return (
        indexed.withColumn("measures", F.transform("measures", reindexed))
        if has_lists
        else indexed
    )


def backfill_aqi(
    records: DataFrame, path: str, scale: AqiScale = STANDARD_SCALE
) -> DataFrame:
    """Write the records with their index to the store at ``path``, replacing their days, and return its records.

    The job has no shuffle.
    """
    copy = RecordStore(records.sparkSession, path)
    copy.replace(
        with_index(records, scale).withColumn("event_date", utc_day("event_time"))
    )
    return copy.read()


def compact(store: RecordStore, target_bytes: int = TARGET_FILE_BYTES) -> list[date]:
    """Rewrite the days that have at least twice the files their size calls for, and return those days.

    Each is sorted by sensor and time into files of about ``target_bytes``, so a large day is shared among many
    tasks. The new files replace the old ones in one commit, after their records have been counted.
    """
    files, sizes = _get_file_stats_per_day(store)
    days = sorted(
        day for day in files if files[day] >= 2 * -(-sizes[day] // target_bytes) > 0
    )
    if not days:
        return []
    records = store.read_days(days)
    adopted = store.inherited().filter(
        build_partition_filter(days) & build_time_range_filter("event_time", days)
    )
    expected = _count_records_per_day(records)
    inherited = _count_records_per_day(adopted)

    def check(written: DataFrame) -> None:
        found = _count_records_per_day(written)
        if found != expected:
            raise CompactionMismatchError(
                f"expected {dict(expected)} records but wrote {dict(found)}"
            )

    def files_needed(day: date) -> int:
        size = sizes[day] + inherited[day] * _ESTIMATED_RECORD_BYTES
        return -(-size // target_bytes)

    store.replace(
        _one_task_per_file(records, {day: files_needed(day) for day in days}),
        check=check,
    )
    return days


def describe_days(store: RecordStore) -> DataFrame:
    """What each day of the store holds, and in how many files."""
    return (
        store.read()
        .withColumn("file", F.input_file_name())
        .groupBy("event_date", "file", "sensor_id")
        .agg(
            F.count("*").alias("records"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            F.sum("p1").alias("p1_sum"),
        )
        .groupBy("event_date")
        .agg(
            F.sum("records").alias("records"),
            F.count_distinct("sensor_id").alias("sensors"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("p1_sum").alias("p1_sum"),
            F.count_distinct("file").alias("files"),
        )
    )


def _one_task_per_file(records: DataFrame, files: dict[date, int]) -> DataFrame:
    """Give each day as many tasks as it is to have files, and spread its records over them."""
    first_tasks = accumulate(files.values(), initial=0)
    days = F.lit([day.isoformat() for day in files]).cast("array<date>")
    shares = F.map_from_arrays(
        days, F.lit([list(share) for share in zip(first_tasks, files.values())])
    )
    share = shares[F.col("event_date")]
    task = (share[0] + F.pmod(F.xxhash64(*RECORD_KEY), share[1])).cast("int")
    return records.repartitionById(sum(files.values()), task).sortWithinPartitions(
        "event_date", *RECORD_KEY
    )


def _get_file_stats_per_day(store: RecordStore) -> tuple[Counter, Counter]:
    files: Counter = Counter()
    sizes: Counter = Counter()
    for live in store.live_folders():
        for folder in store.partition_folders(live):
            count, size = store.files.usage(folder)
            files[day_of(folder)] += count
            sizes[day_of(folder)] += size
    return files, sizes


def _count_records_per_day(records: DataFrame) -> Counter:
    return Counter(dict(records.groupBy("event_date").count().collect()))
