"""Ingest feed readings: compute the AQI, filter to new readings, convert them to records and append them.

The same code handles one-off runs and each micro-batch of the streaming service.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from itertools import dropwhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motefield.functions.aqi import STANDARD_SCALE, AqiScale
from motefield.functions.times import EPOCH, utc_day
from motefield.operators.skew import skew_aware_join
from motefield.plans.feed.polls import OK, unpack_polls
from motefield.plans.feed.readings import (
    flat_fields,
    has_p2,
    get_latest_times_per_cycle,
    measure_rejection_reason,
    merge_readings,
    reading_rejection_reason,
    reading_time,
)
from motefield.plans.feed.records import dimensions, first_text_value, typed_measures
from motefield.plans.store.changes import is_newer
from motefield.plans.store.delivery import Outbox, to_sink_records
from motefield.plans.store.maintenance import compact
from motefield.sources.feed import list_landed_files, read_polls
from motefield.sources.files import escape_glob_path
from motefield.sources.schemas import DIMENSIONS, FEED_NAMES, MEASURE_GROUP
from motefield.sources.store import RECORD_KEY, RecordStore
from motefield.sources.tables import (
    DATE_COLUMN,
    DatePartitionedTable,
    Table,
    Commit,
    generate_commit_label,
)
from motefield.workspace import cached

STORED = "stored"
NOT_NEWER = "not_newer"
# One hour of micro-batches from the streaming service.
COMPACT_AFTER_WRITES = 360

DEAD_LETTER_SCHEMA = "polled_at TIMESTAMP, stage STRING, reason STRING, source_id BIGINT, content STRING, copies BIGINT"
OUTCOME_SCHEMA = (
    "label STRING, polled_at TIMESTAMP, stage STRING, outcome STRING, row_count BIGINT"
)

Reader = Callable[[SparkSession, list[str]], DataFrame]

_RECORD_STAGE = "record"


def _log_write(label: str) -> None:
    logging.getLogger(__name__).info("the records of write %s are stored", label)


class Ingest:
    """Appends new records to the store at ``store_dir`` and tracks all rejected or skipped input.

    Three auxiliary tables are stored alongside the records. ``set_aside`` is the dead-letter table for failed polls,
    dropped readings and rejected records, each with its reason and payload. ``outcomes`` holds row counts per write,
    cycle and outcome. Both are partitioned by poll date. ``files`` is the manifest of input files for one-off runs.
    ``on_stored`` is called with the commit label as soon as a write's records are readable.

    With an ``outbox``, each write's new records are also delivered downstream, grouped by cycle. The write is complete
    only when all of them are delivered, so retrying an interrupted write also retries the delivery.
    """

    def __init__(
        self,
        spark: SparkSession,
        store_dir: str,
        scale: AqiScale = STANDARD_SCALE,
        on_stored: Callable[[str], None] = _log_write,
        outbox: Outbox | None = None,
    ):
        self.scale = scale
        self.on_stored = on_stored
        self.outbox = outbox
        self.store = RecordStore(spark, store_dir)
        self.set_aside = DatePartitionedTable(
            spark, f"{store_dir}/set_aside", f"{DEAD_LETTER_SCHEMA}, {DATE_COLUMN} DATE"
        )
        self.outcomes = DatePartitionedTable(
            spark, f"{store_dir}/outcomes", f"{OUTCOME_SCHEMA}, {DATE_COLUMN} DATE"
        )
        self.files = Table(
            spark,
            f"{store_dir}/files",
            "path STRING, written_at TIMESTAMP, bytes BIGINT",
        )

    def add_polls(self, polls: DataFrame, label: str | None = None) -> str:
        """Ingest raw responses, treating each ``polled_at`` as a separate cycle.

        Returns the commit label. Calling again with that label resumes an incomplete write.
        """
        return self._add(
            unpack_polls(polls), label or generate_commit_label(), cycle=["polled_at"]
        )

    def add_files(self, feed_dir: str, reader: Reader = read_polls) -> None:
        """Ingest the responses from all unprocessed files in ``feed_dir`` as a single cycle.

        Files are added to the manifest before they are read, so the next run can resume an interrupted one.
        """
        for last_commit in self.files.writes()[-1:]:
            self._add_noted_files(last_commit.label, reader)
        landed_files = list_landed_files(self.store.spark, feed_dir)
        new_files = landed_files.join(
            self.files.read(), landed_files.columns, "left_anti"
        )
        self._add_noted_files(
            self.files.append(
                new_files, f"{self.outcomes.version()}-{generate_commit_label()}"
            ),
            reader,
        )

    def add_readings(
        self, readings: DataFrame, label: str | None = None, one_cycle: bool = False
    ) -> str:
        """Ingest parsed readings as in :meth:`add_polls`. With ``one_cycle``, treat them as a single snapshot."""
        return self._add(
            _as_unpacked(readings),
            label or generate_commit_label(),
            cycle=[] if one_cycle else ["polled_at"],
        )

    def tidy(self, after_writes: int = COMPACT_AFTER_WRITES) -> None:
        """Compact the store and auxiliary tables once ``after_writes`` writes accumulate. Call only between writes."""
        if len(self.outcomes.unfolded()) >= after_writes:
            compact(self.store)
            self.store.fold(after_writes)
            self.set_aside.fold(after_writes)
            if self.outbox:
                self.outbox.outcomes.fold(after_writes)
            self.outcomes.fold(after_writes)

    def _add_noted_files(self, label: str, reader: Reader) -> None:
        # The label is prefixed with the expected version of its outcomes commit, so even old commits can be looked up.
        if self.outcomes.label_of(int(label.partition("-")[0])) != label:
            if paths := [
                escape_glob_path(file.path)
                for file in self.files.read_write(label).select("path").collect()
            ]:
                self._add(
                    unpack_polls(reader(self.store.spark, paths)), label, cycle=[]
                )

    def _add(self, unpacked: DataFrame, label: str, cycle: list[str]) -> str:
        if self.outcomes.has_write(label):
            return label
        self.store.summarise()
        with cached(_merge_cycle_readings(unpacked, cycle, self.scale)) as merged:
            rejected = merged.filter(F.col("refusal").isNotNull())
            valid_readings = merged.filter(F.col("refusal").isNull())
            self.set_aside.append(
                _with_partition_date(rejected.select("polled_at", "refusal.*")), label
            )
            self.store.append(
                shape(self._new_records(valid_readings, label, cycle)), label
            )
            self.on_stored(label)
            if self.outbox:
                self.outbox.send(
                    to_sink_records(self.store.read_write(label)),
                    label,
                    series=F.unix_micros("polled_at"),
                )
            outcomes = _count_outcomes(merged, self.store.read_write(label))
            self.outcomes.append(
                _with_partition_date(outcomes.withColumn("label", F.lit(label))), label
            )
        return label

    def _new_records(
        self, valid_readings: DataFrame, label: str, cycle: list[str]
    ) -> DataFrame:
        """Return the readings that are newer than their sensor's high-water mark.

        If a cycle's first pages arrived in an earlier write, compare against the store as it was before that write.
        Record keys already stored from those pages are left unchanged.
        """
        overlapping_commits = (
            self._writes_since_first_cycle(valid_readings, label) if cycle else []
        )
        last_seen = self.store.last_seen(
            before=overlapping_commits[0].label if overlapping_commits else label
        ).toDF(*RECORD_KEY)
        if not overlapping_commits:
            return _filter_newer_readings(valid_readings, last_seen, cycle)
        committed_keys = self.store.read_folders(
            [commit.folder for commit in overlapping_commits]
        ).select(*RECORD_KEY, "polled_at")
        newer_readings = _filter_newer_readings(
            valid_readings,
            last_seen.unionByName(committed_keys, allowMissingColumns=True),
            cycle,
        )
        return newer_readings.join(committed_keys, list(RECORD_KEY), "left_anti")

    def _writes_since_first_cycle(
        self, valid_readings: DataFrame, label: str
    ) -> list[Commit]:
        """Return the store's commits, starting at the first that contains the input's earliest cycle or a later one.

        The result is usually empty.
        """
        if not self.outcomes.writes():
            return []
        min_polled_at = F.timestamp_micros(
            F.lit(
                valid_readings.agg(F.unix_micros(F.min("polled_at"))).first()[0]
            ).cast("long")
        )
        recent_outcomes = self.outcomes.read().filter(
            (F.col(DATE_COLUMN) >= utc_day(min_polled_at))
            & (F.col("polled_at") >= min_polled_at)
        )
        labels = {
            row.label
            for row in recent_outcomes.filter(F.col("outcome") == STORED)
            .select("label")
            .collect()
        }
        return list(
            dropwhile(
                lambda commit: commit.label not in labels,
                self.store.writes(before=label),
            )
        )


def run_cycle(
    spark: SparkSession, feed_dir: str, store_dir: str, scale: AqiScale = STANDARD_SCALE
) -> DataFrame:
    """Ingest new files in ``feed_dir`` as one snapshot and return the records appended by this run."""
    ingestor = Ingest(spark, store_dir, scale)
    start_version = ingestor.store.version()
    ingestor.add_files(feed_dir)
    return ingestor.store.read_folders(
        [commit.folder for commit in ingestor.store.writes_since(start_version)]
    )


def get_valid_readings(readings: DataFrame, scale: AqiScale) -> DataFrame:
    """Return each cycle's merged readings that pass validation, whether new or not, ready for :func:`shape`."""
    return (
        _merge_cycle_readings(_as_unpacked(readings), ["polled_at"], scale)
        .filter(F.col("refusal").isNull())
        .drop("refusal")
    )


def _as_unpacked(readings: DataFrame) -> DataFrame:
    if "outcome" in readings.columns:
        return readings
    poll_column_types = {"poll_id": "long", "element_no": "int", "body": "string"}
    return readings.withColumns(
        {
            "outcome": F.lit(OK),
            **{
                name: F.lit(None).cast(poll_column_types[name])
                for name in poll_column_types
            },
        }
    )


def _with_partition_date(df: DataFrame) -> DataFrame:
    """Add the partition date, defaulting to the epoch because a corrupt landing line may have no ``polled_at``."""
    return df.withColumn(DATE_COLUMN, utc_day(F.coalesce("polled_at", F.lit(EPOCH))))


def _merge_cycle_readings(
    unpacked: DataFrame, cycle: list[str], scale: AqiScale
) -> DataFrame:
    """Merge each cycle's readings by sensor and event time. Rejected rows have a non-null ``refusal``.

    Failed polls and invalid readings pass through as separate groups, so the input is parsed only once.
    """
    rejection_reason = reading_rejection_reason(F.col("event_time"))
    reading_json = F.to_json(
        F.struct("id", "timestamp", "location", "sensor", "sensordatavalues")
    )
    input_rejection = F.when(
        F.col("outcome") != OK,
        _rejection_struct("poll", F.col("outcome"), "poll_id", F.col("body")),
    ).when(
        rejection_reason.isNotNull(),
        _rejection_struct("reading", rejection_reason, "id", reading_json),
    )
    precedence = ["id", "poll_id", "element_no", "polled_at"]
    passthrough_columns = ["event_time", "dropped", *precedence, "sensordatavalues"]
    flattened = (
        unpacked.withColumn("event_time", reading_time())
        .withColumn("dropped", input_rejection)
        .select(*flat_fields(), *passthrough_columns)
        .select(*dimensions(), *passthrough_columns)
    )

    measure_lists = F.transform("lists", lambda entry: entry.dropFields("rank"))
    record_json = F.to_json(
        F.struct(*DIMENSIONS, "event_time", measure_lists.alias("lists")),
        {"timeZone": "UTC"},
    )
    record_rejection = F.when(
        F.col("fault").isNotNull(),
        _rejection_struct(_RECORD_STAGE, F.col("fault"), "id", record_json),
    )
    return (
        merge_readings(flattened, [*RECORD_KEY, *cycle, "dropped"], precedence, scale)
        .withColumn("fault", measure_rejection_reason(F.flatten("lists.measures")))
        .withColumn(
            "refusal",
            F.coalesce(
                F.col("dropped").withField("copies", F.col("readings")),
                record_rejection,
            ),
        )
        .select(*DIMENSIONS, "event_time", "polled_at", "aqi", "lists", "refusal")
    )


def _rejection_struct(
    stage: str, reason: Column, source_id_column: str, content: Column
) -> Column:
    return F.struct(
        F.lit(stage).alias("stage"),
        reason.alias("reason"),
        F.col(source_id_column).alias("source_id"),
        content.alias("content"),
        F.lit(1).cast("long").alias("copies"),
    )


def _filter_newer_readings(
    valid_readings: DataFrame, stored: DataFrame, cycle: list[str]
) -> DataFrame:
    """Return the merged readings that are newer than their sensor's high-water mark at the start of their cycle.

    A valid reading that is not stored cannot advance the high-water mark. The mark for a cycle is therefore the
    maximum event time of all earlier valid readings, so any number of cycles can be filtered in one pass.
    """
    join_keys = ["sensor_id", *cycle]
    high_water_marks = stored.withColumnRenamed("event_time", "last_ts")
    if cycle:
        high_water_marks = get_latest_times_per_cycle(
            valid_readings.select(*join_keys, "event_time").unionByName(
                stored, allowMissingColumns=True
            )
        )
    # A hot sensor has few but large merged rows, so estimate skew from the number of measure lists in them.
    weighted_keys = valid_readings.select(*join_keys, F.explode("lists.copies"))
    return skew_aware_join(
        valid_readings,
        high_water_marks.select(*join_keys, "last_ts"),
        join_keys,
        salt_by="event_time",
        like=weighted_keys,
    ).filter(is_newer())


def shape(merged: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert valid merged readings to store records.

    Each record has the dimensions, the event time, one column per known measure and an array of all typed measures.
    """

    def build_typed_measures(entry: Column) -> Column:
        measures = typed_measures(entry["measures"], F.col("aqi"))
        return F.transform(
            measures, lambda measure: measure.withField("copies", entry["copies"])
        )

    all_measures = F.col("everything")
    return merged.withColumn("everything", F.flatten("lists.measures")).select(
        *DIMENSIONS,
        F.lit(MEASURE_GROUP).alias("measure_name"),
        "event_time",
        *(
            first_text_value(all_measures, name).cast("double").alias(column)
            for column, name in FEED_NAMES.items()
        ),
        F.flatten(F.transform("lists", build_typed_measures)).alias("measures"),
        F.when(has_p2(all_measures), F.col("aqi")).alias("aqi"),
        "polled_at",
        *extra_columns,
    )


def measure_count() -> Column:
    """Count the measures in an ingested record, including duplicates and AQI entries."""
    return F.aggregate(
        "measures",
        F.lit(0).cast("long"),
        lambda total, measure: total + measure["copies"],
    )


def format_measures(measures: Column) -> Column:
    """Format typed measures as sorted, semicolon-separated ``NAME=VALUE:TYPE`` entries, one per copy."""

    def format_entries(measure: Column) -> Column:
        entry = F.concat(
            measure["name"], F.lit("="), measure["value"], F.lit(":"), measure["type"]
        )
        return F.array_repeat(entry, measure["copies"].cast("int"))

    return F.array_join(
        F.sort_array(F.flatten(F.transform(measures, format_entries))), ";"
    )


def _count_outcomes(merged: DataFrame, stored: DataFrame) -> DataFrame:
    """Count rows by cycle, stage and outcome.

    Every valid record is first counted as ``not_newer``. Each stored record then subtracts one from that count and
    adds one to ``stored``.
    """
    input_counts = merged.select(
        "polled_at",
        F.coalesce("refusal.stage", F.lit(_RECORD_STAGE)).alias("stage"),
        F.coalesce("refusal.reason", F.lit(NOT_NEWER)).alias("outcome"),
        F.coalesce("refusal.copies", F.lit(1)).alias("row_count"),
    )
    count_adjustments = F.create_map(
        F.lit(NOT_NEWER), F.lit(-1), F.lit(STORED), F.lit(1)
    )
    return (
        input_counts.union(
            stored.select(
                "polled_at", F.lit(_RECORD_STAGE), F.explode(count_adjustments)
            )
        )
        .groupBy("polled_at", "stage", "outcome")
        .agg(F.sum("row_count").alias("row_count"))
        .filter(F.col("row_count") > 0)
    )
