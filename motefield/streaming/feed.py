"""Streaming jobs for the sensor feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motefield.functions.times import MINUTE, add_seconds, seconds_between
from motefield.operators.skew import skew_aware_join
from motefield.operators.temporal import add_next_timestamp
from motefield.plans.feed.readings import (
    get_latest_times_per_cycle,
    select_timed_readings,
)
from motefield.plans.feed.records import MEAN_WINDOW_SECONDS, aggregate_window_means
from motefield.sources.schemas import MEASURE_LIST_TYPE
from motefield.sources.tables import KeyedTable, Table
from motefield.streaming.job import StreamInput, StreamJob
from motefield.streaming.totals import IncrementalTotalsJob, deduplicate_stream
from motefield.workspace import cached

REPORTING_PERIOD_SECONDS = 145

_READINGS_INPUT = StreamInput(
    "feed_readings",
    "polled_at",
    "id BIGINT, timestamp STRING, sensor STRUCT<id: BIGINT>, polled_at TIMESTAMP",
)


class ReadingVerdicts(StreamJob):
    """Classify each reading as ``new``, ``repeat``, ``late`` or ``bad_time`` based on its sensor's earlier poll cycles.

    With a global watermark, one fast clock would make all other sensors late. The latest event time is therefore
    tracked per sensor, in a state table joined to each batch, so a sensor's rows need not be shuffled to a single task.
    """

    inputs = (_READINGS_INPUT,)

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        schema = """
            id BIGINT, polled_at TIMESTAMP, sensor_id BIGINT, event_time TIMESTAMP, last_ts TIMESTAMP, verdict STRING
        """
        self.verdicts = Table(spark, f"{job_dir}/verdicts", schema)
        self.sensors = KeyedTable(
            spark,
            f"{job_dir}/sensors",
            "sensor_id BIGINT, event_time TIMESTAMP",
            ["sensor_id"],
        )

    def transform(self, readings: DataFrame) -> DataFrame:
        """Select the four columns needed for classification."""
        return select_timed_readings(readings, "id")

    def write_batch(self, batch: DataFrame, label: str) -> None:
        """Append the classified readings, then update each sensor's latest event time."""
        event_time = F.col("event_time")
        last_ts = F.col("last_ts")
        arrival_status = (
            F.when(event_time == last_ts, "repeat")
            .when(event_time < last_ts, "late")
            .otherwise("new")
        )
        verdict = F.when(event_time.isNull(), "bad_time").otherwise(arrival_status)
        prior_state = self.sensors.read(
            before=label, matching=batch.select("sensor_id")
        )
        history = batch.unionByName(prior_state, allowMissingColumns=True)
        with cached(
            get_latest_times_per_cycle(history).filter(F.col("polled_at").isNotNull())
        ) as cycles:
            joined = skew_aware_join(
                batch.distinct(),
                cycles,
                ["sensor_id", "polled_at"],
                salt_by="id",
                like=batch,
            )
            self.verdicts.append(
                joined.withColumn("verdict", verdict).drop("cycle_ts"), label
            )
            updates = cycles.filter(
                F.coalesce(F.col("cycle_ts") > last_ts, F.col("cycle_ts").isNotNull())
            )
            self.sensors.upsert(
                updates.groupBy("sensor_id").agg(F.max("cycle_ts").alias("event_time")),
                label,
            )

    def result(self) -> DataFrame:
        """Return all readings classified so far."""
        return self.verdicts.read()


class SilenceNotices(StreamJob):
    """Detect sensor outages (by default, two reporting periods without a fresh reading) and recoveries.

    To avoid a cross join of sensors and poll cycles, each report looks up only the cycle at which it would time out.
    A sensor that is already silent is skipped until it reports again.
    """

    inputs = (_READINGS_INPUT,)

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        silence_seconds: int = 2 * REPORTING_PERIOD_SECONDS,
    ):
        super().__init__(spark, job_dir)
        self.silence_seconds = silence_seconds
        self.notices = Table(
            spark,
            f"{job_dir}/notices",
            "sensor_id BIGINT, polled_at TIMESTAMP, notice STRING, last_ts TIMESTAMP",
        )
        self.sensors = KeyedTable(
            spark,
            f"{job_dir}/sensors",
            "sensor_id BIGINT, last_ts TIMESTAMP, silent BOOLEAN",
            ["sensor_id"],
        )

    def transform(self, readings: DataFrame) -> DataFrame:
        """Keep all rows, since even an invalid reading shows that its poll cycle took place."""
        return select_timed_readings(readings)

    def write_batch(self, batch: DataFrame, label: str) -> None:
        """Append the batch's outage and recovery notices, then upsert the sensors whose state changed."""
        report_notice = F.struct(
            "polled_at",
            F.when(F.col("silent"), "silent").otherwise("back").alias("notice"),
        )
        timeout_notice = F.struct(
            F.col("runs_out").alias("polled_at"), F.lit("silent").alias("notice")
        )
        notices = F.array(
            F.when(F.col("turns"), report_notice),
            F.when(F.col("falls_silent"), timeout_notice),
        )
        prior_state = self.sensors.read(before=label)
        silent_in_batch = prior_state.filter("silent").join(
            batch.select("sensor_id").distinct(), "sensor_id", "left_semi"
        )
        with cached(
            self._reports(
                batch, prior_state.filter("NOT silent").union(silent_in_batch)
            )
        ) as reports:
            self.notices.append(
                reports.select(
                    "sensor_id", "last_ts", F.inline(F.array_compact(notices))
                ),
                label,
            )
            updates = reports.filter(
                F.col("is_newest")
                & (F.col("polled_at").isNotNull() | F.col("falls_silent"))
            )
            is_silent = F.col("silent") | F.col("falls_silent")
            self.sensors.upsert(
                updates.select("sensor_id", "last_ts", is_silent.alias("silent")), label
            )

    def result(self) -> DataFrame:
        """Return all outage and recovery notices emitted so far."""
        return self.notices.read()

    def _reports(self, batch: DataFrame, prior_state: DataFrame) -> DataFrame:
        """Return one row per sensor and cycle it reported in, preceded by its prior state with a null ``polled_at``.

        ``silent`` is the sensor's state after that cycle, and ``turns`` flags a state transition. ``runs_out`` is the
        cycle at which the report times out, and ``falls_silent`` flags a timeout before the sensor's next report.
        """
        sensor_window = Window.partitionBy("sensor_id").orderBy("polled_at")
        valid_readings = batch.filter(
            F.col("sensor_id").isNotNull() & (F.col("event_time") <= F.col("polled_at"))
        )
        reports = (
            valid_readings.groupBy("sensor_id", "polled_at")
            .agg(F.max("event_time").alias("last_ts"))
            .unionByName(prior_state, allowMissingColumns=True)
            .withColumn("last_ts", F.max("last_ts").over(sensor_window))
        )
        timeout_at = F.col("runs_out")
        polled_at = F.col("polled_at")
        next_report_at = F.lead(polled_at).over(sensor_window)
        times_out = F.coalesce(timeout_at < next_report_at, timeout_at.isNotNull())
        was_silent = F.lag(F.col("silent") | F.col("falls_silent"), default=False).over(
            sensor_window
        )
        return (
            add_next_timestamp(
                reports,
                add_seconds("last_ts", self.silence_seconds),
                batch.select("polled_at"),
                "runs_out",
            )
            .withColumn(
                "silent", F.coalesce("silent", timeout_at <= polled_at, F.lit(False))
            )
            .withColumns(
                {
                    "falls_silent": ~F.col("silent") & times_out,
                    "is_newest": next_report_at.isNull(),
                }
            )
            .withColumn(
                "turns", polled_at.isNotNull() & (F.col("silent") != was_silent)
            )
        )


class LiveWindowMeans(IncrementalTotalsJob):
    """Compute five-minute means per sensor and measure, dropping duplicates and readings that arrive too late.

    Lateness is evaluated per row against ``polled_at``, so it does not depend on batch boundaries. The watermark lags
    that threshold and only evicts deduplication state for readings whose duplicates can no longer arrive on time.
    """

    inputs = (
        _READINGS_INPUT._replace(
            schema=f"{_READINGS_INPUT.schema}, sensordatavalues {MEASURE_LIST_TYPE}"
        ),
    )
    schema = "sensor_id BIGINT, value_type STRING, window_start TIMESTAMP, value_count BIGINT, mean_value DOUBLE"
    keys = ("sensor_id", "value_type", "window_start")
    dated_by = "window_start"
    means = {"mean_value": "value_count"}

    def __init__(
        self, spark: SparkSession, job_dir: str, lateness_seconds: int = 15 * MINUTE
    ):
        super().__init__(spark, job_dir)
        self.lateness_seconds = lateness_seconds

    def transform(self, readings: DataFrame) -> DataFrame:
        """Deduplicate on-time readings, keeping the version from the earliest poll cycle."""
        on_time = (
            select_timed_readings(readings, "id", "sensordatavalues")
            .filter(
                seconds_between("event_time", "polled_at").between(
                    0, self.lateness_seconds
                )
            )
            .withWatermark("event_time", f"{self.lateness_seconds + 1} seconds")
        )
        return deduplicate_stream(on_time, ["id", "event_time"])

    def summarise(self, df: DataFrame) -> DataFrame:
        """Compute the count and mean for each window."""
        return aggregate_window_means(df, MEAN_WINDOW_SECONDS)
