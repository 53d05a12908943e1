"""Streaming jobs that maintain the air-quality tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motefield.functions.aqi import STANDARD_SCALE, AqiScale, aqi_label
from motefield.functions.times import HOUR, HOURS_PER_DAY, period_number, utc_day
from motefield.plans.air.levels import filter_non_negative_dust, with_aqi_from_means
from motefield.plans.feed.readings import has_p2, reading_time
from motefield.plans.history import POLLUTANTS, hour_start
from motefield.sources.schemas import MEASURE_LIST_TYPE
from motefield.sources.tables import (
    DATE_COLUMN,
    KeyedTable,
    get_distinct_dates,
    build_partition_filter,
)
from motefield.streaming.job import StreamingAggregationJob, StreamInput, StreamJob

_LOCATED_READINGS_SCHEMA = f"""
    id BIGINT, timestamp STRING, location STRUCT<id: BIGINT>, sensor STRUCT<id: BIGINT>,
    sensordatavalues {MEASURE_LIST_TYPE}, polled_at TIMESTAMP
"""
_PM_RECORDS_SCHEMA = "location_id STRING, event_time TIMESTAMP, p1 DOUBLE, p2 DOUBLE"


class LiveMap(StreamingAggregationJob):
    """Track the latest AQI per location. The max aggregation is unaffected by duplicates and arrival order."""

    inputs = (StreamInput("feed_readings", "polled_at", _LOCATED_READINGS_SCHEMA),)
    schema = "location_id BIGINT, id BIGINT, sensor_id BIGINT, event_time TIMESTAMP, aqi INT, range_label STRING"
    keys = ("location_id",)

    def __init__(
        self, spark: SparkSession, job_dir: str, scale: AqiScale = STANDARD_SCALE
    ):
        super().__init__(spark, job_dir)
        self.scale = scale

    def transform(self, readings: DataFrame) -> DataFrame:
        """Select each location's latest AQI, ignoring future-dated readings, which would mask subsequent updates."""
        measures = F.col("sensordatavalues")
        is_valid = (F.col("event_time") <= F.col("polled_at")) & F.col(
            "aqi"
        ).isNotNull()
        candidate = F.when(
            is_valid, F.struct("event_time", "id", "polled_at", "sensor_id", "aqi")
        )
        return (
            readings.filter(F.col("location.id").isNotNull() & has_p2(measures))
            .withColumns(
                {"sensor_id": F.col("sensor.id"), "event_time": reading_time()}
            )
            .withColumn("aqi", self.scale.of_reading(measures))
            .groupBy(F.col("location.id").alias("location_id"))
            .agg(F.max(candidate).alias("latest"))
            .filter(F.col("latest").isNotNull())
            .select(
                "location_id",
                "latest.id",
                "latest.sensor_id",
                "latest.event_time",
                "latest.aqi",
            )
            .withColumn("range_label", aqi_label(F.col("aqi")))
        )


class LiveDailyIndex(StreamJob):
    """Compute each location's means and AQI over a 24-hour window ending at every full hour.

    Arbitrarily late records must update the published results, so a sliding streaming window would need unbounded
    state and would aggregate each record 24 times. Instead, every output row stores the sums for its ``last_hour``.
    Each batch adds to those sums and recomputes the affected windows, reading only the batch's locations and the
    surrounding date partitions.
    """

    inputs = (StreamInput("stored_records", "event_time", _PM_RECORDS_SCHEMA),)

    def __init__(
        self, spark: SparkSession, job_dir: str, scale: AqiScale = STANDARD_SCALE
    ):
        super().__init__(spark, job_dir)
        self.scale = scale
        schema = """
            location_id STRING, window_end TIMESTAMP, records BIGINT, mean_p1 DOUBLE, mean_p2 DOUBLE, aqi INT,
            last_hour STRUCT<records: BIGINT, p1: DOUBLE, p2: DOUBLE, p1_count: BIGINT, p2_count: BIGINT>
        """
        self.table = KeyedTable(
            spark,
            f"{job_dir}/table",
            schema,
            ["location_id", "window_end"],
            "window_end",
        )

    def transform(self, records: DataFrame) -> DataFrame:
        """Return each record's contribution to the hourly sums and counts."""
        return filter_non_negative_dust(records).select(
            "location_id",
            period_number("event_time", HOUR).alias("hour"),
            F.lit(1).alias("records"),
            *POLLUTANTS,
            *(
                F.col(name).isNotNull().cast("int").alias(f"{name}_count")
                for name in POLLUTANTS
            ),
        )

    def write_batch(self, batch: DataFrame, label: str) -> None:
        """Recompute and upsert the windows that contain a record from this batch."""
        day = utc_day(hour_start("hour"))
        nearby_dates = batch.select(
            F.explode(F.array(day - 1, day, day + 1)).alias(DATE_COLUMN)
        )
        stored_sums = (
            self.table.read(before=label, matching=batch.select("location_id"))
            .filter(
                build_partition_filter(get_distinct_dates(nearby_dates))
                & F.col("last_hour").isNotNull()
            )
            .select(
                "location_id",
                (period_number("window_end", HOUR) - 1).alias("hour"),
                "last_hour.*",
            )
        )
        partial_sums = batch.withColumn("touched", F.lit(True)).unionByName(
            stored_sums, allowMissingColumns=True
        )
        means = _aggregate_affected_windows(partial_sums).withColumns(
            {f"mean_{name}": F.try_divide(name, f"{name}_count") for name in POLLUTANTS}
        )
        updates = with_aqi_from_means(means, self.scale).select(
            "location_id",
            "window_end",
            "records",
            "mean_p1",
            "mean_p2",
            "aqi",
            "last_hour",
        )
        self.table.upsert(updates, label)

    def result(self) -> DataFrame:
        """Return the rolling means and AQI published so far."""
        return self.table.read().drop("last_hour", DATE_COLUMN)


def _aggregate_affected_windows(partial_sums: DataFrame) -> DataFrame:
    """Compute 24-hour sums for the windows that contain a row flagged as ``touched``.

    Records are pre-aggregated, so the window function processes only one row per location and hour. Missing hours
    are gap-filled as long as their window still contains an earlier hour with data.
    """
    sum_cols = [
        name
        for name in partial_sums.columns
        if name not in ("location_id", "hour", "touched")
    ]
    location_window = Window.partitionBy("location_id").orderBy("hour")
    hour = F.col("hour")
    filled_hours = F.sequence(
        hour, F.least(F.lead(hour).over(location_window), hour + HOURS_PER_DAY) - 1
    )
    rolling_window = location_window.rangeBetween(1 - HOURS_PER_DAY, 0)
    return (
        partial_sums.groupBy("location_id", "hour")
        .agg(
            F.struct(*(F.sum(name).alias(name) for name in sum_cols)).alias("sums"),
            F.max("touched").alias("touched"),
        )
        .withColumn("hours", filled_hours)
        .select(
            "location_id",
            "sums",
            "touched",
            F.posexplode("hours").alias("later", "hour"),
        )
        .withColumns(
            {
                name: F.when(F.col("later") == 0, F.col(name))
                for name in ("sums", "touched")
            }
        )
        .select(
            "location_id",
            hour_start(hour + 1).alias("window_end"),
            F.col("sums").alias("last_hour"),
            *(
                F.sum(F.col("sums")[name]).over(rolling_window).alias(name)
                for name in sum_cols
            ),
            F.max("touched").over(rolling_window).alias("touched"),
        )
        .filter("touched")
    )
