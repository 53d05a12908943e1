"""Limit the store's growth by rolling up expired records into daily summaries.

Each run commits to the summary table first and to the store second, using a label that identifies the expected store
commit. A summary commit is visible only if that store commit exists, so the two take effect atomically.
"""

from __future__ import annotations

from datetime import date, timedelta
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motefield.functions.aqi import STANDARD_SCALE, AqiScale
from motefield.functions.times import utc_day
from motefield.operators.skew import skew_aware_join
from motefield.plans.dashboard.panels import SELECTABLE_MEASURES, measure_value
from motefield.sources.schemas import FEED_NAMES
from motefield.sources.store import RecordStore
from motefield.sources.tables import (
    DATE_COLUMN,
    DatePartitionedTable,
    Commit,
    get_distinct_dates,
    get_written_dates,
    generate_commit_label,
    build_partition_filter,
)
from motefield.workspace import materialize

RAW_RETENTION_DAYS = 3

_SUMMARY_KEYS = ("sensor_id", "location_id", DATE_COLUMN, "measure")
_SUMMARY_SCHEMA = f"""
    sensor_id STRING, location_id STRING, measure STRING,
    points BIGINT, mean_value DOUBLE, min_value DOUBLE, max_value DOUBLE, {DATE_COLUMN} DATE
"""


class RetentionManager:
    """Manages retention for the store at ``store_dir`` and maintains daily summaries of its expired records."""

    def __init__(
        self, spark: SparkSession, store_dir: str, scale: AqiScale = STANDARD_SCALE
    ):
        self.scale = scale
        self.store = RecordStore(spark, store_dir)
        self._table = DatePartitionedTable(
            spark, f"{store_dir}/summaries", _SUMMARY_SCHEMA
        )

    def summaries(self) -> DataFrame:
        """Return the count, mean, min and max of expired values per sensor, location, day and measure."""
        orphaned_commits = self._void_writes()
        return self._table.read(
            before=orphaned_commits[-1].label if orphaned_commits else None
        )

    def tiers(self) -> DataFrame:
        """Return daily summaries for the full history: tier ``raw`` for stored records, ``summary`` for expired ones."""
        raw_tier_df = build_daily_summaries(self.store.read(), self.scale).select(
            F.lit("raw").alias("tier"), "*"
        )
        return raw_tier_df.unionByName(
            self.summaries().withColumn("tier", F.lit("summary"))
        )

    def expire(
        self, raw_days: int = RAW_RETENTION_DAYS, today: date | None = None
    ) -> list[date]:
        """Summarise and delete records older than the last ``raw_days`` days, and return the affected dates.

        Each sensor's latest record is retained regardless of age so that ingest can still detect duplicates. ``today``
        defaults to the date of the latest record; pass it explicitly if a sensor's clock may have run far ahead.
        """
        if raw_days < 1:
            raise ValueError("at least one day must stay raw")
        last_seen_df = materialize(self.store.last_seen(), "last-seen")
        today = (
            today or last_seen_df.agg(utc_day(F.max("last_ts"))).first()[0] or date.min
        )
        cutoff_date = today - timedelta(days=min(raw_days, today.toordinal()) - 1)
        old_df = self.store.read().filter(F.col(DATE_COLUMN) < cutoff_date.isoformat())
        joined_df = skew_aware_join(
            old_df, last_seen_df, ["sensor_id"], salt_by="event_time"
        )
        expired_df = joined_df.filter(F.col("event_time") < F.col("last_ts"))
        expired_dates = get_distinct_dates(expired_df)
        if not expired_dates:
            return []

        label = f"{self.store.version()}-{generate_commit_label()}"
        dates_to_rewrite = sorted(
            {*expired_dates, *get_written_dates(self._table, self._void_writes())}
        )
        summaries_df = build_daily_summaries(expired_df, self.scale).unionByName(
            self.summaries().filter(build_partition_filter(dates_to_rewrite))
        )
        self._table.replace(
            _merge_summaries(summaries_df), label, also=dates_to_rewrite
        )
        retained_df = joined_df.filter(
            (F.col("event_time") == F.col("last_ts"))
            & build_partition_filter(expired_dates)
        ).drop("last_ts")
        self.store.replace(
            retained_df.hint("rebalance", DATE_COLUMN), label, also=expired_dates
        )
        return expired_dates

    def _void_writes(self) -> list[Commit]:
        """Return the trailing summary commits whose runs stopped before committing to the store, newest first."""

        def is_orphaned(commit: Commit) -> bool:
            return (
                self.store.label_of(int(commit.label.partition("-")[0])) != commit.label
            )

        return list(takewhile(is_orphaned, reversed(self._table.writes())))


def build_daily_summaries(
    records: DataFrame, scale: AqiScale = STANDARD_SCALE
) -> DataFrame:
    """Aggregate the measure columns, the AQI and any extra measures stored by ingest into daily summaries."""
    standard_measures = (
        F.struct(
            F.lit(name).alias("measure"),
            measure_value(records, name, scale).cast("double").alias("value"),
        )
        for name in SELECTABLE_MEASURES
    )
    extra_measures = F.transform(
        F.filter(
            "measures",
            lambda entry: ~entry["name"].isin(
                *SELECTABLE_MEASURES, *FEED_NAMES.values()
            ),
        ),
        lambda entry: F.struct(
            entry["name"].alias("measure"), entry["value"].cast("double").alias("value")
        ),
    )
    unpivoted_df = records.select(
        *_SUMMARY_KEYS[:-1],
        F.inline(
            F.concat(F.array(*standard_measures), F.coalesce(extra_measures, F.array()))
        ),
    )
    initial_stats = {
        "points": F.lit(1),
        **dict.fromkeys(("mean_value", "min_value", "max_value"), F.col("value")),
    }
    return _merge_summaries(
        unpivoted_df.filter(F.col("value").isNotNull()).withColumns(initial_stats)
    )


def _merge_summaries(summaries_df: DataFrame) -> DataFrame:
    return summaries_df.groupBy(*_SUMMARY_KEYS).agg(
        F.sum("points").alias("points"),
        (F.sum(F.col("points") * F.col("mean_value")) / F.sum("points")).alias(
            "mean_value"
        ),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )
