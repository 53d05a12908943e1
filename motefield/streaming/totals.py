"""Incremental counts and means over streams that contain duplicate rows."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motefield.functions.times import utc_day
from motefield.operators.skew import join_null_safe
from motefield.sources.tables import DATE_COLUMN
from motefield.streaming.job import StreamingAggregationJob
from motefield.workspace import cached


def deduplicate_stream(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Emit one row per key, in the first batch containing it, choosing the row that sorts first by its other columns.

    ``dropDuplicates`` would shuffle all duplicates of a key to one task and keep an arbitrary row if they differ.
    This uses an update-mode aggregation, so duplicates are combined before the shuffle. It tracks the minimum and
    maximum batch timestamp per key, and a key is new as long as they are equal. A watermark on one of
    ``key_columns`` evicts old state.
    """
    value_columns = [name for name in df.columns if name not in key_columns]
    value_aggs = (
        [F.min(F.struct(*value_columns)).alias("chosen")] if value_columns else []
    )
    return (
        df.withColumn("batch_time", F.current_timestamp())
        .groupBy(*key_columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"), *value_aggs)
        .filter("is_new")
        .select(*key_columns, *(f"chosen.{name}" for name in value_columns))
    )


class IncrementalTotalsJob(StreamingAggregationJob):
    """Maintains aggregates per key and period. The stream emits each row once; each batch is merged into the table.

    Periods are not held in streaming state, and those older than a batch's rows are not read.
    """

    dated_by: str
    # Maps each mean column to the count column that weights it. All other aggregates are counts.
    means: Mapping[str, str] = {}

    @abstractmethod
    def summarise(self, df: DataFrame) -> DataFrame:
        """Aggregate one batch by key."""

    def complete(self, totals: DataFrame) -> DataFrame:
        """Add the columns derived from the aggregates."""
        return totals

    def store(self, batch_df: DataFrame, label: str) -> None:
        """Upsert updated totals for the keys in the batch."""
        if not self.table.writes():
            self.table.upsert(self.complete(self.summarise(batch_df)), label)
            return
        with cached(self.summarise(batch_df)) as batch_totals:
            self.table.upsert(self.complete(self._added_to_table(batch_totals)), label)

    def _added_to_table(self, batch_totals: DataFrame) -> DataFrame:
        agg_columns = [name for name in batch_totals.columns if name not in self.keys]
        existing = F.col("known")
        min_ts_micros = batch_totals.agg(F.unix_micros(F.min(self.dated_by))).first()[0]
        min_ts = F.timestamp_micros(F.lit(min_ts_micros).cast("long"))
        existing_df = (
            self.table.read()
            .filter(
                (F.col(self.dated_by) >= min_ts)
                & (F.col(DATE_COLUMN) >= utc_day(min_ts))
            )
            .select(*self.keys, F.struct(*agg_columns).alias("known"))
        )
        totals = {
            name: F.col(name) + F.coalesce(existing[name], F.lit(0))
            for name in agg_columns
            if name not in self.means
        }
        for mean, count in self.means.items():
            weighted_mean = F.try_divide(
                F.col(mean) * F.col(count) + existing[mean] * existing[count],
                totals[count],
            )
            totals[mean] = F.coalesce(weighted_mean, mean, existing[mean])
        return (
            join_null_safe(batch_totals, existing_df, self.keys, "left")
            .withColumns(totals)
            .drop("known")
        )
