"""State persisted between batches of a two-stream job: carryover rows and each stream's high-water mark."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motefield.sources.tables import Table

HighWaterMarks = dict[str, int | None]


class CarryoverState:
    """Cross-batch state. High-water marks are stored in a separate row so they survive batches with no carryover."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._table = Table(spark, path, f"{schema}, marks MAP<STRING, BIGINT>")

    def read(self, before: str | None = None) -> DataFrame:
        """Read the carryover rows, optionally as of the start of the batch labelled ``before``."""
        return self._table.read(before).filter(F.col("marks").isNull()).drop("marks")

    def version(self) -> int:
        """Return the number of batches that have saved state."""
        return self._table.version()

    def marks(
        self, batch: DataFrame, label: str, **time_cols: Column
    ) -> HighWaterMarks:
        """Return each timestamp's maximum over this and all earlier batches, in microseconds, or None if never seen."""
        combined = batch.unionByName(
            self._table.read(before=label).select("marks").dropna(),
            allowMissingColumns=True,
        )
        max_exprs = (
            F.max(F.greatest(F.unix_micros(col), F.col("marks")[name]))
            for name, col in time_cols.items()
        )
        return dict(zip(time_cols, combined.agg(*max_exprs).first()))

    def save(self, df: DataFrame, marks: HighWaterMarks, label: str) -> None:
        """Save the carryover rows and high-water marks for the next batch."""
        marks_map = F.create_map(
            *(
                expr
                for name in marks
                for expr in (F.lit(name), F.lit(marks[name]).cast("long"))
            )
        )
        marks_df = df.sparkSession.range(1, numPartitions=1).select(
            marks_map.alias("marks")
        )
        self._table.replace(
            df.unionByName(marks_df, allowMissingColumns=True).hint("rebalance"), label
        )
