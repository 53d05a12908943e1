"""Run and streak detection (gaps and islands) in ordered data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motefield.operators.ordered import (
    OrderedGroups,
    next_row,
    group_max,
    group_sum,
    previous_row,
    row_number,
)


def find_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_cols: Sequence[str],
    like: DataFrame | None = None,
) -> DataFrame:
    """Return one row per maximal run of consecutive rows with equal ``value_cols``, using null-safe equality.

    ``order`` must start with a timestamp and be unique within a key. The result is each run's first row, plus:

    * ``run_no``: the 1-based run number within the key
    * ``run_rows``: the number of rows in the run
    * ``last_time``: the timestamp of the run's last row
    * ``next_start``: the start time of the next run, null for the last run
    * ``previous_run``: a struct of the previous run's ``value_cols`` and start time, null for the first run

    See :class:`OrderedGroups` for ``like``.
    """
    time_col = order[0]
    groups = OrderedGroups(df if like is None else like, keys, order)
    annotated_df = groups.annotate(
        df,
        _before=previous_row(*value_cols, time_col),
        _place=row_number(),
        _size=group_sum(F.lit(1)),
        _end=group_max(F.col(time_col)),
    )
    is_run_start = F.col("_before").isNull()
    for name in value_cols:
        is_run_start |= ~F.col(name).eqNullSafe(F.col("_before")[name])
    runs_df = groups.annotate_once(
        annotated_df.filter(is_run_start).withColumn(
            "_before", F.col("_before")[time_col]
        ),
        run_no=row_number(),
        previous_run=previous_row(*value_cols, time_col),
        _next=next_row("_place", "_before", time_col),
    )
    return runs_df.select(
        *df.columns,
        "run_no",
        (F.coalesce("_next._place", F.col("_size") + 1) - F.col("_place")).alias(
            "run_rows"
        ),
        F.coalesce("_next._before", "_end").alias("last_time"),
        F.col("_next")[time_col].alias("next_start"),
        "previous_run",
    )


def with_streak_start(
    periods: DataFrame, keys: Sequence[str], period_col: str
) -> DataFrame:
    """Add ``streak_start``, the first period number in each row's streak of consecutive periods.

    ``periods`` has one row per key and period, so the rows per key are bounded by the calendar regardless of the
    raw data volume, and a regular window is sufficient.
    """
    window = Window.partitionBy(*keys).orderBy(period_col)
    is_consecutive = F.lag(period_col).over(window).eqNullSafe(F.col(period_col) - 1)
    return periods.withColumn(
        "streak_start", F.when(~is_consecutive, F.col(period_col))
    ).withColumn(
        "streak_start",
        F.max("streak_start").over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
