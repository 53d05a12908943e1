"""Parsing and analysis of the fleet's CSV logs after a load test."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motefield.functions.numbers import is_finite_number
from motefield.functions.times import parse_time
from motefield.operators.ordered import OrderedGroups, row_number
from motefield.plans.fleet.inventory import PENDING, TERMINATED
from motefield.plans.fleet.scaling import DEFAULT_SCALING_POLICY, ScalingPolicy
from motefield.sources.csv_files import read_log_text
from motefield.sources.files import write_and_read_parquet
from motefield.sources.group_logs import GroupLogs
from motefield.workspace import materialize

# Spacing, in CPU percentage points, between start markers that would otherwise overlap.
_MARKER_STEP = 2.0


def read_logs(spark: SparkSession, path: str) -> DataFrame:
    """Read the log files at or under ``path``, numbering the lines of each file separately."""
    return _add_line_numbers(read_log_text(spark, path), ["block", "place"])


def read_log_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sampler's part files as a single log, numbering the lines in timestamp order."""
    written_at = parse_time(F.substring_index("line", ",", 1))
    parts = read_log_text(spark, folder).withColumnRenamed("file_name", "part")
    merged_log = parts.withColumns(
        {"file_name": F.lit(folder), "written_at": written_at}
    )
    return _add_line_numbers(merged_log, ["written_at", "part", "block", "place"])


def _add_line_numbers(raw_lines: DataFrame, order_by: Sequence[str]) -> DataFrame:
    numbered_lines = OrderedGroups(raw_lines, ["file_name"], order_by).annotate(
        raw_lines, line_no=row_number()
    )
    return numbered_lines.select("file_name", "line_no", "line")


def parse_lines(
    lines: DataFrame, policy: ScalingPolicy = DEFAULT_SCALING_POLICY
) -> DataFrame:
    """Assign each line a ``status`` and parse ``ok`` lines into typed fields, with a flag for each scaling threshold.

    The expected format is unquoted ``time,instance,state,ram,cpu``, where ``ram`` and ``cpu`` may be empty. Malformed
    lines keep their raw text in ``line``.
    """
    line = F.col("line")
    timestamp, instance_id, state, ram, cpu = (
        F.get("fields", index) for index in range(5)
    )
    is_valid = (
        (F.size("fields") == 5)
        & F.col("ts").isNotNull()
        & (instance_id != "")
        & (state != "")
    )
    for metric in (ram, cpu):
        is_valid &= (metric == "") | is_finite_number(metric)
    status = (
        F.when(is_valid, "ok")
        .when(line.startswith("timestamp,"), "header")
        .when(line == "", "blank")
        .otherwise("malformed")
    )
    typed_columns = {
        "ts": F.col("ts"),
        "instance_id": instance_id,
        "state": state,
        "ram": ram.try_cast("double"),
        "cpu": cpu.try_cast("double"),
        f"above_{policy.high_cpu:g}".replace(".", "_"): cpu.try_cast("double")
        > policy.high_cpu,
        f"below_{policy.low_cpu:g}".replace(".", "_"): cpu.try_cast("double")
        < policy.low_cpu,
    }
    return (
        lines.withColumn("fields", F.split(line, ",", 6))
        .withColumn("ts", parse_time(timestamp))
        .withColumn("status", status)
        .select(
            "file_name",
            "line_no",
            "status",
            *(
                F.when(F.col("status") == "ok", value).alias(name)
                for name, value in typed_columns.items()
            ),
            F.when(F.col("status") == "malformed", line).alias("line"),
        )
    )


def scan_lines(
    lines: DataFrame, folder: str, policy: ScalingPolicy = DEFAULT_SCALING_POLICY
) -> DataFrame:
    """Write the parsed lines to Parquet, partitioned by ``status``, and return them.

    ``status=ok`` holds every instance's CPU series and ``status=malformed`` holds the quarantined lines.
    """
    return write_and_read_parquet(
        parse_lines(lines, policy), folder, partition="status"
    )


def markers(parsed_lines: DataFrame) -> DataFrame:
    """Compute each instance's start and stop plot markers, ordering entries by line number rather than timestamp."""
    entry = F.struct("line_no", "ts", "state", "cpu")
    valid_lines = parsed_lines.filter(F.col("status") == "ok")
    instances = (
        valid_lines.groupBy("file_name", "instance_id")
        .agg(
            F.min(entry).alias("first"),
            F.max(entry).alias("last"),
            F.count("*").alias("samples"),
        )
        .select("*", "first.*")
    )
    start_cpu = F.when(F.col("state") == PENDING, 0.0).otherwise(F.col("cpu"))
    overlap_index = F.col("place") - 1
    is_stopped = F.col("last.state") == TERMINATED
    return (
        OrderedGroups(valid_lines, ["file_name", "ts"], ["line_no"])
        .annotate(instances, place=row_number())
        .select(
            "file_name",
            "instance_id",
            F.col("ts").alias("started_at"),
            start_cpu.alias("start_cpu"),
            F.when(overlap_index > 0, overlap_index * _MARKER_STEP)
            .otherwise(start_cpu)
            .alias("marker_cpu"),
            is_stopped.alias("stopped"),
            F.when(is_stopped, F.col("last.ts")).alias("stopped_at"),
            F.when(is_stopped, F.col("last.cpu")).alias("stop_cpu"),
            "samples",
        )
    )


def build_group_markers(logs: GroupLogs) -> DataFrame:
    """Compute :func:`markers` per ``group_name``. Overlapping start markers are offset only within their own group."""
    lines = materialize(logs.read(), "log-lines").withColumns(
        {"status": F.lit("ok"), "ts": F.col("logged_at")}
    )
    return markers(
        lines.withColumnRenamed("group_name", "file_name")
    ).withColumnRenamed("file_name", "group_name")


def write_plot_data(
    lines: DataFrame, folder: str, policy: ScalingPolicy = DEFAULT_SCALING_POLICY
) -> DataFrame:
    """Write the elasticity plot's ``series`` (with both thresholds) and ``markers`` datasets; return the markers."""
    thresholds = {"high_cpu": F.lit(policy.high_cpu), "low_cpu": F.lit(policy.low_cpu)}
    series = write_and_read_parquet(
        parse_lines(lines, policy).withColumns(thresholds),
        f"{folder}/series",
        partition="status",
    )
    return write_and_read_parquet(markers(series), f"{folder}/markers")
