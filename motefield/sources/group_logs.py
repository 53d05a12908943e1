"""The fleet's CSV logs, one per server group, with exactly-once appends."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motefield.operators.ordered import OrderedGroups, row_number
from motefield.operators.skew import salted_join
from motefield.sources.csv_files import LOG_OPTIONS
from motefield.sources.files import FileSystem

_LINE_SCHEMA = (
    "logged_at TIMESTAMP, instance_id STRING, state STRING, ram DOUBLE, cpu DOUBLE"
)
_SORT_COLUMNS = ("log", "polled_at", "poll_id", "instance_id")
_MAX_NAME_CHARS = 40


class GroupLogs:
    """Per-group logs stored as ``lines/from=*/log=<group>-<hash>/*.csv`` and ordered by file path.

    Each line is ``time,instance,state,ram,cpu``, with no header and minimal quoting. Each append is staged and then moved
    into place as a single directory named after its first poll. ``groups`` maps log directories to exact group names.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._files = FileSystem(spark, path)

    def append(self, samples: DataFrame) -> None:
        """Idempotently append samples, which must follow all logged ones. ``samples`` is evaluated multiple times."""
        (first_poll,) = samples.agg(
            F.min(F.struct(F.unix_micros("polled_at"), "poll_id"))
        ).first()
        if first_poll is None:
            return
        batch_name = "from=" + "-".join(f"{value + 2**63:016x}" for value in first_poll)
        keyed_df = samples.withColumn("log", _folder_name(F.col("group_name")))
        staging_prefix = f"{self.path}/_waiting/{uuid.uuid4().hex}"
        if not self._files.exists(f"{self.path}/groups/{batch_name}"):
            keyed_df.select("log", "group_name").distinct().write.parquet(
                f"{staging_prefix}-groups"
            )
            self._move_in(f"{staging_prefix}-groups", "groups", batch_name)
        if not self._files.exists(f"{self.path}/lines/{batch_name}"):
            lines_df = keyed_df.orderBy(*_SORT_COLUMNS).select(
                "log", "polled_at", "instance_id", "state", "ram", "cpu"
            )
            lines_df.write.partitionBy("log").options(**LOG_OPTIONS).csv(
                f"{staging_prefix}-lines"
            )
            self._move_in(f"{staging_prefix}-lines", "lines", batch_name)

    def read(self) -> DataFrame:
        """Return every parsed log line with its ``group_name`` and 1-based ``line_no`` within that group's log."""
        for subdir in ("lines", "groups"):
            self._files.make_folder(f"{self.path}/{subdir}")
        reader = self.spark.read.schema(_LINE_SCHEMA).options(**LOG_OPTIONS)
        lines_df = reader.csv(
            f"{self.path}/lines",
            multiLine=True,
            mode="FAILFAST",
            recursiveFileLookup=True,
        ).select(
            "*",
            F.regexp_extract("_metadata.file_path", "/log=([^/]+)/[^/]+$", 1).alias(
                "log"
            ),
            F.col("_metadata.file_path").alias("file"),
            F.monotonically_increasing_id().alias("place"),
        )
        ordered_groups = OrderedGroups(
            lines_df.select("log", "logged_at"), ["log"], ["logged_at", "file", "place"]
        )
        reader = self.spark.read.schema("log STRING, group_name STRING")
        groups_df = reader.parquet(
            f"{self.path}/groups", recursiveFileLookup=True
        ).distinct()
        joined_df = salted_join(
            ordered_groups.annotate(lines_df, line_no=row_number()),
            groups_df,
            ordered_groups.hot,
            "left",
            "line_no",
        )
        return joined_df.drop("log", "file", "place").fillna("")

    def _move_in(self, staging_path: str, subdir: str, batch_name: str) -> None:
        self._files.make_folder(f"{self.path}/{subdir}")
        self._files.move(staging_path, f"{self.path}/{subdir}/{batch_name}")


def _folder_name(group_name: Column) -> Column:
    """Build a readable directory name from the truncated, sanitised group name, with a hash suffix for uniqueness."""
    safe_prefix = F.regexp_replace(
        F.left(group_name, F.lit(_MAX_NAME_CHARS)), "[^A-Za-z0-9_-]", "_"
    )
    return F.concat_ws("-", safe_prefix, F.md5(group_name))
