"""Parquet output tables with atomic, idempotent writes.

Every write goes to its own directory, ``write=<number>_<label>_<kind>_<attempt>``, and becomes visible only once an
empty marker file of that name exists in ``_commits``. Readers therefore never see partial output from a failed job,
and retrying a write whose label is already committed is a no-op. Nothing is overwritten or deleted: obsolete
directories are reported by :meth:`Table.retired_folders` and left to the owner's retention policy.

Whenever a directory of commit markers fills up, the commits still needed are listed in a snapshot, so opening a table
reads one snapshot and one directory regardless of the table's age. Concurrent writers are not supported.
"""

from __future__ import annotations

import operator
import re
import uuid
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import reduce
from itertools import filterfalse, pairwise, takewhile
from posixpath import basename, dirname
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motefield.functions.times import DAY, EPOCH, utc_day
from motefield.operators.skew import join_null_safe
from motefield.sources.files import FileSystem, write_parquet

DATE_COLUMN = "event_date"

_APPEND = "append"
_REPLACE = "replace"
_LABEL_PATTERN = re.compile(r"[A-Za-z0-9-]+")
# Limit the commit markers per directory so that finding the next commit stays cheap in a long-lived table.
_COMMITS_PER_FOLDER = 1000
# Snapshots retain this many recent commits, even superseded ones, so that retrying them stays idempotent.
_REMEMBERED_WRITES = 100
_SNAPSHOT = ".snapshot"
_MAX_TIME_RANGES = 16
# Spark pushes bounds down to Parquet in a calendar that lacks some older dates, so those share one open-ended range.
_FIRST_MODERN_DAY = (date(1900, 1, 1) - EPOCH.date()).days

Validator = Callable[[DataFrame], None]


class ConcurrentWriteError(RuntimeError):
    """Another job committed to the table while this one was writing."""


class Commit(NamedTuple):
    """Metadata for one committed write."""

    number: int
    label: str
    folder: str
    replaces: bool


class Table:
    """An output table, optionally partitioned by the ``partition`` column."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition: str | None = None
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition = partition
        self.files = FileSystem(spark, path)
        self._known: list[Commit] = []
        self._partitions: dict[str, list[str]] = {}

    def writes(self, before: str | None = None) -> list[Commit]:
        """Return the commits in order, up to but excluding the one labelled ``before``, if any.

        Old superseded commits that were dropped from the snapshot are omitted.
        """
        if not self._known:
            for snapshot in self.files.names(
                f"{self.path}/_commits", f"[0-9]*{_SNAPSHOT}"
            )[-1:]:
                self._known = list(
                    map(
                        self._write,
                        self.files.read_text(
                            f"{self.path}/_commits/{snapshot}"
                        ).split(),
                    )
                )
        while names := self._commits_from(_count(self._known)):
            self._known += map(self._write, names)
        return list(takewhile(lambda commit: commit.label != before, self._known))

    def version(self, before: str | None = None) -> int:
        """Return the total number of commits ever made, which is also the next commit number."""
        return _count(self.writes(before))

    def writes_since(self, version: int, before: str | None = None) -> list[Commit]:
        """Return the :meth:`writes` committed since the table was at ``version``."""
        return [commit for commit in self.writes(before) if commit.number >= version]

    def label_of(self, number: int) -> str | None:
        """Return the label of a commit of any age, or None if it does not exist yet."""
        names = self.files.names(self._commit_folder(number), f"{number:010d}_*")
        return self._write(names[0]).label if names else None

    def unfolded(self) -> list[Commit]:
        """Return the uncompacted appends, i.e. those since the latest replace commit."""
        return list(
            takewhile(lambda commit: not commit.replaces, reversed(self.writes()))
        )

    def has_write(self, label: str) -> bool:
        """Return whether a write with this label is committed."""
        return any(commit.label == label for commit in self.writes())

    def read(self, before: str | None = None) -> DataFrame:
        """Read the table, optionally as it was when the write labelled ``before`` was first attempted."""
        return self.read_folders(self.live_folders(before))

    def read_write(self, label: str) -> DataFrame:
        """Read the rows of the commit with this label."""
        return self.read_folders(
            [commit.folder for commit in self.writes() if commit.label == label]
        )

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        """Read the rows in the given table directories."""
        return self._scan(folders).drop("write")

    def append(self, rows: DataFrame, label: str | None = None) -> str:
        """Append rows unless this label is already committed, and return the label."""
        return self._commit(rows, label or generate_commit_label(), _APPEND)

    def replace(
        self,
        rows: DataFrame,
        label: str | None = None,
        check: Validator | None = None,
        also: Iterable[object] = (),
    ) -> str:
        """Replace the partitions present in ``rows``, or the whole table if it is unpartitioned.

        ``also`` lists additional partition values to replace, even if that leaves them empty. ``check`` validates the
        written files before the commit and can abort it by raising.
        """
        return self._commit(
            rows, label or generate_commit_label(), _REPLACE, check, also
        )

    def live_folders(self, before: str | None = None) -> list[str]:
        """Return the directories that hold the table's current rows."""
        return self._sort_out(self.writes(before))[0]

    def retired_folders(self) -> list[str]:
        """Return the directories superseded by later commits or orphaned by past uncommitted attempts."""
        commits = self.writes()
        tracked_dirs = {commit.folder for commit in commits}
        attempts = (
            self._write(name.removeprefix("write="))
            for name in self.files.names(self.path, "write=*")
        )
        untracked_dirs = [
            write.folder
            for write in attempts
            if write.number < _count(commits) and write.folder not in tracked_dirs
        ]
        return untracked_dirs + self._sort_out(commits)[1]

    def partition_folders(self, folder: str) -> list[str]:
        """Return a commit's partition directories, or ``[folder]`` if it is already a partition directory."""
        if basename(folder).startswith(f"{self.partition}="):
            return [folder]
        if folder not in self._partitions:
            self._partitions[folder] = [
                f"{folder}/{name}"
                for name in self.files.names(folder, f"{self.partition}=*")
            ]
        return self._partitions[folder]

    def _write(self, name: str) -> Commit:
        number, label, kind, _attempt = name.split("_")
        return Commit(int(number), label, f"{self.path}/write={name}", kind == _REPLACE)

    def _commit_folder(self, number: int) -> str:
        return f"{self.path}/_commits/{number // _COMMITS_PER_FOLDER:07d}"

    def _commits_from(self, number: int) -> list[str]:
        pattern = f"{number:010d}_*" if number % _COMMITS_PER_FOLDER else "[0-9]*"
        return self.files.names(self._commit_folder(number), pattern)

    def _sort_out(self, writes: list[Commit]) -> tuple[list[str], list[str]]:
        if self.partition is None:
            start = max(
                (index for index, commit in enumerate(writes) if commit.replaces),
                default=0,
            )
            folders = [commit.folder for commit in writes]
            return folders[start:], folders[:start]
        live_dirs = [
            commit.folder
            for commit in takewhile(
                lambda commit: not commit.replaces, reversed(writes)
            )
        ]
        obsolete_dirs, replaced_partitions = [], set()
        for commit in reversed(writes[: len(writes) - len(live_dirs)]):
            partitions = self.partition_folders(commit.folder)
            for folder in partitions:
                (
                    obsolete_dirs
                    if basename(folder) in replaced_partitions
                    else live_dirs
                ).append(folder)
            if commit.replaces:
                replaced_partitions.update(map(basename, partitions))
        return sorted(live_dirs), sorted(obsolete_dirs)

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        schema = f"{self.schema}, write STRING"
        if not folders:
            return self.spark.createDataFrame([], schema).filter(F.lit(False))
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )

    def _commit(
        self,
        rows: DataFrame,
        label: str,
        kind: str,
        check: Validator | None = None,
        also: Iterable[object] = (),
    ) -> str:
        if not _LABEL_PATTERN.fullmatch(label):
            raise ValueError(
                f"a label consists of letters, digits and hyphens: {label!r}"
            )
        if self.has_write(label):
            return label
        number = _count(self._known)
        name = f"{number:010d}_{label}_{kind}_{uuid.uuid4().hex[:8]}"
        folder = f"{self.path}/write={name}"
        write_parquet(rows, folder, self.partition)
        for empty_dir in filterfalse(
            self.files.exists, (f"{folder}/{self.partition}={value}" for value in also)
        ):
            self.files.create(f"{empty_dir}/_EMPTY")
        if check:
            check(self.read_folders([folder]))
        if self.version() != number:
            raise ConcurrentWriteError(
                f"{self.path} changed during write {label}, which was not committed"
            )
        self.files.create(f"{self._commit_folder(number)}/{name}")
        if (number + 1) % _COMMITS_PER_FOLDER == 0:
            self._snapshot(self._commit_folder(number) + _SNAPSHOT)
        return label

    def _snapshot(self, path: str) -> None:
        commits = self.writes()
        older = commits[:-_REMEMBERED_WRITES]
        recent = commits[-_REMEMBERED_WRITES:]
        live_dirs = set(self._sort_out(older)[0])
        live_dirs.update([dirname(folder) for folder in live_dirs])
        self._known, self._partitions = [
            commit for commit in older if commit.folder in live_dirs
        ] + recent, {}
        self.files.create(
            f"{path}.part",
            "\n".join(commit.folder.rpartition("=")[2] for commit in self._known),
        )
        self.files.move(f"{path}.part", path)


class DatePartitionedTable(Table):
    """A table partitioned by ``event_date``."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path, schema, DATE_COLUMN)

    def read_days(self, days: Sequence[date]) -> DataFrame:
        """Read the rows for the given dates, pruning all other partitions."""
        return self.read().filter(build_partition_filter(days))

    def read_days_of(self, rows: DataFrame) -> DataFrame:
        """Call :meth:`read_days` with the dates present in ``rows``."""
        return self.read_days(get_distinct_dates(rows))

    def fold(self, min_appends: int) -> None:
        """Compact the affected partitions once ``min_appends`` appends accumulate, so reads scan fewer directories."""
        if len(appends := self.unfolded()) >= min_appends:
            self.replace(
                self.read_days(get_written_dates(self, appends)).hint(
                    "rebalance", DATE_COLUMN
                )
            )

    def upsert(self, changes: DataFrame, keys: Sequence[str]) -> None:
        """Upsert rows, rewriting only the affected partitions. ``changes`` is evaluated several times."""
        if not changes.isEmpty():
            unchanged = self.read_days_of(changes).join(
                changes, list(keys), "left_anti"
            )
            self.replace(unchanged.unionByName(changes, allowMissingColumns=True))


class KeyedTable(Table):
    """A merge-on-read table with one row per key, designed for frequent small upserts.

    An upsert writes only the changed rows, and readers select the latest version of each key. The versions are
    compacted every ``fold_after`` upserts to bound the read cost. For a table that grows over time, set ``dated_by``
    to a timestamp column: the table is then partitioned by date, and compaction skips unchanged partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        dated_by: str | None = None,
        fold_after: int = 24,
    ):
        if dated_by:
            schema = f"{schema}, {DATE_COLUMN} DATE"
            keys = [*keys, DATE_COLUMN]
        super().__init__(spark, path, schema, DATE_COLUMN if dated_by else None)
        self.keys = list(keys)
        self.dated_by = dated_by
        self.fold_after = fold_after

    def read(
        self, before: str | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest version of each key. Filters on key columns are pushed down to the file scan.

        ``matching`` holds a subset of the key columns. A semi join drops unmatched keys before versions are compared.
        """
        commits, versions = self.writes(before), self._scan(self.live_folders(before))
        if matching is not None:
            versions = join_null_safe(
                versions, matching.distinct(), matching.columns, "left_semi"
            )
        if len(commits) <= 1 or commits[-1].replaces:
            return versions.drop("write")
        commit_number = F.substring_index("write", "_", 1).cast("long")
        columns = [name for name in versions.columns if name != "write"]
        latest_values = [
            F.max_by(name, commit_number).alias(name)
            for name in columns
            if name not in self.keys
        ]
        return versions.groupBy(*self.keys).agg(*latest_values).select(*columns)

    def upsert(self, changes: DataFrame, label: str | None = None) -> str:
        """Upsert rows and return the commit label. ``changes`` must have at most one row per key."""
        if self.dated_by:
            changes = changes.withColumn(DATE_COLUMN, utc_day(self.dated_by))
        label = self.append(changes, label)
        if len(uncompacted := self.unfolded()) >= self.fold_after:
            self._fold(uncompacted)
        return label

    def _fold(self, upserts: list[Commit]) -> None:
        current = self.read()
        if self.dated_by:
            current = current.filter(
                build_partition_filter(get_written_dates(self, upserts))
            )
        self.replace(current)


def _count(writes: Sequence[Commit]) -> int:
    return writes[-1].number + 1 if writes else 0


def get_written_dates(table: Table, writes: Iterable[Commit]) -> list[date]:
    """Return the sorted dates affected by the given commits to a date-partitioned table."""
    return sorted(
        {
            day_of(folder)
            for commit in writes
            for folder in table.partition_folders(commit.folder)
        }
    )


def day_of(folder: str) -> date:
    """Parse the date from a partition directory path."""
    return date.fromisoformat(folder.rpartition("=")[2])


def build_partition_filter(days: Iterable[date]) -> Column:
    """Build a filter on the given dates that enables partition pruning.

    Dates are passed as strings because PySpark cannot create literals for the very old dates that unset clocks produce.
    """
    return F.col(DATE_COLUMN).isin([day.isoformat() for day in days])


def build_time_range_filter(time: str, days: Iterable[date]) -> Column:
    """Cover these dates with a few timestamp ranges, which push down to Parquet unlike a filter on a derived date."""

    def is_before(day: int) -> Column:
        return F.col(time) < F.timestamp_seconds(F.lit(day * DAY))

    epoch_days = sorted((day - EPOCH.date()).days for day in days)
    modern_days = [
        epoch_day for epoch_day in epoch_days if epoch_day >= _FIRST_MODERN_DAY
    ]
    gaps = sorted(
        (pair for pair in pairwise(modern_days) if pair[1] > pair[0] + 1),
        key=lambda pair: pair[0] - pair[1],
    )
    bounds = sorted(
        [
            *modern_days[:1],
            *modern_days[-1:],
            *(day for gap in gaps[: _MAX_TIME_RANGES - 1] for day in gap),
        ]
    )
    ranges = (
        ~is_before(first) & is_before(last + 1)
        for first, last in zip(bounds[::2], bounds[1::2])
    )
    return reduce(
        operator.or_,
        ranges,
        is_before(_FIRST_MODERN_DAY) if epoch_days != modern_days else F.lit(False),
    )


def get_distinct_dates(rows: DataFrame) -> list[date]:
    """Return the sorted distinct event dates in ``rows``."""
    return sorted(rows.agg(F.collect_set(DATE_COLUMN)).first()[0])


def generate_commit_label() -> str:
    """Generate a unique commit label."""
    return uuid.uuid4().hex[:16]
