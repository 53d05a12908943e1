"""Hot key detection and salted joins for skewed data.

Hot keys are detected from a sample. The sample affects only partitioning, never the result. For the same reason,
operators accept a ``like`` DataFrame to plan from: any DataFrame with a similar key distribution that is cheaper
to scan than the actual input, usually the raw upstream table.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motefield.session import (
    get_hot_group_rows,
    get_shuffle_partitions,
    get_task_group_rows,
)
from motefield.workspace import materialize_counted

# The splits of a hot key are hash-partitioned, so several are needed per task to balance the load.
PIECES_PER_TASK = 16

# Maximum number of keys listed in a plan. If more are hot, every key is treated as hot so none is left unsplit.
_MOST_LISTED_KEYS = 20_000
_SALTS_PER_TASK = 8
_MAX_BROADCAST_KEYS = 100_000
_TASKS_PER_LANE = 1000
_SAMPLED_ROWS_PER_HOT_KEY = 200
_SEED = 17


@dataclass(frozen=True)
class HotKeys:
    """Estimated row counts of hot keys, by key hash, from a sample with sampling fraction ``share``.

    ``unlisted`` is 0 if all hot keys are listed. Otherwise it is an upper bound on the size of any unlisted key.
    """

    keys: tuple[str, ...]
    sizes: Mapping[int, float]
    unlisted: float
    share: float

    @classmethod
    def in_sample(cls, sample_df: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Detect the keys that exceed the hot key threshold from a :func:`planning_sample`."""
        fraction = _sample_fraction(sample_df)
        top_keys = (
            sample_df.groupBy(key_hash(keys))
            .count()
            .filter(
                F.col("count") > fraction * get_hot_group_rows(sample_df.sparkSession)
            )
            .orderBy(F.desc("count"))
            .take(_MOST_LISTED_KEYS + 1)
        )
        max_unlisted_size = (
            top_keys.pop()[1] / fraction if len(top_keys) > _MOST_LISTED_KEYS else 0
        )
        return cls(
            tuple(keys),
            {key: count / fraction for key, count in top_keys},
            max_unlisted_size,
            fraction,
        )

    def __bool__(self) -> bool:
        return bool(self.sizes)

    @property
    def matches(self) -> Column:
        """A predicate that is true for rows whose key is treated as hot. Never null."""
        return F.lit(True) if self.unlisted else has_key_hash(self.keys, self.sizes)

    def salts(self, rows_per_salt: float, most: int) -> Column:
        """Return the number of salts for each row's key, based on that key's size; 1 if the key is not hot."""

        def get_salt_count(size: float) -> int:
            return min(most, 1 << math.ceil(math.log2(max(size / rows_per_salt, 1))))

        hashes_by_salt_count = defaultdict(list)
        for key, size in self.sizes.items():
            hashes_by_salt_count[get_salt_count(size)].append(key)
        cases = (
            F.when(has_key_hash(self.keys, hashes), count)
            for count, hashes in hashes_by_salt_count.items()
        )
        return F.coalesce(*cases, F.lit(get_salt_count(self.unlisted)))

    def shuffle_once(self, rows: DataFrame) -> DataFrame:
        """Repartition by key if no key is hot, so that subsequent per-key operations share one shuffle.

        Otherwise those operations keep their own finer-grained shuffles, each preceded by a partial aggregation.
        """
        return rows if self else rows.repartition(*self.keys)


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join([*(f'`{key}`' for key in keys), *(f'isnull(`{key}`)' for key in keys)])})"


def key_hash(keys: Sequence[str]) -> Column:
    """Return the hash that identifies a key in query plans."""
    return F.expr(_key_hash_sql(keys))


def has_key_hash(keys: Sequence[str], hashes: Iterable[int]) -> Column:
    """Check whether :func:`key_hash` is in ``hashes``. Uses SQL so a long list reaches the JVM in one call."""
    literals = ", ".join(f"{value}L" for value in hashes)
    return (
        F.expr(f"{_key_hash_sql(keys)} IN ({literals})") if literals else F.lit(False)
    )


def _sample_fraction(rows: DataFrame) -> float:
    return min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / get_hot_group_rows(rows.sparkSession))


def planning_sample(rows: DataFrame) -> DataFrame:
    """Return a sample just large enough to detect and split hot keys."""
    return rows.sample(_sample_fraction(rows), _SEED)


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Detect hot keys with a single scan of the key columns."""
    return HotKeys.in_sample(planning_sample(rows.select(*keys)), keys)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on identically named key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def salted_join(
    rows: DataFrame, table: DataFrame, hot: HotKeys, how: str, salt_by: str
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with few rows per key, using null-safe equality.

    Rows with a hot key are salted, and their lookup rows are replicated for every salt. The salt is derived from the
    ``salt_by`` column and the partition ID, so it also splits duplicate rows and is stable across task retries.
    """
    keys = list(hot.keys)
    if rows.select(*keys).dtypes != table.select(*keys).dtypes:
        raise TypeError(
            f"both sides of a salted join must have the same types in {keys}"
        )
    if not hot:
        return join_null_safe(rows, table, keys, how)
    spark = rows.sparkSession
    num_salts = hot.salts(
        get_hot_group_rows(spark) / _SALTS_PER_TASK,
        most=PIECES_PER_TASK * get_shuffle_partitions(spark),
    )
    salted_df = rows.withColumn(
        "_salt", F.pmod(F.hash(salt_by, F.spark_partition_id()), num_salts)
    )
    replicated_df = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return join_null_safe(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")


def skew_aware_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    salt_by: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Detect the hot keys in ``rows``, then perform a :func:`salted_join`."""
    return salted_join(
        rows, table, find_hot_keys(rows if like is None else like, keys), how, salt_by
    )


def salt_join_sides(
    probes: DataFrame, members: DataFrame, keys: Sequence[str], salt_by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt`` to both sides of a many-to-many join, whose cost per key is the product of their row counts.

    Joining on the keys and the salt still produces each probe-member pair exactly once. For keys with many pairs,
    ``probes`` is salted by the ``salt_by`` columns and ``members`` is replicated for every salt.
    """
    spark, keys = probes.sparkSession, list(keys)
    sides = {"_one": probes, "_other": members}
    key_counts = [
        df.groupBy(*keys).agg(F.count("*").alias(name)) for name, df in sides.items()
    ]
    target_salts = F.ceil(F.col("_one") / get_hot_group_rows(spark) * F.col("_other"))
    capped_salts = F.least(
        target_salts, "_one", F.lit(PIECES_PER_TASK * get_shuffle_partitions(spark))
    ).cast("int")
    hot_keys_df = (
        key_counts[0]
        .join(key_counts[1], keys)
        .select(*keys, capped_salts.alias("_salts"))
        .filter(F.col("_salts") > 1)
    )
    hot_keys_df, num_hot_keys = materialize_counted(hot_keys_df, "heavy-keys")

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        if num_hot_keys <= _MAX_BROADCAST_KEYS:
            joined_df = df.join(F.broadcast(hot_keys_df), keys, "left")
        else:
            joined_df = skew_aware_join(
                df, hot_keys_df, keys, salt_by=df.drop(*keys).columns[0]
            )
        return (
            joined_df.withColumn("_salt", salt)
            .drop("_salts")
            .repartition(get_shuffle_partitions(spark), *keys, "_salt")
        )

    num_salts = F.coalesce("_salts", F.lit(1))
    return add_salt(probes, F.pmod(F.hash(*salt_by), num_salts)), add_salt(
        members, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )


def sketch_merge_key() -> Column:
    """Return an extra grouping key, shared by adjacent partitions, for merging sketches in two stages.

    Every task emits one sketch per group. Merging by this key first avoids sending the sketches from a very large
    number of tasks to a single reducer.
    """
    return F.floor(F.spark_partition_id() / _TASKS_PER_LANE).alias("lane")


def split_by_size(
    rows: DataFrame, keys: Sequence[str], at_most: DataFrame | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into groups that fit in one task's memory and oversized groups (None if there are none).

    Group sizes are exact counts. ``at_most`` is a cheaper DataFrame with at least as many rows per key: if all its
    groups fit, counting ``rows`` is skipped.
    """

    def find_oversized_keys(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*keys)
            .count()
            .filter(F.col("count") > get_task_group_rows(rows.sparkSession))
            .select(*keys)
        )

    if find_oversized_keys(rows if at_most is None else at_most).isEmpty():
        return rows, None
    oversized_df, num_oversized = materialize_counted(
        find_oversized_keys(rows), "oversized"
    )
    if not num_oversized:
        return rows, None
    if num_oversized <= _MAX_BROADCAST_KEYS:
        oversized_df = F.broadcast(oversized_df)
    return join_null_safe(rows, oversized_df, keys, "left_anti"), join_null_safe(
        rows, oversized_df, keys, "left_semi"
    )
