"""Assign rows to shards by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard owns many virtual nodes on a 64-bit hash ring. Keys are assigned in ring order, each to the first node at or
after its position whose shard is not full. The number of keys each shard takes from an arc depends only on the per-arc
row counts, so only those counts are collected, and each row's shard is looked up by its rank on the ring.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motefield.llm.frames import (
    array_literal,
    pack_columns,
    stored,
    unpack_columns,
    with_bucket_index,
    with_prefix_sum,
)
from motefield.operators.skew import PIECES_PER_TASK, find_hot_keys, has_key_hash
from motefield.session import get_hot_group_rows, get_shuffle_partitions

_MIN_BIN_BITS = 12


@dataclass(frozen=True)
class HashRing:
    """A consistent hash ring of ``shards`` shards with ``virtual_nodes`` virtual nodes each.

    A shard may exceed an even split by the fraction ``slack``, so that fewer keys overflow. Without slack, shard row
    counts differ by at most one.
    """

    shards: int
    virtual_nodes: int = 256
    slack: float = 0.0

    def __post_init__(self):
        if self.shards < 1 or self.virtual_nodes < 1 or self.slack < 0:
            raise ValueError(
                "need at least one shard and one virtual node, and no negative slack"
            )

    def points(self) -> list[tuple[int, int]]:
        """Return each virtual node's position and shard in ring order. Positions do not depend on the other shards."""
        nodes = (
            (shard, node)
            for shard in range(self.shards)
            for node in range(self.virtual_nodes)
        )
        return sorted(
            (xxhash.xxh64_intdigest(f"{shard}/{node}".encode()) - 2**63, shard)
            for shard, node in nodes
        )

    def capacities(self, num_rows: int) -> list[int]:
        """Return the maximum row count of each shard."""
        base_size, remainder = divmod(num_rows, self.shards)
        return [
            base_size + (shard < remainder) + math.floor(base_size * self.slack)
            for shard in range(self.shards)
        ]

    def runs(self, arc_counts: Mapping[int, int]) -> list[tuple[int, int, int]]:
        """Return (first rank, shard, first slot) for each run of keys in one shard. Arc ``i`` ends at node ``i``."""
        node_shards = [shard for _, shard in self.points()]
        capacity = self.capacities(sum(arc_counts.values()))
        load = [0] * self.shards
        runs, rank = [], 0
        for node, remaining in sorted(arc_counts.items()):
            while remaining:
                shard = node_shards[node % len(node_shards)]
                if assigned := min(remaining, capacity[shard] - load[shard]):
                    runs.append((rank, shard, load[shard]))
                    load[shard] += assigned
                rank = rank + assigned
                remaining = remaining - assigned
                node = node + 1
        return runs


def assign_shards(
    df: DataFrame, ring: HashRing, key_column: str = "doc_id"
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's contiguous 0-based index within its shard, ordered by key hash.

    Null is treated as a regular key. Rows with duplicate keys each get a slot, so they count towards the load and
    overflow like other rows. They are ordered by content hash, unless the key is hot and must be split across tasks.
    The key column is read several times and the other columns once.
    """
    hashed = pack_columns(df, position=F.xxhash64(key_column))
    arc_boundaries = [position + 1 for position, _ in ring.points()]
    arcs = with_bucket_index(
        hashed.select("position"), "arc", "position", arc_boundaries
    )
    arc_counts = dict(arcs.groupBy("arc").count().collect())
    runs = ring.runs(arc_counts)

    bin_bits = max(
        _MIN_BIN_BITS,
        (sum(arc_counts.values()) // get_hot_group_rows(df.sparkSession)).bit_length(),
    )
    hashable_columns = [
        F.col("row")[name]
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    binned = hashed.withColumns(
        {
            "bin": F.shiftright("position", 64 - bin_bits),
            "content": F.xxhash64(*hashable_columns),
        }
    )
    ranked = with_prefix_sum(
        _split_hot_keys(binned), [], ["position", "content"], F.lit(1)
    )
    rows_with_run = with_bucket_index(
        ranked, "run", "before", [rank for rank, _, _ in runs[1:]]
    )
    shard = F.get(array_literal([shard for _, shard, _ in runs], "array<int>"), "run")
    slot_offset = F.get(
        array_literal([slot - rank for rank, _, slot in runs], "array<long>"), "run"
    )
    return unpack_columns(
        rows_with_run.withColumns(
            {"shard": shard, "slot": F.col("before") + slot_offset}
        ),
        "shard",
        "slot",
    )


def _split_hot_keys(binned: DataFrame) -> DataFrame:
    """Salt each hot key across dedicated bins. The salt is non-deterministic, so the result is materialized."""
    hot_keys = find_hot_keys(binned, ["position"])
    if not hot_keys:
        return binned
    is_hot = has_key_hash(hot_keys.keys, hot_keys.sizes)
    num_salts = PIECES_PER_TASK * get_shuffle_partitions(binned.sparkSession)
    hot_positions = binned.filter(is_hot).agg(F.collect_set("position")).first()[0]
    bucketed = with_bucket_index(
        binned,
        "passed",
        "position",
        sorted([*hot_positions, *(pos + 1 for pos in hot_positions)]),
    )
    salt = F.when(
        is_hot, F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(num_salts))
    ).otherwise(0)
    return stored(
        bucketed.withColumn("bin", (F.col("bin") + F.col("passed")) * num_salts + salt),
        "frequent-keys",
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of :func:`assign_shards` as Parquet, partitioned by shard with one slot range per file."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
