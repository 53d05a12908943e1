"""Connected components of many graphs at once, one graph per key.

Graphs that fit in one task are labelled in memory. Larger ones are first reduced by local contraction (Łącki,
Mirrokni and Włodarczyk, 2018): every node merges into the neighbour with the lowest hash, which removes a
constant fraction of the nodes per iteration regardless of the graph's diameter.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motefield.operators.skew import split_by_size
from motefield.shipping import runs_on_executors
from motefield.workspace import materialize


def connected_components(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Label each ``node`` with a representative of its ``component``, given undirected edges ``a``-``b`` (longs)."""
    return _components(edges, list(keys), step=0)


def _components(edges: DataFrame, keys: list[str], step: int) -> DataFrame:
    small_graphs, large_graphs = split_by_size(materialize(edges, "components"), keys)

    @F.pandas_udf("node array<long>, component array<long>")
    def label_components(a: pd.Series, b: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [label_nodes(*graph) for graph in zip(a, b)], columns=["node", "component"]
        )

    labelled = (
        small_graphs.groupBy(*keys)
        .agg(F.collect_list(F.struct("a", "b")).alias("edges"))
        .select(*keys, label_components("edges.a", "edges.b").alias("labels"))
        .select(*keys, F.inline(F.arrays_zip("labels.node", "labels.component")))
    )
    if large_graphs is None:
        return labelled

    def get_priority(node_column: str) -> Column:
        return F.struct(
            F.xxhash64(node_column, F.lit(step)).alias("hash"),
            F.col(node_column).alias("node"),
        )

    leaders = materialize(
        large_graphs.withColumn("best", F.least(get_priority("a"), get_priority("b")))
        .select(*keys, "best", F.explode(F.array("a", "b")).alias("node"))
        .groupBy(*keys, "node")
        .agg(F.min("best")["node"].alias("leader")),
        "components",
    )
    contracted = large_graphs
    for endpoint in ("a", "b"):
        joined = contracted.join(
            leaders.withColumnRenamed("node", endpoint), [*keys, endpoint]
        )
        contracted = joined.drop(endpoint).withColumnRenamed("leader", endpoint)
    non_loop_edges = contracted.where(F.col("a") != F.col("b"))
    remaining_edges = non_loop_edges.select(
        *keys, F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()
    leader_components = _components(remaining_edges, keys, step + 1).withColumnRenamed(
        "node", "leader"
    )
    resolved = leaders.join(leader_components, [*keys, "leader"], "left")
    return labelled.unionByName(
        resolved.select(
            *keys, "node", F.coalesce("component", "leader").alias("component")
        )
    )


@runs_on_executors
def label_nodes(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes and their component labels, using vectorised union-find.

    Links each edge's higher root to its lower root and compresses paths, until no edge connects different roots.
    """
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    return nodes, nodes[root]
