"""Distributed connected components for a single graph of any size or topology.

Each pass contracts every batch of edges into star graphs. A node that appears in several batches links their roots,
and these cross-batch edges form the smaller graph for the next pass. No task holds more than one batch in memory,
regardless of node degree.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motefield.llm.frames import stored, materialize_with_metrics
from motefield.operators.components import label_nodes
from motefield.operators.skew import skew_aware_join
from motefield.shipping import runs_on_executors


def label_components_by_min_node(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node ID in its connected ``component``.

    ``edges`` holds undirected edges in the long columns ``a`` and ``b``.
    """
    node_roots = _find_roots(edges, step=0)
    component_labels = stored(
        node_roots.groupBy("root").agg(F.min("node").alias("component")), "components"
    )
    return skew_aware_join(
        node_roots, component_labels, ["root"], "inner", salt_by="node"
    ).select("node", "component")


def _find_roots(edges: DataFrame, step: int) -> DataFrame:
    """Map each ``node`` to a ``root`` shared by all nodes in its component."""
    # Sort so that a retried task forms the same batches and its stars match any output already read downstream.
    sorted_edges = (
        edges.select("a", "b").hint("rebalance", "b").sortWithinPartitions("b", "a")
    )
    stars = sorted_edges.mapInArrow(_contract, "node long, root long")
    # Pick roots by a per-pass hash so a constant fraction of any path merges each pass, regardless of node numbering.
    selected_root = F.min(F.struct(F.xxhash64("root", F.lit(step)), "root"))["root"]
    node_roots, metrics = materialize_with_metrics(
        stars.groupBy("node").agg(
            selected_root.alias("root"), F.collect_set("root").alias("roots")
        ),
        "stars",
        ties=F.count_if(F.size("roots") > 1),
    )
    if not metrics["ties"]:
        return node_roots.drop("roots")
    root_edges = node_roots.select(
        F.explode(F.array_remove("roots", F.col("root"))).alias("a"),
        F.col("root").alias("b"),
    )
    parent_roots = _find_roots(root_edges, step + 1).select(
        F.col("node").alias("root"), F.col("root").alias("top")
    )
    joined_df = skew_aware_join(
        node_roots.drop("roots"), parent_roots, ["root"], salt_by="node"
    )
    return stored(
        joined_df.select("node", F.coalesce("top", "root").alias("root")), "stars"
    )


@runs_on_executors
def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            list(label_nodes(batch["a"].to_numpy(), batch["b"].to_numpy())),
            ["node", "root"],
        )
