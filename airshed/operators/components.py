"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration contracts the graph by relabelling every node with the minimum-hash node reachable within
one batch of edges. Even single-edge batches would shrink the graph by a constant factor per iteration.
With batches of adjacent edges it usually converges in two or three iterations, and no task ever needs
to hold an entire component.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, min_by

from airshed.operators.skew import salted_join
from airshed.sources.storage import release_staged, stage


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return stage(ordered.where(col("a") != col("b")).distinct())


def _compute_component_labels(edges: DataFrame, iteration: int) -> DataFrame:
    """Set each node's `component` to its minimum-hash candidate label across all edge batches."""

    def find_roots(pairs: np.ndarray, num_nodes: int) -> np.ndarray:
        root = np.arange(num_nodes)
        while (root[pairs[:, 0]] != root[pairs[:, 1]]).any():
            # Union-find: attach the higher root of each pair to the lower, then apply path compression.
            np.minimum.at(root, root[pairs].max(axis=1), root[pairs].min(axis=1))
            while (root[root] != root).any():
                root = root[root]
        return root

    def label_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            endpoints = batch.to_numpy().ravel()
            # The hash is one-to-one, so indexing the sorted distinct hashes also indexes the distinct nodes.
            hashes = pd.util.hash_array(endpoints + iteration).view(np.int64)
            unique_hashes, first_indices, node_indices = np.unique(
                hashes, return_index=True, return_inverse=True
            )
            nodes = endpoints[first_indices]
            root = find_roots(node_indices.reshape(-1, 2), len(unique_hashes))
            yield pd.DataFrame(
                {"node": nodes, "name": nodes[root], "lot": unique_hashes[root]}
            )

    candidates = edges.orderBy("a", "b").mapInPandas(
        label_batches, "node bigint, name bigint, lot bigint"
    )
    return stage(
        candidates.groupBy("node").agg(min_by("name", "lot").alias("component"))
    )


def _relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = salted_join(
            edges,
            labels.toDF(endpoint, f"new_{endpoint}"),
            [endpoint],
            spread_by=["a", "b"],
        )
    return edges.select("new_a", "new_b").toDF("a", "b")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the integer edge list (`a`, `b`) with its `component`, identified by a member node's ID."""
    edges = _normalize_edges(edges)
    label_history = []
    while not edges.isEmpty():
        labels = _compute_component_labels(edges, len(label_history))
        previous_edges = edges
        edges = _normalize_edges(_relabel_edges(edges, labels))
        release_staged(previous_edges)
        label_history.append(labels)

    final = label_history.pop() if label_history else edges.toDF("node", "component")
    for labels in reversed(label_history):
        joined = salted_join(
            labels,
            final.toDF("component", "final_name"),
            ["component"],
            spread_by=["node"],
            how="left",
        )
        final = joined.select(
            "node", coalesce("final_name", "component").alias("component")
        )
    return final
