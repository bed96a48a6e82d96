"""Distributed connected components for graphs too large for a single machine.

Every edge points from a node to one with a smaller ID. Each iteration applies pointer jumping,
redirecting edges to their target's smallest parent to halve long paths, and then contracts edges
within each partition. Edges are partitioned by source node, so the hub of a large star never
becomes a hot key during contraction.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.arrays import rebatch_by_key
from parcelscope.llm.scratch import materialize
from parcelscope.operators.joins import lookup_join


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Return ``node, component`` for each non-root node of the graph with edges ``a, b``.

    A component's root is its smallest node, which also serves as the component ID.
    """
    edge_cols = [F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")]
    edges_df = _contract_edges(pairs_df.select(*edge_cols))
    while not _is_star_forest(edges_df):
        min_parents_df = edges_df.groupBy(F.col("node").alias("via")).agg(
            F.min("parent").alias("onward")
        )
        current_df = edges_df.select("node", F.col("parent").alias("via"))
        joined_df = lookup_join(current_df, min_parents_df, "via", "node")
        edges_df = _contract_edges(
            joined_df.select("node", F.coalesce("onward", "via").alias("parent"))
        )
    return edges_df.select("node", F.col("parent").alias("component"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node has at most one parent and every parent is a root."""
    self_loops_df = edges_df.select(F.col("parent").alias("node"), "parent")
    has_multiple_parents = (F.min("parent") < F.max("parent")).alias("torn")
    nodes_df = edges_df.union(self_loops_df).groupBy("node").agg(has_multiple_parents)
    return not nodes_df.agg(F.max("torn")).first()[0]


def _contract_edges(edges_df: DataFrame) -> DataFrame:
    """Set each node's parent to the smallest node reachable within its batch."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "node"):
            endpoints = np.concatenate(
                [batch["node"].to_numpy(), batch["parent"].to_numpy()]
            )
            ids, endpoint_indices = np.unique(endpoints, return_inverse=True)
            nodes, parents = endpoint_indices.reshape(2, -1)
            roots = _find_roots(len(ids), nodes, parents)
            non_roots = np.flatnonzero(roots != np.arange(len(ids)))
            yield pa.record_batch(
                [ids[non_roots], ids[roots[non_roots]]], ["node", "parent"]
            )

    partitioned_df = edges_df.repartition("node").sortWithinPartitions("node")
    return materialize(
        partitioned_df.mapInArrow(contract_partition, "node long, parent long")
    )


def _find_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest index reachable from each node over the undirected edges ``src, dst``."""
    roots = np.arange(n_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
