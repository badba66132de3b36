"""Connected components of a graph of any size and diameter."""

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, greatest, least, struct

from questframe.functions.numeric import seeded_hash
from questframe.operators.combining import Lookup, lookup_join
from questframe.scratch import ScratchSpace, checkpoint, checkpoint_with_count

EDGES_PER_TASK = 2_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of the undirected ``edges`` ``(a, b)`` with the minimum node ID in its ``component``.

    Node IDs are 64-bit integers. Randomised contraction (Bögeholz, Brand and Todor, 2020) merges each node into
    the neighbour with the lowest random priority, shrinking the graph by a constant factor per iteration. Once at
    most ``edges_per_task`` edges remain, a single task labels the rest. Set it to 0 to avoid Python on the executors.
    """
    a, b = col("a"), col("b")
    edges, edge_count = checkpoint_with_count(_deduplicate_edges(edges))
    if edge_count <= edges_per_task:
        return _label_components_locally(edges, edge_count)

    labels = (
        edges.select(explode(array(a, b)).alias("origin"))
        .distinct()
        .withColumn("node", col("origin"))
    )
    # Checkpoints retain Spark's size estimate, whose digit count would triple per iteration. Writing a table resets it.
    with ScratchSpace(edges.sparkSession) as scratch:
        for seed in itertools.count():
            neighbours = edges.select(
                explode(array(a, b)).alias("node"),
                _min_priority_endpoint(seed).alias("choice"),
            )
            representatives = neighbours.groupBy("node").agg(
                F.min("choice")["node"].alias("component")
            )
            merge_lookup = Lookup(
                scratch.store(representatives, "merges"), ["node"], stored=True
            )
            labels = scratch.store(
                _remap_merged_nodes(labels, merge_lookup, "node"), "labels"
            )
            contracted_edges = _remap_merged_nodes(
                _remap_merged_nodes(edges, merge_lookup, "a"), merge_lookup, "b"
            ).where(a != b)
            edges = scratch.store(_deduplicate_edges(contracted_edges), "edges")
            if (edge_count := edges.count()) <= edges_per_task:
                break
        labels = checkpoint(
            _remap_merged_nodes(
                labels,
                Lookup(_label_components_locally(edges, edge_count), ["node"]),
                "node",
            )
            if edge_count
            else labels
        )
    component_ids = labels.groupBy("node").agg(F.min("origin").alias("component"))
    return lookup_join(labels, component_ids, ["node"], ["origin"]).select(
        col("origin").alias("node"), "component"
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _min_priority_endpoint(seed: int) -> Column:
    """Return a ``(priority, node)`` struct for the edge endpoint with the lower random priority."""
    return least(
        *[
            struct(
                seeded_hash(seed, endpoint).alias("priority"),
                col(endpoint).alias("node"),
            )
            for endpoint in "ab"
        ]
    )


def _remap_merged_nodes(
    df: DataFrame, merge_lookup: Lookup, column_name: str
) -> DataFrame:
    """Replace each node in ``column_name`` with the node it was merged into, if any."""
    joined_df = merge_lookup.join(
        df.withColumn("node", col(column_name)),
        spread_by=df.columns,
        keep_unmatched=True,
    )
    return joined_df.withColumn(column_name, coalesce("component", "node")).select(
        *df.columns
    )


def _label_components_locally(edges: DataFrame, edge_count: int) -> DataFrame:
    if not edge_count:
        return edges.toDF("node", "component")
    return edges.groupBy().applyInPandas(label_graph, "node bigint, component bigint")


def label_graph(edges: pd.DataFrame) -> pd.DataFrame:
    """Label components with vectorised union-find, linking higher roots to lower ones and compressing paths."""
    nodes, endpoint_indices = np.unique(
        edges[["a", "b"]].to_numpy(), return_inverse=True
    )
    parent = np.arange(len(nodes))
    while (
        (roots := parent[endpoint_indices.reshape(-1, 2)])[:, 0] != roots[:, 1]
    ).any():
        np.minimum.at(parent, roots.max(axis=1), roots.min(axis=1))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return pd.DataFrame({"node": nodes, "component": nodes[parent]})
