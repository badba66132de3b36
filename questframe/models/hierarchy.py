"""Two-stage hierarchical clustering, which avoids the quadratic cost of agglomerating individual rows.

Spark first runs k-means to reduce the rows to a bounded number of leaf clusters, which are then merged using only
their means and sizes. Single linkage does not need this reduction; for the exact algorithm, see
:mod:`questframe.models.single_linkage`.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple, Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from questframe.models.kmeans import Clustering, fit_kmeans
from questframe.operators.reshaping import create_literal_table

Linkage = Literal["ward", "centroid", "single", "complete", "average"]

_LEAF_ITERATIONS = 8


class Node(NamedTuple):
    """A dendrogram node: either a leaf with no children, or the merge of two earlier nodes at ``distance``."""

    left_node: int | None
    right_node: int | None
    distance: float
    size: int
    centre: np.ndarray


@dataclass(frozen=True)
class Dendrogram:
    """A cluster tree whose ``nodes`` list the leaves and then the merges in order, ending with the root."""

    leaves: Clustering
    nodes: Sequence[Node]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        id_column: str,
        features: Sequence[str],
        linkage: Linkage = "ward",
        max_leaves: int = 200,
    ) -> Self:
        """Build the tree from rows with finite ``features``. The result is exact for up to ``max_leaves`` points."""
        leaf_clusters = fit_kmeans(
            df, id_column, features, [max_leaves], _LEAF_ITERATIONS
        )[max_leaves]
        return cls(
            leaf_clusters,
            _agglomerate(leaf_clusters.means, leaf_clusters.sizes, linkage),
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per node."""
        schema = "node int, left_node int, right_node int, distance double, size bigint, centre array<double>"
        return create_literal_table(
            spark, [(node_id, *node) for node_id, node in enumerate(self.nodes)], schema
        )

    def cluster(self, num_clusters: int = 7) -> Column:
        """Return each row's node id when the tree is cut into ``num_clusters`` clusters."""
        num_leaves = len(self.leaves.sizes)
        leaf_labels = np.arange(num_leaves, dtype=np.int32)
        for node_id in range(num_leaves, 2 * num_leaves - num_clusters):
            leaf_labels[np.isin(leaf_labels, self.nodes[node_id][:2])] = node_id
        return lit(leaf_labels)[self.leaves.cluster()]


def _agglomerate(
    centres: np.ndarray, sizes: np.ndarray, linkage: Linkage
) -> list[Node]:
    nodes = [
        Node(None, None, 0.0, int(size), centre) for size, centre in zip(sizes, centres)
    ]
    leaf_distances = np.linalg.norm(centres[:, None] - centres, axis=2)
    members = {node_id: [node_id] for node_id in range(len(nodes))}

    def linkage_distance(a: int, b: int) -> float:
        if linkage in ("ward", "centroid"):
            weight = (
                2 * nodes[a].size * nodes[b].size / (nodes[a].size + nodes[b].size)
                if linkage == "ward"
                else 1
            )
            return float(
                np.sqrt(weight) * np.linalg.norm(nodes[a].centre - nodes[b].centre)
            )
        pairwise_distances = leaf_distances[np.ix_(members[a], members[b])]
        if linkage == "average":
            return float(
                np.average(
                    pairwise_distances,
                    weights=np.outer(
                        sizes[members[a]].astype(float), sizes[members[b]]
                    ),
                )
            )
        return float(
            {"single": pairwise_distances.min, "complete": pairwise_distances.max}[
                linkage
            ]()
        )

    candidate_pairs = {
        (a, b): linkage_distance(a, b) for b in members for a in range(b)
    }
    while candidate_pairs:
        a, b = min(candidate_pairs, key=candidate_pairs.get)
        size = nodes[a].size + nodes[b].size
        centre = (
            nodes[a].size * nodes[a].centre + nodes[b].size * nodes[b].centre
        ) / size
        merged_id = len(nodes)
        # Only centroid linkage is non-monotonic; for other linkages, a decrease in height is floating-point error.
        height = (
            candidate_pairs[a, b]
            if linkage == "centroid"
            else max(candidate_pairs[a, b], nodes[-1].distance)
        )
        nodes.append(Node(a, b, height, size, centre))
        for other in members:
            for child in (a, b):
                candidate_pairs.pop((min(child, other), max(child, other)), None)
        members[merged_id] = members.pop(a) + members.pop(b)
        candidate_pairs.update(
            {
                (other, merged_id): linkage_distance(other, merged_id)
                for other in members
                if other != merged_id
            }
        )
    return nodes
