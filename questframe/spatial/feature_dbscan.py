"""Exact DBSCAN over any number of features.

Partitions by median splits, because a grid has too many neighbouring cells in high dimensions.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from questframe.operators.cleaning import keep_finite_rows
from questframe.operators.combining import lookup_join
from questframe.scratch import checkpoint
from questframe.spatial.components import connected_components, label_graph
from questframe.spatial.dbscan import NOISE
from questframe.spatial.neighbours import reduce_close_pairs

_ROUNDING_TOLERANCE = 1e-9


def feature_dbscan(
    df: DataFrame,
    id_column: str,
    features: Sequence[str],
    eps: float = 5.0,
    min_samples: int = 10,
) -> DataFrame:
    """Return the ``neighbours`` count within ``eps``, ``role`` and ``cluster_id`` of each row with finite ``features``.

    Roles and ids match :func:`~questframe.spatial.dbscan.dbscan`, and a row counts as its own neighbour. Rows with
    equal features are deduplicated into one weighted site, and tasks emit counts and spanning forests instead of
    all neighbour pairs.
    """
    axes = [f"axis_{index}" for index in range(len(features))]
    coordinates = [
        col(name).cast("double").alias(axis)
        for name, axis in zip(features, axes, strict=True)
    ]
    points = keep_finite_rows(df, features).select(
        col(id_column).cast("bigint").alias("id"), *coordinates
    )
    sites = checkpoint(
        points.groupBy(*axes).agg(F.min("id").alias("id"), count("*").alias("weight"))
    )

    partial_counts = reduce_close_pairs(
        sites,
        axes,
        eps + _ROUNDING_TOLERANCE,
        _count_neighbours,
        "id bigint, neighbours bigint",
    )
    sites = sites.join(
        partial_counts.groupBy("id").agg(F.sum("neighbours").alias("neighbours")), "id"
    )
    sites = checkpoint(sites.withColumn("core", col("neighbours") >= min_samples))
    is_core = col("core")
    edge_schema = "a bigint, b bigint, core boolean"
    candidates = sites.where(is_core | (col("neighbours") > col("weight"))).select(
        "id", "core", *axes
    )
    edges = checkpoint(
        reduce_close_pairs(
            candidates,
            axes,
            eps + _ROUNDING_TOLERANCE,
            _build_neighbour_edges,
            edge_schema,
            resides="core",
        )
    )

    clusters = connected_components(edges.where("core").drop("core")).toDF(
        "b", "cluster_id"
    )
    clusters_by_site = lookup_join(edges, clusters, ["b"], ["a"]).groupBy(
        col("a").alias("id")
    )
    labelled_sites = sites.join(
        clusters_by_site.agg(F.min("cluster_id").alias("cluster_id")), "id", "left"
    )
    role = (
        when(col("core"), "core")
        .when(col("cluster_id").isNotNull(), "border")
        .otherwise("noise")
    )
    labels = labelled_sites.select(
        *axes, "neighbours", role.alias("role"), "cluster_id"
    ).fillna({"cluster_id": NOISE})
    return (
        lookup_join(points, labels, axes, ["id"])
        .drop(*axes)
        .withColumnRenamed("id", id_column)
    )


def _count_neighbours(
    visitors: pd.DataFrame, residents: pd.DataFrame, near: np.ndarray, far: np.ndarray
) -> Iterator[pd.DataFrame]:
    counts = np.bincount(
        near, residents["weight"].to_numpy()[far], len(visitors)
    ).astype(np.int64)
    yield visitors[["id"]].assign(neighbours=counts)[counts > 0]


def _build_neighbour_edges(
    visitors: pd.DataFrame, residents: pd.DataFrame, near: np.ndarray, far: np.ndarray
) -> Iterator[pd.DataFrame]:
    """Yield edges from each non-core site ``a`` to its few core neighbours ``b``, then a spanning forest of core sites."""
    pairs = pd.DataFrame(
        {"a": visitors["id"].to_numpy()[near], "b": residents["id"].to_numpy()[far]}
    )
    is_core = visitors["core"].to_numpy()[near]
    yield pairs[~is_core].assign(core=False)
    yield label_graph(pairs[is_core]).set_axis(["a", "b"], axis=1).assign(core=True)
