"""Exact DBSCAN that avoids all-pairs comparisons in dense regions.

Following Gan and Tao (2015), points are assigned to grid cells small enough that all points in a cell are
neighbours. If a cell has enough points, all of them are core points, and the core points of any cell belong to
one cluster. Distances are only needed around points in sparse cells and to find one neighbour pair between two cells.
"""

import math
from collections.abc import Sequence
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    least,
    lit,
    min_by,
    struct,
    when,
)

from questframe.operators.cleaning import keep_finite_rows
from questframe.operators.combining import Lookup, lookup_join, union_by_name
from questframe.scratch import checkpoint
from questframe.spatial import sphere
from questframe.spatial.components import connected_components

NOISE = -1

# Two boxes are compared by brute force once either has at most this many points; until then they are subdivided.
_MAX_BRUTE_FORCE_POINTS = 64
_SPLITS_PER_AXIS = 4


def dbscan(
    df: DataFrame,
    id_column: str,
    features: Sequence[str],
    eps: float = 5.0,
    min_samples: int = 10,
) -> DataFrame:
    """Assign a ``role`` (core, border or noise) and a ``cluster_id`` to each row with finite ``features``.

    A row is core if at least ``min_samples`` rows, including itself, lie within Euclidean distance ``eps``.
    The cluster id is the lowest integer id among its core rows. A border row takes the lowest cluster id within
    ``eps``, and noise gets -1. Grids only suit low dimensions: for more than three features, see :mod:`.feature_dbscan`.
    """
    if not 0 < len(features) <= len(sphere.AXES):
        raise ValueError(f"DBSCAN takes one to {len(sphere.AXES)} features.")
    coordinates = zip_longest(map(col, features), sphere.AXES, fillvalue=lit(0.0))
    point = struct(*[value.alias(axis) for value, axis in coordinates])
    return _run_dbscan(
        keep_finite_rows(df, features), id_column, features, point, eps, min_samples
    )


def geo_dbscan(
    df: DataFrame, id_column: str, eps_km: float = 5.0, min_samples: int = 10
) -> DataFrame:
    """Run :func:`dbscan` with great-circle distance on rows with non-null ``lat`` and ``lon`` in degrees."""
    coord_columns = ["lat", "lon"]
    valid_df = df.dropna(subset=coord_columns)
    return _run_dbscan(
        valid_df,
        id_column,
        coord_columns,
        sphere.to_cartesian(),
        sphere.chord_length(eps_km),
        min_samples,
    )


def count_clusters(clustered_df: DataFrame) -> DataFrame:
    """Return one row with the number of ``clusters`` and ``noise_points`` in a :func:`dbscan` result."""
    is_noise = col("role") == "noise"
    return clustered_df.agg(
        count_distinct(when(~is_noise, col("cluster_id"))).alias("clusters"),
        count_if(is_noise).alias("noise_points"),
    )


def _run_dbscan(
    df: DataFrame,
    id_column: str,
    coord_columns: Sequence[str],
    point: Column,
    eps: float,
    min_samples: int,
) -> DataFrame:
    """Deduplicate rows by coordinates into weighted *sites*, cluster the sites and join the labels back.

    Each site is identified by the lowest id among its rows.
    """
    cell_size = eps / math.sqrt(3) * (1 - 1e-9)
    points = checkpoint(df.select(id_column, *coord_columns))
    sites = checkpoint(
        points.groupBy(*coord_columns)
        .agg(count("*").alias("weight"), F.min(id_column).alias("site"))
        .withColumn("point", point)
        .withColumn("cell", sphere.grid_cell(col("point"), cell_size))
    )
    non_core_sites = checkpoint(_find_non_core_sites(sites, eps, min_samples))
    core_sites = checkpoint(sites.join(non_core_sites, "site", "left_anti"))
    core_sites = checkpoint(
        lookup_join(
            core_sites,
            _assign_cell_clusters(core_sites, cell_size, eps),
            ["cell"],
            ["site"],
        )
    )
    border_clusters = (
        _find_neighbour_pairs(non_core_sites, core_sites, eps)
        .groupBy("other")
        .agg(F.min("cluster_id").alias("cluster_id"))
    )
    cluster_id = col("cluster_id")
    non_core_labels = non_core_sites.join(
        border_clusters, col("site") == col("other"), "left"
    ).withColumns(
        {
            "role": when(cluster_id.isNull(), "noise").otherwise("border"),
            "cluster_id": coalesce(cluster_id, lit(NOISE)),
        }
    )
    labels = union_by_name(
        [core_sites.withColumn("role", lit("core")), non_core_labels]
    ).select(*coord_columns, "role", "cluster_id")
    return lookup_join(points, labels, coord_columns, [id_column]).select(
        id_column, "role", "cluster_id"
    )


def _find_non_core_sites(sites: DataFrame, eps: float, min_samples: int) -> DataFrame:
    """Return the non-core sites. Only sites in cells with fewer than ``min_samples`` rows need a neighbour count."""
    below_min_samples = col("rows") < min_samples
    sparse_cells = (
        sites.groupBy("cell")
        .agg(F.sum("weight").alias("rows"))
        .filter(below_min_samples)
        .select("cell")
    )
    candidates = lookup_join(sites, sparse_cells, ["cell"], ["site"])
    neighbour_counts = (
        _find_neighbour_pairs(candidates, sites, eps)
        .groupBy("other")
        .agg(F.sum("weight").alias("rows"))
    )
    return candidates.join(
        neighbour_counts.filter(below_min_samples),
        col("site") == col("other"),
        "left_semi",
    )


def _find_neighbour_pairs(
    sparse_sites: DataFrame, sites: DataFrame, eps: float
) -> DataFrame:
    """Pair each of ``sites`` with every sparse site (``other``) within ``eps``. Sparsity bounds the join fan-out."""
    other_sites = sparse_sites.select(
        col("site").alias("other"), col("point").alias("other_point")
    )
    nearby_sites = sphere.explode_nearby_blocks(other_sites, col("other_point"), eps)
    pairs = lookup_join(
        sites.withColumn("block", sphere.block_key(col("point"), eps)),
        nearby_sites,
        ["block"],
        ["site"],
    )
    return pairs.filter(
        sphere.squared_distance(col("point"), col("other_point")) <= eps**2
    )


def _assign_cell_clusters(
    core_sites: DataFrame, cell_size: float, eps: float
) -> DataFrame:
    """Return the ``cluster_id`` of each cell with core sites. A cell's graph node id is its lowest site id."""
    cells = checkpoint(_summarise_boxes(core_sites, cell_size))
    # If two cells share a neighbour pair, their representative points (``witness``) are within 3 * eps.
    left_cells = cells.select(
        struct("*").alias("a"), sphere.block_key(col("witness"), 3 * eps).alias("block")
    )
    right_cells = sphere.explode_nearby_blocks(
        cells.select(struct("*").alias("b")), col("b.witness"), 3 * eps
    )
    edge = struct(col("a.node").alias("a"), col("b.node").alias("b")).alias("link")
    pairs = (
        left_cells.join(right_cells, "block")
        .filter(col("a.node") <= col("b.node"))
        .select(edge, "a", "b")
    )
    components = connected_components(
        _find_connected_box_pairs(pairs, core_sites, cell_size, eps).select("link.*")
    )
    return cells.join(components, "node").select(
        col("cube").alias("cell"), col("component").alias("cluster_id")
    )


def _find_connected_box_pairs(
    pairs: DataFrame, core_sites: DataFrame, cell_size: float, eps: float
) -> DataFrame:
    """Return the edge (``link``) of each pair of boxes ``a`` and ``b`` that have points within ``eps`` of each other.

    Most pairs are resolved by their bounding boxes or by one representative point from each box. Dense pairs that
    remain unresolved are subdivided, and only the sub-boxes along the facing sides pass the next bounding-box filter.
    """
    a = col("a")
    b = col("b")
    point = col("point")
    bounds_within_eps = sphere.squared_box_distance(a["bounds"], b["bounds"]) <= eps**2
    representatives_within_eps = (
        sphere.squared_distance(a["witness"], b["witness"]) <= eps**2
    )
    is_dense = least(a["size"], b["size"]) > _MAX_BRUTE_FORCE_POINTS
    edge_dfs = []
    while True:
        pairs = checkpoint(pairs.filter(bounds_within_eps))
        confirmed_edges = (
            pairs.filter(representatives_within_eps).select("link").distinct()
        )
        unresolved_pairs = pairs.join(confirmed_edges, "link", "left_anti")
        core_sites = core_sites.withColumn("cube", sphere.grid_cell(point, cell_size))
        edge_dfs += [
            confirmed_edges,
            _link_boxes_by_brute_force(
                unresolved_pairs.filter(~is_dense), core_sites, eps
            ),
        ]

        pairs = unresolved_pairs.filter(is_dense)
        cells_to_split = Lookup(
            pairs.select(explode(array(a["cube"], b["cube"])).alias("cube")).distinct(),
            ["cube"],
        )
        if not cells_to_split.size:
            return union_by_name(edge_dfs)
        core_sites = checkpoint(cells_to_split.join(core_sites, ["site"]))
        parent_cell = sphere.grid_cell(col("witness"), cell_size).alias("cube")
        cell_size /= _SPLITS_PER_AXIS
        sub_boxes = Lookup(
            _summarise_boxes(core_sites, cell_size).select(
                struct("*").alias("part"), parent_cell
            ),
            ["cube"],
        )
        for endpoint in "ab":
            split_pairs = sub_boxes.join(
                pairs.withColumn("cube", col(endpoint)["cube"]), ["link"]
            )
            pairs = (
                split_pairs.withColumn(endpoint, col("part"))
                .select("link", "a", "b")
                .filter(bounds_within_eps)
            )


def _link_boxes_by_brute_force(
    pairs: DataFrame, core_sites: DataFrame, eps: float
) -> DataFrame:
    """Return the edges confirmed by joining the points of each pair's smaller box to those of the larger box."""
    a = col("a")
    b = col("b")
    point = col("point")
    boxes_by_size = when(a["size"] <= b["size"], array(a, b)).otherwise(array(b, a))
    ordered_pairs = pairs.select(
        "link", boxes_by_size[0]["cube"].alias("cube"), boxes_by_size[1].alias("larger")
    )
    near_larger_box = (
        sphere.squared_box_distance(
            struct(point.alias("low"), point.alias("high")), col("larger.bounds")
        )
        <= eps**2
    )
    probe_points = lookup_join(core_sites, ordered_pairs, ["cube"], ["site"]).filter(
        near_larger_box
    )
    point_pairs = lookup_join(
        core_sites,
        probe_points.select("link", "larger.cube", point.alias("probe")),
        ["cube"],
        ["site"],
    )
    return point_pairs.filter(
        sphere.squared_distance(point, col("probe")) <= eps**2
    ).select("link")


def _summarise_boxes(core_sites: DataFrame, cell_size: float) -> DataFrame:
    """Return each non-empty cell's site count, bounding box, lowest site id and that site's point (``witness``)."""
    point = col("point")
    return core_sites.groupBy(sphere.grid_cell(point, cell_size).alias("cube")).agg(
        count("*").alias("size"),
        sphere.bounding_box(point).alias("bounds"),
        F.min("site").alias("node"),
        struct(
            *[min_by(point[axis], "site").alias(axis) for axis in sphere.AXES]
        ).alias("witness"),
    )
