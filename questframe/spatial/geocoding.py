"""Nearest-place and point-in-polygon joins for rows with ``lat`` and ``lon`` in degrees.

Both index the reference data as a short candidate list per grid cell, join each row to its cell, and select the
match from that list. The joins never duplicate input rows, and do not shuffle them as long as the lists are small
enough to broadcast.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    collect_list,
    explode,
    floor,
    get,
    greatest,
    least,
    posexplode,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from questframe.operators.combining import Lookup, lookup_join
from questframe.scratch import checkpoint
from questframe.spatial import sphere

_BAND_DEGREES = 0.5
_TILE_DEGREES = 10.0
_TOLERANCE_KM = 1e-6
# Radius of the initial nearest-place search, in cell widths.
_NEAR_RADIUS_CELLS = 3


def with_nearest_place(
    df: DataFrame,
    places: DataFrame,
    id_column: str,
    radius_km: float = 25.0,
    cell_km: float = 0.5,
) -> DataFrame:
    """Add the columns of the nearest place within ``radius_km``, or nulls if there is none.

    ``places`` has a unique ``place_id``, which also breaks ties, ``lat``, ``lon`` and any other columns.
    ``id_column`` distinguishes rows with the same coordinates. ``cell_km`` only affects performance; lower it
    when places are denser.
    """
    has_coordinates = col("lat").isNotNull() & col("lon").isNotNull()
    point = col("_point")
    points = df.withColumn("_point", sphere.to_cartesian()).withColumn(
        "_cell", sphere.grid_cell(point, cell_km)
    )
    cells = (
        points.filter(has_coordinates)
        .groupBy("_cell")
        .agg(sphere.bounding_box(point).alias("box"))
    )
    candidates = _find_candidate_places(
        cells, places, sphere.chord_length(radius_km), cell_km
    )

    def build_sort_key(site: Column) -> Column:
        return struct(
            sphere.squared_distance(point, site["site"]).alias("squared"),
            site["place_id"].alias("id"),
        )

    joined_df = lookup_join(
        points,
        candidates,
        ["_cell"],
        [id_column],
        keep_unmatched=True,
        entries=size("_sites"),
    )
    nearest_df = joined_df.withColumn(
        "_nearest", array_min(transform("_sites", build_sort_key))
    )
    within_radius = col("_nearest.squared") <= sphere.chord_length(radius_km) ** 2
    matched_df = nearest_df.select(
        *df.columns, when(within_radius, col("_nearest.id")).alias("place_id")
    )
    return lookup_join(
        matched_df,
        places.drop("lat", "lon"),
        ["place_id"],
        [id_column],
        keep_unmatched=True,
    )


def with_containing_shape(
    df: DataFrame, shapes: DataFrame, id_column: str, label_column: str
) -> DataFrame:
    """Add the ``label_column`` of the shape that contains each row's coordinates, or null if none does.

    ``shapes`` has a unique ``shape_id`` (the lowest is used where shapes overlap) and ``rings``: the closed exterior
    ring followed by any holes, as lists of ``(lon, lat)`` with straight edges. Each row is only tested against
    the edges in its latitude band.
    """
    lat, lon = col("lat"), col("lon")

    def crosses_eastward_ray(edge: Column) -> Column:
        spans_latitude = (edge["south"] <= lat) & (lat < edge["north"])
        return spans_latitude & (
            lon < edge["south_lon"] + (lat - edge["south"]) * edge["slope"]
        )

    def contains_point(shape: Column) -> Column:
        enclosing_rings = F.filter(
            shape["rings"],
            lambda ring: size(F.filter(ring["edges"], crosses_eastward_ray)) % 2 == 1,
        )
        return array_max(enclosing_rings["ring"]) == 0

    tiled_df = df.withColumns(
        {"_band": floor(lat / _BAND_DEGREES), "_tile": floor(lon / _TILE_DEGREES)}
    )
    tile_index = _index_shapes_by_tile(shapes, label_column)
    joined_df = lookup_join(
        tiled_df,
        tile_index,
        ["_band", "_tile"],
        [id_column],
        keep_unmatched=True,
        entries=col("_edges"),
    )
    return joined_df.select(
        *df.columns,
        get(F.filter("_shapes", contains_point), 0)[label_column].alias(label_column)
    )


def _find_candidate_places(
    cells: DataFrame, places: DataFrame, radius: float, cell_km: float
) -> DataFrame:
    """Return, for each cell, the places that could be nearest to some point in its bounding box.

    Such a point is at most half the box's diagonal from the centre, so its nearest place is no further from
    the centre than the centre's own nearest place plus one diagonal. Where places are dense, a short-range search
    determines that bound; only the remaining cells are compared with all places within the radius.
    """
    sites = places.groupBy("lat", "lon").agg(F.min("place_id").alias("place_id"))
    sites = checkpoint(sites.select("place_id", sphere.to_cartesian().alias("site")))
    box = col("box")
    centre = col("centre")
    diagonal = col("diagonal")
    bound = col("bound")
    centres = cells.select(
        "_cell",
        sphere.box_centre(box).alias("centre"),
        (sqrt(sphere.squared_distance(box["low"], box["high"])) + _TOLERANCE_KM).alias(
            "diagonal"
        ),
    )
    distance = sqrt(sphere.squared_distance(centre, col("site")))

    def compute_bounds(pairs: DataFrame) -> DataFrame:
        pairs_in_radius = pairs.filter(distance <= radius + diagonal / 2)
        return pairs_in_radius.groupBy("_cell").agg(
            F.min(distance + diagonal).alias("bound")
        )

    near_radius = _NEAR_RADIUS_CELLS * cell_km
    join_near_sites = _build_site_search(sites, near_radius)
    join_all_sites = _build_site_search(sites, radius + cell_km)
    first_pass = checkpoint(
        centres.join(
            compute_bounds(join_near_sites(centres)).filter(bound <= near_radius),
            "_cell",
            "left",
        )
    )
    resolved = first_pass.filter(bound.isNotNull())
    unresolved = first_pass.filter(bound.isNull()).drop("bound")
    pairs = join_near_sites(resolved).unionByName(
        join_all_sites(
            unresolved.join(compute_bounds(join_all_sites(unresolved)), "_cell")
        )
    )
    candidates = pairs.filter(distance <= bound)
    return candidates.groupBy("_cell").agg(
        collect_list(struct("place_id", "site")).alias("_sites")
    )


def _build_site_search(
    sites: DataFrame, radius: float
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that joins cells to their block's sites, which include all within ``radius`` of the centre."""
    block_lookup = Lookup(
        sphere.explode_nearby_blocks(sites, col("site"), radius), ["block"], stored=True
    )
    return lambda cells: block_lookup.join(
        cells.withColumn("block", sphere.block_key(col("centre"), radius)), ["_cell"]
    )


def _index_shapes_by_tile(shapes: DataFrame, label_column: str) -> DataFrame:
    """Index shapes by latitude band and longitude tile, keeping only their edges in each band."""
    rings = shapes.select(
        "shape_id", label_column, posexplode("rings").alias("ring", "corners")
    )
    vertices = col("corners")

    def sort_endpoints_by_latitude(vertex: Column, index: Column) -> Column:
        endpoints = (vertex, get(vertices, (index + 1) % size(vertices)))
        return sort_array(
            array(
                *[
                    struct(end["lat"].alias("lat"), end["lon"].alias("lon"))
                    for end in endpoints
                ]
            )
        )

    south, north = col("ends")[0], col("ends")[1]
    slope = (north["lon"] - south["lon"]) / (north["lat"] - south["lat"])
    edge = struct(
        south["lat"].alias("south"),
        north["lat"].alias("north"),
        south["lon"].alias("south_lon"),
        slope.alias("slope"),
    )
    banded_rings = (
        rings.withColumn(
            "ends", explode(transform(vertices, sort_endpoints_by_latitude))
        )
        .filter(south["lat"] < north["lat"])
        .withColumn(
            "_band", _explode_grid_indices(south["lat"], north["lat"], _BAND_DEGREES)
        )
        .groupBy("_band", "shape_id", label_column, "ring")
        .agg(
            collect_list(edge).alias("edges"),
            F.min(least(south["lon"], north["lon"])).alias("west"),
            F.max(greatest(south["lon"], north["lon"])).alias("east"),
        )
    )
    banded_shapes = banded_rings.groupBy("_band", "shape_id", label_column).agg(
        collect_list(struct("ring", "edges")).alias("rings"),
        F.sum(size("edges")).alias("_edges"),
        F.min("west").alias("west"),
        F.max("east").alias("east"),
    )
    return (
        banded_shapes.withColumn(
            "_tile", _explode_grid_indices(col("west"), col("east"), _TILE_DEGREES)
        )
        .groupBy("_band", "_tile")
        .agg(
            sort_array(collect_list(struct("shape_id", label_column, "rings"))).alias(
                "_shapes"
            ),
            F.sum("_edges").alias("_edges"),
        )
    )


def _explode_grid_indices(low: Column, high: Column, step_degrees: float) -> Column:
    return explode(sequence(floor(low / step_degrees), floor(high / step_degrees)))
