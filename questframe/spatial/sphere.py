"""Geographic coordinates as Earth-centred Cartesian points ``(x, y, z)``, in kilometres.

Euclidean distance between these points orders pairs exactly as great-circle distance does, and a 3D grid has no
discontinuities, so neither the antimeridian nor the poles need special handling.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    explode,
    floor,
    getbit,
    greatest,
    lit,
    radians,
    sin,
    struct,
    when,
)

from questframe.functions.numeric import sum_columns, parse_number
from questframe.operators.reshaping import evaluate_once

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")

# Block size as a multiple of the search radius. Slightly over two, so rounding never drops a point exactly at the radius.
_BLOCK_SIDE_FACTOR = 2.0001


def parse_coordinates(df: DataFrame) -> DataFrame:
    """Parse the string columns ``lat`` and ``lon`` as degrees. Both are null unless both are numbers in range."""
    parsed_df = evaluate_once(
        df, lat=parse_number(col("lat")), lon=parse_number(col("lon"))
    )
    is_valid = (F.abs("lat") <= 90) & (F.abs("lon") <= 180)
    return parsed_df.withColumns(
        {name: when(is_valid, col(name)) for name in ("lat", "lon")}
    )


def to_cartesian(lat: Column | str = "lat", lon: Column | str = "lon") -> Column:
    """Convert latitude and longitude in degrees to an ``(x, y, z)`` struct."""
    xy_radius = EARTH_RADIUS_KM * cos(radians(lat))
    return struct(
        (xy_radius * cos(radians(lon))).alias("x"),
        (xy_radius * sin(radians(lon))).alias("y"),
        (EARTH_RADIUS_KM * sin(radians(lat))).alias("z"),
    )


def chord_length(arc_km: float) -> float:
    """Convert the great-circle distance ``arc_km`` to a straight-line distance."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)


def squared_distance(a: Column, b: Column) -> Column:
    """Return the squared Euclidean distance between two points."""
    return sum_columns((a[axis] - b[axis]) * (a[axis] - b[axis]) for axis in AXES)


def grid_cell(point: Column, cell_size: float) -> Column:
    """Return the index of the cubic grid cell with side ``cell_size`` that contains ``point``."""
    return struct(*[floor(point[axis] / cell_size).alias(axis) for axis in AXES])


def block_key(point: Column, radius: float) -> Column:
    """Return the join key matching ``point`` to rows of :func:`explode_nearby_blocks` that may be within ``radius``."""
    return grid_cell(point, _BLOCK_SIDE_FACTOR * radius)


def explode_nearby_blocks(df: DataFrame, point: Column, radius: float) -> DataFrame:
    """Explode each row into the eight ``block`` keys that cover everything within ``radius`` of its point."""
    exploded_df = df.withColumn("block", explode(lit(list(range(8)))))
    indices = [
        (
            floor(point[axis] / (_BLOCK_SIDE_FACTOR * radius) - 0.5)
            + getbit("block", lit(bit))
        ).alias(axis)
        for bit, axis in enumerate(AXES)
    ]
    return exploded_df.withColumn("block", struct(*indices))


def bounding_box(point: Column) -> Column:
    """Aggregate a group's points into their axis-aligned bounding box ``(low, high)``."""
    low, high = (
        struct(*[agg_func(point[axis]).alias(axis) for axis in AXES])
        for agg_func in (F.min, F.max)
    )
    return struct(low.alias("low"), high.alias("high"))


def box_centre(box: Column) -> Column:
    """Return the centre point of a bounding box."""
    return struct(
        *[((box["low"][axis] + box["high"][axis]) / 2).alias(axis) for axis in AXES]
    )


def squared_box_distance(a: Column, b: Column) -> Column:
    """Return the minimum squared distance between two bounding boxes."""
    gaps = [
        greatest(
            a["low"][axis] - b["high"][axis], b["low"][axis] - a["high"][axis], lit(0.0)
        )
        for axis in AXES
    ]
    return sum_columns(gap * gap for gap in gaps)
