"""Exact Kendall's tau-b without materialising pairs of rows.

Tied pairs are derived from value counts, so only discordant pairs need counting. The distinct points are
range-partitioned into strips of similar size along each axis. A pair then lies in one x-strip, in one y-strip but
different x-strips, or in different strips on both axes. The first two cases are counted per strip. The third
depends only on the row count of each cell in the grid of strips, which is the same problem on far fewer points,
so the step repeats until all points fit in a single strip.
"""

import math
from collections.abc import Sequence
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    sqrt,
    try_divide,
    when,
)

from questframe.functions.numeric import pair_count
from questframe.operators.combining import union_by_name
from questframe.operators.reshaping import name_at, add_missing_features, unpivot_pairs
from questframe.scratch import checkpoint
from questframe.session import compute_partition_count
from questframe.stats.correlation import build_axis_lookups, rank_axis_values

STRIP_POINTS = 1 << 21
_MIN_STRIP_POINTS = 1 << 10


def kendall_tau(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    strip_points: int = STRIP_POINTS,
) -> DataFrame:
    """Compute each feature's ``concordant`` and ``discordant`` pair counts and ``tau`` against ``target``.

    No task holds more than twice ``strip_points`` points. Counts that overflow 64 bits are null; ``tau`` is unaffected.
    """
    pairs_df = unpivot_pairs(df, [(feature, target) for feature in features])
    points = checkpoint(
        pairs_df.groupBy("pair", "x", "y").agg(count("*").alias("weight"))
    )
    ranks = rank_axis_values(points, rows=F.sum("weight"))
    counts = _count_tied_pairs(points, ranks).join(
        _count_discordant_pairs(points, ranks, strip_points), "pair"
    )
    total_pairs = pair_count(col("n"))
    discordant = col("discordant")
    concordant = (
        total_pairs - col("tied_x") - col("tied_y") + col("tied_both") - discordant
    )
    denominator = sqrt(
        (total_pairs - col("tied_x")).cast("double")
        * (total_pairs - col("tied_y")).cast("double")
    )
    results = counts.select(
        name_at(features, "pair").alias("feature"),
        "n",
        concordant.alias("concordant"),
        "discordant",
        try_divide((concordant - discordant).cast("double"), denominator).alias("tau"),
    )
    return add_missing_features(results, features).withColumns(
        {
            name: coalesce(name, lit(0)).try_cast("bigint")
            for name in ("concordant", "discordant")
        }
    )


def _count_tied_pairs(points: DataFrame, ranks: DataFrame) -> DataFrame:
    """Count the rows (``n``) and the row pairs tied in x, in y and in both, for each pair of columns."""
    side, row_count = col("side"), col("rows")
    duplicate_points = points.where(col("weight") > 1).select(
        "pair", col("weight").alias("rows")
    )

    def count_ties(condition: Column) -> Column:
        return F.sum(when(condition, pair_count(row_count)).otherwise(0))

    return (
        union_by_name([ranks, duplicate_points])
        .groupBy("pair")
        .agg(
            F.sum(when(side == 0, row_count)).alias("n"),
            count_ties(side == 0).alias("tied_x"),
            count_ties(side == 1).alias("tied_y"),
            count_ties(side.isNull()).alias("tied_both"),
        )
    )


def _with_strips(points: DataFrame, ranks: DataFrame, strip_size: int) -> DataFrame:
    """Add ``x_strip`` and ``y_strip``, which increase with the coordinate and keep equal values in the same strip.

    Even-numbered strips have fewer than twice ``strip_size`` points. A value with more than ``strip_size`` points
    gets its own odd-numbered strip, where all pairs are tied and need no counting.
    """
    strip = 2 * floor(col("below") / strip_size) + (col("ties") > strip_size).cast(
        "int"
    )
    for lookup in build_axis_lookups(ranks, "strip", strip):
        points = lookup.join(points, spread_by=["x", "y"])
    return points


def _max_points_per_pair(points: DataFrame) -> int:
    return points.groupBy("pair").count().agg(F.max("count")).first()[0] or 0


def _count_discordant_pairs(
    points: DataFrame, ranks: DataFrame, strip_points: int
) -> DataFrame:
    strip_dfs = []

    def add_strips(
        source_df: DataFrame, strip: Column, x_column: str, y_column: str
    ) -> None:
        family_id = lit(len(strip_dfs)).alias("family")
        coordinates = [
            col(x_column).cast("double").alias("x"),
            col(y_column).cast("double").alias("y"),
        ]
        even_strips = source_df.where(strip.bitwiseAND(1) == 0)
        strip_dfs.append(
            even_strips.select(
                "pair", family_id, strip.alias("strip"), *coordinates, "weight"
            )
        )

    point_count = _max_points_per_pair(points)
    strip_size = min(
        strip_points, max(_MIN_STRIP_POINTS, math.ceil(2 * point_count ** (2 / 3)))
    )
    while point_count > 2 * strip_size:
        bucketed_df = checkpoint(
            _with_strips(
                points, rank_axis_values(points) if strip_dfs else ranks, strip_size
            )
        )
        add_strips(bucketed_df, col("x_strip"), "x", "y")
        add_strips(bucketed_df, col("y_strip"), "x_strip", "y")
        points = checkpoint(
            bucketed_df.groupBy("pair", "x_strip", "y_strip")
            .sum("weight")
            .toDF("pair", "x", "y", "weight")
        )
        previous_count = point_count
        point_count = _max_points_per_pair(points)
        if point_count == previous_count:
            raise ValueError(
                f"Strips of {strip_size} points are too narrow for {point_count} distinct points."
            )
    add_strips(points, lit(0), "x", "y")

    keys = ["pair", "family", "strip"]
    partitioned_df = union_by_name(strip_dfs).repartition(
        compute_partition_count(points.sparkSession), *keys
    )
    strip_counts = partitioned_df.groupBy(*keys).applyInPandas(
        _count_strip_inversions, "pair int, discordant decimal(28,0)"
    )
    return strip_counts.groupBy("pair").agg(F.sum("discordant").alias("discordant"))


def _count_strip_inversions(strip: pd.DataFrame) -> pd.DataFrame:
    """Count weighted inversions of x when sorted by y, using one pass per bit of the dense x ranks.

    Any two distinct ranks have one highest differing bit. Iterating from the most significant bit, rows that share
    all higher bits stay adjacent and in order, and each row with a 0 forms an inversion with every earlier row in
    its run that has a 1.
    """
    order = np.lexsort((strip["x"], strip["y"]))
    ranks = np.unique(strip["x"].to_numpy()[order], return_inverse=True)[1]
    weights = strip["weight"].to_numpy()[order]
    safe_dtype = object if weights.sum() > 2**31 else np.int64
    inversions = 0
    for bit in reversed(range(int(ranks.max()).bit_length())):
        is_bit_set = (ranks >> bit) & 1 == 1
        set_weight_before = np.cumsum(weights * is_bit_set) - weights * is_bit_set
        is_run_start = np.diff(ranks >> (bit + 1), prepend=-1) != 0
        set_weight_before -= np.maximum.accumulate(set_weight_before * is_run_start)
        inversions += int(
            weights[~is_bit_set].astype(safe_dtype)
            @ set_weight_before[~is_bit_set].astype(safe_dtype)
        )
        bit_order = np.argsort(is_bit_set, kind="stable")
        ranks = ranks[bit_order]
        weights = weights[bit_order]
    return pd.DataFrame(
        {"pair": strip["pair"].iloc[:1], "discordant": [Decimal(inversions)]}
    )
