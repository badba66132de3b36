"""Aggregations for histograms, scatter plots and density curves.

Each takes two passes. The first computes the range of every column, which is broadcast (one row per column or
pair). The second counts values per bin with map-side aggregation, so only bins are shuffled.
"""

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    map_from_entries,
    regr_slope,
    sequence,
    stddev_samp,
    struct,
    try_element_at,
    when,
)

from questframe.functions.numeric import equal_width_bin, widen_degenerate_range
from questframe.operators.reshaping import name_at, unpivot_finite_values, unpivot_pairs

# Distances, in bandwidths, at which a Gaussian kernel becomes negligible and at which it underflows to zero.
_KERNEL_CUTOFF_BANDWIDTHS = 8
_KERNEL_UNDERFLOW_BANDWIDTHS = 39
_BINS_PER_BANDWIDTH = 16


def column_histograms(
    df: DataFrame, columns: Sequence[str], bins: int = 10
) -> DataFrame:
    """Count each column's finite values in equal-width bins, including empty bins."""
    values = unpivot_finite_values(df, columns)
    low, high = widen_degenerate_range(F.min("value"), F.max("value"))
    ranges = values.groupBy("feature").agg(low.alias("low"), high.alias("high"))
    low = col("low")
    high = col("high")
    bin_index = col("bin")
    histograms = (
        values.join(broadcast(ranges), "feature")
        .groupBy(
            "feature",
            "low",
            "high",
            equal_width_bin(col("value"), low, high, bins).alias("bin"),
        )
        .count()
        .groupBy("feature", "low", "high")
        .agg(map_from_entries(collect_list(struct("bin", "count"))).alias("counts"))
    )
    return histograms.withColumn(
        "bin", explode(sequence(lit(0), lit(bins - 1)))
    ).select(
        "feature",
        "bin",
        (low + bin_index * (high - low) / bins).alias("bin_start"),
        (low + (bin_index + 1) * (high - low) / bins).alias("bin_end"),
        coalesce(try_element_at("counts", bin_index), lit(0)).alias("row_count"),
    )


def pair_density(df: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """Compute a 2D histogram (non-empty bins only) and the least-squares line for every pair of columns."""
    pairs = list(combinations(columns, 2))
    points = unpivot_pairs(df, pairs)
    x_low, x_high = widen_degenerate_range(F.min("x"), F.max("x"))
    y_low, y_high = widen_degenerate_range(F.min("y"), F.max("y"))
    slope = when(F.min("x") < F.max("x"), regr_slope("y", "x"))
    pair_stats = points.groupBy("pair").agg(
        x_low.alias("x_low"),
        x_high.alias("x_high"),
        y_low.alias("y_low"),
        y_high.alias("y_high"),
        slope.alias("slope"),
        (avg("y") - slope * avg("x")).alias("intercept"),
    )
    bin_columns = [
        equal_width_bin(col(axis), col(f"{axis}_low"), col(f"{axis}_high"), bins).alias(
            f"bin_{axis}"
        )
        for axis in "xy"
    ]
    bin_counts = (
        points.join(broadcast(pair_stats), "pair")
        .groupBy("pair", *bin_columns)
        .agg(
            count("*").alias("row_count"),
            first("slope").alias("slope"),
            first("intercept").alias("intercept"),
        )
    )
    name_columns = [
        name_at(names, "pair").alias(f"feature_{axis}")
        for axis, names in zip("xy", zip(*pairs))
    ]
    return bin_counts.select(*name_columns, "*").drop("pair")


def kernel_density(
    df: DataFrame, columns: Sequence[str], grid_points: int = 1000
) -> DataFrame:
    """Estimate each column's Gaussian kernel density, with Scott's bandwidth, on a grid twice as wide as its range.

    Values are first aggregated into bins much narrower than the bandwidth, and each bin contributes only to
    the grid points within the kernel cutoff. The error stays well below 0.5% of the peak density on the grid.
    Constant columns produce no rows.
    """
    values = unpivot_finite_values(df, columns)
    value_range = F.max("value") - F.min("value")
    grid_params = values.groupBy("feature").agg(
        count("*").alias("n"),
        (F.min("value") - value_range / 2).alias("start"),
        (2 * value_range / (grid_points - 1)).alias("step"),
        (stddev_samp("value") * F.pow(count("*"), -0.2)).alias("bandwidth"),
    )
    start = col("start")
    step = col("step")
    bandwidth = col("bandwidth")
    centre = col("centre")
    # A grid that is coarse relative to the bandwidth samples only the kernels' steep tails, so use finer bins.
    refinement_factor = greatest(
        lit(1), least(step / (2 * bandwidth), lit(_KERNEL_UNDERFLOW_BANDWIDTHS))
    )
    bin_width = bandwidth / (_BINS_PER_BANDWIDTH * refinement_factor)
    grid_aggs = [
        first(name).alias(name) for name in ("n", "start", "step", "bandwidth")
    ]
    bins = (
        values.join(broadcast(grid_params.filter(step > 0)), "feature")
        .groupBy("feature", floor((col("value") - start) / bin_width))
        .agg(count("*").alias("weight"), avg("value").alias("centre"), *grid_aggs)
    )

    nearest_index = F.round((centre - start) / step)
    cutoff_steps = ceil(_KERNEL_CUTOFF_BANDWIDTHS * bandwidth / step) + 1
    first_index = greatest(nearest_index - cutoff_steps, lit(0))
    last_index = least(nearest_index + cutoff_steps, lit(grid_points - 1))
    x = start + col("grid_no") * step
    z = (x - centre) / bandwidth
    curves = (
        bins.withColumn(
            "grid_no",
            explode(sequence(first_index.cast("int"), last_index.cast("int"))),
        )
        .groupBy("feature", "grid_no")
        .agg(F.sum(col("weight") * exp(-z * z / 2)).alias("mass"), *grid_aggs)
        .groupBy("feature")
        .agg(
            map_from_entries(collect_list(struct("grid_no", "mass"))).alias("masses"),
            *grid_aggs,
        )
    )
    mass = coalesce(try_element_at("masses", "grid_no"), lit(0.0))
    return curves.withColumn(
        "grid_no", explode(sequence(lit(0), lit(grid_points - 1)))
    ).select(
        "feature",
        "grid_no",
        x.alias("x"),
        (mass / (col("n") * bandwidth * math.sqrt(2 * math.pi))).alias("density"),
    )
