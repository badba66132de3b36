"""Clustering metrics that compare clusters with ground-truth classes, computed from their contingency table."""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    ln,
    pandas_udf,
    sqrt,
    try_divide,
    when,
)

from questframe.functions.numeric import pair_count
from questframe.models.metrics import model_key, unpack_model_key
from questframe.operators.combining import align_columns
from questframe.scratch import checkpoint

# Overlaps more than this many standard deviations from their mean have a total probability below 1e-20.
_OVERLAP_MAX_STDDEVS = 12


def clustering_scores(
    df: DataFrame, keys: Sequence[str], label_column: str, cluster_column: str
) -> DataFrame:
    """Compute eight clustering metrics per model, over the rows with a non-null class and cluster.

    Natural logarithms are used, and a metric with a zero denominator is null.
    """
    assignments = df.select(
        model_key(keys),
        col(label_column).alias("class"),
        col(cluster_column).alias("cluster"),
    ).dropna()
    contingency = checkpoint(
        assignments.groupBy("model", "class", "cluster").agg(
            count("*").alias("cell_size")
        )
    )
    classes, clusters = (
        contingency.groupBy("model", axis).agg(F.sum("cell_size").alias(f"{axis}_size"))
        for axis in ("class", "cluster")
    )
    totals = contingency.groupBy("model").agg(F.sum("cell_size").alias("n"))
    n = col("n").cast("double")
    cell_size = col("cell_size")

    def marginal_stats(groups: DataFrame, axis: str) -> DataFrame:
        size = col(f"{axis}_size")
        return (
            groups.join(totals, "model")
            .groupBy("model")
            .agg(
                F.sum(size / n * ln(n / size)).alias(f"{axis}_entropy"),
                F.sum(pair_count(size)).cast("double").alias(f"{axis}_pairs"),
            )
        )

    lift = n * cell_size / (col("class_size").cast("double") * col("cluster_size"))
    joint_stats = (
        contingency.join(classes, ["model", "class"])
        .join(clusters, ["model", "cluster"])
        .join(totals, "model")
        .groupBy("model", "n")
        .agg(
            greatest(F.sum(cell_size / n * ln(lift)), lit(0.0)).alias("mutual_info"),
            F.sum(pair_count(cell_size)).cast("double").alias("shared_pairs"),
        )
    )
    stats_dfs = [
        joint_stats,
        marginal_stats(classes, "class"),
        marginal_stats(clusters, "cluster"),
        _expected_mutual_info(classes, clusters, totals),
    ]
    return unpack_model_key(
        _compute_scores(align_columns(stats_dfs, ["model"], "inner"))
    )


def _compute_scores(stats_df: DataFrame) -> DataFrame:
    mi = col("mutual_info")
    expected_mi = col("expected_info")
    mean_entropy = (col("class_entropy") + col("cluster_entropy")) / 2
    homogeneity = try_divide(mi, "class_entropy")
    completeness = try_divide(mi, "cluster_entropy")
    shared_pairs = col("shared_pairs")
    class_pairs = col("class_pairs")
    cluster_pairs = col("cluster_pairs")
    total_pairs = pair_count(col("n")).cast("double")
    pair_product = class_pairs * cluster_pairs
    # If every class and cluster is a singleton, the entropy and expected MI differ only by rounding error.
    adjusted_mi = when(
        class_pairs + cluster_pairs > 0,
        try_divide(mi - expected_mi, mean_entropy - expected_mi),
    )
    adjusted_rand = try_divide(
        shared_pairs * total_pairs - pair_product,
        (class_pairs + cluster_pairs) * total_pairs / 2 - pair_product,
    )
    return stats_df.select(
        "model",
        "n",
        "mutual_info",
        try_divide(mi, mean_entropy).alias("normalized_mutual_info"),
        adjusted_mi.alias("adjusted_mutual_info"),
        homogeneity.alias("homogeneity"),
        completeness.alias("completeness"),
        try_divide(2 * homogeneity * completeness, homogeneity + completeness).alias(
            "v_measure"
        ),
        adjusted_rand.alias("adjusted_rand"),
        try_divide(shared_pairs, sqrt(pair_product)).alias("fowlkes_mallows"),
    )


def _expected_mutual_info(
    classes: DataFrame, clusters: DataFrame, totals: DataFrame
) -> DataFrame:
    """Compute each model's expected mutual information under random assignment.

    It depends only on the class and cluster sizes. With n rows, each has fewer than sqrt(2n) distinct sizes,
    so the number of size pairs is at most linear in the input size.
    """

    @pandas_udf("double")
    def expected_cell_mi(
        class_sizes: pd.Series, cluster_sizes: pd.Series, row_counts: pd.Series
    ) -> pd.Series:
        return pd.Series(
            list(
                map(_expected_cell_mutual_info, class_sizes, cluster_sizes, row_counts)
            ),
            dtype=np.float64,
        )

    class_size_counts = classes.groupBy("model", "class_size").agg(
        count("*").alias("classes")
    )
    cluster_size_counts = clusters.groupBy("model", "cluster_size").agg(
        count("*").alias("clusters")
    )
    size_pairs = align_columns(
        [class_size_counts, cluster_size_counts, totals], ["model"], "inner"
    )
    weighted_mi = (
        expected_cell_mi("class_size", "cluster_size", "n")
        * col("classes")
        * col("clusters")
    )
    return size_pairs.groupBy("model").agg(F.sum(weighted_mi).alias("expected_info"))


def _expected_cell_mutual_info(class_size: int, cluster_size: int, n: int) -> float:
    """Compute one cell's expected mutual information term, given a hypergeometric class-cluster overlap."""
    mean = class_size * cluster_size / n
    max_deviation = _OVERLAP_MAX_STDDEVS * (math.sqrt(mean) + 3)
    min_overlap = max(
        0, class_size + cluster_size - n, math.floor(mean - max_deviation)
    )
    overlap = np.arange(
        min_overlap,
        min(class_size, cluster_size, math.ceil(mean + max_deviation)) + 1,
        dtype=np.float64,
    )
    # Use ratios of successive probabilities, because factorials lose precision for counts in the billions.
    k = overlap[:-1]
    ratios = (
        (class_size - k)
        * (cluster_size - k)
        / ((k + 1) * (n - class_size - cluster_size + k + 1))
    )
    log_weights = np.concatenate([[0.0], np.cumsum(np.log(ratios))])
    weights = np.exp(log_weights - log_weights.max())
    return float(
        np.average(overlap / n * np.log(np.maximum(overlap, 1) / mean), weights=weights)
    )
