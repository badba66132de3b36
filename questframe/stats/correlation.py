"""Pearson and Spearman correlation. Each pair of columns uses only the rows where both are finite."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    covar_pop,
    greatest,
    least,
    lit,
    posexplode,
    sqrt,
    try_divide,
    when,
)

from questframe.operators.combining import Lookup
from questframe.operators.ordering import top_n_rows
from questframe.operators.quantiles import rank_values
from questframe.operators.reshaping import (
    create_literal_table,
    name_at,
    add_missing_features,
    unpivot_pairs,
)
from questframe.scratch import checkpoint


def pearson(x: Column | str, y: Column | str) -> Column:
    """Return Pearson's r as an aggregate. Null if either column is constant, where Spark's ``corr`` raises an error."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    r = try_divide(covar_pop(x, y), sqrt(covar_pop(x, x) * covar_pop(y, y)))
    return when(both_vary & r.isNotNull(), greatest(lit(-1.0), least(r, lit(1.0))))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's ``r`` and the row count ``n`` for every ordered pair of columns in one pass."""
    pairs = list(combinations_with_replacement(columns, 2))
    correlations = (
        unpivot_pairs(df, pairs)
        .groupBy("pair")
        .agg(count("*").alias("n"), pearson("x", "y").alias("r"))
    )
    cells = [
        (index, *ordered_pair)
        for index, pair in enumerate(pairs)
        for ordered_pair in sorted({pair, pair[::-1]})
    ]
    matrix = create_literal_table(
        df.sparkSession, cells, "pair int, feature_a string, feature_b string"
    )
    return matrix.join(correlations, "pair", "left").drop("pair").fillna({"n": 0})


def target_correlations(
    df: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    """Compute each feature's ``pearson`` and ``spearman`` correlation with ``target``. Ties get their average rank."""
    pairs_df = unpivot_pairs(df, [(feature, target) for feature in features])
    pearson_df = pairs_df.groupBy("pair").agg(
        count("*").alias("n"), pearson("x", "y").alias("pearson")
    )
    correlations = pearson_df.join(_spearman(pairs_df), "pair").withColumn(
        "feature", name_at(features, "pair")
    )
    return add_missing_features(correlations.drop("pair"), features)


def rank_by_correlation(
    df: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    """Return :func:`target_correlations` with a rank (``place``) by ascending absolute Pearson correlation."""
    order_by = [F.abs("pearson").asc_nulls_last(), "feature"]
    return top_n_rows(
        target_correlations(df, features, target), order_by, len(features)
    )


def rank_axis_values(points: DataFrame, **aggregates: Column) -> DataFrame:
    """Apply :func:`rank_values` to the ``x`` (``side`` 0) and ``y`` (``side`` 1) values of each ``pair``."""
    axis_values = points.select("*", posexplode(array("x", "y")).alias("side", "value"))
    return checkpoint(rank_values(axis_values, ["pair", "side"], "value", **aggregates))


def build_axis_lookups(ranks: DataFrame, suffix: str, expr: Column) -> list[Lookup]:
    """Build two lookups that add ``expr``, evaluated on :func:`rank_axis_values`, as ``x_<suffix>`` and ``y_<suffix>``."""

    def build_lookup(side: int, axis: str) -> Lookup:
        lookup_df = ranks.filter(col("side") == side).select("pair", "value", expr)
        return Lookup(lookup_df.toDF("pair", axis, f"{axis}_{suffix}"), ["pair", axis])

    return [build_lookup(side, axis) for side, axis in enumerate("xy")]


def _spearman(pairs_df: DataFrame) -> DataFrame:
    """Rank each axis's distinct values, centred on 0, then join the ranks back to the rows and correlate them."""
    lookups = build_axis_lookups(
        rank_axis_values(pairs_df),
        "rank",
        col("below") + (col("ties") - col("total")) / 2,
    )
    points = pairs_df.withColumn("weight", lit(1))
    if not all(lookup.is_small for lookup in lookups):
        # Salting cannot spread duplicate points across partitions, so pre-aggregate them before the shuffle join.
        points = checkpoint(
            pairs_df.groupBy("pair", "x", "y").agg(count("*").alias("weight"))
        )
    for lookup in lookups:
        points = lookup.join(points, spread_by=["x", "y"])
    x = col("x_rank")
    y = col("y_rank")
    weight = col("weight")
    denominator = sqrt(F.sum(weight * x * x) * F.sum(weight * y * y))
    return points.groupBy("pair").agg(
        try_divide(F.sum(weight * x * y), denominator).alias("spearman")
    )
