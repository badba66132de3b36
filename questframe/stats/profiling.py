"""Data profiling: duplicates, missing values and summary statistics for numeric columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
    xxhash64,
)

from questframe.functions.columns import column
from questframe.functions.numeric import finite_or_null
from questframe.operators.cleaning import any_missing, is_missing
from questframe.operators.ordering import top_n_rows
from questframe.operators.quantiles import QUARTILES, exact_quantiles
from questframe.operators.reshaping import (
    add_missing_features,
    unpivot_finite_values,
    unpivot_values,
)


def duplicate_report(df: DataFrame) -> DataFrame:
    """Return a single row with the row count, column count and number of duplicates, excluding first occurrences."""
    occurrences_df = df.groupBy(*map(column, df.columns)).agg(
        count("*").alias("_copies")
    )
    row_count = coalesce(F.sum("_copies"), lit(0))
    return occurrences_df.agg(
        row_count.alias("row_count"),
        lit(len(df.columns)).alias("column_count"),
        (row_count - count("*")).alias("duplicate_rows"),
    )


def missing_report(df: DataFrame) -> DataFrame:
    """Return one row per column with its null or NaN count, plus the table's total and incomplete row counts."""
    missing_counts = [
        struct(
            lit(name).alias("column_name"),
            count_if(is_missing(df, name)).alias("missing_count"),
        )
        for name in df.columns
    ]
    totals_df = df.agg(
        array(*missing_counts).alias("columns"),
        count("*").alias("row_count"),
        count_if(any_missing(df)).alias("rows_with_missing"),
    )
    return totals_df.select(inline("columns"), "row_count", "rows_with_missing")


def find_incomplete_rows(
    df: DataFrame, id_column: str, num_examples: int = 5
) -> DataFrame:
    """Return the rows with missing values, listing the affected columns in ``missing_columns``.

    ``example_for`` lists the columns for which the row is among the ``num_examples`` lowest IDs with a missing value.
    """
    missing_columns = array_compact(
        array(*[when(is_missing(df, name), lit(name)) for name in df.columns])
    )
    incomplete_df = df.filter(any_missing(df)).withColumn(
        "missing_columns", missing_columns
    )
    missing_cells_df = incomplete_df.select(
        id_column, explode("missing_columns").alias("_name")
    )
    cutoffs_df = (
        top_n_rows(missing_cells_df, [id_column], num_examples, keys=["_name"])
        .groupBy("_name")
        .agg(F.max(id_column))
    )
    cutoffs = dict(cutoffs_df.collect())
    example_exprs = [
        when(
            is_missing(df, name) & (column(id_column) <= lit(cutoffs.get(name))),
            lit(name),
        )
        for name in df.columns
    ]
    return incomplete_df.withColumn("example_for", array_compact(array(*example_exprs)))


def describe_groups(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max, exact quartiles and skewness per group.

    Only finite values are used, and groups without any are omitted. Returns the bias-corrected sample skewness,
    whereas Spark's built-in function returns the population skewness.
    """
    finite_df = df.select(
        struct(*keys).alias("group"),
        finite_or_null(column(value_column)).alias("value"),
    ).dropna(subset="value")
    n = count("value").cast("double")
    is_constant = F.min("value") == F.max("value")
    skewness = F.skewness("value") * sqrt(n * (n - 1)) / (n - 2)
    moments_df = finite_df.groupBy("group").agg(
        count("value").alias("n"),
        avg("value").alias("mean"),
        when(n >= 2, when(is_constant, 0.0).otherwise(stddev_samp("value"))).alias(
            "std"
        ),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        when(n >= 3, when(is_constant, 0.0).otherwise(skewness)).alias("skewness"),
    )
    stats_df = moments_df.join(
        exact_quantiles(finite_df, ["group"], "value", QUARTILES), "group"
    )
    return stats_df.select(
        "group.*", "n", "mean", "std", "min_value", *QUARTILES, "max_value", "skewness"
    )


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the :func:`describe_groups` statistics with one row per column, identified by ``feature``."""
    return add_missing_features(
        describe_groups(unpivot_finite_values(df, columns), ["feature"], "value"),
        columns,
    )


def approximate_profile(
    df: DataFrame, keys: Sequence[str], value_column: str, accuracy: int = 1000
) -> DataFrame:
    """Compute the exact count, min and max and the approximate quartiles and distinct count per group.

    Only finite values are used, and groups without any are omitted. Runs in one pass with mergeable sketches,
    for cases where ranking all values is too expensive. A quartile's rank error is at most ``n / accuracy``,
    and the distinct count error is typically under 2%.
    """
    finite_df = df.select(
        *keys, finite_or_null(column(value_column)).alias("value")
    ).dropna(subset="value")
    quartiles = percentile_approx("value", list(QUARTILES.values()), accuracy)
    return finite_df.groupBy(*keys).agg(
        count("*").alias("n"),
        F.min("value").alias("min_value"),
        *[quartiles[index].alias(name) for index, name in enumerate(QUARTILES)],
        F.max("value").alias("max_value"),
        hll_sketch_estimate(hll_sketch_agg(xxhash64("value"))).alias("distinct_values"),
    )


def summarise_by_axis(
    df: DataFrame, axis_column: str, columns: Sequence[str]
) -> DataFrame:
    """Compute the count, min and max of each column's finite values, grouped by ``axis_column``."""
    unpivoted_df = unpivot_values(
        df.filter(~is_missing(df, axis_column)), columns, keep=[axis_column]
    )
    return unpivoted_df.groupBy(axis_column, "feature").agg(
        count("value").alias("n"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def segment_means(
    df: DataFrame,
    segment_column: str,
    columns: Sequence[str],
    weight: Column | None = None,
) -> DataFrame:
    """Compute each segment's ``size`` and the ``mean_<column>`` of its finite values, weighting rows by ``weight``."""
    weight = lit(1) if weight is None else weight

    def weighted_mean(value: Column) -> Column:
        return try_divide(F.sum(value * weight), F.sum(when(value.isNotNull(), weight)))

    mean_exprs = [
        weighted_mean(finite_or_null(column(name))).alias(f"mean_{name}")
        for name in columns
    ]
    return df.groupBy(segment_column).agg(F.sum(weight).alias("size"), *mean_exprs)
