"""Resampling of irregular observations into gap-free monthly series.

Observations are averaged per month using map-side partial aggregation. Each series then has one row per calendar
month, regardless of its number of observations, so it is safe to sort in a window or collect into an array. The
other modules in this package take these series as a DataFrame of ``(*keys, month_end, value)``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    explode,
    last_day,
    lead,
    lit,
    months_between,
    sequence,
    sort_array,
    struct,
    when,
)

from questframe.functions.numeric import finite_or_null
from questframe.functions.temporal import utc_month_end
from questframe.session import compute_partition_count

# A series with a smaller range is treated as constant, to allow for rounding error.
MIN_VALUE_RANGE = 1e-9


def monthly_means(
    df: DataFrame, keys: Sequence[str], time_column: str, value_column: str
) -> DataFrame:
    """Aggregate by series and UTC month into the ``rows`` and ``finite_rows`` counts and the ``mean`` of finite values."""
    finite_value = finite_or_null(col(value_column))
    return df.groupBy(*keys, utc_month_end(col(time_column)).alias("month_end")).agg(
        count("*").alias("rows"),
        count(finite_value).alias("finite_rows"),
        avg(finite_value).alias("mean"),
    )


def fill_missing_months(
    means_df: DataFrame, keys: Sequence[str], extend: bool = True
) -> DataFrame:
    """Expand the output of :func:`monthly_means` to one row per month, starting at each series' first non-null mean.

    ``downsampled`` is the month's mean or null. ``interpolated`` fills gaps linearly by elapsed days. If
    ``extend`` is set, the last value is forward-filled to the series' last month with any row.
    """
    series_window = Window.partitionBy(*keys)
    current_point = col("known")
    next_point = col("following")
    month = current_point["month_end"]
    mean = current_point["mean"]
    observed_df = (
        means_df.repartition(compute_partition_count(means_df.sparkSession), *keys)
        .withColumn(
            "last_month",
            F.max("month_end").over(series_window) if extend else col("month_end"),
        )
        .filter(col("mean").isNotNull())
        .withColumn("known", struct("month_end", "mean"))
        .withColumn(
            "following", lead(current_point).over(series_window.orderBy("month_end"))
        )
    )
    gap_months = coalesce(
        months_between(next_point["month_end"], month) - 1,
        months_between("last_month", month),
    )
    step = col("step")
    filled_month = month_end_after(month, step)
    elapsed_fraction = datediff(filled_month, month) / datediff(
        next_point["month_end"], month
    )
    return observed_df.withColumn(
        "step", explode(sequence(lit(0), gap_months.cast("int")))
    ).select(
        *keys,
        filled_month.alias("month_end"),
        when(step == 0, mean).alias("downsampled"),
        coalesce(mean + (next_point["mean"] - mean) * elapsed_fraction, mean).alias(
            "interpolated"
        ),
    )


def monthly_series(
    df: DataFrame, keys: Sequence[str], time_column: str, value_column: str
) -> DataFrame:
    """Resample each series to monthly means between its first and last month with a value, interpolating gaps."""
    filled_df = fill_missing_months(
        monthly_means(df, keys, time_column, value_column), keys, extend=False
    )
    return filled_df.select(*keys, "month_end", col("interpolated").alias("value"))


def collect_series_arrays(series_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per series with its ``first_month``, length ``n`` and ``values`` in chronological order."""
    return series_df.groupBy(*keys).agg(
        F.min("month_end").alias("first_month"),
        count("*").cast("int").alias("n"),
        sort_array(collect_list(struct("month_end", "value")))["value"].alias("values"),
    )


def varies(values: Column | str) -> Column:
    """Return whether an array is non-constant, meaning its range is at least ``MIN_VALUE_RANGE``."""
    return array_max(values) - array_min(values) >= MIN_VALUE_RANGE


def month_end_after(month: Column | str, num_months: Column) -> Column:
    """Return the last day of the month that is ``num_months`` after ``month``."""
    return last_day(add_months(month, num_months.cast("int")))
