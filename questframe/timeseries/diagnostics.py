"""Diagnostics for monthly time series: autocorrelation, seasonal decomposition and unit root tests."""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    explode,
    first,
    floor,
    lead,
    least,
    lit,
    month,
    pandas_udf,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
)

from questframe.functions.distributions import normal_upper_tail
from questframe.functions.numeric import evaluate_polynomial
from questframe.timeseries.monthly import collect_series_arrays, varies

MIN_MONTHS = 24

# MacKinnon (1994), for a regression with a constant: the normal quantile of the p-value as a polynomial in the
# test statistic, highest power first. _ADF_SMALL_P applies up to the threshold; outside the range, p is 0 or 1.
_ADF_SMALL_P = (0.038269, 1.4412, 2.1659)
_ADF_LARGE_P = (-0.010368, -0.12745, 0.93202, 1.7339)
_ADF_SMALL_P_THRESHOLD = -1.61
_ADF_STATISTIC_RANGE = (-18.83, 2.74)
# MacKinnon (2010): critical values as polynomials in 1 / nobs, highest power first.
_ADF_CRITICAL_VALUES = {
    "critical_1": (-79.433, -16.786, -6.5393, -3.43035),
    "critical_5": (-40.040, -4.234, -2.8903, -2.86154),
    "critical_10": (-2.809, -1.5384, -2.56677),
}


def autocorrelation(
    series_df: DataFrame, keys: Sequence[str], max_lag: int = 100
) -> DataFrame:
    """Compute ``acf`` at each ``lag`` from 0, centred on the full series mean. Constant series are omitted."""
    arrays_df = collect_series_arrays(series_df, keys).where(varies("values"))
    mean = aggregate("values", lit(0.0), lambda acc, x: acc + x) / col("n")
    last_index = col("n") - 1
    lag = col("lag")
    month_index = col("month")

    def deviation(index: Column) -> Column:
        return col("values")[index] - col("mean")

    # The products are generated and summed in one compiled loop, so they are never materialised or shuffled.
    product_sums_df = (
        arrays_df.withColumn("mean", mean)
        .withColumn("lag", explode(sequence(lit(0), least(last_index, lit(max_lag)))))
        .withColumn("month", explode(sequence(lag, last_index)))
        .groupBy(*keys, "lag", "n")
        .agg(F.sum(deviation(month_index) * deviation(month_index - lag)).alias("acf"))
    )
    return product_sums_df.withColumn(
        "acf", col("acf") / first("acf").over(Window.partitionBy(*keys).orderBy("lag"))
    )


def partial_autocorrelation(
    series_df: DataFrame, keys: Sequence[str], max_lag: int = 50
) -> DataFrame:
    """Compute the Yule-Walker ``pacf`` at each ``lag`` from 1 to ``max_lag``, staying below half the series length."""

    @pandas_udf("array<double>")
    def pacf_udf(acf_arrays: pd.Series) -> pd.Series:
        return acf_arrays.map(_durbin_levinson)

    acf_df = autocorrelation(series_df, keys, max_lag).where(
        col("lag") < floor(col("n") / 2)
    )
    arrays_df = acf_df.groupBy(*keys, "n").agg(
        sort_array(collect_list(struct("lag", "acf")))["acf"].alias("acf")
    )
    pacf_df = arrays_df.select(
        *keys, "n", posexplode(pacf_udf("acf")).alias("index", "pacf")
    )
    return pacf_df.select(*keys, (col("index") + 1).alias("lag"), "n", "pacf")


def seasonal_decompose(series_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Decompose ``observed`` into ``trend * seasonal * residual``, with a centred 12-month moving average as the trend.

    Series that are shorter than two years or contain a non-positive value are omitted.
    """
    series_window = Window.partitionBy(*keys)
    time_window = series_window.orderBy("month_end")
    observed = col("observed")
    trend = col("trend")
    endpoint_mean = (
        F.lag(observed, 6).over(time_window) + lead(observed, 6).over(time_window)
    ) / 2
    moving_average = (
        F.sum(observed).over(time_window.rowsBetween(-5, 5)) + endpoint_mean
    ) / 12
    is_first_year = row_number().over(time_window) <= 12
    seasonal = col("ratio") / avg(when(col("first_year"), col("ratio"))).over(
        series_window
    )
    return (
        series_df.withColumnRenamed("value", "observed")
        .withColumn(
            "usable",
            (count("*").over(series_window) >= MIN_MONTHS)
            & (F.min(observed).over(series_window) > 0),
        )
        .where("usable")
        .withColumns({"trend": moving_average, "first_year": is_first_year})
        .withColumn(
            "ratio",
            avg(observed / trend).over(Window.partitionBy(*keys, month("month_end"))),
        )
        .select(*keys, "month_end", "observed", "trend", seasonal.alias("seasonal"))
        .withColumn("residual", observed / (trend * col("seasonal")))
    )


def adf_test(series_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run the augmented Dickey-Fuller test with a constant, selecting the number of lagged differences by AIC.

    A small ``p_value`` is evidence against a unit root. Series that are constant or shorter than two years are omitted.
    """

    @pandas_udf("used_lag int, nobs int, statistic double")
    def adf_udf(values: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(_dickey_fuller, values), columns=["used_lag", "nobs", "statistic"]
        )

    eligible_df = collect_series_arrays(series_df, keys).where(
        (col("n") >= MIN_MONTHS) & varies("values")
    )
    results_df = eligible_df.select(*keys, adf_udf("values").alias("test")).select(
        *keys, "test.*"
    )
    t = col("statistic")
    quantile = when(
        t <= _ADF_SMALL_P_THRESHOLD, evaluate_polynomial(t, _ADF_SMALL_P)
    ).otherwise(evaluate_polynomial(t, _ADF_LARGE_P))
    p_value = (
        when(t < _ADF_STATISTIC_RANGE[0], 0.0)
        .when(t > _ADF_STATISTIC_RANGE[1], 1.0)
        .otherwise(normal_upper_tail(-quantile))
    )
    critical_values = {
        name: evaluate_polynomial(1 / col("nobs"), coefficients)
        for name, coefficients in _ADF_CRITICAL_VALUES.items()
    }
    return results_df.withColumns({"p_value": p_value, **critical_values})


def _durbin_levinson(acf: np.ndarray) -> np.ndarray:
    """Compute the PACF (the last Yule-Walker coefficient of each order) with the Durbin-Levinson recursion."""
    coefficients = np.empty(0)
    error_variance = 1.0
    pacf = np.empty(len(acf) - 1)
    for order in range(1, len(acf)):
        reflection_coef = (
            acf[order] - coefficients @ acf[order - 1 : 0 : -1]
        ) / error_variance
        coefficients = np.append(
            coefficients - reflection_coef * coefficients[::-1], reflection_coef
        )
        error_variance *= 1 - reflection_coef * reflection_coef
        pacf[order - 1] = reflection_coef
    return pacf


def _dickey_fuller(values: np.ndarray) -> tuple[int, int, float]:
    levels = (values - values.mean()) / values.std()
    diffs = np.diff(levels)
    noise_floor = 1e-20 * (diffs @ diffs)

    def fit_ols(
        lags: int, start_index: int
    ) -> tuple[np.ndarray, np.ndarray, float, int]:
        windows = sliding_window_view(diffs, lags + 1)[start_index - lags :]
        design = np.column_stack(
            [levels[start_index:-1], np.ones(len(windows)), windows[:, :-1]]
        )
        coefficients, _, rank, _ = np.linalg.lstsq(design, windows[:, -1], rcond=1e-10)
        return (
            design,
            coefficients,
            max(np.square(windows[:, -1] - design @ coefficients).sum(), noise_floor),
            rank,
        )

    max_lag = min(math.ceil(12 * (len(values) / 100) ** 0.25), len(values) // 2 - 2)
    best_lag = min(
        range(max_lag + 1),
        key=lambda lags: (len(diffs) - max_lag) * math.log(fit_ols(lags, max_lag)[2])
        + 2 * lags,
    )
    design, coefficients, squared_error, rank = fit_ols(best_lag, best_lag)
    if rank < design.shape[1] or squared_error == noise_floor:
        return best_lag, len(design), math.nan
    standard_error = math.sqrt(squared_error / (len(design) - rank)) * np.linalg.norm(
        np.linalg.pinv(design)[0]
    )
    return best_lag, len(design), coefficients[0] / standard_error
