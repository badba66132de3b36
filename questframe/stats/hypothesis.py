"""Hypothesis tests and sample sizes. Each group is aggregated to a few sums, from which p-values are derived."""

import math
from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    avg,
    col,
    count,
    covar_pop,
    exp,
    greatest,
    least,
    lit,
    ln,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from questframe.functions.columns import column
from questframe.functions.distributions import (
    normal_quantile,
    normal_upper_tail,
    student_t_p_value,
)
from questframe.functions.numeric import finite_or_null, evaluate_polynomial
from questframe.operators.quantiles import rank_values
from questframe.operators.reshaping import (
    add_missing_features,
    repeat_rows,
    unpivot_finite_values,
)

MIN_P_VALUE = 1e-9

# Polynomial coefficients from Royston (1992), highest degree first. Corrections to the two outermost weights, in 1 / sqrt(n).
_LAST_WEIGHT_COEFFS = (-2.706056, 4.434685, -2.071190, -0.147981, 0.221157, 0.0)
_SECOND_LAST_WEIGHT_COEFFS = (-3.582633, 5.682633, -1.752461, -0.293762, 0.042981, 0.0)
# Normalising transform of W: polynomials in n for 4 to 11 values, and in ln(n) for larger samples.
_SMALL_N_GAMMA_COEFFS = (0.459, -2.273)
_SMALL_N_MEAN_COEFFS = (-0.0006714, 0.025054, -0.39978, 0.544)
_SMALL_N_LOG_STD_COEFFS = (-0.0020322, 0.062767, -0.77857, 1.3822)
_LARGE_N_MEAN_COEFFS = (0.0038915, -0.083751, -0.31082, -1.5861)
_LARGE_N_LOG_STD_COEFFS = (0.0030302, -0.082676, -0.4803)
_VALID_SAMPLE_SIZE_RANGE = (3, 5000)


def two_sample_tests(
    df: DataFrame,
    keys: Sequence[str],
    first_column: str,
    second_column: str,
    alpha: float = 0.05,
) -> DataFrame:
    """Test whether two columns differ in mean per group, using a two-sided pooled-variance t-test and z-test.

    The columns' finite values are treated as independent samples. Results are null if either sample is empty
    or both are constant.
    """

    def sum_squared_deviations(sample: Column) -> Column:
        return when(F.min(sample) == F.max(sample), 0.0).otherwise(
            var_pop(sample) * count(sample)
        )

    a = finite_or_null(column(first_column))
    b = finite_or_null(column(second_column))
    pooled_variance = try_divide(
        sum_squared_deviations(a) + sum_squared_deviations(b), count(a) + count(b) - 2
    )
    standard_error = sqrt(
        try_divide(pooled_variance, count(a)) + try_divide(pooled_variance, count(b))
    )
    stats_df = df.groupBy(*keys).agg(
        count(a).alias("n_first"),
        count(b).alias("n_second"),
        try_divide(avg(a) - avg(b), standard_error).alias("statistic"),
    )
    statistic = col("statistic")
    degrees_of_freedom = col("n_first") + col("n_second") - 2
    p_values = {
        "p_t": student_t_p_value(statistic, degrees_of_freedom),
        "p_z": 2 * normal_upper_tail(F.abs(statistic)),
    }
    return (
        stats_df.withColumns(p_values)
        .withColumns(
            {
                name: when(col(name) < MIN_P_VALUE, 0.0).otherwise(col(name))
                for name in p_values
            }
        )
        .withColumns({"reject_t": col("p_t") < alpha, "reject_z": col("p_z") < alpha})
    )


def required_sample_sizes(
    df: DataFrame,
    keys: Sequence[str],
    flag_column: str,
    lift: float = 0.01,
    alpha: float = 0.05,
    power: float = 0.8,
    ratio: float = 1 / 3,
) -> DataFrame:
    """Compute each group's rate of a 0/1 ``flag_column`` and the sample size needed to detect an absolute ``lift``.

    ``sample_size`` is for the first arm of a two-sided test on Cohen's h; the second arm is ``ratio`` times as large.
    """
    rates = (
        df.filter(column(flag_column).isin(0, 1))
        .groupBy(*keys)
        .agg(count("*").alias("n"), avg(column(flag_column)).alias("baseline_rate"))
    )
    baseline_rate = col("baseline_rate")
    target_rate = col("baseline_rate") + lift
    effect_size = when(
        target_rate.between(0, 1),
        2 * asin(sqrt(baseline_rate)) - 2 * asin(sqrt(target_rate)),
    )
    z_sum = NormalDist().inv_cdf(1 - alpha / 2) + NormalDist().inv_cdf(power)
    sample_size = (1 + 1 / ratio) * F.pow(try_divide(lit(z_sum), effect_size), 2)
    return rates.withColumns({"effect_size": effect_size, "sample_size": sample_size})


def shapiro_wilk_by_group(
    df: DataFrame, keys: Sequence[str], value_column: str, alpha: float = 0.05
) -> DataFrame:
    """Run the Shapiro-Wilk normality test on all finite values in each group, following Royston (1992).

    The p-value approximation was fitted for 3 to 5,000 values; ``p_reliable`` flags groups in that range. With
    fewer values, or with all values equal, there is no test result.
    """
    sums = _order_statistic_sums(
        df.select(*keys, finite_or_null(column(value_column)).alias("value")), keys
    )
    results = _with_w_statistic(sums).withColumn(
        "p_value", shapiro_wilk_p_value(col("w"), col("n"))
    )
    return results.select(
        *keys,
        "n",
        "w",
        "p_value",
        col("n").between(*_VALID_SAMPLE_SIZE_RANGE).alias("p_reliable"),
        (col("p_value") > alpha).alias("looks_gaussian"),
    )


def shapiro_wilk(
    df: DataFrame, columns: Sequence[str], alpha: float = 0.05
) -> DataFrame:
    """Run :func:`shapiro_wilk_by_group` on each column, returning one row per column with its name in ``feature``."""
    results = shapiro_wilk_by_group(
        unpivot_finite_values(df, columns), ["feature"], "value", alpha
    )
    return add_missing_features(results, columns).fillna({"p_reliable": False})


def shapiro_wilk_p_value(
    w: Column, sample_size: Column, effective_size: int | None = None
) -> Column:
    """Return Royston's p-value for the statistic ``w`` and the given ``sample_size``.

    The polynomials reverse direction at millions of values and then accept almost any sample as normal. Since 1 - W
    shrinks like 1 / n, callers can pass ``effective_size`` to evaluate an equivalent sample of that size instead.
    """
    n = (sample_size if effective_size is None else lit(effective_size)).cast("double")
    log_one_minus_w = ln((1 - w) * sample_size / n)
    gamma_margin = evaluate_polynomial(n, _SMALL_N_GAMMA_COEFFS) - log_one_minus_w
    z_small_n = (
        -ln(gamma_margin) - evaluate_polynomial(n, _SMALL_N_MEAN_COEFFS)
    ) / exp(evaluate_polynomial(n, _SMALL_N_LOG_STD_COEFFS))
    z_large_n = (
        log_one_minus_w - evaluate_polynomial(ln(n), _LARGE_N_MEAN_COEFFS)
    ) / exp(evaluate_polynomial(ln(n), _LARGE_N_LOG_STD_COEFFS))
    return (
        when(w == 1, 1.0)
        .when(
            (n == 3) & w.isNotNull(),
            greatest(6 / math.pi * asin(sqrt(w)) - 2, lit(0.0)),
        )
        .when((n <= 11) & (gamma_margin <= 0), 0.0)
        .otherwise(normal_upper_tail(when(n <= 11, z_small_n).otherwise(z_large_n)))
    )


def _order_statistic_sums(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate the order statistics and their normal scores into sums, plus the terms for the two outermost pairs."""
    ranked_df = repeat_rows(
        rank_values(values, keys, "value"), col("ties"), "tie"
    ).select(*keys, "value", "total", (col("below") + col("tie") + 1).alias("position"))
    value = col("value")
    position = col("position")
    n = col("total")
    score = col("score")
    scored_df = ranked_df.withColumn("share", (position - 0.375) / (n + 0.25))
    scored_df = scored_df.withColumn("score", normal_quantile(col("share")))

    def get_at_rank(rank: Column | int, expr: Column) -> Column:
        return F.max(when(position == rank, expr))

    return scored_df.groupBy(*keys).agg(
        count("*").alias("n"),
        (var_pop(value) * count("*")).alias("value_squares"),
        (covar_pop(score, value) * count("*")).alias("products"),
        F.sum(score * score).alias("score_squares"),
        (get_at_rank(n, value) - get_at_rank(1, value)).alias("outer_gap"),
        (get_at_rank(n - 1, value) - get_at_rank(2, value)).alias("inner_gap"),
        get_at_rank(n, score).alias("outer_score"),
        get_at_rank(n - 1, score).alias("inner_score"),
    )


def _with_w_statistic(sums: DataFrame) -> DataFrame:
    """Add the W statistic, correcting the outermost weights (two per tail when n >= 6) and rescaling the rest."""
    n, norm = col("n"), sqrt("score_squares")
    outer_score = col("outer_score")
    inner_score = when(n > 5, col("inner_score")).otherwise(0.0)
    outer_weight = outer_score / norm + evaluate_polynomial(
        1 / sqrt(n), _LAST_WEIGHT_COEFFS
    )
    inner_weight = when(
        n > 5,
        inner_score / norm
        + evaluate_polynomial(1 / sqrt(n), _SECOND_LAST_WEIGHT_COEFFS),
    ).otherwise(0.0)
    middle_squares = col("score_squares") - 2 * outer_score**2 - 2 * inner_score**2
    middle_products = (
        col("products")
        - outer_score * col("outer_gap")
        - inner_score * col("inner_gap")
    )
    middle_sum = middle_products * sqrt(
        try_divide(1 - 2 * outer_weight**2 - 2 * inner_weight**2, middle_squares)
    )
    weighted_sum = (
        outer_weight * col("outer_gap") + inner_weight * col("inner_gap") + middle_sum
    )
    numerator = when(n == 3, col("outer_gap") ** 2 / 2).otherwise(weighted_sum**2)
    is_testable = (n >= 3) & (col("outer_gap") > 0)
    return sums.withColumn(
        "w", when(is_testable, least(numerator / col("value_squares"), lit(1.0)))
    )
