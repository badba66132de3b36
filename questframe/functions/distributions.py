"""Probability distribution functions that Spark SQL does not provide."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import least, ln, pandas_udf, signum, sqrt, when

from questframe.functions.numeric import evaluate_polynomial

# Acklam's rational approximation of the normal quantile (relative error about 1e-9), highest power first.
_CENTRAL_NUMERATOR = (
    -39.69683028665376,
    220.9460984245205,
    -275.9285104469687,
    138.3577518672690,
    -30.66479806614716,
    2.506628277459239,
)
_CENTRAL_DENOMINATOR = (
    -54.47609879822406,
    161.5858368580409,
    -155.6989798598866,
    66.80131188771972,
    -13.28068155288572,
    1.0,
)
_TAIL_NUMERATOR = (
    -0.007784894002430293,
    -0.3223964580411365,
    -2.400758277161838,
    -2.549732539343734,
    4.374664141464968,
    2.938163982698783,
)
_TAIL_DENOMINATOR = (
    0.007784695709041462,
    0.3224671290700398,
    2.445134137142996,
    3.754408661907416,
    1.0,
)
_TAIL_PROBABILITY = 0.02425

# Above this many degrees of freedom, a corrected normal approximation is more accurate than the continued fraction.
_NORMAL_APPROX_DF = 1e6


def normal_quantile(probability: Column) -> Column:
    """Return the standard normal quantile as a native expression, cheap enough to evaluate on every row."""
    offset = probability - 0.5
    central = (
        offset
        * evaluate_polynomial(offset * offset, _CENTRAL_NUMERATOR)
        / evaluate_polynomial(offset * offset, _CENTRAL_DENOMINATOR)
    )
    tail_probability = least(probability, 1 - probability)
    q = sqrt(-2 * ln(tail_probability))
    tail = (
        -signum(offset)
        * evaluate_polynomial(q, _TAIL_NUMERATOR)
        / evaluate_polynomial(q, _TAIL_DENOMINATOR)
    )
    return when(tail_probability < _TAIL_PROBABILITY, tail).otherwise(central)


def normal_upper_tail(z: Column) -> Column:
    """Return the probability that a standard normal variable exceeds ``z``. Intended for aggregated rows."""

    @pandas_udf("double")
    def upper_tail(z_scores: pd.Series) -> pd.Series:
        return (z_scores / math.sqrt(2)).map(math.erfc) / 2

    return upper_tail(z.cast("double"))


def student_t_p_value(t: Column, degrees_of_freedom: Column) -> Column:
    """Return the two-sided p-value of ``t`` under Student's t-distribution. Intended for aggregated rows."""

    @pandas_udf("double")
    def two_sided_p_value(t_values: pd.Series, degrees: pd.Series) -> pd.Series:
        return pd.Series(
            list(map(_student_t_p_value, t_values, degrees)), dtype=np.float64
        )

    return two_sided_p_value(t.cast("double"), degrees_of_freedom.cast("double"))


def _student_t_p_value(t: float, degrees: float) -> float:
    if math.isnan(t) or not degrees > 0:
        return math.nan
    if degrees > _NORMAL_APPROX_DF:
        z = abs(t) * (1 - 1 / (4 * degrees)) / math.sqrt(1 + t * t / (2 * degrees))
        return math.erfc(z / math.sqrt(2))
    return _incomplete_beta(degrees / (degrees + t * t), degrees / 2, 0.5)


def _incomplete_beta(x: float, a: float, b: float, num_terms: int = 300) -> float:
    """Compute the regularised incomplete beta function by backward evaluation of its continued fraction."""
    if not 0 < x < 1:
        return float(x >= 1)
    use_symmetry = x > (a + 1) / (a + b + 2)
    if use_symmetry:
        x, a, b = 1 - x, b, a
    fraction = 1.0
    for m in range(num_terms, -1, -1):
        fraction = (
            1 - (a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1)) / fraction
        )
        if m:
            fraction = 1 + m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)) / fraction
    log_prefactor = (
        math.lgamma(a + b)
        - math.lgamma(a)
        - math.lgamma(b)
        + a * math.log(x)
        + b * math.log1p(-x)
    )
    result = math.exp(log_prefactor) / (a * fraction)
    return 1 - result if use_symmetry else result
