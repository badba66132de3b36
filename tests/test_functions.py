import math
from datetime import date
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from questframe.functions import distributions, numeric
from tests.helpers import create_df_from_columns, collect_tuples


def evaluate(spark, function, inputs):
    df = create_df_from_columns(
        spark, index=list(range(len(inputs))), value=list(inputs)
    )
    return [
        result
        for _, result in collect_tuples(df.select("index", function(col("value"))))
    ]


def test_pair_count_is_exact_beyond_64_bits(spark):
    assert evaluate(spark, numeric.pair_count, [0, 1, 5, 10**12]) == [
        0,
        0,
        10,
        math.comb(10**12, 2),
    ]


def test_normal_quantile(spark):
    probabilities = [1e-12, 1e-4, 0.024, 0.025, 0.3, 0.5, 0.9, 0.976, 1 - 1e-9]
    expected = list(map(NormalDist().inv_cdf, probabilities))
    np.testing.assert_allclose(
        evaluate(spark, distributions.normal_quantile, probabilities),
        expected,
        rtol=2e-9,
    )


@pytest.mark.parametrize("degrees", [1, 2, 7, 300, 90_000, 999_999, 5e9])
def test_student_t_p_value_matches_numerical_integration(spark, degrees):
    def reference_p_value(t):
        x = np.linspace(0, abs(t), 200_001)
        log_ratio = math.lgamma((degrees + 1) / 2) - math.lgamma(degrees / 2)
        log_scale = log_ratio if degrees < 1e6 else math.log(degrees / 2) / 2
        density = np.exp(
            log_scale - (degrees + 1) / 2 * np.log1p(x * x / degrees)
        ) / math.sqrt(degrees * math.pi)
        return 1 - 2 * np.trapezoid(density, x)

    t_values = [0.0, 0.01, -1.0, 1.7, 1.75, 2.5, -4.0]
    *actual, null_result = evaluate(
        spark,
        lambda t: distributions.student_t_p_value(t, lit(degrees)),
        [*t_values, None],
    )
    np.testing.assert_allclose(
        actual, list(map(reference_p_value, t_values)), atol=1e-8
    )
    assert null_result is None
