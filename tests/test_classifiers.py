import numpy as np
import pytest
from questframe.models.logistic import fit_logistic, with_probability
from tests.helpers import to_sorted_pandas, create_df_from_columns, collect_tuples


def held_out(result, label="lapsed"):
    pdf = to_sorted_pandas(result)
    for _, group in pdf.groupby(label):
        assert abs((group["split"] == "test").sum() - len(group) / 4) < 1
    return pdf[pdf["split"] == "test"]


def reference_auc(pdf):
    negatives, positives = (
        scores.to_numpy() for _, scores in pdf.groupby("lapsed")["probability"]
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def test_logistic_regression_requires_both_classes(spark):
    df = create_df_from_columns(
        spark, id=[1, 2, 3], x=[1.0, 2.0, 3.0], flag=[0, None, 2]
    )
    scored = with_probability(df, fit_logistic(df, "id", ["x"], "flag"))
    assert [row[-2:] for row in collect_tuples(scored)] == [(None, None)] * 3


def test_logistic_regression_converges_on_separable_classes(spark):
    df = create_df_from_columns(
        spark,
        id=[1, 2, 3],
        x=[1e6, 1e6 + 1e3, 1e6 + 2e3],
        flat=[0.1] * 3,
        flag=[0, 1, 1],
    )
    model = fit_logistic(df, "id", ["x", "flat"], "flag")
    scored = to_sorted_pandas(with_probability(df, model))
    residuals = scored["flag"] - scored["probability"]
    assert (residuals.sum(), residuals @ (scored["x"] - 1e6)) == pytest.approx(
        (0, model.coefficients["x"]), abs=1e-9
    )
