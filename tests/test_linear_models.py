import itertools

import numpy as np
import pytest

from questframe.models.linear import LinearModel, Regression
from questframe.models.pca import PrincipalComponents
from questframe.plans import regression
from questframe.sources.accounts import MEASURES, load_accounts_with_finite_measures
from tests.helpers import to_sorted_pandas, create_df_from_columns, collect_tuples


@pytest.fixture(scope="module")
def examples(spark, tiny_tables):
    accounts = to_sorted_pandas(
        load_accounts_with_finite_measures(spark, tiny_tables, "hours_next"),
        "account_id",
    ).dropna()
    return accounts[list(MEASURES)].to_numpy(), accounts["hours_next"].to_numpy()


def reference_fit(x, y, model_type, alpha=1.0):
    """Return the intercept and weights. Lasso is solved by trying every sign pattern and minimising the objective."""
    x_centred = x - x.mean(axis=0)
    y_centred = y - y.mean()
    gram = x_centred.T @ x_centred
    xty = x_centred.T @ y_centred

    def solve_for_signs(signs):
        weights = np.zeros(len(signs))
        active = np.flatnonzero(signs)
        weights[active] = np.linalg.solve(
            gram[np.ix_(active, active)],
            (xty - alpha * len(y) * np.array(signs))[active],
        )
        return weights

    if model_type == "lasso":
        candidates = map(
            solve_for_signs, itertools.product([-1, 0, 1], repeat=x.shape[1])
        )
        weights = min(
            candidates,
            key=lambda w: (w @ gram @ w / 2 - w @ xty) / len(y)
            + alpha * np.abs(w).sum(),
        )
    else:
        weights = np.linalg.solve(
            gram + np.eye(x.shape[1]) * alpha * (model_type == "ridge"), xty
        )
    return y.mean() - x.mean(axis=0) @ weights, weights


def reference_scores(x, y, model_type, alpha=1.0):
    scores = []
    for fold in np.array_split(np.arange(len(y)), 5):
        intercept, weights = reference_fit(
            np.delete(x, fold, axis=0), np.delete(y, fold), model_type, alpha
        )
        scores.append(
            1 - np.mean((y[fold] - intercept - x[fold] @ weights) ** 2) / y[fold].var()
        )
    return scores


def test_linear_regression_and_saved_model_match_reference(
    spark, tiny_tables, examples, tmp_path
):
    x, y = examples
    intercept, weights = reference_fit(x, y, "linear")
    result = to_sorted_pandas(
        regression.linear_regression(spark, tiny_tables, str(tmp_path))
    ).set_index("term")
    np.testing.assert_allclose(
        result.loc[["intercept", *MEASURES], "coefficient"], [intercept, *weights]
    )
    np.testing.assert_allclose(result["r2"], np.corrcoef(x @ weights, y)[0, 1] ** 2)
    model = LinearModel.from_table(spark.read.parquet(f"{tmp_path}/linear_model"))
    test_df = create_df_from_columns(spark, **dict.fromkeys(MEASURES, [2]))
    assert collect_tuples(test_df.select(model.predict())) == [
        (pytest.approx(intercept + 2 * weights.sum()),)
    ]


def test_cross_validation_matches_refitting_each_fold(spark, tiny_tables, examples):
    for model_type, rows in to_sorted_pandas(
        regression.regression_cross_validate(spark, tiny_tables), "fold"
    ).groupby("model"):
        scores = reference_scores(*examples, model_type)
        np.testing.assert_allclose(rows["test_score"], scores)
        np.testing.assert_allclose(
            rows[["mean_score", "std_score"]], [[np.mean(scores), np.std(scores)]] * 5
        )


def test_alpha_search_flags_and_refits_best_alpha(
    spark, tiny_tables, examples, tmp_path
):
    result = to_sorted_pandas(
        regression.alpha_search(spark, tiny_tables, str(tmp_path))
    ).set_index("alpha")
    for model_type, rows in result.groupby("model"):
        assert rows.loc[100, "mean_score"] == pytest.approx(
            np.mean(reference_scores(*examples, model_type, 100))
        )
        best_alpha = rows["mean_score"].idxmax()
        assert rows.index[rows["is_best"]].tolist() == [best_alpha]
        model = LinearModel.from_table(
            spark.read.parquet(f"{tmp_path}/{model_type}_model")
        )
        np.testing.assert_allclose(
            [model.coefficients[name] for name in MEASURES],
            reference_fit(*examples, model_type, best_alpha)[1],
            atol=1e-8,
        )


def test_regression_handles_collinear_constant_and_large_offset_features(spark):
    x = np.arange(4.0)
    df = create_df_from_columns(
        spark, id=x, x=x + 1e9, twice=2 * x, flat=[0.1] * 4, y=3 * x + 1
    )
    estimator = Regression.in_folds(df, "id", ["x", "twice", "flat"], "y")
    assert estimator.r2(estimator.fit()) == pytest.approx(1)
    assert estimator.fit("lasso").coefficients["flat"] == 0
    assert estimator.cross_validate("ridge") == [None] * 5
    empty_estimator = Regression.of(df.limit(0), ["x"], "y")
    assert empty_estimator.r2(empty_estimator.fit()) is None


def test_zero_variance_components_have_no_loadings(spark):
    df = create_df_from_columns(
        spark, a=[1.0, 2.0, 4.0], b=[-1.0, -2.0, -4.0], c=[0.1] * 3
    )
    loadings = PrincipalComponents.fit(df, df.columns).loadings(spark).where("is_top")
    assert collect_tuples(loadings.select("component", "feature", "loading")) == [
        ("PC0", "a", pytest.approx(0.5**0.5))
    ]
