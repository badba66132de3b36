"""Least-squares, ridge and lasso regression, with cross-validation and a grid search over the penalty.

All three depend on the data only through its moments. A single pass computes the moments of each fold, and every
fit and validation score is derived from them: searching seven penalties for two models on five folds scans the
data once instead of seventy times.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from questframe.functions.columns import column
from questframe.functions.numeric import sum_columns
from questframe.operators.reshaping import create_literal_table
from questframe.operators.splitting import assign_folds
from questframe.stats.moments import Moments, compute_grouped_moments, compute_moments

RegressionKind = Literal["linear", "ridge", "lasso"]

ALPHAS = (0.001, 0.01, 0.1, 1.0, 10.0, 100.0, 1000.0)
_INTERCEPT = "intercept"
_MAX_SWEEPS = 100_000


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model with an intercept and one coefficient per feature."""

    intercept: float
    coefficients: dict[str, float]

    def predict(self) -> Column:
        """Return a column expression that computes the prediction from the feature columns."""
        return sum_columns(
            [
                lit(self.intercept),
                *[column(name) * weight for name, weight in self.coefficients.items()],
            ]
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the model as a DataFrame of ``(term, coefficient)`` rows."""
        terms = [(_INTERCEPT, self.intercept), *self.coefficients.items()]
        return create_literal_table(spark, terms, "term string, coefficient double")

    @classmethod
    def from_table(cls, terms: DataFrame) -> Self:
        """Load a model from the output of :meth:`to_table`."""
        coefficients = dict(terms.select("term", "coefficient").collect())
        return cls(coefficients.pop(_INTERCEPT), coefficients)


@dataclass(frozen=True)
class Regression:
    """Sufficient statistics for a regression: the moments of each fold, with the target as the last column."""

    features: Sequence[str]
    folds: Sequence[Moments]

    @classmethod
    def of(cls, df: DataFrame, features: Sequence[str], target: str) -> Self:
        """Compute the moments of all rows as a single fold. Features and target must be finite."""
        return cls(features, [compute_moments(df, [*features, target])])

    @classmethod
    def in_folds(
        cls,
        df: DataFrame,
        id_column: str,
        features: Sequence[str],
        target: str,
        num_folds: int = 5,
    ) -> Self:
        """Split rows into consecutive folds by id and compute their moments. Features and target must be finite."""
        moments_by_fold = compute_grouped_moments(
            assign_folds(df, id_column, num_folds), [*features, target], col("fold")
        )
        return cls(
            features,
            [
                moments_by_fold.get(fold, Moments.empty(len(features) + 1))
                for fold in range(num_folds)
            ],
        )

    def rows(self, without_fold: int | None = None) -> Moments:
        """Return the combined moments of all folds, excluding ``without_fold`` if given."""
        included_moments = (
            moments for fold, moments in enumerate(self.folds) if fold != without_fold
        )
        return sum(included_moments, Moments.empty(len(self.features) + 1))

    def fit(
        self,
        kind: RegressionKind = "linear",
        alpha: float = 1.0,
        without_fold: int | None = None,
    ) -> LinearModel:
        """Fit on unscaled features; the intercept is never penalised.

        Ridge minimises ``RSS + alpha * sum(w^2)``, and lasso ``RSS / (2n) + alpha * sum(|w|)``.
        """
        moments = self.rows(without_fold)
        non_constant = np.flatnonzero(moments.varies[:-1])
        gram = moments.scatter[np.ix_(non_constant, non_constant)]
        xty = moments.scatter[non_constant, -1]
        weights = np.zeros(len(self.features))
        if kind == "lasso":
            weights[non_constant] = _solve_lasso(gram, xty, alpha * moments.n)
        else:
            weights[non_constant] = _solve_least_squares(
                gram + np.eye(len(non_constant)) * {"linear": 0, "ridge": alpha}[kind],
                xty,
            )
        return LinearModel(
            float(moments.mean[-1] - weights @ moments.mean[:-1]),
            dict(zip(self.features, weights.tolist())),
        )

    def r2(self, model: LinearModel, fold: int | None = None) -> float | None:
        """Return the model's R-squared on all rows or on one fold, or None if the target is constant on those rows."""
        moments = self.rows() if fold is None else self.folds[fold]
        if not moments.varies[-1]:
            return None
        residual_coefs = np.array(
            [*(-model.coefficients[name] for name in self.features), 1]
        )
        rss = (
            residual_coefs @ moments.scatter @ residual_coefs
            + moments.n * (residual_coefs @ moments.mean - model.intercept) ** 2
        )
        return float(1 - rss / moments.scatter[-1, -1])

    def cross_validate(
        self, kind: RegressionKind, alpha: float = 1.0
    ) -> list[float | None]:
        """Return the R-squared on each held-out fold for a model fitted on the remaining folds."""
        return [
            self.r2(self.fit(kind, alpha, without_fold=fold), fold)
            for fold in range(len(self.folds))
        ]

    def search_alpha(
        self, kind: RegressionKind, alphas: Sequence[float] = ALPHAS
    ) -> tuple[dict[float, float | None], float]:
        """Return the mean cross-validation score of each alpha, and the best alpha. Ties go to the smallest."""
        mean_scores = {
            alpha: summarise_scores(self.cross_validate(kind, alpha))[0]
            for alpha in alphas
        }
        return mean_scores, max(
            sorted(alphas),
            key=lambda alpha: (
                -np.inf if mean_scores[alpha] is None else mean_scores[alpha]
            ),
        )


def summarise_scores(
    scores: Sequence[float | None],
) -> tuple[float | None, float | None]:
    """Return the mean and population standard deviation of the scores, ignoring None values."""
    valid_scores = [score for score in scores if score is not None]
    return (
        (float(np.mean(valid_scores)), float(np.std(valid_scores)))
        if valid_scores
        else (None, None)
    )


def _solve_least_squares(gram: np.ndarray, xty: np.ndarray) -> np.ndarray:
    """Solve the normal equations on standardised features, so that collinearity detection is scale-invariant."""
    scale = np.sqrt(gram.diagonal())
    return (
        np.linalg.lstsq(gram / np.outer(scale, scale), xty / scale, rcond=1e-12)[0]
        / scale
    )


def _solve_lasso(gram: np.ndarray, xty: np.ndarray, threshold: float) -> np.ndarray:
    """Solve the lasso by cyclic coordinate descent with covariance updates (Friedman, Hastie and Tibshirani, 2010)."""
    weights = np.zeros(len(xty))
    for _ in range(_MAX_SWEEPS):
        previous_weights = weights.copy()
        for index, row in enumerate(gram):
            residual_corr = xty[index] - row @ weights + row[index] * weights[index]
            weights[index] = (
                math.copysign(max(abs(residual_corr) - threshold, 0), residual_corr)
                / row[index]
            )
        if (
            np.abs(weights - previous_weights) <= 1e-11 * np.abs(weights) + 1e-14
        ).all():
            break
    return weights
