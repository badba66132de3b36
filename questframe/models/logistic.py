"""L2-regularised logistic regression for datasets with up to a few hundred features.

With so few features the full Hessian is cheap to aggregate, and Newton's method converges to the exact optimum
in about ten passes over the data. MLlib's gradient-only solver needs several times as many and stops short of it.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, exp, lit

from questframe.functions.columns import column
from questframe.models.linear import LinearModel
from questframe.models.metrics import DECISION_THRESHOLD
from questframe.models.training import cached_for_training, sum_arrays

_MAX_ITERATIONS = 100


def fit_logistic(
    df: DataFrame,
    id_column: str,
    features: Sequence[str],
    label_column: str,
    c: float = 1.0,
) -> LinearModel | None:
    """Fit the log-odds of ``label_column`` on the rows where it is 0 or 1. Return None unless both classes occur.

    The model minimises the summed log loss plus ``sum(w^2) / (2c)``. The ``features`` must be finite and are not scaled.
    """
    labelled_df = df.where(column(label_column).isin(0, 1)).select(
        *map(column, [id_column, *features, label_column])
    )
    with cached_for_training(labelled_df, id_column) as cached_df:
        train_df = cached_df.drop(id_column)
        *means, positive_rate = train_df.agg(
            *[avg(column(name)) for name in train_df.columns]
        ).first()
        if positive_rate in (None, 0, 1):
            return None
        feature_means = np.array(means)
        penalty = np.append(np.full(len(features), 1 / c), 0)
        weights, step, best_loss = (
            np.append(
                np.zeros(len(features)), np.log(positive_rate / (1 - positive_rate))
            ),
            0.0,
            np.inf,
        )
        for _ in range(_MAX_ITERATIONS):
            loss, gradient, hessian = _compute_loss_and_derivatives(
                train_df, feature_means, weights - step, penalty
            )
            if loss > best_loss * (1 + 1e-12):
                step /= 2
                continue
            weights, step, best_loss = (
                weights - step,
                np.linalg.solve(hessian, gradient),
                loss,
            )
            if gradient @ step < 1e-13 * loss:
                break
    *coefficients, intercept = (weights - step).tolist()
    return LinearModel(
        float(intercept - feature_means @ coefficients),
        dict(zip(features, coefficients)),
    )


def with_probability(df: DataFrame, model: LinearModel | None) -> DataFrame:
    """Add the positive-class ``probability`` and ``prediction`` columns. Both are null if ``model`` is None."""
    probability = 1 / (1 + exp(-model.predict())) if model else lit(None).cast("double")
    return df.withColumns(
        {
            "probability": probability,
            "prediction": (probability > DECISION_THRESHOLD).cast("int"),
        }
    )


def _compute_loss_and_derivatives(
    train_df: DataFrame,
    feature_means: np.ndarray,
    weights: np.ndarray,
    penalty: np.ndarray,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the regularised loss, gradient and Hessian on centred features, with the intercept as the last weight."""

    def compute_batch_terms(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            values = batch.to_numpy(np.float64)
            x = np.column_stack([values[:, :-1] - feature_means, np.ones(len(values))])
            y = values[:, -1]
            margins = x @ weights
            p = np.exp(-np.logaddexp(0, -margins))
            loss = np.logaddexp(0, (1 - 2 * y) * margins).sum()
            yield from enumerate([loss, x.T @ (p - y), (x.T * (p * (1 - p))) @ x])

    sums = sum_arrays(train_df, compute_batch_terms)
    loss = sums[0][0] + penalty @ np.square(weights) / 2
    return (
        loss,
        sums[1] + penalty * weights,
        sums[2].reshape(len(weights), -1) + np.diag(penalty),
    )
