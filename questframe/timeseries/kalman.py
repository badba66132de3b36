"""The exact Gaussian likelihood of stationary ARMA models by the Kalman filter, for use inside a task.

A model is a row of ``ar`` and of ``ma``: the coefficients of its two lag polynomials, each starting with 1 and of the
same length. Several models are filtered side by side, which gives an optimiser all its differences in one pass.
"""

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np


@contextmanager
def unbuffered() -> Iterator[None]:
    """Let NumPy broadcast a row where it lies. Copying it into a buffer first costs as much as the arithmetic."""
    with np.errstate():
        np.setbufsize(64)
        yield


def innovations(
    series: np.ndarray, ar: np.ndarray, ma: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Per model, each value's error of prediction from all earlier ones, and its variance under unit noise.

    ``series`` has a row per model, or is one for all. The state is the forecasts of the next values. Starting from the
    stationary distribution, its covariance changes by rank one per step, so only that change is carried and no matrix
    (Morf, Sidhu and Kailath, 1974; Mélard, 1984).
    """
    models = len(ar)
    size = ar.shape[1] - 1
    n = series.shape[-1]
    weights = (-ar[:, _max_degree(ar) : 0 : -1]).T.copy()
    by_lag = autocovariances(ar, ma).T.copy()
    variance, gain = by_lag[0], by_lag[1:]
    # The state and the change of its covariance move alike, so they are two columns of one window that slides down.
    carried = np.zeros((n, 2, models))
    carried[:size, 1] = gain[:n]
    errors, variances = np.empty((2, n, models))
    with unbuffered():
        for step, observed in enumerate(series.T):
            surprise = -carried[step]
            surprise[0] += observed
            share = surprise / variance
            errors[step], variances[step] = surprise[0], variance
            # Forecasts beyond the last value are never used, so the window shrinks once it gets there.
            if (end := step + size) < n:
                np.einsum(
                    "lm,lcm->cm",
                    weights,
                    carried[end - len(weights) : end],
                    out=carried[end],
                )
            else:
                gain = gain[: n - step - 1]
            moved = carried[step + 1 : end + 1]
            gained = moved[:, 1] * share[1]
            moved += gain[:, None] * share
            gain += gained
            variance = variance - surprise[1] * share[1]
    return errors.T, variances.T


def autocovariances(ar: np.ndarray, ma: np.ndarray) -> np.ndarray:
    """Per model, the autocovariances under unit noise from lag 0 up to the polynomials' degree."""
    width = ar.shape[1]
    # Only the lags up to the autoregressive degree depend on each other. The later ones follow from them.
    lags = np.arange(_max_degree(ar) + 1)

    def continued(values: np.ndarray, first: int) -> np.ndarray:
        for lag in range(first, width):
            values[:, lag] -= np.einsum("ml,ml->m", values[:, :lag], ar[:, lag:0:-1])
        return values

    response = continued(ma.astype(float), 1)
    by_lag = np.column_stack(
        [
            np.einsum("ml,ml->m", ma[:, lag:], response[:, : width - lag])
            for lag in range(width)
        ]
    )
    # A pure moving average has no equations to solve.
    mixed, known = ar[:, 1:].any(axis=1), len(lags)
    padded = np.zeros((2 * known, mixed.sum()))
    padded[:known] = ar[mixed, :known].T
    yule_walker = padded[np.subtract.outer(lags, lags)]
    for lag, equation in enumerate(yule_walker):
        equation[1 : known - lag] += padded[lag + 1 : known]
    by_lag[mixed, :known] = np.linalg.solve(
        yule_walker.transpose(2, 0, 1), by_lag[mixed, :known, None]
    )[:, :, 0]
    return continued(by_lag, known)


def _max_degree(polynomials: np.ndarray) -> int:
    """The greatest lag at which any of the ``polynomials`` has a term."""
    return np.flatnonzero(polynomials.any(axis=0))[-1]
