"""Fit a seasonal ARIMA(p,1,q)(P,1,Q) model with period 12 to short series, for use inside a task.

Coefficients are first estimated by minimising the conditional sum of squares (CSS), which is fast. An ``exact`` fit
then maximises the Gaussian likelihood using the Kalman filter. In both cases, model selection and forecasting use the
exact likelihood, so that different orders are compared on the same observations.

A single fit is too small to benefit from vectorisation, so the order searches for many series run in lockstep and all
of their candidate models are fitted as one batch, with one array row per model.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple, Self

import numpy as np

from questframe.timeseries.kalman import innovations, unbuffered

PERIOD = 12
FITTING_ERRORS = (np.linalg.LinAlgError, ArithmeticError, ValueError, MemoryError)

# Orders are (p, q, P, Q). The stepwise search follows Hyndman and Khandakar (2008).
MAX_ORDERS = (3, 3, 2, 2)
START_ORDERS = ((1, 1, 0, 1), (0, 0, 0, 0), (1, 0, 1, 0), (0, 1, 0, 1))
_STEPS = (
    (1, 0, 0, 0),
    (0, 1, 0, 0),
    (1, 1, 0, 0),
    (0, 0, 1, 0),
    (0, 0, 0, 1),
    (0, 0, 1, 1),
)

# For each of the four lag polynomials: the lag spacing in months, and the sign (-1 if autoregressive).
_SPACINGS = (1, 1, PERIOD, PERIOD)
_SIGNS = np.array([-1, 1, -1, 1])
# A parameter vector has one slot per term of the largest model. Unused slots stay 0.
_OWNERS = np.repeat(np.arange(4), MAX_ORDERS)
_PLACES = np.concatenate([np.arange(order) for order in MAX_ORDERS])
_PARTS = [
    slice(end - order, end) for order, end in zip(MAX_ORDERS, np.cumsum(MAX_ORDERS))
]
_SLOTS = len(_OWNERS)
_MAX_ITERATIONS = 40
# Bounding the partial autocorrelations keeps a polynomial's roots safely outside the unit circle.
_MAX_PARTIAL = 0.99
_NUDGE = 1e-6
# Target number of series values per search batch, and per block (sized so that its arrays fit in the CPU cache).
_BATCH_VALUES = 1 << 17
_BLOCK_VALUES = 1 << 14


class SarimaFit(NamedTuple):
    """A fitted model. ``coefficients`` holds the AR, MA, seasonal AR and seasonal MA coefficients."""

    orders: tuple[int, ...]
    coefficients: list[np.ndarray]
    variance: float
    aic: float


class _ModelBatch(NamedTuple):
    """A batch of models to fit, one per row: the zero-padded differenced series, its length, and the orders."""

    changes: np.ndarray
    lengths: np.ndarray
    orders: np.ndarray

    @classmethod
    def of(cls, diffs: Sequence[np.ndarray], orders: Sequence[tuple[int, ...]]) -> Self:
        lengths = np.array([len(diff) for diff in diffs])
        models = cls(np.zeros((len(lengths), lengths.max())), lengths, np.array(orders))
        models.changes[models.observed] = np.concatenate(diffs)
        return models

    @property
    def observed(self) -> np.ndarray:
        return np.arange(self.changes.shape[1]) < self.lengths[:, None]

    @property
    def used(self) -> np.ndarray:
        return _PLACES < self.orders[:, _OWNERS]

    def blocks(
        self, rows: np.ndarray, kinds: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, Self]]:
        """Group ``rows`` by ``kinds`` and yield cache-sized blocks as (group key, row indices, models)."""
        for kind in np.unique(kinds[rows]):
            group_rows = rows[kinds[rows] == kind]
            block_size = max(1, _BLOCK_VALUES // self.lengths[group_rows].max())
            for offset in range(0, len(group_rows), block_size):
                block = group_rows[offset : offset + block_size]
                lengths = self.lengths[block]
                yield int(kind), block, _ModelBatch(
                    self.changes[block, : lengths.max()], lengths, self.orders[block]
                )


def search_orders(values: np.ndarray, exact: bool = True) -> tuple[SarimaFit, int]:
    """Run the order search for a single series and return its :func:`outcome`."""
    (stages,) = search_stages([values], exact)
    if not stages:
        raise ValueError("No seasonal model can be fitted to the series.")
    return outcome(stages)


def outcome(stages: list[list[SarimaFit]]) -> tuple[SarimaFit, int]:
    """Return the best fit from the last of a series' :func:`search_stages` and the number of distinct orders tried."""
    return _select_best_fit(stages[-1]), len(
        {fit.orders for fits in stages for fit in fits}
    )


def search_stages(
    series: Iterable[np.ndarray | None], exact: bool = True
) -> Iterator[list[list[SarimaFit]]]:
    """Run a stepwise order search per series until the AIC stops improving, and yield the fits from each stage.

    The ``exact`` stage starts from the best CSS model, so it needs few expensive fits and its AIC is never higher.
    A series that is None or cannot be fitted has no stages, and does not affect the others.
    """
    batch, max_length = [], 1
    for values in series:
        length = 1 if values is None else len(values)
        max_length = max(max_length, length)
        if len(batch) * max_length > _BATCH_VALUES:
            yield from _search_with_error_isolation(batch, exact)
            batch, max_length = [], length
        batch.append(values)
    yield from _search_with_error_isolation(batch, exact)


def fit_sarima(
    diffs: np.ndarray, orders: tuple[int, ...], exact: bool = True
) -> SarimaFit:
    """Fit a model with the given orders to an already differenced series."""
    return _fit_batch([diffs], [orders], exact, [None])[0]


def forecast(values: np.ndarray, fit: SarimaFit, horizon: int) -> np.ndarray:
    """Return the expected values for the next ``horizon`` months, conditional on the whole series."""
    diffs = _difference(values)
    n = len(diffs)
    lags = np.arange(len(diffs) + horizon)
    autocovariances = _spectral_autocovariances(
        _to_parameter_vector(fit)[None], int(_fft_size(6 * len(lags)))
    )[0]
    covariance = autocovariances[np.abs(np.subtract.outer(lags, lags[:n]))]
    extended = list(values)
    for diff in covariance[n:] @ np.linalg.solve(covariance[:n], diffs):
        extended.append(diff + extended[-1] + extended[-PERIOD] - extended[-PERIOD - 1])
    return np.array(extended[len(values) :])


def _search_with_error_isolation(
    series: list[np.ndarray | None], exact: bool
) -> list[list[list[SarimaFit]]]:
    try:
        return _search_batch(series, exact)
    except FITTING_ERRORS:
        if not (mid := len(series) // 2):
            return [[]]
        return _search_with_error_isolation(
            series[:mid], exact
        ) + _search_with_error_isolation(series[mid:], exact)


def _search_batch(
    series: list[np.ndarray | None], exact: bool
) -> list[list[list[SarimaFit]]]:
    stages, diffs = [[] for _ in series], {}
    non_null_indices = [i for i, values in enumerate(series) if values is not None]
    for i in sorted(non_null_indices, key=lambda i: len(series[i])):
        diff = _difference(series[i])
        if np.abs(diff).max() <= 1e-10 * np.abs(series[i]).max():
            stages[i].append(
                [SarimaFit((0, 0, 0, 0), [np.empty(0)] * 4, 0.0, math.nan)]
            )
        else:
            diffs[i] = diff
    css_fits = _stepwise_search(diffs)
    for stage in [css_fits, _stepwise_search(diffs, css_fits)] if exact else [css_fits]:
        for i, fits in stage.items():
            stages[i].append(list(fits.values()))
    return stages


def _select_best_fit(fits: Iterable[SarimaFit]) -> SarimaFit:
    return min(fits, key=lambda fit: fit.aic)


def _stepwise_search(
    diffs: dict[int, np.ndarray], css_fits: dict[int, dict] | None = None
) -> dict[int, dict]:
    """Return each series' fits keyed by orders, in the sequence tried: CSS, or exact if starting from ``css_fits``."""
    exact = css_fits is not None
    initial_orders = (
        {i: [_select_best_fit(css_fits[i].values()).orders] for i in css_fits}
        if exact
        else dict.fromkeys(diffs, START_ORDERS)
    )
    candidates, fits = initial_orders, {i: {} for i in initial_orders}

    def should_fit(i: int, orders: tuple[int, ...]) -> bool:
        max_lag = len(diffs[i]) - 6
        limits = zip(orders, MAX_ORDERS, _SPACINGS)
        return orders not in fits[i] and all(
            0 <= n <= max_order and n * spacing <= max_lag
            for n, max_order, spacing in limits
        )

    while pending := [
        (i, orders)
        for i, order_list in candidates.items()
        for orders in order_list
        if should_fit(i, orders)
    ]:
        indices, pending_orders = zip(*pending)
        warm_starts = [
            css_fits[i].get(orders) if exact else None for i, orders in pending
        ]
        for i, fit in zip(
            indices,
            _fit_batch([diffs[i] for i in indices], pending_orders, exact, warm_starts),
        ):
            fits[i][fit.orders] = fit
        candidates = {}
        for i in dict.fromkeys(indices):
            if exact or all(math.isfinite(fit.aic) for fit in fits[i].values()):
                candidates[i] = _neighbouring_orders(
                    _select_best_fit(fits[i].values()).orders
                )
            else:
                del fits[i]
    return {i: series_fits for i, series_fits in fits.items() if series_fits}


def _neighbouring_orders(orders: tuple[int, ...]) -> list[tuple[int, ...]]:
    return [
        tuple([n + sign * delta for n, delta in zip(orders, step)])
        for step in _STEPS
        for sign in (-1, 1)
    ]


def _fit_batch(
    diffs: Sequence[np.ndarray],
    orders: Sequence[tuple[int, ...]],
    exact: bool,
    css_fits: Sequence[SarimaFit | None],
) -> list[SarimaFit]:
    """Fit each series with its orders, reusing the model's CSS estimate from ``css_fits`` where available."""
    models = _ModelBatch.of(diffs, orders)
    with np.errstate(all="ignore"):
        parameters = _fit_least_squares(
            models, np.flatnonzero([fit is None for fit in css_fits])
        )
        for row, fit in enumerate(css_fits):
            if fit is not None:
                parameters[row] = _to_parameter_vector(fit)
        if exact:
            parameters, variances, deviances = _maximise_likelihood(models, parameters)
        else:
            variances, deviances = _evaluate_likelihood(models, parameters)
    aics = deviances + 2 * (models.orders.sum(axis=1) + 1)
    return [
        SarimaFit(
            tuple(model_orders),
            [row[part.start : part.start + n] for part, n in zip(_PARTS, model_orders)],
            variance,
            aic,
        )
        for model_orders, row, variance, aic in zip(
            orders, parameters, variances.tolist(), aics.tolist()
        )
    ]


def _difference(values: np.ndarray) -> np.ndarray:
    return np.diff(values[PERIOD:] - values[:-PERIOD])


def _to_parameter_vector(fit: SarimaFit) -> np.ndarray:
    vector = np.zeros(_SLOTS)
    for part, coefficients in zip(_PARTS, fit.coefficients):
        vector[part.start : part.start + len(coefficients)] = coefficients
    return vector


def _fft_size(lengths: np.ndarray | int) -> np.ndarray:
    """Return the smallest power of two greater than each length."""
    return 1 << np.frexp(lengths)[1]


def _levenberg_marquardt_steps(
    gram: np.ndarray, damping: np.ndarray, free_mask: np.ndarray
) -> np.ndarray:
    """Compute each model's Levenberg-Marquardt step for the parameters selected by ``free_mask``."""
    hessian = np.where(free_mask[:, :, None] & free_mask[:, None], gram[:, 1:, 1:], 0)
    hessian += (damping * gram[:, 0, 0])[:, None, None] * np.eye(_SLOTS)
    return np.linalg.solve(hessian, np.where(free_mask, gram[:, 1:, 0], 0)[:, :, None])[
        :, :, 0
    ]


def _fit_least_squares(models: _ModelBatch, active: np.ndarray) -> np.ndarray:
    """Minimise the CSS of the ``active`` rows with Levenberg-Marquardt, deactivating each row once it converges.

    Lag polynomial filters are applied by multiplication in the frequency domain, which avoids a Python loop over months.
    An exponential window is applied to the series first to suppress the FFT's circular wrap-around.
    """
    sizes = _fft_size(2 * models.lengths)
    used_mask = models.used
    radii = {size: 1e-10 ** (1 / size) for size in np.unique(sizes).tolist()}
    responses = {
        size: _lag_frequency_responses(size, radius) for size, radius in radii.items()
    }
    spectra = np.empty((len(sizes), sizes.max() // 2 + 1), complex)
    for size, rows, block in models.blocks(active, sizes):
        window = radii[size] ** np.arange(block.changes.shape[1])
        spectra[rows, : size // 2 + 1] = np.fft.rfft(block.changes * window, size)

    def compute_gram(
        indices: np.ndarray, parameters: np.ndarray, gram: np.ndarray
    ) -> None:
        """Write the Gram matrix of the residuals (first row) and their negated derivatives to ``gram``."""
        for size, rows, block in models.blocks(indices, sizes):
            n = block.changes.shape[1]
            inverse_window = radii[size] ** -np.arange(n)
            residuals = spectra[rows, : size // 2 + 1]
            rows_by_polynomial = [np.flatnonzero(orders) for orders in block.orders.T]
            inverses = []
            for poly_rows, part, sign in zip(rows_by_polynomial, _PARTS, _SIGNS):
                factor = parameters[rows[poly_rows], part] @ responses[size][part]
                factor += 1
                inverses.append(_reciprocal(factor))
                residuals[_to_indexer(poly_rows, len(rows))] *= (
                    factor if sign < 0 else inverses[-1]
                )
            augmented_jacobian = np.zeros((len(rows), _SLOTS + 1, n))
            augmented_jacobian[:, 0] = (
                np.fft.irfft(residuals, size)[:, :n] * inverse_window
            )
            # The derivatives with respect to one polynomial's coefficients are lagged copies of the same series.
            for poly_rows, part, spacing, inverse in zip(
                rows_by_polynomial, _PARTS, _SPACINGS, inverses
            ):
                derivative = (
                    np.fft.irfft(
                        residuals[_to_indexer(poly_rows, len(rows))] * inverse, size
                    )[:, :n]
                    * inverse_window
                )
                for slot, lag in zip(
                    range(part.start, part.stop), range(spacing, n, spacing)
                ):
                    augmented_jacobian[poly_rows, slot + 1, lag:] = derivative[:, :-lag]
            min_length = block.lengths.min()
            augmented_jacobian[:, :, min_length:] *= block.observed[
                :, None, min_length:
            ].astype(float)
            gram[rows] = augmented_jacobian @ augmented_jacobian.mT

    best, trial = np.zeros((2, *used_mask.shape))
    best_gram, trial_gram = np.zeros((2, len(used_mask), _SLOTS + 1, _SLOTS + 1))
    damping = np.full(len(used_mask), 0.01)
    compute_gram(active, best, best_gram)
    active = active[used_mask[active].any(axis=1)]
    for _ in range(_MAX_ITERATIONS):
        if not len(active):
            break
        trial[active] = best[active] + _levenberg_marquardt_steps(
            best_gram[active], damping[active], used_mask[active]
        )
        is_valid = ~(np.abs(_coefficients_to_pacf(trial[active])) > _MAX_PARTIAL).any(
            axis=1
        )
        compute_gram(active[is_valid], trial, trial_gram)
        gain = np.where(
            is_valid, 1 - trial_gram[active, 0, 0] / best_gram[active, 0, 0], 0
        )
        improved = active[gain > 0]
        best[improved], best_gram[improved] = trial[improved], trial_gram[improved]
        damping[active] *= np.where(gain > 0, 0.3, 5)
        active = active[~((0 < gain) & (gain < 1e-5) | (damping[active] > 1e3))]
    return best


def _to_indexer(indices: np.ndarray, count: int) -> np.ndarray | slice:
    """Return ``indices``, or a full slice if they cover all ``count`` positions, which avoids a copy."""
    return slice(None) if len(indices) == count else indices


def _reciprocal(values: np.ndarray) -> np.ndarray:
    """Compute the reciprocal of each complex value using real arithmetic."""
    squares = np.square(values.view(float)).ravel()
    inverse = np.empty_like(values)
    scale = (1 / (squares[::2] + squares[1::2])).reshape(values.shape)
    np.multiply(values.real, scale, out=inverse.real)
    np.multiply(values.imag, np.negative(scale, out=scale), out=inverse.imag)
    return inverse


def _evaluate_likelihood(
    models: _ModelBatch, parameters: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each model's noise variance and deviance. Schur's algorithm factors the covariance without forming it."""
    variances, deviances = np.empty((2, len(parameters)))
    for size, rows, block in models.blocks(
        np.arange(len(parameters)), _fft_size(6 * (models.lengths + 1))
    ):
        errors = block.changes.T.copy()
        observed = block.observed.T
        error_variances = np.empty_like(errors)
        forward = _spectral_autocovariances(parameters[rows], size)[
            :, : len(errors)
        ].T.copy()
        backward = forward
        with unbuffered():
            for step in range(len(errors) - 1):
                error_variances[step] = forward[0]
                errors[step + 1 :] -= forward[1:] * (errors[step] / forward[0])
                pacf = backward[1] / forward[0]
                forward, backward = (
                    forward[:-1] - pacf * backward[1:],
                    backward[1:] - pacf * forward[:-1],
                )
        error_variances[-1] = forward[0]
        variances[rows] = (
            np.sum(np.square(errors) / error_variances, axis=0, where=observed)
            / block.lengths
        )
        deviances[rows] = np.log(error_variances).sum(axis=0, where=observed)
    return variances, deviances + models.lengths * np.log(
        2 * math.pi * math.e * variances
    )


def _maximise_likelihood(
    models: _ModelBatch, start: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each model's maximum likelihood parameters, noise variance and deviance.

    Runs Levenberg-Marquardt on the polynomials' partial autocorrelations, where stability is a box constraint.
    Maximising the likelihood is equivalent to minimising the sum of squares of the standardised innovations, scaled by
    the geometric mean of their standard deviations (Ansley, 1979). Only steps that increase the likelihood are accepted.
    """
    used_mask = models.used
    seasonal_orders = models.orders[:, 2:].max(axis=1)
    perturbations = _NUDGE * np.eye(_SLOTS + 1, _SLOTS, -1)

    def compute_gram(
        indices: np.ndarray,
        pacf: np.ndarray,
        gram: np.ndarray,
        noise_variances: np.ndarray,
    ) -> None:
        """Write the Gram matrix of the scaled innovations (first row) and their negated derivatives to ``gram``."""
        for seasonal_order, rows, block in models.blocks(indices, seasonal_orders):
            model_idx, jacobian_row = np.nonzero(np.insert(block.used, 0, True, axis=1))
            perturbed = _pacf_to_coefficients(
                pacf[rows[model_idx]] + perturbations[jacobian_row]
            )
            parts = [perturbed[:, part] for part in _PARTS]
            polynomials = lag_polynomials(
                parts[:2] + [part[:, :seasonal_order] for part in parts[2:]]
            )
            errors, variances = innovations(block.changes[model_idx], *polynomials)
            observed = block.observed[model_idx]
            n = block.lengths[model_idx]
            standardised = np.where(observed, errors / np.sqrt(variances), 0)
            scaled = (
                standardised
                * np.exp(np.log(variances).sum(axis=1, where=observed) / n / 2)[:, None]
            )
            augmented_jacobian = np.zeros((len(rows), _SLOTS + 1, scaled.shape[1]))
            augmented_jacobian[model_idx, jacobian_row] = (
                scaled[jacobian_row == 0][model_idx] - scaled
            ) / _NUDGE
            augmented_jacobian[:, 0] = scaled[jacobian_row == 0]
            gram[rows] = augmented_jacobian @ augmented_jacobian.mT
            noise_variances[rows] = (
                np.square(standardised[jacobian_row == 0]).sum(axis=1) / block.lengths
            )

    best = _coefficients_to_pacf(start)
    trial = np.zeros_like(start)
    damping = np.full(len(start), 0.01)
    best_gram, trial_gram = np.zeros((2, len(start), _SLOTS + 1, _SLOTS + 1))
    variance, trial_variance = np.zeros((2, len(start)))
    active = np.arange(len(start))
    compute_gram(active, best, best_gram, variance)
    for _ in range(_MAX_ITERATIONS):
        current = best[active]
        neg_gradient = best_gram[active, 1:, 0]
        free_mask = used_mask[active] & (
            (np.abs(current) < _MAX_PARTIAL) | (current * neg_gradient < 0)
        )
        step = _levenberg_marquardt_steps(best_gram[active], damping[active], free_mask)
        trial[active] = (current + step).clip(-_MAX_PARTIAL, _MAX_PARTIAL)
        active = active[
            (step * neg_gradient).sum(axis=1) >= 1e-6 * best_gram[active, 0, 0]
        ]
        if not len(active):
            break
        compute_gram(active, trial, trial_gram, trial_variance)
        is_improved = trial_gram[active, 0, 0] < best_gram[active, 0, 0]
        improved = active[is_improved]
        best[improved], best_gram[improved], variance[improved] = (
            trial[improved],
            trial_gram[improved],
            trial_variance[improved],
        )
        damping[active] = np.where(
            is_improved, 0.3 * damping[active], np.maximum(5 * damping[active], 0.05)
        )
    deviances = models.lengths * np.log(
        2 * math.pi * math.e * best_gram[:, 0, 0] / models.lengths
    )
    return _pacf_to_coefficients(best), variance, deviances


def lag_polynomials(coefficients: list[np.ndarray]) -> np.ndarray:
    """Return the expanded AR and MA lag polynomials from the four coefficient arrays, each with one row per model."""
    p, q, seasonal_p, seasonal_q = (part.shape[1] for part in coefficients)
    polynomials = np.zeros(
        (
            2,
            len(coefficients[0]),
            max(p + PERIOD * seasonal_p, q + PERIOD * seasonal_q, 1) + 1,
        )
    )
    factors = [
        np.insert(sign * part, 0, 1, axis=1) for sign, part in zip(_SIGNS, coefficients)
    ]
    for polynomial, nonseasonal, seasonal in zip(polynomials, factors[:2], factors[2:]):
        for seasonal_lag, weights in enumerate(seasonal.T):
            polynomial[:, PERIOD * seasonal_lag :][:, : nonseasonal.shape[1]] = (
                weights[:, None] * nonseasonal
            )
    return polynomials


def _coefficients_to_pacf(parameters: np.ndarray) -> np.ndarray:
    """Convert the coefficients of each row's four polynomials to partial autocorrelations."""
    pacf = -_SIGNS[_OWNERS] * parameters
    for part in _PARTS:
        for slot in range(part.stop - 1, part.start, -1):
            terms = pacf[:, part.start : slot]
            last = pacf[:, slot, None]
            terms[:] = (terms + last * terms[:, ::-1]) / (1 - last * last)
    return pacf


def _pacf_to_coefficients(pacf: np.ndarray) -> np.ndarray:
    """Invert :func:`_coefficients_to_pacf` using the Durbin-Levinson recursion."""
    parameters = pacf.copy()
    for part in _PARTS:
        for slot in range(part.start + 1, part.stop):
            terms = parameters[:, part.start : slot]
            terms -= parameters[:, slot, None] * terms[:, ::-1]
    return -_SIGNS[_OWNERS] * parameters


@lru_cache(maxsize=16)
def _lag_frequency_responses(size: int, radius: float = 1.0) -> np.ndarray:
    """Return the frequency response of a unit coefficient in each slot, for an FFT of length ``size``."""
    lags = np.take(_SPACINGS, _OWNERS) * (_PLACES + 1)
    twiddle_factors = np.exp(-2j * np.pi * np.arange(size) / size)
    return (_SIGNS[_OWNERS] * radius**lags)[:, None] * twiddle_factors[
        np.outer(lags, np.arange(size // 2 + 1)) & (size - 1)
    ]


def _spectral_autocovariances(parameters: np.ndarray, size: int) -> np.ndarray:
    """Compute each model's autocovariances for unit noise variance from its spectral density at ``size`` frequencies."""
    responses = _lag_frequency_responses(size)
    real = responses.real.copy()
    imaginary = responses.imag.copy()
    power = [
        (1 + parameters[:, part] @ real[part]) ** 2
        + (parameters[:, part] @ imaginary[part]) ** 2
        for part in _PARTS
    ]
    return np.fft.irfft(power[1] * power[3] / (power[0] * power[2]))
