from unittest.mock import Mock

import numpy as np
import pytest

from questframe.timeseries import kalman, sarima


@pytest.mark.parametrize("months", [1, 9, 13, 14, 60])
@pytest.mark.parametrize("ar_terms", [[0, 0, 0], [0.5, 0, -0.3]])
def test_innovations_match_cholesky_and_only_ar_models_call_solver(
    monkeypatch, months, ar_terms
):
    terms = ar_terms, [0.2, -0.4, 0], np.divide(ar_terms, 2), [-0.6, 0.3, 0]
    ar, ma = sarima.lag_polynomials(
        [np.array(coeffs, float)[:, None] for coeffs in terms]
    )
    series = np.random.default_rng(months).normal(size=months)
    original_bufsize = np.getbufsize()
    with monkeypatch.context() as patch:
        patch.setattr(np.linalg, "solve", solve_spy := Mock(wraps=np.linalg.solve))
        errors, variances = kalman.innovations(series, ar, ma)
    assert sum(
        len(call.args[0]) for call in solve_spy.call_args_list
    ) == np.count_nonzero(ar_terms)
    assert np.getbufsize() == original_bufsize

    autocovariances = np.fft.irfft(
        np.abs(np.fft.rfft(ma, 1 << 12) / np.fft.rfft(ar, 1 << 12)) ** 2
    )
    cholesky_factors = np.linalg.cholesky(
        autocovariances[:, np.abs(np.subtract.outer(range(months), range(months)))]
    )
    std_devs = cholesky_factors.diagonal(axis1=1, axis2=2)
    np.testing.assert_allclose(variances, std_devs**2)
    np.testing.assert_allclose(
        errors, np.linalg.solve(cholesky_factors, series) * std_devs
    )
