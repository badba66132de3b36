import math
from datetime import UTC, date, datetime
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import inline

from questframe.plans import prices
from questframe.plans.prices_sql import MONTHLY_SERIES
from questframe.timeseries import (
    diagnostics,
    forecasting,
    monthly,
    observations,
    sarima,
)
from tests.helpers import (
    INF,
    NAN,
    to_sorted_pandas,
    create_df_from_columns,
    run_sql,
    collect_tuples,
)


def create_monthly_series_df(spark, values_by_key):
    """Create a DataFrame with one monthly series per key, each starting in January 2000."""
    months = pd.date_range(
        "2000-01-31", periods=max(map(len, values_by_key.values())), freq="ME"
    ).date
    rows = [
        (key, month, float(value))
        for key, values in values_by_key.items()
        for month, value in zip(months, values)
    ]
    return create_df_from_columns(
        spark, **dict(zip(["key", "month_end", "value"], map(list, zip(*rows))))
    )


@pytest.fixture(scope="module")
def price_series(small_tables):
    monthly_pdf = (
        run_sql(small_tables, MONTHLY_SERIES).to_pandas().sort_values("month_end")
    )
    return {
        item_id: values.to_numpy()
        for item_id, values in monthly_pdf.groupby("item_id")["value"]
    }


def test_monthly_resampling_trims_averages_and_interpolates_by_day(spark):
    quotes = {
        (2019, 12, 31, 23): None,
        (2020, 1, 1, 0): 5.0,
        (2020, 1, 31, 23): 15.0,
        (2020, 3, 1, 0): INF,
    }
    quotes |= {(2020, 4, 10, 0): 40.0, (2020, 6, 2, 0): NAN}
    times = [datetime(*time_parts, tzinfo=UTC) for time_parts in quotes]
    df = create_df_from_columns(
        spark, key=[1] * 6 + [2], time=[*times, times[0]], price=[*quotes.values(), NAN]
    )
    filled_df = monthly.fill_missing_months(
        monthly.monthly_means(df, ["key"], "time", "price"), ["key"]
    )
    assert collect_tuples(filled_df.drop("key")) == [
        (date(2020, 1, 31), 10, 10),
        (date(2020, 2, 29), None, pytest.approx(10 + 30 * 29 / 90)),
        (date(2020, 3, 31), None, 30),
        (date(2020, 4, 30), 40, 40),
        (date(2020, 5, 31), None, 40),
        (date(2020, 6, 30), None, 40),
    ]
    assert monthly.monthly_series(df, ["key"], "time", "price").count() == 4


def test_first_difference_and_train_test_split_are_partitioned_by_key(
    spark, either_size
):
    df = create_df_from_columns(
        spark,
        key=[1] * 10 + [2],
        time=[*range(10), 0],
        x=[0.0, 1.0, None, 9.0, *[16.0] * 6, 5.0],
    )
    differences = collect_tuples(
        observations.first_difference(df, ["key"], ["time"], "x")
    )
    assert [row[-1] for row in differences] == [
        None,
        1,
        None,
        None,
        7,
        0,
        0,
        0,
        0,
        0,
        None,
    ]
    splits = collect_tuples(
        observations.chronological_split(df, ["key"], ["time"]).select(
            "key", "seq", "split"
        )
    )
    assert splits == [(1, seq, "train") for seq in range(1, 10)] + [
        (1, 10, "test"),
        (2, 1, "test"),
    ]


def test_excludes_short_constant_and_non_positive_series(spark):
    values = 10 + np.sin(np.arange(24.0) ** 2)
    series_df = create_monthly_series_df(
        spark,
        {
            "good": values,
            "short": values[:23],
            "three": values[:3],
            "flat": [2] * 30,
            "zero": [0, *values],
        },
    )

    def collect_keys(df):
        return {key for (key,) in collect_tuples(df.select("key").distinct())}

    assert collect_keys(diagnostics.autocorrelation(series_df, ["key"])) == {
        "good",
        "short",
        "three",
        "zero",
    }
    assert collect_keys(diagnostics.partial_autocorrelation(series_df, ["key"])) == {
        "good",
        "short",
        "zero",
    }
    assert collect_keys(diagnostics.adf_test(series_df, ["key"])) == {"good", "zero"}
    assert collect_keys(forecasting.autoregression(series_df, ["key"])) == {
        "good",
        "zero",
    }
    assert collect_keys(diagnostics.seasonal_decompose(series_df, ["key"])) == {
        "good",
        "flat",
    }


def test_partial_autocorrelation_matches_yule_walker_solution(
    spark, small_tables, price_series
):
    pacf_by_item = to_sorted_pandas(
        prices.partial_autocorrelation(spark, small_tables), "lag"
    ).groupby("item_id")
    assert set(pacf_by_item.groups) == {
        item_id
        for item_id, x in price_series.items()
        if len(x) >= 4 and np.ptp(x) >= 1e-9
    }
    for item_id, item_pdf in pacf_by_item:
        centred = price_series[item_id] - price_series[item_id].mean()
        gamma = np.correlate(centred, centred, "full")[len(centred) - 1 :]
        orders = range(1, min(50, len(centred) // 2 - 1) + 1)
        expected_pacf = [
            np.linalg.solve(
                gamma[abs(np.arange(k)[:, None] - np.arange(k))], gamma[1 : k + 1]
            )[-1]
            for k in orders
        ]
        np.testing.assert_allclose(item_pdf["pacf"], expected_pacf, atol=1e-8)


def test_adf_matches_reference_ols(spark, small_tables, price_series):
    def fit_adf_regression(x, lags, start):
        design = np.array(
            [
                [x[t - 1], 1, *[x[t - j] - x[t - j - 1] for j in range(1, lags + 1)]]
                for t in range(start, len(x))
            ]
        )
        coefficients, (rss,), *_ = np.linalg.lstsq(design, np.diff(x)[start - 1 :])
        variance = (
            rss / (len(design) - lags - 2) * np.linalg.inv(design.T @ design)[0, 0]
        )
        return len(design) * math.log(rss) + 2 * lags, coefficients[0] / math.sqrt(
            variance
        )

    adf_pdf = to_sorted_pandas(prices.adf_test(spark, small_tables))
    assert len(adf_pdf) > 40
    for row in adf_pdf.itertuples():
        x = price_series[row.item_id]
        max_lag = min(math.ceil(12 * (len(x) / 100) ** 0.25), len(x) // 2 - 2)
        best_lag = np.argmin(
            [fit_adf_regression(x, lags, max_lag + 1)[0] for lags in range(max_lag + 1)]
        )
        assert (row.used_lag, row.nobs, row.statistic) == (
            best_lag,
            len(x) - best_lag - 1,
            pytest.approx(fit_adf_regression(x, best_lag, best_lag + 1)[1]),
        )


def test_adf_is_calibrated_on_random_walks_and_undefined_for_linear_series(spark):
    walks = np.random.default_rng(7).normal(size=(1500, 200)).cumsum(axis=1)
    adf_pdf = to_sorted_pandas(
        diagnostics.adf_test(
            create_monthly_series_df(
                spark, dict(enumerate([np.arange(50) * 0.1, *walks]))
            ),
            ["key"],
        ),
        "key",
    )
    assert adf_pdf.loc[0, ["statistic", "p_value"]].isna().all()
    np.testing.assert_allclose(
        np.sort(adf_pdf["p_value"][1:]), np.linspace(0, 1, 1500), atol=0.05
    )
    for percent in (1, 5, 10):
        assert (
            adf_pdf["statistic"] < adf_pdf[f"critical_{percent}"]
        ).mean() == pytest.approx(percent / 100, abs=0.025)


def test_autoregression_matches_reference_ols_without_data_leakage(
    spark, small_tables, price_series, tmp_path
):
    forecasts_by_item = to_sorted_pandas(
        prices.ar_forecast(spark, small_tables, str(tmp_path)), "month_end"
    ).groupby("item_id")
    summaries_pdf = to_sorted_pandas(
        spark.read.parquet(f"{tmp_path}/ar_residuals")
    ).set_index("item_id")
    assert forecasts_by_item.ngroups == len(summaries_pdf) > 40
    for item_id, item_pdf in forecasts_by_item:
        x = price_series[item_id]
        history = list(x[: 9 * len(x) // 10])
        design = np.array([[1, *history[t - 3 : t]] for t in range(3, len(history))])
        coefficients = np.linalg.lstsq(design, history[3:])[0]
        while len(history) < len(x):
            history.append(coefficients @ [1, *history[-3:]])
        np.testing.assert_allclose(
            item_pdf["predicted"],
            [coefficients @ [1, *history[t - 3 : t]] for t in range(3, len(x))],
        )
        np.testing.assert_allclose(item_pdf["actual"], x[3:])
        residuals = item_pdf.loc[item_pdf["phase"] == "train", "residual"]
        assert tuple(summaries_pdf.loc[item_id, ["n", "median"]]) == (
            len(design),
            pytest.approx(residuals.median()),
        )


def test_autoregression_excludes_linear_series_with_no_unique_solution(spark):
    assert forecasting.autoregression(
        create_monthly_series_df(spark, {1: 1000 + 0.1 * np.arange(40)}), ["key"]
    ).isEmpty()


def test_sarima_recovers_known_coefficients():
    noise = np.random.default_rng(8).normal(0, 2, 913)
    differenced = (
        noise[13:] + 0.3 * noise[12:-1] - 0.6 * noise[1:-12] - 0.18 * noise[:-13]
    )
    for t in range(1, len(differenced)):
        differenced[t] += 0.5 * differenced[t - 1]
    fit = sarima.fit_sarima(differenced, (1, 1, 0, 1))
    np.testing.assert_allclose(
        np.concatenate(fit.coefficients), [0.5, 0.3, -0.6], atol=0.08
    )
    assert fit.variance == pytest.approx(4, rel=0.1)
    assert fit.aic < sarima.fit_sarima(differenced, (1, 0, 1, 0)).aic


def test_sarima_aic_uses_exact_likelihood():
    differenced = np.random.default_rng(9).normal(size=60).cumsum() % 3 - 1.5
    fit = sarima.fit_sarima(differenced, (1, 0, 0, 0))
    phi = fit.coefficients[0][0]
    variance = (
        (1 - phi**2) * differenced[0] ** 2
        + np.sum((differenced[1:] - phi * differenced[:-1]) ** 2)
    ) / 60
    assert fit.aic == pytest.approx(
        60 * math.log(2 * math.pi * variance) + 60 - math.log(1 - phi**2) + 4
    )


def test_degenerate_series_report_status_without_failing_job(spark):
    noiseless = 2.0 * np.arange(54) + np.tile(np.arange(12.0) ** 2, 5)[:54]
    huge_values = np.random.default_rng(10).normal(size=48) * 1e200
    series_df = create_monthly_series_df(
        spark,
        {
            "exact": noiseless[:48],
            "flat": [3] * 40,
            "huge": huge_values,
            "short": noiseless[:39],
        },
    )
    expected = [("exact", "ok"), ("flat", "ok"), ("huge", "failed"), ("short", "short")]
    assert (
        collect_tuples(
            forecasting.sarima_models(series_df, ["key"]).select("key", "status")
        )
        == expected
    )
    forecasts_df = forecasting.sarima_forecasts(series_df, ["key"])
    assert collect_tuples(forecasts_df.select("key", "status")) == expected
    predictions_by_key = to_sorted_pandas(
        forecasts_df.select("key", inline("predictions")), "month_end"
    ).groupby("key")
    np.testing.assert_allclose(
        predictions_by_key.get_group("exact")["yhat"], noiseless[43:]
    )
    assert (
        predictions_by_key.get_group("exact")["phase"].tolist()
        == ["backtest"] * 5 + ["forecast"] * 6
    )
    assert predictions_by_key.get_group("exact")["month_end"].iloc[-1] == date(
        2004, 6, 30
    )
    assert predictions_by_key.get_group("huge")["yhat"].isna().all()


def test_order_search_converges_to_local_aic_minimum(spark, small_tables, price_series):
    models_pdf = to_sorted_pandas(
        prices.sarima_order_search(spark, small_tables), "item_id"
    )
    assert models_pdf["status"].tolist() == [
        "ok" if len(x) >= 40 else "short" for x in price_series.values()
    ]
    for row in models_pdf.dropna(subset="aic").itertuples():
        x, orders = price_series[row.item_id], np.array(
            [row.p, row.q, row.seasonal_p, row.seasonal_q], int
        )
        candidates = np.clip(
            orders + np.vstack([np.eye(4), -np.eye(4), np.zeros(4)]).astype(int),
            0,
            sarima.MAX_ORDERS,
        )
        assert row.aic == pytest.approx(
            min(
                sarima.fit_sarima(np.diff(x[12:] - x[:-12]), candidate).aic
                for candidate in candidates
            )
        )


def test_backtests_outperform_seasonal_naive_baseline(
    spark, small_tables, price_series, tmp_path
):
    forecasts_pdf = to_sorted_pandas(
        prices.price_backtest_forecast(spark, small_tables, str(tmp_path)), "month_end"
    )
    assert set(forecasts_pdf["item_id"]) == {
        item_id for item_id, x in price_series.items() if len(x) >= 40
    }
    errors = []
    for item_id, item_pdf in forecasts_pdf.groupby("item_id"):
        x, yhat = price_series[item_id], item_pdf["yhat"].to_numpy()
        train, holdout = np.split(x, [9 * len(x) // 10])
        pairs = [
            (yhat[:-6], holdout),
            (np.resize(train[-12:], len(holdout)), holdout),
            (yhat[-6:], x[-12:-6]),
        ]
        errors.append(
            [
                np.abs(predicted - actual).sum() / np.abs(actual).sum()
                for predicted, actual in pairs
            ]
        )
    model_wape, naive_wape, year_over_year_wape = np.median(errors, axis=0)
    assert model_wape < naive_wape
    assert year_over_year_wape < 0.15
    assert spark.read.parquet(f"{tmp_path}/price_forecasts").count() == 6 * len(errors)
    assert spark.read.parquet(f"{tmp_path}/skipped_series").count() == len(
        price_series
    ) - len(errors)


def reference_deviance(differenced, coefficients):
    """Compute -2 * log-likelihood from the dense covariance matrix of a long moving-average expansion."""
    ar, ma = sarima.lag_polynomials(
        [np.array([group], float) for group in coefficients]
    )[:, 0]
    weights = np.fft.irfft(np.fft.rfft(ma, 1 << 15) / np.fft.rfft(ar, 1 << 15))
    n = len(differenced)
    autocovariances = np.array(
        [weights[lag:] @ weights[: len(weights) - lag] for lag in range(n)]
    )
    covariance = autocovariances[np.abs(np.subtract.outer(range(n), range(n)))]
    variance = differenced @ np.linalg.solve(covariance, differenced) / n
    return (
        n * math.log(2 * math.pi * math.e * variance) + np.linalg.slogdet(covariance)[1]
    )


def test_lag_polynomials_multiply_seasonal_and_non_seasonal_factors():
    ar, ma = sarima.lag_polynomials(
        [np.array([group]) for group in ([0.5], [0.2], [0.4], [])]
    )[:, 0]
    assert {lag: term for lag, term in enumerate(ar) if term} == {
        0: 1,
        1: -0.5,
        12: -0.4,
        13: 0.2,
    }
    assert {lag: term for lag, term in enumerate(ma) if term} == {0: 1, 1: 0.2}


@pytest.mark.parametrize(
    "orders", [(0, 0, 0, 0), (0, 1, 0, 1), (2, 0, 1, 0), (1, 1, 0, 1), (3, 2, 1, 2)]
)
def test_kalman_likelihood_matches_dense_reference_and_is_maximized(orders):
    noise = np.random.default_rng(11).normal(size=140)
    differenced = np.convolve(
        noise, np.convolve([1, -0.4], [1, *[0] * 11, -0.8]), "valid"
    )
    exact_fit, approx_fit = (
        sarima.fit_sarima(differenced, orders, is_exact) for is_exact in (True, False)
    )
    deviance = reference_deviance(differenced, exact_fit.coefficients)
    assert exact_fit.aic == pytest.approx(deviance + 2 * (sum(orders) + 1), abs=1e-6)
    assert (
        exact_fit.aic < approx_fit.aic - 1e-4
        if any(orders)
        else exact_fit.aic == pytest.approx(approx_fit.aic)
    )
    if sum(orders) <= 3:
        for perturbation in 0.02 * np.vstack(
            [np.eye(sum(orders)), -np.eye(sum(orders))]
        ):
            perturbed = np.split(
                np.concatenate(exact_fit.coefficients) + perturbation,
                np.cumsum(orders)[:-1],
            )
            assert reference_deviance(differenced, perturbed) > deviance


def test_exact_search_aic_never_exceeds_approximate_search_aic():
    for seed in range(5):
        values = np.random.default_rng(seed).normal(size=70).cumsum() + 3 * np.sin(
            np.arange(70) * math.pi / 6
        )
        assert (
            sarima.search_orders(values)[0].aic
            <= sarima.search_orders(values, exact=False)[0].aic
        )


def test_sarima_trials_list_every_fit_and_flag_selected_model(spark):
    values = np.random.default_rng(5).normal(size=(2, 60)).cumsum(axis=1) + 5 * np.sin(
        np.arange(60) * np.pi / 6
    )
    series_df = create_monthly_series_df(
        spark, {1: values[0], 2: values[1], 3: np.arange(60), 4: values[0, :5]}
    )
    trials_pdf = to_sorted_pandas(
        forecasting.sarima_trials(series_df, ["key"]), "key", "step"
    )
    models_pdf = to_sorted_pandas(forecasting.sarima_models(series_df, ["key"]), "key")[
        :3
    ]
    order_cols = ["p", "q", "seasonal_p", "seasonal_q"]
    np.testing.assert_allclose(
        trials_pdf[trials_pdf.chosen][["key", *order_cols, "aic"]],
        models_pdf[["key", *order_cols, "aic"]],
    )
    assert (
        trials_pdf.drop_duplicates(["key", *order_cols]).groupby("key").size().tolist()
        == models_pdf.models_tried.tolist()
    )
    assert (trials_pdf.step == trials_pdf.groupby("key").cumcount() + 1).all()
    assert tuple(trials_pdf.loc[0, order_cols]) == sarima.START_ORDERS[0]
    for _, fits_pdf in trials_pdf[trials_pdf.key < 3].groupby(["key", "method"]):
        likelihoods = np.exp(-fits_pdf.aic / 2)
        np.testing.assert_allclose(fits_pdf.weight, likelihoods / likelihoods.sum())
        np.testing.assert_allclose(
            fits_pdf.delta_aic, fits_pdf.aic - fits_pdf.aic.min()
        )
        assert fits_pdf.ar.map(len).tolist() == fits_pdf.p.tolist()
    assert (
        collect_tuples(forecasting.sarima_trials(series_df.where("key = 4"), ["key"]))
        == []
    )


def seasonal_random_walk(num_months):
    return np.random.default_rng(num_months).normal(
        size=num_months
    ).cumsum() + 3 * np.sin(np.arange(num_months) * math.pi / 6)


def test_batched_search_reduces_kalman_filter_calls(monkeypatch):
    monkeypatch.setattr(
        sarima, "innovations", innovations_spy := Mock(wraps=sarima.innovations)
    )
    series = [seasonal_random_walk(num_months) for num_months in range(50, 70)]
    unbatched = [sarima.search_orders(values) for values in series]
    unbatched_calls = innovations_spy.call_count
    batched = list(map(sarima.outcome, sarima.search_stages(series)))
    assert innovations_spy.call_count - unbatched_calls < unbatched_calls / 3
    assert [(fit.orders, num_trials) for fit, num_trials in batched] == [
        (fit.orders, num_trials) for fit, num_trials in unbatched
    ]
    np.testing.assert_allclose(
        [fit.aic for fit, _ in batched], [fit.aic for fit, _ in unbatched], rtol=1e-6
    )


def test_search_trace_is_independent_of_other_series_in_batch():
    values = seasonal_random_walk(60)
    traces = list(
        sarima.search_stages(
            [seasonal_random_walk(150), None, values * 1e200, values, values * 1e-200]
        )
    )
    assert list(map(len, traces)) == [2, 0, 0, 2, 0]
    for batched_fits, unbatched_fits in zip(
        traces[3], next(sarima.search_stages([values])), strict=True
    ):
        assert [fit.orders for fit in batched_fits] == [
            fit.orders for fit in unbatched_fits
        ]
        np.testing.assert_allclose(
            [fit.aic for fit in batched_fits],
            [fit.aic for fit in unbatched_fits],
            rtol=1e-6,
        )


def test_approximate_fit_is_scored_by_exact_likelihood_without_cholesky(monkeypatch):
    monkeypatch.delattr(np.linalg, "cholesky")
    differenced = np.convolve(
        np.random.default_rng(12).normal(size=140),
        [1, -0.4, *[0] * 10, -0.5, 0.2],
        "valid",
    )
    fit = sarima.fit_sarima(differenced, (1, 1, 0, 1), exact=False)
    assert fit.aic == pytest.approx(
        reference_deviance(differenced, fit.coefficients) + 8, abs=1e-6
    )


def test_forecast_reuses_cached_frequency_table_across_series(monkeypatch):
    values = seasonal_random_walk(60)
    fit, _ = sarima.search_orders(values, exact=False)
    first_forecast = sarima.forecast(values, fit, 6)
    monkeypatch.setattr(np, "exp", exp_spy := Mock(wraps=np.exp))
    np.testing.assert_array_equal(
        sarima.forecast(2 * values, fit, 6), 2 * first_forecast
    )
    assert not exp_spy.called
