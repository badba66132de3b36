"""Forecasting with one model per monthly series. Spark distributes the series, and each is fitted as a short array."""

from collections.abc import Sequence
from contextlib import suppress

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    exp,
    forall,
    get,
    lit,
    pandas_udf,
    posexplode,
    row_number,
    size,
    struct,
    transform,
    when,
)

from questframe.functions.numeric import finite_or_null
from questframe.operators.splitting import TEST, TRAIN
from questframe.timeseries.monthly import collect_series_arrays, month_end_after, varies
from questframe.timeseries.observations import training_length
from questframe.timeseries.sarima import (
    FITTING_ERRORS,
    SarimaFit,
    forecast,
    outcome,
    search_stages,
)

MIN_AR_MONTHS = 24
MIN_SARIMA_MONTHS = 40

_MODEL_FIELDS = {
    "p": "int",
    "q": "int",
    "seasonal_p": "int",
    "seasonal_q": "int",
    "ar": "array<double>",
    "ma": "array<double>",
    "seasonal_ar": "array<double>",
    "seasonal_ma": "array<double>",
    "variance": "double",
    "aic": "double",
    "models_tried": "int",
}
_TRIAL_FIELDS = {"method": "string"} | {
    name: dtype for name, dtype in _MODEL_FIELDS.items() if name != "models_tried"
}
_METHODS = ("least_squares", "likelihood")


def autoregression(
    series_df: DataFrame, keys: Sequence[str], order: int = 3
) -> DataFrame:
    """Fit an AR model with an intercept on the first 90% of each series and predict all but the first ``order`` months.

    The ``test`` phase is forecast recursively, using earlier predictions in place of held-out values. Series that
    are shorter than two years or have no unique fit are omitted.
    """

    @pandas_udf("array<double>")
    def predict_udf(train_arrays: pd.Series, lengths: pd.Series) -> pd.Series:
        return pd.Series(
            [
                _predict_autoregression(values, n, order)
                for values, n in zip(train_arrays, lengths)
            ],
            dtype=object,
        )

    eligible_df = _with_training_values(series_df, keys).where(
        (col("n") >= MIN_AR_MONTHS) & varies("training")
    )
    predictions_df = eligible_df.select(
        "*", posexplode(predict_udf("training", "n")).alias("index", "predicted")
    )
    month_index = col("index") + order
    return predictions_df.select(
        *keys,
        month_end_after("first_month", month_index).alias("month_end"),
        when(month_index < size("training"), TRAIN).otherwise(TEST).alias("phase"),
        col("values")[month_index].alias("actual"),
        "predicted",
        (col("values")[month_index] - col("predicted")).alias("residual"),
    )


def sarima_models(series_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each series' lowest-AIC SARIMA model: orders, maximum-likelihood coefficients, noise variance and AIC.

    Every series gets one row, with a ``status`` of ``'ok'``, ``'short'`` (under 40 months) or ``'failed'``. A
    series that is fully explained by differencing has variance 0 and no AIC.
    """

    @pandas_udf(", ".join(f"{name} {dtype}" for name, dtype in _MODEL_FIELDS.items()))
    def search_udf(arrays: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(_to_model_record, search_stages(arrays)),
            columns=list(_MODEL_FIELDS),
            dtype=object,
        )

    models_df = collect_series_arrays(series_df, keys).withColumn(
        "model", search_udf(_null_if_too_short("values"))
    )
    return models_df.select(
        *keys, "n", _fit_status(col("model.p").isNotNull()), "model.*"
    )


def sarima_trials(series_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return every candidate fit from the :func:`sarima_models` search, to show how decisive the model selection was.

    ``step`` numbers each series' fits from 1. ``method`` is ``'least_squares'`` in the first stage and
    ``'likelihood'`` in the second. ``delta_aic`` is the AIC difference from the best fit with the same method,
    ``weight`` is the Akaike weight among those fits, and ``chosen`` flags the selected model. Short and failed series
    are omitted. A series that is fully explained by differencing has a single chosen row with a null AIC.
    """

    @pandas_udf(
        f"array<struct<{', '.join(f'{name}: {dtype}' for name, dtype in _TRIAL_FIELDS.items())}>>"
    )
    def search_udf(arrays: pd.Series) -> pd.Series:
        return pd.Series(
            list(map(_to_trial_records, search_stages(arrays))), dtype=object
        )

    eligible_df = collect_series_arrays(series_df, keys).where(
        col("n") >= MIN_SARIMA_MONTHS
    )
    trials_df = eligible_df.select(
        *keys, posexplode(search_udf("values")).alias("index", "trial")
    )
    trials_df = trials_df.select(
        *keys, (col("index") + 1).alias("step"), "trial.*"
    ).withColumn("aic", finite_or_null(col("aic")))
    method_window = Window.partitionBy(*keys, "method")
    relative_likelihood = exp(-col("delta_aic") / 2)
    selection_window = Window.partitionBy(*keys).orderBy(
        col("method") != _METHODS[-1], "aic", "step"
    )
    return trials_df.withColumn(
        "delta_aic", col("aic") - F.min("aic").over(method_window)
    ).withColumns(
        {
            "weight": relative_likelihood
            / F.sum(relative_likelihood).over(method_window),
            "chosen": row_number().over(selection_window) == 1,
        }
    )


def sarima_forecasts(
    series_df: DataFrame, keys: Sequence[str], horizon: int = 6, exact: bool = False
) -> DataFrame:
    """Backtest a SARIMA model on the last 10% of each series, then rerun the search on the full series and forecast.

    Every series gets one row with a ``status`` as in :func:`sarima_models` and, unless it is too short, a
    ``predictions`` array of ``(month_end, phase, actual, yhat)``. A failed fit leaves ``yhat`` null. Coefficients
    are estimated by conditional least squares or, if ``exact`` is set, by maximum likelihood, which is much slower.
    """

    @pandas_udf("array<double>")
    def forecast_udf(arrays: pd.Series, months: pd.Series) -> pd.Series:
        return pd.Series(
            list(map(_forecast, arrays, search_stages(arrays, exact), months)),
            dtype=object,
        )

    def to_prediction_struct(yhat: Column, index: Column) -> Column:
        month_index = size("training") + index
        return struct(
            month_end_after("first_month", month_index).alias("month_end"),
            when(month_index < col("n"), "backtest")
            .otherwise("forecast")
            .alias("phase"),
            get("values", month_index).alias("actual"),
            finite_or_null(yhat).alias("yhat"),
        )

    backtest_yhat = forecast_udf(
        _null_if_too_short("training"), col("n") - size("training")
    )
    forecast_yhat = forecast_udf(_null_if_too_short("values"), lit(horizon))
    predictions_df = _with_training_values(series_df, keys).withColumn(
        "predictions",
        transform(concat(backtest_yhat, forecast_yhat), to_prediction_struct),
    )
    succeeded = forall("predictions", lambda prediction: prediction["yhat"].isNotNull())
    return predictions_df.select(*keys, "n", _fit_status(succeeded), "predictions")


def _with_training_values(series_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return collect_series_arrays(series_df, keys).withColumn(
        "training", F.slice("values", 1, training_length(col("n")).cast("int"))
    )


def _null_if_too_short(values: str) -> Column:
    return when(col("n") >= MIN_SARIMA_MONTHS, col(values))


def _fit_status(succeeded: Column) -> Column:
    return (
        when(col("n") < MIN_SARIMA_MONTHS, "short")
        .when(succeeded, "ok")
        .otherwise("failed")
        .alias("status")
    )


def _predict_autoregression(
    train_values: np.ndarray, length: int, order: int
) -> np.ndarray | None:
    """Return predictions for month indices ``order`` to ``length - 1``, or None if the fit is rank-deficient."""
    mean = train_values.mean()
    std = train_values.std()
    scaled_values = list((train_values - mean) / std)
    windows = sliding_window_view(scaled_values, order + 1)
    design = np.column_stack([np.ones(len(windows)), windows[:, :-1]])
    coefficients, _, rank, _ = np.linalg.lstsq(design, windows[:, -1], rcond=1e-10)
    if rank <= order:
        return None
    while len(scaled_values) < length:
        scaled_values.append(
            coefficients[0] + coefficients[1:] @ scaled_values[-order:]
        )
    return mean + std * np.concatenate(
        [design @ coefficients, scaled_values[len(train_values) :]]
    )


def _to_model_record(stages: list[list[SarimaFit]]) -> tuple:
    if not stages:
        return (None,) * len(_MODEL_FIELDS)
    best_fit, models_tried = outcome(stages)
    return (
        *best_fit.orders,
        *best_fit.coefficients,
        best_fit.variance,
        best_fit.aic,
        models_tried,
    )


def _to_trial_records(stages: list[list[SarimaFit]]) -> list[dict]:
    return [
        dict(
            zip(
                _TRIAL_FIELDS,
                (method, *fit.orders, *fit.coefficients, fit.variance, fit.aic),
                strict=True,
            )
        )
        for method, fits in zip(_METHODS, stages)
        for fit in fits
    ]


def _forecast(
    values: np.ndarray | None, stages: list[list[SarimaFit]], months: int
) -> np.ndarray | None:
    if values is None:
        return None
    if stages:
        with suppress(*FITTING_ERRORS):
            return forecast(values, outcome(stages)[0], months)
    return np.full(months, np.nan)
