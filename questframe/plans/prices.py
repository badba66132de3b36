"""Time series queries on auction prices, with one series per item."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from questframe.functions.numeric import finite_or_null
from questframe.operators.ordering import drop_copies
from questframe.operators.splitting import TRAIN
from questframe.sources.tables import write_output, read_table
from questframe.stats.profiling import describe_groups
from questframe.timeseries import diagnostics, forecasting, monthly, observations

ITEM_KEYS = ("item_id",)
QUOTE_ORDER = ("quoted_at", "quote_id")


def first_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price difference between each quote and the previous quote for the same item."""
    return observations.first_difference(
        _load_quotes(spark, data_dir), ITEM_KEYS, QUOTE_ORDER, "price"
    )


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each item's quotes chronologically into 90% train and 10% test, excluding null prices."""
    priced_quotes = _load_quotes(spark, data_dir).dropna(subset="price").drop("price")
    return observations.chronological_split(priced_quotes, ITEM_KEYS, QUOTE_ORDER).drop(
        "quoted_at"
    )


def monthly_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each item's prices to monthly means from its first price onward, filling gaps by time interpolation."""
    return monthly.fill_missing_months(
        monthly.monthly_means(
            _load_quotes(spark, data_dir), ITEM_KEYS, "quoted_at", "price"
        ),
        ITEM_KEYS,
    )


def autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of each monthly series up to lag 100."""
    return diagnostics.autocorrelation(_load_monthly_series(spark, data_dir), ITEM_KEYS)


def partial_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the partial autocorrelation of each monthly series up to lag 50."""
    return diagnostics.partial_autocorrelation(
        _load_monthly_series(spark, data_dir), ITEM_KEYS
    )


def adf_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the augmented Dickey-Fuller unit root test on each monthly series."""
    return diagnostics.adf_test(_load_monthly_series(spark, data_dir), ITEM_KEYS)


def seasonal_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each monthly series into multiplicative trend, yearly seasonal and residual components."""
    return diagnostics.seasonal_decompose(
        _load_monthly_series(spark, data_dir), ITEM_KEYS
    )


def ar_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return AR(3) predictions for each series and write summary statistics of the training residuals."""
    predictions = write_output(
        forecasting.autoregression(_load_monthly_series(spark, data_dir), ITEM_KEYS),
        output,
        "ar_predictions",
    )
    write_output(
        describe_groups(
            predictions.filter(col("phase") == TRAIN), ITEM_KEYS, "residual"
        ),
        output,
        "ar_residuals",
    )
    return predictions


def sarima_order_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a SARIMA model for each monthly series by stepwise search and return its orders, coefficients and AIC."""
    return forecasting.sarima_models(_load_monthly_series(spark, data_dir), ITEM_KEYS)


def sarima_search_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every SARIMA candidate in each series' stepwise search, with its AIC, weight and selection flag."""
    return forecasting.sarima_trials(_load_monthly_series(spark, data_dir), ITEM_KEYS)


def price_backtest_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return a SARIMA backtest and a six-month forecast for each series.

    Writes the forecast rows to ``price_forecasts``, and series that are too short or fail to fit to ``skipped_series``.
    """
    models_df = write_output(
        forecasting.sarima_forecasts(_load_monthly_series(spark, data_dir), ITEM_KEYS),
        output,
        "price_models",
    )
    predictions = models_df.select(*ITEM_KEYS, inline("predictions"))
    write_output(
        predictions.filter(col("phase") == "forecast").drop("phase", "actual"),
        output,
        "price_forecasts",
    )
    write_output(
        models_df.filter(col("status") != "ok").drop("predictions"),
        output,
        "skipped_series",
    )
    return predictions


def _load_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    quotes = drop_copies(read_table(spark, data_dir, "price_quotes"), "quote_id")
    return quotes.select(
        "quote_id", "item_id", "quoted_at", finite_or_null(col("price")).alias("price")
    )


def _load_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly.monthly_series(
        _load_quotes(spark, data_dir), ITEM_KEYS, "quoted_at", "price"
    )
