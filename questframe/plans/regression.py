"""Regression queries that predict next month's play time from the account measures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from questframe.models.linear import Regression, summarise_scores
from questframe.operators.cleaning import keep_finite_rows
from questframe.operators.reshaping import create_literal_table
from questframe.sources.accounts import (
    ACCOUNT_ID,
    HOURS_NEXT,
    MEASURES,
    load_accounts_with_finite_measures,
)
from questframe.sources.tables import write_output


def linear_regression(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a least-squares model and return its coefficients and R-squared.

    Also writes the model so that it can be loaded with ``LinearModel.from_table``.
    """
    regression = Regression.of(_load_examples(spark, data_dir), MEASURES, HOURS_NEXT)
    model = regression.fit()
    coefficients_df = write_output(model.to_table(spark), output, "linear_model")
    return coefficients_df.withColumns(
        {
            "r2": lit(regression.r2(model)).cast("double"),
            "n": lit(regression.rows().n).cast("bigint"),
        }
    )


def regression_cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation of least squares, lasso and ridge, and return each fold's held-out R-squared."""
    regression = Regression.in_folds(
        _load_examples(spark, data_dir), ACCOUNT_ID, MEASURES, HOURS_NEXT
    )
    rows = []
    for model_type in ("linear", "lasso", "ridge"):
        scores = regression.cross_validate(model_type)
        rows += [
            (
                model_type,
                fold,
                regression.folds[fold].n,
                score,
                *summarise_scores(scores),
            )
            for fold, score in enumerate(scores)
        ]
    schema = "model string, fold int, test_rows bigint, test_score double, mean_score double, std_score double"
    return create_literal_table(spark, rows, schema)


def alpha_search(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Grid-search seven alpha values for lasso and ridge, and return the mean cross-validation scores.

    Also refits each model with its best alpha and writes it.
    """
    regression = Regression.in_folds(
        _load_examples(spark, data_dir), ACCOUNT_ID, MEASURES, HOURS_NEXT
    )
    rows = []
    for model_type in ("lasso", "ridge"):
        mean_scores, best_alpha = regression.search_alpha(model_type)
        rows += [
            (model_type, alpha, mean_score, alpha == best_alpha)
            for alpha, mean_score in mean_scores.items()
        ]
        write_output(
            regression.fit(model_type, best_alpha)
            .to_table(spark)
            .withColumn("alpha", lit(best_alpha)),
            output,
            f"{model_type}_model",
        )
    return create_literal_table(
        spark, rows, "model string, alpha double, mean_score double, is_best boolean"
    )


def _load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return keep_finite_rows(
        load_accounts_with_finite_measures(spark, data_dir, HOURS_NEXT), [HOURS_NEXT]
    )
