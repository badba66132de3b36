"""Train and save a lapse model from raw accounts, and use it to score every account."""

import json
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from questframe.models import metrics
from questframe.models.linear import LinearModel
from questframe.models.logistic import fit_logistic, with_probability
from questframe.operators.scaling import MedianImputer, Standardiser, log_scale
from questframe.operators.splitting import TEST, TRAIN, stratified_split
from questframe.scratch import ScratchSpace
from questframe.sources import files
from questframe.sources.accounts import ACCOUNT_ID, LAPSED, MEASURES
from questframe.sources.tables import write_output

SKEWED_FEATURES = ("days_idle", "session_count", "gold_spent", "hours_last")


@dataclass(frozen=True)
class LapseModel:
    """Fitted preprocessing and model parameters. ``log_odds`` is None unless the training set had both classes."""

    imputer: MedianImputer
    standardiser: Standardiser
    log_odds: LinearModel | None

    @classmethod
    def fit(cls, train_df: DataFrame) -> Self:
        """Fit the median imputer, then the standardiser on the imputed features, then the logistic regression."""
        imputer = MedianImputer.fit(train_df, MEASURES)
        preprocessor = cls(
            imputer,
            Standardiser.fit(
                log_scale(imputer.transform(train_df), SKEWED_FEATURES), MEASURES
            ),
            None,
        )
        return replace(
            preprocessor,
            log_odds=fit_logistic(
                preprocessor.prepare(train_df), ACCOUNT_ID, MEASURES, LAPSED
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written to ``path`` by :meth:`save`."""
        if (text := files.read_text_file(spark, path)) is None:
            raise FileNotFoundError(path)
        params = json.loads(text)
        log_odds = params["log_odds"] and LinearModel(*params["log_odds"])
        return cls(
            MedianImputer(params["medians"]),
            Standardiser(params["means"], params["deviations"]),
            log_odds,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a single JSON file."""
        log_odds = self.log_odds and (
            self.log_odds.intercept,
            self.log_odds.coefficients,
        )
        params = {**vars(self.imputer), **vars(self.standardiser), "log_odds": log_odds}
        files.write_text_file(spark, path, json.dumps(params, indent=2))

    def prepare(self, accounts: DataFrame) -> DataFrame:
        """Impute, round, log-transform and standardise. Features with no values in the training set become 0."""
        scaled = self.standardiser.transform(
            log_scale(self.imputer.transform(accounts), SKEWED_FEATURES)
        )
        return scaled.fillna(0.0, list(MEASURES))

    def score(self, accounts: DataFrame) -> DataFrame:
        """Replace the features, which may have missing values, with the lapse ``probability`` and ``prediction``."""
        return with_probability(self.prepare(accounts), self.log_odds).drop(*MEASURES)


def train_lapse_model(spark: SparkSession, accounts: str, output: str) -> DataFrame:
    """Train on a stratified three-quarter split of the labelled accounts, and return scores for all accounts.

    Writes ``model.json``, ``scores``, and the test set's ``confusion_matrix`` and ``report`` to ``output``.
    """
    accounts_df = spark.read.parquet(accounts).select(ACCOUNT_ID, LAPSED, *MEASURES)
    is_labelled = col(LAPSED).isin(0, 1).eqNullSafe(True)
    with ScratchSpace(spark) as scratch:
        labelled = scratch.store(
            stratified_split(accounts_df.filter(is_labelled), ACCOUNT_ID, LAPSED),
            "split",
        )
        model = LapseModel.fit(labelled.filter(col("split") == TRAIN))
        all_accounts = labelled.unionByName(
            accounts_df.filter(~is_labelled).withColumn("split", lit("unlabelled"))
        )
        scores = write_output(
            model.score(all_accounts.select(ACCOUNT_ID, LAPSED, "split", *MEASURES)),
            output,
            "scores",
        )
    model.save(spark, f"{output}/model.json")

    label_columns = [col(name).cast("string") for name in (LAPSED, "prediction")]
    test_df = scores.filter(col("split") == TEST).select("split", *label_columns)
    write_output(
        metrics.confusion_matrix(test_df, ["split"], LAPSED, "prediction"),
        output,
        "confusion_matrix",
    )
    write_output(
        metrics.classification_report(test_df, ["split"], LAPSED, "prediction"),
        output,
        "report",
    )
    return scores


def score_accounts(
    spark: SparkSession, accounts: str, model: str, output: str
) -> DataFrame:
    """Score accounts with a saved ``model.json``, without refitting, and write the result to ``<output>/scores``."""
    accounts_df = spark.read.parquet(accounts).select(ACCOUNT_ID, *MEASURES)
    return write_output(
        LapseModel.load(spark, model).score(accounts_df), output, "scores"
    )
