"""Loaders for the account table shared by the profiling, feature and model queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from questframe.operators.cleaning import keep_finite_rows
from questframe.sources.tables import read_table

ACCOUNT_ID = "account_id"
MEASURES = (
    "char_level",
    "item_level",
    "days_idle",
    "session_count",
    "gold_spent",
    "hours_prior",
    "hours_last",
    "latency_ms",
)
# Label columns, observed one month after the measures.
HOURS_NEXT = "hours_next"
LAPSED = "lapsed"
ENGAGEMENT = "engagement"


def load_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw account table, with one row per account."""
    return read_table(spark, data_dir, "player_activity")


def load_accounts_with_finite_measures(
    spark: SparkSession, data_dir: str, *label_cols: str
) -> DataFrame:
    """Load the ID, measures and ``label_cols`` of accounts whose measures are all finite."""
    return keep_finite_rows(load_accounts(spark, data_dir), MEASURES).select(
        ACCOUNT_ID, *MEASURES, *label_cols
    )


def load_lapse_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load accounts with finite measures and a ``lapsed`` label of 0 or 1."""
    return load_accounts_with_finite_measures(spark, data_dir, LAPSED).filter(
        col(LAPSED).isin(0, 1)
    )
