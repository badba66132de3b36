"""Operators on raw observations, where a single series may be too large for one task."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, lit, when

from questframe.operators.ordering import with_row_position, with_lag
from questframe.operators.splitting import TEST, TRAIN

TRAIN_FRACTION = 0.9


def training_length(length: Column, train_fraction: float = TRAIN_FRACTION) -> Column:
    """Return the training set size, ``floor(length * train_fraction)``, using decimals to avoid floating-point error."""
    return floor(length * lit(Decimal(str(train_fraction)))).cast("bigint")


def first_difference(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_column: str
) -> DataFrame:
    """Add a ``subtracted`` column holding each value minus the previous one, or null if either is null."""
    lagged_df = with_lag(df, keys, order_by, value_column, "subtracted")
    return lagged_df.withColumn("subtracted", col(value_column) - col("subtracted"))


def chronological_split(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    train_fraction: float = TRAIN_FRACTION,
) -> DataFrame:
    """Add a 1-based ``seq`` per series and a ``split`` column that labels earlier rows train and later rows test."""
    indexed_df = with_row_position(df, keys, order_by, "seq", "_length")
    split = when(
        col("seq") < training_length(col("_length"), train_fraction), TRAIN
    ).otherwise(TEST)
    return indexed_df.withColumns({"seq": col("seq") + 1, "split": split}).drop(
        "_length"
    )
