"""Train/test splits, cross-validation folds and class weights.

Sizes are exact, and the assignment depends only on the ids and the seed, not on row order, partitioning or
retries. Rows are numbered within slices, so class imbalance does not cause task skew.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, ceil, col, count, lit, struct, when

from questframe.operators.ordering import (
    DRAW,
    SLICE,
    slice_randomly,
    with_row_position,
    with_running_total,
)
from questframe.scratch import checkpoint

TRAIN, TEST = "train", "test"


def with_group_positions(
    df: DataFrame, id_column: str, seed: int | None = None, **groupings: Sequence[str]
) -> DataFrame:
    """For each keyword argument, add a struct of the row's 0-based ``position`` in its group and the group ``size``.

    Each keyword's value lists the grouping columns and may be empty. Rows are ordered by id, or
    pseudo-randomly if ``seed`` is given.
    """
    positioned_df = sliced_df = (
        df if seed is None else slice_randomly(df, id_column, seed)
    )
    for name, keys in groupings.items():
        if seed is None:
            positioned_df = with_row_position(
                positioned_df, keys, [id_column], "_position", "_size"
            )
        else:
            positioned_df = with_running_total(
                positioned_df,
                keys,
                [DRAW, id_column],
                lit(1),
                "_position",
                "_size",
                sliced_df,
            )
        group_position = struct(
            col("_position").alias("position"), col("_size").alias("size")
        )
        positioned_df = positioned_df.withColumn(name, group_position).drop(
            "_position", "_size"
        )
    return positioned_df.drop(SLICE, DRAW)


def split_from_position(
    group_position: Column, test_fraction: float, round_up: bool = False
) -> Column:
    """Label the first ``test_fraction`` of a group ``'test'`` and the rest ``'train'``, rounding to the nearest row or up."""
    test_size = group_position["size"] * lit(Decimal(str(test_fraction)))
    return when(
        group_position["position"]
        < (ceil(test_size) if round_up else F.round(test_size)),
        TEST,
    ).otherwise(TRAIN)


def fold_from_position(group_position: Column, num_folds: int) -> Column:
    """Return the 0-based fold index for a group split into contiguous folds. Earlier folds take the remainder."""

    def int_div(dividend: Column, divisor: Column) -> Column:
        return call_function("div", dividend, divisor)

    position = group_position["position"]
    base_size = int_div(group_position["size"], lit(num_folds))
    remainder = group_position["size"] % num_folds
    in_larger_fold = position < remainder * (base_size + 1)
    return (
        when(in_larger_fold, int_div(position, base_size + 1))
        .otherwise(int_div(position - remainder, base_size))
        .cast("int")
    )


def shuffle_split(
    df: DataFrame, id_column: str, test_fraction: float = 0.25, seed: int = 17
) -> DataFrame:
    """Add a ``split`` column that assigns a random ``test_fraction`` of the rows, rounded up, to the test set."""
    positioned_df = with_group_positions(df, id_column, seed, split=[])
    return positioned_df.withColumn(
        "split", split_from_position(col("split"), test_fraction, round_up=True)
    )


def stratified_split(
    df: DataFrame,
    id_column: str,
    label: str,
    test_fraction: float = 0.25,
    seed: int = 17,
) -> DataFrame:
    """Add a ``split`` column that assigns a random ``test_fraction`` of each class to the test set."""
    return with_group_positions(df, id_column, seed, split=[label]).withColumn(
        "split", split_from_position(col("split"), test_fraction)
    )


def assign_folds(
    df: DataFrame,
    id_column: str,
    num_folds: int,
    label: str | None = None,
    seed: int | None = None,
) -> DataFrame:
    """Add a ``fold`` column of contiguous blocks in id order, shuffled if ``seed`` is given and stratified if ``label`` is."""
    positioned_df = with_group_positions(
        df, id_column, seed, fold=[label] if label else []
    )
    return positioned_df.withColumn("fold", fold_from_position(col("fold"), num_folds))


def class_weights(df: DataFrame, label: str) -> DataFrame:
    """Return each class's ``row_count``, ``share`` and balanced ``weight``, which gives all classes equal total weight."""
    class_counts = checkpoint(
        df.dropna(subset=label).groupBy(label).agg(count("*").alias("row_count"))
    )
    num_rows, num_classes = (
        class_counts.agg(aggregate).scalar()
        for aggregate in (F.sum("row_count"), count("*"))
    )
    class_size = col("row_count").cast("double")
    return class_counts.select(
        "*",
        (class_size / num_rows).alias("share"),
        (num_rows / (num_classes * class_size)).alias("weight"),
    )
