"""Feature preparation queries for account measures: scaling, imputation, class balancing and splitting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc, posexplode

from questframe.operators import cleaning, scaling, splitting
from questframe.operators.oversampling import smote
from questframe.operators.reshaping import create_literal_table
from questframe.sources.accounts import (
    ACCOUNT_ID,
    ENGAGEMENT,
    LAPSED,
    MEASURES,
    load_accounts,
    load_lapse_examples,
    load_accounts_with_finite_measures,
)
from questframe.sources.tables import write_output
from questframe.spatial.neighbours import nearest_neighbours

SKEWED_MEASURES = ("days_idle", "session_count", "gold_spent", "hours_last")
SPLIT_SEED = 17
NEIGHBOUR_TOLERANCE = 1.0


def log_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-transform the four skewed measures."""
    return scaling.log_scale(
        load_accounts(spark, data_dir).select(ACCOUNT_ID, *SKEWED_MEASURES),
        SKEWED_MEASURES,
    )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise each measure to zero mean and unit variance."""
    measures_df = _load_measures(spark, data_dir)
    return scaling.Standardiser.fit(measures_df, MEASURES).transform(measures_df)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values with each measure's median, and round all values to whole numbers."""
    measures_df = _load_measures(spark, data_dir)
    return scaling.MedianImputer.fit(measures_df, MEASURES).transform(measures_df)


def fill_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing values in each measure with 0."""
    return cleaning.fill_constant(_load_measures(spark, data_dir), MEASURES)


def quantile_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Bin each measure into quartiles 1 to 4, and write the list of columns skipped for duplicate bin edges."""
    measures_df = _load_measures(spark, data_dir)
    scorer = scaling.QuantileScorer.fit(measures_df, MEASURES)
    skipped_columns = [(name, list(scorer.edges[name])) for name in scorer.tied_columns]
    write_output(
        create_literal_table(
            spark, skipped_columns, "feature string, edges array<double>"
        ),
        output,
        "skipped_columns",
    )
    return scorer.transform(measures_df)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count, share and balanced class weight of each engagement class."""
    return splitting.class_weights(load_accounts(spark, data_dir), ENGAGEMENT)


def train_test_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled accounts to train/test splits: a 25% shuffle split, and 25% and 33% stratified splits."""
    positions_df = splitting.with_group_positions(
        _load_labelled_accounts(spark, data_dir),
        ACCOUNT_ID,
        SPLIT_SEED,
        overall=[],
        in_class=[ENGAGEMENT],
    )
    return positions_df.select(
        ACCOUNT_ID,
        ENGAGEMENT,
        splitting.split_from_position(col("overall"), 0.25, round_up=True).alias(
            "shuffle_split"
        ),
        splitting.split_from_position(col("in_class"), 0.25).alias("stratified_25"),
        splitting.split_from_position(col("in_class"), 0.33).alias("stratified_33"),
    )


def fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled accounts to five contiguous, ten stratified and five shuffled cross-validation folds."""
    positions_df = splitting.with_group_positions(
        _load_labelled_accounts(spark, data_dir),
        ACCOUNT_ID,
        overall=[],
        in_class=[ENGAGEMENT],
    )
    return splitting.with_group_positions(
        positions_df, ACCOUNT_ID, SPLIT_SEED, shuffled=[]
    ).select(
        ACCOUNT_ID,
        ENGAGEMENT,
        splitting.fold_from_position(col("overall"), 5).alias("contiguous_fold"),
        splitting.fold_from_position(col("in_class"), 10).alias("stratified_fold"),
        splitting.fold_from_position(col("shuffled"), 5).alias("shuffled_fold"),
    )


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance the lapse examples with SMOTE, oversampling the minority class to the size of the majority class."""
    return smote(load_lapse_examples(spark, data_dir), ACCOUNT_ID, MEASURES, LAPSED)


def smote_neighbours_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest same-class neighbours for each account outside the majority engagement class."""
    accounts_df = load_accounts_with_finite_measures(
        spark, data_dir, ENGAGEMENT
    ).dropna(subset=ENGAGEMENT)
    majority_class_df = (
        accounts_df.groupBy(ENGAGEMENT)
        .count()
        .orderBy(desc("count"), ENGAGEMENT)
        .limit(1)
    )
    minority_df = accounts_df.join(
        broadcast(majority_class_df), ENGAGEMENT, "left_anti"
    )
    neighbours_df = nearest_neighbours(
        minority_df, ACCOUNT_ID, MEASURES, ENGAGEMENT, slack=NEIGHBOUR_TOLERANCE
    )
    return neighbours_df.select(
        ACCOUNT_ID, ENGAGEMENT, posexplode("neighbours").alias("index", "neighbour")
    ).select(
        ACCOUNT_ID,
        (col("index") + 1).alias("place"),
        ENGAGEMENT,
        "neighbour.neighbour_id",
        "neighbour.distance",
    )


def _load_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_accounts(spark, data_dir).select(ACCOUNT_ID, *MEASURES)


def _load_labelled_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        load_accounts(spark, data_dir)
        .select(ACCOUNT_ID, ENGAGEMENT)
        .dropna(subset=ENGAGEMENT)
    )
