"""Profiling queries on the raw tables: data quality reports, distributions and plot data."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from questframe.operators.combining import union_by_name
from questframe.sources.accounts import ACCOUNT_ID, MEASURES, load_accounts
from questframe.sources.tables import write_output, read_table
from questframe.stats import density, profiling


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, columns and duplicate rows in each raw table."""
    table_names = (
        "leaderboard",
        "profile_responses",
        "player_activity",
        "price_quotes",
        "login_points",
    )
    return _for_each_table(spark, data_dir, table_names, profiling.duplicate_report)


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column and incomplete rows per table."""
    table_names = ("leaderboard", "player_activity", "price_quotes")
    return _for_each_table(spark, data_dir, table_names, profiling.missing_report)


def missing_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return accounts with missing values, flagging five examples per column, and write the full rows."""
    incomplete_df = write_output(
        profiling.find_incomplete_rows(load_accounts(spark, data_dir), ACCOUNT_ID),
        output,
        "incomplete_accounts",
    )
    return incomplete_df.select(ACCOUNT_ID, "missing_columns", "example_for")


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max, exact quartiles and skewness of each account measure."""
    return profiling.describe_columns(load_accounts(spark, data_dir), MEASURES)


def approx_price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each item's raw prices in a single pass: exact min and max, approximate quartiles and distinct count."""
    profile = profiling.approximate_profile(
        read_table(spark, data_dir, "price_quotes"), ["item_id"], "price"
    )
    return profile.withColumnsRenamed(
        {
            "min_value": "min_price",
            "max_value": "max_price",
            "distinct_values": "distinct_prices",
        }
    )


def column_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with ten equal-width bins for each account measure."""
    return density.column_histograms(load_accounts(spark, data_dir), MEASURES)


def bar_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group by character level and compute the count, min and max of each remaining measure."""
    other_measures = [name for name in MEASURES if name != "char_level"]
    return profiling.summarise_by_axis(
        load_accounts(spark, data_dir), "char_level", other_measures
    )


def pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram and a regression line for each pair of account measures."""
    return density.pair_density(load_accounts(spark, data_dir), MEASURES)


def kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a kernel density estimate of each account measure at 1,000 points."""
    return density.kernel_density(load_accounts(spark, data_dir), MEASURES)


def _for_each_table(
    spark: SparkSession,
    data_dir: str,
    table_names: tuple[str, ...],
    build_report: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    return union_by_name(
        build_report(read_table(spark, data_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in table_names
    )
