"""Correlation and hypothesis testing queries on account measures."""

from pyspark.sql import DataFrame, SparkSession

from questframe.sources.accounts import HOURS_NEXT, LAPSED, MEASURES, load_accounts
from questframe.stats import correlation, hypothesis
from questframe.stats.kendall import kendall_tau


def corr_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of every pair of account measures."""
    return correlation.correlation_matrix(load_accounts(spark, data_dir), MEASURES)


def target_correlation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's Pearson and Spearman correlation with next month's play time, ranked weakest first."""
    return correlation.rank_by_correlation(
        load_accounts(spark, data_dir), MEASURES, HOURS_NEXT
    )


def corr_kendall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact Kendall's tau between each measure and next month's play time."""
    return kendall_tau(load_accounts(spark, data_dir), MEASURES, HOURS_NEXT)


def shapiro_wilk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Shapiro-Wilk normality test on each account measure."""
    return hypothesis.shapiro_wilk(load_accounts(spark, data_dir), MEASURES)


def two_sample_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a t-test and a z-test per realm for a difference in mean play time between two months."""
    accounts_df = load_accounts(spark, data_dir).dropna(subset="realm")
    results_df = hypothesis.two_sample_tests(
        accounts_df, ["realm"], "hours_prior", "hours_last"
    )
    return results_df.withColumnsRenamed({"n_first": "n_prior", "n_second": "n_last"})


def sample_size_by_realm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each realm's lapse rate and the sample size required to detect an increase of one percentage point."""
    return hypothesis.required_sample_sizes(
        load_accounts(spark, data_dir).dropna(subset="realm"), ["realm"], LAPSED
    )
