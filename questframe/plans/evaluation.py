"""Queries that evaluate logged predictions from external models."""

from pyspark.sql import DataFrame, SparkSession

from questframe.models import cluster_metrics, metrics
from questframe.sources.tables import read_table

MODEL_KEYS = ("model_name",)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's predictions by actual and predicted class, including zero counts."""
    return metrics.confusion_matrix(
        _load_prediction_log(spark, data_dir),
        MODEL_KEYS,
        "actual_class",
        "predicted_class",
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per model and class, plus accuracy and macro and weighted averages."""
    return metrics.classification_report(
        _load_prediction_log(spark, data_dir),
        MODEL_KEYS,
        "actual_class",
        "predicted_class",
    )


def classification_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ten classification metrics for each model's binary and multi-label predictions."""
    tag_cols = ("actual_tags", "predicted_tags")
    return metrics.classification_scores(
        _load_prediction_log(spark, data_dir),
        MODEL_KEYS,
        "actual_flag",
        "flag_score",
        tag_cols,
    )


def clustering_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute eight clustering metrics comparing each model's clusters with the ground-truth classes."""
    return cluster_metrics.clustering_scores(
        _load_prediction_log(spark, data_dir), MODEL_KEYS, "actual_class", "cluster_no"
    )


def regression_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute nine regression metrics for each model's predicted hours."""
    return metrics.regression_scores(
        _load_prediction_log(spark, data_dir),
        MODEL_KEYS,
        "actual_hours",
        "predicted_hours",
    )


def _load_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_log")
