"""Classification and regression metrics, computed for any number of models at once.

``keys`` are the columns that identify a model and may be empty. Rows are partially aggregated to counts or sums
within each task, so the data may be heavily skewed towards one model.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_size,
    avg,
    bool_and,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    ln,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from questframe.functions.numeric import finite_or_null, ratio_or_zero
from questframe.operators.quantiles import exact_quantiles, rank_values

DECISION_THRESHOLD = 0.5
MIN_PROBABILITY = 1e-15


def model_key(keys: Sequence[str]) -> Column:
    """Pack ``keys`` into a ``model`` struct, which works as a join key even if they are null or there are none."""
    return struct(*keys, lit(0).alias("_any")).alias("model")


def unpack_model_key(df: DataFrame) -> DataFrame:
    """Expand a :func:`model_key` struct back into leading columns."""
    return df.select("model.*", *[name for name in df.columns if name != "model"]).drop(
        "_any"
    )


def accuracy(actual: Column, predicted: Column) -> Column:
    """Return an aggregate expression for the fraction of correct predictions, or 0 if there are no rows."""
    return ratio_or_zero(count_if(actual == predicted), count(actual))


def recall(actual: Column, predicted: Column, pos_label: int = 1) -> Column:
    """Return an aggregate expression for recall, or 0 if there are no actual positives."""
    return ratio_or_zero(
        count_if((actual == pos_label) & (predicted == pos_label)),
        count_if(actual == pos_label),
    )


def precision(actual: Column, predicted: Column, pos_label: int = 1) -> Column:
    """Return an aggregate expression for precision, or 0 if there are no predicted positives."""
    return recall(predicted, actual, pos_label)


def f1(actual: Column, predicted: Column, pos_label: int = 1) -> Column:
    """Return an aggregate expression for the harmonic mean of precision and recall, or 0 if both are 0."""
    true_positives = count_if((actual == pos_label) & (predicted == pos_label))
    return ratio_or_zero(
        2 * true_positives,
        count_if(actual == pos_label) + count_if(predicted == pos_label),
    )


def r2(actual: Column, predicted: Column) -> Column:
    """Return an aggregate expression for the coefficient of determination, or null if ``actual`` is constant."""
    error = actual - predicted
    return when(F.min(actual) < F.max(actual), 1 - avg(error * error) / var_pop(actual))


def roc_auc(df: DataFrame, keys: Sequence[str], label: str, score: str) -> DataFrame:
    """Compute the exact ROC AUC of ``score`` per model. Tied positive-negative pairs count as half."""
    predictions = df.select(
        model_key(keys), col(score).alias("score"), (col(label) == 1).alias("positive")
    )
    return unpack_model_key(_compute_roc_auc(predictions))


def confusion_matrix(
    df: DataFrame, keys: Sequence[str], actual: str, predicted: str
) -> DataFrame:
    """Count the ``cases`` for every pair of actual and predicted class per model, including zero counts."""
    counts = _confusion_counts(df, keys, actual, predicted)
    classes = counts.select("model", explode(array("actual", "predicted"))).distinct()
    class_pairs = classes.toDF("model", "actual").join(
        classes.toDF("model", "predicted"), "model"
    )
    matrix = class_pairs.join(counts, ["model", "actual", "predicted"], "left").fillna(
        {"cases": 0}
    )
    return unpack_model_key(matrix.toDF("model", actual, predicted, "cases"))


def classification_report(
    df: DataFrame, keys: Sequence[str], actual: str, predicted: str
) -> DataFrame:
    """Report per-class precision, recall, F1 and support, macro and weighted averages, and accuracy for each model."""
    label, case_count = col("label"), col("cases")
    is_actual = col("actual") == label
    is_predicted = col("predicted") == label
    true_positives, support, predicted_positives = (
        F.sum(when(condition, case_count).otherwise(0))
        for condition in (
            is_actual & is_predicted,
            is_actual,
            is_predicted,
        )
    )
    class_metrics = (
        _confusion_counts(df, keys, actual, predicted)
        .withColumn("label", explode(array_distinct(array("actual", "predicted"))))
        .groupBy("model", "label")
        .agg(
            ratio_or_zero(true_positives, predicted_positives).alias("precision"),
            ratio_or_zero(true_positives, support).alias("recall"),
            ratio_or_zero(2 * true_positives, predicted_positives + support).alias(
                "f1"
            ),
            support.alias("support"),
            true_positives.alias("hits"),
        )
    )
    metric_names = ("precision", "recall", "f1")
    total_support = F.sum("support")

    def average_metrics(kind: str, weight: Column) -> Column:
        means = [
            (F.sum(col(name) * weight) / F.sum(weight)).alias(name)
            for name in metric_names
        ]
        return struct(
            lit(kind).alias("row_kind"),
            lit("").alias("label"),
            *means,
            total_support.alias("support")
        )

    model_metrics = class_metrics.groupBy("model").agg(
        array(
            average_metrics("macro", lit(1)),
            average_metrics("weighted", col("support")),
        ).alias("summaries"),
        (F.sum("hits") / total_support).alias("accuracy"),
    )
    class_rows = class_metrics.join(model_metrics, "model").select(
        "model",
        lit("class").alias("row_kind"),
        label.cast("string"),
        *metric_names,
        "support",
        "accuracy"
    )
    return unpack_model_key(
        class_rows.unionByName(
            model_metrics.select("model", inline("summaries"), "accuracy")
        )
    )


def classification_scores(
    df: DataFrame,
    keys: Sequence[str],
    label: str,
    score: str,
    tag_columns: tuple[str, str] | None = None,
) -> DataFrame:
    """Compute nine binary classification metrics per model, treating ``score`` as the probability that ``label`` is 1.

    The metrics use the ``n`` rows with a label of 0 or 1 and a score in [0, 1], and are null if there are none. If
    ``tag_columns`` names the actual and predicted tag arrays, their sample-averaged F1 is added.
    """
    is_valid = col(label).isin(0, 1) & col(score).between(0, 1)
    actual = when(is_valid, col(label))
    probability = when(is_valid, col(score))
    predicted = (probability > DECISION_THRESHOLD).cast("int")
    n = count(actual)
    true_class_probability = when(actual == 1, probability).otherwise(1 - probability)
    metrics = {
        "accuracy": accuracy(actual, predicted),
        "precision": precision(actual, predicted),
        "recall": recall(actual, predicted),
        "f1": f1(actual, predicted),
        "jaccard": ratio_or_zero(
            count_if(actual + predicted == 2), count_if(actual + predicted > 0)
        ),
        "f1_weighted": sum(
            f1(actual, predicted, class_id) * count_if(actual == class_id)
            for class_id in (0, 1)
        )
        / n,
        "neg_log_loss": avg(
            when(is_valid, ln(greatest(true_class_probability, lit(MIN_PROBABILITY))))
        ),
        "neg_brier_score": -avg((probability - actual) ** 2),
    }
    aggregates = [
        n.alias("n"),
        *[when(n > 0, value).alias(name) for name, value in metrics.items()],
    ]
    tag_metrics = (
        {"f1_samples": avg(_set_f1(*map(col, tag_columns)))} if tag_columns else {}
    )
    scored = df.groupBy(model_key(keys)).agg(
        *aggregates, *[value.alias(name) for name, value in tag_metrics.items()]
    )
    valid_df = df.filter(is_valid).select(
        model_key(keys), probability.alias("score"), (actual == 1).alias("positive")
    )
    joined = scored.join(_compute_roc_auc(valid_df), "model", "left")
    return unpack_model_key(
        joined.select("model", "n", *metrics, "roc_auc", *tag_metrics)
    )


def regression_scores(
    df: DataFrame, keys: Sequence[str], actual: str, predicted: str
) -> DataFrame:
    """Compute nine regression metrics per model over the rows where both values are finite.

    A deviance is null if any of those values is outside its domain.
    """
    y, p = col("y"), col("p")
    error = y - p
    pairs = df.select(
        model_key(keys),
        finite_or_null(col(actual)).alias("y"),
        finite_or_null(col(predicted)).alias("p"),
    )
    valid_df = pairs.dropna(subset=["y", "p"]).withColumn("distance", F.abs(error))

    def mean_deviance(in_domain: Column, half_deviance: Column) -> Column:
        return when(bool_and(in_domain), 2 * avg(when(in_domain, half_deviance)))

    poisson = mean_deviance(
        (y >= 0) & (p > 0), when(y == 0, 0.0).otherwise(y * ln(y / p)) - y + p
    )
    gamma = mean_deviance((y > 0) & (p > 0), ln(p / y) + y / p - 1)
    metrics = {
        "n": count("*"),
        "explained_variance": when(
            F.min(y) < F.max(y), 1 - var_pop(error) / var_pop(y)
        ),
        "r2": r2(y, p),
        "max_error": F.max("distance"),
        "neg_mean_absolute_error": -avg("distance"),
        "neg_mean_squared_error": -avg(error * error),
        "neg_root_mean_squared_error": -sqrt(avg(error * error)),
    }
    deviances = {
        "neg_mean_poisson_deviance": -poisson,
        "neg_mean_gamma_deviance": -gamma,
    }
    scored = valid_df.groupBy("model").agg(
        *[value.alias(name) for name, value in (metrics | deviances).items()]
    )
    joined = scored.join(
        exact_quantiles(valid_df, ["model"], "distance", {"median": 0.5}), "model"
    )
    neg_median_error = (-col("median")).alias("neg_median_absolute_error")
    return unpack_model_key(
        joined.select("model", *metrics, neg_median_error, *deviances)
    )


def _confusion_counts(
    df: DataFrame, keys: Sequence[str], actual: str, predicted: str
) -> DataFrame:
    predictions = df.select(
        model_key(keys), col(actual).alias("actual"), col(predicted).alias("predicted")
    )
    return (
        predictions.dropna()
        .groupBy("model", "actual", "predicted")
        .agg(count("*").alias("cases"))
    )


def _compute_roc_auc(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC from the Mann-Whitney U statistic: per positive, count lower negatives and half the tied ones."""
    positive = col("positive").cast("int")
    ranked = rank_values(
        predictions, ["model"], "score", weight=1 - positive, positives=F.sum(positive)
    )
    u_statistic = F.sum(col("positives") * (col("below") + col("ties") / 2))
    num_pairs = F.sum("positives").cast("double") * F.max("total")
    return ranked.groupBy("model").agg(
        try_divide(u_statistic, num_pairs).alias("roc_auc")
    )


def _set_f1(actual: Column, predicted: Column) -> Column:
    actual_tags, predicted_tags = (
        array_distinct(array_compact(tags)) for tags in (actual, predicted)
    )
    overlap = array_size(array_intersect(actual_tags, predicted_tags))
    return ratio_or_zero(
        2 * overlap, array_size(actual_tags) + array_size(predicted_tags)
    )
