import itertools
import math

import numpy as np
import pandas as pd
import pytest

from questframe.models import metrics
from questframe.models.cluster_metrics import clustering_scores
from tests.helpers import (
    INF,
    NAN,
    to_sorted_pandas,
    create_df_from_columns,
    collect_tuples,
)


def test_metrics_include_classes_missing_from_labels_or_predictions(spark):
    df = create_df_from_columns(
        spark, actual=["a", "a", "b", None], predicted=["a", "A", "a", "b"]
    )
    matrix = collect_tuples(metrics.confusion_matrix(df, [], "actual", "predicted"))
    assert [count for *_, count in matrix] == [0, 0, 0, 1, 1, 0, 0, 1, 0]
    assert collect_tuples(
        metrics.classification_report(df, [], "actual", "predicted")
    ) == [
        ("class", "A", 0, 0, 0, 0, 1 / 3),
        ("class", "a", 0.5, 0.5, 0.5, 2, 1 / 3),
        ("class", "b", 0, 0, 0, 1, 1 / 3),
        ("macro", "", 1 / 6, 1 / 6, 1 / 6, 3, 1 / 3),
        ("weighted", "", 1 / 3, 1 / 3, 1 / 3, 3, 1 / 3),
    ]


def test_roc_auc_matches_pairwise_reference(spark, either_size):
    rng = np.random.default_rng(6)
    labels = rng.integers(0, 2, 300)
    scores = (rng.random(300) + 0.3 * labels).round(1)
    expected = (
        np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1
    ) / 2
    df = create_df_from_columns(spark, flag=labels, score=scores)
    assert collect_tuples(metrics.roc_auc(df, [], "flag", "score")) == [
        (pytest.approx(expected),)
    ]


def test_classification_scores_with_single_class_and_invalid_inputs(spark):
    df = create_df_from_columns(
        spark,
        name=["negatives", "negatives", "negatives", "unusable", "unusable"],
        flag=[0, 0, 1, 2, 1],
        score=[1.0, 0.5, NAN, 0.5, 1.5],
        actual=[["a", "a", None, "b"], [], None, ["x"], ["x"]],
        predicted=[["a"], [], ["a"], None, None],
    )
    negatives, invalid = collect_tuples(
        metrics.classification_scores(
            df, ["name"], "flag", "score", ("actual", "predicted")
        )
    )
    log_loss = (math.log(1e-15) + math.log(0.5)) / 2
    assert negatives[1:] == pytest.approx(
        (2, 0.5, 0, 0, 0, 0, 2 / 3, log_loss, -0.625, None, 1 / 3)
    )
    assert invalid[1:] == (0, *[None] * 10)


def test_regression_scores_are_null_when_undefined(spark):
    df = create_df_from_columns(
        spark,
        name=["constant", "constant", "gone", "negative", "zero", "zero"],
        y=[0.1, 0.1, INF, 1.0, 0.0, 2.0],
        p=[0.1, 0.1, 1.0, -1.0, 1.0, 2.0],
    )
    constant, negative, zero = collect_tuples(
        metrics.regression_scores(df, ["name"], "y", "p")
    )
    assert constant[1:] == (2, None, None, 0, 0, 0, 0, 0, 0, 0)
    assert negative[-2:] == (None, None)
    assert zero[1:] == pytest.approx(
        (2, 0.75, 0.5, 1, -0.5, -0.5, -math.sqrt(0.5), -0.5, -1, None)
    )


def test_adjusted_mutual_information_matches_permutation_reference(spark):
    def mutual_info(a, b):
        joint = np.histogram2d(a, b, [range(4), range(4)])[0] / len(a)
        independent = np.outer(joint.sum(axis=1), joint.sum(axis=0))
        return np.sum(
            joint[joint > 0] * np.log(joint[joint > 0] / independent[joint > 0])
        )

    classes = [0, 0, 0, 0, 1, 1, 2]
    clusters = [1, 1, 1, 0, 0, 2, 2]
    expected_mi = np.mean(
        [
            mutual_info(classes, permuted)
            for permuted in set(itertools.permutations(clusters))
        ]
    )
    mean_entropy = (mutual_info(classes, classes) + mutual_info(clusters, clusters)) / 2
    result = to_sorted_pandas(
        clustering_scores(
            create_df_from_columns(spark, a=classes, b=clusters), [], "a", "b"
        )
    )
    assert result["adjusted_mutual_info"][0] == pytest.approx(
        (mutual_info(classes, clusters) - expected_mi) / (mean_entropy - expected_mi)
    )


def test_clustering_scores_with_zero_denominators(spark):
    cases = {
        "alone": ([1, 2, 3], [4, 5, 6]),
        "together": ([1, 1, 1], [-1, -1, -1]),
        "unrelated": ([0, 0, 1, 1], [0, 1, 0, 1]),
    }
    pdf = pd.DataFrame(
        [(name, *pair) for name, labels in cases.items() for pair in zip(*labels)],
        columns=["name", "a", "b"],
    )
    singletons, single_cluster, independent = collect_tuples(
        clustering_scores(spark.createDataFrame(pdf), ["name"], "a", "b")
    )
    assert singletons[1:] == pytest.approx(
        (3, math.log(3), 1, None, 1, 1, 1, None, None)
    )
    assert single_cluster[1:] == (3, 0, None, None, None, None, None, None, 1)
    assert independent[1:] == pytest.approx((4, 0, 0, -0.5, 0, 0, None, -0.5, 0))
