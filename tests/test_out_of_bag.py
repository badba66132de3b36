import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import col, lit

from questframe.models.out_of_bag import BaggedForest, bootstrap_draws
from tests.helpers import to_sorted_pandas, create_df_from_columns, collect_tuples


def reference_auc(labels, scores):
    ranks = scores.rank()[labels == 1]
    return (ranks.mean() - (len(ranks) + 1) / 2) / (labels == 0).sum()


def test_oob_estimates_match_reference_without_label_leakage(spark):
    rng = np.random.default_rng(0)
    features = rng.random((120, 2))
    labels = rng.integers(2, size=120)
    df = create_df_from_columns(
        spark, id=np.arange(120), x=features[:, 0], y=features[:, 1], flag=labels
    )
    forest = BaggedForest.fit(df, "id", ["x", "y"], "flag", trees=6, max_depth=10)
    result = to_sorted_pandas(forest.score(df.repartition(5)), "id")

    draw_counts = to_sorted_pandas(
        df.select(
            "id", *[bootstrap_draws(17, lit(bag), col("id")) for bag in forest.trees]
        ),
        "id",
    )
    oob_mask = draw_counts.to_numpy()[:, 1:] == 0
    trees = forest.trees.values()
    tree_probs = np.array(
        [
            [tree.predictProbability(Vectors.dense(row))[1] for tree in trees]
            for row in features
        ]
    )
    oob_probs = np.ma.array(tree_probs, mask=~oob_mask).mean(axis=1)
    np.testing.assert_allclose(result.probability, tree_probs.mean(axis=1))
    np.testing.assert_array_equal(result.oob_trees, oob_mask.sum(axis=1))
    np.testing.assert_allclose(result.oob_probability, oob_probs.filled(np.nan))
    np.testing.assert_allclose(result.oob_score, ((oob_probs > 0.5) == labels).mean())
    # The labels are random, so only trees trained on a row can predict its label better than chance.
    assert (
        ((result.probability > 0.5) == labels).mean() > 0.8 > 0.65 > result.oob_score[0]
    )
    assert oob_probs.mask.any()


@pytest.mark.parametrize("count", [0, 1])
def test_single_row_is_in_every_bootstrap_sample(spark, count):
    df = spark.range(count).selectExpr("id", "2 AS x", "1 AS flag")
    scored_df = BaggedForest.fit(df, "id", ["x"], "flag", trees=4).score(df)
    assert collect_tuples(scored_df) == [(0, 2, 1, 1.0, 0, None, None)] * count


def test_multiclass_accuracy_curve_matches_reference(spark):
    rng = np.random.default_rng(1)
    classes = ["high", "low", "middle"]
    features = rng.random((150, 2))
    labels = np.digitize(features[:, 0] + rng.normal(0, 0.1, 150), [0.5, 0.8])
    df = create_df_from_columns(
        spark,
        id=np.arange(150),
        x=features[:, 0],
        y=features[:, 1],
        tier=np.take(classes, labels),
    )
    forest = BaggedForest.fit(df, "id", ["x", "y"], "tier", trees=5, classes=classes)
    curve = to_sorted_pandas(forest.accuracy_curve(df, step=2), "trees", "tier")
    assert list(zip(curve.trees, curve.tier)) == [
        (num_trees, name) for num_trees in (2, 4, 5) for name in classes
    ]

    draw_counts = to_sorted_pandas(
        df.select(
            "id", *[bootstrap_draws(17, lit(bag), col("id")) for bag in forest.trees]
        ),
        "id",
    )
    trees = forest.trees.values()
    tree_probs = np.array(
        [
            [tree.predictProbability(Vectors.dense(row)).toArray() for tree in trees]
            for row in features
        ]
    )
    oob_cumsum = (tree_probs * (draw_counts.to_numpy()[:, 1:, None] == 0)).cumsum(
        axis=1
    )
    for point in curve.itertuples():
        scored = oob_cumsum[:, point.trees - 1].any(axis=1)
        correct = oob_cumsum[:, point.trees - 1].argmax(axis=1) == labels
        in_class = labels == classes.index(point.tier)
        expected = (
            in_class.sum(),
            (in_class & scored).sum(),
            correct[in_class & scored].mean(),
            correct[scored].mean(),
        )
        assert (
            point.rows,
            point.scored,
            point.recall,
            point.oob_score,
        ) == pytest.approx(expected)
    with pytest.raises(ValueError, match="two classes"):
        forest.score(df)


def test_empty_input_returns_empty_curve_and_unknown_class_raises(spark):
    df = spark.range(3).selectExpr("id", "2 AS x", "'low' AS tier")
    assert (
        collect_tuples(
            BaggedForest.fit(
                df.limit(0), "id", ["x"], "tier", classes=[]
            ).accuracy_curve(df.limit(0))
        )
        == []
    )
    with pytest.raises(ValueError, match="in 3 rows"):
        BaggedForest.fit(df, "id", ["x"], "tier", classes=["high"])


@pytest.fixture
def separable(spark, monkeypatch):
    """Return a forest with per-tree ``transform`` disabled, and its perfectly separable training data."""
    df = spark.range(60).selectExpr("id", "id % 2 AS x", "int(id % 2) AS flag")
    forest = BaggedForest.fit(df, "id", ["x"], "flag", trees=3)
    for tree in forest.trees.values():
        monkeypatch.setattr(tree, "transform", None)
    return forest, df


def test_score_applies_all_trees_in_single_pass(separable):
    forest, df = separable
    assert collect_tuples(
        forest.score(df).select("flag", "probability", "oob_score").distinct()
    ) == [(0, 0, 1), (1, 1, 1)]


def test_accuracy_curve_computes_all_forest_sizes_from_cumulative_sum(separable):
    forest, df = separable
    curve = to_sorted_pandas(forest.accuracy_curve(df, step=1), "trees", "flag")
    assert (curve.trees.tolist(), curve.recall.tolist()) == (
        [1, 1, 2, 2, 3, 3],
        [1] * 6,
    )
    assert curve.groupby("trees").scored.sum().diff().min() > 0


def test_accuracy_curve_plan_has_no_higher_order_functions(separable, capsys):
    forest, df = separable
    forest.accuracy_curve(df).explain(extended=True)
    plan = capsys.readouterr().out
    assert "xxhash64" in plan and "lambdafunction" not in plan


def test_oob_only_prediction_skips_in_bag_rows(spark, separable):
    forest, _ = separable
    oob_mask = pa.array([[True, False, False], [True, True, False]])
    votes = forest._voter(spark, unseen_only=True)(pa.array([[0.0], [1.0]]), oob_mask)
    assert [probs.tolist() for probs, _ in votes] == [[[1, 0], [0, 1]], [[0, 1]], []]
