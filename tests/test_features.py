import numpy as np
import pytest
from pyspark.sql.functions import col

from questframe.operators import splitting
from questframe.plans import features
from tests.helpers import to_sorted_pandas, create_df_from_columns, collect_tuples


def apply_step_to_values(spark, values, step):
    df = create_df_from_columns(
        spark, id=list(range(len(values))), x=values
    ).withColumn("x", col("x").cast("double"))
    return [value for _, value in collect_tuples(step(df))]


def test_skipped_columns_are_reported(spark, tiny_tables, tmp_path):
    features.quantile_scores(spark, tiny_tables, str(tmp_path))
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/skipped_columns").select("feature")
    ) == [("char_level",)]


@pytest.fixture
def labelled(spark):
    labels = np.random.default_rng(2).permutation(
        ["a"] * 300 + ["A"] * 100 + ["rare"] * 3
    )
    return create_df_from_columns(spark, id=np.arange(403) * 7, label=labels)


def test_folds_are_contiguous_with_remainder_in_first_folds(labelled, either_size):
    def expected_folds(num_rows):
        return [
            fold
            for fold, indices in enumerate(np.array_split(range(num_rows), 7))
            for _ in indices
        ]

    assert to_sorted_pandas(splitting.assign_folds(labelled, "id", 7), "id")[
        "fold"
    ].tolist() == expected_folds(403)
    for _, group in to_sorted_pandas(
        splitting.assign_folds(labelled, "id", 7, "label"), "id"
    ).groupby("label"):
        assert group["fold"].tolist() == expected_folds(len(group))
    shuffled = to_sorted_pandas(
        splitting.assign_folds(labelled, "id", 7, seed=17), "id"
    )
    assert sorted(shuffled["fold"]) == expected_folds(403)
    assert abs(shuffled["fold"].corr(shuffled["id"])) < 0.15


def test_splits_have_exact_sizes_regardless_of_row_order(labelled):
    split = splitting.stratified_split(labelled, "id", "label", 0.33)
    assert collect_tuples(split.where("split = 'test'").groupBy("label").count()) == [
        ("A", 33),
        ("a", 99),
        ("rare", 1),
    ]
    assert collect_tuples(split) == collect_tuples(
        splitting.stratified_split(labelled.repartition(5), "id", "label", 0.33)
    )
    assert collect_tuples(split) != collect_tuples(
        splitting.stratified_split(labelled, "id", "label", 0.33, seed=1)
    )
    assert (
        splitting.shuffle_split(labelled, "id").where("split = 'test'").count() == 101
    )


def test_account_splits_and_folds(spark, tiny_tables):
    splits = to_sorted_pandas(features.train_test_splits(spark, tiny_tables))
    assert (splits["shuffle_split"] == "test").sum() == np.ceil(len(splits) / 4)
    for _, group in splits.groupby("engagement"):
        assert abs((group["stratified_25"] == "test").sum() - 0.25 * len(group)) < 1
        assert abs((group["stratified_33"] == "test").sum() - 0.33 * len(group)) < 1
    folds = to_sorted_pandas(features.fold_assignment(spark, tiny_tables), "account_id")
    assert (
        folds["contiguous_fold"].tolist()
        == sorted(folds["shuffled_fold"])
        != folds["shuffled_fold"].tolist()
    )
    assert folds.groupby("engagement")["stratified_fold"].is_monotonic_increasing.all()
