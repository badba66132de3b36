import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import xxhash64

from questframe.llm import queries
from questframe.llm.corpus import KEY_COLUMNS, add_document_keys
from questframe.llm.quality import (
    FtrlOptimiser,
    QualityModel,
    TrainingConfig,
    hash_ngram_features,
)
from questframe.operators.reshaping import create_literal_table
from tests.helpers import collect_tuples
from tests.llm.corpora import (
    corpus,
    edge_case_rows,
    random_text,
    table_rows,
    split_words,
)


def labels(spark, rows):
    return create_literal_table(spark, rows, "doc_id bigint, quality int")


def test_ftrl_without_regularisation_matches_adagrad():
    config = TrainingConfig(hash_bits=3, alpha=0.5, beta=1.0, l1=0, l2=0)
    optimiser = FtrlOptimiser(config)
    rng = np.random.default_rng(0)
    weights = np.zeros(8)
    squared_grad_sums = np.zeros(8)
    for _ in range(200):
        features = rng.choice(8, 3, replace=False)
        values = rng.normal(size=3)
        label = rng.integers(2)
        optimiser.update(features, values, label)
        gradient = (1 / (1 + np.exp(-weights[features] @ values)) - label) * values
        squared_grad_sums[features] += gradient**2
        weights[features] -= 0.5 / (1 + np.sqrt(squared_grad_sums[features])) * gradient
    np.testing.assert_allclose(optimiser.weights(), weights)


def test_l1_regularisation_keeps_weak_feature_weights_at_zero():
    optimiser = FtrlOptimiser(TrainingConfig(hash_bits=1, l1=0.2))
    optimiser.update(np.array([0, 1]), np.array([1.0, 0.1]), 1)
    assert (optimiser.weights() > 0).tolist() == [True, False]


def test_features_are_independent_of_other_texts_in_batch():
    single = hash_ngram_features(pa.array(["b b c"]), TrainingConfig())
    batch = hash_ngram_features(pa.array(["a b", "", "b b c", "c"]), TrainingConfig())
    doc_slice = slice(*batch.offsets[2:4])
    assert batch.features[doc_slice].tolist() == single.features.tolist()
    assert batch.values[doc_slice].tolist() == single.values.tolist()


def reference_features(text):
    def classify_char(character):
        return (
            "a"
            if character.islower()
            else (
                "A"
                if character.isupper()
                else "0" if character.isdigit() else character
            )
        )

    words = split_words(text)
    shapes = [
        (
            w == prev,
            classify_char(w[0]),
            classify_char(w[len(w) // 2]),
            classify_char(w[-1]),
        )
        for prev, w in pairwise([None, *words])
    ]
    counts = Counter([*words, *pairwise(words), *shapes, *pairwise(shapes)])
    return {None: 1.0} | {
        gram: math.sqrt(count / (counts.total() + 1)) for gram, count in counts.items()
    }


def test_scores_match_dict_based_ftrl_reference(spark):
    texts = [
        "the cat sat on the mat.",
        "BUY BUY now 100%",
        "a cat and the dog",
        "now now now $$$",
        "",
        "The dog sat",
    ]
    docs_df = corpus(spark, texts)
    config = TrainingConfig(l1=0.05, l2=0.1)
    linear_terms = Counter()
    squared_grad_sums = Counter()

    def compute_weight(gram):
        curvature = (
            config.beta + math.sqrt(squared_grad_sums[gram])
        ) / config.alpha + config.l2
        return (
            -math.copysign(
                max(abs(linear_terms[gram]) - config.l1, 0), linear_terms[gram]
            )
            / curvature
        )

    def compute_score(text):
        return 1 / (
            1
            + math.exp(
                -sum(
                    compute_weight(gram) * value
                    for gram, value in reference_features(text).items()
                )
            )
        )

    shuffled_rows = (
        add_document_keys(docs_df, "doc_id", "text")
        .filter("doc_id < 5")
        .orderBy(xxhash64(*KEY_COLUMNS))
        .collect()
    )
    for doc_id, *_ in shuffled_rows * config.epochs:
        error = compute_score(texts[doc_id]) - (doc_id + 1) % 2
        for gram, value in reference_features(texts[doc_id]).items():
            new_squared_sum = squared_grad_sums[gram] + (error * value) ** 2
            sigma = (
                math.sqrt(new_squared_sum) - math.sqrt(squared_grad_sums[gram])
            ) / config.alpha
            linear_terms[gram] += error * value - sigma * compute_weight(gram)
            squared_grad_sums[gram] = new_squared_sum
    model = QualityModel.fit(
        docs_df,
        labels(spark, [(doc_id, (doc_id + 1) % 2) for doc_id in range(5)]),
        config,
    )
    actual = [
        score
        for _, score in collect_tuples(model.score(docs_df).select("doc_id", "score"))
    ]
    assert actual == pytest.approx([compute_score(text) for text in texts], abs=1e-5)


def test_fit_and_score_handle_edge_case_rows_and_labels(spark, either_size):
    def make_low_quality_text(seed):
        return random_text(seed, 40).replace(" ", "$$$ ")

    rows = [
        (
            doc_id,
            random_text(doc_id, 40) if doc_id % 2 else make_low_quality_text(doc_id),
        )
        for doc_id in range(40)
    ]
    label_rows = [
        *((doc_id, doc_id % 2) for doc_id in range(30)),
        (0, 0),
        (1, None),
        (None, 1),
        (2, 7),
        (1000, 0),
        (99, 1),
    ]
    docs_df = corpus(spark, [*rows, *edge_case_rows()])
    scored_df = QualityModel.fit(
        docs_df, labels(spark, label_rows), TrainingConfig(shard_bytes=5000)
    ).score(docs_df)
    scores = collect_tuples(scored_df.select("doc_id", "score"))
    assert scored_df.columns == docs_df.columns
    assert len(scores) == 40 + len(edge_case_rows())
    assert all(0 < score < 1 for _, score in scores)
    assert [round(dict(scores)[doc_id]) for doc_id in range(30, 40)] == [0, 1] * 5
    assert dict(scores)[1000] == dict(scores)[1001]


def test_empty_training_set_yields_score_of_one_half(spark):
    model = QualityModel.fit(corpus(spark, []), labels(spark, []))
    assert collect_tuples(
        model.score(corpus(spark, ["some text"])).select("score")
    ) == [(0.5,)]
    assert collect_tuples(model.score(corpus(spark, []))) == []


def test_query_predicts_held_out_labels_without_leakage(spark, small_tables, tmp_path):
    scores = queries.quality_scores(spark, small_tables).collect()
    true_labels = dict(table_rows(small_tables, "labels", "doc_id", "quality"))
    held_out_predictions = {
        row.doc_id: row.predicted
        for row in scores
        if row.held_out and row.doc_id in true_labels
    }
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predicted == label
                    for doc_id, predicted in held_out_predictions.items()
                    if true_labels[doc_id] == label
                ]
            )
            > 0.85
        )

    (tmp_path / "documents.parquet").symlink_to(f"{small_tables}/documents.parquet")
    flipped_labels = [
        (doc_id, 1 - label if doc_id in held_out_predictions else label)
        for doc_id, label in true_labels.items()
    ]
    labels(spark, flipped_labels).write.parquet(f"{tmp_path}/labels.parquet")
    retrained_scores = dict(
        collect_tuples(
            queries.quality_scores(spark, str(tmp_path)).select("doc_id", "score")
        )
    )
    assert retrained_scores == pytest.approx({row.doc_id: row.score for row in scores})
