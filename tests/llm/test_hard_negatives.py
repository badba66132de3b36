import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from questframe.llm import queries, queries_sql
from questframe.llm.hard_negatives import TilingConfig, mine_hard_negatives, quantise
from questframe.llm.shared_lists import (
    HIGHEST,
    LOWEST,
    RangeQueries,
    VectorBatch,
    spherical_kmeans,
    search_clusters,
)
from questframe.operators.reshaping import create_literal_table
from tests.helpers import INF, NAN, assert_same_table, run_sql, collect_tuples


def table(spark, rows, element_type="bigint"):
    df = create_literal_table(
        spark, rows, f"vec_id bigint, label int, embedding array<{element_type}>"
    )
    return df.withColumns(
        dict.fromkeys(["id", "vector", "score", "cluster", "is_anchor"], lit("extra"))
    )


def brute_force_triplets(rows, anchor_ids):
    triplets = []
    for anchor_id, label, vector in (row for row in rows if row[0] in anchor_ids):
        scored = [
            (sum(a * b for a, b in zip(vector, other_vector)), other_id, other_label)
            for other_id, other_label, other_vector in rows
        ]
        ranked = sorted(
            (row for row in scored if row[1] != anchor_id),
            key=lambda row: (-row[0], row[1]),
        )
        for pos_score, pos_id, _ in [row for row in ranked if row[2] == label][:5]:
            negatives = [
                row
                for row in ranked
                if row[2] != label and 80 * pos_score <= 100 * row[0] <= 100 * pos_score
            ][:5]
            triplets += [
                (anchor_id, pos_id, rank, neg_id, pos_score, neg_score)
                for rank, (neg_score, neg_id, _) in enumerate(negatives, 1)
            ]
    return sorted(triplets)


@pytest.mark.parametrize(
    "tiling",
    [TilingConfig(), TilingConfig(100, 700, 4)],
    ids=["one_tile", "many_tiles"],
)
def test_triplets_match_brute_force(spark, tiling):
    rng = random.Random(5)
    centres = [[rng.randint(-9, 9) for _ in range(6)] for _ in range(5)]
    rows = [
        (
            vec_id,
            rng.randrange(3),
            centres[0] if vec_id % 3 == 0 else [x + rng.randint(-2, 2) for x in centre],
        )
        for vec_id, centre in enumerate(rng.choices(centres, k=600), start=-100)
    ]
    result_df = mine_hard_negatives(
        table(spark, rows), col("vec_id") % 10 == 0, tiling=tiling
    )
    assert (
        collect_tuples(result_df)
        == brute_force_triplets(rows, range(-100, 500, 10))
        != []
    )


def test_ignores_invalid_and_duplicate_rows(spark):
    large_value = 2**29 + 1
    valid_rows = [
        *[
            (1, 0, [4, 3]),
            (2, 0, [5]),
            (3, 1, [4, 0, 7]),
            (4, 1, []),
            (5, 0, [0, 0]),
            (6, 0, [-4, -3]),
            (7, 2, [1, 4]),
        ],
        *[
            (8, 3, [large_value, 1]),
            (9, 3, [large_value, 2]),
            (10, 4, [large_value, 1]),
            (11, 4, [large_value, 3]),
        ],
    ]
    ignored_rows = [
        (20, None, [4, 3]),
        (21, 1, None),
        (None, 1, [4, 1]),
        valid_rows[2],
        (3, 2, [4, 1]),
    ]
    ignored_rows += [
        (30 + i, 1, [4, invalid_value])
        for i, invalid_value in enumerate([None, NAN, -INF, 1e300])
    ]
    df = table(spark, valid_rows + ignored_rows, "double").withColumn(
        "embedding", quantise(col("embedding"), 1)
    )
    assert collect_tuples(
        mine_hard_negatives(df, lit(True), tiling=TilingConfig(6, 6))
    ) == brute_force_triplets(valid_rows, range(20))
    assert collect_tuples(mine_hard_negatives(df.limit(0), lit(True))) == []


def test_search_on_tight_clusters_terminates_early_with_exact_results():
    rng = np.random.default_rng(2)
    vectors = rng.integers(-100, 100, (40, 16))[
        rng.integers(40, size=20_000)
    ] + rng.integers(-3, 4, (20_000, 16))
    batch = VectorBatch.of(
        pa.table(
            {
                "id": np.arange(20_000),
                "label": np.zeros(20_000),
                "vector": list(vectors),
            }
        )
    )
    anchors = batch.take(slice(400))
    range_queries = RangeQueries(
        np.arange(400), np.full(400, LOWEST + 1), np.full(400, HIGHEST)
    )
    result = search_clusters(
        anchors,
        spherical_kmeans(anchors, 40),
        range_queries,
        batch,
        same_label=True,
        count=5,
    )
    scores = vectors[:400] @ vectors.T
    np.fill_diagonal(scores, -(10**9))
    np.testing.assert_array_equal(result.ids, np.argsort(-scores, kind="stable")[:, :5])
    assert result.walked.mean() < 2000


def test_search_breaks_ties_by_id_among_many_identical_vectors():
    batch = VectorBatch.of(
        pa.table(
            {
                "id": np.arange(1200)[::-1],
                "label": np.zeros(1200),
                "vector": [[3, 4]] * 1200,
            }
        )
    )
    range_queries = RangeQueries(np.arange(1200), np.full(1200, 25), np.full(1200, 25))
    result = search_clusters(
        batch,
        spherical_kmeans(batch, 10),
        range_queries,
        batch,
        same_label=True,
        count=2,
    )
    assert result.ids.tolist() == [[0, 1]] * 1198 + [[0, 2], [1, 2]]


def test_query_matches_reference_sql(spark, small_tables):
    expected = run_sql(small_tables, queries_sql.HARD_NEGATIVES)
    assert expected.num_rows > 0
    assert_same_table(queries.hard_negatives(spark, small_tables), expected)
