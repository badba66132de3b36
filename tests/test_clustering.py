import itertools

import numpy as np
import pytest

from questframe.models.hierarchy import Dendrogram
from questframe.models.kmeans import fit_kmeans
from questframe.sources.accounts import MEASURES, load_accounts_with_finite_measures
from tests.helpers import to_sorted_pandas, create_df_from_columns, collect_tuples


def standardised_features(spark, tables):
    x = to_sorted_pandas(
        load_accounts_with_finite_measures(spark, tables), "account_id"
    )[list(MEASURES)].to_numpy()
    return (x - x.mean(axis=0)) / x.std(axis=0)


def compute_centroids(x, labels):
    return np.array([x[labels == label].mean(axis=0) for label in np.unique(labels)])


def compute_inertia(x, labels):
    return sum(
        np.square(x[labels == label] - x[labels == label].mean(axis=0)).sum()
        for label in np.unique(labels)
    )


def reference_kmeans(x, k):
    def run_lloyd(centroids):
        for _ in range(30):
            labels = np.square(x[:, None] - centroids).sum(axis=2).argmin(axis=1)
            centroids = compute_centroids(x, labels)
        return compute_inertia(x, labels)

    return min(
        run_lloyd(np.random.default_rng(seed).choice(x, k, replace=False))
        for seed in range(12)
    )


def ward_distances(centroids, sizes):
    weights = 2 * np.outer(sizes, sizes) / np.add.outer(sizes, sizes)
    return np.sqrt(weights) * np.linalg.norm(
        centroids[:, None] - centroids, axis=2
    ) + np.diag([np.inf] * len(sizes))


@pytest.mark.parametrize(
    ("k", "sizes"), [(4, [1, 1, 30_000, 30_000]), (9, [1, 1, 30_000, 30_000])]
)
def test_kmeans_has_no_empty_clusters_when_sample_misses_rare_points(spark, k, sizes):
    x = np.concatenate([np.repeat([0.0, 100.0], 30_000), [0.5, 99.0]])
    clustering = fit_kmeans(
        create_df_from_columns(spark, id=np.arange(len(x)), x=x), "id", ["x"], [k]
    )[k]
    assert (sorted(clustering.sizes), clustering.inertia) == (sizes, 0)


def test_dendrogram_handles_empty_input(spark):
    df = create_df_from_columns(spark, id=[1], x=[1.0]).limit(0)
    tree = Dendrogram.fit(df, "id", ["x"])
    assert (
        collect_tuples(tree.to_table(spark))
        == collect_tuples(df.select(tree.cluster()))
        == []
    )


@pytest.mark.parametrize(
    ("linkage", "combine"),
    [("single", np.min), ("complete", np.max), ("average", np.mean)],
)
def test_non_ward_linkages_are_exact_on_small_input(spark, linkage, combine):
    x = np.random.default_rng(14).normal(size=12)
    tree = Dendrogram.fit(
        create_df_from_columns(spark, id=np.arange(12), x=x), "id", ["x"], linkage
    )
    clusters, heights = [(value,) for value in x], []
    while len(clusters) > 1:
        height, a, b = min(
            (combine(np.abs(np.subtract.outer(a, b))), a, b)
            for a, b in itertools.combinations(clusters, 2)
        )
        clusters = [other for other in clusters if other not in (a, b)] + [a + b]
        heights.append(height)
    np.testing.assert_allclose([node.distance for node in tree.nodes[12:]], heights)
