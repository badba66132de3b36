import numpy as np
import pandas as pd
import pytest
from questframe.plans import features
from questframe.sources.accounts import MEASURES, load_accounts_with_finite_measures
from tests.helpers import to_sorted_pandas


def brute_force_knn(points, k=5):
    """Return each point's ``k`` nearest neighbours as ``(distance, id)`` pairs, keyed by id.

    ``points`` is a pandas DataFrame of coordinates indexed by id.
    """
    ids = points.index.to_numpy()
    coordinates = points.to_numpy()
    neighbours = {}
    for point_id, point in zip(ids, coordinates):
        distances = np.sqrt(sum(np.square(coordinates - point).T))
        neighbours[point_id] = [
            (distances[i], ids[i])
            for i in np.lexsort((ids, distances))[: k + 1]
            if ids[i] != point_id
        ][:k]
    return neighbours


def test_approximate_knn_has_high_recall(spark, small_tables):
    accounts = to_sorted_pandas(
        load_accounts_with_finite_measures(spark, small_tables, "engagement")
    ).set_index("account_id")
    result = to_sorted_pandas(
        features.smote_neighbours_approx(spark, small_tables), "account_id", "place"
    )
    assert set(result["engagement"]) == {"at_risk", "inactive"}
    for label, rows in result.groupby("engagement"):
        points = accounts.loc[accounts["engagement"] == label, list(MEASURES)]
        kth_distance = rows["account_id"].map(
            {
                point_id: nearest[-1][0]
                for point_id, nearest in brute_force_knn(points).items()
            }
        )
        offsets = (
            points.loc[rows["account_id"]].to_numpy()
            - points.loc[rows["neighbour_id"]].to_numpy()
        )
        np.testing.assert_allclose(rows["distance"], np.linalg.norm(offsets, axis=1))
        assert rows["place"].tolist() == [1, 2, 3, 4, 5] * len(points)
        assert (rows["distance"] <= kth_distance + 1e-9).mean() >= 0.95
        assert (
            rows["distance"] <= kth_distance * (1 + features.NEIGHBOUR_TOLERANCE)
        ).all()


def test_smote_interpolates_between_exact_neighbours(spark, small_tables):
    result = to_sorted_pandas(features.smote_oversample(spark, small_tables))
    feature_cols = list(MEASURES)
    assert result["lapsed"].mean() == 0.5
    synthetic = result[result["synthetic"]]
    minority = result[~result["synthetic"] & (result["lapsed"] == 1)].set_index(
        "base_id"
    )[feature_cols]
    knn_ids = {
        point_id: [neighbour for _, neighbour in nearest]
        for point_id, nearest in brute_force_knn(minority).items()
    }
    ranks = [
        knn_ids[base].index(neighbour)
        for base, neighbour in zip(synthetic["base_id"], synthetic["neighbour_id"])
    ]
    start = minority.loc[synthetic["base_id"]].to_numpy()
    end = minority.loc[synthetic["neighbour_id"]].to_numpy()
    np.testing.assert_allclose(
        synthetic[feature_cols], start + synthetic[["gap"]].to_numpy() * (end - start)
    )
    np.testing.assert_allclose(np.bincount(ranks) / len(synthetic), 0.2, atol=0.03)
    np.testing.assert_allclose(
        np.sort(synthetic["gap"]), np.linspace(0, 1, len(synthetic)), atol=0.03
    )
    assert np.ptp(synthetic["base_id"].value_counts()) <= 1
