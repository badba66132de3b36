"""NumPy k-means helpers for arrays of bounded size, such as one batch of rows or a small weighted summary."""

from collections.abc import Sequence

import numpy as np

_MAX_ITERATIONS = 100
_TOTAL_CENTRE_BUDGET = 80
_TRIALS_PER_CENTRE = 4


def nearest_centres(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centre and the squared distance to it."""
    # Subtracting the mean of the centres keeps the expanded distance formula numerically stable far from the origin.
    offset = centres.mean(axis=0)
    scores = (points - offset) @ (-2 * (centres - offset).T)
    scores += np.square(centres - offset).sum(axis=1)
    labels = scores.argmin(axis=1)
    return labels, np.square(points - centres[labels]).sum(axis=1)


def cluster_sums(
    labels: np.ndarray, columns: Sequence[np.ndarray], num_clusters: int
) -> np.ndarray:
    """Sum each of ``columns`` by cluster label, returning one row per cluster."""
    return np.column_stack(
        [np.bincount(labels, values, num_clusters) for values in columns]
    )


def fit_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Run weighted k-means from several greedy k-means++ initialisations and return the lowest-inertia centres.

    Returns fewer than ``k`` centres if there are too few distinct points.
    """
    rng = np.random.default_rng(seed)
    restarts = min(10, max(1, _TOTAL_CENTRE_BUDGET // k))
    runs = (
        _run_lloyd(points, weights, _init_kmeans_plus_plus(points, weights, k, rng))
        for _ in range(restarts)
    )
    return min(runs, key=lambda centres: weights @ nearest_centres(points, centres)[1])


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    centre_indices = [rng.choice(len(points), p=weights / weights.sum())]
    sq_distances = np.square(points - points[centre_indices[0]]).sum(axis=1)
    while len(centre_indices) < k and sq_distances.any():
        candidates = rng.choice(
            len(points),
            _TRIALS_PER_CENTRE,
            p=weights * sq_distances / (weights @ sq_distances),
        )
        candidate_sq_distances = np.minimum(
            sq_distances, np.square(points - points[candidates, None]).sum(axis=2)
        )
        best = (candidate_sq_distances @ weights).argmin()
        centre_indices.append(candidates[best])
        sq_distances = candidate_sq_distances[best]
    return points[centre_indices]


def _run_lloyd(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    for _ in range(_MAX_ITERATIONS):
        sums = cluster_sums(
            nearest_centres(points, centres)[0],
            [weights, *(weights * points.T)],
            len(centres),
        )
        non_empty_sums = sums[sums[:, 0] > 0]
        previous_centres = centres
        centres = non_empty_sums[:, 1:] / non_empty_sums[:, :1]
        if np.array_equal(previous_centres, centres):
            break
    return centres
