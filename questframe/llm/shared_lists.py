"""Exact top inner products through lists that similar anchors share (MAXIMUS; Abuzaid et al., 2019).

If no anchor of a cluster is further from its centroid than some angle, then none is nearer to a candidate than the
centroid's angle to it less that one. This bounds every member's score. These helpers run inside tasks.
"""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from questframe.llm.words import concat_ranges

LOWEST = np.iinfo(np.int64).min
HIGHEST = np.iinfo(np.int64).max

_KMEANS_ITERATIONS = 5
_ANCHORS_PER_STEP = 2048
# Copies of one vector can put most anchors into one cluster, so its scores are taken in blocks.
_SEARCHES_ABREAST = 512
_CANDIDATES_PER_STEP = 2048
# Far more than the rounding error of any angle, so that a bound never falls below a true score.
_MARGIN = 1e-6


class VectorBatch(NamedTuple):
    """Integer vectors as the rows of ``values``, with their ``ids``, ``labels`` and Euclidean ``norms``."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> Self:
        """From the columns ``id``, ``label`` and ``vector``. Short vectors are filled up with zeros."""
        lists = rows["vector"].combine_chunks()
        lengths = lists.value_lengths().to_numpy()
        values = np.zeros((len(lists), lengths.max(initial=0)))
        values[np.arange(values.shape[1]) < lengths[:, None]] = (
            lists.flatten().to_numpy()
        )
        labels = rows["label"].combine_chunks().dictionary_encode().indices.to_numpy()
        return cls(
            rows["id"].to_numpy(), labels, values, np.linalg.norm(values, axis=1)
        )

    def take(self, rows: np.ndarray | slice) -> Self:
        """Some of the vectors."""
        return self._make(field[rows] for field in self)

    def directions(self) -> np.ndarray:
        """The vectors scaled to length 1. A zero vector stays zero; no other integer vector is shorter than 1."""
        return self.values / np.maximum(self.norms, 1)[:, None]

    def angles_to(self, direction: np.ndarray) -> np.ndarray:
        """Each vector's angle to one of length 1."""
        return np.arccos(
            (self.values @ direction / np.maximum(self.norms, 1)).clip(-1, 1)
        )


class RangeQueries(NamedTuple):
    """Each search belongs to the anchor in row ``owners`` and wants scores from ``lows`` to ``highs`` inclusive."""

    owners: np.ndarray
    lows: np.ndarray
    highs: np.ndarray


class SearchResults(NamedTuple):
    """Per search, its best ``scores`` and their ``ids``, padded with ``LOWEST``, and the candidates it ``walked``."""

    scores: np.ndarray
    ids: np.ndarray
    walked: np.ndarray


def spherical_kmeans(anchors: VectorBatch, clusters: int) -> np.ndarray:
    """Each anchor's cluster by spherical k-means, started from anchors that lie far apart."""
    directions = anchors.directions().astype(np.float32)
    centroids, nearness = np.empty(
        (clusters, directions.shape[1]), np.float32
    ), np.where(anchors.norms, -1.0, 1.0)
    for centroid in centroids:
        centroid[:] = directions[nearness.argmin()]
        nearness = np.maximum(nearness, directions @ centroid)
    steps = np.array_split(directions, len(directions) // _ANCHORS_PER_STEP + 1)
    for _ in range(_KMEANS_ITERATIONS):
        assigned = np.concatenate(
            [(step @ centroids.T).argmax(axis=1) for step in steps]
        )
        centroids[:] = 0
        np.add.at(centroids, assigned, directions)
        centroids = _l2_normalise(centroids)
    return assigned


def search_clusters(
    anchors: VectorBatch,
    clusters: np.ndarray,
    searches: RangeQueries,
    candidates: VectorBatch,
    same_label: bool,
    count: int,
) -> SearchResults:
    """The ``count`` best candidates of every search, by score and then by smaller id. ``owners`` must ascend.

    Candidates have the anchor's label but not its id if ``same_label``, and otherwise another label.
    """
    shape = len(searches.owners), count
    found = SearchResults(
        np.full(shape, LOWEST), np.full(shape, HIGHEST), np.zeros(shape[0], np.int64)
    )
    for cluster in np.unique(clusters):
        members = np.flatnonzero(clusters == cluster)
        first, stop = np.searchsorted(searches.owners, [members, members + 1])
        walking = concat_ranges(first, stop - first)
        order, bounds = _rank_candidates_by_bound(anchors.take(members), candidates)
        start, step = 0, 8 * count
        while start < len(order):
            # A search ends once nothing further down the list can even tie with what it needs.
            needed = np.maximum(searches.lows[walking], found.scores[walking, -1])
            walking = walking[
                anchors.norms[searches.owners[walking]] * bounds[start] >= needed
            ]
            if not len(walking):
                break
            stretch = candidates.take(order[start : start + step])
            for abreast in np.split(
                walking, range(_SEARCHES_ABREAST, len(walking), _SEARCHES_ABREAST)
            ):
                _update_top_k(anchors, searches, abreast, stretch, same_label, found)
            start = start + step
            step = min(2 * step, _CANDIDATES_PER_STEP)
    return found


def _rank_candidates_by_bound(
    members: VectorBatch, candidates: VectorBatch
) -> tuple[np.ndarray, np.ndarray]:
    """The candidates in descending order of the most that a member of length 1 can score, and these bounds."""
    centroid = _l2_normalise(members.directions().sum(axis=0))
    spread = members.angles_to(centroid).max(initial=0, where=members.norms > 0)
    bounds = candidates.norms * (
        np.cos(np.maximum(candidates.angles_to(centroid) - spread, 0)) + _MARGIN
    )
    order = np.argsort(-bounds)
    return order, bounds[order]


def _update_top_k(
    anchors: VectorBatch,
    searches: RangeQueries,
    walking: np.ndarray,
    stretch: VectorBatch,
    same_label: bool,
    found: SearchResults,
) -> None:
    """Score a stretch of the list for the ``walking`` searches, and merge what beats their last place."""
    owners, own_row = np.unique(searches.owners[walking], return_inverse=True)
    walkers = anchors.take(owners)
    scores = _inner_products(walkers, stretch)[own_row]
    eligible = ((walkers.labels[:, None] == stretch.labels) == same_label) & (
        walkers.ids[:, None] != stretch.ids
    )
    in_band = (scores >= searches.lows[walking, None]) & (
        scores <= searches.highs[walking, None]
    )
    last_score = found.scores[walking, -1:]
    last_id = found.ids[walking, -1:]
    better = (scores > last_score) | (scores == last_score) & (stretch.ids < last_id)
    search, place = np.nonzero(eligible[own_row] & in_band & better)

    count = found.scores.shape[1]
    searched = np.concatenate([np.repeat(np.arange(len(walking)), count), search])
    all_scores = np.concatenate([found.scores[walking].ravel(), scores[search, place]])
    all_ids = np.concatenate([found.ids[walking].ravel(), stretch.ids[place]])
    ranked = np.lexsort((all_ids, ~all_scores, searched))
    best = ranked[
        np.searchsorted(searched[ranked], np.arange(len(walking)))[:, None]
        + np.arange(count)
    ]
    found.scores[walking], found.ids[walking] = all_scores[best], all_ids[best]
    found.walked[walking] += len(stretch.ids)


def _inner_products(left: VectorBatch, right: VectorBatch) -> np.ndarray:
    """Exact scores. Doubles are much quicker than integers, and exact while no partial sum can reach 2**53."""
    if left.norms.max() * right.norms.max() < 2**52:
        return (left.values @ right.values.T).astype(np.int64)
    return left.values.astype(np.int64) @ right.values.astype(np.int64).T


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    lengths = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return vectors / np.where(lengths > 0, lengths, 1)
