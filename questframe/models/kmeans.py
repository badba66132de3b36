"""K-means for several values of k at once, initialised from a weighted sample.

K-means in ``pyspark.ml`` does not accept initial centres, so an elbow curve with restarts would scan the data about
a thousand times. Here the restarts run on a small weighted sample, and each iteration of Lloyd's algorithm then
updates all values of k in a single scan. Tasks return only per-cluster sums.
"""

import itertools
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    least,
    lit,
    pandas_udf,
    sqrt,
    struct,
    var_pop,
)

from questframe.functions.columns import column
from questframe.functions.numeric import sum_columns, seeded_uniform
from questframe.models.seeding import fit_weighted_kmeans, cluster_sums, nearest_centres
from questframe.models.training import cached_for_training, sum_arrays

# Lloyd's algorithm stops once an iteration would reassign at most this fraction of the rows.
CONVERGENCE_TOLERANCE = 0.005
_MIN_SAMPLE_ROWS = 2000
_SAMPLE_ROWS_PER_CLUSTER = 20


@dataclass(frozen=True)
class Clustering:
    """A k-means model that assigns rows to the nearest of ``centres``, with the clusters' ``means`` and ``sizes``.

    ``inertia`` is the sum of squared distances from each row to its nearest mean.
    """

    features: Sequence[str]
    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    inertia: float

    def cluster(self) -> Column:
        """Return each row's cluster as an index into ``centres``, ``means`` and ``sizes``."""
        return _nearest(self.features, self.centres)["cluster"]

    def distance(self, cluster: Column) -> Column:
        """Return each row's Euclidean distance to the mean of the given cluster."""
        diffs = [
            column(name) - lit(feature_means)[cluster]
            for name, feature_means in zip(self.features, self.means.T.copy())
        ]
        return sqrt(sum_columns(diff * diff for diff in diffs))


class _LloydStep(NamedTuple):
    """One step of Lloyd's algorithm: the input ``centres`` and the resulting cluster ``means`` and ``sizes``."""

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray | None

    @classmethod
    def starting_at(cls, centres: np.ndarray) -> Self:
        return cls(centres, centres, None)


def fit_kmeans(
    df: DataFrame,
    id_column: str,
    features: Sequence[str],
    k_values: Sequence[int],
    max_iterations: int = 1000,
    seed: int = 17,
) -> dict[int, Clustering]:
    """Fit k-means on rows with finite ``features`` for each of ``k_values``.

    A model has fewer than k clusters only if there are fewer than k distinct points.
    """
    with cached_for_training(
        df.select(id_column, *map(column, features)), id_column
    ) as points:
        sample, weights = _sample_coreset(
            points, id_column, features, max(k_values), seed
        )
        if not len(sample):
            return {
                k: Clustering(
                    features, sample, sample, np.zeros(0, dtype=np.int64), 0.0
                )
                for k in k_values
            }
        active_steps = {
            k: _LloydStep.starting_at(fit_weighted_kmeans(sample, weights, k, seed))
            for k in k_values
        }
        fitted = {}
        for iteration in itertools.count():
            for k, totals in _run_lloyd_iteration(
                points, features, active_steps
            ).items():
                step = active_steps.pop(k)
                non_empty = totals[:, 0] > 0
                sizes, num_reassigned, inertia = (
                    totals[non_empty, 0],
                    totals[:, -2].sum(),
                    float(totals[:, -1].sum()),
                )
                means = totals[non_empty, 1:-2] / sizes[:, None]
                can_iterate = iteration < max_iterations
                if can_iterate and len(
                    extra_centres := _find_farthest_points(points, features, means, k)
                ):
                    active_steps[k] = _LloydStep.starting_at(
                        np.vstack([means, extra_centres])
                    )
                elif step.sizes is None or (
                    can_iterate and num_reassigned > CONVERGENCE_TOLERANCE * sizes.sum()
                ):
                    active_steps[k] = _LloydStep(
                        step.means[non_empty], means, sizes.astype(np.int64)
                    )
                else:
                    fitted[k] = Clustering(features, *step, inertia)
            if not active_steps:
                return {k: fitted[k] for k in k_values}


def relabel_clusters_by_min_id(
    df: DataFrame, id_column: str, cluster_column: str = "cluster"
) -> DataFrame:
    """Relabel clusters from 0 in order of their minimum id, so that labels are deterministic.

    Collects one row per cluster to the driver, so the number of clusters should be small.
    """
    sorted_clusters = (
        df.groupBy(cluster_column)
        .agg(F.min(id_column).alias("lowest"))
        .orderBy("lowest")
        .collect()
    )
    return (
        df.replace(
            {row[cluster_column]: label for label, row in enumerate(sorted_clusters)},
            subset=cluster_column,
        )
        if sorted_clusters
        else df
    )


def _run_lloyd_iteration(
    points: DataFrame, features: Sequence[str], steps: Mapping[int, _LloydStep]
) -> dict[int, np.ndarray]:
    """For each k, assign every row to its nearest mean and return one row of totals per cluster.

    The totals are the row count, the sum of each feature, the number of rows reassigned from another cluster, and
    the sum of squared distances.
    """

    def compute_batch_totals(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            rows = batch.to_numpy(np.float64)
            for k, step in steps.items():
                labels, squared_distances = nearest_centres(rows, step.means)
                is_reassigned = labels != nearest_centres(rows, step.centres)[0]
                yield k, cluster_sums(
                    labels,
                    [np.ones(len(rows)), *rows.T, is_reassigned, squared_distances],
                    len(step.means),
                )

    totals = sum_arrays(points.select(*map(column, features)), compute_batch_totals)
    return {
        k: flat_totals.reshape(-1, len(features) + 3)
        for k, flat_totals in totals.items()
    }


def _sample_coreset(
    points: DataFrame, id_column: str, features: Sequence[str], k: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample a lightweight coreset (Bachem, Lucic and Krause, 2018) and return its points and weights.

    Rows far from the mean are sampled with higher probability, so that outliers are represented.
    """
    feature_columns = [column(name) for name in features]
    n, variance, *means = points.agg(
        count("*"),
        sum_columns(map(var_pop, feature_columns)),
        *map(avg, feature_columns),
    ).first()
    scaled_sq_distance = (
        sum_columns((value - mean) ** 2 for value, mean in zip(feature_columns, means))
        / variance
        if variance
        else lit(1)
    )
    target_size = max(_MIN_SAMPLE_ROWS, _SAMPLE_ROWS_PER_CLUSTER * k)
    probability = least(
        (1 + scaled_sq_distance) * (target_size / max(2 * n, 1)), lit(1.0)
    )
    sample_df = points.where(seeded_uniform(seed, id_column) < probability)
    sample_pdf = (
        sample_df.select(id_column, (1 / probability).alias("weight"), *feature_columns)
        .toArrow()
        .to_pandas()
        .sort_values(id_column)
    )
    return sample_pdf.iloc[:, 2:].to_numpy(np.float64), sample_pdf["weight"].to_numpy()


def _find_farthest_points(
    points: DataFrame, features: Sequence[str], centres: np.ndarray, k: int
) -> np.ndarray:
    """Return up to ``k - len(centres)`` distinct points farthest from their nearest centre, for use as new centres."""
    if len(centres) == k:
        return centres[:0]
    distances = points.select(
        _nearest(features, centres)["squared"].alias("_squared"), *map(column, features)
    )
    farthest = (
        distances.where(col("_squared") > 1e-18)
        .distinct()
        .orderBy(*map(desc, map(column, distances.columns)))
    )
    return np.array(
        [row[1:] for row in farthest.take(k - len(centres))], dtype=np.float64
    ).reshape(-1, len(features))


def _nearest(features: Sequence[str], centres: np.ndarray) -> Column:
    @pandas_udf("cluster int, squared double")
    def find_nearest_centre(batch: pd.DataFrame) -> pd.DataFrame:
        labels, squared_distances = nearest_centres(batch.to_numpy(np.float64), centres)
        return pd.DataFrame({"cluster": labels, "squared": squared_distances})

    return find_nearest_centre(struct(*map(column, features)))
