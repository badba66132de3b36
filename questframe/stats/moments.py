"""Column means and co-moments: the sufficient statistics for linear models and PCA."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit

from questframe.functions.columns import column


@dataclass(frozen=True)
class Moments:
    """Summary statistics, mergeable across disjoint row sets with ``+``. ``scatter`` sums the products of deviations."""

    n: int
    mean: np.ndarray
    scatter: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def __post_init__(self) -> None:
        # Rounding error leaves a tiny variance in constant columns. Zero it so that solvers do not fit it.
        self.scatter[~self.varies] = self.scatter[:, ~self.varies] = 0

    @classmethod
    def empty(cls, num_columns: int) -> Self:
        """Return the moments of an empty dataset."""
        return cls(
            0,
            np.zeros(num_columns),
            np.zeros((num_columns, num_columns)),
            np.full(num_columns, np.inf),
            np.full(num_columns, -np.inf),
        )

    @property
    def varies(self) -> np.ndarray:
        """Boolean mask of the non-constant columns."""
        return self.low < self.high

    def __add__(self, other: Self) -> Self:
        n = self.n + other.n
        mean_delta = other.mean - self.mean
        other_weight = other.n / max(n, 1)
        scatter = (
            self.scatter
            + other.scatter
            + np.outer(mean_delta, mean_delta) * self.n * other_weight
        )
        min_values = np.minimum(self.low, other.low)
        max_values = np.maximum(self.high, other.high)
        return Moments(
            n, self.mean + mean_delta * other_weight, scatter, min_values, max_values
        )


def compute_grouped_moments(
    df: DataFrame, columns: Sequence[str], key: Column
) -> dict[Any, Moments]:
    """Compute the moments of finite ``columns`` in one pass, grouped by a low-cardinality ``key`` such as a fold ID.

    Plain sums of products compile to a much tighter loop than Spark's covariance aggregates. Subtracting a
    reference row from all values first keeps the sums numerically stable.
    """
    reference_row = df.select(
        *[column(name).cast("double") for name in columns]
    ).first()
    if reference_row is None:
        return {}
    offset_cols = [f"offset_{index}" for index in range(len(columns))]
    shifted_df = df.select(
        key, *[column(name) - origin for name, origin in zip(columns, reference_row)]
    ).toDF("key", *offset_cols)
    upper_indices = np.triu_indices(len(columns))
    stats_df = shifted_df.groupBy("key").agg(
        count("*"),
        array(
            *[
                F.sum(col(offset_cols[i]) * col(offset_cols[j]))
                for i, j in zip(*upper_indices)
            ]
        ),
        *[array(*map(agg_func, offset_cols)) for agg_func in (F.sum, F.min, F.max)],
    )
    origin = np.array(reference_row)
    moments_by_group = {}
    for group, n, product_sums, sums, min_offsets, max_offsets in stats_df.collect():
        scatter = np.zeros((len(columns), len(columns)))
        scatter[upper_indices] = scatter.T[upper_indices] = product_sums
        scatter -= np.outer(sums, sums) / n
        moments_by_group[group] = Moments(
            n,
            origin + np.array(sums) / n,
            scatter,
            origin + min_offsets,
            origin + max_offsets,
        )
    return moments_by_group


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments of finite ``columns`` over the whole DataFrame."""
    return compute_grouped_moments(df, columns, lit(True)).get(
        True, Moments.empty(len(columns))
    )
