"""Principal component analysis (PCA) of centred, unscaled features."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from questframe.functions.columns import column
from questframe.functions.numeric import sum_columns
from questframe.operators.reshaping import create_literal_table
from questframe.stats.moments import compute_moments


@dataclass(frozen=True)
class PrincipalComponents:
    """A fitted PCA model.

    ``axes`` holds one unit vector per row, in descending order of variance. Each is signed so that its largest
    absolute loading is positive.
    """

    features: Sequence[str]
    mean: np.ndarray
    axes: np.ndarray
    summed_squares: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> Self:
        """Compute the principal components in one pass. ``features`` must be finite."""
        moments = compute_moments(df, features)
        eigvals, eigvecs = np.linalg.eigh(moments.scatter)
        eigvals, axes = eigvals[::-1], eigvecs.T[::-1]
        signs = np.sign([axis[_largest_loading_index(axis)] for axis in axes])
        return cls(
            features,
            moments.mean,
            axes * signs[:, None],
            np.where(eigvals > 1e-13 * eigvals[0], eigvals, 0),
        )

    def transform(self, df: DataFrame, num_components: int = 3) -> DataFrame:
        """Project each row onto the leading components, adding the columns ``pc0``, ``pc1`` and so on."""
        centred = [
            column(name) - mean for name, mean in zip(self.features, self.mean.tolist())
        ]
        scores = (
            sum_columns(value * loading for value, loading in zip(centred, axis))
            for axis in self.axes[:num_components].tolist()
        )
        return df.withColumns(
            {f"pc{index}": score for index, score in enumerate(scores)}
        )

    def loadings(self, spark: SparkSession, num_components: int = 3) -> DataFrame:
        """Return one row per feature and component, skipping components with zero variance.

        ``is_top`` marks each component's largest absolute loading.
        """
        total = self.summed_squares.sum()
        rows = [
            (
                f"PC{component}",
                feature,
                axis[index],
                eigval / total,
                np.sqrt(eigval),
                index == _largest_loading_index(axis),
            )
            for component, (axis, eigval) in enumerate(
                zip(self.axes[:num_components], self.summed_squares)
            )
            for index, feature in enumerate(self.features)
            if eigval > 0
        ]
        metric_fields = (
            "loading double, explained_variance_ratio double, singular_value double"
        )
        return create_literal_table(
            spark,
            rows,
            f"component string, feature string, {metric_fields}, is_top boolean",
        )


def _largest_loading_index(axis: np.ndarray) -> int:
    """Return the index of the first loading with the largest absolute value, within floating-point tolerance."""
    return int(np.argmax(np.abs(axis) >= np.abs(axis).max() - 1e-12))
