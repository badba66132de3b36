"""Segmentation by quantile scores, such as recency, frequency and monetary value (RFM)."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from questframe.models.seeding import fit_weighted_kmeans, nearest_centres
from questframe.operators.reshaping import create_literal_table
from questframe.operators.scaling import QuantileScorer
from questframe.stats.profiling import segment_means

MAX_COMBINATIONS = 100_000


def score_segments(
    df: DataFrame,
    columns: Sequence[str],
    num_bins: int = 4,
    num_segments: int = 4,
    seed: int = 17,
) -> DataFrame:
    """Bin finite ``columns`` into quantile scores and cluster the scores with k-means.

    Returns one row per score combination with its count (``rows``), its ``segment``, and the segment's ``size`` and
    mean scores. Clustering the combinations weighted by their counts is equivalent to clustering every row.
    """
    if num_bins ** len(columns) > MAX_COMBINATIONS:
        raise ValueError(
            f"{len(columns)} columns of {num_bins} bins allow over {MAX_COMBINATIONS} combinations."
        )
    scored = QuantileScorer.fit(df, columns, num_bins).transform(df, skip_tied=False)
    counts = sorted(scored.groupBy(*columns).count().collect())
    labels = []
    if counts:
        matrix = np.array(counts, dtype=np.float64)
        labels = nearest_centres(
            matrix[:, :-1],
            fit_weighted_kmeans(matrix[:, :-1], matrix[:, -1], num_segments, seed),
        )[0].tolist()
    schema = ", ".join(
        [*(f"{name} int" for name in columns), "rows bigint", "segment int"]
    )
    combinations = create_literal_table(
        df.sparkSession, [(*row, label) for row, label in zip(counts, labels)], schema
    )
    means = segment_means(combinations, "segment", columns, weight=col("rows"))
    return combinations.join(means, "segment").select(
        *combinations.columns, *means.columns[1:]
    )
