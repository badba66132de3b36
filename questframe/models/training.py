"""Helpers for preparing and caching training data for iterative algorithms, and for fitting MLlib estimators."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

import numpy as np
import pandas as pd
from pyspark.ml import Estimator, Model
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.util import HasTrainingSummary
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, lit

from questframe.concurrency import MAX_CONCURRENT_JOBS
from questframe.functions.columns import column

# Every pass has a fixed overhead per task, so partitions should be neither tiny nor too large to cache.
_MIN_TASK_ROWS = 10_000
_MAX_TASK_ROWS = 2_000_000
# Each MLlib fit caches its own copy of the rows, plus a draw count and optionally the last two node ids per tree.
_FIT_BYTES_PER_ROW = 150
FIT_BYTES_PER_CORE = 256 << 20


def assemble_examples(
    df: DataFrame, features: Sequence[str], label: str, classes: int | None = None
) -> DataFrame:
    """Add MLlib's ``features`` vector and ``label`` columns. Passing the number of ``classes`` saves a pass per fit."""
    metadata = {"ml_attr": {"type": "nominal", "num_vals": classes}} if classes else {}
    assembled = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(df)
    return assembled.withColumn("label", column(label).cast("double")).withMetadata(
        "label", metadata
    )


def with_weights(
    examples: DataFrame, class_weights: Mapping[float, float]
) -> DataFrame:
    """Add a ``weight`` column by looking up each example's label in ``class_weights``."""
    weight_by_label = create_map(
        *[lit(float(value)) for entry in class_weights.items() for value in entry]
    )
    return examples.withColumn("weight", weight_by_label[col("label")])


def count_by_class(examples: DataFrame) -> dict[float, int]:
    """Count the examples per label. The counts are collected to the driver, so labels must have low cardinality."""
    return dict(examples.groupBy("label").count().collect())


def with_balanced_weights(
    examples: DataFrame, counts: Mapping[float, int] | None = None
) -> DataFrame:
    """Add a ``weight`` column that sums to the same total for every class.

    Pass precomputed ``counts`` from :func:`count_by_class` to save a pass over the data.
    """
    counts = counts or count_by_class(examples)
    return with_weights(
        examples,
        {
            label: sum(counts.values()) / (len(counts) * count)
            for label, count in counts.items()
        },
    )


@contextmanager
def cached_for_training(
    df: DataFrame, *order: str, rows: int | None = None
) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of a ``with`` block, repartitioned and sorted by the ``order`` columns.

    MLlib seeds its random sampling per partition. A deterministic layout makes the samples independent of the input's
    partitioning, and reproducible when a lost partition is recomputed. Pass the row count as ``rows`` to save a pass.

    The partition count is based on the available cores rather than the session's shuffle partitions. In each of a
    fit's hundreds of passes, every task reports to the driver and shuffles a histogram per tree node, however few
    rows it holds.
    """
    rows = rows or df.count()
    parallelism = min(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(rows / _MIN_TASK_ROWS),
    )
    partitioned = df.repartition(
        max(2, parallelism, math.ceil(rows / _MAX_TASK_ROWS)), *order
    ).sortWithinPartitions(*order)
    try:
        yield partitioned.persist()
    finally:
        partitioned.unpersist()


def max_parallel_fits(
    spark: SparkSession,
    estimator: Estimator,
    rows: int,
    params: Mapping[str, Any] | None = None,
) -> int:
    """Estimate how many fits on ``rows`` rows can run concurrently before their cached copies spill to disk."""
    all_params = {
        param.name: value for param, value in estimator.extractParamMap().items()
    } | dict(params or {})
    fit_bytes = max(rows, 1) * (
        _FIT_BYTES_PER_ROW
        + all_params.get("numTrees", 1) * (12 if all_params.get("cacheNodeIds") else 4)
    )
    return max(
        1,
        min(
            MAX_CONCURRENT_JOBS,
            spark.sparkContext.defaultParallelism * FIT_BYTES_PER_CORE // fit_bytes,
        ),
    )


def fit(
    estimator: Estimator, examples: DataFrame, params: Mapping[str, Any] | None = None
) -> Model:
    """Fit a copy of ``estimator`` with the parameter overrides in ``params``. Thread-safe."""
    model = estimator.copy(
        {estimator.getParam(name): value for name, value in (params or {}).items()}
    ).fit(examples)
    if isinstance(model, HasTrainingSummary):
        # The training summary references the session, which would be serialised into every task that applies the
        # model. In Spark 4.1, a session that has ever used an Observation cannot be serialised.
        model._java_obj.setSummary(examples.sparkSession._jvm.scala.Option.empty())
    return model


def sum_arrays(
    df: DataFrame,
    map_batches: Callable[[Iterator[pd.DataFrame]], Iterator[tuple[int, np.ndarray]]],
) -> dict[int, np.ndarray]:
    """Sum by key the model-sized arrays that ``map_batches`` yields for batches of rows, returning flattened arrays.

    Arrays are summed within each partition and then across partitions, so only one array per key is collected.
    """

    def sum_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = {}
        for key, values in map_batches(batches):
            totals[key] = totals.get(key, 0) + values.ravel()
        yield from (
            pd.DataFrame({"key": key, "cell": np.arange(len(total)), "total": total})
            for key, total in totals.items()
        )

    partial_sums = df.mapInPandas(sum_partition, "key int, cell int, total double")
    summed = (
        partial_sums.groupBy("key", "cell")
        .agg(F.sum("total").alias("total"))
        .toArrow()
        .to_pandas()
    )
    return {
        key: group["total"].to_numpy()
        for key, group in summed.sort_values("cell").groupby("key")
    }
