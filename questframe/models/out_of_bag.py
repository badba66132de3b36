"""A random forest with out-of-bag (OOB) scoring, which evaluates the model without a test set.

MLlib's random forest does not expose its bootstrap samples. Here a row's draw count for a tree is derived from a hash
of the row id and the sample id, and passed to MLlib as a weight. No sample is stored, and any task can recompute
which trees a row is out-of-bag for.
"""

import itertools
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    avg,
    col,
    count_if,
    explode,
    lit,
    nullif,
    posexplode,
    sequence,
    try_divide,
    when,
)

from questframe.concurrency import map_concurrently
from questframe.functions.columns import column
from questframe.functions.numeric import seeded_uniform
from questframe.models.classifiers import random_forest
from questframe.models.flat_forest import FlatForest, as_lists, as_matrix
from questframe.models.metrics import DECISION_THRESHOLD
from questframe.models.training import (
    assemble_examples,
    cached_for_training,
    count_by_class,
    fit,
    max_parallel_fits,
    with_balanced_weights,
)
from questframe.scratch import ScratchSpace, checkpoint

# CDF of Poisson(1), which approximates a row's draw count when sampling n of n rows with replacement.
_POISSON_CDF = list(
    itertools.accumulate(math.exp(-1) / math.factorial(draws) for draws in range(10))
)
# The probability that a bootstrap sample excludes all of this many rows is below 10**-27.
_PROBE_ROWS = 64


@dataclass(frozen=True)
class BaggedForest:
    """A bagged tree classifier for a label in ``classes``. ``trees`` is keyed by bootstrap sample id."""

    trees: dict[int, Model]
    id_column: str
    features: Sequence[str]
    label: str
    classes: Sequence
    seed: int

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        id_column: str,
        features: Sequence[str],
        label: str,
        trees: int = 100,
        max_depth: int = 6,
        seed: int = 17,
        classes: Sequence = (0, 1),
    ) -> Self:
        """Train ``trees`` trees with balanced class weights. Rows must have a unique id and finite ``features``.

        Each split considers the square root of the number of features. Empty input yields a forest with no trees.
        """
        examples = _index_labels(df, features, label, classes).select(
            id_column, "features", "label"
        )
        if not (counts := count_by_class(examples)):
            return cls({}, id_column, features, label, classes, seed)
        if None in counts:
            raise ValueError(
                f"{label} is none of {list(classes)} in {counts[None]} rows."
            )
        estimator = (
            random_forest(1, max_depth)
            .setBootstrap(False)
            .setFeatureSubsetStrategy("sqrt")
            .setWeightCol("weight")
        )
        draw_count = bootstrap_draws(seed, col("sample"), column(id_column))
        parallelism = max_parallel_fits(
            df.sparkSession, estimator, sum(counts.values())
        )
        with cached_for_training(
            with_balanced_weights(examples, counts),
            id_column,
            rows=sum(counts.values()),
        ) as train_df:

            def fit_tree(sample_id: int) -> Model:
                sample_df = train_df.withColumn("sample", lit(sample_id)).withColumn(
                    "weight", col("weight") * draw_count
                )
                return fit(
                    estimator,
                    sample_df.filter(col("weight") > 0),
                    {"seed": seed + sample_id},
                )

            sample_ids = _find_non_empty_samples(
                train_df.orderBy(id_column).limit(_PROBE_ROWS), draw_count, trees
            )
            fitted_trees = map_concurrently(
                df.sparkSession, fit_tree, sample_ids, parallelism
            )
        return cls(
            dict(zip(sample_ids, fitted_trees, strict=True)),
            id_column,
            features,
            label,
            classes,
            seed,
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add predicted probabilities for the second of two classes to the training data ``df``, in one pass.

        ``probability`` is the mean over all trees. ``oob_probability`` is the mean over the ``oob_trees`` for which
        the row is out-of-bag, or null if there are none. ``oob_score`` is the OOB accuracy over the whole table.
        """
        if len(self.classes) != 2:
            raise ValueError(
                "One probability only describes two classes; see accuracy_curve for any number."
            )
        predict_per_tree = self._voter(df.sparkSession)
        num_trees = len(self.trees)
        output_fields = ["total", "unseen_trees", "unseen_total"]

        @arrow_udf("total double, unseen_trees int, unseen_total double")
        def sum_probabilities(features: pa.Array, oob_mask: pa.Array) -> pa.Array:
            (total, oob_total), oob_trees = np.zeros((2, len(features))), np.zeros(
                len(features), np.int32
            )
            for probabilities, is_oob in predict_per_tree(features, oob_mask):
                total += probabilities[:, 1]
                oob_total += probabilities[:, 1] * is_oob
                oob_trees += is_oob
            return pa.StructArray.from_arrays(
                [total, oob_trees, oob_total], output_fields
            )

        score_columns = {
            "probability": try_divide("_tally.total", lit(num_trees)),
            "oob_trees": col("_tally.unseen_trees"),
            "oob_probability": try_divide("_tally.unseen_total", "_tally.unseen_trees"),
        }
        predictions = self._with_tally(df, sum_probabilities).withColumns(score_columns)
        scored = checkpoint(
            predictions.select(
                *map(column, df.drop(*score_columns).columns), *score_columns
            )
        )
        is_correct = (col("oob_probability") > DECISION_THRESHOLD) == (
            column(self.label) == self.classes[1]
        )
        return scored.withColumn(
            "oob_score",
            lit(scored.agg(avg(is_correct.cast("int"))).first()[0]).cast("double"),
        )

    def accuracy_curve(self, df: DataFrame, step: int = 10) -> DataFrame:
        """Compute OOB metrics after every ``step`` trees and for the full forest, to help choose the number of trees.

        ``df`` must be the training data and is read once. For each number of ``trees`` and class, the result has the
        class's ``rows``, how many were ``scored`` (out-of-bag for at least one of those trees), and their ``recall``.
        ``oob_score`` is the accuracy over all classes. The prediction is the class with the highest mean probability;
        ties go to the first class.
        """
        forest_sizes = [*range(step, len(self.trees), step), len(self.trees)]
        predict_per_tree = self._voter(df.sparkSession, unseen_only=True)
        num_classes = max(len(self.classes), 2)

        @arrow_udf("array<int>")
        def predict_staged(features: pa.Array, oob_mask: pa.Array) -> pa.Array:
            totals = np.zeros((len(features), num_classes))
            predicted = np.full((len(features), len(forest_sizes)), -1, np.int32)
            for size, (probabilities, is_oob) in enumerate(
                predict_per_tree(features, oob_mask), start=1
            ):
                totals[np.flatnonzero(is_oob)] += probabilities
                if size in forest_sizes:
                    predicted[:, forest_sizes.index(size)] = np.where(
                        totals.any(axis=1), totals.argmax(axis=1), -1
                    )
            return as_lists(predicted)

        staged = self._with_tally(df, predict_staged).select(
            "label", posexplode("_tally").alias("place", "winner")
        )
        is_correct = when(col("winner") >= 0, col("winner") == col("label"))
        counts = staged.groupBy(
            lit(forest_sizes)[col("place")].alias("trees"), "label"
        ).agg(
            F.count("*").alias("rows"),
            F.count(is_correct).alias("scored"),
            count_if(is_correct).alias("right"),
        )
        size_window = Window.partitionBy("trees")
        return counts.select(
            "trees",
            lit(list(self.classes))[col("label").cast("int")]
            .cast(dict(df.dtypes)[self.label])
            .alias(self.label),
            "rows",
            "scored",
            try_divide("right", "scored").alias("recall"),
            try_divide(
                F.sum("right").over(size_window), F.sum("scored").over(size_window)
            ).alias("oob_score"),
        )

    def _with_tally(
        self, df: DataFrame, tally_udf: Callable[[Column, Column], Column]
    ) -> DataFrame:
        """Add a ``_tally`` column by applying ``tally_udf`` to each row's features and per-tree OOB mask."""
        # One expression per tree benefits from codegen; a lambda over the sample ids would be interpreted for each row.
        uniforms = [
            seeded_uniform(self.seed, lit(sample_id), column(self.id_column))
            for sample_id in self.trees
        ]
        oob_mask = array(*[uniform < _POISSON_CDF[0] for uniform in uniforms]).cast(
            "array<boolean>"
        )
        examples = _index_labels(df, self.features, self.label, self.classes)
        return examples.withColumn(
            "_tally", tally_udf(vector_to_array("features"), oob_mask)
        )

    def _voter(
        self, spark: SparkSession, unseen_only: bool = False
    ) -> Callable[[pa.Array, pa.Array], Iterator[tuple[np.ndarray, np.ndarray]]]:
        """Build an executor-side function that yields each tree's class probabilities and OOB mask for a batch.

        With ``unseen_only``, probabilities are computed and returned only for the tree's out-of-bag rows.
        """
        if not (trees := list(self.trees.values())):
            return lambda *_: iter(())
        with ScratchSpace(spark) as scratch:
            folder = scratch.folder("forest")
            map_concurrently(
                spark,
                lambda index: trees[index].save(f"{folder}/part={index}"),
                range(len(trees)),
            )
            broadcast_forest = spark.sparkContext.broadcast(
                tuple(FlatForest.read(spark, folder))
            )
        max_depth = max(tree.getMaxDepth() for tree in trees)

        def predict_per_tree(
            features: pa.Array, oob_mask: pa.Array
        ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            forest = FlatForest(*broadcast_forest.value)
            points = as_matrix(features)
            probabilities = forest.shares / forest.shares.sum(axis=1, keepdims=True)
            for root, is_oob in zip(
                forest.roots, as_matrix(oob_mask).T.copy(), strict=True
            ):
                *_, leaves = forest.descend(
                    root,
                    points.compress(is_oob, axis=0) if unseen_only else points,
                    max_depth,
                )
                yield probabilities.take(leaves, axis=0), is_oob

        return predict_per_tree


def bootstrap_draws(seed: int, sample_id: Column, row_id: Column) -> Column:
    """Return the number of times a row is drawn into the bootstrap sample ``sample_id``."""
    uniform = seeded_uniform(seed, sample_id, row_id)
    # Spark recomputes the hash for every comparison, but most rows match one of the first two branches.
    draw_count = when(uniform < _POISSON_CDF[0], 0)
    for count, threshold in enumerate(_POISSON_CDF[1:], start=1):
        draw_count = draw_count.when(uniform < threshold, count)
    return draw_count.otherwise(len(_POISSON_CDF))


def _index_labels(
    df: DataFrame, features: Sequence[str], label: str, classes: Sequence
) -> DataFrame:
    """Assemble examples with the label encoded as its index in ``classes``, or null if it is not listed."""
    class_values = lit(list(classes)).cast(f"array<{dict(df.dtypes)[label]}>")
    class_index = nullif(array_position(class_values, column(label)), lit(0)) - 1
    return assemble_examples(
        df.withColumn("_class", class_index),
        features,
        "_class",
        classes=max(len(classes), 2),
    )


def _find_non_empty_samples(
    probe_df: DataFrame, draw_count: Column, count: int
) -> list[int]:
    """Return the first ``count`` sample ids that draw a row of ``probe_df``. Tiny inputs can produce empty samples."""
    candidates = probe_df.withColumn(
        "sample", explode(sequence(lit(0), lit(4 * count + _PROBE_ROWS)))
    )
    return [
        row.sample
        for row in candidates.filter(draw_count > 0)
        .select("sample")
        .distinct()
        .orderBy("sample")
        .take(count)
    ]
