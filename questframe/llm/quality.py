"""Quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal (McMahan et al., 2013)."""

import string
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, lit, octet_length, pmod, xxhash64

from questframe.functions.columns import column
from questframe.llm.corpus import (
    KEY_COLUMNS,
    add_document_keys,
    text_of,
    limit_arrow_batch_size,
)
from questframe.llm.words import (
    WordSpans,
    map_chunks,
    hash_word_patterns,
    iter_chunk_slices,
    mix64,
)
from questframe.operators.combining import Lookup
from questframe.scratch import ScratchSpace, count_rows

_LOWER_CASE = string.ascii_lowercase.encode() + bytes(range(128, 256))
_WORD_SHAPE_TABLE = bytes.maketrans(
    _LOWER_CASE + string.ascii_uppercase.encode() + string.digits.encode(),
    b"a" * len(_LOWER_CASE) + b"A" * 26 + b"0" * 10,
)
_BIAS_INDEX = 0


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for :class:`QualityModel`. ``alpha`` and ``beta`` set FTRL's per-feature learning rates."""

    hash_bits: int = 20
    max_ngram: int = 2
    alpha: float = 1.0
    beta: float = 0.05
    l1: float = 0.001
    l2: float = 0.01
    epochs: int = 4
    shard_bytes: int = 8 << 20


class SparseRows(NamedTuple):
    """Sparse matrix in CSR format: row ``i`` is the slice ``offsets[i]:offsets[i + 1]`` of ``features`` and ``values``."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression model with one weight per hash bucket, so its size is independent of the corpus."""

    weights: np.ndarray
    training: TrainingConfig

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        training: TrainingConfig = TrainingConfig(),
        label_column: str = "quality",
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> Self:
        """Train on every document whose id has a label of 0 or 1 in ``labels``.

        Examples are hash-partitioned into shards of about ``shard_bytes``. Each shard runs online FTRL, and the
        resulting weights are averaged across shards. Null ids and other label values are ignored, and multiple
        labels for one id are averaged. With no training examples, every score is 0.5.
        """
        limit_arrow_batch_size(docs.sparkSession)
        label = column(label_column).cast("double")
        labels_by_doc = labels.filter(label.isin(0, 1)).groupBy(
            column(id_column).cast("bigint").alias("doc_id")
        )
        documents = add_document_keys(docs, id_column, text_column).select(
            "doc_id", *KEY_COLUMNS, "text"
        )
        with ScratchSpace(docs.sparkSession) as scratch:
            label_lookup = Lookup(
                scratch.store(labels_by_doc.agg(avg(label).alias("label")), "labels"),
                ["doc_id"],
                stored=True,
            )
            examples = label_lookup.join(documents, KEY_COLUMNS).select(
                "text", "label", xxhash64(*KEY_COLUMNS).alias("draw")
            )
            examples = scratch.store(
                examples.withColumn("bytes", octet_length("text") + 64), "examples"
            )
            num_shards = count_rows(examples, col("bytes")) // training.shard_bytes + 1
            shard_weights = examples.groupBy(
                pmod("draw", lit(num_shards))
            ).applyInArrow(
                lambda shard: _fit_shard(shard, training), "feature int, weight double"
            )
            mean_weight = (F.sum("weight") / max(examples.count(), 1)).cast("float")
            averaged_weights = (
                shard_weights.groupBy("feature")
                .agg(mean_weight.alias("weight"))
                .toArrow()
            )
        weights = np.zeros(1 << training.hash_bits, np.float32)
        weights[averaged_weights["feature"].to_numpy()] = averaged_weights[
            "weight"
        ].to_numpy()
        return cls(weights, training)

    def score(
        self, docs: DataFrame, score_column: str = "score", text_column: str = "text"
    ) -> DataFrame:
        """Add a column with the predicted probability of label 1, computed solely from each row's full text.

        Null and empty texts are scored as texts with no words. Empty input returns an empty DataFrame.
        """
        limit_arrow_batch_size(docs.sparkSession)
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(self.weights)
        training = self.training

        def score_chunk(texts: pa.Array) -> pa.Array:
            rows = hash_ngram_features(texts, training)
            margins = np.add.reduceat(
                broadcast_weights.value[rows.features] * rows.values,
                rows.offsets[:-1],
                dtype=float,
            )
            return pa.array(_sigmoid(margins))

        score_udf = arrow_udf(lambda texts: map_chunks(score_chunk, texts), "double")
        return docs.withColumn(score_column, score_udf(text_of(text_column)))


def hash_ngram_features(texts: pa.Array, training: TrainingConfig) -> SparseRows:
    """Return one row per text: a bias term of 1, then the square roots of its hashed n-grams' relative frequencies.

    The square roots L2-normalise the n-gram features. N-grams are built from both the raw words and their word
    shapes: the character classes of the first, middle and last character, and whether the word repeats the previous
    one. Shape features generalise to out-of-vocabulary words.
    """
    words = WordSpans(texts)
    word_hashes = words.hashes()
    word_rows = words.owners()
    shapes = np.zeros(len(word_hashes), np.uint64)
    shapes[1:] = (word_hashes[1:] == word_hashes[:-1]) & (
        word_rows[1:] == word_rows[:-1]
    )
    for byte_offsets in (
        words.starts,
        (words.starts + words.ends) // 2,
        words.ends - 1,
    ):
        shapes = (
            shapes << 8
            | np.frombuffer(_WORD_SHAPE_TABLE, np.uint8)[words.data[byte_offsets]]
        )

    bits = training.hash_bits
    words_remaining = words.first[word_rows + 1] - np.arange(len(word_rows))
    packed_keys = [np.arange(len(texts)) << bits | _BIAS_INDEX]
    for tokens in (word_hashes, mix64(shapes)):
        for ngram_size in range(1, training.max_ngram + 1):
            buckets = (
                hash_word_patterns(tokens, range(ngram_size)) >> (64 - bits)
            ).view(np.int64)
            packed_keys.append(
                (word_rows << bits | np.maximum(buckets, _BIAS_INDEX + 1))[
                    words_remaining >= ngram_size
                ]
            )

    unique_keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
    row_idx = unique_keys >> bits
    features = (unique_keys & ((1 << bits) - 1)).astype(np.int32)
    values = np.where(
        features == _BIAS_INDEX,
        1,
        np.sqrt(counts / np.bincount(row_idx, counts)[row_idx]),
    ).astype(np.float32)
    return SparseRows(
        np.searchsorted(row_idx, np.arange(len(texts) + 1)), features, values
    )


class FtrlOptimiser:
    """Follow-the-regularised-leader optimiser. Weights minimise the linearised past losses plus regularisation."""

    def __init__(self, training: TrainingConfig) -> None:
        self._training = training
        self._linear = np.zeros(1 << training.hash_bits)
        self._gradient_norm = np.zeros(1 << training.hash_bits)

    def weights(self, features: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return the current weights of ``features`` (default: all). L1 regularisation keeps most at exactly 0."""
        config = self._training
        linear = self._linear[features]
        curvature = (
            config.beta + self._gradient_norm[features]
        ) / config.alpha + config.l2
        return (np.clip(linear, -config.l1, config.l1) - linear) / curvature

    def update(self, features: np.ndarray, values: np.ndarray, label: float) -> None:
        """Apply one FTRL update for a single example. Its feature indices must be unique."""
        weights = self.weights(features)
        norm = self._gradient_norm[features]
        gradient = (_sigmoid(weights @ values) - label) * values
        new_norm = np.sqrt(norm * norm + gradient * gradient)
        self._linear[features] += (
            gradient - (new_norm - norm) / self._training.alpha * weights
        )
        self._gradient_norm[features] = new_norm


def _fit_shard(shard: pa.Table, training: TrainingConfig) -> pa.Table:
    """Train on one shard and return its non-zero weights, scaled by its example count for weighted averaging."""
    shard = shard.sort_by("draw")
    texts = shard["text"].combine_chunks()
    examples = [
        (rows.features[start:stop], rows.values[start:stop])
        for rows in (
            hash_ngram_features(texts[chunk_slice], training)
            for chunk_slice in iter_chunk_slices(texts)
        )
        for start, stop in pairwise(rows.offsets)
    ]
    optimiser = FtrlOptimiser(training)
    for _ in range(training.epochs):
        for (features, values), label in zip(
            examples, shard["label"].to_pylist(), strict=True
        ):
            optimiser.update(features.astype(np.intp), values, label)
    weights = optimiser.weights()
    nonzero_idx = np.flatnonzero(weights)
    return pa.table(
        {
            "feature": nonzero_idx.astype(np.int32),
            "weight": weights[nonzero_idx] * len(examples),
        }
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
