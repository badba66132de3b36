"""Document scoring with a context-mixing language model and a unigram baseline."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    explode,
    floor,
    length,
    lit,
    log10,
    octet_length,
    rint,
    zeroifnull,
)

from questframe.llm.context_mixing import MAX_SLOTS, ContextMixingModel
from questframe.llm.corpus import (
    KEY_COLUMNS,
    add_document_keys,
    text_of,
    limit_arrow_batch_size,
)
from questframe.llm.words import WordSpans, lengths_to_offsets
from questframe.operators.combining import Lookup
from questframe.scratch import ScratchSpace, materialize

# Words never contain whitespace, so a space is safe to use as the end-of-text token.
_END_TOKEN = b" "
_BYTES_PER_WORD = 16
_LOG_SCALE = 2.0**34


def score_documents(
    docs: DataFrame,
    training_docs: DataFrame,
    smoothing: float = 0.1,
    max_slots: int = MAX_SLOTS,
    broadcast_bytes: int = 16 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Train on all texts in ``training_docs`` and score each row of ``docs``.

    ``n_tokens`` counts a text's words, which are ASCII-lowercased, plus an end-of-text token. ``score`` is their log10
    probability under a :class:`ContextMixingModel`, also reported as ``bits_per_byte``. ``base_score`` is their log10
    probability under a unigram model, with ``smoothing`` added to every count. ``n_known`` is the number of tokens
    that occur in the training data, which has ``train_tokens`` tokens in total. Counts for the most frequent words are
    broadcast, up to ``broadcast_bytes``, and the rest are joined. The model's table grows with the training data; a
    ``counter_fill`` well above 0.4 means that it was capped by ``max_slots``.

    A null or empty text has only the end-of-text token, and long texts are never truncated. Training rows are not
    deduplicated. Identical texts get identical scores regardless of id. With no training data, every byte costs eight
    bits.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    texts = training_docs.select(text_of(text_column).alias("text"))
    model = ContextMixingModel.fit(texts, max_slots)
    with ScratchSpace(spark) as scratch:
        partial_counts = texts.mapInArrow(_count_tokens, "token binary, count bigint")
        vocabulary = scratch.store(
            partial_counts.groupBy("token").agg(F.sum("count").alias("count")),
            "vocabulary",
        )
        train_tokens, vocab_size, min_common_count = _summarise_vocabulary(
            vocabulary, broadcast_bytes
        )
        is_common = col("count") >= min_common_count

        scored = add_document_keys(docs, id_column, text_column).select(
            "doc_id",
            *KEY_COLUMNS,
            model.code_length(spark, col("text")).alias("coded"),
            _score_common_tokens(
                vocabulary.filter(is_common), smoothing, col("text")
            ).alias("tally"),
        )
        scored = scratch.store(
            scored.select("doc_id", *KEY_COLUMNS, "coded.*", "tally.*"), "scored"
        )
        rare_scores = _score_rare_tokens(
            scored, vocabulary.filter(~is_common), smoothing
        )

        log_total = math.log10(train_tokens + smoothing * (vocab_size + 1))
        scores = scored.join(rare_scores, KEY_COLUMNS, "left").select(
            "doc_id",
            "n_tokens",
            (col("known") + zeroifnull("rare_known")).alias("n_known"),
            lit(train_tokens).cast("bigint").alias("train_tokens"),
            (
                col("log_sum")
                + zeroifnull("rare_log_sum")
                - col("n_tokens") * log_total
            ).alias("base_score"),
            (-col("bits") * math.log10(2)).alias("score"),
            (col("bits") / col("bytes")).alias("bits_per_byte"),
            lit(float(model.fill)).alias("counter_fill"),
        )
        return materialize(scores, "language_model_scores")


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = WordSpans(pc.ascii_lower(batch["text"])).strings()
        yield pa.record_batch(words.value_counts().flatten(), ["token", "count"])
        yield pa.record_batch({"token": [_END_TOKEN], "count": [len(batch)]})


def _summarise_vocabulary(
    vocabulary: DataFrame, broadcast_bytes: int
) -> tuple[int, int, int]:
    """Return the total token count, the vocabulary size and the minimum count for a token to be broadcast.

    The minimum count is the smallest power of two for which the qualifying tokens fit in ``broadcast_bytes``.
    """
    by_magnitude = vocabulary.groupBy(length(F.bin("count")).alias("magnitude")).agg(
        F.sum("count").alias("tokens"),
        count("*").alias("distinct"),
        F.sum(octet_length("token") + _BYTES_PER_WORD).alias("bytes"),
    )
    buckets = sorted(by_magnitude.collect(), reverse=True)
    exceeds_limit = np.cumsum([row["bytes"] for row in buckets]) > broadcast_bytes
    min_common_count = (
        1 << buckets[exceeds_limit.argmax()]["magnitude"] if exceeds_limit.any() else 1
    )
    return (
        sum(row["tokens"] for row in buckets),
        sum(row["distinct"] for row in buckets),
        min_common_count,
    )


def _score_common_tokens(
    common_vocab: DataFrame, smoothing: float, text: Column
) -> Column:
    """Score a text's tokens against the broadcast vocabulary.

    Returns a struct with ``n_tokens``, the number of tokens found (``known``), the sum of their smoothed log counts
    (``log_sum``) and the unmatched tokens (``rare``).
    """
    broadcast_vocab = common_vocab.sparkSession.sparkContext.broadcast(
        common_vocab.toArrow().combine_chunks()
    )

    def score_batch(texts: pa.Array) -> pa.Array:
        words = WordSpans(pc.ascii_lower(texts))
        num_rows = len(texts)
        tokens = pa.concat_arrays([words.strings(), pa.array([_END_TOKEN] * num_rows)])
        row_indices = np.concatenate([words.owners(), np.arange(num_rows)])
        vocab_indices = pc.index_in(tokens, broadcast_vocab.value["token"])
        is_rare = vocab_indices.is_null().to_numpy(zero_copy_only=False)
        log_counts = np.log10(broadcast_vocab.value["count"].to_numpy() + smoothing)[
            vocab_indices.drop_null().to_numpy()
        ]
        rare_counts = np.bincount(row_indices[is_rare], minlength=num_rows)
        rare_tokens = tokens.filter(is_rare).take(
            np.argsort(row_indices[is_rare], kind="stable")
        )
        fields = {
            "n_tokens": words.counts + 1,
            "known": words.counts + 1 - rare_counts,
            "log_sum": np.bincount(row_indices[~is_rare], log_counts, num_rows).astype(
                float
            ),
            "rare": pa.ListArray.from_arrays(
                lengths_to_offsets(rare_counts), rare_tokens
            ),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    return arrow_udf(
        score_batch, "n_tokens bigint, known bigint, log_sum double, rare array<binary>"
    )(text)


def _score_rare_tokens(
    scored: DataFrame, rare_vocab: DataFrame, smoothing: float
) -> DataFrame:
    tokens = (
        scored.select(*KEY_COLUMNS, "rare")
        .dropDuplicates(KEY_COLUMNS)
        .select(*KEY_COLUMNS, explode("rare").alias("token"))
    )
    row_weight = 1 + floor(octet_length("token") / _BYTES_PER_WORD)
    token_counts = Lookup(rare_vocab, ["token"], row_weight, stored=True).join(
        tokens, KEY_COLUMNS, keep_unmatched=True
    )
    # Use fixed-point integers so that the sum does not depend on row order.
    log_count = rint(log10(zeroifnull("count") + smoothing) * _LOG_SCALE).cast("bigint")
    return token_counts.groupBy(*KEY_COLUMNS).agg(
        count("count").alias("rare_known"),
        (F.sum(log_count) / _LOG_SCALE).alias("rare_log_sum"),
    )
