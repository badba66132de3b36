"""A byte-level language model using logistic context mixing, based on Mahoney's PAQ compressors (2005).

Each byte is predicted bit by bit. For each *order*, the context (the previous 1 to 5 bytes) is hashed to a counter of
zeros and ones, whose log-odds are one input to a logistic mixer. A *gate*, which encodes how many orders reach each
confidence threshold, selects the mixer's weight set. An adaptive probability map (APM) then refines the prediction.
The weights and the APM are trained by online gradient descent. During scoring, each document also has its own weights,
which adapt to the bytes processed so far.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self, TypeVar

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    arrow_udf,
    avg,
    bit_get,
    col,
    explode,
    floor,
    inline,
    least,
    lit,
    log2,
    pmod,
    rint,
    shiftright,
    when,
    xxhash64,
)

from questframe.llm.expressions import record
from questframe.llm.words import (
    WordSpans,
    sliding_int64_view,
    map_chunks,
    iter_chunk_slices,
    concat_ranges,
    mix64,
)
from questframe.scratch import ScratchSpace

ORDERS = (1, 2, 3, 4, 5)
# At two bytes per counter, this caps the broadcast size at 256 MB.
MAX_SLOTS = 1 << 27

_END_OF_TEXT = ord("\n")
_PORTION_BYTES = 4 << 20
_GRAMS_PER_TASK = 1_000_000
_SLOTS_PER_SLICE = 1 << 16
_SLOTS_PER_CONTEXT = 2
_SPREAD = 0x9E3779B97F4A7C15
# A counter stores its counts of zeros and ones in one byte each, on a log scale that is exact up to 8 and reaches 2**51.
_LEVELS_PER_DOUBLING = 5
_PRIOR_COUNT = 0.15
_CONFIDENCE_STEPS = (1, 4, 32)
_GATES = (len(ORDERS) + 1) ** len(_CONFIDENCE_STEPS)
_MAX_LOGIT = 7.9
_KNOTS = 17
# During scoring, log-odds are quantized to int8 in steps of 1/16.
_UNIT = 16
_GRAMS_PER_UPDATE = 512
_WEIGHT_RATE, _MAP_RATE = 0.05, 0.02
_BYTES_PER_UPDATE = 256
_DOCUMENT_RATE = 1e-4
_DOCUMENTS_ABREAST = 24

Integers = TypeVar("Integers", np.ndarray, Column)


class CounterTables(NamedTuple):
    """Lookup tables indexed by counter state.

    ``log_odds`` is the state's prediction, ``gate`` is its contribution to the gate index, and ``fewer`` is the state
    after decrementing the count of zeros or ones.
    """

    log_odds: np.ndarray
    gate: np.ndarray
    fewer: np.ndarray

    @classmethod
    def build(cls) -> Self:
        """Build the tables for all 65,536 states."""
        counts = np.rint(np.exp2(np.arange(256) / _LEVELS_PER_DOUBLING) - 1)
        decremented = np.rint(
            _LEVELS_PER_DOUBLING * np.log2(np.maximum(counts, 1))
        ).astype(int)
        zeros, ones = np.divmod(np.arange(1 << 16), 256)
        totals = counts[zeros] + counts[ones]
        return cls(
            np.log((counts[ones] + _PRIOR_COUNT) / (counts[zeros] + _PRIOR_COUNT))
            .clip(-_MAX_LOGIT, _MAX_LOGIT)
            .astype(np.float32),
            sum(
                (totals >= threshold) * (len(ORDERS) + 1) ** i
                for i, threshold in enumerate(_CONFIDENCE_STEPS)
            ).astype(np.uint8),
            np.stack(
                [decremented[zeros] * 256 + ones, zeros * 256 + decremented[ones]]
            ).astype(np.uint16),
        )


class Prediction(NamedTuple):
    """Forward-pass values for the eight bits of each gram's last byte. The first axis of ``inputs`` is the order."""

    bits: np.ndarray
    inputs: np.ndarray
    gate: np.ndarray
    knot: np.ndarray
    past_knot: np.ndarray
    logit: np.ndarray


class Mixer:
    """A logistic mixer that predicts *grams* from the counters, the gated ``weights`` and the APM ``offsets``.

    A gram is a byte n-gram packed into an integer: five context bytes followed by the byte to predict.
    """

    def __init__(self, counters: np.ndarray, parameters: np.ndarray) -> None:
        self._counters = counters
        self._tables = CounterTables.build()
        self.parameters = parameters.astype(np.float32)
        self._weights = self.parameters[: len(ORDERS) * _GATES].reshape(
            len(ORDERS), _GATES
        )
        self._offsets = self.parameters[len(ORDERS) * _GATES :]
        self._rates = np.repeat(
            [_WEIGHT_RATE, _MAP_RATE], [self._weights.size, self._offsets.size]
        )
        self._squared_gradients = np.ones(len(parameters))

    @staticmethod
    def untrained() -> np.ndarray:
        """Return the initial parameters: uniform weights across orders and zero APM offsets."""
        return np.concatenate(
            [np.full(len(ORDERS) * _GATES, 1 / len(ORDERS)), np.zeros(256 * _KNOTS)]
        )

    def predict(self, grams: np.ndarray, leave_out: bool = False) -> Prediction:
        """Predict the bits of each gram's last byte. If ``leave_out`` is set, use leave-one-out counts."""
        paths = (grams.astype(np.uint8).astype(np.int32) + 256)[:, None] >> np.arange(
            7, -1, -1, dtype=np.int32
        )
        nodes, bits = paths >> 1, paths & 1
        num_slots = len(self._counters)
        base_slots = np.stack(
            [_context_slot(grams >> 8, order, num_slots) for order in ORDERS]
        )
        states = self._counters.take(base_slots[:, :, None] + nodes, mode="wrap")
        states = (self._tables.fewer[bits, states] if leave_out else states).astype(
            np.intp
        )

        inputs = self._tables.log_odds.take(states)
        gate = (
            self._tables.gate.take(states).sum(axis=0, dtype=np.uint8).astype(np.intp)
        )
        mixed_logit = (
            (self._weights.take(gate, axis=1) * inputs)
            .sum(axis=0)
            .clip(-_MAX_LOGIT, _MAX_LOGIT)
        )
        logit_floor = np.floor(mixed_logit)
        knot = nodes * _KNOTS + (logit_floor.astype(np.intp) + _KNOTS // 2)
        fraction = mixed_logit - logit_floor
        offset = (
            self._offsets.take(knot) * (1 - fraction)
            + self._offsets.take(knot + 1) * fraction
        )
        return Prediction(bits, inputs, gate, knot, fraction, mixed_logit + offset)

    def learn(self, grams: np.ndarray, counts: np.ndarray) -> None:
        """Take one AdaGrad step on the log loss of the training grams, weighted by ``counts``."""
        prediction = self.predict(grams, leave_out=True)
        error = (prediction.bits - 1 / (1 + np.exp(-prediction.logit))) * counts[
            :, None
        ]
        gate = prediction.gate.ravel()
        knot = prediction.knot.ravel()
        num_knots = len(self._offsets)
        weight_gradients = [
            np.bincount(gate, (error * order_input).ravel(), _GATES)
            for order_input in prediction.inputs
        ]
        offset_gradient = np.bincount(
            knot, (error * (1 - prediction.past_knot)).ravel(), num_knots
        )
        offset_gradient += np.bincount(
            knot + 1, (error * prediction.past_knot).ravel(), num_knots
        )
        gradient = np.concatenate([*weight_gradients, offset_gradient])
        self._squared_gradients += gradient**2
        self.parameters += self._rates * gradient / np.sqrt(self._squared_gradients)

    def code_lengths(self, texts: pa.Array) -> pa.Array:
        """Return a struct per text with its code length in ``bits`` and its number of modelled ``bytes``."""
        distinct_grams, gram_indices, offsets = _extract_distinct_grams(texts)
        features = self._evidence(distinct_grams)
        lengths = np.diff(offsets)
        bits = np.zeros(len(texts))
        longest_first = np.argsort(-lengths)
        for batch in np.split(
            longest_first, range(_DOCUMENTS_ABREAST, len(texts), _DOCUMENTS_ABREAST)
        ):
            bits[batch] = _compute_online_code_lengths(
                features, gram_indices, offsets[batch], lengths[batch]
            )
        return pa.StructArray.from_arrays([bits, lengths], ["bits", "bytes"])

    def _evidence(self, grams: np.ndarray) -> np.ndarray:
        """Return the refined and per-order log-odds of each gram's observed bits, packed as eight int8s per int64.

        An extra all-zero row at the end is used for padding.
        """
        features = np.zeros((len(grams) + 1, len(ORDERS) + 1, 8), np.int8)
        for start in range(0, len(grams), 2048):
            prediction = self.predict(grams[start : start + 2048])
            log_odds = np.concatenate(
                [
                    prediction.logit.clip(-_MAX_LOGIT, _MAX_LOGIT)[None],
                    prediction.inputs,
                ]
            )
            signed_log_odds = np.rint(log_odds * _UNIT).astype(np.int8) * (
                2 * prediction.bits - 1
            ).astype(np.int8)
            features.view(np.int64)[start : start + len(prediction.bits)] = (
                signed_log_odds.view(np.int64).swapaxes(0, 1)
            )
        return features.view(np.int64)[:, :, 0]


@dataclass(frozen=True)
class ContextMixingModel:
    """A trained model, consisting of the counter hash table and the mixer's parameters."""

    counters: np.ndarray
    parameters: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: DataFrame,
        max_slots: int = MAX_SLOTS,
        grams_per_shard: int = 250_000,
    ) -> Self:
        """Fit the model on all rows of ``texts``, which must have a non-null ``text`` column.

        Spark counts each distinct gram and aggregates those counts into the counters. The hash table has two slots per
        distinct bit context, capped at ``max_slots``. Beyond the cap, hash collisions increase, as reported by
        :attr:`fill`. A mixer is then trained online on each shard of the grams, and their parameters are averaged.
        """
        spark = texts.sparkSession
        with ScratchSpace(spark) as scratch:
            gram_counts = texts.select("text").mapInArrow(
                _count_grams, "gram bigint, count bigint"
            )
            gram_counts = scratch.store(
                gram_counts.groupBy("gram").agg(F.sum("count").alias("count")), "grams"
            )
            counters = _build_counter_table(
                gram_counts, _compute_table_size(gram_counts, max_slots), scratch
            )
            broadcast_counters = spark.sparkContext.broadcast(counters)
            shard = pmod(
                xxhash64("gram"), lit(gram_counts.count() // grams_per_shard + 1)
            )
            shard_parameters = gram_counts.groupBy(shard).applyInArrow(
                lambda rows: _train_mixer(rows, broadcast_counters.value),
                "place bigint, value float",
            )
            averaged = (
                shard_parameters.groupBy("place")
                .agg(avg("value").cast("float").alias("value"))
                .toArrow()
            )
        parameters = Mixer.untrained()
        parameters[averaged["place"].to_numpy()] = averaged["value"].to_numpy()
        broadcast_counters.destroy()
        return cls(counters, parameters)

    @property
    def fill(self) -> float:
        """The hash table's load factor, which is the probability that a context collides with another."""
        return np.count_nonzero(self.counters) / len(self.counters)

    def code_length(self, spark: SparkSession, text: Column) -> Column:
        """Return a struct of a non-null text's code length in ``bits`` and its ``bytes`` per :func:`extract_grams`."""
        broadcast_model = spark.sparkContext.broadcast((self.counters, self.parameters))

        def compute_code_lengths(texts: pa.Array) -> pa.Array:
            return map_chunks(
                Mixer(*broadcast_model.value).code_lengths, texts, _PORTION_BYTES
            )

        return arrow_udf(compute_code_lengths, "bits double, bytes bigint")(text)


def extract_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the gram at each modelled byte, and each text's start offset followed by the total length.

    The modelled bytes are the text's words, ASCII-lowercased and each followed by a space, then an end-of-text marker.
    """
    words = WordSpans(pc.ascii_lower(texts))
    joined, word_offsets = words.joined()
    context_length = max(ORDERS)
    text_boundaries = word_offsets[words.first]
    padded = np.insert(
        joined, np.repeat(text_boundaries, context_length + 1)[1:], _END_OF_TEXT
    )
    offsets = text_boundaries + np.arange(len(text_boundaries))
    padding_indices = concat_ranges(
        offsets[1:] + context_length * np.arange(len(texts)),
        np.full(len(texts), context_length),
    )
    grams = np.delete(
        sliding_int64_view(padded, ">")[:-context_length] >> 8 * (7 - context_length),
        padding_indices,
    )
    return grams.view(np.int64), offsets


def _context_slot(context: Integers, order: int, num_slots: int) -> Integers:
    """Hash the last ``order`` bytes of ``context`` to its base counter slot. NumPy and Spark give the same result."""
    prime = 2**31 - 1
    return (context % 256**order * 8 + order) % prime * 950_706_376 % prime % num_slots


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count grams map-side. Most recur in every chunk, so counts are combined and flushed above ``_GRAMS_PER_TASK``."""
    grams = counts = empty = np.zeros(0, np.int64)
    for texts in (
        batch["text"][chunk]
        for batch in batches
        for chunk in iter_chunk_slices(batch["text"], _PORTION_BYTES)
    ):
        if len(grams) > _GRAMS_PER_TASK:
            yield pa.record_batch({"gram": grams, "count": counts})
            grams = counts = empty
        chunk_grams, chunk_counts = np.unique(
            extract_grams(texts)[0], return_counts=True
        )
        grams = np.concatenate([grams, chunk_grams])
        counts = np.concatenate([counts, chunk_counts])
        sort_order = np.argsort(grams, kind="stable")
        group_starts = np.flatnonzero(np.diff(grams[sort_order], prepend=-1))
        grams = grams[sort_order[group_starts]]
        counts = np.add.reduceat(counts[sort_order], group_starts)
    yield pa.record_batch({"gram": grams, "count": counts})


def _extract_distinct_grams(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factorize :func:`extract_grams` into the distinct grams, each byte's index into them, and the text offsets."""
    grams, offsets = extract_grams(texts)
    # Hash lookups are faster with well-mixed key bits. Multiplying by an odd constant is invertible modulo 2**64.
    hashes = grams.view(np.uint64)
    hashes *= np.uint64(_SPREAD)
    gram_indices, distinct_hashes = pd.factorize(hashes, size_hint=len(grams) // 8)
    return (
        (distinct_hashes * np.uint64(pow(_SPREAD, -1, 2**64))).view(np.int64),
        gram_indices,
        offsets,
    )


def _compute_table_size(gram_counts: DataFrame, max_slots: int) -> int:
    """Return the number of slots in whole slices, based on the approximate number of distinct bit contexts.

    A bit context is encoded as a leading 1, the order's context bytes, and the preceding bits of the current byte.
    """
    suffixes = gram_counts.select(
        explode(array(*[col("gram") % 256 ** (n + 1) + 256 ** (n + 1) for n in ORDERS]))
    )
    contexts = suffixes.select(
        explode(array(*[shiftright("col", bit_index + 1) for bit_index in range(8)]))
    )
    num_slices = (
        contexts.agg(approx_count_distinct("col")).first()[0]
        * _SLOTS_PER_CONTEXT
        // _SLOTS_PER_SLICE
        + 1
    )
    return (
        min(num_slices, max_slots // _SLOTS_PER_SLICE) * _SLOTS_PER_SLICE or max_slots
    )


def _build_counter_table(
    gram_counts: DataFrame, num_slots: int, scratch: ScratchSpace
) -> np.ndarray:
    base_slots = array(
        *[_context_slot(shiftright("gram", 8), order, num_slots) for order in ORDERS]
    )
    contexts = gram_counts.select(
        explode(base_slots).alias("start"),
        (col("gram") % 256 + 256).alias("path"),
        "count",
    )
    contexts = contexts.groupBy("start", "path").agg(F.sum("count").alias("count"))
    bit_observations = [
        record(
            slot=(col("start") + shiftright("path", bit_index + 1)) % num_slots,
            bit=bit_get("path", lit(bit_index)),
        )
        for bit_index in range(8)
    ]

    def quantize_count(bit: int) -> Column:
        count = F.sum(when(col("bit") == bit, col("count")).otherwise(0))
        return least(rint(_LEVELS_PER_DOUBLING * log2(count + 1)), lit(255)).cast(
            "bigint"
        )

    by_slot = contexts.select(inline(array(*bit_observations)), "count").groupBy("slot")
    states = by_slot.agg((quantize_count(0) * 256 + quantize_count(1)).alias("state"))
    slice_size = min(num_slots, _SLOTS_PER_SLICE)

    def build_dense_slice(key: tuple[pa.Scalar], sparse: pa.Table) -> pa.Table:
        dense = np.zeros(slice_size, np.uint16)
        dense[sparse["slot"].to_numpy() % slice_size] = sparse["state"].to_numpy()
        return pa.table({"number": [key[0].as_py()], "states": [dense.tobytes()]})

    slices = states.groupBy(floor(col("slot") / slice_size)).applyInArrow(
        build_dense_slice, "number bigint, states binary"
    )
    counters = np.zeros((num_slots // slice_size, slice_size), np.uint16)
    for slice_index, dense in scratch.store(slices, "counters").toLocalIterator():
        counters[slice_index] = np.frombuffer(dense, np.uint16)
    return counters.ravel()


def _train_mixer(shard: pa.Table, counters: np.ndarray) -> pa.Table:
    grams = shard["gram"].to_numpy()
    counts = shard["count"].to_numpy()
    shuffled_indices = np.argsort(mix64(grams.view(np.uint64)))
    mixer = Mixer(counters, Mixer.untrained())
    for batch in np.array_split(shuffled_indices, len(grams) // _GRAMS_PER_UPDATE + 1):
        mixer.learn(grams[batch], counts[batch])
    return pa.table(
        {"place": np.arange(len(mixer.parameters)), "value": mixer.parameters}
    )


def _compute_online_code_lengths(
    features: np.ndarray, rows: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the code lengths in bits for a batch of documents, which must be sorted by descending length.

    The documents are processed in lockstep, each with its own adaptive weights. The weights initially use only the
    refined prediction, and are updated on each window of bytes after that window has been scored.
    """
    weights = np.zeros((len(offsets), 1, features.shape[1]), np.float32)
    weights[:, 0, 0] = 1
    bits_saved = np.zeros(len(offsets))
    for window_start in range(0, lengths[0], _BYTES_PER_UPDATE):
        num_active = np.count_nonzero(lengths > window_start)
        positions = np.arange(window_start, window_start + _BYTES_PER_UPDATE)
        window_rows = np.where(
            positions < lengths[:num_active, None],
            rows.take(offsets[:num_active, None] + positions, mode="clip"),
            -1,
        )
        inputs = (
            features.take(window_rows, axis=0)
            .swapaxes(1, 2)
            .copy()
            .view(np.int8)
            .astype(np.float32)
        )
        # Each observed bit has probability (1 + margin) / 2. Padding positions have zero margin and save no bits.
        margin = np.tanh((weights[:num_active] / (2 * _UNIT) @ inputs).clip(-5, 5))
        bits_saved[:num_active] += np.log2(
            (1 + margin).reshape(num_active, 8, -1).prod(axis=1)
        ).sum(axis=1, dtype=float)
        weights[:num_active, 0] += np.vecdot(inputs, 1 - margin) * (
            _DOCUMENT_RATE / (2 * _UNIT)
        )
    return 8 * lengths - bits_saved
