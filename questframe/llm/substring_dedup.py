"""Substring deduplication: remove long word spans seen earlier in the corpus, using suffix automata."""

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from questframe.llm.corpus import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    ROW_COLUMN,
    add_document_keys,
    restore_original_rows,
    limit_arrow_batch_size,
)
from questframe.llm.passage_routing import POSITION_COLUMNS, route_passages
from questframe.llm.suffix_automaton import SuffixAutomaton, find_maximal_spans
from questframe.llm.words import WordSpans, iter_chunk_slices
from questframe.operators.combining import Lookup
from questframe.scratch import ScratchSpace, materialize, count_rows
from questframe.session import session_settings

# Serialized automata are large rows. Keep row groups small so Spark does not read thousands at once.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}
_SPAN_SCHEMA = pa.schema(
    {"key": pa.int64(), "version": pa.binary(), "start": pa.int64(), "end": pa.int64()}
)
_CUT_TEXT_TYPE = pa.struct(
    {"text": pa.binary(), "n_words": pa.int64(), "n_removed": pa.int64()}
)


@dataclass(frozen=True)
class ShardingConfig:
    """Settings that control how the work is partitioned. They do not affect the result.

    Each shard's automaton indexes about ``reference_words`` words, and a task matches about ``streamed_words`` words
    against an automaton at a time. The automata are broadcast if their total size is at most ``broadcast_bytes``;
    otherwise each is shuffled only to the tasks that need it. See :func:`route_passages` for ``anchor_words`` and
    ``max_copies``.
    """

    reference_words: int = 20_000
    streamed_words: int = 200_000
    broadcast_bytes: int = 32 << 20
    anchor_words: int = 8
    max_copies: int = 64


def remove_repeated_spans(
    docs: DataFrame,
    min_words: int = 20,
    sharding: ShardingConfig = ShardingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove spans of at least ``min_words`` words from ``docs`` if they also start earlier in the corpus.

    Words are split on ASCII whitespace and compared exactly. "Earlier" means in a preceding document or at a smaller
    offset in the same document, based on the original input. Adds the ``n_words`` and ``n_removed`` columns. Each
    removed word's trailing whitespace is removed with it; all other formatting is preserved.

    The corpus is matched against itself: passages that may be repeated are sharded, a suffix automaton is built per
    shard, and each passage is matched against the automaton that could contain its first occurrence.

    Null texts stay null and, like empty texts, have no words. Duplicate rows count as one document and get the same
    result. Rows without an id are ordered last. Very long texts are routed in chunks without affecting the result.
    Empty input produces an empty DataFrame.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive.")
    limit_arrow_batch_size(docs.sparkSession)
    documents = add_document_keys(docs, id_column, text_column)
    with ScratchSpace(docs.sparkSession) as scratch:
        anchor_words = min(sharding.anchor_words, min_words)
        passages = route_passages(
            documents, min_words, anchor_words, sharding.max_copies, scratch
        )
        spans = _join_passages_with_automata(passages, sharding, scratch).mapInArrow(
            partial(_match_passages, min_words=min_words),
            f"{KEY_SCHEMA}, start bigint, end bigint",
        )
        spans_by_doc = spans.groupBy(*KEY_COLUMNS).agg(
            sort_array(collect_set(array("start", "end"))).alias("spans")
        )
        spans_by_doc = materialize(spans_by_doc, "repeated_spans")

    text = col(ROW_COLUMN)[text_column].cast("string")
    remove_spans_udf = arrow_udf(
        _remove_spans, "text binary, n_words bigint, n_removed bigint"
    )
    joined = documents.select(*KEY_COLUMNS, ROW_COLUMN).join(
        spans_by_doc, KEY_COLUMNS, "left"
    )
    deduplicated = joined.select(
        ROW_COLUMN, remove_spans_udf(coalesce(text, lit("")), "spans").alias("cut")
    )
    count_columns = {name: col("cut")[name] for name in ("n_words", "n_removed")}
    return restore_original_rows(
        deduplicated,
        {
            text_column: when(text.isNotNull(), col("cut.text").cast("string")),
            **count_columns,
        },
    )


def _join_passages_with_automata(
    passages: DataFrame, sharding: ShardingConfig, scratch: ScratchSpace
) -> DataFrame:
    """Group each shard's ``passages`` into bounded lists and join each list with the shard's ``automaton``.

    Skewed shards are salted (the ``lane`` column) to spread their passages across multiple lists.
    """
    num_shards = (
        count_rows(passages.filter("reference"), col("words"))
        // sharding.reference_words
        + 1
    )
    passages = passages.withColumn("shard", pmod("home", lit(num_shards)))
    references = (
        passages.filter("reference")
        .select("shard", *POSITION_COLUMNS, "text")
        .groupBy("shard")
    )
    automata = references.applyInArrow(
        _build_automaton, "shard bigint, automaton binary, bytes bigint"
    )
    with session_settings(passages.sparkSession, _LARGE_ROW_PARQUET_OPTIONS):
        automata = scratch.store(automata, "automata")

    salt_counts = passages.groupBy("shard").agg(
        ceil(F.sum("words") / sharding.streamed_words).alias("lanes")
    )
    salt_counts = Lookup(
        scratch.store(salt_counts, "shard_loads"), ["shard"], stored=True
    )
    salted = salt_counts.join(passages, POSITION_COLUMNS).withColumn(
        "lane", pmod(xxhash64(*POSITION_COLUMNS), "lanes")
    )
    passage_lists = salted.groupBy("shard", "lane").agg(
        collect_list(struct(*POSITION_COLUMNS, "text")).alias("passages")
    )
    if count_rows(automata, col("bytes")) <= sharding.broadcast_bytes:
        return passage_lists.join(broadcast(automata), "shard")
    replicated_automata = salt_counts.join(automata, ["shard"]).withColumn(
        "lane", explode(sequence(lit(0), col("lanes") - 1))
    )
    return passage_lists.join(replicated_automata.hint("merge"), ["shard", "lane"])


def _build_automaton(shard: pa.Table) -> pa.Table:
    first_positions = {}
    for *position, text in sorted(
        zip(
            *[shard[name].to_pylist() for name in (*POSITION_COLUMNS, "text")],
            strict=True,
        )
    ):
        first_positions.setdefault(text, tuple(position))
    automaton = SuffixAutomaton.of(
        (position, text.split()) for text, position in first_positions.items()
    )
    serialized = pickle.dumps(tuple(automaton))
    compressed = pa.compress(serialized, "zstd", asbytes=True)
    return pa.table(
        {
            "shard": shard["shard"][:1],
            "automaton": [compressed],
            "bytes": [len(serialized)],
        }
    )


def _match_passages(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for passages, compressed, size in zip(
            batch["passages"], batch["automaton"], batch["bytes"], strict=True
        ):
            automaton = SuffixAutomaton(
                *pickle.loads(
                    pa.decompress(compressed.as_buffer(), size.as_py(), "zstd")
                )
            )
            spans = []
            for key, version, offset, text in zip(
                *[field.to_pylist() for field in passages.values.flatten()]
            ):
                match_lengths = automaton.matching_statistics(
                    (key, version, offset), text.split()
                )
                for start, end in find_maximal_spans(match_lengths, min_words):
                    spans.append((key, version, offset + start, offset + end))
            if spans:
                yield pa.record_batch(list(zip(*spans, strict=True)), _SPAN_SCHEMA)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove the word ``spans`` from each text. Spans must be sorted and may overlap."""
    results = []
    for chunk_slice in iter_chunk_slices(texts):
        words = WordSpans(texts[chunk_slice])
        data = words.data.tobytes()
        for row, row_spans in enumerate(spans[chunk_slice].to_pylist()):
            word_starts = words.starts[words.first[row] : words.first[row + 1]]
            cursor = words.text_starts[row]
            text_end = words.text_starts[row + 1] - 1
            segments, num_removed, prev_end = [], 0, 0
            for start, end in row_spans or ():
                if end > prev_end:
                    segments.append(data[cursor : word_starts[start]])
                    num_removed += end - max(start, prev_end)
                    cursor = word_starts[end] if end < len(word_starts) else text_end
                    prev_end = end
            results.append(
                (
                    b"".join([*segments, data[cursor:text_end]]),
                    len(word_starts),
                    num_removed,
                )
            )
    return pa.array(results, _CUT_TEXT_TYPE)
