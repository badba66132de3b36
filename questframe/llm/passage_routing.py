"""Route passages of a corpus to reference shards, so that no document is compared against every shard.

A *window* is a word sequence whose length equals the match threshold. Its *anchor* (minimizer) is the minimum hash of
its shorter n-grams, so identical windows have identical anchors. An anchor's *home* is its routing key: the first
document section in which it occurs. All windows with that anchor are routed there, and consecutive windows with the
same home are merged into a *passage*.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from questframe.llm.corpus import KEY_COLUMNS, KEY_SCHEMA
from questframe.llm.words import WordSpans, hash_word_patterns, iter_chunk_slices
from questframe.operators.combining import Lookup
from questframe.scratch import ScratchSpace

SECTION_WORDS = 1024
POSITION_COLUMNS = [*KEY_COLUMNS, "start"]

_RUN_SCHEMA = f"{KEY_SCHEMA}, start int, skip int, windows int, section int, anchor bigint, copies int"
_PASSAGE_SCHEMA = (
    f"{KEY_SCHEMA}, start int, text binary, words int, home bigint, reference boolean"
)


def route_passages(
    documents: DataFrame,
    window: int,
    anchor_words: int,
    max_copies: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return passages covering every duplicated window, with ``POSITION_COLUMNS``, ``text``, ``words`` and ``home``.

    Identical windows have the same home, and their first occurrence is in a passage flagged as ``reference``.

    For an anchor with at most ``max_copies`` occurrences, every passage is a reference. Windows of more frequent
    anchors are rerouted using the whole window as the anchor, and only their first sections are references. This
    bounds the references per home, no matter how many exact or near duplicates a text has.
    """
    texts = documents.select(
        *KEY_COLUMNS, lit(0).alias("start"), col("text").cast("binary")
    )
    is_rare = col("total") <= max_copies
    first_section_hash = xxhash64("first")
    anchor_routing = {
        "reference": is_rare,
        "home": when(is_rare, first_section_hash).otherwise(0),
    }
    passages = _extract_passages(texts, window, anchor_words, anchor_routing, scratch)

    frequent_passages = passages.filter(~col("reference")).select(
        *POSITION_COLUMNS, "text"
    )
    window_routing = {
        "reference": col("first") == struct(*KEY_COLUMNS, "section"),
        "home": first_section_hash,
    }
    return passages.filter("reference").unionByName(
        _extract_passages(frequent_passages, window, window, window_routing, scratch)
    )


def _extract_passages(
    texts: DataFrame,
    window: int,
    anchor_words: int,
    routing: dict[str, Column],
    output_scratch: ScratchSpace,
) -> DataFrame:
    """Return passages with repeated anchors. ``routing`` may reference an anchor's ``total`` and ``first`` section."""
    with ScratchSpace(texts.sparkSession) as scratch:
        runs = texts.mapInArrow(
            partial(_find_anchor_runs, window=window, anchor_words=anchor_words),
            _RUN_SCHEMA,
        )
        runs = scratch.store(runs, "anchor_runs")
        section_key = struct(*KEY_COLUMNS, "section")
        anchor_stats = runs.groupBy("anchor").agg(
            F.sum("copies").alias("total"), F.min(section_key).alias("first")
        )
        repeated_anchors = Lookup(
            scratch.store(anchor_stats.filter(col("total") > 1), "repeated"),
            ["anchor"],
            stored=True,
        )

        routed_runs = repeated_anchors.join(
            runs, [*POSITION_COLUMNS, "skip"]
        ).withColumns(routing)
        run_struct = struct("skip", "windows", "section", "home", "reference")
        runs_by_text = scratch.store(
            routed_runs.groupBy(*POSITION_COLUMNS).agg(
                sort_array(collect_set(run_struct)).alias("runs")
            ),
            "listed",
        )
        passages = texts.join(runs_by_text, POSITION_COLUMNS).mapInArrow(
            partial(_merge_runs, window=window), _PASSAGE_SCHEMA
        )
        return output_scratch.store(passages, "passages")


def _find_anchor_runs(
    batches: Iterator[pa.RecordBatch], window: int, anchor_words: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of ``windows`` sharing an anchor and section. ``skip`` is its word offset in the text."""
    ngrams_per_window = window - anchor_words + 1
    for chunk in (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in iter_chunk_slices(batch["text"])
    ):
        words = WordSpans(chunk["text"])
        ngram_hashes = hash_word_patterns(words.hashes(), range(anchor_words))
        word_rows = words.owners()
        window_starts = np.flatnonzero(
            np.arange(len(word_rows)) + window <= words.first[word_rows + 1]
        )
        if not len(window_starts):
            continue
        row_idx, anchor = (
            word_rows[window_starts],
            _sliding_minimum(ngram_hashes, ngrams_per_window)[window_starts],
        )
        word_offset = window_starts - words.first[row_idx]
        position = chunk["start"].to_numpy()[row_idx] + word_offset

        is_run_start = (word_offset == 0) | (position % SECTION_WORDS == 0)
        is_run_start[1:] |= anchor[1:] != anchor[:-1]
        run_starts = np.flatnonzero(is_run_start)
        # Also count an anchor that reappears within its own run, since the run may contain a duplicate.
        is_occurrence = is_run_start | (
            ngram_hashes[window_starts + ngrams_per_window - 1] == anchor
        )
        run_columns = {
            "skip": word_offset[run_starts].astype(np.int32),
            "windows": np.diff(run_starts, append=len(window_starts)).astype(np.int32),
            "section": (position[run_starts] // SECTION_WORDS).astype(np.int32),
            "anchor": anchor[run_starts].view(np.int64),
            "copies": np.add.reduceat(is_occurrence, run_starts, dtype=np.int32),
        }
        yield pa.record_batch(
            {name: chunk[name].take(row_idx[run_starts]) for name in POSITION_COLUMNS}
            | run_columns
        )


def _sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    covered = 1
    while covered < size:
        step = min(covered, size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _merge_runs(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in iter_chunk_slices(batch["text"])
    ):
        runs = chunk["runs"].flatten()
        word_offset, num_windows, section, home, is_reference = (
            field.to_numpy(zero_copy_only=False) for field in runs.flatten()
        )
        row_idx = np.repeat(
            np.arange(len(chunk)), chunk["runs"].value_lengths().to_numpy()
        )
        end_offset = word_offset + num_windows
        is_continuation = word_offset[1:] == end_offset[:-1]
        for key in (row_idx, section, home, is_reference):
            is_continuation &= key[1:] == key[:-1]
        first_runs = np.flatnonzero(np.append(True, ~is_continuation))
        last_runs = np.flatnonzero(np.append(~is_continuation, True))

        words = WordSpans(chunk["text"])
        joined, byte_offsets = words.joined()
        row_idx, first_word = (
            row_idx[first_runs],
            words.first[row_idx[first_runs]] + word_offset[first_runs],
        )
        num_words = end_offset[last_runs] - word_offset[first_runs] + window - 1
        byte_slices = map(
            slice,
            byte_offsets[first_word].tolist(),
            (byte_offsets[first_word + num_words] - 1).tolist(),
        )
        passage_columns = {
            "start": chunk["start"].to_numpy()[row_idx] + word_offset[first_runs],
            "text": pa.array(
                map(joined.tobytes().__getitem__, byte_slices), pa.binary()
            ),
            "words": num_words,
            "home": home[first_runs],
            "reference": is_reference[first_runs],
        }
        yield pa.record_batch(
            {name: chunk[name].take(row_idx) for name in KEY_COLUMNS} | passage_columns
        )
