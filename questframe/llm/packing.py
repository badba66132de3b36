"""Order-preserving sequence packing, with optimal cut points chosen by dynamic programming."""

from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    make_valid_utf8,
    octet_length,
    sequence,
    shiftright,
    xxhash64,
)

from questframe.llm.corpus import KEY_COLUMNS, add_document_keys, limit_arrow_batch_size
from questframe.llm.tokenizing import CachingEncoder
from questframe.llm.words import binary_array, concat_ranges
from questframe.operators.combining import Lookup, union_by_name
from questframe.operators.ordering import slice_by_range, with_running_total
from questframe.scratch import checkpoint

PIECE_SCHEMA = """doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint,
    ids binary"""

_IDS_PER_RANGE_BITS = 6
_SEQUENCES_PER_BLOCK_BITS = 32


@dataclass(frozen=True)
class TruncationPenalties:
    """Penalties for truncating a document, measured in padding tokens. Cuts between documents have no penalty.

    A sentence can only be cut if it is longer than ``run_on_share`` of the window, and only at multiples of one
    sixteenth of that threshold. This guarantees a feasible packing, even for text without punctuation.
    """

    between_sentences: int = 32
    inside_sentence: int = 128
    run_on_share: float = 0.125


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = 2048,
    penalties: TruncationPenalties = TruncationPenalties(),
    block_bytes: int = 4 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize the documents and pack them, in id order, into sequences of at most ``window`` tokens.

    Returns one row per piece, which is the part of one document in one sequence. A piece covers ``length`` of the
    document's ``doc_tokens`` tokens, beginning at ``start``, and is located at ``offset`` in ``sequence_id``. ``ids``
    holds the token ids as little-endian unsigned 32-bit integers. Sequence ids increase in document order but are not
    consecutive.

    The corpus is partitioned into blocks of consecutive documents, about ``block_bytes`` each. Padding plus
    ``penalties`` is minimised within each block, and each block boundary costs less than one sequence. Block
    assignment depends only on the data. Duplicate rows and rows with duplicate or null ids are distributed across
    blocks like any others.

    ``end_id`` is appended to every document and is the only token of a null or empty text. Long texts span as many
    sequences as needed. Rows are not deduplicated, rows with a null id are ordered last, and empty input produces
    empty output.
    """
    if window < 1 or not 0 < penalties.run_on_share <= 1:
        raise ValueError("The window must be positive and run_on_share within (0, 1].")
    limit_arrow_batch_size(docs.sparkSession)
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )

    def pack(block: pa.Table) -> pa.Table:
        # Workers reuse broadcast values across tasks, so storing the encoder here preserves its word cache.
        if "encoder" not in broadcast_tokenizer.value:
            broadcast_tokenizer.value["encoder"] = CachingEncoder(
                broadcast_tokenizer.value["definition"]
            )
        sort_indices = pc.sort_indices(
            block, [(name, "ascending") for name in (*KEY_COLUMNS, "text")]
        ).to_numpy()
        sorted_block = block.take(
            np.repeat(sort_indices, block["copies"].to_numpy()[sort_indices])
        )
        return _pack_block(
            sorted_block,
            broadcast_tokenizer.value["encoder"],
            end_id,
            window,
            penalties,
        )

    documents = add_document_keys(docs, id_column, text_column).select(
        "doc_id", *KEY_COLUMNS, make_valid_utf8("text").alias("text")
    )
    return (
        _assign_blocks(documents, block_bytes)
        .groupBy("block")
        .applyInArrow(pack, PIECE_SCHEMA)
    )


def choose_cuts(
    positions: Sequence[int], penalties: Sequence[int], window: int
) -> list[int]:
    """Select the minimum-cost cuts from the ascending ``positions``, always including the first (0) and the last.

    A sequence from ``j`` to ``i`` costs ``window - (i - j) + penalty(i)``. Define ``value(i)`` as the minimum total
    cost up to ``i``, plus ``i``. Then ``value(i)`` is ``window + penalty(i)`` plus the minimum value within the
    previous ``window`` tokens. This sliding-window minimum is tracked with a monotonic queue.
    """
    queue = deque([(0, 0, 0)])
    backpointers = [0]
    for position, penalty in zip(positions[1:], penalties[1:], strict=True):
        while queue[0][1] < position - window:
            queue.popleft()
        min_value, _, min_index = queue[0]
        value = min_value + window + penalty
        while queue[-1][0] >= value:
            queue.pop()
        queue.append((value, position, len(backpointers)))
        backpointers.append(min_index)

    cut_indices = [len(backpointers) - 1]
    while cut_indices[-1]:
        cut_indices.append(backpointers[cut_indices[-1]])
    return [positions[index] for index in reversed(cut_indices)]


def _assign_blocks(documents: DataFrame, block_bytes: int) -> DataFrame:
    """Add each document's ``block`` and its number of ``copies`` in that block.

    Small id ranges are assigned as a unit, using a running total of their bytes, so that few rows need sorting.
    Ranges larger than a block are assigned row by row instead.
    """
    docs_with_range = documents.withColumn(
        "id_range", shiftright("key", _IDS_PER_RANGE_BITS)
    )
    range_sizes = docs_with_range.groupBy("id_range").agg(
        F.sum(_row_bytes()).alias("bytes")
    )
    totals = with_running_total(
        slice_by_range(range_sizes, ["id_range"]), [], ["id_range"], col("bytes")
    )
    totals = checkpoint(
        totals.select(
            "id_range", "before", (col("bytes") > block_bytes).alias("crowded")
        )
    )
    oversized_ranges = Lookup(
        totals.filter("crowded").drop("crowded"), ["id_range"], stored=True
    )
    regular_ranges = Lookup(
        totals.filter(~col("crowded")).drop("crowded"), ["id_range"], stored=True
    )

    offset_dfs = []
    if oversized_ranges.size:
        joined = oversized_ranges.join(
            docs_with_range, KEY_COLUMNS, keep_unmatched=True
        )
        offset_dfs.append(
            _compute_row_offsets(joined.filter(col("before").isNotNull()), block_bytes)
        )
        docs_with_range = joined.filter(col("before").isNull()).drop("before")
    offset_dfs.append(
        regular_ranges.join(docs_with_range, KEY_COLUMNS).withColumn("copies", lit(1))
    )
    block = floor(col("before") / block_bytes)
    return union_by_name(offset_dfs).select(
        *documents.columns, "copies", block.alias("block")
    )


def _compute_row_offsets(df: DataFrame, block_bytes: int) -> DataFrame:
    """Convert ``before`` from the byte offset of each row's id range to the byte offset of the row itself.

    Duplicate rows are counted before the shuffle, then split into runs of ``copies`` that each fit in a block.
    """
    row_bytes = _row_bytes()
    copies = col("copies")
    sort_keys = [*KEY_COLUMNS, "text_hash"]
    distinct_rows = (
        df.groupBy(*df.columns)
        .agg(count("*").alias("copies"))
        .withColumn("text_hash", xxhash64("text"))
    )
    totals = with_running_total(
        slice_by_range(distinct_rows, sort_keys),
        ["id_range"],
        sort_keys,
        row_bytes * copies,
        before="in_range",
    )
    run_length = greatest(floor(block_bytes / row_bytes), lit(1))
    runs = totals.withColumn("first", explode(sequence(lit(0), copies - 1, run_length)))
    return runs.select(
        *df.drop("before").columns,
        (col("before") + col("in_range") + col("first") * row_bytes).alias("before"),
        least(run_length, copies - col("first")).alias("copies"),
    )


def _row_bytes() -> Column:
    return octet_length("text").cast("bigint") + 1


def _pack_block(
    block: pa.Table,
    encoder: CachingEncoder,
    end_id: int,
    window: int,
    penalties: TruncationPenalties,
) -> pa.Table:
    token_ids, text_starts = encoder.encode(block["text"].combine_chunks())
    ends_sentence = np.insert(encoder.ends_sentence(token_ids), text_starts[1:], True)
    token_ids = np.insert(token_ids, text_starts[1:], end_id).astype("<u4", copy=False)
    doc_starts = text_starts + np.arange(len(text_starts))

    cuts = np.array(
        choose_cuts(
            *_find_candidate_cuts(ends_sentence, doc_starts, window, penalties), window
        )
    )
    piece_bounds = np.union1d(cuts, doc_starts)
    piece_starts = piece_bounds[:-1]
    doc_indices = np.searchsorted(doc_starts, piece_starts, "right") - 1
    sequence_indices = np.searchsorted(cuts, piece_starts, "right") - 1
    return pa.table(
        {
            "doc_id": block["doc_id"].take(doc_indices),
            "start": piece_starts - doc_starts[doc_indices],
            "length": np.diff(piece_bounds),
            "doc_tokens": np.diff(doc_starts)[doc_indices],
            "sequence_id": (block["block"][0].as_py() << _SEQUENCES_PER_BLOCK_BITS)
            + sequence_indices,
            "offset": piece_starts - cuts[sequence_indices],
            "ids": binary_array(token_ids, piece_bounds * token_ids.itemsize),
        }
    )


def _find_candidate_cuts(
    ends_sentence: np.ndarray,
    doc_starts: np.ndarray,
    window: int,
    penalties: TruncationPenalties,
) -> tuple[list[int], list[int]]:
    """Return the positions at which a sequence may end, and the penalty for each."""
    forbidden = -1
    cost = np.full(len(ends_sentence) + 1, forbidden, np.int32)
    cost[1:][ends_sentence] = penalties.between_sentences
    # Keep the end-of-document token with the document's last sentence.
    cost[doc_starts[1:] - 1] = forbidden
    cost[doc_starts] = 0

    boundaries = np.flatnonzero(cost != forbidden)
    sentence_lengths = np.diff(boundaries)
    run_on_threshold = max(1, int(window * penalties.run_on_share))
    stride = max(1, run_on_threshold // 16)
    num_inner_cuts = np.where(
        sentence_lengths > run_on_threshold, (sentence_lengths - 1) // stride, 0
    )
    cost[
        np.repeat(boundaries[:-1], num_inner_cuts)
        + stride * concat_ranges(np.ones_like(num_inner_cuts), num_inner_cuts)
    ] = penalties.inside_sentence

    positions = np.flatnonzero(cost != forbidden)
    return positions.tolist(), cost[positions].tolist()
