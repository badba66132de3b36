import os
import random
import zlib
from collections import defaultdict
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from questframe.llm import queries, tokenizing
from questframe.llm.packing import choose_cuts, pack_documents
from tests.helpers import collect_tuples
from tests.llm.corpora import (
    corpus,
    sort_by_id,
    edge_case_rows,
    random_text,
    table_rows,
)

TOKENIZER = Tokenizer.from_file(queries.get_tokenizer_path())


def encode_text(text):
    return [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 1]


def sequence_lengths(pieces):
    lengths = defaultdict(int)
    for piece in pieces:
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMO_BYTES", 20_000)
    path = Path(os.environ["TOKENIZER_DIR"], name)
    reference_tokenizer = Tokenizer.from_file(str(path))
    encoder = tokenizing.CachingEncoder(path.read_text("utf-8"))
    fragments = [
        *"ab Z19.!'\n\t\r\x1c",
        "  ",
        "\n\n",
        "'s",
        "'ll",
        " the",
        "é",
        " ",
        "　",
        "\x85",
        "日",
        "😀",
    ]
    rng = random.Random(1)
    for _ in range(4):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(2000)
        ] + ["a<|endoftext|> b", ""]
        token_ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            encoding.ids
            for encoding in reference_tokenizer.encode_batch(
                texts, add_special_tokens=False
            )
        ]
        assert [
            token_ids[start:stop].tolist() for start, stop in pairwise(offsets)
        ] == expected


@pytest.mark.parametrize("seed", range(20))
def test_choose_cuts_minimises_total_cost(seed):
    rng, window = random.Random(seed), 20
    positions = [0, *np.cumsum([rng.randint(1, 12) for _ in range(60)]).tolist()]
    penalties = {position: rng.choice([0, 3, 9]) for position in positions}
    min_cost = {0: 0}
    for end in positions[1:]:
        min_cost[end] = penalties[end] + min(
            min_cost[start] + window - (end - start)
            for start in min_cost
            if end - start <= window
        )

    cuts = choose_cuts(positions, list(penalties.values()), window)
    assert (cuts[0], cuts[-1]) == (0, positions[-1])
    assert max(np.diff(cuts)) <= window
    assert (
        sum(window - (end - start) + penalties[end] for start, end in pairwise(cuts))
        == min_cost[positions[-1]]
    )


def test_packs_edge_case_rows_losslessly_and_in_order(spark, either_size):
    rows = [*edge_case_rows(), (-(2**63), "first"), (2**40, "no full stop " * 300)]
    rows += [(i * 50, random_text(i, 90)) for i in range(15)]
    packed_df = pack_documents(
        corpus(spark, rows),
        queries.get_tokenizer_path(),
        end_id=1,
        window=128,
        block_bytes=2000,
    )
    pieces = packed_df.orderBy("sequence_id", "offset").collect()
    assert max(sequence_lengths(pieces)) <= 128

    documents = []
    for piece in pieces:
        if piece.start == 0:
            documents.append((piece.doc_id, piece.doc_tokens, []))
        assert piece.start == len(documents[-1][2])
        documents[-1][2].extend(np.frombuffer(piece.ids, "<u4").tolist())
    expected = sort_by_id(
        (doc_id, len(encode_text(text)), encode_text(text)) for doc_id, text in rows
    )
    assert [row[0] for row in documents] == [row[0] for row in expected]
    assert sort_by_id(documents) == expected


def test_skewed_ids_and_consecutive_long_texts_are_spread_across_blocks(
    spark, either_size
):
    rows = [(7, "The same row again.")] * 600 + [
        (8, random_text(i, 5)) for i in range(200)
    ]
    rows += [(None, random_text(i, 5)) for i in range(200)] + [(None, None)] * 2500
    rows += [(128 + i, random_text(i, 100)) for i in range(20)] + [
        (6, "before"),
        (9, "after"),
        (999, "far"),
    ]
    packed_df = pack_documents(
        corpus(spark, rows),
        queries.get_tokenizer_path(),
        end_id=1,
        window=64,
        block_bytes=1000,
    )
    pieces = packed_df.orderBy("sequence_id", "offset").collect()
    assert max(sequence_lengths(pieces)) <= 64

    documents, block_bytes = [], defaultdict(int)
    for piece in pieces:
        token_ids = np.frombuffer(piece.ids, "<u4").tolist()
        if piece.start == 0:
            documents.append((piece.doc_id, []))
        documents[-1][1].extend(token_ids)
        block_bytes[piece.sequence_id >> 32] += len(TOKENIZER.decode(token_ids))
    expected = sort_by_id((doc_id, encode_text(text)) for doc_id, text in rows)
    assert [row[0] for row in documents] == [row[0] for row in expected]
    assert sort_by_id(documents) == expected
    assert max(block_bytes.values()) <= 2000


def test_splits_documents_at_sentence_boundaries(spark):
    text = "The cat sat on the mat. " * 40
    pieces = pack_documents(
        corpus(spark, [text]), queries.get_tokenizer_path(), end_id=1, window=64
    ).collect()
    assert sorted(piece.start for piece in pieces) == [0, 63, 126, 189, 252]


def test_empty_corpus_returns_no_rows(spark):
    assert (
        collect_tuples(
            pack_documents(corpus(spark, []), queries.get_tokenizer_path(), end_id=1)
        )
        == []
    )


def test_null_and_empty_texts_produce_only_eos_tokens(spark):
    packed_df = pack_documents(
        corpus(spark, [None, ""]), queries.get_tokenizer_path(), end_id=1
    )
    assert collect_tuples(packed_df.select("doc_id", "offset", "ids")) == [
        (0, 0, b"\1\0\0\0"),
        (1, 1, b"\1\0\0\0"),
    ]


def test_query_packs_all_tokens_with_little_padding(spark, tiny_tables):
    documents = table_rows(tiny_tables, "documents", "doc_id", "text")
    token_ids_by_doc = {
        doc_id: np.array(encode_text(text), "<u4") for doc_id, text in documents
    }
    pieces = (
        queries.packed_pieces(spark, tiny_tables)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            token_ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
    lengths = sequence_lengths(pieces)
    assert sum(lengths) == sum(map(len, token_ids_by_doc.values()))
    assert max(lengths) <= 2048
    assert np.mean(lengths) > 0.975 * 2048
