"""Encode batches of texts as token ids using a ``tokenizers`` vocabulary file. These helpers run inside Spark tasks."""

import json
import os
import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from questframe.llm.words import (
    WHITESPACE,
    binary_array,
    build_byte_mask,
    get_text_buffers,
)

MEMO_BYTES = 64 << 20

_PIECES_PER_CALL = 2048
_ASCII_LETTER = build_byte_mask(string.ascii_letters.encode())
_OTHER_ASCII = build_byte_mask(range(128)) & ~_ASCII_LETTER
# UTF-8 lead bytes of characters that cannot be whitespace. C2, E1, E2 and E3 can start multi-byte Unicode spaces.
_VISIBLE = build_byte_mask([*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)])
_FULL_STOP = re.compile(r"[.!?…][\"')\]”’»]*$")
_BREAK = re.compile(r"[\n。！？]$")


class CachingEncoder:
    """A tokenizer wrapper that caches the token ids of previously seen words.

    Byte-level BPE never merges across pre-tokenizer boundaries, so a text can be split at those boundaries and each
    distinct piece encoded once. The ids match the underlying tokenizer's output. Other tokenizer types encode whole
    texts without splitting.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._splits_words = _is_plain_byte_level(json.loads(definition))
        self._added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._memo = self._encode_anew(pa.array([], pa.binary()))

        decoded_tokens = self._tokenizer.decode_batch(
            [[token_id] for token_id in range(self._tokenizer.get_vocab_size())]
        )
        self._is_full_stop = np.array(
            [bool(_FULL_STOP.search(token)) for token in decoded_tokens]
        )
        self._is_break = np.array(
            [bool(_BREAK.search(token)) for token in decoded_tokens]
        )
        self._opens_word = np.array(
            [token[:1].isspace() or not self._splits_words for token in decoded_tokens]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's start offset. The final offset is the total token count."""
        data, text_starts = get_text_buffers(texts)
        boundaries = np.flatnonzero(self._safe_cuts(texts, data, text_starts))
        pieces = binary_array(data, boundaries).dictionary_encode()
        ids = self._ids_of(pieces.dictionary).take(pieces.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(boundaries, text_starts)
        ].astype(np.int64)

    def ends_sentence(self, ids: np.ndarray) -> np.ndarray:
        """Return whether each token ends a sentence or a line."""
        is_sentence_end = self._is_full_stop.take(ids)
        is_sentence_end[:-1] &= self._opens_word.take(ids[1:])
        return is_sentence_end | self._is_break.take(ids)

    def _safe_cuts(
        self, texts: pa.Array, data: np.ndarray, text_starts: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the byte offsets where the input can be split without changing its tokenization."""
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._splits_words and len(data):
            prev_bytes, next_bytes = data[:-1], data[1:]
            is_last_space = WHITESPACE.take(prev_bytes) & _VISIBLE.take(next_bytes)
            is_boundary[:-2] = is_last_space
            is_boundary[1:-1] |= is_last_space & (prev_bytes != ord(" "))
            is_boundary[1:-1] |= _ASCII_LETTER.take(prev_bytes) & _OTHER_ASCII.take(
                next_bytes
            )
            is_boundary[text_starts - 1] = False
            for token in self._added_tokens:
                for text_idx in np.flatnonzero(pc.match_substring(texts, token)):
                    is_boundary[text_starts[text_idx] : text_starts[text_idx + 1]] = (
                        False
                    )
        is_boundary[text_starts] = True
        return is_boundary

    def _ids_of(self, distinct_pieces: pa.Array) -> pa.ListArray:
        cached = self._memo.filter(pc.is_in(self._memo["piece"], distinct_pieces))
        newly_encoded = self._encode_anew(
            distinct_pieces.filter(
                pc.invert(pc.is_in(distinct_pieces, cached["piece"]))
            )
        )
        self._memo = pa.concat_tables(
            [self._memo if self._memo.nbytes < MEMO_BYTES else cached, newly_encoded]
        )
        combined = pa.concat_tables([cached, newly_encoded])
        return (
            combined["ids"]
            .combine_chunks()
            .take(pc.index_in(distinct_pieces, combined["piece"]))
        )

    def _encode_anew(self, pieces: pa.Array) -> pa.Table:
        ids = []
        for start in range(0, len(pieces), _PIECES_PER_CALL):
            piece_strings = (
                pieces[start : start + _PIECES_PER_CALL].cast(pa.string()).to_pylist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                piece_strings, add_special_tokens=False
            )
            ids.append(
                pa.array(
                    [encoding.ids for encoding in encodings], pa.list_(pa.uint32())
                )
            )
        return pa.table(
            {
                "piece": pieces,
                "ids": pa.chunked_array(ids, pa.list_(pa.uint32())).combine_chunks(),
            }
        )


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
    )
