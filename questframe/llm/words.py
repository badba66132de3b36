"""Words and their hashes for a batch of texts, as NumPy arrays. These helpers run inside tasks."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def build_byte_mask(members: bytes | Sequence[int]) -> np.ndarray:
    """A table that tells for each byte value whether it is one of ``members``."""
    return np.isin(np.arange(256), list(members))


WHITESPACE = build_byte_mask(b" \t\n\x0b\x0c\r")


class WordSpans:
    """The maximal runs of bytes other than ``separators`` in some texts, numbered through all the texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has the words from ``first[t]`` up to ``first[t + 1]``.
    """

    def __init__(self, texts: pa.Array, separators: np.ndarray = WHITESPACE) -> None:
        self.data, self.text_starts = get_text_buffers(
            pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
        )
        self._inside = (~separators).take(self.data)
        self.starts, self.ends = (
            np.flatnonzero(np.diff(self._inside, prepend=False)).reshape(-1, 2).T
        )
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def strings(self) -> pa.Array:
        """The words as binary values."""
        return binary_array(
            self.data[self._inside], lengths_to_offsets(self.ends - self.starts)
        )

    def joined(self) -> tuple[np.ndarray, np.ndarray]:
        """All words, each followed by one space, and the offsets at which they start, with the total at the end."""
        kept = self._inside.copy()
        spaced = self.data.copy()
        kept[self.ends], spaced[self.ends] = True, ord(" ")
        return spaced[kept], lengths_to_offsets(self.ends - self.starts + 1)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed from eight bytes at a time."""
        lengths = self.ends - self.starts
        steps = (lengths + 7) // 8
        step = concat_ranges(np.zeros_like(steps), steps)
        at = np.repeat(self.starts, steps) + 8 * step
        surplus = np.maximum(at + 8 - np.repeat(self.ends, steps), 0)
        chunks = sliding_int64_view(self.data, "<")[at] << (8 * surplus).view(np.uint64)
        sums = np.add.reduceat(
            mix64(chunks + step.view(np.uint64) * _GOLDEN_RATIO_64),
            lengths_to_offsets(steps)[:-1],
        )
        return mix64(sums + lengths.view(np.uint64))


def hash_word_patterns(hashes: np.ndarray, pattern: Sequence[int]) -> np.ndarray:
    """For each word, a hash of the words at the ``pattern`` of distances after it. Ends of texts are ignored."""
    padded = np.concatenate([hashes, np.zeros(max(pattern), np.uint64)])
    combined = np.full(
        len(hashes), sum(1 << distance for distance in pattern) % 2**64, np.uint64
    )
    for distance in pattern:
        combined *= _GOLDEN_RATIO_64
        combined += padded[distance : distance + len(hashes)]
    return mix64(combined)


def mix64(values: np.ndarray) -> np.ndarray:
    """The finaliser of SplitMix64, with its published constants: every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def iter_chunk_slices(texts: pa.Array, size: int = 1 << 20) -> Iterator[slice]:
    """Consecutive ranges of whole texts, about ``size`` bytes each, which keep a task's working arrays small."""
    portion = get_text_buffers(texts)[1][:-1] // size
    cuts = [*np.flatnonzero(np.diff(portion, prepend=-1)).tolist(), len(texts)]
    return (slice(start, stop) for start, stop in pairwise(cuts))


def map_chunks(
    function: Callable[[pa.Array], pa.Array], texts: pa.Array, size: int = 1 << 20
) -> pa.Array:
    """Apply a function that gives one value per text to each of the :func:`portions`."""
    return pa.concat_arrays(
        [function(texts[part]) for part in iter_chunk_slices(texts, size)]
    )


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts that have no nulls, and the offsets at which they start, with the total at the end."""
    texts = texts.cast(pa.binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The stretches of ``data`` between consecutive byte ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sliding_int64_view(data: np.ndarray, byte_order: str) -> np.ndarray:
    """For each position, the 64-bit integer that starts there, filled up with zeros at the end."""
    return np.ndarray(
        len(data),
        f"{byte_order}u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive stretches of these lengths start, with the total at the end."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integer ranges with these starts and lengths, one after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
