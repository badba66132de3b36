"""Spaced seeds: hashes of tokens under masks that ignore some places. Apart from the masks, this runs inside tasks."""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from questframe.llm.words import (
    WordSpans,
    binary_array,
    build_byte_mask,
    hash_word_patterns,
    mix64,
    get_text_buffers,
)

FILTER_BITS = 26

_SEPARATORS = build_byte_mask(range(128)) & ~build_byte_mask(
    (string.ascii_letters + string.digits).encode()
)
_UNICODE_SEPARATOR_PATTERN = r"[^\x00-\x7F\pL\pM\pN]"
_SEEDS_PER_BATCH = 20_000


@dataclass(frozen=True)
class SeedFamily:
    """What counts as an overlap, and the masks that find it. In a mask, 1 is a token that is hashed and 0 is ignored.

    An overlap is ``window`` aligned tokens of which at most ``substitutions`` differ. The masks must be lossless:
    wherever those substitutions fall, some placement of some mask avoids them all.
    """

    window: int = 13
    substitutions: int = 3
    masks: tuple[str, ...] = (
        "111111",
        "11100111",
        "101101101",
        "110101011",
        "1110000000111",
    )

    def __post_init__(self) -> None:
        placements = [
            {shift + distance for distance in pattern}
            for pattern in self.patterns
            for shift in range(self.window - pattern[-1])
        ]
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(replaced) for placement in placements):
                raise ValueError(
                    f"No mask finds an overlap with substitutions at {replaced}."
                )

    @property
    def patterns(self) -> list[list[int]]:
        """For each mask, the distances of its hashed tokens from the first."""
        return [
            [at for at, digit in enumerate(mask.strip("0")) if digit == "1"]
            for mask in self.masks
        ]

    def tolerance(self, tokens: int | np.ndarray) -> int | np.ndarray:
        """The substitutions allowed in a window of so many tokens: its share of them, rounded down."""
        return self.substitutions * tokens // self.window

    def shortened(self, tokens: int) -> Self:
        """The family for an item of fewer tokens. Of two more blocks than substitutions, two stay untouched."""
        if tokens >= self.window:
            return self
        blocks = np.array_split(np.arange(tokens), self.tolerance(tokens) + 2)
        masks = [
            "".join(str(int(at in a or at in b)) for at in range(tokens))
            for a, b in combinations(blocks, 2)
        ]
        return type(self)(tokens, self.tolerance(tokens), tuple(masks))


def generate_seeds(
    rows: pa.RecordBatch,
    families: Sequence[SeedFamily],
    longest: int,
    wanted: np.ndarray | None,
) -> Iterator[pa.RecordBatch]:
    """A row per placement of a mask: its ``seed`` and ``position``, the window's ``length`` and the ``context``.

    A context holds all tokens that share a window of the ``longest`` with the seed's first. A training text gets the
    seeds of all ``families`` that pass the ``wanted`` filter. Without one, a text is an item and gets its own family's.
    """
    words = WordSpans(
        pc.replace_substring_regex(
            pc.utf8_lower(rows["text"]), _UNICODE_SEPARATOR_PATTERN, " "
        ),
        _SEPARATORS,
    )
    hashes = words.hashes()
    owners = words.owners()
    around = np.arange(1 - longest, longest)
    for length, pattern in (
        (family.window, pattern) for family in families for pattern in family.patterns
    ):
        seeds = hash_word_patterns(hashes, pattern) + np.uint64(length)
        applies = (
            words.counts.clip(max=longest)[owners] == length
            if wanted is None
            else probe_seed_filter(seeds, wanted)
        )
        at = np.flatnonzero(applies)
        at = at[at + pattern[-1] < words.first[owners[at] + 1]]
        for start in range(0, len(at), _SEEDS_PER_BATCH):
            part = at[start : start + _SEEDS_PER_BATCH]
            owner = owners[part]
            nearby = part[:, None] + around
            inside = (nearby >= words.first[owner, None]) & (
                nearby < words.first[owner + 1, None]
            )
            found = {
                "seed": seeds[part].view(np.int64),
                "position": part - words.first[owner],
                "length": np.full(len(part), length),
                # Odd numbers stand for tokens, and 0 for a place outside the text.
                "context": _pack_tokens(
                    (hashes.take(nearby, mode="clip").astype(np.uint32) | 1) * inside
                ),
            }
            yield _build_labelled_batch(rows.drop_columns("text"), owner, found)


def find_overlapping_windows(
    hits: pa.RecordBatch, family: SeedFamily
) -> Iterator[pa.RecordBatch]:
    """Compare each hit's ``context`` with the ``item_context``, and give the ``start`` of each overlapping window."""
    ours = _unpack_tokens(hits["context"])
    theirs = _unpack_tokens(hits["item_context"])
    length = hits["length"].to_numpy()
    inside_both = _window_sums((ours == 0) | (theirs == 0), length) == 0
    hit, offset = np.nonzero(
        inside_both
        & (_window_sums(ours != theirs, length) <= family.tolerance(length)[:, None])
    )
    start = hits["position"].to_numpy()[hit] + offset + 1 - family.window
    yield _build_labelled_batch(
        hits.drop_columns(["position", "context", "item_context"]),
        hit,
        {"start": start},
    )


def extract_seed_windows(
    seeds: pa.RecordBatch, family: SeedFamily
) -> Iterator[pa.RecordBatch]:
    """The ``start`` and the ``tokens`` of each whole window that holds a seed's first token."""
    contexts = _unpack_tokens(seeds["context"])
    lengths = seeds["length"].to_numpy()
    holds_seed = np.arange(family.window) + lengths[:, None] >= family.window
    whole = holds_seed & (_window_sums(contexts == 0, lengths) == 0)
    for length in np.unique(lengths):
        seed, offset = np.nonzero(whole & (lengths == length)[:, None])
        found = {
            "start": seeds["position"].to_numpy()[seed] + offset + 1 - family.window,
            "tokens": _pack_tokens(
                contexts[seed[:, None], offset[:, None] + np.arange(length)]
            ),
        }
        yield _build_labelled_batch(
            seeds.drop_columns(["position", "context"]), seed, found
        )


def complete_seeds(
    windows: pa.RecordBatch, family: SeedFamily, wanted: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    """A window's ``seed`` under every mask that ignores just the allowed number of places, if it is ``wanted``.

    Two windows overlap exactly if they share one of these, so a hit on it needs no comparison.
    """
    lengths = windows["length"].to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        places = np.arange(length, dtype=np.uint64) << 32 | np.uint64(length) << 48
        terms = mix64(_unpack_tokens(windows["tokens"].take(rows)) | places)
        totals = terms.sum(axis=1)
        for ignored in combinations(range(length), family.tolerance(length)):
            seeds = totals - terms[:, list(ignored)].sum(axis=1)
            kept = slice(None) if wanted is None else probe_seed_filter(seeds, wanted)
            yield _build_labelled_batch(
                windows, rows[kept], {"seed": seeds[kept].view(np.int64)}
            )


def probe_seed_filter(seeds: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    """Whether each seed's bit is set in a bitmap of ``2**FILTER_BITS`` bits."""
    bit = seeds.view(np.int64) & ((1 << FILTER_BITS) - 1)
    return (bitmap.take(bit >> 3) >> (bit & 7).astype(np.uint8) & 1).view(bool)


def _window_sums(flags: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Per context, the flags in each window of its length that starts no later than the middle."""
    starts = np.arange(flags.shape[1] // 2 + 1)
    running = np.pad(flags.cumsum(axis=1, dtype=np.int16), ((0, 0), (1, 0)))
    return (
        np.take_along_axis(running, starts + lengths[:, None], axis=1)
        - running[:, starts]
    )


def _build_labelled_batch(
    labels: pa.RecordBatch, rows: np.ndarray, columns: dict
) -> pa.RecordBatch:
    return pa.record_batch(
        {name: labels[name].take(rows) for name in labels.schema.names} | columns
    )


def _pack_tokens(tokens: np.ndarray) -> pa.Array:
    return binary_array(
        tokens.ravel(), np.arange(len(tokens) + 1) * tokens.itemsize * tokens.shape[1]
    )


def _unpack_tokens(values: pa.Array) -> np.ndarray:
    return get_text_buffers(values)[0].view(np.uint32).reshape(len(values), -1)
