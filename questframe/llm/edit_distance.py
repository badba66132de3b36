"""Bounded Levenshtein distance as Spark expressions, using a banded bit-parallel algorithm."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    bit_get,
    bitwise_not,
    get,
    least,
    length,
    lit,
    reverse,
    sequence,
    shiftright,
    size,
    split,
    substr,
    substring,
    transform,
    when,
)

from questframe.llm.expressions import bind, record

# The band of 2 * max_edits + 1 diagonals plus a carry bit must fit in a signed 64-bit integer.
MAX_EDITS = 30


def bounded_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return the Levenshtein distance between two strings in code points, or null if it exceeds ``max_edits``."""
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"max_edits must be from 0 to {MAX_EDITS}.")
    left_is_shorter = length(left) <= length(right)
    pair = when(left_is_shorter, record(short=left, long=right)).otherwise(
        record(short=right, long=left)
    )
    trimmed_pair = bind(bind(pair, _trim_and_reverse), _trim_and_reverse)
    char_arrays = bind(
        trimmed_pair,
        lambda texts: record(
            short=_split_characters(texts["short"]),
            long=_split_characters(texts["long"]),
        ),
    )
    has_similar_length = F.abs(length(left) - length(right)) <= max_edits
    return when(
        has_similar_length,
        bind(
            char_arrays,
            lambda chars: _banded_myers_distance(
                chars["short"], chars["long"], max_edits
            ),
        ),
    )


def common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the longest common prefix in code points, using binary search."""
    limit = least(length(left), length(right))
    steps = transform(
        sequence(length(F.bin(limit)) - 1, lit(0)),
        lambda bit: F.pow(2, bit).cast("int"),
    )

    def extend_prefix(prefix_length: Column, step: Column) -> Column:
        is_match = substring(left, prefix_length + 1, step) == substring(
            right, prefix_length + 1, step
        )
        return when(is_match, prefix_length + step).otherwise(prefix_length)

    return least(aggregate(steps, lit(0), extend_prefix), limit)


def _trim_and_reverse(pair: Column) -> Column:
    """Strip the common prefix and reverse both strings, preserving the distance. Apply twice to trim both ends."""

    def reverse_suffixes(prefix_length: Column) -> Column:
        return record(
            **{
                side: reverse(substr(pair[side], prefix_length + 1))
                for side in ("short", "long")
            }
        )

    return bind(common_prefix_length(pair["short"], pair["long"]), reverse_suffixes)


def _split_characters(text: Column) -> Column:
    return array_remove(split(text, ""), "")


def _banded_myers_distance(
    short_chars: Column, long_chars: Column, max_edits: int
) -> Column:
    """Compute the edit distance with Myers's bit-vector algorithm, restricted to a diagonal band as in Hyyrö (2003).

    In column ``j`` of the distance matrix, bit ``b`` represents row ``j - max_edits + b``. ``up`` and ``down`` mark
    the cells with a vertical delta of +1 and -1. ``score`` tracks the diagonal that ends in the last cell. It never
    decreases, so the remaining steps are no-ops once it exceeds the threshold.
    """
    band_width = 2 * max_edits + 1
    band_mask = (1 << band_width) - 1
    length_diff = size(long_chars) - size(short_chars)

    def build_match_mask(state: Column, character: Column) -> Column:
        bits = [
            when(
                get(long_chars, state["column"] + (bit - max_edits)) == character,
                1 << bit,
            )
            .otherwise(0)
            .cast("bigint")
            for bit in range(band_width)
        ]
        return reduce(Column.bitwiseOR, bits)

    def compute_diagonal_zero(state: Column, match_mask: Column) -> Column:
        vertical_pos = state["up"]
        return (
            (match_mask.bitwiseAND(vertical_pos) + vertical_pos)
            .bitwiseXOR(vertical_pos)
            .bitwiseOR(match_mask)
            .bitwiseOR(state["down"])
            .bitwiseAND(band_mask)
        )

    def advance(state: Column, diagonal_zero: Column) -> Column:
        horizontal_pos = state["down"].bitwiseOR(
            bitwise_not(diagonal_zero.bitwiseOR(state["up"]))
        )
        horizontal_neg = diagonal_zero.bitwiseAND(state["up"])
        shifted_diagonal = shiftright(diagonal_zero, 1)
        return record(
            up=horizontal_neg.bitwiseOR(
                bitwise_not(shifted_diagonal.bitwiseOR(horizontal_pos))
            ).bitwiseAND(band_mask),
            down=shifted_diagonal.bitwiseAND(horizontal_pos),
            score=state["score"] + 1 - bit_get(diagonal_zero, length_diff + max_edits),
            column=state["column"] + 1,
        )

    def step(state: Column, character: Column) -> Column:
        diagonal_zero = bind(
            build_match_mask(state, character),
            lambda match_mask: compute_diagonal_zero(state, match_mask),
        )
        return when(state["score"] > max_edits, state).otherwise(
            bind(diagonal_zero, lambda bits: advance(state, bits))
        )

    initial_state = record(
        up=lit(band_mask >> max_edits << max_edits).cast("bigint"),
        down=lit(0).cast("bigint"),
        score=length_diff,
        column=lit(0),
    )
    return aggregate(
        short_chars,
        initial_state,
        step,
        lambda state: when(state["score"] <= max_edits, state["score"]),
    )
