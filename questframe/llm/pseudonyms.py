"""Replace PII with keyed, format-preserving pseudonyms."""

# Defer annotation evaluation: helpers are pickled with their annotations, and regex.Pattern is not picklable.
from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat_ws,
    flatten,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from questframe.functions.columns import column
from questframe.llm.corpus import ROW_COLUMN, restore_original_rows
from questframe.llm.feistel import FeistelCipher
from questframe.llm.personal_data import DAY_FIRST_PII_TYPES, PII_TYPES

# A match must not be part of a longer word or number, except that a time suffix (e.g. "T12:") may follow it.
_LEFT_BOUNDARY = r"(?<![A-Za-z0-9])(?<![0-9]\.)"
_RIGHT_BOUNDARY = r"(?:(?=T[0-9]{2}:)|(?![A-Za-z0-9]|\.[0-9]))"
_PSEUDONYMS_TYPE = pa.list_(pa.struct({"kind": pa.string(), "pseudonym": pa.string()}))
_REWRITTEN_TYPE = pa.list_(
    pa.struct({"text": pa.string(), "pseudonyms": _PSEUDONYMS_TYPE})
)


def pseudonymise(
    docs: DataFrame,
    secret: bytes,
    kinds: Sequence[str] = tuple(PII_TYPES),
    text_column: str = "text",
    day_first: bool = False,
) -> DataFrame:
    """Replace each valid PII value of the given ``kinds`` in ``docs`` with a pseudonym of the same format.

    For a given ``secret``, the mapping is deterministic and collision-free across documents and runs, so values stay
    linkable without a lookup table or shuffle. Values that fail their checksum and invalid dates are left unchanged.
    Valid values are also detected next to other numbers, such as a card number after a year. Adds a ``pseudonyms``
    column listing the ``kind`` and ``pseudonym`` of each replacement, in order. A date maps to the same replacement
    date in every format; ``day_first`` controls how ambiguous dates such as 03/04/2024 are parsed.

    Null text stays null, and null or empty text has no pseudonyms. Rows are processed independently, so ids,
    duplicates and other columns do not affect the result. Texts of any length are scanned in full, and empty input
    returns an empty DataFrame.
    """
    return _replace(docs, FeistelCipher(secret), kinds, text_column, day_first)


def restore(
    docs: DataFrame,
    secret: bytes,
    kinds: Sequence[str] = tuple(PII_TYPES),
    text_column: str = "text",
    day_first: bool = False,
) -> DataFrame:
    """Reverse :func:`pseudonymise`. Dates originally without leading zeros may be restored zero-padded.

    A pseudonym is parsed incorrectly if it happens to pass a checksum when combined with an adjacent number. In that
    case, restore its ``pseudonyms`` entry on its own to recover the original value.
    """
    return _replace(
        docs, FeistelCipher(secret, inverse=True), kinds, text_column, day_first
    ).drop("pseudonyms")


def _replace(
    docs: DataFrame,
    cipher: FeistelCipher,
    kinds: Sequence[str],
    text_column: str,
    day_first: bool,
) -> DataFrame:
    """Apply ``cipher`` to the PII in ``text_column``.

    Spark extracts each candidate match with its trailing numbers, and only these segments are sent to the Python UDF.
    """
    if not cipher.secret or not kinds or not set(kinds) <= set(PII_TYPES):
        raise ValueError(
            f"Pass a secret, and some of the kinds {', '.join(PII_TYPES)}."
        )
    patterns = {
        name: pii_type.pattern for name, pii_type in PII_TYPES.items() if name in kinds
    }
    candidate_pattern = "|".join(patterns.values())
    segment_pattern = lit(
        f"{_LEFT_BOUNDARY}(?:{candidate_pattern}){_RIGHT_BOUNDARY}(?:[ -](?:{candidate_pattern}|[0-9]++){_RIGHT_BOUNDARY})*+"
    )
    named_groups = "|".join(
        f"(?P<{name}>{pattern})" for name, pattern in patterns.items()
    )
    pii_regex = regex.compile(f"{_LEFT_BOUNDARY}(?:{named_groups}){_RIGHT_BOUNDARY}")

    def rewrite_segments(segments: pa.Array) -> pa.Array:
        rewritten = [
            [
                _pseudonymise_segment(segment, pii_regex, cipher, day_first)
                for segment in row or ()
            ]
            for row in segments.to_pylist()
        ]
        return pa.array(rewritten, _REWRITTEN_TYPE)

    def append_replacement(unmatched_text: Column, replacement: Column) -> Column:
        return concat_ws("", unmatched_text, replacement["text"])

    original_text = column(text_column).cast("string")
    segments = when(
        original_text.rlike("[0-9@]"),
        regexp_extract_all(original_text, segment_pattern, 0),
    )
    rewrite_udf = arrow_udf(rewrite_segments, from_arrow_type(_REWRITTEN_TYPE))
    with_replacements = docs.select(
        struct("*").alias(ROW_COLUMN), rewrite_udf(segments).alias("found")
    )

    text = col(ROW_COLUMN)[text_column].cast("string")
    replacements = col("found")
    rewritten_text = when(
        size(replacements) > 0,
        array_join(
            zip_with(split(text, segment_pattern), replacements, append_replacement), ""
        ),
    )
    return restore_original_rows(
        with_replacements,
        {
            text_column: rewritten_text.otherwise(text),
            "pseudonyms": flatten(replacements["pseudonyms"]),
        },
    )


def _pseudonymise_segment(
    segment: str, pii_regex: regex.Pattern, cipher: FeistelCipher, day_first: bool
) -> dict:
    """Replace a segment's valid values from left to right. A valid value may start inside an invalid candidate."""
    parts, pseudonyms, last_end = [], [], 0
    for candidate in pii_regex.finditer(segment, overlapped=True):
        if candidate.start() < last_end:
            continue
        for kind, value in _iter_prefix_matches(candidate[0], pii_regex):
            if pseudonym := (DAY_FIRST_PII_TYPES if day_first else PII_TYPES)[
                kind
            ].pseudonym(value, cipher):
                parts += [segment[last_end : candidate.start()], pseudonym]
                pseudonyms.append({"kind": kind, "pseudonym": pseudonym})
                last_end = candidate.start() + len(value)
                break
    return {"text": "".join(parts) + segment[last_end:], "pseudonyms": pseudonyms}


def _iter_prefix_matches(
    candidate: str, pii_regex: regex.Pattern
) -> Iterator[tuple[str, str]]:
    """Yield ``(kind, value)`` per matching prefix, longest first, since trailing groups may be an amount or a year."""
    while candidate:
        if match := pii_regex.fullmatch(candidate):
            yield match.lastgroup, candidate
        candidate = candidate[: max(candidate.rfind(" "), candidate.rfind("-"), 0)]
