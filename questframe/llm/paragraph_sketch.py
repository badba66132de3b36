"""Document fingerprints based on invertible Bloom lookup tables of paragraphs. No Python runs on the executors.

A sketch has three equally sized subtables, and each paragraph digest is hashed to one cell in each. A cell stores the
count of its digests, their XOR, and the XOR of their checksums. Subtracting two sketches cancels the paragraphs common
to both versions, regardless of document length. The difference is decoded by peeling: a pure cell, which holds a single
digest, yields that digest, and removing it from its other cells can make those pure in turn (Goodrich and Mitzenmacher,
2011; Eppstein et al., 2011).
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    element_at,
    exists,
    flatten,
    least,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    signum,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from questframe.llm.corpus import ROW_COLUMN, restore_original_rows, text_of
from questframe.llm.expressions import bind, record

NUM_SUBTABLES = 3
GROWTH_FACTOR = 4
MAX_WIDTH = 1 << 26
PIECE_CHARS = 200

_INDEX_BITS = 32
_MAX_PASSES = 128
_CELL_FIELDS = ("count", "digest", "checksum")


def compare_versions(
    docs: DataFrame,
    versions: Mapping[str, str],
    width: int = 8,
    piece_chars: int = PIECE_CHARS,
    text_column: str = "text",
) -> DataFrame:
    """Add each text's ``fingerprint`` and compare the text with other versions of it in the same row.

    ``versions`` maps output column names to text column names. Each output column is a struct with that version's
    ``fingerprint``, the digests of its ``removed`` and ``added`` paragraphs, the number of ``cells`` in the sketch that
    decoded them, and ``likeness``, the Jaccard similarity of the two paragraph sets.

    A fingerprint has ``3 * width`` cells and can decode about ``2 * width`` differences. If peeling fails, both
    sketches are rebuilt four times larger on each retry, so the result is exact for texts of any length.

    Paragraphs are compared as sets; see :func:`paragraph_digests`. Null and empty texts have no paragraphs, and two
    such texts have a likeness of 1. Rows are processed independently, so ids and duplicates do not affect the result.
    """

    def summarise(column_name: str) -> Column:
        digests = paragraph_digests(text_of(column_name), piece_chars)
        return bind(
            digests,
            lambda bound_digests: record(
                digests=bound_digests, sketch=_build_sketch(bound_digests, lit(width))
            ),
        )

    summaries = array(*[summarise(name) for name in (text_column, *versions.values())])
    compared = docs.select(
        struct("*").alias(ROW_COLUMN),
        bind(summaries, _compare_with_first).alias("found"),
    )
    diff_columns = {
        name: col("found.others")[index] for index, name in enumerate(versions)
    }
    return restore_original_rows(
        compared, {"fingerprint": col("found.fingerprint"), **diff_columns}
    )


def paragraph_digests(text: Column, piece_chars: int = PIECE_CHARS) -> Column:
    """Return the distinct positive 62-bit digests of a text's non-empty lines.

    Long lines are split into several paragraphs, so that unchanged content still matches when a single-line text is
    edited. Each paragraph takes ``piece_chars`` characters, plus up to ``piece_chars`` more to reach the end of the
    sentence or, failing that, the word. Boundaries are therefore content-defined and tend to realign after an insertion.
    """
    boundary_pattern = (
        rf"[^\r\n.!?]{{0,{piece_chars}}}+[.!?]|[^\r\n ]{{0,{piece_chars}}}+"
    )
    paragraphs = regexp_extract_all(
        text, lit(rf"[^\r\n]{{1,{piece_chars}}}+(?:{boundary_pattern})"), 0
    )
    return array_distinct(
        transform(paragraphs, lambda paragraph: hash_paragraph(paragraph))
    )


def hash_paragraph(paragraph: Column) -> Column:
    """Return the digest that identifies a paragraph in a diff."""
    return shiftrightunsigned(xxhash64(paragraph), 2) + 1


def diff_fingerprints(left: Column, right: Column) -> Column:
    """Decode the difference between two stored fingerprints of the same width, without the original texts.

    Returns a struct with the recovered digests (``found``, negated if they occur only in ``right``), whether decoding
    was ``complete``, and the number of ``cells``.
    """
    return _peel_sketch(
        _subtract_sketches(_deserialise_sketch(left), _deserialise_sketch(right))
    )


def _compare_with_first(summaries: Column) -> Column:
    comparisons = transform(
        F.slice(summaries, 2, size(summaries)),
        lambda other: _compare_summaries(summaries[0], other),
    )
    return record(
        fingerprint=_serialise_sketch(summaries[0]["sketch"]), others=comparisons
    )


def _compare_summaries(base: Column, other: Column) -> Column:
    def retry(attempt: Column, _: Column) -> Column:
        width = (attempt["cells"] / NUM_SUBTABLES * GROWTH_FACTOR).cast("int")
        next_attempt = _peel_sketch(
            _subtract_sketches(
                _build_sketch(base["digests"], width),
                _build_sketch(other["digests"], width),
            )
        )
        # Each cell yields at most one digest, so skip sketches with fewer cells than the difference in digest counts.
        is_too_small = width * NUM_SUBTABLES < F.abs(
            size(base["digests"]) - size(other["digests"])
        )
        is_done = attempt["complete"] | (width > MAX_WIDTH)
        return (
            when(is_done, attempt)
            .when(is_too_small, attempt.withField("cells", width * NUM_SUBTABLES))
            .otherwise(next_attempt)
        )

    def build_result(attempt: Column) -> Column:
        removed = F.filter(attempt["found"], lambda digest: digest > 0)
        added = transform(
            F.filter(attempt["found"], lambda digest: digest < 0),
            lambda digest: -digest,
        )
        base_count = size(base["digests"])
        similarity = coalesce(
            try_divide(base_count - size(removed), base_count + size(added)), lit(1.0)
        )
        return record(
            fingerprint=_serialise_sketch(other["sketch"]),
            removed=sort_array(removed),
            added=sort_array(added),
            cells=attempt["cells"],
            likeness=when(attempt["complete"], similarity),
        )

    retries = array_repeat(lit(0), MAX_WIDTH.bit_length() // 2)
    return aggregate(
        retries,
        _peel_sketch(_subtract_sketches(base["sketch"], other["sketch"])),
        retry,
        build_result,
    )


def _build_sketch(digests: Column, width: Column) -> Column:
    empty_cell = record(**dict.fromkeys(_CELL_FIELDS, lit(0).cast("bigint")))
    return _insert_digests(array_repeat(empty_cell, width * NUM_SUBTABLES), digests)


def _insert_digests(sketch: Column, digests: Column) -> Column:
    """Insert each positive digest into the sketch and remove each negated one.

    Entries are sorted to group digests by cell, which avoids an O(cells * digests) scan. Each entry packs a cell index
    into its high bits and a 1-based digest index into its low bits. Digest index 0 marks the start of a cell's entries.
    """
    index_mask = (1 << _INDEX_BITS) - 1

    def build_entries(cells: Column) -> Column:
        width = (size(cells) / NUM_SUBTABLES).cast("bigint")

        def build_subtable_entries(subtable: Column) -> Column:
            def encode_entry(digest: Column, index: Column) -> Column:
                cell_index = subtable * width + pmod(
                    xxhash64(F.abs(digest), width + subtable), width
                )
                return shiftleft(cell_index, _INDEX_BITS) + index + 1

            return transform(digests, encode_entry)

        markers = sequence(
            lit(0), shiftleft(width * NUM_SUBTABLES, _INDEX_BITS), lit(1 << _INDEX_BITS)
        )
        return sort_array(
            concat(
                markers,
                flatten(
                    transform(lit(list(range(NUM_SUBTABLES))), build_subtable_entries)
                ),
            )
        )

    def apply_entry(cell: Column, entry: Column) -> Column:
        digest = element_at(digests, entry.bitwiseAND(index_mask).cast("int"))
        return record(
            count=cell["count"] + signum(digest).cast("bigint"),
            digest=cell["digest"].bitwiseXOR(F.abs(digest)),
            checksum=cell["checksum"].bitwiseXOR(_checksum(F.abs(digest))),
        )

    def apply_entries(cells: Column, entries: Column) -> Column:
        def update_cells(marker_positions: Column) -> Column:
            def update_cell(cell: Column, cell_index: Column) -> Column:
                # Inside a lambda, slice would copy all entries for every cell, so look them up by position instead.
                first = marker_positions[cell_index] + 1
                last = marker_positions[cell_index + 1] - 1
                updated_cell = aggregate(
                    sequence(first, last),
                    cell,
                    lambda acc, position: apply_entry(acc, entries[position]),
                )
                return when(first > last, cell).otherwise(updated_cell)

            return transform(cells, update_cell)

        positions = sequence(lit(0), size(entries) - 1)
        return bind(
            F.filter(
                positions,
                lambda position: entries[position].bitwiseAND(index_mask) == 0,
            ),
            update_cells,
        )

    return bind(
        sketch,
        lambda cells: bind(
            build_entries(cells), lambda entries: apply_entries(cells, entries)
        ),
    )


def _subtract_sketches(left_sketch: Column, right_sketch: Column) -> Column:
    def subtract_cells(left: Column, right: Column) -> Column:
        return record(
            count=left["count"] - right["count"],
            digest=left["digest"].bitwiseXOR(right["digest"]),
            checksum=left["checksum"].bitwiseXOR(right["checksum"]),
        )

    return zip_with(left_sketch, right_sketch, subtract_cells)


def _peel_sketch(difference: Column) -> Column:
    """Decode a sketch by repeatedly removing the digests of all pure cells. Every pass but the last empties a cell.

    ``F.aggregate`` cannot exit early and copies its state at every step, so the last pass keeps at most one non-empty
    cell to signal failure. The result is not ``complete`` if peeling stalls or needs more than ``_MAX_PASSES`` passes.
    """

    def is_non_empty(cell: Column) -> Column:
        return (cell["count"] != 0) | (cell["digest"] != 0)

    def is_pure(cell: Column) -> Column:
        return (F.abs(cell["count"]) == 1) & (
            cell["checksum"] == _checksum(cell["digest"])
        )

    def peel_once(state: Column, _: Column) -> Column:
        def remove_digests(pure_digests: Column) -> Column:
            cells = bind(
                transform(pure_digests, lambda digest: -digest),
                lambda negated: _insert_digests(state["cells"], negated),
            )
            next_state = record(
                cells=cells,
                found=concat(state["found"], pure_digests),
                stuck=lit(False),
            )
            residual_cells = F.slice(F.filter(state["cells"], is_non_empty), 1, 1)
            final_state = record(
                cells=residual_cells, found=state["found"], stuck=lit(True)
            )
            return when(size(pure_digests) > 0, next_state).otherwise(final_state)

        recovered_digests = transform(
            F.filter(state["cells"], is_pure),
            lambda cell: cell["count"] * cell["digest"],
        )
        return when(state["stuck"], state).otherwise(
            bind(array_distinct(recovered_digests), remove_digests)
        )

    def decode(cells: Column) -> Column:
        def build_result(state: Column) -> Column:
            return record(
                found=state["found"],
                complete=~exists(state["cells"], is_non_empty),
                cells=size(cells),
            )

        initial_state = record(
            cells=cells, found=array().cast("array<bigint>"), stuck=lit(False)
        )
        passes = array_repeat(lit(0), least(size(cells), lit(_MAX_PASSES)))
        return aggregate(passes, initial_state, peel_once, build_result)

    return bind(difference, decode)


def _checksum(digest: Column) -> Column:
    return shiftrightunsigned(xxhash64(digest), 16)


def _serialise_sketch(sketch: Column) -> Column:
    """Serialise the cells as comma-separated hexadecimal ``count:digest:checksum`` triples."""
    cells = transform(
        sketch,
        lambda cell: concat_ws(":", *[F.hex(cell[name]) for name in _CELL_FIELDS]),
    )
    return array_join(cells, ",")


def _deserialise_sketch(fingerprint: Column) -> Column:
    def parse_cell(fields: Column) -> Column:
        return record(
            **{
                name: conv(fields[index], 16, 10).cast("bigint")
                for index, name in enumerate(_CELL_FIELDS)
            }
        )

    return transform(
        split(fingerprint, ","),
        lambda serialised_cell: bind(split(serialised_cell, ":"), parse_cell),
    )
