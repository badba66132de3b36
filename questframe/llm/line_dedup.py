"""Exact and near-duplicate line removal based on edit distance. No Python runs on the executors."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    lit,
    ltrim,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from questframe.llm.corpus import (
    KEY_COLUMNS,
    ROW_COLUMN,
    add_document_keys,
    restore_original_rows,
)
from questframe.llm.edit_join import find_earliest_neighbours, add_probe_buckets
from questframe.llm.expressions import bind, record
from questframe.scratch import ScratchSpace, materialize

_TRIM_CHARS = " \t\x0b\x0c\r"


def drop_repeated_lines(
    docs: DataFrame,
    max_edits: int = 2,
    min_chars: int = 20,
    bucket_size: int = 8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every line in ``docs`` that is within ``max_edits`` edits of an earlier line in the corpus.

    Texts are split on line feeds, and lines are trimmed before comparison. A line is earlier if it is in an earlier
    document or precedes it in the same one, even if that line is itself removed. Lines shorter than ``min_chars`` must
    match exactly, because short lines are often a few edits apart by chance. ``bucket_size`` limits how many lines are
    compared pairwise and does not affect the result. Adds the columns ``n_lines`` and ``n_removed``.

    Blank lines are preserved and not counted. A text becomes empty if all its lines are removed, and a null text stays
    null. Duplicate rows are treated as one document and get the same text. Rows with a null id are ordered last. Empty
    input produces empty output. Texts and lines are never truncated for comparison.
    """
    if not 0 <= max_edits < min_chars:
        raise ValueError("max_edits must be at least 0 and less than min_chars.")
    documents = add_document_keys(docs, id_column, text_column)
    with ScratchSpace(docs.sparkSession) as scratch:
        lines = scratch.store(
            add_probe_buckets(_get_distinct_lines(documents), max_edits), "lines"
        )
        near_duplicates = find_earliest_neighbours(
            lines.filter(col("length") >= min_chars), max_edits, bucket_size, scratch
        )
        first_occurrences = (
            lines.select("place")
            .join(near_duplicates, "place", "anti")
            .select("place.*")
        )
        retained_lines = materialize(
            first_occurrences.groupBy(*KEY_COLUMNS).agg(
                collect_list("number").alias("kept")
            ),
            "kept_lines",
        )

    rewritten = bind(
        split(col(ROW_COLUMN)[text_column], "\n"),
        lambda doc_lines: _rebuild_text(doc_lines, coalesce("kept", array())),
    )
    joined = documents.join(
        retained_lines.hint("shuffle_hash"), KEY_COLUMNS, "left"
    ).select(ROW_COLUMN, rewritten.alias("new"))
    counts = {
        name: zeroifnull(col("new")[name]).cast("bigint")
        for name in ("n_lines", "n_removed")
    }
    return restore_original_rows(joined, {text_column: col("new.text"), **counts})


def _get_distinct_lines(documents: DataFrame) -> DataFrame:
    """Return each distinct line with its first occurrence as ``place``. Duplicates are combined map-side first."""
    occurrences = documents.select(
        *KEY_COLUMNS, posexplode(split("text", "\n")).alias("number", "line")
    )
    lines = (
        occurrences.filter(~_is_blank(col("line")))
        .groupBy(_trim_line(col("line")).alias("line"))
        .agg(
            F.min(struct(*KEY_COLUMNS, "number")).alias("place"),
            count("*").alias("copies"),
        )
    )
    return lines.withColumn("line_id", monotonically_increasing_id())


def _rebuild_text(lines: Column, retained_indices: Column) -> Column:
    def build_result(blank_indices: Column) -> Column:
        text = array_join(
            transform(
                sort_array(concat(retained_indices, blank_indices)),
                lambda index: lines[index],
            ),
            "\n",
        )
        non_blank_count = size(lines) - size(blank_indices)
        return record(
            text=text,
            n_lines=non_blank_count,
            n_removed=non_blank_count - size(retained_indices),
        )

    blank_indices = transform(lines, lambda line, index: when(_is_blank(line), index))
    return bind(array_compact(blank_indices), build_result)


def _trim_line(line: Column) -> Column:
    """Trim surrounding whitespace. Right-trimming decodes the whole line, so it is only applied where needed."""
    has_trailing_whitespace = reduce(
        or_, [line.endswith(character) for character in _TRIM_CHARS]
    )
    return when(has_trailing_whitespace, btrim(line, lit(_TRIM_CHARS))).otherwise(
        ltrim(line, lit(_TRIM_CHARS))
    )


def _is_blank(line: Column) -> Column:
    return ltrim(line, lit(_TRIM_CHARS)) == ""
