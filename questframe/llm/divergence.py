"""Measure vocabulary divergence between the sources of a language, and between each source and the whole language.

The metric is the triangular discrimination: the sum of ``(p - q)**2 / (p + q)`` over all terms. It is computed with
integer arithmetic, so the result does not depend on summation order.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from questframe.llm.corpus import text_of, limit_arrow_batch_size
from questframe.llm.words import (
    WordSpans,
    build_byte_mask,
    lengths_to_offsets,
    iter_chunk_slices,
    concat_ranges,
)
from questframe.operators.combining import Lookup, union_by_name
from questframe.operators.ordering import top_n_rows
from questframe.scratch import ScratchSpace, materialize
from questframe.session import compute_partition_count

# Probabilities are fixed-point integers at this scale, so that a squared difference fits in 64 bits.
FIXED_POINT_SCALE = 1_000_000_000

_SEPARATORS = build_byte_mask(range(128)) & ~build_byte_mask(
    string.ascii_letters.encode()
)
_GROUP_KEYS = ["lang", "source"]
_TERM_KEYS = ["lang", "term"]
_TILE_KEYS = ["lang", "shard", "low_band", "high_band"]
_CHUNK_BYTES = 8 << 20
_MIN_POSTINGS = 10_000
_BYTES_PER_ENTRY = 32


@dataclass(frozen=True)
class TilingConfig:
    """Partitioning settings for the pairwise comparison. They do not affect the result.

    Each task compares two bands of about ``band_sources`` sources on a term shard of about ``postings`` postings.
    Shards are made smaller when that size would leave most of the cluster idle.
    """

    band_sources: int = 512
    postings: int = 500_000


class AuditResult(NamedTuple):
    """Two tables with the columns ``lang``, ``source``, ``item``, ``value`` and ``rank``.

    Ranks start at 1 and are ordered by descending value, then by item. In ``pairs``, the items are all other sources
    of the language. In ``terms``, they are the source's most overrepresented terms relative to its language.
    """

    pairs: DataFrame
    terms: DataFrame


def audit_sources(
    docs: DataFrame,
    min_documents: int = 10,
    smoothing: int = 2,
    top_terms: int = 10,
    tiling: TilingConfig = TilingConfig(),
    text_column: str = "text",
    language_column: str = "lang",
    source_column: str = "source",
) -> AuditResult:
    """Compare the term frequencies of the sources within each language.

    Terms are runs of ASCII letters and non-ASCII characters, with A-Z lowercased. A language's vocabulary is the ``V``
    terms that appear in at least ``min_documents`` of its rows. Given ``N`` total occurrences of vocabulary terms, a
    term that occurs ``count`` times has
    ``p = 1 + floor(FIXED_POINT_SCALE * (count + smoothing) / (N + smoothing * V))``. Each term's discrimination is
    rounded down.

    A null text, language or source is treated as empty. A source with no vocabulary terms is still compared, and all
    values are 0 for a language with an empty vocabulary. Long texts are not truncated. Duplicate rows are each
    counted, and ids and other columns are ignored. A language with a single source has no pairs, and empty input
    yields empty tables.
    """
    if smoothing < 1 or top_terms < 1:
        raise ValueError("smoothing and top_terms must be positive.")
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        *map(text_of, (language_column, source_column, text_column))
    ).toDF(*_GROUP_KEYS, "text")

    def smoothed_probability(count: Column, total_column: str) -> Column:
        numerator = (count + smoothing).cast("decimal(20,0)") * FIXED_POINT_SCALE
        return 1 + call_function(
            "div",
            numerator,
            greatest(col(total_column) + smoothing * col("terms"), lit(1)),
        )

    with ScratchSpace(docs.sparkSession) as scratch:
        postings, vocabulary = _build_postings(texts, min_documents, scratch)
        group_stats = scratch.store(
            _compute_group_stats(texts, postings, vocabulary, tiling), "groups"
        )
        postings = Lookup(group_stats, _GROUP_KEYS, stored=True).join(
            postings, ["term"]
        )
        postings = postings.withColumn("p", smoothed_probability(col("count"), "total"))
        baselines = group_stats.withColumn("p", smoothed_probability(lit(0), "total"))
        ranked_terms = _rank_overrepresented_terms(
            postings.withColumn(
                "q", smoothed_probability(col("lang_count"), "lang_total")
            ),
            top_terms,
        )
        return AuditResult(
            materialize(_compare_source_pairs(postings, baselines), "source_pairs"),
            materialize(ranked_terms, "terms"),
        )


def _build_postings(
    texts: DataFrame, min_documents: int, output_scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Return the postings (``count`` and ``lang_count`` per group and vocabulary term) and the vocabulary."""
    with ScratchSpace(texts.sparkSession) as scratch:
        partial_counts = texts.mapInArrow(
            _count_terms,
            "lang string, source string, term binary, count bigint, rows bigint",
        )
        counts = partial_counts.groupBy(*_GROUP_KEYS, "term").agg(
            F.sum("count").alias("count"), F.sum("rows").alias("rows")
        )
        counts = scratch.store(counts, "term_counts")
        term_totals = counts.groupBy(*_TERM_KEYS).agg(
            F.sum("count").alias("lang_count"), F.sum("rows").alias("rows")
        )
        vocabulary = output_scratch.store(
            term_totals.filter(col("rows") >= min_documents).drop("rows"), "vocabulary"
        )
        vocabulary_lookup = Lookup(
            vocabulary,
            _TERM_KEYS,
            1 + floor(octet_length("term") / _BYTES_PER_ENTRY),
            stored=True,
        )
        return (
            output_scratch.store(
                vocabulary_lookup.join(counts.drop("rows"), ["source"]), "postings"
            ),
            vocabulary,
        )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the term frequency (``count``) and document frequency (``rows``) per group and term for each chunk."""
    for chunk in (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in iter_chunk_slices(batch["text"], _CHUNK_BYTES)
    ):
        chunk = chunk.sort_by([(name, "ascending") for name in _GROUP_KEYS])
        lang_ids, source_ids = (
            chunk[name].dictionary_encode().indices.to_numpy().astype(np.int64)
            for name in _GROUP_KEYS
        )
        words = WordSpans(pc.ascii_lower(chunk["text"]), _SEPARATORS)
        terms = words.strings().dictionary_encode()
        term_row_keys = (
            terms.indices.to_numpy().astype(np.int64) * len(chunk) + words.owners()
        )
        term_row_keys, counts = np.unique(term_row_keys, return_counts=True)
        term_ids, row_ids = np.divmod(term_row_keys, len(chunk))
        run_starts = np.flatnonzero(
            np.diff(term_ids, prepend=-1)
            | np.diff((lang_ids * len(chunk) + source_ids)[row_ids], prepend=-1)
        )
        term_stats = {
            "term": terms.dictionary.take(term_ids[run_starts]),
            "count": np.add.reduceat(counts, run_starts),
            "rows": np.diff(run_starts, append=len(term_row_keys)),
        }
        yield pa.record_batch(
            {name: chunk[name].take(row_ids[run_starts]) for name in _GROUP_KEYS}
            | term_stats
        )


def _compute_group_stats(
    texts: DataFrame, postings: DataFrame, vocabulary: DataFrame, tiling: TilingConfig
) -> DataFrame:
    """Compute ``total`` and ``band`` per group, and ``lang_total``, ``terms``, ``bands`` and ``shards`` per language."""
    totals = postings.groupBy(*_GROUP_KEYS).agg(
        F.sum("count").alias("total"), F.count("*").alias("postings")
    )
    vocabulary_sizes = vocabulary.groupBy("lang").agg(F.count("*").alias("terms"))
    groups = (
        texts.select(*_GROUP_KEYS)
        .distinct()
        .join(totals, _GROUP_KEYS, "left")
        .join(vocabulary_sizes, "lang", "left")
        .fillna(0)
    )
    # These window partitions hold only one row per source, whereas the result has one per pair of sources.
    lang_window = Window.partitionBy("lang")
    max_tile_postings = least("bands", lit(2)) * F.max("postings").over(lang_window)
    shards_for_parallelism = least(
        max_tile_postings / _MIN_POSTINGS,
        lit(compute_partition_count(texts.sparkSession)),
    )
    return (
        groups.withColumn("lang_total", F.sum("total").over(lang_window))
        .withColumn("bands", ceil(F.count("*").over(lang_window) / tiling.band_sources))
        .withColumn("band", pmod(xxhash64("source"), "bands"))
        .withColumn(
            "postings", F.sum("postings").over(Window.partitionBy("lang", "band"))
        )
        .withColumn(
            "shards",
            floor(greatest(max_tile_postings / tiling.postings, shards_for_parallelism))
            + 1,
        )
        .drop("postings")
    )


def _rank_overrepresented_terms(postings: DataFrame, top_terms: int) -> DataFrame:
    p, q = col("p"), col("q")
    divergence = call_function("div", (p - q) * (p - q), p + q)
    overrepresented = postings.filter(p > q).select(
        *_GROUP_KEYS,
        col("term").cast("string").alias("item"),
        divergence.alias("value"),
    )
    return top_n_rows(
        overrepresented, [desc("value"), "item"], top_terms, keys=_GROUP_KEYS
    ).withColumnRenamed("place", "rank")


def _compare_source_pairs(postings: DataFrame, baselines: DataFrame) -> DataFrame:
    """Compute and rank the divergence of every pair of sources within a language.

    Each tile receives its bands' postings for one shard, plus one baseline row with a null term per source.
    """
    term_shard = pmod(xxhash64("term"), "shards").alias("shard")
    sharded = postings.select(*_GROUP_KEYS, "term", "p", "band", "bands", term_shard)
    all_shards = explode(sequence(lit(0), col("shards") - 1)).alias("shard")
    tile_rows = union_by_name(
        [
            sharded,
            baselines.select(*_GROUP_KEYS, "p", "terms", "band", "bands", all_shards),
        ]
    )
    tile_rows = tile_rows.withColumn(
        "peers", explode(sequence(lit(0), col("bands") - 1))
    )
    tiles = tile_rows.withColumns(
        {"low_band": least("band", "peers"), "high_band": greatest("band", "peers")}
    )
    schema = "lang string, source string, item string, value bigint"
    partial_sums = (
        tiles.drop("bands", "peers")
        .groupBy(*_TILE_KEYS)
        .applyInArrow(_compare_tile, schema)
    )
    pairs = partial_sums.groupBy(*_GROUP_KEYS, "item").agg(
        F.sum("value").alias("value")
    )
    return pairs.withColumn(
        "rank",
        row_number().over(
            Window.partitionBy(*_GROUP_KEYS).orderBy(desc("value"), "item")
        ),
    )


class _Band(NamedTuple):
    """A band's source ``names``, their ``baselines`` (the ``p`` of an absent term) and their postings sorted by source."""

    names: pa.Array
    baselines: np.ndarray
    sources: np.ndarray
    terms: np.ndarray
    p: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> Self:
        baseline_rows = table.filter(table["term"].is_null())
        postings = table.filter(table["term"].is_valid())
        sources = pc.index_in(postings["source"], baseline_rows["source"]).to_numpy()
        order = np.argsort(sources)
        terms, p = (postings[name].to_numpy()[order] for name in ("term", "p"))
        return cls(
            baseline_rows["source"].combine_chunks(),
            baseline_rows["p"].to_numpy(),
            sources[order],
            terms,
            p,
        )

    def rows(self) -> Iterator[slice]:
        """Return the slice of the postings that belongs to each source."""
        offsets = np.searchsorted(self.sources, np.arange(len(self.names) + 1))
        return map(slice, offsets[:-1], offsets[1:])


def _compare_tile(tile: pa.Table) -> pa.Table:
    """Compute one term shard's contribution to the divergence of each source pair across two bands.

    Shard 0 scores the whole vocabulary as if every term were absent from both sources. Each shard then adds a
    correction for each source's terms, assuming the other source lacks them, and a second one for shared terms.
    """
    encoded_terms = tile["term"].combine_chunks().dictionary_encode()
    tile = tile.set_column(
        tile.column_names.index("term"), "term", encoded_terms.indices
    )
    lang, shard, low_band, high_band = (tile[name][0].as_py() for name in _TILE_KEYS)
    left, right = (
        _Band.of(tile.filter(pc.field("band") == band))
        for band in (low_band, high_band)
    )
    scores = (
        _score_shared_terms(left, right, len(encoded_terms.dictionary))
        + _score_unshared_terms(left, right)
        + _score_unshared_terms(right, left).T
    )
    if shard == 0:
        scores += pc.max(tile["terms"]).as_py() * _triangular_discrimination(
            left.baselines[:, None], right.baselines
        )

    left_idx, right_idx = (
        np.triu_indices(len(scores), 1)
        if low_band == high_band
        else np.indices(scores.shape).reshape(2, -1)
    )
    names = [left.names.take(left_idx), right.names.take(right_idx)]
    symmetric_pairs = {
        "source": pa.concat_arrays(names),
        "item": pa.concat_arrays(names[::-1]),
    }
    return pa.table(
        {
            "lang": pa.repeat(lang, 2 * len(left_idx)),
            **symmetric_pairs,
            "value": np.tile(scores[left_idx, right_idx], 2),
        }
    )


def _score_shared_terms(left: _Band, right: _Band, num_terms: int) -> np.ndarray:
    """Compute the correction for shared terms using Gustavson's sparse matrix product (1978).

    Each left source's terms are looked up in an inverted index of the right band, with one accumulator per right source.
    """
    term_order = np.argsort(right.terms)
    offsets = lengths_to_offsets(np.bincount(right.terms, minlength=num_terms))
    accumulators = np.zeros((len(left.names), len(right.names)), np.int64)
    for accumulator, baseline, row in zip(
        accumulators, left.baselines, left.rows(), strict=True
    ):
        lengths = offsets[left.terms[row] + 1] - offsets[left.terms[row]]
        matches = term_order[concat_ranges(offsets[left.terms[row]], lengths)]
        right_idx = right.sources[matches]
        p = np.repeat(left.p[row], lengths)
        q = right.p[matches]
        unshared_score = (
            _triangular_discrimination(p, right.baselines[right_idx])
            - _triangular_discrimination(baseline, right.baselines)[right_idx]
        )
        np.add.at(
            accumulator,
            right_idx,
            _triangular_discrimination(p, q)
            - _triangular_discrimination(baseline, q)
            - unshared_score,
        )
    return accumulators


def _score_unshared_terms(left: _Band, right: _Band) -> np.ndarray:
    """Score each left source's terms as if absent from every right source. Terms with equal counts are scored together."""
    scores = np.zeros((len(left.names), len(right.names)), np.int64)
    for source_scores, baseline, row in zip(
        scores, left.baselines, left.rows(), strict=True
    ):
        p, counts = np.unique(left.p[row], return_counts=True)
        source_scores += counts @ (
            _triangular_discrimination(p[:, None], right.baselines)
            - _triangular_discrimination(baseline, right.baselines)
        )
    return scores


def _triangular_discrimination(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)
