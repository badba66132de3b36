"""Near-duplicate detection using SimHash fingerprints, with pivot distance tables to prune comparisons."""

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    bit_and,
    bit_count,
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from questframe.llm.corpus import (
    KEY_COLUMNS,
    ROW_COLUMN,
    add_document_keys,
    restore_original_rows,
    limit_arrow_batch_size,
)
from questframe.llm.words import WordSpans, map_chunks, concat_ranges, mix64
from questframe.operators.combining import Lookup, union_by_name
from questframe.scratch import ScratchSpace, materialize
from questframe.spatial.components import connected_components

SHINGLE_SEED = 42
PIVOTS = mix64(np.arange(1, 33, dtype=np.uint64))

# Number of successors each fingerprint is compared with in a sorted cell, before the cell's exact search.
_SUCCESSORS = 128
_EDGE_SCHEMA = "a bigint, b bigint"
_BIT_MASKS = np.left_shift(1, np.arange(64, dtype=np.int64)).tolist()
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    cell_size: int = 1024,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` (the smallest id in its group).

    Fingerprints within Hamming distance ``max_distance`` share an edge, and each connected component is a group.
    The search is exact. ``cell_size`` is the approximate maximum number of fingerprints per pivot table and does not
    affect the result.

    Null, empty and blank texts have fingerprint 0 and are grouped like any other text. Duplicate rows are all
    returned with their group. ``component_id`` is null only if no group member has an id. All shingles are used,
    regardless of text length. Empty input produces an empty DataFrame.
    """
    groups = _assign_duplicate_groups(
        add_document_keys(docs, id_column, text_column),
        shingle_words,
        max_distance,
        cell_size,
    )
    return groups.select(
        "doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    cell_size: int = 1024,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, the first document, from each group found by :func:`find_near_duplicate_groups`."""
    documents = add_document_keys(docs, id_column, text_column)
    leader_keys = _assign_duplicate_groups(
        documents, shingle_words, max_distance, cell_size
    ).select("leader.key", "leader.version")
    leader_rows = documents.select(*KEY_COLUMNS, ROW_COLUMN).join(
        leader_keys.distinct(), KEY_COLUMNS, "semi"
    )
    return restore_original_rows(leader_rows.dropDuplicates(KEY_COLUMNS))


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute Charikar's SimHash: a bit is set if it is set in more than half of the shingles' XXH64 hashes.

    A shingle is ``shingle_words`` consecutive words with A-Z lower-cased, or all words of a shorter text.
    """
    fingerprint_chunk = partial(_compute_fingerprints, shingle_words=shingle_words)
    return arrow_udf(lambda texts: map_chunks(fingerprint_chunk, texts), "bigint")(
        coalesce(text, lit(""))
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = WordSpans(pc.ascii_lower(texts))
    joined, offsets = words.joined()
    shingle_counts = np.minimum(
        words.counts, np.maximum(words.counts - shingle_words + 1, 1)
    )
    text_idx = np.repeat(np.arange(len(texts)), shingle_counts)
    starts = concat_ranges(words.first[:-1], shingle_counts)
    stops = np.minimum(starts + shingle_words, words.first[text_idx + 1])
    spans = map(slice, offsets[starts].tolist(), (offsets[stops] - 1).tolist())
    digests = map(
        xxhash.xxh64_intdigest,
        map(joined.tobytes().__getitem__, spans),
        itertools.repeat(SHINGLE_SEED),
    )

    bit_counts = [
        np.bincount(text_idx * 256 + byte_values, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS
        for byte_values in np.fromiter(digests, "<u8", len(starts))
        .view(np.uint8)
        .reshape(-1, 8)
        .T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(
        np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
    )


def _assign_duplicate_groups(
    documents: DataFrame, shingle_words: int, max_distance: int, cell_size: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``leader`` (the key and id of its group's first document)."""
    limit_arrow_batch_size(documents.sparkSession)
    with ScratchSpace(documents.sparkSession) as scratch:
        fingerprinted = documents.select(
            *KEY_COLUMNS,
            "doc_id",
            fingerprint(col("text"), shingle_words).alias("fingerprint")
        )
        fingerprinted = scratch.store(fingerprinted, "fingerprints")
        distinct_fingerprints = scratch.store(
            fingerprinted.select("fingerprint").distinct(), "distinct_fingerprints"
        )
        cells, early_edges = partition_into_cells(
            distinct_fingerprints, max_distance, cell_size, scratch
        )
        edges = union_by_name([find_cell_edges(cells, max_distance), *early_edges])
        components = scratch.store(
            connected_components(edges).toDF("fingerprint", "component"), "components"
        )

        members = Lookup(components, ["fingerprint"], stored=True).join(
            fingerprinted, KEY_COLUMNS, keep_unmatched=True
        )
        members = members.withColumn("component", coalesce("component", "fingerprint"))
        doc_key = struct(*KEY_COLUMNS, "doc_id")
        group_stats = members.groupBy("component").agg(
            F.min(doc_key).alias("leader"), count("*").alias("size")
        )
        leaders = scratch.store(
            group_stats.filter(col("size") > 1).drop("size"), "leaders"
        )
        with_leaders = Lookup(leaders, ["component"], stored=True).join(
            members, KEY_COLUMNS, keep_unmatched=True
        )
        return materialize(
            with_leaders.select(
                "doc_id", "fingerprint", coalesce("leader", doc_key).alias("leader")
            ),
            "groups",
        )


def partition_into_cells(
    fingerprints: DataFrame, max_distance: int, cell_size: int, scratch: ScratchSpace
) -> tuple[DataFrame, list[DataFrame]]:
    """Partition distinct ``fingerprints`` into cells of up to about ``cell_size`` members.

    Returns the cells and a list of DataFrames of edges verified during partitioning. Any two fingerprints within
    ``max_distance`` either share a cell or are already connected by those edges.

    A single pivot table for the whole corpus would require an all-pairs scan. Instead, the bits that vary within a
    cell are split into ``max_distance + 1`` masks (the ``hands`` column). By the pigeonhole principle, near-duplicates
    agree under at least one mask, so each fingerprint is assigned to one subcell per mask, and oversized subcells are
    split recursively. To avoid repeatedly replicating dense groups of near-duplicates, a cheap sorted-neighbourhood
    pass first finds edges in oversized cells, and cells that are then almost fully connected are not split again.
    """
    initial_masks = [
        sum(_BIT_MASKS[mask_idx :: max_distance + 1])
        for mask_idx in range(max_distance + 1)
    ]
    members = fingerprints.withColumns({"cell": lit(0), "hands": lit(initial_masks)})
    subcell_id = xxhash64("cell", "hand", col("fingerprint").bitwiseAND(col("hand")))
    varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
    finalized_dfs, edge_dfs = [], []
    while True:
        members = members.withColumn("hand", explode("hands")).select(
            "fingerprint", subcell_id.alias("cell")
        )
        cell_stats = members.groupBy("cell").agg(
            count("*").alias("size"), varying_bits.alias("varying")
        )
        oversized = cell_stats.filter(
            (col("size") > cell_size) & (bit_count("varying") > max_distance)
        )
        oversized = oversized.select(
            "cell", _split_bits_into_masks(col("varying"), max_distance).alias("hands")
        )
        oversized_lookup = Lookup(
            scratch.store(oversized, "crowded_cells"), ["cell"], stored=True
        )
        if oversized_lookup.size == 0:
            break
        with_masks = oversized_lookup.join(
            members, ["fingerprint"], keep_unmatched=True
        )
        finalized_dfs.append(with_masks.filter(col("hands").isNull()).drop("hands"))
        members = scratch.store(
            with_masks.filter(col("hands").isNotNull()), "crowded_members"
        )
        edge_dfs.append(
            scratch.store(_find_successor_edges(members, max_distance), "early_links")
        )
        tiles, members = _tile_connected_cells(
            members, union_by_name(edge_dfs), cell_size, scratch
        )
        finalized_dfs.append(tiles)

    cells = (
        union_by_name([*finalized_dfs, members])
        .groupBy("cell")
        .agg(collect_list("fingerprint").alias("members"))
    )
    return cells.filter(size("members") > 1).select("members"), edge_dfs


def find_cell_edges(cells: DataFrame, max_distance: int) -> DataFrame:
    """Return edges ``(a, b)`` that preserve each cell's connected components, using fewer edges than it has members."""
    return cells.mapInArrow(
        partial(_find_cell_edges_in_batches, max_distance=max_distance), _EDGE_SCHEMA
    )


def _find_successor_edges(members: DataFrame, max_distance: int) -> DataFrame:
    """Find a subset of each cell's edges by comparing neighbours after sorting on a cell-specific bit rotation."""
    bits = col("fingerprint")
    shift = pmod("cell", lit(64)).cast("int")
    rotated = call_function("shiftleft", bits, shift).bitwiseOR(
        call_function("shiftrightunsigned", bits, -shift)
    )
    ordered = (
        members.select("cell", "fingerprint")
        .orderBy("cell", rotated)
        .select("fingerprint")
    )
    return ordered.mapInArrow(
        partial(_find_successor_edges_in_batches, max_distance=max_distance),
        _EDGE_SCHEMA,
    )


def _tile_connected_cells(
    members: DataFrame, edges: DataFrame, cell_size: int, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Split cells that ``edges`` almost fully connect into tiles, and return the tiles and all other cells' members.

    Members of a cell's largest component (``core``) need not be compared with each other, so they are hash-partitioned
    into tiles without replication. The remaining members (``strays``) fill at most half a tile and are replicated to
    every tile. A fully connected cell needs no tiles.
    """
    half_cell_size = max(cell_size // 2, 1)
    components = scratch.store(
        connected_components(edges).toDF("fingerprint", "component"), "early_components"
    )
    labelled = Lookup(components, ["fingerprint"], stored=True).join(
        members, ["cell"], keep_unmatched=True
    )
    labelled = labelled.withColumn("component", coalesce("component", "fingerprint"))
    component_sizes = labelled.groupBy("cell", "component").agg(
        count("*").alias("size")
    )
    cell_stats = component_sizes.groupBy("cell").agg(
        max_by("component", struct("size", "component")).alias("core"),
        ceil(F.max("size") / half_cell_size).alias("tiles"),
        (F.sum("size") - F.max("size")).alias("strays"),
    )
    connected_lookup = Lookup(
        scratch.store(
            cell_stats.filter(col("strays") <= half_cell_size), "connected_cells"
        ),
        ["cell"],
        stored=True,
    )
    with_stats = connected_lookup.join(labelled, ["fingerprint"], keep_unmatched=True)

    hashed_tile = array(pmod(xxhash64("fingerprint"), "tiles"))
    all_tiles = sequence(lit(0), col("tiles") - 1)
    tile = explode(
        when(col("component") == col("core"), hashed_tile).otherwise(all_tiles)
    )
    tiled = with_stats.filter(col("strays") > 0).withColumn("tile", tile)
    remaining_members = with_stats.filter(col("strays").isNull()).select(
        *members.columns
    )
    return (
        tiled.select("fingerprint", xxhash64("cell", "tile").alias("cell")),
        remaining_members,
    )


def _split_bits_into_masks(bits: Column, max_distance: int) -> Column:
    """Distribute the set ``bits`` round-robin across ``max_distance + 1`` masks."""
    set_bits = F.filter(lit(_BIT_MASKS), lambda bit: bits.bitwiseAND(bit) != 0)

    def build_mask(mask_idx: Column) -> Column:
        mask_bits = F.filter(set_bits, lambda _, i: i % (max_distance + 1) == mask_idx)
        return aggregate(
            mask_bits, lit(0).cast("bigint"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return transform(sequence(lit(0), lit(max_distance)), build_mask)


def _find_cell_edges_in_batches(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells = batch["members"]
        fingerprints, cell_ids = (
            cells.flatten().to_numpy().view(np.uint64),
            cells.value_parent_indices().to_numpy(),
        )
        pivot_table = np.column_stack(
            [np.bitwise_count(fingerprints ^ pivot) for pivot in PIVOTS]
        ).view(np.int8)
        order = np.lexsort((pivot_table[:, 0], cell_ids))
        fingerprints, cell_ids, pivot_table = (
            fingerprints[order],
            cell_ids[order],
            pivot_table[order],
        )

        roots = np.arange(len(fingerprints))
        for left, right in _find_candidate_pairs(pivot_table, cell_ids, max_distance):
            is_match = (
                np.bitwise_count(fingerprints[left] ^ fingerprints[right])
                <= max_distance
            )
            _union_components(roots, left[is_match], right[is_match])
        yield _build_root_edges(fingerprints, roots)


def _find_successor_edges_in_batches(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        roots = np.arange(len(fingerprints))
        for offset in range(1, _SUCCESSORS + 1):
            left = np.flatnonzero(
                np.bitwise_count(fingerprints[:-offset] ^ fingerprints[offset:])
                <= max_distance
            )
            _union_components(roots, left, left + offset)
        yield _build_root_edges(fingerprints, roots)


def _build_root_edges(fingerprints: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    signed = fingerprints.view(np.int64)
    return pa.record_batch({"a": signed[non_roots], "b": signed[roots[non_roots]]})


def _find_candidate_pairs(
    pivot_table: np.ndarray, cell_ids: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs of rows in the same cell whose pivot distances all differ by at most ``max_distance``.

    By the triangle inequality, no other pair can match. Rows are sorted by distance to the first pivot, so each row
    is compared with its successors only until that distance differs by more than ``max_distance``.
    """
    left = np.arange(len(pivot_table))
    for offset in itertools.count(1):
        left = left[left + offset < len(pivot_table)]
        left = left[
            (cell_ids[left + offset] == cell_ids[left])
            & (pivot_table[left + offset, 0] - pivot_table[left, 0] <= max_distance)
        ]
        if not len(left):
            return
        candidates = left[
            np.abs(pivot_table[left + offset] - pivot_table[left]).max(axis=1)
            <= max_distance
        ]
        yield candidates, candidates + offset


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each ``left``/``right`` pair in place, compressing paths so ``roots`` maps each node to its root."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
