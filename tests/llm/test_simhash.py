import random

import numpy as np
import pytest
import xxhash

from questframe.llm import queries
from questframe.llm.simhash import (
    drop_near_duplicates,
    find_cell_edges,
    find_near_duplicate_groups,
    partition_into_cells,
)
from questframe.operators.combining import union_by_name
from questframe.scratch import ScratchSpace
from questframe.spatial.components import connected_components
from tests.helpers import create_df_from_columns, collect_tuples
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    corpus,
    sort_by_id,
    lower_ascii,
    edge_case_rows,
    random_text,
    table_rows,
    split_words,
)


def simhash(text):
    words = split_words(lower_ascii(text))
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_groups(rows, max_distance=3):
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in sort_by_id(rows)]
    group_ids = {}
    for doc_id, start in fingerprints:
        frontier = [start]
        while frontier:
            if (current := frontier.pop()) not in group_ids:
                group_ids[current] = doc_id
                frontier += [
                    other
                    for _, other in fingerprints
                    if (current ^ other).bit_count() <= max_distance
                ]
    return [
        (doc_id, fingerprint, group_ids[fingerprint])
        for doc_id, fingerprint in fingerprints
    ]


def generate_near_duplicates(count):
    rng = random.Random(0)
    words = random_text(0, 300).split()
    for _ in range(count):
        changed_indices = set(rng.sample(range(300), rng.randint(1, 7)))
        yield " ".join(
            f"x{rng.random()}" if i in changed_indices else word
            for i, word in enumerate(words)
        )


@pytest.mark.parametrize(("max_distance", "cell_size"), [(3, 1024), (3, 12), (5, 100)])
def test_groups_match_brute_force(spark, max_distance, cell_size):
    rows = [
        *enumerate(generate_near_duplicates(300)),
        *edge_case_rows(),
        (2000, "One"),
        (2001, "one  TWO"),
    ]
    actual = collect_tuples(
        find_near_duplicate_groups(
            corpus(spark, rows), max_distance=max_distance, cell_size=cell_size
        )
    )
    expected = brute_force_groups(rows, max_distance)
    assert sort_by_id(
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in actual
    ) == sort_by_id(expected)
    assert 12 < len({group_id for *_, group_id in expected}) < 280


def generate_similar_fingerprints(count):
    """Simulate distinct fingerprints of :func:`generate_near_duplicates` texts by adding noise to shared bit votes."""
    rng = np.random.default_rng(0)
    votes = rng.normal(size=64) * 300**0.5
    changed_words = rng.integers(1, 8, (3 * count, 1))
    bits = votes + rng.normal(size=(3 * count, 64)) * np.sqrt(6 * changed_words) > 0
    return np.array(
        list(dict.fromkeys(np.packbits(bits, axis=1).view("<i8").ravel()))[:count]
    )


def brute_force_components(fingerprints):
    unvisited, labelled = np.sort(fingerprints), []
    while len(unvisited):
        component, unvisited = [unvisited[0]], unvisited[1:]
        for fingerprint in component:
            is_neighbour = (
                np.bitwise_count((unvisited ^ fingerprint).view(np.uint64)) <= 3
            )
            component.extend(unvisited[is_neighbour])
            unvisited = unvisited[~is_neighbour]
        labelled += [
            (fingerprint, component[0])
            for fingerprint in component
            if len(component) > 1
        ]
    return sorted(labelled)


def cell_sizes_and_components(spark, fingerprints, cell_size):
    with ScratchSpace(spark) as scratch:
        cells, early_edges = partition_into_cells(
            create_df_from_columns(spark, fingerprint=fingerprints),
            3,
            cell_size,
            scratch,
        )
        cells = scratch.store(cells, "cells")
        edges = union_by_name([find_cell_edges(cells, 3), *early_edges]).filter(
            "a != b"
        )
        return [len(members) for (members,) in collect_tuples(cells)], collect_tuples(
            connected_components(edges)
        )


@pytest.mark.parametrize("count", [2_000, 32_000])
def test_dense_group_has_bounded_replication_and_preserves_components(spark, count):
    fingerprints = generate_similar_fingerprints(count)
    sizes, components = cell_sizes_and_components(spark, fingerprints, cell_size=1024)
    assert len(fingerprints) == count and sum(sizes) < 7 * count and max(sizes) < 1200
    assert components == brute_force_components(fingerprints)


def test_tiling_finds_edges_missed_by_successor_comparison(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr("questframe.llm.simhash._SUCCESSORS", 2)
    fingerprints = generate_similar_fingerprints(1_500)
    assert cell_sizes_and_components(spark, fingerprints, cell_size=300)[
        1
    ] == brute_force_components(fingerprints)


def test_drop_near_duplicates_keeps_one_row_per_group(spark, either_size):
    rows = [
        *edge_case_rows(),
        (4, random_text(1, 50)),
        (3, random_text(1, 50).upper()),
        (None, random_text(1, 50)),
    ]
    deduplicated = collect_tuples(drop_near_duplicates(corpus(spark, rows)))
    assert [row[0] for row in sort_by_id(deduplicated)] == [
        3,
        1000,
        1003,
        1004,
        1010,
        1011,
        1011,
        None,
    ]
    assert {row[2:] for row in deduplicated} == {tuple(CONFLICTING_COLUMN_NAMES)}


def test_empty_corpus_returns_no_groups(spark):
    assert collect_tuples(find_near_duplicate_groups(corpus(spark, []))) == []


def test_query_matches_brute_force(spark, small_tables):
    expected = brute_force_groups(
        table_rows(small_tables, "documents", "doc_id", "text")
    )
    expected_hex = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in expected
    ]
    assert collect_tuples(queries.simhash_groups(spark, small_tables)) == expected_hex
