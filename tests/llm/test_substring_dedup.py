import hashlib
import random

import pytest
from pyspark.sql import functions as F

from questframe.llm import queries, queries_sql
from questframe.llm.corpus import add_document_keys
from questframe.llm.passage_routing import route_passages
from questframe.llm.substring_dedup import ShardingConfig, remove_repeated_spans
from questframe.llm.suffix_automaton import SuffixAutomaton
from questframe.scratch import ScratchSpace
from tests.helpers import assert_same_table, run_sql, collect_tuples
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    corpus,
    sort_by_id,
    edge_case_rows,
    random_text,
    table_rows,
    split_words,
)


def brute_force_deduplicate(texts, window_size):
    seen = set()
    for text in texts:
        words, removed = split_words(text), set()
        for start in range(len(words) - window_size + 1):
            if (window := tuple(words[start : start + window_size])) in seen:
                removed.update(range(start, start + window_size))
            seen.add(window)
        yield len(words), len(removed), [
            word for i, word in enumerate(words) if i not in removed
        ]


def generate_near_duplicates(count, num_words):
    rng = random.Random(0)
    base_words = random_text("base", num_words).split()
    return [
        " ".join(
            f"x{rng.randrange(3)}" if rng.random() < 0.03 else word
            for word in base_words
        )
        for _ in range(count)
    ]


@pytest.mark.parametrize("seed", range(10))
def test_matching_statistics_return_longest_earlier_matches(seed):
    rng = random.Random(seed)
    passages = ["".join(rng.choices("ab", k=40)) for _ in range(4)]
    tokenised = [
        ((i, 0, 0), [letter.encode() for letter in text])
        for i, text in enumerate(passages)
    ]
    automaton = SuffixAutomaton.of(tokenised[::2])
    for i, text in enumerate(passages):
        expected = []
        for end in range(1, len(text) + 1):
            earlier_text = " ".join([*passages[:i:2], "" if i % 2 else text[: end - 1]])
            expected.append(
                max(
                    length
                    for length in range(end + 1)
                    if text[end - length : end] in earlier_text
                )
            )
        assert list(automaton.matching_statistics(*tokenised[i])) == expected


@pytest.mark.parametrize(
    ("size", "sharding"),
    [
        (20, ShardingConfig()),
        (
            20,
            ShardingConfig(
                reference_words=300, streamed_words=500, broadcast_bytes=0, max_copies=3
            ),
        ),
        (7, ShardingConfig(reference_words=300, anchor_words=2, max_copies=50)),
    ],
)
def test_span_removal_matches_brute_force(spark, size, sharding):
    shared_text = random_text("shared", 2500)
    texts = [
        *generate_near_duplicates(90, 120),
        *[random_text(seed, 200, vocabulary=2) for seed in range(10)],
        *["la " * count for count in (19, 20, 21, 3000)],
        "tick tock " * 12,
        f"{random_text(1, 700)} {shared_text}",
        f"{shared_text} {random_text(2, 30)} {shared_text}",
        *[
            " ".join(shared_text.split()[100 : 100 + count])
            for count in (size - 1, size)
        ],
    ]
    actual = (
        remove_repeated_spans(corpus(spark, texts), size, sharding)
        .orderBy("doc_id")
        .collect()
    )
    assert [
        (row.n_words, row.n_removed, split_words(row.text)) for row in actual
    ] == list(brute_force_deduplicate(texts, size))


def test_preserves_edge_case_rows_and_remaining_whitespace(spark, either_size):
    passage = random_text("passage", 25)
    rows = [
        (2, passage),
        (3, f" Title\n\n{passage}\n\tend \n"),
        (None, f"last {passage}"),
        *edge_case_rows(),
    ]
    expected = [
        (2, passage, 0),
        (3, " Title\n\nend \n", 25),
        (None, "last ", 25),
        *((*row, 0) for row in edge_case_rows()),
    ]
    actual = remove_repeated_spans(corpus(spark, rows)).select(
        "doc_id", "text", "n_removed", *CONFLICTING_COLUMN_NAMES
    )
    assert sort_by_id(collect_tuples(actual)) == sort_by_id(
        (*row, *CONFLICTING_COLUMN_NAMES) for row in expected
    )


def test_reference_size_does_not_grow_with_duplicate_count(spark):
    docs = corpus(spark, [f"{random_text('copied', 100)} {i}" for i in range(500)])
    with ScratchSpace(spark) as scratch:
        passages = route_passages(
            add_document_keys(docs, "doc_id", "text"), 20, 8, 16, scratch
        )
        assert collect_tuples(passages.groupBy("reference").agg(F.sum("words"))) == [
            (False, 49_900),
            (True, 100),
        ]


def test_empty_corpus_returns_no_rows(spark):
    assert collect_tuples(remove_repeated_spans(corpus(spark, []))) == []


def test_query_matches_sql_and_brute_force(spark, small_tables):
    actual = queries.deduplicated_substrings(spark, small_tables)
    assert_same_table(
        actual, run_sql(small_tables, queries_sql.DEDUPLICATED_SUBSTRINGS)
    )
    ids, texts = zip(*sorted(table_rows(small_tables, "documents", "doc_id", "text")))
    assert collect_tuples(actual) == [
        (
            doc_id,
            n_words,
            n_removed,
            hashlib.sha256(" ".join(remaining_words).encode()).hexdigest(),
        )
        for doc_id, (n_words, n_removed, remaining_words) in zip(
            ids, brute_force_deduplicate(texts, 20)
        )
    ]
