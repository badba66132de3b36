import random
import re

import numpy as np
import pytest

from questframe.llm import queries
from questframe.llm.decontamination import SeedFamily, drop_contaminated, find_overlaps
from questframe.operators.reshaping import create_literal_table
from questframe.scratch import ScratchSpace
from tests.helpers import collect_tuples
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    corpus,
    sort_by_id,
    edge_case_rows,
    random_text,
    table_rows,
)


def benchmark(spark, items):
    return create_literal_table(spark, items, "item_id bigint, text string")


def tokens(text):
    return re.findall(r"[^\W_]+", text.lower())


def brute_force_covered_tokens(text, item):
    doc_windows, item_windows = (
        np.lib.stride_tricks.sliding_window_view(np.array(tokens(s)), 13)
        for s in (text, item)
    )
    starts = np.flatnonzero(
        ((doc_windows[:, None] != item_windows[None]).sum(axis=2) <= 3).any(axis=1)
    )
    return {position for start in starts for position in range(start, start + 13)}


def test_overlaps_match_brute_force(spark, either_size):
    rng = random.Random(3)
    items = [(i, random_text(i, 15 + 6 * i, vocabulary=30)) for i in range(5)]
    texts = []
    for i in range(120):
        leaked_words = [
            "other" if rng.random() < 0.33 else word
            for word in rng.choice(items)[1].split()
        ]
        texts.append(
            f"{random_text(-i - 1, i % 4, vocabulary=30)} {' '.join(leaked_words)} {random_text(i, i % 3)}"
        )
    actual = {
        (doc_id, span["item_id"], position)
        for doc_id, spans in collect_tuples(
            find_overlaps(corpus(spark, texts), benchmark(spark, items))
        )
        for span in spans
        for position in range(span["start"], span["end"])
    }
    assert actual == {
        (doc_id, item_id, position)
        for doc_id, text in enumerate(texts)
        for item_id, item in items
        for position in brute_force_covered_tokens(text, item)
    }
    assert 30 < len({doc_id for doc_id, *_ in actual}) < 110


def test_handles_edge_case_rows_and_short_items(spark):
    long_item = random_text("item", 20)
    short_item = "Über what lake does the old ferry go"
    items = benchmark(
        spark,
        [
            (1, long_item),
            (1, long_item),
            (None, short_item),
            (3, "that pond"),
            (4, None),
            (5, ""),
        ],
    )
    contaminated = [
        (1, f"so: {long_item.upper().replace(' ', ',  ')}"),
        (2, f"“{short_item.lower()}”?"),
        (None, long_item),
    ]
    contaminated += [(3, short_item.replace("old", "new")), (4, "by that pond")]
    clean = [
        (5, short_item.replace("the old", "a new")),
        (6, "that lake"),
        *edge_case_rows(),
    ]
    docs = corpus(spark, [*contaminated, *clean])

    actual = collect_tuples(find_overlaps(docs, items))
    spans = [
        (doc_id, *span.values())
        for doc_id, doc_spans in sort_by_id(actual)
        for span in doc_spans
    ]
    assert len(actual) == len(contaminated) + len(clean)
    assert spans == [
        (1, 1, 1, 21),
        (2, None, 0, 8),
        (3, None, 0, 8),
        (4, 3, 1, 3),
        (None, 1, 0, 20),
    ]
    assert sort_by_id(collect_tuples(drop_contaminated(docs, items))) == sort_by_id(
        (*row, *CONFLICTING_COLUMN_NAMES) for row in clean
    )


def brute_force_first_items(text, items):
    """Return ``(item_id, position)`` for every token in a matching window, using the window's lowest matching item id."""
    doc_tokens, min_item_ids = tokens(text), {}
    for item_id, item in sorted(items, reverse=True):
        length = min(len(item_tokens := tokens(item)), 13)
        for start, doc_window in enumerate(
            zip(*[doc_tokens[offset:] for offset in range(length)])
        ):
            item_windows = zip(*[item_tokens[offset:] for offset in range(length)])
            if any(
                sum(a != b for a, b in zip(doc_window, item_window)) <= 3 * length // 13
                for item_window in item_windows
            ):
                min_item_ids[start, length] = item_id
    return {
        (item_id, start + offset)
        for (start, length), item_id in min_item_ids.items()
        for offset in range(length)
    }


def assert_matches_brute_force(spark, texts, items):
    for doc_id, spans in collect_tuples(
        find_overlaps(corpus(spark, texts), benchmark(spark, items))
    ):
        actual = {
            (span["item_id"], position)
            for span in spans
            for position in range(span["start"], span["end"])
        }
        assert actual == brute_force_first_items(texts[doc_id], items)


def test_substitution_tolerance_scales_with_short_item_length(spark):
    rng = random.Random(1)
    items = [(length, random_text(length, length)) for length in range(1, 15)]
    leaks = [
        " ".join("other" if rng.random() < 0.2 else word for word in item.split())
        for _, item in items * 8
    ]
    assert_matches_brute_force(spark, [f"before {leak} after" for leak in leaks], items)


def test_shared_prompt_hits_scale_linearly_with_document_count(spark, monkeypatch):
    prompt = random_text("prompt", 16).split()
    row_counts = {}
    original_store = ScratchSpace.store

    def counting_store(scratch, df, purpose):
        row_counts[purpose] = (
            stored_df := original_store(scratch, df, purpose)
        ).count()
        return stored_df

    monkeypatch.setattr(ScratchSpace, "store", counting_store)
    items = [
        (i, f"{' '.join(prompt)} {random_text(i, 8, vocabulary=12)}") for i in range(60)
    ]
    items += [
        (100 + i, f"{' '.join(prompt[:7])} {random_text(i, 3, vocabulary=12)}")
        for i in range(30)
    ]
    texts = [
        f"{' '.join(prompt[i % 10 :])} {random_text(-i, 9, vocabulary=12)}"
        for i in range(80)
    ]
    assert_matches_brute_force(spark, texts, items)
    assert row_counts["crowded_seeds"] > 0
    assert row_counts["seed_hits"] + row_counts["crowded_windows"] < 250 * len(texts)


def test_handles_empty_corpus_or_benchmark(spark):
    assert collect_tuples(
        find_overlaps(corpus(spark, [None]), benchmark(spark, []))
    ) == [(0, [])]
    assert (
        collect_tuples(
            find_overlaps(
                corpus(spark, []), benchmark(spark, [(1, random_text(1, 20))])
            )
        )
        == []
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="No mask"):
        SeedFamily(masks=("111111", "11100111"))


def test_query_flags_contaminated_documents(spark, small_tables):
    def extract_ngrams(text):
        words = tokens(text)
        return set(zip(*[words[offset:] for offset in range(13)]))

    benchmark_ngrams = set().union(
        *[
            extract_ngrams(text)
            for (text,) in table_rows(small_tables, "benchmark", "text")
        ]
    )
    documents = table_rows(small_tables, "documents", "doc_id", "text")
    expected = sorted(
        (doc_id, not benchmark_ngrams.isdisjoint(extract_ngrams(text)))
        for doc_id, text in documents
    )
    assert (
        collect_tuples(queries.benchmark_overlaps(spark, small_tables).drop("overlaps"))
        == expected
    )
