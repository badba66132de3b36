import random

import pytest
import xxhash
from pyspark.sql.functions import col

from questframe.llm.paragraph_sketch import compare_versions, diff_fingerprints
from tests.helpers import create_df_from_columns, get_physical_plan, collect_tuples
from tests.llm.corpora import corpus, edge_case_rows, random_text


def split_into_chunks(line):
    while line:
        lookahead = line[200:401]
        sentence_ends = [
            pos + 1 for pos, character in enumerate(lookahead) if character in ".!?"
        ]
        length = 200 + (
            sentence_ends[0]
            if sentence_ends
            else len(lookahead[:200].partition(" ")[0])
        )
        yield line[:length]
        line = line[length:]


def digests(text):
    lines = (text or "").replace("\r", "\n").split("\n")
    paragraphs = {chunk for line in lines for chunk in split_into_chunks(line)}
    return {
        (xxhash.xxh64_intdigest(paragraph.encode(), 42) >> 2) + 1
        for paragraph in paragraphs
    }


def make_paragraphs(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def test_sketch_decoding_recovers_exact_paragraph_diff(spark):
    rng = random.Random(0)
    pairs = [
        (make_paragraphs(range(5000)), make_paragraphs(range(2, 5001))),
        (make_paragraphs(range(3000)), make_paragraphs(range(2000, 4000))),
        (make_paragraphs(range(3)), make_paragraphs(range(1, 20_000))),
        (random_text(1, 500), random_text(1, 400) + "é😀" * 200),
        ("a\r\n\r\nb\na", "b\na"),
        (None, ""),
        ("a", None),
        *[
            [make_paragraphs(rng.sample(range(60), rng.randrange(40))) for _ in "ab"]
            for _ in range(150)
        ],
    ]
    old_texts, new_texts = zip(*pairs, strict=True)
    diff_df = compare_versions(
        create_df_from_columns(spark, text=old_texts, other=new_texts),
        {"change": "other"},
    )
    rows = diff_df.collect()
    for row in rows:
        old_digests = digests(row.text)
        new_digests = digests(row.other)
        assert (row.change.removed, row.change.added) == (
            sorted(old_digests - new_digests),
            sorted(new_digests - old_digests),
        )
        assert row.change.likeness == pytest.approx(
            len(old_digests & new_digests) / len(old_digests | new_digests)
            if old_digests | new_digests
            else 1
        )
        assert (row.fingerprint == row.change.fingerprint) == (
            old_digests == new_digests
        )
    assert [row.change.cells for row in rows[:2]] == [24, 6144]
    assert "Python" not in get_physical_plan(diff_df)


def test_small_diff_is_recoverable_from_stored_fingerprints(spark):
    texts = [
        make_paragraphs(range(1000)),
        make_paragraphs(range(1, 1000)),
        make_paragraphs(range(500)),
    ]
    fingerprints = [
        row.fingerprint
        for row in compare_versions(
            create_df_from_columns(spark, text=texts), {}
        ).collect()
    ]
    fingerprints_df = create_df_from_columns(
        spark, ours=fingerprints[:1] * 2, theirs=fingerprints[1:]
    )
    small_diff, large_diff = (
        row[0]
        for row in fingerprints_df.select(
            diff_fingerprints(col("ours"), col("theirs"))
        ).collect()
    )
    assert (small_diff.complete, small_diff.found) == (
        True,
        list(digests("paragraph 0")),
    )
    assert not large_diff.complete


def test_insertion_changes_only_one_chunk_of_long_line(spark):
    line = " ".join(
        f"This is sentence {number} of a line that goes on for long."
        for number in range(70)
    )
    diff_df = compare_versions(
        create_df_from_columns(spark, text=[line], other=[f"x{line}"]),
        {"change": "other"},
    )
    change = diff_df.first().change
    assert len(digests(line)) > 12
    assert (len(change.removed), len(change.added)) == (1, 1)


def test_edge_case_rows_have_self_similarity_of_one(spark):
    docs_df = corpus(spark, edge_case_rows())
    diff_df = compare_versions(docs_df, {"same": "text"})
    assert diff_df.columns == [*docs_df.columns, "same"]
    assert collect_tuples(diff_df.select("same.likeness", "found")) == [
        (1.0, "found")
    ] * len(edge_case_rows())
    assert collect_tuples(compare_versions(corpus(spark, []), {"same": "text"})) == []
