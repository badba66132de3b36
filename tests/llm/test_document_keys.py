"""Different texts with the same id or a null id are distinct documents, even when their 32-bit hashes collide."""

import pytest

import corpus_pipeline
from questframe.llm.decontamination import find_overlaps
from questframe.llm.line_dedup import drop_repeated_lines
from questframe.llm.lm_scoring import score_documents
from questframe.llm.substring_dedup import remove_repeated_spans
from questframe.operators.reshaping import create_literal_table
from tests.helpers import collect_tuples
from tests.llm.corpora import find_hash_collision, corpus
from tests.llm.test_lm_scoring import assert_matches_reference


@pytest.fixture(scope="module")
def texts(spark):
    return find_hash_collision(spark)


@pytest.fixture(params=[None, 7], ids=["no_id", "one_id"])
def rows(request, texts):
    """Return the long text with a unique id, followed by both colliding texts with a shared (possibly null) id."""
    return [(1, texts[1]), *[(request.param, text) for text in texts]]


def test_line_dedup_only_affects_duplicate_text(spark, rows, texts):
    result_df = drop_repeated_lines(corpus(spark, rows)).select("text", "n_removed")
    assert collect_tuples(result_df) == sorted([("", 1), (texts[0], 0), (texts[1], 0)])


def test_substring_dedup_only_affects_duplicate_text(spark, rows, texts):
    result_df = remove_repeated_spans(corpus(spark, rows)).select("text", "n_removed")
    assert collect_tuples(result_df) == sorted([("", 45), (texts[0], 0), (texts[1], 0)])


def test_colliding_texts_are_scored_separately(spark, rows):
    docs = corpus(spark, rows)
    assert_matches_reference(
        score_documents(docs, docs, broadcast_bytes=0).collect(), rows, rows
    )


def test_decontamination_only_affects_benchmark_text(spark, rows, texts, tmp_path):
    items = create_literal_table(spark, [(1, texts[1])], "item_id bigint, text string")
    assert collect_tuples(
        find_overlaps(corpus(spark, rows), items).selectExpr("size(overlaps)")
    ) == [(0,), (1,), (1,)]
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    clean_df = corpus_pipeline.decontaminate(spark, corpus(spark, rows), str(tmp_path))
    assert collect_tuples(clean_df.select("doc_id", "text")) == [rows[1]]


def test_near_dedup_only_drops_duplicate_text(spark, rows):
    deduplicated_df = corpus_pipeline.deduplicate_documents(
        spark, corpus(spark, rows), ""
    )
    assert set(collect_tuples(deduplicated_df.select("doc_id", "text"))) == set(
        rows[:2]
    )
