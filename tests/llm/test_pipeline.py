import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from questframe.llm.queries import get_tokenizer_path
from questframe.operators.reshaping import create_literal_table
from tests.helpers import collect_tuples
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    corpus,
    edge_case_rows,
    random_text,
)

LEAKED_TEXT = random_text("leak", 30)


def make_low_quality_text(seed):
    return random_text(seed, 60).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    label_rows = [(doc_id, doc_id % 2) for doc_id in range(20)]
    create_literal_table(spark, label_rows, "doc_id bigint, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_literal_table(
        spark, [(1, LEAKED_TEXT)], "item_id bigint, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def documents(spark, rows):
    return corpus(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars", "string(null) AS lang"
    )


def test_pipeline_applies_every_stage(spark, tables):
    labelled_rows = [
        (
            doc_id,
            random_text(doc_id, 60) if doc_id % 2 else make_low_quality_text(doc_id),
        )
        for doc_id in range(20)
    ]
    original_text = random_text("original", 3000)
    injected_rows = [
        (30, make_low_quality_text(30)),
        (31, f"{random_text(31, 40)}\n{random_text(1, 60)}x"),
        (32, random_text(3, 60)),
        (33, original_text),
        (34, f"{original_text} appendix"),
        (35, f"{random_text(35, 40)} {LEAKED_TEXT}"),
    ]
    documents(spark, [*labelled_rows, *injected_rows]).write.parquet(
        f"{tables}/documents.parquet"
    )

    token_ids_by_doc = {}
    for piece in (
        corpus_pipeline.run(spark, tables).orderBy("sequence_id", "offset").collect()
    ):
        token_ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    texts = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert texts == {
        **dict(labelled_rows[1::2]),
        31: random_text(31, 40),
        33: original_text,
    }


@pytest.mark.parametrize(("number", "kept"), [(0, 10), (1, 7), (2, 7), (3, 10)])
def test_filter_stage_preserves_schema_and_handles_edge_case_and_empty_input(
    spark, tables, number, kept
):
    docs_df, (_, stage) = (
        documents(spark, edge_case_rows()),
        corpus_pipeline.STAGES[number],
    )
    filtered_df = stage(spark, docs_df, tables)
    assert filtered_df.dtypes == docs_df.dtypes
    assert (
        collect_tuples(filtered_df.select(*CONFLICTING_COLUMN_NAMES))
        == [tuple(CONFLICTING_COLUMN_NAMES)] * kept
    )
    assert collect_tuples(stage(spark, documents(spark, []), tables)) == []


def test_pack_stage_handles_edge_case_and_empty_input(spark, tables):
    assert (
        corpus_pipeline.pack(spark, documents(spark, edge_case_rows()), tables)
        .filter("start = 0")
        .count()
        == 10
    )
    assert (
        collect_tuples(corpus_pipeline.pack(spark, documents(spark, []), tables)) == []
    )
