import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, length, levenshtein, when

from questframe.llm import queries
from questframe.llm.edit_distance import bounded_edit_distance
from questframe.llm.edit_join import (
    find_earliest_neighbours,
    build_segment_join_sides,
    add_probe_buckets,
)
from questframe.llm.line_dedup import drop_repeated_lines
from questframe.scratch import ScratchSpace
from tests.helpers import create_df_from_columns, get_physical_plan, collect_tuples
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    corpus,
    sort_by_id,
    edge_case_rows,
    random_text,
    table_rows,
)


def mutate(rng, text, num_edits, alphabet):
    for _ in range(num_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos]
            + rng.choice(["", rng.choice(alphabet)])
            + text[pos + rng.randrange(2) :]
        )
    return text


@pytest.mark.parametrize("max_edits", [0, 1, 2, 5])
def test_bounded_edit_distance_matches_levenshtein(spark, max_edits):
    rng = random.Random(max_edits)
    alphabet = "abé😀"
    texts = [
        "".join(rng.choices(alphabet, k=rng.choice([0, 1, 3, 8, 150])))
        for _ in range(3000)
    ]
    pairs_df = create_df_from_columns(
        spark,
        a=texts,
        b=[mutate(rng, text, rng.randrange(9), alphabet) for text in texts],
    )
    full_distance = levenshtein("a", "b")
    bounded_distance = bounded_edit_distance(col("a"), col("b"), max_edits)
    assert (
        collect_tuples(
            pairs_df.filter(
                ~bounded_distance.eqNullSafe(
                    when(full_distance <= max_edits, full_distance)
                )
            )
        )
        == []
    )


@pytest.mark.parametrize(
    ("max_edits", "bucket_size"), [(1, 8), (2, 1000), (2, 8), (3, 40)]
)
def test_earliest_neighbours_match_brute_force_join(spark, max_edits, bucket_size):
    rng = random.Random(bucket_size)
    base_texts = [
        "abababababababababab",
        "posted by someone at noon",
        "aaaaaaaaaaaabbbbaaaaaaaa",
    ]
    texts = list(
        {
            mutate(rng, rng.choice(base_texts), rng.randint(2, 7), "abo "): None
            for _ in range(500)
        }
    )
    indices = list(range(len(texts)))
    lines_df = create_df_from_columns(
        spark, line_id=indices[::-1], place=indices, line=texts, copies=[1] * len(texts)
    )
    earlier_df = lines_df.select(
        col("place").alias("original"), col("line").alias("other")
    )
    join_condition = (col("original") < col("place")) & (
        levenshtein("line", "other") <= max_edits
    )
    expected = collect_tuples(
        lines_df.join(earlier_df, join_condition)
        .groupBy("place")
        .agg(F.min("original"))
    )
    with ScratchSpace(spark) as scratch:
        neighbours_df = find_earliest_neighbours(
            add_probe_buckets(lines_df, max_edits), max_edits, bucket_size, scratch
        )
        assert collect_tuples(neighbours_df) == expected
    assert 50 < len(expected) < len(texts) - 10


def test_removes_later_duplicate_and_near_duplicate_lines(spark, either_size):
    notice = "All rights reserved by the guild, 2019"
    body = random_text(1, 30)
    rows = [
        (5, f"{notice}\n\nYes.\n{body}\n{body}"),
        (7, f"  {notice}\r\nYet.\nYes.\n{notice[:-2]}20\n{notice[:-4]}1875"),
        (8, f"{body[:40]}{body[41:]}x"),
        (None, f"{notice[1:]}\nnew"),
        (-1, notice[:-1]),
    ]
    deduplicated_df = drop_repeated_lines(corpus(spark, [*rows, *edge_case_rows()]))
    expected = [
        (5, f"\nYes.\n{body}"),
        (7, f"Yet.\n{notice[:-4]}1875"),
        (8, ""),
        (None, "new"),
        rows[4],
        *edge_case_rows(),
    ]
    assert sort_by_id(
        row[:-2] for row in collect_tuples(deduplicated_df)
    ) == sort_by_id((*row, *CONFLICTING_COLUMN_NAMES) for row in expected)
    assert [row[-2:] for row in sort_by_id(collect_tuples(deduplicated_df))[:5]] == [
        (1, 0),
        (4, 2),
        (5, 3),
        (1, 1),
        (0, 0),
    ]
    assert "Python" not in get_physical_plan(deduplicated_df)


def test_empty_corpus_returns_no_rows(spark):
    assert collect_tuples(drop_repeated_lines(corpus(spark, []))) == []


def test_query_matches_all_pairs_comparison(spark, tiny_tables):
    documents = sorted(table_rows(tiny_tables, "documents", "doc_id", "text"))
    lines = [(doc_id, line) for doc_id, text in documents for line in text.split("\n")]
    lines_df = create_df_from_columns(
        spark,
        place=list(range(len(lines))),
        line=[line.strip(" \t\v\f\r") for _, line in lines],
    )
    is_long = least(length("line"), length("other")) >= 20
    is_duplicate = when(is_long, levenshtein("line", "other", 2) >= 0).otherwise(
        col("line") == col("other")
    )
    pairs_df = lines_df.filter("line != ''").join(
        lines_df.toDF("earlier", "other"),
        (col("earlier") < col("place")) & is_duplicate,
    )
    duplicate_positions = {
        position for (position,) in collect_tuples(pairs_df.select("place"))
    }
    expected_lines = {doc_id: [] for doc_id, _ in documents}
    for position, (doc_id, line) in enumerate(lines):
        expected_lines[doc_id] += [line] * (position not in duplicate_positions)
    actual = queries.deduplicated_lines(spark, tiny_tables).collect()
    assert {row.doc_id: row.text for row in actual} == {
        doc_id: "\n".join(doc_lines) for doc_id, doc_lines in expected_lines.items()
    }
    assert sum(row.n_removed for row in actual) == len(duplicate_positions) > 0


@pytest.mark.parametrize("copies", [500, 8000])
def test_subgroup_row_count_is_linear_in_number_of_similar_lines(
    spark, monkeypatch, copies
):
    rng = random.Random(copies)
    words = random_text("line", 80).split()
    row_counts = []
    positions = rng.choices(range(len(words)), k=copies)
    texts = [
        " ".join([*words[:pos], f"{rng.getrandbits(48):012x}", *words[pos + 1 :]])
        for pos in positions
    ]
    original_store = ScratchSpace.store

    def store_and_count(scratch, df, purpose):
        stored_df = original_store(scratch, df, purpose)
        row_counts.append(stored_df.count() if purpose == "subgroups" else 0)
        return stored_df

    monkeypatch.setattr(ScratchSpace, "store", store_and_count)
    deduplicated_df = drop_repeated_lines(corpus(spark, [*texts, f"x{texts[7]}x"]))
    assert collect_tuples(deduplicated_df.filter("n_removed > 0").select("doc_id")) == [
        (copies,)
    ]
    assert copies < sum(row_counts) < 20 * copies


def test_templated_lines_do_not_skew_join_buckets(spark, as_if_large):
    line_expr = "concat(repeat('the same opening ', 3), md5(string(id))) AS line"
    lines_df = add_probe_buckets(
        spark.range(3000).selectExpr("id AS line_id", line_expr), max_edits=2
    )
    with ScratchSpace(spark) as scratch:
        probes_df, entries_df = build_segment_join_sides(lines_df, 2, 8, scratch)
        hot_bucket_probes_df = probes_df.join(
            entries_df.filter("other_id IS NULL"), "bucket"
        )
        assert hot_bucket_probes_df.select("line_id").distinct().count() == 3000
        assert probes_df.groupBy("bucket").count().agg(F.max("count")).first()[0] < 100


def test_ignores_whitespace_around_short_lines(spark):
    texts = ["menu", " \tmenu", "menu\r", "\x0cmenu \x0b", "\t\r\nmenus "]
    result_df = drop_repeated_lines(corpus(spark, texts)).select(
        "doc_id", "n_lines", "n_removed"
    )
    assert collect_tuples(result_df) == [
        (0, 1, 0),
        (1, 1, 1),
        (2, 1, 1),
        (3, 1, 1),
        (4, 1, 0),
    ]
