import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from questframe.llm import queries
from questframe.llm.mixing import mix_sources, word_count
from questframe.operators.reshaping import create_literal_table
from tests.helpers import NAN, create_df_from_columns, get_physical_plan, collect_tuples
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    corpus,
    edge_case_rows,
    table_rows,
    split_words,
)


def create_weights_df(spark, weights):
    return create_literal_table(spark, weights, "source string, weight double")


def reference_targets(sizes, weights, budget, max_rate):
    targets, remaining_sources = {}, set(sizes)
    while remaining_sources:
        budget_per_weight = (budget - sum(targets.values())) / sum(
            weights[source] for source in remaining_sources
        )
        capped_sources = {
            source
            for source in remaining_sources
            if budget_per_weight * weights[source] > max_rate * sizes[source]
        }
        if not capped_sources:
            return targets | {
                source: budget_per_weight * weights[source]
                for source in remaining_sources
            }
        targets |= {source: max_rate * sizes[source] for source in capped_sources}
        remaining_sources -= capped_sources
    return targets


def test_redistributes_excess_budget_and_samples_close_to_targets(spark, either_size):
    rng = random.Random(1)
    source_names = [None, *(f"source {i}" for i in range(11))]
    sources = rng.choices(source_names, [2**i for i in range(12)], k=30_000)
    lengths = [rng.randrange(200) for _ in sources]
    docs_df = create_df_from_columns(
        spark, doc_id=list(range(len(sources))), source=sources, length=lengths
    )
    weights = {name: rng.uniform(1, 3) for name in source_names}
    mixed_df = mix_sources(
        docs_df,
        create_weights_df(spark, weights.items()),
        col("length"),
        share=0.8,
        max_rate=2.5,
    )

    sizes = Counter()
    for source, length in zip(sources, lengths):
        sizes[source] += length
    expected = reference_targets(sizes, weights, 0.8 * sizes.total(), 2.5)
    source_stats = (
        mixed_df.groupBy("source", "target", "rate")
        .agg(F.sum("length"), F.min("copies"), F.max("copy"))
        .collect()
    )
    assert {row.source: row.target for row in source_stats} == pytest.approx(expected)
    assert 2 < sum(row.rate == 2.5 for row in source_stats) < 10
    for source, target, rate, sampled_size, min_copies, max_copies in source_stats:
        max_stddev = (
            sum(
                length**2 / 4
                for doc_source, length in zip(sources, lengths)
                if doc_source == source
            )
            ** 0.5
        )
        assert abs(sampled_size - target) < 4 * max_stddev
        assert rate - 1 < min_copies <= max_copies < rate + 1
    assert "Python" not in get_physical_plan(mixed_df)


def test_sampling_depends_on_seed_but_not_on_partitioning(spark):
    docs_df = spark.range(2000).selectExpr("id AS doc_id", "'only' AS source")
    weights_df = create_weights_df(spark, [("only", 1.0)])

    def sample_ids(df, **options):
        return set(
            collect_tuples(
                mix_sources(df, weights_df, lit(1), **options).select("doc_id")
            )
        )

    half_sample = sample_ids(docs_df, share=0.5)
    assert (
        sample_ids(docs_df.repartition(7), share=0.25)
        < half_sample
        != sample_ids(docs_df, share=0.5, seed=1)
    )


def test_handles_edge_case_rows_and_weights(spark):
    rows = [
        *edge_case_rows(),
        (1, "unlisted"),
        (2, "not a number"),
        (3, "negative"),
        (4, ""),
    ]
    source = when(col("doc_id") < 10, col("text"))
    docs_df = corpus(spark, rows).withColumns(
        {"source": source, "rate": lit("old"), "size": lit("own")}
    )
    weights_df = create_weights_df(
        spark,
        [
            (None, 1.0),
            (None, 1.0),
            ("not a number", NAN),
            ("negative", -1.0),
            ("", 5.0),
        ],
    )
    mixed_df = mix_sources(
        docs_df, weights_df, word_count(col("text")), share=9, keep_unused=True
    )
    total_words = sum(len(split_words(text)) for _, text in edge_case_rows())
    expected = [
        (*row, total_words, 3.0, copy) for row in edge_case_rows() for copy in (1, 2, 3)
    ]
    expected += [(*row, len(split_words(row[1])), 0.0, 0) for row in rows[-4:]]
    assert Counter(
        collect_tuples(mixed_df.select("doc_id", "text", "source_size", "rate", "copy"))
    ) == Counter(expected)
    assert set(collect_tuples(mixed_df.select("size", *CONFLICTING_COLUMN_NAMES))) == {
        ("own", *CONFLICTING_COLUMN_NAMES)
    }
    assert collect_tuples(mix_sources(docs_df.limit(0), weights_df, lit(1))) == []


def test_query_assigns_source_weights_round_robin(spark, small_tables):
    documents = table_rows(small_tables, "documents", "doc_id", "source", "text")
    sizes = Counter()
    for _, source, text in documents:
        sizes[source] += len(split_words(text))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted(sizes))}
    targets = reference_targets(sizes, weights, sizes.total(), 3)
    actual = collect_tuples(queries.mixed_sources(spark, small_tables))
    assert [row[:4] for row in actual] == [
        (doc_id, len(split_words(text)), sizes[source], pytest.approx(targets[source]))
        for doc_id, source, text in sorted(documents)
    ]
    assert all(
        sampled_size - size * (target // source_size) in (0, size)
        for _, size, source_size, target, sampled_size in actual
    )
    assert sum(row[4] for row in actual) == pytest.approx(sizes.total(), rel=0.1)
