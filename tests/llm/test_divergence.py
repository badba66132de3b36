import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from questframe.llm import queries, queries_sql
from questframe.llm.divergence import TilingConfig, audit_sources
from questframe.operators.reshaping import create_literal_table
from tests.helpers import assert_same_table, run_sql, collect_tuples
from tests.llm.corpora import lower_ascii, edge_case_rows, random_text


def table(spark, rows):
    df = create_literal_table(
        spark, rows, "lang string, source string, text string"
    ).repartition(3)
    return df.withColumns(
        dict.fromkeys(["term", "count", "p", "item", "band"], lit("extra"))
    )


def reference_divergence(rows, min_documents):
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_frequencies = defaultdict(Counter)
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower_ascii(text))
        term_counts[lang or ""][source or ""].update(terms)
        doc_frequencies[lang or ""].update(set(terms))

    def smoothed_distribution(counts, vocabulary):
        total = sum(counts[term] for term in vocabulary) + 2 * len(vocabulary)
        return {term: 1 + 10**9 * (counts[term] + 2) // total for term in vocabulary}

    def rank_by_score(lang, source, scores):
        ordered = sorted(scores.items(), key=lambda entry: (-entry[1], entry[0]))
        return [(lang, source, *entry, rank) for rank, entry in enumerate(ordered, 1)]

    pairs, overused = [], []
    for lang, sources in term_counts.items():
        vocabulary = [
            term
            for term, doc_count in doc_frequencies[lang].items()
            if doc_count >= min_documents
        ]
        baseline = smoothed_distribution(sum(sources.values(), Counter()), vocabulary)
        vectors = {
            source: smoothed_distribution(counts, vocabulary)
            for source, counts in sources.items()
        }
        for source, p in vectors.items():
            contributions = {
                peer: {t: (p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in vocabulary}
                for peer, q in vectors.items()
            }
            pairs += rank_by_score(
                lang,
                source,
                {
                    peer: sum(contributions[peer].values())
                    for peer in vectors
                    if peer != source
                },
            )
            above_baseline = [
                term
                for term in vocabulary
                if sources[source][term] and p[term] > baseline[term]
            ]
            overused += rank_by_score(
                lang,
                source,
                {
                    t: (p[t] - baseline[t]) ** 2 // (p[t] + baseline[t])
                    for t in above_baseline
                },
            )[:10]
    return sorted(pairs), sorted(overused)


def test_audit_matches_dense_reference(spark, either_size, request):
    rng = random.Random(4)
    sources = ["hot"] * 5 + [None, "", "É", "😀", "￮", "b", "B"]
    rows = [
        (
            rng.choice(["en", None]),
            rng.choice(sources),
            random_text(n, n % 40, 60 + n).title(),
        )
        for n in range(300)
    ]
    rows += [("en", "odd", text) for _, text in edge_case_rows()] * 3
    rows += [
        ("en", "silent", None),
        ("en", "mute", "1 2 3"),
        ("rare", "a", "one"),
        ("rare", "b", "two"),
    ]
    rows += [("lonely", "a", "the same words")] * 4
    tiling = (
        TilingConfig(band_sources=3, postings=150)
        if "large" in request.node.name
        else TilingConfig()
    )
    audit = audit_sources(table(spark, rows), min_documents=3, tiling=tiling)
    assert (
        collect_tuples(audit.pairs),
        collect_tuples(audit.terms),
    ) == reference_divergence(rows, 3)


@pytest.mark.parametrize("rows", [[], [(None, None, None)]])
def test_audit_is_empty_with_fewer_than_two_sources(spark, rows):
    assert [collect_tuples(df) for df in audit_sources(table(spark, rows))] == [[], []]


def test_query_matches_reference_sql(spark, small_tables):
    expected = run_sql(small_tables, queries_sql.SOURCE_DIVERGENCE)
    assert_same_table(queries.source_divergence(spark, small_tables), expected)
