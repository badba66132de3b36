import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from questframe.llm import context_mixing, queries
from questframe.llm.context_mixing import ContextMixingModel, Mixer, extract_grams
from questframe.llm.lm_scoring import score_documents
from tests.helpers import collect_tuples
from tests.llm.corpora import (
    corpus,
    sort_by_id,
    lower_ascii,
    edge_case_rows,
    random_text,
    table_rows,
    split_words,
)


def tokens(text):
    return [*split_words(lower_ascii(text)), None]


def reference_scores(rows, training_rows):
    counts = Counter(token for _, text in training_rows for token in tokens(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokens(text)]
        score = sum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        yield doc_id, len(token_counts), sum(
            count > 0 for count in token_counts
        ), counts.total(), score


def assert_matches_reference(scores, rows, training_rows):
    actual = sort_by_id(
        (row.doc_id, row.n_tokens, row.n_known, row.train_tokens, row.base_score)
        for row in scores
    )
    assert actual == [
        (*row[:-1], pytest.approx(row[-1], rel=1e-10))
        for row in sort_by_id(reference_scores(rows, training_rows))
    ]


@pytest.fixture(scope="module")
def model(spark):
    training_df = corpus(
        spark, [random_text(seed, 400, vocabulary=300) for seed in range(100)]
    )
    return ContextMixingModel.fit(training_df, grams_per_shard=20_000)


def bits_per_byte(mixer, *texts):
    return [
        row["bits"] / row["bytes"]
        for row in mixer.code_lengths(pa.array(texts)).to_pylist()
    ]


def test_byte_ngrams_do_not_cross_document_boundaries():
    grams, offsets = extract_grams(pa.array(["Ab\n c", "", "d"]))
    decoded = [int(gram).to_bytes(6).lstrip(b"\n") for gram in grams]
    assert decoded == [
        b"a",
        b"ab",
        b"ab ",
        b"ab c",
        b"ab c ",
        b"ab c \n",
        b"",
        b"d",
        b"d ",
        b"d \n",
    ]
    assert offsets.tolist() == [0, 6, 7, 10]


@pytest.mark.parametrize("history", [b" dabe", b"zzzzz"])
def test_next_byte_probabilities_sum_to_one(model, history):
    prediction = Mixer(model.counters, model.parameters).predict(
        (int.from_bytes(history) << 8) + np.arange(256)
    )
    assert (1 / (1 + np.exp(prediction.logit * (1 - 2 * prediction.bits)))).prod(
        axis=1
    ).sum() == pytest.approx(1, abs=1e-5)


def test_trained_mixer_approaches_source_entropy(model):
    text = random_text("unseen", 2000, vocabulary=300)
    entropy = 2000 * (math.log2(300) + 0.469) / len(text)
    (trained_bpb,) = bits_per_byte(Mixer(model.counters, model.parameters), text)
    (untrained_bpb,) = bits_per_byte(Mixer(model.counters, Mixer.untrained()), text)
    assert 0.98 * entropy < trained_bpb < min(untrained_bpb, 1.08 * entropy)


def reference_bit_cost(model, text):
    """Return the code length of a text in bits, computing each counter lookup, mix, refinement and weight update explicitly."""
    data = (
        b"\n" * 5
        + b"".join(word.encode() + b" " for word in split_words(lower_ascii(text)))
        + b"\n"
    )
    gated_weights = model.parameters[:1080].reshape(5, 216)
    offsets = model.parameters[1080:].reshape(256, 17)
    doc_weights = np.eye(6)[0]
    pending_update = np.zeros(6)
    total_bits = 0.0
    for pos in range(5, len(data)):
        if (pos - 5) % 256 == 0:
            doc_weights = doc_weights + pending_update
            pending_update = np.zeros(6)
        node, history, num_slots = (
            1,
            int.from_bytes(data[pos - 5 : pos]),
            len(model.counters),
        )
        for bit in map(int, f"{data[pos]:08b}"):
            base_slots = [
                context_mixing._context_slot(history, order, num_slots)
                for order in range(1, 6)
            ]
            zeros, ones = np.rint(
                2
                ** (
                    np.array(
                        divmod(
                            model.counters[np.add(base_slots, node) % num_slots], 256
                        )
                    )
                    / 5
                )
                - 1
            )
            inputs = np.log((ones + 0.15) / (zeros + 0.15)).clip(-7.9, 7.9)
            gate = sum(
                (zeros + ones >= threshold).sum() * 6**i
                for i, threshold in enumerate((1, 4, 32))
            )
            mixed_logit = (gated_weights[:, gate] @ inputs).clip(-7.9, 7.9)
            refined_logit = (
                mixed_logit + np.interp(mixed_logit, range(-8, 9), offsets[node])
            ).clip(-7.9, 7.9)
            features = np.rint(16 * np.append(refined_logit, inputs)) / 16
            prob_one = 1 / (1 + math.exp(-(doc_weights @ features).clip(-10, 10)))
            total_bits -= math.log2(prob_one if bit else 1 - prob_one)
            pending_update = pending_update + 1e-4 * (bit - prob_one) * features
            node = 2 * node + bit
    return total_bits


def test_code_lengths_match_bit_by_bit_reference(model):
    texts = [
        "",
        random_text("known", 150, vocabulary=300),
        f"Ünknown  {random_text('other', 90)}",
    ]
    actual = (
        Mixer(model.counters, model.parameters)
        .code_lengths(pa.array(texts))
        .field("bits")
        .to_pylist()
    )
    assert actual == pytest.approx(
        [reference_bit_cost(model, text) for text in texts], rel=1e-3
    )


def test_counter_table_scales_with_number_of_contexts(spark, model):
    larger_model = ContextMixingModel.fit(
        corpus(spark, [random.Random(0).randbytes(30_000).hex()])
    )
    assert len(larger_model.counters) > 5 * len(model.counters)
    assert 0.3 < larger_model.fill < 0.45


def test_weights_adapt_within_a_document_and_not_across_documents(model, monkeypatch):
    mixer = Mixer(model.counters, model.parameters)
    rng = random.Random(0)
    out_of_domain_text = "".join(rng.choices("abdefgikl", k=20_000))
    prefix_bpb, full_bpb, repeated_prefix_bpb = bits_per_byte(
        mixer, out_of_domain_text[:120], out_of_domain_text, out_of_domain_text[:120]
    )
    assert (
        prefix_bpb
        == repeated_prefix_bpb
        == bits_per_byte(mixer, out_of_domain_text[:120])[0]
    )

    monkeypatch.setattr(context_mixing, "_DOCUMENT_RATE", 0)
    frozen_prefix_bpb, frozen_full_bpb = bits_per_byte(
        mixer, out_of_domain_text[:120], out_of_domain_text
    )
    assert prefix_bpb == frozen_prefix_bpb
    assert full_bpb < frozen_full_bpb - 1


@pytest.mark.parametrize("broadcast_bytes", [0, 2000])
def test_edge_case_baseline_scores_match_reference_regardless_of_broadcast_size(
    spark, as_if_large, broadcast_bytes
):
    training_rows = [
        *edge_case_rows(),
        *(
            (doc_id, random_text(doc_id, 100, vocabulary=50).title())
            for doc_id in range(20)
        ),
    ]
    rows = [
        *training_rows,
        (50, "never seen WORDS"),
        (51, random_text(51, 100, vocabulary=50)),
    ]
    input_dfs = corpus(spark, rows), corpus(spark, training_rows)
    scores = score_documents(
        *input_dfs, max_slots=1 << 16, broadcast_bytes=broadcast_bytes
    ).collect()
    assert_matches_reference(scores, rows, training_rows)
    assert all(-math.inf < row.score < 0 for row in scores)


def test_handles_empty_training_or_scoring_corpus(spark):
    (row,) = score_documents(
        corpus(spark, ["a b"]), corpus(spark, []), max_slots=1024
    ).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0)
    assert (row.base_score, row.bits_per_byte) == pytest.approx((0, 8))
    assert (
        collect_tuples(
            score_documents(corpus(spark, []), corpus(spark, [None]), max_slots=1024)
        )
        == []
    )


def test_query_trains_on_ninety_percent_split(spark, tiny_tables):
    rows = table_rows(tiny_tables, "documents", "doc_id", "text")
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    scores = queries.language_model_scores(spark, tiny_tables).collect()
    assert_matches_reference(
        scores, rows, [row for row in rows if row[0] not in held_out_ids]
    )
    assert {row.doc_id for row in scores if row.held_out} == held_out_ids
    assert np.median([row.bits_per_byte for row in scores if row.held_out]) < 2.6
