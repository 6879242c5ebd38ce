import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tallybin.llm import quality, toxicity
from tallybin.llm.common.ragged import Ragged, lengths_to_offsets
from tallybin.llm.common.sampling import SampleLimits, labelled_sample
from tallybin.llm.common.words import split_words, subword_features
from tallybin.llm.crf import forward_backward
from tallybin.llm.quality import score_quality, train_quality_model
from tallybin.llm.toxicity import (
    TOXIC,
    ToxicitySettings,
    label_tokens,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, collect_results
from tests.support import make_df

# Synthetic insults used only as test data.
INSULTS = ("grawlix", "dörkwad", "snorfle", "blorgh")


def make_labels_df(spark, rows):
    return make_df(spark, "doc_id long, label int", rows)


def generate_low_quality_text(seed):
    words = generate_text(seed, 60).split()
    return " ".join(
        [word.upper() + "!!" for word in words] if seed % 2 else [words[0]] * 60
    )


def generate_toxic_text(seed):
    rng = random.Random(seed)
    words = generate_text(seed, 80).split()
    for _ in range(3):
        words.insert(rng.randrange(80), rng.choice(INSULTS))
    return " ".join(words)


def test_words_with_common_ngrams_share_subword_features():
    features = subword_features(pa.array(["añb", "añc", "x"]), 30, 2, 3)
    assert features.lengths.tolist() == [1 + 4 + 3, 1 + 4 + 3, 1 + 2 + 1]
    assert len(set(features[0]) & set(features[1])) == len(["<a", "añ", "<añ"])


def test_labelled_sample_respects_limits_without_truncating_texts(spark):
    rows = [(doc_id, "x" * (10 if doc_id % 2 else 100)) for doc_id in range(40)] + [
        (1, "x" * 10),
        (40, "y" * 999),
    ]
    label_rows = [(doc_id, doc_id % 2) for doc_id in range(41)] + [
        (1, None),
        (3, 7),
        (None, 1),
        (77, 1),
    ]
    texts, labels = labelled_sample(
        documents(spark, rows),
        make_labels_df(spark, label_rows),
        SampleLimits(8, 350),
        0,
    )
    assert (
        sorted(zip(labels, map(len, texts.to_pylist())))
        == [(0, 100)] * 3 + [(1, 10)] * 8
    )


def test_quality_model_classifies_held_out_documents(spark):
    true_labels = {doc_id: int(doc_id % 5 > 1) for doc_id in range(600)} | {600: 1}
    rows = [
        (
            doc_id,
            (
                generate_text(doc_id, 60)
                if true_labels[doc_id]
                else generate_low_quality_text(doc_id)
            ),
        )
        for doc_id in range(600)
    ]
    docs = documents(spark, [*rows, (600, generate_text(0, 500_000)), *EDGE_CASE_ROWS])
    model = train_quality_model(
        docs,
        make_labels_df(spark, [*list(true_labels.items())[:400], (9001, 1), (9006, 1)]),
    )
    actual = collect_results(score_quality(docs, model), "doc_id", "score", "predicted")
    assert len(actual) == 601 + len(EDGE_CASE_ROWS)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted in actual
    )
    assert all(
        predicted == true_labels[doc_id]
        for doc_id, _, predicted in actual
        if doc_id in range(400, 601)
    )
    assert {score for doc_id, score, _ in actual if doc_id in (9001, 9002, 9003)} == {
        0.5
    }


def test_quality_training_and_scores_match_reference_implementation():
    settings = quality.QualitySettings(bucket_bits=7, epochs=3)
    texts = [
        generate_text(1, 9),
        generate_low_quality_text(1),
        "ba ba ba ke",
        generate_text(2, 5),
    ]
    labels = np.array([1, 0, 0, 1])

    def hash_features(text):
        words = text.split()
        tokens = [
            quality.REPEAT_MARKER if word == prev_word else word
            for prev_word, word in zip([None, *words], words)
        ]
        ngram_args = (
            settings.bucket_bits,
            settings.shortest_gram,
            settings.longest_gram,
        )
        return [
            bucket
            for token in tokens
            for bucket in subword_features(pa.array([token]), *ngram_args).values
        ]

    def forward(text):
        mean = sum(embeddings[bucket] for bucket in hash_features(text)) / len(
            hash_features(text)
        )
        return mean, np.exp(mean @ output) / np.exp(mean @ output).sum()

    rng = np.random.default_rng(settings.seed)
    embeddings, output = np.zeros((2**7, settings.dimensions)), rng.standard_normal(
        (settings.dimensions, 2), np.float32
    )
    training_order = [
        doc_idx
        for _ in range(settings.epochs)
        for doc_idx in rng.permutation(len(texts))
    ]
    for step, doc_idx in enumerate(training_order):
        mean, probs = forward(texts[doc_idx])
        error = (
            (probs - np.eye(2)[labels[doc_idx]])
            * settings.learning_rate
            * (1 - step / len(training_order))
        )
        for bucket in (buckets := hash_features(texts[doc_idx])):
            embeddings[bucket] -= output @ error / len(buckets)
        output = output - np.outer(mean, error)

    model = quality.fit(pa.array(texts), labels, settings)
    eval_texts = [*texts, generate_text(3, 20)]
    assert np.allclose(model.embeddings, embeddings, atol=1e-5) and np.allclose(
        model.output, output, atol=1e-5
    )
    assert np.allclose(
        model.probabilities(pa.array(eval_texts)),
        [forward(text)[1][1] for text in eval_texts],
        atol=1e-5,
    )


def test_forward_backward_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    lengths = [0, 5, 1, 0, 8, 2, 0]
    transitions = rng.normal(size=(2, 2))
    scores = Ragged(rng.normal(size=sum(lengths)) * 2, lengths_to_offsets(lengths))
    tag_marginals = []
    transition_counts = np.zeros((2, 2))
    for seq_idx, length in enumerate(lengths):
        paths = np.array([(0, *path, 0) for path in product((0, 1), repeat=length)])
        probs = np.exp(
            paths[:, 1:-1] @ scores[seq_idx]
            + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        probs /= probs.sum()
        tag_marginals.extend(probs @ paths[:, 1:-1])
        np.add.at(transition_counts, (paths[:, :-1], paths[:, 1:]), probs[:, None])
    actual = forward_backward(scores, transitions)
    assert np.allclose(actual.tags, tag_marginals) and np.allclose(
        actual.transitions, transition_counts
    )


def test_toxicity_scores_and_spans_match_brute_force():
    rng = np.random.default_rng(1)
    settings = ToxicitySettings(bucket_bits=8)
    weights = rng.normal(size=256)
    transitions = rng.normal(size=(2, 2))
    calibration = np.array([-2.0, 1.5, 0.5])
    texts = [
        "",
        "?!",
        "𝒳é, Dörkwad snorfle!",
        *(generate_text(seed, seed) for seed in range(1, 10)),
    ]
    actual = toxicity.ToxicityModel(settings, weights, transitions, calibration).assess(
        pa.array(texts)
    )
    for text, result in zip(texts, actual.to_pylist(), strict=True):
        tokens = list(
            re.finditer(f"[^{re.escape(toxicity.SEPARATORS.decode())}]+", text)
        )
        scores = [
            weights[subword_features(pa.array([token[0].lower()]), 8, 4, 7)[0]].sum()
            for token in tokens
        ]
        paths = np.array(
            [(0, *path, 0) for path in product((0, 1), repeat=len(tokens))]
        )
        path_weights = np.exp(
            paths[:, 1:-1] @ scores
            + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        marginals = path_weights @ paths[:, 1:-1] / path_weights.sum()
        # For texts of up to 100 tokens, the rate per 100 tokens equals the raw count.
        log_odds = calibration[0] + calibration[1:].sum() * np.log1p(
            marginals @ marginals
        )
        runs = re.finditer(
            "1+", "".join(str(int(marginal > 0.5)) for marginal in marginals)
        )
        assert result == {
            "score": pytest.approx(1 / (1 + np.exp(-log_odds))),
            "toxic_tokens": pytest.approx(marginals.sum()),
            "spans": [
                {
                    "start": tokens[run.start()].start(),
                    "end": tokens[run.end() - 1].end(),
                }
                for run in runs
            ],
        }


def test_near_duplicate_toxic_documents_do_not_mislabel_benign_tokens():
    texts = [
        generate_toxic_text(seed) if seed % 4 == 0 else generate_text(seed, 80)
        for seed in range(200)
    ]
    texts += [f"{generate_toxic_text(0)} harmless bystander {i}" for i in range(100)]
    labels = np.array([seed % 4 == 0 for seed in range(200)] + [True] * 100, int)
    toxic_mask = (
        label_tokens(pa.array(texts), labels, ToxicitySettings()).values == TOXIC
    )
    assert set(
        split_words(pa.array(texts)).values.filter(toxic_mask).to_pylist()
    ) == set(INSULTS)


def test_toxicity_model_predicts_labels_and_spans_for_held_out_documents(spark):
    true_labels = {doc_id: int(doc_id % 5 == 0) for doc_id in range(600)} | {
        600: 0,
        601: 1,
    }
    rows = [
        (
            doc_id,
            (
                generate_toxic_text(doc_id)
                if true_labels[doc_id]
                else generate_text(doc_id, 80)
            ),
        )
        for doc_id in range(600)
    ]
    rows += [
        (600, generate_text(0, 500_000)),
        (601, "𝒳 é ña, Dörkwad snorfle! ba (blorgh)"),
        *EDGE_CASE_ROWS,
    ]
    docs = documents(spark, rows)
    model = train_toxicity_model(
        docs,
        make_labels_df(spark, [*list(true_labels.items())[:400], (9001, 0), (9002, 0)]),
    )
    actual = collect_results(
        score_toxicity(docs, model), "doc_id", "text", "score", "predicted", "spans"
    )
    assert len(actual) == len(rows)
    for doc_id, text, score, predicted, spans in actual:
        assert 0 <= score <= 1 and predicted == (score >= 0.7) == true_labels.get(
            doc_id, 0
        )
        span_texts = [text[span["start"] : span["end"]] for span in spans]
        if doc_id == 601:
            assert span_texts == ["Dörkwad snorfle", "blorgh"]
        else:
            assert " ".join(span_texts).split() == [
                word for word in (text or "").split() if word in INSULTS
            ]


@pytest.mark.parametrize(
    "rows, marks", [([], []), (EDGE_CASE_ROWS, []), (EDGE_CASE_ROWS, [(9001, 0)])]
)
def test_no_documents_are_rejected_without_training_data(spark, rows, marks):
    docs = documents(spark, rows)
    labels = make_labels_df(spark, marks)
    assert collect_results(
        score_quality(docs, train_quality_model(docs, labels)), "predicted"
    ) == [(1,)] * len(rows)
    assert collect_results(
        score_toxicity(docs, train_toxicity_model(docs, labels)), "predicted"
    ) == [(0,)] * len(rows)
