import math
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from tallybin.llm import attention, language_model
from tallybin.llm.attention import (
    Network,
    NetworkConfig,
    build_frequency_classes,
    build_windows,
)
from tallybin.llm.common.ragged import Ragged, lengths_to_offsets
from tallybin.llm.common.tokens import tokenizer_path
from tallybin.llm.language_model import (
    TrainingSettings,
    score_documents,
    train_language_model,
)
from tallybin.llm.queries import SCORING_TOKENIZER
from tallybin.llm.unigram import count_words
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    collect_results,
    split_words,
)

SHAPE = NetworkConfig(width=4, hidden=6, window=5, overlap=2)
END = 6
COUNTS = np.array([9.0, 1, 4, 4, 30, 0.5, 2])


def make_windows(*sequences):
    return build_windows(
        Ragged(
            np.concatenate(sequences), lengths_to_offsets(list(map(len, sequences)))
        ),
        SHAPE,
        END,
    )


@pytest.fixture
def network():
    untrained = Network(SHAPE, build_frequency_classes(COUNTS))
    return Network(
        SHAPE,
        untrained.classes,
        np.random.default_rng(0).normal(size=untrained.weights.shape) / 2,
    )


def test_windows_overlap_and_target_each_token_once():
    windows = make_windows([1, 2, 3, 4, 5, 1, END], [END])
    assert windows.targets.tolist() == [
        [1, 2, 3],
        [4, 5, 1],
        [END, -1, -1],
        [END, -1, -1],
    ]
    assert windows.inputs[:2].tolist() == [[END, END, END, 1, 2], [1, 2, 3, 4, 5]]
    assert windows.owners.tolist() == [0, 0, 0, 1]


def test_untrained_network_matches_unigram_distribution():
    log_probs = Network(SHAPE, build_frequency_classes(COUNTS)).log_probabilities(
        make_windows(*zip(range(7)))
    )
    assert np.allclose(np.exp(log_probs), COUNTS / COUNTS.sum())


@pytest.mark.parametrize("prefix", [[3], [3, 1], [3, 1, 4], [3, 1, 4, 0, 5]])
def test_continuation_probabilities_sum_to_prefix_probability(network, prefix):
    # This holds only if each distribution sums to 1 and attention is causal.
    def compute_probability(tokens):
        return math.exp(network.log_probabilities(make_windows(tokens)).sum())

    continuations = [
        [*prefix, token, next_token] for token in range(7) for next_token in range(7)
    ]
    assert sum(map(compute_probability, continuations)) == pytest.approx(
        compute_probability(prefix)
    )


def reference_log_probability(network, tokens) -> float:
    """Compute a sequence's log-probability with an unbatched forward pass over each token's context."""
    config = network.shape
    classes = network.classes
    total = 0.0
    padded_tokens = [network.end_id] * (config.overlap + 1) + list(tokens)

    def softmax(logits):
        return np.exp(logits - logits.max()) / np.exp(logits - logits.max()).sum()

    def clip_logits(logits):
        return np.clip(logits, -attention.LOGIT_LIMIT, attention.LOGIT_LIMIT)

    for pos, token in enumerate(tokens):
        context = padded_tokens[
            pos - pos % (config.window - config.overlap) : pos + config.overlap + 1
        ]
        inputs = (
            network["tokens"][context].astype(float) + network["places"][: len(context)]
        )
        weights = softmax(
            clip_logits(
                inputs
                @ network["key"]
                @ (inputs[-1] @ network["query"])
                / math.sqrt(config.width)
            )
        )
        attn_output = inputs[-1] + weights @ (inputs @ network["value"])
        state = (
            attn_output
            + np.maximum(network["expand"] @ attn_output, 0) @ network["contract"]
        )
        class_id = classes.numbers[token]
        for candidates, target_idx in (
            (network.all_classes, class_id),
            (network.rivals[class_id], classes.seats[token]),
        ):
            total += math.log(
                softmax(
                    np.log(classes.shares[candidates])
                    + clip_logits(network.weights[candidates] @ state)
                )[target_idx]
            )
    return total


def test_batched_attention_matches_per_token_reference(network):
    tokens = [*random.Random(0).choices(range(END), k=50), END]
    assert network.log_probabilities(make_windows(tokens)).sum() == pytest.approx(
        reference_log_probability(network, tokens)
    )


@pytest.mark.parametrize("logits_at_once", [attention.LOGITS_AT_ONCE, 8])
def test_gradients_match_finite_differences(network, monkeypatch, logits_at_once):
    monkeypatch.setattr(attention, "LOGITS_AT_ONCE", logits_at_once)
    batch = make_windows([1, 2, 3, 4, 5, 1, 0, END], [4, END])
    analytic_grad = np.zeros_like(network.weights)
    numeric_grad = np.zeros_like(network.weights)
    for rows, gradient in network.gradients(batch):
        analytic_grad[rows] += gradient
    baseline = network.log_probabilities(batch).sum()
    for idx in np.ndindex(network.weights.shape):
        network.weights[idx] += 1e-7
        numeric_grad[idx] = (network.log_probabilities(batch).sum() - baseline) / 1e-7
        network.weights[idx] -= 1e-7
    assert np.allclose(analytic_grad, numeric_grad, atol=1e-4)


def generate_sentences(seed):
    """Generate text with predictable word order."""
    rng = random.Random(seed)
    pairs = [
        "red apple",
        "blue sky",
        "green grass",
        "cold water",
        "warm bread",
        "dark night",
    ]
    return " ".join(f"the {rng.choice(pairs)} and" for _ in range(40))


def test_unigram_counts_are_exact_and_network_learns_word_order(large_spark):
    train_rows = [
        (doc_id, generate_sentences(doc_id) + " " + generate_text(doc_id, 3))
        for doc_id in range(400)
    ] + EDGE_CASE_ROWS
    shuffled_text = " ".join(
        random.Random(0).sample(generate_sentences(500).split(), 160)
    )
    rows = [
        (500, generate_sentences(500)),
        (501, shuffled_text),
        (502, generate_text(0, 200_000)),
        *train_rows[395:],
    ]
    settings = TrainingSettings(
        epochs=3, rounds=1, shard_tokens=30_000, batch_windows=16, common_words=20
    )
    model = train_language_model(
        documents(large_spark, train_rows), tokenizer_path(SCORING_TOKENIZER), settings
    )
    scored_df = score_documents(documents(large_spark, rows), model)
    actual = collect_results(
        scored_df, "doc_id", "text", "n_tokens", "n_known", "base_score", "score"
    )

    counts = Counter(
        token for _, text in train_rows for token in [*split_words(text), None]
    )
    assert (model.counts.tokens, model.counts.distinct, len(actual)) == (
        counts.total(),
        len(counts),
        len(rows),
    )
    for _, text, n_tokens, n_known, base_score, score in actual:
        token_counts = [counts[token] for token in [*split_words(text), None]]
        assert (n_tokens, n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        expected = np.log10(
            (np.array(token_counts) + 0.5) / (counts.total() + 0.5 * (len(counts) + 1))
        ).sum()
        assert base_score == pytest.approx(expected, rel=1e-10)
        assert -math.inf < score < 0
    scores = {row[0]: row[4:] for row in actual}
    assert scores[500][1] > scores[500][0] / 2 > scores[501][1]

    tokenizer = SentencePieceProcessor(
        model_file=str(tokenizer_path(SCORING_TOKENIZER))
    )
    for _, text, *_, score in (row for row in actual if row[0] != 502):
        tokens = [
            token for word in split_words(text) for token in tokenizer.encode(word)
        ] + [model.network.end_id]
        assert score == pytest.approx(
            reference_log_probability(model.network, tokens) / math.log(10), rel=1e-4
        )


@pytest.mark.parametrize(
    ("shard_tokens", "epochs"), [(1_000, 1), (600_000, 1), (600_000, 3)]
)
def test_training_uses_every_document_and_duplicates_do_not_skew_shards(
    spark, monkeypatch, shard_tokens, epochs
):
    texts = [f"page {i} of the book" for i in range(300)] + [
        "one page of the same book"
    ] * 600
    shards = []

    def capture_shards(network, round_df, *_):
        shards.extend(
            [row.text for row in shard] for shard in round_df.rdd.glom().collect()
        )

    monkeypatch.setattr(language_model, "_train_round", capture_shards)
    settings = TrainingSettings(epochs=epochs, shard_tokens=shard_tokens)
    train_language_model(
        documents(spark, list(enumerate(texts))),
        tokenizer_path(SCORING_TOKENIZER),
        settings,
    )
    assert Counter(text for shard in shards for text in shard) == Counter(
        texts * epochs
    )
    assert max(map(len, shards)) < 1.5 * epochs * len(texts) / len(shards)


def test_common_vocabulary_includes_long_frequent_words(spark):
    texts = [f"{'long' * 20} rare{i}" for i in range(50)]
    assert count_words(
        documents(spark, list(enumerate(texts))), 5
    ).common.words.to_pylist() == ["long" * 20]


def test_training_and_scoring_handle_empty_input(spark):
    empty_df = documents(spark, [])
    model = train_language_model(
        empty_df, tokenizer_path(SCORING_TOKENIZER), TrainingSettings(rounds=1)
    )
    actual = collect_results(
        score_documents(documents(spark, [(1, None)]), model),
        "n_known",
        "base_score",
        "score",
    )
    assert actual == [(0, 0, pytest.approx(-math.log10(32_001), rel=1e-5))]
    assert score_documents(empty_df, model).isEmpty()
