"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

Usually only whole documents are labelled, so token labels are derived first. Every token of a clean document
is clean. In a toxic document a token is toxic if its word or stem is far more common in toxic documents, clean
if it also occurs in clean documents, and otherwise unlabelled (`OPEN`). The CRF is trained on these partial labels.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybin.llm.common.ragged import (
    Ragged,
    lengths_to_offsets,
    to_byte_view,
    find_true_runs,
)
from tallybin.llm.common.rows import document_text, with_struct_fields
from tallybin.llm.common.sampling import FIT_BATCH_SIZE, SampleLimits, labelled_sample
from tallybin.llm.common.words import WHITE_SPACE, Words, split_words, subword_features
from tallybin.llm.common.workers import make_text_udf, slice_by_bytes
from tallybin.llm.crf import SATURATION_LOGIT, forward_backward

SEPARATORS = WHITE_SPACE + string.punctuation.encode()
CLEAN, OPEN, TOXIC = -1, 0, 1
STEM_LENGTHS = (3, 4, 5, 6, 7)
MIN_STEPS, BATCH_BYTES = 200, 1 << 16

RESULT_SCHEMA = (
    "score double, toxic_tokens double, spans array<struct<start int, end int>>"
)


@dataclass(frozen=True)
class ToxicitySettings:
    """Training hyperparameters. A word or stem is a toxicity cue if it is over `cue_ratio` times as common in toxic
    documents as in clean ones, with a log-likelihood ratio of at least `cue_evidence` against the base rate.
    """

    sample: SampleLimits = SampleLimits()
    cue_ratio: float = 10.0
    cue_evidence: float = 7.0
    bucket_bits: int = 20
    shortest_gram: int = 4
    longest_gram: int = 7
    epochs: int = 2
    learning_rate: float = 0.3
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A trained CRF. The `calibration` weights map `_build_calibration_features` to a document's toxicity log-odds."""

    settings: ToxicitySettings
    weights: np.ndarray
    transitions: np.ndarray
    calibration: np.ndarray

    def marginals(self, words: Words) -> Ragged:
        """Return the probability that each token of each text is toxic."""
        features, token_ids = _extract_features(words, self.settings)
        scores = token_ids.look_up(features.look_up(self.weights).sums())
        return Ragged(forward_backward(scores, self.transitions).tags, words.bounds)

    def assess(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts, SEPARATORS)
        marginals = self.marginals(words)
        columns = [
            _sigmoid(_build_calibration_features(marginals) @ self.calibration),
            marginals.sums(),
            _extract_toxic_spans(
                texts, words, Ragged(marginals.values > 0.5, words.bounds)
            ),
        ]
        return pa.StructArray.from_arrays(columns, ["score", "toxic_tokens", "spans"])


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train on a sample of the `docs` labelled in `labels` (`doc_id`, `label`), bounded by `settings.sample`."""
    return fit(*labelled_sample(docs, labels, settings.sample, settings.seed), settings)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add `score` (0 to 1), `predicted` (1 if the score is at least `threshold`), `toxic_tokens` and `spans`.

    `toxic_tokens` is the expected number of toxic tokens. `spans` are the runs of tokens with a toxicity probability
    above 0.5, as `start` and exclusive `end` code point offsets. Each text is scored as one sequence, regardless of
    length. Only the text is read, so duplicate rows get identical results. Null and wordless texts score as having
    no toxic tokens, as do all texts if the model was trained without toxic documents. Other columns are preserved,
    and an empty table yields no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    score_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: broadcast_model.value.assess(texts),
        RESULT_SCHEMA,
    )
    scored = with_struct_fields(docs, score_udf(document_text()))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def fit(
    texts: pa.Array, labels: np.ndarray, settings: ToxicitySettings
) -> ToxicityModel:
    """Label the tokens, train the CRF on them, and calibrate the document score."""
    model = fit_crf(texts, label_tokens(texts, labels, settings), settings)
    feature_batches = [
        _build_calibration_features(model.marginals(words))
        for words in _tokenize_in_batches(texts)
    ]
    return replace(
        model,
        calibration=_fit_logistic_regression(
            np.concatenate(feature_batches), labels, model.calibration
        ),
    )


def label_tokens(
    texts: pa.Array, labels: np.ndarray, settings: ToxicitySettings
) -> Ragged:
    """Derive a `CLEAN`, `TOXIC` or `OPEN` label for each token from the document labels."""
    vocabulary, token_ids = _encode_lowercase_tokens(texts)
    has_new_context = _has_unseen_context(token_ids.values, len(vocabulary))
    deduplicated = Ragged(
        token_ids.values[has_new_context],
        lengths_to_offsets(Ragged(has_new_context, token_ids.bounds).sums(np.int32)),
    )
    is_cue = np.zeros(len(vocabulary), bool)
    for forms in (
        vocabulary,
        *(pc.utf8_slice_codeunits(vocabulary, 0, length) for length in STEM_LENGTHS),
    ):
        form_ids = forms.dictionary_encode().indices.to_numpy()
        is_cue |= _find_toxic_cues(
            deduplicated.look_up(form_ids), len(vocabulary), labels, settings
        )[form_ids]
    in_toxic_doc = np.repeat(labels == 1, token_ids.lengths)
    word_labels = np.full(len(vocabulary), OPEN, np.int8)
    word_labels[token_ids.values[~in_toxic_doc]] = CLEAN
    word_labels[is_cue] = TOXIC
    return Ragged(
        np.where(in_toxic_doc, word_labels[token_ids.values], np.int8(CLEAN)),
        token_ids.bounds,
    )


def _tokenize_in_batches(texts: pa.Array) -> Iterator[Words]:
    """Tokenize the texts in batches, yielding one empty batch if there are no texts."""
    return (
        split_words(texts[batch], SEPARATORS)
        for batch in [*slice_by_bytes(texts, FIT_BATCH_SIZE)] or [slice(0)]
    )


def _encode_lowercase_tokens(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Return the lowercased vocabulary and each text encoded as indices into it."""
    tokens, lengths = zip(
        *(
            (pc.utf8_lower(words.values), np.diff(words.bounds))
            for words in _tokenize_in_batches(texts)
        )
    )
    vocabulary = pc.unique(pa.chunked_array(tokens))
    token_ids = pc.index_in(pa.chunked_array(tokens), vocabulary).to_numpy()
    return vocabulary, Ragged(token_ids, lengths_to_offsets(np.concatenate(lengths)))


def _has_unseen_context(token_ids: np.ndarray, vocab_size: int) -> np.ndarray:
    """Flag tokens whose left and right bigrams are both new, so that duplicated text does not count as evidence."""
    bigrams = np.append(token_ids, 0) * vocab_size
    bigrams[1:] += token_ids
    order = np.argsort(bigrams, kind="stable")
    bigrams.sort()
    is_new = np.ones(len(bigrams), bool)
    is_new[order[1:]] = bigrams[1:] != bigrams[:-1]
    return is_new[:-1] & is_new[1:]


def _find_toxic_cues(
    occurrences: Ragged, num_forms: int, labels: np.ndarray, settings: ToxicitySettings
) -> np.ndarray:
    """Flag the forms (words or stems) that are significantly overrepresented in toxic documents."""
    clean, toxic = doc_counts = np.zeros((2, num_forms))
    for doc_index, label in enumerate(labels):
        # NumPy increments a repeated index only once per assignment, so this counts document frequency.
        doc_counts[label, occurrences[doc_index]] += 1
    base_rate = (toxic.sum() + 1) / (doc_counts.sum() + 2)
    toxic_rate = (toxic + base_rate / 1000) / (toxic + clean + 1 / 1000)
    log_likelihood_ratio = toxic * np.log(toxic_rate / base_rate) + clean * np.log(
        (1 - toxic_rate) / (1 - base_rate)
    )
    return (toxic / base_rate > settings.cue_ratio * clean / (1 - base_rate)) & (
        log_likelihood_ratio >= settings.cue_evidence
    )


def fit_crf(
    texts: pa.Array, token_labels: Ragged, settings: ToxicitySettings
) -> ToxicityModel:
    """Maximise the likelihood of the token labels with mini-batch AdaGrad, marginalising over `OPEN` tokens.

    The gradient is the CRF's expected feature counts with the known labels clamped, minus the unconstrained ones.
    """
    batches = list(slice_by_bytes(texts, BATCH_BYTES))
    toxic_log_prior = np.log(
        (np.sum(token_labels.values == TOXIC) + 0.001)
        / (len(token_labels.values) + 1000)
    )
    weights = np.zeros(2**settings.bucket_bits)
    transitions = np.array([[0, toxic_log_prior], [0, toxic_log_prior]])
    weight_accumulator = np.ones_like(weights)
    transition_accumulator = np.ones_like(transitions)
    for step in range(max(settings.epochs * len(batches), MIN_STEPS) if batches else 0):
        batch = batches[step % len(batches)]
        features, token_ids = _extract_features(
            split_words(texts[batch], SEPARATORS), settings
        )
        batch_labels = token_labels.values[
            token_labels.bounds[batch.start] : token_labels.bounds[batch.stop]
        ]
        scores = token_ids.look_up(features.look_up(weights).sums())
        unconstrained = forward_backward(scores, transitions)
        clamped_scores = Ragged(
            np.where(
                batch_labels == OPEN, scores.values, SATURATION_LOGIT * batch_labels
            ),
            scores.bounds,
        )
        constrained = forward_backward(clamped_scores, transitions)

        word_gradients = np.bincount(
            token_ids.values, constrained.tags - unconstrained.tags, len(features)
        )
        encoded_features = pa.array(features.values).dictionary_encode()
        buckets = encoded_features.dictionary.to_numpy()
        gradient = np.bincount(
            encoded_features.indices.to_numpy(),
            np.repeat(word_gradients, features.lengths),
            len(buckets),
        )
        weight_accumulator[buckets] += gradient**2
        weights[buckets] += (
            settings.learning_rate * gradient / np.sqrt(weight_accumulator[buckets])
        )
        gradient = constrained.transitions - unconstrained.transitions
        transition_accumulator += gradient**2
        transitions += (
            settings.learning_rate * gradient / np.sqrt(transition_accumulator)
        )
    return ToxicityModel(
        settings, weights, transitions, calibration=np.array([-6.0, 8.0, 0.0])
    )


def _extract_features(
    words: Words, settings: ToxicitySettings
) -> tuple[Ragged, Ragged]:
    vocabulary, token_ids = words.encoded()
    ngram_range = (settings.shortest_gram, settings.longest_gram)
    return (
        subword_features(pc.utf8_lower(vocabulary), settings.bucket_bits, *ngram_range),
        token_ids,
    )


def _build_calibration_features(marginals: Ragged) -> np.ndarray:
    """Build per-text features: an intercept, and log1p of the toxic token count in total and per 100 tokens.

    Marginals are squared so that low probabilities do not accumulate over a long text.
    """
    toxic_counts = Ragged(marginals.values**2, marginals.bounds).sums()
    density = 100 * toxic_counts / np.maximum(marginals.lengths, 100)
    return np.stack(
        [np.ones(len(toxic_counts)), np.log1p(toxic_counts), np.log1p(density)], axis=1
    )


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression using damped Newton steps, with weak L2 regularization towards `prior`."""
    l2_penalty, weights = 0.1, prior.copy()
    for _ in range(100):
        probabilities = _sigmoid(features @ weights)
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + l2_penalty * np.eye(len(prior))
        step = np.linalg.solve(
            hessian,
            features.T @ (labels - probabilities) - l2_penalty * (weights - prior),
        )
        weights += step / max(1, np.linalg.norm(step))
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _extract_toxic_spans(texts: pa.Array, words: Words, is_toxic: Ragged) -> pa.Array:
    text_indices, run_starts, run_stops = find_true_runs(is_toxic)
    text_bytes = to_byte_view(texts)
    continuation_bytes = np.flatnonzero(text_bytes.values >> 6 == 0b10)

    def to_code_point_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)

    span_ends = (
        words.starts[run_stops - 1] + to_byte_view(words.values).lengths[run_stops - 1]
    )
    text_starts = to_code_point_offsets(text_bytes.bounds[text_indices])
    span_offsets = [
        (to_code_point_offsets(offsets) - text_starts).astype(np.int32)
        for offsets in (words.starts[run_starts], span_ends)
    ]
    list_offsets = lengths_to_offsets(
        np.bincount(text_indices, minlength=len(texts))
    ).astype(np.int32)
    return pa.ListArray.from_arrays(
        list_offsets, pa.StructArray.from_arrays(span_offsets, ["start", "end"])
    )
