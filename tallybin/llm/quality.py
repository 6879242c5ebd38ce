"""A fastText-style quality classifier using averaged subword embeddings (Joulin et al., 2016).

Each word and each of its character n-grams is hashed to a learned embedding. A document is represented by the
mean of its embeddings, which a softmax layer maps to label probabilities.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybin.llm.common.ragged import Ragged
from tallybin.llm.common.rows import document_text
from tallybin.llm.common.sampling import (
    FIT_BATCH_SIZE,
    LABELS,
    SampleLimits,
    labelled_sample,
)
from tallybin.llm.common.words import split_words, subword_features
from tallybin.llm.common.workers import make_text_udf, slice_by_bytes

# Sentinel token for a word that repeats the previous word, which mean pooling could not otherwise detect.
# It contains a space, so it cannot collide with a real word.
REPEAT_MARKER = "same again"


@dataclass(frozen=True)
class QualitySettings:
    sample: SampleLimits = SampleLimits()
    bucket_bits: int = 18
    shortest_gram: int = 2
    longest_gram: int = 4
    dimensions: int = 8
    epochs: int = 4
    learning_rate: float = 1.0
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    settings: QualitySettings
    embeddings: np.ndarray
    output: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        features, word_ids = _extract_features(texts, self.settings)
        # The output layer is linear, so it can be applied before pooling, leaving far fewer values to average.
        word_logits = features.look_up(self.embeddings @ self.output).sums(np.float64)
        feature_counts = np.maximum(word_ids.look_up(features.lengths).sums(), 1)
        return _softmax(word_ids.look_up(word_logits).sums() / feature_counts[:, None])[
            :, 1
        ]


def train_quality_model(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Train on a sample of the `docs` labelled in `labels` (`doc_id`, `label`), limited by `settings.sample`."""
    model = fit(
        *labelled_sample(docs, labels, settings.sample, settings.seed), settings
    )
    # Release the sample's memory, which Arrow would otherwise retain for the rest of the pipeline.
    pa.default_memory_pool().release_unused()
    return model


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add `score`, the probability of label 1, and `predicted`, which is 1 if `score` >= `threshold` and 0 otherwise.

    Scoring reads only the text, without truncation or a shuffle, so duplicate rows get identical scores and nulls
    in other columns have no effect. Null texts and texts with no words score 0.5, as does every text if the model
    was trained without labels. Other columns are preserved, and empty input returns no rows.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    score_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: pa.array(model_bc.value.probabilities(texts)),
        "double",
    )
    scored = docs.withColumn("score", score_udf(document_text()))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def fit(texts: pa.Array, labels: np.ndarray, settings: QualitySettings) -> QualityModel:
    """Minimise cross-entropy with per-document SGD, decaying the learning rate linearly to 0."""
    rng = np.random.default_rng(settings.seed)
    embeddings = np.zeros((2**settings.bucket_bits, settings.dimensions), np.float32)
    output_weights = rng.standard_normal((settings.dimensions, len(LABELS)), np.float32)
    bags = [
        bag
        for batch in slice_by_bytes(texts, FIT_BATCH_SIZE)
        for bag in _count_buckets(texts[batch], settings)
    ]
    training_order = np.concatenate(
        [rng.permutation(len(bags)) for _ in range(settings.epochs)]
    )
    for step, doc_index in enumerate(training_order):
        buckets, counts = bags[doc_index]
        frequencies = (counts / counts.sum()).astype(np.float32)
        vectors = embeddings.take(buckets, axis=0)
        doc_embedding = frequencies @ vectors
        error = _softmax(doc_embedding @ output_weights)
        error[labels[doc_index]] -= 1
        error *= settings.learning_rate * (1 - step / len(training_order))
        embeddings[buckets] = vectors - np.outer(frequencies, output_weights @ error)
        output_weights -= np.outer(doc_embedding, error)
    return QualityModel(settings, embeddings, output_weights)


def _extract_features(
    texts: pa.Array, settings: QualitySettings
) -> tuple[Ragged, Ragged]:
    """Return the hash buckets for each vocabulary word, and each text encoded as vocabulary indices."""
    vocab, word_ids = split_words(texts).encoded()
    is_repeat = np.concatenate(
        [[False], word_ids.values[1:] == word_ids.values[:-1], [False]]
    )
    is_repeat[word_ids.bounds] = False
    words = pa.concat_arrays([vocab, pa.array([REPEAT_MARKER])])
    features = subword_features(
        words, settings.bucket_bits, settings.shortest_gram, settings.longest_gram
    )
    return features, Ragged(
        np.where(is_repeat[: len(word_ids.values)], len(vocab), word_ids.values),
        word_ids.bounds,
    )


def _count_buckets(
    texts: pa.Array, settings: QualitySettings
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's distinct hash buckets and their counts, using the smallest dtype that fits the counts."""
    features, word_ids = _extract_features(texts, settings)
    buckets_by_text = word_ids.expand(features)
    bucket_counts = (
        np.unique(buckets_by_text[row], return_counts=True) for row in range(len(texts))
    )
    return [
        (buckets, counts.astype(np.min_scalar_type(counts.max(initial=0))))
        for buckets, counts in bucket_counts
    ]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
