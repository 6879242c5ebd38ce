"""Train a small causal self-attention model on a corpus and use it to score every token of every document.

The output classes and their priors come from the subword counts of all training text. The network is then
trained with federated averaging: in each round, every shard runs gradient descent on a local copy, and Spark
averages the weight updates (McMahan et al., 2017).
"""

import math
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybin.llm.attention import (
    Network,
    NetworkConfig,
    build_frequency_classes,
    build_windows,
)
from tallybin.llm.common.ragged import Ragged
from tallybin.llm.common.rows import join_results, document_key, document_text
from tallybin.llm.common.tokens import Encoder
from tallybin.llm.common.workers import map_slices
from tallybin.llm.unigram import (
    SMOOTHING,
    TOKEN_STATS_SCHEMA,
    CommonWords,
    WordCounts,
    count_words,
    encode_lowercase_words,
)
from tallybin.sources.storage import materialize_with_cleanup

SCORE_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters. Each epoch assigns every document to exactly one round, regardless of corpus size.

    Each task trains on about `shard_tokens` tokens. An epoch costs about twice as much as scoring. `common_words`
    limits the size of the broadcast vocabulary and does not affect the result.
    """

    shape: NetworkConfig = NetworkConfig()
    epochs: int = 1
    rounds: int = 3
    shard_tokens: int = 1_500_000
    learning_rate: float = 0.25
    batch_windows: int = 320
    common_words: int = 1_000_000
    seed: int = 0


@dataclass(frozen=True)
class SubwordEncoder:
    """Caches the subword ids of `common` words in `spellings`, so only rare words go through `encoder`."""

    encoder: Encoder
    common: CommonWords
    spellings: Ragged

    def spell(self, distinct: pa.Array, places: np.ndarray) -> Ragged:
        return self.spellings.take_or(
            places, self.encoder.encode_each(distinct.filter(places < 0))
        )


@dataclass(frozen=True)
class LanguageModel:
    counts: WordCounts
    speller: Broadcast
    network: Network


def train_language_model(
    docs: DataFrame,
    tokenizer: str | Path,
    settings: TrainingSettings = TrainingSettings(),
) -> LanguageModel:
    """Train a model on the full `text` of every row in `docs`. Empty input gives a uniform subword distribution.

    Null text is treated as empty, and texts are not deduplicated. `doc_id` is used only to distribute duplicates
    across rounds and shards. No other column is read.
    """
    sc = docs.sparkSession.sparkContext
    encoder = Encoder(tokenizer)
    counts = count_words(docs, settings.common_words)
    encoder_bc = sc.broadcast(
        SubwordEncoder(encoder, counts.common, encoder.encode_each(counts.common.words))
    )
    subword_counts = _subword_counts(counts, encoder_bc, encoder.vocabulary_size)
    network = Network(
        settings.shape,
        build_frequency_classes(subword_counts + SMOOTHING),
        seed=settings.seed,
    )

    n_shards = max(
        1, math.ceil(subword_counts.sum() / settings.rounds / settings.shard_tokens)
    )
    for global_round in range(settings.epochs * settings.rounds):
        epoch, epoch_round = divmod(global_round, settings.rounds)
        doc_hash = F.xxhash64(document_key(), F.lit(settings.seed), F.lit(epoch))
        shard_id = F.pmod(F.xxhash64(doc_hash), n_shards).cast("int")
        round_docs = docs.select("doc_id", "text").filter(
            F.pmod(doc_hash, settings.rounds) == epoch_round
        )
        round_docs = round_docs.repartitionById(n_shards, shard_id).select(
            document_text().alias("text")
        )
        _train_round(network, round_docs, encoder_bc, settings, global_round)
    return LanguageModel(counts, encoder_bc, network)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `score` (the model's log10 probability of the text and its end-of-sequence token) and `n_subwords`.

    Text is split into words and ASCII-lowercased. `base_score` is the log10 probability under a unigram baseline
    with add-0.5 smoothing. `n_tokens` counts the words plus the end token, and `n_known` counts those seen in
    training. Null text or text without words is scored as the end token alone, and long text is not truncated.
    Results depend only on the text, so duplicate rows score the same and null or duplicate ids have no effect.
    All input rows and columns are preserved, and empty input returns no rows.
    """
    encoder_bc = model.speller
    network_bc = docs.sparkSession.sparkContext.broadcast(model.network)

    def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        network = network_bc.value
        common_words = encoder_bc.value.common
        distinct_words, word_ids = encode_lowercase_words(batch["text"])
        vocab_indices = common_words.places(distinct_words)
        subwords = word_ids.expand(
            encoder_bc.value.spell(distinct_words, vocab_indices)
        ).followed_by(network.end_id)
        windows = build_windows(subwords, network.shape, network.end_id)
        scores = np.bincount(
            windows.owners, network.log_probabilities(windows)
        ) / math.log(10)
        columns = {"key": batch["key"], "score": scores, "n_subwords": subwords.lengths}
        return pa.record_batch(
            columns | common_words.tally(distinct_words, word_ids, vocab_indices)
        )

    texts = docs.select(document_key().alias("key"), document_text().alias("text"))
    schema = (
        f"key {texts.dtypes[0][1]}, score double, n_subwords long, {TOKEN_STATS_SCHEMA}"
    )
    partial_scores = map_slices(texts, "text", score_batch, schema, SCORE_BATCH_BYTES)
    scores = materialize_with_cleanup(
        docs.sparkSession,
        lambda: model.counts.finish(partial_scores).dropDuplicates(["key"]),
    )
    return join_results(docs, document_key(), scores)


def _subword_counts(
    counts: WordCounts, encoder_bc: Broadcast, vocabulary_size: int
) -> np.ndarray:
    def count_subwords(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = encoder_bc.value.encoder.encode_each(batch["word"])
        totals = np.bincount(
            ids.values, np.repeat(batch["count"].to_numpy(), ids.lengths)
        ).astype(np.int64)
        return pa.record_batch(
            [np.flatnonzero(totals), totals[totals > 0]], ["id", "count"]
        )

    id_counts = (
        map_slices(counts.table, "word", count_subwords, "id long, count long")
        .groupBy("id")
        .sum("count")
        .toArrow()
    )
    totals = np.append(np.zeros(vocabulary_size), counts.common.ends)
    totals[id_counts[0].to_numpy()] = id_counts[1].to_numpy()
    return totals


def _train_round(
    network: Network,
    texts: DataFrame,
    encoder_bc: Broadcast,
    settings: TrainingSettings,
    number: int,
) -> None:
    """Train on each partition of `texts`, then update each weight row in place by the mean of its nonzero deltas."""
    network_bc = texts.sparkSession.sparkContext.broadcast(network)
    width = network.shape.width

    def train_partition(batches):
        config = network_bc.value.shape
        classes = network_bc.value.classes
        initial_weights = network_bc.value.weights
        if shard := [batch["text"] for batch in batches]:
            replica = Network(config, classes, initial_weights.copy())
            distinct_words, word_ids = encode_lowercase_words(
                pa.concat_arrays(shard).sort()
            )
            subword_ids = encoder_bc.value.spell(
                distinct_words, encoder_bc.value.common.places(distinct_words)
            )
            windows = build_windows(
                word_ids.expand(subword_ids).followed_by(replica.end_id),
                config,
                replica.end_id,
            )
            replica.train(
                windows,
                settings.learning_rate / (1 + number),
                settings.batch_windows,
                settings.seed + number,
            )
            updated_rows = np.flatnonzero(
                (replica.weights != initial_weights).any(axis=1)
            )
            deltas = pa.FixedSizeListArray.from_arrays(
                (replica.weights - initial_weights)[updated_rows].ravel(), width
            )
            yield pa.record_batch(
                [updated_rows, deltas.cast(pa.list_(pa.float32()))], ["row", "change"]
            )

    mean_delta = F.array([F.avg(F.col("change")[i]) for i in range(width)]).cast(
        "array<float>"
    )
    updates = (
        texts.mapInArrow(train_partition, "row long, change array<float>")
        .groupBy("row")
        .agg(mean_delta)
        .toArrow()
    )
    network.weights[updates[0].to_numpy()] += (
        pc.list_flatten(updates[1]).to_numpy().reshape(-1, width)
    )
    network_bc.destroy()
