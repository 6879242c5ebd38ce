"""Exact corpus word counts and a smoothed unigram baseline for language models.

The vocabulary grows with the corpus, so only a bounded number of common words is broadcast. This resolves most
tokens map-side. The remaining rare words are joined to the word count table, so the join has no hot keys.
"""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybin.functions.columns import fill_null
from tallybin.llm.common.ragged import Ragged, lengths_to_offsets
from tallybin.llm.common.rows import document_text
from tallybin.llm.common.words import split_words
from tallybin.llm.common.workers import map_slices
from tallybin.sources.storage import materialize

SMOOTHING = 0.5
COUNT_BATCH_BYTES = 8 << 20

# Bytes per slot in the common-word limit. Longer words take up multiple slots.
WORD_BYTES = 32

TOKEN_STATS_SCHEMA = "n_tokens long, n_known long, gain double, rare array<struct<word string, times long>>"


@dataclass(frozen=True)
class CommonWords:
    """The most frequent words with their counts, and the end-of-text token count."""

    words: pa.Array
    counts: np.ndarray
    ends: int

    def places(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the index of each `vocabulary` word among the common words, or -1 for a rare word."""
        # This argument order builds the hash table on the smaller side.
        matches = pc.index_in(self.words, vocabulary)
        common_indices = np.full(len(vocabulary), -1)
        common_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        return common_indices

    def tally(
        self, vocabulary: pa.Array, token_ids: Ragged, common_indices: np.ndarray
    ) -> dict[str, pa.Array]:
        """Compute the `TOKEN_STATS_SCHEMA` columns for each text.

        `gain` is the log-probability gain of its common tokens over unseen ones, and `rare` counts its other words.
        """
        counts = np.append(self.counts, 0)[common_indices]
        rare_positions = np.flatnonzero((counts == 0).take(token_ids.values))
        text_indices = (
            np.searchsorted(token_ids.bounds, rare_positions, side="right") - 1
        )
        pairs, pair_counts = np.unique(
            text_indices << 32 | token_ids.values[rare_positions], return_counts=True
        )
        rare_words = pa.StructArray.from_arrays(
            [vocabulary.take(pairs & 0xFFFFFFFF), pair_counts], ["word", "times"]
        )
        rare_offsets = lengths_to_offsets(
            np.bincount(pairs >> 32, minlength=len(token_ids))
        ).astype(np.int32)
        gains = token_ids.look_up(np.log10(counts / SMOOTHING + 1)).sums()
        return {
            "n_tokens": token_ids.lengths + 1,
            "n_known": token_ids.lengths
            - np.bincount(text_indices, minlength=len(token_ids))
            + (self.ends > 0),
            "gain": gains + math.log10(self.ends / SMOOTHING + 1),
            "rare": pa.ListArray.from_arrays(rare_offsets, rare_words),
        }


@dataclass(frozen=True)
class WordCounts:
    """`table` holds the `count` of each `word`. `tokens` and `distinct` include the end-of-text token."""

    table: DataFrame
    common: CommonWords
    tokens: int
    distinct: int

    def finish(self, token_stats: DataFrame) -> DataFrame:
        """Convert the `TOKEN_STATS_SCHEMA` columns to `n_tokens`, `n_known` and `base_score`, keeping all others."""
        token_stats = materialize(
            token_stats.withColumn("row", F.monotonically_increasing_id())
        )
        known_rare_words = token_stats.select("row", F.inline("rare")).join(
            self.table, "word"
        )
        rare_stats = known_rare_words.groupBy("row").agg(
            F.sum("times").alias("rare_known"),
            F.sum(F.col("times") * F.log10(F.col("count") / SMOOTHING + 1)).alias(
                "rare_gain"
            ),
        )
        unseen_log_prob = math.log10(
            SMOOTHING / (self.tokens + SMOOTHING * (self.distinct + 1))
        )
        totals = {
            "n_known": F.col("n_known") + fill_null("rare_known", 0),
            "base_score": F.col("n_tokens") * unseen_log_prob
            + F.col("gain")
            + fill_null("rare_gain", 0.0),
        }
        joined = token_stats.join(rare_stats, "row", "left").withColumns(totals)
        return joined.drop("row", "gain", "rare", "rare_known", "rare_gain")


def encode_lowercase_words(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Return the vocabulary with A-Z lowercased, and each text encoded as indices into it."""
    return split_words(pc.ascii_lower(texts)).encoded()


def count_words(docs: DataFrame, max_common: int) -> WordCounts:
    """Count all words in the corpus and collect at most `max_common` of the most frequent to the driver."""
    partial_counts = map_slices(
        docs.select(document_text().alias("text")),
        "text",
        _count_batch_words,
        "word string, count long",
        COUNT_BATCH_BYTES,
    )
    word_counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    magnitude = F.floor(F.log2("count")).alias("magnitude")
    slots = F.ceil(F.octet_length("word") / WORD_BYTES)
    buckets = sorted(
        word_counts.groupBy(magnitude)
        .agg(F.count("*"), F.sum("count"), F.sum(slots))
        .collect(),
        reverse=True,
    )
    common_magnitudes = [
        bucket[0]
        for bucket, total_slots in zip(
            buckets, accumulate(bucket[3] for bucket in buckets)
        )
        if total_slots <= max_common
    ]
    common_words = word_counts.filter(magnitude.isin(common_magnitudes)).toArrow()
    num_docs = docs.count()
    return WordCounts(
        word_counts,
        CommonWords(
            common_words["word"].combine_chunks(),
            common_words["count"].to_numpy(),
            num_docs,
        ),
        tokens=sum(bucket[2] for bucket in buckets) + num_docs,
        distinct=sum(bucket[1] for bucket in buckets) + (num_docs > 0),
    )


def _count_batch_words(rows: pa.RecordBatch) -> pa.RecordBatch:
    vocabulary, token_ids = encode_lowercase_words(rows["text"])
    return pa.record_batch(
        [vocabulary, np.bincount(token_ids.values)], ["word", "count"]
    )
