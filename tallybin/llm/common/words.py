"""Vectorized word tokenization and subword feature hashing."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallybin.llm.common.ragged import (
    Ragged,
    lengths_to_offsets,
    to_byte_view,
    from_bytes,
    concat_ranges,
    find_true_runs,
)

WHITE_SPACE = b" \t\n\v\f\r"

# Fibonacci hashing multiplier: 2**64 divided by the golden ratio, an odd number with well-mixed bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Tokenized texts: text i is `values[bounds[i]:bounds[i + 1]]`; `starts` are byte offsets across all texts."""

    values: pa.Array
    bounds: np.ndarray
    starts: np.ndarray

    def encoded(self) -> tuple[pa.Array, Ragged]:
        """Dictionary-encode the words, returning the dictionary and each text's indices into it."""
        dict_array = self.values.dictionary_encode()
        return dict_array.dictionary, Ragged(dict_array.indices.to_numpy(), self.bounds)


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
    """Split each text on the ASCII `separators`, dropping empty tokens."""
    byte_view = to_byte_view(texts)
    raw_bytes = byte_view.values.tobytes()
    word_mask = np.frombuffer(
        raw_bytes.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    _, starts, ends = find_true_runs(Ragged(word_mask, byte_view.bounds))
    words = from_bytes(
        raw_bytes.translate(None, separators),
        lengths_to_offsets(ends - starts),
        pa.string(),
    )
    return Words(words, np.searchsorted(starts, byte_view.bounds), starts)


def subword_features(
    words: pa.Array, bucket_bits: int, min_n: int, max_n: int
) -> Ragged:
    """Return each word's hash buckets: one for the whole word and one per character n-gram of `<word>`."""
    bracketed = pc.binary_join_element_wise("<", words, ">", "")
    lengths = pc.utf8_length(bracketed).to_numpy()
    joined = to_byte_view(bracketed).values.tobytes().decode()
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.uint64)
    positions = concat_ranges(0, lengths)
    remaining_chars = np.repeat(lengths, lengths) - positions

    char_hashes = _mix_hash(code_points | positions.astype(np.uint64) << np.uint64(32))
    hashes = [
        np.repeat(Ragged(char_hashes, lengths_to_offsets(lengths)).sums(), lengths)
    ]
    masks = [positions == 0]
    ngram_hashes = np.zeros_like(code_points)
    for n in range(1, max_n + 1):
        ngram_hashes = _mix_hash(ngram_hashes + np.roll(code_points, 1 - n))
        if n >= min_n:
            hashes.append(ngram_hashes)
            masks.append(remaining_chars >= n)
    buckets = [
        (h * GOLDEN_RATIO_64 >> np.uint64(64 - bucket_bits)).astype(np.int32)
        for h in hashes
    ]
    counts = 1 + sum(np.maximum(lengths - n + 1, 0) for n in range(min_n, max_n + 1))
    return Ragged(
        np.stack(buckets, axis=1)[np.stack(masks, axis=1)], lengths_to_offsets(counts)
    )


def _mix_hash(values: np.ndarray) -> np.ndarray:
    product = values * GOLDEN_RATIO_64
    return product ^ product >> np.uint64(29)
