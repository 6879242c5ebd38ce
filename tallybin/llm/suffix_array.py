"""DC3 suffix array construction using the difference cover {1, 2} modulo 3 (Kärkkäinen and Sanders, 2003)."""

import numpy as np

# Three symbol ranks must fit into one 63-bit sort key.
MAX_SYMBOLS = 2**21 - 2


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order. `symbols` must be non-negative."""
    size = len(symbols)
    if size > MAX_SYMBOLS:
        raise ValueError(f"cannot sort {size} suffixes at once")
    if size < 2:
        return np.arange(size)
    text = np.concatenate([symbols.astype(np.int64) + 1, np.zeros(3, np.int64)])
    sample = _sort_sample_suffixes(text, size)
    rank = np.zeros(size + 3, np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)
    return _merge_nonsample_suffixes(text, rank, sample[sample < size])


def _sort_sample_suffixes(text: np.ndarray, size: int) -> np.ndarray:
    """Sort the suffixes at positions 1 and 2 modulo 3 by their first triple, recursing to break ties."""
    # If no padded triple terminates the mod-1 half, add an empty suffix as a sentinel so that comparisons
    # cannot continue into the mod-2 half.
    sample = np.concatenate(
        [np.arange(1, size + (size % 3 == 1), 3), np.arange(2, size, 3)]
    )
    base = int(text.max()) + 1
    triples = (text[sample] * base + text[sample + 1]) * base + text[sample + 2]
    order = _argsort(triples)
    triple_ranks = np.empty(len(sample), np.int64)
    triple_ranks[order] = np.cumsum(np.diff(triples[order], prepend=-1) != 0) - 1
    if triple_ranks.max() + 1 < len(sample):
        order = build_suffix_array(triple_ranks)
    return sample[order]


def _merge_nonsample_suffixes(
    text: np.ndarray, rank: np.ndarray, sample: np.ndarray
) -> np.ndarray:
    """Sort the suffixes at multiples of 3, and merge them with the sorted `sample`.

    Advancing the compared suffixes by one or two positions reaches two sample suffixes, whose ranks break the tie.
    """
    size, base = len(text) - 3, int(text.max()) + 1

    def one_symbol_key(positions: np.ndarray) -> np.ndarray:
        return text[positions] * (size + 1) + rank[positions + 1]

    def two_symbol_key(positions: np.ndarray) -> np.ndarray:
        return (text[positions] * base + text[positions + 1]) * (size + 1) + rank[
            positions + 2
        ]

    nonsample = 3 * _argsort(one_symbol_key(np.arange(0, size, 3)))
    is_mod1 = sample % 3 == 1
    merged_idx = np.arange(len(nonsample))
    merged_idx += np.searchsorted(
        one_symbol_key(sample[is_mod1]), one_symbol_key(nonsample)
    )
    merged_idx += np.searchsorted(
        two_symbol_key(sample[~is_mod1]), two_symbol_key(nonsample)
    )
    merged = np.full(size, -1)
    merged[merged_idx] = nonsample
    merged[merged < 0] = sample
    return merged


def _argsort(keys: np.ndarray) -> np.ndarray:
    """Argsort `keys`, packing each index into the key's low bits when it fits, which is several times faster."""
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        return np.argsort(keys)
    return np.sort(keys << index_bits | np.arange(len(keys))) & (1 << index_bits) - 1
