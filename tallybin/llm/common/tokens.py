"""Encode texts as subword token ids with a pretrained tokenizer."""

import os
from array import array
from collections.abc import Callable, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa

from tallybin.llm.common.ragged import Ragged, to_byte_view
from tallybin.llm.common.words import split_words

# A worker clears its word cache once it exceeds this many entries.
WORD_CACHE_SIZE = 1_600_000
MAX_CACHED_WORD_LENGTH = 64

# Tokenizers use far more memory than the resulting ids, so limit the number of texts per call.
TEXTS_PER_CALL = 8192
PACKED_IDS_TYPE = pa.large_binary()

TRAILING_PUNCTUATION = '.,;:!?")#$%&*'

# Excludes the dotted capital I, whose lowercase form ends in a combining mark that merges with following punctuation.
LATIN_LETTERS = frozenset(
    letter for letter in map(chr, range(0x250)) if letter.lower().isalpha()
)

# The word cache is used only if this text encodes identically as a whole and when split into stems and punctuation.
PROBE_TEXT = " Two  words,\tit's 12\r\n\nlines\v\u0301e\f. " + " ".join(
    f"é{mark} Word{mark}." for mark in TRAILING_PUNCTUATION
)


def tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of file `name` in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(folder, name)


class Encoder:
    """A tokenizer loaded from a `tokenizers` JSON file or a SentencePiece model, with a cache of encoded words.

    Intended to be broadcast: the vocabulary is serialized with it, and each worker reuses its cache across tasks.
    """

    def __init__(self, path: str | Path):
        self._definition = Path(path).read_bytes()
        self._is_json = Path(path).suffix == ".json"

    def __getstate__(self) -> dict:
        return {"_definition": self._definition, "_is_json": self._is_json}

    @cached_property
    def _tokenizer(self) -> tuple[Callable, int]:
        if not self._is_json:
            from sentencepiece import SentencePieceProcessor

            processor = SentencePieceProcessor(model_proto=self._definition)
            return (
                lambda texts: processor.encode(texts, num_threads=1),
                processor.vocab_size(),
            )

        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return (
            lambda texts: [
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ],
            tokenizer.get_vocab_size(),
        )

    @cached_property
    def _memory(self) -> dict[str, bytes]:
        return {}

    @cached_property
    def _goes_by_words(self) -> bool:
        parts = [
            part
            for word in PROBE_TEXT.split()
            for part in (
                _strip_trailing_punctuation(word),
                word.removeprefix(_strip_trailing_punctuation(word)),
            )
        ]
        return self._packed([PROBE_TEXT]) == [b"".join(self._packed(parts))]

    @property
    def vocabulary_size(self) -> int:
        return self._tokenizer[1]

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each full text, without adding special tokens."""
        if not self._goes_by_words:
            return self.encode_each(texts)
        unique_words, word_indices = split_words(texts).encoded()
        return word_indices.expand(self._recalled(unique_words))

    def encode_each(self, texts: pa.Array) -> Ragged:
        """Like `encode`, but bypass the cache. Use for texts or words that will not recur."""
        batches = (
            texts[start : start + TEXTS_PER_CALL]
            for start in range(0, max(len(texts), 1), TEXTS_PER_CALL)
        )
        return _unpack_ids(
            pa.concat_arrays(
                [
                    pa.array(self._packed(batch.to_pylist()), PACKED_IDS_TYPE)
                    for batch in batches
                ]
            )
        )

    def _recalled(self, unique_words: pa.Array) -> Ragged:
        """Return the token ids of each word, tokenizing only the stems and suffixes missing from this worker's cache."""
        cache = self._memory
        words = unique_words.to_numpy(zero_copy_only=False).tolist()
        if len(cache) > WORD_CACHE_SIZE:
            cache.clear()
        packed_ids = list(map(cache.get, words))
        miss_indices = [index for index, ids in enumerate(packed_ids) if ids is None]
        uncached_words = [words[index] for index in miss_indices]
        stems = list(map(_strip_trailing_punctuation, uncached_words))
        suffixes = list(map(str.removeprefix, uncached_words, stems))
        uncached_parts = [part for part in {*stems, *suffixes} if part not in cache]
        cache.update(zip(uncached_parts, self._packed(uncached_parts)))
        for index, word, stem, suffix in zip(
            miss_indices, uncached_words, stems, suffixes
        ):
            packed_ids[index] = cache[word] = cache[stem] + cache[suffix]
        for word in {
            key
            for key in uncached_words + uncached_parts
            if len(key) > MAX_CACHED_WORD_LENGTH
        }:
            del cache[word]
        return _unpack_ids(pa.array(packed_ids, PACKED_IDS_TYPE))

    def _packed(self, texts: Sequence[str]) -> list[bytes]:
        encode, _ = self._tokenizer
        batches = (
            texts[start : start + TEXTS_PER_CALL]
            for start in range(0, len(texts), TEXTS_PER_CALL)
        )
        return [array("I", ids).tobytes() for batch in batches for ids in encode(batch)]


def _strip_trailing_punctuation(word: str) -> str:
    """Strip `TRAILING_PUNCTUATION` from `word`, but only if it directly follows a Latin letter."""
    stem = word.rstrip(TRAILING_PUNCTUATION)
    return stem if stem[-1:] in LATIN_LETTERS else word


def _unpack_ids(packed_ids: pa.Array) -> Ragged:
    byte_view = to_byte_view(packed_ids)
    return Ragged(byte_view.values.view(np.uint32), byte_view.bounds // 4)
