import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallybin.llm.common.tokens import TRAILING_PUNCTUATION, Encoder, tokenizer_path
from tallybin.llm.packing import (
    assemble_sequences,
    chunk_documents,
    solve_subset_sum,
    minimum_slack_bins,
    pack_pieces,
)
from tallybin.llm.queries import PACKING_TOKENIZER
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    collect_results,
    has_same_rows,
)


def reference_token_ids(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(str(tokenizer_path(tokenizer_name)))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def sequence_sizes(assignments):
    """Return each sequence's token count, asserting that its chunks are contiguous from offset 0."""
    sizes = defaultdict(int)
    for sequence_id, offset, length in sorted(assignments):
        assert offset == sizes[sequence_id]
        sizes[sequence_id] += length
    return list(sizes.values())


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_tokenization(name):
    rng = random.Random(0)
    parts = [
        *" \t\n\r\v\f\x1c\x85\u00a0\u0301'sΣİe1.𝒳",
        *',!"#é',
        "it's",
        "<|endoftext|>",
        "Word",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(20))) for _ in range(1000)]
    texts += [
        f"a{chr(code_point)}{punctuation}"
        for code_point in range(0x300)
        for punctuation in TRAILING_PUNCTUATION
    ]
    encoder = Encoder(tokenizer_path(name))
    expected = reference_token_ids(name, texts)
    for start in (0, 500):
        actual = encoder.encode(pa.array(texts)[start:])
        assert [actual[i].tolist() for i in range(len(actual))] == expected[start:]


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=9), st.integers(0, 60))
def test_subset_sum_maximizes_total_within_capacity(lengths, capacity):
    selected = solve_subset_sum(Counter(lengths), sorted(set(lengths)), capacity)
    subset_sums = (
        sum(subset)
        for size in range(len(lengths) + 1)
        for subset in combinations(lengths, size)
    )
    assert Counter(selected) <= Counter(lengths)
    assert sum(selected) == max(total for total in subset_sums if total <= capacity)


def test_minimum_slack_uses_fewer_bins_than_first_fit_decreasing():
    assert list(minimum_slack_bins(Counter({4: 2, 3: 4}), 10)) == [([4, 3, 3], 2)]


def test_sequences_contain_every_token_once_and_are_nearly_full(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, generate_text(doc_id, rng.randint(1, 90))) for doc_id in range(200)
    ] + [(200, generate_text(0, 20_000)), *EDGE_CASE_ROWS]
    expected = [
        (doc_id, start // 64, start, [*ids, 0][start : start + 64])
        for (doc_id, _), ids in zip(
            rows, reference_token_ids(PACKING_TOKENIZER, [text for _, text in rows])
        )
        for start in range(0, len(ids) + 1, 64)
    ]
    packed_df = pack_pieces(
        chunk_documents(
            documents(spark, rows), tokenizer_path(PACKING_TOKENIZER), 64, 0
        ),
        64,
    )
    packed_rows = packed_df.collect()
    chunks = [
        (row.doc_id, row.piece, row.start, np.frombuffer(row.ids, "<u4").tolist())
        for row in packed_rows
    ]
    assert has_same_rows(chunks, expected)
    sizes = sequence_sizes(
        (row.sequence_id, row.offset, row.length) for row in packed_rows
    )
    assert max(sizes) <= 64 and len(sizes) <= math.ceil(sum(sizes) / 64) + 3

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_rows
    )


def test_duplicate_rows_are_sharded_and_invalid_lengths_are_packed_separately(
    large_spark,
):
    chunks_df = documents(
        large_spark, zip([5] * 400 + [None, 0, 10, 11]), "length long"
    )
    assignments = collect_results(
        pack_pieces(chunks_df, 10, shard_pieces=100), "sequence_id", "offset", "length"
    )
    sizes = Counter(
        sequence_sizes(
            (sequence_id, offset, length or 0)
            for sequence_id, offset, length in assignments
        )
    )
    assert (sizes[0], sizes[11], 2 * sizes[10] + sizes[5]) == (2, 1, 402) and sizes[
        5
    ] <= 4


def test_empty_input_returns_no_chunks(spark):
    assert pack_pieces(
        chunk_documents(documents(spark, []), tokenizer_path(PACKING_TOKENIZER), 8, 0),
        8,
    ).isEmpty()


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=10))
def test_each_bin_minimizes_slack_given_remaining_chunks(lengths):
    remaining = sorted(lengths)
    for bin_lengths in (
        pattern
        for pattern, count in minimum_slack_bins(Counter(lengths), 30)
        for _ in range(count)
    ):
        longest = remaining.pop()
        totals = (
            longest + sum(subset)
            for size in range(len(remaining) + 1)
            for subset in combinations(remaining, size)
        )
        assert bin_lengths[0] == longest and sum(bin_lengths) == max(
            total for total in totals if total <= 30
        )
        for length in bin_lengths[1:]:
            remaining.remove(length)
    assert not remaining
