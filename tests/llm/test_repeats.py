import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallybin.llm.repeats import anchored_runs, remove_repeats
from tallybin.llm.suffix_array import build_suffix_array
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    collect_results,
    has_same_rows,
)
from tests.support import make_large_data_session


def reference_repeated_spans(rows, window_size):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[start : start + window_size]
        for text in texts
        for start in range(len(text) - window_size + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        repeat_mask = bytearray(len(text))
        for start in range(len(text) - window_size + 1):
            if window_counts[text[start : start + window_size]] > 1:
                repeat_mask[start : start + window_size] = b"\1" * window_size
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", repeat_mask)
        ]
        yield doc_id, spans, bytes(
            byte for byte, is_repeated in zip(text, repeat_mask) if not is_repeated
        )


def assert_spans_match_reference(spark, rows, window_size, **options):
    # Use an isolated session because the operator changes a Spark setting while it runs.
    docs_df = documents(make_large_data_session(spark), rows)
    actual = collect_results(
        remove_repeats(docs_df, window_size, **options), "doc_id", "removed", "kept"
    )
    assert has_same_rows(actual, reference_repeated_spans(rows, window_size))
    return {doc_id: spans for doc_id, spans, _ in actual}


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(0, 2), max_size=80))
def test_suffix_array_sorts_all_suffixes(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols, np.int64)).tolist() == expected


def test_identical_windows_share_anchor_regardless_of_offset():
    passage = generate_text(1, 20_000)
    texts = [passage.encode(), b"short", ("é" * 33 + passage).encode()]
    anchor_by_window = {}
    for text, runs in zip(texts, anchored_runs(pa.array(texts), 200, 50).to_pylist()):
        starts = [
            (start, run["anchor"])
            for run in runs
            for start in range(run["start"], run["end"])
        ]
        assert [start for start, _ in starts] == list(range(len(text) - 199))
        assert all(
            anchor_by_window.setdefault(text[start : start + 200], anchor) == anchor
            for start, anchor in starts
        )


def test_removes_only_repeats_of_at_least_200_bytes(spark):
    at_threshold, below_threshold = (
        generate_text(seed, 80).encode("ascii", "replace").decode()[:size]
        for seed, size in ((1, 200), (2, 199))
    )
    repeated_passage = generate_text(3, 60)
    long_text = generate_text(4, 60_000)
    rows = [
        (1, f"A{at_threshold}B{below_threshold}C"),
        (2, f"D{below_threshold}E{at_threshold}F"),
        (3, f"{repeated_passage}|{generate_text(5, 50)}#{repeated_passage}"),
        (4, "x" * 200),
        (5, "y" * 201),
        (6, "ab" * 5000),
        (7, long_text),
        (8, "é" + long_text[100_000:101_000] + "ê"),
        (9, generate_text(6, 20)),
        (10, generate_text(7, 20)),
        (11, generate_text(6, 20) + generate_text(7, 20)),
        *[(12, generate_text(8, 100))] * 2,
        (None, generate_text(9, 100) + repeated_passage),
        *EDGE_CASE_ROWS,
    ]
    spans = assert_spans_match_reference(spark, rows, 200)
    assert spans[1] == [{"start": 1, "end": 201}]
    assert (spans[4], spans[5], spans[11]) == ([], [{"start": 0, "end": 201}], [])


def test_splitting_skewed_anchor_preserves_result(spark):
    rng = random.Random(0)

    def random_text(length):
        return "".join(rng.choices("abé", k=length))

    rows = [
        (doc_id, random_text(12) + "a line in every text" + random_text(12))
        for doc_id in range(300)
    ]
    assert_spans_match_reference(
        spark, rows + [(300, random_text(3000))], 24, anchor_load=100
    )


def test_empty_input_returns_no_rows(spark):
    assert_spans_match_reference(spark, [], 200)


def test_rejects_non_positive_length(spark):
    with pytest.raises(ValueError):
        remove_repeats(documents(spark, []), 0)
