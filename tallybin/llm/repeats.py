"""Exact substring deduplication: remove every repeated passage from a corpus using a sharded suffix array.

A *window* is the first `min_bytes` bytes of a suffix. Only suffixes with equal windows need to be co-located, so
suffixes are sharded by their window's *anchor*, or minimizer: the smallest hash among its fixed-length substrings
(Roberts et al., 2004). Consecutive suffixes usually share an anchor and are shuffled together as one *segment*
of text.

1. Count anchors across the corpus. A suffix whose anchor occurs only once cannot be a duplicate.
2. Extract the segments of the remaining *candidate* suffixes. Deduplicate them into one row each, with a count.
3. Split skewed anchors by re-keying on longer anchors, up to the full window.
4. Sort each shard's suffixes with the difference-cover algorithm and compare adjacent windows.

Hashes only determine partitioning. Duplicates are confirmed by comparing bytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybin.llm.common.ragged import (
    Ragged,
    to_byte_view,
    concat_ranges,
    find_true_runs,
)
from tallybin.llm.common.rows import (
    join_results,
    document_key,
    let,
    unused_column_name,
    with_struct_fields,
)
from tallybin.llm.common.words import GOLDEN_RATIO_64
from tallybin.llm.common.workers import map_groups, make_text_udf
from tallybin.llm.suffix_array import build_suffix_array
from tallybin.operators.frames import union_all
from tallybin.operators.joins import lookup_join
from tallybin.sources.storage import (
    materialize,
    materialize_with_cleanup,
    releasing_shuffles,
)

# Bytes hashed or suffix-sorted per batch, sized so that the arrays fit in the CPU cache.
HASH_BATCH_SIZE = 1 << 16
SORT_BATCH_SIZE = 1 << 16

RUNS_TYPE = "array<struct<anchor long, start int, end int, recurs boolean>>"
RANGES_TYPE = "array<struct<start int, end int>>"


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, anchor_load: int = 1 << 18
) -> DataFrame:
    """Add `removed`, the duplicate byte ranges (`start`, exclusive `end`), and `kept`, the remaining bytes.

    A byte of the UTF-8 text is removed if it lies in a substring of `min_bytes` bytes that also occurs elsewhere in
    the input, including same-document and overlapping matches. All occurrences are removed, including the first.
    Ranges are maximal and sorted. They may split a multi-byte character, so `kept` is binary.

    Nothing is removed from null or short texts. A duplicate row counts as another occurrence of its text. Rows with
    a null or duplicate `doc_id` are processed normally. Long texts are not truncated, other columns are preserved,
    and empty input returns no rows. `anchor_load` is the maximum number of bytes that one anchor may send to a task;
    it does not affect the result.
    """
    if not 1 <= min_bytes <= anchor_load <= 1 << 20:
        raise ValueError(
            "min_bytes must be at least 1, and anchor_load between that and 1 MiB"
        )
    spark = docs.sparkSession
    content = F.coalesce("text", F.lit("")).cast("binary")
    texts = docs.select(document_key().alias("key"), content.alias("bytes"))
    with releasing_shuffles(spark):
        duplicates = materialize_with_cleanup(
            spark, lambda: _find_duplicate_ranges(texts, min_bytes, anchor_load)
        )
    spans_col = unused_column_name(docs, "_found")
    spans = F.coalesce(spans_col, F.array().cast(RANGES_TYPE))
    result = F.struct(
        spans.alias("removed"),
        let(content, lambda raw: _remove_spans(raw, spans)).alias("kept"),
    )
    return with_struct_fields(
        join_results(docs, document_key(), duplicates.toDF("key", spans_col)), result
    ).drop(spans_col)


def _find_duplicate_ranges(
    texts: DataFrame, window: int, anchor_load: int
) -> DataFrame:
    initial_anchor_size, *larger_anchor_sizes = sorted(
        {max(1, window // 4), window - window // 12, window}
    )
    candidates = materialize_with_cleanup(
        texts.sparkSession,
        lambda: _find_candidate_runs(texts, window, initial_anchor_size),
    )
    candidate_texts = texts.join(candidates, "key").withColumns(
        {"offset": F.lit(0), "copies": F.lit(1)}
    )
    segments = _rebalance_skewed_anchors(
        _extract_segments(candidate_texts, window),
        window,
        larger_anchor_sizes,
        anchor_load,
    )
    unique_ranges = map_groups(
        segments,
        ["anchor"],
        partial(_unique_suffixes, window=window),
        segments.select("key", F.lit(0).alias("start"), F.lit(0).alias("end")).schema,
        rows=max(1, SORT_BATCH_SIZE // (2 * window)),
    )
    unique_by_doc = unique_ranges.groupBy("key").agg(
        F.collect_list(F.struct("start", "end")).alias("unique")
    )
    duplicate_ranges = _covered_ranges(
        F.col("runs"), F.coalesce("unique", F.array().cast(RANGES_TYPE)), window
    )
    return candidates.join(unique_by_doc, "key", "left").select(
        "key", duplicate_ranges.alias("removed")
    )


def _find_candidate_runs(texts: DataFrame, window: int, anchor_bytes: int) -> DataFrame:
    """Return each document's `runs` of suffixes whose anchor occurs more than once in the corpus."""
    runs = materialize(
        texts.select("key", _anchor_runs(texts, window, anchor_bytes))
    ).select("key", F.inline("runs"))
    anchor_counts = runs.groupBy("anchor").agg(
        F.sum(1 + F.col("recurs").cast("int")).alias("occurrences")
    )
    # Materialize so that both join inputs are plain shuffles, which lets AQE split skewed partitions.
    repeated_anchors = materialize(
        anchor_counts.filter(F.col("occurrences") > 1).select("anchor")
    )
    candidate_runs = runs.join(repeated_anchors, "anchor", "left_semi")
    return candidate_runs.groupBy("key").agg(
        F.collect_list(F.struct("anchor", "start", "end")).alias("runs")
    )


def _anchor_runs(texts: DataFrame, window: int, anchor_bytes: int) -> Column:
    find_runs = partial(anchored_runs, window=window, anchor_bytes=anchor_bytes)
    return make_text_udf(texts.sparkSession, find_runs, RUNS_TYPE)("bytes").alias(
        "runs"
    )


def _extract_segments(texts: DataFrame, window: int) -> DataFrame:
    """Extract the distinct segments of `bytes` given by `runs`. `key` and `offset` locate those that occur once."""
    length = F.col("end") - F.col("start") + (window - 1)
    segments = texts.select(
        "key", "offset", "copies", "bytes", F.inline("runs")
    ).select(
        "anchor",
        F.substring("bytes", F.col("start") + 1, length).alias("bytes"),
        "copies",
        "key.*",
        (F.col("offset") + F.col("start")).alias("offset"),
    )
    key = F.struct(
        [F.min(name).alias(name) for name in texts.schema["key"].dataType.names]
    )
    aggregates = (
        F.sum("copies").alias("copies"),
        key.alias("key"),
        F.min("offset").alias("offset"),
    )
    return materialize(segments.groupBy("anchor", "bytes").agg(*aggregates))


def _rebalance_skewed_anchors(
    segments: DataFrame, window: int, anchor_sizes: list[int], anchor_load: int
) -> DataFrame:
    """Re-key the suffixes of anchors that exceed `anchor_load` bytes, using progressively longer anchors."""
    balanced_parts = []
    for anchor_bytes in anchor_sizes:
        loads = segments.groupBy("anchor").agg(F.sum(F.length("bytes")).alias("load"))
        skewed_anchors = materialize(
            loads.filter(F.col("load") > anchor_load).select("anchor")
        )
        if skewed_anchors.isEmpty():
            break
        balanced_parts.append(
            lookup_join(segments, skewed_anchors, "anchor", "left_anti")
        )
        skewed_segments = lookup_join(
            segments, skewed_anchors, "anchor", "left_semi"
        ).drop("anchor")
        segments = _extract_segments(
            skewed_segments.select(
                "*", _anchor_runs(skewed_segments, window, anchor_bytes)
            ),
            window,
        )
    return union_all([*balanced_parts, segments])


def _unique_suffixes(shard: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return the ranges of suffixes whose window differs from both adjacent windows in the shard's suffix array."""
    text = to_byte_view(shard["bytes"])
    has_window = np.zeros(len(text.values), bool)
    has_window[concat_ranges(text.bounds[:-1], text.lengths - window + 1)] = True
    order = build_suffix_array(text.values)
    order = order[has_window[order]]

    is_unique = has_window & np.repeat(shard["copies"].to_numpy() == 1, text.lengths)
    for start in range(0, len(order), step := max(1, 16 * SORT_BATCH_SIZE // window)):
        suffixes = order[start : start + step + 1]
        prefixes = sliding_window_view(text.values, window)[suffixes]
        matches_next = (prefixes[1:] == prefixes[:-1]).all(axis=1)
        is_unique[suffixes[1:][matches_next]] = is_unique[
            suffixes[:-1][matches_next]
        ] = False

    segment_idx, starts, ends = find_true_runs(Ragged(is_unique, text.bounds))
    shift = shard["offset"].to_numpy()[segment_idx] - text.bounds[segment_idx]
    doc_offsets = [
        pa.array(positions + shift, pa.int32()) for positions in (starts, ends)
    ]
    return pa.record_batch(
        [shard["key"].take(segment_idx), *doc_offsets], ["key", "start", "end"]
    )


def anchored_runs(texts: pa.Array, window: int, anchor_bytes: int) -> pa.Array:
    """Return each text's runs of at most `window` consecutive suffixes that share an anchor.

    `recurs` is true if the anchor occurs again within the run, so the run itself may contain duplicate windows.
    """
    content = to_byte_view(texts)
    stops = np.maximum(content.bounds[1:] - window + 1, content.bounds[:-1])
    chunks = list(
        _iter_runs_by_chunk(
            content.values, np.union1d(content.bounds, stops), window, anchor_bytes
        )
    )
    empty = [(np.zeros(0, np.int64),) * 3 + (np.zeros(0, bool),)]
    anchors, starts, ends, recurs = map(np.concatenate, zip(*(chunks or empty)))
    text_idx = np.searchsorted(content.bounds, starts, side="right") - 1
    has_window = starts < stops[text_idx]
    text_offsets = [
        (positions - content.bounds[text_idx])[has_window].astype(np.int32)
        for positions in (starts, ends)
    ]
    runs = pa.StructArray.from_arrays(
        [anchors[has_window], *text_offsets, recurs[has_window]],
        ["anchor", "start", "end", "recurs"],
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(starts[has_window], content.bounds).astype(np.int32), runs
    )


def _iter_runs_by_chunk(
    data: np.ndarray, boundaries: np.ndarray, window: int, anchor_bytes: int
) -> Iterator[tuple]:
    """Yield the anchors, starts, ends and recurrence flags of the runs in `data`, splitting runs at `boundaries`."""
    hashes_per_window = window - anchor_bytes + 1
    for offset in range(0, len(data) - window + 1, HASH_BATCH_SIZE):
        hashes = data[offset : offset + HASH_BATCH_SIZE + window - 1].astype(np.uint64)
        for shift in _doubling_steps(anchor_bytes):
            hashes = (
                hashes[:-shift] * np.uint64(pow(int(GOLDEN_RATIO_64), shift, 2**64))
                + hashes[shift:]
            )
        hashes *= GOLDEN_RATIO_64
        anchors = hashes
        for shift in _doubling_steps(hashes_per_window):
            anchors = np.minimum(anchors[:-shift], anchors[shift:])

        is_run_start = np.concatenate([[True], anchors[1:] != anchors[:-1]])
        is_run_start[
            boundaries[
                slice(*np.searchsorted(boundaries, [offset, offset + len(anchors)]))
            ]
            - offset
        ] = True
        starts = np.flatnonzero(is_run_start)
        parts_per_run = -(-np.diff(starts, append=len(anchors)) // window)
        starts = (
            np.repeat(starts, parts_per_run) + concat_ranges(0, parts_per_run) * window
        )

        recurs = hashes[hashes_per_window - 1 :] == anchors
        recurs[starts] = False
        ends = np.append(starts[1:], len(anchors))
        yield anchors[starts].view(
            np.int64
        ), offset + starts, offset + ends, np.logical_or.reduceat(recurs, starts)


def _doubling_steps(length: int) -> Iterator[int]:
    """Yield the shifts that build a sliding-window aggregate over `length` positions by repeated doubling."""
    width = 1
    while width < length:
        yield (shift := min(width, length - width))
        width += shift


def _covered_ranges(
    candidate_ranges: Column, unique_ranges: Column, window: int
) -> Column:
    """Return the maximal byte ranges covered by the windows of candidate suffixes that are not unique.

    Each array holds disjoint ranges, and `unique_ranges` lie within `candidate_ranges`. A range in their difference
    therefore starts where a candidate range starts or a unique range ends, and ends where a candidate range ends
    or a unique range starts.
    """
    starts = F.sort_array(F.concat(candidate_ranges["start"], unique_ranges["end"]))
    ends = F.sort_array(F.concat(candidate_ranges["end"], unique_ranges["start"]))
    duplicate_ranges = F.filter(
        F.zip_with(starts, ends, _range), lambda span: span["start"] < span["end"]
    )

    def merge_spans(spans: Column) -> Column:
        def has_gap_before(index: Column) -> Column:
            return F.coalesce(
                F.get(spans, index - 1)["end"] < F.get(spans, index)["start"],
                F.lit(True),
            )

        first_spans = F.filter(spans, lambda _, index: has_gap_before(index))
        last_spans = F.filter(spans, lambda _, index: has_gap_before(index + 1))
        return F.zip_with(first_spans["start"], last_spans["end"], _range)

    return let(
        F.transform(
            duplicate_ranges,
            lambda span: _range(span["start"], span["end"] + (window - 1)),
        ),
        merge_spans,
    )


def _range(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _remove_spans(raw: Column, spans: Column) -> Column:
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(F.length(raw)))
    # Only string arrays can be concatenated in one pass. The casts change the type but not the bytes.
    gaps = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(raw, start + 1, end - start).cast("string"),
    )
    return F.array_join(gaps, "").cast("binary")
