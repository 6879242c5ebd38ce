"""Pack documents into training sequences using minimum bin slack (Gupta and Ho, 1999).

Only documents longer than a sequence are split. Sequences are filled one at a time with the combination of
remaining pieces that leaves the least slack, found by subset-sum dynamic programming on a bitset.
"""

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybin.functions.columns import fill_null
from tallybin.llm.common.ragged import lengths_to_offsets, from_bytes, concat_ranges
from tallybin.llm.common.rows import join_results, document_text, unused_column_name
from tallybin.llm.common.tokens import Encoder
from tallybin.llm.common.workers import map_slices
from tallybin.sources.shipping import distribute_package
from tallybin.sources.storage import materialize

ID_TYPE = np.dtype("<u4")

# Each distinct word is looked up once per batch, so a larger batch size than usual is faster here.
TOKENISE_BATCH_BYTES = 4 << 20


def chunk_documents(
    docs: DataFrame, tokenizer: str | Path, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenise each document, append `eos_id`, and split it into pieces of `capacity` tokens (the last may be shorter).

    Returns `doc_id`, `piece` (zero-based index), `start` (token offset), `length`, and `ids` as little-endian
    uint32 values. Other columns are dropped. Null or empty text yields only `eos_id`. Every input row is chunked,
    regardless of length, including rows with null or duplicate ids. Empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(tokenizer))

    def chunk_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens = encoder.value.encode(batch["text"]).followed_by(eos_id)
        piece_counts = -(-tokens.lengths // capacity)
        doc_index = np.repeat(np.arange(len(batch)), piece_counts)
        piece_index = concat_ranges(0, piece_counts)
        length = np.minimum(
            tokens.lengths[doc_index] - piece_index * capacity, capacity
        )
        ids = from_bytes(
            tokens.values.astype(ID_TYPE), lengths_to_offsets(length) * ID_TYPE.itemsize
        )
        columns = [
            batch["doc_id"].take(doc_index),
            piece_index.astype(np.int32),
            piece_index * capacity,
            length,
            ids,
        ]
        return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])

    texts = docs.select(F.col("doc_id").cast("long"), document_text().alias("text"))
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_slices(texts, "text", chunk_batch, schema, TOKENISE_BATCH_BYTES)


def pack_pieces(
    pieces: DataFrame, capacity: int, shard_pieces: int = 100_000
) -> DataFrame:
    """Add `sequence_id` and `offset`, filling each sequence contiguously from offset 0 up to `capacity`.

    Only `length` is read, and every row is assigned, including duplicates. A piece whose length is null,
    non-positive, or at least `capacity` gets its own sequence. The rest are hash-partitioned into shards of
    about `shard_pieces` rows and packed independently; only their lengths are sent to the shards. Pieces of equal
    length are assigned to slots in row order. Other columns are preserved, and empty input returns no rows.
    """
    distribute_package(pieces.sparkSession)
    id_col = unused_column_name(pieces, "_number")
    indexed = materialize(pieces.withColumn(id_col, F.monotonically_increasing_id()))
    packable = indexed.filter(F.col("length").between(1, capacity - 1))
    num_shards = max(1, math.ceil(packable.count() / shard_pieces))
    assignments = (
        packable.select(
            F.col(id_col).alias("number"),
            "length",
            F.pmod(F.xxhash64(id_col), num_shards).alias("shard"),
        )
        .repartition(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _pack_shard(shard, capacity),
            "number long, sequence_id long, offset long",
        )
    )
    defaults = {
        "sequence_id": F.coalesce("sequence_id", id_col),
        "offset": fill_null("offset", 0),
    }
    return (
        join_results(indexed, F.col(id_col), assignments)
        .withColumns(defaults)
        .drop(id_col)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its token `ids`, plus its pieces' `doc_ids` and `lengths` for masking."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


def _pack_shard(shard: pa.Table, capacity: int) -> pa.Table:
    """Pack one shard, using the row id of each sequence's first piece as its `sequence_id`."""
    slots = np.array(
        [
            (length, offset)
            for lengths, num_bins in minimum_slack_bins(
                Counter(shard["length"].to_pylist()), capacity
            )
            for length, offset in list(zip(lengths, lengths_to_offsets(lengths)))
            * num_bins
        ]
    )
    row_ids = np.empty(len(slots), np.int64)
    by_length = shard.sort_by([("length", "ascending"), ("number", "ascending")])
    row_ids[np.argsort(slots[:, 0], kind="stable")] = by_length["number"].to_numpy()
    is_first = slots[:, 1] == 0
    return pa.table(
        {
            "number": row_ids,
            "sequence_id": row_ids[is_first][np.cumsum(is_first) - 1],
            "offset": slots[:, 1],
        }
    )


def minimum_slack_bins(
    length_counts: Counter, capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Pack all pieces in `length_counts`, yielding (piece lengths in a bin, number of identical bins).

    Each bin starts with the longest remaining piece, since it must be placed eventually (Fleszar and Hindi, 2002).
    Otherwise, early bins would exhaust the short pieces and leave long ones that cannot be combined.
    """
    length_counts, sorted_lengths = length_counts.copy(), sorted(length_counts)
    while sorted_lengths:
        longest = sorted_lengths[-1]
        length_counts[longest] -= 1
        lengths = [
            longest,
            *solve_subset_sum(length_counts, sorted_lengths, capacity - longest),
        ]
        length_counts[longest] += 1
        # Removing pieces cannot produce a better combination, so reuse this one while enough pieces remain.
        required_counts = Counter(lengths)
        num_bins = min(
            length_counts[length] // count for length, count in required_counts.items()
        )
        for length, count in required_counts.items():
            length_counts[length] -= count * num_bins
            if not length_counts[length]:
                sorted_lengths.remove(length)
        yield lengths, num_bins


def solve_subset_sum(
    length_counts: Counter, sorted_lengths: list[int], capacity: int
) -> list[int]:
    """Return the piece lengths with the largest sum not exceeding `capacity`, preferring longer pieces."""
    # Bit s of `reachable` is set if a subset of the pieces considered so far sums to s.
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length in reversed(sorted_lengths[: bisect_right(sorted_lengths, capacity)]):
        for _ in range(min(length_counts[length], capacity // length)):
            history.append((length, reachable))
            reachable |= reachable << length & capacity_mask
        if reachable >> capacity:
            break
    selected = []
    remaining = reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        if not prev_reachable >> remaining & 1:
            selected.append(length)
            remaining -= length
    return selected[::-1]
