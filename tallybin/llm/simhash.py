"""Near-duplicate detection with SimHash (Charikar, 2002), comparing 64 fingerprints at a time using bit planes.

Two fingerprints within Hamming distance `radius` differ in at most that many bands (Manku et al., 2007), so only
those that match on some combination of the remaining number of bands are compared. There are no false negatives,
and identical fingerprints are deduplicated before comparison.
"""

from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybin.llm.common.pairs import (
    TILE_KEY,
    connected_component_ids,
    replicate_to_tiles,
)
from tallybin.llm.common.ragged import Ragged, lengths_to_offsets, concat_ranges
from tallybin.llm.common.rows import join_results, document_key, document_text
from tallybin.llm.common.words import split_words
from tallybin.llm.common.workers import group_starts, map_groups, make_text_udf
from tallybin.operators.components import connected_components
from tallybin.operators.joins import lookup_join
from tallybin.sources.storage import materialize, materialize_with_cleanup

BITS = 64
HASH_SEED = 42
ALL_LANES = ~np.uint64(0)

# Number of bit planes processed between early-exit checks on a block.
PLANES_PER_CHECK = 8

# Use more bands when the expected bucket size for random fingerprints exceeds this.
TARGET_BUCKET_SIZE = 512
ROWS_PER_BATCH = 8192


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, block_rows: int = 2048
) -> DataFrame:
    """Add the 64-bit `fingerprint` and `component_id`, the smallest `doc_id` in the row's connected component.

    Fingerprints are connected if they differ in at most `radius` bits. Null texts and texts with no words have
    fingerprint 0 and are matched normally. All rows are returned, including duplicates. Rows with a null id are
    excluded from matching and have no component. Different texts with the same id keep their own fingerprints, but
    their groups may merge through that id. Long texts are not truncated, and empty input returns no rows. A task
    compares at most about 2 * `block_rows` fingerprints at once, which does not affect the result.
    """
    return join_results(
        docs,
        document_key(),
        _build_duplicate_groups(docs, shingle_words, radius, block_rows).drop("rows"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, block_rows: int = 2048
) -> DataFrame:
    """Keep the row with the smallest id in each `group_near_duplicates` group, plus rows with a null id.

    Columns are unchanged. Rows with the same id and text are deduplicated. Each text is shuffled at most once, and
    not at all if the keys to drop are few enough to broadcast.
    """
    groups = _build_duplicate_groups(docs, shingle_words, radius, block_rows)
    is_canonical = F.col("key.doc_id").eqNullSafe(F.col("component_id"))
    has_duplicates = F.col("rows") > 1
    keyed_docs = docs.select(document_key().alias("key"), F.struct("*").alias("row"))
    deduplicated = keyed_docs.join(
        materialize(groups.filter(~is_canonical | has_duplicates).select("key")),
        "key",
        "left_anti",
    )
    if not (
        duplicate_keys := materialize(
            groups.filter(is_canonical & has_duplicates).select("key")
        )
    ).isEmpty():
        deduplicated = deduplicated.union(
            keyed_docs.join(duplicate_keys, "key", "left_semi")
            .groupBy("key")
            .agg(F.first("row"))
        )
    return deduplicated.select("row.*")


def _build_duplicate_groups(
    docs: DataFrame, shingle_words: int, radius: int, block_rows: int
) -> DataFrame:
    """Return each distinct (id, text) `key` with its row count (`rows`), `fingerprint` and `component_id`."""
    if shingle_words < 1 or not 0 <= radius < BITS:
        raise ValueError(
            "shingle_words must be at least 1, and radius between 0 and 63"
        )
    spark = docs.sparkSession
    simhash_udf = make_text_udf(
        spark, partial(fingerprints, shingle_words=shingle_words), "long"
    )

    def build_groups() -> DataFrame:
        simhashes = docs.select(
            document_key().alias("key"),
            simhash_udf(document_text()).alias("fingerprint"),
        )
        simhashes = materialize(
            simhashes.groupBy(simhashes.columns).agg(F.count("*").alias("rows"))
        )
        by_fingerprint = simhashes.filter(F.col("key.doc_id").isNotNull()).groupBy(
            "fingerprint"
        )
        nodes = materialize(
            by_fingerprint.agg(F.min("key.doc_id").cast("long").alias("node"))
        )
        components = connected_components(
            find_near_duplicate_edges(nodes, radius, block_rows)
        )
        component_lookup = nodes.join(components, "node", "left")
        component_lookup = component_lookup.select(
            "fingerprint", F.coalesce("component", "node").alias("component")
        )
        component_id = F.when(
            F.col("key.doc_id").isNotNull(), F.col("component")
        ).alias("component_id")
        return lookup_join(
            simhashes, component_lookup, "fingerprint", identity="key"
        ).select("key", "rows", "fingerprint", component_id)

    return materialize_with_cleanup(spark, build_groups)


def fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute each text's SimHash: the bits that are set in more than half of its shingles' XXH64 hashes.

    Shingles are word n-grams, ASCII-lowercased and joined by a space. A text with fewer than `shingle_words` words
    forms a single shingle.
    """
    words = split_words(pc.ascii_lower(texts))
    word_counts = np.diff(words.bounds)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    starts = concat_ranges(words.bounds[:-1], shingle_counts)
    stops = np.repeat(words.bounds[1:], shingle_counts)
    parts = [
        words.values.take(pa.array(starts + offset, mask=starts + offset >= stops))
        for offset in range(shingle_words)
    ]
    shingles = pc.binary_join_element_wise(*parts, " ", null_handling="skip").cast(
        pa.binary()
    )
    digests = map(
        xxhash.xxh64_intdigest,
        shingles.to_numpy(zero_copy_only=False),
        repeat(HASH_SEED),
    )
    hashes = np.fromiter(digests, np.uint64, len(shingles))
    bounds = lengths_to_offsets(shingle_counts)
    result = np.zeros(len(texts), np.uint64)
    for bit in np.arange(BITS, dtype=np.uint64):
        votes = Ragged(hashes >> bit & np.uint64(1), bounds).sums()
        result |= (2 * votes > shingle_counts).astype(np.uint64) << bit
    return pa.array(result.view(np.int64))


def find_near_duplicate_edges(
    nodes: DataFrame, radius: int, block_rows: int
) -> DataFrame:
    """Return `node` pairs that span the connected components of the near-duplicate graph of distinct fingerprints."""
    masks = build_band_masks(radius, nodes.count())
    bucket_keys = [
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(F.lit(mask)))
        for mask in masks
    ]
    bucketed = nodes.withColumn("cell", F.explode(F.array(bucket_keys)))
    tiles = replicate_to_tiles(bucketed, F.col("fingerprint"), block_rows)
    find_edges = partial(_find_edges_in_tiles, radius=radius)
    return map_groups(
        tiles,
        TILE_KEY,
        find_edges,
        "node long, root long",
        ROWS_PER_BATCH,
        order=["side"],
    )


def build_band_masks(radius: int, fingerprint_count: int) -> list[int]:
    """Build signed bit masks such that any two fingerprints within `radius` are equal under at least one mask."""
    bands_per_mask = 1
    while (
        bands_per_mask < 3
        and fingerprint_count >> BITS * bands_per_mask // (radius + bands_per_mask)
        > TARGET_BUCKET_SIZE
    ):
        bands_per_mask += 1
    bands = [
        sum(1 << int(bit) for bit in band)
        for band in np.array_split(np.arange(BITS), radius + bands_per_mask)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(bands, bands_per_mask)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _find_edges_in_tiles(tiles: pa.RecordBatch, radius: int) -> pa.RecordBatch:
    rows = np.arange(len(tiles))
    side = tiles["side"].to_numpy()

    def get_group_ends(keys: tuple[str, ...]) -> np.ndarray:
        bounds = np.append(group_starts(tiles, keys), len(tiles))
        return np.repeat(bounds[1:], np.diff(bounds))

    candidate_starts = np.where(
        side == 0, rows + 1, get_group_ends((*TILE_KEY, "side"))
    )
    values = tiles["fingerprint"].to_numpy().view(np.uint64)
    nodes = tiles["node"].to_numpy()
    roots = connected_component_ids(
        nodes,
        *find_hamming_pairs(values, candidate_starts, get_group_ends(TILE_KEY), radius),
    )
    return pa.record_batch(
        [nodes[roots != nodes], roots[roots != nodes]], ["node", "root"]
    )


def to_bit_planes(values: np.ndarray) -> np.ndarray:
    """Transpose `values` into bit planes: bit l of element [p, b] is bit p of value 64 * b + l."""
    padded = np.concatenate([values, np.zeros(-len(values) % BITS, np.uint64)])
    bits = np.unpackbits(padded.view(np.uint8), bitorder="little").reshape(-1, BITS)
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        np.uint64
    )


def find_hamming_pairs(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray, radius: int
) -> tuple[np.ndarray, ...]:
    """Return the row indices i and j, with `starts[i] <= j < stops[i]`, whose values differ in at most `radius` bits.

    Each row is compared with a block of 64 candidates, one per bit lane. Distances accumulate in bit-sliced counters,
    one word per binary digit, initialized so that a lane overflows when it exceeds the radius. A carry-save adder
    processes two planes at a time, and a block is pruned once all of its lanes are rejected.
    """
    planes = to_bit_planes(values)
    blocks_per_row = np.where(
        starts < stops, (stops - 1) // BITS - starts // BITS + 1, 0
    )
    row, block = np.repeat(np.arange(len(values)), blocks_per_row), concat_ranges(
        starts // BITS, blocks_per_row
    )
    rejected = _low_bits_mask(starts[row] - BITS * block) | ~_low_bits_mask(
        stops[row] - BITS * block
    )
    counter_bits = max(1, radius.bit_length())
    initial_count = 2**counter_bits - 1 - radius
    counters = [
        np.full(len(row), ALL_LANES if initial_count >> bit & 1 else 0, np.uint64)
        for bit in range(counter_bits)
    ]

    for first_plane in range(0, BITS, PLANES_PER_CHECK):
        row_values = values[row]
        diffs = [
            planes[plane][block]
            ^ (row_values >> np.uint64(plane) & np.uint64(1)) * ALL_LANES
            for plane in range(first_plane, first_plane + PLANES_PER_CHECK)
        ]
        for left, right in zip(diffs[::2], diffs[1::2]):
            half_sum = left ^ right
            counters[0], carry = (
                counters[0] ^ half_sum,
                left & right | counters[0] & half_sum,
            )
            for bit in range(1, counter_bits):
                counters[bit], carry = counters[bit] ^ carry, counters[bit] & carry
            rejected |= carry
        active_idx = np.flatnonzero(rejected != ALL_LANES)
        row, block, rejected, *counters = (
            array[active_idx] for array in (row, block, rejected, *counters)
        )

    pair_idx, lane = np.divmod(
        np.flatnonzero(np.unpackbits((~rejected).view(np.uint8), bitorder="little")),
        BITS,
    )
    return row[pair_idx], BITS * block[pair_idx] + lane


def _low_bits_mask(num_bits: np.ndarray) -> np.ndarray:
    return np.where(
        num_bits >= BITS,
        ALL_LANES,
        ~(ALL_LANES << np.clip(num_bits, 0, BITS - 1).astype(np.uint64)),
    )
