"""Partition vectors into overlapping spherical k-means cells for approximate similarity search.

A vector's `home` is the cell of its nearest centroid. It also probes every cell whose boundary is within the probe
radius (`reach`), and two vectors are a candidate pair if either probes the other's home cell. Boundaries are closer
in dense regions, so vectors there probe more cells. The radius grows until an exact search confirms the target recall.

One sample supports a limited number of centroids. If the corpus needs more, each cell is split by its own k-means,
level by level (hierarchical k-means), to maintain the target cell size.
"""

import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybin.llm.common.ragged import Ragged, lengths_to_offsets
from tallybin.llm.common.workers import map_batches
from tallybin.operators.joins import lookup_join
from tallybin.sources.shipping import distribute_package
from tallybin.sources.storage import materialize, materialize_with_cleanup

log = logging.getLogger(__name__)

ASSIGN_BATCH_SIZE = 1024
ROWS_PER_CENTROID = 8

# The probe radius grows by this factor whenever recall is below the target.
RADIUS_GROWTH_FACTOR = 1.4

# Allows for float32 rounding error in cosine similarities at a cell boundary.
TOLERANCE = 1e-5


@dataclass(frozen=True)
class CellIndex:
    """Index settings. Each k-means is fitted on up to `sample_rows` sampled vectors, at least eight per centroid.

    Each cell is the home cell of about `cell_rows` vectors. `recall` is the fraction of similar pairs that must be
    found, measured by an exact search of `audit_rows` sampled vectors against all others. A `recall` of 1 is
    geometrically exact, and in high dimensions costs nearly as much as an all-pairs comparison. A task compares at
    most about twice `block_rows` vectors at once, which does not affect the result.
    """

    sample_rows: int = 65_536
    cell_rows: int = 256
    recall: float = 0.98
    audit_rows: int = 2048
    iterations: int = 8
    block_rows: int = 1536
    seed: int = 0

    @property
    def fan_out(self) -> int:
        """The maximum number of centroids in a single k-means."""
        return max(2, math.ceil(self.sample_rows / ROWS_PER_CENTROID))

    def levels(self, num_vectors: int) -> int:
        return (
            1
            if num_vectors <= self.fan_out * self.cell_rows
            else 1 + self.levels(math.ceil(num_vectors / self.fan_out))
        )

    def centroids(self, num_vectors: int, sample_size: int, levels: int) -> int:
        """Return this level's centroid count, assuming equal fan-out across this and the remaining `levels`."""
        return min(
            math.ceil((num_vectors / self.cell_rows) ** (1 / levels)),
            math.ceil(sample_size / ROWS_PER_CENTROID),
        )


def assign_cells(distinct: DataFrame, threshold: float, index: CellIndex) -> DataFrame:
    """Add each valid `embedding`'s `home` cell, probed `cells` and `member` id, materialized to keep them stable."""
    if not 0 < index.recall <= 1:
        raise ValueError("recall must be above 0 and at most 1")
    spark = distinct.sparkSession
    count = distinct.count()
    distribute_package(spark)
    sample = normalize_rows(
        _sample(distinct.select("embedding"), count, index.sample_rows, index.seed)[0]
    ).astype(np.float32)
    num_centroids = index.centroids(count, len(sample), index.levels(count))
    centroids = spark.sparkContext.broadcast(
        spherical_kmeans(sample, num_centroids, index.iterations)
    )

    # Similar vectors are at most `max_reach` apart. Their distance across any one boundary is typically much smaller.
    max_reach = math.sqrt(2 - 2 * threshold)
    reach = max_reach if index.recall == 1 else max_reach / math.sqrt(sample.shape[1])
    while True:
        members = materialize_with_cleanup(
            spark,
            partial(
                _assign_to_centroids,
                distinct,
                centroids,
                index,
                index.levels(count),
                reach,
            ),
        )
        # Use a different seed so that the query sample is independent of the centroids' training sample.
        sample_queries = partial(
            _sample, members, count, index.audit_rows, index.seed + 1
        )
        recall = (
            1.0
            if reach == max_reach
            else link_recall(members, sample_queries(), threshold)
        )
        log.info("at a reach of %.4f, %.4f of the links are found", reach, recall)
        if recall >= index.recall:
            return members
        reach = min(max_reach, RADIUS_GROWTH_FACTOR * reach)


def link_recall(members: DataFrame, query_sample: pa.Table, threshold: float) -> float:
    """Return the fraction of the true similar pairs of `query_sample` that are candidate pairs, or 1 if it has none.

    Uses the lower of micro-averaged and per-query macro-averaged recall, so a dense cluster cannot mask other misses.
    """
    broadcast_queries = members.sparkSession.sparkContext.broadcast(query_sample)

    def count_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = broadcast_queries.value
        unit_vectors, (num_links, num_found) = normalize_rows(
            queries["embedding"]
        ), np.zeros((2, len(queries)), np.int64)
        for batch in batches:
            for rows in (
                batch[start : start + ASSIGN_BATCH_SIZE]
                for start in range(0, len(batch), ASSIGN_BATCH_SIZE)
            ):
                is_link = (
                    unit_vectors @ _normalize_like(rows["embedding"], unit_vectors).T
                    >= threshold
                )
                is_link &= (
                    queries["member"].to_numpy()[:, None] != rows["member"].to_numpy()
                )
                query_indices = np.flatnonzero(is_link.any(axis=1))
                row_indices = np.flatnonzero(is_link.any(axis=0))
                endpoints = (queries.take(query_indices), rows.take(row_indices))
                is_link = is_link[query_indices][:, row_indices]
                num_links[query_indices] += is_link.sum(axis=1)
                num_found[query_indices] += (
                    is_link & (probe_mask(*endpoints) | probe_mask(*endpoints[::-1]).T)
                ).sum(axis=1)
        yield pa.record_batch(
            [np.arange(len(queries)), num_links, num_found], ["place", "links", "met"]
        ).filter(num_links > 0)

    counts_df = (
        map_batches(members, count_links, "place long, links long, met long")
        .groupBy("place")
        .sum("links", "met")
    )
    recall_df = counts_df.toDF("place", "links", "met").selectExpr(
        "least(sum(met) / sum(links), avg(met / links), 1)"
    )
    return recall_df.first()[0]


def probe_mask(
    members: pa.Table | pa.RecordBatch, targets: pa.Table | pa.RecordBatch
) -> np.ndarray:
    """Return a boolean matrix that is true where a member probes or shares a target's home cell."""
    home_cells, inverse = np.unique(targets["home"].to_numpy(), return_inverse=True)
    probed = (
        pc.index_in(pc.list_flatten(members["cells"]), pa.array(home_cells))
        .fill_null(len(home_cells))
        .to_numpy()
    )
    mask = np.zeros((len(members), len(home_cells) + 1), bool)
    mask[
        np.repeat(
            np.arange(len(members)), pc.list_value_length(members["cells"]).to_numpy()
        ),
        probed,
    ] = True
    return mask.take(inverse, axis=1)


def _sample(rows: DataFrame, count: int, size: int, seed: int) -> pa.Table:
    """Deterministically sample `size` of the `count` rows, prefiltering by hash so that only a subset is sorted."""
    sample_key = F.pmod(F.xxhash64("embedding", F.lit(seed)), 2**62)
    return (
        rows.filter(sample_key / 2**62 < (2 * size + 100) / max(count, 1))
        .orderBy(sample_key)
        .limit(size)
        .toArrow()
    )


def _assign_to_centroids(
    distinct: DataFrame,
    centroids: Broadcast,
    index: CellIndex,
    levels: int,
    reach: float,
) -> DataFrame:
    def assign_batch(embeddings: pa.Array) -> pa.Array:
        home_cells, probe_cells = find_probe_cells(
            _normalize_like(embeddings, centroids.value), centroids.value, reach
        )
        return pa.StructArray.from_arrays(
            [home_cells, _to_list_array(probe_cells)], ["home", "cells"]
        )

    assignment = F.arrow_udf(assign_batch, "home long, cells array<long>")(
        "embedding"
    ).alias("placed")
    members = distinct.select(
        "*", assignment, F.monotonically_increasing_id().alias("member")
    )
    members = members.select(*distinct.columns, "member", "placed.*")
    for remaining_levels in range(levels - 1, 0, -1):
        members = _refine_cells(materialize(members), index, remaining_levels, reach)
    return members


def _refine_cells(
    members: DataFrame, index: CellIndex, levels: int, reach: float
) -> DataFrame:
    """Split each cell according to its size, and assign each member to subcells of all the `cells` it probes.

    A task holds either one cell's sample, or its centroids and one block of its members. Centroids are not broadcast.
    """
    rows = members.select(
        "member", "embedding", "home", F.explode("cells").alias("cell")
    )
    is_home = F.col("cell") == F.col("home")
    num_blocks = F.ceil(F.count("*") / index.sample_rows).alias("blocks")
    cell_sizes = materialize(
        rows.groupBy("cell")
        .agg(F.count_if(is_home).alias("count"), num_blocks)
        .filter("count > 0")
    )
    rows = lookup_join(rows, cell_sizes, "cell", "inner", identity="member")
    rows = rows.withColumn("draw", F.xxhash64("embedding", "cell", F.lit(index.seed)))
    rows = rows.withColumn("block", F.pmod("draw", "blocks"))
    is_sampled = is_home & (
        F.pmod("draw", F.ceil(F.col("count") / index.sample_rows)) == 0
    )
    subcells = (
        rows.filter(is_sampled)
        .groupBy("cell")
        .applyInArrow(
            lambda sample: _split_cell(sample, index, levels),
            "cell long, blocks long, part long, centroid array<float>",
        )
    )
    subcells = subcells.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    partial_assignments = (
        rows.groupBy("cell", "block")
        .cogroup(subcells.groupBy("cell", "block"))
        .applyInArrow(
            lambda block, block_subcells: _assign_subcells(
                block, block_subcells, index, reach
            ),
            "member long, home long, cells array<long>",
        )
    )
    assignments = partial_assignments.groupBy("member").agg(
        F.max("home").alias("home"), F.flatten(F.collect_list("cells")).alias("cells")
    )
    return members.drop("home", "cells").join(assignments, "member")


def _split_cell(sample: pa.Table, index: CellIndex, levels: int) -> pa.Table:
    """Fit k-means on one cell's sample and return its subcells, numbered from 0, with their centroids."""
    cell_id, count, num_blocks = (
        sample[name][0].as_py() for name in ("cell", "count", "blocks")
    )
    unit_vectors = normalize_rows(
        sample.sort_by("draw")["embedding"][: index.sample_rows]
    ).astype(np.float32)
    num_centroids = index.centroids(count, len(unit_vectors), levels)
    centroids = spherical_kmeans(unit_vectors, num_centroids, index.iterations)
    return pa.table(
        {
            "cell": np.full(num_centroids, cell_id),
            "blocks": np.full(num_centroids, num_blocks),
            "part": np.arange(num_centroids),
            "centroid": _to_list_array(
                Ragged(
                    centroids.ravel(),
                    np.arange(num_centroids + 1) * unit_vectors.shape[1],
                )
            ),
        }
    )


def _assign_subcells(
    block: pa.Table, subcells: pa.Table, index: CellIndex, reach: float
) -> pa.Table:
    """Assign a block of one cell's members to the `subcells` they probe. A cell with an empty sample is not split."""
    home_cells = np.zeros(len(block), np.int64)
    probe_cells = Ragged(home_cells, np.arange(len(block) + 1))
    parent_cells = block["cell"].to_numpy()
    if len(block) and len(subcells):
        centroids = (
            pc.list_flatten(subcells.sort_by("part")["centroid"])
            .to_numpy()
            .reshape(len(subcells), -1)
        )
        home_cells, probe_cells = find_probe_cells(
            _normalize_like(block["embedding"], centroids), centroids, reach
        )
    id_offset = parent_cells[:1] * index.fan_out
    home_cells = pa.array(
        id_offset + home_cells, mask=block["home"].to_numpy() != parent_cells
    )
    probe_lists = _to_list_array(
        Ragged(id_offset + probe_cells.values, probe_cells.bounds)
    )
    return pa.table(
        {"member": block["member"], "home": home_cells, "cells": probe_lists}
    )


def find_probe_cells(
    unit_vectors: np.ndarray, centroids: np.ndarray, reach: float
) -> tuple[np.ndarray, Ragged]:
    """Return each vector's home cell, and all cells whose boundary with that cell is within `reach` of the vector."""
    home_cells, probe_cells, counts = [], [], []
    for batch in _iter_batches(unit_vectors):
        similarities = batch @ centroids.T
        home_cells.append(similarities.argmax(axis=1))
        centroid_distances = np.sqrt(
            np.maximum(2 - 2 * centroids[home_cells[-1]] @ centroids.T, 0) + TOLERANCE
        )
        is_probed = (
            similarities.max(axis=1, keepdims=True) - similarities
            <= reach * centroid_distances + TOLERANCE
        )
        probe_cells.append(np.flatnonzero(is_probed) % len(centroids))
        counts.append(is_probed.sum(axis=1))
    return np.concatenate(home_cells), Ragged(
        np.concatenate(probe_cells), lengths_to_offsets(np.concatenate(counts))
    )


def spherical_kmeans(
    unit_vectors: np.ndarray, count: int, iterations: int
) -> np.ndarray:
    """Fit `count` unit-norm centroids, initialized from the first rows of the already shuffled `unit_vectors`."""
    centroids = unit_vectors[:count].copy()
    for _ in range(iterations if count else 0):
        sums = np.zeros_like(centroids)
        np.add.at(
            sums,
            np.concatenate(
                [
                    (batch @ centroids.T).argmax(axis=1)
                    for batch in _iter_batches(unit_vectors)
                ]
            ),
            unit_vectors,
        )
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def normalize_rows(
    embeddings: pa.Array | pa.ChunkedArray, min_dim: int = 1
) -> np.ndarray:
    """Convert non-zero vectors to an L2-normalized float64 matrix with one row per vector."""
    lengths = pc.list_value_length(embeddings).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=min_dim)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        embeddings
    ).to_numpy()
    # Scaling by a power of two is exact, and prevents overflow or underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _normalize_like(
    embeddings: pa.Array | pa.ChunkedArray, reference: np.ndarray
) -> np.ndarray:
    """L2-normalize `embeddings` and match the dimension and dtype of `reference`."""
    dim = reference.shape[1]
    return normalize_rows(embeddings, dim)[:, :dim].astype(reference.dtype)


def _iter_batches(vectors: np.ndarray) -> Iterator[np.ndarray]:
    return (
        vectors[start : start + ASSIGN_BATCH_SIZE]
        for start in range(0, len(vectors), ASSIGN_BATCH_SIZE)
    )


def _to_list_array(ragged: Ragged) -> pa.Array:
    return pa.ListArray.from_arrays(ragged.bounds.astype(np.int32), ragged.values)
