"""Detect near-duplicate embeddings within spherical k-means cells (Abbas et al., 2023).

Vectors assigned to a cell (hosts) are compared with all vectors that probe it (visitors). Links use exact cosine
similarity, so the index can only cause false negatives, and it measures its own recall. Identical vectors are
deduplicated before comparison.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybin.functions.columns import is_finite, fill_null
from tallybin.llm.cells import CellIndex, assign_cells, normalize_rows, probe_mask
from tallybin.llm.common.pairs import connected_component_ids
from tallybin.llm.common.rows import join_results
from tallybin.operators.components import connected_components
from tallybin.operators.joins import lookup_join
from tallybin.sources.storage import materialize, materialize_with_cleanup


def group_similar_vectors(
    vectors: DataFrame, threshold: float = 0.95, index: CellIndex = CellIndex()
) -> DataFrame:
    """Add `n_links`, `component_id` (the connected component's minimum `vec_id`) and `kept` (true for that `vec_id`).

    Two rows are linked if the double-precision cosine similarity of their `embedding`s is at least `threshold`.
    Shorter vectors are zero-padded. Duplicate rows link to each other. A row has no links and is kept if its id is
    null or its vector is null, empty, zero or contains a non-finite value. Different vectors with the same id keep
    their own links, but their components may merge through that id. All input rows and columns are preserved, and
    empty input returns no rows. `CellIndex(recall=1)` finds every link.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be a cosine")
    is_valid_vector = F.forall("embedding", lambda x: is_finite(x)) & F.exists(
        "embedding", lambda x: x != 0
    )
    is_eligible = F.col("vec_id").isNotNull() & is_valid_vector

    def compute_components() -> DataFrame:
        distinct_vectors = (
            vectors.filter(is_eligible)
            .groupBy("embedding")
            .agg(
                F.min("vec_id").cast("long").alias("node"), F.count("*").alias("copies")
            )
        )
        members = assign_cells(materialize(distinct_vectors), threshold, index)
        tile_links = (
            _replicate_to_tiles(members, index.block_rows)
            .groupBy("cell", "host_block", "visitor_block")
            .applyInArrow(
                lambda tile: _links_in_tile(tile, threshold),
                "member long, node long, root long, links long",
            )
        )
        tile_links = materialize(tile_links)
        link_counts = tile_links.groupBy("member").agg(F.sum("links").alias("links"))
        components = connected_components(tile_links.select("node", "root"))
        return (
            members.withColumn("digest", _embedding_digest())
            .join(link_counts, "member", "left")
            .join(components, "node", "left")
            .select(
                "digest",
                (fill_null("links", 0) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "node").alias("component_id"),
            )
        )

    join_key = F.when(is_eligible, _embedding_digest())
    joined = join_results(
        vectors,
        join_key,
        materialize_with_cleanup(vectors.sparkSession, compute_components),
        spread_by="vec_id",
    )
    defaults = {
        "n_links": fill_null("n_links", 0),
        "component_id": F.coalesce("component_id", "vec_id"),
    }
    return joined.withColumns(defaults).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )


def _embedding_digest() -> Column:
    """Hash `embedding` to a 128-bit join key, which is much cheaper to shuffle and sort than the vector."""
    return F.concat_ws(
        ":", *[F.hex(F.xxhash64(F.lit(seed), "embedding")) for seed in (0, 1)]
    )


def _replicate_to_tiles(members: DataFrame, block_rows: int) -> DataFrame:
    """Replicate each cell's rows into one tile per (host block, visitor block) pair. Every host is also a visitor."""
    is_home_cell = F.col("cell") == F.col("home")
    # Only hosts need `cells`, so avoid copying the long probe lists of vectors in dense regions to every probed cell.
    probes = members.withColumn("cell", F.explode("cells")).withColumn(
        "cells", F.when(is_home_cell, F.col("cells"))
    )
    block_counts = probes.groupBy("cell").agg(
        F.ceil(F.count_if(is_home_cell) / block_rows).alias("hosts"),
        F.ceil(F.count("*") / block_rows).alias("visitors"),
    )
    probes = lookup_join(
        probes,
        materialize(block_counts.filter("hosts > 0")),
        "cell",
        "inner",
        identity="member",
    )
    host_bucket, visitor_bucket = (
        F.pmod(F.xxhash64("member"), count_col) for count_col in ("hosts", "visitors")
    )
    visitor_blocks = F.when(
        F.col("is_host"), F.sequence(F.lit(0), F.col("visitors") - 1)
    ).otherwise(F.array(visitor_bucket))
    return (
        probes.withColumn(
            "host_block", F.explode(F.sequence(F.lit(0), F.col("hosts") - 1))
        )
        .withColumn("is_host", is_home_cell & (F.col("host_block") == host_bucket))
        .withColumn("visitor_block", F.explode(visitor_blocks))
        .withColumn("is_visitor", F.col("visitor_block") == visitor_bucket)
        .drop("hosts", "visitors")
    )


def _links_in_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each linked member's link count (including duplicates) and minimum reachable node within this tile."""
    unit_vectors = normalize_rows(tile["embedding"])
    cell = tile["cell"][0].as_py()
    member_ids, home_cells, nodes, copies = (
        tile[name].to_numpy() for name in ("member", "home", "node", "copies")
    )
    host_indices, visitor_indices = (
        np.flatnonzero(tile[name].to_numpy()) for name in ("is_host", "is_visitor")
    )

    # Count each pair once: use the lower member id as host within a home cell, and the lower cell for mutual probes.
    is_redundant = (home_cells[visitor_indices] < cell) & probe_mask(
        tile.take(host_indices), tile.select(["home"]).take(visitor_indices)
    )
    is_redundant |= (home_cells[visitor_indices] == cell) & (
        member_ids[host_indices, None] >= member_ids[visitor_indices]
    )
    rows, columns = np.nonzero(
        (unit_vectors[host_indices] @ unit_vectors[visitor_indices].T >= threshold)
        & ~is_redundant
    )
    left = host_indices[rows]
    right = visitor_indices[columns]

    link_counts = np.zeros(len(tile), np.int64)
    np.add.at(link_counts, left, copies[right])
    np.add.at(link_counts, right, copies[left])
    result = {
        "member": member_ids,
        "node": nodes,
        "root": connected_component_ids(nodes, left, right),
        "links": link_counts,
    }
    return pa.table(result).filter(link_counts > 0)
