"""Pairwise comparison of rows within a cell, with large cells split across tasks.

An oversized cell is split into blocks, and each pair of blocks forms a tile. Every pair of rows in the cell then
belongs to exactly one tile. A tile emits connected components rather than every matching pair.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybin.operators.joins import lookup_join

TILE_KEY = ("cell", "low_block", "high_block")


def replicate_to_tiles(
    members: DataFrame, row_key: Column, block_rows: int
) -> DataFrame:
    """Replicate each row of `members` to the tiles of its `cell`. `row_key` must be unique within a cell.

    `side` is 0 in a single-block tile, whose rows should be compared with each other. Otherwise it is -1 or 1,
    and rows should be compared with those on the opposite side.
    """
    block_counts = members.groupBy("cell").agg(
        F.ceil(F.count("*") / block_rows).cast("int").alias("blocks")
    )
    joined_df = lookup_join(
        members, block_counts.filter(F.col("blocks") > 1), "cell"
    ).fillna(1, ["blocks"])
    assigned_df = joined_df.withColumn(
        "own", F.pmod(F.xxhash64(row_key), "blocks").cast("int")
    )
    return assigned_df.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    ).select(
        *members.columns,
        F.least("own", "other").alias("low_block"),
        F.greatest("own", "other").alias("high_block"),
        F.signum(F.col("own") - F.col("other")).cast("int").alias("side"),
    )


def connected_component_ids(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest id in each row's connected component, given edges between row indices `left` and `right`."""
    unique_ids, nodes = np.unique(ids, return_inverse=True)
    parents = np.arange(len(unique_ids))
    left = nodes[left]
    right = nodes[right]
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        left, right = parents[left], parents[right]
    return unique_ids[parents[nodes]]
