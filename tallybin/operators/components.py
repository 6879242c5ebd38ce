"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations grows logarithmically with component size, even for a path graph.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybin.operators.joins import lookup_join
from tallybin.sources.storage import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `component`, identified by its smallest node."""
    edges = materialize(_orient_edges(edge_list))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    roots = edges.select(F.col("neighbour").alias("node"), "neighbour").distinct()
    return edges.unionByName(roots).withColumnRenamed("neighbour", "component")


def _orient_edges(edge_list: DataFrame) -> DataFrame:
    """Orient edges from the larger `node` to the smaller `neighbour`, dropping self-loops and duplicates."""
    edges = edge_list.select(
        F.greatest(*edge_list.columns).alias("node"),
        F.least(*edge_list.columns).alias("neighbour"),
    )
    return edges.filter(F.col("node") != F.col("neighbour")).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("neighbour", "node"))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        F.least(F.min("neighbour"), "node").alias("smallest")
    )
    return lookup_join(edges, min_neighbours, "node")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        F.col("neighbour") > F.col("node")
    )
    return _orient_edges(larger_neighbours.select("neighbour", "smallest"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return _orient_edges(
        _with_min_neighbour(edges).select(
            F.explode(F.array("node", "neighbour")), "smallest"
        )
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("neighbour").alias("low"))
    )
    return nodes.filter(
        (F.col("low") < F.col("node")) & (F.col("degree") > 1)
    ).isEmpty()
