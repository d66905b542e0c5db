"""Connected components of a graph given as a DataFrame of edges.

Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014), which converge quickly even for long chains and never add edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.operators.lookups import lookup_join
from candlemill.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to its `root`, the component's smallest node.

    Root nodes have no row of their own in the output.
    """
    edges = materialize(_canonicalise_edges(edges))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def _canonicalise_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from larger `node` to smaller `other`, dropping self-loops and duplicates."""
    oriented = edges.select(F.greatest(*edges.columns), F.least(*edges.columns)).toDF(
        "node", "other"
    )
    return oriented.filter(F.col("node") != F.col("other")).distinct()


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    nodes = (
        _symmetrise_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("least"), F.count("*"))
    )
    nodes = nodes.toDF("node", "least", "degree")
    return nodes.filter(
        (F.col("least") < F.col("node")) & (F.col("degree") > 1)
    ).isEmpty()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.least(F.min("other"), "node").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = _symmetrise_edges(edges)
    edges_to_larger = symmetric_edges.filter(F.col("other") > F.col("node"))
    relinked = lookup_join(edges_to_larger, _min_neighbours(symmetric_edges), ["node"])
    return _canonicalise_edges(relinked.select("other", "least"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = _min_neighbours(edges)
    relinked = lookup_join(edges, min_neighbours, ["node"]).select("other", "least")
    return _canonicalise_edges(relinked.union(min_neighbours))
