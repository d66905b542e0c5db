"""Connected components over integer node ids, for graphs with many small, dense components.

Each task first contracts its local edges to stars, which avoids shuffling every pair in a dense
component. Rounds of merging and pointer jumping then combine the stars, as in Kiveris et al.,
"Connected Components in MapReduce and Beyond" (2014). The edge count never grows between rounds.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.llm.batches import Batches, rebatch_by_key
from candlemill.llm.tables import stage

MAX_EDGES_IN_MEMORY = 1_000_000
# `home` marks the edge emitted by the task that saw all of a node's edges; at most one per node.
_STAR_SCHEMA = "node long, root long, home boolean"


def find_component_roots(
    edges: DataFrame, edges_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Return `node, root` for a two-column edge list; `root` is the component's smallest node.

    Root nodes have no row of their own in the output.
    """

    def merge_stars(batches: Batches) -> Iterator[pa.RecordBatch]:
        return _contract(rebatch_by_key(batches, "node", edges_in_memory))

    edges = edges.toDF("node", "root").mapInArrow(_contract, _STAR_SCHEMA).drop("home")
    while True:
        stars = stage(
            edges.repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(merge_stars, _STAR_SCHEMA)
        )
        parents = stars.filter("home").select("node", "root").toDF("root", "above")
        if (
            stars.filter(~F.col("home")).isEmpty()
            and stars.join(parents, "root", "semi").isEmpty()
        ):
            return stars.drop("home")
        with_grandparents = stars.join(parents, "root", "left")
        edges = with_grandparents.select(
            "node", F.coalesce("above", "root").alias("root")
        )


def find_local_roots(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-root nodes and, for each, the smallest node in its component."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = np.split(node_indices, 2)
    parent = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        src, dst = parent[src], parent[dst]
        src, dst = src[src != dst], dst[src != dst]
    is_non_root = parent != np.arange(len(nodes))
    return nodes[is_non_root], nodes[parent[is_non_root]]


def _contract(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        src_nodes = batch["node"].to_numpy()
        nodes, roots = find_local_roots(src_nodes, batch["root"].to_numpy())
        yield pa.record_batch(
            {"node": nodes, "root": roots, "home": np.isin(nodes, src_nodes)}
        )
