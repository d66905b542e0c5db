import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from candlemill.llm.components import find_component_roots, find_local_roots
from tests.llm.corpus import make_df


def brute_force_components(edges):
    """Map each non-root node to its root, the smallest node in its connected component."""
    parent = {}

    def find(node):
        while node in parent:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find, edge))
        if min_root != max_root:
            parent[max_root] = min_root
    return {node: find(node) for node in parent}


@pytest.fixture
def many_partitions(spark):
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    yield
    spark.conf.unset(conf_key)


@given(st.lists(st.tuples(st.integers(-9, 30), st.integers(-9, 30))))
def test_local_roots_match_union_find(edges):
    nodes, roots = find_local_roots(*np.array(edges, np.int64).reshape(-1, 2).T)
    assert dict(zip(nodes.tolist(), roots.tolist())) == brute_force_components(edges)


def test_long_chain_and_star_components_merge_across_partitions(spark, many_partitions):
    chain = random.Random(3).sample(range(1000), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(2000, 2200)),
        (7000, 7000),
    ]
    edges_df = make_df(spark, edges, a=pa.int64(), b=pa.int64()).repartition(8)
    assert dict(find_component_roots(edges_df).collect()) == brute_force_components(
        edges
    )
