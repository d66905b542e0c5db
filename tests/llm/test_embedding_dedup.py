import math

import numpy as np
import pyarrow as pa
import pytest

from candlemill.llm.embedding_dedup import (
    Tile,
    embedding_components,
    compute_principal_axes,
    prune_candidates,
)
from tests.llm.corpus import make_df, sort_rows, collect_sorted, with_clashing_columns
from tests.llm.test_components import brute_force_components


def vectors(spark, rows):
    df = make_df(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))
    return with_clashing_columns(df).repartition(3)


def generate_clustered_embeddings(n_rows):
    """Generate clusters with cosine similarities on both sides of 0.9.

    One cluster holds a third of the rows, and some rows are exact duplicates.
    """
    rng = np.random.default_rng(7)
    centroids = rng.normal(size=(n_rows // 8, 24)) * np.geomspace(3, 0.3, 24)
    cluster_ids = np.where(
        np.arange(n_rows) % 3, rng.integers(len(centroids), size=n_rows), 0
    )
    matrix = centroids[cluster_ids] + rng.normal(size=(n_rows, 24)) * 0.45
    matrix[-20:] = matrix[0]
    return matrix


@pytest.mark.parametrize("n_rows, tile_rows", [(1500, 700), (300, 40)])
def test_degrees_and_components_match_brute_force(spark, n_rows, tile_rows):
    matrix = generate_clustered_embeddings(n_rows)
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(n_rows, dtype=bool)
    roots = brute_force_components(np.argwhere(adjacency).tolist())
    expected = [(i, int(adjacency[i].sum()), roots.get(i, i)) for i in range(n_rows)]
    df = vectors(spark, list(enumerate(matrix.tolist())))
    assert collect_sorted(
        embedding_components(df, tile_values=24 * tile_rows)
    ) == sort_rows(expected)


def test_leading_dimensions_prune_dissimilar_vectors(spark):
    matrix = np.random.default_rng(1).normal(size=(400, 64))
    matrix[399] = matrix[5] * 3
    principal_axes = compute_principal_axes(
        vectors(spark, list(enumerate(matrix.tolist())))
    )
    tile = Tile(pa.array(matrix.tolist()), principal_axes)
    rows, columns = prune_candidates(
        tile, np.arange(200), tile, np.arange(200, 400), 0.9
    )
    assert max(principal_axes.stops) < 48 and (rows.tolist(), columns.tolist()) == (
        [5],
        [399],
    )


def test_invalid_vectors_are_isolated_and_duplicates_are_connected(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = list(enumerate(invalid_vectors * 2))
    expected_invalid = [(i, 0, i) for i, _ in rows]
    rows += [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
        (22, [1e-300, 1e-300]),
    ]
    rows += [(23, [1.0, 1.0, 0.0]), (24, [-1.0, -1.0]), (None, [1.0, 1.0])]
    expected_valid = [
        (20, 3, 20),
        (20, 3, 20),
        (21, 3, 20),
        (22, 3, 20),
        (23, 0, 23),
        (24, 0, 24),
    ]
    expected = sort_rows([*expected_invalid, *expected_valid, (None, 0, None)])
    assert collect_sorted(embedding_components(vectors(spark, rows))) == expected


def test_cosine_similarity_threshold_is_inclusive(spark):
    rows = [(1, [1.0, 0.0]), (2, [3.0, 4.0]), (3, [3.0, -4.000001])]
    result = embedding_components(vectors(spark, rows), threshold=0.6)
    assert collect_sorted(result) == [(1, 1, 1), (2, 1, 1), (3, 0, 3)]


def test_empty_table_has_no_components(spark):
    assert embedding_components(vectors(spark, [])).isEmpty()
