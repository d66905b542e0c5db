"""Detect near-duplicate embeddings by exact cosine similarity, compared in PCA-ordered tiles.

Unit vectors are projected onto their principal axes, so the leading dimensions account for most of
their norm. Dot products are accumulated over those dimensions first. By the Cauchy-Schwarz
inequality, the remaining dimensions add at most the product of the two suffix norms, so candidates
are pruned once this upper bound falls below the threshold.

Vectors are range-partitioned into tiles by the first principal component, and two tiles are
compared only if their ranges are close enough to contain a match. The savings depend on the data:
if the vectors are uniformly distributed over all directions, the cost is quadratic in their number.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.llm.batches import Batches, sum_vectors
from candlemill.llm.components import find_component_roots, find_local_roots
from candlemill.llm.tables import stage
from candlemill.operators.ordering import with_row_number

TILE_VALUES = 1 << 19
# Each tile is compared with at most this many tiles per pass, which bounds disk usage per pass.
PARTNERS_PER_PASS = 3
# Cumulative variance fractions at which the upper bound is checked.
_PRUNING_FRACTIONS = (0.55, 0.8)
_BLOCK_ROWS = 512
# Rounding error in the rotation must never prune a pair whose cosine is exactly at the threshold.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class PrincipalAxes:
    """Principal axes as columns by descending variance, and the dimension counts to prune at."""

    axes: np.ndarray
    stops: tuple[int, ...]


class Tile:
    """A block of vectors with their rotated segments and suffix norms for each pruning step."""

    def __init__(self, embeddings: pa.Array, pca: PrincipalAxes):
        self.sizes = pc.list_value_length(embeddings).to_numpy()
        self.vectors, self.norms = _to_scaled_matrix(embeddings, len(pca.axes))
        rotated = self.vectors / self.norms[:, None] @ pca.axes
        self.stretches = [
            rotated[:, start:stop].copy() for start, stop in pairwise((0, *pca.stops))
        ]
        self.suffix_norms = [
            np.linalg.norm(rotated[:, stop:], axis=1) for stop in pca.stops
        ]


def embedding_components(
    vectors_df: DataFrame, threshold: float = 0.9, tile_values: int = TILE_VALUES
) -> DataFrame:
    """Return `vec_id, n_links, component_id` for each input row of `vec_id, embedding`.

    Two rows are linked if and only if their double-precision cosine similarity is at least
    `threshold`. `n_links` counts a row's direct neighbours, and `component_id` is the smallest id
    in its connected component, including its own. Identical vectors are deduplicated first, and
    tasks return only counts and node-to-root edges, so a dense cluster is never expanded into
    pairs. Each tile holds about `tile_values` values.

    Vectors that are null, empty or zero, or contain a null, NaN or infinity, have no links, and
    vectors of different lengths are never linked. Duplicate rows are linked to each other. A row
    with a null id has no links and a null `component_id`.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine threshold must lie between -1 and 1")
    input_df = vectors_df.select(F.col("vec_id").cast("long"), "embedding")
    is_valid = (
        F.col("vec_id").isNotNull()
        & F.forall("embedding", lambda x: F.abs(x) < math.inf)
        & F.exists("embedding", lambda x: x != 0)
    )
    agg_exprs = F.min("vec_id").alias("node"), F.count("*").alias("copies")
    distinct_df = stage(input_df.filter(is_valid).groupBy("embedding").agg(*agg_exprs))
    matches_df = _compare_all_tiles(distinct_df, threshold, tile_values)
    degrees_df = matches_df.groupBy("node").agg(F.sum("links").alias("links"))
    roots_df = find_component_roots(
        matches_df.filter(F.col("node") != F.col("root")).select("node", "root")
    )
    components_df = distinct_df.join(degrees_df, "node", "left").join(
        roots_df, "node", "left"
    )
    masked_df = input_df.withColumn("embedding", F.when(is_valid, F.col("embedding")))
    return masked_df.join(components_df, "embedding", "left").select(
        "vec_id",
        (F.zeroifnull("links") + F.zeroifnull(F.col("copies") - 1)).alias("n_links"),
        F.coalesce("root", "node", "vec_id").alias("component_id"),
    )


def compute_principal_axes(vectors_df: DataFrame) -> PrincipalAxes:
    """Compute the eigenvectors of the unit vectors' second moments, zero-padding short vectors."""
    n_dims = vectors_df.agg(F.max(F.size("embedding"))).first()[0] or 1

    def compute_second_moments(batches: Batches) -> Iterator[np.ndarray]:
        for batch in batches:
            matrix, norms = _to_scaled_matrix(batch["embedding"], n_dims)
            unit_vectors = matrix / norms[:, None]
            yield (unit_vectors.T @ unit_vectors).ravel()

    moments = sum_vectors(
        vectors_df.select("embedding"), compute_second_moments, n_dims * n_dims
    )
    variances, axes = np.linalg.eigh(moments.reshape(n_dims, n_dims))
    cum_variance = np.cumsum(variances[::-1].clip(0))
    stops = {
        int(np.searchsorted(cum_variance, frac * cum_variance[-1])) + 1
        for frac in _PRUNING_FRACTIONS
    }
    return PrincipalAxes(axes[:, ::-1].copy(), tuple(sorted(stops)))


def prune_candidates(
    left: Tile, rows: np.ndarray, right: Tile, columns: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left `rows` and right `columns` whose cosine upper bound meets `threshold`."""
    partial_dots = np.zeros((len(rows), len(columns)))
    for step in range(len(left.stretches)):
        partial_dots += left.stretches[step][rows] @ right.stretches[step][columns].T
        upper_bound = np.outer(
            left.suffix_norms[step][rows], right.suffix_norms[step][columns]
        )
        upper_bound += partial_dots
        is_candidate = upper_bound >= threshold - _TOLERANCE
        row_mask = is_candidate.any(axis=1)
        column_mask = is_candidate.any(axis=0)
        rows = rows[row_mask]
        columns = columns[column_mask]
        if not len(rows):
            break
        partial_dots = partial_dots[row_mask][:, column_mask]
    return rows, columns


def _to_scaled_matrix(
    embeddings: pa.Array, n_dims: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors and their norms, scaled by powers of two so squaring cannot overflow."""
    matrix = np.zeros((len(embeddings), n_dims))
    has_value = np.arange(n_dims) < pc.list_value_length(embeddings).to_numpy()[:, None]
    matrix[has_value] = embeddings.flatten().to_numpy()
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.linalg.norm(matrix, axis=1)


def _build_tiles(
    distinct_df: DataFrame, pca: PrincipalAxes, threshold: float, rows_per_tile: int
) -> DataFrame:
    """Range-partition vectors by first principal component into `tile, members, partners`.

    Each tile only needs to be compared with itself and the next `partners - 1` tiles.
    """

    @F.arrow_udf("double")
    def project_onto_first_axis(embeddings: pa.Array) -> pa.Array:
        matrix, norms = _to_scaled_matrix(embeddings, len(pca.axes))
        return pa.array(matrix @ pca.axes[:, 0] / norms)

    projected_df = distinct_df.withColumn("lead", project_onto_first_axis("embedding"))
    ranked_df = with_row_number(projected_df, "position", ["lead", "node"])
    tiles_df = stage(
        ranked_df.groupBy(
            F.floor((F.col("position") - 1) / rows_per_tile).alias("tile")
        ).agg(
            F.collect_list(F.struct("node", "copies", "embedding")).alias("members"),
            F.min("lead").alias("low"),
            (F.max("lead") + math.sqrt(2 - 2 * threshold + _TOLERANCE)).alias("reach"),
        )
    )
    endpoints = F.stack(F.lit(2), "low", F.lit(False), "reach", F.lit(True)).alias(
        "at", "is_reach"
    )
    running_max_tile = F.max("tile").over(Window.orderBy("at", "is_reach"))
    endpoints_df = tiles_df.select("tile", endpoints).withColumn(
        "partners", running_max_tile - F.col("tile") + 1
    )
    return stage(
        tiles_df.join(endpoints_df.filter("is_reach"), "tile").select(
            "tile", "members", "partners"
        )
    )


def _compare_all_tiles(
    distinct_df: DataFrame, threshold: float, tile_values: int
) -> DataFrame:
    """Compare candidate tile pairs, returning `node, links, root` per matched node and tile pair."""
    pca = compute_principal_axes(distinct_df)
    tiles_df = _build_tiles(
        distinct_df, pca, threshold, max(tile_values // len(pca.axes), 1)
    )

    def compare_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right, tile_offset in zip(
                batch["visitors"], batch["members"], batch["step"]
            ):
                is_same_tile = tile_offset.as_py() == 0
                yield _compare_tile_pair(
                    left.values, right.values, is_same_tile, pca, threshold
                )

    def run_pass(first_offset: int) -> DataFrame:
        last_offset = F.least("partners", F.lit(first_offset + PARTNERS_PER_PASS)) - 1
        replicated_df = (
            tiles_df.filter(F.col("partners") > first_offset)
            .withColumn("step", F.explode(F.sequence(F.lit(first_offset), last_offset)))
            .select(F.col("tile") + F.col("step"), "step", "members")
            .toDF("tile", "step", "visitors")
        )
        pairs_df = replicated_df.join(tiles_df.hint("merge"), "tile").select(
            "visitors", "members", "step"
        )
        return stage(
            pairs_df.mapInArrow(compare_batches, "node long, links long, root long")
        )

    max_partners = tiles_df.agg(F.max("partners")).first()[0] or 1
    return reduce(
        DataFrame.union, map(run_pass, range(0, max_partners, PARTNERS_PER_PASS))
    )


def _compare_tile_pair(
    left_members: pa.StructArray,
    right_members: pa.StructArray,
    is_same_tile: bool,
    pca: PrincipalAxes,
    threshold: float,
) -> pa.RecordBatch:
    left, right = (
        Tile(side.field("embedding"), pca) for side in (left_members, right_members)
    )
    members = pa.concat_arrays([left_members, right_members])
    nodes = members.field("node").to_numpy()
    copy_counts = members.field("copies").to_numpy()
    degrees = np.zeros(len(members), np.int64)
    roots = np.arange(len(members))
    for rows, columns in _iter_similar_pairs(left, right, is_same_tile, threshold):
        columns = columns + (0 if is_same_tile else len(left_members))
        np.add.at(degrees, rows, copy_counts[columns])
        np.add.at(degrees, columns, copy_counts[rows])
        merged_roots, new_roots = find_local_roots(roots[rows], roots[columns])
        roots[merged_roots] = new_roots
        roots = roots[roots]
    return pa.record_batch(
        {"node": nodes, "links": degrees, "root": nodes[roots]}
    ).filter(degrees > 0)


def _iter_similar_pairs(
    left: Tile, right: Tile, is_same_tile: bool, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row and column indices of matching pairs, in blocks that fit in the CPU cache."""

    def split_into_blocks(tile: Tile, start: int) -> list[np.ndarray]:
        indices = np.arange(start, len(tile.norms))
        return np.split(indices, range(_BLOCK_ROWS, len(indices), _BLOCK_ROWS))

    for row_block in split_into_blocks(left, 0):
        for column_block in split_into_blocks(
            right, row_block[0] if is_same_tile else 0
        ):
            rows, columns = prune_candidates(
                left, row_block, right, column_block, threshold
            )
            if not len(rows):
                continue
            dots = left.vectors[rows] @ right.vectors[columns].T
            is_match = (
                dots / np.outer(left.norms[rows], right.norms[columns]) >= threshold
            )
            is_match &= left.sizes[rows, None] == right.sizes[columns]
            if is_same_tile:
                is_match &= rows[:, None] < columns
            matched_rows, matched_columns = np.nonzero(is_match)
            yield rows[matched_rows], columns[matched_columns]
