"""Similarity between symbols: correlated peers, co-movement groups and pattern matching.

The full cross join of symbols is never materialized. Symbols are split into fixed-size blocks, and
each task compares two blocks by matrix multiplication, emitting only a few rows per symbol. Spark
then merges the partial results. Block pairs that cannot affect the result are pruned.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.prices import null_to_zero
from candlemill.functions.times import floor_div
from candlemill.operators.components import connected_components
from candlemill.operators.lookups import lookup_join
from candlemill.operators.ordering import with_row_number
from candlemill.operators.returns import clipped_returns, pack_returns, to_return_matrix
from candlemill.operators.universe import exclude_index
from candlemill.scratch import checkpoint

BLOCK_SYMBOLS = 1024
MIN_SHARED_DAYS = 40

_PATTERN_BATCH_SIZE = 1024

BlockComparison = Callable[[pd.DataFrame, pd.DataFrame], Iterator[pd.DataFrame]]


def correlated_peers(
    daily_bars: DataFrame,
    peers: int = 5,
    min_days: int = MIN_SHARED_DAYS,
    block_symbols: int = BLOCK_SYMBOLS,
) -> DataFrame:
    """Find each stock's top `peers` by correlation of daily returns."""
    candidates = _compare_blocks(
        _build_return_series(exclude_index(daily_bars), min_days),
        partial(_find_top_peers, peers=peers, min_days=min_days),
        "code string, peer_code string, shared_days bigint, correlation double",
        block_symbols,
        min_days,
    )
    return _select_top_n(
        candidates, peers, F.round("correlation", 9).desc(), "peer_code"
    )


def comovement_groups(
    daily_bars: DataFrame,
    threshold: float = 0.6,
    min_days: int = MIN_SHARED_DAYS,
    block_symbols: int = BLOCK_SYMBOLS,
) -> DataFrame:
    """Group stocks into connected components, linking pairs with correlation >= `threshold`.

    Each group is identified by its smallest code. A stock with no edges forms a singleton group.
    """
    closes = checkpoint(exclude_index(daily_bars).select("code", "trade_date", "close"))
    local_components = _compare_blocks(
        _build_return_series(closes, min_days),
        partial(_find_local_components, threshold=threshold, min_days=min_days),
        "code string, root string, links bigint",
        block_symbols,
        min_days,
    )
    local_components = checkpoint(local_components)
    roots = connected_components(local_components.select("code", "root")).toDF(
        "code", "root"
    )
    degrees = local_components.groupBy("code").agg(F.sum("links").alias("links"))
    members = (
        closes.select("code")
        .distinct()
        .join(roots, "code", "left")
        .join(degrees, "code", "left")
        .withColumn("root", F.coalesce("root", "code"))
    )
    return lookup_join(members, roots.groupBy("root").count(), ["root"], "left").select(
        "code",
        F.col("root").alias("group_code"),
        (null_to_zero("count") + 1).alias("group_size"),
        null_to_zero("links").alias("link_count"),
    )


def similar_price_patterns(
    daily_bars: DataFrame,
    length: int = 20,
    matches: int = 5,
    block_symbols: int = BLOCK_SYMBOLS,
) -> DataFrame:
    """Match each symbol's latest `length` returns to the nearest subsequences of other symbols."""
    candidates = _compare_blocks(
        _build_return_series(daily_bars, length),
        partial(_find_nearest_bidirectional, length=length, matches=matches),
        "code string, match_code string, match_date int, distance double",
        block_symbols,
    )
    with_dates = candidates.withColumn(
        "match_date", F.date_from_unix_date("match_date")
    )
    return _select_top_n(with_dates, matches, "distance", "match_code", "match_date")


def _build_return_series(daily_bars: DataFrame, min_returns: int) -> DataFrame:
    return pack_returns(clipped_returns(daily_bars)).where(
        F.size("returns") >= min_returns
    )


def _select_top_n(
    candidates: DataFrame, top_n: int, *order_by: Column | str
) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("code").orderBy(*order_by))
    ranked = candidates.select("code", rank.alias("place"), *candidates.columns[1:])
    return ranked.where(F.col("place") <= top_n)


def assign_block_pairs(
    series: DataFrame, block_symbols: int, min_days: int | None = None
) -> tuple[DataFrame, int]:
    """Return each series replicated to its `(low, high)` block pairs, and the number of pairs.

    Blocks are assigned by first date so short histories are not padded to the width of long ones.
    If `min_days` is set, a block is paired only with blocks that start early enough to overlap it
    by that many days.
    """
    series = checkpoint(series.withColumn("first_date", F.col("dates")[0]))
    ranked = with_row_number(series, "position", ["first_date", "code"])
    ranked = ranked.withColumn(
        "block", floor_div(F.col("position") - 1, block_symbols).cast("int")
    )
    date_ranges = ranked.groupBy("block").agg(
        F.min("first_date"), F.max(F.array_max("dates"))
    )
    _, start_dates, end_dates = (
        np.array(sorted(date_ranges.collect()), np.int64).reshape(-1, 3).T
    )

    blocks = np.arange(len(start_dates))
    start_cutoffs = (
        end_dates - min_days + 1 if min_days else np.full(len(blocks), np.inf)
    )
    last_partner = np.maximum(
        np.searchsorted(start_dates, start_cutoffs, "right") - 1, blocks
    )
    first_partner = np.searchsorted(np.maximum.accumulate(last_partner), blocks)
    lower, upper = (
        F.lit(ids.tolist()).cast("array<int>") for ids in (first_partner, last_partner)
    )
    partners = F.sequence(lower[F.col("block")], upper[F.col("block")])
    replicated = (
        ranked.withColumn("partner", F.explode(partners))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .where(F.col("high") <= upper[F.col("low")])
    )
    return replicated, int((last_partner - blocks + 1).sum())


def _compare_blocks(
    series: DataFrame,
    compare: BlockComparison,
    schema: str,
    block_symbols: int,
    min_days: int | None = None,
) -> DataFrame:
    """Run `compare` on each pair from `assign_block_pairs`; for self-pairs, `left is right`."""
    replicated, num_pairs = assign_block_pairs(series, block_symbols, min_days)

    def compare_block_pair(block_pair: pd.DataFrame) -> pd.DataFrame:
        blocks = [block.sort_values("code") for _, block in block_pair.groupby("block")]
        return pd.concat(compare(blocks[0], blocks[-1]))

    # Block pairs are cheap to shuffle but slow to compute, so they must not be coalesced by size.
    repartitioned = replicated.repartition(max(num_pairs, 1), "low", "high")
    return repartitioned.groupBy("low", "high").applyInPandas(
        compare_block_pair, schema
    )


def _pairwise_correlations(
    left: pd.DataFrame, right: pd.DataFrame, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's number of common dates and its Pearson correlation over those dates.

    The correlation is NaN for self-pairs, fewer than `min_days` common dates or a constant series.
    """
    dates = np.intersect1d(
        *(np.concatenate(side["dates"].tolist()) for side in (left, right))
    )
    returns = [to_return_matrix(side, dates) for side in (left, right)]
    x, y = (np.nan_to_num(side) for side in returns)
    mask_x, mask_y = (np.isfinite(side).astype(float) for side in returns)

    counts = mask_x @ mask_y.T
    sum_x, sum_y = x @ mask_y.T, mask_x @ y.T
    sum_sq_x = (x * x) @ mask_y.T
    sum_sq_y = mask_x @ (y * y).T
    is_valid = (counts >= min_days) & (sum_sq_x > 0) & (sum_sq_y > 0)
    if left is right:
        np.fill_diagonal(is_valid, False)
    with np.errstate(divide="ignore", invalid="ignore"):
        denominator_sq = (sum_sq_x - sum_x**2 / counts) * (sum_sq_y - sum_y**2 / counts)
        correlation = (x @ y.T - sum_x * sum_y / counts) / np.sqrt(denominator_sq)
    correlation[~is_valid] = np.nan

    # (Nearly) constant series cause catastrophic cancellation; recompute those pairs mean-centred.
    is_unstable = is_valid & (denominator_sq < 1e-4 * sum_sq_x * sum_sq_y)
    for i in np.flatnonzero(is_unstable.any(axis=1)):
        correlation[i, is_unstable[i]] = _centred_correlations(
            returns[0][i], returns[1][is_unstable[i]]
        )
    return counts.astype(np.int64), correlation


def _centred_correlations(series: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Correlate `series` with each row of `others`, over the dates where neither is NaN."""
    pairs = np.where(
        np.isfinite(series + others), np.broadcast_arrays(series, others), np.nan
    )
    has_variance = (np.nanmax(pairs, axis=2) > np.nanmin(pairs, axis=2)).all(axis=0)
    x, y = np.nan_to_num(pairs - np.nanmean(pairs, axis=2, keepdims=True))
    norm_products = np.linalg.norm(x, axis=1) * np.linalg.norm(y, axis=1)
    return (x * y).sum(axis=1) / np.where(has_variance, norm_products, np.nan)


def _find_top_peers(
    left: pd.DataFrame, right: pd.DataFrame, peers: int, min_days: int
) -> Iterator[pd.DataFrame]:
    shared_days, correlation = _pairwise_correlations(left, right, min_days)
    directions = [(left, right, shared_days, correlation)]
    if left is not right:
        directions.append((right, left, shared_days.T, correlation.T))
    for query_block, peer_block, shared_days, correlation in directions:
        # Blocks are sorted by code, so a stable sort breaks ties by code; NaN sorts last.
        top_peers = np.argsort(-correlation.round(9), axis=1, kind="stable")[:, :peers]
        rows = np.repeat(np.arange(len(query_block)), top_peers.shape[1])
        cols = top_peers.ravel()
        result = {
            "code": query_block["code"].to_numpy()[rows],
            "peer_code": peer_block["code"].to_numpy()[cols],
            "shared_days": shared_days[rows, cols],
            "correlation": correlation[rows, cols],
        }
        yield pd.DataFrame(result).dropna()


def _find_local_components(
    left: pd.DataFrame, right: pd.DataFrame, threshold: float, min_days: int
) -> Iterator[pd.DataFrame]:
    """Yield each linked symbol's degree and component root (smallest code) in this block pair."""
    adjacency = _pairwise_correlations(left, right, min_days)[1].round(9) >= threshold
    codes, nodes = np.unique(
        np.concatenate([left["code"], right["code"]]), return_inverse=True
    )
    rows, cols = np.nonzero(np.triu(adjacency) if left is right else adjacency)
    edges = np.stack([nodes[rows], nodes[len(left) + cols]])

    root = np.arange(len(codes))
    while (root[edges[0]] != root[edges[1]]).any():
        np.minimum.at(root, root[edges].max(axis=0), root[edges].min(axis=0))
        root = root[root]
    degrees = np.bincount(edges.ravel(), minlength=len(codes))
    yield pd.DataFrame({"code": codes, "root": codes[root], "links": degrees})[
        degrees > 0
    ]


def _find_nearest_bidirectional(
    left: pd.DataFrame, right: pd.DataFrame, length: int, matches: int
) -> Iterator[pd.DataFrame]:
    yield _find_nearest_patterns(left, right, length, matches)
    if left is not right:
        yield _find_nearest_patterns(right, left, length, matches)


class NearestPatterns:
    """K-nearest-neighbour search for the query patterns in `wanted`; `best` holds match indices.

    The difference between two patterns' norms is a lower bound on their distance. Candidates are
    batched by norm, and each query uses the bound to skip batches that cannot improve its matches.
    """

    def __init__(self, wanted: np.ndarray, matches: int):
        self.wanted = wanted
        self.norms = np.linalg.norm(wanted, axis=1)
        self.squared_distances = np.full((len(wanted), matches), np.inf)
        self.best = np.zeros((len(wanted), matches), np.int64)
        self.comparisons = 0

    def offer(
        self, patterns: np.ndarray, starts: np.ndarray, owners: np.ndarray
    ) -> None:
        """Update the matches with `patterns[starts]`, excluding each from query `owners[start]`."""
        norms = np.sqrt(np.einsum("ij,ij->i", patterns, patterns))
        sorted_starts = starts[np.argsort(norms[starts], kind="stable")]
        batches = np.array_split(
            sorted_starts, math.ceil(len(starts) / _PATTERN_BATCH_SIZE)
        )
        # Stride through the batches so that queries of every norm get a tight bound early.
        for batch in (batch for offset in range(8) for batch in batches[offset::8]):
            norm_diffs = self.norms - self.norms.clip(norms[batch[0]], norms[batch[-1]])
            rows = np.flatnonzero(norm_diffs**2 <= self.squared_distances.max(axis=1))
            self.comparisons += len(rows) * len(batch)
            sq_dist = (-2 * self.wanted[rows]) @ patterns[batch].T
            sq_dist += norms[batch] ** 2
            can_improve = sq_dist.min(axis=1) + self.norms[rows] ** 2 < self._worst(
                rows
            )
            rows = rows[can_improve]
            sq_dist = sq_dist[can_improve]
            sq_dist += np.where(
                owners[batch] == rows[:, None], np.inf, self.norms[rows, None] ** 2
            )
            self._keep_nearest(rows, batch, sq_dist)

    def _worst(self, rows: np.ndarray) -> np.ndarray:
        return self.squared_distances[rows].max(axis=1)

    def _keep_nearest(
        self, rows: np.ndarray, batch: np.ndarray, sq_dist: np.ndarray
    ) -> None:
        matches = self.best.shape[1]
        sq_dist = np.hstack([self.squared_distances[rows], sq_dist])
        candidates = np.hstack([self.best[rows], np.tile(batch, (len(rows), 1))])
        top_k = np.argpartition(sq_dist, matches - 1, axis=1)[:, :matches]
        self.squared_distances[rows] = np.take_along_axis(sq_dist, top_k, axis=1)
        self.best[rows] = np.take_along_axis(candidates, top_k, axis=1)


def _find_nearest_patterns(
    queries: pd.DataFrame, owners: pd.DataFrame, length: int, matches: int
) -> pd.DataFrame:
    """Find the nearest matches to each query symbol's latest pattern in the `owners` histories."""
    query_patterns = np.stack([returns[-length:] for returns in queries["returns"]])
    history = np.concatenate(owners["returns"].tolist())
    owner_ids = np.repeat(np.arange(len(owners)), owners["returns"].map(len))
    patterns = np.lib.stride_tricks.sliding_window_view(history, length)
    starts = np.flatnonzero(owner_ids[: len(patterns)] == owner_ids[length - 1 :])

    search = NearestPatterns(query_patterns, matches)
    search.offer(
        patterns,
        starts,
        owner_ids if queries is owners else np.full(len(owner_ids), -1),
    )

    rows, cols = np.nonzero(np.isfinite(search.squared_distances))
    match_starts = search.best[rows, cols]
    return pd.DataFrame(
        {
            "code": queries["code"].to_numpy()[rows],
            "match_code": owners["code"].to_numpy()[owner_ids[match_starts]],
            "match_date": np.concatenate(owners["dates"].tolist())[
                match_starts + length - 1
            ],
            "distance": np.linalg.norm(
                query_patterns[rows] - patterns[match_starts], axis=1
            ),
        }
    )
