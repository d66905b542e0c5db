"""Market factor estimation from the first principal component of daily stock returns."""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.operators.returns import clipped_returns, pack_returns, to_return_matrix
from candlemill.operators.universe import exclude_index
from candlemill.scratch import checkpoint

_VECTORS_PER_PASS = 32
_SYMBOL_BATCH_SIZE = 1024


def market_factor_loadings(
    daily_bars: DataFrame, min_returns: int = 40, tolerance: float = 1e-6
) -> DataFrame:
    """Compute each stock's `loading` on the first principal component of standardised returns.

    With X the stock-by-date matrix, the loadings are the leading eigenvector of X X'. That matrix
    is quadratic in the number of stocks and is never materialised. X' X has the same `eigenvalue`
    and an eigenvector with only one entry per date. A few passes over X find that vector, and one
    more projects X onto it to get the loadings, whose sign is chosen to give a non-negative sum.
    """
    series = pack_returns(clipped_returns(exclude_index(daily_bars)))
    has_variance = F.array_min("returns") < F.array_max("returns")
    series = checkpoint(series.where((F.size("returns") >= min_returns) & has_variance))
    calendar = np.sort(
        series.select(F.explode("dates")).distinct().toArrow()[0].to_numpy()
    )
    if not len(calendar):
        return series.select(
            "code", F.lit(0.0).alias("loading"), F.lit(0.0).alias("eigenvalue")
        )

    multiply = partial(_gram_product, series, calendar)
    eigenvalue, factor = _leading_eigenpair(multiply, len(calendar), tolerance)

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for codes, rows in _standardise_batches(batches, calendar):
            yield pd.DataFrame(
                {"code": codes, "loading": rows @ factor / math.sqrt(eigenvalue)}
            )

    loadings = checkpoint(series.mapInPandas(project, "code string, loading double"))
    sign = math.copysign(1.0, loadings.agg(F.sum("loading")).first()[0])
    signed_loadings = loadings.withColumn("loading", sign * F.col("loading"))
    return signed_loadings.withColumn("eigenvalue", F.lit(eigenvalue))


def _standardise_batches(
    batches: Iterator[pd.DataFrame], calendar: np.ndarray
) -> Iterator[tuple[pd.Series, np.ndarray]]:
    """Yield codes with their rows of X: mean-centred, L2-normalised, and 0 for missing returns."""
    for batch in batches:
        for start in range(0, len(batch), _SYMBOL_BATCH_SIZE):
            chunk = batch.iloc[start : start + _SYMBOL_BATCH_SIZE]
            rows = to_return_matrix(chunk, calendar)
            rows = np.nan_to_num(rows - np.nanmean(rows, axis=1, keepdims=True))
            yield chunk["code"], rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _gram_product(
    series: DataFrame, calendar: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Multiply X' X by a small block of `vectors` by summing per-partition partial products."""

    def multiply_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        product = np.zeros(vectors.shape)
        for _, rows in _standardise_batches(batches, calendar):
            product += rows.T @ (rows @ vectors)
        yield pd.DataFrame({"cell": np.arange(product.size), "value": product.ravel()})

    cells = (
        series.mapInPandas(multiply_partition, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
    )
    return cells.toArrow().sort_by("cell")[1].to_numpy().reshape(vectors.shape)


def _leading_eigenpair(
    multiply: Callable[[np.ndarray], np.ndarray], size: int, tolerance: float
) -> tuple[float, np.ndarray]:
    """Find a symmetric matrix's leading eigenpair by block Lanczos, using only `multiply`.

    The eigenvector error is roughly the residual divided by the gap to the second eigenvalue.
    Iteration stops when that is within `tolerance`, or when the Krylov subspace cannot grow.
    """
    initial_vectors = np.random.default_rng(0).standard_normal(
        (size, _VECTORS_PER_PASS)
    )
    block = np.linalg.qr(initial_vectors).Q
    basis = products = np.empty((size, 0))
    while block.size:
        product = multiply(block)
        basis = np.hstack([basis, block])
        products = np.hstack([products, product])
        eigenvalues, coefficients = np.linalg.eigh(basis.T @ products)
        eigenvalue = eigenvalues[-1]
        eigenvector = basis @ coefficients[:, -1]
        residual = np.linalg.norm(
            products @ coefficients[:, -1] - eigenvalue * eigenvector
        )
        if residual <= max(
            tolerance * (eigenvalue - eigenvalues[-2]), 1e-12 * eigenvalue
        ):
            break
        orthogonal_part = product - basis @ (basis.T @ product)
        singular_vectors, singular_values, _ = np.linalg.svd(
            orthogonal_part, full_matrices=False
        )
        block = singular_vectors[:, singular_values > 1e-10 * eigenvalue]
        block = np.linalg.qr(block - basis @ (basis.T @ block)).Q
    return float(eigenvalue), eigenvector
