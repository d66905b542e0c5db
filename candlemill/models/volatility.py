"""Daily and intraday volatility estimates per symbol."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.prices import relative_change
from candlemill.functions.times import trade_date
from candlemill.functions.windows import INTRADAY
from candlemill.operators.lookups import lookup_join
from candlemill.operators.partitioning import in_bounded_tasks
from candlemill.operators.returns import clipped_returns, pack_returns
from candlemill.operators.revisions import build_minute_series
from candlemill.scratch import checkpoint, materialize

# The first grid covers all feasible parameters; each later one refines around the best fit so far.
_GRID_STEPS = (0.05, 0.01, 0.002)
_GARCH_COLUMNS = ["alpha", "beta", "loss", "next_volatility"]


def garch_forecasts(daily_bars: DataFrame, min_returns: int = 60) -> DataFrame:
    """Fit a GARCH(1,1) model per code and forecast next-day volatility.

    The long-run variance is fixed at the code's mean squared return, so only `alpha` (shock
    response) and `beta` (persistence) are fitted. `loss` is the mean of ln(h) + r^2 / h.
    """

    def fit_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fits = pd.DataFrame(
                map(_fit_garch, batch["returns"]), columns=_GARCH_COLUMNS
            )
            yield fits.assign(
                code=batch["code"], return_count=batch["returns"].map(len)
            )

    series = pack_returns(clipped_returns(daily_bars)).select("code", "returns")
    is_usable = (F.size("returns") >= min_returns) & F.exists(
        "returns", lambda x: x != 0
    )
    garch_fields = ", ".join(f"{name} double" for name in _GARCH_COLUMNS)
    schema = f"code string, return_count bigint, {garch_fields}"
    return series.where(is_usable).mapInPandas(fit_batches, schema)


def _fit_garch(returns: np.ndarray) -> tuple[float, float, float, float]:
    """Fit by grid search, because the loss of a short series is flat with several local minima."""
    squared_returns = returns**2
    long_run_variance = squared_returns.mean()
    best_alpha = best_beta = 0.0
    search_radius = 1.0
    for step in _GRID_STEPS:
        offsets = step * np.arange(
            -round(search_radius / step), round(search_radius / step) + 1
        )
        grid = np.meshgrid(best_alpha + offsets, best_beta + offsets)
        alpha, beta = np.round(grid, 9).reshape(2, -1) + 0.0
        is_feasible = (alpha >= 0) & (beta >= 0) & (alpha + beta < 1 - step / 2)
        alpha = alpha[is_feasible]
        beta = beta[is_feasible]

        variance = np.full((len(squared_returns) + 1, len(alpha)), long_run_variance)
        variance[1:] = long_run_variance * (1 - alpha - beta) + np.outer(
            squared_returns, alpha
        )
        for current_variance, next_variance in zip(variance, variance[1:]):
            next_variance += beta * current_variance
        loss = (np.log(variance[:-1]) + squared_returns[:, None] / variance[:-1]).mean(
            axis=0
        )

        best_index = loss.argmin()
        best_alpha = alpha[best_index]
        best_beta = beta[best_index]
        search_radius = step
    return best_alpha, best_beta, loss[best_index], np.sqrt(variance[-1, best_index])


@in_bounded_tasks
def clipped_return_stats(
    bars: DataFrame, deviations: float = 4.0, passes: int = 10
) -> DataFrame:
    """Compute the sigma-clipped mean and standard deviation of bar-to-bar returns per code.

    Each pass drops returns more than `deviations` standard deviations from the mean, which tightens
    the bounds for the next; `rounds` counts the passes that dropped any. The retained range is
    always an interval, so a pass is one aggregation under per-code bounds and shuffles no returns.
    """
    series = build_minute_series(bars).withColumn("trade_date", trade_date())
    bar_return = relative_change(F.col("close"), INTRADAY.previous("close"))
    returns = materialize(
        series.select("code", bar_return.alias("move")).dropna(subset="move")
    )

    stat_aggs = [
        F.count("*").alias("kept_count"),
        F.avg("move").alias("mean_return"),
        F.stddev_pop("move").alias("std_return"),
        F.min("move").alias("lowest"),
        F.max("move").alias("highest"),
    ]
    max_deviation = deviations * F.col("std_return") + 1e-12
    lower = F.greatest("lowest", F.col("mean_return") - max_deviation).alias("lower")
    upper = F.least("highest", F.col("mean_return") + max_deviation).alias("upper")
    has_outliers = (lower > F.col("lowest")) | (upper < F.col("highest"))

    stats = returns.groupBy("code").agg(F.count("*").alias("return_count"), *stat_aggs)
    stats = stats.withColumn("rounds", F.lit(0))
    converged = stats.limit(0)
    for pass_no in range(1, passes + 1):
        stats = checkpoint(stats)
        bounds = stats.where(has_outliers).select("code", "return_count", lower, upper)
        if bounds.isEmpty():
            break
        converged = converged.union(stats.where(~has_outliers))
        stats = (
            lookup_join(returns, bounds, ["code"])
            .where(F.col("move").between(F.col("lower"), F.col("upper")))
            .groupBy("code", "return_count")
            .agg(*stat_aggs, F.lit(pass_no).alias("rounds"))
        )
    return converged.union(stats).select(
        "code", "return_count", "kept_count", "rounds", "mean_return", "std_return"
    )
