"""Backtest of a trend-following portfolio that holds every symbol in an uptrend."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.prices import clip, null_to_zero, relative_change, total
from candlemill.functions.windows import DAILY, cumulative_window
from candlemill.market import DAILY_PRICE_LIMIT
from candlemill.operators.averages import sma
from candlemill.operators.calendar import build_trading_calendar
from candlemill.operators.universe import exclude_index


def portfolio_backtest(
    daily_bars: DataFrame,
    fast: int = 5,
    slow: int = 20,
    cost_per_turnover: float = 0.001,
) -> DataFrame:
    """Compute per-session holdings, returns, turnover and equity for an equal-weighted portfolio.

    The portfolio rebalances at each close into the stocks whose `fast` SMA exceeds their `slow`
    SMA. Each holding earns its return to the next session's close, clipped to the price limit, or
    zero if that close is missing. With equal weights, turnover depends only on the current,
    previous and retained holding counts, so one aggregation reduces the data to a row per session.
    """
    is_held = (F.col(f"sma{fast}") > F.col(f"sma{slow}")).eqNullSafe(True)
    stocks = sma(exclude_index(daily_bars), [fast, slow]).filter(F.col("close") >= 0)
    positions = stocks.select(
        "trade_date",
        is_held.alias("is_held"),
        DAILY.previous(F.when(is_held, F.col("trade_date"))).alias("held_on"),
        relative_change(F.col("close"), DAILY.previous("close")).alias("change"),
    )
    was_held = F.col("held_on") == F.col("previous_session")
    sessions = (
        positions.join(build_trading_calendar(stocks), "trade_date")
        .groupBy("trade_date")
        .agg(
            F.count_if("is_held").alias("holdings"),
            F.count_if(was_held & F.col("is_held")).alias("stayed"),
            total(F.when(was_held, clip(F.col("change"), DAILY_PRICE_LIMIT))).alias(
                "earned"
            ),
        )
    )
    by_date = Window.orderBy("trade_date")
    curr = F.col("holdings")
    prev = F.lag("holdings", 1, 0).over(by_date)
    retained = F.col("stayed")
    weight, prev_weight = (
        null_to_zero(F.try_divide(F.lit(1), count)) for count in (curr, prev)
    )
    bought = (curr - retained) * weight
    sold = (prev - retained) * prev_weight
    returns = sessions.select(
        "trade_date",
        "holdings",
        (F.col("earned") * prev_weight).alias("gross_return"),
        (bought + sold + retained * F.abs(weight - prev_weight)).alias("turnover"),
    ).withColumn(
        "net_return", F.col("gross_return") - cost_per_turnover * F.col("turnover")
    )
    return returns.withColumn(
        "equity", F.product(1 + F.col("net_return")).over(cumulative_window(by_date))
    )
