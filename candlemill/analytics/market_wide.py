"""Cross-sectional statistics: market breadth, rankings, industries and index exposure."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.prices import relative_change, total
from candlemill.functions.times import trade_date
from candlemill.functions.windows import DAILY, SeriesSpec, cumulative_window
from candlemill.market import INDEX_CODE
from candlemill.operators.averages import sma
from candlemill.operators.cleaning import filter_valid_bars
from candlemill.operators.returns import clipped_returns, with_returns
from candlemill.operators.universe import get_listings, exclude_index
from candlemill.schemas import DAY_KEY


def market_breadth(daily_bars: DataFrame) -> DataFrame:
    """Count the stocks that advanced, declined or closed above their 20-day SMA on each date."""
    close = F.col("close")
    prev_close = F.col("previous")
    stocks = sma(exclude_index(daily_bars), [20]).withColumn(
        "previous", DAILY.previous("close")
    )
    daily_counts = stocks.groupBy("trade_date").agg(
        F.count("*").alias("symbols"),
        F.count_if(close > prev_close).alias("advancers"),
        F.count_if(close < prev_close).alias("decliners"),
        F.count_if(close == prev_close).alias("unchanged"),
        F.count_if(close > F.col("sma20")).alias("above_sma20"),
    )
    # Only one row per date remains, so the unpartitioned window fits in a single task.
    window = cumulative_window(Window.orderBy("trade_date"))
    net_advances = F.col("advancers") - F.col("decliners")
    return daily_counts.withColumn(
        "advance_decline_line", F.sum(net_advances).over(window)
    )


def top_movers(daily_bars: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank the top `gainers`, `losers` and `most_traded` stocks on each date.

    Spark applies the limit within each task first, so only top-N candidates are shuffled.
    """
    change = F.col("day_return")
    volume = F.col("volume")
    leaderboards = F.array(
        F.when(change > 0, "gainers").when(change < 0, "losers"),
        F.when(volume > 0, "most_traded"),
    )
    rank_by_volume = F.col("board") == "most_traded"
    rank_window = Window.partitionBy("trade_date", "board").orderBy(
        F.when(rank_by_volume, volume).desc(),
        F.when(~rank_by_volume, F.abs(F.round(change, 10))).desc(),
        "code",
    )
    return (
        with_returns(exclude_index(daily_bars))
        .withColumn("board", F.explode(F.array_compact(leaderboards)))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("trade_date", "board", "place", "code", "close", "day_return", "volume")
    )


def rolling_beta(daily_bars: DataFrame, length: int = 60) -> DataFrame:
    """Compute each stock's beta and correlation to the index over the last `length` common days."""
    # The index has one close per date, so it is small enough to broadcast.
    index_bars = daily_bars.filter(F.col("code") == INDEX_CODE)
    index_levels = F.broadcast(
        index_bars.select("trade_date", F.col("close").alias("level"))
    )
    joined = exclude_index(daily_bars).join(index_levels, "trade_date")
    returns = joined.select(
        *DAY_KEY,
        relative_change(F.col("close"), DAILY.previous("close")).alias("stock"),
        relative_change(F.col("level"), DAILY.previous("level")).alias("index"),
    )
    window = DAILY.last_rows(length)
    covariance = F.covar_pop("stock", "index").over(window)
    # Spark's running variance is exactly 0 for a constant series, so try_divide returns null.
    stock_variance, index_variance = (
        F.var_pop(name).over(window) for name in ("stock", "index")
    )
    exposures = returns.select(
        *DAY_KEY,
        F.try_divide(covariance, index_variance).alias("beta"),
        F.try_divide(covariance, F.sqrt(stock_variance * index_variance)).alias(
            "correlation"
        ),
    )
    return DAILY.from_row(exposures, length + 1)


def category_turnover(
    bars: DataFrame, contracts: DataFrame, categories: DataFrame
) -> DataFrame:
    """Aggregate monthly volume and traded value at `category`, `exchange` and `market` grain."""

    def sum_aggs() -> list[Column]:
        return [total("volume").alias("volume"), total("amount").alias("amount")]

    symbol_months = (
        filter_valid_bars(bars)
        .groupBy("code", F.trunc(trade_date(), "month").alias("month_start"))
        .agg(*sum_aggs())
    )
    group_keys = ["month_start", "exchange", "category"]
    grain = (
        F.when(F.grouping("exchange") == 1, "market")
        .when(F.grouping("category") == 1, "exchange")
        .otherwise("category")
    )
    totals = (
        symbol_months.join(get_listings(contracts), "code")
        .groupingSets([group_keys, group_keys[:2], group_keys[:1]], *group_keys)
        .agg(grain.alias("grain"), F.count("*").alias("symbols"), *sum_aggs())
    )
    market_amount = F.max(F.when(F.col("grain") == "market", F.col("amount")))
    share = F.try_divide(
        "amount", market_amount.over(Window.partitionBy("month_start"))
    )
    return totals.join(categories, ["exchange", "category"], "left").select(
        "month_start",
        "grain",
        "exchange",
        "category",
        "label",
        "symbols",
        "volume",
        "amount",
        share.alias("amount_share"),
    )


def category_indices(
    daily_bars: DataFrame, contracts: DataFrame, base: float = 100.0
) -> DataFrame:
    """Build an equal-weighted daily price index for each exchange and industry category."""
    constituents = get_listings(contracts).dropna(subset="category")
    category_returns = (
        clipped_returns(daily_bars)
        .join(constituents, "code")
        .groupBy("exchange", "category", "trade_date")
        .agg(F.count("*").alias("members"), F.avg("day_return").alias("mean_return"))
    )
    window = SeriesSpec(("exchange", "category"), "trade_date").so_far
    cum_growth = F.product(1 + F.col("mean_return")).over(window)
    return category_returns.withColumn("index_level", base * cum_growth)
