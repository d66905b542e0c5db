"""Per-symbol technical indicators. All functions expect complete daily bars."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.windows import DAILY
from candlemill.operators.averages import with_decayed_sums, with_exponential_means
from candlemill.schemas import DAY_KEY


def macd(
    daily_bars: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute the MACD line (fast minus slow EMA of the close), signal line and histogram."""
    closes = daily_bars.select(*DAY_KEY, "close")
    emas = with_exponential_means(closes, "close", {"fast": fast, "slow": slow})
    macd_line = emas.select(
        *closes.columns, (F.col("fast") - F.col("slow")).alias("macd_line")
    )
    with_signal = with_exponential_means(
        macd_line, "macd_line", {"signal_line": signal}
    )
    return with_signal.withColumn(
        "histogram", F.col("macd_line") - F.col("signal_line")
    )


def bollinger_bands(
    daily_bars: DataFrame, length: int = 20, num_std: float = 2.0
) -> DataFrame:
    """Compute the `length`-day SMA of the close with bands at +/- `num_std` standard deviations."""
    window = DAILY.last_rows(length)
    mean = F.avg("close").over(window)
    half_width = num_std * F.stddev_pop("close").over(window)
    bands = daily_bars.select(
        *DAY_KEY,
        "close",
        mean.alias("middle_band"),
        (mean + half_width).alias("upper_band"),
        (mean - half_width).alias("lower_band"),
    )
    return DAILY.from_row(bands, length)


def rsi_and_atr(daily_bars: DataFrame, length: int = 14) -> DataFrame:
    """Compute the relative strength index and average true range using Wilder's smoothing."""
    prev_close = DAILY.previous("close")
    row_no = F.col("row_no")
    price_changes = daily_bars.select(
        *DAY_KEY,
        DAILY.row_no().alias("row_no"),
        F.greatest(F.col("close") - prev_close, F.lit(0.0)).alias("gain"),
        F.greatest(prev_close - F.col("close"), F.lit(0.0)).alias("loss"),
        (F.greatest("high", prev_close) - F.least("low", prev_close)).alias(
            "true_range"
        ),
    )

    def smoothing_term(name: str) -> Column:
        """Seed the smoothing with a simple mean, then add `1 / length` of each later value."""
        seed = F.avg(name).over(DAILY.last_rows(length))
        return F.when(row_no > length + 1, F.col(name) / length).when(
            row_no == length + 1, seed
        )

    decay = (length - 1) / length
    sum_specs = {
        name: (smoothing_term(name), decay) for name in ("gain", "loss", "true_range")
    }
    rsi = 100 * F.try_divide("gain", F.col("gain") + F.col("loss"))
    return (
        with_decayed_sums(price_changes, sum_specs)
        .filter(row_no > length)
        .select(
            *DAY_KEY,
            F.coalesce(rsi, F.lit(50.0)).alias(f"rsi{length}"),
            F.col("true_range").alias(f"atr{length}"),
        )
    )


def yearly_highs_lows(daily_bars: DataFrame, lookback_days: int = 364) -> DataFrame:
    """Compute the high and low of the 52 weeks before each day, and flag new highs and lows."""
    by_date = Window.partitionBy("code").orderBy("day_no")
    lookback = by_date.rangeBetween(-lookback_days, -1)
    prior_high = F.max("high").over(lookback)
    prior_low = F.min("low").over(lookback)
    return daily_bars.withColumn("day_no", F.unix_date("trade_date")).select(
        *DAY_KEY,
        "high",
        "low",
        F.count("*").over(lookback).cast("int").alias("prior_days"),
        prior_high.alias("prior_high"),
        prior_low.alias("prior_low"),
        (F.col("high") > prior_high).eqNullSafe(True).alias("new_high"),
        (F.col("low") < prior_low).eqNullSafe(True).alias("new_low"),
    )


def max_drawdown(daily_bars: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown on closes, with peak, trough and recovery dates.

    A symbol that never declines has a drawdown of 0 and null dates.
    """
    running_peak = F.max(F.struct("close", "trade_date")).over(DAILY.so_far)
    drawdown = 1 - F.col("close") / F.col("peak.close")
    sort_key = F.struct(
        -F.round(drawdown, 10), "trade_date", drawdown.alias("depth"), "peak"
    )
    drawdowns = (
        daily_bars.filter(F.col("close") > 0)
        .withColumn("peak", running_peak)
        .withColumn("worst", F.min(sort_key).over(DAILY.whole))
        .withColumn("worst", F.when(F.col("worst.depth") > 0, F.col("worst")))
    )
    is_after_trough = F.col("trade_date") > F.col("worst.trade_date")
    has_recovered = is_after_trough & (F.col("close") >= F.col("worst.peak.close"))
    return drawdowns.groupBy("code").agg(
        F.coalesce(F.max("worst.depth"), F.lit(0.0)).alias("max_drawdown"),
        F.max("worst.peak.trade_date").alias("peak_date"),
        F.max("worst.trade_date").alias("trough_date"),
        F.min(F.when(has_recovered, F.col("trade_date"))).alias("recovery_date"),
    )
