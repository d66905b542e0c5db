"""Resampling of bars to other timeframes, and alignment of daily closes to a common calendar."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.times import at_minute
from candlemill.functions.windows import DAILY, SeriesSpec
from candlemill.operators.averages import sma
from candlemill.operators.calendar import build_trading_calendar
from candlemill.operators.cleaning import filter_valid_bars
from candlemill.operators.partitioning import in_bounded_tasks
from candlemill.operators.rollup import binned_ohlcv, ohlcv_aggs
from candlemill.schemas import OHLCV, PRICES
from candlemill.scratch import materialize


@in_bounded_tasks
def intraday_bars(
    bars: DataFrame, widths: Sequence[int] = (5, 15, 30, 60)
) -> DataFrame:
    """Resample minute bars to each of the `widths` in minutes, with bins aligned to midnight.

    The minute bars are rolled up once, to the greatest common divisor of the widths. The wider
    bars are aggregated from that result without another shuffle.
    """
    base_bars = binned_ohlcv(filter_valid_bars(bars), math.gcd(*widths))
    minute = F.col("minute")
    bin_start = (minute - minute % F.col("width_minutes")).alias("bin_start")
    return (
        base_bars.withColumn("width_minutes", F.explode(F.lit(list(widths))))
        .groupBy("code", "trade_date", "width_minutes", bin_start)
        .agg(*ohlcv_aggs(minute), F.sum("bar_count").alias("bar_count"))
        .dropna(subset=list(PRICES))
        .withColumn("bar_start", at_minute(F.col("trade_date"), F.col("bin_start")))
        .select("code", "width_minutes", "bar_start", *OHLCV, "bar_count")
    )


def period_bars(
    daily_bars: DataFrame,
    freqs: Sequence[str] = ("week", "month"),
    average_length: int = 5,
) -> DataFrame:
    """Resample daily bars by `week`, `month`, `quarter` or `year`, and add a moving average."""
    periods = F.array(
        *(F.struct(F.lit(freq), F.trunc("trade_date", freq)) for freq in freqs)
    )
    resampled = (
        daily_bars.select("*", F.inline(periods).alias("period_kind", "period_start"))
        .groupBy("code", "period_kind", "period_start")
        .agg(
            *ohlcv_aggs(F.col("trade_date")),
            F.count("*").cast("int").alias("day_count")
        )
    )
    return sma(
        resampled, [average_length], SeriesSpec(("code", "period_kind"), "period_start")
    )


def forward_fill_daily_closes(daily_bars: DataFrame) -> DataFrame:
    """Return a close for every session within each symbol's history, forward-filling any gaps.

    `source_date` is the date of the original close, and `stale_sessions` is its age in sessions.
    """
    closes = materialize(daily_bars.select("code", "trade_date", "close"))
    calendar = build_trading_calendar(closes).select("trade_date", "session_no")
    session_no = F.col("session_no")
    gap_sessions = F.coalesce(
        DAILY.following(session_no) - session_no - 1, F.lit(0)
    ).cast("int")
    return (
        closes.join(calendar, "trade_date")
        .withColumn("skipped", gap_sessions)
        .withColumn("stale_sessions", F.explode(F.sequence(F.lit(0), "skipped")))
        .withColumn("session_no", session_no + F.col("stale_sessions"))
        .withColumnRenamed("trade_date", "source_date")
        .join(calendar, "session_no")
        .select("code", "trade_date", "close", "source_date", "stale_sessions")
    )
