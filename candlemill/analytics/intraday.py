"""Minute-level and intraday metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.prices import total
from candlemill.functions.times import floor_div, minute_of_day, trade_date
from candlemill.functions.windows import INTRADAY, SEGMENTED, SeriesSpec
from candlemill.market import (
    AVERAGE_LENGTHS,
    FIRST_SESSION_MINUTE,
    INDEX_CODE,
    LAST_SESSION_MINUTE,
)
from candlemill.operators.averages import (
    decay_horizon_rows,
    span_decay,
    with_moving_averages,
)
from candlemill.operators.cleaning import filter_valid_bars
from candlemill.operators.ordering import SEGMENT_ROWS, split_overlapping_segments
from candlemill.operators.partitioning import in_bounded_tasks
from candlemill.operators.revisions import build_minute_series
from candlemill.operators.rollup import binned_ohlcv
from candlemill.operators.universe import exclude_index
from candlemill.schemas import BAR_KEY, DAY_KEY
from candlemill.scratch import materialize

SLOT_MINUTES = 30
SLOTS = range(1, (LAST_SESSION_MINUTE - FIRST_SESSION_MINUTE) // SLOT_MINUTES + 2)


@in_bounded_tasks
def minute_moving_averages(
    bars: DataFrame,
    lengths: Sequence[int] = AVERAGE_LENGTHS,
    segment_rows: int = SEGMENT_ROWS,
) -> DataFrame:
    """Compute SMAs and EMAs of each symbol's minute closes, across day boundaries.

    Long histories are split into overlapping segments across tasks. Each segment has enough
    warm-up rows for the weight of any earlier data to decay below double precision.
    """
    closes = build_minute_series(bars).select(*BAR_KEY, "close")
    warmup_rows = decay_horizon_rows(span_decay(max(lengths)))
    segments = split_overlapping_segments(
        closes, before=warmup_rows, segment_rows=segment_rows
    )
    averages = with_moving_averages(segments, lengths, SEGMENTED)
    return averages.filter(~F.col("is_context")).drop("segment", "is_context")


@in_bounded_tasks
def running_vwap(bars: DataFrame) -> DataFrame:
    """Compute intraday cumulative volume, VWAP and cumulative share of daily volume per minute."""
    series = build_minute_series(bars, ["volume", "amount"]).withColumn(
        "trade_date", trade_date()
    )
    cum_volume = F.sum("volume").over(INTRADAY.so_far)
    return series.select(
        *BAR_KEY,
        cum_volume.alias("cum_volume"),
        (F.sum("amount").over(INTRADAY.so_far) / cum_volume).alias("vwap"),
        (cum_volume / F.sum("volume").over(INTRADAY.whole)).alias("day_share"),
    )


@in_bounded_tasks
def realized_volatility(bars: DataFrame, width: int = 5) -> DataFrame:
    """Compute daily realized volatility from the log returns between `width`-minute bins."""
    bins = binned_ohlcv(filter_valid_bars(bars).filter(F.col("close") > 0), width)
    prev_close = SeriesSpec(("code", "trade_date"), "minute").previous("close")
    log_ret = F.col("change")
    return (
        bins.withColumn("change", F.ln(F.col("close") / prev_close))
        .dropna(subset="change")
        .groupBy(*DAY_KEY)
        .agg(
            F.count("*").cast("int").alias("return_count"),
            F.sqrt(F.sum(log_ret * log_ret)).alias("volatility"),
            F.sqrt(total(F.when(log_ret < 0, log_ret * log_ret))).alias(
                "downside_volatility"
            ),
        )
    )


def slot_volumes(bars: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Aggregate each group's half-hour session `volumes` and their `shares` of the total."""
    minute = minute_of_day()
    session_bars = bars.filter(
        minute.between(FIRST_SESSION_MINUTE, LAST_SESSION_MINUTE)
    )
    volumes = [total(F.when(F.col("slot") == slot, F.col("volume"))) for slot in SLOTS]
    return (
        session_bars.dropna(subset="volume")
        .withColumn("slot", floor_div(minute - FIRST_SESSION_MINUTE, SLOT_MINUTES) + 1)
        .groupBy(*group_keys)
        .agg(
            F.array(*volumes).alias("volumes"),
            F.array(*(volume / F.sum("volume") for volume in volumes)).alias("shares"),
        )
    )


@in_bounded_tasks
def intraday_volume_profile(bars: DataFrame) -> DataFrame:
    """Compute each symbol's average volume distribution over the session's half-hour slots."""
    series = build_minute_series(bars, ["volume"]).withColumn(
        "trade_date", trade_date()
    )
    mean_shares = [F.avg(F.col("shares")[slot - 1]) for slot in SLOTS]
    slots = [
        F.struct(
            F.lit(slot).alias("slot"),
            F.sum(F.col("volumes")[slot - 1]).alias("volume"),
            mean_shares[slot - 1].alias("mean_share"),
        )
        for slot in SLOTS
    ]
    profiles = (
        slot_volumes(series, DAY_KEY)
        .groupBy("code")
        .agg(F.array(*slots).alias("slots"))
    )
    cum_share = F.sum("mean_share").over(SeriesSpec(("code",), "slot").so_far)
    return profiles.select("code", F.inline("slots")).withColumn("cum_share", cum_share)


@in_bounded_tasks
def index_level_asof(bars: DataFrame) -> DataFrame:
    """As-of join each stock's minute close to the latest market index level on the same day.

    The index is forward-filled over distinct timestamps, regardless of how many stocks trade at
    each one. The result is equi-joined to the stock bars, with at most one row per stock for each
    join key. The levels are materialized first so Spark knows whether they can be broadcast.
    """
    index_seq = F.when(F.col("code") == INDEX_CODE, F.col("seq"))
    index_levels = (
        filter_valid_bars(bars)
        .dropna(subset="close")
        .groupBy("ts")
        .agg(
            F.max_by("ts", index_seq).alias("index_ts"),
            F.max_by("close", index_seq).alias("index_close"),
        )
        .withColumn("trade_date", trade_date())
    )
    window = SeriesSpec(("trade_date",), "ts").so_far
    ffilled = [
        F.last(name, True).over(window).alias(name)
        for name in ("index_ts", "index_close")
    ]
    stocks = build_minute_series(exclude_index(bars))
    return stocks.join(materialize(index_levels.select("ts", *ffilled)), "ts").select(
        *BAR_KEY,
        "close",
        "index_ts",
        "index_close",
        (F.col("close") / F.col("index_close")).alias("relative_price"),
    )
