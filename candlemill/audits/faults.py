"""Data quality audits of the store: rows that cleaning drops and anomalies that it misses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.prices import (
    array_median,
    exceeds_limit,
    relative_change,
    total,
)
from candlemill.functions.times import trade_date
from candlemill.functions.validity import any_of, has_zero, is_rejected
from candlemill.functions.windows import DAILY, INTRADAY, SEGMENTED
from candlemill.market import DAILY_PRICE_LIMIT
from candlemill.operators.cleaning import (
    nan_to_null,
    drop_null_timestamps,
    filter_valid_bars,
)
from candlemill.operators.ordering import SEGMENT_ROWS, split_overlapping_segments
from candlemill.operators.partitioning import in_bounded_tasks, reduce_within_days
from candlemill.operators.revisions import build_minute_series
from candlemill.schemas import BAR_KEY, DAY_KEY, OHLCV


def cleaning_funnel(bars: DataFrame) -> DataFrame:
    """Count the rows each cleaning rule drops per date, and find the code with the most dropped."""
    is_valid = ~F.col("is_zero") & ~F.col("is_rejected")
    is_partial = is_valid & any_of(F.col(name).isNull() for name in OHLCV)
    count_exprs = {
        "raw_rows": F.count("*"),
        "zero_rows": F.count_if("is_zero"),
        "rejected_rows": F.count_if("is_rejected"),
        "valid_rows": F.count_if(is_valid),
        "partial_rows": F.count_if(is_partial),
    }
    daily_counts = (
        nan_to_null(drop_null_timestamps(bars))
        .withColumns({"is_zero": has_zero(), "is_rejected": is_rejected()})
        .groupBy("code", trade_date())
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    dropped = F.col("raw_rows") - F.col("valid_rows")
    return daily_counts.groupBy("trade_date").agg(
        *(F.sum(name).alias(name) for name in count_exprs),
        F.count("*").alias("symbols"),
        F.count_if(F.col("rejected_rows") > 0).alias("symbols_rejected"),
        F.min_by("code", F.when(dropped > 0, F.struct(-dropped, "code"))).alias(
            "worst_code"
        ),
    )


@in_bounded_tasks
def repeated_bar_impact(bars: DataFrame) -> DataFrame:
    """Find days where valid bars share a timestamp, and measure the volume the duplicates add."""
    has_conflict = any_of(
        (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)
        for name in OHLCV
    )

    def aggregate_by_timestamp(df: DataFrame) -> DataFrame:
        return df.groupBy(*DAY_KEY, "ts").agg(
            F.count("*").alias("copies"),
            has_conflict.alias("is_conflicting"),
            F.sum("volume").alias("volume_all"),
            F.max_by("volume", "seq").alias("volume_once"),
        )

    timestamp_stats = reduce_within_days(
        filter_valid_bars(bars), aggregate_by_timestamp
    )
    daily_stats = timestamp_stats.groupBy(*DAY_KEY).agg(
        F.count_if(F.col("copies") > 1).alias("repeated_times"),
        F.count_if("is_conflicting").alias("conflicting_times"),
        F.sum(F.col("copies") - 1).alias("extra_rows"),
        total("volume_all").alias("volume_all"),
        total("volume_once").alias("volume_once"),
    )
    return daily_stats.filter(F.col("repeated_times") > 0)


@in_bounded_tasks
def frozen_price_runs(bars: DataFrame, min_bars: int = 5) -> DataFrame:
    """Find runs of identical consecutive bars per code and day, which suggest a stale feed."""
    series = build_minute_series(bars).withColumn("trade_date", trade_date())
    has_changed = any_of(
        ~F.col(name).eqNullSafe(INTRADAY.previous(name)) for name in OHLCV
    )
    runs = (
        series.withColumn("changed_at", F.when(has_changed, F.col("ts")))
        .withColumn("start_ts", F.max("changed_at").over(INTRADAY.so_far))
        .filter(F.col("changed_at").isNull())
        .groupBy("code", "trade_date", "start_ts", "close", "volume")
        .agg(F.max("ts").alias("end_ts"), (F.count("*") + 1).alias("bar_count"))
    )
    long_runs = runs.filter(F.col("bar_count") >= min_bars)
    return long_runs.select(
        "code", "start_ts", "end_ts", "bar_count", "close", "volume"
    )


@in_bounded_tasks
def price_spikes(
    bars: DataFrame,
    limit: float = 0.2,
    reach: int = 5,
    min_neighbours: int = 4,
    segment_rows: int = SEGMENT_ROWS,
) -> DataFrame:
    """Find closes deviating by over `limit` from the median of the `reach` closes on each side."""
    closes = build_minute_series(bars).select(*BAR_KEY, "close")
    segments = split_overlapping_segments(closes, reach, reach, segment_rows)
    offsets = range(1, reach + 1)
    neighbours = {
        f"before{offset}": SEGMENTED.previous("close", offset) for offset in offsets
    }
    neighbours |= {
        f"after{offset}": SEGMENTED.following("close", offset) for offset in offsets
    }

    def deviation(baseline: Column) -> Column:
        return F.try_divide(F.col("close") - baseline, F.abs(baseline))

    # A close near both its min and max neighbour is also near the median, so few rows need a sort.
    is_candidate = any_of(
        exceeds_limit(deviation(fn(*neighbours)), limit) for fn in (F.least, F.greatest)
    )
    non_null_closes = F.array_compact(F.array(*neighbours))
    median_close = F.when(
        F.size(non_null_closes) >= min_neighbours, array_median(non_null_closes)
    )
    return (
        segments.withColumns(neighbours)
        .filter(~F.col("is_context") & is_candidate)
        .select(*BAR_KEY, "close", median_close.alias("median_close"))
        .withColumn("deviation", deviation(F.col("median_close")))
        .filter(exceeds_limit(F.col("deviation"), limit))
    )


def overnight_jumps(days: DataFrame, limit: float = DAILY_PRICE_LIMIT) -> DataFrame:
    """Find days that open more than `limit` from the previous close, due to splits or bad data.

    `lasting` is true if the next day's close also exceeds the limit, which suggests a split.
    """
    prev_close = DAILY.previous("close")
    jumps = days.select(
        "code",
        "trade_date",
        DAILY.previous("trade_date").alias("prev_date"),
        prev_close.alias("prev_close"),
        "open",
        relative_change(F.col("open"), prev_close).alias("jump"),
        exceeds_limit(
            relative_change(DAILY.following("close"), prev_close), limit
        ).alias("lasting"),
    )
    return jumps.filter(exceeds_limit(F.col("jump"), limit))
