"""Feed audits: late-arriving bars and reconciliation against the store."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.prices import total
from candlemill.functions.times import epoch_micros, floor_div, trade_date
from candlemill.functions.windows import preceding_rows_window
from candlemill.operators.cleaning import nan_to_null, drop_null_timestamps
from candlemill.operators.revisions import (
    deduplicate_keep_last,
    filter_by_days,
    symbol_days,
)
from candlemill.schemas import BAR_KEY, BAR_VALUES


def late_arrivals(feed: DataFrame, block_size: int = 2**22) -> DataFrame:
    """Count out-of-order messages per code and measure their event-time lag.

    The running maximum timestamp is computed within blocks of `block_size` consecutive `seq` values
    and carried across blocks, so no window partition exceeds `block_size` messages.
    """
    messages = (
        drop_null_timestamps(feed)
        .groupBy("seq", *BAR_KEY)
        .agg(F.count("*").alias("deliveries"))
        .withColumn("block", floor_div(F.col("seq"), block_size))
    )
    prior_blocks_window = preceding_rows_window(
        Window.partitionBy("code").orderBy("block")
    )
    prior_blocks_max = (
        drop_null_timestamps(feed)
        .groupBy("code", floor_div(F.col("seq"), block_size).alias("block"))
        .agg(F.max("ts").alias("ts"))
        .select(
            "code", "block", F.max("ts").over(prior_blocks_window).alias("carried_ts")
        )
    )
    in_block_window = preceding_rows_window(
        Window.partitionBy("code", "block").orderBy("seq")
    )
    with_running_max = messages.join(prior_blocks_max, ["code", "block"]).withColumn(
        "newest_ts", F.greatest("carried_ts", F.max("ts").over(in_block_window))
    )

    seconds_behind = floor_div(
        epoch_micros("newest_ts") - epoch_micros("ts"), 1_000_000
    )
    lag = F.when(F.col("newest_ts") > F.col("ts"), seconds_behind)
    # Pre-aggregate so the exact median is computed from one row per distinct lag, not per message.
    lag_counts = with_running_max.groupBy("code", lag.alias("lag")).agg(
        F.count("*").alias("messages"),
        F.sum(F.col("deliveries") - 1).alias("redeliveries"),
        F.count_if(trade_date("newest_ts") > trade_date()).alias("across_days"),
    )
    return lag_counts.groupBy("code").agg(
        F.sum("messages").alias("messages"),
        F.sum("redeliveries").alias("redeliveries"),
        total(F.when(F.col("lag").isNotNull(), F.col("messages"))).alias(
            "late_messages"
        ),
        F.sum("across_days").alias("late_across_days"),
        F.max("lag").alias("max_lag_seconds"),
        F.percentile("lag", 0.5, F.col("messages")).alias("median_lag_seconds"),
    )


def reconcile_feed_with_store(feed: DataFrame, bars: DataFrame) -> DataFrame:
    """Compare the latest bar versions for each code and day present in both feed and store."""

    def get_latest_versions(df: DataFrame, alias: str) -> DataFrame:
        latest = nan_to_null(deduplicate_keep_last(df))
        return latest.select(*BAR_KEY, F.struct(*BAR_VALUES).alias(alias))

    stored_bar = F.col("stored")
    feed_bar = F.col("served")
    daily_stats = (
        get_latest_versions(filter_by_days(bars, symbol_days(feed)), "stored")
        .join(get_latest_versions(feed, "served"), BAR_KEY, "full")
        .groupBy("code", trade_date())
        .agg(
            F.count_if(feed_bar.isNull()).alias("only_stored"),
            F.count_if(stored_bar.isNull()).alias("only_feed"),
            F.count_if(stored_bar == feed_bar).alias("equal_bars"),
            F.count_if(stored_bar != feed_bar).alias("different_bars"),
            (total("served.volume") - total("stored.volume")).alias("volume_gap"),
            F.bool_and(stored_bar.eqNullSafe(feed_bar)).alias("in_step"),
        )
    )
    return daily_stats.filter(
        F.col("only_stored") + F.col("equal_bars") + F.col("different_bars") > 0
    )
