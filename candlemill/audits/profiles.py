"""Lightweight profiling of the store's size and trading volumes, using mergeable aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.times import trade_date
from candlemill.operators.cleaning import drop_null_timestamps, filter_valid_bars
from candlemill.operators.lookups import lookup_join

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def volume_quantiles(bars: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate minute volume quantiles per code (grain `symbol`) and overall (grain `all`)."""
    estimates = F.percentile_approx(
        "volume", list(QUANTILES.values()), round(1 / rank_error)
    )
    volume_stats = (
        filter_valid_bars(bars)
        .dropna(subset="volume")
        .rollup("code")
        .agg(
            F.count("*").alias("bar_count"),
            F.min("volume").alias("min_volume"),
            *(estimates[i].alias(name) for i, name in enumerate(QUANTILES)),
            F.max("volume").alias("max_volume"),
        )
    )
    grain = F.when(F.col("code").isNull(), "all").otherwise("symbol")
    return volume_stats.select(grain.alias("grain"), "*")


def distinct_bar_counts(bars: DataFrame, precision: int = 14) -> DataFrame:
    """Count rows and estimate distinct symbols, symbol-days and bars per month, year and overall.

    A single scan builds monthly HyperLogLog sketches, which are merged for the longer
    periods. Their standard error is about `2 ** (-precision / 2)`, 0.8 percent by default.
    """
    key_hashes = {
        "symbols": F.xxhash64("code"),
        "symbol_days": F.xxhash64("code", trade_date()),
        "distinct_bars": F.xxhash64("code", "ts"),
    }
    monthly_sketches = (
        drop_null_timestamps(bars)
        .groupBy(F.trunc(trade_date(), "month").alias("month"))
        .agg(
            F.count("*").alias("raw_rows"),
            *(
                F.hll_sketch_agg(key, precision).alias(name)
                for name, key in key_hashes.items()
            ),
        )
    )
    month_start = F.col("month").cast("string")
    labels = F.array(
        *(F.substring_index(month_start, "-", n) for n in (2, 1)), F.lit("all")
    )
    return (
        monthly_sketches.withColumn("period_label", F.explode(labels))
        .groupBy("period_label")
        .agg(
            F.sum("raw_rows").alias("raw_rows"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in key_hashes
            ),
        )
    )


def high_volume_price_levels(bars: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Find the close prices that account for at least `min_share` of a code's volume.

    Prices move in discrete ticks, so there are few enough levels to aggregate exactly.
    """
    valid_bars = filter_valid_bars(bars).dropna(subset=["close", "volume"])
    level_volumes = valid_bars.groupBy("code", "close").agg(
        F.sum("volume").alias("level_volume")
    )
    total_volumes = valid_bars.groupBy("code").agg(
        F.sum("volume").alias("total_volume")
    )
    is_high_volume = F.col("level_volume") / F.col("total_volume") >= min_share
    return lookup_join(level_volumes, total_volumes, ["code"]).filter(is_high_volume)
