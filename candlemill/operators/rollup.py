"""Aggregation of minute bars into longer intervals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.prices import total
from candlemill.functions.times import minute_of_day, trade_date
from candlemill.operators.cleaning import flag_invalid_bars, filter_valid_bars
from candlemill.operators.partitioning import reduce_within_days
from candlemill.schemas import DAY_KEY, PRICES
from candlemill.scratch import materialize

# The sort key is a long: the minute of the day (11 bits), then this many low bits of `seq`.
_SEQ_BITS = 52


def first_non_null(name: str, order: Column) -> Column:
    """Return an aggregate expression for a column's first non-null value by `order`."""
    return F.min_by(name, F.when(F.col(name).isNotNull(), order))


def last_non_null(name: str, order: Column) -> Column:
    """Return an aggregate expression for a column's last non-null value by `order`."""
    return F.max_by(name, F.when(F.col(name).isNotNull(), order))


def ohlcv_aggs(order: Column, close_order: Column | None = None) -> list[Column]:
    """Return the aggregate expressions that combine bars into one OHLCV bar, ignoring nulls."""
    return [
        first_non_null("open", order).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        last_non_null("close", order if close_order is None else close_order).alias(
            "close"
        ),
        total("volume").alias("volume"),
    ]


def _partial_aggregate(bars: DataFrame, *keys: Column | str) -> DataFrame:
    """Partially aggregate bars in `ts` and `seq` order. Each group must fall within one day.

    Ordering by a struct would make Spark sort every minute bar. Packing the sort key into a long
    allows a hash aggregation, which is about twice as fast. The parts that do not fit, the seconds
    and the high bits of `seq` (`_era`), are almost always zero. They are added to the grouping key
    instead, so an occasional group yields several partial aggregates for `_merge_partials`.
    """
    minute = minute_of_day().cast("long")
    ranked = bars.withColumns(
        {
            "_rank": F.shiftleft(minute, _SEQ_BITS)
            + F.col("seq").bitwiseAND(2**_SEQ_BITS - 1),
            "_seconds": F.extract(F.lit("SECOND"), "ts"),
            "_era": F.shiftright("seq", _SEQ_BITS),
        }
    )
    rank = F.col("_rank")
    return ranked.groupBy(*keys, "_seconds", "_era").agg(
        *ohlcv_aggs(rank),
        F.min(F.when(F.col("open").isNotNull(), rank)).alias("_open_rank"),
        F.max(F.when(F.col("close").isNotNull(), rank)).alias("_close_rank"),
        F.count("*").alias("bar_count"),
    )


def _merge_partials(partials: DataFrame, *keys: str) -> DataFrame:
    """Merge partial aggregates into one bar per group.

    A group's partials differ in `_seconds` or `_era`, so these replace the low bits of `seq` in
    the sort key. Partials are merged on the map side, so even a day whose bars all have different
    fractional seconds never ends up in a single task.
    """

    def build_sort_key(rank_col: str) -> Column:
        micros = (F.col("_seconds") * 1_000_000).cast("long")
        time_of_day = F.shiftright(rank_col, _SEQ_BITS) * 60_000_000 + micros
        return F.shiftleft(time_of_day, 64 - _SEQ_BITS) + F.col("_era")

    return partials.groupBy(*keys).agg(
        *ohlcv_aggs(build_sort_key("_open_rank"), build_sort_key("_close_rank")),
        F.sum("bar_count").alias("bar_count"),
    )


def _merge_daily_partials(partials: DataFrame) -> DataFrame:
    return _merge_partials(partials, *DAY_KEY).drop("bar_count")


def daily_ohlcv(bars: DataFrame) -> DataFrame:
    """Aggregate by code and day: first open, highest high, lowest low, last close, total volume."""
    return _merge_daily_partials(_partial_aggregate(bars, "code", trade_date()))


def binned_ohlcv(bars: DataFrame, bin_minutes: int) -> DataFrame:
    """Aggregate to one bar per code, day and bin of `bin_minutes` minutes.

    `minute` is the bin's start within the day, and `bar_count` is the number of bars in the bin.
    """
    minute = minute_of_day()

    def aggregate_bins(dated_bars: DataFrame) -> DataFrame:
        partials = _partial_aggregate(
            dated_bars, *DAY_KEY, (minute - minute % bin_minutes).alias("minute")
        )
        return _merge_partials(partials, *DAY_KEY, "minute")

    return reduce_within_days(bars, aggregate_bins)


def drop_incomplete_days(days: DataFrame) -> DataFrame:
    """Drop the days on which one of the four prices is missing from every bar."""
    return days.dropna(subset=list(PRICES))


def aggregate_daily_bars(bars: DataFrame) -> DataFrame:
    """Aggregate valid minute bars into complete daily bars, the input to every daily analysis."""
    return drop_incomplete_days(daily_ohlcv(filter_valid_bars(bars)))


def aggregate_daily_with_rejects(bars: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the `aggregate_daily_bars` result and the rejected bars' `code`, `ts` and `seq`.

    Both come from a single scan: each rejected bar forms its own group in the aggregation.
    """
    reject_cols = {
        name: F.when(F.col("is_invalid"), F.col(name)) for name in ("ts", "seq")
    }
    reject_keys = [
        value.alias(f"rejected_{name}") for name, value in reject_cols.items()
    ]
    partials = materialize(
        _partial_aggregate(flag_invalid_bars(bars), "code", trade_date(), *reject_keys)
    )
    is_rejected = F.col("rejected_seq").isNotNull()
    rejected = partials.filter(is_rejected).select(
        "code", "rejected_ts", "rejected_seq"
    )
    daily_bars = drop_incomplete_days(
        _merge_daily_partials(partials.filter(~is_rejected))
    )
    return daily_bars, rejected.toDF("code", "ts", "seq")
