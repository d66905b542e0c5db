"""Completeness checks for symbols, days and minutes missing from the store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.prices import null_to_zero
from candlemill.functions.times import at_minute, minute_of_day, trade_date
from candlemill.functions.validity import drop_reason
from candlemill.functions.windows import DAILY
from candlemill.market import FIRST_SESSION_MINUTE, LAST_SESSION_MINUTE
from candlemill.operators.calendar import build_trading_calendar
from candlemill.operators.cleaning import (
    nan_to_null,
    drop_null_timestamps,
    filter_valid_bars,
)
from candlemill.operators.revisions import symbol_days
from candlemill.schemas import PRICES
from candlemill.scratch import materialize


def universe_coverage(
    bars: DataFrame, codes: DataFrame, contracts: DataFrame, allowed_lag: int = 1
) -> DataFrame:
    """Report coverage and freshness for each expected symbol, and flag unexpected stored symbols.

    A symbol in `codes` is `never_loaded`, `stale` (more than `allowed_lag` sessions behind) or
    `fresh`. Any other stored symbol is `excluded` if it is in the catalog, otherwise `unlisted`.
    """
    stored_days = materialize(symbol_days(bars))
    calendar = build_trading_calendar(stored_days).select(
        F.col("trade_date").alias("last_date"),
        F.col("later_sessions").alias("sessions_behind"),
    )
    date_ranges = stored_days.groupBy("code").agg(
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.count("*").alias("days_stored"),
    )
    listed_codes = contracts.select("code", F.lit(True).alias("is_listed")).distinct()
    status = (
        F.when(F.col("is_wanted").isNull() & F.col("is_listed"), "excluded")
        .when(F.col("is_wanted").isNull(), "unlisted")
        .when(F.col("days_stored").isNull(), "never_loaded")
        .when(F.col("sessions_behind") > allowed_lag, "stale")
        .otherwise("fresh")
    )
    return (
        date_ranges.join(calendar, "last_date")
        .join(codes.withColumn("is_wanted", F.lit(True)), "code", "full")
        .join(listed_codes, "code", "left")
        .select(
            "code",
            status.alias("status"),
            "first_date",
            "last_date",
            null_to_zero("days_stored").alias("days_stored"),
            "sessions_behind",
        )
    )


def missing_day_ranges(bars: DataFrame) -> DataFrame:
    """Find ranges of consecutive sessions with no rows within each symbol's history."""
    stored_days = materialize(symbol_days(bars))
    gaps = stored_days.join(build_trading_calendar(stored_days), "trade_date").select(
        "code",
        DAILY.previous("next_session").alias("start_date"),
        F.col("previous_session").alias("end_date"),
        (F.col("session_no") - DAILY.previous("session_no") - 1).alias(
            "sessions_missed"
        ),
    )
    return gaps.filter(F.col("sessions_missed") > 0)


def incomplete_days(bars: DataFrame) -> DataFrame:
    """Find days that have minute rows but produce no daily bar, and list their missing prices."""
    is_valid = F.col("is_valid")
    missing_prices = [
        F.when(F.count(F.when(is_valid, F.col(name))) == 0, name) for name in PRICES
    ]
    daily_stats = (
        nan_to_null(drop_null_timestamps(bars))
        .withColumn("is_valid", drop_reason().isNull())
        .groupBy("code", trade_date())
        .agg(
            F.count("*").alias("raw_rows"),
            F.count_if(is_valid).alias("valid_rows"),
            F.when(F.bool_or(is_valid), "missing_price")
            .otherwise("no_valid_bars")
            .alias("reason"),
            F.concat_ws(",", *missing_prices).alias("missing_prices"),
        )
    )
    return daily_stats.filter(F.col("missing_prices") != "")


def session_coverage(bars: DataFrame) -> DataFrame:
    """Count the session minutes with a valid bar and find the longest gap, per symbol and day."""
    daily_minutes = (
        filter_valid_bars(bars)
        .groupBy("code", trade_date())
        .agg(F.sort_array(F.collect_set(minute_of_day())).alias("minutes"))
    )
    covered = F.filter(
        "minutes", lambda m: m.between(FIRST_SESSION_MINUTE, LAST_SESSION_MINUTE)
    )
    # Gaps lie between covered minutes; sentinels just outside the session catch gaps at either end.
    gaps = F.zip_with(
        F.array_prepend("covered", FIRST_SESSION_MINUTE - 1),
        F.array_append("covered", LAST_SESSION_MINUTE + 1),
        lambda start, end: F.struct((start - end).alias("order"), start, end),
    )
    longest_gap = F.array_min(gaps).cast("struct<order: int, since: int, until: int>")
    gap_length = F.col("gap.until") - F.col("gap.since") - 1
    gap_start = at_minute(F.col("trade_date"), F.col("gap.since") + 1)
    return (
        daily_minutes.withColumn("covered", covered)
        .withColumn("gap", longest_gap)
        .select(
            "code",
            "trade_date",
            F.size("covered").alias("minutes_covered"),
            (F.size("minutes") - F.size("covered")).alias("off_session_minutes"),
            gap_length.alias("longest_gap"),
            F.when(gap_length > 0, gap_start).alias("gap_start"),
        )
    )
