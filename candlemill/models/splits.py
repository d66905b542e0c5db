"""Infer splits and capital changes from daily bars and back-adjust the price history.

The feed is unadjusted, so a four-for-one split looks like a crash and distorts every moving
average that spans it.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.prices import array_median
from candlemill.functions.windows import DAILY, SeriesSpec
from candlemill.operators.averages import with_moving_averages
from candlemill.schemas import DAY_KEY, PRICES

# A persistent price jump above the candidate threshold counts as a split if volume moves inversely,
# as it does when the share count changes. Above the conclusive threshold, volume is not checked.
CANDIDATE_JUMP_THRESHOLD = 1.15
CONCLUSIVE_JUMP_THRESHOLD = 1.4

# An observed ratio within the tolerance of a common split ratio is snapped to that ratio.
COMMON_SPLIT_RATIOS = (1.2, 1.25, 4 / 3, 1.5, 1.6, 2, 2.5, 3, 4, 5, 8, 10, 20)
RATIO_TOLERANCE = 0.05

_PRICE_WINDOW_DAYS = 5
_VOLUME_WINDOW_DAYS = 20
_CONFIRMATION_DAYS = 3
_MAX_HALT_DAYS = 30


def with_share_ratios(daily_bars: DataFrame) -> DataFrame:
    """Add `share_ratio` (new shares per old share) on the first day after an inferred split.

    The open must jump from the previous close. To exclude bad ticks, both that day's close and the
    rolling median close must shift by a similar amount. `is_judged` is false where a jump cannot
    be evaluated: after a long gap in the history, and on a code's first three and last two days,
    which lack enough surrounding days to confirm it.
    """

    def median_log_change(col_name: str, window_size: int) -> Column:
        median_after = _rolling_median(col_name, 0, window_size - 1)
        return F.ln(
            F.try_divide(median_after, _rolling_median(col_name, -window_size, -1))
        )

    prev_close = DAILY.previous("close")
    has_enough_days = (DAILY.row_no() > _CONFIRMATION_DAYS) & DAILY.following(
        "close", _CONFIRMATION_DAYS - 1
    ).isNotNull()
    is_continuous = (
        F.datediff("trade_date", DAILY.previous("trade_date")) <= _MAX_HALT_DAYS
    )
    signals = daily_bars.withColumns(
        {
            "jump": F.ln(F.col("open") / prev_close),
            "close_shift": F.ln(F.col("close") / prev_close),
            "price_shift": median_log_change("close", _PRICE_WINDOW_DAYS),
            "volume_shift": median_log_change("volume", _VOLUME_WINDOW_DAYS),
            "is_judged": has_enough_days & is_continuous,
        }
    )

    jump, abs_jump = F.col("jump"), F.abs("jump")

    def matches_jump(change: Column) -> Column:
        return F.abs(change - jump) < abs_jump / 3

    is_persistent = matches_jump(F.col("close_shift")) & matches_jump(
        F.col("price_shift")
    )
    is_volume_confirmed = (
        abs_jump > math.log(CANDIDATE_JUMP_THRESHOLD)
    ) & matches_jump(-F.col("volume_shift"))
    is_split = (
        F.col("is_judged")
        & is_persistent
        & ((abs_jump > math.log(CONCLUSIVE_JUMP_THRESHOLD)) | is_volume_confirmed)
    )
    share_ratio = F.when(is_split, _infer_share_ratio(jump)).alias("share_ratio")
    return signals.select(*daily_bars.columns, "is_judged", share_ratio)


def _rolling_median(col_name: str, start: int, end: int) -> Column:
    """Return the median of a column between the given row offsets from the current day."""
    return array_median(
        F.collect_list(col_name).over(DAILY.window.rowsBetween(start, end))
    )


def _infer_share_ratio(jump: Column) -> Column:
    """Convert a log price jump to a share ratio, snapping to a common ratio within tolerance."""
    observed = F.exp(F.abs(jump))
    nearest = F.array_min(
        F.transform(
            F.lit(list(map(float, COMMON_SPLIT_RATIOS))),
            lambda x: F.struct(F.abs(F.ln(observed / x)).alias("miss"), x.alias("of")),
        )
    )
    ratio = F.when(nearest["miss"] <= RATIO_TOLERANCE, nearest["of"]).otherwise(
        observed
    )
    return F.when(jump < 0, ratio).otherwise(1 / ratio)


def split_adjusted_history(daily_bars: DataFrame) -> DataFrame:
    """Return back-adjusted daily bars and moving averages, leaving the latest bars unchanged.

    `adjustment` is the product of all later share ratios. Prices are divided by it and volumes
    multiplied, which preserves the traded value.
    """
    later_days_window = SeriesSpec(("code",), "days_back").before
    adjustment = F.coalesce(
        F.product("share_ratio").over(later_days_window), F.lit(1.0)
    )
    adjusted = (
        with_share_ratios(daily_bars)
        .withColumn("days_back", -F.unix_date("trade_date"))
        .withColumn("adjustment", adjustment)
        .select(
            *DAY_KEY,
            "is_judged",
            "share_ratio",
            "adjustment",
            *((F.col(name) / F.col("adjustment")).alias(name) for name in PRICES),
            F.rint(F.col("volume") * F.col("adjustment")).cast("long").alias("volume"),
        )
    )
    return with_moving_averages(adjusted)
