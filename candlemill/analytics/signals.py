"""Moving-average signals computed from complete daily bars, and their historical performance."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from itertools import combinations, pairwise
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.prices import null_to_zero, relative_change
from candlemill.functions.windows import DAILY
from candlemill.market import AVERAGE_LENGTHS
from candlemill.operators.averages import sma
from candlemill.operators.ordering import with_row_number
from candlemill.operators.returns import with_returns
from candlemill.scratch import checkpoint


def _find_crossovers(
    daily_bars: DataFrame, pairs: Sequence[tuple[int, int]]
) -> DataFrame:
    """Return the daily bar of each SMA crossover, with the details in a `crossing` struct."""

    def detect_crossover(fast_n: int, slow_n: int) -> Column:
        fast = F.col(f"sma{fast_n}")
        slow = F.col(f"sma{slow_n}")
        is_above = F.when(fast != slow, fast > slow)
        details = F.struct(
            F.lit(fast_n).alias("fast_n"),
            F.lit(slow_n).alias("slow_n"),
            "trade_date",
            F.when(is_above, "up").otherwise("down").alias("direction"),
            "close",
            fast.alias("fast_value"),
            slow.alias("slow_value"),
        )
        return F.when(
            is_above != F.last(is_above, ignorenulls=True).over(DAILY.before), details
        )

    averages = sma(daily_bars, sorted({length for pair in pairs for length in pair}))
    signals = averages.withColumn(
        "crossing", F.array(*(detect_crossover(*pair) for pair in pairs))
    )
    return signals.withColumn("crossing", F.explode(F.array_compact("crossing")))


def average_crossovers(
    daily_bars: DataFrame, pairs: Sequence[tuple[int, int]] = ((5, 20), (20, 60))
) -> DataFrame:
    """Find the days on which each pair's fast SMA crosses its slow SMA. Touching does not count."""
    return _find_crossovers(daily_bars, pairs).select("code", "crossing.*")


def crossover_outcomes(
    daily_bars: DataFrame,
    pair: tuple[int, int] = (5, 20),
    horizons: Sequence[int] = (1, 5, 20),
) -> DataFrame:
    """Summarize forward returns after crossovers across all symbols, with `horizons` in days.

    Each group spans the whole market, so its exact median is computed with a distributed ranking.
    """
    forward_returns = [
        F.struct(
            F.lit(horizon).alias("horizon"),
            relative_change(DAILY.following("close", horizon), F.col("close")).alias(
                "outcome"
            ),
        )
        for horizon in horizons
    ]
    crossovers = _find_crossovers(
        daily_bars.withColumn("later", F.array(*forward_returns)), [pair]
    )
    outcomes = crossovers.select("code", "crossing.direction", F.inline("later"))
    outcomes = checkpoint(outcomes.dropna(subset="outcome"))

    group_keys = ["direction", "horizon"]
    summary = outcomes.groupBy(*group_keys).agg(
        F.count("*").alias("crossings"),
        F.avg("outcome").alias("mean_return"),
        F.avg((F.col("outcome") > 0).cast("int")).alias("share_positive"),
    )
    # The summary has two rows per horizon, so it is small enough to broadcast.
    ranked = with_row_number(outcomes, "rank", ["outcome", "code"], group_keys)
    return (
        ranked.join(F.broadcast(summary), group_keys)
        .filter((2 * F.col("rank") - F.col("crossings")).between(0, 2))
        .groupBy(*summary.columns)
        .agg(F.avg("outcome").alias("median_return"))
        .select(
            *group_keys, "crossings", "mean_return", "median_return", "share_positive"
        )
    )


def trend_screen(
    daily_bars: DataFrame, codes: DataFrame, lengths: Sequence[int] = AVERAGE_LENGTHS
) -> DataFrame:
    """Classify the latest trend of each of `codes` by SMA order, with its streak length in days."""
    sma_cols = [f"sma{length}" for length in sorted(lengths)]
    sma_pairs = [
        (F.col(shorter), F.col(longer)) for shorter, longer in pairwise(sma_cols)
    ]
    trend = (
        F.when(F.col(sma_cols[-1]).isNull(), "unknown")
        .when(
            reduce(and_, (shorter > longer for shorter, longer in sma_pairs)), "rising"
        )
        .when(
            reduce(and_, (shorter < longer for shorter, longer in sma_pairs)), "falling"
        )
        .otherwise("mixed")
    )
    trends = sma(daily_bars, lengths).withColumns(
        {"trend": trend, "row_no": DAILY.row_no()}
    )
    streak_end_row = F.when(F.col("trend") != F.col("next_trend"), F.col("row_no"))
    streak_days = F.col("row_no") - null_to_zero(
        F.max(streak_end_row).over(DAILY.before)
    )
    return (
        trends.withColumn("next_trend", DAILY.following("trend"))
        .withColumn("streak_days", streak_days)
        .filter(F.col("next_trend").isNull())
        .join(codes, "code", "semi")
        .select("code", "trade_date", "close", *sma_cols, "trend", "streak_days")
    )


def best_average_pair(
    daily_bars: DataFrame,
    holdout_start: date,
    lengths: Sequence[int] = AVERAGE_LENGTHS,
    min_days: int = 10,
) -> DataFrame:
    """Select each symbol's SMA pair that best predicts next-day returns before `holdout_start`.

    A day's score is its return if the fast SMA was above the slow SMA on the previous day, and the
    negated return if below. `test_score` is the selected pair's mean score from `holdout_start` on.
    """
    pairs = list(combinations(sorted(lengths), 2))
    scores = {
        f"score_{fast}_{slow}": F.col("day_return")
        * DAILY.previous(F.signum(F.col(f"sma{fast}") - F.col(f"sma{slow}")))
        for fast, slow in pairs
    }
    scored = DAILY.from_row(
        sma(with_returns(daily_bars), lengths).withColumns(scores), max(lengths) + 1
    )

    is_training = F.col("trade_date") < F.lit(holdout_start)

    def evaluate_pair(fast: int, slow: int) -> Column:
        score = F.col(f"score_{fast}_{slow}")
        train_score = F.avg(F.when(is_training, score))
        return F.struct(
            (-F.round(train_score, 10)).alias("order"),
            F.lit(fast).alias("fast_n"),
            F.lit(slow).alias("slow_n"),
            train_score.alias("train_score"),
            F.avg(F.when(~is_training, score)).alias("test_score"),
        )

    best = scored.groupBy("code").agg(
        F.count_if(is_training).alias("training_days"),
        F.array_min(F.array(*(evaluate_pair(*pair) for pair in pairs))).alias("best"),
    )
    return (
        best.filter(F.col("training_days") >= min_days)
        .select("code", "best.*")
        .drop("order")
    )
