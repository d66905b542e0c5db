"""Simple and exponential moving averages as window expressions.

Window lengths are measured in rows, so calendar gaps have no effect.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.prices import null_to_zero, round_price
from candlemill.functions.times import floor_div
from candlemill.functions.windows import (
    DAILY,
    SeriesSpec,
    preceding_rows_window,
    cumulative_window,
)
from candlemill.market import AVERAGE_LENGTHS

# A term with a smaller weight than this is below the precision of a double.
_NEGLIGIBLE_WEIGHT = 1e-18


def span_decay(span: int) -> float:
    """Return the per-row decay factor of an exponential moving average of `span` rows."""
    return (span - 1) / (span + 1)


def decay_horizon_rows(decay: float) -> int:
    """Return a row count after which a value's weight in a decayed sum is negligible.

    The result is 5 times a power of 16. These coarse steps let common spans share one window,
    while `decay ** -horizon` still fits in a double.
    """
    if not 0 < decay < 1:
        raise ValueError(f"decay must lie between 0 and 1, not {decay}")
    horizon = 5
    while horizon * math.log(decay) > math.log(_NEGLIGIBLE_WEIGHT):
        horizon *= 16
    return horizon


def with_decayed_sums(
    df: DataFrame, sums: Mapping[str, tuple[Column, float]], series: SeriesSpec = DAILY
) -> DataFrame:
    """For each `name: (value, decay)`, add the recurrence `sum = value + decay * previous sum`.

    This equals `decay ** i` times the running sum of `value / decay ** i`, which would overflow on
    a long series. So `i` resets every `decay_horizon_rows` rows, and each block carries over the
    decayed final sum of the previous block. Runs in linear time with no extra shuffle.
    """
    result = df.withColumn("_row", series.row_no() - 1).withColumns(
        {name: value for name, (value, _) in sums.items()}
    )
    block_window = cumulative_window(
        Window.partitionBy(*series.keys, "_block").orderBy("_row")
    )
    prior_window = preceding_rows_window(
        Window.partitionBy(*series.keys).orderBy("_block", "_row")
    )
    for block_size in sorted({decay_horizon_rows(decay) for _, decay in sums.values()}):
        offset = F.col("_row") % block_size
        block_sums, total_sums = {}, {}
        for name, (_, decay) in sums.items():
            if decay_horizon_rows(decay) == block_size:
                weight = F.pow(F.lit(decay), offset)
                carry = F.last(
                    F.when(offset == block_size - 1, F.col(name)), ignorenulls=True
                )
                block_sums[name] = weight * F.sum(F.col(name) / weight).over(
                    block_window
                )
                total_sums[name] = F.col(name) + weight * decay * null_to_zero(
                    carry.over(prior_window)
                )
        blocks = result.withColumn("_block", floor_div(F.col("_row"), block_size))
        result = blocks.withColumns(block_sums).withColumns(total_sums)
    return result.drop("_row", "_block")


def with_exponential_means(
    df: DataFrame, value_col: str, spans: Mapping[str, int], series: SeriesSpec = DAILY
) -> DataFrame:
    """For each `name: span`, add the exponentially weighted mean up to the current row.

    The weights are normalised over the rows seen, so the mean is unbiased from the first row on.
    """
    decays = {name: span_decay(span) for name, span in spans.items()}
    sums = {name: (F.col(value_col), decay) for name, decay in decays.items()}
    summed = with_decayed_sums(df.withColumn("_seen", series.row_no()), sums, series)
    means = {
        name: F.col(name) / ((1 - F.pow(F.lit(decay), "_seen")) / (1 - decay))
        for name, decay in decays.items()
    }
    return summed.withColumns(means).drop("_seen")


def sma(
    df: DataFrame, lengths: Sequence[int] = AVERAGE_LENGTHS, series: SeriesSpec = DAILY
) -> DataFrame:
    """Add `smaN`: the rounded mean of the last N closes, null until N rows are available."""
    means = {
        f"sma{length}": F.when(
            series.row_no() >= length,
            round_price(F.sum("close").over(series.last_rows(length)) / length),
        )
        for length in lengths
    }
    return df.withColumns(means)


def ema(
    df: DataFrame, spans: Sequence[int] = AVERAGE_LENGTHS, series: SeriesSpec = DAILY
) -> DataFrame:
    """Add `emaN`: the rounded exponential moving average of the close, with a span of N rows."""
    spans_by_name = {f"ema{span}": span for span in spans}
    means = with_exponential_means(df, "close", spans_by_name, series)
    return means.withColumns({name: round_price(F.col(name)) for name in spans_by_name})


def with_moving_averages(
    df: DataFrame, lengths: Sequence[int] = AVERAGE_LENGTHS, series: SeriesSpec = DAILY
) -> DataFrame:
    return ema(sma(df, lengths, series), lengths, series)
