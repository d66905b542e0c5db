"""Daily returns, in long format or packed into one row per symbol for numerical work."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.prices import clip, relative_change
from candlemill.functions.windows import DAILY
from candlemill.market import DAILY_PRICE_LIMIT
from candlemill.schemas import DAY_KEY


def with_returns(daily_bars: DataFrame) -> DataFrame:
    """Add `day_return`, the relative change from the previous close; null on a code's first day."""
    return daily_bars.withColumn(
        "day_return", relative_change(F.col("close"), DAILY.previous("close"))
    )


def clipped_returns(
    daily_bars: DataFrame, limit: float = DAILY_PRICE_LIMIT
) -> DataFrame:
    """Compute returns clipped to the price limit, so stock splits and bad ticks cannot dominate."""
    returns = with_returns(daily_bars).dropna(subset="day_return")
    return returns.select(
        *DAY_KEY, clip(F.col("day_return"), limit).alias("day_return")
    )


def pack_returns(returns: DataFrame) -> DataFrame:
    """Collect each code's `dates` (epoch days) and `returns` into parallel arrays sorted by date.

    The trading calendar bounds the arrays at a few hundred elements per year.
    """
    pair = F.struct(F.unix_date("trade_date").alias("date"), "day_return")
    series = F.sort_array(F.collect_list(pair))
    return returns.groupBy("code").agg(
        series["date"].alias("dates"), series["day_return"].alias("returns")
    )


def to_return_matrix(packed: pd.DataFrame, dates: np.ndarray) -> np.ndarray:
    """Convert packed rows to a matrix with the sorted `dates` as columns and NaN where missing."""
    return_dates = np.concatenate(packed["dates"].tolist())
    returns = np.concatenate(packed["returns"].tolist())
    row_indices = np.repeat(np.arange(len(packed)), packed["dates"].map(len))
    mask = np.isin(return_dates, dates)
    matrix = np.full((len(packed), len(dates)), np.nan)
    matrix[row_indices[mask], np.searchsorted(dates, return_dates[mask])] = returns[
        mask
    ]
    return matrix
