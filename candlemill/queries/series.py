"""Queries for per-symbol resampled bars, intraday metrics and technical indicators."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.analytics import indicators, intraday, timeframes
from candlemill.operators.rollup import aggregate_daily_bars
from candlemill.queries import shared_sql as sql
from candlemill.sources.inputs import Inputs


def intraday_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Resample each symbol's minute bars to 5, 15, 30 and 60 minutes."""
    return timeframes.intraday_bars(Inputs(spark, folder).minute_bars)


INTRADAY_BARS_SQL = f"""
WITH {sql.VALID_BARS_CTE}
SELECT code, width_minutes, time_bucket(to_minutes(width_minutes), ts) AS bar_start,
    {sql.OHLCV_AGGS}, count(*) AS bar_count
FROM (SELECT *, unnest([5, 15, 30, 60]) AS width_minutes FROM valid)
GROUP BY ALL HAVING {sql.HAS_ALL_PRICES}
"""


def weekly_monthly_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly and monthly bars with a five-period simple moving average."""
    return timeframes.period_bars(
        aggregate_daily_bars(Inputs(spark, folder).minute_bars)
    )


WEEKLY_MONTHLY_BARS_SQL = f"""
WITH {sql.DAYS_CTE},
periods AS (
    SELECT code, period_kind, date_trunc(period_kind, trade_date)::DATE AS period_start,
        arg_min(open, trade_date) AS open, max(high) AS high, min(low) AS low,
        arg_max(close, trade_date) AS close, sum(volume)::BIGINT AS volume,
        count(*)::INT AS day_count
    FROM (SELECT *, unnest(['week', 'month']) AS period_kind FROM days) GROUP BY ALL)
SELECT *, {sql.sma_sql(5)} AS sma5
FROM periods WINDOW w AS (PARTITION BY code, period_kind ORDER BY period_start)
"""


def filled_daily_closes(spark: SparkSession, folder: str) -> DataFrame:
    """Align daily closes to a shared trading calendar, forward-filling days without a bar."""
    return timeframes.forward_fill_daily_closes(
        aggregate_daily_bars(Inputs(spark, folder).minute_bars)
    )


FILLED_DAILY_CLOSES_SQL = f"""
WITH {sql.DAYS_CTE},
spans AS (SELECT code, min(trade_date) AS since, max(trade_date) AS till FROM days GROUP BY code),
grid AS (
    SELECT code, trade_date
    FROM spans JOIN (SELECT DISTINCT trade_date FROM days) ON trade_date BETWEEN since AND till)
SELECT grid.code, grid.trade_date, close, days.trade_date AS source_date,
    (row_number() OVER (PARTITION BY grid.code, days.trade_date ORDER BY grid.trade_date) - 1)::INT
        AS stale_sessions
FROM grid ASOF JOIN days ON grid.code = days.code AND grid.trade_date >= days.trade_date
"""


def minute_moving_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the eight moving averages at minute resolution over each symbol's full history."""
    return intraday.minute_moving_averages(Inputs(spark, folder).minute_bars)


MINUTE_MOVING_AVERAGES_SQL = f"""
WITH {sql.MINUTE_CLOSES_CTE}
{sql.moving_averages_sql("(SELECT code, ts, close FROM kept)", order="ts")}
"""


def running_vwap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each day's cumulative volume and volume-weighted average price (VWAP) by minute."""
    return intraday.running_vwap(Inputs(spark, folder).minute_bars)


RUNNING_VWAP_SQL = f"""
WITH {sql.VALID_BARS_CTE}
SELECT code, ts, (sum(volume) OVER w)::BIGINT AS cum_volume,
    sum(amount) OVER w / cum_volume AS vwap,
    cum_volume / sum(volume) OVER (PARTITION BY code, ts::DATE) AS day_share
FROM {sql.deduplicate_sql("valid", "volume IS NOT NULL AND amount IS NOT NULL")}
WINDOW w AS (PARTITION BY code, ts::DATE ORDER BY ts)
"""


def realized_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each symbol's daily realized volatility from five-minute log returns."""
    return intraday.realized_volatility(Inputs(spark, folder).minute_bars)


REALIZED_VOLATILITY_SQL = f"""
WITH {sql.VALID_BARS_CTE},
bins AS (
    SELECT code, time_bucket(INTERVAL 5 MINUTE, ts) AS bin, arg_max(close, (ts, seq)) AS price
    FROM valid WHERE close > 0 GROUP BY ALL),
moves AS (
    SELECT code, bin, ln(price / lag(price) OVER (PARTITION BY code, bin::DATE ORDER BY bin)) AS r
    FROM bins)
SELECT code, bin::DATE AS trade_date, count(*)::INT AS return_count, sqrt(sum(r * r)) AS volatility,
    sqrt(sum(least(r, 0) ** 2)) AS downside_volatility
FROM moves WHERE r IS NOT NULL GROUP BY ALL
"""


def intraday_volume_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each symbol's average share of daily volume per 30-minute session bucket."""
    return intraday.intraday_volume_profile(Inputs(spark, folder).minute_bars)


INTRADAY_VOLUME_PROFILE_SQL = f"""
WITH {sql.VALID_BARS_CTE},
shares AS (
    SELECT code, ts, volume, (hour(ts) * 60 + minute(ts) - 511) // 30 AS own_slot,
        volume / sum(volume) OVER (PARTITION BY code, ts::DATE) AS day_share
    FROM {sql.deduplicate_sql("valid", "volume IS NOT NULL")}
    WHERE strftime(ts, '%H:%M') BETWEEN '09:01' AND '13:30')
SELECT code, slot::INT AS slot, sum(if(own_slot = slot, volume, 0))::BIGINT AS volume,
    sum(if(own_slot = slot, day_share, 0)) / count(DISTINCT ts::DATE) AS mean_share,
    sum(if(own_slot <= slot, day_share, 0)) / count(DISTINCT ts::DATE) AS cum_share
FROM (SELECT *, unnest(range(1, 10)) AS slot FROM shares) GROUP BY code, slot
"""


def index_level_asof(spark: SparkSession, folder: str) -> DataFrame:
    """As-of join each stock bar to the latest market index level from the same day."""
    return intraday.index_level_asof(Inputs(spark, folder).minute_bars)


INDEX_LEVEL_ASOF_SQL = f"""
WITH {sql.MINUTE_CLOSES_CTE}
SELECT s.code, s.ts, s.close, i.ts AS index_ts, i.close AS index_close,
    s.close / i.close AS relative_price
FROM (SELECT * FROM kept WHERE code <> '001') AS s
ASOF LEFT JOIN (SELECT * FROM kept WHERE code = '001') AS i
    ON s.ts::DATE = i.ts::DATE AND s.ts >= i.ts
"""


def macd(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the MACD line, signal line and histogram from daily closes."""
    return indicators.macd(aggregate_daily_bars(Inputs(spark, folder).minute_bars))


MACD_SQL = f"""
WITH {sql.DAYS_CTE},
lines AS (
    SELECT code, trade_date, close,
        {sql.exponential_mean_sql("closes", 12)} - {sql.exponential_mean_sql("closes", 26)} AS macd_line
    FROM (SELECT *, list(close) OVER w AS closes FROM days {sql.DATE_WINDOW}))
SELECT * EXCLUDE (gaps), {sql.exponential_mean_sql("gaps", 9)} AS signal_line,
    macd_line - signal_line AS histogram
FROM (SELECT *, list(macd_line) OVER w AS gaps FROM lines {sql.DATE_WINDOW})
"""


def bollinger_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Compute Bollinger Bands at two standard deviations around each symbol's 20-day SMA."""
    return indicators.bollinger_bands(
        aggregate_daily_bars(Inputs(spark, folder).minute_bars)
    )


BOLLINGER_BANDS_SQL = f"""
WITH {sql.DAYS_CTE}
SELECT code, trade_date, close, avg(close) OVER w AS middle_band,
    middle_band + 2 * stddev_pop(close) OVER w AS upper_band,
    middle_band - 2 * stddev_pop(close) OVER w AS lower_band
FROM days WINDOW w AS (PARTITION BY code ORDER BY trade_date ROWS 19 PRECEDING)
QUALIFY count(*) OVER w = 20
"""


def strength_and_true_range(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 14-day relative strength index (RSI) and average true range (ATR)."""
    return indicators.rsi_and_atr(
        aggregate_daily_bars(Inputs(spark, folder).minute_bars)
    )


_SMOOTHED = "list_reduce({0}[15:], lambda s, x: (13 * s + x) / 14, list_avg({0}[:14]))"

STRENGTH_AND_TRUE_RANGE_SQL = f"""
WITH {sql.DAYS_CTE},
histories AS (
    SELECT code, trade_date, list(greatest(close - p, 0)) OVER w AS gains,
        list(greatest(p - close, 0)) OVER w AS losses,
        list(greatest(high, p) - least(low, p)) OVER w AS ranges
    FROM (SELECT *, lag(close) OVER (PARTITION BY code ORDER BY trade_date) AS p FROM days)
    WHERE p IS NOT NULL {sql.DATE_WINDOW}),
smoothed AS (
    SELECT code, trade_date, {_SMOOTHED.format("gains")} AS gain,
        {_SMOOTHED.format("losses")} AS loss, {_SMOOTHED.format("ranges")} AS atr14
    FROM histories WHERE len(gains) >= 14)
SELECT code, trade_date, if(gain + loss = 0, 50, 100 * gain / (gain + loss)) AS rsi14, atr14
FROM smoothed
"""


def yearly_highs_lows(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each symbol's trailing 52-week high and low, and flag new highs and lows."""
    return indicators.yearly_highs_lows(
        aggregate_daily_bars(Inputs(spark, folder).minute_bars)
    )


YEARLY_HIGHS_LOWS_SQL = f"""
WITH {sql.DAYS_CTE}
SELECT d.code, d.trade_date, d.high, d.low, count(p.code)::INT AS prior_days,
    max(p.high) AS prior_high, min(p.low) AS prior_low,
    coalesce(d.high > prior_high, false) AS new_high, coalesce(d.low < prior_low, false) AS new_low
FROM days AS d
LEFT JOIN days AS p ON p.code = d.code AND d.trade_date - p.trade_date BETWEEN 1 AND 364
GROUP BY 1, 2, 3, 4
"""


def max_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each symbol's maximum drawdown in close, with peak, trough and recovery dates."""
    return indicators.max_drawdown(
        aggregate_daily_bars(Inputs(spark, folder).minute_bars)
    )


MAX_DRAWDOWN_SQL = f"""
WITH {sql.DAYS_CTE},
falls AS (
    SELECT code, trade_date, close, max(close) OVER w AS peak, 1 - close / peak AS fall
    FROM days WHERE close > 0 {sql.DATE_WINDOW}),
troughs AS (
    SELECT * FROM falls
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY round(fall, 10) DESC, trade_date) = 1)
SELECT t.code, t.fall AS max_drawdown,
    max(f.trade_date) FILTER (f.trade_date <= t.trade_date) AS peak_date,
    if(t.fall > 0, t.trade_date, NULL) AS trough_date,
    min(f.trade_date) FILTER (f.trade_date > t.trade_date) AS recovery_date
FROM troughs AS t LEFT JOIN falls AS f ON f.code = t.code AND f.close >= t.peak AND t.fall > 0
GROUP BY t.code, t.fall, t.trade_date
"""
