"""Queries that replay the recorded feed through the streaming jobs and return their output."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators.universe import universe_codes
from candlemill.queries import shared_sql as sql
from candlemill.scratch import scratch_path
from candlemill.sources.inputs import Inputs
from candlemill.sources.warehouse import Warehouse
from candlemill.streaming.alerts import PriceAlerts, QualityAlerts
from candlemill.streaming.bars import DailyBars, IndexComparison, SlidingBars
from candlemill.streaming.feed import FeedJob, replay
from candlemill.streaming.ingest import StreamIngest
from candlemill.streaming.quotes import ActivitySessions, QuoteBoard

_MESSAGES = "(SELECT DISTINCT * FROM feed_bars)"
_VALID = sql.valid_bars_sql(_MESSAGES)


def _replayed(job_class: type[FeedJob], inputs: Inputs, *args) -> DataFrame:
    job = job_class(inputs.spark, scratch_path(inputs.spark, "stream"), *args)
    return replay(job, inputs.feed, scratch_path(inputs.spark, "landing"))


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest new feed bars for universe symbols into the minute store and return them."""
    inputs = Inputs(spark, folder)
    store = Warehouse.temporary(spark).minutes
    store.load(inputs.minute_bars)
    codes = universe_codes(inputs.contracts, inputs.categories)
    return _replayed(StreamIngest, inputs, store, codes)


STREAM_INGEST_SQL = f"""
WITH {sql.UNIVERSE_CTE}
SELECT code, ts, {sql.VALUE_COLUMNS}
FROM feed_bars JOIN universe USING (code) ANTI JOIN minute_bars USING (code, ts)
WHERE ts >= '2018-12-07' QUALIFY row_number() OVER (PARTITION BY code, ts ORDER BY seq) = 1
"""


def stream_daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily bars and moving averages for completed days, updated for late-arriving bars."""
    return _replayed(DailyBars, Inputs(spark, folder))


STREAM_DAILY_BARS_SQL = f"""
WITH {sql.days(_MESSAGES)}
SELECT * FROM ({sql.moving_averages_sql("days")}) WHERE trade_date < (SELECT max(ts)::DATE FROM valid)
"""


def stream_quality_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Count zero-valued and inconsistent messages per hour, and flag hours above the threshold."""
    return _replayed(QualityAlerts, Inputs(spark, folder))


STREAM_QUALITY_ALERTS_SQL = f"""
WITH {sql.nan_to_null_sql(_MESSAGES)}
SELECT date_trunc('hour', ts) AS hour_start, count(*) AS messages,
    count(*) FILTER (is_zero) AS zero_rows, count(*) FILTER (is_rejected) AS rejected_rows,
    min(seq) FILTER (is_rejected) AS first_rejected_seq,
    messages >= 10 AND 20 * (zero_rows + rejected_rows) > messages AS alert
FROM (SELECT *, {sql.HAS_ZERO} AS is_zero, NOT is_zero AND {sql.IS_INCONSISTENT} AS is_rejected
      FROM bars WHERE ts IS NOT NULL)
GROUP BY 1
"""


def stream_sliding_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-symbol range, volume and VWAP in 15-minute windows sliding every 5 minutes."""
    return _replayed(SlidingBars, Inputs(spark, folder))


STREAM_SLIDING_BARS_SQL = f"""
WITH {_VALID}
SELECT code, time_bucket(INTERVAL 5 MINUTE, ts) - to_minutes(back) AS window_start,
    count(*) AS bar_count, max(high) AS high, min(low) AS low,
    coalesce(sum(volume), 0)::BIGINT AS volume,
    sum(amount) FILTER (volume IS NOT NULL) / sum(volume) FILTER (amount IS NOT NULL) AS vwap
FROM (SELECT *, unnest([0, 5, 10]) AS back FROM valid) GROUP BY 1, 2
"""


def stream_latest_quote(spark: SparkSession, folder: str) -> DataFrame:
    """Return each symbol's latest close and day-to-date aggregates, with corrections applied."""
    return _replayed(QuoteBoard, Inputs(spark, folder))


STREAM_LATEST_QUOTE_SQL = f"""
WITH {_VALID},
today AS (
    SELECT * FROM {sql.deduplicate_sql("valid", "close IS NOT NULL")}
    QUALIFY ts::DATE = max(ts::DATE) OVER (PARTITION BY code))
SELECT code, max(ts) AS last_ts, arg_max(close, ts) AS last_close, arg_min(open, ts) AS day_open,
    max(high) AS day_high, min(low) AS day_low, coalesce(sum(volume), 0)::BIGINT AS day_volume
FROM today GROUP BY code
"""


def stream_activity_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each symbol's bars, starting a new session after a gap of over 30 minutes."""
    return _replayed(ActivitySessions, Inputs(spark, folder))


STREAM_ACTIVITY_SESSIONS_SQL = f"""
WITH {_VALID},
spells AS (
    SELECT *, count(*) FILTER (ts > previous + INTERVAL 30 MINUTE)
        OVER (PARTITION BY code ORDER BY ts, seq) AS spell
    FROM (SELECT *, lag(ts) OVER (PARTITION BY code ORDER BY ts, seq) AS previous FROM valid))
SELECT code, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS bar_count,
    coalesce(sum(volume), 0)::BIGINT AS volume
FROM spells GROUP BY code, spell
"""


def stream_price_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return closes that moved over 5% from the symbol's previous close, ignoring late bars."""
    return _replayed(PriceAlerts, Inputs(spark, folder))


STREAM_PRICE_ALERTS_SQL = f"""
WITH {_VALID},
accepted AS (
    SELECT * FROM valid WHERE close IS NOT NULL
    QUALIFY coalesce(ts > max(ts) OVER (
        PARTITION BY code ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true))
SELECT seq, code, ts, close, lag(ts) OVER w AS prev_ts, lag(close) OVER w AS prev_close,
    close / prev_close - 1 AS price_move
FROM accepted WINDOW w AS (PARTITION BY code ORDER BY seq) QUALIFY round(abs(price_move), 8) > 0.05
"""


def stream_index_join(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each stock's return with the market index return per 30-minute window."""
    return _replayed(IndexComparison, Inputs(spark, folder))


STREAM_INDEX_JOIN_SQL = f"""
WITH {_VALID},
moves AS (
    SELECT code, time_bucket(INTERVAL 30 MINUTE, ts) AS window_start,
        arg_max(close, (ts, seq)) / arg_min(open, (ts, seq)) - 1 AS change
    FROM valid WHERE open IS NOT NULL AND close IS NOT NULL GROUP BY ALL)
SELECT s.code, s.window_start, s.change AS stock_move, i.change AS index_move,
    s.change - i.change AS excess_move
FROM moves AS s LEFT JOIN moves AS i ON i.code = '001' AND i.window_start = s.window_start
WHERE s.code <> '001'
"""
