"""Coverage and data quality reports for the stored bars and the feed."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.audits import coverage, faults, feed, profiles
from candlemill.operators.rollup import aggregate_daily_bars
from candlemill.operators.universe import universe_codes
from candlemill.queries import shared_sql as sql
from candlemill.sources.inputs import Inputs

_STORED_DAYS = """stored_days AS (
    SELECT DISTINCT code, ts::DATE AS trade_date FROM minute_bars WHERE ts IS NOT NULL),
sessions AS (SELECT DISTINCT trade_date FROM stored_days),
spans AS (
    SELECT code, min(trade_date) AS first_date, max(trade_date) AS last_date, count(*) AS day_count
    FROM stored_days GROUP BY code)"""


def universe_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Classify universe symbols as fresh, stale or never loaded, and flag other stored symbols."""
    inputs = Inputs(spark, folder)
    codes = universe_codes(inputs.contracts, inputs.categories)
    return coverage.universe_coverage(inputs.minute_bars, codes, inputs.contracts)


UNIVERSE_COVERAGE_SQL = f"""
WITH {sql.UNIVERSE_CTE}, {_STORED_DAYS},
lags AS (
    SELECT *, (SELECT count(*) FROM sessions WHERE trade_date > last_date) AS sessions_behind
    FROM spans)
SELECT code,
    CASE WHEN code NOT IN (SELECT code FROM contract_catalog) THEN 'unlisted'
         WHEN code NOT IN (SELECT code FROM universe) THEN 'excluded'
         WHEN day_count IS NULL THEN 'never_loaded'
         WHEN sessions_behind > 1 THEN 'stale' ELSE 'fresh' END AS status,
    first_date, last_date, coalesce(day_count, 0) AS days_stored, sessions_behind
FROM universe FULL JOIN lags USING (code)
"""


def missing_day_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the gaps in each symbol's history as date ranges to backfill."""
    return coverage.missing_day_ranges(Inputs(spark, folder).minute_bars)


MISSING_DAY_RANGES_SQL = f"""
WITH {_STORED_DAYS},
expected AS (
    SELECT code, trade_date, row_number() OVER w AS place
    FROM spans JOIN sessions ON trade_date BETWEEN first_date AND last_date {sql.DATE_WINDOW}),
missed AS (
    SELECT code, trade_date, place - row_number() OVER w AS stretch
    FROM expected ANTI JOIN stored_days USING (code, trade_date) {sql.DATE_WINDOW})
SELECT code, min(trade_date) AS start_date, max(trade_date) AS end_date, count(*) AS sessions_missed
FROM missed GROUP BY code, stretch
"""


def incomplete_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return the days that have stored rows but produce no daily bar, with the reason."""
    return coverage.incomplete_days(Inputs(spark, folder).minute_bars)


INCOMPLETE_DAYS_SQL = f"""
WITH {sql.VALID_BARS_CTE}
SELECT bars.code, bars.ts::DATE AS trade_date, count(*) AS raw_rows, count(v.seq) AS valid_rows,
    if(valid_rows = 0, 'no_valid_bars', 'missing_price') AS reason,
    concat_ws(',', if(count(v.open) = 0, 'open', NULL), if(count(v.high) = 0, 'high', NULL),
        if(count(v.low) = 0, 'low', NULL), if(count(v.close) = 0, 'close', NULL)) AS missing_prices
FROM bars LEFT JOIN valid AS v USING (seq) WHERE bars.ts IS NOT NULL
GROUP BY 1, 2 HAVING missing_prices <> ''
"""


def session_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report the minutes covered and the longest gap for each symbol and session."""
    return coverage.session_coverage(Inputs(spark, folder).minute_bars)


SESSION_COVERAGE_SQL = f"""
WITH {sql.VALID_BARS_CTE},
seen AS (
    SELECT code, ts::DATE AS trade_date, list(DISTINCT hour(ts) * 60 + minute(ts)) AS seen_at
    FROM valid GROUP BY ALL),
drawn AS (
    SELECT *, array_to_string([if(m IN seen_at, 'x', '.') FOR m IN range(541, 811)], '') AS picture
    FROM seen),
measured AS (
    SELECT *, length(replace(picture, '.', ''))::INT AS covered,
        list_max(string_split(picture, 'x')) AS gap
    FROM drawn)
SELECT code, trade_date, covered AS minutes_covered,
    (len(seen_at) - covered)::INT AS off_session_minutes, length(gap)::INT AS longest_gap,
    if(gap = '', NULL, trade_date + to_minutes(540 + strpos(picture, gap))) AS gap_start
FROM measured
"""


def cleaning_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows each cleaning rule removes per date, to identify days with bad feed data."""
    return faults.cleaning_funnel(Inputs(spark, folder).minute_bars)


CLEANING_FUNNEL_SQL = f"""
WITH {sql.nan_to_null_sql("minute_bars")},
judged AS (
    SELECT *, ts::DATE AS trade_date,
        CASE WHEN {sql.HAS_ZERO} THEN 'zero' WHEN {sql.IS_INCONSISTENT} THEN 'rejected'
             ELSE 'valid' END AS fate
    FROM bars WHERE ts IS NOT NULL),
worst AS (
    SELECT trade_date, code AS worst_code FROM judged WHERE fate <> 'valid' GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY trade_date ORDER BY count(*) DESC, code) = 1)
SELECT trade_date, count(*) AS raw_rows,
    count(*) FILTER (fate = 'zero') AS zero_rows,
    count(*) FILTER (fate = 'rejected') AS rejected_rows,
    count(*) FILTER (fate = 'valid') AS valid_rows,
    count(*) FILTER (fate = 'valid' AND open + high + low + close + volume IS NULL) AS partial_rows,
    count(DISTINCT code) AS symbols,
    count(DISTINCT code) FILTER (fate = 'rejected') AS symbols_rejected,
    worst_code
FROM judged LEFT JOIN worst USING (trade_date) GROUP BY ALL
"""


def repeated_bar_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Report the days whose volume is inflated by duplicate bars."""
    return faults.repeated_bar_impact(Inputs(spark, folder).minute_bars)


REPEATED_BAR_IMPACT_SQL = f"""
WITH {sql.VALID_BARS_CTE},
times AS (
    SELECT code, ts, count(*) AS copies, count(DISTINCT (open, high, low, close, volume)) AS forms,
        sum(coalesce(volume, 0)) AS added, arg_max(coalesce(volume, 0), seq) AS once
    FROM valid GROUP BY ALL)
SELECT code, ts::DATE AS trade_date, count(*) FILTER (copies > 1) AS repeated_times,
    count(*) FILTER (forms > 1) AS conflicting_times,
    (sum(copies) - count(*))::BIGINT AS extra_rows,
    sum(added)::BIGINT AS volume_all, sum(once)::BIGINT AS volume_once
FROM times GROUP BY ALL HAVING max(copies) > 1
"""


def frozen_price_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of consecutive identical bars per symbol, which indicate a stale feed."""
    return faults.frozen_price_runs(Inputs(spark, folder).minute_bars)


FROZEN_PRICE_RUNS_SQL = f"""
WITH {sql.MINUTE_CLOSES_CTE},
runs AS (
    SELECT *, row_number() OVER (PARTITION BY code ORDER BY ts) - row_number() OVER (
        PARTITION BY code, open, high, low, close, volume ORDER BY ts) AS run
    FROM kept)
SELECT code, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS bar_count, close, volume
FROM runs GROUP BY code, ts::DATE, open, high, low, close, volume, run HAVING count(*) >= 5
"""


def price_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Find bad ticks that pass the consistency checks but close far from the rolling median."""
    return faults.price_spikes(Inputs(spark, folder).minute_bars)


PRICE_SPIKES_SQL = f"""
WITH {sql.MINUTE_CLOSES_CTE},
compared AS (
    SELECT code, ts, close, median(close) OVER w AS median_close FROM kept
    WINDOW w AS (
        PARTITION BY code ORDER BY ts ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW)
    QUALIFY count(close) OVER w >= 4)
SELECT *, (close - median_close) / abs(median_close) AS deviation
FROM compared WHERE median_close <> 0 AND round(abs(deviation), 8) > 0.2
"""


def overnight_jumps(spark: SparkSession, folder: str) -> DataFrame:
    """Find opening prices beyond the daily price limit, which suggest splits or bad data."""
    return faults.overnight_jumps(
        aggregate_daily_bars(Inputs(spark, folder).minute_bars)
    )


OVERNIGHT_JUMPS_SQL = f"""
WITH {sql.DAYS_CTE}
SELECT code, trade_date, lag(trade_date) OVER w AS prev_date, lag(close) OVER w AS prev_close, open,
    open / prev_close - 1 AS jump,
    round(abs(lead(close) OVER w / prev_close - 1), 8) > 0.1 AS lasting
FROM days {sql.DATE_WINDOW} QUALIFY round(abs(jump), 8) > 0.1
"""


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Report the count and lag of out-of-order messages for each symbol."""
    return feed.late_arrivals(Inputs(spark, folder).feed)


LATE_ARRIVALS_SQL = """
WITH messages AS (
    SELECT code, ts, count(*) AS deliveries, max(ts) OVER (PARTITION BY code ORDER BY seq) AS newest
    FROM feed_bars WHERE ts IS NOT NULL GROUP BY seq, code, ts),
lags AS (
    SELECT *, if(newest > ts, (epoch_us(newest) - epoch_us(ts)) // 1000000, NULL) AS behind
    FROM messages)
SELECT code, count(*) AS messages, sum(deliveries - 1)::BIGINT AS redeliveries,
    count(behind) AS late_messages, count(*) FILTER (ts::DATE < newest::DATE) AS late_across_days,
    max(behind) AS max_lag_seconds, median(behind::DOUBLE) AS median_lag_seconds
FROM lags GROUP BY code
"""


def reconcile_feed_with_store(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the stored bars against the current feed for each symbol and day."""
    inputs = Inputs(spark, folder)
    return feed.reconcile_feed_with_store(inputs.feed, inputs.minute_bars)


RECONCILE_FEED_WITH_STORE_SQL = f"""
WITH {sql.STORE_FEED_JOIN_CTE}
SELECT code, ts::DATE AS trade_date,
    count(*) - count(served) AS only_stored, count(*) - count(held) AS only_feed,
    count(*) FILTER (served IS NOT DISTINCT FROM held) AS equal_bars,
    count(*) - only_stored - only_feed - equal_bars AS different_bars,
    sum(coalesce(served.volume, 0) - coalesce(held.volume, 0))::BIGINT AS volume_gap,
    equal_bars = count(*) AS in_step
FROM both_sides GROUP BY 1, 2 HAVING count(held) > 0 AND count(served) > 0
"""


def approx_volume_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate minute volume quantiles, per symbol and overall."""
    return profiles.volume_quantiles(Inputs(spark, folder).minute_bars)


def approx_distinct_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Compare total and approximate distinct bar counts per period, to decide when to compact."""
    return profiles.distinct_bar_counts(Inputs(spark, folder).minute_bars)


def approx_busiest_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the price levels that account for at least 2 percent of each symbol's volume."""
    return profiles.high_volume_price_levels(Inputs(spark, folder).minute_bars)


APPROX_BUSIEST_PRICES_SQL = f"""
WITH {sql.VALID_BARS_CTE}
SELECT code, close, sum(volume)::BIGINT AS level_volume,
    (sum(level_volume) OVER (PARTITION BY code))::BIGINT AS total_volume
FROM valid WHERE close IS NOT NULL AND volume IS NOT NULL
GROUP BY code, close QUALIFY 50 * level_volume >= total_volume
"""
