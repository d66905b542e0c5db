"""Queries that plan and run downloads, and report on past runs."""

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from candlemill.audits import downloads
from candlemill.functions.times import timestamp_ntz_lit
from candlemill.market import DAILY_TRAFFIC_BYTES, RESUME_HOUR
from candlemill.operators import fetching
from candlemill.operators.universe import universe_codes
from candlemill.plans import ingest
from candlemill.queries import get_run_time
from candlemill.queries import shared_sql as sql
from candlemill.scratch import checkpoint
from candlemill.sources.inputs import Inputs
from candlemill.sources.warehouse import Warehouse


def _plan_due_symbols(inputs: Inputs) -> DataFrame:
    codes = universe_codes(inputs.contracts, inputs.categories)
    stored_watermarks = fetching.watermarks(inputs.minute_bars)
    return fetching.filter_due_symbols(
        fetching.plan_fetch(codes, stored_watermarks, get_run_time(inputs.spark))
    )


def ingest_increment(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally load the feed into the store, and return the outcome per symbol."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.temporary(spark, inputs.minute_bars)
    outcomes = ingest.ingest_increment(
        inputs, warehouse, get_run_time(spark), quota=None
    )
    report = outcomes.select("code", "status", "start_date", "rows_added")
    return ingest.with_stored_totals(report, warehouse.minutes)


_UPDATED_STORE = f"""{sql.FETCHED_CTE},
replaced AS (SELECT code FROM plan SEMI JOIN fetched USING (code) WHERE start_date = '2018-12-07'),
store AS (
    SELECT * FROM minute_bars ANTI JOIN replaced USING (code)
    UNION ALL
    SELECT * REPLACE (row_number() OVER (ORDER BY ts, seq)
        + (SELECT coalesce(max(seq), 0) FROM minute_bars) AS seq)
    FROM fetched),
added AS (SELECT code, count(*) AS rows_added FROM fetched GROUP BY code),
totals AS (SELECT code, count(*) AS rows_stored, max(ts) AS latest_ts FROM store GROUP BY code)"""

INGEST_INCREMENT_SQL = f"""
WITH {_UPDATED_STORE}
SELECT code,
    CASE WHEN start_date > '2026-06-30' THEN 'current'
         WHEN rows_added IS NULL THEN 'no_data'
         WHEN start_date = '2018-12-07' THEN 'replaced'
         ELSE 'appended' END AS status,
    start_date, coalesce(rows_added, 0) AS rows_added, coalesce(rows_stored, 0) AS rows_stored,
    latest_ts
FROM plan LEFT JOIN added USING (code) LEFT JOIN totals USING (code)
"""


def daily_update(spark: SparkSession, folder: str) -> DataFrame:
    """Run the scheduled update: download new bars, then rebuild and return the daily table."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.temporary(spark, inputs.minute_bars)
    failed_stages = ingest.daily_update(
        inputs, warehouse, get_run_time(spark), quota=None
    )
    if "convert" in failed_stages:
        raise RuntimeError(
            f"no daily table was built; see {warehouse.run_failures.path}"
        )
    return warehouse.daily.read()


DAILY_UPDATE_SQL = (
    f"WITH {_UPDATED_STORE} SELECT * FROM ({sql.daily_bars_sql('store')})"
)


def ingest_with_restarts(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the backlog in repeated runs, each with a quota of a quarter of the total."""
    inputs = Inputs(spark, folder)
    store = Warehouse.temporary(spark, inputs.minute_bars).minutes
    backlog_rows = select_increment(spark, folder).count()
    quota = fetching.Quota(limit_bytes=math.ceil(backlog_rows / 4), row_bytes=1)
    codes = checkpoint(universe_codes(inputs.contracts, inputs.categories))
    runs = ingest.catch_up(inputs.feed, codes, store, get_run_time(spark), quota)
    return ingest.with_stored_totals(runs, store).drop("latest_ts")


INGEST_WITH_RESTARTS_SQL = f"""
WITH RECURSIVE {_UPDATED_STORE},
queue AS (
    SELECT *, row_number() OVER (ORDER BY code) AS place,
        ceil(sum(rows_added) OVER () / 4) AS budget
    FROM added),
runs AS (
    SELECT place, 1 AS run_no, rows_added AS taken FROM queue WHERE place = 1
    UNION ALL
    SELECT queue.place, if(taken < budget, run_no, run_no + 1),
        if(taken < budget, taken, 0) + rows_added
    FROM runs JOIN queue ON queue.place = runs.place + 1)
SELECT code, run_no, rows_added, rows_stored
FROM runs JOIN queue USING (place) JOIN totals USING (code)
"""


def plan_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """Return the due symbols, with dates and write mode, for a morning and an afternoon run."""
    inputs = Inputs(spark, folder)
    codes = universe_codes(inputs.contracts, inputs.categories)
    stored_watermarks = fetching.watermarks(inputs.minute_bars).select(
        "code", "last_ts"
    )
    plans = [
        fetching.plan_fetch(codes, stored_watermarks, as_of).select(
            timestamp_ntz_lit(as_of).alias("as_of"), "*"
        )
        for as_of in (
            get_run_time(spark).replace(hour=RESUME_HOUR),
            get_run_time(spark),
        )
    ]
    return fetching.filter_due_symbols(reduce(DataFrame.union, plans))


PLAN_FETCH_SQL = f"""
WITH {sql.FETCHED_CTE}
SELECT as_of, code, last_ts, start_date, as_of::DATE AS end_date,
    if(start_date = '2018-12-07', 'overwrite', 'append') AS write_mode
FROM (SELECT *, unnest(['2026-06-30 08:00', '2026-06-30 15:00'])::TIMESTAMP AS as_of FROM plan)
WHERE start_date + to_hours(if(last_ts IS NULL, 0, 8)) < as_of
"""


def cap_by_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Report which symbols the daily quota admits when none, nearly all or all of it is used."""
    quotas = [
        fetching.Quota(used_bytes=used)
        for used in (0, 524_000_000, DAILY_TRAFFIC_BYTES)
    ]
    decisions = fetching.cap_by_volume(Inputs(spark, folder).feed, *quotas)
    return decisions.select(
        "used_bytes", "code", "symbol_bytes", "bytes_before", "admitted"
    )


CAP_BY_VOLUME_SQL = """
WITH costs AS (
    SELECT unnest([0, 524000000, 524288000])::BIGINT AS used_bytes, code,
        64 * count(*) AS symbol_bytes
    FROM feed_bars GROUP BY code)
SELECT *, (used_bytes + sum(symbol_bytes) OVER w - symbol_bytes)::BIGINT AS bytes_before,
    bytes_before < 524288000 AS admitted
FROM costs WINDOW w AS (PARTITION BY used_bytes ORDER BY code)
"""


def watermarks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored symbol's last-received and maximum timestamps and its resume date."""
    stored_watermarks = fetching.watermarks(Inputs(spark, folder).minute_bars)
    return stored_watermarks.withColumn("start_date", fetching.resume_date())


WATERMARKS_SQL = """
SELECT code, arg_max(ts, seq) AS last_ts, max(ts) AS latest_ts, count(*) AS rows_stored,
    coalesce(last_ts::DATE + 1, DATE '2018-12-07') AS start_date
FROM minute_bars GROUP BY code
"""


def select_increment(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feed rows that the next download would store."""
    inputs = Inputs(spark, folder)
    return fetching.select_increment(inputs.feed, _plan_due_symbols(inputs))


SELECT_INCREMENT_SQL = f"WITH {sql.FETCHED_CTE} SELECT * FROM fetched"


def symbols_without_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return the due symbols that have no data in the feed, with the requested date range."""
    inputs = Inputs(spark, folder)
    plan = checkpoint(_plan_due_symbols(inputs))
    empty_fetches = fetching.symbols_without_data(
        plan, fetching.select_increment(inputs.feed, plan)
    )
    return empty_fetches.select("code", "start_date", "end_date")


SYMBOLS_WITHOUT_DATA_SQL = f"""
WITH {sql.FETCHED_CTE}
SELECT code, start_date, DATE '2026-06-30' AS end_date
FROM plan ANTI JOIN fetched USING (code) WHERE start_date <= '2026-06-30'
"""


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the download and count the symbols by status."""
    inputs = Inputs(spark, folder)
    codes = universe_codes(inputs.contracts, inputs.categories)
    outcomes = ingest.plan_download(
        inputs.feed, codes, inputs.minute_bars, get_run_time(spark)
    )
    return fetching.run_summary(outcomes, get_run_time(spark))


RUN_SUMMARY_SQL = f"""
SELECT TIMESTAMP '2026-06-30 15:00' AS as_of, status, count(*) AS symbols
FROM ({INGEST_INCREMENT_SQL}) GROUP BY status
"""


def append_fetch_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the broker's columnar replies, then store and return the bars of the valid ones."""
    warehouse = Warehouse.temporary(spark)
    ingest.append_replies(Inputs(spark, folder).replies, warehouse)
    return warehouse.reply_bars.read()


_REPLIES = """replies AS (
    SELECT *,
        [len(bars.ts), len(bars.open), len(bars.high), len(bars.low), len(bars.close),
            len(bars.volume), len(bars.amount), len(bars.ticks)] AS lengths,
        CASE WHEN error_text IS NOT NULL OR bars IS NULL THEN 'failed'
             WHEN len(list_distinct(lengths)) > 1 THEN 'ragged'
             WHEN coalesce(list_max(lengths), 0) = 0 THEN 'empty'
             WHEN list_count(lengths[:7]) < 7 THEN 'misfit'
             ELSE 'ok' END AS status
    FROM fetch_responses)"""

APPEND_FETCH_RESPONSES_SQL = f"""
WITH {_REPLIES}
SELECT response_id, i::INT AS bar_no, code,
    make_timestamp((bars.ts[i] - (bars.ts[i] % 1000 + 1000) % 1000) // 1000) AS ts,
    bars.open[i] AS open, bars.high[i] AS high, bars.low[i] AS low, bars.close[i] AS close,
    bars.volume[i] AS volume, bars.amount[i] AS amount
FROM (SELECT *, generate_subscripts(bars.ts, 1) AS i FROM replies WHERE status = 'ok')
"""


def fetch_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each past run's calls, bars and duration, and where it hit the traffic limit."""
    return downloads.fetch_run_summary(Inputs(spark, folder).replies)


FETCH_RUN_SUMMARY_SQL = f"""
WITH {_REPLIES}
SELECT run_id, min(requested_at) AS started_at, count(*) AS calls,
    count(*) FILTER (status = 'ok') AS ok_calls,
    count(*) FILTER (status = 'failed') AS failed_calls,
    count(*) FILTER (status = 'ragged') AS ragged_calls,
    count(*) FILTER (status = 'empty') AS empty_calls,
    count(*) FILTER (status = 'misfit') AS misfit_calls,
    coalesce(sum(len(bars.ts)) FILTER (status = 'ok'), 0)::BIGINT AS bars_received,
    coalesce(sum(elapsed_ms), 0)::BIGINT AS total_ms,
    arg_min(code, response_id)
        FILTER (status IN ('failed', 'ragged', 'empty') AND usage_bytes >= 524288000)
        AS stopped_at_code
FROM replies GROUP BY run_id
"""


def fetch_failure_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the symbols with consecutive download failures, and when they recovered."""
    return downloads.fetch_failure_streaks(Inputs(spark, folder).replies)


FETCH_FAILURE_STREAKS_SQL = f"""
WITH {_REPLIES},
placed AS (
    SELECT *, row_number() OVER w AS place, lead(requested_at) OVER w AS next_at
    FROM replies WINDOW w AS (PARTITION BY code ORDER BY requested_at, response_id)),
failures AS (
    SELECT *, place - row_number() OVER (PARTITION BY code ORDER BY place) AS streak
    FROM placed WHERE status <> 'ok')
SELECT arg_min(response_id, place) AS first_response_id, code, count(*) AS calls,
    min(requested_at) AS first_at, max(requested_at) AS last_at,
    arg_max(status, place) AS last_status, arg_max_null(next_at, place) AS recovered_at
FROM failures GROUP BY code, streak HAVING count(*) >= 2
"""
