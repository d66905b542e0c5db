"""Queries that clean minute bars and build the daily table, end to end and step by step."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.functions.validity import reject_label
from candlemill.operators import averages, cleaning, revisions, rollup
from candlemill.plans import daily, maintenance
from candlemill.queries import shared_sql as sql
from candlemill.scratch import checkpoint, materialize
from candlemill.sources.inputs import Inputs
from candlemill.sources.warehouse import Warehouse


def build_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild all daily bars with their eight moving averages, and return the written table."""
    warehouse = Warehouse.temporary(spark)
    daily.build_daily(Inputs(spark, folder).minute_bars, warehouse)
    return warehouse.daily.read()


BUILD_DAILY_SQL = sql.daily_bars_sql("minute_bars")


def refresh_daily_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Build the daily table, then upsert only the rows changed by new bars in the feed."""
    inputs = Inputs(spark, folder)
    table = Warehouse.temporary(spark).daily
    stored_bars = inputs.minute_bars
    table.replace(daily.compute_daily_bars(stored_bars))
    new_bars = materialize(revisions.find_new_bars(inputs.feed, stored_bars))
    return daily.refresh_daily(stored_bars.unionByName(new_bars), new_bars, table)


REFRESH_DAILY_INCREMENTAL_SQL = f"""
WITH extended AS (
    SELECT * FROM minute_bars
    UNION ALL
    SELECT * FROM {sql.deduplicate_sql("feed_bars")} ANTI JOIN minute_bars USING (code, ts)),
earlier AS ({sql.daily_bars_sql("minute_bars")}),
later AS ({sql.daily_bars_sql("extended")})
SELECT changed.*, CASE WHEN earlier.code IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
FROM (SELECT * FROM later EXCEPT SELECT * FROM earlier) AS changed
LEFT JOIN earlier USING (code, trade_date)
"""


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count each symbol's inconsistent bars and label the first two."""
    rejected = cleaning.filter_invalid_bars(Inputs(spark, folder).minute_bars)
    return cleaning.quality_report(checkpoint(rejected.select("code", "ts", "seq")))


_REJECTED = f"""{sql.nan_to_null_sql("minute_bars")},
rejected AS (
    SELECT *, row_number() OVER (PARTITION BY code ORDER BY seq)::INT AS place,
        strftime(ts, '%Y-%m-%d %H:%M') || ' (TS=' || epoch_ns(ts) || ')' AS label
    FROM bars WHERE ts IS NOT NULL AND NOT {sql.HAS_ZERO} AND {sql.IS_INCONSISTENT})"""

QUALITY_REPORT_SQL = f"""
WITH {_REJECTED}
SELECT code, count(*) AS bad_count,
    array_to_string(list(label ORDER BY seq)[:2], ', ') || if(count(*) > 2, '...', '') AS samples,
    count(*) > 2 AS truncated
FROM rejected GROUP BY code
"""


def split_invalid_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean and quarantine tables, and return the quarantined rows with their reasons."""
    warehouse = Warehouse.temporary(spark)
    maintenance.clean_minutes(Inputs(spark, folder).minute_bars, warehouse)
    return warehouse.dropped_bars.read()


SPLIT_INVALID_BARS_SQL = f"""
WITH {sql.nan_to_null_sql("minute_bars")}
SELECT *,
    CASE WHEN ts IS NULL THEN 'no_time'
         WHEN {sql.HAS_ZERO} THEN 'zero'
         WHEN high < open OR high < close OR high < low THEN 'high_too_low'
         WHEN low > open OR low > close THEN 'low_too_high'
         WHEN volume < 0 THEN 'negative_volume' END AS reason
FROM bars WHERE reason IS NOT NULL
"""


def drop_zero_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored bars, excluding those that contain a zero value."""
    return cleaning.drop_zero_rows(Inputs(spark, folder).minute_bars)


DROP_ZERO_ROWS_SQL = f"SELECT * FROM minute_bars WHERE NOT {sql.HAS_ZERO}"


def flag_invalid_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Flag the inconsistent bars among those with a timestamp and no zero values."""
    return cleaning.flag_invalid_bars(Inputs(spark, folder).minute_bars)


FLAG_INVALID_BARS_SQL = f"""
WITH {sql.nan_to_null_sql("minute_bars")}
SELECT *, {sql.IS_INCONSISTENT} AS is_invalid FROM bars WHERE ts IS NOT NULL AND NOT {sql.HAS_ZERO}
"""


def first_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return each symbol's first two rejected bars in full, with their quality report labels."""
    rejected = cleaning.filter_invalid_bars(Inputs(spark, folder).minute_bars)
    return cleaning.get_first_rejects(rejected).withColumn("label", reject_label())


FIRST_REJECTS_SQL = f"WITH {_REJECTED} SELECT * FROM rejected WHERE place <= 2"


def daily_ohlcv(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the valid bars to daily OHLCV, including days with a missing price."""
    return rollup.daily_ohlcv(
        cleaning.filter_valid_bars(Inputs(spark, folder).minute_bars)
    )


DAILY_OHLCV_SQL = f"""
WITH {sql.VALID_BARS_CTE}
SELECT code, ts::DATE AS trade_date, {sql.OHLCV_AGGS} FROM valid GROUP BY ALL
"""


def drop_incomplete_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily bars that have all four prices, without moving averages."""
    return rollup.drop_incomplete_days(daily_ohlcv(spark, folder))


DROP_INCOMPLETE_DAYS_SQL = f"WITH {sql.DAYS_CTE} SELECT * FROM days"


def sma(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily bars with only the simple moving averages."""
    return averages.sma(drop_incomplete_days(spark, folder))


SMA_SQL = f"WITH {sql.DAYS_CTE} SELECT *, {sql.SMAS} FROM days {sql.DATE_WINDOW}"


def ema(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily bars with only the exponential moving averages."""
    return averages.ema(drop_incomplete_days(spark, folder))


EMA_SQL = f"SELECT * EXCLUDE (sma5, sma10, sma20, sma60) FROM ({BUILD_DAILY_SQL})"
