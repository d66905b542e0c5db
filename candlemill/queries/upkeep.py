"""Maintenance and backup queries for the minute store."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.plans import backup, maintenance
from candlemill.queries import get_run_time
from candlemill.queries import shared_sql as sql
from candlemill.scratch import scratch_path
from candlemill.sources.inputs import Inputs
from candlemill.sources.warehouse import Warehouse

# The feed and the response log are broker-side data and are not backed up.
STORED_TABLES = (
    "minute_bars",
    "minute_csv_lines",
    "contract_catalog",
    "categories",
    "category_files",
)


def compact_minute_store(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the store to the latest record per symbol and timestamp, and return it."""
    warehouse = Warehouse.temporary(spark, Inputs(spark, folder).minute_bars)
    maintenance.compact_minutes(warehouse)
    return warehouse.minutes.read_compacted()


COMPACT_MINUTE_STORE_SQL = f"""
WITH {sql.nan_to_null_sql("minute_bars")},
counts AS (
    SELECT max(seq) AS seq, count(*) AS copies, count(DISTINCT ({sql.VALUE_COLUMNS})) AS versions
    FROM bars WHERE ts IS NOT NULL GROUP BY code, ts)
SELECT code, ts, seq, {sql.VALUE_COLUMNS}, copies, versions FROM minute_bars JOIN counts USING (seq)
"""


def upsert_feed_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the feed's new and corrected bars into a table keyed by symbol and timestamp."""
    inputs = Inputs(spark, folder)
    merged_table = Warehouse.temporary(spark).merged_bars
    maintenance.init_merged_bars(inputs.minute_bars, merged_table)
    maintenance.merge_corrections(inputs.feed, merged_table)
    return merged_table.read().drop("trade_date")


UPSERT_FEED_CORRECTIONS_SQL = f"""
WITH {sql.STORE_FEED_JOIN_CTE}
SELECT code, ts, unnest(coalesce(served, held)),
    CASE WHEN held IS NULL THEN 'inserted'
         WHEN served IS NULL THEN 'kept'
         WHEN served IS NOT DISTINCT FROM held THEN 'unchanged'
         ELSE 'updated' END AS outcome
FROM both_sides
"""


def backfill_missed_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill and return feed bars missed because incremental loads resume on the next day."""
    inputs = Inputs(spark, folder)
    store = Warehouse.temporary(spark, inputs.minute_bars).minutes
    return maintenance.backfill_missed_bars(inputs.feed, store)


BACKFILL_MISSED_BARS_SQL = f"""
WITH {sql.RESUME_POINTS_CTE}
SELECT code, ts, {sql.VALUE_COLUMNS},
    CASE WHEN ts > last_ts THEN 'cut_session'
         WHEN EXISTS (SELECT 1 FROM minute_bars AS m
                      WHERE m.code = f.code AND m.ts::DATE = f.ts::DATE)
         THEN 'missing_minute' ELSE 'missing_day' END AS cause
FROM {sql.deduplicate_sql("feed_bars")} AS f
JOIN resume_points USING (code) ANTI JOIN minute_bars USING (code, ts)
WHERE ts::DATE <= last_ts::DATE
"""


def snapshot_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Take a compressed end-of-day snapshot of all stored tables and return its manifest."""
    tables = {name: Inputs(spark, folder).table(name) for name in STORED_TABLES}
    snapshot_time = get_run_time(spark).replace(hour=18)
    snapshot = backup.snapshot_tables(
        tables, scratch_path(spark, "backups"), snapshot_time
    )
    return backup.read_manifest(spark, snapshot).drop("columns")
