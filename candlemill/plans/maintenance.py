"""Minute store maintenance: cleaning, compacting, merging corrections and backfilling gaps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.times import trade_date
from candlemill.operators.cleaning import (
    nan_to_null,
    split_invalid_bars,
    drop_null_timestamps,
)
from candlemill.operators.partitioning import deal_days, use_small_input_splits
from candlemill.operators.revisions import (
    compact_bars,
    deduplicate_keep_last,
    merge_affected_days,
    find_missed_bars,
)
from candlemill.scratch import materialize
from candlemill.session import run_concurrently
from candlemill.sources.minute_store import MinuteStore
from candlemill.sources.table import Table
from candlemill.sources.warehouse import Warehouse


def clean_minutes(bars: DataFrame, warehouse: Warehouse) -> None:
    """Write the valid bars to `clean_bars` and all others, with a reason, to `dropped_bars`."""
    valid, dropped = split_invalid_bars(bars)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.clean_bars.replace(valid),
        lambda: warehouse.dropped_bars.replace(dropped),
    )


def compact_minutes(warehouse: Warehouse) -> None:
    """Deduplicate the minute store, keeping the last bar received per code and timestamp.

    Bars with a null timestamp cannot be deduplicated. They are moved to `untimed_bars` first, and
    the old store stays readable until the new one is complete.
    """
    bars = warehouse.minutes.read()
    null_ts_bars = bars.filter(F.col("ts").isNull())
    warehouse.untimed_bars.append(null_ts_bars.subtract(warehouse.untimed_bars.read()))
    bars_by_day = deal_days(drop_null_timestamps(warehouse.minutes.read_flagged()))
    with use_small_input_splits(bars, bars_by_day.row_count):
        warehouse.minutes.load_compacted(compact_bars(bars_by_day))


def init_merged_bars(bars: DataFrame, target: Table) -> None:
    """Initialise the merge target for corrections with the latest version of each bar."""
    deduplicated = nan_to_null(deduplicate_keep_last(bars))
    target.replace(
        deduplicated.withColumns({"outcome": F.lit("kept"), "trade_date": trade_date()})
    )


def merge_corrections(feed: DataFrame, target: Table) -> None:
    """Upsert the feed's latest version of each bar, rewriting only the affected days."""
    target.upsert(
        merge_affected_days(nan_to_null(deduplicate_keep_last(feed)), target.read())
    )


def backfill_missed_bars(feed: DataFrame, store: MinuteStore) -> DataFrame:
    """Backfill and return the feed bars that were skipped by resuming from the next day."""
    missed = materialize(find_missed_bars(feed, store.read()))
    store.backfill_minutes(missed)
    return missed.drop("seq")
