"""Full and incremental builds of the daily table from minute bars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.operators.averages import with_moving_averages
from candlemill.operators.cleaning import quality_report
from candlemill.operators.revisions import filter_by_days, symbol_days
from candlemill.operators.rollup import (
    aggregate_daily_with_rejects,
    aggregate_daily_bars,
)
from candlemill.schemas import AVERAGES, DAY_KEY, OHLCV
from candlemill.scratch import materialize
from candlemill.session import run_concurrently
from candlemill.sources.table import Table
from candlemill.sources.warehouse import Warehouse


def compute_daily_bars(bars: DataFrame) -> DataFrame:
    """Clean raw minute bars, aggregate them into daily bars and add the moving averages."""
    return with_moving_averages(aggregate_daily_bars(bars))


def build_daily(bars: DataFrame, warehouse: Warehouse) -> None:
    """Rebuild the daily table and the report of rejected bars from the full minute history."""
    daily_bars, rejected = aggregate_daily_with_rejects(bars)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.daily.replace(with_moving_averages(daily_bars)),
        lambda: warehouse.quality_report.replace(quality_report(rejected)),
    )


def refresh_daily(
    bars: DataFrame, new_bars: DataFrame, daily_table: Table
) -> DataFrame:
    """Upsert the daily rows changed by `new_bars`, and return those rows.

    `bars` is the full minute history, including `new_bars`. Only the days with new bars are
    re-aggregated. A late bar also affects the moving averages of later days, so those are
    recomputed from the daily rows of the affected codes. `outcome` is `inserted` or `updated`.
    """
    revised = materialize(
        aggregate_daily_bars(filter_by_days(bars, symbol_days(new_bars)))
    )
    existing = daily_table.read().join(
        revised.select("code").distinct(), "code", "semi"
    )

    values = F.struct(*OHLCV, *AVERAGES)
    merged = revised.join(
        existing.select(*DAY_KEY, values.alias("held")), DAY_KEY, "full"
    )
    daily_bars = merged.withColumns(
        {name: F.coalesce(name, f"held.{name}") for name in OHLCV}
    )
    outcome = F.when(F.col("held").isNull(), "inserted").when(
        F.col("held") != values, "updated"
    )
    changes = (
        with_moving_averages(daily_bars).withColumn("outcome", outcome).drop("held")
    )

    changes = materialize(changes.dropna(subset="outcome"))
    daily_table.upsert(changes)
    return changes
