"""Jobs that read or write folders of per-symbol CSV files."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.functions.fields import DAILY_SUFFIX
from candlemill.operators import daily_files
from candlemill.operators.averages import with_moving_averages
from candlemill.operators.cleaning import quality_report
from candlemill.operators.fetching import (
    plan_full_load,
    select_increment,
    symbols_without_data,
)
from candlemill.operators.lookups import lookup_join
from candlemill.operators.minute_files import (
    MinuteFiles,
    format_bar_lines,
    quarantine_symbols,
    with_header_lines,
)
from candlemill.operators.rollup import aggregate_daily_with_rejects
from candlemill.operators.universe import universe_codes
from candlemill.plans.daily import compute_daily_bars
from candlemill.plans.ingest import with_stored_totals
from candlemill.scratch import materialize
from candlemill.session import run_concurrently
from candlemill.sources.folders import Folder
from candlemill.sources.inputs import Inputs
from candlemill.sources.text_files import TextFiles, scan_minute_csv, write_text_files
from candlemill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def write_minute_files(bars: DataFrame, folder: str, in_parts: bool = True) -> None:
    """Write one `CODE_min.csv` per symbol to a new folder, sorted by time and arrival order."""
    lines = with_header_lines(format_bar_lines(bars), bars.select("code").distinct())
    write_text_files(lines, folder, ["ts", "seq"], in_parts)


def write_daily(daily: DataFrame, folder: str) -> None:
    """Overwrite each symbol's `CODE_day.csv` in `folder`. Other symbols' files are unchanged."""
    contents = daily_files.format_daily_files(daily).withColumnRenamed(
        "file_name", "path"
    )
    chunks = contents.select("path", F.col("text").cast("binary").alias("data"))
    whole_files = chunks.withColumns({"position": F.lit(0), "keep": F.lit(0)})
    if (
        failure := Folder(daily.sparkSession, folder)
        .update(whole_files)
        .dropna()
        .first()
    ):
        raise OSError(f"could not write {failure['path']}: {failure['error']}")


def read_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Read the daily bars that `write_daily` wrote to `folder`."""
    return daily_files.parse_daily_lines(TextFiles(spark, folder, DAILY_SUFFIX).lines())


def convert_minute_files(
    folder: str, daily_folder: str, warehouse: Warehouse, time_format: str | None = None
) -> int:
    """Convert each `CODE_min.csv` in `folder` to a `CODE_day.csv` with moving averages.

    Corrupt files are reported and do not block the others. Returns the number of minute files
    found; if there are none, nothing is written.
    """
    files = scan_minute_csv(warehouse.spark, folder, time_format)
    file_count = files.states.count()
    log.info("found %d minute files in %s", file_count, folder)
    if file_count:
        daily_bars, rejected = aggregate_daily_with_rejects(
            files.bars.withColumnRenamed("line_no", "seq")
        )
        run_concurrently(
            warehouse.spark,
            lambda: write_daily(with_moving_averages(daily_bars), daily_folder),
            lambda: warehouse.file_quality.replace(quality_report(rejected)),
            lambda: warehouse.damaged_files.replace(files.damaged),
        )
    return file_count


def import_minute_files(
    folder: str, warehouse: Warehouse, time_format: str | None = None
) -> None:
    """Load the valid minute files in `folder` into one typed table and quarantine the others."""
    files = scan_minute_csv(warehouse.spark, folder, time_format)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.file_bars.replace(files.bars),
        lambda: _quarantine(files, warehouse),
    )


def _quarantine(files: MinuteFiles, warehouse: Warehouse) -> None:
    """Report the corrupt files and quarantine their lines, skipping any already quarantined."""
    quarantine = warehouse.quarantined_lines
    new_lines = quarantine_symbols(files).join(
        quarantine.read(), files.lines.columns, "anti"
    )
    run_concurrently(
        warehouse.spark,
        lambda: quarantine.append(new_lines),
        lambda: warehouse.damaged_files.replace(files.damaged),
    )


def quarantine_and_reload(
    files: MinuteFiles, feed: DataFrame, warehouse: Warehouse, as_of: datetime
) -> DataFrame:
    """Load minute files into the store, refetching the corrupt and empty ones from the feed.

    Corrupt files are quarantined before their symbols are overwritten, possibly with no bars at
    all. A symbol with a valid file is skipped if its stored row count matches the file, and is
    otherwise reloaded from the file. Returns each symbol's state and stored totals after the load.
    """
    store = warehouse.minutes
    _quarantine(files, warehouse)

    is_valid = F.col("state") == "sound"
    invalid_files = files.states.filter(~is_valid)
    row_counts_match = F.col("rows_stored") == F.col("line_count") - 1
    stale_codes = (
        with_stored_totals(files.states, store)
        .filter(is_valid & ~row_counts_match)
        .select("code")
    )
    file_bars = lookup_join(files.bars, stale_codes, ["code"], "semi")
    fetched_bars = select_increment(feed, plan_full_load(invalid_files, as_of))
    bars = fetched_bars.unionByName(file_bars.withColumnRenamed("line_no", "seq"), True)
    store.replace_minutes(bars, codes=stale_codes.union(invalid_files.select("code")))

    quarantined_count = F.when(
        F.col("state") == "damaged", F.col("line_count")
    ).otherwise(0)
    report = files.states.select(
        "code", "state", quarantined_count.alias("lines_quarantined")
    )
    return with_stored_totals(report, store)


def first_load_to_files(
    inputs: Inputs,
    folder: str,
    warehouse: Warehouse,
    as_of: datetime,
    in_parts: bool = True,
) -> None:
    """Write each universe symbol's full raw history to a new folder, as `CODE_min.csv`.

    Symbols with no data in the feed get no file and are listed in `empty_fetches`.
    """
    plan = plan_full_load(universe_codes(inputs.contracts, inputs.categories), as_of)
    history = select_increment(inputs.feed, plan)
    run_concurrently(
        warehouse.spark,
        lambda: write_minute_files(history, folder, in_parts),
        lambda: warehouse.empty_fetches.replace(symbols_without_data(plan, history)),
    )


def verify_daily_files(folder: str, warehouse: Warehouse) -> None:
    """Migrate a folder's minute files into the store and reconcile its daily files against them.

    Results are written to `daily_file_checks`, and unreadable files are listed in
    `damaged_files`. The folder itself is not modified.
    """
    spark, store = warehouse.spark, warehouse.minutes

    def migrate_minute_files() -> MinuteFiles:
        files = scan_minute_csv(spark, folder)
        store.replace_minutes(files.bars.withColumnRenamed("line_no", "seq"))
        return files

    def read_daily_files() -> DataFrame:
        files = TextFiles(spark, folder, DAILY_SUFFIX)
        return materialize(
            daily_files.parse_external_daily_lines(files.lines(), files.leading_lines())
        )

    minute_files, existing_daily = run_concurrently(
        spark, migrate_minute_files, read_daily_files
    )
    migrated_codes = minute_files.states.filter(F.col("state") == "sound").select(
        "code"
    )
    recomputed_daily = compute_daily_bars(
        lookup_join(store.read_flagged(), migrated_codes, ["code"], "semi")
    )
    unreadable = daily_files.find_unreadable_files(existing_daily).unionByName(
        minute_files.damaged, True
    )
    run_concurrently(
        spark,
        lambda: warehouse.daily_file_checks.replace(
            daily_files.reconcile_daily_bars(existing_daily, recomputed_daily)
        ),
        lambda: warehouse.damaged_files.replace(unreadable),
    )
