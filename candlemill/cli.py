"""Collect, clean, roll up and analyse one-minute market bars with Spark."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import SparkSession

from candlemill.market import DAILY_TRAFFIC_BYTES, EXCHANGE_ZONE
from candlemill.operators.fetching import Quota, run_summary
from candlemill.operators.universe import universe_codes
from candlemill.plans import (
    backup,
    daily,
    file_downloads,
    files,
    folder_backup,
    ingest,
    maintenance,
)
from candlemill.queries import RUN_TIME_SETTING
from candlemill.queries.registry import QUERIES
from candlemill.scratch import discarding_scratch
from candlemill.session import start_session, with_settings
from candlemill.sources.inputs import WAREHOUSE_SETTING, Inputs
from candlemill.sources.text_files import scan_minute_csv
from candlemill.sources.warehouse import Warehouse
from candlemill.streaming.alerts import PriceAlerts, QualityAlerts
from candlemill.streaming.bars import DailyBars, IndexComparison, SlidingBars
from candlemill.streaming.feed import DEFAULT_BATCH_BYTES, FeedJob, read_feed
from candlemill.streaming.ingest import StreamIngest
from candlemill.streaming.quotes import ActivitySessions, QuoteBoard

LIVE_TABLES = {
    "daily-bars": DailyBars,
    "sliding-bars": SlidingBars,
    "index-comparison": IndexComparison,
    "quotes": QuoteBoard,
    "spells": ActivitySessions,
    "quality-alerts": QualityAlerts,
    "price-alerts": PriceAlerts,
}


def _run_daily(
    inputs: Inputs,
    warehouse: Warehouse,
    as_of: datetime,
    quota: Quota | None,
    same_day: bool,
    export_to: str | None,
) -> None:
    """Run the daily job: download new bars, then rebuild the daily table."""
    failed_stages = ingest.daily_update(
        inputs, warehouse, as_of, quota, same_day=same_day
    )
    if export_to:
        _export_daily(warehouse, export_to)
    _exit_on_failures(failed_stages, warehouse)


def _run_daily_files(
    inputs: Inputs,
    folder: str,
    daily_folder: str,
    warehouse: Warehouse,
    as_of: datetime,
    quota: Quota | None,
) -> None:
    """Run the daily job on CSV files: download into CODE_min.csv, then rebuild CODE_day.csv."""
    failed_stages = file_downloads.daily_run_on_files(
        inputs, folder, daily_folder, warehouse, as_of, quota
    )
    _exit_on_failures(failed_stages, warehouse)


def _exit_on_failures(failed_stages: list[str], warehouse: Warehouse) -> None:
    if failed_stages:
        raise SystemExit(
            f"failed stages: {', '.join(failed_stages)}; see {warehouse.run_failures.path}"
        )


def _download_files(
    inputs: Inputs,
    folder: str,
    warehouse: Warehouse,
    as_of: datetime,
    quota: Quota | None,
) -> None:
    """Update a folder of CODE_min.csv files from the feed."""
    outcomes = file_downloads.download_into_minute_files(
        inputs, folder, warehouse, as_of, quota
    )
    run_summary(outcomes, as_of).show()


def _download(
    inputs: Inputs,
    warehouse: Warehouse,
    as_of: datetime,
    quota: Quota | None,
    same_day: bool,
) -> None:
    """Refresh the symbol names and incrementally update the minute store from the feed."""
    outcomes = ingest.ingest_increment(
        inputs, warehouse, as_of, quota, same_day=same_day
    )
    run_summary(outcomes, as_of).show()


def _build_daily(warehouse: Warehouse) -> None:
    """Rebuild the daily table and the quality report from the minute store."""
    daily.build_daily(warehouse.minutes.read_flagged(), warehouse)


def _load_history(inputs: Inputs, warehouse: Warehouse) -> None:
    """Initialize the minute store from an existing table of minute bars."""
    if warehouse.minutes.exists():
        raise SystemExit(f"{warehouse.root} already has a minute store")
    warehouse.minutes.load(inputs.minute_bars)


def _load_files(
    folder: str, inputs: Inputs, warehouse: Warehouse, as_of: datetime
) -> None:
    """Initialize the minute store from CODE_min.csv files, re-downloading corrupt ones."""
    scan = scan_minute_csv(warehouse.spark, folder)
    report = files.quarantine_and_reload(scan, inputs.feed, warehouse, as_of)
    report.groupBy("state").count().show()


def _convert_files(
    folder: str, daily_folder: str, warehouse: Warehouse, time_format: str | None
) -> None:
    """Convert a folder of CODE_min.csv files directly to CODE_day.csv files."""
    files.convert_minute_files(folder, daily_folder, warehouse, time_format)


def _verify_files(folder: str, warehouse: Warehouse) -> None:
    """Migrate a folder's minute files into the store and validate its daily files against them."""
    files.verify_daily_files(folder, warehouse)
    warehouse.daily_file_checks.read().groupBy("status").count().show()


def _export_daily(warehouse: Warehouse, daily_folder: str) -> None:
    """Write the daily table as one CODE_day.csv per symbol."""
    files.write_daily(warehouse.daily.read(), daily_folder)


def _export_minutes(warehouse: Warehouse, folder: str, plain: bool) -> None:
    """Write the minute store to a new folder, as one CODE_min.csv per symbol."""
    files.write_minute_files(warehouse.minutes.read(), folder, in_parts=not plain)


def _backfill(inputs: Inputs, warehouse: Warehouse) -> None:
    """Backfill feed bars that were skipped when a download resumed from the next day."""
    maintenance.backfill_missed_bars(inputs.feed, warehouse.minutes).groupBy(
        "cause"
    ).count().show()


def _compact(warehouse: Warehouse) -> None:
    """Deduplicate the minute store, keeping the latest version of each bar."""
    maintenance.compact_minutes(warehouse)


def _backup(warehouse: Warehouse, folder: str, as_of: datetime) -> None:
    """Copy the whole warehouse into a compressed, timestamped snapshot."""
    print(backup.snapshot_tables(warehouse.contents(), folder, as_of))


def _restore(
    snapshot: str, inputs: Inputs, warehouse: Warehouse, as_of: datetime
) -> None:
    """Restore a snapshot into an empty warehouse and download the subsequent days."""
    has_categories = "categories" in backup.restore_tables(snapshot, warehouse)
    categories = warehouse.categories.read() if has_categories else inputs.categories
    codes = universe_codes(inputs.contracts, categories)
    backup.recover_minutes(
        snapshot, inputs.feed, codes, warehouse.minutes, as_of
    ).show()


def _backup_folder(source: str, folder: str, as_of: datetime) -> None:
    """Recursively copy any folder into a compressed, timestamped backup."""
    print(folder_backup.backup_folder(SparkSession.active(), source, folder, as_of))


def _restore_folder(snapshot: str, folder: str) -> None:
    """Verify a folder backup and restore all its files into a new folder."""
    folder_backup.restore_folder(SparkSession.active(), snapshot, folder)


def _ingest_stream(
    landing: str,
    inputs: Inputs,
    warehouse: Warehouse,
    every: str | None,
    batch_bytes: int,
) -> None:
    """Stream new bars from a landing folder into the minute store."""
    codes = universe_codes(inputs.contracts, inputs.categories)
    job = StreamIngest(
        warehouse.spark, f"{warehouse.root}/live/ingest", warehouse.minutes, codes
    )
    _run_stream(job, landing, every, batch_bytes)


def _update_live_table(
    table: str, landing: str, warehouse: Warehouse, every: str | None, batch_bytes: int
) -> None:
    """Update a live table from a landing folder."""
    job = LIVE_TABLES[table](warehouse.spark, f"{warehouse.root}/live/{table}")
    _run_stream(job, landing, every, batch_bytes)
    job.read().show()


def _run_stream(
    job: FeedJob, landing: str, every: str | None, batch_bytes: int
) -> None:
    feed = read_feed(job.spark, landing, batch_bytes)
    if every:
        job.start(feed, processingTime=every).awaitTermination()
    else:
        job.catch_up(feed)


def _run_query(
    name: str,
    inputs: Inputs,
    as_of: datetime,
    output: str | None,
    bars_from: str | None,
) -> None:
    """Run a named query on the input tables or on the bars stored in a warehouse."""
    settings = {RUN_TIME_SETTING: as_of.isoformat(), WAREHOUSE_SETTING: bars_from}
    with with_settings(inputs.spark, settings):
        result = QUERIES[name](inputs.spark, inputs.folder)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=False)


def _list_queries() -> None:
    """List the named queries."""
    for name, query in QUERIES.items():
        print(f"{name}: {query.__doc__}")


COMMANDS = {
    "daily": _run_daily,
    "download": _download,
    "build-daily": _build_daily,
    "load-history": _load_history,
    "load-files": _load_files,
    "daily-files": _run_daily_files,
    "download-files": _download_files,
    "verify-files": _verify_files,
    "convert-files": _convert_files,
    "export-daily": _export_daily,
    "export-minutes": _export_minutes,
    "backfill": _backfill,
    "compact": _compact,
    "backup": _backup,
    "restore": _restore,
    "backup-folder": _backup_folder,
    "restore-folder": _restore_folder,
    "follow": _ingest_stream,
    "live": _update_live_table,
    "query": _run_query,
    "queries": _list_queries,
}

# CLI arguments are matched to each command's function parameters by name.
ARGUMENTS = {
    "inputs": {"help": "folder of the input tables"},
    "warehouse": {"help": "folder that the jobs write to"},
    "folder": {"help": "folder of the files to read or write"},
    "daily_folder": {"help": "folder in which the CODE_day.csv files are replaced"},
    "source": {"help": "folder to back up"},
    "snapshot": {"help": "path of one snapshot or backup"},
    "landing": {"help": "folder in which the feed's Parquet files appear"},
    "table": {"choices": LIVE_TABLES},
    "name": {
        "choices": QUERIES,
        "metavar": "name",
        "help": "one of those that `queries` lists",
    },
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "exchange time of the run; default: now",
    },
    "--quota": {
        "default": str(DAILY_TRAFFIC_BYTES),
        "help": "bytes of traffic a day after which symbols wait, or 'none'; default: %(default)s",
    },
    "--used": {
        "type": int,
        "default": 0,
        "help": "bytes of the day's traffic spent elsewhere",
    },
    "--export-to": {
        "help": "folder in which to replace the CODE_day.csv files as well"
    },
    "--plain": {
        "action": "store_true",
        "help": "write single files, not folders of parts",
    },
    "--warehouse": {
        "help": "analyse this warehouse's minute store, not the table minute_bars"
    },
    "--batch-bytes": {
        "type": int,
        "default": DEFAULT_BATCH_BYTES,
        "help": "bytes of landed files in one micro-batch; default: %(default)s",
    },
    "--same-day": {
        "action": "store_true",
        "help": "resume after the last bar, not the next day",
    },
    "--time-format": {"help": "Spark datetime pattern of times that are written out"},
    "--every": {
        "help": "keep running at an interval such as '1 minute'; default: catch up once"
    },
    "--output": {
        "help": "new Parquet folder for the result; default: show its first rows"
    },
}
_OPTION_NAMES = {"bars_from": "--warehouse"}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="candlemill", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; default: that of spark-submit, or local"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, handler in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        parameters = list(inspect.signature(handler).parameters)
        for parameter in parameters + ["used"] * ("quota" in parameters):
            if parameter in ARGUMENTS:
                subparser.add_argument(parameter, **ARGUMENTS[parameter])
            else:
                option = _OPTION_NAMES.get(
                    parameter, f"--{parameter.replace('_', '-')}"
                )
                subparser.add_argument(option, dest=parameter, **ARGUMENTS[option])
    return parser


def exchange_now() -> datetime:
    """Return the current exchange time as a naive datetime, regardless of the system time zone."""
    return datetime.now(ZoneInfo(EXCHANGE_ZONE)).replace(tzinfo=None)


def _resolve_argument(spark: SparkSession, name: str, args: dict) -> object:
    """Convert a parsed CLI argument to the object that the command handler expects."""
    value = args[name]
    if name == "inputs":
        return Inputs(spark, value)
    if name == "warehouse":
        return Warehouse(spark, value)
    if name == "as_of":
        return value or exchange_now()
    if name == "quota":
        return None if value == "none" else Quota(int(value), used_bytes=args["used"])
    return value


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(_build_parser().parse_args(argv))
    handler = COMMANDS[args.pop("command")]
    master = args.pop("master")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("candlemill").setLevel(logging.INFO)
    if not args:
        handler()
        return
    spark = start_session(master)
    with discarding_scratch(spark):
        handler(
            *(
                _resolve_argument(spark, name, args)
                for name in inspect.signature(handler).parameters
            )
        )
