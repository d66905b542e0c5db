"""The daily job for bars stored as a folder of CSV files."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.fields import MINUTE_SUFFIX, path_from_code
from candlemill.operators import minute_files
from candlemill.operators.fetching import DAILY_QUOTA, Quota, plan_fetch
from candlemill.operators.lookups import lookup_join
from candlemill.operators.universe import universe_codes
from candlemill.plans.files import convert_minute_files
from candlemill.plans.ingest import (
    fetch,
    get_remaining_quota,
    record_traffic,
    run_stages,
    write_symbol_names,
)
from candlemill.scratch import checkpoint
from candlemill.session import run_concurrently
from candlemill.sources.folders import Folder
from candlemill.sources.inputs import Inputs
from candlemill.sources.text_files import TextFiles, append_text_files
from candlemill.sources.warehouse import Warehouse

BACKUP_SUFFIX = ".bak"


def download_into_minute_files(
    inputs: Inputs,
    folder: str,
    warehouse: Warehouse,
    as_of: datetime,
    quota: Quota | None = DAILY_QUOTA,
) -> DataFrame:
    """Incrementally update the universe's `CODE_min.csv` files in `folder` from the feed.

    Each download resumes on the day after the file's last line, and new bars are appended in the
    file's column order. A file that is corrupt, or whose last bar has no timestamp, is renamed to
    `.bak` (`set_aside`) and reloaded. The files are the only state, so a rerun adds nothing.

    Returns one row per symbol, also written to `file_downloads`. `status` is `current`, `no_data`,
    `deferred`, `loaded`, `appended`, `refused` (the file has a column that the feed lacks) or
    `failed`, with an `error`. `lines_kept` counts the pre-existing lines at the start of the file.
    """
    spark = warehouse.spark
    codes = checkpoint(universe_codes(inputs.contracts, inputs.categories))
    files = TextFiles(
        spark, folder, MINUTE_SUFFIX, wanted=codes.select(path_from_code())
    )
    parsed = minute_files.parse_minute_lines(
        files.lines(), leading=files.leading_lines()
    )
    plan = plan_fetch(codes, minute_files.get_append_points(parsed), as_of)
    outcomes, fetched = fetch(
        inputs.feed, plan, get_remaining_quota(quota, warehouse, as_of)
    )
    record_traffic(outcomes, quota, warehouse, as_of)

    status = F.col("status")
    is_refused = (status == "appended") & minute_files.has_unknown_columns(
        F.col("header")
    )
    file_status = (
        F.when(is_refused, "refused")
        .when(status == "replaced", "loaded")
        .otherwise(status)
    )
    outcomes = outcomes.select("*", path_from_code()).withColumn("status", file_status)
    outcomes = outcomes.withColumn("error", F.lit(None)).fillna({"set_aside": False})

    unusable_paths = outcomes.filter("set_aside").select(
        F.col("file_name").alias("path")
    )
    outcomes = _mark_failed_symbols(
        outcomes, Folder(spark, folder).set_aside(unusable_paths, BACKUP_SUFFIX)
    )
    outcomes = _mark_failed_symbols(outcomes, _write(fetched, outcomes, files, folder))

    totals = {
        "rows_added": F.when(status.isin("loaded", "appended"), F.col("rows_added")),
        "lines_kept": F.when(status != "loaded", F.col("last_line_no")),
    }
    warehouse.file_downloads.replace(
        outcomes.withColumns(totals).fillna(0, list(totals))
    )
    return warehouse.file_downloads.read()


def daily_run_on_files(
    inputs: Inputs,
    folder: str,
    daily_folder: str,
    warehouse: Warehouse,
    as_of: datetime,
    quota: Quota | None = DAILY_QUOTA,
) -> list[str]:
    """Update the minute files in `folder`, then convert them all to daily files in `daily_folder`.

    The conversion runs even if the download fails. Returns the names of the stages that failed.
    """

    def download() -> None:
        outcomes, _ = run_concurrently(
            warehouse.spark,
            lambda: download_into_minute_files(inputs, folder, warehouse, as_of, quota),
            lambda: write_symbol_names(inputs.contracts, warehouse.names),
        )
        if failure := outcomes.dropna(subset="error").first():
            raise OSError(
                f"the file of {failure['code']} was not written: {failure['error']}"
            )

    stages = {
        "download": download,
        "convert": lambda: convert_minute_files(folder, daily_folder, warehouse),
    }
    return run_stages(stages, warehouse, as_of)


def _write(
    fetched: DataFrame, outcomes: DataFrame, files: TextFiles, folder: str
) -> DataFrame:
    is_load = F.col("status") == "loaded"
    is_append = F.col("status") == "appended"
    existing_header = F.when(is_append, F.col("header")).alias("header")
    headers = outcomes.filter(is_load | is_append).select("code", existing_header)
    lines = minute_files.format_bar_lines(
        lookup_join(fetched, headers, ["code"]), F.col("header")
    )
    lines = minute_files.with_header_lines(lines, outcomes.filter(is_load))
    existing_sizes = files.sizes().join(outcomes.filter(is_append), "file_name", "semi")
    return append_text_files(lines, folder, ["ts", "seq"], existing_sizes)


def _mark_failed_symbols(outcomes: DataFrame, file_results: DataFrame) -> DataFrame:
    """Set `status` to `failed` for symbols whose file has an error in `file_results`."""
    joined = outcomes.join(
        file_results.toDF("file_name", "new_error"), "file_name", "left"
    )
    status = F.when(F.col("new_error").isNotNull(), "failed").otherwise(F.col("status"))
    updated = joined.withColumns(
        {"status": status, "error": F.coalesce("error", "new_error")}
    )
    return updated.drop("new_error")
