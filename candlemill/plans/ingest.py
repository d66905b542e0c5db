"""Incremental ingestion from the broker's feed into the minute store.

Jobs forward their `plan_options`, `history_start` and `same_day`, to `plan_fetch`. Jobs that take
a warehouse enforce the broker's daily traffic limit, unless their `quota` is None.
"""

import logging
from collections.abc import Callable, Mapping
from dataclasses import replace
from datetime import datetime
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.prices import null_to_zero, total
from candlemill.functions.times import trade_date, timestamp_ntz_lit
from candlemill.operators.fetching import (
    DAILY_QUOTA,
    Quota,
    cap_by_volume,
    filter_due_symbols,
    plan_fetch,
    run_summary,
    select_increment,
    watermarks,
)
from candlemill.operators.lookups import lookup_join
from candlemill.operators.replies import reply_bars, with_reply_status
from candlemill.operators.universe import full_catalog, symbol_names, universe_codes
from candlemill.plans.daily import build_daily
from candlemill.scratch import checkpoint, materialize
from candlemill.session import run_concurrently
from candlemill.sources.inputs import Inputs
from candlemill.sources.minute_store import MinuteStore
from candlemill.sources.table import Table
from candlemill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_LOADED_STATUSES = ("appended", "replaced")


def write_symbol_names(contracts: DataFrame, names_table: Table) -> None:
    """Overwrite the code-to-name lookup table, sorted by code."""
    names_table.replace(symbol_names(full_catalog(contracts)).orderBy("code"))


def plan_download(
    feed: DataFrame,
    codes: DataFrame,
    bars: DataFrame,
    as_of: datetime,
    quota: Quota | None = None,
    **plan_options,
) -> DataFrame:
    """Return the planned outcome for each of the `codes` at `as_of`, given the stored `bars`.

    `status` is `current` (not due), `no_data` (the feed has nothing new), `deferred` (over the
    quota), `replaced` (loaded from the start of history) or `appended`. `rows_added` counts the
    rows to be written.
    """
    plan = checkpoint(plan_fetch(codes, watermarks(bars), as_of, **plan_options))
    return _compute_outcomes(
        plan, select_increment(feed, filter_due_symbols(plan)), quota
    )


def fetch(
    feed: DataFrame, plan: DataFrame, quota: Quota | None
) -> tuple[DataFrame, DataFrame]:
    """Return the plan with its outcomes, and the pending bars, reading the feed only once."""
    plan = checkpoint(plan)
    pending = materialize(select_increment(feed, filter_due_symbols(plan)))
    return checkpoint(_compute_outcomes(plan, pending, quota)), pending


def _compute_outcomes(
    plan: DataFrame, pending: DataFrame, quota: Quota | None
) -> DataFrame:
    if quota:
        sizes = cap_by_volume(pending, quota)
    else:
        sizes = pending.groupBy("code").agg(
            F.count("*").alias("symbol_rows"), F.lit(True).alias("admitted")
        )
    status = (
        F.when(~F.col("is_due"), "current")
        .when(F.col("symbol_rows").isNull(), "no_data")
        .when(~F.col("admitted"), "deferred")
        .when(F.col("write_mode") == "overwrite", "replaced")
        .otherwise("appended")
    )
    rows_added = null_to_zero(F.when(F.col("admitted"), F.col("symbol_rows"))).alias(
        "rows_added"
    )
    return plan.join(sizes, "code", "left").select(
        *plan.columns, status.alias("status"), rows_added
    )


def download(
    feed: DataFrame,
    codes: DataFrame,
    store: MinuteStore,
    as_of: datetime,
    quota: Quota | None = None,
    **plan_options,
) -> DataFrame:
    """Run the download that `plan_download` describes and return the outcome per code.

    The store is the only state. Each code is written atomically, so after any failure
    the next run finds exactly what is still missing.
    """
    outcomes, pending = fetch(
        feed, plan_fetch(codes, store.watermarks(), as_of, **plan_options), quota
    )
    needs_overwrite = (F.col("status") == "replaced") & F.col("rows_stored").isNotNull()
    to_load = outcomes.filter(F.col("status").isin(*_LOADED_STATUSES))
    for write, condition in (
        (store.append_minutes, ~needs_overwrite),
        (store.replace_minutes, needs_overwrite),
    ):
        if not to_load.filter(condition).isEmpty():
            write(
                lookup_join(
                    pending, to_load.filter(condition).select("code"), ["code"], "semi"
                )
            )
    return outcomes


def get_remaining_quota(
    quota: Quota | None, warehouse: Warehouse, as_of: datetime
) -> Quota | None:
    """Return `quota` with the traffic of the same day's earlier runs added to `used_bytes`."""
    if quota is None:
        return None
    traffic_today = warehouse.traffic.read().filter(
        trade_date("as_of") == F.lit(as_of.date())
    )
    return replace(
        quota,
        used_bytes=quota.used_bytes + traffic_today.agg(total("bytes")).first()[0],
    )


def record_traffic(
    outcomes: DataFrame, quota: Quota | None, warehouse: Warehouse, as_of: datetime
) -> None:
    fetched_bytes = (total("rows_added") * (quota or DAILY_QUOTA).row_bytes).alias(
        "bytes"
    )
    warehouse.traffic.append(
        outcomes.agg(timestamp_ntz_lit(as_of).alias("as_of"), fetched_bytes)
    )


def ingest_increment(
    inputs: Inputs,
    warehouse: Warehouse,
    as_of: datetime,
    quota: Quota | None = DAILY_QUOTA,
    **plan_options,
) -> DataFrame:
    """Refresh the symbol names, download new bars for the universe and log the run.

    Returns the outcome per symbol, as described in `plan_download`.
    """
    codes = universe_codes(inputs.contracts, inputs.categories)
    quota = get_remaining_quota(quota, warehouse, as_of)
    outcomes, *_ = run_concurrently(
        warehouse.spark,
        lambda: download(
            inputs.feed, codes, warehouse.minutes, as_of, quota, **plan_options
        ),
        lambda: write_symbol_names(inputs.contracts, warehouse.names),
        lambda: warehouse.categories.replace(inputs.categories),
    )
    run_concurrently(
        warehouse.spark,
        lambda: record_traffic(outcomes, quota, warehouse, as_of),
        lambda: warehouse.run_summary.append(run_summary(outcomes, as_of)),
        lambda: warehouse.empty_fetches.replace(
            outcomes.filter(F.col("status") == "no_data")
        ),
    )
    return outcomes


def with_stored_totals(symbols: DataFrame, store: MinuteStore) -> DataFrame:
    """Add `rows_stored` and `latest_ts`, as read back from the store."""
    totals = store.watermarks().select("code", "rows_stored", "latest_ts")
    return symbols.join(totals, "code", "left").withColumn(
        "rows_stored", null_to_zero("rows_stored")
    )


def catch_up(
    feed: DataFrame, codes: DataFrame, store: MinuteStore, as_of: datetime, quota: Quota
) -> DataFrame:
    """Repeat `download` under `quota` until nothing loads; return rows added per code and run."""
    runs = []
    for run_no in count(1):
        loaded = download(feed, codes, store, as_of, quota).filter(
            F.col("status").isin(*_LOADED_STATUSES)
        )
        runs.append(loaded.select("code", F.lit(run_no).alias("run_no"), "rows_added"))
        if loaded.isEmpty():
            break
    return reduce(DataFrame.union, runs)


def daily_update(
    inputs: Inputs,
    warehouse: Warehouse,
    as_of: datetime,
    quota: Quota | None = DAILY_QUOTA,
    **plan_options,
) -> list[str]:
    """Run the scheduled update: ingest, then rebuild the daily table from the store.

    The rebuild runs even if the ingest fails, since part of the download may have been stored.
    Returns the names of the stages that failed.
    """
    stages = {
        "ingest": lambda: ingest_increment(
            inputs, warehouse, as_of, quota, **plan_options
        ),
        "convert": lambda: build_daily(warehouse.minutes.read_flagged(), warehouse),
    }
    return run_stages(stages, warehouse, as_of)


def run_stages(
    stages: Mapping[str, Callable[[], object]], warehouse: Warehouse, as_of: datetime
) -> list[str]:
    """Run all stages in order. Failures are logged, added to `run_failures` and returned by name."""
    errors = {}
    for stage, run in stages.items():
        try:
            run()
        except Exception as error:
            log.exception("the %s stage failed", stage)
            errors[stage] = f"{type(error).__name__}: {error}"
    if errors:
        failures = warehouse.spark.createDataFrame(
            errors.items(), "stage string, error string"
        )
        warehouse.run_failures.append(
            failures.withColumn("as_of", timestamp_ntz_lit(as_of))
        )
    return list(errors)


def append_replies(replies: DataFrame, warehouse: Warehouse) -> None:
    """Append the bars from valid replies and record the rejected replies with their status.

    Replies already in their target table are skipped, so replaying the same log is idempotent.
    """
    replies_with_status = with_reply_status(replies)
    is_ok = F.col("status") == "ok"

    def find_new_replies(table: Table) -> DataFrame:
        return replies_with_status.join(
            table.read().select("response_id").distinct(), "response_id", "anti"
        )

    bars_table = warehouse.reply_bars
    rejects_table = warehouse.refused_replies
    run_concurrently(
        warehouse.spark,
        lambda: bars_table.append(
            reply_bars(find_new_replies(bars_table).filter(is_ok))
        ),
        lambda: rejects_table.append(find_new_replies(rejects_table).filter(~is_ok)),
    )
