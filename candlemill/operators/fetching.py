"""Plan download runs and select the requested rows from the landed feed."""

from dataclasses import dataclass
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.times import at_minute, trade_date, timestamp_ntz_lit
from candlemill.market import (
    BYTES_PER_BAR,
    DAILY_TRAFFIC_BYTES,
    HISTORY_START,
    RESUME_HOUR,
)
from candlemill.operators.lookups import lookup_join, measure_lookup
from candlemill.operators.ordering import with_exclusive_prefix_sum
from candlemill.operators.rollup import last_non_null

# Maximum number of earliest-starting codes to list explicitly in the pushdown filter.
_MAX_EARLY_START_CODES = 200


def watermarks(bars: DataFrame) -> DataFrame:
    """Return `last_ts`, `latest_ts` and `rows_stored` for each code's stored bars.

    Downloads resume from `last_ts`, the timestamp of the last bar to arrive. It is earlier than
    the maximum timestamp, `latest_ts`, when that bar arrived out of order.
    """
    return bars.groupBy("code").agg(
        last_non_null("ts", F.col("seq")).alias("last_ts"),
        F.max("ts").alias("latest_ts"),
        F.count("*").alias("rows_stored"),
    )


def resume_date(
    last_ts_col: str = "last_ts", history_start: date = HISTORY_START
) -> Column:
    """Return the day after the last stored bar, or `history_start` if there is none."""
    return F.coalesce(F.date_add(trade_date(last_ts_col), 1), F.lit(history_start))


def choose_write_mode(
    plan: DataFrame, history_start: date = HISTORY_START
) -> DataFrame:
    """Add `write_mode`: `overwrite` for a full load, `append` for an incremental load."""
    is_full_load = resume_date("last_ts", history_start) == F.lit(history_start)
    return plan.withColumn(
        "write_mode", F.when(is_full_load, "overwrite").otherwise("append")
    )


def plan_fetch(
    codes: DataFrame,
    stored_watermarks: DataFrame,
    as_of: datetime,
    history_start: date = HISTORY_START,
    same_day: bool = False,
) -> DataFrame:
    """Return the date range to fetch at `as_of`, and `is_due`, for each of the distinct `codes`.

    `stored_watermarks` holds `last_ts` for codes with bars; its other columns are passed through.
    By default a code resumes on the next day, so a mid-session run skips the rest of that session.
    With `same_day` it resumes right after its last bar instead.
    """
    start_date = resume_date("last_ts", history_start)
    if same_day:
        start_date = F.greatest(trade_date("last_ts"), F.lit(history_start))
    plan = codes.join(stored_watermarks, "code", "left").withColumns(
        {"start_date": start_date, "end_date": F.lit(as_of.date())}
    )
    first_minute = F.when(F.col("last_ts").isNull(), 0).otherwise(RESUME_HOUR * 60)
    is_due = at_minute(F.col("start_date"), first_minute) < timestamp_ntz_lit(as_of)
    return choose_write_mode(plan, history_start).withColumn("is_due", is_due)


def plan_full_load(
    codes: DataFrame, as_of: datetime, history_start: date = HISTORY_START
) -> DataFrame:
    """Build a plan that fetches the full history of each of the distinct `codes`."""
    return codes.select(
        "code",
        F.lit(None).cast("timestamp_ntz").alias("last_ts"),
        F.lit(history_start).alias("start_date"),
        F.lit(as_of.date()).alias("end_date"),
    )


def filter_due_symbols(plan: DataFrame) -> DataFrame:
    return plan.filter("is_due").drop("is_due")


def select_increment(feed: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the raw feed rows within each code's planned date range and after its `last_ts`."""
    ranges = measure_lookup(plan.select("code", "last_ts", "start_date", "end_date"))
    is_new = F.col("last_ts").isNull() | (F.col("ts") > F.col("last_ts"))
    in_range = trade_date().between(F.col("start_date"), F.col("end_date"))
    joined = lookup_join(
        feed.filter(_build_pushdown_filter(ranges.rows)), ranges, ["code"]
    )
    return joined.filter(is_new & in_range).select(*feed.columns)


def _build_pushdown_filter(plan: DataFrame) -> Column:
    """Build a predicate from literals, which unlike a join can be pushed down to the source.

    The earliest-starting codes are listed separately so one new symbol does not force a full scan.
    """
    earliest = (
        plan.select("code", "start_date")
        .orderBy("start_date")
        .head(_MAX_EARLY_START_CODES + 1)
    )
    if not earliest:
        return F.lit(False)
    cutoff_date = earliest[-1]["start_date"]
    is_recent = F.col("ts") >= timestamp_ntz_lit(
        datetime.combine(cutoff_date, time.min)
    )
    return is_recent | F.col("code").isin(
        [code for code, start in earliest if start < cutoff_date]
    )


def symbols_without_data(plan: DataFrame, increment: DataFrame) -> DataFrame:
    """Return the planned codes with no rows in the increment; the next run retries them."""
    return plan.join(increment.select("code").distinct(), "code", "anti")


@dataclass(frozen=True)
class Quota:
    """A run's download quota, of which `used_bytes` have already been consumed."""

    limit_bytes: int = DAILY_TRAFFIC_BYTES
    used_bytes: int = 0
    row_bytes: int = BYTES_PER_BAR


DAILY_QUOTA = Quota()


def cap_by_volume(increment: DataFrame, *quotas: Quota) -> DataFrame:
    """Return whether each code is `admitted` under each quota, processing codes in sorted order.

    A code is admitted in full if the cumulative usage before it is under the limit, so the last
    one admitted may exceed the quota. Each quota is evaluated independently.
    """
    row_counts = increment.groupBy("code").agg(F.count("*").alias("symbol_rows"))
    cumulative = with_exclusive_prefix_sum(
        row_counts, "rows_before", F.col("symbol_rows"), ["code"]
    )

    def evaluate_quota(quota: Quota) -> Column:
        bytes_before = quota.used_bytes + F.col("rows_before") * quota.row_bytes
        return F.struct(
            F.lit(quota.used_bytes).cast("long").alias("used_bytes"),
            (F.col("symbol_rows") * quota.row_bytes).alias("symbol_bytes"),
            bytes_before.alias("bytes_before"),
            (bytes_before < quota.limit_bytes).alias("admitted"),
        )

    return cumulative.select(
        "code", "symbol_rows", F.inline(F.array(*map(evaluate_quota, quotas)))
    )


def run_summary(outcomes: DataFrame, as_of: datetime) -> DataFrame:
    """Count the symbols in a download run by final status."""
    counts = outcomes.groupBy("status").agg(F.count("*").alias("symbols"))
    return counts.select(timestamp_ntz_lit(as_of).alias("as_of"), "status", "symbols")
