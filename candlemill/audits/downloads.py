"""Audits of past download runs, based on the broker response log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.prices import total
from candlemill.market import DAILY_TRAFFIC_BYTES
from candlemill.operators.ordering import with_exclusive_prefix_sum
from candlemill.operators.replies import with_reply_status


def fetch_run_summary(
    replies: DataFrame, limit_bytes: int = DAILY_TRAFFIC_BYTES
) -> DataFrame:
    """Summarize each run: calls by status, bars received, duration and the code that hit quota."""
    status = F.col("status")
    # Traffic usage is only queried after a reply that returned no bars.
    at_limit = status.isin("failed", "ragged", "empty") & (
        F.col("usage_bytes") >= limit_bytes
    )
    calls = with_reply_status(replies).withColumn("bar_count", F.array_size("bars.ts"))
    return calls.groupBy("run_id").agg(
        F.min("requested_at").alias("started_at"),
        F.count("*").alias("calls"),
        *(
            F.count_if(status == outcome).alias(f"{outcome}_calls")
            for outcome in ("ok", "failed", "ragged", "empty", "misfit")
        ),
        total(F.when(status == "ok", F.col("bar_count"))).alias("bars_received"),
        total("elapsed_ms").alias("total_ms"),
        F.min_by("code", F.when(at_limit, F.col("response_id"))).alias(
            "stopped_at_code"
        ),
    )


def fetch_failure_streaks(replies: DataFrame, min_calls: int = 2) -> DataFrame:
    """Find streaks of consecutive failed calls per code, with the time of the next success.

    The failures in a streak and the success that ends it share the same count of preceding
    successes, so that count serves as the grouping key.
    """
    order_cols = ["requested_at", "response_id"]
    is_ok = F.col("status") == "ok"
    calls = with_reply_status(replies).select("code", *order_cols, "status")
    failure = F.when(~is_ok, F.struct(*order_cols, "status"))
    streaks = (
        with_exclusive_prefix_sum(
            calls, "successes", is_ok.cast("int"), order_cols, keys=["code"]
        )
        .groupBy("code", "successes")
        .agg(
            F.count(failure).alias("calls"),
            F.min(failure).alias("first"),
            F.max(failure).alias("last"),
            F.max(F.when(is_ok, F.col("requested_at"))).alias("recovered_at"),
        )
    )
    return streaks.filter(F.col("calls") >= min_calls).select(
        F.col("first.response_id").alias("first_response_id"),
        "code",
        "calls",
        F.col("first.requested_at").alias("first_at"),
        F.col("last.requested_at").alias("last_at"),
        F.col("last.status").alias("last_status"),
        "recovered_at",
    )
