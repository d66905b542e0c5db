"""Streaming jobs that maintain each symbol's latest quote and activity sessions."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.prices import total
from candlemill.functions.times import trade_date
from candlemill.functions.windows import SeriesSpec
from candlemill.operators.cleaning import filter_valid_bars
from candlemill.operators.lookups import lookup_join
from candlemill.operators.revisions import deduplicate_keep_last
from candlemill.operators.rollup import first_non_null, last_non_null
from candlemill.schemas import MINUTE_BARS
from candlemill.sources.table import Table
from candlemill.streaming.feed import FeedJob, upsert_batch
from candlemill.streaming.summaries import RunningSummary


class QuoteBoard(FeedJob):
    """Maintains one row per symbol with its latest close and intraday aggregates.

    A correction can lower the day's high or volume, so each row also stores that day's bars.
    Keeping the last record per timestamp makes redeliveries and replays idempotent.
    """

    @cached_property
    def board(self) -> Table:
        schema = (
            "code string, last_ts timestamp_ntz, last_close double, day_open double, "
            "day_high double, day_low double, day_volume bigint, "
            f"day_bars array<struct<{MINUTE_BARS}>>"
        )
        return self._table("quotes", schema, ["code"])

    def select(self, feed: DataFrame) -> DataFrame:
        return filter_valid_bars(feed).dropna(subset="close")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        stored_quotes = self.board.read()
        stored_bars = stored_quotes.select(F.inline("day_bars"))
        latest_dates = (
            batch_df.groupBy("code")
            .agg(F.max("ts").alias("ts"))
            .join(stored_quotes.select("code", "last_ts"), "code", "left")
            .select(
                "code", F.greatest(trade_date(), trade_date("last_ts")).alias("today")
            )
        )
        combined_bars = lookup_join(
            stored_bars.unionByName(batch_df), latest_dates, ["code"]
        )
        ts = F.col("ts")
        updated_quotes = (
            deduplicate_keep_last(combined_bars.filter(trade_date() == F.col("today")))
            .groupBy("code")
            .agg(
                F.max(ts).alias("last_ts"),
                last_non_null("close", ts).alias("last_close"),
                first_non_null("open", ts).alias("day_open"),
                F.max("high").alias("day_high"),
                F.min("low").alias("day_low"),
                total("volume").alias("day_volume"),
                F.collect_list(F.struct(*stored_bars.columns)).alias("day_bars"),
            )
        )
        upsert_batch(self.board, updated_quotes)

    def read(self) -> DataFrame:
        return self.board.read().drop("day_bars")


class ActivitySessions(RunningSummary):
    """Groups each symbol's bars into sessions, split by inactivity longer than `gap`.

    Spark's session windows emit a session only after the watermark closes it. These sessions are
    up to date after every batch, and an arbitrarily late bar can still merge two of them.
    """

    gap = "30 minutes"
    summary_schema = (
        "code string, first_ts timestamp_ntz, last_ts timestamp_ntz, bar_count bigint, "
        "volume bigint"
    )

    def summarise(self, messages: DataFrame) -> DataFrame:
        """Aggregate bars into sessions.

        Bars in the same tumbling window of length `gap` share a session, so they need no sorting.
        """
        bars = messages.withColumns(
            {"first_ts": F.col("ts"), "last_ts": F.col("ts"), "bar_count": F.lit(1)}
        )
        return self.merge(self._combine(bars, F.window("ts", self.gap)["start"]))

    def merge(self, summaries: DataFrame) -> DataFrame:
        by_start = SeriesSpec(("code",), "first_ts")
        session_cutoff = F.max("last_ts").over(by_start.before) + F.expr(
            f"INTERVAL {self.gap}"
        )
        with_gap_flag = summaries.withColumn(
            "follows_silence", F.col("first_ts") > session_cutoff
        )
        return self._combine(
            with_gap_flag, F.count_if("follows_silence").over(by_start.window)
        )

    @staticmethod
    def _combine(partial_sessions: DataFrame, session_key: Column) -> DataFrame:
        by_session = partial_sessions.withColumn("spell", session_key).groupBy(
            "code", "spell"
        )
        return by_session.agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("bar_count").alias("bar_count"),
            total("volume").alias("volume"),
        ).drop("spell")

    def read(self) -> DataFrame:
        return self.merged()
