"""Streaming alerts for feed data quality and sudden price moves."""

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.prices import exceeds_limit, relative_change
from candlemill.functions.times import trade_date
from candlemill.functions.validity import has_zero, is_rejected
from candlemill.functions.windows import DAILY, INTRADAY, preceding_rows_window
from candlemill.operators.cleaning import (
    nan_to_null,
    drop_null_timestamps,
    filter_valid_bars,
)
from candlemill.operators.lookups import lookup_join
from candlemill.operators.revisions import deduplicate_keep_first
from candlemill.schemas import DAY_KEY, MINUTE_BARS
from candlemill.scratch import checkpoint
from candlemill.sources.table import Table
from candlemill.streaming.feed import FeedJob, append_once, upsert_batch
from candlemill.streaming.summaries import RunningSummary


class QualityAlerts(RunningSummary):
    """Counts zero-valued and inconsistent bars per clock hour and quarantines rejected bars.

    An hour is flagged with `alert` if it has at least `min_messages` messages and its error rate
    exceeds `1 / one_bad_in`. Each micro-batch upserts the affected hours into the `hours` table.
    """

    min_messages = 10
    one_bad_in = 20
    summary_schema = (
        "hour_start timestamp_ntz, messages bigint, zero_rows bigint, rejected_rows bigint, "
        "first_rejected_seq bigint"
    )

    @cached_property
    def quarantine(self) -> Table:
        return self._table("quarantine", MINUTE_BARS)

    @cached_property
    def hours(self) -> Table:
        return self._table(
            "hours", f"{self.summary_schema}, alert boolean", ["hour_start"]
        )

    def counted(self, feed: DataFrame) -> DataFrame:
        return nan_to_null(drop_null_timestamps(feed))

    def summarise(self, messages: DataFrame) -> DataFrame:
        counts = messages.select(
            F.window("ts", "1 hour")["start"].alias("hour_start"),
            F.lit(1).alias("messages"),
            has_zero().cast("int").alias("zero_rows"),
            is_rejected().cast("int").alias("rejected_rows"),
            F.when(is_rejected(), F.col("seq")).alias("first_rejected_seq"),
        )
        return self.merge(counts)

    def merge(self, summaries: DataFrame) -> DataFrame:
        return summaries.groupBy("hour_start").agg(
            *(
                F.sum(name).alias(name)
                for name in ("messages", "zero_rows", "rejected_rows")
            ),
            F.min("first_rejected_seq").alias("first_rejected_seq"),
        )

    def add(self, messages: DataFrame, batch_id: int) -> None:
        super().add(messages, batch_id)
        append_once(self.quarantine, messages.filter(is_rejected()), batch_id)
        affected_hours = self.summaries.scan(self.summaries.labelled(str(batch_id)))
        earliest_hour = affected_hours.agg(F.min("hour_start").cast("string")).first()[
            0
        ]
        recent_summaries = self.summaries.read().filter(
            F.col("hour_start") >= F.lit(earliest_hour).cast("timestamp_ntz")
        )
        message_count = F.col("messages")
        bad_count = F.col("zero_rows") + F.col("rejected_rows")
        is_alert = (message_count >= self.min_messages) & (
            self.one_bad_in * bad_count > message_count
        )
        totals = self.merge(recent_summaries.join(affected_hours, "hour_start", "semi"))
        upsert_batch(self.hours, totals.withColumn("alert", is_alert))

    def read(self) -> DataFrame:
        return self.hours.read()


class PriceAlerts(FeedJob):
    """Raises an alert when a symbol's latest close moves more than `limit` from its previous one.

    Only bars with a later timestamp than all of the symbol's earlier arrivals are considered, so
    late bars and corrections neither raise nor retract an alert.
    """

    limit = 0.05

    @cached_property
    def alerts(self) -> Table:
        schema = (
            "seq bigint, code string, ts timestamp_ntz, close double, prev_ts timestamp_ntz, "
            "prev_close double, price_move double"
        )
        return self._table("alerts", schema)

    @cached_property
    def newest(self) -> Table:
        """State table holding each symbol's last accepted bar."""
        return self._table(
            "newest", "code string, ts timestamp_ntz, close double", ["code"]
        )

    def select(self, feed: DataFrame) -> DataFrame:
        return filter_valid_bars(feed).dropna(subset="close")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        is_alert = exceeds_limit(F.col("price_move"), self.limit)
        is_newest = F.col("is_newest")
        updates = checkpoint(self._accepted(batch_df).filter(is_alert | is_newest))
        # Write alerts first: until `newest` is updated, a replay produces the same alerts.
        append_once(self.alerts, updates.filter(is_alert), batch_id)
        upsert_batch(self.newest, updates.filter(is_newest))

    def _accepted(self, batch_df: DataFrame) -> DataFrame:
        """Drop out-of-order bars and pair each remaining bar with its predecessor.

        Each window partition holds either one symbol's bars for a day or one row per day for a
        symbol, so a large backlog for a single symbol is spread across many tasks.
        """
        state = self.newest.read().toDF("code", "held_ts", "held_close")
        candidates = checkpoint(
            lookup_join(deduplicate_keep_first(batch_df), state, ["code"], "left")
            .filter(F.col("held_ts").isNull() | (F.col("ts") > F.col("held_ts")))
            .select("seq", "code", "ts", "close", "held_ts", "held_close", trade_date())
        )
        later_days = preceding_rows_window(
            Window.partitionBy("code").orderBy(F.desc("trade_date"))
        )
        later_times = preceding_rows_window(
            Window.partitionBy(*DAY_KEY).orderBy(F.desc("ts"))
        )
        day_seqs = candidates.groupBy(*DAY_KEY).agg(F.min("seq").alias("first_seq"))
        day_seqs = day_seqs.select(
            *DAY_KEY, F.min("first_seq").over(later_days).alias("later_seq")
        )
        min_later_seq = F.col("overtaken_at")
        accepted = (
            candidates.join(day_seqs, DAY_KEY)
            .withColumn(
                "overtaken_at", F.least(F.min("seq").over(later_times), "later_seq")
            )
            .filter(min_later_seq.isNull() | (F.col("seq") < min_later_seq))
            .withColumn("tick", F.struct("ts", "close"))
        )
        daily_closes = accepted.groupBy(*DAY_KEY).agg(F.max("tick").alias("last_tick"))
        prev_closes = daily_closes.select(
            *DAY_KEY, DAILY.previous("last_tick").alias("overnight")
        )
        return (
            accepted.join(prev_closes, DAY_KEY)
            .withColumn("previous", F.coalesce(INTRADAY.previous("tick"), "overnight"))
            .select(
                *("seq", "code", "ts", "close"),
                F.coalesce("previous.ts", "held_ts").alias("prev_ts"),
                F.coalesce("previous.close", "held_close").alias("prev_close"),
                min_later_seq.isNull().alias("is_newest"),
            )
            .withColumn(
                "price_move", relative_change(F.col("close"), F.col("prev_close"))
            )
        )

    def read(self) -> DataFrame:
        return self.alerts.read()
