"""Streaming bar aggregations that are revised when late minute bars arrive."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.prices import relative_change, total
from candlemill.functions.times import trade_date
from candlemill.market import INDEX_CODE
from candlemill.operators.averages import with_moving_averages
from candlemill.operators.cleaning import filter_valid_bars
from candlemill.operators.lookups import lookup_join
from candlemill.operators.partitioning import deal_days
from candlemill.operators.rollup import drop_incomplete_days
from candlemill.operators.universe import exclude_index
from candlemill.schemas import DAILY_BARS, DAY_KEY
from candlemill.scratch import checkpoint
from candlemill.session import with_settings
from candlemill.sources.table import Table
from candlemill.streaming.feed import upsert_batch
from candlemill.streaming.summaries import RunningSummary

_TICK_TYPE = "struct<ts: timestamp_ntz, seq: bigint, price: double>"
# Use sort-based aggregation on input already sorted by its grouping keys, avoiding a hash table.
_SORT_AGGREGATION_CONF = {"spark.sql.execution.replaceHashWithSortAgg": True}


def _with_ticks(bars: DataFrame) -> DataFrame:
    """Wrap open and close in `(ts, seq, price)` structs so that `min` and `max` select by time."""

    def to_tick(name: str) -> Column:
        return F.when(
            F.col(name).isNotNull(), F.struct("ts", "seq", F.col(name).alias("price"))
        )

    return bars.withColumns({"open": to_tick("open"), "close": to_tick("close")})


def _window_start(*durations: str) -> Column:
    return F.window("ts", *durations)["start"]


class DailyBars(RunningSummary):
    """Maintains the daily bars table and its moving averages.

    A day is published once any symbol has a bar on a later date. A late bar revises its own day
    and the moving averages of all subsequent days.
    """

    summary_schema = (
        f"code string, trade_date date, open {_TICK_TYPE}, high double, low double, close {_TICK_TYPE}, "
        "volume bigint"
    )

    @cached_property
    def daily(self) -> Table:
        return self._table("daily_bars", DAILY_BARS, DAY_KEY)

    @cached_property
    def open_day(self) -> Table:
        """Single-row state table holding the latest bar date. All earlier days are published."""
        return self._table("open_day", "trade_date date")

    def summarise(self, messages: DataFrame) -> DataFrame:
        return self.merge(_with_ticks(messages).withColumn("trade_date", trade_date()))

    def merge(self, summaries: DataFrame) -> DataFrame:
        return summaries.groupBy(*DAY_KEY).agg(
            F.min("open").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max("close").alias("close"),
            total("volume").alias("volume"),
        )

    def add(self, messages: DataFrame, batch_id: int) -> None:
        super().add(messages, batch_id)
        batch_days = self.summaries.scan(self.summaries.labelled(str(batch_id))).select(
            *DAY_KEY
        )
        day = F.col("trade_date")
        summaries = self.summaries.read()
        (prev_open_day,) = self.open_day.read().first() or [None]
        affected_days = batch_days if prev_open_day else summaries.select(*DAY_KEY)
        open_day = affected_days.agg(
            F.greatest(F.max(day), F.lit(prev_open_day))
        ).first()[0]
        if prev_open_day and open_day > prev_open_day:
            affected_days = affected_days.union(
                summaries.filter(day == prev_open_day).select(*DAY_KEY)
            )
        self._publish(summaries, affected_days, is_finished=day < F.lit(open_day))
        if open_day != prev_open_day:
            self.open_day.replace(
                self.spark.range(1, numPartitions=1).withColumn(
                    "trade_date", F.lit(open_day)
                )
            )

    def _publish(
        self, summaries: DataFrame, affected_days: DataFrame, is_finished: Column
    ) -> None:
        """Upsert each code's finished days, starting from its earliest day in `affected_days`.

        During a trading session most batches affect only the unfinished day and read no history.
        """
        day = F.col("trade_date")
        stale_days = affected_days.filter(is_finished)
        stale_since = checkpoint(
            stale_days.groupBy("code").agg(F.min(day).alias("since"))
        )
        if stale_since.isEmpty():
            return

        history = summaries.filter(is_finished).join(stale_since, "code", "semi")
        daily_bars = self.merge(history.repartition("code")).withColumns(
            {"open": F.col("open.price"), "close": F.col("close.price")}
        )
        refreshed = with_moving_averages(drop_incomplete_days(daily_bars)).join(
            stale_since, "code"
        )
        upsert_batch(self.daily, refreshed.filter(day >= F.col("since")))

    def read(self) -> DataFrame:
        return self.daily.read()


class SlidingBars(RunningSummary):
    """Computes each symbol's high, low, volume and VWAP over sliding windows."""

    length = "15 minutes"
    step = "5 minutes"
    summary_schema = (
        "code string, window_start timestamp_ntz, bar_count bigint, high double, low double, "
        "volume bigint, priced_amount double, priced_volume bigint"
    )

    def summarise(self, messages: DataFrame) -> DataFrame:
        """Aggregate by window, shuffling each message once before exploding it into its windows.

        A window spanning midnight may get a partial row from each day, as it may from each batch.
        """

        def aggregate_per_day(df: DataFrame) -> DataFrame:
            windowed = self._in_windows(df).sortWithinPartitions(
                *DAY_KEY, "window_start"
            )
            return self.merge(windowed, DAY_KEY).drop("trade_date")

        counts = self._in_windows(messages).select(
            "code", trade_date(), F.lit(1).alias("count")
        )
        by_day = deal_days(messages, counts)
        return by_day.reduce(
            aggregate_per_day, crowded=lambda df: self.merge(self._in_windows(df))
        )

    def _in_windows(self, messages: DataFrame) -> DataFrame:
        """Explode messages into per-window summaries; Spark's sliding window loses partitioning."""
        length, step = (
            F.expr(f"INTERVAL {duration}") for duration in (self.length, self.step)
        )
        earliest_start = F.col("ts") - length + F.expr("INTERVAL 1 MICROSECOND")
        has_vwap_inputs = F.col("volume").isNotNull() & F.col("amount").isNotNull()
        columns = {
            "window_start": F.explode(
                F.sequence("latest_start", earliest_start, -step)
            ),
            "bar_count": F.lit(1),
            "priced_amount": F.when(has_vwap_inputs, F.col("amount")),
            "priced_volume": F.when(has_vwap_inputs, F.col("volume")),
        }
        return messages.withColumn(
            "latest_start", _window_start(self.step)
        ).withColumns(columns)

    def merge(
        self, summaries: DataFrame, group_keys: Sequence[str] = ("code",)
    ) -> DataFrame:
        return summaries.groupBy(*group_keys, "window_start").agg(
            F.sum("bar_count").alias("bar_count"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            total("volume").alias("volume"),
            F.sum("priced_amount").alias("priced_amount"),
            F.sum("priced_volume").alias("priced_volume"),
        )

    def add(self, messages: DataFrame, batch_id: int) -> None:
        with with_settings(messages.sparkSession, _SORT_AGGREGATION_CONF):
            super().add(messages, batch_id)

    def read(self) -> DataFrame:
        vwap = F.col("priced_amount") / F.col("priced_volume")
        return (
            self.merged()
            .withColumn("vwap", vwap)
            .drop("priced_amount", "priced_volume")
        )


class IndexComparison(RunningSummary):
    """Compares each stock's half-hour return with the market index return for the same window.

    Stock and index bars are both aggregated in the stream and joined at read time, so a late
    index bar updates one row rather than one per stock, and either side may arrive first.
    """

    length = "30 minutes"
    summary_schema = f"code string, window_start timestamp_ntz, open {_TICK_TYPE}, close {_TICK_TYPE}"

    def counted(self, feed: DataFrame) -> DataFrame:
        return filter_valid_bars(feed).dropna(subset=["open", "close"])

    def summarise(self, messages: DataFrame) -> DataFrame:
        windowed = messages.withColumn("window_start", _window_start(self.length))
        return self.merge(_with_ticks(windowed))

    def merge(self, summaries: DataFrame) -> DataFrame:
        grouped = summaries.groupBy("code", "window_start")
        return grouped.agg(F.min("open").alias("open"), F.max("close").alias("close"))

    def read(self) -> DataFrame:
        move = relative_change(F.col("close.price"), F.col("open.price"))
        summaries = self.merged()
        stock_moves = exclude_index(summaries).select(
            "code", "window_start", move.alias("stock_move")
        )
        index_summaries = summaries.filter(F.col("code") == INDEX_CODE)
        index_moves = index_summaries.select("window_start", move.alias("index_move"))
        excess_move = (F.col("stock_move") - F.col("index_move")).alias("excess_move")
        joined = lookup_join(stock_moves, index_moves, ["window_start"], "left")
        return joined.select(*stock_moves.columns, "index_move", excess_move)
