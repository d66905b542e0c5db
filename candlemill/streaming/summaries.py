"""Incremental aggregations over the feed with exactly-once semantics."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.functions.times import epoch_micros
from candlemill.operators.cleaning import filter_valid_bars
from candlemill.scratch import checkpoint
from candlemill.streaming.feed import FeedJob, append_once


class RunningSummary(FeedJob):
    """Appends a partial aggregate of each micro-batch's new messages and merges the results.

    The cost of a batch is proportional to its size, however late its bars are. Redeliveries are
    deduplicated against a table of processed sequence numbers. If dropping late bars is acceptable,
    set `max_lateness` (e.g. "2 days") to use a watermark and Spark's state store instead.
    """

    summary_schema: str

    def __init__(
        self, spark: SparkSession, folder: str, max_lateness: str | None = None
    ):
        super().__init__(spark, folder)
        self.max_lateness = max_lateness
        self.seen = self._table("seen", "seq bigint")
        self.summaries = self._table("summaries", self.summary_schema)

    def counted(self, feed: DataFrame) -> DataFrame:
        """Return the messages to include in the summary."""
        return filter_valid_bars(feed)

    @abstractmethod
    def summarise(self, messages: DataFrame) -> DataFrame:
        """Aggregate messages to rows of `summary_schema`."""

    @abstractmethod
    def merge(self, summaries: DataFrame) -> DataFrame:
        """Merge partial summaries. The result must equal a single summary of all their messages."""

    def merged(self) -> DataFrame:
        return self.merge(self.summaries.read())

    def select(self, feed: DataFrame) -> DataFrame:
        messages = self.counted(feed)
        if not self.max_lateness:
            return messages
        return (
            messages.withColumn("event_time", F.timestamp_micros(epoch_micros()))
            .withWatermark("event_time", self.max_lateness)
            .dropDuplicates(["seq", "event_time"])
            .drop("event_time")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Consume the batch once and in full; otherwise Spark would not commit its state.
        messages = checkpoint(batch_df.distinct())
        if self.max_lateness:
            self.add(messages, batch_id)
            return
        self.add(self._unseen(messages), batch_id)
        # Mark messages as seen last, so that a replay after any earlier failure reprocesses them.
        append_once(self.seen, messages.select("seq"), batch_id)

    def _unseen(self, batch_df: DataFrame) -> DataFrame:
        """Return the messages whose sequence numbers are not in the `seen` table.

        Sequence numbers increase, so filtering to the batch's range prunes nearly all of the table.
        Most of a batch is also above the highest number seen and can skip the anti join.
        """
        min_seq, max_seq = batch_df.agg(F.min("seq"), F.max("seq")).first()
        seen_in_range = self.seen.read().filter(
            F.col("seq").between(F.lit(min_seq), F.lit(max_seq))
        )
        (max_seen_seq,) = seen_in_range.agg(F.max("seq")).first()
        if max_seen_seq is None:
            return batch_df
        may_be_duplicate = (F.col("seq") <= max_seen_seq).eqNullSafe(True)
        late_messages = batch_df.filter(may_be_duplicate).join(
            seen_in_range, "seq", "anti"
        )
        return batch_df.filter(~may_be_duplicate).unionByName(late_messages)

    def add(self, messages: DataFrame, batch_id: int) -> None:
        """Idempotently append the summary of a micro-batch's new messages."""
        append_once(self.summaries, self.summarise(messages), batch_id, self.merge)
