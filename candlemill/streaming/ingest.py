"""Streaming ingestion that appends new bars from the feed to the minute store."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.functions.times import trade_date
from candlemill.market import HISTORY_START
from candlemill.operators.lookups import lookup_join, measure_lookup
from candlemill.operators.revisions import deduplicate_keep_first, get_stored_keys
from candlemill.schemas import BAR_KEY, BAR_VALUES
from candlemill.scratch import checkpoint
from candlemill.sources.minute_store import MinuteStore
from candlemill.streaming.feed import MERGED_BATCHES, FeedJob

_LABEL = "stream"


class StreamIngest(FeedJob):
    """Appends bars for the given `codes` whose (code, ts) key is not yet in the store.

    The first record for each key is kept, however late it arrives. Bars are deduplicated against
    the store, so the job is stateless and replays are idempotent. Only bars at or before their
    symbol's watermark can already be stored, so the store is read only around those bars' dates.

    Use this instead of the batch download, not alongside it: a late bar moves its symbol's resume
    point back, which would make the batch download refetch stored days.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        store: MinuteStore,
        codes: DataFrame,
        history_start: date = HISTORY_START,
    ):
        super().__init__(spark, folder)
        self.store = store
        self.codes = measure_lookup(codes)
        self.history_start = history_start

    def select(self, feed: DataFrame) -> DataFrame:
        return feed.filter(trade_date() >= F.lit(self.history_start))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_bars = checkpoint(
            deduplicate_keep_first(lookup_join(batch_df, self.codes, ["code"], "semi"))
        )
        with_watermarks = lookup_join(incoming_bars, self.store.watermarks(), ["code"])
        late_bars = with_watermarks.filter(F.col("ts") <= F.col("latest_ts"))
        late_dates = [
            day for (day,) in late_bars.select(trade_date()).distinct().collect()
        ]
        new_bars = incoming_bars.join(
            get_stored_keys(late_bars, self.store.read_around(late_dates)),
            BAR_KEY,
            "anti",
        )
        self.store.append_minutes(new_bars, _LABEL)
        self.store.merge_recent(MERGED_BATCHES, _LABEL)

    def read(self) -> DataFrame:
        """Return the bars streamed into the store since its last compaction."""
        table = self.store.table
        return table.scan(table.labelled(_LABEL)).select(*BAR_KEY, *BAR_VALUES)
