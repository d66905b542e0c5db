"""The streaming feed source, plus the base class and helpers shared by all streaming jobs.

Bars can arrive weeks late and must never be dropped, so no watermark could ever evict Spark's
streaming state. Jobs therefore keep their state in Parquet tables, where it uses no executor
memory and benefits from columnar reads.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlemill.filesystem import FileSystem
from candlemill.schemas import MINUTE_BARS
from candlemill.sources.table import Table

# Number of recent table batches that a stream compacts at a time.
MERGED_BATCHES = 32
DEFAULT_BATCH_BYTES = 1 << 30


def read_feed(
    spark: SparkSession, landing: str, max_batch_bytes: int = DEFAULT_BATCH_BYTES
) -> DataFrame:
    """Stream messages from the Parquet files that arrive under `landing`.

    Files are processed oldest first, so they should arrive atomically and in message order.
    """
    reader = spark.readStream.schema(MINUTE_BARS).option("recursiveFileLookup", True)
    return reader.option("maxBytesPerTrigger", max_batch_bytes).parquet(landing)


class FeedJob(ABC):
    """Base class for jobs that consume the feed. The checkpoint and tables are stored in `folder`.

    Processing is exactly-once: a job can be stopped at any point and restarted without data loss
    or double counting.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def select(self, feed: DataFrame) -> DataFrame:
        """Return the subset of the stream that the job needs."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. After a failure, Spark replays the same batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def start(self, feed: DataFrame, **trigger) -> StreamingQuery:
        """Resume from the checkpoint, with a trigger such as `processingTime="1 minute"`."""
        writer = (
            self.select(feed).writeStream.foreachBatch(self.process).trigger(**trigger)
        )
        return writer.start(checkpointLocation=f"{self.folder}/progress")

    def catch_up(self, feed: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(feed, availableNow=True).awaitTermination()

    def _table(self, name: str, schema: str, key: Sequence[str] = ()) -> Table:
        return Table(self.spark, f"{self.folder}/{name}", schema, key)


def append_once(
    table: Table,
    df: DataFrame,
    batch_id: int,
    merge_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Append a micro-batch idempotently, skipping it if an earlier attempt already committed it.

    Small recent batches are compacted, using `merge_fn` if given. Compaction runs before the
    append so that the one batch Spark may still replay keeps its label.
    """
    if table.labelled(str(batch_id)):
        return
    table.merge_recent(MERGED_BATCHES, merge_fn)
    table.append(df, str(batch_id))


def upsert_batch(table: Table, df: DataFrame) -> None:
    """Upsert a micro-batch, then compact small recent batches to keep reads cheap."""
    table.upsert(df)
    table.merge_recent(MERGED_BATCHES)


def replay(
    job: FeedJob, feed: DataFrame, landing: str, delivery_count: int = 3
) -> DataFrame:
    """Run `job` over a recorded feed and return its result.

    Messages arrive in `seq` order, in deliveries of roughly equal size. The job stops after each
    delivery and resumes from its checkpoint for the next.
    """
    spark = feed.sparkSession
    boundaries = feed.approxQuantile(
        "seq", [i / delivery_count for i in range(1, delivery_count)], 0.01
    )
    delivery_id = sum(
        ((F.col("seq") > int(bound)).cast("int") for bound in boundaries), F.lit(0)
    )
    numbered_feed = feed.withColumn("delivery", delivery_id)
    filesystem = FileSystem(spark, landing)
    with filesystem.staging_folder(landing) as staging:
        numbered_feed.write.partitionBy("delivery").parquet(f"{staging}/feed")
        for number in range(delivery_count):
            staged_path = f"{staging}/feed/delivery={number}"
            if filesystem.exists(staged_path):
                filesystem.move(staged_path, f"{landing}/delivery-{number}")
                job.catch_up(read_feed(spark, landing))
    return job.read()
