"""Fixed-size partitioning of minute bars, so that more data means more tasks, not larger ones.

Grouping by minute barely reduces the row count. With Spark's defaults, a task would hold an entry
for nearly every row of its input split, and then for its share of a fixed number of shuffle
partitions.
"""

import math
from collections.abc import Callable
from contextlib import AbstractContextManager
from functools import wraps
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.functions.prices import total
from candlemill.functions.times import trade_date
from candlemill.schemas import DAY_KEY
from candlemill.scratch import materialize
from candlemill.session import with_settings

TASK_ROWS = 250_000
_LEAST_TASK_ROWS = 10_000
_TASKS_PER_SPLIT = 4
_SHUFFLE_TASKS_SETTING = "spark.sql.shuffle.partitions"
# Shuffles with up to this many partitions stream their rows. Larger ones sort in memory first.
_STREAMED_TASKS_SETTING = "spark.shuffle.sort.bypassMergeThreshold"

Reduction = Callable[[DataFrame], DataFrame]


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the task count for `TASK_ROWS` rows per task, or more if cores would be left idle."""
    min_parallelism = min(
        row_count // _LEAST_TASK_ROWS, spark.sparkContext.defaultParallelism
    )
    return max(math.ceil(row_count / TASK_ROWS), min_parallelism, 1)


def use_small_input_splits(
    bars: DataFrame, row_count: int | None = None
) -> AbstractContextManager:
    """Return a context manager in which `bars` is read in splits of a few times `TASK_ROWS`.

    A task that writes to hundreds of shuffle partitions first sorts its rows in memory, and a
    default-sized split holds many millions of bars. Counts `bars` unless `row_count` is given.
    """
    spark = bars.sparkSession
    row_count = bars.count() if row_count is None else row_count
    required_splits = math.ceil(row_count / (_TASKS_PER_SPLIT * TASK_ROWS))
    split_count = max(required_splits, spark.sparkContext.defaultParallelism)
    return with_settings(spark, {"spark.sql.files.minPartitionNum": split_count})


def in_bounded_tasks(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job on `bars` to bound the size of its scan and join tasks.

    Up to the shuffle bypass-merge threshold, the job runs unchanged. Above it, the job reads small
    input splits, and its shuffle partition count scales with the number of bars. Spark applies
    both settings only when an action runs, so the result is then eagerly materialized to shared
    storage.
    """

    @wraps(job)
    def wrapper(bars: DataFrame, *args: object, **kwargs: object) -> DataFrame:
        spark = bars.sparkSession
        task_count = estimate_task_count(spark, bars.count())
        if task_count <= int(spark.conf.get(_STREAMED_TASKS_SETTING, "200")):
            return job(bars, *args, **kwargs)
        shuffle_conf = {
            _SHUFFLE_TASKS_SETTING: max(
                task_count, int(spark.conf.get(_SHUFFLE_TASKS_SETTING))
            )
        }
        with use_small_input_splits(bars), with_settings(spark, shuffle_conf):
            return materialize(job(bars, *args, **kwargs))

    return wrapper


class DayPartitionedBars(NamedTuple):
    """Bars with `trade_date`, split into single-partition (`whole`) and skewed (`crowded`) days."""

    whole: DataFrame
    crowded: DataFrame | None
    row_count: int

    def reduce(self, whole: Reduction, crowded: Reduction) -> DataFrame:
        """Reduce each subset and union the results. Only `whole` days are safe to window over."""
        reduced = whole(self.whole)
        return (
            reduced
            if self.crowded is None
            else reduced.unionByName(crowded(self.crowded))
        )


def deal_days(bars: DataFrame, counts: DataFrame | None = None) -> DayPartitionedBars:
    """Count the bars and repartition them by code and date, about `TASK_ROWS` per partition.

    A skewed day with more rows than that (e.g. one bar stored a million times) is not
    repartitioned, so it never ends up in a single task. There are fewer such days than tasks.

    If given, `counts` is used instead of counting the bars. Its `count` column must sum to the
    number of bars for each code and date.
    """
    dated_bars = bars.withColumn("trade_date", trade_date())
    day_hash = F.xxhash64(*DAY_KEY)
    counts = dated_bars.withColumn("count", F.lit(1)) if counts is None else counts
    day_counts = counts.groupBy(day_hash.alias("day")).agg(
        F.sum("count").alias("count")
    )
    skewed_days_agg = F.collect_list(F.when(F.col("count") > TASK_ROWS, F.col("day")))
    row_count, skewed_days = day_counts.agg(total("count"), skewed_days_agg).first()
    task_count = estimate_task_count(bars.sparkSession, row_count)

    is_skewed = day_hash.isin(skewed_days)
    partitioned = dated_bars.filter(~is_skewed).repartition(task_count, *DAY_KEY)
    return DayPartitionedBars(
        partitioned, dated_bars.filter(is_skewed) if skewed_days else None, row_count
    )


def reduce_within_days(
    bars: DataFrame, reduce_fn: Reduction, counts: DataFrame | None = None
) -> DataFrame:
    """Add `trade_date` and apply `reduce_fn`, which must group by at least code and date.

    The bars are repartitioned before any aggregation; see `deal_days`.

    The result is partitioned by code and date, so grouping it within days needs no further shuffle.
    """
    partitioned = deal_days(bars, counts)
    reduced = partitioned.reduce(reduce_fn, reduce_fn)
    if partitioned.crowded is None:
        return reduced
    return reduced.repartition(
        estimate_task_count(bars.sparkSession, partitioned.row_count), *DAY_KEY
    )
