"""Order-dependent operations on groups that may be too large for a single window partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.prices import null_to_zero
from candlemill.functions.times import floor_div, trade_date
from candlemill.functions.windows import preceding_rows_window
from candlemill.operators.lookups import lookup_join
from candlemill.operators.partitioning import estimate_task_count
from candlemill.scratch import checkpoint, materialize

SEGMENT_ROWS = 100_000


def with_exclusive_prefix_sum(
    df: DataFrame,
    name: str,
    value: Column,
    order: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add column `name` with the sum of `value` over the preceding rows with the same `keys`.

    Rows are range-partitioned and summed per partition, then offset using a table with one row
    per partition and key. The partitioned data is checkpointed because Spark resamples the range
    boundaries on every evaluation.
    """
    partitioned = df.withColumn("_value", value).repartitionByRange(*keys, *order)
    partitioned = checkpoint(partitioned.withColumn("_range", F.spark_partition_id()))
    group_keys = [*keys, "_range"]
    preceding_ranges = preceding_rows_window(
        Window.partitionBy(*keys).orderBy("_range")
    )
    offsets = (
        partitioned.groupBy(*group_keys)
        .agg(F.sum("_value").alias("_total"))
        .select(
            *group_keys,
            null_to_zero(F.sum("_total").over(preceding_ranges)).alias("_offset"),
        )
    )
    preceding_rows = preceding_rows_window(
        Window.partitionBy(*group_keys).orderBy(*order)
    )
    prefix_sum = F.col("_offset") + null_to_zero(F.sum("_value").over(preceding_rows))
    return partitioned.join(offsets, group_keys).select(
        *df.columns, prefix_sum.alias(name)
    )


def with_row_number(
    df: DataFrame, name: str, order: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Add column `name` with the 1-based row number within each group of `keys`."""
    return with_exclusive_prefix_sum(df, name, F.lit(1), order, keys).withColumn(
        name, F.col(name) + 1
    )


def split_overlapping_segments(
    series: DataFrame, before: int, after: int = 0, segment_rows: int = SEGMENT_ROWS
) -> DataFrame:
    """Split each code's series (one row per `ts`) into overlapping segments of whole days.

    Adds `segment` and `is_context`. Each segment is padded with copies of at least `before`
    preceding and `after` following rows, flagged as context. A window whose frame stays within
    those bounds can be partitioned by code and segment, and gives the same results for
    non-context rows as it would on the full series. Output partitions are bounded in size, and
    such a window needs no further shuffle.
    """
    series = materialize(series).withColumn("trade_date", trade_date())
    by_code = Window.partitionBy("code")
    day_offset = null_to_zero(
        F.sum("count").over(preceding_rows_window(by_code.orderBy("trade_date")))
    )
    max_day_rows = F.max("count").over(by_code)
    day_segments = (
        series.groupBy("code", "trade_date")
        .count()
        .select(
            "code",
            "trade_date",
            floor_div(day_offset, segment_rows).alias("_own"),
            floor_div(day_offset - after - max_day_rows, segment_rows).alias("_lowest"),
            floor_div(day_offset + F.col("count") + before, segment_rows).alias(
                "_highest"
            ),
        )
    )
    # Omit days that only the first segment needs, to keep the lookup table small.
    joined = lookup_join(
        series,
        day_segments.filter(F.col("_highest") > 0),
        ["code", "trade_date"],
        "left",
    )
    segment_ids = F.sequence(F.greatest("_lowest", F.lit(0)), null_to_zero("_highest"))
    return (
        joined.withColumn("segment", F.explode(segment_ids))
        .withColumn("is_context", F.col("segment") != null_to_zero("_own"))
        .drop("trade_date", "_own", "_lowest", "_highest")
        .repartitionByRange(
            estimate_task_count(series.sparkSession, series.count()), "code", "segment"
        )
    )
