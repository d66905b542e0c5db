"""Validation and flattening of broker replies, which hold their bars as one array per column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.prices import null_to_zero
from candlemill.functions.times import from_epoch_nanos
from candlemill.functions.validity import any_of
from candlemill.schemas import BAR_VALUES

_STORED_ARRAY_COLUMNS = ("ts", *BAR_VALUES)


def with_reply_status(replies: DataFrame) -> DataFrame:
    """Add `status`, set to the first of the following that applies.

    `failed`: an error, or no body. `ragged`: arrays of different lengths. `empty`: no bars.
    `misfit`: a stored column is missing. `ok`: the bars can be stored.
    """
    bars = F.col("bars")
    lengths = [
        F.array_size(bars[name]) for name in replies.schema["bars"].dataType.names
    ]
    status = (
        F.when(F.col("error_text").isNotNull() | bars.isNull(), "failed")
        .when(F.least(*lengths) != F.greatest(*lengths), "ragged")
        .when(null_to_zero(F.greatest(*lengths)) == 0, "empty")
        .when(any_of(bars[name].isNull() for name in _STORED_ARRAY_COLUMNS), "misfit")
        .otherwise("ok")
    )
    return replies.withColumn("status", status)


def reply_bars(replies: DataFrame) -> DataFrame:
    """Explode replies into one row per bar, numbered by `bar_no`, keeping only stored columns."""
    zipped = F.arrays_zip(
        *(F.col("bars")[name].alias(name) for name in _STORED_ARRAY_COLUMNS)
    )
    return replies.select(
        "response_id", "code", F.posexplode(zipped).alias("at", "bar")
    ).select(
        "response_id",
        (F.col("at") + 1).alias("bar_no"),
        "code",
        from_epoch_nanos(F.col("bar.ts")).alias("ts"),
        *(f"bar.{name}" for name in BAR_VALUES),
    )
