"""Wall-clock time arithmetic that is independent of the session time zone.

Spark's built-in epoch and truncation functions use the session time zone, where a daylight-saving
gap can shift a bar by an hour.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_PER_DAY = 24 * 60


def timestamp_ntz_lit(dt: datetime) -> Column:
    """Create a timestamp literal without a time zone."""
    return F.lit(dt.isoformat()).cast("timestamp_ntz")


def trade_date(ts: str = "ts") -> Column:
    """Return a bar's calendar date, using midnight as the day boundary."""
    return F.col(ts).cast("date").alias("trade_date")


def minute_of_day(ts: str = "ts") -> Column:
    """Return the number of whole minutes since midnight."""
    return F.hour(ts) * 60 + F.minute(ts)


def at_minute(day: Column, minute: Column) -> Column:
    """Return the timestamp `minute` minutes after the start of `day`."""
    return F.timestamp_add("MINUTE", minute, day.cast("timestamp_ntz"))


def floor_div(dividend: Column, divisor: int | Column) -> Column:
    """Floor-divide integers without casting to double."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def epoch_micros(ts: str = "ts") -> Column:
    minutes = F.unix_date(trade_date(ts)).cast(
        "long"
    ) * MINUTES_PER_DAY + minute_of_day(ts)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast(
        "long"
    )


def epoch_nanos(ts: str = "ts") -> Column:
    """Return epoch nanoseconds as a decimal to avoid overflow on extreme timestamps."""
    return epoch_micros(ts).cast("decimal(19,0)") * 1000


def from_epoch_micros(micros: Column) -> Column:
    return F.timestamp_add(
        "MICROSECOND", micros, timestamp_ntz_lit(datetime(1970, 1, 1))
    )


def from_epoch_nanos(nanos: Column) -> Column:
    """Convert epoch nanoseconds to a timestamp, rounding down to microseconds."""
    return from_epoch_micros(floor_div(nanos, 1000))
