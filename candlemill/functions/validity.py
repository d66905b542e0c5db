"""Validation rules for minute bars. NaN values must already be converted to null.

A check on a missing value never fails a bar, so every predicate returns true or false, never null.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from candlemill.functions.times import epoch_nanos
from candlemill.schemas import BAR_VALUES


def any_of(conditions: Iterable[Column]) -> Column:
    """Check whether any condition is true, treating null as false."""
    return reduce(or_, conditions).eqNullSafe(True)


def has_zero(columns: Sequence[str] = BAR_VALUES) -> Column:
    """Check whether any of `columns` is zero.

    A single zero indicates a minute without trades, whose other values are meaningless.
    """
    return any_of(F.col(name) == 0 for name in columns)


def _inconsistency_checks() -> dict[str, Column]:
    return {
        "high_too_low": F.col("high") < F.greatest("open", "close", "low"),
        "low_too_high": F.col("low") > F.least("open", "close"),
        "negative_volume": F.col("volume") < 0,
    }


def is_inconsistent() -> Column:
    """Check for inconsistent OHLCV values. Equal or consistently negative prices are allowed."""
    return any_of(_inconsistency_checks().values())


def is_rejected() -> Column:
    """Check whether a bar should be reported: it is inconsistent and not a no-trade minute."""
    return ~has_zero() & is_inconsistent()


def drop_reason() -> Column:
    """Return the name of the first rule that a bar violates, or null for a valid bar."""
    rules = {
        "no_time": F.col("ts").isNull(),
        "zero": has_zero(),
        **_inconsistency_checks(),
    }
    return F.coalesce(
        *(F.when(is_violated, reason) for reason, is_violated in rules.items())
    )


def reject_label(ts: str = "ts") -> Column:
    """Format a bar's timestamp as readable text plus epoch nanoseconds for searching minute files.

    For example `2024-01-02 09:04 (TS=1704186240000000000)`.
    """
    minute = F.substring_index(F.col(ts).cast("string"), ":", 2)
    return F.format_string("%s (TS=%s)", minute, epoch_nanos(ts).cast("string"))
