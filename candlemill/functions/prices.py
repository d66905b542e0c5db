"""Arithmetic on prices, returns and volumes."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_price(value: Column) -> Column:
    """Round half-even to two decimals.

    Averages of prices often fall on half a cent exactly. Rounding to eight decimals first keeps
    floating-point noise, which depends on the order of summation, from deciding those ties.
    """
    return F.rint(F.rint(value * 1e8) / 1e6) / 100


def relative_change(price: Column, base: Column) -> Column:
    return price / base - 1


def exceeds_limit(change: Column, limit: float) -> Column:
    """Check whether the absolute change exceeds `limit`, ignoring floating-point noise."""
    return F.rint(F.abs(change) * 1e8) / 1e8 > limit


def clip(value: Column, limit: float) -> Column:
    """Clamp `value` to [-limit, limit], preserving nulls."""
    return F.when(
        value.isNotNull(), F.greatest(F.lit(-limit), F.least(F.lit(limit), value))
    )


def null_to_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Sum `value`, returning 0 instead of null for empty or all-null input."""
    return null_to_zero(F.sum(value))


def array_median(values: Column) -> Column:
    """Return the median of a null-free array, averaging the two middle values for even lengths."""
    count = F.size(values)
    lower, upper = (
        F.get(F.sort_array(values), F.shiftright(n, 1)) for n in (count - 1, count)
    )
    return (lower + upper) / 2
