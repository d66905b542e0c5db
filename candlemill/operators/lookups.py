"""Skew-aware joins between a large DataFrame and a lookup table."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from candlemill.functions.prices import total
from candlemill.scratch import checkpoint

BROADCAST_BYTES = 64 * 1024 * 1024
HOT_KEYS = 1000


class SizedLookup(NamedTuple):
    """A checkpointed lookup table and its estimated size, so joins need no extra sizing job."""

    rows: DataFrame
    size_bytes: int


def measure_lookup(lookup: DataFrame) -> SizedLookup:
    lookup = checkpoint(lookup)
    return SizedLookup(
        lookup, lookup.agg(total(_estimate_row_bytes(lookup))).first()[0]
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame | SizedLookup,
    keys: Sequence[str],
    how: str = "inner",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Join `df` to a `lookup` with one row per key, without shuffling a hot key into one task.

    The lookup is checkpointed and measured first. Up to `broadcast_bytes` it is broadcast, and
    `df` is not shuffled. Otherwise, only its entries for the `HOT_KEYS` most frequent join keys
    are broadcast; every other key holds under a thousandth of the rows and is shuffled.
    `how` is `inner`, `left`, `semi` or `anti`.
    """
    keys = list(keys)
    lookup, size_bytes = (
        lookup if isinstance(lookup, SizedLookup) else measure_lookup(lookup)
    )
    if size_bytes <= broadcast_bytes:
        return df.join(F.broadcast(lookup), keys, how)

    top_key_counts = df.groupBy(*keys).count().orderBy(F.desc("count")).limit(HOT_KEYS)
    hot_keys = F.broadcast(checkpoint(top_key_counts.select(*keys)))
    hot_lookup = F.broadcast(lookup.join(hot_keys, keys, "semi"))
    hot_rows = df.join(hot_keys, keys, "semi").join(hot_lookup, keys, how)
    other_rows = df.join(hot_keys, keys, "anti").join(lookup.hint("merge"), keys, how)
    return hot_rows.unionByName(other_rows)


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate a row's in-memory size: one 8-byte word per field, plus variable-length data."""
    size = F.lit(8 * (len(df.columns) + 1)).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size += F.coalesce(F.octet_length(field.name), F.lit(0))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            raise TypeError(f"lookup column {field.name} must not be nested")
    return size
