"""Deduplication of revised bars, and reconciliation of two sources.

Every function reduces to one row per code and timestamp before joining. A bar stored a million
times is aggregated on the map side, so only one row per input split is shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.times import trade_date
from candlemill.operators.cleaning import (
    nan_to_null,
    drop_null_timestamps,
    filter_valid_bars,
)
from candlemill.operators.fetching import watermarks
from candlemill.operators.lookups import lookup_join
from candlemill.operators.partitioning import (
    DayPartitionedBars,
    deal_days,
    reduce_within_days,
)
from candlemill.schemas import BAR_KEY, BAR_VALUES, DAY_KEY


def deduplicate_keep_last(
    bars: DataFrame, columns: Sequence[str] = BAR_VALUES
) -> DataFrame:
    """Keep the row with the highest `seq` per code and timestamp, so corrections are applied."""
    latest_values = [F.max_by(name, "seq").alias(name) for name in columns]

    def keep_last(dated_bars: DataFrame) -> DataFrame:
        return dated_bars.groupBy(*DAY_KEY, "ts").agg(
            F.max("seq").alias("seq"), *latest_values
        )

    return reduce_within_days(drop_null_timestamps(bars), keep_last).drop("trade_date")


def deduplicate_keep_first(bars: DataFrame) -> DataFrame:
    """Keep the row with the lowest `seq` per code and timestamp, so corrections are ignored."""
    first_values = [F.min_by(name, "seq").alias(name) for name in BAR_VALUES]
    return (
        drop_null_timestamps(bars)
        .groupBy(*BAR_KEY)
        .agg(F.min("seq").alias("seq"), *first_values)
    )


def build_minute_series(
    bars: DataFrame, required: Sequence[str] = ("close",)
) -> DataFrame:
    """Return the latest valid bar that has all `required` values for each code and timestamp."""
    return deduplicate_keep_last(filter_valid_bars(bars).dropna(subset=list(required)))


def compact_bars(bars: DataFrame | DayPartitionedBars) -> DataFrame:
    """Keep the latest bar per key, with counts of its stored `copies` and distinct `versions`.

    Preserves `has_zero` if present. Pre-partitioned input must have no null timestamps.

    Most bars are stored once, so a hash aggregation would hold nearly all of them in memory. Days
    that fit in a partition use a single sorted window pass instead; only skewed days are grouped.
    """
    partitioned = (
        bars
        if isinstance(bars, DayPartitionedBars)
        else deal_days(drop_null_timestamps(bars))
    )
    value_cols = (
        [*BAR_VALUES, "has_zero"]
        if "has_zero" in partitioned.whole.columns
        else BAR_VALUES
    )

    def normalize_values(dated_bars: DataFrame) -> DataFrame:
        return nan_to_null(dated_bars.withColumn("raw", F.struct(*value_cols)))

    def compact_with_window(dated_bars: DataFrame) -> DataFrame:
        key_window = Window.partitionBy("ts", *DAY_KEY).orderBy(*BAR_VALUES)
        running_window = key_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        windowed = normalize_values(dated_bars).select(
            *BAR_KEY,
            F.max("seq").over(running_window).alias("seq"),
            *(
                F.max_by(f"raw.{name}", "seq").over(running_window).alias(name)
                for name in value_cols
            ),
            F.count("*").over(running_window).alias("copies"),
            F.dense_rank().over(key_window).cast("long").alias("versions"),
            F.lead("ts").over(key_window).isNull().alias("is_last"),
        )
        return windowed.filter("is_last").drop("is_last")

    def compact_with_group_by(dated_bars: DataFrame) -> DataFrame:
        version_keys = [F.col(name).alias(f"_{name}") for name in BAR_VALUES]
        versions = (
            normalize_values(dated_bars)
            .groupBy(*BAR_KEY, *version_keys)
            .agg(
                F.max("seq").alias("seq"),
                *(F.max_by(f"raw.{name}", "seq").alias(name) for name in value_cols),
                F.count("*").alias("copies"),
            )
        )
        return versions.groupBy(*BAR_KEY).agg(
            F.max("seq").alias("seq"),
            *(F.max_by(name, "seq").alias(name) for name in value_cols),
            F.sum("copies").alias("copies"),
            F.count("*").alias("versions"),
        )

    return partitioned.reduce(whole=compact_with_window, crowded=compact_with_group_by)


def symbol_days(bars: DataFrame) -> DataFrame:
    """Return the distinct (code, date) pairs in `bars`."""
    return drop_null_timestamps(bars).select("code", trade_date()).distinct()


def filter_by_days(bars: DataFrame, days: DataFrame) -> DataFrame:
    """Filter bars to the given distinct `days`, to avoid shuffling the full history downstream."""
    dated_bars = drop_null_timestamps(bars).withColumn("trade_date", trade_date())
    return lookup_join(dated_bars, days, DAY_KEY, "semi").select(*bars.columns)


def get_stored_keys(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the distinct (code, timestamp) keys in `stored` for the days covered by `incoming`."""
    return filter_by_days(stored.select(*BAR_KEY), symbol_days(incoming)).distinct()


def find_new_bars(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the latest `incoming` bar for each code and timestamp that is not in `stored`."""
    return deduplicate_keep_last(incoming).join(
        get_stored_keys(incoming, stored), BAR_KEY, "anti"
    )


def find_missed_bars(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """Return feed bars missing from `stored` and dated on or before their code's watermark date.

    Downloads resume on the next day and so never fetch these. `cause` is `cut_session` for the
    rest of the last day, `missing_day` for a day without any stored bar, else `missing_minute`.
    """
    code_watermarks = watermarks(stored).select("code", "last_ts")
    joined = lookup_join(feed, code_watermarks, ["code"])
    candidates = joined.filter(trade_date() <= trade_date("last_ts"))
    stored_keys = get_stored_keys(candidates, stored)
    missing = deduplicate_keep_last(candidates, [*BAR_VALUES, "last_ts"]).join(
        stored_keys, BAR_KEY, "anti"
    )
    stored_days = symbol_days(stored_keys).withColumn("day_is_stored", F.lit(True))
    cause = (
        F.when(F.col("ts") > F.col("last_ts"), "cut_session")
        .when(F.col("day_is_stored").isNull(), "missing_day")
        .otherwise("missing_minute")
    )
    dated_bars = missing.withColumn("trade_date", trade_date()).join(
        stored_days, DAY_KEY, "left"
    )
    return dated_bars.select("seq", *BAR_KEY, *BAR_VALUES, cause.alias("cause"))


def merge_affected_days(incoming: DataFrame, target: DataFrame) -> DataFrame:
    """Return all rows of the affected days after upserting `incoming` into `target`.

    `outcome` is `inserted`, `updated` or `unchanged` for an incoming bar. Other bars keep their
    existing outcome, as do bars that an earlier merge already set to the incoming values, which
    makes the merge idempotent.
    """
    values = F.struct(*BAR_VALUES)
    new, existing = F.col("new"), F.col("held")
    affected = filter_by_days(target, symbol_days(incoming)).select(
        *BAR_KEY, values.alias("held"), "outcome"
    )
    outcome = (
        F.when(existing.isNull(), "inserted")
        .when(existing != new, "updated")
        .when((existing == new) & (F.col("outcome") == "kept"), "unchanged")
        .otherwise(F.col("outcome"))
    )
    return (
        incoming.select(*BAR_KEY, values.alias("new"))
        .join(affected, BAR_KEY, "full")
        .withColumns({"bar": F.coalesce(new, existing), "outcome": outcome})
        .select(*BAR_KEY, "bar.*", "outcome", trade_date())
    )
