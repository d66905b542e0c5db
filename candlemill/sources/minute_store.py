"""Raw minute bar storage: an append-only log in which `seq` is the arrival order."""

from collections.abc import Iterable
from datetime import date
from functools import partial, reduce
from itertools import groupby
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.functions.times import trade_date
from candlemill.operators.partitioning import estimate_task_count
from candlemill.schemas import COMPACTED_BARS, MINUTE_BARS
from candlemill.scratch import checkpoint
from candlemill.sources.table import Batch, Table

_INTERNAL_COLUMNS = "trade_date date, has_zero boolean"


class MinuteStore:
    """Raw bars for all symbols, ingested without cleaning or deduplication.

    Writes are atomic. Bars are stored with a date column and sorted by it, because Spark can skip
    Parquet pages on a date filter but not on a `timestamp_ntz` filter. Bars loaded from files keep
    their `has_zero` flag, which also covers source columns that are not stored.

    If `history` is given, it serves as the initial data and is never copied or modified.
    """

    def __init__(
        self, spark: SparkSession, path: str, history: DataFrame | None = None
    ):
        make_table = partial(Table, spark, path, key=["code"], key_is_unique=False)
        base = None if history is None else _to_storage_rows(history)
        self.table = make_table(f"{MINUTE_BARS}, {_INTERNAL_COLUMNS}", base=base)
        # Compaction writes two additional columns to the same table.
        self._with_counts = make_table(f"{COMPACTED_BARS}, {_INTERNAL_COLUMNS}")
        self._summary: DataFrame | None = None
        self._summarised: list[Batch] = []

    def exists(self) -> bool:
        return self.table.base is not None or bool(self.table.batches())

    def read(self) -> DataFrame:
        return self.read_flagged().drop("has_zero")

    def read_flagged(self) -> DataFrame:
        """Read the bars with `has_zero`, which is null for bars not loaded from a file."""
        return _from_storage_rows(self.table.read())

    def read_around(self, days: Iterable[date]) -> DataFrame:
        """Read the date range that `days` spans in each month, without scanning other dates."""
        days_by_month = [
            list(dates)
            for _, dates in groupby(sorted(days), lambda day: day.replace(day=1))
        ]
        date_filters = (
            F.col("trade_date").between(dates[0], dates[-1]) for dates in days_by_month
        )
        return _from_storage_rows(
            self.table.read().filter(reduce(or_, date_filters, F.lit(False)))
        ).drop("has_zero")

    def read_compacted(self) -> DataFrame:
        """Read the bars with their counts, which are null if added since the last compaction."""
        return _from_storage_rows(self._with_counts.read()).drop("has_zero")

    def watermarks(self) -> DataFrame:
        """Return `last_ts` (`ts` of the last arrival), `latest_ts` and `rows_stored` per code."""
        return self._current_summary().select(
            "code", "last_ts", "latest_ts", "rows_stored"
        )

    def load(self, history: DataFrame, row_count: int | None = None) -> None:
        """Overwrite the store with a copy of `history`, preserving its `seq` values.

        Pass `row_count`, if known, to skip the scan needed to estimate the task count.
        """
        self.table.replace(_sort_by_time(history, row_count))

    def load_compacted(self, compacted: DataFrame) -> None:
        """Like `load`, for a subset of `read_flagged` with `copies` and `versions` columns."""
        self._with_counts.replace(
            _to_storage_rows(compacted).sortWithinPartitions("ts")
        )

    def append_minutes(self, bars: DataFrame, label: str | None = None) -> None:
        """Append bars after all existing ones, ordered by `ts` and then their original `seq`."""
        self.table.append(self._as_newest(bars), label)

    def replace_minutes(self, bars: DataFrame, codes: DataFrame | None = None) -> None:
        """Like `append_minutes`, but discard existing bars for any code in `codes` or `bars`."""
        new_rows = self._as_newest(bars)
        # A code-only row is a tombstone: it removes that code's bars and is filtered out on read.
        self.table.upsert(
            new_rows if codes is None else new_rows.unionByName(codes, True)
        )

    def backfill_minutes(self, bars: DataFrame) -> None:
        """Add bars with `seq` below all existing values, so resume points are unchanged."""
        min_seq = (
            self._current_summary()
            .agg(F.least(F.min("lowest_seq"), F.lit(0)))
            .first()[0]
        )
        seq = min_seq - 1 - F.monotonically_increasing_id()
        self.table.append(_sort_by_time(bars).withColumn("seq", seq))

    def merge_recent(self, batch_count: int, label: str) -> None:
        """Compact small batches with `Table.merge_recent`. Watermarks are unaffected."""
        self._current_summary()
        self.table.merge_recent(batch_count, _sort_by_time, label)
        self._summarised = self.table.batches()

    def _as_newest(self, bars: DataFrame) -> DataFrame:
        max_seq = (
            self._current_summary()
            .agg(F.greatest(F.max("highest_seq"), F.lit(0)))
            .first()[0]
        )
        return _sort_by_time(bars).withColumn(
            "seq", max_seq + 1 + F.monotonically_increasing_id()
        )

    def _current_summary(self) -> DataFrame:
        """Return one summary row per code, updated incrementally after an initial full scan."""
        batches = self.table.batches()
        known_batches = batches[: len(self._summarised)]
        new_batches = batches[len(self._summarised) :]
        if (
            self._summary is None
            or known_batches != self._summarised
            or (new_batches and new_batches[0].kind == "full")
        ):
            summaries = _to_summary_rows(self.read())
        elif new_batches:
            summaries = self._summary
            for batch in new_batches:
                batch_df = self.table.scan([batch])
                if batch.kind == "upsert":
                    summaries = summaries.join(
                        batch_df.select("code").distinct(), "code", "anti"
                    )
                summaries = summaries.unionByName(
                    _to_summary_rows(_from_storage_rows(batch_df))
                )
        else:
            return self._summary
        self._summary, self._summarised = (
            checkpoint(_merge_summaries(summaries)),
            batches,
        )
        return self._summary


def _to_summary_rows(bars: DataFrame) -> DataFrame:
    return bars.select(
        "code",
        F.when(F.col("ts").isNotNull(), F.col("seq")).alias("last_seq"),
        *(F.col("ts").alias(name) for name in ("last_ts", "latest_ts")),
        *(F.col("seq").alias(name) for name in ("lowest_seq", "highest_seq")),
        F.lit(1).alias("rows_stored"),
    )


def _merge_summaries(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy("code").agg(
        F.max_by("last_ts", "last_seq").alias("last_ts"),
        *(F.max(name).alias(name) for name in ("last_seq", "latest_ts", "highest_seq")),
        F.min("lowest_seq").alias("lowest_seq"),
        F.sum("rows_stored").alias("rows_stored"),
    )


def _from_storage_rows(df: DataFrame) -> DataFrame:
    return df.filter(F.col("seq").isNotNull()).drop("trade_date")


def _to_storage_rows(bars: DataFrame) -> DataFrame:
    has_zero = (
        F.col("has_zero") if "has_zero" in bars.columns else F.lit(None).cast("boolean")
    )
    return bars.withColumns({"trade_date": trade_date(), "has_zero": has_zero})


def _sort_by_time(bars: DataFrame, row_count: int | None = None) -> DataFrame:
    """Sort into range partitions of bounded size, so monotonically increasing IDs follow the order.

    Rows with equal sort keys are duplicates, so a retried task assigns the same IDs, and a heavily
    duplicated key can be spread across tasks by source partition ID.
    """
    sort_columns = ["ts", "code", "seq"]
    task_count = estimate_task_count(
        bars.sparkSession, bars.count() if row_count is None else row_count
    )
    partitioned = bars.repartitionByRange(
        task_count, *sort_columns, F.spark_partition_id()
    )
    return _to_storage_rows(partitioned.sortWithinPartitions(*sort_columns))
