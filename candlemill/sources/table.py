"""Output tables with atomic writes that a failed or rerun job cannot corrupt.

Spark's overwrite mode deletes the old data before the new data is complete, and its append mode
can leave a partial write behind. Each write therefore goes to a new numbered folder and is
committed only once Spark has written its success marker there:

    daily_bars/batch=00000001-full/      replaces all earlier batches
    daily_bars/batch=00000002-append/    adds rows
    daily_bars/batch=00000003-upsert/    replaces earlier rows with matching keys
    daily_bars/batch=00000009.3-upsert/  compacts and supersedes the batches from number 3 on

Data is never deleted or rewritten in place. A table supports only one writer at a time.
"""

import math
import re
from collections.abc import Callable, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlemill.filesystem import FileSystem
from candlemill.operators.lookups import lookup_join

_SUCCESS_MARKER = "_SUCCESS"
_BATCH_NAME = re.compile(r"batch=(\d+)(?:\.(\d+))?-(full|append|upsert)(?:-(.+))?")


class Batch(NamedTuple):
    path: str
    number: int
    first: int
    kind: str
    label: str | None


class Table:
    """A table with a declared schema.

    `key` lists the columns that upserts match on. It identifies a single row unless
    `key_is_unique` is false, in which case an upsert replaces whole groups of rows. `base` is
    the table's data before its first batch; those rows are read in place, not copied.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = (),
        key_is_unique: bool = True,
        file_format: str = "parquet",
        base: DataFrame | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self.key_is_unique = key_is_unique
        self.file_format = file_format
        self.base = base
        self._complete: set[Batch] = set()

    @cached_property
    def _filesystem(self) -> FileSystem:
        return FileSystem(self.spark, self.path)

    def _attempts(self) -> list[Batch]:
        matches = map(_BATCH_NAME.fullmatch, self._filesystem.names(self.path))
        return [
            Batch(f"{self.path}/{m[0]}", int(m[1]), int(m[2] or m[1]), m[3], m[4])
            for m in matches
            if m
        ]

    def _is_complete(self, batch: Batch) -> bool:
        return batch in self._complete or self._filesystem.exists(
            f"{batch.path}/{_SUCCESS_MARKER}"
        )

    def batches(self) -> list[Batch]:
        """Return the active batches (committed and not superseded), oldest first."""
        active, superseded_from = [], math.inf
        for batch in reversed(self._attempts()):
            if batch.number < superseded_from and self._is_complete(batch):
                active.insert(0, batch)
                superseded_from = 0 if batch.kind == "full" else batch.first
        # Older batches are immutable, so cache them to avoid rechecking their success markers.
        self._complete = set(active[:-1])
        return active

    def labelled(self, label: str) -> list[Batch]:
        """Return the active batches that were appended with `label`."""
        return [batch for batch in self.batches() if batch.label == label]

    def unused_paths(self) -> list[str]:
        """Return paths of superseded and abandoned batches, which a retention policy may delete."""
        active = self.batches()
        latest_number = active[-1].number if active else 0
        return [
            b.path
            for b in self._attempts()
            if b not in active and b.number < latest_number
        ]

    def read(self) -> DataFrame:
        """Return a snapshot of the table; later writes do not affect the returned DataFrame."""
        batches = self.batches()
        has_base = self.base is not None and all(
            batch.kind != "full" for batch in batches
        )
        return self._applied(batches, has_base)

    def _applied(self, batches: Sequence[Batch], has_base: bool = False) -> DataFrame:
        df = self.scan(batches)
        if has_base:
            df = df.union(
                align_columns(self.base, self.schema).withColumn("batch", F.lit(""))
            )
        upserts = [
            batch for batch in batches[0 if has_base else 1 :] if batch.kind == "upsert"
        ]
        if upserts:
            latest_upserts = (
                self.scan(upserts).groupBy(*self.key).agg(F.max("batch").alias("since"))
            )
            if self.key_is_unique:
                joined = df.join(latest_upserts, self.key, "left")
            else:
                joined = lookup_join(df, latest_upserts, self.key, "left")
            is_current = F.col("since").isNull() | (F.col("batch") >= F.col("since"))
            df = joined.filter(is_current).select(*df.columns)
        return df.drop("batch")

    def scan(self, batches: Sequence[Batch]) -> DataFrame:
        """Read all rows written to `batches`, with a `batch` column that sorts in write order."""
        schema = f"{self.schema}, batch string"
        if not batches:
            return empty_dataframe(self.spark, schema)
        paths = [batch.path for batch in batches]
        return self.spark.read.load(paths, self.file_format, schema, basePath=self.path)

    def replace(self, df: DataFrame) -> None:
        self._write(df, "full")

    def append(self, df: DataFrame, label: str | None = None) -> None:
        self._write(df, "append", label)

    def upsert(self, df: DataFrame) -> None:
        """Upsert `df`, replacing all rows with a matching key. Only the new rows are written."""
        if not self.key:
            raise ValueError(f"{self.path} has no key to upsert on")
        self._write(df, "upsert")

    def consolidate(self) -> None:
        """Compact the table into a single batch to make reads cheaper."""
        self.replace(self.read())

    def merge_recent(
        self,
        batch_count: int,
        merge_fn: Callable[[DataFrame], DataFrame] | None = None,
        label: str | None = None,
    ) -> None:
        """Compact the latest `batch_count` batches into one, applying `merge_fn` if given.

        Compaction runs only if the oldest of them covers no more writes than the others combined,
        so each row is rewritten a logarithmic number of times and old, large batches are skipped.
        The batches must all be of the same kind and, if `label` is given, have that label.
        """
        recent = self.batches()[-batch_count:]
        write_counts = [batch.number - batch.first + 1 for batch in recent]
        are_compatible = all(
            b.kind == recent[-1].kind and label in (None, b.label) for b in recent
        )
        if (
            len(recent) == batch_count
            and are_compatible
            and write_counts[0] <= sum(write_counts[1:])
        ):
            df = self._applied(recent)
            self._write(
                merge_fn(df) if merge_fn else df, recent[0].kind, label, recent[0].first
            )

    def _write(
        self,
        df: DataFrame,
        kind: str,
        label: str | None = None,
        first_number: int | None = None,
    ) -> None:
        number = max((batch.number for batch in self._attempts()), default=0) + 1
        batch_range = (
            f"{number:08d}.{first_number}" if first_number else f"{number:08d}"
        )
        writer = align_columns(df, self.schema).write.format(self.file_format)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.save(
            f"{self.path}/batch={'-'.join(filter(None, (batch_range, kind, label)))}"
        )


def align_columns(df: DataFrame, schema: str) -> DataFrame:
    """Conform `df` to `schema` and its column order. Drop extra columns; raise on missing ones."""
    target_schema = StructType.fromDDL(schema)
    missing = sorted(set(target_schema.names) - set(df.columns))
    if missing:
        raise ValueError(f"rows lack the stored columns {missing}")
    return df.to(target_schema)


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimiser recognises as an empty relation."""
    null_columns = [
        F.lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema)
    ]
    return spark.range(0).limit(0).select(*null_columns)
