"""Compressed, timestamped snapshots, and recovery of the minute store from a snapshot.

A snapshot is a folder with a Parquet copy of each table under `tables/`, and a `manifest`.
"""

import logging
from collections.abc import Mapping
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from candlemill.filesystem import FileSystem
from candlemill.functions.prices import null_to_zero, total
from candlemill.functions.times import trade_date
from candlemill.operators.cleaning import drop_null_timestamps
from candlemill.operators.fetching import (
    filter_due_symbols,
    plan_fetch,
    select_increment,
)
from candlemill.operators.partitioning import use_small_input_splits, reduce_within_days
from candlemill.plans.ingest import with_stored_totals
from candlemill.schemas import BAR_KEY, DAY_KEY
from candlemill.scratch import checkpoint, materialize
from candlemill.session import run_concurrently
from candlemill.sources.minute_store import MinuteStore
from candlemill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# The name of a snapshot's folder, as a strftime format.
SNAPSHOT_NAME = "data_backup_%Y%m%d_%H%M%S"

MANIFEST = (
    "table_name string, snapshot_name string, row_count bigint, null_cells bigint, "
    "size_bytes bigint, columns string"
)


class SnapshotError(Exception):
    """Raised when a snapshot is incomplete or does not match its manifest."""


def snapshot_tables(
    tables: Mapping[str, DataFrame], folder: str, taken_at: datetime
) -> str:
    """Copy `tables` into a new snapshot in `folder` and return its path.

    The snapshot is staged and moved into place only after all tables and the manifest are
    written. A failure leaves no partial output, and an existing snapshot is never modified.
    """
    if not tables:
        raise ValueError("there are no tables to back up")
    spark = next(iter(tables.values())).sparkSession
    filesystem = FileSystem(spark, folder)
    snapshot_name = taken_at.strftime(SNAPSHOT_NAME)
    snapshot = f"{folder}/{snapshot_name}"
    if filesystem.exists(snapshot):
        raise FileExistsError(snapshot)

    def copy_table(name: str, path: str) -> DataFrame:
        schema = tables[name].schema
        tables[name].write.parquet(path, compression="zstd")
        return _count_rows_and_nulls(spark.read.schema(schema).parquet(path)).select(
            F.lit(name).alias("table_name"),
            F.lit(snapshot_name).alias("snapshot_name"),
            "*",
            F.lit(filesystem.size(path)).cast("long").alias("size_bytes"),
            F.lit(schema.toDDL()).alias("columns"),
        )

    with filesystem.staging_folder(folder) as staging:
        copy_jobs = [
            partial(copy_table, name, f"{staging}/tables/{name}") for name in tables
        ]
        manifest = reduce(DataFrame.union, run_concurrently(spark, *copy_jobs))
        manifest.write.parquet(f"{staging}/manifest")
        filesystem.move(staging, snapshot)
    log.info("wrote %s, %.2f MiB", snapshot, filesystem.size(snapshot) / 2**20)
    return snapshot


def _count_rows_and_nulls(df: DataFrame) -> DataFrame:
    null_cells = sum(F.count_if(df[name].isNull()) for name in df.columns)
    return df.agg(F.count("*").alias("row_count"), null_cells.alias("null_cells"))


def read_manifest(spark: SparkSession, snapshot: str) -> DataFrame:
    """Read the manifest: one row per table, with counts and size measured from the written copy."""
    path = f"{snapshot}/manifest"
    if not FileSystem(spark, path).exists(path):
        raise SnapshotError(f"{snapshot} has no manifest")
    return spark.read.schema(MANIFEST).parquet(path)


def _get_manifest_entry(spark: SparkSession, snapshot: str, name: str) -> Row | None:
    return read_manifest(spark, snapshot).filter(F.col("table_name") == name).first()


def read_snapshot_table(spark: SparkSession, snapshot: str, name: str) -> DataFrame:
    """Read a snapshot table, validating its size, row count and null count against the manifest."""
    entry = _get_manifest_entry(spark, snapshot, name)
    path = f"{snapshot}/tables/{name}"
    filesystem = FileSystem(spark, path)
    if entry is None or not filesystem.exists(path):
        raise SnapshotError(f"{snapshot} holds no copy of {name}")
    df = spark.read.schema(entry["columns"]).parquet(path)
    expected_counts = (entry["row_count"], entry["null_cells"])
    if (
        filesystem.size(path) != entry["size_bytes"]
        or tuple(_count_rows_and_nulls(df).first()) != expected_counts
    ):
        raise SnapshotError(
            f"the copy of {name} in {snapshot} disagrees with the manifest"
        )
    return df


def restore_tables(snapshot: str, warehouse: Warehouse) -> list[str]:
    """Restore the snapshot tables that are missing from the warehouse and return their names.

    The minute store is restored separately by `recover_minutes`.
    """
    backed_up = {
        row["table_name"] for row in read_manifest(warehouse.spark, snapshot).collect()
    }
    missing_tables = [
        name
        for name, table in warehouse.tables.items()
        if name in backed_up and not table.batches()
    ]
    for name in missing_tables:
        warehouse.tables[name].replace(
            read_snapshot_table(warehouse.spark, snapshot, name)
        )
    return missing_tables


def recover_minutes(
    snapshot: str,
    feed: DataFrame,
    codes: DataFrame,
    store: MinuteStore,
    as_of: datetime,
) -> DataFrame:
    """Restore a snapshot into an empty store, then backfill later days for `codes` from the feed.

    Returns each code's restored and refetched row counts and its latest timestamp.
    """
    if store.exists():
        raise FileExistsError(f"{store.table.path} already holds bars")
    snapshot_bars = read_snapshot_table(feed.sparkSession, snapshot, "minute_bars")
    row_count = _get_manifest_entry(feed.sparkSession, snapshot, "minute_bars")[
        "row_count"
    ]
    with use_small_input_splits(snapshot_bars, row_count):
        store.load(snapshot_bars, row_count)

    restored_watermarks = store.watermarks().select(
        "code",
        F.col("latest_ts").alias("last_ts"),
        F.col("rows_stored").alias("rows_restored"),
    )
    plan = checkpoint(plan_fetch(codes, restored_watermarks, as_of))
    # Materialize because appending reads its input three times: to count, sample and sort it.
    store.append_minutes(materialize(select_increment(feed, filter_due_symbols(plan))))

    restored_counts = plan.select(
        "code", null_to_zero("rows_restored").alias("rows_restored")
    )
    rows_refetched = F.col("rows_stored") - F.col("rows_restored")
    return with_stored_totals(restored_counts, store).select(
        "code", "rows_restored", rows_refetched.alias("rows_refetched"), "latest_ts"
    )


def run_recovery_drill(
    snapshot: str,
    feed: DataFrame,
    original: DataFrame,
    store: MinuteStore,
    as_of: datetime,
) -> DataFrame:
    """Recover the codes in `original` into an empty store and measure the data loss.

    Adds `bars_lost` to the report: the number of timestamps recovered from neither the snapshot
    nor the feed.
    """
    # A single scan of the original provides its codes, total row count and per-day row counts.
    day_counts = checkpoint(original.groupBy("code", trade_date()).count())
    report = recover_minutes(
        snapshot, feed, day_counts.select("code").distinct(), store, as_of
    )
    recovered = store.read()
    recovered_counts = recovered.select("code", trade_date(), F.lit(1).alias("count"))
    counts = day_counts.union(recovered_counts).dropna(subset="trade_date")
    with use_small_input_splits(original, day_counts.agg(total("count")).first()[0]):
        lost_counts = checkpoint(
            _lost_times(original, recovered, counts).groupBy("code").count()
        )
    return report.join(lost_counts, "code", "left").select(
        "code",
        "rows_restored",
        "rows_refetched",
        null_to_zero("count").alias("bars_lost"),
        "latest_ts",
    )


def _lost_times(
    original: DataFrame, recovered: DataFrame, counts: DataFrame | None = None
) -> DataFrame:
    """Return the distinct (code, timestamp) keys in `original` that are missing from `recovered`.

    `counts` covers the bars with non-null timestamps in both inputs; see `deal_days` for its format.
    """
    original_keys = original.select(*BAR_KEY, F.lit(False).alias("is_back"))
    recovered_keys = recovered.select(*BAR_KEY, F.lit(True).alias("is_back"))

    def find_missing_keys(dated_keys: DataFrame) -> DataFrame:
        key_status = dated_keys.groupBy(*DAY_KEY, "ts").agg(
            F.bool_or("is_back").alias("is_back")
        )
        return key_status.filter(~F.col("is_back"))

    return reduce_within_days(
        drop_null_timestamps(original_keys.union(recovered_keys)),
        find_missing_keys,
        counts,
    ).select(*BAR_KEY)
