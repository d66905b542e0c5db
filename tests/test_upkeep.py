"""Tests for minute store maintenance, snapshots and recovery."""

import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from candlemill.operators.fetching import watermarks
from candlemill.operators.revisions import compact_bars
from candlemill.plans import backup, maintenance
from candlemill.queries import upkeep
from tests.builders import (
    at,
    make_bar,
    make_bars_df,
    inject_task_failure,
    collect_sorted,
)
from tests.compare import assert_same_rows

TAKEN_AT = at("2024-01-07 18:00")


@pytest.fixture
def bars(spark):
    rows = [
        make_bar("2024-01-02 09:01", open=None),
        make_bar("2024-01-02 09:01", open=math.nan),
        make_bar("2024-01-02 09:01", 0.0),
        make_bar("2024-01-04 10:00"),
        make_bar(None),
    ]
    return make_bars_df(spark, rows)


def test_cleaning_writes_each_bar_to_one_table(bars, warehouse):
    maintenance.clean_minutes(bars, warehouse)
    assert collect_sorted(warehouse.clean_bars.read(), "seq") == [(1,), (2,), (4,)]
    assert collect_sorted(warehouse.dropped_bars.read(), "seq", "reason") == [
        (3, "zero"),
        (5, "no_time"),
    ]


def test_compaction_keeps_latest_record_and_rerun_removes_nothing(bars, warehouse):
    store = warehouse.minutes
    store.load(bars)
    maintenance.compact_minutes(warehouse)
    assert collect_sorted(store.read_compacted(), "seq", "copies", "versions") == [
        (3, 3, 2),
        (4, 1, 1),
    ]

    maintenance.compact_minutes(warehouse)
    assert collect_sorted(store.read(), "seq", "close") == [(3, 0.0), (4, 10.0)]
    assert collect_sorted(warehouse.untimed_bars.read(), "seq") == [(5,)]


def test_failed_compaction_leaves_store_unchanged(bars, warehouse, monkeypatch):
    def compact_with_failure(df):
        return inject_task_failure(compact_bars(df), "seq = 4")

    store = warehouse.minutes
    store.load(bars)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="planned failure"
    ):
        patch.setattr(maintenance, "compact_bars", compact_with_failure)
        maintenance.compact_minutes(warehouse)
    assert_same_rows(store.read(), bars)

    maintenance.compact_minutes(warehouse)
    assert warehouse.untimed_bars.read().count() == 1


def test_merge_corrections_is_idempotent(spark, warehouse):
    stored_rows = [make_bar(f"2024-01-02 09:0{minute}") for minute in (1, 2, 3)] + [
        make_bar("2024-01-05")
    ]
    stored_rows[1]["open"] = None
    feed_rows = [
        make_bar("2024-01-02 09:02", open=math.nan),
        make_bar("2024-01-02 09:03", close=None),
        make_bar("2024-01-03", 11.0),
    ]
    merged_table = warehouse.merged_bars
    maintenance.init_merged_bars(make_bars_df(spark, stored_rows), merged_table)
    for _ in range(2):
        maintenance.merge_corrections(make_bars_df(spark, feed_rows), merged_table)
        assert [
            row[1:]
            for row in collect_sorted(merged_table.read(), "ts", "close", "outcome")
        ] == [
            (10.0, "kept"),
            (10.0, "unchanged"),
            (None, "updated"),
            (11.0, "inserted"),
            (10.0, "kept"),
        ]


def test_backfill_preserves_watermarks_and_is_idempotent(spark, bars, warehouse):
    timestamps = ("02 09:01", "02 09:02", "03 09:01", "04 11:00", "05 09:01")
    feed_df = make_bars_df(spark, [make_bar(f"2024-01-{ts}") for ts in timestamps])
    store = warehouse.minutes
    store.load(bars)

    assert collect_sorted(
        maintenance.backfill_missed_bars(feed_df, store), "ts", "cause"
    ) == [
        (at("2024-01-02 09:02"), "missing_minute"),
        (at("2024-01-03 09:01"), "missing_day"),
        (at("2024-01-04 11:00"), "cut_session"),
    ]
    assert maintenance.backfill_missed_bars(feed_df, store).isEmpty()
    watermarks_df = watermarks(store.read())
    assert collect_sorted(watermarks_df, "last_ts", "rows_stored") == [
        (at("2024-01-04 10:00"), 8)
    ]


def test_manifest_matches_source_tables(spark, data_folder):
    rows = upkeep.snapshot_tables(spark, data_folder).collect()
    manifest = {row["table_name"]: row for row in rows}
    assert set(manifest) == set(upkeep.STORED_TABLES)
    for name, entry in manifest.items():
        source = pq.read_table(f"{data_folder}/{name}.parquet")
        assert entry["snapshot_name"] == "data_backup_20260630_180000"
        assert entry["row_count"] == source.num_rows
        assert entry["null_cells"] == sum(
            column.null_count for column in source.columns
        )
        assert entry["size_bytes"] > 0


def test_snapshot_raises_when_source_is_missing(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        upkeep.snapshot_tables(spark, str(tmp_path))


def test_snapshot_is_compressed_and_round_trips(spark, bars, tmp_path):
    snapshot = backup.snapshot_tables({"minute_bars": bars}, str(tmp_path), TAKEN_AT)

    assert_same_rows(backup.read_snapshot_table(spark, snapshot, "minute_bars"), bars)
    largest_file = max(
        Path(snapshot).glob("tables/*/*.parquet"), key=lambda path: path.stat().st_size
    )
    assert pq.read_metadata(largest_file).row_group(0).column(0).compression == "ZSTD"


def test_failed_snapshot_leaves_backup_dir_unchanged(bars, tmp_path):
    backup_dir = str(tmp_path)
    later_ts = at("2024-01-14 18:00")
    backup.snapshot_tables({"minute_bars": bars}, backup_dir, TAKEN_AT)
    paths_before = sorted(tmp_path.rglob("*"))

    with pytest.raises(FileExistsError):
        backup.snapshot_tables({"minute_bars": bars}, backup_dir, TAKEN_AT)
    with pytest.raises(ValueError, match="no tables"):
        backup.snapshot_tables({}, backup_dir, later_ts)
    with pytest.raises(Exception, match="planned failure"):
        backup.snapshot_tables(
            {"good": bars, "bad": inject_task_failure(bars, "seq = 4")},
            backup_dir,
            later_ts,
        )
    assert sorted(tmp_path.rglob("*")) == paths_before


@pytest.mark.parametrize("lost", ["manifest/*.parquet", "tables/*/*.parquet"])
def test_corrupt_snapshot_is_not_restored(bars, warehouse, tmp_path, lost):
    snapshot = backup.snapshot_tables({"minute_bars": bars}, str(tmp_path), TAKEN_AT)
    max(Path(snapshot).glob(lost)).unlink()
    with pytest.raises(backup.SnapshotError):
        backup.run_recovery_drill(snapshot, bars, bars, warehouse.minutes, TAKEN_AT)
    assert warehouse.contents() == {}


def test_recovery_refetches_later_days_and_counts_lost_bars(spark, warehouse, tmp_path):
    snapshot_rows = [make_bar("2024-01-05 09:01"), make_bar("2024-01-04 09:01")]
    new_rows = [
        make_bar("2024-01-08 09:01"),
        make_bar("2024-01-09 09:01"),
        make_bar("2024-01-09 09:01", code="7"),
    ]
    original_df = make_bars_df(spark, snapshot_rows + new_rows * 2)
    feed_df = make_bars_df(
        spark,
        [
            make_bar("2024-01-05 10:00"),
            new_rows[0],
            new_rows[0],
            make_bar("2024-01-11 09:01"),
        ],
    )
    tables = {"minute_bars": make_bars_df(spark, snapshot_rows)}
    snapshot = backup.snapshot_tables(tables, str(tmp_path), TAKEN_AT)
    args = (snapshot, feed_df, original_df, warehouse.minutes, at("2024-01-10 15:00"))

    assert collect_sorted(backup.run_recovery_drill(*args)) == [
        ("0050", 2, 2, 1, at("2024-01-08 09:01")),
        ("7", 0, 0, 1, None),
    ]
    with pytest.raises(FileExistsError):
        backup.run_recovery_drill(*args)


def test_recovery_avoids_redundant_source_scans(
    spark, warehouse, tmp_path, monkeypatch
):
    read_counts = {
        name: spark.sparkContext.accumulator(0) for name in ("copy", "feed", "original")
    }

    def track_reads(name, df):
        counter = read_counts[name]
        count_udf = F.udf(
            lambda seq: counter.add(1) or True, "boolean"
        ).asNondeterministic()
        return df.filter(count_udf("seq"))

    def read_tracked_snapshot(*args, original_fn=backup.read_snapshot_table):
        return track_reads("copy", original_fn(*args))

    original_df = make_bars_df(spark, [make_bar("2024-01-05 09:01")])
    feed_df = track_reads("feed", make_bars_df(spark, [make_bar("2024-01-06 09:01")]))
    snapshot = backup.snapshot_tables(
        {"minute_bars": original_df}, str(tmp_path), TAKEN_AT
    )
    monkeypatch.setattr(backup, "read_snapshot_table", read_tracked_snapshot)

    report_df = backup.run_recovery_drill(
        snapshot,
        feed_df,
        track_reads("original", original_df),
        warehouse.minutes,
        TAKEN_AT,
    )

    assert collect_sorted(report_df) == [("0050", 1, 1, 0, at("2024-01-06 09:01"))]
    assert {name: n.value for name, n in read_counts.items()} == {
        "copy": 1,
        "feed": 1,
        "original": 2,
    }


def test_recovery_report_handles_null_timestamps_and_codes(spark, warehouse, tmp_path):
    rows = [
        make_bar("2024-01-05 09:01", seq=1),
        make_bar(None, code="7"),
        make_bar("2024-01-05 09:01", code=None),
    ]
    original_df = make_bars_df(spark, rows * 2)
    feed_df = make_bars_df(
        spark, [make_bar("2024-01-06 09:01", code=code) for code in ("7", None)]
    )
    snapshot = backup.snapshot_tables(
        {"minute_bars": original_df.dropna(subset="ts")}, str(tmp_path), TAKEN_AT
    )

    assert collect_sorted(
        backup.run_recovery_drill(
            snapshot, feed_df, original_df, warehouse.minutes, TAKEN_AT
        )
    ) == [
        (None, 0, 0, 0, None),
        ("0050", 2, 0, 0, at("2024-01-05 09:01")),
        ("7", 0, 1, 0, at("2024-01-06 09:01")),
    ]


def test_recovery_of_empty_store_returns_empty_report(spark, bars, warehouse, tmp_path):
    original_df = make_bars_df(spark, [])
    snapshot = backup.snapshot_tables(
        {"minute_bars": original_df}, str(tmp_path), TAKEN_AT
    )
    assert backup.run_recovery_drill(
        snapshot, bars, original_df, warehouse.minutes, TAKEN_AT
    ).isEmpty()
