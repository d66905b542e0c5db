"""Test reads, writes and compaction for stored tables and the minute store."""

from datetime import date
from pathlib import Path

import pytest

from candlemill.operators.fetching import watermarks
from candlemill.sources.minute_store import MinuteStore
from candlemill.sources.table import Table
from tests.builders import (
    at,
    make_bar,
    make_bars_df,
    inject_task_failure,
    make_df,
    collect_sorted,
)

SCHEMA = "code string, size int"


@pytest.fixture(params=[True, False], ids=["row key", "group key"])
def table(spark, tmp_path, request):
    return Table(
        spark, str(tmp_path / "table"), SCHEMA, ["code"], key_is_unique=request.param
    )


def test_new_table_is_empty(table):
    assert table.read().dtypes == [("code", "string"), ("size", "int")]
    assert table.read().isEmpty()


def test_appends_upserts_and_replacements_apply_in_order(spark, table):
    table.append(make_df(spark, [("gone", 0)], SCHEMA))
    table.replace(make_df(spark, [("0050", 1), ("50", 2)], SCHEMA))
    snapshot_df = table.read()
    table.upsert(make_df(spark, [("50", 3), ("7", 4)], SCHEMA))
    table.append(make_df(spark, [("8", 5)], SCHEMA))
    table.upsert(make_df(spark, [("7", None)], SCHEMA))

    expected = [("0050", 1), ("50", 3), ("7", None), ("8", 5)]
    assert collect_sorted(table.read()) == expected
    assert collect_sorted(snapshot_df) == [("0050", 1), ("50", 2)]
    assert [Path(path).name for path in table.unused_paths()] == [
        "batch=00000001-append"
    ]

    table.consolidate()
    assert collect_sorted(table.read()) == expected and len(table.batches()) == 1


@pytest.mark.parametrize("kind", ["append", "upsert"])
def test_merge_recent_preserves_rows_and_skips_old_batches(spark, table, kind):
    table.replace(make_df(spark, [("old", 0)], SCHEMA))
    rows = [(str(size % 3), size) for size in range(5)]
    for row in rows:
        getattr(table, kind)(make_df(spark, [row], SCHEMA))
        table.merge_recent(3)

    assert [(batch.first, batch.number) for batch in table.batches()] == [
        (1, 1),
        (2, 5),
        (6, 6),
        (7, 7),
    ]
    assert collect_sorted(table.read()) == [
        *sorted(rows if kind == "append" else rows[2:]),
        ("old", 0),
    ]
    assert len(table.unused_paths()) == 3


def test_failed_writes_leave_table_unchanged_and_writable(spark, table):
    table.replace(make_df(spark, [("1", 0)], SCHEMA))
    df = make_df(spark, [(str(size), size) for size in range(1, 40)], SCHEMA)
    for write in (table.append, table.upsert, table.replace):
        with pytest.raises(Exception, match="planned failure"):
            write(inject_task_failure(df, "size = 39"))
    assert collect_sorted(table.read()) == [("1", 0)]

    table.append(make_df(spark, [("2", 0)], SCHEMA))
    assert collect_sorted(table.read()) == [("1", 0), ("2", 0)]


def test_batch_without_success_marker_is_ignored(spark, table):
    table.replace(make_df(spark, [("old", 0)], SCHEMA))
    table.replace(make_df(spark, [("new", 0)], SCHEMA))
    Path(table.batches()[0].path, "_SUCCESS").unlink()
    assert collect_sorted(table.read()) == [("old", 0)]


def test_append_aligns_columns_to_table_schema(spark, table):
    table.append(
        make_df(spark, [(1, "dropped", "0050")], "size int, extra string, code string")
    )
    with pytest.raises(ValueError, match="size"):
        table.append(make_df(spark, [("50",)], "code string"))
    assert collect_sorted(table.read()) == [("0050", 1)]


def test_appended_bars_are_sequenced_after_stored_bars_in_time_order(spark, warehouse):
    store = warehouse.minutes
    store.load(make_bars_df(spark, [make_bar("2024-01-09 09:01", 1.0, seq=2**40)]))
    duplicate = make_bar("2024-01-03 09:01", 3.0, seq=8)
    fetched_bars = [
        make_bar("2024-01-04 09:01", 4.0, seq=1),
        duplicate,
        duplicate,
        {**duplicate, "seq": 7, "close": 2.0},
    ]
    store.append_minutes(make_bars_df(spark, fetched_bars))
    store.append_minutes(make_bars_df(spark, [make_bar("2024-01-02 09:01", 5.0)]))

    stored_rows = collect_sorted(store.read(), "seq", "close")
    assert [close for _, close in stored_rows] == [1.0, 2.0, 3.0, 3.0, 4.0, 5.0]
    assert len({seq for seq, _ in stored_rows}) == 6
    assert store.read_around([date(2024, 1, 3), date(2024, 1, 4)]).count() == 4


def test_replace_affects_only_given_symbols_and_backfill_preserves_watermarks(
    spark, warehouse
):
    store = warehouse.minutes
    store.load(
        make_bars_df(
            spark,
            [make_bar("2024-01-09", code=code) for code in ("0050", "0050", "50")],
        )
    )
    store.replace_minutes(
        make_bars_df(spark, [make_bar("2024-01-05"), make_bar("2024-01-04")])
    )
    store.backfill_minutes(
        make_bars_df(spark, [make_bar("2024-01-01"), make_bar("2024-01-01", code="50")])
    )

    assert collect_sorted(
        watermarks(store.read()), "code", "last_ts", "rows_stored"
    ) == [
        ("0050", at("2024-01-05"), 3),
        ("50", at("2024-01-09"), 2),
    ]


def test_store_extends_base_history_without_copying_it(spark, tmp_path):
    history = [
        make_bar("2024-01-09", 1.0, seq=2**40),
        make_bar("2024-01-09", 2.0, "50", seq=7),
    ]
    store = MinuteStore(spark, str(tmp_path), make_bars_df(spark, history))
    store.replace_minutes(make_bars_df(spark, [make_bar("2024-01-02", 3.0, "50")]))
    store.append_minutes(make_bars_df(spark, [make_bar("2024-01-02", 4.0)]))

    assert [close for _, close in collect_sorted(store.read(), "seq", "close")] == [
        1.0,
        3.0,
        4.0,
    ]
    assert spark.read.parquet(str(tmp_path)).count() == 2

    store.load(make_bars_df(spark, [make_bar("2024-01-02", 5.0)]))
    assert collect_sorted(store.read(), "close") == [(5.0,)]
