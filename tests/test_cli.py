"""End-to-end tests for the command-line interface."""

import time
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest

from candlemill.cli import exchange_now, main
from candlemill.queries.registry import QUERIES
from candlemill.sources.warehouse import Warehouse
from tests.builders import (
    make_bar,
    make_bars_df,
    assign_seq,
    stock,
    collect_sorted,
    write_inputs,
)

AS_OF = ("--as-of", "2024-01-10T15:00")


@pytest.fixture
def inputs(spark, tmp_path):
    return write_inputs(
        tmp_path / "inputs",
        minute_bars=assign_seq([make_bar("2024-01-03 09:01", 3.0)] * 2),
        feed_bars=assign_seq(
            [make_bar("2024-01-02 09:01", 2.0), make_bar("2024-01-04 09:01", 4.0)]
        ),
        contract_catalog=assign_seq([stock("0050")]),
    )


@pytest.fixture
def run(spark, capsys):
    def run_command(*arguments):
        main([str(argument) for argument in arguments])
        return capsys.readouterr().out.strip()

    return run_command


def collect_closes(df):
    return [close for (close,) in collect_sorted(df, "close")]


def test_pipeline_from_history_load_to_daily_export_and_restore(
    spark, run, inputs, warehouse, tmp_path
):
    run("load-history", inputs, warehouse.root)
    snapshot = run("backup", warehouse.root, tmp_path / "backups", *AS_OF)
    assert "deferred" in run("download", inputs, warehouse.root, "--quota", 0, *AS_OF)
    assert "missing_day" in run("backfill", inputs, warehouse.root)
    run("compact", warehouse.root)
    run("daily", inputs, warehouse.root, "--export-to", tmp_path / "daily", *AS_OF)

    exported_lines = (tmp_path / "daily" / "0050_day.csv").read_text().splitlines()
    assert [line.split(",")[4:6] for line in exported_lines[1:]] == [
        [f"{n}.0", "1"] for n in (2, 3, 4)
    ]

    restored = Warehouse(spark, str(tmp_path / "restored"))
    run("restore", snapshot, inputs, restored.root, *AS_OF)
    assert collect_closes(restored.minutes.read()) == [3.0, 3.0, 4.0]


def test_minute_files_can_be_exported_converted_and_loaded(
    spark, run, inputs, warehouse, tmp_path
):
    export_dir = tmp_path / "files"
    target_warehouse = Warehouse(spark, str(tmp_path / "other"))
    run("load-history", inputs, warehouse.root)
    run("export-minutes", warehouse.root, export_dir)
    run("convert-files", export_dir, export_dir, target_warehouse.root)
    assert "equal" in run("verify-files", export_dir, tmp_path / "migrated")

    run("load-files", export_dir, inputs, target_warehouse.root, *AS_OF)
    run("build-daily", target_warehouse.root)
    assert collect_sorted(target_warehouse.daily.read(), "close", "volume") == [
        (3.0, 2)
    ]


def test_file_based_daily_run_with_folder_backup_and_restore(
    run, inputs, warehouse, tmp_path
):
    data_dir = tmp_path / "data"
    used_quota_args = ("--used", 524_288_000)
    assert "deferred" in run(
        "download-files", inputs, data_dir, warehouse.root, *used_quota_args, *AS_OF
    )
    run(
        "daily-files",
        inputs,
        data_dir,
        data_dir,
        warehouse.root,
        "--quota",
        "none",
        *AS_OF,
    )
    run(
        "restore-folder",
        run("backup-folder", data_dir, tmp_path / "backups"),
        tmp_path / "restored",
    )
    assert len((tmp_path / "restored" / "0050_day.csv").read_text().splitlines()) == 3


def test_backup_includes_category_map_and_restores_all_tables(
    spark, run, inputs, warehouse, tmp_path
):
    Path(inputs, "categories.json5").write_text("{TSE: {'01': 'Cement'}}")
    run("daily", inputs, warehouse.root, *AS_OF)
    restored = Warehouse(spark, str(tmp_path / "restored"))
    run(
        "restore",
        run("backup", warehouse.root, tmp_path / "backups"),
        inputs,
        restored.root,
        *AS_OF,
    )

    assert collect_sorted(restored.categories.read()) == [("TSE", "01", "Cement")]
    assert restored.contents().keys() == warehouse.contents().keys()
    assert collect_closes(restored.daily.read()) == [2.0, 4.0]


def test_queries_read_newly_downloaded_bars_as_of_given_time(
    spark, run, inputs, warehouse, tmp_path
):
    run("download", inputs, warehouse.root, *AS_OF)
    options = ("--warehouse", warehouse.root, "--as-of", "2024-01-04T15:00")
    run("query", "daily_ohlcv", inputs, *options, "--output", tmp_path / "result")
    assert collect_closes(spark.read.parquet(str(tmp_path / "result"))) == [2.0, 4.0]
    assert "current" in run("query", "run_summary", inputs, *options)


def test_exchange_now_ignores_system_timezone(monkeypatch):
    with monkeypatch.context() as patch:
        patch.setenv("TZ", "UTC")
        time.tzset()
        utc_offset = exchange_now() - datetime.now(timezone.utc).replace(tzinfo=None)
    time.tzset()
    assert abs(utc_offset - timedelta(hours=8)) < timedelta(minutes=1)


def test_streaming_commands_process_landing_folder_backlog(
    spark, run, inputs, warehouse, tmp_path
):
    landing_dir = str(tmp_path / "landing")
    make_bars_df(spark, [make_bar("2024-01-05 09:01", 5.25)]).write.parquet(landing_dir)

    run("follow", landing_dir, inputs, warehouse.root)
    assert collect_closes(warehouse.minutes.read()) == [5.25]
    assert "5.25" in run("live", "quotes", landing_dir, warehouse.root)


def test_command_exits_with_error_when_stage_fails(run, warehouse, tmp_path):
    with pytest.raises(SystemExit, match="failed stages: ingest"):
        run("daily", tmp_path / "no inputs", warehouse.root)


def test_queries_are_listed_and_run_by_name(spark, run, inputs, tmp_path):
    assert len(run("queries").splitlines()) == len(QUERIES)
    run("query", "daily_ohlcv", inputs, "--output", tmp_path / "result")
    assert collect_closes(spark.read.parquet(str(tmp_path / "result"))) == [3.0]
