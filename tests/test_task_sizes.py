"""Task count, not task size, grows with the input. Uses a tiny task size and synthetic bars."""

import math
import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from candlemill.audits import faults
from candlemill.operators import ordering, partitioning, revisions, rollup
from candlemill.operators.revisions import deduplicate_keep_last
from candlemill.plans import backup, maintenance
from candlemill.queries import health, series, upkeep
from candlemill.schemas import COMPACTED_BARS
from tests.builders import (
    at,
    make_bar,
    make_bars_df,
    make_df,
    assign_seq,
    collect_sorted,
    write_inputs,
)
from tests.compare import assert_same_rows, run_sql

TASK_ROWS = 100


@pytest.fixture(autouse=True)
def tiny_tasks(monkeypatch):
    monkeypatch.setattr(partitioning, "TASK_ROWS", TASK_ROWS)


def make_bar_history():
    """Build ten days of five bars for 40 codes. Each day's last bar corrects its first."""
    start_ts = at("2024-01-01 09:01")
    return [
        make_bar(
            start_ts + timedelta(days=day, minutes=minute), 10.0 + day + step, str(code)
        )
        for day in range(10)
        for code in range(1000, 1040)
        for step, minute in enumerate((0, 1, 7, 70, 0))
    ]


def flood():
    """Build a hot key: one (code, ts) from `make_bar_history`, repeated to fill ten tasks."""
    return [
        make_bar("2024-01-03 09:02", 20.0 + i % 7, "1005")
        for i in range(10 * TASK_ROWS)
    ]


@pytest.fixture(params=[list, flood], ids=["even", "flooded"])
def folder(request, spark, tmp_path):
    return write_inputs(
        tmp_path, minute_bars=assign_seq(make_bar_history() + request.param())
    )


def max_partition_share(df, partition_fn=F.spark_partition_id):
    sizes = [size for _, size in df.groupBy(partition_fn()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def large_folder(spark, tmp_path, monkeypatch):
    """Write 60 files with enough bars for the task count to exceed the shuffle bypass threshold."""
    monkeypatch.setattr(partitioning, "TASK_ROWS", 9)
    make_bars_df(spark, make_bar_history()).repartition(60).write.parquet(
        f"{tmp_path}/minute_bars.parquet"
    )
    return str(tmp_path)


@pytest.fixture
def same_bars(tmp_path_factory):
    """Write the same bars as `large_folder` in the layout the SQL queries expect."""
    return write_inputs(
        tmp_path_factory.mktemp("plain"), minute_bars=assign_seq(make_bar_history())
    )


def track_partition_skew(monkeypatch, module, func_name):
    """Spy on a function and return a list recording each call's largest input partition share."""
    original_fn = getattr(module, func_name)
    shares = []

    def wrapper(df, *args, **kwargs):
        shares.append(max_partition_share(df))
        return original_fn(df, *args, **kwargs)

    monkeypatch.setattr(module, func_name, wrapper)
    return shares


def test_only_skewed_days_use_map_side_aggregation(spark, capsys):
    def get_physical_plan(rows):
        counts_df = partitioning.reduce_within_days(
            make_bars_df(spark, rows),
            lambda df: df.groupBy("code", "trade_date", "ts").count(),
        )
        assert counts_df.agg(F.count("*"), F.sum("count")).first() == (1601, len(rows))
        counts_df.explain()
        return capsys.readouterr().out

    map_side_agg_pattern = re.compile(r"Exchange.*\n.*partial_count")
    assert not map_side_agg_pattern.search(
        get_physical_plan([*make_bar_history(), make_bar(None)])
    )
    assert map_side_agg_pattern.search(
        get_physical_plan([*make_bar_history(), make_bar(None), *flood()])
    )


def test_intraday_bars_are_rolled_up_in_small_tasks(spark, folder):
    intraday_df = series.intraday_bars(spark, folder)
    assert max_partition_share(intraday_df) < 0.1
    assert_same_rows(intraday_df, run_sql(series.INTRADAY_BARS_SQL, folder))


def test_intraday_rollup_reads_large_input_in_small_splits(
    spark, large_folder, same_bars, monkeypatch
):
    shares = track_partition_skew(monkeypatch, rollup, "reduce_within_days")
    original_conf = spark.conf.getAll

    intraday_df = series.intraday_bars(spark, large_folder)

    assert len(shares) == 1 and max(shares) < 0.06
    assert not any(large_folder in path for path in intraday_df.inputFiles())
    assert spark.conf.getAll == original_conf
    assert_same_rows(intraday_df, run_sql(series.INTRADAY_BARS_SQL, same_bars))


def test_deduplication_runs_in_small_tasks(spark):
    deduped_df = deduplicate_keep_last(
        make_bars_df(spark, make_bar_history() + flood())
    )
    closes = {
        (row["code"], row["ts"]): row["close"] for row in make_bar_history() + flood()
    }
    assert max_partition_share(deduped_df) < 0.1
    assert collect_sorted(deduped_df, "code", "ts", "close") == sorted(
        (*key, x) for key, x in closes.items()
    )


def test_compaction_runs_in_small_tasks(spark, folder):
    compacted_df = upkeep.compact_minute_store(spark, folder)
    assert max_partition_share(compacted_df, F.input_file_name) < 0.1
    assert_same_rows(compacted_df, run_sql(upkeep.COMPACT_MINUTE_STORE_SQL, folder))


def test_compaction_shuffles_and_sorts_once_and_keeps_the_last_flag(
    spark, warehouse, monkeypatch, capsys
):
    store, written_dfs = warehouse.minutes, []
    flag = F.when(F.col("seq") % 3 > 0, F.col("seq") % 3 == 1)
    store.load(make_bars_df(spark, make_bar_history()).withColumn("has_zero", flag))
    monkeypatch.setattr(store._with_counts, "replace", written_dfs.append)

    maintenance.compact_minutes(warehouse)

    (compacted_df,) = written_dfs
    compacted_df.explain()
    plan_nodes = re.findall("Exchange|Sort|Aggregate|Join", capsys.readouterr().out)
    assert plan_nodes == ["Sort", "Exchange"]
    assert compacted_df.filter(flag.eqNullSafe(F.col("has_zero"))).count() == 1600


@pytest.mark.parametrize(
    "repeats", [1, 2, TASK_ROWS + 1], ids=["once", "twice", "crowded"]
)
def test_compaction_handles_edge_cases_regardless_of_skew(spark, repeats):
    rows = assign_seq(
        [
            make_bar("2024-01-02 09:01", open=None, close=0.0),
            make_bar("2024-01-02 09:01", open=None, close=1.0),
            make_bar("2024-01-02 09:01", open=math.nan, close=-0.0),
            make_bar("2024-01-02 09:01", code=None),
            make_bar("2024-01-02 09:01", None, code=None, volume=None),
            make_bar("2024-01-02 09:01:00.000001", code=""),
            make_bar(None),
        ]
    )
    expected = [
        {**rows[seq - 1], "copies": copies * repeats, "versions": versions}
        for seq, copies, versions in [(3, 3, 2), (5, 2, 2), (6, 1, 1)]
    ]
    compacted_df = revisions.compact_bars(make_bars_df(spark, rows * repeats))
    assert_same_rows(compacted_df, make_df(spark, expected, COMPACTED_BARS))


def test_minute_averages_run_in_small_tasks(spark, folder):
    averages_df = series.minute_moving_averages(spark, folder)
    assert max_partition_share(averages_df) < 0.1
    assert_same_rows(averages_df, run_sql(series.MINUTE_MOVING_AVERAGES_SQL, folder))


def test_minute_averages_read_large_input_in_small_splits(
    spark, large_folder, same_bars, monkeypatch
):
    bar_shares = track_partition_skew(monkeypatch, revisions, "reduce_within_days")
    close_shares = track_partition_skew(monkeypatch, ordering, "lookup_join")

    averages_df = series.minute_moving_averages(spark, large_folder)

    assert max(bar_shares) < 0.06 and max(close_shares) < 0.06
    assert_same_rows(averages_df, run_sql(series.MINUTE_MOVING_AVERAGES_SQL, same_bars))


def test_recovery_restores_and_compares_in_small_tasks(spark, tmp_path, warehouse):
    original_df = make_bars_df(
        spark, [*make_bar_history(), *flood(), make_bar(None, code="1000")]
    )
    tables = {"minute_bars": original_df.filter(F.day("ts") <= 8)}
    snapshot = backup.snapshot_tables(tables, str(tmp_path), at("2024-01-08 18:00"))
    feed_df = make_bars_df(
        spark,
        [make_bar(f"2024-01-09 09:0{minute}", code="1000") for minute in (1, 1, 3)],
    )
    store = warehouse.minutes

    report_df = backup.run_recovery_drill(
        snapshot, feed_df, original_df, store, at("2024-01-10 15:00")
    )

    assert collect_sorted(report_df, "rows_refetched", "bars_lost") == [(0, 8)] * 39 + [
        (3, 7)
    ]
    assert max_partition_share(store.read(), F.input_file_name) < 0.1
    assert max_partition_share(backup._lost_times(original_df, feed_df)) < 0.1


@pytest.mark.parametrize("flooded", ["original", "saved"])
def test_recovery_handles_skew_in_original_or_snapshot(
    spark, tmp_path, warehouse, monkeypatch, flooded
):
    input_dfs = dict.fromkeys(
        ("original", "saved"), make_bars_df(spark, [make_bar("2024-01-02 09:01")])
    )
    input_dfs[flooded], partition_results = make_bars_df(spark, flood()), []
    tables = {"minute_bars": input_dfs["saved"]}
    snapshot = backup.snapshot_tables(tables, str(tmp_path), at("2024-01-08 18:00"))

    def record_partitioning(*args, original_fn=partitioning.deal_days):
        partition_results.append(original_fn(*args))
        return partition_results[-1]

    monkeypatch.setattr(partitioning, "deal_days", record_partitioning)
    feed_df = make_bars_df(spark, [])
    backup.run_recovery_drill(
        snapshot, feed_df, input_dfs["original"], warehouse.minutes, at("2024-01-09")
    )

    (days,) = partition_results
    assert (days.whole.count(), days.crowded.count(), days.row_count) == (1, 1000, 1001)


def test_recovery_reads_bars_in_small_splits(spark, tmp_path, warehouse, monkeypatch):
    tables = {
        "minute_bars": make_bars_df(spark, make_bar_history() * 6).repartition(60)
    }
    snapshot = backup.snapshot_tables(tables, str(tmp_path), at("2024-01-10 18:00"))
    original_df = backup.read_snapshot_table(spark, snapshot, "minute_bars")
    store, shares = warehouse.minutes, []

    def with_skew_tracking(func):
        def wrapper(bars_df, *args):
            shares.append(max_partition_share(bars_df))
            return func(bars_df, *args)

        return wrapper

    monkeypatch.setattr(store, "load", with_skew_tracking(store.load))
    monkeypatch.setattr(backup, "_lost_times", with_skew_tracking(backup._lost_times))
    feed_df = make_bars_df(spark, [])

    report_df = backup.run_recovery_drill(
        snapshot, feed_df, original_df, store, at("2024-01-11 15:00")
    )

    assert collect_sorted(report_df, "rows_restored", "bars_lost") == [(300, 0)] * 40
    assert len(shares) == 2 and max(shares) < 0.06
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_duplicate_detection_runs_in_small_tasks(spark, folder):
    impact_df = health.repeated_bar_impact(spark, folder)
    assert max_partition_share(impact_df) < 0.1
    assert_same_rows(impact_df, run_sql(health.REPEATED_BAR_IMPACT_SQL, folder))


def test_duplicate_detection_reads_large_input_in_small_splits(
    spark, large_folder, same_bars, monkeypatch
):
    shares = track_partition_skew(monkeypatch, faults, "reduce_within_days")

    impact_df = health.repeated_bar_impact(spark, large_folder)

    assert len(shares) == 1 and max(shares) < 0.06
    assert_same_rows(impact_df, run_sql(health.REPEATED_BAR_IMPACT_SQL, same_bars))
