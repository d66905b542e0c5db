"""Test query plans and force the code paths for large or skewed data on small inputs."""

import random
import re
from itertools import accumulate, pairwise
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from candlemill.analytics import intraday, similarity
from candlemill.audits import faults, feed
from candlemill.filesystem import FileSystem
from candlemill.operators import lookups
from candlemill.operators.components import connected_components
from candlemill.operators.fetching import plan_fetch, select_increment
from candlemill.operators.ordering import (
    split_overlapping_segments,
    with_row_number,
    with_exclusive_prefix_sum,
)
from candlemill.operators.revisions import build_minute_series
from candlemill.operators.rollup import aggregate_daily_bars
from candlemill.plans.daily import compute_daily_bars
from candlemill.queries import daily, downloads, health, screens, series
from candlemill.scratch import discarding_scratch, materialize, scratch_path
from candlemill.sources.inputs import Inputs
from tests.builders import at, make_df, collect_sorted
from tests.compare import assert_same_rows, run_sql


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small test data stays in multiple partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_above_broadcast_threshold_matches_regular_join(
    spark, monkeypatch, how
):
    monkeypatch.setattr(lookups, "HOT_KEYS", 3)
    codes = ["hot"] * 50 + ["unknown"] * 20 + [None] * 10 + list("aabcde")
    df = make_df(spark, list(zip(codes, range(100))), "code string, seq int")
    lookup_df = make_df(
        spark, [("hot", 1), ("a", 2), ("b", 3), ("z", 4)], "code string, size int"
    )
    joined_df = lookups.lookup_join(df, lookup_df, ["code"], how, broadcast_bytes=0)
    assert_same_rows(joined_df, df.join(lookup_df, "code", how))


def test_lookup_join_keeps_hot_key_spread_across_partitions(
    spark, monkeypatch, many_partitions
):
    monkeypatch.setattr(lookups, "HOT_KEYS", 1)
    id_col = F.col("id")
    skewed_df = spark.range(9000, numPartitions=8).select(
        F.when(id_col % 3 > 0, id_col).otherwise(0)
    )
    joined_df = lookups.lookup_join(
        skewed_df.toDF("id"), spark.range(9000), ["id"], broadcast_bytes=0
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 9000 and max(partition_sizes) < 1000


def test_prefix_sums_and_row_numbers_span_range_partitions(spark, many_partitions):
    rng = random.Random(3)
    weights = {"hot": [rng.randint(0, 9) for _ in range(500)], "rare": [4, 5]}
    expected = [
        (code, step, weight, prefix_sum)
        for code, values in weights.items()
        for step, (weight, prefix_sum) in enumerate(
            zip(values, accumulate(values, initial=0))
        )
    ]
    shuffled_rows = rng.sample([row[:3] for row in expected], len(expected))
    df = make_df(spark, shuffled_rows, "code string, step int, weight int")

    totals_df = with_exclusive_prefix_sum(
        df, "before", F.col("weight"), ["step"], ["code"]
    )
    numbered_df = with_row_number(df, "position", ["code", "step"])

    assert collect_sorted(totals_df) == expected
    assert [row[-1] for row in collect_sorted(numbered_df)] == list(range(1, 503))


def test_segments_are_bounded_and_cover_each_row_once_excluding_overlap(
    spark, awkward_folder
):
    series_df = build_minute_series(Inputs(spark, awkward_folder).minute_bars).select(
        "code", "ts"
    )
    segments_df = split_overlapping_segments(
        series_df, before=5, after=5, segment_rows=50
    )
    assert (
        segments_df.groupBy("code", "segment").count().agg(F.max("count")).first()[0]
        < 100
    )
    assert_same_rows(
        segments_df.filter(~F.col("is_context")).select("code", "ts"), series_df
    )


def test_minute_moving_averages_are_independent_of_segment_size(spark, sample_folder):
    bars_df = Inputs(spark, sample_folder).minute_bars
    averages_df = intraday.minute_moving_averages(bars_df, segment_rows=700)
    assert_same_rows(
        averages_df, run_sql(series.MINUTE_MOVING_AVERAGES_SQL, sample_folder)
    )


def test_price_spikes_are_independent_of_segment_size(spark, data_folder):
    spikes_df = faults.price_spikes(
        Inputs(spark, data_folder).minute_bars, segment_rows=7
    )
    assert_same_rows(spikes_df, run_sql(health.PRICE_SPIKES_SQL, data_folder))


def test_late_arrivals_are_independent_of_block_size(spark, awkward_folder):
    lateness_df = feed.late_arrivals(Inputs(spark, awkward_folder).feed, block_size=100)
    assert_same_rows(lateness_df, run_sql(health.LATE_ARRIVALS_SQL, awkward_folder))


def test_peers_and_groups_are_independent_of_block_size(spark, data_folder):
    daily_df = aggregate_daily_bars(Inputs(spark, data_folder).minute_bars)
    block_symbols = daily_df.select("code").distinct().count() // 5
    peers_df = similarity.correlated_peers(daily_df, block_symbols=block_symbols)
    groups_df = similarity.comovement_groups(daily_df, block_symbols=block_symbols)
    assert_same_rows(peers_df, run_sql(screens.CORRELATED_PEERS_SQL, data_folder))
    assert_same_rows(groups_df, run_sql(screens.COMOVEMENT_GROUPS_SQL, data_folder))


def test_block_pairs_with_insufficient_date_overlap_are_pruned(spark):
    symbol_dates = [
        (f"{year}{n}", list(range(365 * year, 365 * year + 420)))
        for year in range(6)
        for n in "ab"
    ]
    series_df = make_df(spark, symbol_dates, "code string, dates array<int>")
    assignments_df, pair_count = similarity.assign_block_pairs(
        series_df, block_symbols=2, min_days=40
    )
    expected_pairs = [
        (low, high) for low in range(6) for high in (low, low + 1) if high < 6
    ]
    assert (
        collect_sorted(assignments_df.select("low", "high").distinct())
        == expected_pairs
        and pair_count == 11
    )
    assert (
        similarity.assign_block_pairs(series_df, block_symbols=2, min_days=56)[1] == 6
    )


def test_subsecond_bars_are_partially_aggregated_before_shuffle(
    spark, sample_folder, capsys
):
    plan = get_query_plan(
        aggregate_daily_bars(Inputs(spark, sample_folder).minute_bars), capsys
    )
    assert re.search(
        r"hashpartitioning\(code#\d+, trade_date#\d+, \d+\).*\n.*partial_", plan
    )


def test_timestamp_and_code_filters_are_pushed_down_to_feed_scan(
    spark, sample_folder, capsys
):
    watermark_rows = [(str(code), at("2026-06-25 13:30")) for code in range(300)]
    watermarks_df = make_df(
        spark, [*watermark_rows, ("new", None)], "code string, last_ts timestamp_ntz"
    )
    fetch_plan = plan_fetch(
        watermarks_df.select("code"), watermarks_df, at("2026-06-30 15:00")
    )
    select_increment(Inputs(spark, sample_folder).feed, fetch_plan).explain("formatted")
    pushed_filter = "Or(GreaterThanOrEqual(ts,2026-06-26T00:00),EqualTo(code,new))"
    assert pushed_filter in capsys.readouterr().out


def test_connected_components_handles_long_chains(spark):
    rng = random.Random(5)
    chains = [rng.sample(range(0, 40), 40), list(range(100, 112))]
    edges = [edge for chain in chains for edge in pairwise(chain)] + [
        (7, 7),
        (200, 200),
    ]
    components_df = connected_components(make_df(spark, edges, "a int, b int"))
    expected = [(node, min(chain)) for chain in chains for node in sorted(chain)[1:]]
    assert collect_sorted(components_df) == expected


def test_daily_build_hash_aggregates_minute_bars_before_shuffle(
    spark, sample_folder, capsys
):
    plan = get_query_plan(
        compute_daily_bars(Inputs(spark, sample_folder).minute_bars), capsys
    )
    first_stage = plan[plan.rindex("Exchange") :]
    assert plan.count("Exchange") == 3 and "Python" not in plan
    assert "HashAggregate" in first_stage and "Sort" not in first_stage


def test_watermarks_scan_is_pruned_to_three_columns(spark, sample_folder, capsys):
    plan = get_query_plan(downloads.watermarks(spark, sample_folder), capsys)
    assert "ReadSchema: struct<seq:bigint,code:string,ts:timestamp_ntz>" in plan


@pytest.mark.parametrize("query", [daily.first_rejects, screens.top_movers])
def test_top_n_queries_apply_partial_limit_before_shuffle(
    spark, sample_folder, capsys, query
):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_query_plan(query(spark, sample_folder), capsys),
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=context, conf={}), "rows")


def test_discarding_scratch_removes_only_files_written_in_context(spark):
    existing_df = materialize(spark.range(3))
    with discarding_scratch(spark):
        scratch_file = materialize(spark.range(3)).inputFiles()[0]
    assert not FileSystem(spark, scratch_file).exists(scratch_file)
    assert existing_df.count() == 3
