"""Tests for audits and analytics using small, hand-computed cases with non-default parameters."""

import math
from datetime import date, timedelta

import pytest

from candlemill.analytics import (
    indicators,
    intraday,
    market_wide,
    signals,
    similarity,
    timeframes,
)
from candlemill.audits import coverage, faults, feed
from candlemill.operators.rollup import aggregate_daily_bars
from tests.builders import at, make_bar, make_bars_df, collect_sorted


def days(spark, **closes_by_code):
    """Build daily bars per code, starting on 2024-01-01. None skips a day; `index` maps to code 001."""
    rows = [
        make_bar(
            at("2024-01-01 10:00") + timedelta(day),
            close,
            "001" if code == "index" else code,
        )
        for code, closes in closes_by_code.items()
        for day, close in enumerate(closes)
        if close is not None
    ]
    return aggregate_daily_bars(make_bars_df(spark, rows))


def january(day):
    return date(2024, 1, day)


def test_intraday_bars_of_any_width_align_to_midnight(spark):
    rows = [make_bar(f"2024-01-02 00:{minute:02}", minute) for minute in (5, 6, 8, 9)]
    resampled_df = timeframes.intraday_bars(make_bars_df(spark, rows), widths=[6, 9])
    assert collect_sorted(
        resampled_df, "width_minutes", "bar_start", "open", "close", "bar_count"
    ) == [
        (6, at("2024-01-02 00:00"), 5, 5, 1),
        (6, at("2024-01-02 00:06"), 6, 9, 3),
        (9, at("2024-01-02 00:00"), 5, 8, 3),
        (9, at("2024-01-02 00:09"), 9, 9, 1),
    ]


def test_forward_fill_covers_missing_sessions_and_stops_at_last_bar(spark):
    filled_df = timeframes.forward_fill_daily_closes(
        days(spark, a=[1, None, None, 2], b=[5, None, 5, 5, 5])
    )
    assert collect_sorted(
        filled_df.filter("code = 'a'"), "trade_date", "close", "stale_sessions"
    ) == [
        (january(1), 1, 0),
        (january(3), 1, 1),
        (january(4), 2, 0),
    ]


def test_index_asof_join_ignores_future_and_previous_day_levels(spark):
    index_bars = [
        make_bar("2024-01-02 09:05", 1.0, "001"),
        make_bar("2024-01-02 09:05", 5.0, "001"),
    ]
    times = (
        "2024-01-02 09:04:59",
        "2024-01-02 09:05",
        "2024-01-02 23:59",
        "2024-01-03 00:00",
    )
    levels_df = intraday.index_level_asof(
        make_bars_df(spark, index_bars + [make_bar(ts) for ts in times])
    )
    assert [
        ratio for _, ratio in collect_sorted(levels_df, "ts", "relative_price")
    ] == [None, 2, 2, None]


def test_wilder_smoothing_is_seeded_with_simple_average(spark):
    daily_df = days(spark, a=[10, 13, 12, 12], flat=[5, 5, 5])
    smoothed = collect_sorted(indicators.rsi_and_atr(daily_df, length=2))
    assert [row[2:] for row in smoothed] == [
        pytest.approx(x) for x in [(75, 2), (75, 1), (50, 0)]
    ]


def test_max_drawdown_breaks_ties_by_latest_peak_and_earliest_trough(spark):
    daily_df = days(spark, a=[10, 10, 5, -1, 5, 10, 20, 10], b=[4, 1], rising=[1, 2])
    assert collect_sorted(indicators.max_drawdown(daily_df)) == [
        ("a", 0.5, january(2), january(3), january(6)),
        ("b", 0.75, january(1), january(2), None),
        ("rising", 0, None, None, None),
    ]


def test_equal_moving_averages_do_not_trigger_crossover(spark):
    crossovers_df = signals.average_crossovers(
        days(spark, a=[1, 2, 2, 3, 3, 1, 4]), pairs=[(1, 2)]
    )
    assert collect_sorted(crossovers_df, "trade_date", "direction") == [
        (january(6), "down"),
        (january(7), "up"),
    ]


def test_beta_uses_shared_days_and_is_null_for_a_flat_index(spark):
    daily_df = days(
        spark,
        index=[100, None, 110, 99, 99, 99],
        double=[100, 1, 120, 96, 96, 96],
        flat=[7, 7, 7, 7],
    )
    assert [
        row[2:] for row in collect_sorted(market_wide.rolling_beta(daily_df, length=2))
    ] == [
        pytest.approx((2, 1)),
        pytest.approx((2, 1)),
        (None, None),
        (0, None),
    ]


def test_stock_locked_at_price_limit_has_no_correlated_peers(spark):
    daily_df = days(
        spark,
        a=[100, 101, 99, 103],
        b=[200, 202, 198, 206],
        c=[200, 202, 198, 206],
        stuck=[1, 2, 4, 8, 7.9],
    )
    peers_df = similarity.correlated_peers(daily_df, peers=1, min_days=3)
    assert collect_sorted(peers_df, "code", "peer_code") == [
        ("a", "b"),
        ("b", "a"),
        ("c", "a"),
    ]


def test_session_coverage_counts_leading_and_trailing_gaps(spark):
    times = ("02 11:15", "02 11:16:30", "02 13:31", "03 09:00")
    full_session = [
        make_bar(at("2024-01-04 09:01") + timedelta(minutes=n)) for n in range(270)
    ]
    rows = [make_bar(f"2024-01-{ts}") for ts in times] + full_session
    assert [
        row[2:]
        for row in collect_sorted(coverage.session_coverage(make_bars_df(spark, rows)))
    ] == [
        (2, 1, 134, at("2024-01-02 09:01")),
        (0, 1, 270, at("2024-01-03 09:01")),
        (270, 0, 0, None),
    ]


def test_frozen_price_run_ends_at_midnight_but_not_at_dropped_row(spark):
    times = ("02 23:50", "02 23:55", "02 23:59", "03 00:00", "03 00:01")
    rows = [make_bar(f"2024-01-{ts}", open=math.nan) for ts in times] + [
        make_bar("2024-01-02 23:52", 0.0)
    ]
    assert collect_sorted(
        faults.frozen_price_runs(make_bars_df(spark, rows), min_bars=3)
    ) == [("0050", at("2024-01-02 23:50"), at("2024-01-02 23:59"), 3, 10.0, 1)]


def test_late_arrivals_exclude_redeliveries_and_equal_timestamps(spark):
    latest_bar = make_bar("2024-01-03 00:01", seq=1)
    late_bars = [
        make_bar("2024-01-03 00:00:59.5", seq=3),
        make_bar("2024-01-02 23:59:59", seq=4),
    ]
    lateness_df = feed.late_arrivals(
        make_bars_df(
            spark, [latest_bar, {**latest_bar, "seq": 2}, *late_bars, latest_bar]
        )
    )
    assert collect_sorted(lateness_df) == [("0050", 4, 1, 2, 1, 61, 30.5)]
