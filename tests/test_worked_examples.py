"""Boundary-case query tests on small inputs with hand-calculated expected results."""

import math
from datetime import date, timedelta

import pytest

from candlemill.queries.registry import QUERIES
from tests.builders import (
    at,
    make_bar,
    file_lines,
    assign_seq,
    stock,
    collect_sorted,
    write_inputs,
)

MONDAY = at("2024-01-01 09:01")


def day(number):
    return MONDAY.date() + timedelta(number - 1)


def daily(closes, code="0050", start=MONDAY, **fields):
    """Build one bar per day, skipping days whose close is None or zero."""
    days = enumerate(closes)
    return [
        make_bar(start + timedelta(n), float(close), code, **fields)
        for n, close in days
        if close
    ]


def make_minute_bars(closes, code="0050"):
    return [
        make_bar(MONDAY + timedelta(minutes=n), float(close), code)
        for n, close in enumerate(closes)
    ]


def approx_rows(*rows):
    """Wrap the floats in each row in `pytest.approx` to tolerate rounding error."""
    return [
        tuple(pytest.approx(x, abs=1e-9) if isinstance(x, float) else x for x in row)
        for row in rows
    ]


@pytest.fixture
def query(spark, tmp_path):
    def run_query(name, bars=(), columns=(), **tables):
        folder = write_inputs(tmp_path, minute_bars=assign_seq(bars), **tables)
        return collect_sorted(QUERIES[name](spark, folder), *columns)

    return run_query


def test_macd_starts_at_zero(query):
    # On day two, the newer value has EMA weight (N + 1) / 2N: 13/24, 27/52 and 5/9.
    macd_line = 312 * (13 / 24 - 27 / 52)
    assert macd_line == pytest.approx(7)
    assert query("macd", daily([10, None, 322])) == approx_rows(
        ("0050", day(1), 10.0, 0.0, 0.0, 0.0),
        ("0050", day(3), 322.0, 7.0, 35 / 9, 28 / 9),
    )


def test_bollinger_bands_begin_on_day_twenty(query):
    bars = daily([9, 11] * 10, "1") + daily([0.1] * 20, "2") + daily([5] * 19, "3")
    assert query("bollinger_bands", bars) == approx_rows(
        ("1", day(20), 11.0, 10.0, 12.0, 8.0), ("2", day(20), 0.1, 0.1, 0.1, 0.1)
    )


def test_yearly_high_uses_strict_comparison_and_364_day_lookback(query):
    assert query("yearly_highs_lows", daily([20, *[None] * 363, 10, 15, 15])) == [
        ("0050", day(1), 20, 20, 0, None, None, False, False),
        ("0050", day(365), 10, 10, 1, 20, 20, False, True),
        ("0050", day(366), 15, 15, 1, 10, 10, True, False),
        ("0050", day(367), 15, 15, 2, 15, 10, False, False),
    ]


def test_weeks_end_on_sunday_and_cross_months(query):
    bars = [
        make_bar("2024-01-28", 1.0),
        make_bar("2024-01-29", 3.0),
        make_bar("2024-02-01", 2.0, volume=None),
    ]
    assert query("weekly_monthly_bars", bars) == [
        ("0050", "month", day(1), 1, 3, 1, 3, 2, 2, None),
        ("0050", "month", day(32), 2, 2, 2, 2, 0, 1, None),
        ("0050", "week", day(22), 1, 1, 1, 1, 1, 1, None),
        ("0050", "week", day(29), 3, 3, 2, 2, 1, 2, None),
    ]


def test_vwap_applies_corrections_and_resets_at_midnight(query):
    timestamps = [
        "2024-01-01 09:01",
        "2024-01-01 09:01",
        "2024-01-01 09:01",
        "2024-01-01 23:59",
        "2024-01-02",
    ]
    trades = [(9, 9.0), (1, 10.0), (5, None), (3, 42.0), (2, 8.0)]
    bars = [
        make_bar(ts, volume=volume, amount=amount)
        for ts, (volume, amount) in zip(timestamps, trades)
    ]
    assert query("running_vwap", bars) == [
        ("0050", MONDAY, 1, 10, 0.25),
        ("0050", at(timestamps[3]), 4, 13, 1),
        ("0050", at(timestamps[4]), 2, 4, 1),
    ]


def test_realized_volatility_uses_last_positive_close_per_bin(query):
    closes = {
        "09:00": 7,
        "09:04:59": 1,
        "09:05": math.exp(0.3),
        "09:09": -5,
        "13:00": math.exp(-0.1),
    }
    bars = [
        make_bar(f"2024-01-01 {time}", float(close)) for time, close in closes.items()
    ]
    result = query("realized_volatility", [*bars, make_bar("2024-01-02 09:01")])
    assert result == approx_rows(("0050", day(1), 2, 0.5, 0.4))


def test_volume_slots_ignore_seconds_and_average_daily_shares(query):
    volumes = {
        "01 09:00:59": 50,
        "01 09:30:59": 1,
        "01 09:31": 3,
        "02 13:30": 10,
        "02 13:31": 50,
    }
    bars = [
        make_bar(f"2024-01-{time}", volume=volume) for time, volume in volumes.items()
    ]
    assert query("intraday_volume_profile", bars) == approx_rows(
        ("0050", 1, 1, 0.125, 0.125),
        ("0050", 2, 3, 0.375, 0.5),
        *(("0050", slot, 0, 0.0, 0.5) for slot in range(3, 9)),
        ("0050", 9, 10, 0.5, 1.0),
    )


def test_minute_averages_span_days_and_round_half_to_even(query):
    bars = [
        *make_minute_bars([1, 2, 1, 1]),
        make_bar("2024-01-05", 9.0),
        make_bar("2024-01-05", 1.025),
    ]
    averages = [
        row[1:] for row in query("minute_moving_averages", bars, ("ts", "sma5", "ema5"))
    ]
    assert averages == [(None, 1), (None, 1.6), (None, 1.32), (None, 1.18), (1.2, 1.12)]


def test_crossover_outcomes_interpolate_median(query):
    rising_closes = [10] * 19 + [9, 20]
    bars = (
        daily([*rising_closes, 30], "1")
        + daily([*rising_closes, 20], "2")
        + daily(rising_closes, "3")
    )
    assert query("crossover_outcomes", bars) == [("up", 1, 2, 0.25, 0.25, 0.5)]


def test_trend_requires_sixty_days_and_strict_ordering(query):
    closes = {
        "1": range(1, 63),
        "2": range(60, 0, -1),
        "3": [5] * 61,
        "4": [5] * 59,
        "9": [5],
    }
    bars = [row for code, series in closes.items() for row in daily(series, code)]
    catalog = assign_seq([stock(code) for code in "123445"])
    result = query(
        "trend_screen", bars, ("code", "trend", "streak_days"), contract_catalog=catalog
    )
    assert result == [
        ("1", "rising", 3),
        ("2", "falling", 1),
        ("3", "mixed", 2),
        ("4", "unknown", 59),
    ]


def test_best_average_pair_requires_ten_days_and_breaks_ties_by_shortest_window(query):
    def make_rising_bars(code, days_before_june, num_days):
        start = at("2026-06-01 09:01") - timedelta(days_before_june)
        return daily([1.25**n for n in range(num_days)], code, start)

    bars = (
        make_rising_bars("1", 70, 71)
        + make_rising_bars("2", 70, 70)
        + make_rising_bars("3", 69, 80)
    )
    assert query("best_average_pair", bars) == approx_rows(
        ("1", 5, 10, 0.25, 0.25), ("2", 5, 10, 0.25, None)
    )


def test_market_breadth_excludes_first_day_moves_and_index(query):
    bars = daily([1, 2, 2], "1") + daily([5, None, 4], "2") + daily([None, 3, 2], "3")
    assert query("market_breadth", bars + daily([1, 2, 3], "001")) == [
        (day(1), 2, 0, 0, 0, 0, 0),
        (day(2), 2, 1, 0, 0, 0, 1),
        (day(3), 3, 0, 2, 1, 0, -1),
    ]


def test_top_movers_break_ties_by_code_string_and_require_change_or_volume(query):
    closes = {"9": [1, 1.1], "10": [3, 3.3], "7": [2, 2], "8": [2, 1]}
    bars = [
        row
        for code, series in closes.items()
        for row in daily(series, code, volume=None)
    ]
    bars += daily([None, 5], "6") + daily([1, 9], "001")
    assert query("top_movers", bars, ("board", "place", "code")) == [
        ("gainers", 1, "10"),
        ("gainers", 2, "9"),
        ("losers", 1, "8"),
        ("most_traded", 1, "6"),
    ]


def test_turnover_distinguishes_null_category_from_subtotals(query):
    catalog = assign_seq([stock("1", "OTC"), stock("1"), stock("2", "OTC", None)])
    bars = (
        daily([30], "1")
        + daily([10], "2")
        + daily([9], "2", amount=None)
        + daily([9], "unlisted")
    )
    tables = {
        "contract_catalog": catalog,
        "categories": [("OTC", "01", "Cement"), ("TSE", "01", "No")],
    }
    assert [row[1:] for row in query("category_turnover", bars, **tables)] == [
        ("category", "OTC", None, None, 1, 2, 10, 0.25),
        ("category", "OTC", "01", "Cement", 1, 1, 30, 0.75),
        ("exchange", "OTC", None, None, 2, 3, 40, 1),
        ("market", None, None, None, 2, 3, 40, 1),
    ]


def test_category_indices_compound_clipped_returns(query):
    catalog = assign_seq([stock("1"), stock("2"), stock("3", category=None)])
    bars = daily([10, 20, 19], "1") + daily([10, 10], "2") + daily([1, 2], "3")
    assert query("category_indices", bars, contract_catalog=catalog) == approx_rows(
        ("TSE", "01", day(2), 2, 0.05, 105.0), ("TSE", "01", day(3), 1, -0.05, 99.75)
    )


def test_comovement_requires_forty_overlapping_returns_and_nonzero_variance(query):
    prices = [100, 101] * 21
    closes = {
        "9": prices[:41],
        "10": prices,
        "2": prices[:40],
        "3": prices[1:],
        "4": [5] * 42,
        "001": prices,
    }
    bars = [row for code, series in closes.items() for row in daily(series, code)]
    singletons = [(code, code, 1, 0) for code in "234"]
    assert query("comovement_groups", bars) == [
        ("10", "10", 2, 1),
        *singletons,
        ("9", "10", 2, 1),
    ]


def test_symbol_is_stale_when_two_or_more_sessions_behind(query):
    catalog = assign_seq([stock(code) for code in ("1", "2", "3", "4B")])
    bars = daily([1, 1], "1") + daily([1], "2") + [make_bar(None, code="3")]
    bars += daily([1, None, None, 1], "4B") + daily([1], "5")
    assert query("universe_coverage", bars, contract_catalog=catalog) == [
        ("1", "fresh", day(1), day(2), 2, 1),
        ("2", "stale", day(1), day(1), 1, 2),
        ("3", "never_loaded", None, None, 0, None),
        ("4B", "excluded", day(1), day(4), 2, 0),
        ("5", "unlisted", day(1), day(1), 1, 2),
    ]


def test_non_trading_day_does_not_split_a_gap(query):
    bars = daily([1, 1, 1, None, 1, 1, 1], "1") + daily(
        [None, 1, None, None, None, 1], "2"
    )
    assert query("missing_day_ranges", bars) == [("2", day(3), day(5), 2)]


def test_incomplete_days_flag_missing_prices_but_not_missing_volume(query):
    bars = [
        make_bar("2024-01-01", volume=0),
        make_bar("2024-01-02", open=None, close=math.nan),
    ]
    bars += [
        make_bar("2024-01-02", volume=-1),
        make_bar("2024-01-03", volume=None),
        make_bar(None),
    ]
    assert query("incomplete_days", bars) == [
        ("0050", day(1), 1, 0, "no_valid_bars", "open,high,low,close"),
        ("0050", day(2), 2, 1, "missing_price", "open,close"),
    ]


def test_cleaning_funnel_checks_zeros_before_inconsistencies(query):
    bars = [make_bar(MONDAY, code="9", high=0.0), make_bar(MONDAY, code="10", high=1.0)]
    bars += [
        make_bar(MONDAY, volume=None),
        make_bar(MONDAY, amount=None),
        make_bar("2024-01-02"),
        make_bar(None),
    ]
    assert query("cleaning_funnel", bars) == [
        (day(1), 4, 1, 1, 2, 1, 3, 1, "10"),
        (day(2), 1, 0, 0, 1, 0, 1, 0, None),
    ]


def test_duplicates_conflict_on_prices_and_volume_but_not_amount(query):
    bars = [make_bar(MONDAY, open=None, amount=amount) for amount in (1.0, 2.0, 3.0)]
    bars += [make_bar("2024-01-01 09:02", volume=volume) for volume in (5, None, 0)]
    assert query("repeated_bar_impact", [*bars, make_bar("2024-01-02")]) == [
        ("0050", day(1), 2, 1, 3, 8, 1)
    ]


def test_spike_requires_four_neighbours_and_deviation_over_twenty_percent(query):
    bars = make_minute_bars([10, 10, 12, 10, 10], "1") + make_minute_bars(
        [10, 10, 50, 10], "2"
    )
    bars += make_minute_bars([9.9, 9.9, 15, 10.1, 10.1], "3")
    assert query("price_spikes", bars) == approx_rows(
        ("3", at("2024-01-01 09:03"), 15.0, 10.0, 0.5)
    )


def test_overnight_jumps_exclude_moves_exactly_at_the_limit(query):
    assert query("overnight_jumps", daily([10, 11, None, 22, 11, 5.5])) == [
        ("0050", day(4), day(2), 11, 22, 1.0, False),
        ("0050", day(5), day(4), 22, 11, -0.5, True),
        ("0050", day(6), day(5), 11, 5.5, -0.5, None),
    ]


def test_reconciliation_compares_latest_records_and_treats_nan_as_null(query):
    stored_rows = [
        make_bar(MONDAY, 1.0),
        make_bar(MONDAY, open=math.nan),
        make_bar("2024-01-02 09:01"),
        make_bar("2024-01-02 09:02"),
    ]
    feed_rows = [make_bar(MONDAY, open=None), make_bar("2024-01-02 09:02", volume=None)]
    feed_rows += [make_bar("2024-01-02 09:03", volume=7), make_bar("2024-01-03")]
    assert query(
        "reconcile_feed_with_store", stored_rows, feed_bars=assign_seq(feed_rows)
    ) == [
        ("0050", day(1), 0, 0, 1, 0, 0, True),
        ("0050", day(2), 1, 1, 0, 1, 5, False),
    ]


def test_price_with_two_percent_of_volume_is_reported(query):
    trades = [(1.0, 966), (2.0, 10), (2.0, 10), (3.0, 14), (4.0, None)]
    bars = [make_bar(MONDAY, price, volume=volume) for price, volume in trades]
    assert query("approx_busiest_prices", bars) == [
        ("0050", 1, 966, 1000),
        ("0050", 2, 20, 1000),
    ]


def test_backtest_clips_returns_and_deducts_turnover_costs(query):
    bars = daily([10] * 19 + [20, 30, 30], "1") + daily([10] * 20 + [20, None, 40], "2")
    assert query("portfolio_backtest", bars)[18:] == approx_rows(
        (day(19), 0, 0.0, 0.0, 0.0, 1.0),
        (day(20), 1, 0.0, 1.0, -0.001, 0.999),
        (day(21), 2, 0.1, 1.0, 0.099, 0.999 * 1.099),
        (day(22), 1, 0.0, 1.0, -0.001, 0.999**2 * 1.099),
        (day(23), 1, 0.0, 2.0, -0.002, 0.999**2 * 1.099 * 0.998),
    )


def replies():
    """Build one run's hourly fetch responses: malformed, empty, ok, ragged, ok, failed, failed.

    All share one code except the ragged response.
    """
    bar_arrays = {
        name: [1, 2]
        for name in ("ts", "open", "high", "low", "close", "volume", "amount")
    }
    bodies = [
        {"bars": {**bar_arrays, "amount": None}, "usage_bytes": 524_288_000},
        {"bars": {"ts": []}, "usage_bytes": 524_287_999},
        {"bars": bar_arrays, "elapsed_ms": 5},
        {
            "bars": {**bar_arrays, "ticks": [1]},
            "usage_bytes": 524_288_000,
            "code": "other",
        },
        {"bars": bar_arrays},
        {"bars": bar_arrays, "error_text": ""},
        {"bars": None},
    ]
    return [
        {
            "response_id": n,
            "run_id": 7,
            "code": "0050",
            "requested_at": hours_later(n),
            **body,
        }
        for n, body in enumerate(bodies)
    ]


def hours_later(hours):
    return MONDAY + timedelta(hours=hours)


def test_fetch_run_stops_at_first_unusable_response_at_usage_limit(query):
    summary = query("fetch_run_summary", fetch_responses=replies())
    assert summary == [(7, MONDAY, 7, 2, 2, 1, 1, 1, 4, 5, "other")]


def test_failure_streak_requires_two_responses_and_may_be_ongoing(query):
    assert query("fetch_failure_streaks", fetch_responses=replies()) == [
        (0, "0050", 2, MONDAY, hours_later(1), "empty", hours_later(2)),
        (5, "0050", 2, hours_later(5), hours_later(6), "failed", None),
    ]


def test_resume_point_uses_last_line_even_if_out_of_order_or_truncated(query):
    # The corruption in these files is synthetic.
    valid_prefix = "Close,ts,Volume\n1,2024-01-02 09:01:00,1\n"
    csv_by_code = {
        "1": valid_prefix + " \n",
        "2": valid_prefix + "1,2024-01-01 09:01:00,1\n",
        "3": valid_prefix + "1,17041",
        "4": "",
    }
    lines = file_lines({f"{code}_min.csv": text for code, text in csv_by_code.items()})
    latest_ts = at("2024-01-02 09:01")
    assert query("file_resume_points", minute_csv_lines=lines) == [
        ("1", latest_ts, latest_ts, day(3), False),
        ("2", MONDAY, latest_ts, day(2), True),
        ("3", at("1970-01-01 00:00:00.000017"), latest_ts, date(1970, 1, 2), True),
        ("4", None, None, date(2018, 12, 7), False),
    ]
