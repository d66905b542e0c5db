"""Tests for bar cleaning, daily aggregation, moving averages and the daily table jobs."""

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candlemill.operators.averages import with_exponential_means, with_moving_averages
from candlemill.operators.cleaning import drop_zero_rows, split_invalid_bars
from candlemill.operators.rollup import daily_ohlcv
from candlemill.plans.daily import build_daily, compute_daily_bars, refresh_daily
from candlemill.schemas import AVERAGES, BAR_VALUES, OHLCV
from tests.builders import at, make_bar, make_bars_df, make_df, collect_sorted
from tests.compare import assert_same_rows


def make_mixed_bars(missing):
    rows = [
        ("2024-01-02 09:02", 101, 103, 100, 102, 20, 2040),
        ("2024-01-02 09:01", 100, 102, 99, 101, 10, 1010),
        ("2024-01-02 09:03", 102, 110, 101, 103, 5, 0),
        ("2024-01-02 09:05", 102, 101, 100, 101, 5, 505),
        ("2024-01-02 09:04", 102, 104, 103, 104, 5, 520),
        ("2024-01-02 09:06", 102, 103, 101, 102, -1, 102),
        ("2024-01-02 09:07", 102, 101, 100, 101, 0, 101),
        ("2024-01-02 09:08", 102, 105, 101, missing, 7, 714),
        ("2024-01-03 09:01", missing, 104, 102, 103, 3, 309),
        ("2024-01-05 09:01", 104, 106, 103, 105, None, 105),
        ("2024-01-08 09:01", 105, 107, 104, 106, 1, 106),
        ("2024-01-08 09:01", 106, 108, 105, 107, 2, 214),
        ("2024-01-09 09:01", -2, -1, -3, -2, 1, -2),
        (None, 1, 1, 1, 1, 1, 1),
    ]
    return [make_bar(ts, **dict(zip(BAR_VALUES, values))) for ts, *values in rows]


def make_closes_df(spark, closes):
    rows = [
        ("0050", date(2000, 1, 1) + timedelta(3 * n), close)
        for n, close in enumerate(closes)
    ]
    return make_df(spark, rows, "code string, trade_date date, close double")


@pytest.mark.parametrize("missing", [None, math.nan])
def test_build_daily_aggregates_valid_bars_and_reports_invalid_bars(
    spark, warehouse, missing
):
    build_daily(make_bars_df(spark, make_mixed_bars(missing)), warehouse)

    assert collect_sorted(warehouse.daily.read(), "code", "trade_date", *OHLCV) == [
        ("0050", date(2024, 1, 2), 100, 105, 99, 102, 37),
        ("0050", date(2024, 1, 5), 104, 106, 103, 105, 0),
        ("0050", date(2024, 1, 8), 105, 108, 104, 107, 3),
        ("0050", date(2024, 1, 9), -2, -1, -3, -2, 1),
    ]
    expected_samples = "2024-01-02 09:05 (TS=1704186300000000000), 2024-01-02 09:04 (TS=1704186240000000000)..."
    assert collect_sorted(warehouse.quality_report.read()) == [
        ("0050", 3, expected_samples, True)
    ]


def test_rebuild_overwrites_previous_tables(spark, warehouse):
    build_daily(make_bars_df(spark, make_mixed_bars(None)), warehouse)
    build_daily(
        make_bars_df(spark, [make_bar("2024-02-01 09:01", code="1101")]), warehouse
    )

    assert collect_sorted(warehouse.daily.read(), "code") == [("1101",)]
    assert warehouse.quality_report.read().isEmpty()


def test_drop_zero_rows_checks_only_given_columns(spark):
    bars_df = make_bars_df(
        spark, [make_bar("2024-01-02", amount=0), make_bar("2024-01-02", volume=0)]
    )
    assert collect_sorted(drop_zero_rows(bars_df, OHLCV), "seq") == [(1,)]


_price = st.sampled_from([None, math.nan, -1.0, -0.0, 0.0, 1.0, 2.0])
_values = st.tuples(
    _price, _price, _price, _price, st.sampled_from([None, -1, 0, 1]), _price
)


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(_values, min_size=40, max_size=80))
def test_union_of_valid_and_dropped_bars_equals_input(spark, values):
    bars_df = make_bars_df(
        spark, [make_bar("2024-01-02", **dict(zip(BAR_VALUES, row))) for row in values]
    )
    valid_df, dropped_df = split_invalid_bars(bars_df)
    assert collect_sorted(
        valid_df.select("seq").union(dropped_df.select("seq"))
    ) == collect_sorted(bars_df, "seq")


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.dictionaries(
        st.integers(-(2**63), 2**63 - 1),
        st.sampled_from([0, 1, 59_999_999, 60_000_000, 86_399_999_999]),
        min_size=8,
    )
)
def test_open_and_close_are_selected_by_timestamp_then_seq(spark, micros_by_seq):
    rows = [
        make_bar(at("2024-01-02") + timedelta(microseconds=micros), price, seq=seq)
        for price, (seq, micros) in enumerate(micros_by_seq.items(), 1)
    ]
    first, *_, last = sorted(rows, key=lambda row: (row["ts"], row["seq"]))
    daily_bar = daily_ohlcv(make_bars_df(spark, rows).repartition(3)).first()
    assert (daily_bar["open"], daily_bar["close"]) == (first["open"], last["close"])


def test_moving_averages_of_increasing_series(spark):
    averages_df = with_moving_averages(make_closes_df(spark, range(101, 162)))
    by_close = {
        close: tuple(means)
        for close, *means in collect_sorted(averages_df, "close", *AVERAGES)
    }

    assert by_close[101] == (None, None, None, None, 101.0, 101.0, 101.0, 101.0)
    assert by_close[102] == (None, None, None, None, 101.6, 101.55, 101.52, 101.51)
    assert by_close[105] == (103.0, None, None, None, 103.76, 103.39, 103.2, 103.07)
    assert by_close[159] == (157.0, 154.5, 149.5, None, 157.0, 154.5, 149.66, 139.1)
    assert by_close[161] == (159.0, 156.5, 151.5, 131.5, 159.0, 156.5, 151.64, 140.69)


def test_ema_matches_pandas_across_many_blocks(spark):
    closes = 100 * np.exp(np.cumsum(np.random.default_rng(1).normal(0, 0.03, 5000)))
    spans = {f"mean{span}": span for span in (2, 5, 60, 240)}
    ema_df = with_exponential_means(make_closes_df(spark, closes), "close", spans)
    actual = ema_df.orderBy("trade_date").toPandas()
    for name, span in spans.items():
        np.testing.assert_allclose(
            actual[name], pd.Series(closes).ewm(span=span).mean(), 1e-12
        )


def test_ema_span_must_be_greater_than_one(spark):
    with pytest.raises(ValueError, match="decay"):
        with_exponential_means(make_closes_df(spark, [1.0]), "close", {"mean": 1})


def test_incremental_refresh_matches_full_rebuild_and_is_idempotent(spark, warehouse):
    history = [
        make_bar(f"2024-01-{day:02} 10:00", 10.0 + day, code)
        for code in ("0050", "1101")
        for day in (1, 2, 3, 5, 6, 7, 8)
    ]
    late_bars = [
        make_bar("2024-01-02 09:00", volume=0),
        make_bar("2024-01-04 10:00", 30.0),
        make_bar("2024-01-07 13:00", 40.0),
        make_bar("2024-01-07 13:00", 5.0, "9999"),
    ]
    all_bars_df = make_bars_df(spark, history + late_bars)
    late_bars_df = make_bars_df(spark, late_bars)
    warehouse.daily.replace(compute_daily_bars(make_bars_df(spark, history)))

    changes = collect_sorted(refresh_daily(all_bars_df, late_bars_df, warehouse.daily))

    assert [(code, day.day, outcome) for code, day, *_, outcome in changes] == [
        ("0050", 4, "inserted"),
        *(("0050", day, "updated") for day in (5, 6, 7, 8)),
        ("9999", 7, "inserted"),
    ]
    assert refresh_daily(all_bars_df, late_bars_df, warehouse.daily).isEmpty()
    assert_same_rows(warehouse.daily.read(), compute_daily_bars(all_bars_df))
