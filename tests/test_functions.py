"""Tests for column expressions: timestamps, rounding and minute file field parsing."""

from datetime import datetime, timedelta
from decimal import ROUND_HALF_EVEN, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from candlemill.functions.fields import (
    all_numbers,
    any_zero,
    code_from_path,
    normalize_timestamps,
    trim_line,
)
from candlemill.functions.prices import array_median, clip, exceeds_limit, round_price
from candlemill.functions.times import epoch_nanos, from_epoch_nanos
from candlemill.functions.validity import reject_label
from tests.builders import at, make_df


def evaluate(spark, expression, values, data_type="string"):
    df = make_df(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression(F.col("x"))).collect()]


def assert_maps(spark, expression, cases, data_type="string"):
    assert dict(zip(cases, evaluate(spark, expression, cases, data_type))) == cases


def test_half_cents_round_to_even_despite_floating_point_noise(spark):
    ties = [Decimal(thousandths) / 1000 for thousandths in range(-2005, 120_000, 130)]
    expected = [float(tie.quantize(Decimal("0.01"), ROUND_HALF_EVEN)) for tie in ties]
    for noise in (-1e-11, 0.0, 1e-11):
        noisy_prices = [float(tie) + noise for tie in ties]
        assert evaluate(spark, round_price, noisy_prices, "double") == expected


def test_exceeds_limit_is_false_at_exact_limit(spark):
    cases = {110 / 100 - 1: False, 90 / 100 - 1: False, -0.1000001: True, None: None}
    assert_maps(spark, lambda change: exceeds_limit(change, 0.1), cases, "double")


def test_clip_preserves_null(spark):
    cases = {-5.0: -1.0, 0.5: 0.5, 5.0: 1.0, None: None}
    assert_maps(spark, lambda value: clip(value, 1.0), cases, "double")


def test_array_median(spark):
    arrays = [[3.0, 1.0, 2.0], [4.0, 1.0, 2.0, 9.0], [7.0], []]
    assert evaluate(spark, array_median, arrays, "array<double>") == [
        2.0,
        3.0,
        7.0,
        None,
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.datetimes(datetime(1700, 1, 1), datetime(2250, 1, 1)), max_size=30))
def test_epoch_nanos_round_trip_without_timezone_shift(spark, timestamps):
    timestamps = [*timestamps, at("2026-03-08 02:30"), at("2026-11-01 01:30")]
    nanos = [
        1000 * ((ts - at("1970-01-01")) // timedelta(microseconds=1))
        for ts in timestamps
    ]
    assert (
        evaluate(spark, lambda _: epoch_nanos("x"), timestamps, "timestamp_ntz")
        == nanos
    )
    assert (
        evaluate(spark, from_epoch_nanos, [n + 999 for n in nanos], "bigint")
        == timestamps
    )


def test_reject_label_includes_minute_and_epoch_nanos(spark):
    cases = {
        at("2024-01-02 09:04"): "2024-01-02 09:04 (TS=1704186240000000000)",
        at("2024-01-02 09:04:30.5"): "2024-01-02 09:04 (TS=1704186270500000000)",
        at("9999-01-01"): "9999-01-01 00:00 (TS=253370764800000000000)",
    }
    assert_maps(spark, lambda _: reject_label("x"), cases, "timestamp_ntz")


def test_normalize_timestamps_parses_epoch_nanos_and_datetime_strings(spark):
    valid = (
        "1704186060000000000",
        "1.70418606e18",
        "1.70418606E+18",
        "2024-01-02 09:01:00",
    )
    invalid = (
        "inf",
        "",
        "2024-01-02",
        "2024-13-02 09:01:00",
        "1e30",
        "1e999999999",
        None,
    )
    cases = {
        **dict.fromkeys(valid, at("2024-01-02 09:01")),
        **dict.fromkeys(invalid),
        "17041": at("1970-01-01 00:00:00.000017"),
        "-0.5": at("1969-12-31 23:59:59.999999"),
    }
    assert_maps(spark, normalize_timestamps, cases)


def test_normalize_timestamps_accepts_custom_format(spark):
    cases = {
        "2026/03/08 02:30": at("2026-03-08 02:30"),
        "1704186060000000000": at("2024-01-02 09:01"),
        "2026/03": None,
    }
    assert_maps(
        spark, lambda text: normalize_timestamps(text, "yyyy/MM/dd HH:mm"), cases
    )


def test_code_from_path_matches_only_top_level_minute_files(spark):
    ignored_paths = (
        "0050_day.csv",
        "0050_min.csv.bak",
        "0050_MIN.CSV",
        "old/50_min.csv",
        "50_minxcsv",
    )
    assert_maps(
        spark, code_from_path, {"0050_min.csv": "0050", **dict.fromkeys(ignored_paths)}
    )


def test_all_numbers_accepts_only_decimal_or_empty_fields(spark):
    valid = ("1,-2.5,+.5,3.,1e3,1.5E-2", "", ",,")
    invalid = (
        "1,--",
        "NaN",
        "Infinity",
        "1d",
        "0x10",
        "1.2.3",
        "1e",
        ".",
        "１",
        "9" * 30_000 + "x",
    )
    assert_maps(
        spark,
        all_numbers,
        {**dict.fromkeys(valid, True), **dict.fromkeys(invalid, False)},
    )


def test_any_zero_detects_zero_in_any_notation(spark):
    with_zero = ("0", "1,0.0,2", "1,-0", ".0,1", "0e5")
    without_zero = ("10,0.01,100.0", "", "1e0")
    assert_maps(
        spark,
        any_zero,
        {**dict.fromkeys(with_zero, True), **dict.fromkeys(without_zero, False)},
    )


def test_trim_line_strips_surrounding_whitespace(spark):
    cases = {
        "a b": "a b",
        "a\r": "a",
        "\t a\v\f": "a",
        " \r": "",
        "": "",
        "\0期": "\0期",
    }
    assert_maps(spark, trim_line, cases)
