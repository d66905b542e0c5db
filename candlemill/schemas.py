"""Schemas for input and output tables.

Schemas are always explicit, because inference would read the code `0050` as the number 50.
Timestamps are in exchange local time, with no time zone.
"""

from candlemill.market import AVERAGE_LENGTHS

BAR_KEY = ["code", "ts"]
DAY_KEY = ["code", "trade_date"]

PRICES = ("open", "high", "low", "close")
OHLCV = (*PRICES, "volume")
BAR_VALUES = (*OHLCV, "amount")
AVERAGES = tuple(
    f"{kind}{length}" for kind in ("sma", "ema") for length in AVERAGE_LENGTHS
)

_OHLCV = "open double, high double, low double, close double, volume bigint"

BARS = f"code string, ts timestamp_ntz, {_OHLCV}, amount double"
MINUTE_BARS = f"seq bigint, {BARS}"
FILE_BARS = f"code string, line_no bigint, ts timestamp_ntz, {_OHLCV}, amount double"
REPLY_BARS = f"response_id bigint, bar_no int, {BARS}"
DROPPED_BARS = f"{MINUTE_BARS}, reason string"
MERGED_BARS = f"{BARS}, outcome string, trade_date date"
COMPACTED_BARS = (
    f"code string, ts timestamp_ntz, seq bigint, {_OHLCV}, amount double, "
    "copies bigint, versions bigint"
)

_AVERAGES = ", ".join(f"{name} double" for name in AVERAGES)
DAILY_BARS = f"code string, trade_date date, {_OHLCV}, {_AVERAGES}"
QUALITY_REPORT = "code string, bad_count bigint, samples string, truncated boolean"

CONTRACTS = "seq bigint, exchange string, kind string, code string, name string, category string"
CATEGORIES = "exchange string, category string, label string"
CATEGORY_FILES = "file_name string, body string"
SYMBOL_NAMES = "code string, name string"
TEXT_LINES = "file_name string, line_no bigint, line_text string"

REPLIES = (
    "response_id bigint, run_id bigint, code string, requested_at timestamp_ntz, "
    "start_date date, end_date date, elapsed_ms bigint, usage_bytes bigint, error_text string, "
    "bars struct<ts: array<bigint>, open: array<double>, high: array<double>, "
    "low: array<double>, close: array<double>, volume: array<bigint>, amount: array<double>, "
    "ticks: array<bigint>>"
)
REFUSED_REPLIES = (
    "response_id bigint, run_id bigint, code string, requested_at timestamp_ntz, "
    "status string, error_text string"
)

DAMAGED_FILES = "file_name string, fault string, line_no bigint"
RUN_SUMMARY = "as_of timestamp_ntz, status string, symbols bigint"
RUN_FAILURES = "as_of timestamp_ntz, stage string, error string"
EMPTY_FETCHES = "code string, start_date date, end_date date"
TRAFFIC = "as_of timestamp_ntz, bytes bigint"
FILE_DOWNLOADS = (
    "code string, status string, set_aside boolean, lines_kept bigint, rows_added bigint, "
    "error string"
)
DAILY_FILE_CHECKS = (
    "code string, trade_date date, status string, differing string, file_close double, "
    "fresh_close double"
)
