"""A small synthetic market dataset covering a wide range of edge cases.

Symbols, names and the deliberately corrupted file lines are all invented for the tests.
"""

import math
import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

from candlemill.operators.daily_files import DAILY_HEADER
from candlemill.schemas import BAR_VALUES, PRICES
from tests.builders import at, make_bar, file_lines, assign_seq, stock, write_inputs

_DATES = [date(2026, 1, 5) + timedelta(days) for days in range(180)]
_TRADING_DAYS = [day for day in _DATES if day.weekday() < 5]
_TIMES = [
    time(9, 0),
    time(9, 1),
    time(9, 1, 30),
    time(9, 4, 59, 999999),
    time(9, 5),
    time(9, 30),
]
_TIMES += [
    time(9, 31),
    time(10, 1),
    time(11, 15),
    time(13, 30, 20),
    time(13, 31),
    time(23, 59),
]

# Each symbol's exposure to the two common return factors.
_FACTOR_EXPOSURES = {
    "001": (1, 0),
    "0050": (1, 0),
    "50": (0.7, 0.7),
    "1101": (0, 1),
    "10000": (-1, 0),
    "1101B": (-1, 0),
    "2000": (0, 0),
    "7777": (0, 0),
}


def _corrupt_bar(row: dict, rng: random.Random) -> dict:
    value_field = rng.choice(BAR_VALUES)
    price_field = rng.choice(PRICES)
    corruptions = [
        {value_field: None},
        {value_field: 0},
        {price_field: math.nan},
        {"amount": math.nan},
        {"ts": None},
        {"high": row["low"] - 1},
        {"low": row["high"]},
        {"volume": -3},
        {"amount": -row["amount"]},
        dict.fromkeys(PRICES, -row["close"]),
        dict.fromkeys(PRICES, 10 * row["close"]),
        dict.fromkeys(BAR_VALUES),
    ]
    return {**row, **rng.choice(corruptions)}


def _generate_clean_bars(rng: random.Random) -> list[dict]:
    price_levels = dict.fromkeys(_FACTOR_EXPOSURES, 50.0)
    rows = []
    for day in _TRADING_DAYS:
        factors = rng.gauss(0, 0.03), rng.gauss(0, 0.03)
        for code, (beta1, beta2) in _FACTOR_EXPOSURES.items():
            price_levels[code] *= (
                1 + beta1 * factors[0] + beta2 * factors[1] + rng.gauss(0, 0.004)
            )
            for bar_time in sorted(
                rng.sample(_TIMES, rng.choice([0, 1, 2, 3, 4, 5, 6, 8]))
            ):
                close = round(price_levels[code] + rng.gauss(0, 0.05), 2)
                volume = rng.randint(1, 40)
                prices = {"open": close - 0.05, "high": close + 0.1, "low": close - 0.1}
                totals = {"volume": volume, "amount": volume * close}
                rows.append(
                    make_bar(
                        datetime.combine(day, bar_time), close, code, **prices, **totals
                    )
                )
    return rows


def _simulate_delivery(
    rows: list[dict], rng: random.Random, first_seq: int
) -> list[dict]:
    """Randomly drop, duplicate, corrupt and delay rows, then assign `seq` in arrival order."""
    copies = [
        row for row in rows for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 1, 2, 3]))
    ]
    noisy_rows = [
        _corrupt_bar(row, rng) if rng.random() < 0.12 else row for row in copies
    ]
    arrival_keys = [
        i + rng.choice([0] * 17 + [3, 40, 900]) for i in range(len(noisy_rows))
    ]
    delivered = [
        row
        for _, row in sorted(zip(arrival_keys, noisy_rows), key=lambda pair: pair[0])
    ]
    return [{**row, "seq": first_seq + 7 * i} for i, row in enumerate(delivered)]


def _edge_case_stored_bars() -> list[dict]:
    flat_bars = [
        make_bar(datetime.combine(day, time(9, 1)), 20.0, "3000")
        for day in _TRADING_DAYS[:120]
    ]
    stale_bars = [
        make_bar(at("2026-03-02 23:53") + timedelta(minutes=n), 5.0, "3001")
        for n in range(11)
    ]
    rows = [
        *flat_bars,
        *({**row, "volume": None} for row in stale_bars),
        make_bar("2026-03-08 02:30", 6.0, "3001"),
        make_bar("2026-03-08 03:10", 7.0, "3001"),
        make_bar("2018-12-06 13:30", 8.0, "3002"),
        make_bar(None, 9.0, "3003"),
        make_bar("2026-06-29 10:00", 9.0, "3004"),
        make_bar("2026-06-30 10:00", -9.0, "3005"),
    ]
    return [{**row, "seq": i - 60} for i, row in enumerate(rows)]


def _edge_case_feed_bars() -> list[dict]:
    times = [
        "2018-12-06 23:59",
        "2018-12-07 00:00",
        "2026-03-08 02:30",
        "2026-06-29 11:00",
    ]
    times += ["2026-06-30 23:59:59", "2026-07-01 00:00"]
    codes = ("3002", "3003", "3004", "3005", "3006")
    return assign_seq([make_bar(ts, 11.0, code) for code in codes for ts in times])


def _build_catalog() -> list[dict]:
    regular_codes = (
        "0050",
        "10000",
        "1101B",
        "3000",
        "3002",
        "3003",
        "3004",
        "3005",
        "3006",
        "3007",
    )
    return assign_seq(
        [
            stock("001", "OTC"),
            stock("001", kind="index", category="00", name="加權指數"),
            stock("002", kind="index"),
            stock("001", "OTC", kind="index"),
            *map(stock, regular_codes),
            stock("50", category=None, name=None),
            stock("1101", "OTC", "02", name=' two\nlines "quoted" '),
            stock("1101"),
            stock("1101", "OTC", "99", name="𠮷"),
            stock("2000", "OTC", "01", name=""),
            stock("3001", "ALT"),
            stock("3010"),
            *(stock(code) for code in ("１２３", "1101 ", "1101\n", "")),
        ]
    )


def _generate_responses(rng: random.Random) -> list[dict]:
    bar_arrays = {"ts": [1_782_810_060_000_000_999, -1, None], "volume": [0, None, 5]}
    bar_arrays |= {name: [1.5, math.nan, None] for name in (*PRICES, "amount")}
    payloads = [
        {"bars": bar_arrays},
        {"bars": {**bar_arrays, "ticks": [1, 2, 3]}},
        {"bars": {**bar_arrays, "ticks": [1]}},
        {"bars": {**bar_arrays, "amount": None}},
        {"bars": {**bar_arrays, "open": []}},
        {"bars": {"ticks": [1]}},
        {"bars": dict.fromkeys(bar_arrays, [])},
        {"bars": {}},
        {"bars": None},
        {"bars": bar_arrays, "error_text": ""},
    ]
    return [
        {
            "response_id": 2**33 + 3 * i,
            "run_id": i // 8,
            "code": rng.choice(["001", "001", "0050", "50"]),
            "requested_at": at("2026-06-01 15:00")
            + timedelta(hours=rng.randint(0, 30)),
            "start_date": date(2026, 6, 1),
            "end_date": date(2026, 6, 1),
            "elapsed_ms": rng.choice([None, 12]) if i >= 8 else None,
            "usage_bytes": rng.choice([None, None, 524_287_999, 524_288_000]),
            **rng.choice(payloads + payloads[:2]),
        }
        for i in range(120)
    ]


def _build_minute_files() -> dict[str, str]:
    header = "ts,Open,High,Low,Close,Volume,Amount\n"
    line = "1782810060000000000,10,11,9,10.5,3,31.5\n"
    history = "".join(
        f"{day} 09:01:00,10,20,9,{10 + i % 7}.25,2.0,\n"
        for i, day in enumerate(_TRADING_DAYS)
    )
    return {
        "0050_min.csv": header
        + history
        + "\n  \n,1,1,1,1,1,1\n1.7676e+18,10,9,8,9,1,9\n",
        "50_min.csv": "\r\n Ticks,Close,ts,Volume,Low,High,Open\t\r\n"
        "1,5,2026-03-08 02:30:00,7.9,4,6,5\r\n0,9,2026-03-08 09:02:00,1,9,9,9\r\n"
        ",5.5,1772960580000000999,,5,6,\r\n2,5,17729,1,4,6,5\r\n",
        "a b+%é_min.csv": header + line + line,
        "1101_min.csv": header + line + "17828",
        "10000_min.csv": header + line.replace("10.5", "--") + line,
        "2000_min.csv": header + line + header + line,
        "3002_min.csv": header + line + line.replace("1782810060000000000", "inf"),
        "3003_min.csv": header.replace("ts", "time") + line,
        "3004_min.csv": header + line.rstrip() * 700,
        "3005_min.csv": header,
        "3006_min.csv": "",
        "3007_min.csv": "ts,Open\n",
        "3008_min.csv": header + "2026-02-30 09:01:00,1,1,1,1,1,1\n",
        "3009_min.csv": header + line.replace("10.5", "NaN"),
        "_2_min.csv": "\N{BYTE ORDER MARK}"
        + header
        + line
        + line.replace("10.5,3", "9.5,0.5"),
        ".3 09:30_min.csv": "\N{BYTE ORDER MARK}\n\n" + header + line,
        "001_min.csv": "Close,ts,Volume,Low,High,Open\r\n5,2026-06-20 09:01:00,1,5,5,5\r\n\r\n",
        "3000_min.csv": header + line + ",1,1,1,1,1,1\n",
        "3010_min.csv": header + line,
        "notes 09:30.txt": "not a minute file\n",
        "4_min.csv/part-0": header + line,
        "0050_min.csv.bak": header + line,
        "0050_day.csv": header + line,
        "7777_MIN.CSV": header + line,
        "old/7777_min.csv": header + line,
    }


def _build_daily_files() -> dict[str, str]:
    header = f"{DAILY_HEADER}\n"
    line = "2026-06-30,10,11.00,9,10.5,6,,,,,10.5,10.51,10.5,10.49\n"
    return {
        "a b+%é_day.csv": header + line + line.replace("06-30", "07-01"),
        "_2_day.csv": header + line,
        ".3 09:30_day.csv": header + line + "\n" + line.replace(",6,", ",3.0,"),
        "001_day.csv": "Note,Close,ts\r\nany text,5,2026-06-20\r\n",
        "0050_day.csv": "",
        "50_day.csv": header + line.replace("06-30", "02-30"),
        "1101_day.csv": header + line.replace("11.00", "#VALUE!"),
        "2000_day.csv": header + line[:20],
        "3000_day.csv": header.replace("ts", "Date"),
    }


def write_edge_case_market(folder: Path) -> None:
    rng = random.Random(7)
    clean_bars = _generate_clean_bars(rng)
    stored_bars = [row for row in clean_bars if row["ts"] < at("2026-06-17 10:00")]
    streamed_bars = [row for row in clean_bars if row["ts"] > at("2026-03-20")]
    feed = (
        _simulate_delivery(streamed_bars, rng, first_seq=2**40) + _edge_case_feed_bars()
    )
    bars = (
        _simulate_delivery(stored_bars, rng, first_seq=2**52 - 9000)
        + _edge_case_stored_bars()
    )
    feed += rng.choices(feed, k=200)
    rng.shuffle(bars)
    rng.shuffle(feed)
    write_inputs(
        folder,
        minute_bars=bars,
        feed_bars=feed,
        minute_csv_lines=file_lines(_build_minute_files()),
        legacy_folder_lines=file_lines(_build_minute_files() | _build_daily_files()),
        fetch_responses=_generate_responses(rng),
        contract_catalog=_build_catalog(),
        categories=[
            ("TSE", "00", "期權"),
            ("TSE", "01", "期權類"),
            ("OTC", "01", "期權"),
            ("OTC", "02", None),
        ],
        category_files=[
            ("good.json5", "{TSE: {'00': '期權',},}"),
            ("gone.json5", None),
        ],
    )
