"""Tests for the jobs that read and write per-symbol CSV files."""

import math
from datetime import date

from candlemill.operators.daily_files import DAILY_HEADER
from candlemill.operators.minute_files import MINUTE_HEADER, check_minute_files
from candlemill.plans import files
from candlemill.plans.daily import compute_daily_bars
from candlemill.plans.maintenance import compact_minutes
from candlemill.schemas import TEXT_LINES
from candlemill.sources.inputs import Inputs
from candlemill.sources.text_files import scan_minute_csv
from tests.builders import (
    at,
    make_bar,
    make_bars_df,
    file_lines,
    make_df,
    assign_seq,
    read_files,
    stock,
    collect_sorted,
    write_files,
    write_inputs,
)

HEADER = f"{MINUTE_HEADER}\n"
LINE = "1704186060000000000,10.0,11.0,9.0,10.5,3,31.5\n"

# The corruption in these files is synthetic.
MINUTE_FILES = {
    "0050_min.csv": HEADER + LINE + "2024-01-02 09:04:00,10,9,8,9,1,9\n",
    "50_min.csv": "Ticks,Close,ts,Volume,Low,High,Open\r\n"
    "1,5,2024-01-03 09:01:00,7.9,4,6,5\r\n0,9,2024-01-03 09:02:00,1,9,9,9\r\n"
    "1,4,1.70418606e18,2,4,4,4\r\n",
    "1101_min.csv": HEADER + LINE + " \n17041",
    "1102_min.csv": HEADER + LINE.replace("10.5", "--"),
    "1103_min.csv": HEADER + "inf,1,1,1,1,1,1\n",
    "1104_min.csv": "time,Open\n",
    "2001_min.csv": HEADER,
    "2002_min.csv": "",
    "0050_min.csv.bak": HEADER + LINE,
    "old/3000_min.csv": HEADER + LINE,
}


def run_minute_file_checks(spark, contents):
    return check_minute_files(make_df(spark, file_lines(contents), TEXT_LINES))


def test_folder_scan_and_lines_table_produce_same_file_states(spark, tmp_path):
    edge_case_files = dict.fromkeys(
        ["_2_min.csv", ".3_min.csv", "4 09:30_min.csv"], HEADER + LINE
    )
    edge_case_files["5_min.csv"] = "\N{BYTE ORDER MARK}" + HEADER + LINE
    ignored_files = dict.fromkeys(
        ["6_min.csv/part-0", "notes 09:30.txt", "_min.csv"], HEADER + LINE
    )
    contents = MINUTE_FILES | edge_case_files | ignored_files
    states = collect_sorted(
        scan_minute_csv(spark, write_files(tmp_path, contents)).states
    )

    assert states == collect_sorted(run_minute_file_checks(spark, contents).states)
    assert {
        name: state for _, name, state, *_ in states if name not in MINUTE_FILES
    } == dict.fromkeys(edge_case_files, "sound")


def test_daily_files_round_trip_codes_with_special_characters(spark, tmp_path):
    codes = ["1", "_X", ".TWII", "BRK/B", "a:b", "..", "%2F", "%25", "%/"]
    daily_df = compute_daily_bars(
        make_bars_df(spark, [make_bar("2024-01-02", code=code) for code in codes])
    )
    files.write_daily(daily_df, str(tmp_path))
    assert collect_sorted(files.read_daily(spark, str(tmp_path))) == collect_sorted(
        daily_df
    )
    assert len(list(tmp_path.iterdir())) == len(codes)


def test_zero_filter_uses_raw_values_for_files_and_store(spark, warehouse, tmp_path):
    text = "ts,Open,High,Low,Close,Volume,Ticks\n"
    text += "1,1,1,1,1,3,1\n2000,2,2,2,2,0.5,1\n3000,3,3,3,3,3,0\n"
    folder = write_files(tmp_path / "data", {"7_min.csv": text})
    files.convert_minute_files(folder, folder, warehouse)
    files.verify_daily_files(folder, warehouse)
    compact_minutes(warehouse)

    assert collect_sorted(files.read_daily(spark, folder), "close", "volume") == [
        (2.0, 3)
    ]
    assert collect_sorted(
        compute_daily_bars(warehouse.minutes.read_flagged()), "close", "volume"
    ) == [(2.0, 3)]
    assert collect_sorted(warehouse.daily_file_checks.read(), "status") == [("equal",)]


def test_verification_reports_mismatches_without_modifying_files(warehouse, tmp_path):
    minute_csv = HEADER + "".join(
        f"2024-01-0{day} 09:01:00,2,2,2,2,1,2\n" for day in range(1, 5)
    )
    daily_rows = [
        (1, "2.00,2,2,2,1,,,,,2.01,2,2,1.99"),
        (2, "2,2,2,2.01,,,,,2,2.02,2,2,2"),
    ]
    daily_rows += [
        (3, "9,9,9,9,9,,,,,,,,"),
        (3, "2,2,2,2,1,,,,,2,2,2,2"),
        (5, ",,,7,,,,,,,,,"),
    ]
    daily_body = "".join(f"2024-01-0{day},{values}\n" for day, values in daily_rows)
    contents = {"1_min.csv": minute_csv, "1_day.csv": f"{DAILY_HEADER}\n{daily_body}"}
    contents |= {
        "2_min.csv": minute_csv,
        "2_day.csv": "ts,Close\n,1\n",
        "3_min.csv": "time\n",
    }
    files.verify_daily_files(write_files(tmp_path / "data", contents), warehouse)

    assert collect_sorted(warehouse.daily_file_checks.read()) == [
        ("1", date(2024, 1, 1), "equal", None, 2.0, 2.0),
        ("1", date(2024, 1, 2), "different", "Close,Volume,SMA60,EMA5", 2.01, 2.0),
        ("1", date(2024, 1, 3), "repeated", None, 2.0, 2.0),
        ("1", date(2024, 1, 4), "missing", None, None, 2.0),
        ("1", date(2024, 1, 5), "extra", None, 7.0, None),
        ("2", None, "unreadable", None, None, None),
    ]
    assert collect_sorted(warehouse.damaged_files.read()) == [
        ("2_day.csv", "unreadable_time", 2),
        ("3_min.csv", "missing_column", 1),
    ]
    assert read_files(tmp_path / "data") == contents


def test_scan_reports_state_and_first_error_per_minute_file(spark, tmp_path):
    scan_result = scan_minute_csv(spark, write_files(tmp_path, MINUTE_FILES))
    assert collect_sorted(scan_result.states, "code", "state", "fault", "line_no") == [
        ("0050", "sound", None, None),
        ("1101", "damaged", "field_count", 4),
        ("1102", "damaged", "unreadable_number", 2),
        ("1103", "damaged", "unreadable_time", 2),
        ("1104", "damaged", "missing_column", 1),
        ("2001", "empty", None, None),
        ("2002", "empty", None, None),
        ("50", "sound", None, None),
    ]


def test_conversion_writes_daily_files_and_reports_and_overwrites_on_rerun(
    warehouse, tmp_path
):
    minute_dir = write_files(tmp_path / "all", MINUTE_FILES)
    daily_dir = str(tmp_path / "daily")
    assert files.convert_minute_files(minute_dir, daily_dir, warehouse) == 8

    assert read_files(daily_dir) == {
        "0050_day.csv": f"{DAILY_HEADER}\n"
        "2024-01-02,10.0,11.0,9.0,10.5,3,,,,,10.5,10.5,10.5,10.5\n",
        "50_day.csv": f"{DAILY_HEADER}\n2024-01-02,4.0,4.0,4.0,4.0,2,,,,,4.0,4.0,4.0,4.0\n"
        "2024-01-03,5.0,6.0,4.0,5.0,7,,,,,4.6,4.55,4.52,4.51\n",
    }
    assert collect_sorted(warehouse.file_quality.read(), "code", "bad_count") == [
        ("0050", 1)
    ]
    assert warehouse.damaged_files.read().count() == 4

    updated_dir = write_files(tmp_path / "other", {"50_min.csv": HEADER + LINE})
    files.convert_minute_files(updated_dir, daily_dir, warehouse)
    assert read_files(daily_dir)["50_day.csv"] == read_files(daily_dir)["0050_day.csv"]


def test_conversion_is_noop_for_missing_or_empty_folder(warehouse, tmp_path):
    (tmp_path / "empty").mkdir()
    for name in ("missing", "empty"):
        assert (
            files.convert_minute_files(
                f"{tmp_path}/{name}", f"{tmp_path}/out", warehouse
            )
            == 0
        )
    assert warehouse.contents() == {}


def test_import_quarantines_corrupt_files_unchanged(warehouse, tmp_path):
    files.import_minute_files(write_files(tmp_path / "files", MINUTE_FILES), warehouse)

    corrupt_files = {
        name: text for name, text in MINUTE_FILES.items() if name.startswith("110")
    }
    assert collect_sorted(warehouse.quarantined_lines.read()) == file_lines(
        corrupt_files
    )
    assert collect_sorted(
        warehouse.file_bars.read().filter("code = '50' AND line_no = 2")
    ) == [("50", 2, at("2024-01-03 09:01"), 5.0, 6.0, 4.0, 5.0, 7, None)]


def test_reload_replaces_only_corrupt_or_empty_symbols_and_is_idempotent(
    spark, warehouse
):
    scan_result = run_minute_file_checks(spark, MINUTE_FILES)
    feed_df = make_bars_df(
        spark, [make_bar("2024-01-05", code=code) for code in ("0050", "1101", "2002")]
    )

    def run_reload():
        report_df = files.quarantine_and_reload(
            scan_result, feed_df, warehouse, at("2024-01-10 15:00")
        )
        return collect_sorted(report_df), collect_sorted(
            warehouse.quarantined_lines.read()
        )

    report, quarantined_lines = run_reload()
    assert report[:3] == [
        ("0050", "sound", 0, 2, at("2024-01-02 09:04")),
        ("1101", "damaged", 3, 1, at("2024-01-05")),
        ("1102", "damaged", 2, 0, None),
    ]
    assert ("2002", "empty", 0, 1, at("2024-01-05")) in report
    assert run_reload() == (report, quarantined_lines)


def test_reload_syncs_populated_store_with_files(spark, warehouse):
    codes = ("damaged", "empty", "grown", "same", "without a file")
    warehouse.minutes.load(
        make_bars_df(spark, [make_bar("2024-01-02 09:01", code=code) for code in codes])
    )
    contents = dict(
        zip(
            (f"{code}_min.csv" for code in codes),
            ("?", HEADER, HEADER + 2 * LINE, HEADER + LINE),
        )
    )
    feed_df = make_bars_df(spark, [make_bar("2024-01-05", code="empty")] * 3)
    files.quarantine_and_reload(
        run_minute_file_checks(spark, contents),
        feed_df,
        warehouse,
        at("2024-01-10 15:00"),
    )

    stored_df = warehouse.minutes.read()
    assert collect_sorted(stored_df.groupBy("code").count()) == list(
        zip(codes[1:], (3, 2, 1, 1))
    )
    assert collect_sorted(stored_df.filter("seq <= 5"), "code") == [
        ("same",),
        ("without a file",),
    ]


def test_initial_load_writes_raw_files_and_reports_empty_fetches(
    spark, warehouse, tmp_path
):
    feed = [
        make_bar("2024-01-02 09:02", 0.0, volume=None),
        make_bar("2024-01-02 09:01", 1.5, high=math.nan),
        make_bar("2024-01-11 09:01", code="1101"),
        make_bar(None),
    ]
    catalog = [stock("0050"), stock("0050", "OTC"), stock("1101")]
    input_dir = write_inputs(
        tmp_path, feed_bars=assign_seq(feed), contract_catalog=assign_seq(catalog)
    )
    output_dir = str(tmp_path / "new" / "files")

    files.first_load_to_files(
        Inputs(spark, input_dir), output_dir, warehouse, at("2024-01-10 15:00")
    )

    assert read_files(output_dir) == {
        "0050_min.csv/_PARTS": "",
        "0050_min.csv/part-0000000000000000-000000": f"{HEADER}"
        "1704186060000000000,1.5,,1.5,1.5,1,1.5\n"
        "1704186120000000000,0.0,0.0,0.0,0.0,,0.0\n",
    }
    requested_range = (date(2018, 12, 7), date(2024, 1, 10))
    assert collect_sorted(warehouse.empty_fetches.read()) == [
        ("1101", *requested_range)
    ]
