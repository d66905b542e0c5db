"""Tests for download planning, incremental ingestion and the daily run."""

from datetime import date

import pytest

from candlemill.operators.fetching import Quota, cap_by_volume, plan_fetch, watermarks
from candlemill.plans import ingest
from candlemill.sources.inputs import Inputs
from tests.builders import (
    at,
    make_bar,
    make_bars_df,
    make_df,
    assign_seq,
    stock,
    collect_sorted,
    write_inputs,
)

AS_OF = at("2024-01-10 15:00")

STORED = [
    make_bar("2024-01-05 13:30", code="1"),
    make_bar("2024-01-10 09:01", code="2"),
    make_bar("2018-12-06 13:30", code="3"),
    make_bar("2024-01-05 13:30", code="5"),
    make_bar("2024-01-05 13:30", code="delisted"),
]
FEED = [
    make_bar(ts, code=code)
    for code in ("1", "2", "3", "4", "delisted")
    for ts in (
        "2024-01-05 13:31",
        "2024-01-10 13:30",
        "2024-01-08 09:01",
        "2024-01-11 09:01",
    )
]
EXPECTED_ROW_COUNTS = [
    ("1", 3),
    ("2", 1),
    ("3", 3),
    ("4", 3),
    ("5", 1),
    ("delisted", 1),
]


@pytest.fixture
def inputs(spark, tmp_path, warehouse):
    warehouse.minutes.load(make_bars_df(spark, STORED))
    catalog = assign_seq([stock(code) for code in "123455"])
    input_dir = write_inputs(
        tmp_path / "in", feed_bars=assign_seq(FEED), contract_catalog=catalog
    )
    return Inputs(spark, input_dir)


def rows_stored(warehouse):
    return collect_sorted(watermarks(warehouse.minutes.read()), "code", "rows_stored")


def fail(*_):
    raise OSError("planned failure")


@pytest.mark.parametrize(
    "last_ts, as_of, expected",
    [
        (None, "2024-01-10 15:00", (date(2018, 12, 7), "overwrite", True)),
        (None, "2018-12-07 00:01", (date(2018, 12, 7), "overwrite", True)),
        ("2024-01-05 13:30", "2024-01-10 15:00", (date(2024, 1, 6), "append", True)),
        ("2024-01-10 10:00", "2024-01-10 15:00", (date(2024, 1, 11), "append", False)),
        ("2024-01-09 13:30", "2024-01-10 08:00", (date(2024, 1, 10), "append", False)),
        ("2024-01-09 13:30", "2024-01-10 08:01", (date(2024, 1, 10), "append", True)),
    ],
)
def test_symbol_is_due_after_8am_on_day_after_last_bar(spark, last_ts, as_of, expected):
    watermarks_df = watermarks(make_bars_df(spark, [make_bar(last_ts)]))
    plan_df = plan_fetch(
        make_df(spark, [("0050",)], "code string"), watermarks_df, at(as_of)
    )
    assert collect_sorted(plan_df, "start_date", "write_mode", "is_due") == [expected]


@pytest.mark.parametrize(
    "limit, used, codes", [(120, 0, "ab"), (121, 0, "abc"), (120, 120, "")]
)
def test_cap_by_volume_admits_whole_symbols_until_quota_is_exhausted(
    spark, limit, used, codes
):
    increment_df = make_bars_df(spark, [make_bar(None, code=code) for code in "cbacba"])
    decisions_df = cap_by_volume(increment_df, Quota(limit, used, row_bytes=30))
    assert collect_sorted(decisions_df.filter("admitted"), "code") == [
        (code,) for code in codes
    ]


def test_ingest_fetches_missing_bars_and_is_idempotent(inputs, warehouse):
    outcomes_df = ingest.ingest_increment(inputs, warehouse, AS_OF)

    assert collect_sorted(outcomes_df, "code", "status", "rows_added") == [
        ("1", "appended", 2),
        ("2", "current", 0),
        ("3", "replaced", 3),
        ("4", "replaced", 3),
        ("5", "no_data", 0),
    ]
    summary = dict(collect_sorted(warehouse.run_summary.read(), "status", "symbols"))
    assert summary == {"appended": 1, "current": 1, "no_data": 1, "replaced": 2}
    assert collect_sorted(warehouse.empty_fetches.read(), "code") == [("5",)]
    assert warehouse.names.read().count() == 5

    ingest.ingest_increment(inputs, warehouse, AS_OF)
    assert rows_stored(warehouse) == EXPECTED_ROW_COUNTS


def test_incremental_runs_on_different_days_match_single_run(inputs, warehouse):
    for as_of in (at("2024-01-08 15:00"), AS_OF):
        ingest.ingest_increment(inputs, warehouse, as_of)
    assert rows_stored(warehouse) == EXPECTED_ROW_COUNTS


def test_same_day_resume_completes_partial_session_without_duplicates(
    inputs, warehouse
):
    for _ in range(2):
        ingest.ingest_increment(
            inputs, warehouse, AS_OF, same_day=True, history_start=date(2024, 1, 5)
        )
        assert rows_stored(warehouse)[:4] == [("1", 4), ("2", 2), ("3", 4), ("4", 3)]


def test_quota_limited_runs_match_single_unlimited_run(spark, inputs, warehouse):
    codes_df = make_df(spark, [(code,) for code in "12345"], "code string")
    runs_df = ingest.catch_up(
        inputs.feed, codes_df, warehouse.minutes, AS_OF, Quota(3, row_bytes=1)
    )

    assert collect_sorted(runs_df) == [("1", 1, 2), ("3", 1, 3), ("4", 2, 3)]
    assert rows_stored(warehouse) == EXPECTED_ROW_COUNTS


def test_same_day_runs_share_daily_quota(inputs, warehouse):
    def ingest_and_get_loaded_codes(as_of):
        outcomes_df = ingest.ingest_increment(
            inputs, warehouse, as_of, Quota(3, row_bytes=1)
        )
        return [
            code
            for (code,) in collect_sorted(outcomes_df.filter("rows_added > 0"), "code")
        ]

    assert ingest_and_get_loaded_codes(AS_OF) == ["1", "3"]
    assert ingest_and_get_loaded_codes(at("2024-01-10 18:00")) == []
    assert ingest_and_get_loaded_codes(at("2024-01-11 07:00")) == ["4"]


def test_ingest_and_report_scan_store_once(inputs, warehouse, monkeypatch):
    table, scans = warehouse.minutes.table, []
    original_read = table.read
    monkeypatch.setattr(table, "read", lambda: scans.append(1) or original_read())
    outcomes_df = ingest.ingest_increment(inputs, warehouse, AS_OF)
    report_df = ingest.with_stored_totals(outcomes_df.select("code"), warehouse.minutes)
    assert (
        collect_sorted(report_df, "code", "rows_stored") == EXPECTED_ROW_COUNTS[:-1]
        and len(scans) == 1
    )


def test_daily_update_builds_daily_bars_after_ingest_failure_and_recovers(
    inputs, warehouse, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(warehouse.minutes, "replace_minutes", fail)
        assert ingest.daily_update(inputs, warehouse, AS_OF) == ["ingest"]
    assert collect_sorted(warehouse.run_failures.read()) == [
        (AS_OF, "ingest", "OSError: planned failure")
    ]
    assert warehouse.daily.read().count() == 10

    assert ingest.daily_update(inputs, warehouse, AS_OF) == []
    assert rows_stored(warehouse) == EXPECTED_ROW_COUNTS
    assert collect_sorted(warehouse.daily.read(), "volume") == [(1,)] * 12


def test_each_response_is_stored_or_rejected_exactly_once(
    spark, awkward_folder, warehouse
):
    responses_df = Inputs(spark, awkward_folder).replies
    ingest.append_replies(responses_df.filter("run_id < 5"), warehouse)
    ingest.append_replies(responses_df, warehouse)

    stored_df = warehouse.reply_bars.read()
    rejected_df = warehouse.refused_replies.read()
    processed_df = (
        stored_df.filter("bar_no = 1")
        .select("response_id")
        .union(rejected_df.select("response_id"))
    )
    assert collect_sorted(processed_df) == collect_sorted(responses_df, "response_id")
    assert {row["status"] for row in rejected_df.collect()} == {
        "failed",
        "ragged",
        "empty",
        "misfit",
    }
