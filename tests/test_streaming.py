"""Test streaming jobs under restarts, batch replays, redeliveries and late-arriving bars."""

import math
import re
from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from candlemill.functions.times import timestamp_ntz_lit
from candlemill.operators import partitioning
from candlemill.sources.minute_store import MinuteStore
from candlemill.streaming import feed, ingest
from candlemill.streaming.alerts import PriceAlerts, QualityAlerts
from candlemill.streaming.bars import DailyBars, IndexComparison, SlidingBars
from candlemill.streaming.ingest import StreamIngest
from candlemill.streaming.quotes import ActivitySessions, QuoteBoard
from tests.builders import at, make_bar, make_bars_df, make_df, collect_sorted


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Return a function that writes bars to the landing directory and runs a job on them.

    `crash_after` is an optional (object, method name) pair. If set, the first run fails right
    after that method returns, so that Spark replays the batch on restart.
    """
    landing_path = str(tmp_path / "landing")

    def run(job, rows, crash_after=None):
        make_bars_df(spark, rows).coalesce(1).write.parquet(landing_path, mode="append")
        if crash_after:
            original_method = getattr(*crash_after)

            def call_then_fail(*args):
                original_method(*args)
                raise OSError("planned failure")

            with monkeypatch.context() as patch:
                patch.setattr(*crash_after, call_then_fail)
                with pytest.raises(StreamingQueryException, match="planned failure"):
                    job.catch_up(feed.read_feed(spark, landing_path))
        job.catch_up(feed.read_feed(spark, landing_path))
        return job.read()

    return run


def test_ingest_stores_first_arrival_of_each_new_bar(spark, warehouse, folder, deliver):
    store = warehouse.minutes
    store.load(make_bars_df(spark, [make_bar("2024-01-05 09:01", 1.0)]))
    job = StreamIngest(spark, folder, store, make_df(spark, [("0050",)], "code string"))
    ineligible_bars = [
        make_bar("2024-01-05 09:01", code="7"),
        make_bar("2018-12-06 09:01"),
        make_bar(None),
    ]
    initial_bars = [
        make_bar("2024-01-05 09:01"),
        make_bar("2024-01-05 09:02", 2.0),
        make_bar("2024-01-05 09:02"),
    ]

    deliver(job, ineligible_bars + initial_bars, crash_after=(job, "process"))
    ingested_df = deliver(
        job,
        [
            make_bar("2024-01-05 09:02", seq=10),
            make_bar("2019-01-02 09:01", 0.0, seq=11),
        ],
    )

    assert collect_sorted(ingested_df, "close") == [(0.0,), (2.0,)]
    assert collect_sorted(store.read(), "close") == [(0.0,), (1.0,), (2.0,)]


def count_scanned_rows(df):
    """Execute `df` and return the number of rows decoded by the Parquet reader."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_rows_scanned_per_batch_do_not_grow_with_history(spark, tmp_path, monkeypatch):
    latest_ts = at("2024-01-05 13:30")
    codes_df = make_df(spark, [("0050",)], "code string")
    late_df = make_bars_df(
        spark,
        [make_bar(latest_ts - timedelta(seconds=seconds)) for seconds in (30, 60)],
    )

    def measure_batch_scan(history_minutes):
        store = MinuteStore(spark, f"{tmp_path}/{history_minutes}")
        read_calls = []
        ts = F.timestamp_add("MINUTE", -F.col("id"), timestamp_ntz_lit(latest_ts))
        store.load(
            spark.range(history_minutes)
            .join(late_df.limit(1))
            .withColumns({"seq": -F.col("id"), "ts": ts})
        )
        job = StreamIngest(spark, f"{tmp_path}/job", store, codes_df)
        job.process(make_bars_df(spark, [make_bar("2024-01-08 09:01")]), 0)
        read_around = store.read_around
        monkeypatch.setattr(store, "read", None)
        monkeypatch.setattr(
            store,
            "read_around",
            lambda days: read_calls.append(days) or read_around(days),
        )
        job.process(late_df, 1)
        assert job.read().count() == 2
        return sum(count_scanned_rows(read_around(days)) for days in read_calls)

    # Parquet data skipping works at page granularity (20,000 rows).
    assert measure_batch_scan(50_000) < 21_000 and measure_batch_scan(500_000) < 21_000


def test_ingest_compacts_only_its_own_batches(spark, warehouse, folder, monkeypatch):
    monkeypatch.setattr(ingest, "MERGED_BATCHES", 2)
    store = warehouse.minutes
    store.append_minutes(make_bars_df(spark, [make_bar("2024-01-05 09:00")]))
    job = StreamIngest(spark, folder, store, make_df(spark, [("0050",)], "code string"))
    for batch_id in range(3):
        job.process(
            make_bars_df(
                spark, [make_bar(f"2024-01-05 09:0{n}") for n in range(batch_id + 2)]
            ),
            batch_id,
        )

    assert [(batch.first, batch.number) for batch in store.table.batches()] == [
        (1, 1),
        (2, 4),
        (5, 5),
    ]
    assert job.read().count() == 3 and collect_sorted(
        store.watermarks(), "rows_stored"
    ) == [(4,)]


def test_daily_bars_are_published_when_complete_and_updated_by_late_bars(
    spark, folder, deliver
):
    job = DailyBars(spark, folder)
    first_bar = make_bar("2024-01-02 09:01", 10.0, seq=1)
    columns = ("trade_date", "close", "volume", "ema5")

    daily_df = deliver(job, [first_bar, make_bar("2024-01-03 09:01", 20.0, seq=2)])
    assert collect_sorted(daily_df, *columns) == [(date(2024, 1, 2), 10.0, 1, 10.0)]

    daily_df = deliver(
        job,
        [make_bar("2024-01-04 09:01", code="7", seq=3)],
        crash_after=(job, "process"),
    )
    assert collect_sorted(daily_df, *columns)[1:] == [(date(2024, 1, 3), 20.0, 1, 16.0)]

    late_bar = make_bar("2024-01-02 13:30", 15.0, seq=4)
    daily_df = deliver(
        job, [first_bar, late_bar], crash_after=(job.summaries, "append")
    )
    assert collect_sorted(daily_df, *columns) == [
        (date(2024, 1, 2), 15.0, 2, 15.0),
        (date(2024, 1, 3), 20.0, 1, 18.0),
    ]


def test_rejected_bar_is_counted_and_quarantined_once(spark, folder, deliver):
    job = QualityAlerts(spark, folder)
    valid_bars = [make_bar(f"2024-01-02 09:{seq:02}", seq=seq) for seq in range(1, 20)]
    rejected_bar = make_bar("2024-01-02 09:59", high=1.0, seq=20)

    hourly_df = deliver(
        job, [*valid_bars[:18], rejected_bar, rejected_bar], crash_after=(job, "add")
    )
    assert (
        collect_sorted(hourly_df)
        == collect_sorted(job.hours.read())
        == [(at("2024-01-02 09:00"), 19, 0, 1, 20, True)]
    )

    hourly_df = deliver(job, [valid_bars[18], rejected_bar])
    assert collect_sorted(hourly_df) == [(at("2024-01-02 09:00"), 20, 0, 1, 20, False)]
    assert collect_sorted(job.quarantine.read(), "seq") == [(20,)]


def test_batch_compaction_preserves_job_results(spark, folder, deliver, monkeypatch):
    monkeypatch.setattr(feed, "MERGED_BATCHES", 2)
    job = SlidingBars(spark, folder)
    first_bar = make_bar("2024-01-02 09:04", 10.0, seq=1)
    second_bar = make_bar("2024-01-02 09:05", 20.0, seq=2)

    deliver(job, [first_bar])
    deliver(job, [first_bar])
    deliver(job, [first_bar, second_bar], crash_after=(job, "add"))
    for table in (job.summaries, job.seen):
        assert [(batch.first, batch.number) for batch in table.batches()] == [
            (1, 3),
            (4, 4),
        ]

    assert collect_sorted(
        deliver(job, [second_bar]), "window_start", "bar_count", "vwap"
    ) == [
        (at("2024-01-02 08:50"), 1, 10.0),
        (at("2024-01-02 08:55"), 2, 15.0),
        (at("2024-01-02 09:00"), 2, 15.0),
        (at("2024-01-02 09:05"), 1, 20.0),
    ]


def test_sliding_bars_shuffle_before_exploding_into_windows(
    spark, folder, monkeypatch, capsys
):
    job = SlidingBars(spark, folder)
    monkeypatch.setattr(job.summaries, "append", lambda df, label: df.explain())
    original_conf = spark.conf.getAll

    job.process(
        make_bars_df(
            spark, [make_bar("2024-01-02 09:01"), make_bar("2024-01-02 09:06")]
        ),
        0,
    )

    plan_nodes = re.findall(
        r"\w+Aggregate|Sort|Generate|Expand|Exchange", capsys.readouterr().out
    )
    assert plan_nodes == ["SortAggregate", "Sort", "Generate", "Exchange"]
    assert spark.conf.getAll == original_conf


def test_deduplication_joins_only_rows_overlapping_seen_seq_range(
    spark, folder, monkeypatch, capsys
):
    job, added_dfs = SlidingBars(spark, folder), []
    monkeypatch.setattr(
        job, "add", lambda batch_df, batch_id: added_dfs.append(batch_df)
    )

    def process_batch(*seqs):
        rows = [make_bar("2024-01-02 09:01", seq=seq) for seq in seqs]
        job.process(make_bars_df(spark, rows), len(added_dfs))
        added_dfs[-1].explain()
        return [
            seq for (seq,) in collect_sorted(added_dfs[-1], "seq")
        ], capsys.readouterr().out

    process_batch(-2, 0)
    assert process_batch(None, -1, 0, 1)[0] == [None, -1, 1]
    new_seqs, plan = process_batch(2, 4, 4)
    assert new_seqs == [2, 4] and "Join" not in plan
    new_seqs, plan = process_batch(3, 4, 5)
    assert new_seqs == [3, 5] and plan.index("Union") < plan.index("Join")


@pytest.mark.parametrize("task_rows", [100, 1], ids=["usual", "crowded"])
def test_sliding_bars_count_malformed_messages_once(
    spark, folder, monkeypatch, task_rows
):
    monkeypatch.setattr(partitioning, "TASK_ROWS", task_rows)
    rows = [
        make_bar("2024-01-02 23:59", seq=1),
        make_bar("2024-01-02 23:59", seq=1, open=None),
        make_bar("2024-01-03 00:00", 20.0, seq=2, amount=math.nan),
        make_bar("2024-01-03 00:00", None, code=None, seq=3, volume=None),
        make_bar(None, seq=4),
    ]
    job = SlidingBars(spark, folder)
    for batch_id, batch in enumerate([rows * 2, [], rows]):
        job.process(job.select(make_bars_df(spark, batch)), batch_id)

    window_starts = [
        at("2024-01-02 23:45") + timedelta(minutes=5 * step) for step in range(4)
    ]
    assert collect_sorted(job.read()) == [
        *((None, start, 1, None, None, 0, None) for start in window_starts[1:]),
        ("0050", window_starts[0], 2, 10.0, 10.0, 2, 10.0),
        *(("0050", start, 3, 20.0, 10.0, 3, 10.0) for start in window_starts[1:3]),
        ("0050", window_starts[3], 1, 20.0, 20.0, 1, None),
    ]


def test_watermark_drops_duplicates_and_bars_beyond_max_lateness(
    spark, folder, deliver
):
    job = ActivitySessions(spark, folder, max_lateness="2 days")
    latest_bar = make_bar("2024-01-09 09:01", seq=1)
    deliver(job, [latest_bar], crash_after=(job, "process"))
    sessions_df = deliver(
        job,
        [
            latest_bar,
            make_bar("2024-01-08 09:01", seq=2),
            make_bar("2024-01-02 09:01", seq=3),
        ],
    )

    assert collect_sorted(sessions_df, "first_ts", "bar_count") == [
        (at("2024-01-08 09:01"), 1),
        (at("2024-01-09 09:01"), 1),
    ]
    assert not job.seen.batches()


def test_late_bar_merges_two_sessions(spark, folder, deliver):
    job = ActivitySessions(spark, folder)
    times = ("09:00", "10:00", "10:30:01")
    assert deliver(job, [make_bar(f"2024-01-02 {time}") for time in times]).count() == 3

    assert collect_sorted(
        deliver(job, [make_bar("2024-01-02 09:30", volume=None, seq=9)])
    ) == [
        ("0050", at("2024-01-02 09:00"), at("2024-01-02 10:00"), 3, 2),
        ("0050", at("2024-01-02 10:30:01"), at("2024-01-02 10:30:01"), 1, 1),
    ]


def test_quote_board_applies_corrections_and_ignores_stale_bars(spark, folder, deliver):
    job = QuoteBoard(spark, folder)
    incorrect_bar = make_bar("2024-01-03 09:01", 99.0, volume=50, seq=1)
    deliver(
        job,
        [
            incorrect_bar,
            make_bar("2024-01-03 09:02", 11.0),
            make_bar("2024-01-02 09:01", 5.0, "7"),
        ],
    )
    next_batch = [
        make_bar("2024-01-03 09:01", 10.0, seq=4),
        make_bar("2024-01-02 13:30", 1.0, seq=5),
        incorrect_bar,
    ]

    assert collect_sorted(deliver(job, next_batch, crash_after=(job, "process"))) == [
        ("0050", at("2024-01-03 09:02"), 11.0, 10.0, 11.0, 10.0, 2),
        ("7", at("2024-01-02 09:01"), 5.0, 5.0, 5.0, 5.0, 1),
    ]


def test_price_alerts_fire_exactly_once_and_ignore_late_bars(spark, folder, deliver):
    job = PriceAlerts(spark, folder)
    deliver(
        job, [make_bar("2024-01-02 09:01", 100.0), make_bar("2024-01-02 09:05", 105.0)]
    )
    late_bars = [
        make_bar("2024-01-02 09:03", 1.0, seq=3),
        make_bar("2024-01-02 09:05", 1.0, seq=4),
    ]
    jump_bar = make_bar("2024-01-03 09:01", 210.0, seq=5)

    deliver(job, [*late_bars, jump_bar], crash_after=(job.alerts, "append"))
    alerts_df = deliver(
        job, [jump_bar, make_bar("2024-01-03 09:02", 211.0, seq=6)], (job, "process")
    )

    assert collect_sorted(alerts_df) == [
        (5, "0050", jump_bar["ts"], 210.0, at("2024-01-02 09:05"), 105.0, 1.0)
    ]


def test_index_comparison_handles_index_bar_arriving_after_stock_bar(
    spark, folder, deliver
):
    job = IndexComparison(spark, folder)
    move_columns = ("stock_move", "index_move", "excess_move")
    stock_bar = make_bar("2024-01-02 09:01", high=15.0, close=15.0)
    index_bar = make_bar("2024-01-02 09:29", code="001", high=12.5, close=12.5, seq=2)

    assert collect_sorted(deliver(job, [stock_bar]), *move_columns) == [
        (0.5, None, None)
    ]
    assert collect_sorted(deliver(job, [index_bar]), *move_columns) == [
        (0.5, 0.25, 0.25)
    ]
