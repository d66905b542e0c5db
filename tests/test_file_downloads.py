"""Tests for downloads into a folder of minute files and the file-based daily run."""

import pytest

from candlemill.operators.fetching import Quota
from candlemill.plans.file_downloads import (
    daily_run_on_files,
    download_into_minute_files,
)
from candlemill.plans.files import first_load_to_files, read_daily
from candlemill.sources.inputs import Inputs
from tests.builders import (
    at,
    make_bar,
    assign_seq,
    read_files,
    stock,
    collect_sorted,
    write_files,
    write_inputs,
)
from tests.test_files import HEADER, LINE

AS_OF = at("2024-01-10 15:00")
OLD, NEW = (
    f"{nanos},2.0,3.0,2.0,2.0,1,2.0\n"
    for nanos in (1704186060 * 10**9, 1704272460 * 10**9)
)

# The corruption in these files is synthetic.
FILES = {
    "1_min.csv": HEADER + LINE.rstrip(),
    "2_min.csv": "Volume,High,ts,Low,Close,Open\r\n5,1,2024-01-02 09:01:00,1,1,1\r\n",
    "3_min.csv": HEADER.replace("Amount", "Ticks") + LINE,
    "4_min.csv": HEADER + "17041",
    "4_min.csv.bak": "an older one\n",
    "5_min.csv": HEADER + LINE + ",1,1,1,1,1,1\n",
    "7_min.csv": HEADER + LINE,
    "delisted_min.csv": "left alone\n",
}


@pytest.fixture
def inputs(spark, tmp_path):
    feed = [
        make_bar(f"2024-01-0{day} 09:01", 2.0, code, high=3.0)
        for code in "123456"
        for day in (3, 2)
    ]
    tables = {
        "feed_bars": assign_seq(feed),
        "contract_catalog": assign_seq(list(map(stock, "1234567"))),
    }
    return Inputs(spark, write_inputs(tmp_path / "inputs", **tables))


def test_download_appends_in_existing_file_layout_and_is_idempotent(
    inputs, warehouse, tmp_path
):
    folder = write_files(tmp_path / "data", FILES)
    outcomes_df = download_into_minute_files(inputs, folder, warehouse, AS_OF)
    assert collect_sorted(outcomes_df, "code", "status", "set_aside", "rows_added") == [
        ("1", "appended", False, 1),
        ("2", "appended", False, 1),
        ("3", "refused", False, 0),
        ("4", "loaded", True, 2),
        ("5", "loaded", True, 2),
        ("6", "loaded", False, 2),
        ("7", "no_data", False, 0),
    ]

    download_into_minute_files(inputs, folder, warehouse, AS_OF)
    assert read_files(folder) == {
        **FILES,
        "1_min.csv": HEADER + LINE + NEW,
        "2_min.csv": FILES["2_min.csv"] + "1,3.0,1704272460000000000,2.0,2.0,2.0\n",
        **{f"{code}_min.csv": HEADER + OLD + NEW for code in "456"},
        **{f"{code}_min.csv.bak": FILES[f"{code}_min.csv"] for code in "45"},
    }


def test_download_appends_one_part_file_to_multipart_output(
    inputs, warehouse, tmp_path
):
    folder = tmp_path / "data"
    first_load_to_files(inputs, str(folder), warehouse, at("2024-01-02 15:00"))
    for _ in range(2):
        download_into_minute_files(inputs, str(folder), warehouse, AS_OF)
    assert list(read_files(folder / "1_min.csv").values()) == ["", HEADER + OLD, NEW]


def test_write_failure_does_not_block_other_files_or_conversion(
    spark, inputs, warehouse, tmp_path
):
    folder = write_files(tmp_path / "data", {"2_min.csv/in the way": "kept\n"})
    assert daily_run_on_files(inputs, folder, folder, warehouse, AS_OF) == ["download"]

    assert collect_sorted(
        warehouse.file_downloads.read().filter("status = 'failed'"), "code"
    ) == [("2",)]
    assert read_files(f"{folder}/2_min.csv") == {"in the way": "kept\n"}
    assert collect_sorted(read_daily(spark, folder).groupBy("code").count()) == [
        (c, 2) for c in "13456"
    ]
    assert warehouse.names.read().count() == 7


def test_runs_create_missing_folder_and_share_daily_quota(
    spark, inputs, warehouse, tmp_path
):
    minute_dir = str(tmp_path / "new" / "data")
    daily_dir = str(tmp_path / "daily")

    def run_and_get_volumes(as_of):
        assert not daily_run_on_files(
            inputs, minute_dir, daily_dir, warehouse, as_of, Quota(3, row_bytes=1)
        )
        return dict(
            collect_sorted(read_daily(spark, daily_dir).groupBy("code").sum("volume"))
        )

    assert (
        run_and_get_volumes(AS_OF)
        == run_and_get_volumes(at("2024-01-10 18:00"))
        == {"1": 2, "2": 2}
    )
    assert run_and_get_volumes(at("2024-01-11 15:00")) == dict.fromkeys("1234", 2)
