"""Tests for the contract catalog, category maps and the symbol universe built from them."""

import json
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candlemill.operators.universe import (
    build_universe,
    flatten_category_maps,
    order_by_code,
)
from candlemill.plans.ingest import write_symbol_names
from candlemill.queries.catalog import load_category_maps
from candlemill.schemas import CATEGORY_FILES, CONTRACTS
from candlemill.sources.inputs import Inputs, scan_categories, scan_contracts
from tests.builders import make_df, assign_seq, stock, collect_sorted

CATALOG = assign_seq(
    [
        stock("1101", "OTC", "02", name="Alpha OTC"),
        stock("1101", name="Alpha"),
        stock("0050", category="99", name="基金"),
        stock("1101B", name='Alpha "B",\npreferred'),
        stock("030001", category="00", name=None),
        stock("5001", "OTC"),
        stock("001", kind="index", category="00", name="Market"),
        stock("002", kind="index"),
    ]
)


def flatten_bodies(spark, bodies):
    """Flatten each category file body and return its rows without the file name column."""
    files_df = make_df(
        spark, [(str(n), body) for n, body in enumerate(bodies)], CATEGORY_FILES
    )
    rows = collect_sorted(flatten_category_maps(files_df))
    return [[row[1:] for row in rows if row[0] == str(n)] for n in range(len(bodies))]


@pytest.mark.parametrize(
    "category_map, codes",
    [
        (
            "{TSE: {'00': '期權', '01': 'cement'}, OTC: {'01': '期權'}}",
            "001 0050 1101 1101",
        ),
        ("{TSE: {'00': '期權'}}", "001 0050 1101 1101 5001"),
        (None, "001 0050 030001 1101 1101 5001"),
    ],
)
def test_category_exclusions_apply_per_exchange(spark, tmp_path, category_map, codes):
    if category_map:
        (tmp_path / "categories.json5").write_text(category_map, encoding="utf-8")
    categories_df = Inputs(spark, str(tmp_path)).categories
    universe_df = order_by_code(
        build_universe(make_df(spark, CATALOG, CONTRACTS), categories_df)
    )
    assert collect_sorted(universe_df, "sort_no", "code") == list(
        enumerate(codes.split(), 1)
    )


@pytest.mark.parametrize("body", ["", '{"TSE": {"00": "期'])
def test_malformed_category_file_raises(spark, tmp_path, body):
    (tmp_path / "map.json5").write_text(body, encoding="utf-8")
    with pytest.raises(ValueError, match="not a JSON5 map"):
        scan_categories(spark, str(tmp_path / "map.json5"))


def test_json5_syntax_is_decoded(spark):
    labels = {
        r"""'it\'s "so"'""": 'it\'s "so"',
        r'"// no /* comment */, }"': "// no /* comment */, }",
        r'"期權"': "期權",
        r'"\x41\v\0\q\t𠮷"': "A\v\0q\t𠮷",
        r'"\\x41\\"': "\\x41\\",
        '"one \\\r\nline\there"': "one line\there",
        '" 期權"': " 期權",
        '""': "",
        "null": None,
    }
    template = "﻿// it's a draft\n{{ $T_1 /* \"a */ : {{ '01' : {} , }} , }} // end"
    assert flatten_bodies(spark, [template.format(text) for text in labels]) == [
        [("$T_1", "01", label, label == "期權", "ok")] for label in labels.values()
    ]


def test_duplicate_keys_keep_last_value(spark):
    body = "{TSE: {a: 'lost', b: 'lost'}, OTC: {c: 'lost'}, TSE: {a: '期權', a: null}, OTC: {}}"
    assert flatten_bodies(spark, [body]) == [[("TSE", "a", None, False, "ok")]]


def test_overridden_values_only_require_valid_syntax(spark):
    valid = [
        "1",
        "-.5e3",
        "+0xFF",
        "NaN",
        "true",
        "null",
        "'{}'",
        "[]",
        "[1, {b: [null,],},]",
    ]
    malformed = ["01", "1 2", "word", "[,]", "[1,,]", "{b}", "[}", ""]
    bodies = [
        f"{{TSE: {value}, TSE: {{a: {value}, a: 'x'}}}}" for value in valid + malformed
    ]
    statuses = [rows[0][-1] for rows in flatten_bodies(spark, bodies)]
    assert statuses == ["ok"] * len(valid) + ["unreadable"] * len(malformed)


def test_unquoted_keys_allow_escapes_and_combining_marks(spark):
    accented = "e\N{COMBINING ACUTE ACCENT}"
    body = f"{{T\\u0053E: {{{accented}: 'x', null: 'y'}}}}"
    entries = {row[:3] for row in flatten_bodies(spark, [body])[0]}
    assert entries == {("TSE", accented, "x"), ("TSE", "null", "y")}


def test_files_without_entries_report_missing_empty_or_unreadable(spark):
    # These malformed inputs are all synthetic.
    unreadable = [
        "",
        " ",
        "// only a comment",
        "null",
        '["TSE"]',
        "{TSE: {a: 'x'}",
        "{,}",
    ]
    unreadable += [
        "{TSE: {a: 'x'}} junk",
        "{TSE: {a: 'x',,}}",
        "{TSE: {a: 'x' b: 'y'}}",
    ]
    unreadable += ["{TSE: {a: 1}}", "{TSE: {a: {}}}", "{TSE: null}", "{TSE: {01: 'x'}}"]
    unreadable += [
        "{TSE: {a: 'x\ny'}}",
        "{TSE: {a: '\\u12'}}",
        "{TSE: {a: 'x'}} /* open",
    ]
    unreadable += [
        "{TSE: '{}'}",
        "'{}'",
        "{}, 'end']",
        "{} {}",
        "{},",
        "{A: {a: 'x'}, B: 1}",
    ]
    statuses = {None: "missing", "{}": "empty", "{TSE: {}, OTC: {},}": "empty"}
    statuses |= dict.fromkeys(unreadable, "unreadable")
    assert dict(zip(statuses, flatten_bodies(spark, list(statuses)))) == {
        body: [(None, None, None, False, status)] for body, status in statuses.items()
    }


_labels = st.dictionaries(
    st.text(max_size=4), st.none() | st.text(max_size=6), min_size=1
)
_maps = st.dictionaries(st.text(max_size=4), _labels, min_size=1)


@settings(max_examples=4, deadline=None, database=None)
@given(st.lists(_maps, min_size=5), st.booleans())
def test_json_maps_round_trip(spark, maps, ensure_ascii):
    results = flatten_bodies(
        spark, [json.dumps(m, ensure_ascii=ensure_ascii, indent=1) for m in maps]
    )
    for category_map, rows in zip(maps, results):
        entries = {
            (key, *entry)
            for key, labels in category_map.items()
            for entry in labels.items()
        }
        assert {row[:3] for row in rows} == entries and len(rows) == len(entries)


def test_every_category_file_has_one_status(spark, data_folder):
    statuses_df = (
        load_category_maps(spark, data_folder).select("file_name", "status").distinct()
    )
    files_df = Inputs(spark, data_folder).table("category_files")
    assert collect_sorted(statuses_df, "file_name") == collect_sorted(
        files_df, "file_name"
    )


@pytest.mark.parametrize("file_format", ["csv", "json", "orc"])
def test_catalog_round_trips_through_other_formats(spark, tmp_path, file_format):
    catalog_df = make_df(spark, CATALOG, CONTRACTS)
    path = str(tmp_path / "catalog")
    catalog_df.write.save(path, file_format, header=True, escape='"')
    assert collect_sorted(scan_contracts(spark, path, file_format)) == collect_sorted(
        catalog_df
    )


def test_names_are_written_as_utf8_json_in_code_order(spark, warehouse):
    write_symbol_names(
        make_df(spark, assign_seq([stock("9999")]), CONTRACTS), warehouse.names
    )
    write_symbol_names(make_df(spark, CATALOG, CONTRACTS), warehouse.names)

    (batch,) = warehouse.names.batches()
    text = "".join(
        part.read_text("utf-8") for part in sorted(Path(batch.path).glob("part-*"))
    )
    assert "基金" in text
    assert [
        (entry["code"], entry.get("name"))
        for entry in map(json.loads, text.splitlines())
    ] == [
        ("001", "Market"),
        ("0050", "基金"),
        ("030001", None),
        ("1101", "Alpha OTC"),
        ("1101B", 'Alpha "B",\npreferred'),
        ("5001", "Stock 5001"),
    ]
