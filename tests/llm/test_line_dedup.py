import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candlemill.llm import line_matching
from candlemill.llm.edit_distance import bounded_edit_distance
from candlemill.llm.line_dedup import find_duplicate_lines, remove_lines
from candlemill.llm.segment_index import num_index_entries, probe_plan
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    make_documents_df,
    edge_case_rows,
    sort_rows,
    generate_text,
    collect_sorted,
)

COLUMNS = "doc_id", "line_no", "source_doc_id", "source_line_no", "edits"


def levenshtein(first, second):
    row = list(range(len(second) + 1))
    for i, a in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(second, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def apply_random_edits(text, n_edits, rng, alphabet="abé𝒳 "):
    for _ in range(n_edits):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randrange(2) :]
    return text


def brute_force_duplicates(rows, max_edits, min_length, distance_fn=levenshtein):
    numbered_lines = (
        (i, n, line) for i, text in rows for n, line in enumerate(text.split("\n"))
    )
    first_occurrences, duplicates = {}, []
    for doc_id, line_no, line in sorted(
        entry for entry in numbered_lines if entry[2].strip()
    ):
        if line in first_occurrences:
            duplicates.append((doc_id, line_no, *first_occurrences[line], 0))
            continue
        for candidate, source in first_occurrences.items():
            if (
                min(len(line), len(candidate)) >= min_length
                and abs(len(line) - len(candidate)) <= max_edits
            ):
                if (edits := distance_fn(line, candidate)) <= max_edits:
                    duplicates.append((doc_id, line_no, *source, edits))
                    break
        first_occurrences[line] = doc_id, line_no
    return sort_rows(duplicates)


@settings(max_examples=1500, deadline=None)
@given(st.text("ab𝒳", max_size=14), st.text("ab𝒳", max_size=14), st.integers(0, 6))
def test_bounded_edit_distance_matches_full_levenshtein(first, second, limit):
    distance = levenshtein(first, second)
    assert bounded_edit_distance(first, second, limit) == (
        distance if distance <= limit else None
    )


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3, 5])
def test_longer_line_always_probes_indexed_segment_of_shorter_line(max_edits):
    rng = random.Random(max_edits)
    min_length = max_edits + 1
    for _ in range(3000):
        line = "".join(
            chr(rng.randrange(200, 900))
            for _ in range(rng.randint(2 * min_length, 300))
        )
        shorter, longer = sorted(
            [line, apply_random_edits(line, max_edits, rng)], key=len
        )
        index, probes = (
            [
                (text[start:end], segment_no)
                for start, end, segment_no in probe_plan(
                    len(text), max_edits, min_length
                )
            ]
            for text in (shorter, longer)
        )
        assert set(index[: num_index_entries(max_edits)]) & set(probes)
        assert bounded_edit_distance(shorter, longer, max_edits) is not None


@pytest.mark.parametrize("part_lines", [2048, 3])
def test_duplicates_match_brute_force_with_and_without_bucket_splitting(
    spark, part_lines
):
    rng = random.Random(1)
    originals = [generate_text(seed, rng.randint(2, 9)) for seed in range(10)] + [
        "a" * 30,
        "",
    ]
    lines = [
        apply_random_edits(rng.choice(originals), rng.randrange(5), rng)
        for _ in range(240)
    ]
    rows = [(1000 - i, "\n".join(lines[4 * i : 4 * i + 4])) for i in range(60)]
    duplicates_df = find_duplicate_lines(
        make_documents_df(spark, rows), part_lines=part_lines
    )
    expected = brute_force_duplicates(rows, max_edits=3, min_length=24)
    assert {row[-1] for row in expected} == {0, 1, 2, 3}
    assert collect_sorted(duplicates_df, *COLUMNS) == expected


@pytest.mark.parametrize(
    "field_length", [4, 16], ids=["mostly close", "mostly far apart"]
)
def test_templated_lines_avoid_all_pairs_comparison(spark, monkeypatch, field_length):
    rng = random.Random(2)
    fields = ["".join(rng.choices("0123456789", k=field_length)) for _ in range(1200)]
    fields += [apply_random_edits(field, 3, rng) for field in fields[:50]] + [""]
    rows = list(
        enumerate(f"Your order has the number {field} with us." for field in fields)
    )
    original_tiled, tile_dfs = line_matching.tiled, []
    monkeypatch.setattr(
        line_matching,
        "tiled",
        lambda *args: tile_dfs.append(original_tiled(*args)) or tile_dfs[-1],
    )

    duplicates_df = find_duplicate_lines(make_documents_df(spark, rows), part_lines=30)
    expected = brute_force_duplicates(
        rows, 3, 24, lambda a, b: bounded_edit_distance(a, b, 3) or 4
    )
    assert len(expected) >= 50 and collect_sorted(duplicates_df, *COLUMNS) == expected
    # Comparing all pairs of bucket parts would replicate each line to 80 tiles.
    assert sum(df.count() for df in tile_dfs) < 15 * len(rows)


def test_counts_edits_anywhere_in_very_long_line(spark):
    line = generate_text(1, 20_000)
    within_limit = "X" + line[:60_000] + line[60_001:] + "Y"
    over_limit = line[:-4] + "WXYZ"
    duplicates_df = find_duplicate_lines(
        make_documents_df(spark, [(1, line), (2, within_limit), (3, over_limit)])
    )
    assert collect_sorted(duplicates_df, *COLUMNS) == [(2, 0, 1, 0, 3)]


def test_remove_lines_preserves_first_occurrences_blank_lines_edge_cases_and_other_columns(
    spark,
):
    notice = "All rights reserved by the publisher."
    unique_line = generate_text(5, 12)
    rows = [
        (1, f"{notice}\n\nYes.\n\nYes."),
        (2, f"{unique_line}\n{notice[:-1]}!\nYet.\n"),
        (3, notice),
        (3, notice),
        (3, "The same id, with a line of its own."),
        (None, notice),
    ]
    docs_df = make_documents_df(spark, rows + edge_case_rows())
    result_df = remove_lines(docs_df, find_duplicate_lines(docs_df), report="removed")
    expected = [
        (1, f"{notice}\n\nYes.\n"),
        (2, f"{unique_line}\nYet.\n"),
        (3, ""),
        (3, ""),
        *rows[4:],
    ]
    assert collect_sorted(result_df, "doc_id", "text") == sort_rows(
        expected + edge_case_rows()
    )
    second_doc = result_df.filter("doc_id = 2").first()
    assert [tuple(entry) for entry in second_doc.removed] == [(1, 1, 0, 1)]
    assert tuple(second_doc)[2:-1] == CLASHING_COLUMNS


def test_downstream_filter_does_not_recompute_split(spark, capsys):
    docs_df = make_documents_df(spark, [(1, "a\nb\n" * 50_000)])
    result_df = remove_lines(
        docs_df, find_duplicate_lines(docs_df), drop_emptied=True
    ).filter("text <> ''")
    result_df.explain("formatted")
    assert capsys.readouterr().out.count("split(") == 1
    assert collect_sorted(result_df, "text") == [("a\nb\n",)]


def test_empty_input_returns_empty_result(spark):
    docs_df = make_documents_df(spark, [])
    result_df = remove_lines(docs_df, find_duplicate_lines(docs_df))
    assert result_df.columns == docs_df.columns and result_df.isEmpty()
