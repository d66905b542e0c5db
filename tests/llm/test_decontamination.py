import random
import re

import pyarrow as pa
import pytest

from candlemill.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    make_documents_df,
    make_df,
    edge_case_rows,
    sort_rows,
    generate_text,
    collect_sorted,
)

COLUMNS = "doc_id", "item_id", "shared", "item_size"


def make_benchmark_df(spark, rows):
    return make_df(spark, rows, item_id=pa.int64(), text=pa.string())


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def brute_force_matches(docs, items):
    item_shingles = [(item_id, shingles(text)) for item_id, text in set(items)]
    doc_shingles = [(doc_id, shingles(text)) for doc_id, text in docs]
    pairs = (
        (d, i, len(doc_set & item_set), len(item_set))
        for d, doc_set in doc_shingles
        for i, item_set in item_shingles
        if item_set
    )
    return sort_rows(pair for pair in pairs if pair[2] / pair[3] >= 0.8)


def make_leaked_variant(text, rng):
    """Return the text verbatim, reformatted, with a word replaced, truncated, or split far apart."""
    words = text.split()
    middle = len(words) // 2
    word_index = rng.randrange(len(words))
    return rng.choice(
        [
            text,
            ",\n".join(words).upper(),
            " ".join([*words[:word_index], "changed", *words[word_index + 1 :]]),
            " ".join(words[: len(words) * 5 // 6]),
            " ".join(
                [*words[middle:], generate_text(word_index, 3000), *words[:middle]]
            ),
        ]
    )


@pytest.mark.parametrize("shard_bytes", [1 << 20, 3000])
def test_contamination_matches_brute_force_across_item_sizes(spark, shard_bytes):
    rng = random.Random(5)
    items = [
        (i, generate_text(500 + i, n))
        for i, n in enumerate([5, 6, 9, 14, 19, 20, 36, 60, 140, 700] * 2)
    ]
    leaks = {i: make_leaked_variant(rng.choice(items)[1], rng) for i in range(10, 160)}
    docs = [
        (
            i,
            f"{generate_text(i, rng.choice([0, 30, 4000]))} {leaks[i]}. {generate_text(-i, 9)}",
        )
        for i in leaks
    ]
    matches = find_contamination(
        make_documents_df(spark, docs),
        make_benchmark_df(spark, items),
        shard_bytes=shard_bytes,
    )
    expected = brute_force_matches(docs, items)
    assert 60 < len(expected) < len(docs)
    assert collect_sorted(matches, *COLUMNS) == expected


def test_handles_edge_case_documents_and_items(spark):
    tail = " ".join(generate_text(-1, 30_000).split()[-9:])
    items = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "Yes, sir"),
        (5, tail),
        (5, tail),
        (None, generate_text(-2, 40)),
    ]
    docs = [
        *edge_case_rows(),
        (1, "yes sir"),
        (2, "well yes sir it is so"),
        (None, tail),
    ]
    matches = collect_sorted(
        find_contamination(
            make_documents_df(spark, docs), make_benchmark_df(spark, items)
        ),
        *COLUMNS,
    )
    assert matches == brute_force_matches(docs, items)
    assert [row[:2] for row in matches] == [
        (1, 4),
        (9004, 5),
        (9005, None),
        (9005, None),
        (None, 5),
    ]


def test_only_contaminated_rows_are_dropped(spark):
    item = generate_text(1, 14)
    at_threshold, below_threshold = (
        " ".join(item.split()[:n_words]) for n_words in (12, 11)
    )
    clean_rows = [*edge_case_rows(), (3, below_threshold)]
    docs = make_documents_df(
        spark, [*clean_rows, (1, f"Q: {item}"), (2, at_threshold), (None, item)]
    )
    result = drop_contaminated(docs, make_benchmark_df(spark, [(1, item)]))
    assert result.columns == docs.columns and collect_sorted(
        result, "doc_id", "text"
    ) == sort_rows(clean_rows)


def test_handles_empty_tables(spark):
    assert find_contamination(
        make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a b")])
    ).isEmpty()
    assert (
        drop_contaminated(
            make_documents_df(spark, edge_case_rows()), make_benchmark_df(spark, [])
        ).count()
        == 8
    )
