import random
import re
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from candlemill.llm import simhash
from tests.llm.corpus import (
    make_documents_df,
    make_df,
    edge_case_rows,
    sort_rows,
    generate_text,
    collect_sorted,
)
from tests.llm.test_components import brute_force_components


def reference_fingerprint(text):
    """Compute the unsigned SimHash fingerprint directly from its definition."""
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words
    ]
    bit_strings = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*bit_strings)),
        2,
    )


def brute_force(rows):
    """Return `(doc_id, unsigned fingerprint, component_id)` rows by comparing all pairs."""
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    pairs = combinations([entry for entry in fingerprints if entry[0] is not None], 2)
    roots = brute_force_components(
        (a, b) for (a, x), (b, y) in pairs if (x ^ y).bit_count() <= 2
    )
    return sort_rows(
        (doc_id, fingerprint, roots.get(doc_id, doc_id))
        for doc_id, fingerprint in fingerprints
    )


def generate_near_duplicates():
    rng = random.Random(8)
    for doc_id in range(90):
        words = generate_text(doc_id % 3 and doc_id % 10, 500).split()
        words[rng.randrange(500)] = rng.choice(["changed", "other"])
        yield doc_id, " ".join(words)


@given(st.text("aAÉé \t\n\x0b\x1c\x85\xa0", max_size=30))
def test_fingerprint_matches_reference_implementation(text):
    assert simhash.text_fingerprint(
        text.encode(), 3
    ) % 2**64 == reference_fingerprint(text)


def test_components_match_brute_force(spark):
    rows = [*generate_near_duplicates(), *edge_case_rows()]
    actual = simhash.simhash_components(make_documents_df(spark, rows)).collect()
    assert sort_rows(
        (i, fingerprint % 2**64, root) for i, fingerprint, root in actual
    ) == brute_force(rows)
    assert 15 < len({root for *_, root in actual}) < 80


@pytest.mark.parametrize(
    "max_distance, max_bucket", [(0, 512), (2, 512), (2, 8), (3, 16)]
)
def test_finds_all_similar_pairs_when_oversized_buckets_are_split(
    spark, max_distance, max_bucket
):
    rng = random.Random(9)
    base_fingerprint = rng.getrandbits(64)
    flippable_bits = [0, 1, 2, 5, 10, 15, 20, 31, 32, 60, 62, 63]
    fingerprints = list(
        {
            base_fingerprint
            ^ sum(1 << bit for bit in rng.sample(flippable_bits, n % 5))
            for n in range(300)
        }
    )
    rows = [
        (node, value - (value >> 63 << 64)) for node, value in enumerate(fingerprints)
    ]
    fingerprints_df = make_df(spark, rows, node=pa.int64(), fingerprint=pa.int64())
    pairs = combinations(range(len(fingerprints)), 2)
    expected = {
        (b, a)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    }
    assert (
        set(
            collect_sorted(
                simhash.find_similar_fingerprints(
                    fingerprints_df, max_distance, max_bucket
                )
            )
        )
        == expected
    )


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 50)
    docs_df = make_documents_df(
        spark, [(2, text), (1, text.upper()), (None, text), *edge_case_rows()]
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted(deduplicated_df, "doc_id") == [
        (1,),
        (9000,),
        (9003,),
        (9004,),
        (9005,),
        (None,),
        (None,),
    ]


def test_empty_input_returns_empty_result(spark):
    assert simhash.drop_near_duplicates(make_documents_df(spark, [])).isEmpty()
