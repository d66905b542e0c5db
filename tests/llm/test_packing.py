import os
import random
from collections import defaultdict
from pathlib import Path
from statistics import pstdev

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from candlemill.llm.encoding import Encoder
from candlemill.llm.packing import CostModel, balance_sequences, pack_documents
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    sort_rows,
    generate_text,
    collect_sorted,
)

TEXT_PIECES = [
    *"ab.,'s1é𝒳!  \n\t\r\x1c\x85\xa0",
    "\N{EM SPACE}",
    "<|endoftext|>",
    "the",
    "'ll",
]


def tokenizer_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    spec = Path(tokenizer_path(request.param)).read_text(encoding="utf-8")
    return Encoder(spec), Tokenizer.from_str(spec)


def get_contiguous_lengths(pieces):
    """Assert that `(key, start, length)` pieces are contiguous and return the total length per key."""
    end_offsets = defaultdict(int)
    for key, start, length in sorted(pieces):
        assert start == end_offsets[key] and length > 0
        end_offsets[key] += length
    return end_offsets


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_PIECES), max_size=25).map("".join), min_size=1
    )
)
def test_cached_word_encoding_matches_full_text_tokenization(encoders, texts):
    encoder, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


@given(st.lists(st.integers(1, 70), max_size=40), st.integers(1, 32))
def test_packs_every_token_once_into_fewest_sequences(sizes, capacity):
    pieces = balance_sequences(sizes, capacity)
    assert get_contiguous_lengths(piece[:3] for piece in pieces) == dict(
        enumerate(sizes)
    )
    sequence_lengths = get_contiguous_lengths(
        (piece.sequence, piece.offset, piece.length) for piece in pieces
    )
    assert (
        len(sequence_lengths) == -(-sum(sizes) // capacity)
        and max(sequence_lengths.values(), default=0) <= capacity
    )


def test_assigns_document_to_lowest_cost_sequence_not_shortest():
    # With lengths 6 in one sequence and 4 + 3 in the other, the longer sequence costs less (25 vs. 36).
    pieces = balance_sequences(
        [3, 6, 2, 4], capacity=10, cost=CostModel(linear=0, quadratic=1)
    )
    assert [(piece.document, piece.sequence) for piece in pieces] == [
        (1, 0),
        (3, 1),
        (0, 1),
        (2, 1),
    ]


def test_balances_costs_better_than_first_fit_decreasing():
    rng, cost_model = random.Random(10), CostModel()
    sizes = [min(int(rng.lognormvariate(5.5, 0.8)) + 1, 1500) for _ in range(3000)]
    balanced_costs, bins = defaultdict(float), [[]]
    for piece in balance_sequences(sizes, 2048):
        balanced_costs[piece.sequence] += cost_model(piece.length)
    for size in sorted(sizes, reverse=True):
        next(bin_items for bin_items in bins if sum(bin_items) + size <= 2048).append(
            size
        )
        bins += [[]] if bins[-1] else []
    first_fit_costs = [sum(map(cost_model, bin_items)) for bin_items in bins[:-2]]
    assert pstdev(balanced_costs.values()) < 0.7 * pstdev(first_fit_costs)
    assert max(balanced_costs.values()) < max(first_fit_costs)


def test_pieces_reconstruct_every_document_regardless_of_partitioning(spark):
    rows = [(i, generate_text(i, 5 * i)) for i in range(60)] + edge_case_rows()
    docs_df = make_documents_df(spark, rows)
    options = {"end_id": 1, "capacity": 256, "pool_bytes": 60_000}
    packed_df = pack_documents(docs_df, tokenizer_path(), **options)
    pieces = packed_df.collect()
    assert sort_rows(map(tuple, pieces)) == collect_sorted(
        pack_documents(docs_df.coalesce(1), tokenizer_path(), **options)
    )

    tokenizer = Tokenizer.from_file(tokenizer_path())
    encoded = [
        (i, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for i, text in rows
    ]
    assert sort_rows(
        (piece.doc_id, piece.doc_tokens, *token)
        for piece in pieces
        for token in enumerate(
            np.frombuffer(piece.token_ids, "<u4").tolist(), piece.start
        )
    ) == sort_rows(
        (i, len(ids), *token) for i, ids in encoded for token in enumerate(ids)
    )
    sequence_lengths = get_contiguous_lengths(
        (piece.sequence_id, piece.offset, piece.length) for piece in pieces
    )
    assert max(sequence_lengths.values()) == 256 and sum(
        sequence_lengths.values()
    ) > 0.98 * 256 * len(sequence_lengths)


def test_empty_input_returns_empty_result(spark):
    assert (
        pack_documents(
            make_documents_df(spark, []), tokenizer_path(), end_id=1
        ).collect()
        == []
    )
