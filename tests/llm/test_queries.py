"""Tests that run the queries on the sample corpus with production settings."""

import hashlib
import html
import math
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from candlemill.llm import queries
from tests.compare import assert_same_rows
from tests.llm.test_class_lm import tokenize
from tests.llm.test_embedding_dedup import generate_clustered_embeddings
from tests.llm.test_packing import get_contiguous_lengths, tokenizer_path
from tests.llm.test_secret_scan import reference_rule_spans
from tests.llm.test_simhash import brute_force as simhash_by_brute_force


def column(data_dir, table_name, column_name):
    """Read a Parquet column into a dict keyed by the table's first column."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column_name].to_pylist()))


def run_sql(sql, data_dir, *table_names):
    with duckdb.connect() as connection:
        for name in table_names:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assign_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


@pytest.fixture(scope="module")
def texts(sample_folder):
    return {
        i: text or "" for i, text in column(sample_folder, "documents", "text").items()
    }


def test_secret_digests(spark, sample_folder, texts):
    def build_expected_row(doc_id):
        spans = reference_rule_spans(texts[doc_id])
        counts = Counter(kind for _, kind, _ in spans)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, kind, end in spans
        )
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        return (
            doc_id,
            counts["assign"],
            counts["access"],
            counts["hex"],
            digest,
            serialized_spans,
            0,
        )

    actual = sorted(queries.secret_spans(spark, sample_folder).collect())
    assert actual == sorted(map(build_expected_row, texts)) and any(
        row.spans for row in actual
    )


def test_secret_counts_and_digests_match_hand_computed_values(spark, tmp_path):
    # These credentials are fake test data.
    cases = [
        (None, (0, 0, 0), ""),
        (f"token=short AKIA{'Q' * 15} {'a' * 23} ſecret=abcdef", (0, 0, 0), ""),
        ("𝒳 PassWD' : 'a.b.c.'", (1, 0, 0), "assign:2:19"),
        (f'token = "{"a" * 24}"', (1, 0, 1), "assign:0:33,hex:9:33"),
        (
            f"{'0' * 24}\napikey:AKIA{'Q' * 16}",
            (1, 1, 1),
            "hex:0:24,assign:25:52,access:32:52",
        ),
    ]
    rows = [
        {"doc_id": doc_id, "text": text} for doc_id, (text, _, _) in enumerate(cases)
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "documents.parquet")

    actual = sorted(queries.secret_spans(spark, str(tmp_path)).collect())

    assert [
        (row.n_assign, row.n_access, row.n_hex, row.base_sha256) for row in actual
    ] == [
        (*counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        for _, counts, serialized_spans in cases
    ]


def test_line_dedup_removes_duplicates_without_losing_unique_lines(
    spark, sample_folder, texts
):
    rows = queries.deduplicated_lines(spark, sample_folder).collect()
    output_counts = Counter(
        line for row in rows for line in (row.text or "").split("\n") if line.strip()
    )
    input_lines = {
        line for text in texts.values() for line in text.split("\n") if line.strip()
    }
    n_near_duplicates = sum(entry.edits > 0 for row in rows for entry in row.removed)
    assert len(rows) == len(texts) and set(output_counts.values()) == {1}
    assert len(input_lines) - len(output_counts) == n_near_duplicates > 0


def test_embedding_groups_match_reference_sql(spark, tmp_path):
    vectors = [
        *generate_clustered_embeddings(200).tolist(),
        None,
        [0.0] * 24,
        [math.nan] * 24,
    ]
    table = {
        "vec_id": range(len(vectors)),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
    }
    pq.write_table(pa.table(table), tmp_path / "embeddings.parquet")
    expected = run_sql(queries.EMBEDDING_GROUPS_SQL, tmp_path, "embeddings")
    assert_same_rows(queries.embedding_groups(spark, str(tmp_path)), expected)


def test_quality_sample_ranks_high_quality_documents_first(spark, sample_folder, texts):
    rows_by_id = {
        row.doc_id: row
        for row in queries.quality_sample(spark, sample_folder).collect()
    }
    labels = column(sample_folder, "labels", "quality")
    good_ranks, bad_ranks = (
        [rows_by_id[i].rank for i in labels if labels[i] == label] for label in (1, 0)
    )
    sample_size = round(len(texts) * len(good_ranks) / len(good_ranks + bad_ranks))
    assert sorted(row.rank for row in rows_by_id.values() if row.selected) == list(
        range(1, sample_size + 1)
    )
    assert (
        np.less.outer(good_ranks, bad_ranks).mean() > 0.99
        and np.less_equal(good_ranks, sample_size).mean() > 0.95
    )


def test_simhash_groups(spark, sample_folder, texts):
    expected = [
        (i, f"{fingerprint:016x}", root)
        for i, fingerprint, root in simhash_by_brute_force(texts.items())
    ]
    assert sorted(queries.simhash_groups(spark, sample_folder).collect()) == sorted(
        expected
    )


def test_main_texts_match_article_blocks(spark, sample_folder):
    def extract_article_text(page):
        blocks = re.split(
            "<[^>]*>", "".join(re.findall("(?s)<article>(.*)</article>", page or ""))
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = {
        i: extract_article_text(page)
        for i, page in column(sample_folder, "pages", "html").items()
    }
    actual = queries.main_texts(spark, sample_folder).collect()
    assert {row.page_id: row.text for row in actual} == expected
    assert all(row.n_chars == len(row.text) for row in actual)


def test_language_model_scores(spark, sample_folder, texts):
    tokens = {doc_id: [*tokenize(text), ""] for doc_id, text in texts.items()}
    train_counts = Counter(
        token for doc_id in texts if assign_fold(doc_id, 10) for token in tokens[doc_id]
    )
    total = train_counts.total()
    denominator = total + 0.1 * (len(train_counts) + 1)
    rows = queries.language_model_scores(spark, sample_folder).collect()
    for row in rows:
        token_counts = [train_counts[token] for token in tokens[row.doc_id]]
        assert row[1:5] == (
            assign_fold(row.doc_id, 10) == 0,
            len(token_counts),
            np.count_nonzero(token_counts),
            total,
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 0.1) / denominator) for c in token_counts)
        )
    assert len(rows) == len(texts)
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.9


def test_toxicity_on_held_out_labels(spark, sample_folder, texts):
    labels = column(sample_folder, "labels", "toxic")
    rows = queries.toxicity_scores(spark, sample_folder).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        i: assign_fold(i, 3) == 1 for i in texts
    }
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    recall, false_positive_rate = (
        np.mean(
            [
                row.predicted
                for row in rows
                if row.held_out and labels.get(row.doc_id) == label
            ]
        )
        for label in (1, 0)
    )
    assert recall > 0.6 and false_positive_rate < 0.02


def test_benchmark_contamination_matches_reference_sql(spark, sample_folder):
    expected = run_sql(
        queries.BENCHMARK_LEAKS_SQL, sample_folder, "documents", "benchmark"
    )
    assert expected.num_rows > 0
    assert_same_rows(queries.benchmark_contamination(spark, sample_folder), expected)


def test_packed_pieces_cover_every_token_with_little_padding(
    spark, sample_folder, texts
):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    token_ids = {
        i: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for i, text in texts.items()
    }
    pieces = queries.packed_pieces(spark, sample_folder).collect()
    for doc_id, start, length, checksum, doc_tokens, *_ in pieces:
        piece_tokens = np.array(token_ids[doc_id][start : start + length], "<u4")
        assert (checksum, doc_tokens) == (
            zlib.crc32(piece_tokens),
            len(token_ids[doc_id]),
        )
    assert get_contiguous_lengths(piece[:3] for piece in pieces) == {
        i: len(ids) for i, ids in token_ids.items()
    }
    sequence_lengths = get_contiguous_lengths(
        (piece.sequence_id, piece.offset, piece.length) for piece in pieces
    )
    assert (
        max(sequence_lengths.values()) == 2048
        and np.mean(list(sequence_lengths.values())) > 2040
    )
