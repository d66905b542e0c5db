"""End-to-end pipeline tests on a synthetic corpus with one planted case per stage."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from candlemill.llm.tables import stage
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    make_documents_df,
    make_df,
    edge_case_rows,
    generate_text,
)
from tests.llm.test_toxicity import generate_labelled_rows

ORIGINAL = generate_text(700, 400)
ITEM = generate_text(701, 25)
OWN_LINE = generate_text(702, 30)
PLANTED_DOCS = {
    1000: ORIGINAL,
    1001: f"{generate_text(703, 80)} 1d10t",
    1002: ORIGINAL,
    1003: f"{ORIGINAL[:-2]}\n{OWN_LINE}",
    1004: ORIGINAL.upper(),
    1005: f"{generate_text(704, 900)} {ITEM} {generate_text(705, 900)}",
}


def write_corpus(spark, corpus_dir, rows, labels, benchmark_items):
    docs_df = make_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    make_df(spark, labels, doc_id=pa.int64(), toxic=pa.int32()).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    make_df(spark, benchmark_items, item_id=pa.int64(), text=pa.string()).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Return the input rows and each stage's output rows, keyed by stage name."""
    labelled_rows = list(generate_labelled_rows())
    rows = [
        *(row[:2] for row in labelled_rows),
        *PLANTED_DOCS.items(),
        *edge_case_rows(),
    ]
    labels = [row[::2] for row in labelled_rows]
    corpus_dir = write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), rows, labels, [(1, ITEM)]
    )
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    rows_by_stage = {"input": docs_df.collect()}
    for name, transform in corpus_pipeline.STAGES:
        docs_df = stage(transform(spark, docs_df, corpus_dir))
        rows_by_stage[name] = docs_df.collect()
    return rows_by_stage


def ids(rows):
    return {row.doc_id for row in rows}


def test_each_stage_drops_only_expected_documents(results):
    ids_by_stage = list(map(ids, results.values()))
    assert [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ] == [
        {*range(0, 300, 4), 1001},
        {1002},
        {1004, 9001, 9002},
        {1005},
        set(),
    ]


def test_stages_before_packing_preserve_columns(results):
    for name in list(results)[1:-1]:
        assert {row[2:-1] for row in results[name]} == {CLASHING_COLUMNS}
        assert results[name][0].__fields__ == results["input"][0].__fields__


def test_recomputes_n_chars_after_line_removal(results):
    (deduplicated_doc,) = (
        row for row in results["decontamination"] if row.doc_id == 1003
    )
    assert (deduplicated_doc.text, deduplicated_doc.n_chars) == (
        OWN_LINE,
        len(OWN_LINE),
    )


def test_each_remaining_document_is_packed_once(results):
    first_pieces = [piece for piece in results["packing"] if piece.start == 0]
    assert (
        len(first_pieces) == len(results["decontamination"]) == len(ids(first_pieces))
    )
    assert sum(piece.doc_tokens for piece in first_pieces) == sum(
        piece.length for piece in results["packing"]
    )


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, [], [], [])
    ).isEmpty()
