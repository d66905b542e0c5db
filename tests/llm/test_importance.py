import math
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from candlemill.llm.importance import (
    BUCKETS,
    gumbel_noise,
    hashed_ngrams,
    importance_resample,
)
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    collect_sorted,
)


def extract_features(text):
    return hashed_ngrams(pa.array([text or ""]), BUCKETS)[0].tolist()


def test_features_are_case_insensitive_unigrams_and_bigrams_per_document():
    buckets, doc_indices = hashed_ngrams(
        pa.array(["Née, ici!!", "", "née ,\nICI !!"]), BUCKETS
    )
    assert buckets[doc_indices == 0].tolist() == buckets[doc_indices == 2].tolist()
    assert len(set(buckets)) == 4 + 3
    assert extract_features("a b")[-1] != extract_features("b a")[-1]


def test_weights_match_brute_force_and_ranks_are_a_permutation(spark):
    rows = [(i, generate_text(i, 50)) for i in range(20)] + edge_case_rows()
    target_counts, raw_counts = (
        Counter(f for _, text in subset for f in extract_features(text))
        for subset in (rows[:8], rows)
    )
    scale = raw_counts.total() / target_counts.total()
    result = importance_resample(
        make_documents_df(spark, rows), make_documents_df(spark, rows[:8]), 5
    ).collect()
    weights = {row.doc_id: row.log_weight for row in result}
    for doc_id, text in rows:
        expected = sum(
            math.log(0.5 + 0.5 * scale * target_counts[f] / raw_counts[f])
            for f in extract_features(text)
        )
        assert weights[doc_id] == pytest.approx(expected)
    assert sorted((row.rank, row.selected) for row in result) == [
        (n, n <= 5) for n in range(1, 29)
    ]


def test_samples_unseen_prose_over_junk_regardless_of_partitioning(spark):
    junk_rows = [(i, "!! ".join(generate_text(i, 80).split())) for i in range(40, 60)]
    docs_df = make_documents_df(
        spark, [(i, generate_text(i, 80)) for i in range(40)] + junk_rows
    )
    target_df = make_documents_df(
        spark, [(i, generate_text(i, 3000)) for i in range(100, 130)]
    )
    sampled_dfs = [
        importance_resample(df, target_df, 40, buckets=4096)
        for df in (docs_df, docs_df.coalesce(1))
    ]
    assert {
        doc_id
        for (doc_id,) in collect_sorted(sampled_dfs[0].filter("selected"), "doc_id")
    } == set(range(40))
    assert collect_sorted(sampled_dfs[0], "doc_id", "rank") == collect_sorted(
        sampled_dfs[1], "doc_id", "rank"
    )


def test_gumbel_max_samples_in_proportion_to_weights(spark):
    weighted_score = math.log(3) + gumbel_noise(2 * F.col("id"), seed=0)
    is_selected = (weighted_score > gumbel_noise(2 * F.col("id") + 1, seed=0)).cast(
        "int"
    )
    assert spark.range(50_000).agg(F.avg(is_selected)).first()[0] == pytest.approx(
        0.75, abs=0.01
    )


def test_handles_empty_corpus_or_target(spark):
    docs_df = make_documents_df(spark, edge_case_rows())
    empty_df = make_documents_df(spark, [])
    assert importance_resample(empty_df, docs_df, 3).isEmpty()
    assert set(
        collect_sorted(
            importance_resample(docs_df, empty_df, 99), "log_weight", "selected"
        )
    ) == {(0, True)}
