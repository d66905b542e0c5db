import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlemill.llm.class_lm import END, POOLED, score_documents, word_classes
from candlemill.llm.exchange import class_bigrams, exchange_classes, log_likelihood
from tests.llm.corpus import make_documents_df, edge_case_rows

WORD_CLASSES = [
    [f"{prefix}{i}" for i in range(12)] for prefix in ("the", "dog", "eats")
]
SETTINGS = {"n_classes": 5, "core_words": 24, "min_count": 3}


def generate_sentences(n_docs):
    """Generate synthetic documents that cycle through three word classes in a fixed order."""
    rng = random.Random(0)
    return [
        (i, " ".join(rng.choice(words) for words in WORD_CLASSES * 8))
        for i in range(n_docs)
    ]


def tokenize(text):
    return [word.decode() for word in (text or "").encode().lower().split()]


def brute_force_scores(rows, train_rows, classes):
    """Yield `doc_id, n_tokens, n_known, train_tokens, base_score, score` from textbook formulas."""
    sequences = [[*tokenize(text), ""] for _, text in train_rows]
    word_counts = Counter(word for tokens in sequences for word in tokens)
    classes = {**classes, "": END}
    transitions = Counter(
        pair for seq in sequences for pair in pairwise(map(classes.get, ["", *seq]))
    )
    class_counts = Counter(classes[word] for word in word_counts.elements())
    oov_count = 1 + sum(n == 1 for word, n in word_counts.items() if word)
    train_tokens = word_counts.total()
    n_active_classes = len({*class_counts, POOLED})
    for doc_id, text in rows:
        tokens, prev_class, score = [*tokenize(text), ""], END, 0.0
        for word in tokens:
            curr_class = classes.get(word, POOLED)
            score += math.log10(
                (transitions[prev_class, curr_class] + 0.1)
                / (class_counts[prev_class] + 0.1 * n_active_classes)
            )
            score += math.log10(
                (word_counts[word] or oov_count)
                / (class_counts[curr_class] + oov_count * (curr_class == POOLED))
            )
            prev_class = curr_class
        base_score = sum(
            math.log10(
                (word_counts[w] + 0.1) / (train_tokens + 0.1 * (len(word_counts) + 1))
            )
            for w in tokens
        )
        yield doc_id, len(tokens), sum(
            word in word_counts for word in tokens
        ), train_tokens, base_score, score


def test_exchange_clustering_reaches_local_optimum():
    tokens = np.random.default_rng(2).zipf(1.4, 3000) % 14
    bigrams = np.zeros((14, 14))
    np.add.at(bigrams, (tokens, np.roll(tokens, 1)), 1)
    classes = exchange_classes(bigrams, n_classes=6, n_fixed=2)
    best_score = log_likelihood(class_bigrams(bigrams, classes, 6))
    assert classes[:2].tolist() == [0, 1] and classes[2:].min() >= 2
    for word in range(2, 14):
        for target_class in range(2, 6):
            reassigned = np.where(np.arange(14) == word, target_class, classes)
            assert (
                log_likelihood(class_bigrams(bigrams, reassigned, 6))
                <= best_score + 1e-4
            )


def test_recovers_word_classes_including_non_core_words(spark):
    lexicon = word_classes(
        make_documents_df(spark, [*generate_sentences(60), (99, "Once")]), **SETTINGS
    )
    classes = {word: class_id for word, _, class_id in lexicon.collect()}
    assert sorted(
        tuple({classes[word] for word in words}) for words in WORD_CLASSES
    ) == [(2,), (3,), (4,)]
    assert classes["once"] == POOLED


def test_scores_match_brute_force_with_edge_cases_and_small_blocks(spark):
    rows = [*generate_sentences(60), (70, "unheard THE1 of"), *edge_case_rows(9001)]
    train_rows = [row for row in rows if row[0] is not None and row[0] % 10]
    lexicon = word_classes(make_documents_df(spark, train_rows), **SETTINGS)
    expected = list(
        brute_force_scores(
            rows, train_rows, {word: c for word, _, c in lexicon.collect()}
        )
    )
    held_out = F.col("doc_id") % 10 == 0
    scores = score_documents(
        make_documents_df(spark, rows), held_out, **SETTINGS, block_bytes=900
    ).collect()
    by_id = {row.doc_id: row for row in scores}
    assert len(scores) == len(rows)
    for doc_id, *values in expected:
        assert by_id[doc_id].held_out == (doc_id is None or doc_id % 10 == 0)
        assert list(by_id[doc_id][2:7]) == pytest.approx(values, rel=1e-9)


def test_held_out_score_exceeds_unigram_baseline_and_reversed_text(spark):
    rows = generate_sentences(60)
    rows.append((100, " ".join(reversed(rows[0][1].split()))))
    scores = score_documents(
        make_documents_df(spark, rows), F.col("doc_id") % 10 == 0, **SETTINGS
    )
    by_id = {row.doc_id: row for row in scores.collect()}
    assert by_id[0].score > by_id[0].base_score
    assert by_id[0].perplexity < 14 < 100 < by_id[100].perplexity


def test_handles_empty_training_set_and_empty_input(spark):
    scores = score_documents(
        make_documents_df(spark, [(1, "a b"), (2, None)]), F.lit(True)
    ).collect()
    assert sorted(row[:6] for row in scores) == [
        (1, True, 3, 0, 0, 0.0),
        (2, True, 1, 0, 0, 0.0),
    ]
    assert all(math.isfinite(row.score) for row in scores)
    assert score_documents(make_documents_df(spark, []), F.lit(False)).isEmpty()
