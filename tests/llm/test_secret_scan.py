"""Tests for secret scanning. All credentials are fake."""

import random
import re
import string

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from candlemill.llm.secret_scan import (
    bootstrap_samples,
    find_secrets,
    train_randomness_model,
)
from tests.llm.corpus import make_documents_df, make_df, edge_case_rows, sort_rows

_ASSIGNMENT_PATTERN = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
_REFERENCE_RULES = [
    ("assign", _ASSIGNMENT_PATTERN, 6),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]+)", 24),
]

IDENTIFIERS = """
    getUserAccountBalance MAX_CONNECTION_RETRIES internationalization xxxxxxxxxxxxxxxxxxxx
    src/main/resources/templates AbstractSingletonProxyFactoryBean quarterly_report_2024_final
    content-security-policy ------------------------ 4111111111111111 Donaudampfschifffahrt
""".split()


def reference_rule_spans(text):
    """Return `(start, kind, end)` spans using a reference implementation of the fixed rules."""
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, min_length) in enumerate(_REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return [(start, kind, end) for start, _, kind, end in sorted(matches)]


@pytest.fixture(scope="module")
def model(spark):
    return train_randomness_model(
        bootstrap_samples(make_documents_df(spark, edge_case_rows()))
    )


def collect_spans(spark, model, rows):
    results = find_secrets(make_documents_df(spark, rows), model).collect()
    return sort_rows(
        (doc_id, [tuple(span)[:3] for span in spans]) for doc_id, spans in results
    )


def test_fixed_rules_match_brute_force(spark, model):
    rng = random.Random(6)
    fragments = [
        *" :='\"\n𝒳é-",
        "token",
        "API_KEY",
        "Passwd",
        "ſecret",
        "AKIA",
        "Q7" * 4,
        "0123456789ab",
        "x",
    ]
    rows = [
        (i, "".join(rng.choices(fragments + fragments[-4:-1], k=300)))
        for i in range(200)
    ]
    rows += [
        (200, "token:token:abcdef"),
        (201, "𝒳 secret = 'a.b.c.d' " * 20_000),
        *edge_case_rows(),
    ]
    expected = sort_rows((doc_id, reference_rule_spans(text)) for doc_id, text in rows)
    assert {kind for _, spans in expected for _, kind, _ in spans} == {
        "assign",
        "access",
        "hex",
    }
    actual = collect_spans(spark, model, rows)
    assert (
        sort_rows(
            (i, [span for span in spans if span[1] != "random"]) for i, spans in actual
        )
        == expected
    )


def test_assignment_span_includes_name_and_reports_value_start(spark, model):
    text = "𝒳 db_Password' : 'hunter2' token=short apikey=AKIA" + "Q7" * 8
    spans = find_secrets(make_documents_df(spark, [(1, text)]), model).first().spans
    assert [(span.kind, span.start, span.value_start, span.end) for span in spans] == [
        ("assign", 5, 18, 25),
        ("assign", 39, 46, 66),
        ("access", 46, 46, 66),
    ]


def test_randomness_model_distinguishes_unseen_keys_from_identifiers(spark, model):
    rng = random.Random(7)
    alphabets = [
        string.ascii_letters + "+/",
        string.ascii_letters,
        string.ascii_lowercase,
        "ABCDEF",
    ]
    keys = [
        "".join(rng.choices(alphabet + string.digits, k=rng.randint(24, 60)))
        for alphabet in alphabets * 50
    ]
    rows = list(enumerate(f"né {token}, " for token in IDENTIFIERS + keys))
    spans_by_id = dict(collect_spans(spark, model, rows))
    assert [token for i, token in enumerate(IDENTIFIERS) if spans_by_id[i]] == []
    detected = [
        spans_by_id[i] == [(3, "random", 3 + len(key))]
        for i, key in enumerate(keys, len(IDENTIFIERS))
    ]
    assert sum(detected) >= 0.97 * len(keys)


def test_key_covered_by_fixed_rule_is_not_also_reported_as_random(spark, model):
    key = "9f86d081884c7d659a2feaa0c55ad015"
    assert collect_spans(spark, model, [(1, f'token = "{key}"'), (2, f"Zq_{key}")]) == [
        (1, [(0, "assign", 41), (9, "hex", 41)]),
        (2, [(0, "random", 35), (3, "hex", 35)]),
    ]


def test_randomness_model_learns_from_training_samples(spark):
    rows = [
        ("abababab", True),
        ("aabbaabb é", False),
        (None, True),
        ("zz", None),
        ("", False),
    ]
    model = train_randomness_model(
        make_df(spark, rows * 9, sample=pa.string(), is_random=pa.bool_())
    )
    ratios_df = spark.range(1).select(
        *(model.log_ratio(F.lit(text)) for text in ("ababa", "aaaaa", "a"))
    )
    alternating, constant, single_char = ratios_df.first()
    assert constant < single_char == 0 < alternating


def test_handles_empty_input_and_uses_no_python_udfs(spark, sample_folder):
    docs_df = make_documents_df(spark, [])
    model = train_randomness_model(bootstrap_samples(docs_df))
    assert find_secrets(docs_df, model).isEmpty()
    corpus_df = spark.read.parquet(f"{sample_folder}/documents.parquet")
    for result_df in (bootstrap_samples(corpus_df), find_secrets(corpus_df, model)):
        assert not re.search(
            "Python|Arrow|Pandas|RDD", result_df._jdf.queryExecution().simpleString()
        )
