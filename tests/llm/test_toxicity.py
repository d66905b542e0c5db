import random

import numpy as np
import pyarrow as pa
import pytest

from candlemill.llm.deobfuscation import build_character_model, count_char_ngrams
from candlemill.llm.toxicity import drop_toxic, fit_noisy_or, train_toxicity_model
from tests.llm.corpus import (
    make_documents_df,
    make_df,
    edge_case_rows,
    sort_rows,
    generate_text,
    collect_sorted,
)

# The insults and their obfuscated forms are synthetic test data.
INSULTS = ["idiot", "stupid", "loser", "trash"]
OBFUSCATIONS = {
    "1d10t": "idiot",
    "I D I O T": "idiot",
    "i.d.i.o.t": "idiot",
    "1 d 1 0 t,": "idiot,",
    "$tup!d": "stupid",
    "stuuuupiiid!!!": "stupid!!!",
    "s-t-u-p-1-d": "stupid",
    "l0000s3r": "loser",
    "lo\N{ZERO WIDTH SPACE}ser": "loser",
    "tr*sh": "trash",
    "!d!0t": "idiot",
    "ttrraasshh": "trash",
    "7r4$$h.": "trash.",
}


def generate_labelled_rows():
    rng = random.Random(4)
    for doc_id in range(300):
        words = generate_text(doc_id, rng.randint(10, 200)).split() + [
            "good",
            "a",
            "well",
            "known",
        ]
        is_toxic = doc_id % 4 == 0
        words += rng.sample(INSULTS, rng.randint(1, 2)) if is_toxic else []
        yield doc_id, " ".join(rng.sample(words, len(words))), int(is_toxic)


def make_labels_df(spark, rows):
    return make_df(spark, rows, doc_id=pa.int64(), label=pa.int32())


@pytest.fixture(scope="module")
def restore():
    model = build_character_model(
        count_char_ngrams(pa.array([text for _, text, _ in generate_labelled_rows()]))
    )
    return lambda *texts: pa.concat_arrays(
        model.restorer()(pa.array(texts))
    ).to_pylist()


@pytest.fixture(scope="module")
def model(spark):
    rows = list(generate_labelled_rows())
    docs_df = make_documents_df(spark, [row[:2] for row in rows] + edge_case_rows())
    edge_case_labels = [
        (None, 1),
        (1, None),
        (0, 0),
        (9000, 0),
        (9001, 0),
        (9005, 0),
        (777, 1),
    ]
    return train_toxicity_model(
        docs_df, make_labels_df(spark, [row[::2] for row in rows] + edge_case_labels)
    )


@pytest.mark.parametrize("disguise", OBFUSCATIONS)
def test_restores_obfuscated_words(restore, disguise):
    assert restore(f"Baker {disguise} tinsa") == [
        f"baker {OBFUSCATIONS[disguise]} tinsa"
    ]


def test_unobfuscated_text_is_only_lowercased(restore):
    texts = [
        "Good, well-known baker!!\n\n(sto) 1337  3.14 ",
        "",
        "Ünï 𝒳 東京 — x",
        "a",
        "mi | du",
    ]
    assert restore(*texts) == [text.lower() for text in texts]


def test_deobfuscation_is_independent_of_other_texts_in_batch(restore):
    assert restore("baker", "i d i o t", "baker", "i d", "i o t")[:2] == [
        "baker",
        "idiot",
    ]


def test_noisy_or_weights_each_cooccurring_insult_and_ignores_neutral_word():
    insult_postings = [np.arange(200)] * 3
    neutral_postings = np.arange(0, 200, 4)
    weights, base = fit_noisy_or(
        [neutral_postings, *insult_postings], np.array([150, 0, 0, 0]), 200, n_clean=800
    )
    assert (
        weights[0] == 0
        and base < 0.05
        and (-np.expm1(np.negative(weights[1:])) > 0.9).all()
    )


def test_classifies_unseen_texts_regardless_of_obfuscation_or_length(spark, model):
    toxic_texts = [
        f"{generate_text(1000 + i, 60)} {obfuscated} mi"
        for i, obfuscated in enumerate(OBFUSCATIONS)
    ]
    toxic_texts.append(generate_text(2000, 30_000) + " idiot")
    clean_rows = [
        (100 + i, generate_text(3000 + i, 300)) for i in range(30)
    ] + edge_case_rows()
    docs_df = make_documents_df(spark, list(enumerate(toxic_texts)) + clean_rows)
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted(filtered_df, "doc_id", "text") == sort_rows(clean_rows)


def test_null_and_empty_texts_get_the_lowest_score(spark, model):
    docs_df = make_documents_df(spark, edge_case_rows())
    rows = docs_df.select(
        "doc_id", model.score("text"), model.characters.restored("text")
    ).collect()
    scores = {doc_id: (score, restored) for doc_id, score, restored in rows}
    assert (
        scores[9000] == scores[9001] == min(scores.values())
        and 0 <= scores[9000][0] < 0.05
    )


@pytest.mark.parametrize("known", [[], [(1, 1)], [(1, 0)]])
def test_score_is_zero_when_a_label_class_is_missing(spark, known):
    docs_df = make_documents_df(spark, [(1, "idiot")])
    model = train_toxicity_model(docs_df, make_labels_df(spark, known))
    assert docs_df.select(model.score("text")).first()[0] == 0


def test_training_and_scoring_handle_empty_corpus(spark):
    docs_df = make_documents_df(spark, [])
    assert drop_toxic(
        docs_df, train_toxicity_model(docs_df, make_labels_df(spark, []))
    ).isEmpty()
