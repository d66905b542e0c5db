"""Toxicity scoring on deobfuscated text.

The score is a noisy-OR over terms, which are words and word prefixes: each distinct word of a text
that matches a term makes the text toxic with that term's probability. A few insults are therefore
not diluted by a long text. The terms and their probabilities are learned from labels.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.batches import Batches, split_by_text_size, value_counts
from candlemill.llm.deobfuscation import CharacterModel, train_character_model
from candlemill.llm.tables import sample_labelled_texts, sanitize_text, stage
from candlemill.llm.tokens import split_words

THRESHOLD = 0.7
PREFIX_LENGTHS = range(3, 10)
# Pseudocount added to every term's clean count, to shrink the weights of rare terms.
PRIOR_CLEAN_TEXTS = 0.5
# Minimum log-likelihood gain for a term to be included in the model.
MIN_GAIN = 3.0
# Feature dropout: each toxic text is replicated, and each copy keeps a random subset of its terms.
_COPIES, _KEPT_SHARE = 8, 0.5
_MAX_SWEEPS = 15
_MIN_WEIGHT = 1e-9
# Each word expands to several terms, so these slices are smaller than usual.
_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR model with score 1 - exp(-w), where w is `base_weight` plus matched term weights.

    A term that ends in `*` is a prefix and matches only longer words.
    """

    characters: CharacterModel
    weights: dict[str, float]
    base_weight: float

    def score(self, text_column: str) -> Column:
        """Return each text's toxicity probability. Null or empty texts get the lowest score."""

        @F.arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            deobfuscate = self.characters.restorer()
            terms = pa.array(list(self.weights), pa.string())
            weights = np.array(list(self.weights.values()))
            for texts in (chunk for batch in batches for chunk in deobfuscate(batch)):
                _, text_ids, term_ids = _match_terms(texts, terms)
                weight_sums = np.bincount(text_ids, weights[term_ids], len(texts))
                yield pa.array(0.0 - np.expm1(-self.base_weight - weight_sums))

        return toxicity(sanitize_text(text_column))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 5_000,
) -> ToxicityModel:
    """Train a model on `docs` and `labels` (`doc_id, label`), where 1 is toxic and 0 is clean.

    The character model is trained on all texts. The weights are fitted on the deobfuscated texts of
    up to `max_examples` labelled ids, using the `max_terms` terms most associated with toxicity.

    Null labels are ignored, an id with both labels is toxic, and examples are deduplicated. Unless
    both classes are present, every text scores 0.
    """
    char_model = train_character_model(docs)
    examples = sample_labelled_texts(docs, labels, max_examples).select(
        char_model.restored("text").alias("text"),
        (F.col("label") == 1).alias("is_toxic"),
    )
    examples = stage(examples.distinct())
    n_toxic, n_clean = examples.agg(
        F.count_if("is_toxic"), F.count_if(~F.col("is_toxic"))
    ).first()
    if not n_toxic or not n_clean:
        return ToxicityModel(char_model, {}, 0.0)

    vocab = _select_informative_terms(
        examples, n_toxic / (n_toxic + n_clean), max_terms
    ).toArrow()
    terms = vocab["term"].combine_chunks()
    posting_lists = _build_posting_lists(examples.filter("is_toxic"), terms)
    weights, base_weight = fit_noisy_or(
        posting_lists, vocab["clean"].to_numpy(), n_toxic, n_clean
    )
    term_weights = {
        term: weight for term, weight in zip(terms.to_pylist(), weights) if weight
    }
    return ToxicityModel(char_model, term_weights, base_weight)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows of `docs` that score below `threshold`, based only on each row's text."""
    return docs.filter(model.score("text") < threshold)


def fit_noisy_or(
    posting_lists: Sequence[np.ndarray],
    clean_counts: np.ndarray,
    n_toxic: int,
    n_clean: int,
) -> tuple[list[float], float]:
    """Fit the term weights and base weight from each term's toxic posting list and clean count.

    Maximises the log-likelihood by coordinate ascent. A term whose toxic texts are explained by
    other terms gets zero weight, so neutral words in toxic texts are not penalised. Random dropout
    gives each toxic term the weight it needs on its own, even though such terms tend to co-occur.
    """
    rng, term_counts = np.random.default_rng(0), []
    for text_ids in posting_lists:
        copy_ids = text_ids[:, None] * _COPIES + np.arange(_COPIES)
        term_counts.append(
            value_counts(copy_ids[rng.random(copy_ids.shape) < _KEPT_SHARE])
        )
    # Model the base weight as a final bias term that occurs in every text.
    term_counts.append(value_counts(np.arange(n_toxic * _COPIES)))
    costs = (np.append(clean_counts, n_clean) + PRIOR_CLEAN_TEXTS) * _COPIES
    weights = np.append(np.zeros(len(posting_lists)), np.log1p(n_toxic / n_clean))
    weight_sums = np.full(n_toxic * _COPIES, weights[-1])
    for _ in range(_MAX_SWEEPS):
        prev_weights = weights.copy()
        for term_id, (text_ids, counts) in enumerate(term_counts):
            other_sums = np.maximum(
                weight_sums[text_ids] - counts * weights[term_id], _MIN_WEIGHT
            )
            min_gain = MIN_GAIN * _COPIES * (term_id < len(posting_lists))
            weights[term_id] = _best_weight(
                other_sums, counts, costs[term_id], min_gain
            )
            weight_sums[text_ids] = other_sums + counts * weights[term_id]
        if np.abs(weights - prev_weights).max() < 1e-3:
            break
    return weights[:-1].tolist(), float(weights[-1])


def _best_weight(
    other_sums: np.ndarray, counts: np.ndarray, cost: float, min_gain: float
) -> float:
    """Return the weight maximising the concave log-likelihood, or 0 if the gain is < `min_gain`."""

    def log_likelihood(weight: float) -> float:
        return np.log(-np.expm1(-other_sums - counts * weight)).sum() - cost * weight

    def has_positive_gradient(weight: float) -> bool:
        total = other_sums + counts * weight
        return (counts * np.exp(-total) / -np.expm1(-total)).sum() > cost

    if not has_positive_gradient(0.0):
        return 0.0
    low, high = 0.0, np.log1p(counts.sum() / cost)
    while high - low > 1e-5:
        middle = (low + high) / 2
        low, high = (middle, high) if has_positive_gradient(middle) else (low, middle)
    return low if log_likelihood(low) - log_likelihood(0.0) >= min_gain else 0.0


def _match_terms(
    texts: pa.Array, terms: pa.Array | None = None
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return `terms` and the text and term indices of each match, sorted by text, then term.

    `terms` defaults to all terms in `texts`. A pair appears once per distinct matching word.
    """
    tokens = split_words(texts)
    words = tokens.words.cast(pa.string())
    forms, lengths = [words], pc.utf8_length(words)
    for length in PREFIX_LENGTHS:
        longer_words = pc.if_else(pc.greater(lengths, length), words, None)
        forms.append(
            pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(longer_words, 0, length), "*", ""
            )
        )
    if terms is None:
        terms = pa.concat_arrays(forms).unique().drop_null()
    text_word_keys, _ = value_counts(tokens.owners() << 32 | tokens.ids)
    text_ids = text_word_keys >> 32
    word_ids = text_word_keys & 0xFFFFFFFF
    pairs = []
    for form in forms:
        term_ids = pc.index_in(form, terms).fill_null(-1).to_numpy()[word_ids]
        pairs.append(text_ids[term_ids >= 0] << 32 | term_ids[term_ids >= 0])
    sorted_pairs = np.sort(np.concatenate(pairs))
    return terms, sorted_pairs >> 32, sorted_pairs & 0xFFFFFFFF


def _select_informative_terms(
    examples: DataFrame, base_rate: float, max_terms: int
) -> DataFrame:
    """Return `term, clean` for the terms most over-represented in toxic texts, in rank order."""

    def count_terms(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_by_text_size(batches, _SLICE_BYTES):
            terms, text_ids, term_ids = _match_terms(batch["text"])
            is_toxic = batch["is_toxic"].to_numpy(zero_copy_only=False)[text_ids]
            toxic_counts, clean_counts = (
                np.bincount(term_ids[mask], minlength=len(terms))
                for mask in (is_toxic, ~is_toxic)
            )
            yield pa.record_batch(
                {"term": terms, "toxic": toxic_counts, "clean": clean_counts}
            )

    partial_counts = examples.mapInArrow(
        count_terms, "term string, toxic long, clean long"
    )
    counts = (
        partial_counts.groupBy("term")
        .sum("toxic", "clean")
        .toDF("term", "toxic", "clean")
    )
    precision = F.col("toxic") / (F.col("toxic") + F.col("clean") + PRIOR_CLEAN_TEXTS)
    weighted_pmi = F.col("toxic") * F.log(precision / base_rate)
    candidates = counts.filter((F.col("toxic") > 1) & (precision > base_rate))
    tie_breakers = F.col("term").endswith("*"), F.length("term").desc(), "term"
    return candidates.orderBy(weighted_pmi.desc(), *tie_breakers).limit(max_terms)[
        "term", "clean"
    ]


def _build_posting_lists(examples: DataFrame, terms: pa.Array) -> list[np.ndarray]:
    """Return the indices of the examples that contain each term. Indices are stable across runs."""

    def list_terms(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_by_text_size(batches, _SLICE_BYTES):
            _, text_ids, term_ids = _match_terms(batch["text"], terms)
            offsets = np.searchsorted(text_ids, np.arange(len(batch) + 1))
            lists = pa.ListArray.from_arrays(offsets, term_ids.astype(np.int32))
            yield pa.record_batch({"key": batch["key"], "held": lists})

    keyed = examples.withColumn("key", F.xxhash64("text"))
    forward_index = keyed.mapInArrow(list_terms, "key long, held array<int>").toArrow()
    lists = forward_index.sort_by("key")["held"].combine_chunks()
    term_ids = lists.flatten().to_numpy()
    text_ids = pc.list_parent_indices(lists).to_numpy()
    ends = np.cumsum(np.bincount(term_ids, minlength=len(terms)))
    return np.split(text_ids[np.argsort(term_ids, kind="stable")], ends)[:-1]
