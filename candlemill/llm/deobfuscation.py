"""Restore words obfuscated with leetspeak, inserted separators or repeated characters.

Uses a noisy channel model: a character language model scores the intended text, and each
obfuscation has a channel cost. Every candidate decoding of a span is a path through a lattice, and
the Viterbi algorithm finds the path with the lowest combined language model and channel cost.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.batches import (
    Batches,
    split_by_text_size,
    to_object_array,
    sum_vectors,
    text_slices,
)
from candlemill.llm.tables import sanitize_text
from candlemill.llm.tokens import (
    SPACE,
    WORD,
    TextBytes,
    Tokens,
    code_points,
    split_words,
)

# Maps each leetspeak character to the letters it can represent.
LEETSPEAK = {
    **{
        "0": "o",
        "1": "il",
        "2": "z",
        "3": "e",
        "4": "a",
        "5": "s",
        "6": "gb",
        "7": "t",
        "8": "b",
    },
    **{
        "9": "g",
        "@": "a",
        "$": "s",
        "!": "il",
        "|": "il",
        "+": "t",
        "(": "c",
        "*": "aeiou",
    },
}
# Characters that may be inserted between letters, including soft hyphen and zero-width characters.
SEPARATORS = " .,-_*/|~\u00ad\u200b\u200c\u200d"
# Trailing characters excluded from decoding. An asterisk only masks a vowel inside a word.
_NON_LETTER_ENDINGS = " \n.,*"

# Channel costs, as negative log probabilities in nats.
SUBSTITUTION_COST = 2.5
REPETITION_COST = 0.5
# Split across all doubled characters in a span, since doublings tend to occur together.
DOUBLING_COST = 7.0
# A separator is usually a word boundary, except in spelled-out spans such as "w.o.r.d".
USUAL_SEPARATOR_COST = 0.5
UNUSUAL_SEPARATOR_COST = 5.0
# Cost of keeping a character that does not belong in a word: a digit, `@`, `$` or a leading `!`.
INSERTION_COST = 6.0

# The language model has 32 symbols: a word boundary, a to z, and five buckets for other letters.
# Its state is the last three symbols plus a flag bit for whether the word is longer than that.
_SYMBOLS, _EDGE, _CONTEXT = 32, 0, 3
_NUM_CONTEXTS = _SYMBOLS**_CONTEXT
_NUM_NGRAMS = 2 * _NUM_CONTEXTS * _SYMBOLS
_BACKOFF_WEIGHT = 0.1
_RESTORE_SLICE_BYTES = 1 << 20

_LETTER = re.compile(r"[^\W\d_]")
# Matches a run of unambiguous letters, or else a single character.
_STEP = re.compile(r"(?s)((?:([^\W\d_])(?<!\2.)){1,64})|.")
_DOUBLED = re.compile(r"(\w)\1")
_SPELLED_OUT = re.compile(rf"(?:[\w@$!][{re.escape(SEPARATORS)}]+){{2}}[\w@$!]")

# A lattice arc: (candidate text, language model symbols, channel cost).
Arc = tuple[str, bytes, float]


@dataclass(frozen=True)
class CharacterModel:
    """A character n-gram model with `costs` in nats, indexed by `state * 32 + symbol`."""

    costs: np.ndarray

    def decode(self, span: str) -> str:
        """Return the lowest-cost decoding of a lowercase span; ties go to the most literal."""
        costs = memoryview(self.costs)
        hypotheses = {_EDGE: (0.0, None)}
        for arcs in build_lattice(span):
            next_hypotheses = {}
            for text, symbols, channel_cost in arcs:
                for state, (path_cost, path) in hypotheses.items():
                    path_cost += channel_cost
                    for symbol in symbols:
                        path_cost += costs[state * _SYMBOLS + symbol]
                        state = (
                            state % _NUM_CONTEXTS * _SYMBOLS + symbol
                            if symbol
                            else _EDGE
                        )
                        if state >= _NUM_CONTEXTS:
                            state = _NUM_CONTEXTS + state % _NUM_CONTEXTS
                    if (
                        state not in next_hypotheses
                        or path_cost < next_hypotheses[state][0]
                    ):
                        next_hypotheses[state] = path_cost, (path, text)
            hypotheses = next_hypotheses
        final_state = min(
            hypotheses,
            key=lambda state: hypotheses[state][0] + costs[state * _SYMBOLS + _EDGE],
        )
        path, pieces = hypotheses[final_state][1], []
        while path:
            path, text = path
            pieces.append(text)
        return "".join(reversed(pieces))

    def restorer(self) -> Callable[[pa.Array], Iterator[pa.Array]]:
        """Return a function that yields restored texts in slices, with an LRU cache of spans."""
        decode = lru_cache(1 << 16)(self.decode)

        def restore_span(span: str) -> str:
            stripped = span.rstrip(_NON_LETTER_ENDINGS)
            return (
                decode(stripped) + span[len(stripped) :]
                if _LETTER.search(stripped)
                else span
            )

        def restore(texts: pa.Array) -> Iterator[pa.Array]:
            for row_slice in text_slices(texts, _RESTORE_SLICE_BYTES):
                # Append a newline so the end of one text cannot affect the next.
                spans = _split_spans(
                    pc.binary_join_element_wise(
                        pc.utf8_lower(texts[row_slice]), "", "\n"
                    )
                )
                words = spans.words.cast(pa.string())
                is_candidate = _may_be_obfuscated(spans.words)
                decoded = pa.array(
                    map(restore_span, to_object_array(words.filter(is_candidate))),
                    pa.string(),
                )
                pieces = pc.replace_with_mask(words, is_candidate, decoded).take(
                    spans.ids
                )
                joined = pc.binary_join(
                    pa.LargeListArray.from_arrays(spans.bounds, pieces), ""
                )
                yield pc.utf8_slice_codeunits(joined, 0, -1)

        return restore

    def restored(self, text_column: str) -> Column:
        """Return `text_column` lowercased and deobfuscated; nulls become empty strings.

        Spans with a single lattice path or no letters are left unchanged. Spaces are only
        considered for removal in runs of three or more isolated characters, one space apart.
        """

        @F.arrow_udf("string")
        def restored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            restore = self.restorer()
            for texts in batches:
                yield from restore(texts)

        return restored(sanitize_text(text_column))


def train_character_model(docs: DataFrame) -> CharacterModel:
    """Train an interpolated character n-gram model on the purely alphabetic words in `docs`."""

    def count_ngrams(batches: Batches) -> Iterator[np.ndarray]:
        for batch in split_by_text_size(batches):
            yield count_char_ngrams(batch["text"])

    return build_character_model(
        sum_vectors(docs.select(sanitize_text()), count_ngrams, _NUM_NGRAMS)
    )


def count_char_ngrams(texts: pa.Array) -> np.ndarray:
    tokens = split_words(texts)
    is_alpha = pc.utf8_is_alpha(tokens.words)
    words = pc.utf8_lower(tokens.words.filter(is_alpha))
    padding = " " * (_CONTEXT + 1)
    codes = code_points(
        padding + padding.join(to_object_array(words)) + padding
    ).astype(np.int32)
    symbols = np.select(
        [codes == 0x20, codes < 0x80], [_EDGE, codes - 0x60], 27 + codes % 5
    )
    padded_lengths = pc.utf8_length(words).to_numpy() + len(padding)
    weights = np.repeat(
        np.bincount(tokens.ids)[to_object_array(is_alpha)], padded_lengths
    )
    ngram_ids = (symbols[: len(weights)] != _EDGE).astype(np.int32)
    for offset in range(1, len(padding) + 1):
        ngram_ids = ngram_ids * _SYMBOLS + symbols[offset : offset + len(weights)]
    weights[ngram_ids % _SYMBOLS**2 == 0] = 0
    return np.bincount(ngram_ids, weights, _NUM_NGRAMS)


def build_character_model(counts: np.ndarray) -> CharacterModel:
    counts = counts.reshape(2, *[_SYMBOLS] * (_CONTEXT + 1)).astype(float)
    # Zero out tripled letters so the model does not learn the elongated words in the corpus.
    letters = np.arange(1, 27)
    counts[..., letters, letters, letters] = 0
    probabilities = np.full(_SYMBOLS, 1 / _SYMBOLS)
    for n_dropped_axes in reversed(range(counts.ndim)):
        marginals = counts.sum(axis=tuple(range(n_dropped_axes)))
        smoothed = (marginals + probabilities) / (
            marginals.sum(axis=-1, keepdims=True) + 1
        )
        probabilities = smoothed + _BACKOFF_WEIGHT * (probabilities - smoothed)
    # Consecutive word boundaries count as one.
    probabilities.flat[0] = 1
    return CharacterModel(-np.log(probabilities).astype(np.float32).ravel())


def build_lattice(span: str) -> Iterator[Sequence[Arc]]:
    """Yield the candidate arcs for each step through a span, with the literal arc first."""
    is_spelled_out = bool(_SPELLED_OUT.search(span))
    doubling_cost = DOUBLING_COST / (len(_DOUBLED.findall(span)) or 1)
    for step in _STEP.finditer(span):
        if step[1]:
            yield ((step[1], _encode_symbols(step[1]), 0.0),)
            continue
        pos, char = step.start(), step[0]
        arcs = _candidate_arcs(char, pos == 0, is_spelled_out)
        if pos and char == span[pos - 1]:
            is_elongated = char * 3 in span[max(pos - 2, 0) : pos + 2]
            arcs = *arcs, ("", b"", REPETITION_COST if is_elongated else doubling_cost)
        yield arcs


def _candidate_arcs(char: str, is_first: bool, is_spelled_out: bool) -> Sequence[Arc]:
    if char.isalpha():
        return ((char, _encode_symbols(char), 0.0),)
    leet_arcs = [
        (letter, _encode_symbols(letter), SUBSTITUTION_COST)
        for letter in LEETSPEAK.get(char, "")
    ]
    if char in SEPARATORS:
        costs = USUAL_SEPARATOR_COST, UNUSUAL_SEPARATOR_COST
        keep_cost, drop_cost = reversed(costs) if is_spelled_out else costs
        return (char, bytes([_EDGE]), keep_cost), *leet_arcs, ("", b"", drop_cost)
    is_insertion = char.isdigit() or char in "@$" or (is_first and char == "!")
    return (char, bytes([_EDGE]), INSERTION_COST * is_insertion), *leet_arcs


def _encode_symbols(letters: str) -> bytes:
    return bytes(
        [code % 32 if code < 0x80 else 27 + code % 5 for code in map(ord, letters)]
    )


def _may_be_obfuscated(spans: pa.Array) -> np.ndarray:
    """Return a mask of the spans with leetspeak, a doubled character or a separator before a word."""
    codes = code_points(TextBytes(spans).data.tobytes().decode())
    is_leet, is_separator = (
        np.isin(codes, [*map(ord, chars)]) for chars in (LEETSPEAK, SEPARATORS)
    )
    next_codes = np.roll(codes, -1)
    precedes_word = np.strings.isalnum(next_codes.view("<U1"))
    is_candidate = is_leet | (precedes_word & (is_separator | (codes == next_codes)))
    lengths = pc.utf8_length(spans).to_numpy()
    # Every span ends in whitespace, which never indicates obfuscation.
    is_candidate[np.cumsum(lengths) - 1] = False
    return np.logical_or.reduceat(is_candidate, np.cumsum(lengths) - lengths)


def _split_spans(texts: pa.Array) -> Tokens:
    """Split after whitespace, except within runs of three or more isolated characters."""
    text = TextBytes(texts)
    byte_kinds = text.kinds()
    is_char_start = (text.data & 0xC0) != 0x80
    char_kinds = np.pad(byte_kinds[is_char_start], 4, constant_values=SPACE)
    in_word = char_kinds == WORD
    is_isolated = (char_kinds[1:-1] != SPACE) & ~in_word[:-2] & ~in_word[2:]
    in_gap = (
        np.pad(text.data[is_char_start] == 0x20, 2) & is_isolated[:-2] & is_isolated[2:]
    )
    is_delimiter = byte_kinds == SPACE
    is_delimiter[is_char_start] &= ~(in_gap[2:-2] & (in_gap[:-4] | in_gap[4:]))
    return text.cut(is_delimiter[:-1] & ~is_delimiter[1:])
