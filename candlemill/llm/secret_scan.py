"""Detect credentials in text using only built-in DataFrame functions.

Fixed regex rules match well-known secret formats. Every other long token is scored by two
first-order character-level Markov models, one for random strings and one for ordinary identifiers,
and is reported if the log-likelihood ratio favours the random model.
"""

import json
import math
import string
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.llm.tables import sample_labelled_texts, sanitize_text


class Rule(NamedTuple):
    """A secret detection rule. Its pattern ends with its only capture group, the secret value."""

    kind: str
    pattern: str
    min_length: int = 0


_ASSIGNMENT_PREFIX = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
)
FIXED_RULES = (
    Rule("assign", _ASSIGNMENT_PREFIX + "([A-Za-z0-9+/_.=-]+)", min_length=6),
    Rule("access", "(AKIA[A-Z0-9]{16,})"),
    Rule("hex", "([0-9a-f]{24,})"),
)
MODEL_RULE = Rule("random", "(?<![A-Za-z0-9+/_-])([A-Za-z0-9+/_-]{16,}={0,2})")
_RULES = (*FIXED_RULES, MODEL_RULE)

# The Markov states, grouped into character classes whose counts are pooled for smoothing.
_CHAR_GROUPS = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+=",
    "/_-",
)
_ALPHABET = "".join(_CHAR_GROUPS)
_GROUP_WEIGHT = 0.25

# Common words in program identifiers, to supplement corpora that contain little code.
_CODE_WORDS = """
    abstract access account adapter address application array async authentication backup base batch
    buffer build button cache callback channel check child class click client column command
    component config connection context controller convert copy count create current customer data
    database debug default delete directory display document download element empty error event
    exception execute export factory field file filter find first format function get global group
    handler header helper http image import index initialize input instance interface item job json
    key layout length library link list listener load local lock log manager map max message method
    module name network new next node null number object offset option order output package page
    parameter parse path payment pool process product project property provider public query queue
    read remove request resource response result retry schema search server service session set size
    source start status stream string system table task test thread timeout type update user utils
    validate value version view widget window worker write zone
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """Stores ln P(random) - ln P(ordinary) for each character transition, in row-major order."""

    log_ratios: tuple[float, ...]

    def log_ratio(self, token: Column) -> Column:
        """Return the token's log-likelihood ratio; positive means it is more likely random."""
        table = F.from_json(F.lit(json.dumps(self.log_ratios)), "array<double>")
        return F.aggregate(
            _transition_indices(token),
            F.lit(0.0),
            lambda acc, index: acc + table[index],
        )


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov models to `sample` strings labelled by the boolean `is_random`.

    Rows containing nulls are ignored, as are characters that cannot occur in a candidate token.
    Only the character bigram counts are collected to the driver.
    """
    transitions = samples.select(
        "is_random", F.explode(_transition_indices(F.col("sample"))).alias("step")
    )
    counts = {True: Counter(), False: Counter()}
    for is_random, index, count in (
        transitions.dropna().groupBy("is_random", "step").count().collect()
    ):
        from_state, to_state = divmod(index, len(_ALPHABET))
        counts[is_random][_ALPHABET[from_state], _ALPHABET[to_state]] = count
    prob_pairs = zip(
        _transition_probabilities(counts[True]),
        _transition_probabilities(counts[False]),
    )
    return RandomnessModel(
        tuple(
            round(math.log(p_random / p_ordinary), 3)
            for p_random, p_ordinary in prob_pairs
        )
    )


def bootstrap_samples(docs: DataFrame, max_docs: int = 500) -> DataFrame:
    """Generate synthetic `sample, is_random` training rows for users without labelled data.

    Negative samples are identifiers in common naming styles, built from the words of up to
    `max_docs` documents and from common programming words. Each is paired with a positive sample:
    a digest encoded in one of the alphabets used by keys.
    """
    texts = sample_labelled_texts(
        docs, docs.select("doc_id", F.lit(0).alias("label")), max_docs
    )
    trigram_pattern = F.lit(r"(?<!\S)[a-z]{1,20} [a-z]{1,20} [a-z]{1,20}(?!\S)")
    corpus_phrases = texts.select(
        F.explode(F.regexp_extract_all(F.lower("text"), trigram_pattern, 0))
    )
    words = F.split(F.lit(" ".join(_CODE_WORDS)), " ")
    sampled_words = [
        _pick(words, F.xxhash64("id", F.lit(position))) for position in range(3)
    ]
    code_phrases = docs.sparkSession.range(100 * len(_CODE_WORDS)).select(
        F.concat_ws(" ", *sampled_words)
    )

    phrase = F.col("phrase")
    sample_pair = F.stack(
        F.lit(2),
        _format_identifier(phrase),
        F.lit(False),
        _random_key(phrase),
        F.lit(True),
    )
    return (
        corpus_phrases.union(code_phrases)
        .toDF("phrase")
        .select(sample_pair)
        .toDF("sample", "is_random")
    )


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_log_ratio: float = 8.0,
    min_per_char: float = 0.3,
) -> DataFrame:
    """Scan each row of `docs` for secrets and return its `doc_id` and `spans`.

    Each span has the fields `start, kind, end, log_ratio, value_start`. Offsets are 0-based code
    points, and `end` is exclusive. A span covers a rule's full match, so an assignment's span starts
    at the variable name. The secret value, scored by `log_ratio`, runs from `value_start` to `end`.

    Each rule finds leftmost, non-overlapping matches. A token of 16 or more characters has kind
    `random` if its log-likelihood ratio is at least `min_log_ratio` in total and `min_per_char` per
    character, unless a fixed rule already covers it. Spans are sorted by start, then by rule.

    A null or empty text has no spans. Rows with a null or duplicate id are scanned like any other.
    Only the matches are shuffled, so that a running sum can compute their offsets in time linear
    in the number of matches.
    """
    matches = F.concat(
        *(_find_rule_matches(F.col("text"), rank) for rank in range(len(_RULES)))
    )
    scored_matches = (
        docs.select(
            "doc_id", sanitize_text(), F.monotonically_increasing_id().alias("row")
        )
        .select("doc_id", "row", F.posexplode_outer(matches).alias("place", "match"))
        .select("doc_id", "row", "place", "match.*")
        .withColumns(
            {"length": F.length("value"), "log_ratio": model.log_ratio(F.col("value"))}
        )
        .drop("value")
        # Generated row ids can change on task retry, so they must not be in the partition key.
        .repartition("doc_id")
    )
    is_fixed_match = (F.col("rank") < len(FIXED_RULES)) & (
        F.col("length") >= F.col("min_length")
    )
    rule_window = Window.partitionBy("doc_id", "row", "rank").orderBy("place")
    doc_window = Window.partitionBy("doc_id", "row").orderBy("value_start", "rank")
    with_offsets = (
        scored_matches.withColumn("end", F.sum("advance").over(rule_window))
        .withColumn("start", F.col("end") - F.col("match_length"))
        .withColumn("value_start", F.col("end") - F.col("length"))
        .withColumn(
            "covered",
            F.max(F.when(is_fixed_match, F.col("end")).otherwise(0)).over(doc_window),
        )
    )
    is_random = (
        (F.col("kind") == MODEL_RULE.kind)
        & (F.col("end") > F.col("covered"))
        & (
            F.col("log_ratio")
            >= F.greatest(F.lit(min_log_ratio), F.col("length") * min_per_char)
        )
    )
    fields = F.struct("start", "rank", "kind", "end", "log_ratio", "value_start")
    span = F.when(is_fixed_match | is_random, fields)
    spans = F.transform(
        F.sort_array(F.collect_list(span)), lambda s: s.dropFields("rank")
    )
    return with_offsets.groupBy("doc_id", "row").agg(spans.alias("spans")).drop("row")


def _find_rule_matches(text: Column, rank: int) -> Column:
    """Return one rule's matches, each with its end offset relative to the previous match's end."""
    rule = _RULES[rank]
    full_matches = F.regexp_extract_all(text, F.lit(rule.pattern), 0)
    prefixed_matches = F.regexp_extract_all(text, F.lit(rf"(?s)\G.*?{rule.pattern}"), 0)

    def build_match(full_match: Column, prefixed_match: Column) -> Column:
        return F.struct(
            F.lit(rank).alias("rank"),
            F.lit(rule.kind).alias("kind"),
            F.lit(rule.min_length).alias("min_length"),
            F.regexp_extract(full_match, rule.pattern, 1).alias("value"),
            F.length(full_match).alias("match_length"),
            F.length(prefixed_match).alias("advance"),
        )

    return F.when(
        text.rlike(rule.pattern),
        F.zip_with(full_matches, prefixed_matches, build_match),
    ).otherwise(F.array())


def _transition_indices(token: Column) -> Column:
    """Return the transition table index of each character bigram in `token`."""
    bigrams = F.regexp_extract_all(token, F.lit("(?=([A-Za-z0-9+=/_-]{2}))"), 1)

    def get_state(bigram: Column, position: int) -> Column:
        return F.instr(F.lit(_ALPHABET), F.substring(bigram, position, 1)) - 1

    return F.transform(
        bigrams,
        lambda bigram: get_state(bigram, 1) * len(_ALPHABET) + get_state(bigram, 2),
    )


def _transition_probabilities(counts: Counter) -> list[float]:
    """Return P(second | first) in row-major order, interpolated with character class estimates."""
    table = []
    for group in _CHAR_GROUPS:
        group_counts = [
            1 + sum(counts[a, b] for a in group for b in next_group)
            for next_group in _CHAR_GROUPS
        ]
        priors = [
            n / sum(group_counts) / len(next_group)
            for n, next_group in zip(group_counts, _CHAR_GROUPS)
            for _ in next_group
        ]
        for first in group:
            row_total = sum(counts[first, second] for second in _ALPHABET)
            for second, prior in zip(_ALPHABET, priors):
                char_prob = (counts[first, second] + prior) / (row_total + 1)
                table.append(_GROUP_WEIGHT * prior + (1 - _GROUP_WEIGHT) * char_prob)
    return table


def _pick(choices: Column, seed: Column) -> Column:
    return F.get(choices, F.pmod(seed, F.size(choices)).cast("int"))


def _format_identifier(phrase: Column) -> Column:
    """Format a lowercase phrase as an identifier, a path or a placeholder."""
    words = F.split(phrase, " ")
    pascal_case = F.replace(F.initcap(phrase), F.lit(" "))
    numeric_suffix = F.pmod(F.hash(phrase), F.lit(2100)).cast("string")
    styles = F.array(
        *(F.array_join(words, separator) for separator in ("", "_", "-", "/")),
        *(F.upper(F.array_join(words, separator)) for separator in ("", "_")),
        pascal_case,
        F.concat(F.substring(phrase, 1, 1), F.substr(pascal_case, F.lit(2))),
        F.concat_ws("_", words, numeric_suffix),
        F.repeat(_pick(F.lit(list("xX0aA-_/")), F.hash(phrase)), 6),
    )
    return _pick(styles, F.xxhash64(phrase))


def _random_key(seed: Column) -> Column:
    digest = F.sha2(seed, 256)
    base64 = F.base64(F.unhex(digest))
    base62 = F.translate(base64, "+/=", "")
    base36 = F.regexp_replace(base62, "[a-z]", "")
    url_safe = F.translate(base64, "+/=", "-_")
    encodings = F.array(
        digest, F.upper(digest), base64, url_safe, base62, base36, F.lower(base36)
    )
    return F.right(_pick(encodings, F.xxhash64(digest)), F.lit(32))
