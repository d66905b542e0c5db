"""Select documents that resemble a target corpus using importance resampling.

Follows Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). The
target and raw corpora are each modelled as a bag of hashed unigrams and bigrams. A document's
importance weight is its likelihood ratio under the two models. Taking the top k log weights after
adding Gumbel noise gives a weighted sample without replacement.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.batches import Batches, split_by_text_size, sum_vectors
from candlemill.llm.tables import sanitize_text, stage
from candlemill.llm.tokens import HASH_MULTIPLIER, split_words
from candlemill.operators.ordering import with_row_number

BUCKETS = 1 << 17
# Mixture weight of the raw model in the target model, which bounds the penalty for unseen n-grams.
SMOOTHING = 0.5


def importance_resample(
    docs_df: DataFrame,
    target_df: DataFrame,
    sample_size: int,
    buckets: int = BUCKETS,
    seed: int = 0,
) -> DataFrame:
    """Sample `sample_size` rows of `docs_df` to match the text distribution of `target_df`.

    Returns, for every row: `doc_id`, `n_features`, `log_weight` (natural logarithm), `rank`
    (1-based sampling order) and `selected`, which flags the first `sample_size` rows. Both models
    are fitted on their full corpus. No text is shuffled, and the ranking is distributed.

    A text without tokens has log weight 0, as does every text if the target has no tokens. The
    noise depends only on `seed` and the id, so rows with a null or duplicate id get the same noise.
    Ties are broken by ascending id, and duplicate rows get consecutive ranks.
    """
    log_ratios = _log_ratios(
        count_ngrams(target_df, buckets), count_ngrams(docs_df, buckets)
    )

    def compute_log_weights(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_by_text_size(batches):
            features, row_indices = hashed_ngrams(batch["text"], buckets)
            log_weights = np.bincount(row_indices, log_ratios[features], len(batch))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_features": np.bincount(row_indices, minlength=len(batch)),
                    "log_weight": log_weights.astype(float),
                }
            )

    texts_df = docs_df.select(F.col("doc_id").cast("long"), sanitize_text())
    weights_df = stage(
        texts_df.mapInArrow(
            compute_log_weights, "doc_id long, n_features long, log_weight double"
        )
    )
    keyed_df = weights_df.withColumn(
        "key", -(F.col("log_weight") + gumbel_noise(F.col("doc_id"), seed))
    )
    ranked_df = with_row_number(keyed_df, "rank", ["key", "doc_id", "n_features"])
    return ranked_df.drop("key").withColumn("selected", F.col("rank") <= sample_size)


def hashed_ngrams(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and source row index of every unigram and bigram.

    Tokens are lower-cased words and runs of punctuation.
    """
    tokens = split_words(texts, keep_marks=True)
    hashes = tokens.caseless_hashes()
    row_indices = tokens.owners()
    is_same_row = row_indices[1:] == row_indices[:-1]
    bigrams = (hashes[:-1] * HASH_MULTIPLIER + hashes[1:])[is_same_row]
    features = (np.concatenate([hashes, bigrams]) >> np.uint64(32)).astype(
        np.uint32
    ) % buckets
    return features, np.concatenate([row_indices, row_indices[1:][is_same_row]])


def count_ngrams(docs_df: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Count the n-grams per hash bucket in the `text` column of `docs_df`."""

    def count_per_batch(batches: Batches) -> Iterator[np.ndarray]:
        for batch in split_by_text_size(batches):
            yield np.bincount(
                hashed_ngrams(batch["text"], buckets)[0], minlength=buckets
            )

    return sum_vectors(docs_df.select(sanitize_text()), count_per_batch, buckets)


def gumbel_noise(key: Column, seed: int) -> Column:
    """Generate standard Gumbel noise from a hash of `key`, so task retries are deterministic."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 12) + 0.5) / 2.0**52
    return -F.log(-F.log(uniform))


def _log_ratios(target_counts: np.ndarray, raw_counts: np.ndarray) -> np.ndarray:
    if not target_counts.any():
        return np.zeros(len(raw_counts))
    ratios = (target_counts / target_counts.sum()) * (
        raw_counts.sum() / np.maximum(raw_counts, 1)
    )
    return np.log(SMOOTHING + (1 - SMOOTHING) * ratios)
