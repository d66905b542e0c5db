"""Benchmark contamination detection using size-partitioned MinHash.

MinHash estimates Jaccard similarity, which is tiny for a short item in a long document. As in Zhu
et al., "LSH Ensemble" (2016), items are therefore partitioned by size, and each partition converts
the containment threshold to its own Jaccard threshold. Documents are sketched in windows of the
partition's size, so this threshold does not decrease with document length. An item is a candidate
if it shares a MinHash value with any window, and candidates are verified by computing their exact
containment in the whole document.
"""

import math
from collections.abc import Iterator
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.llm.batches import (
    Batches,
    split_by_text_size,
    to_object_array,
    run_starts,
)
from candlemill.llm.tables import sanitize_text, stage
from candlemill.llm.tokens import HASH_MULTIPLIER, split_words

SHARD_BYTES = 16 << 20
_MATCH_SCHEMA = pa.schema(
    {name: pa.int64() for name in ("doc_id", "item_id", "shared", "item_size")}
)


class Shingles:
    """Hashed word shingles for an array of texts; text `i` has `hashes[bounds[i]:bounds[i + 1]]`."""

    def __init__(self, texts: pa.Array, width: int):
        self._tokens = split_words(texts)
        self._width = width
        word_hashes = self._tokens.caseless_hashes()
        bounds = self._tokens.bounds
        words_left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(
            len(word_hashes)
        )
        padded = np.pad(word_hashes, (0, width))
        hashes = np.zeros_like(word_hashes)
        for i in range(width):
            hashes = hashes * HASH_MULTIPLIER + padded[i : i + len(word_hashes)] * (
                words_left > i
            )
        is_shingle = words_left >= width
        is_shingle[bounds[bounds < len(word_hashes)]] = True
        self.hashes = (hashes ^ hashes >> np.uint64(32))[is_shingle]
        self.bounds = np.searchsorted(np.flatnonzero(is_shingle), bounds)

    def exact(self, text_idx: int) -> set[tuple[str, ...]]:
        """Return the distinct shingles of one text as tuples of lowercase words."""
        words = self._lowered[
            self._tokens.ids[slice(*self._tokens.bounds[text_idx : text_idx + 2])]
        ]
        return set(zip(*(words[i:] for i in range(min(self._width, len(words))))))

    def windows(self, size: int, min_shingles: float) -> tuple[np.ndarray, np.ndarray]:
        """Return windows of `size` shingle hashes, one per column, and each window's text index.

        Texts with fewer than `min_shingles` shingles are skipped.
        """
        counts = np.diff(self.bounds)
        n_windows = np.where(counts >= min_shingles, -(-counts // size), 0)
        text_indices = np.repeat(np.arange(len(counts)), n_windows)
        window_indices = (
            np.arange(len(text_indices))
            - (np.cumsum(n_windows) - n_windows)[text_indices]
        )
        positions = (
            self.bounds[text_indices] + window_indices * size + np.arange(size)[:, None]
        )
        return (
            self.hashes[np.minimum(positions, self.bounds[text_indices + 1] - 1)],
            text_indices,
        )

    @cached_property
    def _lowered(self) -> np.ndarray:
        return to_object_array(pc.utf8_lower(self._tokens.words))


class SizePartition:
    """A MinHash index of the items whose distinct shingle count is in `[size, 2 * size)`."""

    def __init__(
        self, items: Shingles, item_indices: np.ndarray, size: int, n_hashes: int
    ):
        self.size = size
        self._multipliers = (
            np.random.default_rng(size).integers(0, 2**64, n_hashes, np.uint64) | 1
        )
        item_hashes = (
            items.hashes[items.bounds[i] : items.bounds[i + 1]] for i in item_indices
        )
        minhashes = np.concatenate(
            [
                (hashes[:, None] * self._multipliers).min(axis=0)
                for hashes in item_hashes
            ]
        )
        order = np.argsort(minhashes)
        self._values = minhashes[order]
        self._items = np.repeat(item_indices, n_hashes)[order]
        # A lookup table on the low bits rejects most values much faster than a binary search.
        self._low_bits = np.uint64((1 << (8 * len(minhashes)).bit_length() + 1) - 1)
        self._may_hold = np.zeros(self._low_bits + 1, bool)
        self._may_hold[minhashes & self._low_bits] = True

    def candidates(
        self, docs: Shingles, threshold: float
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield `(document index, item indices)` for documents sharing a MinHash value with items."""
        windows, window_docs = docs.windows(self.size, threshold * self.size)
        minhashes = np.concatenate(
            [(windows * multiplier).min(axis=0) for multiplier in self._multipliers]
        )
        positions = np.flatnonzero(
            self._may_hold[(minhashes & self._low_bits).view(np.int64)]
        )
        starts = np.searchsorted(self._values, minhashes[positions])
        is_match = self._values.take(starts, mode="clip") == minhashes[positions]
        candidate_docs = window_docs.take(positions % max(len(window_docs), 1))
        doc_indices, starts = np.unique(
            [candidate_docs[is_match], starts[is_match]], axis=1
        )
        ends = np.searchsorted(self._values, self._values[starts], "right")
        for hits in np.split(np.arange(len(doc_indices)), run_starts(doc_indices))[1:]:
            item_indices = [self._items[starts[hit] : ends[hit]] for hit in hits]
            yield doc_indices[hits[0]], np.unique(np.concatenate(item_indices))


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = 0.8,
    shingle_width: int = 5,
    false_negative_rate: float = 1e-9,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Find document-item pairs where the item's shingle containment is at least `threshold`.

    Returns `doc_id, item_id, shared, item_size, containment`; counts refer to distinct shingles.
    Words are case-insensitive alphanumeric runs. A pair is missed with probability at most
    `false_negative_rate`, wherever the shingles occur in the document. There are no false positives.

    Document text is never shuffled. Items are sent to the tasks in size-checked shards of up to
    `shard_bytes`, and the documents are scanned once per shard.

    A text shorter than `shingle_width` words forms a single shingle, so such an item only matches
    a document with exactly the same words. Texts without words never match. Null ids are passed
    through, items are deduplicated, and duplicate documents each produce their own rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("a containment threshold must be above 0 and at most 1")
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text())
    shards = _iter_shards(
        items.select(F.col("item_id").cast("long"), sanitize_text()), shard_bytes
    )
    matches = (
        stage(
            _search_shard(texts, shard, threshold, shingle_width, false_negative_rate)
        )
        for shard in shards
    )
    containment = F.col("shared") / F.col("item_size")
    return reduce(DataFrame.union, matches).withColumn("containment", containment)


def drop_contaminated(
    docs: DataFrame, items: DataFrame, threshold: float = 0.8
) -> DataFrame:
    """Drop the rows of `docs` that contain any of the `items`, preserving all columns.

    Rows that share an id are kept or dropped together. Rows with a null id are keyed by text hash.
    """
    join_key = F.coalesce(docs["doc_id"].cast("long"), F.xxhash64(docs["text"]))
    matches = find_contamination(
        docs.select(join_key.alias("doc_id"), "text"), items, threshold
    )
    return docs.join(matches, join_key == matches["doc_id"], "anti")


def required_num_hashes(size: int, threshold: float, false_negative_rate: float) -> int:
    """Return the number of hash functions a partition needs to meet `false_negative_rate`.

    A matching item of q shingles has at least `threshold` * q in the document. Each is the minimum
    of both the item and its window with probability at least 1 / (q + size - 1), where q >= size.
    """
    collision_prob = min(threshold * size / (2 * size - 1), 0.99)
    return math.ceil(math.log(false_negative_rate) / math.log1p(-collision_prob))


def _iter_shards(items: DataFrame, shard_bytes: int) -> Iterator[pa.Table]:
    """Yield shards of deduplicated items, each at most `shard_bytes` excluding its largest item."""
    size, n_shards = F.octet_length("text") + 16, 1
    while True:
        shard_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards))
        shard_sizes = (
            items.distinct()
            .groupBy(shard_id)
            .agg((F.sum(size) - F.max(size)).alias("bytes"))
        )
        max_bytes = shard_sizes.agg(F.max("bytes")).first()[0] or 0
        if max_bytes <= shard_bytes:
            return (
                items.filter(shard_id == i).distinct().toArrow()
                for i in range(n_shards)
            )
        n_shards = n_shards * max_bytes // shard_bytes + 1


def _search_shard(
    texts: DataFrame,
    shard: pa.Table,
    threshold: float,
    shingle_width: int,
    false_negative_rate: float,
) -> DataFrame:
    item_ids = shard["item_id"].combine_chunks()
    items = Shingles(shard["text"].combine_chunks(), shingle_width)
    item_sizes = np.array(
        [len(items.exact(item_idx)) for item_idx in range(len(shard))], np.int64
    )
    lower_bounds = (1 << np.frexp(item_sizes)[1].astype(np.int64)) // 2
    partitions = []
    for size in sorted(set(lower_bounds.tolist()) - {0}):
        n_hashes = required_num_hashes(size, threshold, false_negative_rate)
        members = np.flatnonzero(lower_bounds == size)
        partitions.append(SizePartition(items, members, size, n_hashes))

    def verify_candidates(docs: Shingles) -> Iterator[tuple[int, int, int, int]]:
        for partition in partitions:
            for doc_idx, candidates in partition.candidates(docs, threshold):
                doc_shingles = docs.exact(doc_idx)
                for item_idx in candidates:
                    item_shingles = items.exact(item_idx)
                    if (n_shared := len(item_shingles & doc_shingles)) / len(
                        item_shingles
                    ) >= threshold:
                        yield doc_idx, item_idx, n_shared, len(item_shingles)

    def find_matches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_by_text_size(batches, 1 << 20):
            if matches := list(
                verify_candidates(Shingles(batch["text"], shingle_width))
            ):
                doc_indices, item_indices, *counts = map(np.array, zip(*matches))
                columns = [
                    batch["doc_id"].take(doc_indices),
                    item_ids.take(item_indices),
                    *counts,
                ]
                yield pa.record_batch(columns, schema=_MATCH_SCHEMA)

    return texts.mapInArrow(
        find_matches, ", ".join(f"{name} long" for name in _MATCH_SCHEMA.names)
    )
