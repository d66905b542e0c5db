"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

Follows Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling" (2007). If two
fingerprints differ in at most k bits, they differ in at most k blocks, however the bits are split.
For each combination of k free blocks, the remaining blocks therefore serve as the join key.
"""

from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.batches import to_object_array, text_slices
from candlemill.llm.buckets import drop_singleton_buckets
from candlemill.llm.components import find_component_roots
from candlemill.llm.tables import sanitize_text, stage

HASH_SEED = 42
MAX_BUCKET = 512
_FIXED_BLOCKS = 3
_ALL_BITS = -1


def simhash_components(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket: int = MAX_BUCKET,
) -> DataFrame:
    """Return `doc_id, fingerprint, component_id` for every row of `docs`.

    Documents are linked if their fingerprints are within Hamming distance `max_distance`, and
    `component_id` is the smallest id in the connected component. The search has no false negatives.
    Fingerprints are deduplicated first, so exact duplicates add no comparisons.

    Texts without words have fingerprint 0 and are linked like any other. Duplicate input rows are
    preserved. A row with a null id is never linked, and its `component_id` is null.
    """
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    hashed_docs = stage(docs.select(F.col("doc_id").cast("long"), fingerprint))
    nodes = stage(
        hashed_docs.dropna().groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    roots = find_component_roots(
        find_similar_fingerprints(nodes, max_distance, max_bucket)
    )
    component_id = F.coalesce("root", "node").alias("component_id")
    components = nodes.join(roots, "node", "left").select("fingerprint", component_id)
    return hashed_docs.join(components, "fingerprint", "left").select(
        "doc_id",
        "fingerprint",
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias(
            "component_id"
        ),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns.

    If several rows share that id, the one whose text sorts first is kept. All rows with a null id
    are kept.
    """
    components = simhash_components(docs, shingle_words, max_distance)
    root_ids = components.filter(F.col("doc_id") == F.col("component_id")).select(
        "doc_id"
    )
    first_row = F.min_by(F.struct("*"), F.coalesce("text", F.lit(""))).alias("row")
    deduped = (
        docs.join(root_ids, "doc_id", "semi")
        .groupBy("doc_id")
        .agg(first_row)
        .select("row.*")
    )
    return docs.filter(F.col("doc_id").isNull()).unionByName(deduped)


def simhash(text_column: str, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash fingerprint of each text in a column; see `text_fingerprint`."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        chunks = (to_object_array(texts[rows]) for rows in text_slices(texts))
        hashes = [
            text_fingerprint(text, shingle_words) for chunk in chunks for text in chunk
        ]
        return pa.array(hashes, pa.int64())

    return fingerprints(sanitize_text(text_column).cast("binary"))


def text_fingerprint(text: bytes, shingle_words: int) -> int:
    """Return a text's SimHash as a signed long: the bitwise majority of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Repeated shingles count
    every time, and tied bits are 0. A text shorter than `shingle_words` forms a single shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    bits = np.unpackbits(np.fromiter(hashes, np.uint64).view(np.uint8)).reshape(-1, 64)
    return int(np.packbits(2 * bits.sum(axis=0) > len(bits)).view(np.int64)[0])


def find_similar_fingerprints(
    nodes: DataFrame, max_distance: int, max_bucket: int = MAX_BUCKET
) -> DataFrame:
    """Return the pairs of `node`s whose distinct `fingerprint`s are within `max_distance` bits.

    A pair may appear more than once. A bucket with more than `max_bucket` members is split again
    before the self-join, by applying the pigeonhole principle to the bits that may still differ.
    """
    if not 0 <= max_distance < max_bucket.bit_length():
        raise ValueError(
            "max_distance must lie between 0 and the logarithm of max_bucket"
        )
    pending = nodes.withColumns({"bucket": _long_lit(0), "free": _long_lit(_ALL_BITS)})
    masks, joinable = [_ALL_BITS], []
    while masks:
        entries = drop_singleton_buckets(
            _split_buckets(pending, masks, max_distance), "node"
        )
        sizes = stage(
            entries.groupBy("bucket", "free").count().filter(F.col("count") > 1)
        )
        large_buckets = sizes.filter(F.col("count") > max_bucket)
        small_buckets = sizes.filter(F.col("count") <= max_bucket)
        joinable.append(entries.join(small_buckets, ["bucket", "free"], "semi"))
        pending = entries.join(large_buckets, ["bucket", "free"], "semi")
        masks = [mask for (mask,) in large_buckets.select("free").distinct().collect()]

    members = reduce(DataFrame.unionByName, joinable).select(
        "bucket", "node", "fingerprint"
    )
    candidate_pairs = members.join(
        members.toDF("bucket", "other", "other_print"), "bucket"
    )
    hamming_distance = F.bit_count(
        F.col("fingerprint").bitwiseXOR(F.col("other_print"))
    )
    is_match = (F.col("node") > F.col("other")) & (hamming_distance <= max_distance)
    return candidate_pairs.filter(is_match).select("node", "other")


def _split_buckets(
    entries: DataFrame, masks: list[int], max_distance: int
) -> DataFrame:
    """Explode each entry into one row per submask of its `free` bits, and rehash its bucket."""
    submasks = (
        F.array(*map(_long_lit, _free_bit_masks(mask, max_distance))) for mask in masks
    )
    submasks_by_mask = F.map_from_arrays(
        F.array(*map(_long_lit, masks)), F.array(*submasks)
    )
    fixed_bits = F.col("fingerprint").bitwiseAND(F.bitwise_not("free"))
    return entries.withColumn(
        "free", F.explode(submasks_by_mask[F.col("free")])
    ).withColumn("bucket", F.xxhash64("bucket", "free", fixed_bits))


def _free_bit_masks(mask: int, max_distance: int) -> list[int]:
    """Split the bits of a signed `mask` into blocks; return each union of `max_distance` blocks."""
    bits = [
        bit for bit in (*(1 << shift for shift in range(63)), -(1 << 63)) if mask & bit
    ]
    n_blocks = min(max_distance + _FIXED_BLOCKS, len(bits))
    blocks = [sum(bits[offset::n_blocks]) for offset in range(n_blocks)]
    return [sum(free_blocks) for free_blocks in combinations(blocks, max_distance)]


def _long_lit(value: int) -> Column:
    return F.lit(str(value)).cast("long")
