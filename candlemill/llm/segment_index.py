"""Generate candidate groups of lines that may be within k edits of each other.

Follows Li, Deng, Wang and Feng, "Pass-Join" (2011). A line is indexed under k + 1 disjoint
segments, at least one of which must remain intact after k edits. Each line probes that index with
the few substrings that could be the intact segment of a line of similar length.
"""

from collections.abc import Callable, Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.batches import Batches, split_by_text_size
from candlemill.llm.buckets import drop_singleton_buckets
from candlemill.llm.edit_distance import common_prefix
from candlemill.llm.tables import stage
from candlemill.llm.tokens import TextBytes, make_substring_hasher

# For lines longer than this, the number of lines per chunk is scaled down proportionally.
_USUAL_LENGTH = 2000


def probe_plan(
    length: int, max_edits: int, min_length: int
) -> list[tuple[int, int, int]]:
    """Return `(start, end, index)` for a line's probe substrings, with its own index entries first.

    There is one index per segment width and segment number. The first half of the segments is
    aligned to the line's start and the rest to its end, so lines of similar lengths share their
    indexes. Only the longer line of a pair needs to probe for the other.

    Some intact segment i has at most i edits before it and k - i after it, which bounds its shift
    from the nearer end by some r. Each line represents that segment by its r + 1 substrings that
    are r characters shorter, so two lines together cover all 2r + 1 shifts.
    """
    probes = []
    for indexed_length in range(length, max(length - max_edits, min_length) - 1, -1):
        width = _segment_width(indexed_length, max_edits + 1)
        for segment_no in range(max_edits + 1):
            segments_after = max_edits - segment_no
            segment_start = (
                segment_no * width
                if segment_no <= segments_after
                else length - (segments_after + 1) * width
            )
            max_shift = min(segment_no, segments_after)
            for start in range(segment_start, segment_start + max_shift + 1):
                end = start + max(width - max_shift, 0)
                probes.append((start, end, width * (max_edits + 1) + segment_no))
    return list(dict.fromkeys(probes))


def num_index_entries(max_edits: int) -> int:
    """Return the number of leading `probe_plan` substrings that a line is indexed under."""
    return sum(
        min(segment_no, max_edits - segment_no) + 1
        for segment_no in range(max_edits + 1)
    )


def make_key_function(
    max_edits: int, min_length: int
) -> Callable[[pa.Array], dict[str, pa.Array]]:
    """Build a function that maps lines to their `length` and `keys` (hashed probe substrings)."""
    hash_substrings = make_substring_hasher()

    @lru_cache(1 << 14)
    def get_plan(length: int) -> np.ndarray:
        return np.array(probe_plan(length, max_edits, min_length), np.int64).reshape(
            -1, 3
        )

    def make_keys(lines: pa.Array) -> dict[str, pa.Array]:
        lengths = pc.utf8_length(lines).to_numpy()
        plans = list(map(get_plan, lengths.tolist()))
        counts = np.fromiter(map(len, plans), np.int32)
        starts, ends, indexes = np.concatenate(plans).T
        line_offsets = np.repeat(np.cumsum(lengths) - lengths, counts)
        text = TextBytes(lines).data.tobytes().decode()
        keys = hash_substrings(text, starts + line_offsets, ends + line_offsets) + (
            indexes << 32
        )
        key_offsets = np.append(0, np.cumsum(counts))
        return {
            "length": pa.array(lengths),
            "keys": pa.ListArray.from_arrays(key_offsets, keys),
        }

    return make_keys


def find_candidate_groups(
    lines: DataFrame, max_edits: int, lines_per_chunk: int
) -> DataFrame:
    """Group the lines (`doc_id, line_no, length, keys`) that share an index bucket.

    Replaces `length` and `keys` with `group`, its `size`, and `part_size`, the chunk size that one
    task can handle. Near duplicates share several buckets; buckets with the same members get the
    same `group`.
    """
    keys = F.posexplode("keys").alias("probe", "bucket")
    indexed_length = F.when(
        F.col("probe") < num_index_entries(max_edits), F.col("length")
    )
    entries = (
        lines.select("*", keys)
        .withColumn("length", indexed_length)
        .drop("keys", "probe")
    )
    entries = drop_singleton_buckets(entries, "doc_id")
    buckets = entries.groupBy("bucket").agg(
        F.count("*").alias("size"),
        F.max("length").alias("length"),
        F.sum(F.xxhash64("doc_id", "line_no").cast("decimal(19,0)")).alias("members"),
    )
    chunk_size = F.floor(
        lines_per_chunk * _USUAL_LENGTH / F.greatest("length", F.lit(_USUAL_LENGTH))
    )
    groups = (
        buckets.filter((F.col("size") > 1) & F.col("length").isNotNull())
        .withColumn("part_size", F.greatest(chunk_size, F.lit(1)))
        .select(
            "bucket",
            F.xxhash64("members", "part_size").alias("group"),
            "size",
            "part_size",
        )
    )
    return entries.join(stage(groups), "bucket").drop("bucket", "length")


def is_oversized() -> Column:
    return F.col("size") > F.col("part_size")


def split_oversized_groups(
    members: DataFrame, max_edits: int, lines_per_chunk: int
) -> DataFrame:
    """Split oversized candidate groups where doing so reduces the number of comparisons.

    `members` is the output of `find_candidate_groups` with the `line` text added.

    Lines from one template all share a segment. Their common prefix and suffix do not affect edit
    distance, so both are stripped and the remainder is reindexed. Subgroups replace their parent
    if they contain fewer than half as many pairs, and are then split recursively.
    """
    finalized = []
    while not (members := stage(members)).filter(is_oversized()).isEmpty():
        oversized = members.filter(is_oversized()).withColumn("parent", F.col("group"))
        rekeyed = _rekey_without_common_affixes(oversized, max_edits)
        subgroups = stage(
            find_candidate_groups(rekeyed, max_edits, lines_per_chunk).distinct()
        )
        split_gain = (
            _estimate_pair_counts(oversized, 1.0)
            .union(_estimate_pair_counts(subgroups, -2.0))
            .groupBy("parent")
            .sum("pairs")
        )
        parents_to_split = stage(
            split_gain.filter(F.col("sum(pairs)") > 0).select("parent")
        )
        finalized.append(members.join(parents_to_split.toDF("group"), "group", "anti"))
        join_keys = ["parent", "doc_id", "line_no"]
        members = oversized.select(*join_keys, "line").join(
            subgroups.join(parents_to_split, "parent", "semi"), join_keys
        )
        members = members.drop("parent").distinct()
    return reduce(DataFrame.unionByName, finalized, members)


def _estimate_pair_counts(members: DataFrame, weight: float) -> DataFrame:
    groups = members.select("parent", "group", "size").distinct()
    return groups.select("parent", (weight * F.col("size") ** 2).alias("pairs"))


def _rekey_without_common_affixes(oversized: DataFrame, max_edits: int) -> DataFrame:
    """Recompute each line's keys after stripping its `parent` group's common prefix and suffix."""

    @F.arrow_udf("int")
    def common_prefix_udf(min_lines: pa.Array, max_lines: pa.Array) -> pa.Array:
        return pa.array(
            map(common_prefix, min_lines.to_pylist(), max_lines.to_pylist()), pa.int32()
        )

    def add_keys(batches: Batches) -> Iterator[pa.RecordBatch]:
        make_keys = make_key_function(max_edits, max_edits + 1)
        for batch in split_by_text_size(batches):
            id_columns = {name: batch[name] for name in ("parent", "doc_id", "line_no")}
            yield pa.record_batch(id_columns | make_keys(batch["text"]))

    line = F.col("line")
    prefix_len = F.col("head")
    suffix_len = F.col("tail")
    affixes = oversized.groupBy("parent").agg(
        common_prefix_udf(F.min(line), F.max(line)).alias("head"),
        common_prefix_udf(F.min(F.reverse(line)), F.max(F.reverse(line))).alias("tail"),
        (F.min(F.length(line)) - max_edits - 1).alias("spare"),
    )
    affixes = affixes.withColumn("head", F.least(prefix_len, "spare"))
    affixes = affixes.withColumn(
        "tail", F.least(suffix_len, F.col("spare") - prefix_len)
    )
    stripped_text = F.substr(
        line, prefix_len + 1, F.length(line) - prefix_len - suffix_len
    ).alias("text")
    stripped_lines = oversized.join(stage(affixes), "parent").select(
        "parent", "doc_id", "line_no", stripped_text
    )
    schema = "parent long, doc_id long, line_no int, length int, keys array<long>"
    parent_scoped_keys = F.transform("keys", lambda key: F.xxhash64("parent", key))
    return stripped_lines.mapInArrow(add_keys, schema).withColumn(
        "keys", parent_scoped_keys
    )


def _segment_width(length: int, n_segments: int) -> int:
    """Return `length // n_segments`, rounded down to four significant bits to limit distinct widths."""
    width = length // n_segments
    dropped_bits = max(width.bit_length() - 4, 0)
    return width >> dropped_bits << dropped_bits
