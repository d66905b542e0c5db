"""Line-level deduplication of a corpus, covering both exact and near duplicates.

Exact duplicates are grouped by digest. The distinct lines then go through a partition-based edit
similarity join: `segment_index` generates the candidates, and `line_matching` verifies the full
lines with a banded bit-parallel edit distance. The join shuffles only hashes and positions. Text
is joined back only for candidate lines.
"""

from collections.abc import Iterator
from hashlib import md5

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.batches import Batches, split_by_text_size, to_object_array
from candlemill.llm.line_matching import find_earliest_matches
from candlemill.llm.segment_index import (
    make_key_function,
    find_candidate_groups,
    split_oversized_groups,
)
from candlemill.llm.tables import sanitize_text, stage

MAX_LINES_PER_CHUNK = 2048


def find_duplicate_lines(
    docs: DataFrame,
    max_edits: int = 3,
    min_length: int = 24,
    part_lines: int = MAX_LINES_PER_CHUNK,
) -> DataFrame:
    """Find every line within Levenshtein distance `max_edits` of an earlier line.

    Lines are split on line feeds, numbered from 0, and ordered by `doc_id`, then `line_no`.
    Lines shorter than `min_length` code points match only exact duplicates, since a few edits
    can turn one short line into another. Blank lines never match.

    Returns `doc_id, line_no, digest` with `source_doc_id, source_line_no, edits`. The source is the
    line's first occurrence or, for a first occurrence, its earliest near duplicate. There are no
    false negatives.

    Rows with a null id are ignored. Rows that share an id are not ordered relative to each other,
    so duplicate rows lose the same lines. No task compares more than twice `part_lines` lines.
    """
    if not 0 <= max_edits < min_length:
        raise ValueError("max_edits must lie between 0 and min_length")
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text()).dropna(
        subset="doc_id"
    )
    lines = stage(_hash_lines(texts, max_edits, min_length))
    distinct_lines = lines.groupBy("digest").agg(
        F.min(F.struct("doc_id", "line_no")).alias("first"),
        F.count("*").alias("copies"),
        F.any_value("length").alias("length"),
        F.any_value("keys").alias("keys"),
    )
    candidates = find_candidate_groups(
        distinct_lines.select("first.*", "length", "keys"), max_edits, part_lines
    )
    members = _join_line_text(candidates, texts).filter(F.length("line") >= min_length)
    members = split_oversized_groups(members, max_edits, part_lines)
    near_duplicates = find_earliest_matches(
        members.withColumn("digest", _digest(F.col("line"))), max_edits
    )
    return stage(
        _find_exact_duplicates(lines, distinct_lines).unionByName(near_duplicates)
    )


def remove_lines(
    docs: DataFrame,
    duplicates: DataFrame,
    report: str | None = None,
    drop_emptied: bool = False,
) -> DataFrame:
    """Remove the lines found by `find_duplicate_lines` from `docs`, preserving all columns.

    A text with no duplicate lines is unchanged, even if null. A text with every line removed
    becomes empty. With `drop_emptied`, a row is dropped if the removal leaves only blank lines.
    If `report` is set, a column of that name lists the removed lines and their sources.
    """
    duplicates_by_doc = duplicates.groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.struct(*duplicates.drop("doc_id").columns))).alias(
            "repeats"
        )
    )
    rows = docs.select(F.col("doc_id").cast("long"), F.struct("*").alias("row"))
    rows = rows.join(duplicates_by_doc, "doc_id", "left")
    affected_text = F.when(F.col("repeats").isNotNull(), F.make_valid_utf8("row.text"))
    rows = rows.withColumn("lines", F.split(affected_text, "\n"))

    def matches_digest(duplicate: Column) -> Column:
        return _digest(F.get("lines", duplicate.line_no)) == duplicate.digest

    rows = rows.withColumn(
        "repeats", F.filter(F.coalesce("repeats", F.array()), matches_digest)
    )
    retained_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "repeats.line_no"
    )
    deduped_text = F.array_join(
        F.transform(retained_line_nos, lambda line_no: F.get("lines", line_no)), "\n"
    )
    text = F.when(F.size("repeats") > 0, deduped_text).otherwise(F.col("row.text"))
    row = F.col("row").withField("text", text)
    if report:
        row = row.withField(
            report, F.transform("repeats", lambda dup: dup.dropFields("digest"))
        )
    # The explode blocks predicate pushdown. A pushed-down filter would re-split a text once per line.
    result = rows.select(
        F.size("repeats").alias("n_removed"), F.explode(F.array(row)).alias("row")
    )
    if drop_emptied:
        result = result.filter(
            (F.col("n_removed") == 0) | F.col("row.text").rlike(r"\S")
        )
    return result.select("row.*")


def _digest(line: Column) -> Column:
    return F.unhex(F.md5(line))


def _hash_lines(texts: DataFrame, max_edits: int, min_length: int) -> DataFrame:
    """Compute the digest, length and segment index keys of each non-blank line."""

    def hash_lines(batches: Batches) -> Iterator[pa.RecordBatch]:
        make_keys = make_key_function(max_edits, min_length)
        for batch in split_by_text_size(batches, 1 << 20):
            doc_lines = pc.split_pattern(batch["text"], "\n")
            nonblank_indices = pc.indices_nonzero(
                pc.match_substring_regex(doc_lines.values, r"[^ \t-\r]")
            )
            if not len(nonblank_indices):
                continue
            lines, doc_indices = doc_lines.values.take(
                nonblank_indices
            ), pc.list_parent_indices(doc_lines).take(nonblank_indices)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "line_no": pc.subtract(
                        nonblank_indices.cast(pa.int32()),
                        doc_lines.offsets.take(doc_indices),
                    ),
                    "digest": [
                        md5(line).digest()
                        for line in to_object_array(lines.cast(pa.binary()))
                    ],
                    **make_keys(lines),
                }
            )

    schema = "doc_id long, line_no int, digest binary, length int, keys array<long>"
    return texts.mapInArrow(hash_lines, schema)


def _find_exact_duplicates(lines: DataFrame, distinct_lines: DataFrame) -> DataFrame:
    duplicate_digests = stage(
        distinct_lines.filter(F.col("copies") > 1).select("digest", "first")
    )
    duplicates = lines.join(duplicate_digests, "digest").filter(
        F.struct("doc_id", "line_no") > F.col("first")
    )
    return duplicates.select(
        *("doc_id", "line_no", "digest"),
        F.col("first.doc_id").alias("source_doc_id"),
        F.col("first.line_no").alias("source_line_no"),
        F.lit(0).alias("edits"),
    )


def _join_line_text(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Deduplicate `candidates` and add the `line` text at each row's `doc_id` and `line_no`."""
    candidate_set = F.collect_set(F.struct(*candidates.drop("doc_id").columns)).alias(
        "wanted"
    )
    joined = texts.join(candidates.groupBy("doc_id").agg(candidate_set), "doc_id")
    enriched = F.transform(
        "wanted", lambda entry: entry.withField("line", F.get("lines", entry.line_no))
    )
    with_lines = joined.withColumn("lines", F.split("text", "\n"))
    return with_lines.select("doc_id", F.inline(enriched))
