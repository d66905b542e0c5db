"""Verify which lines in each candidate group are near duplicates of an earlier line.

The unit of work is a tile, which pairs one chunk of a group's query lines (`asks`) with one chunk
of its source lines (`offers`). Most groups fit in a single tile. Each tile emits only the earliest
match for each query line.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from candlemill.llm.batches import Batches, to_object_array
from candlemill.llm.edit_distance import bounded_edit_distance
from candlemill.llm.segment_index import is_oversized
from candlemill.llm.tables import stage
from candlemill.llm.tokens import code_points

# Spark pushes a window group limit of up to this many rows below the shuffle.
_MOST_EARLY_LINES = 1000
_LINE = ["doc_id", "line_no", "digest"]
_MATCHES = pa.schema(
    {
        "group": pa.int64(),
        "doc_id": pa.int64(),
        "line_no": pa.int32(),
        "digest": pa.binary(),
        "source_doc_id": pa.int64(),
        "source_line_no": pa.int32(),
        "edits": pa.int32(),
    }
)


class _Candidate(NamedTuple):
    group: int
    tile: int
    doc_id: int
    line_no: int
    digest: bytes
    line: str
    asks: bool
    offers: bool

    @property
    def position(self) -> tuple[int, int]:
        return self.doc_id, self.line_no


def find_earliest_matches(members: DataFrame, max_edits: int) -> DataFrame:
    """Find the earliest preceding line within `max_edits` of each candidate line, if any.

    An oversized group is first compared against its earliest lines only. In a dense group this
    matches nearly every line, and only the unmatched lines are then compared against all chunks.
    """
    oversized = members.where(is_oversized())
    n_chunks = F.ceil(F.col("size") / F.col("part_size"))
    tiles = tiled(
        members.where(~is_oversized()), F.lit(True), F.lit(1), F.lit(True), F.lit(1)
    )
    matches = _verify_candidates(tiles, max_edits)
    if not oversized.isEmpty():
        in_first_chunk = F.struct("doc_id", "line_no") <= F.col("last_early")
        with_cutoffs = oversized.join(_first_chunk_cutoffs(oversized), "group")
        initial_matches = stage(
            _verify_candidates(
                tiled(with_cutoffs, F.lit(True), n_chunks, in_first_chunk, F.lit(1)),
                max_edits,
            )
        )

        with_edits = stage(
            oversized.join(
                initial_matches.select("group", *_LINE, "edits"),
                ["group", *_LINE],
                "left",
            )
        )
        is_unmatched = F.col("edits").isNull()
        with_counts = with_edits.join(
            stage(with_edits.where(is_unmatched).groupBy("group").count()), "group"
        )
        n_unmatched_chunks = F.ceil(F.col("count") / F.col("part_size"))
        remaining_matches = _verify_candidates(
            tiled(with_counts, is_unmatched, n_unmatched_chunks, F.lit(True), n_chunks),
            max_edits,
        )
        matches = matches.union(initial_matches).union(remaining_matches)
    earliest_source = F.min(F.struct("source_doc_id", "source_line_no", "edits")).alias(
        "source"
    )
    return matches.groupBy(*_LINE).agg(earliest_source).select(*_LINE, "source.*")


def tiled(
    members: DataFrame, asks: Column, rows: Column, offers: Column, columns: Column
) -> DataFrame:
    """Hash-partition each group into a grid of `rows` by `columns` tiles.

    Each query line (`asks`) is replicated across one row of the grid, and each source line
    (`offers`) across one column.
    """
    row, column = (F.pmod(F.xxhash64("digest"), count) for count in (rows, columns))
    row_tiles = F.sequence(row * columns, (row + 1) * columns - 1)
    column_tiles = F.sequence(column, rows * columns - 1, columns.cast("long"))
    with_tiles = members.withColumns(
        {
            "asks": F.when(asks, row_tiles).otherwise(F.array()),
            "offers": F.when(offers, column_tiles).otherwise(F.array()),
        }
    )
    role_flags = [
        F.array_contains(role, F.col("tile")).alias(role) for role in ("asks", "offers")
    ]
    exploded = with_tiles.withColumn("tile", F.explode(F.array_union("asks", "offers")))
    return exploded.select("group", "tile", *_LINE, "line", *role_flags)


def _verify_candidates(tiles: DataFrame, max_edits: int) -> DataFrame:
    def verify_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        batch_columns = (
            [to_object_array(column).tolist() for column in batch.columns]
            for batch in batches
        )
        candidates = (
            _Candidate(*row) for columns in batch_columns for row in zip(*columns)
        )
        matches = (
            match
            for _, tile in groupby(candidates, attrgetter("group", "tile"))
            for match in _match_tile(list(dict.fromkeys(tile)), max_edits)
        )
        while match_batch := list(islice(matches, 10_000)):
            yield pa.record_batch(list(zip(*match_batch)), schema=_MATCHES)

    sorted_tiles = tiles.repartition("group", "tile").sortWithinPartitions(
        "group", "tile", *_LINE
    )
    return sorted_tiles.mapInArrow(verify_partition, from_arrow_schema(_MATCHES))


def _match_tile(tile: Sequence[_Candidate], max_edits: int) -> Iterator[tuple]:
    """Yield the first preceding source within `max_edits` of each query line in a sorted tile.

    One edit changes a line's length and character counts by at most 2 in total, so a histogram
    filter prunes most pairs without computing their edit distance.
    """
    sources = []
    histograms = np.empty((len(tile), 64), np.int32)
    for candidate in tile:
        histogram = histograms[len(sources)]
        histogram[:-1] = np.bincount(code_points(candidate.line) % 63, minlength=63)
        histogram[-1] = len(candidate.line)
        if candidate.asks and sources:
            l1_distances = np.abs(histograms[: len(sources)] - histogram).sum(axis=1)
            for source in map(
                sources.__getitem__, np.flatnonzero(l1_distances <= 2 * max_edits)
            ):
                if source.position == candidate.position:
                    break
                if edits := bounded_edit_distance(
                    source.line, candidate.line, max_edits
                ):
                    yield candidate.group, *candidate.position, candidate.digest, *source.position, edits
                    break
        if candidate.offers:
            sources.append(candidate)


def _first_chunk_cutoffs(crowded: DataFrame) -> DataFrame:
    """Return the position of the last line in each group's first chunk, in corpus order."""
    row_number = F.row_number().over(
        Window.partitionBy("group").orderBy("doc_id", "line_no")
    )
    earliest_lines = crowded.withColumn("place", row_number).where(
        F.col("place") <= _MOST_EARLY_LINES
    )
    first_chunks = earliest_lines.where(F.col("place") <= F.col("part_size")).groupBy(
        "group"
    )
    return stage(
        first_chunks.agg(F.max(F.struct("doc_id", "line_no")).alias("last_early"))
    )
