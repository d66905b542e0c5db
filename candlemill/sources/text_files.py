"""Read and write a folder's text outputs as `file_name, line_no, line_text` rows."""

import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlemill.functions.fields import MINUTE_SUFFIX
from candlemill.functions.prices import null_to_zero
from candlemill.functions.windows import preceding_rows_window
from candlemill.operators.minute_files import MinuteFiles, check_minute_files
from candlemill.scratch import checkpoint
from candlemill.sources.folders import (
    PARTS_MARKER,
    SPLIT_BYTES,
    Folder,
    Storage,
    repartition_splits,
    part_path,
    with_splits,
)

_PEEK_BYTES = 1 << 14
_NOT_BLANK = re.compile(rb"\S")
# Number of bits below the partition ID in `monotonically_increasing_id`.
_ROW_BITS = 33


class TextFiles:
    """A snapshot of the outputs directly in `folder` whose names end in `suffix`.

    Only a line feed ends a line, and an empty file reads as one empty line. Large files are split
    across tasks. If `wanted` is given, only the outputs in its `file_name` column are read.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        suffix: str = "",
        wanted: DataFrame | None = None,
        split_bytes: int = SPLIT_BYTES,
    ):
        self._folder = Folder(spark, folder)
        outputs = self._folder.outputs(suffix)
        if wanted is not None:
            outputs = outputs.join(wanted, "file_name", "semi")
        schema = (
            "file_name string, path string, start long, end long, line_count long, "
            "leading array<struct<place: long, text: binary>>"
        )
        splits = repartition_splits(checkpoint(with_splits(outputs, split_bytes)))
        preceding_splits = preceding_rows_window(
            Window.partitionBy("file_name").orderBy("path", "start")
        )
        first_line = null_to_zero(F.sum("line_count").over(preceding_splits)) + 1
        split_metadata = self._folder.map_rows(splits, _inspect_splits, schema)
        self._splits = checkpoint(split_metadata.withColumn("first_line", first_line))

    def lines(self) -> DataFrame:
        splits = repartition_splits(
            self._splits.select("file_name", "path", "start", "end", "first_line")
        )
        schema = "file_name string, line_no long, line_text binary"
        lines = self._folder.map_batches(splits, _read_line_batches, schema)
        return lines.withColumn("line_text", F.col("line_text").cast("string"))

    def leading_lines(self) -> DataFrame:
        """Return a few lines per file, including its first line and first non-blank line."""
        return self._splits.select(
            "file_name", "first_line", F.inline("leading")
        ).select(
            "file_name",
            (F.col("first_line") + F.col("place")).alias("line_no"),
            F.col("text").cast("string").alias("line_text"),
        )

    def sizes(self) -> DataFrame:
        """Return each output's `size` in bytes and whether it uses part files (`in_parts`)."""
        return self._splits.groupBy("file_name").agg(
            F.sum(F.col("end") - F.col("start")).alias("size"),
            F.bool_or(F.col("path") != F.col("file_name")).alias("in_parts"),
        )


def scan_minute_csv(
    spark: SparkSession, folder: str, time_format: str | None = None
) -> MinuteFiles:
    """Return the status and bars of each minute file in `folder`, parsed using its own header."""
    files = TextFiles(spark, folder, MINUTE_SUFFIX)
    return check_minute_files(files.lines(), time_format, files.leading_lines())


def lines_to_chunks(
    lines: DataFrame, order_by: Sequence[str] = ("line_no",)
) -> DataFrame:
    """Concatenate each file's sorted `line_text` into chunks, splitting large files over tasks."""

    def concat_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = pc.run_end_encode(batch["file_name"])
            by_file = pa.ListArray.from_arrays(
                [0, *runs.run_ends.to_pylist()], batch["data"]
            )
            yield pa.record_batch(
                {"path": runs.values, "data": pc.binary_join(by_file, b"")}
            )

    # Lines with equal sort keys may be in any order, so they can be split by source partition ID.
    partitioned = lines.repartitionByRange(
        "file_name", *order_by, F.spark_partition_id()
    )
    data = F.concat("line_text", F.lit("\n")).cast("binary").alias("data")
    ordered = partitioned.sortWithinPartitions("file_name", *order_by).select(
        "file_name", data
    )
    chunks = ordered.mapInArrow(concat_lines, "path string, data binary")
    return chunks.withColumn("position", F.monotonically_increasing_id())


def write_text_files(
    lines: DataFrame,
    folder: str,
    order_by: Sequence[str] = ("line_no",),
    in_parts: bool = True,
) -> None:
    """Write one output per `file_name` to a missing or empty `folder` in a single commit.

    Part files are written in parallel. A single-file output is also sorted and formatted in
    parallel, but one task has to concatenate its bytes.
    """
    chunks = lines_to_chunks(lines, order_by)
    if in_parts:
        data_path = part_path(
            F.col("path"), F.lit(0), F.shiftright("position", _ROW_BITS)
        )
        marker_path = F.concat("path", F.lit(f"/{PARTS_MARKER}"))
        data_and_marker = F.stack(F.lit(2), data_path, "data", marker_path, F.lit(b""))
        chunks = chunks.select("position", data_and_marker.alias("path", "data"))
    Folder(lines.sparkSession, folder).create(chunks)


def append_text_files(
    lines: DataFrame, folder: str, order_by: Sequence[str], sizes: DataFrame
) -> DataFrame:
    """Append lines to the outputs in `sizes`, and write all others from scratch as single files.

    Returns `file_name, error` for each output. An output whose write fails is left unchanged.
    """
    chunks = lines_to_chunks(lines, order_by).join(
        sizes.withColumnRenamed("file_name", "path"), "path", "left"
    )
    new_part_path = part_path(F.col("path"), F.col("size"), F.lit(0))
    target_columns = {
        "path": F.when(F.col("in_parts"), new_part_path).otherwise(F.col("path")),
        "keep": F.when(~F.col("in_parts"), F.col("size")).otherwise(0),
    }
    write_results = Folder(lines.sparkSession, folder).update(
        chunks.withColumns(target_columns)
    )
    return write_results.select(
        F.substring_index("path", "/", 1).alias("file_name"), "error"
    )


def _read_split_lines(file: pa.NativeFile, start: int, end: int) -> bytes:
    """Read the lines that begin in the byte range `[start, end)`, each ending in a line feed."""
    if start:
        data = file.read_at(end - start + 1, start - 1).partition(b"\n")[2]
    else:
        data = file.read_at(end, 0) or b"\n"
    chunks = [data]
    while data and not chunks[-1].endswith(b"\n"):
        lookahead = file.read_at(_PEEK_BYTES, end) if end < file.size() else b"\n"
        chunks.append(b"".join(lookahead.partition(b"\n")[:2]))
        end += _PEEK_BYTES
    return b"".join(chunks)


def _inspect_splits(storage: Storage, splits: Iterable[dict]) -> Iterator[tuple]:
    """Yield each split's line count, first line and next non-blank line.

    No line number depends on the line count of a file's last split, so only its start is read.
    """
    for file_name, path, size, start, end in map(dict.values, splits):
        is_last_split = path == file_name and end == size
        with storage.open(path) as file:
            for read_end in [min(start + _PEEK_BYTES, end)] * is_last_split + [end]:
                data = _read_split_lines(file, start, read_end)
                if non_blank := _NOT_BLANK.search(data, data.find(b"\n")):
                    break
        line_indices = (
            [0, data.count(b"\n", 0, non_blank.start())]
            if non_blank
            else [0] * bool(data)
        )
        leading_lines = [
            (index, data.split(b"\n", index + 1)[index]) for index in line_indices
        ]
        yield file_name, path, start, end, data.count(b"\n"), leading_lines


def _read_line_batches(
    storage: Storage, splits: Iterable[dict]
) -> Iterator[pa.RecordBatch]:
    for file_name, path, start, end, first_line in map(dict.values, splits):
        with storage.open(path) as file:
            lines = pc.split_pattern(
                [_read_split_lines(file, start, end)], b"\n"
            ).values[:-1]
        yield pa.record_batch(
            {
                "file_name": pa.repeat(file_name, len(lines)),
                "line_no": np.arange(first_line, first_line + len(lines)),
                "line_text": lines,
            }
        )
