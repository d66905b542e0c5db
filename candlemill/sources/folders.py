"""List, read and write named files as raw bytes on the executors.

Spark's readers skip names that begin with `_` or `.`, and its writers cannot set file names. Tasks
therefore access the folder through Arrow's file systems: local, HDFS, S3, GCS or Azure.

An output is either a single file, or a folder of the same name with a `_PARTS` marker and `part-*`
files to be concatenated in name order. The layout is chosen by the writer, never by file size.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from itertools import chain, groupby, islice
from operator import itemgetter
from posixpath import dirname
from typing import NamedTuple
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candlemill.filesystem import FileSystem
from candlemill.scratch import checkpoint

PARTS_MARKER = "_PARTS"
SPLIT_BYTES = 16 << 20
_SPLITS_PER_TASK = 16
_CHUNK_BYTES = 1 << 20


class Storage(NamedTuple):
    """Executor-side access to a folder. Paths are relative to `root`."""

    filesystem: fs.FileSystem
    root: str

    def full(self, path: str) -> str:
        if {"", ".", ".."} & set(path.split("/")):
            raise ValueError(f"{path!r} does not lie within the folder")
        return f"{self.root}/{path}"

    def entries(
        self, path: str | None = None, recursive: bool = False
    ) -> list[tuple[str, int]]:
        """List the path and size of each entry in a folder. Size is None for subfolders."""
        folder = self.root if path is None else self.full(path)
        selector = fs.FileSelector(folder, allow_not_found=True, recursive=recursive)
        file_infos = self.filesystem.get_file_info(selector)
        return [(info.path[len(self.root) + 1 :], info.size) for info in file_infos]

    def open(self, path: str) -> pa.NativeFile:
        return self.filesystem.open_input_file(self.full(path))

    def read(self, path: str, start: int, end: int) -> Iterator[bytes]:
        """Read a byte range of a file in chunks. An empty range yields one empty chunk."""
        with self.open(path) as file:
            for offset in range(start, max(end, start + 1), _CHUNK_BYTES):
                yield file.read_at(min(_CHUNK_BYTES, end - offset), offset)

    def write(self, path: str, chunks: Iterable[bytes], temp_dir: str) -> None:
        """Write a temporary file in `temp_dir`, then atomically move it to `path`."""
        target_path = self.full(path)
        temp_path = self.full(f"{temp_dir}/{uuid4().hex}")
        with self.filesystem.open_output_stream(temp_path, compression=None) as file:
            file.writelines(chunks)
        self.filesystem.create_dir(dirname(target_path))
        self.filesystem.move(temp_path, target_path)


class Folder:
    """Distributed access to the files under `path`. A missing folder is treated as empty.

    Files are written from chunks: `path, position, data` rows concatenated in `position` order.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._filesystem = FileSystem(spark, path)
        self.path = self._filesystem.absolute(path)

    def exists(self) -> bool:
        return self._filesystem.exists(self.path)

    def map_batches(
        self, df: DataFrame, func: Callable[..., Iterable[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        """Call `func(storage, rows)` on each partition of `df`, passing rows as dictionaries."""
        uri = self._filesystem.uri(self.path)

        def map_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = chain.from_iterable(batch.to_pylist() for batch in batches)
            yield from func(Storage(*fs.FileSystem.from_uri(uri)), rows)

        return df.mapInArrow(map_partition, schema)

    def map_rows(
        self, df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
    ) -> DataFrame:
        """Like `map_batches`, but for a function that yields a few tuples per file."""
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def batch_results(
            storage: Storage, rows: Iterable[dict]
        ) -> Iterator[pa.RecordBatch]:
            results = (
                dict(zip(arrow_schema.names, row)) for row in func(storage, rows)
            )
            while batch := list(islice(results, 32)):
                yield pa.RecordBatch.from_pylist(batch, arrow_schema)

        return self.map_batches(df, batch_results, schema)

    def files(self) -> DataFrame:
        """List all files recursively as `path, size` rows."""

        def list_files(storage: Storage, entries: Iterable[dict]) -> Iterator[tuple]:
            for path, size in map(dict.values, entries):
                listing = (
                    storage.entries(path, recursive=True)
                    if size is None
                    else [(path, size)]
                )
                yield from (entry for entry in listing if entry[1] is not None)

        return self.map_rows(self._entries(""), list_files, "path string, size long")

    def outputs(self, suffix: str) -> DataFrame:
        """List `file_name, path, size` per file or part of top-level outputs ending in `suffix`."""

        def list_output_files(
            storage: Storage, entries: Iterable[dict]
        ) -> Iterator[tuple]:
            for name, size in map(dict.values, entries):
                if size is not None:
                    yield name, name, size
                elif f"{name}/{PARTS_MARKER}" in (
                    size_by_path := dict(storage.entries(name))
                ):
                    parts = (
                        path
                        for path in size_by_path
                        if path.startswith(f"{name}/part-")
                    )
                    yield from ((name, path, size_by_path[path]) for path in parts)

        schema = "file_name string, path string, size long"
        return self.map_rows(self._entries(suffix), list_output_files, schema)

    def read(self, split_bytes: int = SPLIT_BYTES) -> DataFrame:
        """Read all files as chunks, each with its byte offset (`position`) and the file `size`."""

        def read_chunks(storage: Storage, splits: Iterable[dict]) -> Iterator[tuple]:
            for path, size, start, end in map(dict.values, splits):
                for chunk_index, data in enumerate(storage.read(path, start, end)):
                    yield path, size, start + chunk_index * _CHUNK_BYTES, data

        splits = repartition_splits(checkpoint(with_splits(self.files(), split_bytes)))
        return self.map_rows(
            splits, read_chunks, "path string, size long, position long, data binary"
        )

    def create(self, chunks: DataFrame) -> None:
        """Atomically write all files to this folder, which must be missing or empty.

        Files are staged in a sibling folder and committed with a single rename.
        """
        if not self._filesystem.is_vacant(self.path):
            raise FileExistsError(self.path)

        def write_files(storage: Storage, rows: Iterable[dict]) -> Iterator[tuple]:
            for path, group in groupby(rows, itemgetter("path")):
                storage.write(f"files/{path}", map(itemgetter("data"), group), "drafts")
                yield (path,)

        with self._filesystem.staging_folder(dirname(self.path)) as staging:
            for name in ("files", "drafts"):
                self._filesystem.make_folder(f"{staging}/{name}")
            Folder(self.spark, staging).map_rows(
                _repartition_by_file(chunks), write_files, "path string"
            ).count()
            self._filesystem.move(f"{staging}/files", self.path)

    def update(self, chunks: DataFrame) -> DataFrame:
        """Rewrite each file as the lines in its first `keep` bytes followed by its new chunks.

        Each file update is atomic, and idempotent across task retries. A failed write does not
        block other files. Returns `path, error`; the error is null on success.
        """
        with self._filesystem.staging_folder(self.path) as staging:
            self._filesystem.make_folder(staging)
            temp_dir = staging.removeprefix(f"{self.path}/")

            def write_files(storage: Storage, rows: Iterable[dict]) -> Iterator[tuple]:
                for (path, keep_bytes), group in groupby(
                    rows, itemgetter("path", "keep")
                ):
                    content = chain(
                        _read_existing_lines(storage, path, keep_bytes),
                        map(itemgetter("data"), group),
                    )
                    yield path, _capture_error(storage.write, path, content, temp_dir)

            return checkpoint(
                self.map_rows(
                    _repartition_by_file(chunks),
                    write_files,
                    "path string, error string",
                )
            )

    def set_aside(self, paths: DataFrame, suffix: str) -> DataFrame:
        """Rename each `path` to `path + suffix`, overwriting the target. Returns `path, error`."""

        def rename(storage: Storage, path: str) -> None:
            # On a task retry, an earlier attempt may have already moved the file.
            with suppress(FileNotFoundError):
                storage.filesystem.move(storage.full(path), storage.full(path + suffix))

        def rename_all(storage: Storage, rows: Iterable[dict]) -> Iterator[tuple]:
            return (
                (row["path"], _capture_error(rename, storage, row["path"]))
                for row in rows
            )

        return checkpoint(self.map_rows(paths, rename_all, "path string, error string"))

    def _entries(self, suffix: str) -> DataFrame:
        def list_top_level(storage: Storage, _: Iterable[dict]) -> Iterator[tuple]:
            return (entry for entry in storage.entries() if entry[0].endswith(suffix))

        entries = self.map_rows(
            self.spark.range(1, numPartitions=1),
            list_top_level,
            "path string, size long",
        )
        return entries.repartition(self.spark.sparkContext.defaultParallelism, "path")


def with_splits(files: DataFrame, split_bytes: int) -> DataFrame:
    """Explode each file into one row per `start, end` byte range. An empty file gets one row."""
    offsets = F.sequence(
        F.lit(0), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(split_bytes)
    )
    splits = files.withColumn("start", F.explode(offsets))
    return splits.withColumn("end", F.least(F.col("start") + split_bytes, "size"))


def repartition_splits(splits: DataFrame) -> DataFrame:
    """Repartition by split count, as Spark would size partitions by the small metadata rows."""
    num_splits = splits.count()
    parallelism = splits.sparkSession.sparkContext.defaultParallelism
    return splits.repartition(
        max(num_splits // _SPLITS_PER_TASK, min(num_splits, parallelism), 1),
        "path",
        "start",
    )


def part_path(output_path: Column, byte_offset: Column, part_number: Column) -> Column:
    """Build a part file path that sorts after the output's existing `byte_offset` bytes."""
    return F.format_string("%s/part-%016d-%06d", output_path, byte_offset, part_number)


def _repartition_by_file(chunks: DataFrame) -> DataFrame:
    return chunks.repartition("path").sortWithinPartitions("path", "position")


def _read_existing_lines(storage: Storage, path: str, size: int) -> Iterator[bytes]:
    if size:
        for data in storage.read(path, 0, size):
            yield data
        if not data.endswith(b"\n"):
            yield b"\n"


def _capture_error(func: Callable, *args) -> str | None:
    try:
        func(*args)
    except OSError as error:
        return str(error)
    return None
