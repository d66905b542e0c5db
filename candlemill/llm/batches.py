"""Utilities for processing Arrow batches within a Spark task in bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.llm.tables import shuffle_cleanup

SLICE_BYTES = 2 << 20

Batches = Iterable[pa.RecordBatch]


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return row slices of similar byte size, each at most `slice_bytes` excluding its last row."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    total_bytes = int(sizes.sum())
    if not total_bytes:
        return []
    slice_ids = (
        (np.cumsum(sizes) - sizes) * -(-total_bytes // slice_bytes) // total_bytes
    )
    return [
        slice(*bounds)
        for bounds in pairwise([*run_starts(slice_ids).tolist(), len(texts)])
    ]


def split_by_text_size(
    batches: Batches, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of `text`, since Spark sizes them mainly by row count."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], slice_bytes):
            yield batch[row_slice]
    # Python workers are reused, and NumPy cannot use memory retained by Arrow's pool.
    pa.default_memory_pool().release_unused()


def iter_groups(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Yield one batch per key. The input must be sorted by the integer column `key`."""
    runs = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(
            [*run_starts(batch[key].to_numpy()).tolist(), len(batch)]
        )
    )
    return (
        pa.concat_batches(group)
        for _, group in groupby(runs, lambda run: run[key][0].as_py())
    )


def rebatch_by_key(
    batches: Batches, key: str, min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Combine batches sorted by `key` into larger ones, never splitting a key across batches."""
    buffered, n_rows = [], 0
    for batch in batches:
        if n_rows >= min_rows:
            n_same_key = pc.equal(batch[key], buffered[-1][key][-1]).true_count
            if n_same_key < batch.num_rows:
                yield pa.concat_batches([*buffered, batch[:n_same_key]])
                buffered = []
                n_rows = 0
                batch = batch[n_same_key:]
        buffered.append(batch)
        n_rows += batch.num_rows
    if n_rows:
        yield pa.concat_batches(buffered)


def to_object_array(values: pa.Array) -> np.ndarray:
    """Convert strings or bytes to a NumPy object array; several times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    sorted_values = np.sort(values)
    starts = run_starts(sorted_values)
    return sorted_values[starts], np.diff(starts, append=len(sorted_values))


def sum_vectors(
    df: DataFrame, vector_fn: Callable[[Batches], Iterable[np.ndarray]], size: int
) -> np.ndarray:
    """Sum the vectors of length `size` that `vector_fn` yields for each partition of `df`.

    Tasks compute partial sums and Spark aggregates them, so at most `size` values are collected.
    """

    def sum_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for vector in vector_fn(batches):
            total += vector
        cells = np.flatnonzero(total)
        yield pa.record_batch({"cell": cells, "value": total[cells]})

    partial_sums = df.mapInArrow(sum_partition, "cell long, value double")
    with shuffle_cleanup(df.sparkSession):
        cells = (
            partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
        )
    total = np.zeros(size)
    total[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    return total
