"""Prefilter for joins on blocking keys: find the buckets with more than one member."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from candlemill.llm.batches import Batches
from candlemill.llm.tables import stage


def drop_singleton_buckets(entries: DataFrame, salt_column: str) -> DataFrame:
    """Stage the `entries` that may share a 64-bit `bucket`; most buckets are singletons.

    Rows are range-partitioned by `bucket` and `salt_column`, so a skewed bucket is spread over
    multiple tasks. After sorting, a row is dropped if both adjacent rows are in other buckets.
    The first and last row of each batch are always kept, so callers must still check bucket sizes.
    """

    def drop_singletons(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = batch["bucket"].to_numpy()
            same_as_previous = np.ones(len(buckets) + 1, bool)
            same_as_previous[1:-1] = buckets[1:] == buckets[:-1]
            yield batch.filter(same_as_previous[:-1] | same_as_previous[1:])

    sorted_entries = entries.repartitionByRange(
        "bucket", salt_column
    ).sortWithinPartitions("bucket")
    return stage(sorted_entries.mapInArrow(drop_singletons, entries.schema))
