"""Pack documents into full training sequences with balanced compute cost.

With attention masked to each document, the cost of a sequence is the sum of a linear and a
quadratic term over its pieces. Pieces are placed greedily, longest first, each in the lowest-cost
sequence with enough free space.
"""

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.llm.batches import Batches, iter_groups
from candlemill.llm.encoding import Encoder
from candlemill.llm.tables import sanitize_text

POOL_BYTES = 4 << 20
# Each task packs several pools to amortize loading the tokenizer and warming its word cache.
POOLS_PER_TASK = 12
PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "cost double, token_ids binary"
)


@dataclass(frozen=True)
class CostModel:
    """Estimates the compute cost of a piece, in units of the dense layers' cost per token.

    A transformer layer of width d takes about 24 * d^2 operations per token and 4 * d per token
    pair, so `quadratic` is 1 / (6 * d). The default assumes d = 1024.
    """

    linear: float = 1.0
    quadratic: float = 1 / 6144

    def __call__(self, length):
        return self.linear * length + self.quadratic * length**2


class Placement(NamedTuple):
    document: int
    start: int
    length: int
    sequence: int
    offset: int


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    cost: CostModel = CostModel(),
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize `docs`, append `end_id` to each, and pack them into sequences of `capacity` tokens.

    Returns one row per piece, following `PIECE_SCHEMA`: `start` is its position in the document,
    `offset` its position in the sequence, and `token_ids` its ids as little-endian 32-bit integers.

    Documents are hash-partitioned into pools of about `pool_bytes`, which mixes the sources. Each
    pool is packed by one task with less than one sequence of padding. The result does not depend
    on how `docs` is partitioned. Sequence ids are unique but not consecutive.

    An empty or null text is encoded as just `end_id`. Rows with a null or duplicate id are packed
    like any other. Documents of equal length are placed in ascending id order.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def pack_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        encoder = None
        for pool in iter_groups(batches, "pool"):
            encoder = encoder or Encoder(tokenizer_json)
            yield _pack_pool(pool, encoder.encode(pool["text"]), end_id, capacity, cost)
            pa.default_memory_pool().release_unused()

    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text())
    total_bytes = texts.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    n_pools = total_bytes // pool_bytes + 1
    n_tasks = max(
        n_pools // POOLS_PER_TASK, docs.sparkSession.sparkContext.defaultParallelism
    )
    pool_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_pools))
    pools = texts.withColumn("pool", pool_id.cast("int")).repartitionById(
        n_tasks, "pool"
    )
    return pools.sortWithinPartitions("pool", "doc_id", "text").mapInArrow(
        pack_partition, PIECE_SCHEMA
    )


def balance_sequences(
    sizes: Sequence[int], capacity: int, cost: CostModel = CostModel()
) -> list[Placement]:
    """Pack documents of the given sizes into the fewest sequences that can hold their tokens.

    Documents are split at multiples of `capacity`. A piece is split further only if it fits in no
    sequence: it then fills the sequence with the most free space, and the remainder is requeued.
    """
    pieces = [
        (-min(capacity, size - start), document, start)
        for document, size in enumerate(sizes)
        for start in range(0, size, capacity)
    ]
    heapq.heapify(pieces)
    # Piece lengths never increase, so a sequence that fits one piece also fits any later piece.
    space_heap = [
        (-capacity, 0.0, sequence) for sequence in range(-(-sum(sizes) // capacity))
    ]
    cost_heap = []
    placements = []
    while pieces:
        neg_size, document, start = heapq.heappop(pieces)
        length = -neg_size
        while space_heap and -space_heap[0][0] >= length:
            neg_size, sequence_cost, sequence = heapq.heappop(space_heap)
            heapq.heappush(cost_heap, (sequence_cost, sequence, -neg_size))
        if cost_heap:
            sequence_cost, sequence, free_space = heapq.heappop(cost_heap)
        else:
            neg_size, sequence_cost, sequence = heapq.heappop(space_heap)
            free_space = -neg_size
            heapq.heappush(pieces, (free_space - length, document, start + free_space))
            length = free_space
        placements.append(
            Placement(document, start, length, sequence, capacity - free_space)
        )
        if length < free_space:
            heapq.heappush(
                space_heap,
                (length - free_space, sequence_cost + cost(length), sequence),
            )
    return placements


def _pack_pool(
    pool: pa.RecordBatch,
    encoded: pa.LargeListArray,
    end_id: int,
    capacity: int,
    cost: CostModel,
) -> pa.RecordBatch:
    doc_offsets = encoded.offsets.to_numpy()
    token_ids = np.insert(encoded.values.to_numpy(), doc_offsets[1:], end_id).astype(
        "<u4", copy=False
    )
    sizes = np.diff(doc_offsets) + 1
    placements = Placement(
        *np.array(balance_sequences(sizes.tolist(), capacity, cost)).T
    )
    piece_starts = (np.cumsum(sizes) - sizes)[placements.document] + placements.start
    return pa.record_batch(
        {
            "doc_id": pool["doc_id"].take(placements.document),
            "start": placements.start,
            "length": placements.length,
            "doc_tokens": sizes[placements.document],
            "sequence_id": (pool["pool"][0].as_py() << 32) + placements.sequence,
            "offset": placements.offset,
            "cost": cost(placements.length.astype(float)),
            "token_ids": [
                token_ids[start : start + n].tobytes()
                for start, n in zip(piece_starts, placements.length)
            ],
        }
    )
