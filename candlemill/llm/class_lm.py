"""Document scoring with a class-based bigram language model.

Follows Brown et al., "Class-Based n-gram Models of Natural Language" (1992): the probability of a
word is P(class | previous class) * P(word | class).

The most frequent (core) words are clustered to convergence with the exchange algorithm, with all
others pooled in one class. The remaining words then get one exchange step on the executors, based
on their context class counts. The vocabulary is never truncated, collected or broadcast: texts are
stored in dictionary-encoded blocks, and only the dictionaries are joined to the lexicon. This
limits skew, as a word has at most one row per block regardless of its frequency.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.batches import (
    Batches,
    split_by_text_size,
    iter_groups,
    run_starts,
    sum_vectors,
    value_counts,
)
from candlemill.llm.exchange import class_bigrams, context_gains, exchange_classes
from candlemill.llm.tables import shuffle_cleanup, sanitize_text, stage
from candlemill.llm.tokens import split_on_spaces

BLOCK_BYTES = 8 << 20
# Additive smoothing for class transition counts and for word counts in the unigram baseline.
PSEUDO_COUNT = 0.1
# Reserved class ids: END for the end-of-text token, POOLED for rare and unknown words.
END, POOLED = 0, 1
_FIXED_CLASSES = 2

_BLOCK_SCHEMA = (
    "learn boolean, doc_ids array<long>, bounds array<long>, token_ids binary, "
    "words array<string>, counts array<long>"
)
_SCORE_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)
# A word's left or right context class, indexed like the rows of `context_gains`, and its count.
_NEIGHBOUR_DTYPE = np.dtype([("cell", "<u2"), ("count", "<u4")])
# A word's index in the block dictionary, with its count and class from the lexicon.
_ENTRY_DTYPE = np.dtype([("place", "<u4"), ("count", "<u8"), ("class", "<u2")])


@dataclass
class _Block:
    """A view of one row in a batch of encoded blocks."""

    batch: pa.RecordBatch
    row: int

    def values(self, column: str) -> pa.Array:
        return self.batch[column][self.row].values

    def unpacked(self, column: str, dtype: np.dtype) -> np.ndarray:
        packed = self.batch[column][self.row].as_buffer()
        return np.frombuffer(
            pa.input_stream(packed, "zstd").read() if packed else b"", dtype
        )

    @cached_property
    def bounds(self) -> np.ndarray:
        return self.values("bounds").to_numpy()

    @cached_property
    def token_ids(self) -> np.ndarray:
        return self.unpacked("token_ids", np.int32)

    def stream(self, word_values: np.ndarray, at_ends: float = END) -> np.ndarray:
        """Map tokens to `word_values`, inserting `at_ends` before, between and after the texts."""
        return np.insert(word_values[self.token_ids], self.bounds, at_ends)


def score_documents(
    docs: DataFrame,
    held_out: Column,
    n_classes: int = 64,
    core_words: int = 1000,
    min_count: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the rows of `docs` that are not `held_out`, and score all rows.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. The top
    `core_words` words are clustered to convergence; others seen at least `min_count` times get one
    exchange step. An unknown word's count is the number of words seen exactly once, plus one.

    Returns the `_SCORE_SCHEMA` columns and `perplexity`. `score` is the model's log10 probability
    of the text, `base_score` is that of a smoothed unigram baseline, and `n_known` is the number
    of in-vocabulary tokens.

    A null or empty text contains only the end token. Rows where `held_out` is null are held out.
    Rows with null or duplicate ids are counted and scored normally. If the training set is empty,
    every word is unknown and the scores are still finite.
    """
    if n_classes <= _FIXED_CLASSES:
        raise ValueError(f"n_classes must exceed the {_FIXED_CLASSES} fixed classes")
    is_train = F.coalesce(~held_out, F.lit(False)).alias("learn")
    blocks = _encode_blocks(
        docs.select(F.col("doc_id").cast("long"), sanitize_text(), is_train),
        block_bytes,
    )
    lexicon = _build_lexicon(blocks.filter("learn"), n_classes, core_words, min_count)
    scores = _score_blocks(_join_lexicon(blocks, lexicon), lexicon, n_classes)
    return scores.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def word_classes(
    docs: DataFrame, n_classes: int = 64, core_words: int = 1000, min_count: int = 5
) -> DataFrame:
    """Return `word, count, class` for every word in `docs`, clustered as in `score_documents`."""
    texts = docs.select(
        F.lit(0).cast("long").alias("doc_id"),
        sanitize_text(),
        F.lit(True).alias("learn"),
    )
    return _build_lexicon(
        _encode_blocks(texts, BLOCK_BYTES), n_classes, core_words, min_count
    )


def _iter_blocks(batches: Batches) -> Iterator[_Block]:
    return (_Block(batch, row) for batch in batches for row in range(len(batch)))


def _compress(data: bytes) -> bytes:
    return pa.compress(data, "zstd", asbytes=True)


def _encode_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Dictionary-encode texts into blocks, keeping training and held-out texts separate."""

    def to_list_array(values) -> pa.Array:
        return pa.ListArray.from_arrays([0, len(values)], values)

    def encode(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_by_text_size(batches, block_bytes):
            for is_train in batch["learn"].unique():
                subset = batch.filter(pc.equal(batch["learn"], is_train))
                tokens = split_on_spaces(pc.ascii_lower(subset["text"]))
                yield pa.record_batch(
                    {
                        "learn": [is_train.as_py()],
                        "doc_ids": to_list_array(subset["doc_id"]),
                        "bounds": to_list_array(tokens.bounds),
                        "token_ids": [_compress(tokens.ids.tobytes())],
                        "words": to_list_array(tokens.words.cast(pa.string())),
                        "counts": to_list_array(np.bincount(tokens.ids)),
                    }
                )

    blocks = texts.mapInArrow(encode, _BLOCK_SCHEMA)
    return stage(blocks.withColumn("block", F.monotonically_increasing_id()))


def _build_lexicon(
    blocks: DataFrame, n_classes: int, core_words: int, min_count: int
) -> DataFrame:
    counts = (
        blocks.select(F.inline(F.arrays_zip("words", "counts")))
        .groupBy("words")
        .sum("counts")
    )
    top_words = (
        counts.toDF("word", "count").orderBy(F.desc("count"), "word").limit(core_words)
    )
    with shuffle_cleanup(blocks.sparkSession):
        core_vocab = pa.array([row.word for row in top_words.collect()], pa.string())
    size = _FIXED_CLASSES + len(core_vocab)

    def get_core_ids(words: pa.Array) -> np.ndarray:
        return (
            pc.add(pc.index_in(words, core_vocab), _FIXED_CLASSES)
            .fill_null(POOLED)
            .to_numpy()
        )

    def count_core_bigrams(batches: Batches) -> Iterator[np.ndarray]:
        for block in _iter_blocks(batches):
            yield _count_bigrams(
                block.stream(get_core_ids(block.values("words"))), size
            )

    blocks = blocks.select("bounds", "token_ids", "words")
    bigrams = sum_vectors(blocks, count_core_bigrams, size * size).reshape(size, size)
    classes = exchange_classes(bigrams, n_classes, _FIXED_CLASSES)
    gains = context_gains(class_bigrams(bigrams, classes, n_classes))
    candidate_classes = np.unique(classes[POOLED:])

    def count_block_contexts(batches: Batches) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches):
            yield _count_contexts(
                block, classes[get_core_ids(block.values("words"))], n_classes
            )

    def assign_classes(batches: Batches) -> Iterator[pa.RecordBatch]:
        for words, context_counts in _merge_contexts(batches, 2 * n_classes):
            count = context_counts[:, :n_classes].sum(axis=1).astype(np.int64)
            current = classes[get_core_ids(words)]
            best = candidate_classes[
                (context_counts @ gains[:, candidate_classes]).argmax(axis=1)
            ]
            assigned = np.where(
                (current == POOLED) & (count >= min_count), best, current
            )
            yield pa.record_batch(
                {"word": words, "count": count, "class": assigned.astype(np.int32)}
            )

    contexts = blocks.mapInArrow(count_block_contexts, "word string, neighbours binary")
    sorted_contexts = contexts.repartition("word").sortWithinPartitions("word")
    return stage(
        sorted_contexts.mapInArrow(assign_classes, "word string, count long, class int")
    )


def _count_bigrams(ids: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(
        ids[:-1].astype(np.int64) * size + ids[1:], minlength=size * size
    )


def _count_contexts(
    block: _Block, classes: np.ndarray, n_classes: int
) -> pa.RecordBatch:
    """Count each word's left and right context classes, packed as `_NEIGHBOUR_DTYPE` records."""
    width = 2 * n_classes
    key_dtype = np.promote_types(np.min_scalar_type(-len(classes) * width), np.int32)
    word_ids = block.stream(np.arange(len(classes), dtype=key_dtype), at_ends=-1)
    class_ids = block.stream(classes.astype(key_dtype))
    left_keys = word_ids[1:] * width + class_ids[:-1]
    right_keys = word_ids[:-1] * width + class_ids[1:]
    keys, counts = value_counts(np.concatenate([left_keys, right_keys + n_classes]))
    key_word_ids, cells = np.divmod(keys[keys >= 0], width)
    neighbours = np.rec.fromarrays([cells, counts[keys >= 0]], _NEIGHBOUR_DTYPE)
    offsets = (
        np.append(run_starts(key_word_ids), len(key_word_ids)).astype(np.int32)
        * _NEIGHBOUR_DTYPE.itemsize
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(neighbours.tobytes())]
    packed = pa.Array.from_buffers(pa.binary(), len(classes), buffers)
    return pa.record_batch({"word": block.values("words"), "neighbours": packed})


def _merge_contexts(
    batches: Batches, width: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Sum rows sorted by word into per-word histograms, carrying over each batch's last word."""
    pending_word = pa.array([], pa.string())
    pending_counts = np.zeros((0, width))
    for batch in batches:
        words = pa.concat_arrays([pending_word, batch["word"]]).dictionary_encode()
        sizes = (
            pc.binary_length(batch["neighbours"]).to_numpy()
            // _NEIGHBOUR_DTYPE.itemsize
        )
        rows = np.repeat(
            words.indices.to_numpy()[len(pending_word) :].astype(np.int64), sizes
        )
        packed = pc.binary_join(
            pa.ListArray.from_arrays([0, len(batch)], batch["neighbours"]), b""
        )
        neighbours = np.frombuffer(packed[0].as_buffer(), _NEIGHBOUR_DTYPE)
        cells = rows * width + neighbours["cell"]
        n_cells = len(words.dictionary) * width
        counts = np.bincount(cells, neighbours["count"], n_cells).reshape(-1, width)
        counts[: len(pending_word)] += pending_counts
        yield words.dictionary[:-1], counts[:-1]
        pending_word = words.dictionary[-1:]
        pending_counts = counts[-1:]
    yield pending_word, pending_counts


def _join_lexicon(blocks: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add a `known` column with one packed `_ENTRY_DTYPE` record per in-vocabulary word."""

    def pack_entries(batches: Batches) -> Iterator[pa.RecordBatch]:
        for entries in iter_groups(batches, "block"):
            columns = [
                column.to_numpy() for column in entries.sort_by("place").columns[1:]
            ]
            packed = np.rec.fromarrays(columns, _ENTRY_DTYPE).tobytes()
            yield pa.record_batch(
                {"block": entries["block"][:1], "known": [_compress(packed)]}
            )

    words = blocks.select("block", F.posexplode("words").alias("place", "word"))
    entries = (
        words.join(lexicon, "word")
        .select("block", *_ENTRY_DTYPE.names)
        .repartition("block")
    )
    packed = stage(
        entries.sortWithinPartitions("block").mapInArrow(
            pack_entries, "block long, known binary"
        )
    )
    return stage(blocks.drop("words", "counts").join(packed, "block", "left"))


def _unpack_counts_and_classes(block: _Block) -> tuple[np.ndarray, np.ndarray]:
    """Return the training count and class of each word in a block from `_join_lexicon`."""
    entries = block.unpacked("known", _ENTRY_DTYPE)
    n_words = block.token_ids.max(initial=-1) + 1
    counts = np.zeros(n_words)
    classes = np.full(n_words, POOLED, np.int32)
    counts[entries["place"]], classes[entries["place"]] = (
        entries["count"],
        entries["class"],
    )
    return counts, classes


def _score_blocks(blocks: DataFrame, lexicon: DataFrame, n_classes: int) -> DataFrame:
    def count_transitions(batches: Batches) -> Iterator[np.ndarray]:
        for block in _iter_blocks(batches):
            yield _count_bigrams(
                block.stream(_unpack_counts_and_classes(block)[1]), n_classes
            )

    transition_counts = sum_vectors(
        blocks.filter("learn"), count_transitions, n_classes**2
    )
    transition_counts = transition_counts.reshape(n_classes, n_classes)
    n_words, n_singletons = lexicon.agg(
        F.count("*"), F.count_if(F.col("count") == 1)
    ).first()
    train_tokens = int(transition_counts.sum())
    n_ends = transition_counts[:, END].sum()
    unknown_count = n_singletons + 1
    class_sizes = transition_counts.sum(axis=0)
    class_sizes[POOLED] += unknown_count
    is_active_class = (class_sizes > 0) | (np.arange(n_classes) == END)
    row_totals = (
        transition_counts.sum(axis=1, keepdims=True)
        + PSEUDO_COUNT * is_active_class.sum()
    )
    log_transitions = np.log10((transition_counts + PSEUDO_COUNT) / row_totals)
    unigram_total = train_tokens + PSEUDO_COUNT * (n_words + bool(n_ends) + 1)

    def score(batches: Batches) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches):
            counts, classes = _unpack_counts_and_classes(block)
            log_emissions = np.log10(
                np.where(counts > 0, counts, unknown_count) / class_sizes[classes]
            )
            log_unigrams = np.log10(
                (np.append(counts, n_ends) + PSEUDO_COUNT) / unigram_total
            )
            class_ids = block.stream(classes)
            n_tokens = np.diff(block.bounds) + 1
            starts = np.cumsum(n_tokens) - n_tokens
            is_known = block.stream((counts > 0).astype(np.int64), n_ends > 0)[1:]
            log_probs = (
                log_transitions[class_ids[:-1], class_ids[1:]]
                + block.stream(log_emissions, 0)[1:]
            )
            yield pa.record_batch(
                {
                    "doc_id": block.values("doc_ids"),
                    "held_out": np.full(
                        len(starts), not block.batch["learn"][block.row].as_py()
                    ),
                    "n_tokens": n_tokens,
                    "n_known": np.add.reduceat(is_known, starts),
                    "train_tokens": np.full(len(starts), train_tokens),
                    "base_score": np.add.reduceat(
                        block.stream(log_unigrams, log_unigrams[-1])[1:], starts
                    ),
                    "score": np.add.reduceat(log_probs, starts),
                }
            )

    return blocks.mapInArrow(score, _SCORE_SCHEMA)
