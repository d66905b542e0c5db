"""Encode texts as token ids with a tokenizer from the `tokenizers` library."""

import json
import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from candlemill.llm.batches import to_object_array, text_slices
from candlemill.llm.tokens import TextBytes

# The tokenizer uses about 100 bytes of memory per token in a call, so keep calls small.
_MAX_BYTES_PER_CALL = 1 << 16
_WORDS_PER_STRING = 256
_WORD_CACHE_SIZE = 500_000


class Encoder:
    """Encodes texts like `Tokenizer.encode(text, add_special_tokens=False)`, without truncation.

    Byte-level BPE never merges across the start of whitespace. For these tokenizers, token ids
    are cached per word, which is several times faster than encoding every occurrence.
    """

    def __init__(self, tokenizer_json: str):
        # Spark gives a task one core, so the tokenizer's own threads would only compete for it.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _supports_per_word_encoding(json.loads(tokenizer_json))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._words = pa.array([], pa.large_string())
        self._word_ids = self._encode_each(self._words)

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        if not self._by_word:
            return self._encode_each(texts)
        text_bytes = TextBytes(texts)
        tokens = text_bytes.cut(_find_safe_split_points(text_bytes.data))
        cache_indices = self._remember(tokens.words)
        offsets, ids = _take_lists(self._word_ids, cache_indices[tokens.ids])
        return pa.LargeListArray.from_arrays(offsets[tokens.bounds], ids)

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Cache the distinct `words` and return their cache indices.

        Only the earliest `_WORD_CACHE_SIZE` entries are retained from previous calls.
        """
        cached = self._words[:_WORD_CACHE_SIZE]
        indices = pc.index_in(words, cached).fill_null(-1).to_numpy().copy()
        misses = words.filter(indices < 0)
        indices[indices < 0] = len(cached) + np.arange(len(misses))
        self._words = pa.concat_arrays([cached, misses])
        self._word_ids = pa.concat_arrays(
            [self._word_ids[: len(cached)], self._encode_words(misses)]
        )
        return indices

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        """Encode words in concatenated chunks, then split the ids per word by byte offset."""
        text_bytes = TextBytes(words)
        is_boundary = np.arange(len(text_bytes.offsets)) % _WORDS_PER_STRING == 0
        is_boundary[1:-1] |= ~_find_safe_split_points(text_bytes.data)[
            text_bytes.offsets[1:-1] - 1
        ]
        is_boundary[-1] = True
        chunk_offsets = text_bytes.offsets[is_boundary]
        buffers = pa.py_buffer(chunk_offsets), pa.py_buffer(text_bytes.data)
        ids = self._encode_each(
            pa.LargeStringArray.from_buffers(len(chunk_offsets) - 1, *buffers)
        ).values
        token_ends = np.cumsum(self._token_bytes[ids.to_numpy()])
        return pa.LargeListArray.from_arrays(
            np.searchsorted(token_ends, text_bytes.offsets, "right"), ids
        )

    def _encode_each(self, texts: pa.Array) -> pa.LargeListArray:
        lengths, ids = [0], [np.empty(0, np.uint32)]
        for row_slice in text_slices(texts, _MAX_BYTES_PER_CALL):
            strings = to_object_array(texts[row_slice]).tolist()
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            lengths += map(len, encodings)
            ids.append(
                np.fromiter(
                    chain.from_iterable(enc.ids for enc in encodings), np.uint32
                )
            )
        return pa.LargeListArray.from_arrays(np.cumsum(lengths), np.concatenate(ids))


def _take_lists(
    lists: pa.LargeListArray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and ids of `lists.take(indices)`.

    Uses a binary view of the lists because Arrow copies bytes much faster than lists.
    """
    buffers = map(pa.py_buffer, (4 * lists.offsets.to_numpy(), lists.values.to_numpy()))
    binary_array = pa.Array.from_buffers(
        pa.large_binary(), len(lists), [None, *buffers]
    )
    _, offsets, data = binary_array.take(indices).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(indices) + 1) // 4
    return offsets, np.frombuffer(data, np.uint32, offsets[-1])


def _supports_per_word_encoding(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and config["model"].get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and all(
            re.fullmatch(r"[\w<>|/\[\]]+", token["content"], re.ASCII)
            and not (token["lstrip"] or token["rstrip"])
            for token in config["added_tokens"]
        )
    )


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of byte boundaries that no token can span.

    A split is safe where whitespace starts, or where a period or comma follows a lowercase letter.
    """
    prev_bytes, next_bytes = data[:-1], data[1:]
    prev_is_non_space = prev_bytes > 0x20
    # Non-ASCII whitespace is two bytes starting with C2, or three bytes starting with E1 to E3.
    prev_is_non_space[1:] &= prev_bytes[:-1] != 0xC2
    prev_is_non_space[2:] &= (prev_bytes[:-2] < 0xE1) | (prev_bytes[:-2] > 0xE3)
    prev_is_letter = (prev_bytes >= ord("a")) & (prev_bytes <= ord("z"))
    next_is_space = (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
    next_is_punctuation = (next_bytes == ord(".")) | (next_bytes == ord(","))
    return (prev_is_non_space & next_is_space) | (prev_is_letter & next_is_punctuation)
