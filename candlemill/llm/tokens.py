"""Vectorised tokenisation of text batches that avoids creating a Python object per token."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from candlemill.llm.batches import to_object_array

SPACE, WORD, MARK = 0, 1, 2
# An odd multiplier with well-mixed bits, for combining the hashes of consecutive tokens.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded tokens; those of text `i` are `words[ids[bounds[i]:bounds[i + 1]]]`."""

    words: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def caseless_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each lowercased token."""
        words = to_object_array(pc.utf8_lower(self.words).cast(pa.large_binary()))
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))[
            self.ids
        ]


class TextBytes:
    """The concatenated UTF-8 bytes of a batch of texts, with the `offsets` at which they start."""

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_string())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
        self.data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]

    def is_ascii_space(self) -> np.ndarray:
        return (self.data == 0x20) | ((self.data >= 0x09) & (self.data <= 0x0D))

    def kinds(self) -> np.ndarray:
        """Return the character class of each byte: `SPACE`, `WORD` or, otherwise, `MARK`."""
        ascii_kinds = _classify_code_points(np.arange(256, dtype=np.uint32)).tobytes()
        kinds = np.frombuffer(bytearray(self.data).translate(ascii_kinds), np.uint8)
        non_ascii = np.flatnonzero(self.data >= 0x80)
        points = code_points(self.data[non_ascii].tobytes().decode())
        kinds[non_ascii] = np.repeat(
            _classify_code_points(points), 2 + (points >= 0x800) + (points >= 0x10000)
        )
        return kinds

    def cut(
        self, split_after: np.ndarray, keep_mask: np.ndarray | None = None
    ) -> Tokens:
        """Split into tokens at text boundaries and after each byte `i` where `split_after[i]`.

        If `keep_mask` is given, only the segments whose first byte it selects become tokens.
        """
        is_boundary = np.zeros(len(self.data) + 1, bool)
        is_boundary[1:-1] = split_after
        is_boundary[self.offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        starts = segment_offsets[:-1]
        buffers = pa.py_buffer(segment_offsets), pa.py_buffer(self.data)
        segments = pa.LargeStringArray.from_buffers(len(starts), *buffers)
        if keep_mask is not None:
            is_token = keep_mask[starts]
            segments = segments.filter(is_token)
            starts = starts[is_token]
        encoded = segments.dictionary_encode()
        bounds = np.searchsorted(starts, self.offsets)
        return Tokens(encoded.dictionary, encoded.indices.to_numpy(), bounds)


def split_on_spaces(texts: pa.Array) -> Tokens:
    """Split texts on ASCII whitespace."""
    text = TextBytes(texts)
    non_space = ~text.is_ascii_space()
    return text.cut(non_space[1:] != non_space[:-1], non_space)


def split_words(texts: pa.Array, keep_marks: bool = False) -> Tokens:
    """Split texts into alphanumeric runs and, with `keep_marks`, punctuation and symbol runs."""
    text = TextBytes(texts)
    kinds = text.kinds()
    return text.cut(
        kinds[1:] != kinds[:-1], kinds != SPACE if keep_marks else kinds == WORD
    )


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def make_substring_hasher() -> Callable[[str, np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that computes signed 64-bit hashes of many `text[start:end]` substrings.

    It uses a polynomial rolling hash of the code points, so each substring takes constant time.
    """

    @lru_cache(2)
    def get_powers(bits: int) -> np.ndarray:
        bases = np.array(
            [[HASH_MULTIPLIER], [pow(int(HASH_MULTIPLIER), -1, 2**64)]], np.uint64
        )
        return np.cumprod(bases.repeat(1 << bits, axis=1), axis=1)

    def hash_substrings(text: str, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        powers, inverse_powers = get_powers(max(len(text).bit_length(), 20))
        prefix_sums = np.zeros(len(text) + 1, np.uint64)
        np.multiply(code_points(text), powers[: len(text)], out=prefix_sums[1:])
        np.cumsum(prefix_sums, out=prefix_sums)
        return (
            (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
        ).view(np.int64)

    return hash_substrings


def _classify_code_points(points: np.ndarray) -> np.ndarray:
    characters = points.view("<U1")
    conditions = [np.strings.isspace(characters), np.strings.isalnum(characters)]
    return np.select(conditions, [SPACE, WORD], MARK).astype(np.uint8)
