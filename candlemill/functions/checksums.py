"""Combine per-chunk CRC-32 checksums so that no task has to read a whole file."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# ZIP's CRC-32 polynomial and x^8, both in reflected form (the highest bit is the constant term).
_POLYNOMIAL = 0xEDB88320
_ONE_BYTE_SHIFT = 1 << 23


def combined_crc32(crc: Column, bytes_after: Column) -> Column:
    """Aggregate the CRC-32s of consecutive chunks, given the number of bytes after each chunk.

    A CRC is linear, so each chunk contributes its CRC multiplied by x^n, where n is the number of
    bits that follow it.
    """

    @F.arrow_udf("long")
    def shift_crcs(crcs: pa.Array, byte_counts: pa.Array) -> pa.Array:
        return pa.array(
            map(_shift_crc, crcs.to_pylist(), byte_counts.to_pylist()), pa.int64()
        )

    return F.bit_xor(shift_crcs(crc, bytes_after))


def _shift_crc(crc: int, n_bytes: int) -> int:
    power = _ONE_BYTE_SHIFT
    for bit in range(n_bytes.bit_length()):
        if n_bytes >> bit & 1:
            crc = _gf2_multiply(crc, power)
        power = _gf2_multiply(power, power)
    return crc


def _gf2_multiply(a: int, b: int) -> int:
    product = 0
    for bit in reversed(range(32)):
        product ^= b * (a >> bit & 1)
        b = b >> 1 ^ _POLYNOMIAL * (b & 1)
    return product
