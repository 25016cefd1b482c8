"""Hashes of words and word sequences, computed for many texts at once with numpy.

A word is a run of bytes other than space and the control characters tab to
carriage return. Hashes have 64 bits and depend on the words alone, so equal
sequences get equal hashes in every task. Two given sequences that differ
share a hash with a chance of about 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2_000_000

_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_VALUES = np.random.default_rng(1).integers(1, 2 ** 63, 256, dtype=np.uint64) | np.uint64(1)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[0x41:0x5B] = _BYTE_VALUES[0x61:0x7B]
_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93


@lru_cache(maxsize=4)
def _powers(base: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and its inverse modulo 2**64, for i below 2**bits."""
    def table(b: int) -> np.ndarray:
        out = np.full(1 << bits, b, dtype=np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)
    return table(base), table(pow(base, -1, 1 << 64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hash of values[start:end] for each pair, whatever the position of the range."""
    bits = max(12, int(len(values)).bit_length())
    powers, inverses = _powers(base, bits)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers[:len(values)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverses[starts])


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of texts lying one after another in `data`, and each text's offsets into them."""
    blank = _BLANK[data]
    inside = np.ones(len(data) + 2, dtype=bool)
    inside[0] = inside[-1] = False
    inside[1:-1] = ~blank
    begins = inside[1:-1] & ~inside[:-2]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    begins[cuts] |= inside[1:-1][cuts]
    starts = np.flatnonzero(begins)
    stops = inside[1:-1] & ~inside[2:]
    before = cuts - 1
    stops[before] |= inside[1:-1][before]
    ends = np.flatnonzero(stops) + 1
    values = (_LOWER_VALUES if lower else _BYTE_VALUES)[data]
    return _range_hashes(values, starts, ends, _BYTE_BASE), np.searchsorted(starts, offsets)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of `width` words; runs may cross the border between texts."""
    starts = np.arange(max(0, len(words) - width + 1))
    return _range_hashes(words, starts, starts + width, _WORD_BASE)


def text_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a string column into runs of whole texts: first row, end row, bytes, offsets. Null counts as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + chunk_bytes, side="right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def as_long(x: np.ndarray) -> np.ndarray:
    """The same 64 bits as signed numbers, Spark's long."""
    return np.ascontiguousarray(x).view(np.int64)


def list_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An array<long> column from all values and each row's offsets into them."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int64()))
