"""Vectorised word hashing over Arrow text columns.

A word is a maximal run of characters other than space and U+0009 to U+000D.
All of those are single UTF-8 bytes, so words are found on the raw bytes of an
Arrow batch, without decoding a text or making a Python object per word. Word
and n-gram hashes are 64 bits wide.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Texts are taken in groups of about this many bytes, which bounds the working
# arrays; only one longer text is ever larger.
GROUP_BYTES = 1 << 20
# Bytes hashed at a time; the tables of powers are as long.
HASH_BYTES = 1 << 18

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0x7FB5D329728EA185)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[65:91] = _BYTE[97:123]


class TextGroup(NamedTuple):
    """Consecutive rows of a text column: ``data`` holds their bytes, row i
    (counted from ``first``) lies between offsets[i] and offsets[i + 1]."""
    first: int
    offsets: np.ndarray
    data: np.ndarray


def text_groups(column: pa.Array, limit: int = GROUP_BYTES) -> Iterator[TextGroup]:
    """Cut a string column into groups of about ``limit`` bytes. NULL is read
    as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(offset_buffer, dtype=width)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield TextGroup(row, offsets[row:end + 1] - offsets[row], data[offsets[row]:offsets[end]])
        row = end


class Words(NamedTuple):
    """Words of a text group: byte range and hash of each; the words of row i
    lie between bounds[i] and bounds[i + 1]."""
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def find_words(group: TextGroup, lower: bool = False, hashed: bool = True) -> Words:
    """Words of each text; ``lower`` reads A-Z as a-z in the hashes."""
    inside = _IS_WORD[group.data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = np.flatnonzero(np.diff(group.offsets))
    row_starts, row_ends = group.offsets[filled], group.offsets[filled + 1] - 1
    first[row_starts] = inside[row_starts]
    last[row_ends] = inside[row_ends]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    bounds = np.searchsorted(starts, group.offsets)
    hashes = hash_ranges(group.data, starts, ends, lower) if hashed else np.zeros(0, np.uint64)
    return Words(starts, ends, hashes, bounds)


_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse, for offsets up to n."""
    size = 1 << max(16, int(n).bit_length())
    if size not in _powers:
        both = []
        for base in (_MULTIPLIER, _INVERSE):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            both.append(np.cumprod(table, dtype=np.uint64))
        _powers.clear()
        _powers[size] = (both[0], both[1])
    return _powers[size]


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """Hash of each byte range; ranges are in order and do not overlap."""
    table = _BYTE_LOWER if lower else _BYTE
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        if ends[i] - starts[i] > HASH_BYTES:  # one huge word: no table of powers that long
            word = table[data[starts[i]:ends[i]]].tobytes()
            out[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
            i += 1
            continue
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + HASH_BYTES, side="right")))
        low = starts[i]
        power, inverse = _power_tables(ends[j - 1] - low)
        sums = np.zeros(ends[j - 1] - low + 1, dtype=np.uint64)
        np.cumsum(table[data[low:ends[j - 1]]] * power[:len(sums) - 1], out=sums[1:])
        s, e = starts[i:j] - low, ends[i:j] - low
        out[i:j] = (sums[e] - sums[s]) * inverse[s] + (e - s).astype(np.uint64)
        i = j
    return mix(out)


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of n items, wherever it starts; the last n - 1 starts
    have none. Callers drop runs that cross a row's end."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.full(count, n, dtype=np.uint64)
    for i in range(n):
        out *= np.uint64(_MULTIPLIER)
        out += hashes[i:i + count]
    return mix(out)


def run_starts(bounds: np.ndarray, n: int) -> np.ndarray:
    """Starts of all runs of n items that stay within one row."""
    total = int(bounds[-1])
    ok = np.ones(total, dtype=bool)
    for back in range(1, n):
        at = bounds[1:] - back
        ok[at[at >= bounds[:-1]]] = False
    return np.flatnonzero(ok)


def signed(x: np.ndarray) -> np.ndarray:
    """64-bit hashes as Spark's signed long."""
    return x.view(np.int64)


def run_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each range of items; ranges may overlap."""
    power, inverse = _power_tables(len(hashes))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(hashes * power[:len(hashes)], dtype=np.uint64)])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
