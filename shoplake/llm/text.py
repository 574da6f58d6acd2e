"""Words and window hashes of whole text columns, computed with numpy on Arrow batches.

A word is a maximal run of bytes other than space and U+0009 to U+000D.  Those are
single bytes in UTF-8, so texts are split and hashed as bytes, without decoding.
Texts are never cut: a batch is processed in slices of whole texts, and one very
long text forms a slice of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Spans of this many values or more are digested.  Shorter ones are summed, modulo 2**64; for longer ones there are
#: known pairs (two values in Thue-Morse order and its reverse) whose sums agree under any multiplier.
DIGESTED = 512

# Odd multipliers and start values of the two independent hash families.
_STEP = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93))
_SEED = (20240229, 77003351)


class Words(NamedTuple):
    """Words of a slice: byte offsets into ``data``, and ``first[i]:first[i + 1]`` the words of text i."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in consecutive parts whose texts hold about ``limit`` bytes at most, one text at least."""
    _, offsets = raw(batch.column(column))
    low = 0
    while low < batch.num_rows:
        high = int(np.searchsorted(offsets, offsets[low] + limit, side="right")) - 1
        high = min(max(high, low + 1), batch.num_rows)
        yield batch.slice(low, high - low)
        low = high


def raw(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column, and each value's offsets in them (null: empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def words(column: pa.Array, between: np.ndarray = SPACE) -> Words:
    """The words of every text of ``column``; ``between`` tells which bytes stand between words."""
    data, offsets = raw(column)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, offsets, none, none, np.zeros(len(offsets), np.int64))
    space = between[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(~space & (np.concatenate(([True], space[:-1])) | edge[:-1]))
    ends = np.flatnonzero(~space & (np.concatenate((space[1:], [True])) | edge[1:])) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


@cache
def _byte_values(family: int) -> np.ndarray:
    return np.random.default_rng(_SEED[family]).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(family: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the family's multiplier and of its inverse modulo 2**64, at least ``size`` of each."""
    if family not in _powers or len(_powers[family][0]) < size:
        size = max(size, SLICE_BYTES + 1)
        step = int(_STEP[family])
        both = []
        for base in (step, pow(step, -1, 2**64)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            both.append(np.cumprod(table, dtype=np.uint64))
        _powers[family] = tuple(both)
    return _powers[family]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _span_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, family: int) -> np.ndarray:
    """A hash of each span of ``values``, the same wherever the span stands."""
    power, inverse = _power_tables(family, len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], out=total[1:])
    found = mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
    for i in np.flatnonzero(ends - starts >= DIGESTED):
        digest = hashlib.blake2b(values[starts[i] : ends[i]], digest_size=8, salt=bytes([family]))
        found[i] = int.from_bytes(digest.digest(), "little")
    return found


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, family: int = 0) -> np.ndarray:
    """A 64-bit hash of each byte span."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    return _span_sums(_byte_values(family)[data], starts, ends, family)


def text_hashes(hashes: np.ndarray, first: np.ndarray, family: int = 0) -> np.ndarray:
    """A 64-bit hash of each text's sequence of word hashes."""
    return _span_sums(hashes, first[:-1], first[1:], family)


def window_hashes(hashes: np.ndarray, size: int, family: int = 0) -> np.ndarray:
    """Hash of every ``size`` consecutive word hashes; those across two texts are for the caller to leave out."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = hashes[:count].copy()
    for k in range(1, size):
        total *= _STEP[family]
        total += hashes[k : k + count]
    return mix(total)


def window_starts(first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start of every window of ``size`` words within one text, and the text it belongs to."""
    counts = np.maximum(np.diff(first) - size + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + first[:-1][text], text
