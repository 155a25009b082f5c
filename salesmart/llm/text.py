"""Whole texts of an Arrow batch as one flat byte array, and hashes of its parts.

The helpers here let an operator work on many documents at once with NumPy.
Words are the longest runs of bytes other than space and \\t \\n \\v \\f \\r; these
separators are ASCII, so splitting UTF-8 bytes and splitting characters agree.

Hashes are 64-bit polynomials over random byte values: the hash of any part
follows from two prefix sums.  Equal parts have equal hashes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 21
"""Text handled at once; a longer text makes a block of its own."""

_BASE = 0x9E3779B97F4A7C13
_values = np.random.default_rng(20240229)
BYTE_VALUES = _values.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[65:91] = BYTE_VALUES[97:123]
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2**64."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, BLOCK_BYTES + 2)
        for name, base in (("_powers", _BASE), ("_inverses", pow(_BASE, -1, 2**64))):
            series = np.full(size, base, np.uint64)
            series[0] = 1
            globals()[name] = np.multiply.accumulate(series)
    return _powers[:n], _inverses[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    out = values ^ (values >> np.uint64(32))
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    return out


def prefix_sums(symbols: np.ndarray) -> np.ndarray:
    """Sums of symbol values times powers of the base, before each position."""
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * powers(len(symbols))[0], out=sums[1:])
    return sums


def part_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each part [start, end)."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column, and where each value begins (and the last ends).

    Nulls count as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary() if pa.types.is_binary(column.type) else pa.large_string())
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_large_binary(column.type) else "")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, bounds - bounds[0]


def blocks(batches: Iterator[pa.RecordBatch], columns: Sequence[str] = ("text",), size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows in slices of about ``size`` bytes of text, over all ``columns`` together."""
    for batch in batches:
        if not batch.num_rows:
            continue
        bounds = sum(flat_bytes(batch.column(x))[1] for x in columns)
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1)
            yield batch.slice(first, last - first)
            first = last


def word_bounds(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the number of the first word of each text (and of all words)."""
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(IS_SPACE[data], out=inside[1:-1])
    change = inside[1:] != inside[:-1]
    starts = change & inside[1:]
    ends = change & inside[:-1]
    cuts = bounds[(bounds > 0) & (bounds < len(data))]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]  # a word ends with its text
    starts[cuts] = True
    ends[cuts] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    return starts, ends, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each word, with ``values`` for the bytes; long texts are hashed part by part."""
    out, first = np.empty(len(starts), np.uint64), 0
    while first < len(starts):
        a = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, a + BLOCK_BYTES // 4, "right")))
        sums = prefix_sums(values[data[a : ends[last - 1]]])
        out[first:last] = part_hashes(sums, starts[first:last] - a, ends[first:last] - a)
        first = last
    return out


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of every range, one after the other."""
    total = int(counts.sum())
    before = np.cumsum(counts) - counts
    return np.arange(total) + np.repeat(starts - before, counts)
