"""Removal of repeated word sequences by recompression.

Each round renames a text in two steps: runs of one symbol become one symbol, then
neighbours (a, b) with a in the left and b in the right half of the alphabet become
one.  Names and halves are hashes of the words below, so every task of the cluster gives
equal word sequences the same names without exchanging them.

Where a symbol begins and ends depends only on a few words around it.  The rounds keep
that stretch for each symbol; a symbol whose stretch lies inside a window appears in
every equal window.  Windows are grouped by such a shared interior symbol and its
surroundings, and groups with different texts are verified window by window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from salesmart.llm.repeats import NO_GROUPS, later, parted, repeats, spans_of
from salesmart.llm.text import BYTE_VALUES, flat_bytes, mix, part_hashes, prefix_sums, ranges, word_bounds

ROUNDS = 2


class Symbols(NamedTuple):
    """Symbols in text order; lo and hi bound the words that decide on each."""

    name: np.ndarray
    text: np.ndarray
    lo: np.ndarray
    hi: np.ndarray


def _joined(symbols: Symbols, first: np.ndarray, name: np.ndarray, edges: np.ndarray) -> Symbols:
    """Symbols that begin at the old symbols ``first`` and reach up to the next."""
    text = symbols.text[first]
    last = np.append(first[1:], len(symbols.name)) - 1
    before, after = np.maximum(first - 1, 0), np.minimum(last + 1, len(symbols.name) - 1)
    lo = np.where((first > 0) & (symbols.text[before] == text), symbols.lo[before], edges[text] - 1)
    hi = np.where((last < after) & (symbols.text[after] == text), symbols.hi[after], edges[text + 1] + 1)
    return Symbols(name, text, lo, hi)


def recompress(symbols: Symbols, edges: np.ndarray, bit: int) -> Symbols:
    """One round: runs of one symbol, then pairs across the two halves of the alphabet."""
    if not len(symbols.name):
        return symbols
    new = np.ones(len(symbols.name), bool)
    new[1:] = (symbols.name[1:] != symbols.name[:-1]) | (symbols.text[1:] != symbols.text[:-1])
    first = np.flatnonzero(new)
    times = np.diff(np.append(first, len(new))).astype(np.uint64)
    name = symbols.name[first]
    symbols = _joined(symbols, first, np.where(times > 1, mix(name + times * np.uint64(0xA24BAED4963EE407)), name), edges)

    right = (symbols.name >> np.uint64(bit)) & np.uint64(1) == 1
    pair = ~right[:-1] & right[1:] & (symbols.text[1:] == symbols.text[:-1])
    first = np.flatnonzero(np.append(True, ~pair))
    name = symbols.name[first]
    paired = np.append(pair, False)[first]
    other = symbols.name[np.minimum(first + 1, len(right) - 1)]
    return _joined(symbols, first, np.where(paired, mix(name * np.uint64(0x9FB21C651E98DF25) + other), name), edges)


def _least(values: np.ndarray, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """The smallest value of each range; no range is empty."""
    tables, size = [values], 1
    longest = int((stop - first).max(initial=1))
    while 2 * size <= longest:
        tables.append(np.minimum(tables[-1][:-size], tables[-1][size:]))
        size *= 2
    level = np.frexp(stop - first)[1] - 1
    out = np.empty(len(first), values.dtype)
    for i, table in enumerate(tables):
        at = np.flatnonzero(level == i)
        out[at] = np.minimum(table[first[at]], table[stop[at] - (1 << i)])
    return out


def _words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, and the number of each text's first word."""
    starts, ends, edges = word_bounds(data, bounds)
    return part_hashes(prefix_sums(BYTE_VALUES[data]), starts, ends), edges


def symbol_runs(length: int, data: np.ndarray, bounds: np.ndarray, wide: np.ndarray = NO_GROUPS) -> tuple[np.ndarray, ...]:
    """Runs of windows that share an interior symbol: group, name, text number, start, stop."""
    words, edges = _words(data, bounds)
    windows = np.maximum(np.diff(edges) - length + 1, 0)
    if not windows.any():
        nothing = np.zeros(0, np.int64)
        return nothing, nothing, nothing, nothing, nothing
    sums = prefix_sums(words)
    number = np.arange(len(words))
    symbols = Symbols(words, np.repeat(np.arange(len(windows)), np.diff(edges)), number, number + 1)
    for i in range(ROUNDS):
        symbols = recompress(symbols, edges, i)

    at = ranges(edges[:-1], windows)
    first = np.searchsorted(symbols.lo, at)
    stop = np.searchsorted(symbols.hi, at + length, "right")
    inner = stop > first
    low = np.uint64((1 << int(len(symbols.name)).bit_length()) - 1)
    order = (mix(symbols.name) & ~low) | np.arange(len(symbols.name), dtype=np.uint64)
    chosen = np.full(len(at), -1)  # a window without an interior symbol is a group of its own
    chosen[inner] = (_least(order, first[inner], stop[inner]) & low).astype(np.int64)

    new = np.ones(len(at), bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (chosen[1:] < 0) | (at[1:] != at[:-1] + 1)
    run = np.flatnonzero(new)
    start, chosen = at[run], chosen[run]
    stop = start + np.diff(np.append(run, len(at))) + length - 1
    name = part_hashes(sums, start, stop)
    shared = chosen >= 0
    group = name.copy()
    group[shared] = part_hashes(sums, symbols.lo[chosen[shared]], symbols.hi[chosen[shared]])
    group, name, start, stop = parted(wide, length, sums, group, name, start, stop)
    text = np.searchsorted(edges, start, "right") - 1
    return group, name, text, start - edges[text], stop - edges[text]


def word_slices(data: np.ndarray, bounds: np.ndarray, text: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, edges = word_bounds(data, bounds)
    return starts[edges[text] + start], ends[edges[text] + stop - 1]


def settle_words(length: int, data: np.ndarray, bounds: np.ndarray, doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, ...]:
    """Windows of the pieces that equal one that starts earlier: piece number, start, stop."""
    words, edges = _words(data, bounds)
    windows = np.diff(edges) - length + 1
    at = ranges(edges[:-1], windows)
    piece = np.repeat(np.arange(len(windows)), windows)
    content = part_hashes(prefix_sums(words), at, at + length)
    begin = start[piece] + at - edges[piece]
    repeated, _ = later(content, content, doc[piece], begin)
    piece, begin = piece[repeated], begin[repeated]
    new = np.ones(len(piece), bool)
    new[1:] = (piece[1:] != piece[:-1]) | (begin[1:] != begin[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(new)) - 1
    return piece[first], begin[first], begin[last] + length if len(first) else begin


def repeated_word_sequences(docs: DataFrame, length: int = 20) -> DataFrame:
    """Rows of ``docs`` with the word spans that repeat ``length`` or more earlier words.

    Null texts have no words; texts under ``length`` words have no spans.  See repeats().
    """
    return repeats(docs, partial(symbol_runs, length), word_slices, partial(settle_words, length))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, bounds = flat_bytes(pc.struct_field(batch.column("row"), "text"))
        starts, ends, edges = word_bounds(data, bounds)
        size = ends - starts + 1  # each word with one space after it
        padded = np.append(data, np.uint8(32))[ranges(starts, size)]
        after = np.cumsum(size)
        padded[after - 1] = 32
        text, places, rows = padded.tobytes(), np.append(0, after), []
        for (begin, end), a, b in zip(spans_of(batch), edges.tolist(), edges[1:].tolist(), strict=False):
            keep = np.append(np.append(a, a + end), np.append(a + begin, b))  # kept stretches: from, to
            half = len(keep) // 2
            kept = b"".join([text[places[x] : places[y]] for x, y in zip(keep[:half], keep[half:], strict=True)])
            rows.append((b - a, int((end - begin).sum()), hashlib.sha256(kept[:-1]).hexdigest()))
        columns = [pa.array(x) for x in zip(*rows, strict=True)]
        yield pa.RecordBatch.from_arrays([pc.struct_field(batch.column("row"), "doc_id").cast(pa.int64()), *columns], ["doc_id", "n_words", "n_removed", "kept_sha256"])


def repeated_word_report(docs: DataFrame, length: int = 20) -> DataFrame:
    """Words, removed words and a digest of the words that stay, for each document."""
    found = repeated_word_sequences(docs.select("doc_id", "text"), length)
    return found.mapInArrow(_digest, "doc_id long, n_words long, n_removed long, kept_sha256 string")
