"""Removal of repeated byte strings with enhanced suffix arrays.

Every string of ``length`` bytes that also starts earlier in the corpus is cut, so
one copy of each repeated passage stays.  Windows are grouped by a content-defined
anchor: the 32 bytes inside the window whose hash is smallest.  Where texts around an
anchor differ, their suffixes are sorted, neighbours' common prefixes measured, and
a stack scan over these prefixes walks the tree of common-prefix intervals.  An
interval whose occurrences have different bytes to their left is a maximal repeat;
the scan yields it with all of its occurrences.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from salesmart.llm.repeats import NO_GROUPS, parted, repeats, spans_of
from salesmart.llm.text import BYTE_VALUES, flat_bytes, mix, part_hashes, powers, prefix_sums, ranges

ANCHOR = 32


def anchored_runs(length: int, data: np.ndarray, bounds: np.ndarray, wide: np.ndarray = NO_GROUPS) -> tuple[np.ndarray, ...]:
    """Runs of windows that share an anchor: group, name, text number, start, stop."""
    anchor = min(ANCHOR, length)
    windows = np.maximum(np.diff(bounds) - length + 1, 0)
    if not windows.any():
        nothing = np.zeros(0, np.int64)
        return nothing, nothing, nothing, nothing, nothing
    sums = prefix_sums(BYTE_VALUES[data])
    hashes = mix((sums[anchor:] - sums[:-anchor]) * powers(len(sums))[1][: len(sums) - anchor])
    low = np.uint64((1 << int(len(data)).bit_length()) - 1)
    least = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    width, size = length - anchor + 1, 1
    while 2 * size <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if width > size:
        least = np.minimum(least[: size - width], least[width - size :])
    at = ranges(bounds[:-1], windows)
    chosen = (least[at] & low).astype(np.int64)
    new = np.ones(len(at), bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (at[1:] != at[:-1] + 1)
    first = np.flatnonzero(new)
    start = at[first]
    stop = start + np.diff(np.append(first, len(at))) + length - 1
    group, name, start, stop = parted(wide, length, sums, hashes[chosen[first]], part_hashes(sums, start, stop), start, stop)
    text = np.searchsorted(bounds, start, "right") - 1
    return group, name, text, start - bounds[text], stop - bounds[text]


def byte_slices(data: np.ndarray, bounds: np.ndarray, text: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return bounds[text] + start, bounds[text] + stop


def suffix_array(data: np.ndarray, at: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the suffixes [at, end), and the common prefix of each with the one before it."""
    size = ends - at
    width = int(size.max())
    padded = np.append(data, np.zeros(width, np.uint8))
    text = np.lib.stride_tricks.sliding_window_view(padded, width)[at]
    text[np.arange(width) >= size[:, None]] = 0
    order = np.argsort(text.view(f"S{width}").ravel(), kind="stable")
    text, size = text[order], size[order]
    differ = np.ones((len(at), width + 1), bool)
    differ[1:, :width] = text[1:] != text[:-1]
    common = np.minimum(differ.argmax(1), size)
    common[1:] = np.minimum(common[1:], size[:-1])
    common[0] = 0
    return order, common


def maximal_repeats(common: np.ndarray, left: np.ndarray, length: int) -> Iterator[tuple[int, int, int]]:
    """(common length, first, last) of each maximal repeat of at least ``length``, inner ones first.

    ``common`` is the common-prefix array and ``left`` the symbol before each sorted
    suffix; negative symbols differ from all others.
    """
    stack: list[list[int]] = []  # common length, first suffix, the one symbol to the left or -1
    symbols = left.tolist()
    for i, size in enumerate([*common.tolist()[1:], 0]):
        first, symbol = i, symbols[i]
        while stack and stack[-1][0] > size:
            top = stack.pop()
            if top[2] != symbol:
                symbol = -1
            else:
                symbol = top[2]
            first = top[1]
            if symbol < 0:
                yield top[0], first, i
        if size >= length:
            if stack and stack[-1][0] == size:
                if stack[-1][2] != symbol:
                    stack[-1][2] = -1
            else:
                stack.append([size, first, symbol])


def settle_bytes(length: int, data: np.ndarray, bounds: np.ndarray, doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, ...]:
    """Spans of the pieces that repeat what starts earlier: piece number, start, stop."""
    windows = np.diff(bounds) - length + 1
    at = ranges(bounds[:-1], windows)
    piece = np.repeat(np.arange(len(windows)), windows)
    hashes = part_hashes(prefix_sums(BYTE_VALUES[data]), at, at + length)
    order = np.argsort(hashes)
    same = hashes[order][1:] == hashes[order][:-1]
    shared = np.zeros(len(at), bool)  # a window without an equal has no place in the tree
    shared[order[1:][same]] = shared[order[:-1][same]] = True
    at, piece = at[shared], piece[shared]
    if not len(at):
        return piece, piece, piece
    order, common = suffix_array(data, at, bounds[1:][piece])
    at, piece = at[order], piece[order]
    left = np.where(at > bounds[piece], data[at - 1].astype(np.int64), -1)
    begin = start[piece] + at - bounds[piece]
    rank = np.empty(len(at), np.int64)
    place = np.lexsort((begin, doc[piece]))
    step = np.ones(len(at), np.int64)
    step[1:] = (np.diff(begin[place]) != 0) | (np.diff(doc[piece][place]) != 0)
    rank[place] = np.cumsum(step)
    size = np.zeros(len(at), np.int64)
    for shared_length, first, last in maximal_repeats(common, left, length):
        ranks = rank[first : last + 1]
        part = size[first : last + 1]
        part[(ranks > ranks.min()) & (part == 0)] = shared_length
    found = np.flatnonzero(size)
    return piece[found], begin[found], begin[found] + size[found]


def repeated_strings(docs: DataFrame, length: int = 100) -> DataFrame:
    """Rows of ``docs`` with the byte spans that repeat ``length`` or more earlier bytes.

    Null texts are empty; texts under ``length`` bytes have no spans.  See repeats().
    """
    return repeats(docs, partial(anchored_runs, length), byte_slices, partial(settle_bytes, length))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, bounds = flat_bytes(pc.struct_field(batch.column("row"), "text"))
        text, rows = data.tobytes(), []
        for (starts, stops), a, b in zip(spans_of(batch), bounds.tolist(), bounds[1:].tolist(), strict=False):
            kept, at = hashlib.sha256(), a
            for start, stop in zip(starts.tolist(), stops.tolist(), strict=True):
                kept.update(text[at : a + start])
                at = a + stop
            kept.update(text[at:b])
            rows.append((b - a, int((stops - starts).sum()), len(starts), kept.hexdigest()))
        columns = [pa.array(x) for x in zip(*rows, strict=True)]
        yield pa.RecordBatch.from_arrays([pc.struct_field(batch.column("row"), "doc_id").cast(pa.int64()), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def repeated_string_report(docs: DataFrame, length: int = 100) -> DataFrame:
    """Bytes, removed bytes, removed runs and a digest of what stays, for each document."""
    found = repeated_strings(docs.select("doc_id", "text"), length)
    return found.mapInArrow(_digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row = batch.column("row")
        data, bounds = flat_bytes(pc.struct_field(row, "text"))
        text, kept = data.tobytes(), []
        for (starts, stops), a, b in zip(spans_of(batch), bounds.tolist(), bounds[1:].tolist(), strict=False):
            parts, at = [], a
            for start, stop in zip((starts + a).tolist(), (stops + a).tolist(), strict=True):
                while start < stop and text[start] & 0xC0 == 0x80:  # whole characters go
                    start += 1
                while stop < b and stop > start and text[stop] & 0xC0 == 0x80:
                    stop -= 1
                parts.append(text[at:start])
                at = stop
            kept.append(b"".join([*parts, text[at:b]]).decode())
        kept = pa.array(kept, pa.string())
        columns = {x.name: pc.struct_field(row, x.name) for x in row.type} | {"text": kept}
        if "n_chars" in columns:
            columns["n_chars"] = pc.utf8_length(kept).cast(columns["n_chars"].type)
        yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def cut_repeated_strings(docs: DataFrame, length: int = 100) -> DataFrame:
    """``docs`` with repeated strings cut from ``text``, and ``n_chars``, if there, made to fit.

    A character that a span covers in part stays.  Documents left without text stay as
    rows with an empty text.
    """
    return repeated_strings(docs, length).mapInArrow(_cut, docs.schema)
