"""Long passages that occur more than once in a corpus, however they are aligned.

A window is ``length`` consecutive units (bytes or words) of one document.  The
jobs here find every window whose content also starts earlier: in a document
with a smaller ``doc_id``, or further ahead in the same document.

Windows are not shuffled one by one.  A caller's ``runs`` function assigns each
window to a group that depends on the window's content alone, so equal windows
share a group wherever they are; neighbouring windows of one group form a run.
Each run is sent as two hashes and a position:

1. Runs that are equal within a task are compared there; only the first goes on.
   A passage that a third of all documents share so costs one row for each task.
2. Per group, a run equal to an earlier one is removed as a whole.
3. Where a group has runs of different content, as at the edges of a repeated
   passage, their texts are fetched and a caller's ``settle`` function compares
   them window by window.

A short phrase that very many documents hold in different surroundings would gather
all of these in one group.  Such groups are found beforehand, and each of their windows
is a run and a group of its own: equal windows still meet, different ones are spread
over all tasks.  So no task holds more than a few thousand different runs of one group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.text import blocks, flat_bytes, part_hashes, ranges

RUN = "grp long, name long, doc long, version long, start int, stop int"
SPAN = "doc long, version long, start int, stop int"
NO_ID = 2**63 - 1
"""Documents without an id are compared as the last of all."""

SAMPLED, WIDE = 64, 16
"""One in SAMPLED different runs is counted; a group with WIDE of these is parted into its windows."""
NO_GROUPS = np.zeros(0, np.uint64)

Runs = Callable[..., tuple[np.ndarray, ...]]
"""From a block's bytes, text bounds and wide groups: group, name, text number, start and stop of each run."""


def keyed(docs: DataFrame) -> DataFrame:
    """The rows as one struct each, with the key that tells them apart.

    Rows that share both ``doc_id`` and text are one document read twice; rows that
    share only ``doc_id`` differ in ``version``.
    """
    return docs.select(
        F.struct("*").alias("row"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("version"),
    )


def later(grp: np.ndarray, name: np.ndarray, doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which runs equal one that starts earlier, and which belong to a group of several contents."""
    order = np.lexsort((start, doc, name, grp))
    grp, name, doc, start = grp[order], name[order], doc[order], start[order]
    new_group = np.ones(len(order), bool)
    new_group[1:] = grp[1:] != grp[:-1]
    new_name = new_group.copy()
    new_name[1:] |= name[1:] != name[:-1]
    head = np.flatnonzero(new_name)[np.cumsum(new_name) - 1]
    repeated, mixed = np.empty(len(order), bool), np.empty(len(order), bool)
    repeated[order] = (doc != doc[head]) | (start != start[head])
    of = np.cumsum(new_group) - 1
    mixed[order] = np.bincount(of, new_name)[of] > 1 if len(order) else False
    return repeated, mixed


def parted(wide: np.ndarray, length: int, sums: np.ndarray, grp: np.ndarray, name: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, ...]:
    """The runs (group, name, start, stop), with those of ``wide`` groups as single windows."""
    apart = np.isin(grp, wide)
    if not apart.any():
        return grp, name, start, stop
    windows = stop[apart] - start[apart] - length + 1
    at = ranges(start[apart], windows)
    content = part_hashes(sums, at, at + length)
    found = (content, content, at, at + length)
    return tuple(np.concatenate([x[~apart], y]) for x, y in zip((grp, name, start, stop), found, strict=True))


def merged(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of spans as maximal runs, in order."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(stops[order])
    new = np.ones(len(starts), bool)
    new[1:] = starts[1:] > reach[:-1]
    first = np.flatnonzero(new)
    return starts[first], reach[np.append(first[1:], len(starts)) - 1] if len(starts) else reach


def _batch(schema: str, *columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    names = [x.split()[0] for x in schema.split(", ")]
    kinds = [pa.int32() if x.endswith(" int") else pa.int64() for x in schema.split(", ")]
    arrays = [x if isinstance(x, pa.Array) else pa.array(x.view(np.int64) if x.dtype == np.uint64 else x).cast(kind) for x, kind in zip(columns, kinds, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, names)


def _sample(runs: Runs, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group and name of the runs whose name falls into the sample, wherever they occur."""
    for block in blocks(batches):
        grp, name, *_ = runs(*flat_bytes(block.column("text")))
        chosen = name.astype(np.uint64) % np.uint64(SAMPLED) == 0
        yield _batch("grp long, name long", grp[chosen], name[chosen])


def wide_groups(texts: DataFrame, runs: Runs) -> np.ndarray:
    """Groups with so many different runs that one task shouldn't hold them, in order."""
    sample = texts.select("text").mapInArrow(partial(_sample, runs), "grp long, name long").distinct()
    wide = sample.groupBy("grp").count().where(F.col("count") >= WIDE).select("grp").toArrow()
    return np.sort(wide["grp"].to_numpy().astype(np.int64).view(np.uint64))


def _find_runs(runs: Runs, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = []
        for block in blocks(iter([batch])):
            grp, name, at, start, stop = runs(*flat_bytes(block.column("text")))
            doc, version = (block.column(x).to_numpy()[at] for x in ("doc", "version"))
            parts.append((grp, name, doc, version, start, stop))
        if not parts:
            continue
        grp, name, doc, version, start, stop = (np.concatenate(x) for x in zip(*parts, strict=True))
        repeated, _ = later(grp, name, doc, start)
        yield _batch(RUN, *(x[~repeated] for x in (grp, name, doc, version, start, stop)))
        grp, doc, version, start, stop = (x[repeated] for x in (grp, doc, version, start, stop))
        if len(grp):  # neighbours overlap: one span for each stretch of a document
            order = np.lexsort((start, version, doc))
            doc, version, start, stop = (x[order] for x in (doc, version, start, stop))
            new = np.ones(len(doc), bool)
            new[1:] = (doc[1:] != doc[:-1]) | (version[1:] != version[:-1]) | (start[1:] > stop[:-1])
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(new)) - 1
            nothing = pa.nulls(len(first), pa.int64())
            yield _batch(RUN, doc[first], nothing, doc[first], version[first], start[first], stop[last])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Removed spans (no group), and runs whose content has to be looked at (with their group)."""
    schema = f"grp long, {SPAN}"
    runs = []
    for batch in batches:
        settled = batch.column("name").is_null()
        spans, rest = batch.filter(settled), batch.filter(pc.invert(settled))
        if spans.num_rows:
            yield _batch(schema, pa.nulls(spans.num_rows, pa.int64()), *(spans.column(x) for x in ("doc", "version", "start", "stop")))
        if rest.num_rows:
            runs.append([rest.column(i).to_numpy() for i in range(6)])
    if runs:
        grp, name, doc, version, start, stop = (np.concatenate(x) for x in zip(*runs, strict=True))
        runs.clear()
        repeated, mixed = later(grp, name, doc, start)
        keep = repeated | mixed
        yield _batch(schema, pa.array(grp[keep], mask=repeated[keep]), *(x[keep] for x in (doc, version, start, stop)))


def _take(slices: Callable, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each run that has to be looked at."""
    for batch in batches:
        texts = pc.struct_field(batch.column("row"), "text")
        items = batch.column("items")
        at = pc.list_parent_indices(items)
        items = pc.list_flatten(items)
        open_ = pc.is_valid(pc.struct_field(items, "grp"))
        items, at = items.filter(open_), at.filter(open_).to_numpy()
        if not len(at):
            continue
        start, stop = (pc.struct_field(items, x).to_numpy() for x in ("start", "stop"))
        data, bounds = flat_bytes(texts)
        first, last = slices(data, bounds, at, start, stop)
        size = last - first
        piece = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(size), [None, pa.py_buffer(np.append(0, np.cumsum(size))), pa.py_buffer(data[ranges(first, size)])])
        yield pa.RecordBatch.from_arrays(
            [pc.struct_field(items, "grp"), batch.column("doc").take(pa.array(at)), batch.column("version").take(pa.array(at)), pc.struct_field(items, "start"), piece.cast(pa.binary())],
            ["grp", "doc", "version", "start", "piece"],
        )


def _settle(settle: Callable, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = list(batches)
    if not held:
        return
    rows = pa.Table.from_batches(held).combine_chunks()
    held.clear()
    rows = rows.take(pc.sort_indices(rows["grp"]))
    grp, doc, version, start = (rows[x].to_numpy() for x in ("grp", "doc", "version", "start"))
    edges = np.append(np.flatnonzero(np.append(True, grp[1:] != grp[:-1])), len(grp))
    first = 0
    while first < len(edges) - 1:  # whole groups, about 2,000 pieces at once
        last = max(first + 1, int(np.searchsorted(edges, edges[first] + 2000, "right")) - 1)
        a, b = edges[first], edges[last]
        row, begin, end = settle(*flat_bytes(rows["piece"].slice(a, b - a)), doc[a:b], start[a:b])
        yield _batch(SPAN, doc[a:b][row], version[a:b][row], begin, end)
        first = last


def repeats(docs: DataFrame, runs: Runs, slices: Callable, settle: Callable) -> DataFrame:
    """Each row of ``docs`` (as struct ``row``) with the spans that earlier windows repeat.

    ``items`` and ``more`` are unordered arrays of (start, stop); an item with a
    group is a run that was looked at, not a span, and is settled by ``more``.
    """
    rows = keyed(docs)
    texts = rows.select("doc", "version", F.coalesce("row.text", F.lit("")).alias("text"))
    runs = partial(runs, wide=wide_groups(texts, runs))
    found = texts.mapInArrow(partial(_find_runs, runs), RUN).repartition("grp").mapInArrow(_compare, f"grp long, {SPAN}")
    items = found.groupBy("doc", "version").agg(F.collect_list(F.struct("start", "stop", "grp")).alias("items"))
    rows = rows.join(items, ["doc", "version"], "left")
    looked = rows.where(F.exists("items", lambda x: x.grp.isNotNull()))
    pieces = looked.mapInArrow(partial(_take, slices), "grp long, doc long, version long, start int, piece binary")
    spans = pieces.repartition("grp").mapInArrow(partial(_settle, settle), SPAN)
    more = spans.groupBy("doc", "version").agg(F.collect_list(F.struct("start", "stop")).alias("more"))
    return rows.join(more, ["doc", "version"], "left").select("row", "items", "more")


def spans_of(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each row of a result of repeats(): starts and stops of its maximal removed runs."""
    items, more = batch.column("items"), batch.column("more")
    at, flat = pc.list_parent_indices(items), pc.list_flatten(items)
    closed = pc.is_null(pc.struct_field(flat, "grp"))
    at, flat = at.filter(closed), flat.filter(closed)
    at2, flat2 = pc.list_parent_indices(more), pc.list_flatten(more)
    row = np.concatenate([at.to_numpy(), at2.to_numpy()])
    start, stop = (np.concatenate([pc.struct_field(x, name).to_numpy() for x in (flat, flat2)]) for name in ("start", "stop"))
    order = np.argsort(row, kind="stable")
    start, stop = start[order], stop[order]
    bounds = np.searchsorted(row[order], np.arange(batch.num_rows + 1))
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        yield merged(start[a:b], stop[a:b])
