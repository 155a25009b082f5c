"""Periodic runs: stretches of words that repeat the same few words again and again.

A run has a smallest period q (words q apart are identical), at least TIMES periods and
LEAST words, and no neighbouring word extends it.  Periods are searched octave by octave,
q from 2**k up to 2**(k+1).  Words are cut into overlapping tiles, longer ones for longer
periods, and each tile is solved on its own: every 2**k-th word is a boundary, and the
boundary's Z-values (how far the text goes on alike q words later) are tested for all q
of the octave.  Every run has a boundary from which the text goes on alike for 2**(k+1)
words.  Fragments of one document and period are then shuffled together and stitched.

Z-values come from names: equal stretches of 2**j words have the same 64-bit name.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.repeats import keyed
from salesmart.llm.text import BYTE_VALUES, blocks, flat_bytes, mix, word_bounds, word_hashes

TIMES, LEAST = 4, 6
TILE = 1 << 18
"""Words in a tile of short periods."""
OCTAVES = 13
"""Octaves that the first tiles cover; longer periods have longer tiles."""


def names(words: np.ndarray, levels: int) -> np.ndarray:
    """Row j: a name for the 2**j words from each position on."""
    out = np.zeros((levels, len(words)), np.uint64)
    out[0] = words
    for j in range(1, levels):
        step = 1 << (j - 1)
        out[j] = out[j - 1] * np.uint64(0x9E3779B97F4A7C15)
        out[j, :-step] += out[j - 1, step:]
        out[j] = mix(out[j])
    return out


def _factors(size: int) -> np.ndarray:
    """The smallest prime factor of every number under ``size``."""
    out = np.arange(size)
    for i in range(2, int(size**0.5) + 1):
        if out[i] == i:
            part = out[i * i :: i]
            part[part == np.arange(i * i, size, i)] = i
    return out


def _primitive(name: np.ndarray, at: np.ndarray, period: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """Whether the ``period`` words from ``at`` on aren't a repetition of fewer words."""
    out, rest = np.ones(len(at), bool), period.copy()
    while (rest > 1).any():
        part = np.where(rest > 1, factor[rest], 1)
        shift = period // part
        size = period - shift
        tested = size > 0
        level = np.frexp(np.maximum(size, 1).astype(float))[1] - 1
        late = at + size - (1 << level)
        same = (name[level, at] == name[level, at + shift]) & (name[level, late] == name[level, late + shift])
        out &= ~(tested & same)
        rest //= part
    return out


def tile_fragments(words: np.ndarray, doc: np.ndarray, ends: np.ndarray, core: tuple[int, int], octaves: range) -> tuple[np.ndarray, ...]:
    """Text number, period, first and last of stretches whose words recur one period later.

    ``doc`` is the text of each word, ``ends`` where its words begin and end; boundaries
    are those in ``core``.  Stretches that go on outside the core may be cut there.
    """
    name = names(words, octaves.stop + 1)
    factor = _factors(1 << octaves.stop)
    found = []
    for k in octaves:
        step = 1 << k
        first, last = core[0] // step, -(-core[1] // step)
        rows = name[k + 1][first * step : (last + 1) * step]
        rows = np.append(rows, np.zeros(-len(rows) % step, np.uint64)).reshape(-1, step)
        at, period = np.nonzero(rows[1:] == rows[:-1, :1])
        at, period = (at + first) * step, period + step
        inside = at + period + 2 * step <= ends[1][doc[np.minimum(at, len(doc) - 1)]]
        at, period = at[inside], period[inside]
        if not len(at):
            continue
        order = np.lexsort((at, period))
        at, period = at[order], period[order]
        new = np.ones(len(at), bool)
        new[1:] = (period[1:] != period[:-1]) | (at[1:] != at[:-1] + step) | (doc[at[1:]] != doc[at[:-1]])
        head = np.flatnonzero(new)
        start, stop, period = at[head], at[np.append(head[1:], len(at)) - 1], period[head]
        cut = ((start == first * step) & (core[0] > 0)) | ((stop == (last - 1) * step) & (core[1] < len(words)))
        kept = _primitive(name, start, period, factor)
        start, stop, period, cut = start[kept], stop[kept] + 2 * step, period[kept], cut[kept]
        low, high = (x[doc[start]] for x in ends)
        for j in range(k - 1, -1, -1):
            far = np.maximum(start - (1 << j), 0)
            start = np.where((start - (1 << j) >= low) & (name[j, far] == name[j, far + period]), far, start)
            far = np.minimum(stop + period, len(words) - 1)
            stop = np.where((stop + period + (1 << j) <= high) & (name[j, np.minimum(stop, len(words) - 1)] == name[j, far]), stop + (1 << j), stop)
        kept = cut | _long_enough(stop - start, period)
        found.append((doc[start[kept]], period[kept], start[kept], stop[kept]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else tuple(np.zeros((4, 0), np.int64))


def _long_enough(alike: np.ndarray | Column, period: np.ndarray | Column) -> np.ndarray | Column:
    """Whether a stretch that recurs one period later makes a run."""
    return (alike >= (TIMES - 1) * period) & (alike + period >= LEAST)


def fragments(words: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text number, period, first and last (within the text) of all stretches, tile by tile."""
    doc = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
    octaves = int(np.diff(edges).max(initial=0) // TIMES).bit_length()
    found, k = [], 0
    while k < octaves:
        upto = min(max(OCTAVES, k + 2), octaves)
        size, reach = max(TILE, 16 << upto), 1 << upto
        for a in range(0, len(words), size):
            left, b = max(a - reach, 0), min(a + size, len(words))
            own = slice(left, min(b + 3 * reach, len(words)))
            ends = edges[:-1] - left, np.minimum(edges[1:], own.stop) - left
            part = tile_fragments(words[own], doc[own], ends, (a - left, b - left), range(k, upto))
            found.append((part[0], part[1], part[2] + left, part[3] + left))
        k = upto
    doc, period, start, stop = (np.concatenate(x) for x in zip(*found, strict=True)) if found else np.zeros((4, 0), np.int64)
    return doc, period, start - edges[doc], stop - edges[doc]


def _fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        data, bounds = flat_bytes(block.column("text"))
        starts, ends, edges = word_bounds(data, bounds)
        row, *columns = fragments(word_hashes(data, BYTE_VALUES, starts, ends), edges)
        yield pa.RecordBatch.from_arrays([*(block.column(x).take(pa.array(row)) for x in ("doc", "version")), *map(pa.array, columns)], ["doc", "version", "period", "first", "last"])


def with_runs(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` (as struct ``row``) with its ``runs``: an array of start, period and length in words, in order.

    Words are parted by ASCII white space.  Null and empty texts have no runs (a null array).
    """
    rows = keyed(docs)
    texts = rows.select("doc", "version", F.coalesce("row.text", F.lit("")).alias("text"))
    found = texts.mapInArrow(_fragments, "doc long, version long, period long, first long, last long")
    of = Window.partitionBy("doc", "version", "period").orderBy("first", "last")
    reach = F.max("last").over(of.rowsBetween(Window.unboundedPreceding, -1))
    found = found.withColumn("new", F.when(F.col("first") <= reach, 0).otherwise(1)).withColumn("run", F.sum("new").over(of.rowsBetween(Window.unboundedPreceding, 0)))
    found = found.groupBy("doc", "version", "period", "run").agg(F.min("first").alias("start"), F.max("last").alias("last"))
    found = found.withColumn("alike", F.col("last") - F.col("start")).where(_long_enough(F.col("alike"), F.col("period")))
    run = F.struct("start", "period", (F.col("alike") + F.col("period")).alias("length"))
    return rows.join(found.groupBy("doc", "version").agg(F.array_sort(F.collect_list(run)).alias("runs")), ["doc", "version"], "left").select("row", "runs")


REPORT = "doc_id long, n_runs long, start long, length long, period long, exponent_milli long, runs_sha256 string, collapsed_sha256 string"


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        data, bounds = flat_bytes(pc.struct_field(batch.column("row"), "text"))
        starts, ends, edges = word_bounds(data, bounds)
        text = data.tobytes()
        for runs, a, b in zip(batch.column("runs").to_pylist(), edges, edges[1:], strict=False):
            runs = [(x["start"], x["length"], x["period"]) for x in runs or []]
            kept = np.ones(b - a, bool)
            for start, length, period in runs:
                kept[start + period : start + length] = False
            words = b" ".join([text[x:y] for x, y in zip(starts[a:b][kept].tolist(), ends[a:b][kept].tolist(), strict=True)])
            longest = min(runs, key=lambda x: (-x[1], x[0], x[2]), default=(None, None, None))
            exponent = 1000 * longest[1] // longest[2] if runs else None
            listed = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
            rows.append((len(runs), *longest, exponent, hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(words).hexdigest()))
        kinds = [*[pa.int64()] * 5, pa.string(), pa.string()]
        columns = [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
        yield pa.RecordBatch.from_arrays([pc.struct_field(batch.column("row"), "doc_id").cast(pa.int64()), *columns], [x.split()[0] for x in REPORT.split(", ")])


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: its number of runs, the longest one, and digests of all runs and of the text without repetitions.

    Of equally long runs the first counts, then the one with the smaller period.  A word
    is left out of the text if a run has it after its first period.
    """
    return with_runs(docs.select("doc_id", "text")).mapInArrow(_report, REPORT)
