"""Packing of tokenized documents into few sequences of a fixed length.

Which lengths share a sequence is a configuration linear program over the histogram of
piece lengths: cover every length's count with as few configurations (multisets of
lengths that fit) as possible.  Multiplicative weights solve it where the lengths can fill
sequences almost wholly.  Lengths that are covered less than others gain weight; a knapsack
dynamic program over the capacity prices configurations, and almost full ones are used for
a share of their pieces.

Some lengths can't fill sequences in any combination.  If the plan has more sequences than
the tokens need, plain best fit is tried as well, and the program's fractional optimum is
computed by column generation, with the same pricing, and rounded down; the smallest plan
is taken.  What whole numbers leave over is packed best fit.  The histogram has one row for each
length, so this part's size doesn't grow with the corpus.

Pieces are then numbered within their length in parallel and look their place up.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.bpe import vocabulary
from salesmart.llm.components import stored
from salesmart.llm.text import blocks
from salesmart.llm.tokens import TEXT_BYTES

ROUNDS = 40
NEAR_BEST = 0.999
PRICINGS = 200
"""Column generation ends after so many, if it isn't within NEAR_BEST of the optimum before."""
PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _cut(source: str, capacity: int, end: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, size=TEXT_BYTES):
        ids, bounds = vocabulary(source).encode(block.column("text").to_pylist())
        ids = np.insert(ids.astype("<u4"), bounds[1:], end)
        bounds = bounds + np.arange(len(bounds))
        data, rows = ids.tobytes(), []
        for row, (a, b) in enumerate(zip(bounds.tolist(), bounds[1:].tolist(), strict=False)):
            cuts = [a, *range(a + ((b - a) % capacity or capacity), b + 1, capacity)]
            rows.extend((row, i, x - a, y - x, zlib.crc32(data[4 * x : 4 * y])) for i, (x, y) in enumerate(zip(cuts, cuts[1:], strict=False)))
        row, *columns = (pa.array(x) for x in zip(*rows, strict=True))
        columns[0] = columns[0].cast(pa.int32())
        yield pa.RecordBatch.from_arrays([block.column("doc_id").cast(pa.int64()).take(row), *columns], [x.split()[0] for x in PIECE.split(", ")])


def price(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The largest total weight that fits each capacity, and the last length added to reach it (0: none).

    ``weights`` is indexed by length; lengths without weight are not used.
    """
    usable = np.flatnonzero(weights)
    worth = weights[usable]
    best, choice = np.zeros(len(weights)), np.zeros(len(weights), np.int64)
    for size in range(1, len(weights)):
        n = np.searchsorted(usable, size, "right")
        best[size], choice[size] = best[size - 1], 0
        if n:
            total = best[size - usable[:n]] + worth[:n]
            i = int(total.argmax())
            if total[i] > best[size]:
                best[size], choice[size] = total[i], usable[i]
    return best, choice


def configurations(counts: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Configurations (length: how many) and how often each is used; together they hold every piece."""
    left = np.zeros(capacity + 1, np.int64)
    left[[*counts]] = [*counts.values()]
    plan = min(almost_full(counts, capacity), best_fit(left), key=sequences)
    spare = sequences(plan) - -(-sum(length * count for length, count in counts.items()) // capacity)
    if spare <= max((1 - NEAR_BEST) * sequences(plan), len(counts) / 8):  # rounding would cost as much
        return plan
    return min(plan, rounded(counts, capacity), key=sequences)


def sequences(plan: list[tuple[dict[int, int], int]]) -> int:
    return sum(times for _, times in plan)


def fractional(counts: dict[int, int], capacity: int) -> list[tuple[dict[int, int], float]]:
    """Configurations and their fractional use in a near-optimal solution of the linear program."""
    lengths = np.array(sorted(counts))
    need = np.array([counts[x] for x in lengths.tolist()], float)
    basis = np.diag(capacity // lengths)  # a configuration in each row
    inverse = np.diag(1 / np.diag(basis))
    use, dual = need @ inverse, inverse.sum(0)
    centre, least, pull = lengths / capacity, 0.0, 0.8  # prices swing less if held near the best ones so far
    known: list[np.ndarray] = []
    for _ in range(PRICINGS):
        weights = np.zeros(capacity + 1)
        weights[lengths] = np.maximum(pull * centre + (1 - pull) * dual, 0)
        best, choice = price(weights)
        bound = need @ weights[lengths] / best[capacity]  # no solution is smaller
        if bound > least:
            centre, least = weights[lengths] / best[capacity], bound
        if NEAR_BEST * use.sum() <= least:
            break
        filled = np.maximum.accumulate(np.where(choice > 0, np.arange(capacity + 1), 0))
        value = weights[lengths] + best[capacity - lengths]
        for i in np.argsort(-value)[:64].tolist():
            pattern = np.zeros(len(lengths))
            pattern[i], room = 1, filled[capacity - lengths[i]]
            while room:
                pattern[np.searchsorted(lengths, choice[room])] += 1
                room = filled[room - choice[room]]
            known.append(pattern)
        before, pool = use.sum(), np.array(known)
        for _ in range(max(64, 160_000 // len(lengths))):  # simplex steps over the configurations known so far
            gains = pool @ dual - 1
            best_known = int(gains.argmax())
            if gains[best_known] <= 1e-7:
                break
            pattern = pool[best_known]
            change = inverse @ pattern
            ratio = np.where(change > 1e-9, use / np.maximum(change, 1e-9), np.inf)
            out = int(ratio.argmin())
            use = np.maximum(use - ratio[out] * change, 0)
            use[out] = ratio[out]
            row = inverse[out] / change[out]
            touched = np.flatnonzero(change)
            inverse[touched] -= np.outer(change[touched], row)
            inverse[out], basis[out] = row, pattern
            dual = dual - gains[best_known] * row
        known = [x for x, gain in zip(known, pool @ dual - 1, strict=True) if gain > -0.02]
        pull = 0.8 if use.sum() < before else pull / 2
    return [({x: n for x, n in zip(lengths.tolist(), row.tolist(), strict=True) if n}, times) for row, times in zip(basis, use.tolist(), strict=True)]


def rounded(counts: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """The fractional solution in whole numbers; what that leaves over is packed best fit."""
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    solution, out = fractional(counts, capacity), []
    whole = [(pattern, int(times + 1e-6)) for pattern, times in solution]
    once = [(pattern, 1) for pattern, times in sorted(solution, key=lambda x: -(x[1] % 1))]
    for pattern, wanted in whole + once:
        times = min(wanted, *(int(left[size]) // n for size, n in pattern.items()))
        if times:
            for size, n in pattern.items():
                left[size] -= n * times
            out.append((pattern, times))
    return out + best_fit(left)


def almost_full(counts: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """A plan of configurations that fill NEAR_BEST of the capacity, and best fit for the rest."""
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    total, lengths = np.maximum(left, 1), np.arange(capacity + 1)
    out = []
    for step in range(ROUNDS):
        if not left.any():
            break
        behind = left / total - max(0, 1 - step / (ROUNDS - 5))
        best, choice = price(np.where(left > 0, lengths * np.exp(0.002 * np.clip(behind, -1, 1)), 0))
        for length in np.flatnonzero(left)[::-1].tolist():
            wanted = -(-int(total[length]) // (ROUNDS - 10))
            while wanted > 0 and left[length]:
                pattern, room, spare = Counter({length: 1}), capacity - length, capacity * (1 - NEAR_BEST)
                while room and spare >= 0:
                    size = int(choice[room])
                    if size and left[size] > pattern[size]:
                        pattern[size] += 1
                        room -= size
                    else:
                        room -= 1
                        spare -= 1
                if spare < 0:
                    break
                times = min(wanted, *(int(left[size]) // n for size, n in pattern.items()))
                for size, n in pattern.items():
                    left[size] -= n * times
                out.append((dict(pattern), times))
                wanted -= times
    return out + best_fit(left)


def best_fit(left: np.ndarray) -> list[tuple[dict[int, int], int]]:
    """Longest pieces first, each kind into the fullest sequences that have room for it."""
    rooms: dict[int, list[tuple[dict[int, int], int]]] = {}
    for length in np.flatnonzero(left)[::-1].tolist():
        count = int(left[length])
        while count:
            room = min((x for x in rooms if x >= length), default=None)
            if room is None:
                each = (len(left) - 1) // length
                many = [(each, count // each), (count % each, 1)]
                for n, times in many:
                    if n and times:
                        rooms.setdefault(len(left) - 1 - n * length, []).append(({length: n}, times))
                break
            pattern, times = rooms[room].pop()
            used = min(times, count)
            if times > used:
                rooms[room].append((pattern, times - used))
            if not rooms[room]:
                del rooms[room]
            rooms.setdefault(room - length, []).append((pattern | {length: pattern.get(length, 0) + 1}, used))
            count -= used
    return [x for same in rooms.values() for x in same]


def places(plan: list[tuple[dict[int, int], int]]) -> dict[int, np.ndarray]:
    """For each length, rows of: first rank, pieces a sequence, first sequence, first offset."""
    rows: dict[int, list[tuple[int, int, int, int]]] = {}
    ranks: Counter = Counter()
    sequence = 0
    for pattern, times in plan:
        offset = 0
        for length, n in pattern.items():
            rows.setdefault(length, []).append((ranks[length], n, sequence, offset))
            ranks[length] += n * times
            offset += n * length
        sequence += times
    return {length: np.array(x) for length, x in rows.items()}


def _place(plan: dict[int, np.ndarray], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
        sequence, offset = np.empty(len(rank), np.int64), np.empty(len(rank), np.int64)
        for size in np.unique(length).tolist():
            at = np.flatnonzero(length == size)
            rows = plan[size]
            row = rows[np.searchsorted(rows[:, 0], rank[at], "right") - 1]
            number = rank[at] - row[:, 0]
            sequence[at] = row[:, 2] + number // row[:, 1]
            offset[at] = row[:, 3] + number % row[:, 1] * size
        kept = batch.select([x.split()[0] for x in PIECE.split(", ")])
        yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(sequence), pa.array(offset)], [*kept.schema.names, "sequence_id", "offset"])


def pack(docs: DataFrame, source: str, capacity: int = 2048, end: int = 0) -> DataFrame:
    """Pieces of all documents with the sequence and the place in it that each one takes.

    A document is its token ids and the id ``end``.  Only documents over ``capacity``
    tokens are cut; of their pieces only the first may be short.  Null texts are empty.
    """
    pieces = docs.select("doc_id", "text").mapInArrow(partial(_cut, source, capacity, end), PIECE)
    pieces = stored(pieces.withColumn("part", F.spark_partition_id()))
    counts = pieces.groupBy("length", "part").count()
    plan = configurations({x["length"]: x["n"] for x in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}, capacity)
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    own = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece"))
    ranked = pieces.withColumn("own", own).join(first, ["length", "part"]).withColumn("rank", F.col("own") - 1 + F.col("first"))
    return ranked.drop("own", "first", "part").mapInArrow(partial(_place, places(plan)), f"{PIECE}, sequence_id long, offset long")
