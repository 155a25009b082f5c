"""Merging of neighbouring symbols in the order of an agenda."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from heapq import heapify, heappop, heappush


def merge_by_agenda(symbols: list[Hashable], found: Callable[[Hashable, Hashable], tuple[float, Hashable] | None]) -> list[Hashable]:
    """The symbols left after all merges, the lowest-ranked pair first and of equal ones the leftmost.

    ``found`` gives a pair's rank and what it becomes, or None.  The time grows with
    n log n, also for a single very long word.
    """
    size = len(symbols)
    symbols, after, before = [*symbols], [*range(1, size + 1)], [*range(-1, size - 1)]
    agenda = []
    for i, pair in enumerate(zip(symbols, symbols[1:], strict=False)):
        if merge := found(*pair):
            agenda.append((merge[0], i, *pair, merge[1]))
    heapify(agenda)
    while agenda:
        _, i, left, right, merged = heappop(agenda)
        j = after[i]
        if j == size or symbols[i] != left or symbols[j] != right:
            continue  # one of the two has become part of another symbol
        symbols[i], symbols[j] = merged, None
        j = after[i] = after[j]
        if j < size:
            before[j] = i
            if merge := found(merged, symbols[j]):
                heappush(agenda, (merge[0], i, merged, symbols[j], merge[1]))
        j = before[i]
        if j >= 0 and (merge := found(symbols[j], merged)):
            heappush(agenda, (merge[0], j, symbols[j], merged, merge[1]))
    return [x for x in symbols if x is not None]
