"""Word shingles of many texts at once."""

from __future__ import annotations

import numpy as np

from salesmart.llm.text import LOWER_VALUES, mix, part_hashes, prefix_sums, ranges, word_bounds, word_hashes


def counted_shingles(data: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingle hashes text by text, how often each occurs, and where each text's begin.

    A-Z count as a-z.  A text with fewer words than ``size`` has its whole sequence as
    one shingle; a text without words has none.
    """
    starts, ends, edges = word_bounds(data, bounds)
    words = prefix_sums(word_hashes(data, LOWER_VALUES, starts, ends))
    count = np.diff(edges)
    number = np.where(count > 0, np.maximum(count - size + 1, 1), 0)
    first = ranges(edges[:-1], number)
    text = np.repeat(np.arange(len(count)), number)
    hashes = part_hashes(words, first, np.minimum(first + size, edges[1:][text]))
    order = np.argsort(mix(hashes + text.astype(np.uint64)))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(text), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    head = np.flatnonzero(new)
    times = np.diff(np.append(head, len(text)))
    hashes, text = hashes[head], text[head]
    order = np.argsort(text, kind="stable")
    return hashes[order], times[order], np.searchsorted(text[order], np.arange(len(bounds)))
