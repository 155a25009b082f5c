"""Periodic runs against a search of every period at every place."""

import hashlib

import numpy as np
import pytest

from salesmart.llm import periods


def brute_runs(words):
    """(start, length, period) of all runs, in order of start and period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                length = i + period - start
                if length >= max(6, 4 * period):
                    found.setdefault((start, length), period)
                start = i + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up_texts():
    draw = np.random.default_rng(4)
    texts = [[], ["one"], ["a"] * 5, ["a"] * 6, ["a"] * 700, ["a", "b"] * 90 + ["a"], ["x", *["a", "b", "a"] * 4]]
    for n in draw.integers(1, 400, 120).tolist():
        words = draw.choice([*"abc"] if n % 2 else [f"w{x}" for x in range(30)], n).tolist()
        for _ in range(3):
            at, period = draw.integers(0, n), draw.integers(1, n // 4 + 2)
            words[at : at + 5 * period] = (words[at : at + period] * 5)[: len(words[at : at + 5 * period])]
        texts.append(words)
    return texts


@pytest.mark.parametrize(("tile", "octaves"), [(1 << 18, 13), (64, 2), (256, 1)])
def test_fragments_make_all_runs(monkeypatch, tile, octaves):
    """Whatever the tiles' size, stitched fragments are the runs."""
    monkeypatch.setattr(periods, "TILE", tile)
    monkeypatch.setattr(periods, "OCTAVES", octaves)
    texts = made_up_texts()
    numbers = {x: i for i, x in enumerate({x for words in texts for x in words})}
    words = periods.mix(np.array([numbers[x] + 1 for words in texts for x in words], np.uint64))
    edges = np.cumsum([0, *map(len, texts)])
    pieces = sorted(zip(*(x.tolist() for x in periods.fragments(words, edges)), strict=True))
    stitched = {}
    for doc, period, start, stop in pieces:
        runs = stitched.setdefault((doc, period), [])
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], stop)
        else:
            runs.append([start, stop])
    found = {i: [] for i in range(len(texts))}
    for (doc, period), runs in stitched.items():
        found[doc] += [(a, b - a + period, period) for a, b in runs if b - a >= max(3 * period, 6 - period)]
    assert {i: sorted(x) for i, x in found.items()} == {i: brute_runs(x) for i, x in enumerate(texts)}


def test_run_report(spark):
    texts = dict(enumerate(made_up_texts()))
    rows = [(i, "\t ".join(x), 1) for i, x in texts.items()] + [(1000, None, 1)]
    texts[1000] = []
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int").repartition(3)
    for row in periods.run_report(docs).collect():
        words = texts[row.doc_id]
        runs = brute_runs(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        best = min(runs, key=lambda x: (-x[1], x[0], x[2]), default=(None, None, None))
        digests = ["".join(f"{a},{b},{c}\n" for a, b, c in runs), " ".join(x for i, x in enumerate(words) if i not in gone)]
        assert row[1:] == (len(runs), *best, 1000 * best[1] // best[2] if runs else None, *(hashlib.sha256(x.encode()).hexdigest() for x in digests))
    assert periods.run_report(docs.where("false")).count() == 0
