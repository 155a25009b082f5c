"""Near-duplicates against a comparison of all pairs, over small made-up documents."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm import near_dedup
from salesmart.llm.components import components


def shingles(text, size):
    words = text.lower().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_groups(texts, size, percent):
    """The smallest linked document of each one, by comparing all pairs."""
    sets = {i: shingles(x, size) for i, x in texts.items()}
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(texts)
    for n, i in enumerate(ids):
        for j in ids[n + 1 :]:
            common = len(sets[i] & sets[j])
            if common and 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in ids}


def edited(draw, words, times, vocabulary):
    """A copy with some words replaced or left out."""
    words = list(words)
    for at in draw.integers(0, len(words), times):
        words[at] = f"v{draw.integers(vocabulary)}" if draw.random() < 0.6 else ""
    return " ".join(words)


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_equal_those_of_all_pairs(spark, seed):
    draw = np.random.default_rng(seed)
    base = [f"w{x}" for x in draw.integers(0, 500, 160)]
    other = base[:70] + [f"o{x}" for x in draw.integers(0, 500, 90)]
    texts = {}
    for n in range(420):  # one large group, its similarities spread around the limit
        texts[len(texts)] = edited(draw, base, int(draw.integers(0, 16)), 3)
    for n in range(120):  # a second one that shares a long passage with the first
        texts[len(texts)] = edited(draw, other, int(draw.integers(0, 12)), 3)
    for n in range(40):  # copies of copies
        texts[len(texts)] = edited(draw, texts[int(draw.integers(len(texts)))].split(), 3, 50)
    ids = draw.permutation(5 * len(texts))[: len(texts)].tolist()
    texts = {i: x for i, x in zip(ids, texts.values(), strict=True)}
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string").repartition(4)
    found = {x.doc_id: x.component_id for x in near_dedup.near_groups(docs, 4, 80).collect()}
    expected = brute_groups(texts, 4, 80)
    assert len({*expected.values()}) > 50
    assert found == expected


def test_repeated_rows_and_ids(spark):
    one, two = (" ".join(f"{x}{i}" for i in range(30)) for x in "ab")
    rows = [(1, one), (1, one), (None, one), (2, one), (2, two), (3, None), (3, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted(map(tuple, near_dedup.drop_near_copies(docs).collect()), key=str)
    assert kept == sorted([(1, one), (2, two), (3, None), (None, "")], key=str)
    assert near_dedup.drop_near_copies(docs.where("false")).count() == 0


def test_passages_of_one_text_are_compared_in_one_round(spark, monkeypatch):
    draw = np.random.default_rng(3)
    words = [f"w{x}" for x in range(400)]
    texts = {0: " ".join(words)}
    for length in (310, 240, 187, 145, 113, 88, 68):  # made-up passages, each within the longer ones and linked with its copy only
        for copy in range(2):
            texts[len(texts)] = edited(draw, words[:length], copy, 50)
    rounds = []
    monkeypatch.setattr(near_dedup, "components", lambda links: rounds.append(1) or components(links))
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    found = {x.doc_id: x.component_id for x in near_dedup.near_groups(docs, 4, 80).collect()}
    assert found == brute_groups(texts, 4, 80)
    assert len(rounds) <= 2


def test_filter_keeps_all_wanted_rows_and_few_others(spark):
    rows = spark.range(20000).select(F.col("id").alias("doc"), F.col("id").cast("string").alias("text"))
    found = {x.doc for x in near_dedup._among(rows, rows.where("doc % 10 = 0")).collect()}
    assert found >= set(range(0, 20000, 10)) and len(found) < 2050
