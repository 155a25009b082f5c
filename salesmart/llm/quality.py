"""A text quality classifier: Naive Bayes features with a linear support vector machine.

A text is the set of its byte trigrams, hashed to 65,536 features, and one feature for the
share of its words that only repeat the word before.  Each feature present counts as the log ratio of its
smoothed frequencies in the two classes; a linear hinge-loss model over these values is
fitted by dual coordinate descent.  A logistic curve, fitted on rows that the model hasn't
seen, turns its margin into a score from 0 to 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.text import BYTE_VALUES, blocks, flat_bytes, part_hashes, prefix_sums, word_bounds

TRIGRAMS = 1 << 16
FEATURES = TRIGRAMS + 16
SAMPLE_ROWS = 8_000
"""Labelled rows the model is fitted on, at most; a fifth of them fit the curve."""
PASSES = 10
COST = 1.0


class Model(NamedTuple):
    weights: np.ndarray
    slope: float
    shift: float


def features(data: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
    """The features present in each text, in order."""
    starts, ends, edges = word_bounds(data, bounds)
    words = part_hashes(prefix_sums(BYTE_VALUES[data]), starts, ends)
    padded = np.append(data, np.zeros(2, np.uint8)).astype(np.uint32)
    codes = (padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:]) * np.uint32(0x9E3779B1) >> np.uint32(16)
    for a, b, first, last in zip(bounds.tolist(), bounds[1:].tolist(), edges.tolist(), edges[1:].tolist(), strict=False):
        present = np.zeros(FEATURES, bool)
        present[codes[a : max(a, b - 2)]] = True
        if last > first + 1:
            repeated = np.count_nonzero(words[first + 1 : last] == words[first : last - 1]) / (last - first - 1)
            present[TRIGRAMS + int(np.ceil(15 * repeated))] = True
        yield np.flatnonzero(present)


def fit(rows: list[np.ndarray], good: np.ndarray) -> Model:
    """The model for feature sets and their labels; with one label only, its share is the score."""
    share = (good.sum() + 1) / (len(good) + 2)
    constant = Model(np.zeros(FEATURES), 0.0, float(np.log(share / (1 - share))))
    apart = np.arange(len(rows)) % 5 == 0
    if any(len({*good[x].tolist()}) < 2 for x in (apart, ~apart)):
        return constant
    counts = np.ones((2, FEATURES))
    for i in np.flatnonzero(~apart):
        counts[int(good[i]), rows[i]] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())

    sides = np.where(good, 1.0, -1.0)
    norms = [float(np.sqrt((ratio[x] ** 2).sum())) or 1.0 for x in rows]
    cost = np.where(good, COST / share, COST / (1 - share)) / 2
    weights, dual = np.zeros(FEATURES), np.zeros(len(rows))
    order, shuffle = np.flatnonzero(~apart), np.random.default_rng(5)
    for _ in range(PASSES):
        shuffle.shuffle(order)
        for i in order.tolist():
            x, values = rows[i], ratio[rows[i]] / norms[i]
            gradient = sides[i] * (weights[x] @ values) - 1
            changed = min(max(dual[i] - gradient, 0.0), cost[i])  # rows have unit length
            if changed != dual[i]:
                weights[x] += (changed - dual[i]) * sides[i] * values
                dual[i] = changed

    margin = np.array([weights[rows[i]] @ ratio[rows[i]] / norms[i] for i in np.flatnonzero(apart)])
    target = np.where(good[apart], 1 - 1 / (good[apart].sum() + 2), 1 / ((~good[apart]).sum() + 2))
    design, curve = np.stack([margin, np.ones(len(margin))], 1), np.array([1.0, 0.0])
    for _ in range(50):
        likely = 1 / (1 + np.exp(-np.clip(design @ curve, -30, 30)))
        curve += np.linalg.solve((design.T * (likely * (1 - likely))) @ design + 1e-3 * np.eye(2), design.T @ (target - likely) - 1e-3 * curve)
    return Model(np.stack([weights * ratio, ratio**2]), float(curve[0]), float(curve[1]))


def scores(model: Model, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    out = np.zeros(len(bounds) - 1)
    if model.weights.ndim == 2:
        for i, x in enumerate(features(data, bounds)):
            total, square = model.weights[:, x].sum(1)
            out[i] = total / (np.sqrt(square) or 1.0)
    return 1 / (1 + np.exp(-np.clip(model.slope * out + model.shift, -30, 30)))


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, good = [], []
    for block in blocks(batches):
        rows.extend(features(*flat_bytes(block.column("text"))))
        good.extend(block.column("good").to_pylist())
    model = fit(rows, np.array(good, bool))
    weights = pa.array([np.atleast_2d(model.weights).ravel()], pa.list_(pa.float64()))
    yield pa.RecordBatch.from_arrays([weights, pa.array([model.slope]), pa.array([model.shift])], ["weights", "slope", "shift"])


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """A model from the texts of labelled documents.

    ``labels`` has doc_id and quality (1: good).  Of more than SAMPLE_ROWS labelled
    documents, a pseudo-random choice by id is used.
    """
    labels = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg((F.max("quality") > 0).alias("good"))
    order = F.xxhash64("doc_id")
    chosen = F.broadcast(labels.orderBy(order, "doc_id").limit(SAMPLE_ROWS))  # bounded
    texts = docs.select("doc_id", "text").join(chosen, "doc_id").select(order.alias("place"), "text", "good")
    fitted = texts.repartition(1).sortWithinPartitions("place", "text").select("text", "good").mapInArrow(_train, "weights array<double>, slope double, shift double").first()
    if fitted is None:
        return fit([], np.zeros(0, bool))
    weights = np.array(fitted["weights"])
    return Model(weights if len(weights) == FEATURES else weights.reshape(2, FEATURES), fitted["slope"], fitted["shift"])


def add_score(docs: DataFrame, model: Model, name: str = "score") -> DataFrame:
    """``docs`` with one more column: how likely the text is good, from 0 to 1."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            yield block.append_column(name, pa.array(scores(model, *flat_bytes(block.column("text")))))

    return docs.mapInArrow(score, docs.withColumn(name, F.lit(0.0)).schema)


def held_out(folds: int = 5) -> Column:
    """Whether a document is kept from training: one fold of its id's checksum."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds == 0


def quality_report(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from ``threshold`` on) for each document."""
    model = train(docs, labels.where(~held_out()))
    scored = add_score(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``, by a model of the labelled ones."""
    rows = docs.select(F.struct("*").alias("row"), F.col("text"))
    return add_score(rows, train(docs, labels.where(~held_out()))).where(F.col("score") >= threshold).select("row.*")
