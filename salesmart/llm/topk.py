"""Exact top-k search by distributed histogram selection.

Every vector is scored against every query.  Rounds of histograms, summed over all tasks,
narrow down each query's k-th largest score until it is known exactly; a last pass keeps
what lies above it, and of the ties on it those with the smallest ids.  Queries are taken
in blocks of bounded size, so a task's memory and what is sent to it don't grow.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 2048
"""Queries that are searched together, on average."""
BINS = 1024
ROWS = 2048


def matrix(column: pa.Array) -> np.ndarray:
    """Whole-number vectors as rows of doubles; shorter vectors end in zeros."""
    sizes = pc.list_value_length(column).to_numpy()
    flat = pc.list_flatten(column).to_numpy()
    out = np.zeros((len(column), int(sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = flat
    return out


def scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products."""
    width = min(queries.shape[1], vectors.shape[1])
    queries, vectors = queries[:, :width], vectors[:, :width]
    if width * np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) < 2**53:
        return (queries @ vectors.T).astype(np.int64)
    return queries.astype(np.int64) @ vectors.astype(np.int64).T


def _scored(ids: np.ndarray, queries: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Scores of a few candidates at a time, their ids, and which pairs count."""
    for batch in batches:
        for first in range(0, batch.num_rows, ROWS):
            part = batch.slice(first, ROWS)
            own = part.column("vec_id").to_numpy()
            yield scores(queries, matrix(part.column("vector"))), own, ids[:, None] != own


def _histogram(ids: np.ndarray, queries: np.ndarray, low: np.ndarray, span: int, width: int, need: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the scores in [low, low + span) by bins of ``width``, from the highest bin as far as they can matter."""
    counts = np.zeros((len(ids), BINS), np.int64)
    for score, _, valid in _scored(ids, queries, batches):
        over = score - low[:, None]
        valid &= (over >= 0) & (over < span)
        place = over // width
        counts += np.bincount((place + np.arange(len(ids))[:, None] * BINS)[valid], minlength=counts.size).reshape(counts.shape)
    above = np.cumsum(counts[:, ::-1], 1)[:, ::-1] - counts
    query, place = np.nonzero((counts > 0) & (above < need[:, None]))
    yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(place), pa.array(counts[query, place])], ["query", "bin", "n"])


def _winners(ids: np.ndarray, queries: np.ndarray, least: np.ndarray, ties: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs over the k-th score, and this task's first ties on it."""
    found, tied = [], []
    for score, own, valid in _scored(ids, queries, batches):
        for out, chosen in ((found, valid & (score > least[:, None])), (tied, valid & (score == least[:, None]))):
            query, at = np.nonzero(chosen)
            out.append(np.stack([query, own[at], score[query, at]]))
        tied = [np.concatenate(tied, 1)]
        tied[0] = tied[0][:, np.lexsort((tied[0][1], tied[0][0]))]
        query = tied[0][0]
        tied[0] = tied[0][:, np.arange(len(query)) - np.searchsorted(query, query) < ties[query]]
    if found:
        query, own, score = np.concatenate([*found, *tied], 1)
        yield pa.RecordBatch.from_arrays([pa.array(ids[query]), pa.array(own), pa.array(score)], ["query_id", "vec_id", "score"])


def _search(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int, bound: int) -> DataFrame:
    low, need = np.full(len(ids), -bound), np.full(len(ids), k)
    span = 2 * bound + 1
    while True:
        width = -(-span // BINS)
        counts = vectors.mapInArrow(partial(_histogram, ids, queries, low, span, width, need), "query long, bin long, n long")
        counts = counts.groupBy("query", "bin").agg(F.sum("n").alias("n"))
        above = F.sum("n").over(Window.partitionBy("query").orderBy(F.desc("bin"))) - F.col("n")
        wanted = F.element_at(F.lit(need.tolist()), F.col("query").cast("int") + 1)
        last = counts.withColumn("above", above).where(F.col("above") < wanted).groupBy("query").agg(F.min_by(F.struct("bin", "above"), "bin").alias("x"))
        for query, (place, before) in last.collect():  # a row for each query of the block
            low[query] += place * width
            need[query] -= before
        if width == 1:
            return vectors.mapInArrow(partial(_winners, ids, queries, low, need), "query_id long, vec_id long, score long")
        span = width


def top_scores(vectors: DataFrame, is_query: Callable[[Column], Column], k: int = 5, scale: int = 256) -> DataFrame:
    """The k rows with the highest inner product for each query: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and embedding; components count as floor(scale * x).  Ties go
    to the smaller vec_id.  Rows without an id, and vectors that are null or hold null
    or non-finite components, take no part.  Rows that share a query's id are that query,
    not its candidates.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    vectors = vectors.where(F.col("vec_id").isNotNull() & usable).select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector"))
    queries = vectors.where(is_query(F.col("vec_id"))).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    longest, many = vectors.agg(F.max(length)).first()[0] or 0, queries.count()
    empty = vectors.sparkSession.createDataFrame([], "query_id long, vec_id long, score long")
    found = empty
    blocks = -(-many // BLOCK)
    for block in range(blocks):
        chosen = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if chosen.num_rows:
            found = found.union(_search(vectors, chosen["vec_id"].to_numpy(), matrix(chosen["vector"].combine_chunks()), k, int(longest**2) + 1))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
