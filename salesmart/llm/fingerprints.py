"""Document fingerprints by consistent weighted sampling.

A document is a bag of word shingles, each weighted by how often it occurs.  For each of
64 samples a shingle draws r and c from gamma distributions (shape 2) and b uniformly, all
from its hash.  A weight w then falls on the step t = floor(ln w / r + b), and the shingle
with the least ln c - r (t - b) - r is the sample, together with t.  Two documents agree in
a sample with the probability of their generalised Jaccard similarity: the sum of the
smaller weights over the sum of the larger ones.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.shingles import counted_shingles
from salesmart.llm.text import blocks, flat_bytes, mix

SAMPLES = 64
SIZE = 3
"""Words in a shingle."""

_draws = np.random.default_rng(11)
_orders = _draws.integers(0, 2**63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Values of the gamma distribution with shape 2, all equally likely.
GAMMA = np.sort(_draws.gamma(2, 1, (1 << 16, 64)), axis=0).mean(1)
R = GAMMA[128::256]
B = (np.arange(256) + 0.5) / 256
#: Scores are whole numbers that leave 24 low bits for the sample's name.
UNIT, SHIFT = float(1 << 30), float(1 << 6)


def _packed(values: np.ndarray) -> np.ndarray:
    return (np.clip(values + SHIFT / 2, 0, SHIFT - 1e-6) * UNIT).astype(np.uint64) << np.uint64(24)


LOG_C = _packed(np.log(GAMMA))
FIRST_STEP = _packed((R[:, None] * (B - 1)).ravel())


def samples(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A row of 16-bit samples for each text; zeros for a text without words."""
    hashes, weights, edges = counted_shingles(data, bounds, SIZE)
    full = np.flatnonzero(np.diff(edges))
    out = np.zeros((len(bounds) - 1, SAMPLES), np.uint16)
    if not len(full):
        return out
    name = mix(hashes) & np.uint64(0xFFFFFF)
    heavy = np.flatnonzero(weights > 1)
    log_weight = np.log(weights[heavy])
    for i, order in enumerate(_orders):
        drawn = hashes * order
        c, rb = (drawn >> np.uint64(48)).astype(np.int64), (drawn >> np.uint64(32)).astype(np.int64) & 0xFFFF
        score = LOG_C[c] + FIRST_STEP[rb] + name
        if len(heavy):
            r, b = R[rb[heavy] >> 8], B[rb[heavy] & 255]
            step = np.floor(log_weight / r + b)
            named = (name[heavy] + step.astype(np.uint64) * np.uint64(0x9E3779)) & np.uint64(0xFFFFFF)
            score[heavy] = LOG_C[c[heavy]] + _packed(-r * (step - b) - r) + named
        least = np.minimum.reduceat(score, edges[full]) & np.uint64(0xFFFFFF)
        out[full, i] = 1 + mix(least) % np.uint64(0xFFFF)
    return out


def _compare(others: Sequence[str], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, ("text", *others)):
        texts = pa.concat_arrays([block.column(x).cast(pa.large_string()).fill_null("") for x in ("text", *others)]).dictionary_encode()
        found = samples(*flat_bytes(texts.dictionary))[texts.indices.to_numpy()].reshape(1 + len(others), block.num_rows, SAMPLES)
        written = [pa.array([x.tobytes().hex() for x in rows.astype(">u2")], pa.string()) for rows in found]
        alike = [pa.array((found[0] == rows).mean(1)) for rows in found[1:]]
        kept = [x for x in block.schema.names if x not in ("text", *others)]
        names = ["fingerprint", *(f"{x}_fingerprint" for x in others), *(f"near_{x}" for x in others)]
        yield pa.RecordBatch.from_arrays([*(block.column(x) for x in kept), *written, *alike], [*kept, *names])


def compare_fingerprints(docs: DataFrame, others: Sequence[str] = ()) -> DataFrame:
    """The fingerprint of each ``text``, and of each column in ``others`` with its likeness (0 to 1).

    These take the place of the text columns; other columns stay.  Fingerprints are
    hexadecimal, four digits a sample.  A-Z count as a-z.  Null texts are empty; texts
    without words are alike, and unlike all others.
    """
    added = [("fingerprint", "string"), *((f"{x}_fingerprint", "string") for x in others), *((f"near_{x}", "double") for x in others)]
    kept = docs.drop("text", *others, *(name for name, _ in added))
    schema = kept.withColumns({name: F.lit(None).cast(kind) for name, kind in added}).schema
    return docs.select(*kept.columns, "text", *others).mapInArrow(partial(_compare, others), schema)
