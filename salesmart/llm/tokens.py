"""Token ids, token counts and encode-decode round trips of all documents.

``source`` is the text of a tokenizer file; the tasks get it from the driver, so
executors need no copy of the file.  Null texts are empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from salesmart.llm.bpe import vocabulary
from salesmart.llm.text import blocks, flat_bytes
from salesmart.llm.transducer import transducer

TEXT_BYTES = 4 << 20
"""Text whose chunks are encoded together."""


def _round_trip(source: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, size=TEXT_BYTES):
        own = vocabulary(source)
        ids, bounds = own.encode(block.column("text").to_pylist())
        data = ids.astype("<u4").tobytes()
        places = (4 * bounds).tolist()
        encoded = [hashlib.sha256(data[a:b]).hexdigest() for a, b in zip(places, places[1:], strict=False)]
        decoded = [hashlib.sha256(x).hexdigest() for x in own.decode(ids, bounds)]
        columns = [pa.array(x) for x in (np.diff(bounds), encoded, decoded)]
        yield pa.RecordBatch.from_arrays([block.column("doc_id").cast(pa.int64()), *columns], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def round_trip_report(docs: DataFrame, source: str) -> DataFrame:
    """Number of tokens, a digest of their ids, and a digest of the text they decode to."""
    return docs.select("doc_id", "text").mapInArrow(partial(_round_trip, source), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _count(source: str, limit: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, size=TEXT_BYTES):
        tokens = transducer(source).counts(block.column("text").to_pylist())
        size = np.diff(flat_bytes(block.column("text"))[1])
        yield pa.RecordBatch.from_arrays([block.column("doc_id").cast(pa.int64()), *map(pa.array, (size, tokens, tokens > limit))], ["doc_id", "n_bytes", "n_tokens", "over_limit"])


def token_counts(docs: DataFrame, source: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of each document, and whether it has more than ``limit`` tokens."""
    return docs.select("doc_id", "text").mapInArrow(partial(_count, source, limit), "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
