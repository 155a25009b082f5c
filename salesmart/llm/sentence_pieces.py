"""Encoding and decoding with SentencePiece vocabularies of the merge type.

Every pair of neighbouring symbols that makes a piece of the vocabulary is on an agenda,
ordered by the piece's score; the best is merged and its new neighbours join the agenda.
Characters that no piece has become their bytes.

In these vocabularies a space mark only begins a piece, so no merge crosses the start
of a word, and a word that has been encoded once needs no second agenda.  The words a
Python worker remembers are bounded in number and length.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from salesmart.llm.agenda import merge_by_agenda
from salesmart.llm.text import blocks, flat_bytes

MARK = "▁"
"""Stands for a space."""
WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
REMEMBERED, LONGEST = 300_000, 100
"""Words that a worker remembers, and the characters one of them has at most."""
TEXT_BYTES = 4 << 20
"""Text whose words are looked up together."""
NEVER = float("inf")
MERGE_TYPE, NORMAL, BYTE = 2, 1, 6
"""Numbers of the model's and the pieces' kinds in the file format."""


class Words(dict):
    """What each word of a text (with plain spaces) becomes: number of ids, ids as text, and decoded characters."""

    def __init__(self, model: PieceModel) -> None:
        self.model = model

    def __missing__(self, word: str) -> tuple[int, str, str]:
        ids = self.model.merged(word.replace(" ", MARK))
        found = len(ids), ",".join(map(str, ids)), self.model.pieces_text(ids)
        if len(word) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = found
        return found


class PieceModel:
    """Encoder and decoder for one model file, given as its bytes."""

    def __init__(self, source: bytes) -> None:
        spec = sentencepiece_model_pb2.ModelProto.FromString(source)
        normalizer, trainer = spec.normalizer_spec, spec.trainer_spec
        normal = {x.piece: -x.score for x in spec.pieces if x.type == NORMAL}
        if (
            trainer.model_type != MERGE_TYPE or not trainer.byte_fallback or trainer.treat_whitespace_as_suffix
            or normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces or not normalizer.escape_whitespaces
            or any(x.type not in (NORMAL, BYTE) for x in spec.pieces[3:]) or any(re.search(f"[^{MARK}]{MARK}", x) for x in normal)
        ):
            raise ValueError("only merge-type models with byte fallback and unchanged text are supported")
        self.prefix = MARK if normalizer.add_dummy_prefix else ""
        self.rank = normal
        self.ids = {x.piece: i for i, x in enumerate(spec.pieces) if x.type == NORMAL}
        self.byte_ids = [i for i, x in enumerate(spec.pieces) if x.type == BYTE]
        self.byte_of = {x: bytes([i]) for i, x in enumerate(self.byte_ids)}
        self.pieces = [x.piece.replace(MARK, " ") if x.type == NORMAL else "" for x in spec.pieces]
        self.unknown = trainer.unk_id
        self.pieces[self.unknown] = trainer.unk_surface
        self.words = Words(self)

    def marked(self, text: str) -> list[str]:
        """The words of a text, with marks for spaces."""
        return WORD.findall(self.prefix + text.replace(" ", MARK)) if text else []

    def merged_short(self, word: str) -> list[str]:
        """The pieces of one word; its agenda is a list in the order of the pairs, quick to search while short."""
        rank, never, symbols = self.rank.get, NEVER, [*word]
        agenda = [rank(a + b, never) for a, b in zip(word, word[1:], strict=False)]
        while agenda and (least := min(agenda)) < never:
            i = agenda.index(least)
            merged = symbols[i] = symbols[i] + symbols.pop(i + 1)
            del agenda[i]
            if i < len(agenda):
                agenda[i] = rank(merged + symbols[i + 1], never)
            if i:
                agenda[i - 1] = rank(symbols[i - 1] + merged, never)
        return symbols

    def merged(self, word: str) -> list[int]:
        """The ids of one word."""
        rank = self.rank
        if len(word) <= LONGEST:
            pieces = self.merged_short(word)
        else:
            pieces = merge_by_agenda(word, lambda left, right: (rank[left + right], left + right) if left + right in rank else None)
        out = [*map(self.ids.get, pieces)]
        if None not in out:
            return out
        out = []
        for piece in pieces:
            if piece in self.ids:
                out.append(self.ids[piece])
            else:
                out.extend(self.byte_ids[x] for x in piece.encode())
        return out

    def encode(self, text: str | None) -> list[int]:
        return [x for word in self.marked(text or "") for x in self.merged(word)]

    def pieces_text(self, ids: list[int]) -> str:
        """The characters of all pieces; bytes that make no character become replacement characters."""
        if self.byte_of.keys().isdisjoint(ids):
            return "".join(map(self.pieces.__getitem__, ids))
        parts, held = [], b""
        for x in ids:
            if x in self.byte_of:
                held += self.byte_of[x]
                continue
            if held:
                parts.append(_characters(held))
                held = b""
            parts.append(self.pieces[x])
        return "".join([*parts, _characters(held)])

    def decode(self, ids: list[int]) -> str:
        """The text of the ids, without the space that encoding puts in front."""
        text = self.pieces_text(ids)
        first = next((x for x in ids if self.pieces[x] or x in self.byte_of), self.unknown)
        return text[1:] if self.prefix and first != self.unknown and self.pieces[first].startswith(" ") else text


def _characters(data: bytes) -> str:
    """UTF-8 characters, and one replacement character for every other byte."""
    return "".join(x if x < "\udc80" or x > "\udcff" else "�" for x in data.decode(errors="surrogateescape"))


@lru_cache(maxsize=2)
def piece_model(source: bytes) -> PieceModel:
    """The compiled model; a Python worker keeps it for its next tasks."""
    return PieceModel(source)


def _words(texts: pa.Array, prefix: bool) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of all texts, with plain spaces, and where each text's begin."""
    data, bounds = flat_bytes(pc.replace_substring(texts, MARK, " "))
    if prefix:
        filled = np.diff(bounds) > 0
        data = np.insert(data, bounds[:-1][filled], 32)
        bounds = bounds + np.append(0, np.cumsum(filled))
    begins = data == 32
    begins[1:] &= data[:-1] != 32
    begins[bounds[:-1][np.diff(bounds) > 0]] = True
    starts = np.append(np.flatnonzero(begins), len(data))
    words = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data))
    return words.dictionary_encode(), np.searchsorted(starts, bounds)


def _digests(parts: list[str], words: pa.DictionaryArray, edges: np.ndarray, between: str, first: int) -> list[str]:
    """A digest of each text, put together from what its words became, from its character ``first`` on."""
    texts = pc.binary_join(pa.LargeListArray.from_arrays(pa.array(edges), pa.array(parts, pa.large_string()).take(words.indices)), pa.scalar(between, pa.large_string()))
    return [hashlib.sha256(x.as_buffer()[first:] if first else x.as_buffer()).hexdigest() for x in texts]


def _round_trip(source: bytes, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    model = piece_model(source)
    for block in blocks(batches, size=TEXT_BYTES):
        words, edges = _words(block.column("text").fill_null(""), bool(model.prefix))
        found = [model.words[x] for x in words.dictionary.to_pylist()]
        count = np.array([x[0] for x in found], np.int64)[words.indices.to_numpy()] if found else np.zeros(0, np.int64)
        columns = [
            np.diff(np.append(0, np.cumsum(count))[edges]),
            _digests([x[1] for x in found], words, edges, ",", 0),
            _digests([x[2] for x in found], words, edges, "", len(model.prefix)),
        ]
        yield pa.RecordBatch.from_arrays([block.column("doc_id").cast(pa.int64()), *map(pa.array, columns)], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def piece_report(docs: DataFrame, source: bytes) -> DataFrame:
    """Number of tokens, a digest of their ids, and a digest of the text they decode to.

    Null texts are empty.  Rows with the same id are reported one by one.
    """
    return docs.select("doc_id", "text").mapInArrow(partial(_round_trip, source), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _differing(source: bytes, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    model, library = piece_model(source), SentencePieceProcessor(model_proto=source)
    for batch in batches:
        texts = [x or "" for x in batch.column("text").to_pylist()]
        own, expected = [model.encode(x) for x in texts], library.encode(texts, num_threads=1)
        wrong = [a != b or model.decode(a) != c for a, b, c in zip(own, expected, library.decode(expected, num_threads=1), strict=True)] if texts else []
        yield batch.filter(pa.array(wrong, pa.bool_()))


def differing_documents(docs: DataFrame, source: bytes) -> DataFrame:
    """Documents (doc_id, text) that the sentencepiece library encodes or decodes otherwise: none are expected."""
    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(partial(_differing, source), docs.schema)
