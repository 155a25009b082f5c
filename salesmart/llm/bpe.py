"""Byte-pair encoding of whole corpora, many words at a time.

A vocabulary is compiled from a tokenizer file's JSON text.  Texts are cut at ASCII
white space, which no token spans; each different chunk of a batch is normalised, split
and merged once.  Merging keeps the symbols of all words in one flat array and works in
rounds: binary search in the sorted pair keys finds every neighbouring pair's rank, and
each word merges its lowest-ranked pair, until no word has a pair left.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import count, islice

import numpy as np
import regex

from salesmart.llm.agenda import merge_by_agenda
from salesmart.llm.text import ranges

REMEMBERED = 400_000
"""Chunks that a worker remembers before it starts anew."""
LONG = 300
"""Bytes of a word that is merged by an agenda of its own."""

#: ASCII white space before a chunk belongs to it, as some vocabularies have tokens with a leading space.
CHUNK = re.compile(rb"[\t-\r ]*[^\t-\r ]+|[\t-\r ]+")
#: White space outside ASCII can join the white space around it.
WIDE_SPACE = re.compile("[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
#: How byte-level vocabularies with a leading space split a text.
LEADING_SPACE = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(x) if x in plain else chr(next(others)) for x in range(256)]


class Vocabulary:
    """Encoder and decoder for one byte-level BPE tokenizer file."""

    def __init__(self, source: str) -> None:
        spec = json.loads(source)
        model = spec["model"]
        ids = model["vocab"]
        self.suffix = model["end_of_word_suffix"] or ""
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.specials = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        steps = (spec["normalizer"] or {}).get("normalizers", [])
        self.kinds = {x["type"] for x in steps}
        splits = [x["pattern"]["Regex"] for x in spec["pre_tokenizer"].get("pretokenizers", []) if x["type"] == "Split"]
        self.keeps_space = not splits
        self.forget()
        self.pattern = regex.compile((splits[0] if splits else LEADING_SPACE).replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))

        symbols = byte_symbols()
        self.first = np.array([ids[x] for x in symbols], np.int64)
        self.last = np.array([ids[x + self.suffix] for x in symbols], np.int64)
        merges = [x.split(" ") if isinstance(x, str) else x for x in model["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = np.append(keys[order], 2**63 - 1), np.append(order, -1)
        self.merged = np.array([ids[a + b] for a, b in merges], np.int64)

        tokens = [""] * (max([*ids.values(), *self.special.values()]) + 1)
        for token, number in (ids | self.special).items():
            tokens[number] = token
        if spec["decoder"]:  # byte-level: the tokens' own bytes
            values = {x: i for i, x in enumerate(symbols)}
            parts = [token.encode() if token in self.special else bytes(values[c] for c in token) for token in tokens]
        else:  # the tokens as they are written, with spaces between them
            parts = [f"{token} ".encode() for token in tokens]
        self.spaced = not spec["decoder"]
        self.token_bytes = parts
        self.part_at = np.append(0, np.cumsum([len(x) for x in parts]))
        self.parts = np.frombuffer(b"".join(parts), np.uint8)

    def chunks(self, text: str) -> list[bytes]:
        """Parts of the text that are encoded independently; special tokens are parts of their own."""
        if self.specials and "<" in text and len(pieces := self.specials.split(text)) > 1:
            return [x for i, piece in enumerate(pieces) for x in ([b"\0" + piece.encode()] if i % 2 else self.chunks(piece))]
        if not self.keeps_space:
            return text.encode().split()
        return CHUNK.findall(text.encode()) if text.isascii() or not WIDE_SPACE.search(text) else [text.encode()]

    def words(self, chunk: bytes) -> list[bytes]:
        """The parts of a chunk within which tokens are merged."""
        text = chunk.decode()
        if "NFC" in self.kinds:
            text = unicodedata.normalize("NFC", text)
        if "Lowercase" in self.kinds:
            text = text.replace("Σ", "σ").lower()  # lower() alone looks at a sigma's neighbours
        return [x.encode() for x in self.pattern.findall(text)]

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in one array, and where each word's begin; no word is empty."""
        size = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum(size)
        ids = self.first[data]
        ids[ends - 1] = self.last[data[ends - 1]]
        word = np.repeat(np.arange(len(words)), size)
        done = []
        if (size > LONG).any():  # rounds would read these again for each of their many merges
            for i in np.flatnonzero(size > LONG):
                merged = merge_by_agenda(ids[ends[i] - size[i] : ends[i]].tolist(), lambda left, right: self.pairs.get(left << 32 | right))
                done.append((np.full(len(merged), i), np.array(merged)))
            ids, word = ids[size[word] <= LONG], word[size[word] <= LONG]
        while len(ids):
            pairs = ids[:-1] << 32 | ids[1:]
            found = np.searchsorted(self.keys, pairs)
            rank = np.where((self.keys[found] == pairs) & (word[:-1] == word[1:]), self.ranks[found], len(self.merged))
            rank = np.append(rank, len(self.merged))
            begins = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            least = np.repeat(np.minimum.reduceat(rank, begins), np.diff(np.append(begins, len(ids))))
            active = least < len(self.merged)
            done.append((word[~active], ids[~active]))
            ids, word, rank, least = ids[active], word[active], rank[active], least[active]
            hit = rank == least
            if (hit[1:] & hit[:-1]).any():  # a pair of equal symbols can overlap the next: take every other one
                at = np.flatnonzero(hit)
                start = np.append(True, np.diff(at) > 1)
                hit[at[(np.arange(len(at)) - np.flatnonzero(start)[np.cumsum(start) - 1]) % 2 == 1]] = False
            ids[hit] = self.merged[rank[hit]]
            keep = np.append(True, ~hit[:-1])[: len(ids)]
            ids, word = ids[keep], word[keep]
        if not done:
            return ids, np.zeros(len(words) + 1, np.int64)
        word, ids = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(word, kind="stable")
        return ids[order], np.searchsorted(word[order], np.arange(len(words) + 1))

    @cached_property
    def pairs(self) -> dict[int, tuple[int, int]]:
        """Rank and result of each pair."""
        ranks = self.ranks[:-1]
        return dict(zip(self.keys[:-1].tolist(), zip(ranks.tolist(), self.merged[ranks].tolist(), strict=True), strict=True))

    def number_chunks(self, texts: list[str | None]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """The different chunks, the texts as chunk numbers in one array, and where each text's begin."""
        numbers: dict[bytes, int] = defaultdict(count().__next__)
        sequence, edges = array("q"), [0]
        for text in texts:
            if text:
                sequence.extend(map(numbers.__getitem__, self.chunks(text)))
            edges.append(len(sequence))
        return [*numbers], np.array(sequence, np.int64), np.array(edges)

    def special_of(self, chunk: bytes) -> int | None:
        """The id of a chunk that is a special token."""
        return self.special.get(chunk[1:].decode()) if chunk[:1] == b"\0" else None

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one array, and where each text's begin.  None is empty.

        Chunks are remembered from call to call, up to a bound.
        """
        if len(self.chunk_at) > REMEMBERED or len(self.chunk_ids) > 8 * REMEMBERED:
            self.forget()
        sequence, edges = array("q"), [0]
        for text in texts:
            if text:
                sequence.extend(map(self.numbers.__getitem__, self.chunks(text)))
            edges.append(len(sequence))
        ids, at = self.encode_chunks([*islice(self.numbers, len(self.chunk_at) - 1, None)])
        self.chunk_at = np.append(self.chunk_at, at[1:] + len(self.chunk_ids))
        self.chunk_ids = np.append(self.chunk_ids, ids.astype(np.int32))
        sequence = np.array(sequence, np.int64)
        size = np.diff(self.chunk_at)[sequence]
        return self.chunk_ids[ranges(self.chunk_at[sequence], size)], np.append(0, np.cumsum(size))[edges]

    def forget(self) -> None:
        """Start with no chunks remembered: their numbers, and their token ids in one array."""
        self.numbers: dict[bytes, int] = defaultdict(count().__next__)
        self.chunk_ids, self.chunk_at = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def encode_chunks(self, chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all chunks in one array, and where each chunk's begin."""
        words: dict[bytes, int] = defaultdict(count().__next__)
        parts, part_edges, special = array("q"), [0], {}
        for chunk in chunks:
            number = self.special_of(chunk)
            if number is None:
                parts.extend(map(words.__getitem__, self.words(chunk)))
            else:
                special[words[chunk]] = number
                parts.append(words[chunk])
            part_edges.append(len(parts))
        ids, at = self.merge([*words])
        size = np.diff(at)
        for i, number in special.items():  # it takes the first place of its spelt-out form
            ids[at[i]], size[i] = number, 1
        chosen = np.array(parts, np.int64)
        return ids[ranges(at[chosen], size[chosen])], np.append(0, np.cumsum(size[chosen]))[part_edges]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> Iterator[bytes]:
        """Each text's bytes; malformed UTF-8 becomes the replacement character."""
        size = np.diff(self.part_at)[ids]
        places = np.append(0, np.cumsum(size))[bounds].tolist()
        data = self.parts[ranges(self.part_at[:-1][ids], size)].tobytes()
        for a, b in zip(places, places[1:], strict=False):
            yield data[a : max(a, b - 1)] if self.spaced else data[a:b].decode(errors="replace").encode()


@lru_cache(maxsize=4)
def vocabulary(source: str) -> Vocabulary:
    """The compiled vocabulary; a Python worker keeps it for its next tasks."""
    return Vocabulary(source)
