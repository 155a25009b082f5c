"""Token counts from a byte-pair vocabulary compiled to a finite-state transducer.

The transducer reads a word byte by byte; each transition carries how many tokens more
(or fewer) the word so far has.  A state holds, for every place where a token may still
be under way: how much of it has been read, the token before that place and the count
there, relative to now.  Two tokens can only be neighbours if merging both together
gives the same two again, so exactly one token can end at each byte.  States and
transitions are compiled when a text first needs them, and kept.

No token spans two chunks of text, so a chunk's state map is constant: whatever came
before, the transducer is back at its start.  Composing the maps of a text's chunks is
then a running sum of their counts.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from salesmart.llm.bpe import Vocabulary, vocabulary

MOST_STATES = 200_000
"""States that are kept; beyond that, compiling starts anew."""
START = -1


class Transducer:
    def __init__(self, source: str) -> None:
        self.vocabulary: Vocabulary = vocabulary(source)
        order = np.argsort(self.vocabulary.ranks[:-1])
        keys = self.vocabulary.keys[:-1][order].tolist()
        self.rank = {(key >> 32, key & 0xFFFFFFFF): i for i, key in enumerate(keys)}
        self.merged = self.vocabulary.merged.tolist()
        self.single = self.vocabulary.first.tolist()
        self.neighbours: dict[tuple[int, int], bool] = {}
        self.branches: list[dict[int, int]] = [{}]
        self.token = [START]
        special = {*self.vocabulary.special.values()}
        for number, text in enumerate(self.vocabulary.token_bytes):
            node = 0
            for byte in b"" if number in special else text:
                if byte not in self.branches[node]:
                    self.branches[node][byte] = len(self.branches)
                    self.branches.append({})
                    self.token.append(START)
                node = self.branches[node][byte]
            if node:
                self.token[node] = number
        self.clear()

    def clear(self) -> None:
        start = ((0, START, 0),)
        self.states = [start]
        self.number = {start: 0}
        self.moves: list[dict[int, tuple[int, int]]] = [{}]

    def merge(self, text: bytes) -> list[int]:
        ids = [self.single[x] for x in text]
        while len(ids) > 1:
            rank, i = min((self.rank.get(pair, len(self.merged)), i) for i, pair in enumerate(zip(ids, ids[1:], strict=False)))
            if rank == len(self.merged):
                break
            ids[i : i + 2] = [self.merged[rank]]
        return ids

    def can_follow(self, before: int, token: int) -> bool:
        """Whether the tokens stay as they are when their texts are merged together."""
        pair = before, token
        if pair not in self.neighbours:
            texts = self.vocabulary.token_bytes
            whole = [token] if before == START else [before, token]
            self.neighbours[pair] = self.merge(b"".join(texts[x] for x in whole)) == whole
        return self.neighbours[pair]

    def compile(self, state: int, byte: int) -> tuple[int, int]:
        """Add the transition from a state by a byte: the next state and the change of the count."""
        under_way, ended = [], None
        for node, before, count in self.states[state]:
            node = self.branches[node].get(byte)
            if node is None:
                continue
            if ended is None and self.token[node] != START and self.can_follow(before, self.token[node]):
                ended = self.token[node], count + 1
            if self.branches[node]:
                under_way.append((node, before, count))
        token, change = ended
        after = (*((node, before, count - change) for node, before, count in under_way), (0, token, 0))
        if after not in self.number:
            self.number[after] = len(self.states)
            self.states.append(after)
            self.moves.append({})
        self.moves[state][byte] = self.number[after], change
        return self.moves[state][byte]

    def count(self, word: bytes) -> int:
        """Tokens of one word."""
        state = total = 0
        moves = self.moves
        for byte in word:
            move = moves[state].get(byte) or self.compile(state, byte)
            state = move[0]
            total += move[1]
        return total

    def counts(self, texts: list[str | None]) -> np.ndarray:
        """Tokens of each text; None is empty."""
        if len(self.states) > MOST_STATES:
            self.clear()
        if len(self.neighbours) > 5 * MOST_STATES:
            self.neighbours.clear()
        chunks, sequence, edges = self.vocabulary.number_chunks(texts)
        own = [1 if self.vocabulary.special_of(x) is not None else sum(map(self.count, self.vocabulary.words(x))) for x in chunks]
        return np.diff(np.append(0, np.cumsum(np.array(own, np.int64)[sequence]))[edges])


@lru_cache(maxsize=2)
def transducer(source: str) -> Transducer:
    """The transducer of a tokenizer file's text; a Python worker keeps it for its next tasks."""
    return Transducer(source)
