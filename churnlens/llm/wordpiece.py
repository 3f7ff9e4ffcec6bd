"""Count greedy longest-match word pieces in linear time, without building them.

The vocabulary is a trie.  When no piece goes on with the next byte, a failure
link leads to the state reached after the greedy pieces so far are popped, and
the link knows how many those are.  Each byte is thus read once.
"""

from __future__ import annotations

import json
from collections import deque
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from churnlens.llm.bpe import byte_symbols
from churnlens.llm.texts import map_texts

REMEMBERED = 250_000
COUNTS = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("n_tokens", T.LongType())])


class PieceCounter(dict):
    """Maps a word to its number of pieces; an uncovered word is one unknown piece.

    The first piece of a word starts with a blank in the vocabulary, the
    others do not.
    """

    def __init__(self, pieces: set[bytes]):
        self.child: dict[int, int] = {}  # state * 256 + byte -> state
        ends = {0: False}
        for piece in sorted(pieces):
            at = 0
            for byte in piece:
                at = self.child.setdefault(at * 256 + byte, len(self.child) + 1)
                ends.setdefault(at, False)
            ends[at] = True
        self.fail, self.popped = [-1] * len(ends), [0] * len(ends)
        below: dict[int, list[tuple[int, int]]] = {}
        for key, state in self.child.items():
            below.setdefault(key // 256, []).append((key % 256, state))
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for byte, state in below.get(parent, ()):
                queue.append(state)
                if ends[state]:
                    self.fail[state], self.popped[state] = 0, 1
                    continue
                at, count = self.fail[parent], self.popped[parent]
                while at >= 0 and at * 256 + byte not in self.child:
                    count += self.popped[at]
                    at = self.fail[at]
                if at >= 0:
                    self.fail[state], self.popped[state] = self.child[at * 256 + byte], count

    def count(self, word: bytes) -> int:
        child, fail, popped = self.child, self.fail, self.popped
        at = total = 0
        for byte in b" " + word:
            while (step := child.get(at * 256 + byte)) is None:
                total += popped[at]
                at = fail[at]
                if at < 0:
                    return 1
            at = step
        while at:
            total += popped[at]
            at = fail[at]
            if at < 0:
                return 1
        return total

    def __missing__(self, word: bytes) -> int:
        value = self.count(word)
        if len(word) <= 40:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = value
        return value


def read_pieces(path: str) -> set[bytes]:
    """Pieces, as bytes, of a byte-level vocabulary file."""
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    byte = {s: b for b, s in enumerate(byte_symbols())}
    return {bytes(byte[c] for c in piece) for piece in vocabulary if all(c in byte for c in piece)}


@lru_cache(maxsize=2)
def load_counter(path: str) -> PieceCounter:
    return PieceCounter(read_pieces(path))


def count_pieces(docs: DataFrame, path: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` with the words and greedy word pieces of every text.

    Words are runs without ASCII white space; a null or empty text has none.
    ``path`` names a vocabulary file that every executor can open.
    """

    def make():
        counter = load_counter(path)

        def run(texts: list[str | None]) -> list[list[int]]:
            words = [(t or "").encode("utf-8", "surrogatepass").split() for t in texts]
            return [[len(w) for w in words], [sum(map(counter.__getitem__, w)) for w in words]]

        return run

    return map_texts(docs, make, COUNTS, text, keep)
