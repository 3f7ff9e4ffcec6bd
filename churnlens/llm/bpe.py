"""Byte-pair encoding as a streaming transducer, and decoding with a byte-to-text state machine.

A word is encoded as soon as it is complete.  A run that is too long to hold
is read through a window: the merge list bounds how far back a character can
still change earlier tokens, so tokens further back than that are emitted and
forgotten.  Memory stays constant however long the text or its words are.
"""

from __future__ import annotations

import codecs
import copy
import json
import struct
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from churnlens.llm.texts import map_texts

WORD_END = "</w>"
#: Words whose ids are remembered, about 15 MB of them; the memory is emptied when it is full.
REMEMBERED = 1 << 16
#: Characters read beyond the lookahead before stable tokens leave the window.
STEP = 256
#: Ids that the decoder takes at once.
DECODE_IDS = 1 << 16
ENCODED = T.StructType([T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType()), T.StructField("decoded", T.StringType())])


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others take the
    characters from U+0100 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


def sufficient_lookahead(merges: list[tuple[str, str]]) -> int:
    """Characters behind which a token can no longer change, whatever follows.

    A change can move left past a whole token only when a merge joins that
    token to the changed place.  The next merge to do so has a later rank, and
    its right part begins with the token just joined.  The longest such chain
    bounds the reach; it is found from the last merge back to the first.
    """
    reach: dict[str, int] = {}
    longest = 1
    for left, right in reversed(merges):
        chain = len(left) + reach.get(left, 0)
        longest = max(longest, chain)
        for end in range(1, len(right) + 1):
            if reach.get(right[:end], 0) < chain:
                reach[right[:end]] = chain
    return longest


class BpeTokenizer:
    """Encoder and decoder for a lower-casing byte-level BPE file with word ends."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.rank = {pair: i for i, pair in enumerate(merges)}
        self.id = dict(model["vocab"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.lookahead = sufficient_lookahead(merges)
        self.symbols = byte_symbols()
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        split = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.word = regex.compile(split)
        self._remember()
        surface = {i: t for t, i in (self.id | self.special).items()}
        self.surface = [(" " + surface.get(i, "")).encode() for i in range(max(surface) + 1)]
        back = {s: bytes([b]) for b, s in enumerate(self.symbols)}
        self.text = [
            b"".join(back[c] for c in t.removesuffix(WORD_END)) + b" " * t.endswith(WORD_END) if i not in self.special.values() else t.encode()
            for i, t in ((i, surface.get(i, "")) for i in range(len(self.surface)))
        ]

    def _remember(self) -> None:
        self.known = _Remembered(self._encode_run)
        self.parts = _Remembered(self._encode_word)

    def for_task(self) -> BpeTokenizer:
        """The same tables with a memory of words that ends with the task."""
        own = copy.copy(self)
        own._remember()
        return own

    def merge(self, parts: list[str]) -> list[str]:
        """Apply the merges to a list of symbols: the earliest in the list first, then from the left."""
        rank, none = self.rank.get, len(self.rank)
        ranks = [rank(pair, none) for pair in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) < none:
            i = ranks.index(best)
            parts[i] += parts.pop(i + 1)
            del ranks[i]
            if i:
                ranks[i - 1] = rank((parts[i - 1], parts[i]), none)
            if i < len(ranks):
                ranks[i] = rank((parts[i], parts[i + 1]), none)
        return parts

    def stream(self, symbols: Iterable[str]) -> Iterator[str]:
        """Tokens of one word of any length, each as soon as it is stable."""
        window: list[str] = []
        held = None  # the last symbol alone knows whether the word ends after it
        for symbol in symbols:
            if held is not None:
                window.append(held)
            held = symbol
            if len(window) >= self.lookahead + STEP:
                done, stable = 0, len(window) - self.lookahead
                for token in self.merge(window.copy()):
                    if done + len(token) > stable:
                        break
                    done += len(token)
                    yield token
                if not done:
                    raise ValueError("a token is longer than the window")
                window = window[done:]
        if held is not None:
            yield from self.merge([*window, held + WORD_END])

    def _encode_word(self, word: str) -> bytes:
        symbols = [self.symbols[b] for b in word.encode("utf-8", "surrogatepass")]
        if len(symbols) <= STEP:
            symbols[-1] += WORD_END
            tokens = self.merge(symbols)
        else:
            tokens = self.stream(symbols)
        return b"".join(struct.pack("<I", self.id[t]) for t in tokens)

    def _encode_run(self, run: str) -> bytes:
        """Ids of a run without white space."""
        if not run.isascii():
            # Case folds letter by letter: a sigma at the end of a word gets no form of its own.
            run = unicodedata.normalize("NFC", run).replace("Σ", "σ")
        return b"".join([self.parts[w] for w in self.word.findall(run.lower())])

    def encode(self, text: str) -> bytes:
        """Ids of the text as little-endian unsigned 32-bit integers."""
        if self.split_special and "<|" in text:
            pieces = self.split_special.split(text)
            return b"".join(struct.pack("<I", self.special[p]) if p in self.special else self._encode_plain(p) for p in pieces)
        return self._encode_plain(text)

    def _encode_plain(self, text: str) -> bytes:
        # str.split also parts words at these four separators, which are no white space in Unicode.
        runs = text.split() if not regex.search("[\x1c-\x1f]", text) else regex.split(r"\p{White_Space}+", text)
        return b"".join(map(self.known.__getitem__, runs))

    def decode(self, ids: np.ndarray, original: bool = False) -> str:
        """Text of the ids: token names parted by blanks, or with ``original`` the lower-cased words.

        Bytes enter a state machine that holds back an unfinished character
        until its last byte has come; a broken one reads as U+FFFD.
        """
        table, machine, out = self.text if original else self.surface, codecs.getincrementaldecoder("utf-8")("replace"), []
        for start in range(0, len(ids), DECODE_IDS):
            out.append(machine.decode(b"".join([table[i] for i in ids[start : start + DECODE_IDS].tolist()])))
        out.append(machine.decode(b"", final=True))
        text = "".join(out)
        return text if original else text[1:]


class _Remembered(dict):
    """Results of a function of a word, up to ``REMEMBERED`` of them; long words are not kept."""

    def __init__(self, make):
        self.make = make

    def __missing__(self, word: str) -> bytes:
        value = self.make(word)
        if len(word) <= 40:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = value
        return value


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> BpeTokenizer:
    return BpeTokenizer(path)


def tokenize_documents(docs: DataFrame, path: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` with n_tokens, ids (little-endian 32-bit) and the text decoded from them.

    ``path`` names a tokenizer file that every executor can open.  A null text
    reads as empty and gives no ids.
    """

    def make():
        tokenizer = load_tokenizer(path).for_task()

        def run(texts: list[str | None]) -> list[list]:
            ids = [tokenizer.encode(t or "") for t in texts]
            return [[len(x) // 4 for x in ids], ids, [tokenizer.decode(np.frombuffer(x, dtype="<u4")) for x in ids]]

        return run

    return map_texts(docs, make, ENCODED, text, keep)
