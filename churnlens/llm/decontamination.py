"""Find training documents that hold copies of benchmark items, edited ones included.

Documents that share a pair of words with an item are aligned with the item
around it (Smith-Waterman over words), so that replaced, missing and added
words lower the score but don't hide the copy.

A copy that scores s has at least s words in stretches, and each edit that
splits a stretch costs a point, so at least s - 1 pairs of neighbouring words
survive.  An item's s - 2 most common pairs in the corpus therefore needn't be
looked up: one of the others, its seeds, is left in every copy.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import ceil

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.llm.texts import filter_texts, gather_numbers, map_texts
from churnlens.llm.wordhash import run_hashes

SEED_WORDS = 2
#: Least alignment score, as a share of the item's words, and in words: a shorter
#: stretch can't be told from ordinary text, unless it is the whole item.
MIN_SCORE = 0.5
MIN_WORDS = 7
#: Items of fewer words occur in ordinary text as they are; only a text that
#: holds nothing else is a copy.
LEAST_ITEM = 4
#: Items are sent to the executors in blocks of about this many bytes.
BLOCK_BYTES = 16 << 20
#: ASCII punctuation reads as a blank.
FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").lower().encode("utf-8", "surrogatepass").translate(FOLD).split()


@dataclass
class ItemIndex:
    ids: list
    words: list[np.ndarray]
    pairs: list[np.ndarray]  # hashes of all runs of each item
    runs: np.ndarray  # sorted hashes of the runs that are looked up
    places: dict[int, list[tuple[int, int]]] = field(default_factory=dict)  # run -> item, word
    short: dict[bytes, list] = field(default_factory=dict)  # words of the shortest items -> ids


def least_score(length: int) -> int:
    """Score from which an alignment with an item of so many words is a copy."""
    return min(length, max(MIN_WORDS, ceil(MIN_SCORE * length)))


def align(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Best local alignment of two word arrays: score and end in ``text``.

    A match counts 1, a replaced, missing or added word -1.
    """
    steps = np.arange(len(text) + 1)
    row, best, end = np.zeros(len(text) + 1, dtype=np.int64), 0, 0
    for word in item:
        score = np.maximum(row - 1, 0)
        score[1:] = np.maximum(score[1:], row[:-1] + np.where(text == word, 1, -1))
        row = np.maximum.accumulate(score + steps) - steps  # words of the text left out
        top = int(row.argmax())
        if row[top] > best:
            best, end = int(row[top]), top
    return best, end


def find_items(index: ItemIndex, text: str | None) -> list[tuple]:
    """(item id, score, first word, end word) of the best copy of each item in the text."""
    words = words_of(text)
    if 0 < len(words) < LEAST_ITEM:
        return [(item, 1.0, 0, len(words)) for item in index.short.get(b" ".join(words), ())]
    runs = run_hashes(words, SEED_WORDS)
    if not len(runs) or not len(index.runs):
        return []
    at = np.searchsorted(index.runs, runs)
    at[at == len(index.runs)] = 0
    hits = np.flatnonzero(index.runs[at] == runs)
    if not len(hits):
        return []
    starts = defaultdict(list)
    for hit in hits.tolist():
        for item, place in index.places[int(runs[hit])]:
            starts[item].append(hit - place - len(index.words[item]) // 2)
    codes, found = run_hashes(words, 1), []
    for item, near in sorted(starts.items()):
        own, best, spans = index.words[item], (0, 0, 0), []
        least = least_score(len(own))
        for first in sorted(near):
            if spans and first <= spans[-1][1]:
                spans[-1][1] = first + 2 * len(own)
            else:
                spans.append([max(0, first), first + 2 * len(own)])
        for first, end in spans:
            if np.isin(runs[first:end], index.pairs[item]).sum() < least - 1:
                continue
            part = codes[first:end]
            score, last = align(own, part)
            if score > best[0]:
                best = (score, first, last)
        score, first, last = best
        if score >= least:
            start = first + last - align(own[::-1], codes[first : first + last][::-1])[1]
            found.append((index.ids[item], score / len(own), start, first + last))
    return found


def _run_counts(docs: DataFrame, runs: np.ndarray, text: str) -> np.ndarray:
    """How often each run occurs in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(runs)

    def count(parts: Iterator[list[str | None]]) -> Iterator[list[np.ndarray]]:
        total = np.zeros(len(shared.value), dtype=np.int64)
        for t in (t for texts in parts for t in texts):
            own = run_hashes(words_of(t), SEED_WORDS)
            at = np.searchsorted(shared.value, own)
            at[at == len(total)] = 0
            total += np.bincount(at[shared.value[at] == own], minlength=len(total))
        seen = np.flatnonzero(total)
        yield [seen, total[seen]]

    table = gather_numbers(docs, count, ("i", "n"), text).groupBy("i").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(len(runs), dtype=np.int64)
    counts[table["i"].to_numpy(dtype=np.int64)] = table["n"].to_numpy(dtype=np.int64)
    return counts


def index_items(items: DataFrame, docs: DataFrame, item_text: str = "text", item_key: str = "item_id", text: str = "text") -> list[ItemIndex]:
    """Seeds of all items, in blocks that each fit a broadcast; items without words are left out."""
    rows = items.select(F.col(item_key).alias("id"), F.col(item_text).alias("text")).where("text IS NOT NULL")
    blocks = 1 + (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    out = []
    for block in range(blocks):
        own = [(r["id"], words_of(r["text"])) for r in rows.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("id", "text").collect()]
        short = defaultdict(list)
        for i, w in own:
            if 0 < len(w) < LEAST_ITEM:
                short[b" ".join(w)].append(i)
        own = [(i, w) for i, w in own if len(w) >= LEAST_ITEM]
        if not own:
            if short:
                out.append(ItemIndex([], [], [], np.zeros(0, dtype=np.uint64), short=dict(short)))
            continue
        grams = [run_hashes(w, SEED_WORDS) for _, w in own]
        runs = np.unique(np.concatenate(grams))
        counts = _run_counts(docs, runs, text)
        places = defaultdict(list)
        for item, gram in enumerate(grams):
            often = counts[np.searchsorted(runs, gram)]
            seeds = np.lexsort((gram, often))[: len(gram) - least_score(len(own[item][1])) + 2]
            for place in sorted(seeds.tolist()):
                places[int(gram[place])].append((item, place))
        out.append(ItemIndex([i for i, _ in own], [run_hashes(w, 1) for _, w in own], grams, np.array(sorted(places), dtype=np.uint64), dict(places), dict(short)))
    return out


def find_copies(docs: DataFrame, items: DataFrame, text: str = "text", key: str = "doc_id", item_text: str = "text", item_key: str = "item_id") -> DataFrame:
    """One row per document and item that it holds a copy of: ``key``, item_id, score, first_word, end_word.

    ``score`` is 1 for a whole, unchanged copy.  Items of up to seven words must
    be there whole, and those of up to three must be all that a text holds.  Null and empty texts hold
    none; repeated rows and items are each reported.
    """
    kind = items.schema[item_key].dataType
    match = T.StructType([T.StructField("item_id", kind), T.StructField("score", T.DoubleType()), T.StructField("first_word", T.LongType()), T.StructField("end_word", T.LongType())])
    fields = T.StructType([T.StructField("found", T.ArrayType(match))])
    result = docs.sparkSession.createDataFrame([], T.StructType([docs.schema[key], *match.fields]))
    for index in index_items(items, docs, item_text, item_key, text):
        shared = docs.sparkSession.sparkContext.broadcast(index)
        search = lambda texts, own=shared: [[[dict(zip(match.names, m, strict=True)) for m in find_items(own.value, t)] for t in texts]]
        matched = map_texts(docs, lambda search=search: search, fields, text, (key,))
        result = result.unionByName(matched.select(key, F.inline("found")))
    return result


def drop_copies(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """The rows, with all their columns, that hold no copy of an item; null texts and repeated rows stay."""
    for index in index_items(items, docs, text=text):
        shared = docs.sparkSession.sparkContext.broadcast(index)
        clean = lambda texts, own=shared: [[not find_items(own.value, t) for t in texts]]
        docs = filter_texts(docs, lambda clean=clean: clean, text)
    return docs
