"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts n-grams inside the tasks, so only sums per language and bucket
are shuffled.  The model is a matrix of log probabilities with a fixed number
of rows (buckets), which is broadcast; texts are scored in batches with NumPy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.llm.texts import filter_texts, map_texts, slices

UNDETERMINED = "und"
#: N-gram lengths, and bits of the hash bucket.
ORDERS = (1, 2, 3)
BUCKET_BITS = 15
#: Labelled texts used per language, about; fewer are used when there are fewer.
TEXTS_PER_LANGUAGE = 4000
#: The model is refused beyond this many languages: it must fit a broadcast.
MAX_LANGUAGES = 500
#: A score counts the evidence of at most this many n-grams, so that a long
#: text in two languages does not get a score of 1 for one of them.
EVIDENCE = 60
#: A text is in none of the learnt languages if its mean log probability lies this
#: many standard deviations below that of the labelled texts of the nearest one.
FAR_BELOW = 8.0
PREDICTION = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_prob: np.ndarray  # languages x buckets
    log_prior: np.ndarray
    #: Per language, over its labelled texts: the mean log probability of a text's
    #: n-grams, its variance between texts, and the variance between n-grams.
    usual: np.ndarray


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def text_grams(texts: list[str | None]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Bucket of every n-gram (one array per length), and each text's first and end position.

    Texts are lower-cased and runs between letters read as blanks.  Texts stand
    apart by enough blanks that no n-gram holds letters of two of them.
    """
    gap = " " * max(ORDERS)
    lowered = [t.lower() if t else "" for t in texts]
    codes = np.frombuffer((gap + gap.join(lowered) + gap).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    codes = np.where(_is_letter()[codes], codes, np.uint32(32))
    lengths = np.fromiter(map(len, lowered), dtype=np.int64, count=len(lowered))
    first = np.cumsum(lengths + len(gap)) - lengths
    grams, rolled = [], np.zeros(len(codes), dtype=np.uint32)
    for order in range(1, max(ORDERS) + 1):
        end = len(codes) - order + 1
        rolled = rolled[:end] * np.uint32(0x01000193) + codes[order - 1 :] + np.uint32(order)
        if order in ORDERS:
            mixed = (rolled ^ (rolled >> np.uint32(15))) * np.uint32(0x85EBCA6B)
            grams.append((mixed >> np.uint32(32 - BUCKET_BITS)).astype(np.int32))
    return grams, first, first + lengths


def train_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", others: bool = True) -> LanguageModel:
    """Fit the model on about ``TEXTS_PER_LANGUAGE`` labelled texts of each language.

    Rows with a null text or language teach nothing.  Which rows are used
    depends on a hash of ``key`` alone, so equal input gives an equal model.
    Without ``others``, the texts aren't read again to measure what is usual,
    and the model can't tell that a text is in none of its languages.
    """
    rows = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    rows = rows.where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, 1 << BUCKET_BITS), np.float32), np.zeros(0), np.zeros((0, 3)))
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages in column {lang}")
    languages = sorted(sizes)
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, TEXTS_PER_LANGUAGE / sizes[k]))])
    drawn = F.pmod(F.xxhash64("key"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(languages), 1 << BUCKET_BITS), dtype=np.int64)
        for batch in batches:
            for part in slices(batch, 1):
                names = np.array(part.column(0).to_pylist())
                for i, name in enumerate(languages):
                    own = [t for t, mine in zip(part.column(1).to_pylist(), names == name, strict=True) if mine]
                    if own:
                        for gram in text_grams(own)[0]:
                            sums[i] += np.bincount(gram, minlength=1 << BUCKET_BITS)
        which, bucket = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(which), pa.array(bucket), pa.array(sums[which, bucket])], ["l", "b", "n"])

    counted = rows.where(drawn).select("lang", "text").mapInArrow(count, "l long, b long, n long")
    table = counted.groupBy("l", "b").agg(F.sum("n").alias("n")).toPandas()
    counts = np.full((len(languages), 1 << BUCKET_BITS), 0.5)
    counts[table["l"], table["b"]] += table["n"]
    total = np.array([sizes[k] for k in languages], dtype=float)
    log_prob = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)
    usual = _usual_texts(rows.where(drawn), languages, counts) if others else _anything(languages)
    return LanguageModel(languages, log_prob, np.log(total / total.sum()), usual)


def _anything(languages: list[str]) -> np.ndarray:
    return np.tile([-np.inf, 0.0, 0.0], (len(languages), 1))


def _usual_texts(rows: DataFrame, languages: list[str], counts: np.ndarray) -> np.ndarray:
    """How probable the labelled texts are in their own language, each by the counts of the others."""
    shared = rows.sparkSession.sparkContext.broadcast(counts.astype(np.float32))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(languages), 4))
        place = {name: i for i, name in enumerate(languages)}
        size = shared.value.sum(axis=1, dtype=np.float64)
        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if not any(map(str.isalpha, text)):
                    continue
                grams, first, end = text_grams([text])
                own, n = np.unique(np.concatenate([g[first[0] - 1 : end[0]] for g in grams]), return_counts=True)
                i, length = place[name], n.sum()
                # The smoothing of 0.5 stays; float32 may be off by a little in large counts.
                log_prob = np.log(np.maximum(shared.value[i, own] - n, 0.5) / (size[i] - length))
                mean = n @ log_prob / length
                sums[i] += 1, mean, mean**2, n @ (log_prob - mean) ** 2 / length
        yield pa.RecordBatch.from_arrays([pa.array(range(len(languages))), *map(pa.array, sums.T)], ["l", "n", "x", "xx", "v"])

    measured = rows.select("lang", "text").mapInArrow(measure, "l long, n double, x double, xx double, v double")
    usual = _anything(languages)
    for r in measured.groupBy("l").agg(*[F.sum(c).alias(c) for c in ("n", "x", "xx", "v")]).where("n > 0").collect():
        mean = r["x"] / r["n"]
        usual[r["l"]] = mean, max(0.0, r["xx"] / r["n"] - mean**2), r["v"] / r["n"]
    return usual


def _evidence(model: LanguageModel, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Summed log probability of each text's n-grams in every language, and how many places they start at."""
    grams, first, end = text_grams(texts)
    bounds = np.stack([first - 1, end], axis=1).ravel()
    evidence = np.stack([
        sum(np.add.reduceat(row[g], bounds, dtype=np.float64)[::2] for g in grams) for row in model.log_prob
    ], axis=1)
    return evidence, end - first + 1


def predict(model: LanguageModel, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    """Language and score of each text; ``und`` and 0 for one without a letter."""
    if not model.languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    return _decide(model, texts, *_evidence(model, texts))


def _decide(model: LanguageModel, texts: list[str | None], evidence: np.ndarray, places: np.ndarray) -> tuple[list[str], np.ndarray]:
    weight = np.minimum(1.0, EVIDENCE / (places * len(ORDERS)))
    logit = evidence * weight[:, None] + model.log_prior
    best = logit.argmax(axis=1)
    score = 1 / np.exp(logit - logit.max(axis=1, keepdims=True)).sum(axis=1)
    spoken = np.array([bool(t) and any(map(str.isalpha, t)) for t in texts])
    names = [model.languages[b] if ok else UNDETERMINED for b, ok in zip(best, spoken, strict=True)]
    return names, np.where(spoken, score, 0.0)


def is_learnt(model: LanguageModel, evidence: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether each text is about as probable in some language as that language's labelled texts."""
    mean, between, within = model.usual.T
    found = evidence / (places * len(ORDERS))[:, None]
    return (found >= mean - FAR_BELOW * np.sqrt(between + within / places[:, None])).any(axis=1)


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` with ``lang_pred`` and ``score`` (0 to 1) of every text.

    A text that is null or has no letter gets ``und`` and score 0, as does
    every text when the model has learnt no language.  Repeated rows and ties
    are scored alike: the first language in alphabetical order wins a tie.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, lambda: lambda texts: predict(shared.value, texts), PREDICTION, text, keep)


def keep_known_language(docs: DataFrame, model: LanguageModel, text: str = "text", least: float = 0.5) -> DataFrame:
    """The rows, with all their columns, whose language is found with a score of ``least`` or more.

    Texts in a language that the model hasn't learnt go.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def known(texts: list[str | None]) -> list[np.ndarray]:
        if not shared.value.languages:
            return [np.zeros(len(texts), dtype=bool)]
        measured = _evidence(shared.value, texts)
        names, score = _decide(shared.value, texts, *measured)
        return [(np.array(names) != UNDETERMINED) & (score >= least) & is_learnt(shared.value, *measured)]

    return filter_texts(docs, lambda: known, text)
