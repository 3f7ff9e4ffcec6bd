"""Score toxicity with a weighted finite-state grammar over clauses.

Small transducers follow insults, threats, whom they aim at, negation and
reported speech.  Composed, they read a clause word by word and emit, at its
end, what kind of clause it was.  A document's score weighs the kinds of its
clauses.  Which words and word stems insult, and all weights, are learnt from
labelled documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.config import materialize
from churnlens.llm.texts import map_texts, slices

#: Labelled documents used for training, at most.
MAX_LABELLED = 12_000
#: Letters of a learnt stem, fewest toxic documents that hold it, least log odds, and most stems.
STEM_LETTERS = (4, 12)
MIN_TOXIC, MIN_LOG_ODDS, MAX_STEMS = 5, 3.0, 5_000
REMEMBERED = 250_000

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT, END = range(7)
#: English, German, French and Spanish words of each class; insults are learnt.
WORDS = {
    THREAT: "kill hurt destroy shoot stab punish töten umbringen verletzen tuer blesser détruire matar herir destruir",
    TARGET: "you your he she they them him her people du ihr euch sie tu toi vous ils elle tú usted ellos ella",
    NEGATION: "not no never isn't aren't don't nicht kein keine nie ne pas jamais nunca jamás",
    REPORT: "said says wrote quoted called reported sagte schrieb nannte dit écrit appelé dijo escribió llamó",
}
#: Words after a negation that it covers.
SCOPE = 3
SCORE = T.StructType([T.StructField("score", T.DoubleType())])
LETTERS = regex.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")

Transducer = tuple[object, dict]  # start state, (state, class) -> (state, output at the end of a clause)


def seen(wanted: int) -> Transducer:
    """Emits 1 if a word of the class stands in the clause."""
    return 0, {(s, c): (0, s) if c == END else (int(s or c == wanted), 0) for s in (0, 1) for c in range(7)}


def covers(opener: int, reach: int) -> Transducer:
    """Emits 1 if an insult or threat stands within ``reach`` words after a word of the class."""
    moves = {}
    for left in range(reach + 1):
        for hit in (0, 1):
            for c in range(7):
                if c == END:
                    moves[(left, hit), c] = ((0, 0), hit)
                else:
                    now = int(hit or left > 0 and c in (INSULT, THREAT))
                    moves[(left, hit), c] = ((reach if c == opener else max(0, left - 1), now), 0)
    return (0, 0), moves


def compose(parts: list[Transducer]) -> tuple[np.ndarray, np.ndarray]:
    """One transducer that runs all parts at once: next state and output, by state and class.

    The output has one bit per part.
    """
    start = tuple(p[0] for p in parts)
    number, todo, steps, outputs = {start: 0}, [start], [], []
    for state in todo:
        steps.append([])
        outputs.append([])
        for c in range(7):
            moved = [p[1][s, c] for p, s in zip(parts, state, strict=True)]
            after = tuple(m[0] for m in moved)
            if after not in number:
                number[after] = len(number)
                todo.append(after)
            steps[-1].append(number[after])
            outputs[-1].append(sum(m[1] << i for i, m in enumerate(moved)))
    return np.array(steps), np.array(outputs)


@lru_cache(maxsize=1)
def grammar() -> tuple[list, list]:
    """Bits of the output: insult, threat, target, negated, reported."""
    steps, outputs = compose([seen(INSULT), seen(THREAT), seen(TARGET), covers(NEGATION, SCOPE), covers(REPORT, 12)])
    return steps.tolist(), outputs.tolist()


@dataclass(frozen=True)
class ToxicityModel:
    stems: dict[str, float]  # learnt insults: a word belongs to its longest stem here
    weights: np.ndarray
    bias: float


class WordClasses(dict):
    """Class and insult weight of a raw word, and whether a clause ends behind it."""

    def __init__(self, stems: dict[str, float]):
        self.stems = stems
        self.fixed = {w: c for c, words in WORDS.items() for w in words.split()}

    def __missing__(self, raw: str) -> tuple[int, float, bool]:
        found = LETTERS.search(raw.lower())
        word = found.group() if found else ""
        weight = next((self.stems[word[:n]] for n in range(min(len(word), STEM_LETTERS[1]), STEM_LETTERS[0] - 1, -1) if word[:n] in self.stems), 0.0)
        value = (INSULT if weight else self.fixed.get(word, OTHER), weight, raw[-1] in ".!?;:")
        if len(self) >= REMEMBERED:
            self.clear()
        if len(raw) <= 40:
            self[raw] = value
        return value


def clause_features(text: str | None, classes: WordClasses) -> list[float]:
    """Strongest insult, harmful clauses by kind (each on a log scale)."""
    words = [classes[w] for w in (text or "").split()]
    harmful = [i for i, w in enumerate(words) if w[0] in (INSULT, THREAT)]
    if not harmful:
        return [0.0] * 7
    steps, outputs = grammar()
    kinds, end = [0] * 6, -1
    for i in harmful:
        if i < end:
            continue  # in the clause just read
        start = i
        while start and not words[start - 1][2]:
            start -= 1
        state, end = 0, start
        while True:
            state = steps[state][words[end][0]]
            end += 1
            if end == len(words) or words[end - 1][2]:
                break
        kind = outputs[state][END]
        kinds[0] += kind & 1
        kinds[1] += kind >> 1 & 1
        for bit in (2, 3, 4):
            kinds[bit] += (kind & 1) * (kind >> bit & 1)
        kinds[5] += (kind >> 1 & 1) * (kind >> 2 & 1)
    return [max(w[1] for w in words), *np.log1p(kinds).tolist()]


def _learn_stems(rows: DataFrame, toxic: int, clean: int) -> dict[str, float]:
    """Word stems that stand in many toxic and hardly any other documents, with their log odds."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for part in slices(batch, 0):
                for text, label in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    words = set(LETTERS.findall((text or "").lower()))
                    sums[label].update({w[:n] for w in words for n in range(STEM_LETTERS[0], min(len(w), STEM_LETTERS[1]) + 1)})
        for label, own in enumerate(sums):
            stems = list(own)
            for i in range(0, len(stems), 100_000):
                some = stems[i : i + 100_000]
                yield pa.RecordBatch.from_arrays([pa.array(some), pa.array([label] * len(some), pa.int32()), pa.array([own[s] for s in some], pa.int64())], ["stem", "label", "n"])

    counted = rows.select("text", "toxic").mapInArrow(count, "stem string, label int, n long").groupBy("stem").agg(
        F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("t"), F.sum(F.when(F.col("label") == 0, F.col("n")).otherwise(0)).alias("c"))
    odds = F.log((F.col("t") + 0.5) / (toxic + 1.0)) - F.log((F.col("c") + 0.5) / (clean + 1.0))
    best = counted.where(F.col("t") >= MIN_TOXIC).withColumn("odds", odds).where(F.col("odds") >= MIN_LOG_ODDS)
    found = {r["stem"]: (r["t"], r["odds"]) for r in best.orderBy(F.desc("odds"), "stem").limit(MAX_STEMS).collect()}
    # A stem whose documents all hold one longer stem is only a part of that word.
    part = {s[:-1] for s, (t, _) in found.items() if found.get(s[:-1], (0, 0))[0] == t}
    return {s: odds for s, (_, odds) in found.items() if s not in part}


def _fit(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    """Ridge logistic regression by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    w, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], 1.0)
    ridge[-1] = 1e-3
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w[:-1], float(w[-1])


def train_toxicity_model(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "toxic") -> ToxicityModel:
    """Learn stems and weights from up to ``MAX_LABELLED`` labelled documents, drawn by a hash of their key."""
    drawn = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).select(F.col(key).alias("k"), F.col(label).cast("int").alias("toxic"))
    drawn = drawn.orderBy(F.xxhash64("k"), "toxic").limit(MAX_LABELLED)
    rows = materialize(docs.select(F.col(key).alias("k"), F.col(text).alias("text")).join(F.broadcast(drawn), "k").select("text", "toxic"))
    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    stems = _learn_stems(rows, sizes.get(1, 0), sizes.get(0, 0))
    fields = T.StructType([T.StructField("x", T.ArrayType(T.DoubleType()))])

    def features():
        classes = WordClasses(stems)
        return lambda texts: [[clause_features(t, classes) for t in texts]]

    table = map_texts(rows, features, fields, "text", ("toxic",)).toPandas()
    if table.empty:
        return ToxicityModel({}, np.zeros(7), 0.0)
    return ToxicityModel(stems, *_fit(np.stack(table["x"].to_list()), table["toxic"].to_numpy(dtype=float)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` and the ``score`` (0 to 1) of every text; null and empty texts get that of a harmless one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        own = shared.value
        classes = WordClasses(own.stems)
        return lambda texts: [1 / (1 + np.exp(-(np.array([clause_features(t, classes) for t in texts]) @ own.weights + own.bias)))]

    return map_texts(docs, make, SCORE, text, keep)
