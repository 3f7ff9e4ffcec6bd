"""Quality rules: how much of a text stands in repeated word sequences and lines.

Words are hashed once per text; rolling hashes of several n-gram lengths then
mark, with NumPy, every word inside a sequence that occurs again.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from churnlens.llm.texts import map_texts

BLANKS = b"\x20\x09\x0a\x0b\x0c\x0d"
SYMBOLS = b"#*$%&|<>"
#: Base rules: fewest words, window of the repeated words, their largest percentage.
MIN_WORDS = 20
WINDOW = 8
MAX_REPEAT_PERCENT = 30
#: Largest share of the text's characters inside repeated n-grams of each length, and in repeated lines.
MAX_COVERAGE = {6: 0.35, WINDOW: 0.30, 16: 0.25}
MAX_LINE_COVERAGE = 0.30
REPETITION = T.StructType(
    [T.StructField(c, T.LongType()) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    + [T.StructField(c, T.BooleanType()) for c in ("base_failed", "kept")]
    + [T.StructField("gram_coverage", T.DoubleType()), T.StructField("line_coverage", T.DoubleType())]
)


def rolling_hashes(words: np.ndarray, lengths: list[int]) -> dict[int, np.ndarray]:
    """Hash of every run of so many word hashes, each length built on the last."""
    out, rolled = {}, words
    for n in range(1, max(lengths) + 1):
        if n > len(words):
            break
        if n > 1:
            rolled = rolled[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[n - 1 :]
        if n in lengths:
            out[n] = rolled
    return out


def repeated_words(grams: np.ndarray, n: int) -> np.ndarray | None:
    """True for each word inside an n-gram that occurs twice or more; None if there is none."""
    ordered = np.sort(grams)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return None
    starts = np.flatnonzero(np.isin(grams, again))
    edge = np.zeros(len(grams) + n, dtype=np.int32)
    edge[starts] += 1
    edge[starts + n] -= 1
    return np.cumsum(edge[:-1]) > 0


def measure(text: str | None) -> tuple:
    """The figures of ``REPETITION`` for one text; null reads as empty."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    n_words = len(words)
    letters = len(text or "") - (len(raw) - len(raw.translate(None, BLANKS)))
    n_symbols = len(raw) - len(raw.translate(None, SYMBOLS))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    seen: set[bytes] = set()
    n_dup_lines = dup_line_bytes = 0
    if len(lines) > 1:
        for line in lines:
            if line in seen:
                n_dup_lines += 1
                dup_line_bytes += len(line)
            seen.add(line)
    line_coverage = dup_line_bytes / max(1, sum(map(len, lines)))
    sizes, n_repeat, worst, passed = None, 0, 0.0, True
    hashes = np.fromiter(map(hash, words), dtype=np.int64, count=n_words).view(np.uint64)
    for n, grams in rolling_hashes(hashes, list(MAX_COVERAGE)).items():
        inside = repeated_words(grams, n)
        if inside is None:
            break  # a longer n-gram can't occur again either
        if n == WINDOW:
            n_repeat = int(inside.sum())
        if sizes is None:
            ascii_only = len(raw) == len(text or "")
            sizes = np.fromiter((len(w) if ascii_only else len(w.decode("utf-8", "surrogatepass")) for w in words), np.int64, n_words)
        share = float(sizes[inside].sum() / letters)
        worst, passed = max(worst, share), passed and share <= MAX_COVERAGE[n]
    base_failed = n_words < MIN_WORDS or 100 * n_repeat > MAX_REPEAT_PERCENT * n_words
    kept = not base_failed and passed and line_coverage <= MAX_LINE_COVERAGE
    return n_words, letters, n_symbols, n_dup_lines, n_repeat, base_failed, kept, worst, line_coverage


def measure_repetition(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` with the figures of ``REPETITION`` for every text.

    A word is a run without ASCII white space.  ``base_failed`` marks texts
    with fewer than 20 words or with over 30 % of them in repeated 8-word
    windows; ``kept`` also asks that repeated n-grams of each length and
    repeated lines cover no more of the characters than the limits above.
    Null and empty texts have no words and are not kept.
    """
    return map_texts(docs, lambda: lambda texts: list(zip(*map(measure, texts), strict=True)), REPETITION, text, keep)
