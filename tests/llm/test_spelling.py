"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

from churnlens.llm import spelling


def is_near(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def variants_by_brute_force(counts, min_ratio=2):
    near = {w: [x for x in counts if is_near(w, x)] for w in counts}
    best = {w: min(x, key=lambda y: (-counts[y], y)) for w, x in near.items() if x}
    form = {w: x for w, x in best.items() if counts[x] >= min_ratio * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def test_variants_equal_comparing_all_pairs(spark):
    draw = random.Random(4)
    words = ["".join(draw.choice("abÄ") for _ in range(draw.randint(1, 8))) for _ in range(300)] + ["a" * n for n in range(1, 12)]
    counts = {w: draw.choice([1, 2, 3, 4, 9, 20, 50]) for w in words}
    runs = spark.createDataFrame([(w,) for w, n in counts.items() for _ in range(n)] + [(None,)], "word string")
    for least in (1, 5):
        wanted = {w: n for w, n in counts.items() if len(w) >= least and n >= 2}
        found = spelling.spelling_variants(runs, min_chars=least, min_count=2).collect()
        assert len(found) == len(wanted) and {tuple(r) for r in found} == variants_by_brute_force(wanted)


def test_forms_are_followed_to_the_last(spark):
    # Each word is one letter from the next and half as frequent.
    chain = ["aaaaaa", "baaaaa", "bbaaaa", "bbbaaa", "bbbbaa", "bbbbba", "bbbbbb"]
    runs = spark.createDataFrame([(w,) for i, w in enumerate(chain) for _ in range(3 * 2**i)], "word string")
    assert {r["word"]: r["root"] for r in spelling.spelling_variants(runs).collect()} == dict.fromkeys(chain, chain[-1])


def test_words_of_odd_texts(spark, odd_rows, no_rows):
    found = Counter(r["word"] for r in spelling.word_runs(odd_rows).collect())
    assert found["one"] == 4 and found["long"] == 5000 and found["é" * 30] == 2 and found["ab" * 3000] == 1 and "" not in found
    texts = spark.createDataFrame([(1, "ÀÉ×÷ÿ Don't x1y_ĀB")], "doc_id long, text string")
    assert [r["word"] for r in spelling.word_runs(texts).collect()] == ["ÀÉ×÷ÿ", "don", "t", "x", "y", "b"]
    assert spelling.spelling_variants(spelling.word_runs(no_rows)).collect() == []


def test_pieces_of_words_are_not_sent_to_every_executor(spark):
    words = spark.createDataFrame([("letter", 9), ("lettr", 3)], "word string, n long")
    near = spelling.near_words(words)
    assert "Broadcast" not in near._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in near.collect()} == {("letter", "lettr", 3), ("lettr", "letter", 9)}
