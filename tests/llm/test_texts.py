"""Operators on single texts against plain, slow versions of the same rules."""

import os
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from churnlens.config import materialize, materialize_result
from churnlens.llm import bpe, decontamination, jaccard, language, repetition, toxicity, wordpiece

WORD = r"[^\x20\x09-\x0D]+"


def made_up_text(draw, words=300, vocabulary=40):
    return "".join(draw.choice("abcdeéß#") * draw.randint(1, 2) + str(draw.randint(0, vocabulary)) + draw.choice([" ", " ", "\n", "\t ", "\x0b"]) for _ in range(words))


def test_repetition_against_counting():
    draw = random.Random(5)
    base = [made_up_text(draw, n, v) for n in (0, 5, 60, 400) for v in (1, 3, 500)]
    for text in [*base, *[t + "\n" + t[:200] for t in base], "a b c d e f g h a b c d e f g h"]:
        words = re.findall(WORD, text)
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        inside = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        lines = [line for line in text.split("\n") if re.search(WORD, line)]
        wanted = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))
        assert repetition.measure(text)[:5] == wanted
    assert repetition.measure(" ".join(map(str, range(30))))[6] is True
    # 7 equal words in a row are no repeated 8-word window, but repeat shorter ones.
    assert repetition.measure(" ".join(w for w in "abcdefgh" for _ in range(7)))[5:7] == (False, False)


@pytest.fixture(scope="module")
def tokenizers():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.load_tokenizer(path), Tokenizer.from_file(path)


def test_encoding_equals_the_library(tokenizers):
    own, library = tokenizers
    draw = random.Random(3)
    pieces = [w.removesuffix("</w>") for w in own.id if w.isascii() and w.isalpha()]
    texts = ["", "Hello wÖrld's  1234!!<|endoftext|>ΑΣ ñé\x1cq \x85", "áb İ ΣΑΣ 한국 ½ ²", "'S don't x're​q<|startoftext|><|", "the</w> <|end", made_up_text(draw)]
    texts += ["".join(draw.choice(pieces) for _ in range(n)) for n in (1, 60, 300, 900)] + [c * n for c in ("a", "!", "é") for n in (255, 256, 257, 2500)]
    for text in texts:
        wanted = library.encode(text, add_special_tokens=False).ids
        ids = np.frombuffer(own.encode(text), dtype="<u4")
        assert ids.tolist() == wanted
        assert own.decode(ids) == library.decode(wanted, skip_special_tokens=False)


def test_decoding_gives_the_words_back(tokenizers, monkeypatch):
    own, _ = tokenizers
    text = "naïve cafés — 한국어 und größer " * 50
    ids = np.frombuffer(own.encode(text), dtype="<u4")
    monkeypatch.setattr(bpe, "DECODE_IDS", 3)  # characters now span several steps of the state machine
    assert own.decode(ids, original=True).split() == text.split()


def test_long_words_are_encoded_in_constant_memory(tokenizers):
    own, _ = tokenizers
    widest = 0
    merge = own.merge

    def watched(parts):
        nonlocal widest
        widest = max(widest, len(parts))
        return merge(parts)

    own.merge = watched
    try:
        assert sum(map(len, own.stream("abcdefghij" * 2000))) == 20_000 + len(bpe.WORD_END)
    finally:
        del own.merge
    assert widest <= own.lookahead + bpe.STEP + 1


def test_piece_counts_equal_greedy_matching():
    pieces = {b" a", b" ab", b" abcde", b"b", b"c", b"cd", b"d", b"bcx", b"e", b" x", b"x", b" "}
    counter = wordpiece.PieceCounter(pieces)
    draw = random.Random(1)
    for _ in range(3000):
        word = bytes(draw.choice(b"abcdex?") for _ in range(draw.randint(1, 9)))
        rest, count = b" " + word, 0
        while rest and count is not None:
            length = next((n for n in range(len(rest), 0, -1) if rest[:n] in pieces), None)
            rest, count = (rest[length:], count + 1) if length else (rest, None)
        assert counter[word] == (1 if count is None else count)


def test_shingles_equal_sets_of_words():
    draw = random.Random(2)
    texts = [made_up_text(draw, n, 2) for n in (0, 1, 4, 5, 6, 50, 300)] + ["A b  C d e f", "a B c D e F", "a b c d"]
    sets = []
    for text in texts:
        words = [w.translate(str.maketrans("ABCDEF", "abcdef")) for w in re.findall(WORD, text)]
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    for a, x in zip(texts, sets, strict=True):
        for b, y in zip(texts, sets, strict=True):
            p, q = jaccard.shingle_set(a), jaccard.shingle_set(b)
            assert (len(p), len(np.intersect1d(p, q))) == (len(x), len(x & y))
            if x and y and 4 * len(x & y) >= 3 * len(x | y):
                assert jaccard.may_link(jaccard.sketch_of(p).tobytes(), jaccard.sketch_of(q).tobytes(), len(p) + len(q))


def test_alignment_against_the_full_matrix():
    draw = np.random.default_rng(7)
    for _ in range(200):
        item, text = draw.integers(4, size=draw.integers(1, 9)), draw.integers(4, size=draw.integers(1, 15))
        h = np.zeros((len(item) + 1, len(text) + 1), dtype=int)
        for i, x in enumerate(item, 1):
            for j, y in enumerate(text, 1):
                h[i, j] = max(0, h[i - 1, j - 1] + (1 if x == y else -1), h[i - 1, j] - 1, h[i, j - 1] - 1)
        score, end = decontamination.align(item, text)
        assert score == h.max() and (not score or h[:, end].max() == score)


def test_grammar_reads_clauses():
    classes = toxicity.WordClasses({"moron": 5.0})
    kinds = {
        "You moron.": [5.0, 1, 0, 1, 0, 0, 0],
        "He is not a moron. They never know.": [5.0, 1, 0, 1, 1, 0, 0],
        "She said moron.": [5.0, 1, 0, 1, 0, 1, 0],
        "I will kill you! Fine.": [0.0, 0, 1, 0, 0, 0, 1],
        "Nothing to see here.": [0.0] * 7,
    }
    for text, wanted in kinds.items():
        assert toxicity.clause_features(text, classes) == pytest.approx([wanted[0], *np.log1p(wanted[1:])]), text


def test_ngrams_of_a_text_do_not_depend_on_its_neighbours():
    model = language.LanguageModel(["x", "y"], np.random.default_rng(1).normal(size=(2, 1 << language.BUCKET_BITS)).astype(np.float32), np.zeros(2), np.zeros((2, 3)))
    texts = ["Abc def", None, "ß", "12 34", "zz top " * 50]
    together = language.predict(model, texts)
    for i, text in enumerate(texts):
        name, score = language.predict(model, [text])
        assert name[0] == together[0][i] and score[0] == pytest.approx(together[1][i])
    assert together[0][1] == together[0][3] == "und"


def test_regions_lose_no_pair_and_give_no_more_rows_than_documents():
    draw = np.random.default_rng(5)
    sizes = [1, 2, 3, 9, 40, 4 * jaccard.SMALL_REGION]
    s = np.repeat(np.arange(len(sizes)), sizes)
    node = draw.integers(0, 200, len(s))
    before = draw.integers(0, 4, (len(sizes), 200))[s, node]
    n = 50 + node
    reach = n + draw.integers(-20, 20, 200)[node]
    order = np.lexsort((node, s))
    rows = [c[order] for c in (s, node, n, reach, before)]
    _, first = np.unique(np.stack(rows[:2]), axis=1, return_index=True)
    table = pa.RecordBatch.from_arrays([pa.array(c) for c in rows], ["s", "node", "n", "reach", "before"])
    out = pa.Table.from_batches(list(jaccard._compare_regions(iter([table.slice(i, 7) for i in range(0, len(s), 7)])))).to_pylist()
    pairs = {(r["a"], r["b"]) for r in out if not r["large_n"]}
    whole = {(r["a"], r["b"]) for r in out if r["large_n"]}
    assert len(out) <= len(first)
    documents = [tuple(int(c[i]) for c in rows) for i in first]
    for x, y in combinations(documents, 2):
        if x[0] == y[0] and x[4] != y[4] and x[2] <= y[3] and y[2] <= x[3]:
            assert (x[1], y[1]) in pairs or {(x[0], x[1]), (y[0], y[1])} <= whole


def test_regions_without_rows():
    empty = pa.RecordBatch.from_arrays([pa.array([], pa.int64())] * 5, ["s", "node", "n", "reach", "before"])
    assert sum(b.num_rows for b in jaccard._compare_regions(iter([empty]))) == 0


def test_only_shared_pivots_are_shuffled(spark):
    draw = random.Random(5)
    # Made-up texts: random words, and some that two texts share.
    texts = [" ".join(str(draw.random()) for _ in range(60)) for _ in range(300)]
    texts += [t + " and more" for t in texts[:20]] + [None, ""]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    common = spark.sparkContext.broadcast(np.zeros(0, np.uint64))
    pivots = [set(jaccard.pivots_of(jaccard.shingle_set(t), common.value)[0].view(np.int64).tolist()) for t in texts]
    shared = {s for a, b in zip(pivots[:20], pivots[300:320], strict=True) for s in a & b}
    rows = [r["s"] for r in jaccard._rare_regions(docs, common, "text").collect()]
    assert shared and all(rows.count(s) == 2 for s in shared)
    assert len(rows) < 2 * len(shared) + 0.2 * sum(map(len, pivots))


def test_intermediate_tables_go_once_the_result_is_written(spark):
    files = lambda df: [f.removeprefix("file:") for f in df.inputFiles()]
    written = []

    def make():
        first = materialize(spark.range(5))
        second = materialize_result(spark, lambda: materialize(first.where("id > 1")))
        written.extend(files(first) + files(second))
        return second.where("id > 2")

    result = materialize_result(spark, make)
    assert sorted(r["id"] for r in result.collect()) == [3, 4]
    assert written and not any(map(os.path.exists, written)) and all(map(os.path.exists, files(result)))
