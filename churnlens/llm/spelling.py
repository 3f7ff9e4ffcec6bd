"""Lead misspelt words to their usual form.

Two words are near if one letter inserted, deleted or replaced turns one into
the other.  They are found by an asymmetric join on pieces of words:

* The longer word, or either of two equally long ones, gives two disjoint
  chunks, its halves.  One edit spares one of them.
* The other word gives the grams that such a chunk can match: a spared chunk
  stands there at its own place or one place to the left.

A half such as a common prefix would bring a great many words together.  So the
join also asks for a part of the spoilt half: that half is cut in two again,
and one of its parts is spared too.  What meets is verified by edit distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.config import materialize

#: A word is a run of basic Latin and Latin-1 letters.
LETTERS = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Shortest word, in characters, and fewest occurrences, for a word to count.
MIN_CHARS, MIN_COUNT = 5, 3
#: A near word is the usual form if it is at least so many times as frequent.
MIN_RATIO = 2
PARTS = 4


def word_runs(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row (``key``, word) for every run of letters in the texts, with A-Z in lower case; null texts have none."""
    runs = F.regexp_extract_all(F.translate(F.col(f"`{text}`"), UPPER, LOWER), F.lit(LETTERS), 0)
    return docs.select(F.col(f"`{key}`"), F.explode(runs).alias("word"))


def count_words(runs: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """The distinct words that are long and frequent enough: word, n."""
    long_enough = runs.where(F.char_length("word") >= min_chars)
    return long_enough.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def _pieces(length: Column) -> Column:
    """For each part of a word of ``length`` letters, a hash of the rest of the word.

    That rest is one half and one part of the other half.  The row's own word
    may be a letter shorter: what follows the missing part then stands one
    place to the left, which counting from the end allows for.
    """
    half = F.shiftright(length, 1)
    cuts = [F.lit(0), F.shiftright(half, 1), half, half + F.shiftright(length - half, 1), length]
    return F.array(*[F.xxhash64(length, F.lit(i), F.substring("word", F.lit(1), cuts[i]), F.right("word", length - cuts[i + 1])) for i in range(PARTS)])


def near_words(words: DataFrame) -> DataFrame:
    """Every pair of near words, in both orders: word, near, near_n.

    ``words`` has the columns word and n, and no word twice.
    """
    own = words.withColumn("length", F.char_length("word"))
    chunks = own.select(F.explode(_pieces(F.col("length"))).alias("piece"), F.col("word").alias("a"), F.col("n").alias("n_a"), F.col("length").alias("length_a"))
    grams = own.select(F.explode(F.concat(_pieces(F.col("length")), _pieces(F.col("length") + 1))).alias("piece"), F.col("word").alias("b"), F.col("n").alias("n_b"), F.col("length").alias("length_b"))
    once = (F.col("length_a") > F.col("length_b")) | (F.col("a") < F.col("b"))
    # Each word gives up to eight rows, so neither side is as small as the table of words may look.
    pairs = chunks.join(grams.hint("merge"), "piece").where(once & (F.levenshtein("a", "b", 1) == 1)).select("a", "n_a", "b", "n_b").distinct()
    seen_from = lambda x, y: F.struct(F.col(x).alias("word"), F.col(y).alias("near"), F.col(f"n_{y}").alias("near_n"))
    return pairs.select(F.inline(F.array(seen_from("a", "b"), seen_from("b", "a"))))


def follow_forms(forms: DataFrame) -> DataFrame:
    """The last form that each word leads to: word, root.

    ``forms`` has the columns word and form.  Each round doubles the number of
    steps taken, and a form is always more frequent than its word, so that
    there are few rounds and no circles.
    """
    roots = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = materialize(roots.join(ahead, "root", "left"))
        if moved.where("further IS NOT NULL").isEmpty():
            return roots
        roots = moved.select("word", F.coalesce("further", "root").alias("root"))


def spelling_variants(runs: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT, min_ratio: float = MIN_RATIO) -> DataFrame:
    """Every counted word with its usual form: word, form, root, n, n_near, form_n.

    ``runs`` has a row for each occurrence, with the column word; null words
    are left out.  ``form`` is the most frequent near word, the first in the
    alphabet among equals, if it is ``min_ratio`` times as frequent, else null.
    ``root`` is where the forms end, or the word itself.  ``n_near`` counts
    the near words.
    """
    words = materialize(count_words(runs, min_chars, min_count))
    best = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    usual = -F.col("best.rank") >= min_ratio * F.col("n")
    found = materialize(words.join(best, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, -F.col("best.rank")).alias("form_n")))
    roots = follow_forms(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
