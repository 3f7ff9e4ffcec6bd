import unicodedata

from pyspark.sql import functions as F

from churnlens.functions.text import decimal_text_to_double, strip_ws, yes_no
from churnlens.operators.cleaning import coerce_total_charges


def test_strip_ws_removes_unicode_edges_only(spark):
    rows = [("  a b\t",), (" Fiber optic ",), (" \t ",), (None,), ("x\n",)]
    out = [r[0] for r in spark.createDataFrame(rows, "s string").select(strip_ws("s")).collect()]
    assert out == ["a b", "Fiber optic", "", None, "x"]


def test_strip_ws_knows_every_unicode_space(spark):
    spaces = [c for c in map(chr, range(0x10000)) if unicodedata.category(c).startswith("Z") or c in "\t\n\v\f\r\u0085"]
    other = ["\u200b", "\ufeff", "\x1c", "\u0000"]
    rows = spark.createDataFrame([(f"{c}{c}a{c}b{c}", c) for c in spaces + other], "s string, c string").select(strip_ws("s").alias("s"), "c").collect()
    assert {r.c for r in rows if r.s == f"a{r.c}b"} == set(spaces)
    assert {r.c for r in rows if r.s == f"{r.c}{r.c}a{r.c}b{r.c}"} == set(other)


def test_total_charges_parsing(spark):
    vals = [" ", "", "abc", "NaN", "N/A", "1,204.50", "1.5d", None, " 12.5 ", "-780", "1e3", "\t41.32\t"]
    df = spark.createDataFrame([(v,) for v in vals], "t string")
    got = [r[0] for r in df.select(coerce_total_charges(F.col("t"))).collect()]
    assert got == [0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 12.5, -780.0, 1000.0, 41.32]


def test_decimal_text_and_yes_no(spark):
    df = spark.createDataFrame([("12",), ("x",), ("Yes",), ("No",), ("yes",)], "s string")
    rows = df.select(decimal_text_to_double(F.col("s")).alias("d"), yes_no(F.col("s")).alias("y")).collect()
    assert [r.d for r in rows] == [12.0, None, None, None, None]
    assert [r.y for r in rows] == [None, None, 1, 0, None]
