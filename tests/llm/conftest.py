import pytest
from pyspark.sql import types as T

# Made-up documents with everything a table may hold by accident; the extra
# columns have the names that operators use for their own.
SCHEMA = T.StructType(
    [T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("lang", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in ("score", "id", "node", "h", "t", "k", "label", "stays", "c1", "shard", "_text")]
)
LONG_WORD = "ab" * 3000
TEXTS = [None, "", "   \n\t", "?!", "one", "one two three four", "one two three four five six seven", "one two three four five six seven",
         "Zeile eins\nZeile zwei\n\n", LONG_WORD, "long " * 5000, "tie tie tie tie tie tie", "mark x@y.example 12", "é" * 30 + "\n" + "é" * 30]


@pytest.fixture(scope="session")
def odd_rows(spark):
    rows = [(i, t, "en" if i % 2 else None, *["x"] * 11) for i, t in enumerate(TEXTS)]
    rows += [(3, "repeated id", "en", *["x"] * 11), (3, "repeated id", "en", *["x"] * 11), (None, "no id at all", "en", *["x"] * 11), (None, None, None, *[None] * 11)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_rows(spark):
    return spark.createDataFrame([], SCHEMA)
