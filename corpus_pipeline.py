"""Prepare a corpus for language-model training, stage by stage.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame; its
result is written as Parquet and read back as the next stage's documents.  All
stages but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.config import materialize_result
from churnlens.llm import bpe, decontamination, jaccard, language, lines
from churnlens.llm.queries import read, tokenizer_file


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose language is recognised; those without letters or in no learnt language go."""
    return language.keep_known_language(docs, language.train_language_model(docs))


def without_shared_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the long lines that many share; ``n_chars`` follows the text."""
    cleaned = lines.LineIndex.build(docs).clean(docs, keep=tuple(docs.columns))
    new = {"text": F.when(F.col("text").isNotNull(), F.col("kept_text"))}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(F.col("n_dropped") > 0, F.char_length("kept_text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return cleaned.withColumns(new).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id, if any has one."""
    return jaccard.keep_one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no copy of a benchmark item."""
    return decontamination.drop_copies(docs, read(spark, root, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, with the text decoded from them."""
    return bpe.tokenize_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("lines", without_shared_lines),
    ("near copies", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""

    def after(stages: list) -> DataFrame:
        if not stages:
            return read(spark, sf_dir, "documents")
        *before, (_, stage) = stages
        return materialize_result(spark, lambda: stage(spark, after(before), sf_dir))  # the stage before goes once this one is written

    return after(STAGES)
