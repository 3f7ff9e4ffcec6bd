"""The operators of this package over a folder of tables: (spark, folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import bpe, decontamination, jaccard, language, lines, personal, repetition, sharding, topk, toxicity, wordpiece
from churnlens.sources.tables import table_path

SHARDS = 8


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def id_remainder(parts: int) -> F.Column:
    """Checksum of the document id, by which rows are held out."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def language_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learnt from two thirds of the labelled ones."""
    docs = read(spark, root, "documents")
    model = language.train_language_model(docs.where(id_remainder(3) != 1), others=False)
    return language.identify_languages(docs, model).select("doc_id", (id_remainder(3) == 1).alias("held_out"), "lang_pred", "score")


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in one of eight shards of nearly equal bytes."""
    return sharding.shard_documents(read(spark, root, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the lines that many documents share."""
    docs = read(spark, root, "documents")
    cleaned = lines.LineIndex.build(docs).clean(docs)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def repetition_rules(spark: SparkSession, root: str) -> DataFrame:
    """Repetition figures of every document and whether it is kept."""
    return repetition.measure_repetition(read(spark, root, "documents"))


def bpe_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    tokens = bpe.tokenize_documents(read(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))
    return tokens.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def word_piece_counts(spark: SparkSession, root: str) -> DataFrame:
    """Greedy word pieces of every document."""
    return wordpiece.count_pieces(read(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of near copies."""
    return jaccard.similar_groups(read(spark, root, "documents"))


def benchmark_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a copy of a benchmark item, with the item and the place."""
    return decontamination.find_copies(read(spark, root, "documents"), read(spark, root, "benchmark"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labelled ones."""
    docs, labels = read(spark, root, "documents"), read(spark, root, "labels")
    model = toxicity.train_toxicity_model(docs, labels.where(id_remainder(5) != 0))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", (id_remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    found = personal.find_personal_data(read(spark, root, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2(F.col("base_spans").cast("binary"), 256).alias("base_sha256"), "spans")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = read(spark, root, "embeddings")
    return topk.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"), k=5, scale=256)
