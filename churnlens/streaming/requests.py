"""Streaming request jobs: dedupe, score and report requests as files land.

Each micro-batch writes what it found to a folder of its own, named by the
batch id, which a replay after a crash replaces.  The result tables are built
from these folders: of all deliveries of a request, the one received first
counts.  So neither the order in which files arrive nor the cut into batches
matters, and no batch reads the history.

Progress lives in the checkpoint folder, so a restart resumes from the last
committed batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from churnlens.config import compilable
from churnlens.functions.tiers import churn_percent, risk_tier
from churnlens.operators import requests as rq
from churnlens.operators.cleaning import clean_columns
from churnlens.operators.features import FeatureModel, align
from churnlens.operators.trees import TreeEnsemble
from churnlens.schema import FEATURES, SCORE_REQUESTS
from churnlens.sources.stages import write_stage

META = ["request_id", "customer_id", "received_at", "sent_at", "channel"]
SCORES = ["churn_score", "churn_percent", "risk_tier"]
JUDGED = StructType([
    *SCORE_REQUESTS.fields,
    StructField("reasons", ArrayType(StringType())),
    StructField("churn_score", DoubleType()),
    StructField("churn_percent", StringType()),
    StructField("risk_tier", StringType()),
])


def _deliveries(spark: SparkSession, source: str, folder: str, checkpoint: str, schema: StructType,
                work: Callable[[DataFrame], DataFrame], files_per_batch: int | None) -> DataFrame:
    """Run ``work`` on the new files in ``source``; return the first delivery of every request so far."""
    reader = spark.readStream.schema(SCORE_REQUESTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def process(batch: DataFrame, batch_id: int) -> None:
        with compilable(batch.sparkSession):
            work(batch).write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")

    query = (reader.parquet(source).writeStream.foreachBatch(process)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{folder}/batch=-1")  # there may be no batch yet
    return rq.first_delivery(spark.read.schema(schema).parquet(folder).select(*schema.names))


def judged_requests(spark: SparkSession, source: str, model: TreeEnsemble, features: FeatureModel,
                    output: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Validate and score the requests in ``source``: one row per request, with reasons or scores."""

    def work(batch: DataFrame) -> DataFrame:
        kept = [*META, "body", "reasons"]
        rows = clean_columns(rq.apply_defaults(rq.validate_records(batch), ("body", "reasons"), rejected=True), untouched=kept)
        scored = align(features.engineered(rows), FEATURES, kept).withColumn("p", model.probability())
        accepted = F.size("reasons") == 0
        scores = [F.round("p", 4), churn_percent(F.col("p")), risk_tier(F.col("p"))]
        return scored.select(*SCORE_REQUESTS.names, "reasons", *[F.when(accepted, c).alias(name) for c, name in zip(scores, SCORES, strict=True)])

    return _deliveries(spark, source, f"{output}/judged", checkpoint, JUDGED, work, files_per_batch)


def stream_scores(spark: SparkSession, source: str, model: TreeEnsemble, features: FeatureModel,
                  output: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Score requests from the files in ``source`` until none are left.

    Accepted requests go to ``<output>/scored`` and rejected ones, with their
    reasons, to ``<output>/quarantine``.  Returns the scored table.
    """
    judged = judged_requests(spark, source, model, features, output, checkpoint, files_per_batch)
    write_stage(judged.where(F.size("reasons") > 0).drop(*SCORES), f"{output}/quarantine")
    return write_stage(judged.where(F.size("reasons") == 0).select("request_id", "customer_id", *SCORES), f"{output}/scored")


def stream_dedupe(spark: SparkSession, source: str, output: str, checkpoint: str,
                  files_per_batch: int | None = None) -> DataFrame:
    """Reduce landed request files to one row per request_id (the first delivery)."""
    first = _deliveries(spark, source, f"{output}/deliveries", checkpoint, SCORE_REQUESTS, rq.first_delivery, files_per_batch)
    return write_stage(first.select(*SCORE_REQUESTS.names), f"{output}/requests")


def latest_scores(judged: DataFrame) -> DataFrame:
    """Each customer's accepted request with the latest event time, then arrival, then id."""
    rows = judged.where((F.size("reasons") == 0) & F.col("customer_id").isNotNull()).withColumn("event_time", rq.event_time())
    last = F.max_by(F.struct("request_id", "event_time", "churn_score", "risk_tier"), F.struct("event_time", "received_at", "request_id"))
    return rows.groupBy("customer_id").agg(last.alias("last")).select("customer_id", "last.*")


def tier_counts(judged: DataFrame) -> DataFrame:
    """Accepted requests per UTC hour of event time and risk tier."""
    hour = F.timestamp_micros((F.floor(F.unix_micros(rq.event_time()) / 3_600_000_000) * 3_600_000_000).cast("long"))
    return judged.where(F.size("reasons") == 0).groupBy(hour.alias("window_start"), "risk_tier").agg(F.count(F.lit(1)).alias("requests"))
