"""Scoring a stream of requests."""

import datetime
import os

from pyspark.sql import functions as F

from churnlens.config import compilable
from churnlens.operators import requests as rq
from churnlens.operators.features import FeatureModel
from churnlens.operators.trees import Node, TreeEnsemble
from churnlens.schema import SCORE_REQUESTS
from churnlens.streaming.requests import judged_requests


def test_each_request_of_a_batch_is_validated_once(spark, tmp_path, monkeypatch):
    # Bodies made up for this test: one is complete, one lacks fields, one is no JSON.
    good = '{"tenure": 5, "MonthlyCharges": 70.5, "TotalCharges": 350, "Contract": "One year", "PaymentMethod": "Mailed check", "InternetService": "DSL"}'
    at = datetime.datetime(2024, 1, 1)
    rows = [{"request_id": i, "customer_id": f"c{i}", "channel": "web", "sent_at": at, "received_at": at, "body": b} for i, b in enumerate([good, "{}", "x"])]
    spark.createDataFrame([tuple(r[c] for c in SCORE_REQUESTS.names) for r in rows], SCORE_REQUESTS).coalesce(1).write.parquet(f"{tmp_path}/in")
    seen, validate = spark.sparkContext.accumulator(0), rq.validate_records

    def count(i):
        seen.add(1)
        return i

    counted = F.udf(count, "long").asNondeterministic()
    monkeypatch.setattr(rq, "validate_records", lambda batch: validate(batch).withColumn("request_id", counted("request_id")))
    model = TreeEnsemble({0: {0: Node(0, None, None, None, None, None, 0.0, 1.0)}})
    out = judged_requests(spark, f"{tmp_path}/in", model, FeatureModel(30.0, 90.0), f"{tmp_path}/out", f"{tmp_path}/progress").orderBy("request_id").collect()
    assert [(r.request_id, r.churn_score, r.body) for r in out] == [(0, 0.5, good), (1, None, "{}"), (2, None, "x")]
    assert out[0].reasons == [] and out[1].reasons and out[2].reasons == ["not_json"]
    assert seen.value == 3


def test_a_batch_is_written_once(spark, tmp_path):
    at = datetime.datetime(2024, 1, 1)
    # A request made up for this test.
    spark.createDataFrame([(1, "c", "web", at, at, "{}")], "request_id long, customer_id string, channel string, sent_at timestamp, received_at timestamp, body string").select(
        *SCORE_REQUESTS.names).write.parquet(f"{tmp_path}/in")
    tables = lambda: set(os.listdir(spark.sparkContext.getCheckpointDir().removeprefix("file:")))
    before = tables()
    model = TreeEnsemble({0: {0: Node(0, None, None, None, None, None, 0.0, 1.0)}})
    assert judged_requests(spark, f"{tmp_path}/in", model, FeatureModel(30.0, 90.0), f"{tmp_path}/out", f"{tmp_path}/progress").count() == 1
    assert tables() == before


def test_long_generated_methods_are_avoided_while_writing(spark):
    limit = lambda: int(spark.conf.get("spark.sql.codegen.hugeMethodLimit"))
    before = limit()
    with compilable(spark), compilable(spark):
        assert limit() <= 8000
    assert limit() == before > 8000
