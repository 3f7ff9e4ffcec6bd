"""Jobs that watch the scored requests: rising risk and drifting features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.config import materialize
from churnlens.functions.tiers import TIERS, risk_tier
from churnlens.operators import requests as rq
from churnlens.operators.drift import stability_index
from churnlens.operators.features import fit_features
from churnlens.operators.history import with_previous
from churnlens.plans.common import cleaned
from churnlens.plans.requests import request_features, requests, score_requests
from churnlens.schema import FEATURES

WEEK = 7 * 86_400_000_000
#: The first Monday after the epoch, in microseconds.
MONDAY = 4 * 86_400_000_000


def utc_week(ts: Column) -> Column:
    """Monday 00:00 UTC of a timestamp's week, whatever the session time zone."""
    return F.timestamp_micros((F.floor((F.unix_micros(ts) - MONDAY) / F.lit(WEEK)) * WEEK + MONDAY).cast("long"))


def risk_escalations(spark: SparkSession, root: str) -> DataFrame:
    """Requests whose risk tier is higher than that of the same customer's request before."""
    scored = materialize(score_requests(spark, root).where("customer_id IS NOT NULL").select(
        "request_id", "customer_id", "received_at", rq.event_time().alias("event_time"), risk_tier(F.col("p")).alias("risk_tier")))
    pairs = with_previous(scored, "customer_id", ["event_time", "received_at", "request_id"], ["request_id", "event_time", "risk_tier"])
    # Tiers are listed from the highest down.
    place = F.array(*[F.lit(t) for t in TIERS])
    rose = F.array_position(place, F.col("risk_tier")) < F.array_position(place, F.col("previous.risk_tier"))
    return pairs.where(rose).select(
        "request_id", "customer_id", "event_time", "risk_tier", F.col("previous.request_id").alias("previous_request_id"),
        F.col("previous.event_time").alias("previous_event_time"), F.col("previous.risk_tier").alias("previous_tier"))


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """Stability index of every feature of accepted requests, by week, against the subscriber base."""
    clean = materialize(cleaned(spark, root))
    model = fit_features(clean)
    accepted = request_features(rq.apply_defaults(rq.validate_records(requests(spark, root))), model)
    weekly = accepted.withColumn("week_start", utc_week(rq.event_time()))
    drift = stability_index(model.transform(clean), weekly, ["week_start"], FEATURES)
    return drift.withColumnRenamed("rows", "requests")
