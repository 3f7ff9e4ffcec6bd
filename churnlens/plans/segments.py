"""Segmentation jobs: at-risk customers grouped by their attributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens import config
from churnlens.operators import segmentation as sg
from churnlens.operators.attribution import long_form
from churnlens.plans.common import features, tree_model
from churnlens.sources.stages import write_stage


def at_risk_attributions(spark: SparkSession, root: str,
                         threshold: float = config.THRESHOLD) -> DataFrame:
    """At-risk customers with probability and attribution array.

    The threshold filter runs before the attribution UDF, so Shapley values
    are computed only for the customers that need them.
    """
    model = tree_model(spark, root)
    scored = features(spark, root).withColumn("p", model.probability())
    at_risk = config.materialize(scored.where(F.col("p") >= threshold))
    return at_risk.withColumn("phi", model.shap_column()).select("customerID", "p", "phi")


def standardize_attributions(spark: SparkSession, root: str) -> DataFrame:
    """z-scores of at-risk customers' attributions, per feature."""
    z = sg.standardize(at_risk_attributions(spark, root))
    return long_form(z, ["customerID"], phi="z", value_name="z")


def _segmented(spark: SparkSession, root: str) -> DataFrame:
    a = config.materialize(at_risk_attributions(spark, root))
    return sg.cluster(sg.standardize(a))


def risk_segments(spark: SparkSession, root: str):
    """(assignments with phi, drivers, names) for one clustering run."""
    seg = config.materialize(_segmented(spark, root))
    drivers = sg.segment_drivers(seg)
    names = sg.name_segments(drivers)
    return seg, drivers, names


def segment_profiles_of(seg: DataFrame, names: DataFrame) -> DataFrame:
    sizes = seg.groupBy("segment_id").agg(
        F.count(F.lit(1)).alias("size"), F.round(F.avg("p"), 3).alias("avg_churn_prob")
    )
    return sizes.join(names, "segment_id").select(
        "segment_id", "segment_name", "size", "avg_churn_prob", "top_drivers"
    )


def build_risk_segments(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Assign each at-risk customer a named segment; write assignments and profiles."""
    seg, drivers, names = risk_segments(spark, root)
    assigned = seg.join(names.select("segment_id", "segment_name"), "segment_id").select(
        "customerID", F.col("p").alias("churn_prob"), "segment_id", "segment_name"
    )
    base = output or config.output_path(spark, "segments")
    write_stage(segment_profiles_of(seg, names), f"{base}/profiles")
    return write_stage(assigned, f"{base}/assignments")


def segment_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Each segment's three strongest drivers by |mean attribution|."""
    _, drivers, _ = risk_segments(spark, root)
    return drivers


def name_segments(spark: SparkSession, root: str) -> DataFrame:
    """Each segment's name from its drivers."""
    _, _, names = risk_segments(spark, root)
    return names.select("segment_id", "segment_name")


def segment_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Name, size, mean churn probability and drivers per segment."""
    seg, _, names = risk_segments(spark, root)
    return segment_profiles_of(seg, names)


def segment_distribution(spark: SparkSession, root: str) -> DataFrame:
    """At-risk customers per segment name."""
    seg, _, names = risk_segments(spark, root)
    return seg.join(names, "segment_id").groupBy("segment_name").agg(
        F.count(F.lit(1)).alias("customers")
    )
