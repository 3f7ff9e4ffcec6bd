"""Attribution jobs: Shapley values of the tree model and what they rank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import attribution as at
from churnlens.plans.common import features, tree_model


def attributions(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows with ``phi``, the array of per-feature attributions."""
    model = tree_model(spark, root)
    return features(spark, root).withColumn("phi", model.shap_column())


def shap_values(spark: SparkSession, root: str) -> DataFrame:
    """Exact path-dependent Shapley value of every feature for every subscriber."""
    return at.long_form(attributions(spark, root), ["customerID"])


def global_importance(spark: SparkSession, root: str, top: int = 15) -> DataFrame:
    """The features with the largest mean absolute attribution."""
    return at.global_importance(attributions(spark, root), top=top)


def top_risk_factors(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Each subscriber's k features with the largest attribution magnitude."""
    a = attributions(spark, root)
    return a.select("customerID", at.top_factors(F.col("phi"), at.value_array(), k=k).alias("top_factors"))
