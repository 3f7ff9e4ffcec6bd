"""Jobs that look ahead: when customers leave, and what an offer would change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens import config
from churnlens.functions.tiers import risk_tier
from churnlens.operators.features import fit_features
from churnlens.operators.outlook import leave_probability, median_months_left
from churnlens.operators.survival import BaselineCurve, HazardModel, baseline_hazard
from churnlens.plans.common import cleaned, tree_model
from churnlens.sources.tables import read_table

#: The offer: an annual contract at this share of the present monthly bill.
OFFER_CONTRACT = "One year"
OFFER_PRICE = 0.85


def churn_outlook(spark: SparkSession, root: str) -> DataFrame:
    """Chance that each current subscriber leaves within 1, 2 and 3 months, and the median months left.

    The hazard model gives survival since sign-up; here it is conditioned on
    the tenure reached.  Subscribers with a null covariate are left out.
    """
    clean = config.materialize(cleaned(spark, root))
    model = HazardModel.from_dataframe(read_table(spark, root, "hazard_terms"))
    rows = fit_features(clean).transform(clean).where(F.col("Churn").isNotNull() & model.complete())
    curve = BaselineCurve.from_dataframe(baseline_hazard(rows.withColumn("event", F.col("Churn")), model))
    current = rows.where(F.col("Churn") == 0).select("customerID", F.col("tenure").cast("int").alias("tenure"), model.risk().alias("risk"))
    risk, stayed = F.col("risk"), F.col("tenure")
    return current.select(
        "customerID", "tenure",
        *[leave_probability(curve, risk, stayed, F.lit(k)).alias(f"leave_prob_{30 * k}_days") for k in (1, 2, 3)],
        median_months_left(curve, risk, stayed).alias("median_months_left"),
    )


def offer_impact(spark: SparkSession, root: str, threshold: float = config.THRESHOLD) -> DataFrame:
    """Churn score of at-risk monthly subscribers before and after a discounted annual contract.

    The features are made anew from the changed contract and bill; the bill
    quartiles stay those of the present customers, so one offer never moves
    another customer's score.
    """
    clean = config.materialize(cleaned(spark, root))
    features, trees = fit_features(clean), tree_model(spark, root)
    monthly = features.engineered(clean.where(F.col("Contract") == "Month-to-month"))
    at_risk = monthly.withColumn("p", trees.probability()).where(F.col("p") >= threshold)
    offered = at_risk.withColumns({"Contract": F.lit(OFFER_CONTRACT), "MonthlyCharges": F.col("MonthlyCharges") * OFFER_PRICE})
    after = features.engineered(offered).withColumn("q", trees.probability())
    scores = after.withColumns({"score_before": F.round("p", 4), "score_after": F.round("q", 4)})
    return scores.select(
        "customerID", F.col("tenure").cast("int").alias("tenure"), "score_before", "score_after",
        risk_tier(F.col("p")).alias("tier_before"), risk_tier(F.col("q")).alias("tier_after"),
        F.round(F.col("score_after") - F.col("score_before"), 4).alias("score_change"),
        (F.col("q") >= threshold).alias("still_at_risk"),
    )
