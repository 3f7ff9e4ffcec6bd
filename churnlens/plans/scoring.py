"""Scoring jobs: the tree model over subscribers, tiers, metrics, the portfolio."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens import config
from churnlens.functions.tiers import TIERS, churn_percent, risk_tier as tier_of
from churnlens.operators import evaluation as ev
from churnlens.operators.features import align, fit_features
from churnlens.plans.common import cleaned, cleaned_rows, labelled_scores, scored_features, tree_model
from churnlens.schema import FEATURES
from churnlens.sources.stages import write_stage


def score_batch(spark: SparkSession, root: str) -> DataFrame:
    """Churn score (4 places) and risk tier for every featurised subscriber."""
    s = scored_features(spark, root)
    return s.select("customerID", F.round("p", 4).alias("churn_score"), tier_of(F.col("p")).alias("risk_tier"))


def risk_tier(spark: SparkSession, root: str) -> DataFrame:
    """Probability with its tier under both edge conventions."""
    s = scored_features(spark, root)
    p = F.col("p")
    return s.select("customerID", "p", tier_of(p).alias("risk_tier"),
                    tier_of(p, closed="right").alias("risk_tier_right_closed"))


def at_risk_customers(spark: SparkSession, root: str, threshold: float = config.THRESHOLD) -> DataFrame:
    """Subscribers with churn probability at or above the threshold."""
    s = scored_features(spark, root)
    return s.where(F.col("p") >= threshold).select("customerID", F.col("p").alias("churn_prob"))


def score_raw_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw row cleaned (no merging), featurised and scored."""
    model = fit_features(cleaned(spark, root))
    rows = cleaned_rows(spark, root)
    feats = align(model.engineered(rows), FEATURES, ["customerID", "tenure", "MonthlyCharges"])
    return feats.withColumn("p", tree_model(spark, root).probability())


def score_customers(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Score the raw export and write the scored table (replacing an earlier one)."""
    s = score_raw_rows(spark, root)
    out = s.select(
        "customerID", "tenure", "MonthlyCharges",
        F.round("p", 4).alias("churn_score"),
        churn_percent(F.col("p")).alias("churn_percent"),
        tier_of(F.col("p")).alias("risk_tier"),
    )
    return write_stage(out, output or config.output_path(spark, "scored_customers"))


# ---------------------------------------------------------------- evaluation
def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return ev.confusion_counts(labelled_scores(spark, root))


def precision_recall_f1(spark: SparkSession, root: str) -> DataFrame:
    pr = ev.precision_recall_f1(ev.confusion_counts(labelled_scores(spark, root)))
    return pr.select("precision", "recall", "f1_score")


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    return ev.roc_auc_and_ap(labelled_scores(spark, root)).select("auc_roc")


def average_precision(spark: SparkSession, root: str) -> DataFrame:
    return ev.roc_auc_and_ap(labelled_scores(spark, root)).select("auc_pr")


def approx_roc_auc(spark: SparkSession, root: str) -> DataFrame:
    return ev.approx_roc_auc(labelled_scores(spark, root))


def campaign_value(spark: SparkSession, root: str) -> DataFrame:
    return ev.campaign_value(ev.confusion_counts(labelled_scores(spark, root)))


def profit_curve(spark: SparkSession, root: str) -> DataFrame:
    return ev.profit_curve(labelled_scores(spark, root))


def optimal_threshold(spark: SparkSession, root: str) -> DataFrame:
    return ev.optimal_threshold(ev.profit_curve(labelled_scores(spark, root)))


def evaluate_model(spark: SparkSession, root: str) -> DataFrame:
    scores = config.materialize(labelled_scores(spark, root))
    return ev.evaluate(scores)


# ----------------------------------------------------------------- portfolio
def portfolio(spark: SparkSession, root: str) -> DataFrame:
    """Scored subscribers with tenure and bill, one row per cleaned row."""
    s = scored_features(spark, root)
    return s.select(
        "customerID", "tenure", "MonthlyCharges",
        F.round("p", 4).alias("churn_score"), tier_of(F.col("p")).alias("risk_tier"),
    )


def filter_rows(df: DataFrame, tiers=("critical", "high"), min_score: float = config.THRESHOLD) -> DataFrame:
    """Rows in the chosen tiers with rounded churn score at least ``min_score``."""
    tiers = list(tiers)
    if not tiers:
        return df.where(F.lit(False))
    return df.where(F.col("risk_tier").isin(*tiers) & (F.col("churn_score") >= F.lit(min_score)))


def filter_portfolio(spark: SparkSession, root: str, tiers=("critical", "high"),
                     min_score: float = config.THRESHOLD) -> DataFrame:
    """The retention team's view: chosen tiers, churn score at least a minimum."""
    return filter_rows(portfolio(spark, root), tiers, min_score)


def portfolio_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Customers, filtered at-risk customers, their mean score, critical count."""
    pf = portfolio(spark, root)
    kept = F.col("risk_tier").isin("critical", "high") & (F.col("churn_score") >= F.lit(config.THRESHOLD))
    return pf.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(kept).alias("at_risk_customers"),
        F.avg(F.when(kept, F.col("churn_score"))).alias("avg_churn_score"),
        F.count_if(F.col("risk_tier") == "critical").alias("critical_customers"),
    )


def top_at_risk(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """The k filtered subscribers with the highest churn score (ties by ID)."""
    order = [F.desc("churn_score"), F.asc("customerID"), F.asc("tenure"), F.asc("MonthlyCharges")]
    top = filter_portfolio(spark, root).orderBy(*order).limit(k)
    # ``limit`` leaves at most k rows; numbering them is a k-row window.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "customerID", "tenure", "MonthlyCharges", "churn_score", "risk_tier")


def tier_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Customers and share per tier; all four tiers appear."""
    pf = portfolio(spark, root)
    counts = pf.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.col("risk_tier") == t).alias(t) for t in TIERS],
    )
    pairs = F.array(*[F.struct(F.lit(t).alias("risk_tier"), F.col(t).alias("customers")) for t in TIERS])
    return counts.select("total", F.inline(pairs)).select(
        "risk_tier", "customers",
        F.when(F.col("total") > 0, F.col("customers") / F.col("total")).alias("share"),
    )
