"""Probability, tier and display expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnlens import config

TIERS = ["critical", "high", "medium", "low"]


def sigmoid(margin: Column) -> Column:
    """Logistic function of a log-odds margin."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def risk_tier(p: Column, closed: str = "left") -> Column:
    """Tier of a churn probability.

    ``closed='left'`` puts a probability exactly on a cut-off into the upper
    tier (0.45 is high); ``closed='right'`` puts it into the lower one (0.45
    is medium).  Null and NaN give null.
    """
    if closed not in ("left", "right"):
        raise ValueError("closed must be 'left' or 'right'")

    def above(cut: float) -> Column:
        return p >= F.lit(cut) if closed == "left" else p > F.lit(cut)

    return (
        F.when(p.isNull() | F.isnan(p), F.lit(None).cast("string"))
        .when(above(config.TIER_CRITICAL), "critical")
        .when(above(config.TIER_HIGH), "high")
        .when(above(config.TIER_MEDIUM), "medium")
        .otherwise("low")
    )


def churn_percent(p: Column) -> Column:
    """Probability as percent text with one decimal, such as '86.9%'."""
    return F.format_string("%.1f%%", p * F.lit(100.0))
