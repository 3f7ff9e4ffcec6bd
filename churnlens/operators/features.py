"""Model features from cleaned subscriber rows.

``fit_features`` learns the only data-dependent statistics, the lower and
upper quartiles of the monthly bill, in one global aggregate.  The returned
``FeatureModel`` is then a pure projection with the quartiles as literals, so
featurising a table, a request batch or a stream adds no shuffle.  Category
levels are frozen: the dummies are those of the request schema's domain, and
unseen or dirty values give all-zero dummies.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.schema import (
    ADDON_COLUMNS,
    CATEGORY_LEVELS,
    DUMMY_COLUMNS,
    ENGINEERED_FEATURES,
    FEATURES,
    SERVICE_COLUMNS,
)

ADDON_ZERO = ("No", "No internet service", "No phone service")
AUTO_PAYMENT = ("Bank transfer (automatic)", "Credit card (automatic)")
LONG_TERM = ("One year", "Two year")


def c(name: str) -> Column:
    return F.col(f"`{name}`")


def flag(cond: Column) -> Column:
    """1 when the condition is true, 0 when false or null."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def bill_quartiles(df: DataFrame, col: str = "MonthlyCharges", exact: bool = True,
                   accuracy: int = 10_000) -> tuple[float | None, float | None]:
    """Lower and upper quartile of a column, nulls ignored.

    The exact form interpolates linearly between closest ranks.  It keeps one
    entry per distinct value in its buffer, which suits money in cents; for a
    continuous column at very large scale pass ``exact=False`` for a bounded
    sketch (rank error about 1/accuracy).
    """
    if exact:
        q = F.percentile(c(col), F.array(F.lit(0.25), F.lit(0.75)))
    else:
        q = F.percentile_approx(c(col), F.array(F.lit(0.25), F.lit(0.75)), accuracy)
    row = df.agg(q.alias("q")).first()
    if row is None or row["q"] is None:
        return None, None
    return float(row["q"][0]), float(row["q"][1])


def tenure_columns(tenure: Column) -> dict[str, Column]:
    return {
        "tenure_years": tenure.cast("double") / F.lit(12.0),
        "is_new_customer": flag(tenure <= 3),
        "is_loyal_customer": flag(tenure >= 24),
    }


def tenure_bucket(tenure: Column) -> Column:
    """Band 0..4 with upper edges 6, 12, 24, 48 belonging to the lower band."""
    return (
        F.when(tenure <= 6, 0)
        .when(tenure <= 12, 1)
        .when(tenure <= 24, 2)
        .when(tenure <= 48, 3)
        .when(tenure.isNotNull(), 4)
    )


def spend_columns(tenure: Column, monthly: Column, total: Column) -> dict[str, Column]:
    avg = F.when(tenure > 0, total / tenure).otherwise(monthly)
    return {
        "avg_monthly_spend": avg,
        "charge_increase_ratio": F.when(avg > 0, monthly / avg).otherwise(F.lit(1.0)),
    }


def log1p_safe(x: Column) -> Column:
    """ln(1 + x); null for a null input or one at or below -1."""
    return F.when(x > -1, F.log1p(x))


def encode_addon(col: Column) -> Column:
    """'Yes' -> 1; 'No' and the two 'No ... service' values -> 0; else null."""
    return (
        F.when(col == "Yes", F.lit(1))
        .when(col.isin(*ADDON_ZERO), F.lit(0))
        .otherwise(F.lit(None).cast("int"))
    )


def one_hot(col: str, levels: list[str]) -> dict[str, Column]:
    """Dummies for every level but the first; null and unseen values are all 0."""
    return {f"{col}_{lvl}": flag(c(col) == lvl) for lvl in levels[1:]}


@dataclass(frozen=True)
class FeatureModel:
    """Fitted feature statistics: the bill quartiles."""

    p25: float | None
    p75: float | None

    def service_flags(self, df: DataFrame) -> DataFrame:
        """Encode the six add-on columns when they are still text."""
        updates = {
            a: encode_addon(c(a))
            for a in ADDON_COLUMNS
            if a in df.columns and df.schema[a].dataType.typeName() == "string"
        }
        return df.withColumns(updates) if updates else df

    def engineered(self, df: DataFrame) -> DataFrame:
        """Append the 21 engineered features and the 8 dummies."""
        df = self.service_flags(df)
        tenure, monthly, total = c("tenure"), c("MonthlyCharges"), c("TotalCharges")
        p75 = F.lit(self.p75).cast("double")
        p25 = F.lit(self.p25).cast("double")
        first = {**tenure_columns(tenure), "tenure_bucket": tenure_bucket(tenure)}
        first.update(spend_columns(tenure, monthly, total))
        first.update(
            {
                "is_high_value": flag(monthly > p75),
                "is_low_value": flag(monthly < p25),
                "monthly_charges_log": log1p_safe(monthly),
                "total_charges_log": log1p_safe(total),
                "total_services": sum(F.coalesce(c(s), F.lit(0)) for s in SERVICE_COLUMNS).cast("int"),
                "has_streaming": flag((c("StreamingTV") == 1) | (c("StreamingMovies") == 1)),
                "has_security_services": flag((c("OnlineSecurity") == 1) | (c("DeviceProtection") == 1)),
                "has_support_services": flag((c("TechSupport") == 1) | (c("OnlineBackup") == 1)),
                "is_month_to_month": flag(c("Contract") == "Month-to-month"),
                "is_long_term_contract": flag(c("Contract").isin(*LONG_TERM)),
                "is_auto_payment": flag(c("PaymentMethod").isin(*AUTO_PAYMENT)),
                "has_internet": flag(~c("InternetService").eqNullSafe("No")),
                "has_fiber": flag(c("InternetService").eqNullSafe("Fiber optic")),
            }
        )
        for col, levels in CATEGORY_LEVELS.items():
            first.update(one_hot(col, levels))
        df = df.withColumns(first)
        second = {
            "service_adoption_rate": c("total_services") / F.lit(float(len(SERVICE_COLUMNS))),
            "churn_risk_score": (
                3 * c("is_month_to_month")
                + 2 * c("is_new_customer")
                + (1 - c("has_security_services"))
                + (1 - c("is_auto_payment"))
                + c("is_high_value")
            ).cast("int"),
        }
        return df.withColumns(second)

    def transform(self, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
        """Feature table: key columns in ``keep``, the 44 features, then the label.

        ``keep`` defaults to the customer ID when present.  Missing model
        columns would be filled with 0 by ``align``.
        """
        out = self.engineered(df)
        if keep is None:
            keep = [k for k in ("customerID",) if k in df.columns]
        tail = ["Churn"] if "Churn" in df.columns else []
        return out.select(*[c(k) for k in keep], *[c(f) for f in FEATURES], *[c(t) for t in tail])


def fit_features(cleaned: DataFrame, exact: bool = True) -> FeatureModel:
    p25, p75 = bill_quartiles(cleaned, exact=exact)
    return FeatureModel(p25=p25, p75=p75)


def align(df: DataFrame, features: list[str], keep: list[str]) -> DataFrame:
    """Select ``keep`` and ``features`` in order, adding absent features as 0."""
    cols = [c(k) for k in keep]
    for f in features:
        cols.append(c(f) if f in df.columns else F.lit(0).alias(f))
    return df.select(*cols)


__all__ = [
    "DUMMY_COLUMNS",
    "ENGINEERED_FEATURES",
    "FEATURES",
    "FeatureModel",
    "align",
    "bill_quartiles",
    "fit_features",
]
