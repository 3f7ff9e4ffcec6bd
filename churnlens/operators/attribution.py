"""Working with per-row attribution arrays (one value per model feature).

The attribution array comes from ``TreeEnsemble.shap_column``.  Everything
after it is SQL: long form through ``posexplode``, importance as one aggregate
of 2 x features expressions, per-row top factors by sorting a 44-element
array of structs inside the row (no shuffle).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.schema import FEATURES

INCREASES = "increases churn risk"
DECREASES = "decreases churn risk"


def feature_names(features: list[str] | None = None) -> Column:
    return F.array(*[F.lit(f) for f in (features or FEATURES)])


def long_form(df: DataFrame, keys: list[str], phi: str = "phi",
              features: list[str] | None = None, value_name: str = "attribution") -> DataFrame:
    """One row per key and feature."""
    names = feature_names(features)
    return df.select(*keys, F.posexplode(phi).alias("_pos", value_name)).select(
        *keys, F.element_at(names, F.col("_pos") + 1).alias("feature"), value_name
    )


def global_importance(df: DataFrame, phi: str = "phi", top: int = 15,
                      features: list[str] | None = None) -> DataFrame:
    """Mean absolute attribution per feature; the ``top`` features ranked."""
    feats = features or FEATURES
    means = df.agg(*[F.avg(F.abs(F.col(phi)[i])).alias(f"_m{i}") for i in range(len(feats))])
    pairs = F.array(*[
        F.struct(F.lit(i).alias("pos"), F.lit(f).alias("feature"), F.col(f"_m{i}").alias("importance"))
        for i, f in enumerate(feats)
    ])
    table = means.select(F.inline(pairs))
    # One row per feature: the ranking window is over the feature list.
    rank = Window.orderBy(F.desc("importance"), F.asc("pos"))
    return (
        table.withColumn("rank", F.row_number().over(rank))
        .where(F.col("rank") <= top)
        .select("feature", "importance", F.col("rank").cast("int").alias("rank"))
    )


def top_factors(phi: Column, values: Column, k: int = 5, with_shap: bool = True,
                features: list[str] | None = None) -> Column:
    """The k features with the largest rounded |attribution|, ties in feature order.

    ``values`` is an array of the row's feature values as doubles.
    """
    names = feature_names(features)
    n = len(features or FEATURES)
    # Written out per feature and per factor: functions with lambdas are interpreted, row by row.
    entries = F.array(*[F.struct(
        (-F.round(F.abs(phi[i]), 4)).alias("neg_mag"),
        F.lit(i).alias("pos"),
        phi[i].alias("shap_value"),
        values[i].alias("value"),
    ) for i in range(n)])
    chosen = F.sort_array(entries)

    def as_factor(e: Column) -> Column:
        fields = [F.element_at(names, e["pos"] + 1).alias("feature")]
        if with_shap:
            fields.append(e["shap_value"].alias("shap_value"))
        fields += [
            F.when(e["shap_value"] > 0, F.lit(INCREASES)).otherwise(F.lit(DECREASES)).alias("direction"),
            (-e["neg_mag"]).alias("magnitude"),
            e["value"].alias("value"),
        ]
        return F.struct(*fields)

    return F.array(*[as_factor(chosen[i]) for i in range(min(k, n))])


def value_array(features: list[str] | None = None) -> Column:
    return F.array(*[F.col(f"`{f}`").cast("double") for f in (features or FEATURES)])


def plain_decimal(x: Column, scale: int = 4) -> Column:
    """Shortest plain decimal text of a value already rounded to ``scale`` places.

    At least one digit after the point and never an exponent: 0.0, 0.5, 0.1234.
    """
    fixed = F.format_string(f"%.{scale}f", x)
    trimmed = F.regexp_replace(fixed, "0+$", "")
    return F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(trimmed)


def factors_text(factors: Column, k: int = 5) -> Column:
    """One line per factor, for the first ``k``: '- feature: direction (magnitude: m)', joined by newlines."""
    listed = [F.get(factors, F.lit(i)) for i in range(k)]
    lines = [F.concat(
        F.lit("- "), f["feature"], F.lit(": "), f["direction"],
        F.lit(" (magnitude: "), plain_decimal(f["magnitude"]), F.lit(")"),
    ) for f in listed]
    return F.when(factors.isNotNull(), F.concat_ws("\n", *lines))  # leaves out the nulls behind a shorter list
