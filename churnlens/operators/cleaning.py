"""Cleaning the raw subscriber export.

All steps are one projection, plus one aggregate for merging duplicate
profiles.  The merge is a hash aggregate keyed on every profile column with a
map-side partial ``min``, so a profile repeated millions of times collapses
before the shuffle and never lands whole on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from churnlens.functions.text import decimal_text_to_double, strip_ws, yes_no
from churnlens.schema import YES_NO_COLUMNS

ID = "customerID"
LABEL = "Churn"


def trim_strings(df: DataFrame, untouched=()) -> DataFrame:
    """Strip edge white space (Unicode spaces included) from every text column."""
    cols = [
        strip_ws(F.col(f"`{f.name}`")).alias(f.name)
        if isinstance(f.dataType, StringType) and f.name not in untouched
        else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ]
    return df.select(*cols)


def coerce_total_charges(col=None):
    """TotalCharges text to a double: trimmed decimal text parses, the rest is 0."""
    col = F.col("TotalCharges") if col is None else col
    return F.coalesce(decimal_text_to_double(strip_ws(col)), F.lit(0.0))


def encode_label(col=None):
    """Trimmed 'Yes' -> 1, 'No' -> 0, anything else -> null."""
    col = F.col(LABEL) if col is None else col
    return yes_no(strip_ws(col))


def encode_yes_no(col):
    """Trimmed 'Yes' -> 1; 'No' and 'No phone service' -> 0; else null."""
    return yes_no(strip_ws(col), ("No", "No phone service"))


def clean_columns(df: DataFrame, untouched=()) -> DataFrame:
    """Row-wise cleaning: trim, parse charges, encode label and yes/no columns.

    Works on any frame that has the export's columns; columns named in
    ``untouched`` (request metadata, say) pass through unchanged.  Headers
    are stripped of surrounding white space first.
    """
    df = df.toDF(*[c.strip() for c in df.columns])
    df = trim_strings(df, untouched)
    updates = {}
    if "TotalCharges" in df.columns:
        tc = F.col("TotalCharges")
        if isinstance(df.schema["TotalCharges"].dataType, StringType):
            updates["TotalCharges"] = coerce_total_charges(tc)
        else:
            updates["TotalCharges"] = F.coalesce(tc.cast("double"), F.lit(0.0))
    if LABEL in df.columns and isinstance(df.schema[LABEL].dataType, StringType):
        updates[LABEL] = encode_label(F.col(LABEL))
    if "SeniorCitizen" in df.columns:
        updates["SeniorCitizen"] = F.col("SeniorCitizen").cast("int")
    for c in YES_NO_COLUMNS:
        if c in df.columns and isinstance(df.schema[c].dataType, StringType):
            updates[c] = encode_yes_no(F.col(c))
    return df.withColumns(updates)


def dedupe_profiles(df: DataFrame, id_col: str = ID) -> DataFrame:
    """Merge rows equal in every column but the ID; keep the smallest ID.

    Nulls compare equal and the label takes part.  Without an ID column the
    rows are simply made distinct.  Output columns keep the input order.
    """
    if id_col not in df.columns:
        return df.dropDuplicates()
    keys = [c for c in df.columns if c != id_col]
    merged = df.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(F.min(id_col).alias(id_col))
    return merged.select(*[F.col(f"`{c}`") for c in df.columns])


def clean_customers(raw: DataFrame, dedupe: bool = True) -> DataFrame:
    """The cleaned subscriber table: typed values, one row per distinct profile.

    ``dedupe=False`` keeps every row (exact copies aside, which callers drop
    themselves when they need to); scoring uses that, since two customers with
    equal attributes are still two customers.
    """
    cleaned = clean_columns(raw)
    return dedupe_profiles(cleaned) if dedupe else cleaned


def quality_summary(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Rows before and after cleaning, duplicates removed, null cells, churn rate."""
    nulls = sum(F.col(f"`{c}`").isNull().cast("long") for c in cleaned.columns)
    before = raw.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.lit(None).cast("long").alias("rows_after"),
        F.lit(None).cast("long").alias("null_cells"),
        F.lit(None).cast("double").alias("label_sum"),
        F.lit(None).cast("long").alias("label_rows"),
    )
    after = cleaned.agg(
        F.lit(None).cast("long").alias("rows_before"),
        F.count(F.lit(1)).alias("rows_after"),
        F.coalesce(F.sum(nulls), F.lit(0)).cast("long").alias("null_cells"),
        F.sum(F.col(LABEL).cast("double")).alias("label_sum"),
        F.count(LABEL).alias("label_rows"),
    )
    both = before.unionByName(after).agg(
        F.max("rows_before").alias("rows_before"),
        F.max("rows_after").alias("rows_after"),
        F.max("null_cells").alias("null_cells"),
        (F.max("label_sum") / F.nullif(F.max("label_rows"), F.lit(0))).alias("churn_rate"),
    )
    return both.select(
        "rows_before",
        "rows_after",
        (F.col("rows_before") - F.col("rows_after")).alias("duplicates_removed"),
        "null_cells",
        "churn_rate",
    )
