"""Drift of numeric columns against a base table: the population stability index."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.config import materialize

#: Bins between the base's quantiles; nulls are one more bin.
BINS = 10
#: Shares below this count as this, so that an empty bin has a finite logarithm.
LEAST_SHARE = 0.0001
#: Distinct values that one task ranks, about.
VALUES_PER_TASK = 2_000_000


def quantile_edges(base: DataFrame, columns: list[str]) -> dict[str, list[float]]:
    """Per column, the smallest values with at least 1/10 to 9/10 of the non-null ones at or below them.

    Exact at any size: distinct values are counted first, then dealt out in
    order, so that each task ranks a stretch of them and adds the counts of
    the stretches before.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"`{c}`").cast("double").alias("value")) for c in columns])
    counts = materialize(base.select(F.inline(pairs)).where("value IS NOT NULL").groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n")))
    tasks = 1 + counts.count() // VALUES_PER_TASK
    dealt = materialize(counts.repartitionByRange(tasks, "feature", "value").withColumn("stretch", F.spark_partition_id()))
    sizes = dealt.groupBy("feature", "stretch").agg(F.sum("n").alias("size"))
    of_feature = Window.partitionBy("feature")
    before = of_feature.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("feature", "stretch", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"), F.sum("size").over(of_feature).alias("total"))
    inside = Window.partitionBy("feature", "stretch").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    ranked = dealt.withColumn("inside", F.sum("n").over(inside)).join(offsets, ["feature", "stretch"])
    reached = (F.col("before") + F.col("inside")) * BINS
    edges = ranked.groupBy("feature").agg(F.array(*[F.min(F.when(reached >= F.col("total") * k, F.col("value"))) for k in range(1, BINS)]).alias("edges"))
    return {r["feature"]: r["edges"] for r in edges.collect()}


def bin_shares(rows: DataFrame, keys: list[str], columns: list[str], edges: dict[str, list[float]]) -> DataFrame:
    """Per key and column: the number of rows, and the share of each bin, nulls last."""

    def bin_of(name: str):
        value = F.col(f"`{name}`").cast("double")
        passed = sum(((value > e).cast("int") for e in edges.get(name, [])), F.lit(0))
        return F.when(value.isNull(), BINS).otherwise(passed)

    bins = F.array(*[F.struct(F.lit(c).alias("feature"), bin_of(c).alias("bin")) for c in columns])
    # Counting per bin first leaves one counter to update per value, not one for each bin.
    counts = rows.select(*keys, F.inline(bins)).groupBy(*keys, "feature", "bin").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n")
    return counts.groupBy(*keys, "feature").agg(
        total.alias("rows"), F.array(*[F.sum(F.when(F.col("bin") == b, F.col("n")).otherwise(0)) / total for b in range(BINS + 1)]).alias("shares"))


def stability_index(base: DataFrame, current: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Per key of ``current`` and column: keys, feature, rows, null_share and psi.

    ``psi`` sums (c - b) ln(c / b) over the bins, with c and b the bin's shares
    of the current and the base rows.  A base without rows has empty bins.
    """
    edges = quantile_edges(base, columns)
    # One row per column: small whatever the size of the base.
    expected = F.broadcast(bin_shares(base, [], columns, edges).select("feature", F.col("shares").alias("expected")))
    found = bin_shares(current, keys, columns, edges).join(expected, "feature", "left")
    empty = F.array(*[F.lit(0.0)] * (BINS + 1))

    def part(c, b):
        c, b = F.greatest(c, F.lit(LEAST_SHARE)), F.greatest(b, F.lit(LEAST_SHARE))
        return (c - b) * F.log(c / b)

    parts = F.zip_with("shares", F.coalesce("expected", empty), part)
    return found.select(*keys, "feature", "rows", F.get("shares", F.lit(BINS)).alias("null_share"), F.aggregate(parts, F.lit(0.0), lambda a, x: a + x).alias("psi"))
