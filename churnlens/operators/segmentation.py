"""Risk segments: cluster at-risk customers by why the model flags them.

Attributions are standardised per feature with statistics from one global
aggregate (two numbers per feature), clustered with MLlib k-means (best of
several seeded starts by training cost), and each segment is described by the
features whose mean attribution is largest in absolute value.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens import config
from churnlens.schema import FEATURES


def standardize(df: DataFrame, phi: str = "phi", n: int | None = None) -> DataFrame:
    """Add ``z``: each attribution minus its feature mean, over the population deviation.

    A feature with zero deviation gets 0.  The 2n statistics come from one
    aggregate and enter the plan as literals.
    """
    n = n or len(FEATURES)
    stats = df.agg(*[F.avg(F.col(phi)[i]).alias(f"m{i}") for i in range(n)],
                   *[F.stddev_pop(F.col(phi)[i]).alias(f"s{i}") for i in range(n)]).first()
    means = [stats[f"m{i}"] or 0.0 for i in range(n)]
    devs = [stats[f"s{i}"] or 0.0 for i in range(n)]
    z = F.array(*[
        (F.col(phi)[i] - F.lit(means[i])) / F.lit(devs[i]) if devs[i] > 0 else F.lit(0.0)
        for i in range(n)
    ])
    return df.withColumn("z", z)


def cluster(df: DataFrame, k: int = config.SEGMENTS, starts: int = config.KMEANS_STARTS,
            seed: int = config.SEED, max_iter: int = 300) -> DataFrame:
    """Add ``segment_id``: k-means on ``z``, best of ``starts`` seeded runs.

    Each run iterates to a fixed point (tolerance 0), so every row ends up
    nearest to the mean of its own segment; the run with the lowest
    within-segment sum of squares among those with k non-empty segments wins.
    Fewer than k distinct rows make a segment each, and no rows none.
    """
    vec = df.withColumn("_zv", array_to_vector("z"))
    vec = config.materialize(vec)
    distinct = vec.select("z").distinct().limit(k).count()
    if distinct < k:
        own = vec.select("z").distinct().withColumn("segment_id", F.row_number().over(Window.orderBy("z")) - 1)  # fewer than k rows
        return vec.join(F.broadcast(own), "z").select(*df.columns, "segment_id")
    best = None
    for s in range(starts):
        km = KMeans(k=k, seed=seed + s, maxIter=max_iter, tol=0.0, featuresCol="_zv",
                    predictionCol="segment_id")
        model = km.fit(vec)
        sizes = model.summary.clusterSizes
        cost = model.summary.trainingCost
        full = len(sizes) == k and min(sizes) > 0
        key = (0 if full else 1, cost)
        if best is None or key < best[0]:
            best = (key, model)
    return best[1].transform(vec).drop("_zv").withColumn("segment_id", F.col("segment_id").cast("int"))


def segment_drivers(df: DataFrame, phi: str = "phi", top: int = 3,
                    features: list[str] | None = None) -> DataFrame:
    """Per segment, the ``top`` features by |mean attribution| (ties in feature order)."""
    feats = features or FEATURES
    means = df.groupBy("segment_id").agg(*[F.avg(F.col(phi)[i]).alias(f"_m{i}") for i in range(len(feats))])
    pairs = F.array(*[
        F.struct(F.lit(i).alias("pos"), F.lit(f).alias("feature"), F.col(f"_m{i}").alias("mean_attribution"))
        for i, f in enumerate(feats)
    ])
    long = means.select("segment_id", F.inline(pairs))
    # Rows: segments x features, a table bounded by k x features.
    order = Window.partitionBy("segment_id").orderBy(F.desc(F.abs("mean_attribution")), F.asc("pos"))
    return (
        long.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .select("segment_id", F.col("rank").cast("int").alias("rank"), "feature", "mean_attribution")
    )


def name_rule(drivers_text: Column, first_driver: Column) -> Column:
    """Segment name from its drivers joined by spaces and lower-cased.

    Ordered keyword rules; the first that matches wins.
    """
    has = drivers_text.contains
    return (
        F.when(has("is_month_to_month") & has("is_new_customer"), "new-and-uncommitted")
        .when(has("is_month_to_month") & has("monthly_charges"), "price-sensitive")
        .when(has("has_fiber") | has("has_internet"), "service-dissatisfied")
        .when(has("tenure") & ~has("is_long_term"), "early-lifecycle")
        .when(has("churn_risk_score"), "multi-risk-factor")
        .when(has("total_services") | has("has_security"), "low-engagement")
        .otherwise(F.concat(F.lit("segment-"), F.substring(first_driver, 1, 12)))
    )


def name_segments(drivers: DataFrame) -> DataFrame:
    """One name per segment from its ranked drivers."""
    per = drivers.groupBy("segment_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "feature"))).alias("_d")
    )
    names = F.transform("_d", lambda d: d["feature"])
    return per.select(
        "segment_id",
        name_rule(F.lower(F.array_join(names, " ")), F.element_at(names, 1)).alias("segment_name"),
        names.alias("top_drivers"),
    )
