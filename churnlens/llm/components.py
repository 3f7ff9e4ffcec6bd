"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.config import materialize


def _to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie the neighbours of each node u to the smallest of them and u.

    ``larger`` moves the neighbours above u, else those below it and u itself.
    """
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    seen = both if larger else both.where("v < u")
    least = seen.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    moved = seen.join(least, "u")
    moved = moved.where("v > u").select("v", "m") if larger else moved.select("v", "m").unionByName(least.select(F.col("u").alias("v"), "m"))
    return moved.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _is_settled(edges: DataFrame) -> bool:
    """Whether every node points at one root only."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        edges.select(F.col("v").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up > 1 OR up = 1 AND down = 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (u, v: longs) with the smallest node it reaches: node, label.

    Star contraction: in turn, larger and smaller neighbours are tied to the
    smallest one, until every edge points at the root of its component.  The
    number of rounds grows with the logarithm of the component size, and no
    component is ever gathered in one place.
    """
    edges = materialize(edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    while not _is_settled(edges):
        edges = materialize(_to_smallest(_to_smallest(edges, True), False))
    roots = edges.select(F.col("v").alias("node")).distinct().withColumn("label", F.col("node"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("label")).unionByName(roots)
