"""What changed between one event of a customer and the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3_600_000_000


def with_previous(events: DataFrame, key: str, order: list[str], fields: list[str]) -> DataFrame:
    """Add ``previous``: the ``fields`` of the same key's event just before, or null.

    ``order`` starts with a timestamp and leaves no ties.  Events are compared
    within an hour first, and the last event of each hour is handed on to the
    next one that has any, so a key with very many events is spread over tasks.
    """
    hourly = events.withColumn("_hour", F.floor(F.unix_micros(order[0]) / F.lit(HOUR)))
    inside = Window.partitionBy(key, "_hour").orderBy(*order)
    linked = hourly.withColumn("_near", F.lag(F.struct(*fields)).over(inside))
    last = hourly.groupBy(key, "_hour").agg(F.max_by(F.struct(*fields), F.struct(*order)).alias("_last"))
    handed = last.select(key, "_hour", F.lag("_last").over(Window.partitionBy(key).orderBy("_hour")).alias("_far"))
    return linked.join(handed, [key, "_hour"]).withColumn("previous", F.coalesce("_near", "_far")).drop("_hour", "_near", "_far")
