"""Split a corpus into shards of nearly equal bytes without parting equal texts.

Equal texts form an atomic group.  Groups stand in the order of a 64-bit hash
of their text, and each shard takes a contiguous run of them.  The smallest
shard capacity that suffices is found by binary search, with a greedy check of
each candidate, and the groups are cut there.  A group as large as a fair
share of the rest gets a shard of its own first, so that it doesn't leave
other shards empty.

The search never sees all groups, only sums over ranges of hashes.  A
partition within a known capacity has each cut inside a narrow window of
bytes; only the ranges in these windows are summed again, more finely, until
they are single groups.  Everything that touches rows is DataFrame operations.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from churnlens.config import materialize

#: Bits of the hash that the first sums go by, and further bits of each refinement.
FIRST_BITS, MORE_BITS = 12, 6
#: A range over this part of a fair share is always refined, as it may hide a large group.
LARGE_PART = 16
#: Rows numbered in one piece, about, and fewest pieces of a shard.
ROWS_PER_PIECE, LEAST_PIECES = 500_000, 64


class HashRange(NamedTuple):
    first: int
    last: int
    size: int
    bits: int
    prefix: int


@dataclass(frozen=True)
class ShardPlan:
    """Hashes with a shard of their own, then the first hash of each further shard but one."""

    alone: list[int]
    cuts: list[int]

    def shard_of(self, h: Column) -> Column:
        """The shard of a text hash, as a column expression: no join is needed to deal out rows."""
        shard = F.lit(len(self.alone)) + sum(((h >= F.lit(c)).cast("int") for c in self.cuts), F.lit(0))
        for i, own in enumerate(self.alone):
            shard = F.when(h == F.lit(own), i).otherwise(shard)
        return shard.cast("int")


def greedy_cuts(ends: list[int], capacity: int, shards: int) -> list[int] | None:
    """Groups before each cut when every shard takes all that fit; None if some are left over.

    ``ends`` has the running total of the group sizes.
    """
    cuts, at = [], 0
    for _ in range(shards):
        at = bisect_right(ends, (ends[at - 1] if at else 0) + capacity)
        cuts.append(at)
    return cuts[:-1] if at == len(ends) else None


def smallest_capacity(ends: list[int], shards: int) -> int:
    """Smallest capacity for which the greedy cut leaves nothing over."""
    low, high = -(-ends[-1] // shards), ends[-1]
    while low < high:
        middle = (low + high) // 2
        if greedy_cuts(ends, middle, shards) is None:
            low = middle + 1
        else:
            high = middle
    return low


def _sums(sizes: DataFrame, bits: int) -> list[HashRange]:
    rows = sizes.groupBy(F.shiftright("h", 64 - bits).alias("prefix")).agg(
        F.min("h").alias("first"), F.max("h").alias("last"), F.sum("size").alias("size"))
    return [HashRange(r["first"], r["last"], r["size"], bits, r["prefix"]) for r in rows.collect()]


def _set_apart(ranges: list[HashRange], shards: int) -> tuple[list[HashRange], list[HashRange]]:
    """Single groups that fill a fair share of what is left, largest first, and the rest."""
    total, alone = sum(r.size for r in ranges), []
    for r in sorted(ranges, key=lambda r: (-r.size, r.first)):
        if len(alone) == shards - 1 or r.first != r.last or r.size * (shards - len(alone)) < total:
            break
        alone.append(r)
        total -= r.size
    return alone, sorted(set(ranges) - set(alone))


def plan_shards(sizes: DataFrame, shards: int) -> ShardPlan:
    """Cut the groups of ``sizes`` (a hash ``h`` and a ``size`` per row) into ``shards`` runs."""
    ranges = _sums(sizes, FIRST_BITS)
    while True:
        alone, rest = _set_apart(ranges, shards)
        free = shards - len(alone)
        if not rest:
            return ShardPlan([r.first for r in alone], [])
        ends = list(accumulate(r.size for r in rest))
        total, capacity = ends[-1], smallest_capacity(ends, free)
        unclear = [
            r for r, end in zip(rest, ends, strict=True)
            if r.first != r.last and (r.size * free * LARGE_PART > total or any(
                end - r.size < k * capacity and end > total - (free - k) * capacity for k in range(1, free)))
        ]
        if not unclear:
            cuts = greedy_cuts(ends, capacity, free)
            return ShardPlan([r.first for r in alone], [rest[i].first for i in cuts if i < len(rest)])
        bits = min(r.bits for r in unclear)
        opened = {r for r in unclear if r.bits == bits}
        within = sizes.where(F.shiftright("h", 64 - bits).isin([r.prefix for r in opened]))
        ranges = [*(set(ranges) - opened), *_sums(within, min(64, bits + MORE_BITS))]


def shard_documents(docs: DataFrame, shards: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Shard and slot of every row: ``key``, size, text_crc32, shard, slot.

    ``size`` is the text's UTF-8 bytes plus 1 (1 for null), ``text_crc32`` its
    checksum (null for null), ``shard`` counts from 0 and ``slot`` numbers the
    rows of a shard from 0 without gaps.  Rows with a null text are one group,
    as are repeated rows.  An empty table gives an empty result.
    """
    text_, h = F.col(text).cast("string"), F.xxhash64(F.col(text).cast("string"))
    rows = materialize(docs.select(
        F.col(key).alias("id"), h.alias("h"), (F.coalesce(F.octet_length(text_), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(text_.cast("binary")).alias("crc"), F.pmod(F.xxhash64(F.col(key), h), F.lit(1 << 40)).alias("spread")))
    plan = plan_shards(rows, shards)
    pieces = max(LEAST_PIECES, rows.count() // (ROWS_PER_PIECE * shards))
    dealt = rows.withColumn("shard", plan.shard_of(F.col("h"))).withColumn("piece", (F.col("spread") % pieces).cast("int"))
    numbered = dealt.withColumn("n", F.row_number().over(W.partitionBy("shard", "piece").orderBy("id", "h", "spread")))
    before = W.partitionBy("shard").orderBy("piece").rowsBetween(W.unboundedPreceding, -1)
    offsets = dealt.groupBy("shard", "piece").count().select(
        "shard", "piece", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    return numbered.join(offsets, ["shard", "piece"]).select(
        F.col("id").alias(key), "size", F.col("crc").alias("text_crc32"), "shard", (F.col("start") + F.col("n") - 1).alias("slot"))


def write_shards(docs: DataFrame, plan: ShardPlan, path: str, text: str = "text") -> None:
    """Write the rows, with all their columns, into one folder per shard."""
    docs.withColumn("shard", plan.shard_of(F.xxhash64(text))).write.partitionBy("shard").parquet(path)
