"""Exact search for the vectors with the largest inner products.

Fagin's threshold algorithm runs in blocks.  A block of rows keeps one sorted
list per dimension.  All lists are read from both ends at once, deeper in each
step, and the rows that turn up are scored in full.  No row that hasn't turned
up yet can exceed, in any dimension, the entries where reading stopped; their
weighted sum bounds its score.  A query is done when this bound is below its
k-th best score.

Rows and queries are dealt into blocks of bounded size, and every block of
queries meets every block of rows in a task of its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.config import materialize
from churnlens.llm.vectors import finite_vectors, to_matrix

#: Most rows and queries in a block, about.
BLOCK_ROWS, BLOCK_QUERIES = 65_536, 16_384
#: Fewest rows in a block; smaller tables aren't cut into more blocks than that makes.
LEAST_ROWS = 2_048
#: Queries that read the lists together, and scores that are held at once.
TOGETHER, SCORES = 1_024, 4 << 20
#: Scaled entries must be smaller, so that sums of products are exact.
MAX_ENTRY = 1 << 20


class Block:
    """Rows with a sorted list per dimension."""

    def __init__(self, rows: np.ndarray, ids: np.ndarray):
        self.rows, self.ids = rows, ids
        self.order = np.argsort(rows, axis=0, kind="stable")
        self.lists = np.take_along_axis(rows, self.order, axis=0)


def search_block(block: Block, queries: np.ndarray, query_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's k best rows of the block: query position, id, score.

    Smaller ids win ties; rows with the query's own id take no part.
    """
    rows, ids, order, lists = block.rows, block.ids, block.order, block.lists
    n = len(rows)
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    who, found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    kth = np.full(len(queries), -np.inf)
    going, seen, depth = np.arange(len(queries)), np.zeros(n, dtype=bool), 0
    while len(going) and not seen.all():
        depth = min(n, 2 * depth or 1)
        turned_up = np.zeros(n, dtype=bool)
        turned_up[order[:depth]] = turned_up[order[n - depth :]] = True
        new = np.flatnonzero(turned_up & ~seen)
        seen |= turned_up
        step = max(1, SCORES // len(going))
        for part in (new[i : i + step] for i in range(0, len(new), step)):
            score = queries[going] @ rows[part].T
            q, r = np.nonzero(score >= kth[going, None])
            own = ids[part[r]] != query_ids[going[q]]
            q, r = q[own], r[own]
            who, found, scores = np.concatenate([who, going[q]]), np.concatenate([found, ids[part[r]]]), np.concatenate([scores, score[q, r]])
            best = np.lexsort((found, -scores, who))
            who, found, scores = who[best], found[best], scores[best]
            rank = np.arange(len(who)) - np.searchsorted(who, who)
            who, found, scores, rank = (x[rank < k] for x in (who, found, scores, rank))
            kth[who[rank == k - 1]] = scores[rank == k - 1]
        if depth < n:
            bound = up[going] @ lists[n - 1 - depth] + down[going] @ lists[depth]
            going = going[bound >= kth[going]]  # an equal score may still have a smaller id
    return who, found, scores


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int, scale: float, column: str = "embedding", key: str = "vec_id") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``: query_id, rank, ``key``, score.

    Every entry x counts as floor(scale * x), so that scores are exact whole
    numbers.  Smaller keys win ties, and a query isn't compared with rows of
    its own key.  Vectors that are null or empty, hold anything but finite
    numbers, or whose scaled entries reach ``MAX_ENTRY`` take no part, nor do
    null keys.  Vectors of different lengths don't meet.  Repeated rows each
    count as a result; of queries with the same key only the smallest vector is
    searched for.
    """
    whole = F.transform(F.col(f"`{column}`").cast("array<double>"), lambda x: F.floor(x * scale))
    fits = F.forall("v", lambda x: F.abs(x) < MAX_ENTRY) & (F.size("v") > 0) & F.col("id").isNotNull()
    usable = lambda table: finite_vectors(table, column).select(F.col(f"`{key}`").alias("id"), whole.alias("v")).where(fits).select("id", F.col("v").cast("array<int>").alias("v"))
    rows = materialize(usable(vectors))
    asked = materialize(usable(queries).groupBy("id").agg(F.min("v").alias("v")))

    n, cores = rows.count(), vectors.sparkSession.sparkContext.defaultParallelism
    row_blocks = max(1, -(-n // BLOCK_ROWS), min(cores, n // LEAST_ROWS))
    query_blocks = 1 + asked.count() // BLOCK_QUERIES
    dealt = lambda blocks: F.pmod(F.monotonically_increasing_id(), F.lit(blocks)).cast("int")
    each = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    cell = ["size", "r", "q"]
    left = rows.select(F.size("v").alias("size"), "id", "v", dealt(row_blocks).alias("r")).select("*", each(query_blocks).alias("q"))
    right = asked.select(F.size("v").alias("size"), "id", "v", dealt(query_blocks).alias("q")).select("*", each(row_blocks).alias("r"))

    def search(near: pa.Table, wanted: pa.Table) -> pa.Table:
        out = [[], [], []]
        if near.num_rows and wanted.num_rows:
            block = Block(to_matrix(near["v"]).astype(np.float64), near["id"].to_numpy())
            matrix, names = to_matrix(wanted["v"]).astype(np.float64), wanted["id"].to_numpy()
            for first in range(0, len(names), TOGETHER):
                who, found, scores = search_block(block, matrix[first : first + TOGETHER], names[first : first + TOGETHER], k)
                for column, values in zip(out, (names[first + who], found, scores.astype(np.int64)), strict=True):
                    column.append(values)
        return pa.table({name: np.concatenate([np.zeros(0, np.int64), *c]) for name, c in zip(("query_id", "id", "score"), out, strict=True)})

    best = left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(search, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")
