"""Whiten vectors: centre them and scale their main directions to unit variance.

Tasks reduce their centred rows, block by block, to a triangular matrix by QR;
those matrices are stacked and reduced again until one is left.  It has the
singular values of all rows together, at the accuracy of the rows themselves,
since no squares are ever summed.

Vectors come as whole numbers (fixed-point), so that sums and means are exact
however many rows there are and however far they lie from zero.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.config import materialize
from churnlens.llm.bidiagonal import right_singular_vectors
from churnlens.llm.vectors import to_matrix

COMPONENTS = 16
#: Triangular matrices that one task stacks.
FAN_IN = 32
#: Rows that are reduced at once, as a multiple of their length.
BLOCK = 8


@dataclass(frozen=True)
class Whitening:
    """Fitted to ``n`` distinct vectors with these sums per dimension; components have falling variances."""

    n: int
    sums: np.ndarray
    directions: np.ndarray  # a column per component
    variances: np.ndarray
    explained: np.ndarray  # each component's share of the whole variance
    identity_error: float  # largest difference of the whitened vectors' covariance from the identity

    def whiten(self, rows: np.ndarray) -> np.ndarray:
        return _centred(rows, self.n, self.sums) @ (self.directions / np.sqrt(self.variances))

    def deviations(self, rows: np.ndarray) -> np.ma.MaskedArray:
        """Squared distance of each row from the mean, times the square of ``n``, exactly; masked beyond 64 bits."""
        apart = self.n * rows - self.sums
        return np.ma.array((apart * apart).sum(axis=1), mask=(apart.astype(np.float64) ** 2).sum(axis=1) >= 2.0**63)


def _centred(rows: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    return (n * rows - sums) / n


def _total(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all vectors of the numbers that ``measure`` makes of a batch of them."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = measure(to_matrix(batch.column(0)))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["i", "total"])

    table = vectors.mapInArrow(add, f"i long, total {kind}").groupBy("i").agg(F.sum("total").alias("total")).toPandas()
    return table.sort_values("i")["total"].to_numpy()


def triangle(vectors: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """The square matrix R for which R'R is the sum of the squares and products of all centred vectors."""
    size = len(sums)

    def stack(parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((0, size))
        for part in parts:
            r = np.linalg.qr(np.vstack([r, part]), mode="r")
        if len(r):
            yield pa.RecordBatch.from_arrays([pa.array([r.tobytes()], pa.binary())], ["r"])

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (rows[i : i + BLOCK * size] for rows in (to_matrix(b.column(0)) for b in batches) for i in range(0, len(rows), BLOCK * size))
        return stack(_centred(block, n, sums) for block in blocks)

    def reduce_triangles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return stack(np.frombuffer(r.as_buffer()).reshape(-1, size) for b in batches for r in b.column(0))

    parts = materialize(vectors.mapInArrow(reduce_rows, "r binary"))
    while (left := parts.count()) > 1:
        parts = materialize(parts.repartition(-(-left // FAN_IN)).mapInArrow(reduce_triangles, "r binary"))
    r = np.frombuffer(bytes(parts.first()["r"])).reshape(-1, size)
    return np.vstack([r, np.zeros((size - len(r), size))])


def fit_whitening(vectors: DataFrame, column: str, components: int = COMPONENTS) -> Whitening | None:
    """Fit to the distinct vectors of a column of ``array<long>``; None if there are none.

    Null vectors, and those of another length than most, don't count.
    Directions in which the vectors don't vary can't be scaled to unit
    variance, so that there may be fewer than ``components``.
    """
    distinct = materialize(vectors.select(F.col(f"`{column}`").alias("v")).where(F.size("v") > 0).distinct())
    sizes = distinct.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return None
    size, n = sizes["size"], sizes["count"]
    distinct = distinct.where(F.size("v") == size)
    sums = _total(distinct, lambda rows: rows.sum(axis=0), "long")
    squares, directions = right_singular_vectors(triangle(distinct, n, sums), components)
    variances = squares[: directions.shape[1]] / n
    fitted = Whitening(n, sums, directions, variances, variances * n / max(squares.sum(), np.finfo(float).tiny), 0.0)
    if not len(variances):
        return fitted
    ones = lambda rows: np.column_stack([np.ones(len(rows)), fitted.whiten(rows)])
    moments = _total(distinct, lambda rows: (ones(rows).T @ ones(rows)).ravel(), "double").reshape(len(variances) + 1, -1) / n
    covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    return replace(fitted, identity_error=float(np.abs(covariance - np.eye(len(variances))).max()))


def whiten_vectors(vectors: DataFrame, model: Whitening | None, column: str, keep: tuple[str, ...] = ("vec_id",)) -> DataFrame:
    """One row per vector that fits the model: ``keep``, deviation, whitened.

    ``whitened`` has one entry per component and ``deviation`` is that of
    ``Whitening.deviations``.  Repeated rows each have a result; null vectors
    and those of another length have none.
    """
    source = vectors.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{column}`").alias("_v"))
    schema = T.StructType([*source.schema.fields[:-1], T.StructField("deviation", T.LongType()), T.StructField("whitened", T.ArrayType(T.DoubleType()))])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = to_matrix(batch.column(len(keep)))
                far, new = model.deviations(rows), model.whiten(rows)
                ends = pa.array(np.arange(len(rows) + 1) * new.shape[1], pa.int32())
                columns = [pa.array(far.data, mask=np.ma.getmaskarray(far)), pa.ListArray.from_arrays(ends, pa.array(new.ravel()))]
                yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], *columns], names=schema.names)

    return source.where(F.size("_v") == (len(model.sums) if model else -2)).mapInArrow(apply, schema)
