"""Vectors that can be computed with."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def finite_vectors(vectors: DataFrame, column: str) -> DataFrame:
    """The rows whose vector holds numbers only: neither it nor any entry is null, and none is infinite or NaN."""
    finite = F.forall(F.col(f"`{column}`"), lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.where(F.coalesce(finite, F.lit(False)))


def to_matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of equally long lists as a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    entries = column.flatten().to_numpy(zero_copy_only=False)
    return entries.reshape(len(column), len(entries) // max(1, len(column)))
