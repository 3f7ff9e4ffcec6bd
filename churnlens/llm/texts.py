"""Run a function over the texts of a table, a bounded slice at a time."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bytes of text handed to a text function at once; a longer text comes alone.
SLICE_BYTES = 1 << 20

TextFunction = Callable[[list[str | None]], Sequence]


def slices(batch: pa.RecordBatch, column: int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``limit`` bytes."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    piece = np.cumsum(sizes, dtype=np.int64) // limit
    starts = np.flatnonzero(np.diff(piece, prepend=-1))
    for start, end in zip(starts, [*starts[1:], batch.num_rows], strict=True):
        yield batch.slice(start, end - start)


def map_texts(
    docs: DataFrame,
    make: Callable[[], TextFunction],
    fields: T.StructType,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
    beside: Sequence[str] = (),
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Return the columns ``keep`` and the new ``fields``, one row per input row.

    ``make`` runs once in each task and returns the text function, which takes
    a list of texts (None where null), with a list for each further column in
    ``beside``, and returns one sequence of values per field.  It gets about
    ``limit`` bytes of text at a time.  Only the columns named travel to Python.
    """
    last = len(keep)
    source = docs.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{text}`").cast("string").alias("_text"), *[F.col(f"`{c}`") for c in beside])
    schema = T.StructType([*source.schema.fields[:last], *fields.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = make()
        types = [arrow_type(f.dataType) for f in fields.fields]
        try:
            for batch in batches:
                for part in slices(batch, last, limit):
                    new = apply(*[c.to_pylist() for c in part.columns[last:]])
                    columns = [v if isinstance(v, pa.Array) else pa.array(v, type=t) for v, t in zip(new, types, strict=True)]
                    yield pa.RecordBatch.from_arrays([*part.columns[:last], *columns], names=schema.names)
        finally:
            apply = batch = part = new = columns = None
            release_memory()

    return source.mapInArrow(run, schema)


def gather_numbers(
    docs: DataFrame,
    gather: Callable[[Iterator[list[str | None]]], Iterator[Sequence[np.ndarray]]],
    names: Sequence[str],
    text: str = "text",
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Rows of long columns ``names``, any number of them, that ``gather`` makes of a task's texts.

    It takes the texts in lists of about ``limit`` bytes and yields one array
    per column.  One pass through Python does what a text function followed by
    unpacking would do with two workers for each core.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            texts = (part.column(0).to_pylist() for batch in batches for part in slices(batch, 0, limit))
            for columns in gather(texts):
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=list(names))
        finally:
            texts = columns = None
            release_memory()

    return docs.select(F.col(f"`{text}`").cast("string")).mapInArrow(run, ", ".join(f"{c} long" for c in names))


def release_memory() -> None:
    """Give back what a task needed: Spark keeps its worker for other tasks, and several idle beside the busy ones."""
    gc.collect()
    pa.default_memory_pool().release_unused()


def arrow_type(kind: T.DataType) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(kind)


def filter_texts(docs: DataFrame, make: Callable[[], TextFunction], text: str = "text") -> DataFrame:
    """The rows, with all their columns, for which the text function's one field is true.

    Only the texts travel to Python; the rows wait in the JVM for the verdict.
    """

    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        apply = make()
        try:
            for texts in batches:
                parts = slices(pa.RecordBatch.from_arrays([texts], ["text"]), 0)
                yield pa.array([bool(stays) for part in parts for stays in apply(part.column(0).to_pylist())[0]], pa.bool_())
        finally:
            apply = texts = parts = None
            release_memory()

    return docs.where(F.arrow_udf(judge, "boolean")(F.col(f"`{text}`").cast("string")))
