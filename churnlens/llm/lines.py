"""Reversible removal of lines that many documents share.

An index holds one exact reference per document and line, the number of
references of every line, and cuckoo filters of the lines with enough
references to be dropped, dealt over shards by hash.  Documents can be added
to the index and taken out again; the filters follow, since a cuckoo filter
can forget.  When documents are cleaned, the filters spare the lookup in the
exact table for nearly all lines that must stay; the exact table decides.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.config import materialize
from churnlens.llm.cuckoo import CuckooFilter
from churnlens.llm.texts import map_texts

#: Shortest line, in characters, and fewest documents, for a line to be dropped.
MIN_CHARS, MIN_DOCS = 20, 3
#: Lines per filter, about.
LINES_PER_SHARD = 500_000
#: Filters up to this size in all are sent to every executor; beyond it the
#: exact table is asked for every line, with the same result.
MAX_FILTER_BYTES = 64 << 20
LINE_KEYS = T.StructType([T.StructField("lines", T.ArrayType(T.StructType([T.StructField("h1", T.LongType()), T.StructField("h2", T.LongType())])))])
CLEANED = T.StructType([T.StructField("kept_text", T.StringType()), T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])


def line_key(line: bytes) -> bytes | None:
    """128-bit hash of the line without outer white space and ASCII case; None if it is too short."""
    line = line.strip().lower()
    if len(line) < MIN_CHARS or not line.isascii() and len(line.decode("utf-8", "surrogatepass")) < MIN_CHARS:
        return None
    return xxhash.xxh3_128_digest(line)


def _keys_of(texts: list[str | None]) -> list[pa.Array]:
    found, ends = [], [0]
    for t in texts:
        keys = {k for line in t.encode("utf-8", "surrogatepass").split(b"\n") if (k := line_key(line))} if t else ()
        found.extend(keys)
        ends.append(len(found))
    pairs = np.frombuffer(b"".join(found), dtype="<i8").reshape(-1, 2)
    keys = pa.StructArray.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["h1", "h2"])
    return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), keys)]


def line_references(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row (id, h1, h2) for each row of ``docs`` and long line in it."""
    keyed = map_texts(docs, lambda: _keys_of, LINE_KEYS, text, (key,)).toDF("id", "lines")
    return keyed.select("id", F.inline("lines"))


def count_references(references: DataFrame) -> DataFrame:
    """Exact count of every line: h1, h2, n_docs and the largest id."""
    return references.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("n_docs"), F.max("id").alias("last_id"))


def _shard(shards: int) -> F.Column:
    return F.pmod(F.col("h2"), F.lit(shards)).cast("int")


def build_filters(counts: DataFrame) -> DataFrame:
    """One filter (shard, filter) per part of the lines that have ``MIN_DOCS`` references."""
    shared = counts.where(F.col("n_docs") >= MIN_DOCS).select("h1", "h2")
    shards = 1 + shared.count() // LINES_PER_SHARD

    def fill(key: tuple, table: pa.Table) -> pa.Table:
        lines = table.column("h1").to_numpy()
        own = CuckooFilter.sized(len(lines))
        own.insert(np.unique(lines))
        return pa.table({"shard": pa.array([key[0].as_py()], pa.int32()), "filter": pa.array([own.to_bytes()])})

    return materialize(shared.withColumn("shard", _shard(shards)).groupBy("shard").applyInArrow(fill, "shard int, filter binary"))


@dataclass(frozen=True)
class LineIndex:
    references: DataFrame
    counts: DataFrame
    filters: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, text: str = "text", key: str = "doc_id") -> LineIndex:
        references = materialize(line_references(docs, text, key))
        counts = materialize(count_references(references))
        return cls(references, counts, build_filters(counts))

    def insert(self, docs: DataFrame, text: str = "text", key: str = "doc_id") -> LineIndex:
        """The index with further documents; only the lines they hold are counted anew."""
        new = materialize(line_references(docs, text, key))
        merged = self.counts.unionByName(count_references(new)).groupBy("h1", "h2").agg(
            F.sum("n_docs").alias("n_docs"), F.max("last_id").alias("last_id"))
        return self._updated(self.references.unionByName(new), merged)

    def delete(self, ids: DataFrame) -> LineIndex:
        """The index without the documents in the one column of ``ids``.

        Lines that only stood in other documents keep their counts; those of
        the deleted documents are counted anew from the references that stay.
        """
        gone = ids.toDF("id").distinct()
        rest = self.references.join(gone, "id", "left_anti")
        touched = materialize(self.references.join(gone, "id", "left_semi").select("h1", "h2").distinct())
        recounted = count_references(rest.join(touched, ["h1", "h2"], "left_semi"))
        return self._updated(rest, self.counts.join(touched, ["h1", "h2"], "left_anti").unionByName(recounted))

    def _updated(self, references: DataFrame, counts: DataFrame) -> LineIndex:
        counts = materialize(counts)
        shards = self.filters.count()
        if not shards or counts.where(F.col("n_docs") >= MIN_DOCS).count() > 1.5 * LINES_PER_SHARD * shards:
            return LineIndex(materialize(references), counts, build_filters(counts))
        shared = lambda table: table.where(F.col("n_docs") >= MIN_DOCS).select("h1", "h2")
        changes = shared(counts).withColumn("step", F.lit(1)).unionByName(shared(self.counts).withColumn("step", F.lit(-1)))
        changes = changes.groupBy("h1", "h2").agg(F.sum("step").alias("step")).where("step <> 0").withColumn("shard", _shard(shards))

        def follow(key: tuple, old: pa.Table, new: pa.Table) -> pa.Table:
            lines, step = new.column("h1").to_numpy(), new.column("step").to_numpy()
            own = CuckooFilter.from_bytes(old.column("filter")[0].as_py()) if old.num_rows else CuckooFilter.sized(len(lines))
            own.delete(np.unique(lines[step < 0]))
            own.insert(np.unique(lines[step > 0]))
            return pa.table({"shard": pa.array([key[0].as_py()], pa.int32()), "filter": pa.array([own.to_bytes()])})

        filters = self.filters.groupBy("shard").cogroup(changes.groupBy("shard")).applyInArrow(follow, "shard int, filter binary")
        return LineIndex(materialize(references), counts, materialize(filters))

    def _candidates(self) -> DataFrame:
        """References whose line may have to go: none that must go is missing."""
        size = self.filters.agg(F.sum(F.octet_length("filter")), F.count(F.lit(1))).first()
        if not size[1] or size[0] > MAX_FILTER_BYTES:
            return self.references
        blobs = self.references.sparkSession.sparkContext.broadcast({r["shard"]: bytes(r["filter"]) for r in self.filters.collect()})
        shards = max(blobs.value) + 1

        def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = {k: CuckooFilter.from_bytes(v) for k, v in blobs.value.items()}
            for batch in batches:
                h1, h2 = batch.column("h1").to_numpy(), batch.column("h2").to_numpy()
                hit = np.zeros(len(h1), dtype=bool)
                for shard, lines in own.items():
                    rows = np.flatnonzero(h2 % shards == shard)
                    hit[rows] = lines.contains(h1[rows])
                yield batch.filter(pa.array(hit))

        return self.references.mapInArrow(probe, self.references.schema)

    def clean(self, docs: DataFrame, text: str = "text", key: str = "doc_id", keep: tuple[str, ...] | None = None) -> DataFrame:
        """Documents of the index without shared lines: columns ``keep`` (``key`` if none), kept_text, n_lines, n_dropped.

        A line of ``MIN_CHARS`` characters or more that ``MIN_DOCS`` rows or
        more hold goes from all of them except those with the largest id.
        Rows that repeat an id each count as a document; a null id is smaller
        than any other.  A null or empty text is one empty line.
        """
        shared = self.counts.where(F.col("n_docs") >= MIN_DOCS)
        drops = (self._candidates().join(shared, ["h1", "h2"]).where(~F.col("id").eqNullSafe(F.col("last_id")))
                 .distinct().groupBy("id").agg(F.collect_list(F.struct("h1", "h2")).alias("drops")))
        keep = keep or (key,)
        rows = docs.select(F.col(f"`{key}`").alias("k"), F.col(f"`{text}`").alias("t"), *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(keep)])
        joined = rows.join(drops, rows["k"].eqNullSafe(drops["id"]), "left")
        joined = joined.withColumn("d1", F.col("drops.h1")).withColumn("d2", F.col("drops.h2"))
        return map_texts(joined, lambda: _without, CLEANED, "t", rows.columns[2:], ("d1", "d2")).toDF(*keep, *CLEANED.names)


def _without(texts: list[str | None], first: list, second: list) -> list[list]:
    """Kept text, lines and dropped lines of each text, given the keys of its shared lines."""
    kept, counts, dropped = [], [], []
    for text, h1, h2 in zip(texts, first, second, strict=True):
        if not h1:
            kept.append(text or "")
            counts.append(1 + kept[-1].count("\n"))
            dropped.append(0)
            continue
        lines = text.encode("utf-8", "surrogatepass").split(b"\n")
        gone = {struct.pack("<qq", *pair) for pair in zip(h1, h2, strict=True)}
        left = [line for line in lines if line_key(line) not in gone]
        kept.append(b"\n".join(left).decode("utf-8", "surrogatepass"))
        counts.append(len(lines))
        dropped.append(len(lines) - len(left))
    return [kept, counts, dropped]
