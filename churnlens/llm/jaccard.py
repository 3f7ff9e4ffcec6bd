"""Exact groups of documents whose word shingles have a Jaccard similarity of 0.75 or more.

The join works in the metric space of the Jaccard distance.

* Every shingle is a pivot: the set that holds it alone.  A document is
  closest to the pivots it contains, and ties are broken by one global order
  that puts shingles of many documents last.  Two documents within the radius
  share one of the first ``n - ceil(0.75 n) + 1`` pivots of either, so each is
  replicated to just these regions and no link is lost.  In the region of the
  first pivot that two sets share, all pivots before it are known to differ;
  this bounds the size of a partner (``reach``).
* Where few documents of a region reach each other, these pairs are compared.
  Sizes, and sums over classes of shingles, bound the distance from below by
  the triangle inequality and spare most comparisons.
* Any other region first measures the distance of every document to one pivot
  document, or just bounds it where that proves that there is no link.  What it
  links to the pivot is one group already.  After ``PIVOT_ROUNDS`` pivots, or
  once one group is left, documents of different groups are compared if their
  distances to each pivot may differ by no more than the radius.  One of the two is outside the region's main group, and the
  smaller one can reach its own size, so only such documents look for partners.

Equal sets count as one node throughout, and nodes that are linked already
are not compared again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.config import materialize, materialize_result
from churnlens.llm.components import connected_components
from churnlens.llm.cuckoo import CuckooFilter
from churnlens.llm.texts import gather_numbers, map_texts, release_memory, slices
from churnlens.llm.wordhash import run_hashes

WORDS = 5
#: Largest Jaccard distance of a link.
RADIUS = 0.25
#: Share of the documents from which a shingle counts as common.  There can be
#: no more than (mean shingles of a document) / COMMON such shingles.  Which
#: ones are found only matters for speed.
COMMON = 0.0001
#: Bytes of text in which common shingles are looked for at once.
COUNTED_BYTES = 12 << 20
#: Bytes of pivots that are turned into rows at once.
PIVOT_BYTES = 1 << 20
#: In regions of up to so many documents, those that reach no other one are left out.
SMALL_REGION = 64
#: Rare pivots are dealt over so many parts by the first bits of their places, to find those of one document only.
PARTS = 1 << 12
#: Further bits of a place that are compared for it.
PART_BITS = 22
#: Pivots of a task that are dealt at once.
DEALT = 1 << 20
#: Bits of the filter of shared pivots for each of them, and bits for a part at most (64 MB in all); a fuller one lets more pivots pass.
FILTER_BITS, MAX_PART_FILTER = 16, 1 << 17
#: Pivot documents tried in a large region before its remaining groups are compared.
PIVOT_ROUNDS = 1
#: Regions that a document lists to avoid comparing a pair twice.
FIRST_REGIONS = 32
#: Shingles of a text that are hashed at once.
PIECE = 100_000
#: Node filters up to this many keys are sent to the executors; beyond it all sets are kept.
MAX_FILTER_KEYS = 20_000_000
SIGNED = T.StructType([T.StructField("n", T.LongType()), T.StructField("node", T.LongType()), T.StructField("sketch", T.BinaryType()),
                       T.StructField("common", T.BinaryType())])
REGION = ("s", "node", "n", "reach", "before")
SET = T.StructType([T.StructField("node", T.LongType()), T.StructField("shingles", T.BinaryType())])


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct shingles; a text of fewer words is one shingle, without words none."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    size = min(WORDS, len(words))
    if not size:
        return np.zeros(0, dtype=np.uint64)
    parts = [run_hashes(words[i : i + PIECE + size - 1], size) for i in range(0, len(words) - size + 1, PIECE)]
    found = np.sort(parts[0] if len(parts) == 1 else np.concatenate(parts))
    return found[np.concatenate([[True], found[1:] != found[:-1]])]


def node_of(shingles: np.ndarray) -> int | None:
    """One number for equal sets; None for the empty set, which equals nothing."""
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63) if len(shingles) else None


def sketch_of(shingles: np.ndarray) -> np.ndarray:
    """Shingles per class; there are about four times fewer classes than shingles."""
    classes = 1 << max(3, int(len(shingles) // 4).bit_length())
    return np.minimum(np.bincount((shingles % np.uint64(classes)).astype(np.int64), minlength=classes), 255).astype(np.uint8)


def least_apart(a: bytes, b: bytes) -> int:
    """The fewest shingles that are in only one of two sets with these sketches."""
    x, y = np.frombuffer(a, np.uint8).astype(np.int32), np.frombuffer(b, np.uint8).astype(np.int32)
    classes = min(len(x), len(y))
    return int(np.abs(x.reshape(-1, classes).sum(axis=0) - y.reshape(-1, classes).sum(axis=0)).sum())


def may_link(a: bytes, b: bytes, total: int) -> bool:
    """False if the sketches prove that the sets differ in more than a seventh of their ``total`` sizes."""
    return 7 * least_apart(a, b) <= total


def common_shingles(docs: DataFrame, text: str) -> np.ndarray:
    """Shingles that about a share ``COMMON`` of all documents or more hold, sorted.

    Such a shingle is at least as dense in some slice of the table, so each
    slice only reports what is dense in it and occurs there more than once.
    """

    def dense(parts: Iterator[list[str | None]]) -> Iterator[list[np.ndarray]]:
        for texts in parts:
            shingles, count = np.unique(np.concatenate([shingle_set(t) for t in texts]), return_counts=True)
            often = count >= max(2, COMMON * len(texts))
            yield [shingles[often].view(np.int64), count[often]]

    counted = gather_numbers(docs, dense, ("s", "c"), text, COUNTED_BYTES).groupBy("s").agg(F.sum("c").alias("c"))
    table = counted.where(F.col("c") >= COMMON * docs.count()).select("s").toPandas()
    return np.sort(table["s"].to_numpy(dtype=np.int64).view(np.uint64))


def pivots_of(own: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pivots in whose regions a set belongs: rare shingles, then common ones."""
    n = len(own)
    last = np.searchsorted(common, own)
    often = np.zeros(n, dtype=bool)
    inside = last < len(common)
    often[inside] = common[last[inside]] == own[inside]
    first = n - -(-3 * n // 4) + 1 if n else 0
    rare = own[~often][:first]
    return rare, own[often][: first - len(rare)]


def sign_documents(docs: DataFrame, common: Broadcast, text: str, key: str, beside: tuple[str, ...] = ()) -> DataFrame:
    """Set size, node, sketch and common pivots of each document; columns ``beside`` stay."""

    def sign(texts: list[str | None]) -> list[list]:
        rows = []
        for t in texts:
            own = shingle_set(t)
            rows.append((len(own), node_of(own), sketch_of(own).tobytes(), pivots_of(own, common.value)[1].tobytes()))
        return list(zip(*rows, strict=True))

    return map_texts(docs, lambda: sign, SIGNED, text, (key, *beside)).withColumnRenamed(key, "id")


def _region_rows(node: np.ndarray, n: np.ndarray, pivots: list[np.ndarray], last: bool) -> list[np.ndarray]:
    """One row (s, node, n, reach, before) per document and pivot; ``last`` if these are its last pivots.

    ``before`` is the document's pivot before s, or its node if s is the first.
    ``reach`` is the largest set that can be linked with this one if they share
    none of the pivots before s: 7 * (n - place of s) >= 3 * (both sizes).
    """
    count = np.array([len(p) for p in pivots], dtype=np.int64)
    node, n = np.repeat(node, count), np.repeat(n, count)
    place = np.arange(len(n)) - np.repeat(np.cumsum(count) - count, count)
    s = np.concatenate(pivots)
    before = np.where(place > 0, np.roll(s, 1), node)
    if last:
        place += n // 4 + 1 - np.repeat(count, count)
    return [s, node, n, 7 * (n - place) // 3 - n, before]


def _places(pivots: np.ndarray, bits: int) -> np.ndarray:
    """Evenly spread numbers of so many bits: pivots are the smallest shingles of their sets, so that they aren't."""
    return pivots * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - bits)


def _pack(pivots: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """The parts that some pivots fall into and the steps between their places in each, byte by byte so that they compress."""
    places = np.sort(_places(pivots, PART_BITS + PARTS.bit_length() - 1))
    part, place = (places >> np.uint64(PART_BITS)).astype(np.int32), (places & np.uint64((1 << PART_BITS) - 1)).astype(np.uint32)
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    steps = np.diff(place, prepend=np.uint32(0))
    steps[starts] = place[starts]
    return part[starts], [own.view(np.uint8).reshape(-1, 4).T.tobytes() for own in np.split(steps, starts[1:])]


def _unpack(steps: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(steps, np.uint8).reshape(4, -1).T).view(np.uint32).ravel(), dtype=np.uint32)


def shared_pivots(docs: DataFrame, common: Broadcast, text: str) -> np.ndarray:
    """A filter that every rare pivot of two or more rows passes, and few others: a row of packed bits for each part."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(held: list[np.ndarray]) -> pa.RecordBatch:
            part, steps = _pack(np.concatenate(held))
            return pa.RecordBatch.from_arrays([pa.array(part), pa.array(steps, pa.binary())], ["part", "steps"])

        held, size = [], 0
        try:
            for texts in (piece.column(0).to_pylist() for batch in batches for piece in slices(batch, 0)):
                for t in texts:
                    held.append(pivots_of(shingle_set(t), common.value)[0])
                    size += len(held[-1])
                    if size >= DEALT:
                        yield packed(held)
                        held, size = [], 0
            if size:
                yield packed(held)
        finally:
            held = texts = None
            release_memory()

    def repeated(key: tuple, rows: pa.Table) -> pa.Table:
        places = np.sort(np.concatenate([_unpack(x) for x in rows.column("steps").to_pylist()]))
        twice = np.unique(places[1:][places[1:] == places[:-1]])
        return pa.table({"part": pa.array([key[0].as_py()], pa.int32()), "n": pa.array([len(twice)]), "places": pa.array([twice.tobytes()], pa.binary())})

    dealt = docs.select(F.col(f"`{text}`").cast("string")).mapInArrow(deal, "part int, steps binary")
    found = materialize(dealt.groupBy("part").applyInArrow(repeated, "part int, n long, places binary")).where("n > 0")
    wanted = FILTER_BITS * (found.agg(F.sum("n")).first()[0] or 0) // PARTS
    bits = min(MAX_PART_FILTER, 1 << max(3, wanted.bit_length()))

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for places in batch.column(1):
                own = np.zeros(bits, dtype=bool)
                own[np.frombuffer(places.as_buffer(), np.uint32) >> np.uint32(PART_BITS - bits.bit_length() + 1)] = True
                rows.append(np.packbits(own).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], ["part", "bits"])

    passed = np.zeros((PARTS, bits // 8), dtype=np.uint8)
    for r in found.select("part", "places").mapInArrow(fold, "part int, bits binary").toLocalIterator():
        passed[r["part"]] = np.frombuffer(r["bits"], np.uint8)
    return passed


def passes(shared: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Which pivots pass the filter."""
    flat = shared.ravel()
    place = _places(pivots, (8 * len(flat)).bit_length() - 1)
    return (flat[place >> np.uint64(3)] >> (7 - (place & np.uint64(7))).astype(np.uint8) & 1).astype(bool)


def _rare_regions(docs: DataFrame, common: Broadcast, text: str) -> DataFrame:
    """The region rows of the rare pivots, made from the texts: stored, these pivots take more room than the texts.

    Most pivots are in one document only.  These are found first, from a few
    bytes for each, and have no row, as nothing can be compared in their regions.
    """
    shared = docs.sparkSession.sparkContext.broadcast(shared_pivots(docs, common, text))

    def gather(parts: Iterator[list[str | None]]) -> Iterator[list[np.ndarray]]:
        for texts in parts:
            sets = [own for t in texts if len(own := shingle_set(t))]
            if sets:
                node, n = np.array([node_of(own) for own in sets]), np.array([len(own) for own in sets])
                rows = _region_rows(node, n, [pivots_of(own, common.value)[0].view(np.int64) for own in sets], False)
                kept = passes(shared.value, rows[0].view(np.uint64))
                yield [c[kept] for c in rows]

    return gather_numbers(docs, gather, REGION, text)


def _common_regions(signed: DataFrame) -> DataFrame:
    """The region rows of all common pivots, which come after the rare ones."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, 2, PIVOT_BYTES)):
            pivots = [np.frombuffer(x, dtype=np.int64) for x in batch.column(2).to_pylist()]
            rows = _region_rows(batch.column(0).to_numpy(), batch.column(1).to_numpy(), pivots, True)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in rows], list(REGION))

    return signed.where("length(common) > 0").select("node", "n", "common").mapInArrow(unpack, ", ".join(f"{c} long" for c in REGION))


def _compare_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is left to compare in each region, from rows sorted by region and node.

    Equal sets count once, and documents with the same pivot before this one
    met in its region already.  A region gives the pairs (a, b, 0, 0) of its
    documents that reach each other or, where these are more than the
    documents in them, the documents' rows: never more than it has documents.
    """

    def settle(s: np.ndarray, node: np.ndarray, n: np.ndarray, reach: np.ndarray, before: np.ndarray) -> pa.RecordBatch:
        fresh = np.diff(s, prepend=0).astype(bool) | np.diff(node, prepend=0).astype(bool)
        fresh[:1] = True
        s, node, n, reach, before = (c[fresh] for c in (s, node, n, reach, before))
        region = np.cumsum(np.diff(s, prepend=s[:1]).astype(bool))
        length = np.bincount(region)
        kept = (length > SMALL_REGION)[region]
        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for k in range(1, SMALL_REGION):
            left = np.flatnonzero((region[k:] == region[:-k]) & ~kept[k:]) if len(s) > k else ()
            if not len(left):
                break
            right = left + k
            fits = (before[left] != before[right]) & (n[left] <= reach[right]) & (n[right] <= reach[left])
            a.append(left[fits])
            b.append(right[fits])
        x, y = np.concatenate(a), np.concatenate(b)
        partnered = np.zeros(len(s), dtype=bool)
        partnered[x] = partnered[y] = True
        many = np.bincount(region[x], minlength=len(length)) > np.bincount(region[partnered], minlength=len(length))
        few = ~many[region[x]]
        x, y, kept = x[few], y[few], kept | partnered & many[region]
        none = np.zeros(len(x), np.int64)
        columns = [np.concatenate([pair, row[kept]]) for pair, row in zip((node[x], node[y], none, none), (s, node, n, reach), strict=True)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "b", "large_n", "reach"])

    held: list[list[np.ndarray]] = []
    for batch in batches:
        held.append([c.to_numpy() for c in batch.columns])
        s = held[-1][0]
        if len(s) and s[0] != s[-1]:  # the last region may go on in the next batch
            rows = [np.concatenate(c) for c in zip(*held, strict=True)]
            cut = np.searchsorted(rows[0], s[-1])
            yield settle(*(c[:cut] for c in rows))
            held = [[c[cut:] for c in rows]]
    if held:
        yield settle(*(np.concatenate(c) for c in zip(*held, strict=True)))


class _Judge:
    """Measures pairs of nodes exactly; the sets are built for the nodes that occur in pairs."""

    def __init__(self, docs: DataFrame, text: str, nodes: DataFrame):
        self.docs, self.text, self.nodes = docs, text, nodes

    def bounded(self, pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) with the least distance that sizes and sketches allow, and whether they may be linked."""
        side = lambda x: self.nodes.select(F.col("node").alias(x), F.col("n").alias(f"n{x}"), F.col("sketch").alias(f"s{x}"))

        def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                total = batch.column(2).to_numpy() + batch.column(3).to_numpy()
                apart = np.array([least_apart(*x) for x in zip(batch.column(4).to_pylist(), batch.column(5).to_pylist(), strict=True)], dtype=np.int64)
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(2 * apart / (total + apart)), pa.array(7 * apart <= total)], ["a", "b", "least", "possible"])

        sized = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "na", "nb", "sa", "sb")
        return sized.mapInArrow(check, "a long, b long, least double, possible boolean")

    def possible(self, pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) that sizes and sketches don't rule out."""
        return materialize(self.bounded(pairs).where("possible").select("a", "b"))

    def sets(self, pairs: DataFrame) -> DataFrame:
        wanted = materialize(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct())
        known = None
        if wanted.count() <= MAX_FILTER_KEYS:
            keys = wanted.toPandas()["node"].to_numpy(dtype=np.int64)
            own = CuckooFilter.sized(len(keys))
            own.insert(keys)
            known = self.docs.sparkSession.sparkContext.broadcast(own.table)

        def make():
            done: set[int] = set()  # a task gives each set once; copies from several tasks are harmless

            def build(texts: list[str | None]) -> list[list]:
                nodes, sets = [None] * len(texts), [None] * len(texts)
                for i, text in enumerate(texts):
                    own = shingle_set(text)
                    node = node_of(own)
                    if node is None or node in done or known and not CuckooFilter(known.value).contains(np.array([node]))[0]:
                        continue
                    done.add(node)
                    nodes[i], sets[i] = node, own.tobytes()
                return [nodes, sets]

            return build

        return materialize(map_texts(self.docs, make, SET, self.text, ()).where("node IS NOT NULL"))

    def measure(self, pairs: DataFrame) -> DataFrame:
        """The pairs with their distance and whether it is within the radius."""
        return materialize_result(self.docs.sparkSession, lambda: self._measured(materialize(pairs)))

    def _measured(self, pairs: DataFrame) -> DataFrame:
        sets = self.sets(pairs)  # only those of these pairs: joining moves whole sets

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                apart, linked = [], []
                for x, y in zip(batch.column(2), batch.column(3), strict=True):
                    x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                    both = np.sort(np.concatenate([x, y]))
                    same = int(np.count_nonzero(both[1:] == both[:-1]))
                    union = len(both) - same
                    apart.append(1 - same / union)
                    linked.append(100 * same >= 75 * union)
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(apart, pa.float64()), pa.array(linked, pa.bool_())], ["a", "b", "d", "linked"])

        side = lambda x: sets.select(F.col("node").alias(x), F.col("shingles").alias(f"s{x}"))
        joined = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "sa", "sb")
        return joined.mapInArrow(compare, "a long, b long, d double, linked boolean").distinct()


def _labelled(rows: DataFrame, labels: DataFrame, column: str) -> DataFrame:
    found = labels.select(F.col("node").alias(column), F.col("label").alias(f"{column}_label"))
    return rows.join(found, column, "left").withColumn(f"{column}_label", F.coalesce(f"{column}_label", column))


def _between_groups(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    return _labelled(_labelled(pairs, labels, "a"), labels, "b").where("a_label <> b_label").select("a", "b")


def _across_groups(rows: DataFrame, apart: list[str]) -> DataFrame:
    """Pairs (a, b) from different groups of a large region that may be linked.

    ``apart`` names the columns with the least distances to pivot documents;
    those with the largest end in ``_most``.
    """
    sizes = rows.groupBy("s", "node_label").agg(F.count(F.lit(1)).alias("size"))
    main = sizes.groupBy("s").agg(F.max_by("node_label", F.struct("size", "node_label")).alias("main"), F.count(F.lit(1)).alias("groups")).where("groups > 1")
    open_rows = rows.join(main.select("s", "main"), "s").withColumn("inner", F.expr("reach >= n"))
    # The first regions of each document, by which a pair is mostly compared in one region only.
    regions = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("reach")).alias("place"), "s"))), 1, FIRST_REGIONS)["s"]
    open_rows = open_rows.join(open_rows.groupBy("node").agg(regions.alias("regions")), "node")

    def side(table: DataFrame, partner: str, x: str) -> DataFrame:
        return table.select("s", F.expr(partner).alias("partner"), *[F.col(c).alias(f"{c}_{x}") for c in ("node", "n", "reach", "node_label", "main", "regions", *apart, *[f"{d}_most" for d in apart])])

    # A document that can't reach its own size only looks among those that can.
    seekers = side(open_rows.where("node_label <> main"), "if(inner, 'any', 'inner')", "a")
    partners = side(open_rows, "explode(if(inner, array('any', 'inner'), array('any')))", "b")
    within = [f"{d}_{x} - {d}_most_{y} <= {RADIUS} + 1e-9" for d in apart for x, y in ("ab", "ba")]
    fits = " AND ".join(["(node_label_a < node_label_b OR node_label_a > node_label_b AND node_label_b = main_b)", "n_a <= reach_b", "n_b <= reach_a", *within,
                         "s = coalesce(get(array_intersect(regions_a, regions_b), 0), s)"])
    return seekers.join(partners, ["s", "partner"]).where(fits).select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct()


def similar_groups(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Every row's set size and group: ``key``, n_shingles, component_id.

    Rows are linked when their sets of 5-word shingles (ASCII case folded)
    have a similarity of 0.75 or more; ``component_id`` is the smallest key
    that a row reaches over links, itself included.  A row without words is
    linked with nothing.  A null key is smaller than any other.
    """
    signed, grouped = _group_nodes(docs, text, key)
    heads = grouped.groupBy("node_label").agg(F.min("least").alias("head"))
    found = grouped.join(heads, "node_label").select("node", F.col("head.id").alias("component_id"), F.lit(True).alias("found"))
    return signed.select("id", "n", "node").join(found, "node", "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.when(F.col("found"), F.col("component_id")).otherwise(F.col("id")).alias("component_id"))


def _group_nodes(docs: DataFrame, text: str, key: str, beside: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """The signed rows, and every node with its least key and the label of its group."""
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, text))
    signed = materialize(sign_documents(docs, common, text, key, beside))
    nodes = materialize(signed.where("node IS NOT NULL").groupBy("node").agg(
        F.first("n").alias("n"), F.first("sketch").alias("sketch"), F.min(F.struct(F.col("id").isNotNull().alias("known"), "id")).alias("least")))
    judge = _Judge(docs, text, nodes)

    regions = _rare_regions(docs, common, text).repartition("s").sortWithinPartitions("s", "node")
    compared = materialize(regions.mapInArrow(_compare_regions, "a long, b long, large_n long, reach long"))
    near = judge.possible(compared.where("large_n = 0").select("a", "b").distinct())
    large = compared.where("large_n > 0").select(F.col("a").alias("s"), F.col("b").alias("node"), F.col("large_n").alias("n"), "reach")
    large = materialize(large.unionByName(_common_regions(signed).drop("before")).distinct())

    # One partner each first: most documents of a group are then linked, and few pairs are left.
    first = near.groupBy("a").agg(F.min("b").alias("b")).unionByName(near.groupBy("b").agg(F.min("a").alias("a")).select("a", "b")).distinct()
    links = judge.measure(first).where("linked").select(F.col("a").alias("u"), F.col("b").alias("v"))
    labels = links.select(F.col("u").alias("node"), F.col("v").alias("label")).limit(0)  # no groups yet

    # Where copies differ from each other more than from their common source,
    # the source is the document in most of the large regions.
    large = materialize(large.join(large.groupBy("node").agg(F.count(F.lit(1)).alias("central")), "node"))
    apart: list[str] = []  # columns with the least distance to each pivot so far
    for turn in range(PIVOT_ROUNDS):
        rows = _labelled(large, labels, "node")
        free = F.col(apart[-1]) > RADIUS if apart else F.lit(True)
        open_ = rows.groupBy("s").agg(F.min("node_label").alias("x"), F.max("node_label").alias("y"),
                                      F.max_by("node", F.struct(free, "central", "node")).alias("pivot")).where("x < y")
        large = materialize(large.join(open_.select("s", "pivot"), "s"))
        if large.isEmpty():
            break
        spokes = materialize(judge.bounded(large.where("node <> pivot").select(F.col("node").alias("a"), F.col("pivot").alias("b")).distinct()))
        exact = judge.measure(spokes.where("possible").select("a", "b"))
        links = links.unionByName(exact.where("linked").select(F.col("a").alias("u"), F.col("b").alias("v")))
        labels = materialize_result(docs.sparkSession, lambda: connected_components(links))
        apart.append(f"d{turn}")
        ends = [apart[-1], f"{apart[-1]}_most"]
        known = spokes.join(exact, ["a", "b"], "left").select(
            F.col("a").alias("node"), F.col("b").alias("pivot"), F.coalesce("d", "least").alias(ends[0]), F.coalesce("d", F.lit(1.0)).alias(ends[1]))
        large = materialize(large.join(known, ["node", "pivot"], "left").fillna(0.0, ends).drop("pivot"))

    if not large.isEmpty():
        near = near.unionByName(judge.possible(_across_groups(_labelled(large, labels, "node"), apart)))
    rest = judge.measure(_between_groups(near, labels).distinct())
    links = links.unionByName(rest.where("linked").select(F.col("a").alias("u"), F.col("b").alias("v")))
    labels = connected_components(links)

    return signed, _labelled(nodes.select("node", "least"), labels, "node")


def keep_one_of_each(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The rows, with all their columns, but only one of each group of near copies.

    That is the row with the smallest key; any key comes before null, and a
    checksum of the row decides between equal keys.  Rows without words stay.
    """
    plain = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    text, key = (f"c{docs.columns.index(c)}" for c in (text, key))
    hashed = [f.name for f in plain.schema if isinstance(f.dataType, T.AtomicType) and not isinstance(f.dataType, T.VariantType)]
    plain = plain.withColumn("row", F.xxhash64(*[x for c in hashed for x in (F.col(c).isNull(), F.col(c))]))

    def find_copies() -> DataFrame:
        signed, grouped = _group_nodes(plain, text, key, ("row",))
        order = F.struct(F.col("id").isNull().alias("unknown"), "id", "row")
        own = signed.where("node IS NOT NULL").groupBy("node").agg(F.min(order).alias("first")).join(grouped, "node")
        first = own.groupBy("node_label").agg(F.min("first").alias("first")).select("first.row")
        copies = signed.where("node IS NOT NULL").groupBy("row").agg(F.count(F.lit(1)).alias("times"))
        return copies.join(first.withColumn("stays", F.lit(True)), "row", "left").where("stays IS NULL OR times > 1")

    copies = materialize_result(docs.sparkSession, find_copies)
    kept, repeated = plain.join(copies, "row", "left_anti"), copies.where("stays")
    if not repeated.isEmpty():
        kept = kept.unionByName(plain.join(repeated, "row", "left_semi").dropDuplicates(["row"]))
    return kept.drop("row").toDF(*docs.columns)
