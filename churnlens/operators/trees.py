"""A boosted-tree churn classifier stored as a table of nodes.

Scoring and attribution both run as Arrow-batched pandas UDFs that evaluate
all rows of a batch at once with NumPy over the model's flat node arrays (see
``TreeEnsemble.margin`` for why not a SQL expression).  Everything around
them, features, tiers, metrics, stays in Spark SQL.

The model itself is fitted state: its size is bounded by the number of nodes,
never by the data, and is checked on load before it is shipped to executors
inside the plan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from churnlens.schema import FEATURES, TREE_NODES

# Largest node table accepted; the whole table is shipped with the plan.
MAX_NODES = 200_000
# Places in trees that are followed at once when scoring: they fit a processor's cache.
BLOCK = 1 << 14


@dataclass
class Node:
    node_id: int
    feature: str | None
    threshold: float | None
    left: int | None
    right: int | None
    default_left: bool | None
    leaf_value: float | None
    cover: float

    @property
    def is_leaf(self) -> bool:
        return self.feature is None


@dataclass
class Leaf:
    """A leaf with its root path merged per feature."""

    value: float
    features: list[int]
    # For each feature on the path: the split conditions on it as
    # (threshold, goes_left, default_left) and the product of cover fractions.
    conditions: list[list[tuple[float, bool, bool]]]
    zero_fraction: list[float]


@dataclass
class TreeEnsemble:
    trees: dict[int, dict[int, Node]]
    features: list[str] = field(default_factory=lambda: list(FEATURES))

    @classmethod
    def from_dataframe(cls, nodes: DataFrame, features: list[str] | None = None,
                       max_nodes: int = MAX_NODES) -> "TreeEnsemble":
        """Collect a node table after checking that its size is bounded."""
        rows = nodes.dropDuplicates(["tree_id", "node_id"]).limit(max_nodes + 1).collect()
        if len(rows) > max_nodes:
            raise ValueError(f"tree model has more than {max_nodes} nodes")
        trees: dict[int, dict[int, Node]] = {}
        for r in rows:
            trees.setdefault(int(r["tree_id"]), {})[int(r["node_id"])] = Node(
                node_id=int(r["node_id"]),
                feature=r["feature"],
                threshold=r["threshold"],
                left=r["left_child"],
                right=r["right_child"],
                default_left=r["default_left"],
                leaf_value=r["leaf_value"],
                cover=float(r["cover"]),
            )
        model = cls(trees=trees, features=list(features or FEATURES))
        model._check()
        return model

    def to_dataframe(self, spark: SparkSession) -> DataFrame:
        """The node table that ``from_dataframe`` reads."""
        rows = [(tid, n.node_id, n.feature, n.threshold, n.left, n.right, n.default_left, n.leaf_value, n.cover) for tid, nodes in self.trees.items() for n in nodes.values()]
        return spark.createDataFrame(rows, TREE_NODES)

    def _check(self) -> None:
        known = set(self.features)
        for tid, nodes in self.trees.items():
            if 0 not in nodes:
                raise ValueError(f"tree {tid} has no root node 0")
            for n in nodes.values():
                if n.is_leaf:
                    if n.leaf_value is None:
                        raise ValueError(f"leaf {tid}/{n.node_id} has no value")
                    continue
                if n.feature not in known:
                    raise ValueError(f"tree {tid} splits on unknown feature {n.feature!r}")
                if n.left not in nodes or n.right not in nodes:
                    raise ValueError(f"node {tid}/{n.node_id} has a missing child")

    # ------------------------------------------------------------------ scoring
    def flat_arrays(self) -> dict[str, list]:
        """All nodes of all trees in flat arrays indexed by a global position.

        ``roots`` holds each tree's root position; children are positions too.
        """
        index = {f: i for i, f in enumerate(self.features)}
        pos: dict[tuple[int, int], int] = {}
        for tid, nodes in sorted(self.trees.items()):
            for nid in sorted(nodes):
                pos[(tid, nid)] = len(pos)
        arrays = {k: [] for k in ("feature", "threshold", "left", "right", "default_left", "value")}
        for (tid, nid), g in pos.items():
            n = self.trees[tid][nid]
            leaf = n.is_leaf
            arrays["feature"].append(-1 if leaf else index[n.feature])
            arrays["threshold"].append(0.0 if leaf else float(n.threshold))
            arrays["left"].append(g if leaf else pos[(tid, n.left)])
            arrays["right"].append(g if leaf else pos[(tid, n.right)])
            arrays["default_left"].append(bool(n.default_left) if not leaf else True)
            arrays["value"].append(float(n.leaf_value) if leaf else 0.0)
        arrays["roots"] = [pos[(tid, 0)] for tid in sorted(self.trees)]
        return arrays

    def depth(self) -> int:
        def walk(nodes, nid):
            n = nodes[nid]
            return 0 if n.is_leaf else 1 + max(walk(nodes, n.left), walk(nodes, n.right))
        return max(walk(nodes, 0) for nodes in self.trees.values())

    def margin_kernel(self):
        """A NumPy function from an (n, features) matrix to margins."""
        return margin_kernel(self.flat_arrays(), self.depth())

    def margin(self, feature_cols: list[str] | None = None) -> Column:
        """Log-odds margin: the sum of the leaves each row reaches.

        Runs as an Arrow-batched pandas UDF: for a whole batch, every tree is
        walked at once with NumPy indexing into the model's flat node arrays.
        Spark SQL can express the walk (nested CASE per tree, or array
        higher-order functions), but the nested CASE form makes generated code
        too large to compile for models of hundreds of nodes, and higher-order
        functions are interpreted; the batch kernel costs
        microseconds per row and keeps the plan small.  A null or NaN feature
        follows the split's default direction.
        """
        kernel = self.margin_kernel()
        names = feature_cols or self.features

        @F.pandas_udf(DoubleType())
        def margin_udf(frame: pd.DataFrame) -> pd.Series:
            return pd.Series(kernel(frame.to_numpy(dtype=np.float64, na_value=np.nan)))

        # Declared non-deterministic so that Catalyst never copies the call
        # into a pushed-down filter or a collapsed projection: the batch
        # kernel then runs exactly once per row, and the optimizer does not
        # reason over the whole feature expression tree inside predicates.
        return margin_udf.asNondeterministic()(
            F.struct(*[F.col(f"`{c}`").cast("double").alias(c) for c in names]))

    def probability(self, feature_cols: list[str] | None = None) -> Column:
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.margin(feature_cols)))

    # -------------------------------------------------------------- attribution
    def leaves(self) -> list[Leaf]:
        index = {f: i for i, f in enumerate(self.features)}
        out: list[Leaf] = []
        for _, nodes in sorted(self.trees.items()):
            stack = [(0, {})]
            while stack:
                nid, path = stack.pop()
                n = nodes[nid]
                if n.is_leaf:
                    feats = sorted(path)
                    out.append(
                        Leaf(
                            value=float(n.leaf_value),
                            features=feats,
                            conditions=[path[j][0] for j in feats],
                            zero_fraction=[path[j][1] for j in feats],
                        )
                    )
                    continue
                j = index[n.feature]
                for child, left in ((n.left, True), (n.right, False)):
                    conds, frac = path.get(j, ([], 1.0))
                    share = nodes[child].cover / n.cover if n.cover > 0 else 0.0
                    new_path = dict(path)
                    new_path[j] = (conds + [(float(n.threshold), left, bool(n.default_left))],
                                   frac * share)
                    stack.append((child, new_path))
        return out

    def base_value(self) -> float:
        """Margin with no feature known: cover-weighted mean leaf per tree."""
        return float(sum(lf.value * np.prod(lf.zero_fraction) for lf in self.leaves()))

    def shap_kernel(self):
        """A NumPy function from an (n, features) matrix to attributions."""
        return shap_kernel(self.leaves(), len(self.features))

    def shap_column(self, feature_cols: list[str] | None = None) -> Column:
        """Array of per-feature attributions of each row's margin."""
        kernel = self.shap_kernel()
        names = feature_cols or self.features

        @F.pandas_udf(ArrayType(DoubleType()))
        def shap_udf(frame: pd.DataFrame) -> pd.Series:
            x = frame.to_numpy(dtype=np.float64, na_value=np.nan)
            phi = kernel(x)
            return pd.Series(list(phi))

        return shap_udf.asNondeterministic()(
            F.struct(*[F.col(f"`{c}`").cast("double").alias(c) for c in names]))


def margin_kernel(arrays: dict[str, list], depth: int):
    """A NumPy function from an (n, features) matrix to margins.

    Walks every tree for every row of a batch and sums the reached leaves.
    The returned closure references only NumPy and its own arrays, so it
    ships to executors by value.
    """
    feature = np.asarray(arrays["feature"], dtype=np.int64)
    threshold = np.asarray(arrays["threshold"], dtype=np.float64)
    left = np.asarray(arrays["left"], dtype=np.int64)
    right = np.asarray(arrays["right"], dtype=np.int64)
    default_left = np.asarray(arrays["default_left"], dtype=bool)
    value = np.asarray(arrays["value"], dtype=np.float64)
    roots = np.asarray(arrays["roots"], dtype=np.int64)

    tested = np.maximum(feature, 0)  # a leaf is its own child on both sides
    children = np.stack([right, left], axis=1).ravel()
    size = max(1, BLOCK // max(1, roots.size))

    def walk(x):
        n, width = x.shape
        ptr = np.broadcast_to(roots, (n, roots.size)).copy()
        first = np.arange(n)[:, None] * width
        flat, missing = np.ascontiguousarray(x).ravel(), np.isnan(x).any()
        for _ in range(depth):
            v = flat.take(first + tested.take(ptr))
            with np.errstate(invalid="ignore"):
                goes_left = v < threshold.take(ptr)
            if missing:
                goes_left |= np.isnan(v) & default_left.take(ptr)
            ptr = children.take(2 * ptr + goes_left)
        return value.take(ptr).sum(axis=1)

    def run(x):
        return np.concatenate([walk(x[i : i + size]) for i in range(0, max(1, len(x)), size)])

    return run


def shap_kernel(leaves: list[Leaf], n_features: int):
    """Exact path-dependent tree Shapley values, vectorised over rows.

    For one leaf of value v whose path tests the features D, the value of a
    coalition S is v times the product over j in D of o_j (the row meets all
    of j's conditions) when j is in S, else z_j (the product of j's cover
    fractions).  The Shapley value of i in D of such a product game is

        v * (o_i - z_i) * integral_0^1 prod_{j != i} (z_j (1 - t) + o_j t) dt,

    a polynomial of degree |D| - 1 in t, integrated exactly by Gauss-Legendre
    with ceil(|D| / 2) points.  Summing over leaves gives the tree values.
    It depends on the row only through the o_j, so that each leaf works out
    its combinations of them once for all rows of a batch.
    The returned closure holds only tuples and NumPy arrays.
    """
    plain = [
        (lf.value, list(lf.features), [list(c) for c in lf.conditions],
         np.asarray(lf.zero_fraction, dtype=np.float64))
        for lf in leaves if lf.features
    ]
    rules = {}
    for _, feats, _, _ in plain:
        d = len(feats)
        if d not in rules:
            t, w = np.polynomial.legendre.leggauss((d + 1) // 2)
            rules[d] = ((t + 1.0) / 2.0, w / 2.0)

    def run(x):
        n = x.shape[0]
        phi = np.zeros((n, n_features))
        isnan = np.isnan(x)
        for value, feats, conditions, z in plain:
            d = len(feats)
            met = np.zeros(n, dtype=np.int64)  # bit k: the row meets the conditions on feature k
            for k, j in enumerate(feats):
                col = x[:, j]
                miss = isnan[:, j]
                ok = np.ones(n, dtype=bool)
                for thr, goes, default_left in conditions[k]:
                    with np.errstate(invalid="ignore"):
                        went_left = col < thr
                    if default_left:
                        went_left |= miss
                    ok &= went_left == goes
                met |= ok.astype(np.int64) << k
            seen, row = np.arange(1 << d), met
            if len(seen) > n:
                seen, row = np.unique(met, return_inverse=True)
            o = (seen[:, None] >> np.arange(d) & 1).astype(np.float64)
            ts, ws = rules[d]
            # q[point, combination, j] = z_j (1 - t) + o_j t
            q = z[None, None, :] * (1.0 - ts)[:, None, None] + o[None, :, :] * ts[:, None, None]
            for k, j in enumerate(feats):
                others = np.prod(np.delete(q, k, axis=2), axis=2)
                phi[:, j] += (value * (o[:, k] - z[k]) * (ws @ others))[row]
        return phi

    return run
