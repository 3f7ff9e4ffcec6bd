import itertools
import math

import numpy as np

from churnlens.operators import trees
from churnlens.operators.trees import TreeEnsemble
from churnlens.schema import TREE_NODES

FEATS = ["a", "b", "c"]
# A made-up two-tree model; tree 1 tests feature a twice on one path.
NODES = [
    (0, 0, None, None, None, None, None, -0.5, 100.0),
    (1, 0, "a", 0.5, 1, 2, True, None, 100.0),
    (1, 1, "a", 0.2, 3, 4, False, None, 60.0),
    (1, 2, "b", 1.0, 5, 6, True, None, 40.0),
    (1, 3, None, None, None, None, None, 0.3, 20.0),
    (1, 4, None, None, None, None, None, -0.2, 40.0),
    (1, 5, None, None, None, None, None, 0.7, 10.0),
    (1, 6, None, None, None, None, None, -0.1, 30.0),
    (2, 0, "c", 2.0, 1, 2, False, None, 100.0),
    (2, 1, "b", 0.0, 3, 4, True, None, 50.0),
    (2, 2, None, None, None, None, None, 0.4, 50.0),
    (2, 3, None, None, None, None, None, -0.6, 25.0),
    (2, 4, None, None, None, None, None, 0.1, 25.0),
]
ROWS = [(0.1, 2.0, 1.0), (0.3, 0.5, 3.0), (0.9, -1.0, None), (None, None, None), (0.6, 1.5, 2.0)]


def _model(spark):
    return TreeEnsemble.from_dataframe(spark.createDataFrame(NODES, TREE_NODES), features=FEATS)


def _walk(nodes, row, known):
    """Cover-weighted value of a tree when only features in ``known`` follow the row."""
    def go(nid):
        n = nodes[nid]
        if n[2] is None:
            return n[7]
        _, _, f, thr, left, right, dleft = n[:7]
        if f in known:
            x = row[FEATS.index(f)]
            goes_left = dleft if x is None else x < thr
            return go(left if goes_left else right)
        cover = n[8]
        return (nodes[left][8] * go(left) + nodes[right][8] * go(right)) / cover
    return go(0)


def _trees():
    out = {}
    for n in NODES:
        out.setdefault(n[0], {})[n[1]] = n
    return out


def test_margin_matches_python_walk(spark):
    df = spark.createDataFrame(ROWS, "a double, b double, c double")
    got = [r[0] for r in df.select(_model(spark).margin().alias("m")).collect()]
    want = [sum(_walk(t, row, set(FEATS)) for t in _trees().values()) for row in ROWS]
    assert np.allclose(got, want, atol=1e-12)


def test_shap_matches_subset_enumeration(spark):
    model = _model(spark)
    df = spark.createDataFrame(ROWS, "a double, b double, c double")
    got = [r[0] for r in df.select(model.shap_column().alias("phi")).collect()]
    n = len(FEATS)
    for row, phi in zip(ROWS, got):
        def v(known, row=row):
            return sum(_walk(t, row, known) for t in _trees().values())

        for i, f in enumerate(FEATS):
            others = [g for g in FEATS if g != f]
            total = 0.0
            for k in range(n):
                for s in itertools.combinations(others, k):
                    w = math.factorial(k) * math.factorial(n - k - 1) / math.factorial(n)
                    total += w * (v(set(s) | {f}) - v(set(s)))
            assert abs(phi[i] - total) < 1e-12
        assert abs(sum(phi) + model.base_value() - v(set(FEATS))) < 1e-12


def test_shap_additivity_on_real_model(spark, small):
    from churnlens.plans.common import features, tree_model

    model = tree_model(spark, small)
    rows = features(spark, small).select(model.margin().alias("m"), model.shap_column().alias("phi")).collect()
    base = model.base_value()
    assert all(abs(sum(r.phi) + base - r.m) < 1e-9 for r in rows)


def test_model_size_is_checked(spark):
    import pytest

    with pytest.raises(ValueError):
        TreeEnsemble.from_dataframe(spark.createDataFrame(NODES, TREE_NODES), features=FEATS, max_nodes=5)


def test_attribution_of_a_leaf_works_on_combinations_not_rows(monkeypatch):
    leaf = trees.Leaf(1.5, [0, 2], [[(0.5, True, True)], [(0.5, False, False)]], [0.4, 0.25])
    run, sizes, prod = trees.shap_kernel([leaf], 3), [], np.prod
    x = np.array([[i & 1, 7, np.nan if i % 5 == 0 else i >> 1 & 1] for i in range(1000)], dtype=float)
    one_by_one = np.concatenate([run(x[i : i + 1]) for i in range(20)])
    monkeypatch.setattr(np, "prod", lambda a, **kw: sizes.append(a.size) or prod(a, **kw))
    assert np.array_equal(run(x)[:20], one_by_one)
    assert max(sizes) <= 4
