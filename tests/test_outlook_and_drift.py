"""Values of the outlook, history, drift and hazard fit, against plain computations on made-up rows."""

import math
from datetime import datetime, timedelta

import numpy as np
import pytest

from churnlens.operators.drift import quantile_edges, stability_index
from churnlens.operators.history import with_previous
from churnlens.plans.forecasts import offer_impact


def test_previous_event_is_found_within_and_across_hours(spark):
    start = datetime(2026, 2, 1)
    events = [("a", start + timedelta(minutes=m), i) for i, m in enumerate((5, 5, 50, 70, 600, 601))] + [("b", start, 9)]
    got = with_previous(spark.createDataFrame(events[::-1], "k string, at timestamp, id long"), "k", ["at", "id"], ["id"]).collect()
    assert {r["id"]: r["previous"] and r["previous"]["id"] for r in got} == {0: None, 1: 0, 2: 1, 3: 2, 4: 3, 5: 4, 9: None}


def test_edges_and_index_equal_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr("churnlens.operators.drift.VALUES_PER_TASK", 20)
    draw = np.random.default_rng(5)
    base, now = ([None if u < 0.1 else float(round(v, 1)) for u, v in zip(draw.random(n), draw.normal(m, 2, n))] for n, m in ((300, 0), (90, 1)))
    table = lambda values: spark.createDataFrame([("w", v, 1) for v in values], "week string, x double, same int")
    known = sorted(v for v in base if v is not None)
    edges = [min(v for v in known if 10 * sum(o <= v for o in known) >= k * len(known)) for k in range(1, 10)]
    assert quantile_edges(table(base), ["x", "same"]) == {"x": edges, "same": [1.0] * 9}
    share = lambda values: [max(1e-4, sum((10 if v is None else sum(e < v for e in edges)) == b for v in values) / len(values)) for b in range(11)]
    psi = sum((c - b) * math.log(c / b) for c, b in zip(share(now), share(base)))
    got = {r["feature"]: r for r in stability_index(table(base), table(now), ["week"], ["x", "same"]).collect()}
    assert got["x"]["psi"] == pytest.approx(psi) and got["x"]["rows"] == 90 and got["same"]["psi"] == 0
    assert got["x"]["null_share"] == pytest.approx(now.count(None) / 90)


def efron_gradient(x, time, event, beta):
    gradient = np.zeros(x.shape[1])
    weight = np.exp(x @ beta)
    for t in np.unique(time[event == 1]):
        risk, tied = time >= t, (time == t) & (event == 1)
        for k in range(tied.sum()):
            w = weight * risk - k / tied.sum() * weight * tied
            gradient -= (w @ x) / w.sum()
        gradient += x[tied].sum(axis=0)
    return gradient


def test_offers_go_to_customers_at_risk(spark, small):
    rows = offer_impact(spark, small).collect()
    assert rows and all(r.score_before >= 0.45 and r.still_at_risk == (r.tier_after in ("high", "critical")) for r in rows)
