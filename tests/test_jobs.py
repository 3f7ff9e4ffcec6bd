"""Named jobs over the small sample tables."""

from churnlens.plans import scoring


def test_portfolio_jobs(spark, small):
    top = scoring.top_at_risk(spark, small).collect()
    assert [r.rank for r in top] == list(range(1, len(top) + 1))
    assert all(a.churn_score >= b.churn_score for a, b in zip(top, top[1:]))
    tiers = scoring.tier_distribution(spark, small).collect()
    assert [r.risk_tier for r in tiers] == ["critical", "high", "medium", "low"]
    assert abs(sum(r.share for r in tiers) - 1.0) < 1e-9
