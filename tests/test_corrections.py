"""Values of jobs on small tables that are worked out by hand."""

import numpy as np
import pytest
from churnlens.streaming.requests import latest_scores, stream_dedupe, tier_counts


def test_dedupe_keeps_the_earliest_copy_in_any_order(spark, tmp_path):
    # Made-up deliveries: the copy received first lands in the last file.
    schema = "request_id long, customer_id string, channel string, sent_at timestamp, received_at timestamp, body string"
    for i, hour in enumerate((3, 2, 1)):
        rows = spark.sql(f"SELECT 7L, 'c', 'web', CAST(NULL AS timestamp), timestamp'2026-02-01 0{hour}:00:00', 'copy {hour}'").toDF(*[c.split()[0] for c in schema.split(", ")])
        rows.coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        out = stream_dedupe(spark, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/progress", files_per_batch=1)
        assert [r["body"] for r in out.collect()] == [f"copy {hour}"], i


def test_reports_on_judged_requests(spark):
    at = "timestamp'2026-02-01 {}'"
    rows = [(1, "a", "10:59:59", "12:00:00", "low", 0), (2, "a", "11:00:00", "11:30:00", "high", 0), (3, "a", "23:00:00", "23:00:00", "high", 1), (4, None, None, "11:10:00", "high", 0)]
    judged = spark.sql(" UNION ALL ".join(
        f"SELECT {i}L AS request_id, {repr(c) if c else 'CAST(NULL AS string)'} AS customer_id, {at.format(s) if s else 'CAST(NULL AS timestamp)'} AS sent_at, {at.format(r)} AS received_at,"
        f" '{t}' AS risk_tier, 0.5D AS churn_score, {'array(1)' if bad else 'CAST(array() AS array<int>)'} AS reasons" for i, c, s, r, t, bad in rows))
    assert [(r["customer_id"], r["request_id"]) for r in latest_scores(judged).collect()] == [("a", 2)]
    assert sorted((r["window_start"].minute, r["risk_tier"], r["requests"]) for r in tier_counts(judged).collect()) == [(0, "high", 2), (0, "low", 1)]
