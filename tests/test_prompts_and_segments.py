"""Prompts and their completion, segments of few rows, and texts that only look like one JSON object."""

import uuid

import pytest
from pyspark.sql import functions as F

from churnlens.functions.text import whole_json
from churnlens.operators import prompts, segmentation

FACTORS = "array<struct<feature:string,direction:string,magnitude:double,value:double>>"


def rendered(spark, row, schema):
    table = spark.createDataFrame([row], schema)
    return table.select(prompts.prompt_text(table.columns, F.col("p"), F.col("tier"), F.col("segment"), F.col("factors"))).first()[0]


def test_prompt_of_a_full_profile(spark):
    row = (12.0, 70.35, "Month-to-month", "Fiber optic", 3, "Electronic check", 0.8694, "critical", "price-sensitive", [("tenure", "increases churn risk", 0.5, 12.0), ("has_fiber", "decreases churn risk", 0.25, 1.0)])
    schema = f"tenure double, MonthlyCharges double, Contract string, InternetService string, total_services int, PaymentMethod string, p double, tier string, segment string, factors {FACTORS}"
    assert rendered(spark, row, schema) == """Subscriber profile
Months as a subscriber: 12
Monthly bill in dollars: 70.35
Contract: Month-to-month
Internet service: Fiber optic
Services in use: 3
Pays by: Electronic check
Probability of leaving: 86.9%
Risk tier: critical
Segment: price-sensitive
Reasons behind the risk:
- tenure: increases churn risk (magnitude: 0.5)
- has_fiber: decreases churn risk (magnitude: 0.25)"""


def test_prompt_of_an_empty_profile(spark):
    assert rendered(spark, (None, " ", None, None, None, None), f"tenure int, Contract string, p double, tier string, segment string, factors {FACTORS}") == """Subscriber profile
Months as a subscriber: unknown
Monthly bill in dollars: unknown
Contract: unknown
Internet service: unknown
Services in use: unknown
Pays by: unknown
Probability of leaving: 0.0%
Risk tier: unknown
Segment: unknown
Reasons behind the risk:
unknown"""


def test_prompts_are_sent_three_times_at_most_and_only_once(spark, tmp_path):
    calls = str(tmp_path)

    def service(system, prompt):  # made-up replies
        with open(f"{calls}/{prompt}-{uuid.uuid4().hex}", "w"):
            pass
        if prompt == "fails":
            raise TimeoutError("no answer")
        return '{"actions": [{}]}' if prompt == "good" else '{"actions": []}'

    table = spark.createDataFrame([(1, "good"), (2, "fails"), (3, "empty"), (4, None)], "id long, prompt string")
    replies = prompts.complete_prompts(table, service, "id", waits=(0, 0))
    found = [tuple(r) for r in replies.orderBy("id", "attempt").collect()]
    assert found == [(1, 1, '{"actions": [{}]}', None), *[(2, i, None, "TimeoutError: no answer") for i in (1, 2, 3)], *[(3, i, '{"actions": []}', None) for i in (1, 2, 3)]]
    assert replies.count() == 7 and len(list(tmp_path.iterdir())) == 7


@pytest.mark.parametrize("distinct", [0, 1, 3, 5])
def test_segments_of_few_rows(spark, distinct):
    rows = [(i, [float(i % distinct), 1.0]) for i in range(2 * distinct)]
    found = segmentation.cluster(spark.createDataFrame(rows, "id int, z array<double>"), k=4, starts=2).collect()
    assert len(found) == len(rows) and len({r["segment_id"] for r in found}) == min(distinct, 4)
    for r in found:
        assert distinct == 5 or {o["segment_id"] for o in found if o["z"] == r["z"]} == {r["segment_id"]}


def test_only_a_whole_text_is_json(spark):
    texts = {'{"a":1}': True, '{"a":1},"end of text"]': False, '{"a":1} x': False, '{"a":1},2': False, "": False, '{"a":"]"}': True}
    table = spark.createDataFrame([(t,) for t in texts], "t string").select("t", whole_json("t").isNotNull().alias("whole"))
    assert {r["t"]: r["whole"] for r in table.collect()} == texts
