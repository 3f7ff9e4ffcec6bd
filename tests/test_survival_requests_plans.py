import json

from pyspark.sql import functions as F

from churnlens.operators import requests as rq
from churnlens.operators.attribution import factors_text, top_factors
from churnlens.operators.features import FeatureModel
from churnlens.plans.requests import error_summary, request_features
from churnlens.schema import SCORE_REQUESTS


def _requests(spark, bodies):
    rows = [(i, "c", "web", None, None, b) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, SCORE_REQUESTS)
    return df.withColumn("received_at", F.current_timestamp())


# A made-up valid request with all required fields and no other.
GOOD = {"tenure": 41, "MonthlyCharges": 23.5, "TotalCharges": "963.5", "Contract": "Two year",
        "PaymentMethod": "Mailed check", "InternetService": "No"}


def test_validation_reasons(spark):
    # Made-up request bodies for the test, including malformed ones.
    bodies = [
        json.dumps(GOOD),
        json.dumps({"tenure": 12}),
        json.dumps({**GOOD, "tenure": -1}),
        json.dumps({**GOOD, "MonthlyCharges": "abc", "SeniorCitizen": 1.5, "gender": None}),
        json.dumps({**GOOD, "SeniorCitizen": 2, "Partner": 3}),
        "{'tenure': 1}",
        "",
        json.dumps([1, 2]),
        json.dumps(GOOD) + " trailing words",
        json.dumps(GOOD) + "," + json.dumps(GOOD),
        " " + json.dumps({**GOOD, "SeniorCitizen": 1}).replace(": 1}", ": 1e0}") + "\n",
        json.dumps({**GOOD, "SeniorCitizen": 3_000_000_000, "tenure": "12\n"}),
    ]
    out = {r.request_id: r for r in rq.validate_records(_requests(spark, bodies)).collect()}
    assert out[0].valid and out[0].reasons == []
    assert out[1].reasons == ["missing:Contract", "missing:InternetService", "missing:MonthlyCharges",
                              "missing:PaymentMethod", "missing:TotalCharges"]
    assert out[2].reasons == ["range:tenure"]
    assert out[3].reasons == ["type:MonthlyCharges", "type:SeniorCitizen", "type:gender"]
    assert out[4].reasons == ["range:SeniorCitizen", "type:Partner"]
    assert [out[i].reasons for i in (5, 6, 7, 8, 9)] == [["not_json"]] * 5
    assert out[10].reasons == []
    assert out[11].reasons == ["range:SeniorCitizen", "type:tenure"]


def test_error_summary_parses_each_body_once(spark):
    # Made-up request bodies for the test, including malformed ones.
    bodies = [json.dumps(GOOD), json.dumps({**GOOD, "tenure": -1, "Partner": 3}), json.dumps({**GOOD, "tenure": -2}), "{", json.dumps(GOOD)]
    channels = F.element_at(F.array(*[F.lit(c) for c in ("web", " Web", "web", None, "app")]), (F.col("request_id") + 1).cast("int"))
    validated = rq.validate_records(_requests(spark, bodies).withColumn("channel", channels).withColumn("received_at", F.lit("2024-01-01").cast("timestamp")))
    summary = error_summary(validated)
    assert {tuple(r)[1:] for r in summary.collect()} == {("web", "range:tenure", 2, 3), ("web", "type:Partner", 1, 3), (None, "not_json", 1, 1)}
    parses = lambda df: df._jdf.queryExecution().optimizedPlan().toString().count("parseJson")
    assert 0 < parses(summary) <= parses(validated)


def test_defaults_and_typed_fields(spark):
    bodies = [json.dumps({**GOOD, "gender": " female", "SeniorCitizen": 1})]
    rec = rq.apply_defaults(rq.validate_records(_requests(spark, bodies))).first()
    assert rec.TotalCharges == 963.5 and rec.tenure == 41.0
    assert rec.gender == " female" and rec.SeniorCitizen == 1
    assert rec.PhoneService == "Yes" and rec.PaperlessBilling == "Yes" and rec.Partner == "No"


def test_features_read_request_fields_without_repeating_their_expressions(spark):
    accepted = rq.apply_defaults(rq.validate_records(_requests(spark, [json.dumps(GOOD)])))
    plan = request_features(accepted, FeatureModel(30.0, 90.0))._jdf.queryExecution().optimizedPlan().toString()
    above = plan[: plan.index("Generate inline")]
    assert "variant_get" not in above and "schema_of_variant" not in above
    assert "$.tenure" not in plan  # all fields are taken out of the body in one walk


def test_top_factors_have_no_interpreted_functions(spark):
    phi, values = F.array(*[F.rand(i) for i in range(3)]), F.array(*[F.lit(float(i)) for i in range(3)])
    factors = top_factors(phi, values, k=2, features=["a", "b", "c"])
    plan = spark.range(1).select(factors_text(factors))._jdf.queryExecution().analyzed().toString()
    assert "lambda" not in plan
    ties = top_factors(F.array(F.lit(0.5), F.lit(-0.75), F.lit(0.50001)), values, k=5, features=["a", "b", "c"])
    text = spark.range(1).select(factors_text(ties)).first()[0]
    assert text == "- b: decreases churn risk (magnitude: 0.75)\n- a: increases churn risk (magnitude: 0.5)\n- c: increases churn risk (magnitude: 0.5)"
