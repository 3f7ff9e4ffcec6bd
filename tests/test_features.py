from pyspark.sql import functions as F

from churnlens.operators.features import FeatureModel, bill_quartiles, tenure_bucket
from churnlens.schema import FEATURES


def test_tenure_bucket_edges(spark):
    df = spark.createDataFrame([(t,) for t in [0, 6, 7, 12, 24, 48, 72, 73, 90]], "tenure int")
    got = [r[0] for r in df.select(tenure_bucket(F.col("tenure"))).collect()]
    assert got == [0, 0, 1, 1, 2, 3, 4, 4, 4]


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "MonthlyCharges double")
    assert bill_quartiles(df) == (1.75, 4.75)


# A made-up customer: two years of DSL with four add-ons on a yearly contract.
CUSTOMER = {
    "customerID": "t-1", "tenure": 30, "MonthlyCharges": 48.0, "TotalCharges": 1200.0, "Churn": 1,
    "Contract": "One year", "InternetService": "DSL", "PaymentMethod": "Mailed check", "gender": "Male",
    "SeniorCitizen": 1, "Partner": 0, "Dependents": 1, "PaperlessBilling": 0, "PhoneService": 0, "MultipleLines": 0,
    "OnlineSecurity": "Yes", "OnlineBackup": "Yes", "DeviceProtection": "No", "TechSupport": "Yes",
    "StreamingTV": "No", "StreamingMovies": "Yes",
}


def _customer(spark, **changes):
    values = CUSTOMER | changes
    kinds = {str: "string", float: "double", int: "int"}
    return spark.createDataFrame([tuple(values.values())], ", ".join(f"{k} {kinds[type(CUSTOMER[k])]}" for k in values))


def test_features_of_one_customer(spark):
    row = FeatureModel(p25=50.0, p75=90.0).transform(_customer(spark)).first()
    assert row.tenure_bucket == 3 and row.is_new_customer == 0
    assert row.avg_monthly_spend == 40.0 and row.charge_increase_ratio == 1.2
    assert row.total_services == 4 and row.service_adoption_rate == 0.5
    assert row["Contract_One year"] == 1 and row["InternetService_Fiber optic"] == 0
    assert len([c for c in row.asDict() if c in FEATURES]) == 44


def test_spend_without_tenure_or_total(spark):
    new = FeatureModel(None, None).transform(_customer(spark, tenure=0, TotalCharges=0.0)).first()
    assert new.avg_monthly_spend == 48.0 and new.charge_increase_ratio == 1.0
    unbilled = FeatureModel(None, None).transform(_customer(spark, tenure=8, TotalCharges=0.0)).first()
    assert unbilled.charge_increase_ratio == 1.0


def test_odd_service_value_counts_as_zero(spark):
    row = FeatureModel(None, None).transform(_customer(spark, StreamingMovies="Maybe")).first()
    assert row.StreamingMovies is None and row.total_services == 3 and row.has_streaming == 0
