from pyspark.sql import functions as F

from churnlens.operators.cleaning import clean_customers, dedupe_profiles, quality_summary
from churnlens.schema import SUBSCRIBERS


def _row(cid, tenure=5, churn="No", partner="Yes", total="100.5"):
    vals = {f.name: None for f in SUBSCRIBERS.fields}
    vals.update(customerID=cid, gender="Male", SeniorCitizen=0, Partner=partner, Dependents="No",
                tenure=tenure, PhoneService="Yes", MultipleLines="No phone service",
                InternetService="DSL", Contract="One year", PaymentMethod="Mailed check",
                MonthlyCharges=20.0, TotalCharges=total, Churn=churn)
    return tuple(vals[f.name] for f in SUBSCRIBERS.fields)


def test_dedupe_keeps_smallest_id_and_separates_labels(spark):
    rows = [_row("B"), _row("A"), _row("C", churn="Yes"), _row("D", partner=" Yes")]
    df = spark.createDataFrame(rows, SUBSCRIBERS)
    out = sorted(r.customerID for r in dedupe_profiles(df).collect())
    assert out == ["A", "C", "D"]


def test_clean_customers_merges_after_trimming(spark):
    rows = [_row("B"), _row("A", partner=" Yes\t"), _row("C", churn=" yes"), _row("E", total=" ")]
    df = spark.createDataFrame(rows, SUBSCRIBERS)
    out = {r.customerID: r for r in clean_customers(df).collect()}
    assert sorted(out) == ["A", "C", "E"]
    assert out["A"].Partner == 1 and out["A"].MultipleLines == 0
    assert out["C"].Churn is None
    assert out["E"].TotalCharges == 0.0


def test_quality_summary_counts(spark):
    rows = [_row("B"), _row("A"), _row("C", churn="Yes"), _row("D", churn=None)]
    raw = spark.createDataFrame(rows, SUBSCRIBERS)
    q = quality_summary(raw, clean_customers(raw)).first()
    assert (q.rows_before, q.rows_after, q.duplicates_removed) == (4, 3, 1)
    assert abs(q.churn_rate - 0.5) < 1e-12
    nulls = clean_customers(raw).select(
        sum(F.col(c).isNull().cast("int") for c in clean_customers(raw).columns).alias("n")
    ).agg(F.sum("n")).first()[0]
    assert q.null_cells == nulls
