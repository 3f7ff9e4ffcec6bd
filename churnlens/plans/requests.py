"""Jobs over scoring requests: parse, validate, default, score, explain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens import config
from churnlens.functions.text import strip_ws
from churnlens.functions.tiers import churn_percent, risk_tier
from churnlens.operators import requests as rq
from churnlens.operators.attribution import factors_text, top_factors, value_array
from churnlens.operators.cleaning import clean_columns
from churnlens.operators.features import FeatureModel, align
from churnlens.operators.prompts import prompt_text
from churnlens.operators.segmentation import name_rule
from churnlens.operators.survival import BaselineCurve, HazardModel, baseline_hazard, horizon_columns
from churnlens.operators.trees import TreeEnsemble
from churnlens.plans.common import feature_model, features, fitted_customers, tree_model
from churnlens.schema import FEATURES
from churnlens.sources.stages import write_stage
from churnlens.sources.tables import read_table

META = ["request_id", "customer_id", "received_at", "sent_at", "channel"]


def requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "score_requests")


def read_records(spark: SparkSession, root: str) -> DataFrame:
    """Typed request fields, one row per request (earliest delivery kept)."""
    return rq.read_records(requests(spark, root))


def _validated(spark: SparkSession, root: str) -> DataFrame:
    return rq.validate_records(requests(spark, root))


def write_quarantine(validated: DataFrame, path: str) -> DataFrame:
    """Write rejected requests with their reasons, replacing an earlier table."""
    rejected = validated.select(*META, "body", "reasons", "valid").where(~F.col("valid")).drop("valid")
    return write_stage(rejected, path)


def validate_records(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Accepted or rejected per request, with every reason; rejects are quarantined."""
    validated = config.materialize(_validated(spark, root))
    write_quarantine(validated, quarantine or config.output_path(spark, "quarantine"))
    return validated.select("request_id", "valid", "reasons")


def apply_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Accepted requests with absent optional fields set to their defaults."""
    return rq.apply_defaults(_validated(spark, root)).drop(*META[1:])


def request_features(accepted: DataFrame, model: FeatureModel) -> DataFrame:
    """Clean and featurise accepted requests like single subscriber rows."""
    cleaned = clean_columns(accepted, untouched=META)
    return align(model.engineered(cleaned), FEATURES, META)


def score_requests(spark: SparkSession, root: str, validated: DataFrame | None = None,
                   model: TreeEnsemble | None = None, fitted: FeatureModel | None = None) -> DataFrame:
    """Feature rows of accepted requests with the tree model's probability ``p``."""
    validated = validated if validated is not None else _validated(spark, root)
    feats = request_features(rq.apply_defaults(validated), fitted or feature_model(spark, root))
    return feats.withColumn("p", (model or tree_model(spark, root)).probability())


def score_columns() -> list:
    return [
        F.round("p", 4).alias("churn_score"),
        churn_percent(F.col("p")).alias("churn_percent"),
        risk_tier(F.col("p")).alias("risk_tier"),
    ]


def score_requests_batch(spark: SparkSession, root: str, output: str | None = None,
                         quarantine: str | None = None) -> DataFrame:
    """Score accepted requests, quarantine rejected ones, write the scored table."""
    validated = config.materialize(_validated(spark, root))
    write_quarantine(validated, quarantine or config.output_path(spark, "quarantine"))
    scored = score_requests(spark, root, validated).select("request_id", "customer_id", *score_columns())
    return write_stage(scored, output or config.output_path(spark, "scored_requests"))


def hazard_parts(spark: SparkSession, root: str, rows: DataFrame | None = None) -> tuple[HazardModel, BaselineCurve]:
    """The given hazard model and its baseline over labelled cleaned subscribers; ``rows`` are their features, if known."""
    model = HazardModel.from_dataframe(read_table(spark, root, "hazard_terms"))
    rows = rows if rows is not None else features(spark, root)
    base_rows = rows.where(F.col("Churn").isNotNull()).withColumn("event", F.col("Churn"))
    curve = BaselineCurve.from_dataframe(baseline_hazard(base_rows, model))
    return model, curve


def score_with_survival(spark: SparkSession, root: str) -> DataFrame:
    """Scores plus survival and churn probability at horizons 30, 60, 90 (months)."""
    clean, fitted = fitted_customers(spark, root)
    hz, curve = hazard_parts(spark, root, fitted.transform(clean))
    scored = score_requests(spark, root, fitted=fitted)
    surv = horizon_columns(curve, hz.risk(), config.HORIZONS)
    complete = hz.complete()
    return config.materialize(scored.select(
        "request_id", "customer_id", *score_columns(),
        *[F.when(complete, c).alias(name) for name, c in surv.items()],
    ))


def explain_requests(spark: SparkSession, root: str) -> DataFrame:
    model = tree_model(spark, root)
    scored = score_requests(spark, root, model=model)
    return scored.withColumn("phi", model.shap_column()).select(
        "request_id", "p", top_factors(F.col("phi"), value_array(), with_shap=False).alias("top_factors")
    )


def explain_customers(spark: SparkSession, root: str) -> DataFrame:
    """Score, tier and the five features that move each request's score most."""
    ex = explain_requests(spark, root)
    return ex.select("request_id", F.round("p", 4).alias("churn_score"),
                     risk_tier(F.col("p")).alias("risk_tier"), "top_factors")


def format_risk_factors(spark: SparkSession, root: str) -> DataFrame:
    """Each explained request's top factors as prompt lines."""
    ex = explain_requests(spark, root)
    return ex.select("request_id", factors_text(F.col("top_factors")).alias("factors_text"))


def render_prompts(spark: SparkSession, root: str) -> DataFrame:
    """The prompt for a retention plan for every customer with an accepted request, from the latest one.

    The segment of a customer at risk is named after the three features that move this score most.
    """
    accepted = rq.apply_defaults(_validated(spark, root)).where(F.col("customer_id").isNotNull())
    row = F.struct(*[c for c in accepted.columns if c != "customer_id"])
    latest = accepted.groupBy("customer_id").agg(F.max_by(row, F.struct("received_at", "request_id")).alias("row")).select("customer_id", "row.*")
    model = tree_model(spark, root)
    scored = feature_model(spark, root).engineered(clean_columns(latest, untouched=META)).withColumn("p", model.probability())
    explained = config.materialize(scored.withColumn("phi", model.shap_column()).withColumn("factors", top_factors(F.col("phi"), value_array(), with_shap=False)).drop("phi"))
    drivers = F.transform(F.slice("factors", 1, 3), lambda f: f["feature"])
    segment = F.when(F.col("p") >= config.THRESHOLD, name_rule(F.lower(F.array_join(drivers, " ")), drivers[0]))
    return explained.select("customer_id", "request_id", prompt_text(explained.columns, F.col("p"), risk_tier(F.col("p")), segment, F.col("factors")).alias("prompt"))


def error_summary(validated: DataFrame) -> DataFrame:
    """Rejected and all requests per day, channel and reason, counted in one pass over the requests.

    A null reason stands for the request itself.  The explosion is an outer
    one, though no list is empty: a plain one would first filter by the reasons
    and so work them out, and parse the body, once more for each check.
    """
    listed = validated.select(
        rq.utc_day(F.col("received_at")).alias("day"),
        F.lower(strip_ws(F.col("channel"))).alias("channel"),
        F.explode_outer(F.concat(F.array(F.lit(None).cast("string")), "reasons")).alias("reason"),
    )
    counts = listed.groupBy("day", "channel", "reason").agg(F.count(F.lit(1)).alias("rejected"))
    group = Window.partitionBy("day", "channel")  # as many rows as there are reasons
    requests = F.max(F.when(F.col("reason").isNull(), F.col("rejected"))).over(group)
    return counts.withColumn("requests", requests).where("reason IS NOT NULL")


def validation_error_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected requests per UTC day, normalised channel and reason."""
    return error_summary(_validated(spark, root))


def approx_distinct_requesters(spark: SparkSession, root: str, rsd: float = 0.005) -> DataFrame:
    """Approximate distinct customers per UTC day of arrival (HyperLogLog++)."""
    r = requests(spark, root)
    return r.groupBy(rq.utc_day(F.col("received_at")).alias("day")).agg(
        F.approx_count_distinct("customer_id", rsd).alias("approx_customers")
    )
