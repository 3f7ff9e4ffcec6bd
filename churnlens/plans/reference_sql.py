"""Reference SQL (DuckDB dialect) stating what the cleaning, feature and
Kaplan-Meier jobs return, over views named after the input tables.

These are independent restatements used to test the Spark jobs: the tests
run each statement in DuckDB on the sample tables and compare the rows.
"""

from __future__ import annotations

from churnlens.schema import ADDON_COLUMNS, SUBSCRIBER_COLUMNS, YES_NO_COLUMNS

# Edge white space: ASCII white space, vertical tab, next-line and every
# Unicode separator (RE2 syntax).
_WS = r"[\s\x{0B}\x{85}\p{Z}]"


def _trim(col: str) -> str:
    return f"regexp_replace(\"{col}\", '^{_WS}+|{_WS}+$', '', 'g')"


_TEXT = [n for n, t in SUBSCRIBER_COLUMNS if t.typeName() == "string"]

TRIM_STRINGS_SQL = "SELECT " + ", ".join(
    f"{_trim(n)} AS \"{n}\"" if n in _TEXT else f"\"{n}\"" for n, _ in SUBSCRIBER_COLUMNS
) + " FROM subscribers"

_TOTAL = (
    f"COALESCE(CASE WHEN regexp_full_match({_trim('TotalCharges')}, "
    "'[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') "
    f"THEN TRY_CAST({_trim('TotalCharges')} AS DOUBLE) END, 0.0)"
)
COERCE_TOTAL_CHARGES_SQL = f"SELECT customerID, {_TOTAL} AS TotalCharges FROM subscribers"

_LABEL = f"CASE {_trim('Churn')} WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END"
ENCODE_LABEL_SQL = f"SELECT customerID, CAST({_LABEL} AS INTEGER) AS Churn FROM subscribers"


def _yes_no(col: str) -> str:
    return (f"CAST(CASE {_trim(col)} WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 "
            f"WHEN 'No phone service' THEN 0 END AS INTEGER)")


ENCODE_YES_NO_SQL = "SELECT customerID, " + ", ".join(
    f"{_yes_no(c)} AS \"{c}\"" for c in YES_NO_COLUMNS
) + " FROM subscribers"

_OTHERS = [n for n, _ in SUBSCRIBER_COLUMNS if n != "customerID"]
DEDUPE_PROFILES_SQL = (
    "SELECT min(customerID) AS customerID, " + ", ".join(f"\"{c}\"" for c in _OTHERS)
    + " FROM subscribers GROUP BY " + ", ".join(f"\"{c}\"" for c in _OTHERS)
)


def _clean_select() -> str:
    cols = []
    for n, _ in SUBSCRIBER_COLUMNS:
        if n == "TotalCharges":
            cols.append(f"{_TOTAL} AS TotalCharges")
        elif n == "Churn":
            cols.append(f"CAST({_LABEL} AS INTEGER) AS Churn")
        elif n == "SeniorCitizen":
            cols.append("CAST(SeniorCitizen AS INTEGER) AS SeniorCitizen")
        elif n in YES_NO_COLUMNS:
            cols.append(f"{_yes_no(n)} AS \"{n}\"")
        elif n in _TEXT:
            cols.append(f"{_trim(n)} AS \"{n}\"")
        else:
            cols.append(f"\"{n}\"")
    return "SELECT " + ", ".join(cols) + " FROM subscribers"


# The cleaned table: row cleaning, then one row per distinct profile.
CLEAN_CTE = (
    f"rows_clean AS ({_clean_select()}), "
    "clean AS (SELECT min(customerID) AS customerID, " + ", ".join(f"\"{c}\"" for c in _OTHERS)
    + " FROM rows_clean GROUP BY " + ", ".join(f"\"{c}\"" for c in _OTHERS) + ")"
)
CLEAN_CUSTOMERS_SQL = f"WITH {CLEAN_CTE} SELECT * FROM clean"

QUALITY_SUMMARY_SQL = (
    f"WITH {CLEAN_CTE} SELECT (SELECT count(*) FROM subscribers) AS rows_before, "
    "(SELECT count(*) FROM clean) AS rows_after, "
    "(SELECT count(*) FROM subscribers) - (SELECT count(*) FROM clean) AS duplicates_removed, "
    "(SELECT sum(" + " + ".join(f"CAST(\"{n}\" IS NULL AS BIGINT)" for n, _ in SUBSCRIBER_COLUMNS)
    + ") FROM clean) AS null_cells, (SELECT avg(Churn) FROM clean) AS churn_rate"
)


def _addon(col: str) -> str:
    return (f"CAST(CASE \"{col}\" WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 WHEN 'No internet service' THEN 0 "
            f"WHEN 'No phone service' THEN 0 END AS INTEGER)")


# Every engineered feature over the cleaned rows, with quartiles of the bill.
FEATURES_CTE = (
    CLEAN_CTE + ", q AS (SELECT quantile_cont(MonthlyCharges, 0.25) AS p25, "
    "quantile_cont(MonthlyCharges, 0.75) AS p75 FROM clean), "
    "s AS (SELECT c.customerID, c.tenure, c.MonthlyCharges, c.TotalCharges, c.Contract, c.Churn, "
    "c.InternetService, c.PaymentMethod, c.PhoneService, c.MultipleLines, "
    + ", ".join(f"{_addon(a)} AS \"{a}\"" for a in ADDON_COLUMNS)
    + ", q.p25, q.p75 FROM clean c, q), "
    "f AS (SELECT *, tenure / 12.0 AS tenure_years, "
    "CAST(tenure <= 3 AS INTEGER) AS is_new_customer, CAST(tenure >= 24 AS INTEGER) AS is_loyal_customer, "
    "CASE WHEN tenure <= 6 THEN 0 WHEN tenure <= 12 THEN 1 WHEN tenure <= 24 THEN 2 "
    "WHEN tenure <= 48 THEN 3 ELSE 4 END AS tenure_bucket, "
    "CASE WHEN tenure > 0 THEN TotalCharges / tenure ELSE MonthlyCharges END AS avg_monthly_spend, "
    "COALESCE(CAST(MonthlyCharges > p75 AS INTEGER), 0) AS is_high_value, "
    "COALESCE(CAST(MonthlyCharges < p25 AS INTEGER), 0) AS is_low_value, "
    "CASE WHEN MonthlyCharges > -1 THEN ln(1 + MonthlyCharges) END AS monthly_charges_log, "
    "CASE WHEN TotalCharges > -1 THEN ln(1 + TotalCharges) END AS total_charges_log, "
    "CAST(" + " + ".join(f"COALESCE(\"{c}\", 0)" for c in ["PhoneService", "MultipleLines"] + ADDON_COLUMNS)
    + " AS INTEGER) AS total_services, "
    "CASE WHEN StreamingTV = 1 OR StreamingMovies = 1 THEN 1 ELSE 0 END AS has_streaming, "
    "CASE WHEN OnlineSecurity = 1 OR DeviceProtection = 1 THEN 1 ELSE 0 END AS has_security_services, "
    "CASE WHEN TechSupport = 1 OR OnlineBackup = 1 THEN 1 ELSE 0 END AS has_support_services, "
    "CASE WHEN Contract = 'Month-to-month' THEN 1 ELSE 0 END AS is_month_to_month, "
    "CASE WHEN Contract IN ('One year', 'Two year') THEN 1 ELSE 0 END AS is_long_term_contract, "
    "CASE WHEN PaymentMethod IN ('Bank transfer (automatic)', 'Credit card (automatic)') THEN 1 ELSE 0 END "
    "AS is_auto_payment, "
    "CASE WHEN InternetService IS NOT DISTINCT FROM 'No' THEN 0 ELSE 1 END AS has_internet, "
    "CASE WHEN InternetService IS NOT DISTINCT FROM 'Fiber optic' THEN 1 ELSE 0 END AS has_fiber FROM s), "
    "feat AS (SELECT *, CASE WHEN avg_monthly_spend > 0 THEN MonthlyCharges / avg_monthly_spend ELSE 1.0 END "
    "AS charge_increase_ratio, total_services / 8.0 AS service_adoption_rate, "
    "CAST(3 * is_month_to_month + 2 * is_new_customer + (1 - has_security_services) + (1 - is_auto_payment) "
    "+ is_high_value AS INTEGER) AS churn_risk_score FROM f)"
)


def _feature_sql(*cols: str) -> str:
    return f"WITH {FEATURES_CTE} SELECT customerID, " + ", ".join(f"\"{c}\"" for c in cols) + " FROM feat"


TENURE_FEATURES_SQL = _feature_sql("tenure_years", "is_new_customer", "is_loyal_customer")
TENURE_BUCKET_SQL = _feature_sql("tenure_bucket")
SPEND_RATIOS_SQL = _feature_sql("avg_monthly_spend", "charge_increase_ratio")
VALUE_FLAGS_SQL = _feature_sql("is_high_value", "is_low_value")
LOG_CHARGES_SQL = _feature_sql("monthly_charges_log", "total_charges_log")
ENCODE_SERVICES_SQL = _feature_sql("PhoneService", "MultipleLines", *ADDON_COLUMNS)
SERVICE_COUNTS_SQL = _feature_sql("total_services", "service_adoption_rate")
SERVICE_GROUPS_SQL = _feature_sql("has_streaming", "has_security_services", "has_support_services")
CONTRACT_PAYMENT_FLAGS_SQL = _feature_sql("is_month_to_month", "is_long_term_contract", "is_auto_payment")
RULE_RISK_SCORE_SQL = _feature_sql("churn_risk_score")
INTERNET_FLAGS_SQL = _feature_sql("has_internet", "has_fiber")

PREPARE_TRAINING_SQL = (
    f"WITH {FEATURES_CTE} SELECT 44 AS feature_count, count(Churn) AS rows, "
    "count(*) FILTER (WHERE Churn = 1) AS churners, "
    "CASE WHEN count(Churn) > 0 THEN (count(*) FILTER (WHERE Churn = 1)) / count(Churn) END AS churn_rate FROM feat"
)

CLASS_WEIGHTS_SQL = (
    f"WITH {FEATURES_CTE}, c AS (SELECT Churn AS label, count(*) AS rows FROM feat "
    "WHERE Churn IS NOT NULL GROUP BY Churn), t AS (SELECT sum(rows) AS n, "
    "sum(rows) FILTER (WHERE label = 0) AS n0, sum(rows) FILTER (WHERE label = 1) AS n1 FROM c) "
    "SELECT label, rows, n / (2.0 * rows) AS balanced_weight, "
    "CASE WHEN n1 IS NULL THEN NULL WHEN label = 1 THEN n0 / n1 ELSE 1.0 END AS tree_weight FROM c, t"
)

CHURN_RATE_BY_COHORT_SQL = (
    f"WITH {FEATURES_CTE}, l AS (SELECT * FROM feat WHERE Churn IS NOT NULL) "
    "SELECT 0 AS level, tenure_bucket, Contract, count(*) AS customers, count(*) FILTER (WHERE Churn = 1) "
    "AS churners, (count(*) FILTER (WHERE Churn = 1)) / count(*) AS churn_rate FROM l "
    "GROUP BY tenure_bucket, Contract "
    "UNION ALL SELECT 1, tenure_bucket, NULL, count(*), count(*) FILTER (WHERE Churn = 1), "
    "(count(*) FILTER (WHERE Churn = 1)) / count(*) FROM l GROUP BY tenure_bucket "
    "UNION ALL SELECT 2, NULL, NULL, count(*), count(*) FILTER (WHERE Churn = 1), "
    "(count(*) FILTER (WHERE Churn = 1)) / count(*) FROM l"
)

_KM_GRID = (
    "SELECT {by}tenure, count(*) FILTER (WHERE Churn = 1) AS events, "
    "count(*) FILTER (WHERE Churn <> 1) AS censored, count(*) AS n FROM feat WHERE Churn IS NOT NULL "
    "GROUP BY {by}tenure"
)


def _km(by: str) -> str:
    part = f"PARTITION BY {by} " if by else ""
    grid = _KM_GRID.format(by=f"{by}, " if by else "")
    return (
        f"WITH {FEATURES_CTE}, g AS ({grid}), r AS (SELECT *, sum(n) OVER ({part}ORDER BY tenure DESC) "
        f"AS at_risk FROM g) SELECT {by + ', ' if by else ''}tenure, at_risk, events, censored, "
        f"exp(sum(ln(1 - events / at_risk)) OVER ({part}ORDER BY tenure)) AS survival FROM r"
    )


# Survival via exp(sum(ln(.))) is exact up to rounding except where a factor
# is 0; the survival is then 0 from that tenure on.
KAPLAN_MEIER_SQL = _km("")
SURVIVAL_BY_CONTRACT_SQL = _km("Contract")
MEDIAN_SURVIVAL_SQL = (
    "SELECT CAST(min(tenure) FILTER (WHERE survival <= 0.5) AS INTEGER) AS median_tenure FROM ("
    + KAPLAN_MEIER_SQL + ")"
)

HAZARD_RATIOS_SQL = (
    "SELECT covariate, coefficient, exp(coefficient) AS hazard_ratio, "
    "CAST(row_number() OVER (ORDER BY exp(coefficient) DESC, covariate) AS INTEGER) AS rank FROM hazard_terms"
)

REFERENCE_SQL = {
    "trim_strings": TRIM_STRINGS_SQL,
    "coerce_total_charges": COERCE_TOTAL_CHARGES_SQL,
    "encode_label": ENCODE_LABEL_SQL,
    "encode_yes_no": ENCODE_YES_NO_SQL,
    "dedupe_profiles": DEDUPE_PROFILES_SQL,
    "clean_customers": CLEAN_CUSTOMERS_SQL,
    "quality_summary": QUALITY_SUMMARY_SQL,
    "tenure_features": TENURE_FEATURES_SQL,
    "tenure_bucket": TENURE_BUCKET_SQL,
    "spend_ratios": SPEND_RATIOS_SQL,
    "value_flags": VALUE_FLAGS_SQL,
    "log_charges": LOG_CHARGES_SQL,
    "encode_services": ENCODE_SERVICES_SQL,
    "service_counts": SERVICE_COUNTS_SQL,
    "service_groups": SERVICE_GROUPS_SQL,
    "contract_payment_flags": CONTRACT_PAYMENT_FLAGS_SQL,
    "rule_risk_score": RULE_RISK_SCORE_SQL,
    "internet_flags": INTERNET_FLAGS_SQL,
    "prepare_training": PREPARE_TRAINING_SQL,
    "class_weights": CLASS_WEIGHTS_SQL,
    "churn_rate_by_cohort": CHURN_RATE_BY_COHORT_SQL,
    "kaplan_meier": KAPLAN_MEIER_SQL,
    "survival_by_contract": SURVIVAL_BY_CONTRACT_SQL,
    "median_survival": MEDIAN_SURVIVAL_SQL,
    "hazard_ratios": HAZARD_RATIOS_SQL,
}
