"""Declared schemas of the input tables and the model's feature contract."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Raw subscriber export, in the export's column order.
SUBSCRIBER_COLUMNS = [
    ("customerID", StringType()),
    ("gender", StringType()),
    ("SeniorCitizen", IntegerType()),
    ("Partner", StringType()),
    ("Dependents", StringType()),
    ("tenure", IntegerType()),
    ("PhoneService", StringType()),
    ("MultipleLines", StringType()),
    ("InternetService", StringType()),
    ("OnlineSecurity", StringType()),
    ("OnlineBackup", StringType()),
    ("DeviceProtection", StringType()),
    ("TechSupport", StringType()),
    ("StreamingTV", StringType()),
    ("StreamingMovies", StringType()),
    ("Contract", StringType()),
    ("PaperlessBilling", StringType()),
    ("PaymentMethod", StringType()),
    ("MonthlyCharges", DoubleType()),
    ("TotalCharges", StringType()),
    ("Churn", StringType()),
]
SUBSCRIBERS = StructType([StructField(n, t, True) for n, t in SUBSCRIBER_COLUMNS])

SCORE_REQUESTS = StructType(
    [
        StructField("request_id", LongType(), True),
        StructField("customer_id", StringType(), True),
        StructField("channel", StringType(), True),
        StructField("sent_at", TimestampType(), True),
        StructField("received_at", TimestampType(), True),
        StructField("body", StringType(), True),
    ]
)

PLAN_REPLIES = StructType(
    [
        StructField("reply_id", LongType(), True),
        StructField("session_id", LongType(), True),
        StructField("customerID", StringType(), True),
        StructField("attempt", IntegerType(), True),
        StructField("requested_at", TimestampType(), True),
        StructField("reply", StringType(), True),
        StructField("error", StringType(), True),
    ]
)

TREE_NODES = StructType(
    [
        StructField("tree_id", IntegerType(), True),
        StructField("node_id", IntegerType(), True),
        StructField("feature", StringType(), True),
        StructField("threshold", DoubleType(), True),
        StructField("left_child", IntegerType(), True),
        StructField("right_child", IntegerType(), True),
        StructField("default_left", BooleanType(), True),
        StructField("leaf_value", DoubleType(), True),
        StructField("cover", DoubleType(), True),
    ]
)

HAZARD_TERMS = StructType(
    [
        StructField("covariate", StringType(), True),
        StructField("coefficient", DoubleType(), True),
        StructField("center", DoubleType(), True),
    ]
)

TABLE_SCHEMAS = {
    "subscribers": SUBSCRIBERS,
    "score_requests": SCORE_REQUESTS,
    "plan_replies": PLAN_REPLIES,
    "tree_nodes": TREE_NODES,
    "hazard_terms": HAZARD_TERMS,
}

# Yes/No columns the cleaner turns into 0/1 integers.
YES_NO_COLUMNS = ["Partner", "Dependents", "PhoneService", "PaperlessBilling", "MultipleLines"]
# The six add-on services that depend on internet service.
ADDON_COLUMNS = [
    "OnlineSecurity",
    "OnlineBackup",
    "DeviceProtection",
    "TechSupport",
    "StreamingTV",
    "StreamingMovies",
]
# The eight service columns counted by total_services.
SERVICE_COLUMNS = ["PhoneService", "MultipleLines"] + ADDON_COLUMNS

# Categorical columns replaced by dummies, with their frozen levels.  The
# first level of each (in sorted order) is the dropped reference level.
CATEGORY_LEVELS = {
    "InternetService": ["DSL", "Fiber optic", "No"],
    "Contract": ["Month-to-month", "One year", "Two year"],
    "PaymentMethod": [
        "Bank transfer (automatic)",
        "Credit card (automatic)",
        "Electronic check",
        "Mailed check",
    ],
    "gender": ["Female", "Male"],
}
DUMMY_COLUMNS = [f"{c}_{lvl}" for c, levels in CATEGORY_LEVELS.items() for lvl in levels[1:]]

# Subscriber columns carried into the model unchanged, in export order.
CARRIED_FEATURES = [
    "SeniorCitizen",
    "Partner",
    "Dependents",
    "tenure",
    "PhoneService",
    "MultipleLines",
    "OnlineSecurity",
    "OnlineBackup",
    "DeviceProtection",
    "TechSupport",
    "StreamingTV",
    "StreamingMovies",
    "PaperlessBilling",
    "MonthlyCharges",
    "TotalCharges",
]
# Engineered features, in the order they are built.
ENGINEERED_FEATURES = [
    "tenure_years",
    "is_new_customer",
    "is_loyal_customer",
    "tenure_bucket",
    "avg_monthly_spend",
    "charge_increase_ratio",
    "is_high_value",
    "is_low_value",
    "monthly_charges_log",
    "total_charges_log",
    "total_services",
    "has_streaming",
    "has_security_services",
    "has_support_services",
    "service_adoption_rate",
    "is_month_to_month",
    "is_long_term_contract",
    "is_auto_payment",
    "churn_risk_score",
    "has_internet",
    "has_fiber",
]
# The 44 model features in model order; this order breaks ranking ties.
FEATURES = CARRIED_FEATURES + ENGINEERED_FEATURES + DUMMY_COLUMNS
FEATURE_INDEX = {f: i for i, f in enumerate(FEATURES)}

# Fields of a scoring request body; the first six are required.
REQUIRED_NUMBERS = ["tenure", "MonthlyCharges", "TotalCharges"]
REQUIRED_TEXT = ["Contract", "PaymentMethod", "InternetService"]
REQUIRED_FIELDS = REQUIRED_NUMBERS + REQUIRED_TEXT
# Optional fields and the value an absent one takes.
OPTIONAL_DEFAULTS = {
    "OnlineSecurity": "No",
    "TechSupport": "No",
    "StreamingTV": "No",
    "StreamingMovies": "No",
    "PhoneService": "Yes",
    "MultipleLines": "No",
    "OnlineBackup": "No",
    "DeviceProtection": "No",
    "PaperlessBilling": "Yes",
    "Partner": "No",
    "Dependents": "No",
    "SeniorCitizen": 0,
    "gender": "Male",
}
OPTIONAL_TEXT = [f for f in OPTIONAL_DEFAULTS if f != "SeniorCitizen"]
REQUEST_FIELDS = REQUIRED_FIELDS + list(OPTIONAL_DEFAULTS)

# A retention plan action and plan as typed columns.
ACTION = StructType(
    [
        StructField("type", StringType(), True),
        StructField("title", StringType(), True),
        StructField("message", StringType(), True),
        StructField("offer", StringType(), True),
        StructField("expected_impact", StringType(), True),
    ]
)
ACTIONS = ArrayType(ACTION, True)
ACTION_FIELDS = [f.name for f in ACTION.fields]

RISK_FACTOR = StructType(
    [
        StructField("feature", StringType(), True),
        StructField("direction", StringType(), True),
        StructField("magnitude", DoubleType(), True),
        StructField("value", DoubleType(), True),
    ]
)
