"""Column-expression helpers; everything here stays inside the JVM."""

from churnlens.functions.text import (
    decimal_text_to_double,
    is_decimal_text,
    strip_ws,
    yes_no,
)
from churnlens.functions.tiers import churn_percent, risk_tier, sigmoid

__all__ = [
    "churn_percent",
    "decimal_text_to_double",
    "is_decimal_text",
    "risk_tier",
    "sigmoid",
    "strip_ws",
    "yes_no",
]
