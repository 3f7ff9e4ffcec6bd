"""Prompts for the plan-writing service, and sending them.

A prompt is built in one projection.  Sending has side effects and may be
billed by the call, so the replies are written once and read from then on.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.config import materialize
from churnlens.operators.attribution import factors_text

#: Attempts per prompt, and seconds to wait after a reply that holds no plan and after a failed call.
ATTEMPTS, WAIT_REPLY, WAIT_FAILURE = 3, 1.0, 2.0
UNKNOWN = "unknown"

SYSTEM_TEXT = """You plan how a telecom provider can keep a subscriber who may leave.
Read the profile and the reasons behind the risk, and propose three steps that answer those reasons.
Write to the subscriber in a warm, plain tone. Reply with one JSON object and nothing else, like this:
{"segment": "price-sensitive", "urgency": "high", "summary": "Pays more than similar subscribers and isn't bound by a contract.",
 "actions": [{"type": "discount", "title": "Lower bill", "message": "We would like to lower your monthly bill.", "offer": "15% off for a year", "expected_impact": "high"}]}
segment: price-sensitive, service-dissatisfied, early-lifecycle or multi-risk-factor. urgency: critical, high or medium.
type: discount, upgrade, outreach, support or loyalty. expected_impact: high, medium or low."""

#: Label of each line of the profile and the field it shows.
PROFILE_LINES = [("Months as a subscriber", "tenure"), ("Monthly bill in dollars", "MonthlyCharges"), ("Contract", "Contract"), ("Internet service", "InternetService"),
                 ("Services in use", "total_services"), ("Pays by", "PaymentMethod")]


def _shown(value: Column) -> Column:
    """The value as text, whole numbers without a fraction; ``unknown`` if it is null or blank."""
    text = F.regexp_replace(value.cast("string"), r"^(-?\d+)\.0$", "$1")
    return F.when(F.trim(text) != "", text).otherwise(UNKNOWN)


def prompt_text(columns: list[str], probability: Column, tier: Column, segment: Column, factors: Column) -> Column:
    """The prompt for a row with these columns; what is missing reads ``unknown``, a missing probability 0.0%."""
    lines = [F.concat(F.lit(f"{label}: "), _shown(F.col(f"`{field}`")) if field in columns else F.lit(UNKNOWN)) for label, field in PROFILE_LINES]
    percent = F.format_string("%.1f%%", 100 * F.coalesce(probability.cast("double"), F.lit(0.0)))
    reasons = F.when(F.size(factors) > 0, factors_text(F.slice(factors, 1, 5))).otherwise(UNKNOWN)
    return F.concat_ws("\n", F.lit("Subscriber profile"), *lines, F.concat(F.lit("Probability of leaving: "), percent), F.concat(F.lit("Risk tier: "), _shown(tier)),
                       F.concat(F.lit("Segment: "), _shown(segment)), F.lit("Reasons behind the risk:"), reasons)


def holds_plan(reply: str) -> bool:
    """Whether the reply is a JSON object with at least one action; the full schema is checked when plans are parsed."""
    try:
        plan = json.loads(reply)
    except ValueError:
        return False
    return isinstance(plan, dict) and isinstance(plan.get("actions"), list) and len(plan["actions"]) > 0


def complete_prompts(prompts: DataFrame, complete: Callable[[str, str], str], key: str, prompt: str = "prompt", accept: Callable[[str], bool] = holds_plan,
                     attempts: int = ATTEMPTS, waits: tuple[float, float] = (WAIT_REPLY, WAIT_FAILURE)) -> DataFrame:
    """Every attempt for every prompt: ``key``, attempt, reply, error.

    ``complete`` takes the system text and the prompt and returns a reply or
    raises; ``accept`` says whether a reply will do.  The attempts for a prompt
    end with the first that does.  Null prompts aren't sent.  The replies are
    stored, so that reading the result again sends nothing; a task that Spark
    starts anew after losing an executor sends its prompts again.
    """
    source = prompts.select(F.col(f"`{key}`").alias("key"), F.col(f"`{prompt}`").alias("prompt")).where("prompt IS NOT NULL")

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for k, text in zip(batch["key"], batch["prompt"], strict=True):
                for attempt in range(1, attempts + 1):
                    reply = error = None
                    try:
                        reply = complete(SYSTEM_TEXT, text)
                    except Exception as failure:
                        error = f"{type(failure).__name__}: {failure}"
                    rows.append((k, attempt, reply, error))
                    if reply is not None and accept(reply):
                        break
                    if attempt < attempts:
                        time.sleep(waits[error is not None])
            yield pd.DataFrame(rows, columns=["key", "attempt", "reply", "error"])

    kind = source.schema["key"].dataType.simpleString()
    return materialize(source.mapInPandas(send, f"key {kind}, attempt int, reply string, error string").withColumnRenamed("key", key))

