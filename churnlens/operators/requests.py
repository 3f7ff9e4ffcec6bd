"""Scoring requests: one row per request, typed fields, validation, defaults.

Bodies are parsed once into Spark's VARIANT type (``whole_json``), which
keeps each JSON value's own type.  Field checks read that type with
``schema_of_variant``, so a number sent as ``12`` and as ``"12"`` are told
apart without any Python.  Everything here is per-row projection except the
redelivery merge, an aggregate on ``request_id`` that combines before the
shuffle.  A body that repeats a key is not accepted as JSON.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.text import PLAIN_DECIMAL_PATTERN, whole_json
from churnlens.schema import (
    OPTIONAL_DEFAULTS,
    OPTIONAL_TEXT,
    REQUEST_FIELDS,
    REQUIRED_FIELDS,
    REQUIRED_NUMBERS,
    REQUIRED_TEXT,
)

#: Types of JSON numbers, besides decimals of any size.
NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def first_delivery(requests: DataFrame) -> DataFrame:
    """One row per request_id: the copy with the earliest received_at.

    Copies with equal received_at are double writes; the smallest by the
    remaining columns is kept so the choice is deterministic.
    """
    cols = [c for c in requests.columns if c != "request_id"]
    order = ["received_at"] + [c for c in cols if c != "received_at"]
    best = F.min(F.struct(*[F.col(c) for c in order])).alias("_r")
    return requests.groupBy("request_id").agg(best).select(
        "request_id", *[F.col(f"_r.{c}").alias(c) for c in cols]
    )


def _type(name: str) -> Column:
    """Type name of a body field: 'STRING', 'BIGINT', 'VOID' (JSON null) ...; null when absent."""
    return F.col(f"_t_{name}")


def _value(name: str) -> Column:
    """A body field typed as read_records defines it; SeniorCitizen may be any whole number still."""
    return F.col(f"_x_{name}")


def parse_bodies(requests: DataFrame) -> DataFrame:
    """Add ``parse_ok`` (the body is a JSON object), and per request field its JSON type and its typed value.

    One walk through the parsed body takes out all fields.  Each step is a
    projection that later ones refer to more than once, so nothing is worked
    out twice.
    """
    fields = F.try_variant_get("_v", "$", f"struct<{', '.join(f'{f}: variant' for f in REQUEST_FIELDS)}>")
    split = requests.withColumn("_v", whole_json("body")).withColumn("_f", fields).withColumn("parse_ok", F.col("_f").isNotNull())  # only an object has fields
    typed = split.withColumns({f"_t_{f}": F.schema_of_variant(F.col("_f")[f]) for f in REQUEST_FIELDS})
    read = {f: number_value if f in REQUIRED_NUMBERS else senior_value if f == "SeniorCitizen" else text_value for f in REQUEST_FIELDS}
    return typed.withColumns({f"_x_{f}": of(f) for f, of in read.items()}).drop("_v", "_f")


def _sent(name: str, kind: str) -> Column:
    return F.try_variant_get(F.col("_f")[name], "$", kind)


def _is_number(name: str) -> Column:
    return _type(name).isin(*NUMBER_TYPES) | _type(name).startswith("DECIMAL")


def number_value(name: str) -> Column:
    """A JSON number, or a JSON string holding a plain decimal number; else null."""
    as_text = _sent(name, "string")
    return (
        F.when(_is_number(name), _sent(name, "double"))
        .when((_type(name) == "STRING") & as_text.rlike(PLAIN_DECIMAL_PATTERN), as_text.try_cast("double"))
    )


def text_value(name: str) -> Column:
    """The JSON string exactly as sent; null when absent, null or not a string."""
    return F.when(_type(name) == "STRING", _sent(name, "string"))


def senior_value(name: str) -> Column:
    """A JSON number without fractional part, however written, as a double; else null."""
    number = F.when(_is_number(name), _sent(name, "double"))
    return F.when(number == F.rint(number), number)


def typed_fields() -> dict[str, Column]:
    """The 19 request fields typed as read_records defines them."""
    return {f: F.when(F.col("parse_ok"), _value(f).try_cast("int") if f == "SeniorCitizen" else _value(f)) for f in REQUEST_FIELDS}


def read_records(requests: DataFrame) -> DataFrame:
    """request_id, customer_id, received_at, parse_ok and the 19 typed fields."""
    parsed = parse_bodies(first_delivery(requests))
    fields = typed_fields()
    return parsed.select(
        "request_id", "customer_id", "received_at", "parse_ok",
        *[c.alias(f) for f, c in fields.items()],
    )


def reasons() -> Column:
    """Every way a parsed request breaks the request schema, sorted ascending."""
    checks: list[Column] = []
    for f in REQUIRED_FIELDS:
        t = _type(f)
        checks.append(F.when(t.isNull() | (t == "VOID"), F.lit(f"missing:{f}")))
    for f in REQUIRED_NUMBERS:
        t = _type(f)
        present = t.isNotNull() & (t != "VOID")
        val = _value(f)
        checks.append(F.when(present & val.isNull(), F.lit(f"type:{f}")))
        checks.append(F.when(val < 0, F.lit(f"range:{f}")))
    for f in REQUIRED_TEXT:
        t = _type(f)
        checks.append(F.when(t.isNotNull() & (t != "VOID") & (t != "STRING"), F.lit(f"type:{f}")))
    for f in OPTIONAL_TEXT:
        t = _type(f)
        checks.append(F.when(t.isNotNull() & (t != "STRING"), F.lit(f"type:{f}")))
    t = _type("SeniorCitizen")
    senior = _value("SeniorCitizen")
    checks.append(F.when(t.isNotNull() & senior.isNull(), F.lit("type:SeniorCitizen")))
    checks.append(F.when(senior.isNotNull() & ~senior.isin(0, 1), F.lit("range:SeniorCitizen")))
    found = F.sort_array(F.array_except(F.array(*checks), F.array(F.lit(None).cast("string"))))  # no check gives the same reason as another
    return F.when(F.col("parse_ok"), found).otherwise(F.array(F.lit("not_json")))


def validate_records(requests: DataFrame) -> DataFrame:
    """Per distinct request: request metadata, the body's fields, ``valid`` and ``reasons``."""
    parsed = parse_bodies(first_delivery(requests))
    with_reasons = parsed.withColumn("reasons", reasons())
    return with_reasons.withColumn("valid", F.size("reasons") == 0)


def apply_defaults(validated: DataFrame, beside: tuple[str, ...] = (), rejected: bool = False) -> DataFrame:
    """Accepted requests with the 19 fields; absent optional fields take defaults.  Columns ``beside`` stay.

    With ``rejected``, rejected requests stay too, and all their fields are null.

    A plain filter on ``valid`` would be pushed below the projection that
    parses the body, with the whole validation expression inlined into the
    filter, which then parses every body once per check.  Emitting each row
    from a generator (zero copies when invalid) keeps the parse and the
    checks in one projection.  The row comes out with its defaults, so that
    features built from the fields read them and don't repeat their expressions.
    """
    fields = typed_fields()
    for f, default in OPTIONAL_DEFAULTS.items():
        fields[f] = F.when(_type(f).isNull(), F.lit(default)).otherwise(fields[f])
    fields["SeniorCitizen"] = fields["SeniorCitizen"].cast("int")
    if rejected:
        fields = {f: F.when(F.col("valid"), c) for f, c in fields.items()}
    row = F.struct("request_id", "customer_id", "received_at", "sent_at", "channel", *beside, *[c.alias(f) for f, c in fields.items()])
    return validated.select(F.inline(F.slice(F.array(row), F.lit(1), F.when(F.col("valid") | F.lit(rejected), 1).otherwise(0))))


def event_time() -> Column:
    """A request's event time: sent_at, or received_at when sent_at is null."""
    return F.coalesce(F.col("sent_at"), F.col("received_at"))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
