"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space at the edges of a value: ASCII space, tab, line breaks, vertical
# tab, form feed, next-line, and every Unicode separator (no-break space,
# ideographic space, line and paragraph separators).  Java's ``trim`` only
# removes characters up to U+0020, which would leave the no-break space.
_WS = "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"

# A decimal number: optional sign, digits with an optional fraction, and an
# optional exponent, e.g. 12.5, -780, 1e3.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# A plain decimal number as sent in a JSON string: no exponent.
PLAIN_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.btrim(_col(col), F.lit(_WS))


def whole_json(col: Column | str) -> Column:
    """The text as VARIANT if all of it is one JSON value, else null.

    ``try_parse_json`` ignores what follows the first value, so the text is
    parsed as the first of two elements of a list.  The second is a checksum of
    the text, which no text can hold by design, and is only found behind it
    when nothing else stands between.
    """
    text = _col(col)
    end = F.xxhash64(text).cast("string")
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), end, F.lit('"]')))
    complete = (F.try_variant_get(pair, "$[1]", "string") == end) & F.try_variant_get(pair, "$[2]", "variant").isNull()
    return F.when(complete, F.try_variant_get(pair, "$[0]", "variant"))


def is_decimal_text(col: Column | str, pattern: str = DECIMAL_PATTERN) -> Column:
    """True when the text is a decimal number (null stays null)."""
    return _col(col).rlike(pattern)


def decimal_text_to_double(col: Column | str, pattern: str = DECIMAL_PATTERN) -> Column:
    """Parse decimal text into a double; anything else gives null."""
    c = _col(col)
    return F.when(c.rlike(pattern), c.try_cast("double"))


def yes_no(col: Column | str, zero_values=("No",)) -> Column:
    """'Yes' -> 1, any of ``zero_values`` -> 0, everything else -> null."""
    c = _col(col)
    return (
        F.when(c == "Yes", F.lit(1))
        .when(c.isin(*zero_values), F.lit(0))
        .otherwise(F.lit(None).cast("int"))
    )
