"""Cleaning rules, product categories and day arithmetic as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.schemas import CATEGORY_RULES, COUNTRY_PLACEHOLDERS, FALLBACK_CATEGORY

MICROS_PER_DAY = 86_400_000_000

# Leading or trailing white space of any Unicode kind: (?U) makes \s follow
# the Unicode White_Space property (tabs, no-break and other wide spaces);
# the information separators U+001C..U+001F are stripped as well.
_EDGE_SPACE = r"(?U)^[\s\x1C-\x1F]+|[\s\x1C-\x1F]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing_number(c) -> Column:
    """True for null and for NaN (which some exports write instead of null)."""
    c = _col(c)
    return c.isNull() | F.isnan(c)


def is_positive_number(c) -> Column:
    """True only for a real number greater than zero.

    Spark orders NaN above every number, so ``NaN > 0`` is true; NaN is
    excluded explicitly.  Null gives false rather than null.
    """
    c = _col(c)
    return F.coalesce(c.isNotNull() & ~F.isnan(c) & (c > 0), F.lit(False))


def customer_id_text(c, data_type: T.DataType | None = None) -> Column:
    """Customer number as whole-number text: 104233.0 gives '104233'.

    Numeric input goes through an exact integral decimal, so no exponent
    or decimal point appears.  Text input loses one trailing '.0', which
    makes the rule idempotent on already-normalised ids.
    """
    c = _col(c)
    if isinstance(data_type, T.StringType):
        return F.regexp_replace(F.trim(c), r"\.0$", "")
    return F.when(~F.isnan(c), c.cast("decimal(38,0)").cast("string"))


def strip_unicode_space(c) -> Column:
    """Remove leading and trailing white space of any Unicode kind."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def normalize_country(c) -> Column:
    """Stripped country text, or null for a placeholder value.

    Placeholders are matched exactly and case-sensitively after stripping,
    so 'unspecified' stays while 'Unspecified' becomes null.
    """
    stripped = strip_unicode_space(c)
    return F.when(~stripped.isin(COUNTRY_PLACEHOLDERS), stripped)


def category_of(description, rules=CATEGORY_RULES, fallback: str = FALLBACK_CATEGORY) -> Column:
    """First category whose keyword occurs in the lower-cased description.

    Keywords match inside words ('DELIGHT' contains 'light').  A missing
    description falls through to the fallback category.
    """
    text = F.lower(_col(description))
    expr = None
    for name, keywords in rules:
        hit = None
        for word in keywords:
            cond = F.instr(text, word) > 0
            hit = cond if hit is None else (hit | cond)
        expr = F.when(hit, F.lit(name)) if expr is None else expr.when(hit, F.lit(name))
    return F.coalesce(expr.otherwise(F.lit(fallback)), F.lit(fallback))


def _micros_of_day(ts: Column) -> Column:
    seconds = F.date_part(F.lit("SECOND"), ts) * F.lit(1_000_000)
    return ((F.hour(ts) * 3600 + F.minute(ts) * 60).cast("bigint") * F.lit(1_000_000)
            + seconds.cast("bigint"))


def micros_between(start, end) -> Column:
    """Microseconds from ``start`` to ``end`` for timestamps without zone.

    Built from the calendar-date difference and the time-of-day fields,
    so no session time zone (and no daylight-saving shift) enters.
    """
    start, end = _col(start), _col(end)
    days = F.datediff(F.to_date(end), F.to_date(start)).cast("bigint")
    return days * F.lit(MICROS_PER_DAY) + _micros_of_day(end) - _micros_of_day(start)


def whole_days_between(start, end) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, rounded down.

    42 hours give 1 and -42 hours give -2 (floor, not truncation), unlike
    ``datediff`` which counts calendar-date boundaries.
    """
    micros = micros_between(start, end)
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("bigint")
