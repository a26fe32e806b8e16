"""Scalar cleaning rules for raw ticket text.

The rules are lenient in the way a non-ANSI cast is, but they are written as
explicit patterns so that the result does not depend on the session's ANSI
setting and accepts exactly the documented forms. "White space" below means
the characters of the regular-expression class ``\\s``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer or decimal text; group 1 is the signed whole part.
_WHOLE_NUMBER = r"^\s*([+-]?\d+)(?:\.\d*)?\s*$"
# Decimal text with no digits before the point, such as .5 or -.9.
_FRACTION_ONLY = r"^\s*[+-]?\.\d+\s*$"

# Decimal text with optional exponent, or NaN / Infinity, each with an
# optional f, F, d or D suffix; group 1 is the number without the suffix.
_FLOAT_TEXT = (
    r"^\s*([+-]?(?:(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|NaN|Infinity))[fFdD]?\s*$"
)

# A full yyyy-M-d date followed by T or a space and any text: keep the date.
_DATE_WITH_SUFFIX = r"^\s*(\d{4}-\d{1,2}-\d{1,2})[T ](?s:.*)$"
# yyyy, yyyy-M or yyyy-M-d with one- or two-digit month and day.
_DATE_TEXT = r"^\s*(\d{4}(?:-\d{1,2}){0,2})\s*$"

# Texts that mean "completed", after lower-casing: yes or true, optionally
# followed by one newline.
_TRUE_FLAGS = ("yes", "true", "yes\n", "true\n")


def _text(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_flag(c: Column | str) -> Column:
    """Done flag: true for yes or true in any case (one trailing newline
    allowed), false for any other text, NULL for NULL."""
    return F.lower(_text(c)).isin(*_TRUE_FLAGS)


def clean_date(c: Column | str) -> Column:
    """Lenient ISO-like date: yyyy, yyyy-M or yyyy-M-d, the last optionally
    followed by T or a space and any text. Impossible dates and every other
    form give NULL."""
    without_time = F.regexp_replace(_text(c), _DATE_WITH_SUFFIX, "$1")
    date_text = F.regexp_extract(without_time, _DATE_TEXT, 1)
    return F.when(date_text != "", date_text.try_cast("date"))


def clean_int(c: Column | str) -> Column:
    """32-bit integer from text: integers as they are, decimals truncated
    toward zero, everything else (exponents, junk, out of range) NULL.

    Plain integer text takes the fast path of a lenient cast (which, with
    or without ANSI mode, either gives the integer or, for decimals, its
    truncation or NULL); only text it rejects goes through the patterns.
    """
    c = _text(c)
    whole = F.regexp_extract(c, _WHOLE_NUMBER, 1)
    by_pattern = F.when(whole != "", whole.try_cast("int")).when(c.rlike(_FRACTION_ONLY), F.lit(0))
    return F.coalesce(c.try_cast("int"), by_pattern)


def clean_hours(c: Column | str) -> Column:
    """Hours as the absolute value of a 32-bit float read from text."""
    number = F.regexp_extract(_text(c), _FLOAT_TEXT, 1)
    return F.abs(F.when(number != "", number.try_cast("float")))


def clean_name(c: Column | str) -> Column:
    """Lower-case, then capitalise the first letter of every space-separated
    word. Nothing is trimmed."""
    return F.initcap(F.lower(_text(c)))
