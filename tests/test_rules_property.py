"""The cleaning rules against plain-Python statements of the same rules, on
generated text (digits, signs, points, exponents, letters, white space)."""

from __future__ import annotations

import datetime as dt
import math
import re

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ticketlens.functions import clean_date, clean_flag, clean_hours, clean_int

_INT32 = (-(2**31), 2**31 - 1)


def py_int(s: str | None) -> int | None:
    if s is None:
        return None
    t = s.strip(" \t\n\r\f\v")
    if re.fullmatch(r"[+-]?\d+", t):
        v = int(t)
    elif re.fullmatch(r"[+-]?(\d+\.\d*|\.\d+)", t):
        sign, whole = ("-" if t.startswith("-") else ""), t.lstrip("+-").split(".")[0] or "0"
        v = int(sign + whole)
    else:
        return None
    return v if _INT32[0] <= v <= _INT32[1] else None


def py_date(s: str | None) -> dt.date | None:
    if s is None:
        return None
    t = s.strip(" \t\n\r\f\v")
    m = re.fullmatch(r"(\d{4})(?:-(\d{1,2})(?:-(\d{1,2})(?:[T ].*)?)?)?", t, flags=re.S)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2) or 1), int(m.group(3) or 1))
    except ValueError:
        return None


def py_hours(s: str | None) -> float | None:
    if s is None:
        return None
    t = s.strip(" \t\n\r\f\v")
    m = re.fullmatch(r"([+-]?(?:(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|NaN|Infinity))[fFdD]?", t)
    if not m:
        return None
    with np.errstate(over="ignore"):
        return abs(float(np.float32(float(m.group(1).replace("Infinity", "inf")))))


def py_flag(s: str | None) -> bool | None:
    return None if s is None else s.lower() in ("yes", "true", "yes\n", "true\n")


_pieces = st.sampled_from(
    ["0", "1", "7", "12", "2023", "06", "6", "30", "31", "02", "-", "+", ".", "e", "E", "3",
     " ", "\t", "\n", "T", "x", "f", "D", "NaN", "Infinity", "yes", "YES", "True", "n/a", ":", "/",
     "2147483647", "2147483648", "99999999999"]
)
texts = st.one_of(st.none(), st.lists(_pieces, max_size=6).map("".join))
# Dates assembled from plausible parts, so that valid ones are common.
dates = st.one_of(
    texts,
    st.builds(
        lambda y, m, d, tail, pad: f"{pad}{y}-{m}-{d}{tail}{pad}",
        st.integers(1900, 2100),
        st.sampled_from(["1", "01", "2", "02", "12", "13", "00"]),
        st.sampled_from(["1", "01", "28", "29", "30", "31", "32"]),
        st.sampled_from(["", "T10:00", " junk", "T", "x", "\tz"]),
        st.sampled_from(["", " ", "\n"]),
    ),
)


def _run(spark, rule, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(rule(F.col("v"))).collect()]


_settings = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


@_settings
@given(st.lists(texts, min_size=50, max_size=200))
def test_int_rule(spark, values):
    assert _run(spark, clean_int, values) == [py_int(v) for v in values]


@_settings
@given(st.lists(dates, min_size=50, max_size=200))
def test_date_rule(spark, values):
    assert _run(spark, clean_date, values) == [py_date(v) for v in values]


@_settings
@given(st.lists(texts, min_size=50, max_size=200))
def test_hours_rule(spark, values):
    got = _run(spark, clean_hours, values)
    for v, g, e in zip(values, got, [py_hours(v) for v in values]):
        if e is not None and math.isnan(e):
            assert g is not None and math.isnan(g), v
        else:
            assert g == e, v


@_settings
@given(st.lists(texts, min_size=50, max_size=200))
def test_flag_rule(spark, values):
    assert _run(spark, clean_flag, values) == [py_flag(v) for v in values]
