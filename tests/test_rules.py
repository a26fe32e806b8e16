"""Scalar cleaning rules on edge cases, with ANSI mode on and off."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from ticketlens.functions import clean_date, clean_flag, clean_hours, clean_int, clean_name


def _apply(spark, rule, values, ansi):
    spark.conf.set("spark.sql.ansi.enabled", str(ansi).lower())
    try:
        df = spark.createDataFrame([(v,) for v in values], "v string")
        return [r[0] for r in df.select(rule(F.col("v"))).collect()]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


@pytest.fixture(params=[True, False], ids=["ansi", "no-ansi"])
def ansi(request):
    return request.param


def test_flag(spark, ansi):
    values = ["Yes", "TRUE", "yes\n", "true\n", "y", "1", " yes", "no", "", "done", "yes\r", "yes\n\n", None]
    expected = [True, True, True, True, False, False, False, False, False, False, False, False, None]
    assert _apply(spark, clean_flag, values, ansi) == expected


def test_date(spark, ansi):
    d = dt.date
    cases = {
        "2023-6-1": d(2023, 6, 1),
        " 2023-06-01 ": d(2023, 6, 1),
        "2023-06-01T23:59:59-08:00": d(2023, 6, 1),
        "2023-06-01 junk": d(2023, 6, 1),
        "2023-06-01T": d(2023, 6, 1),
        "2023-06": d(2023, 6, 1),
        "2023": d(2023, 1, 1),
        "2023/06/01": None,
        "06/01/2023": None,
        "2023-02-30": None,
        "20230601": None,
        "12023-01-01": None,
        "2023-06 junk": None,
        "2023-06-01\tjunk": None,
        "": None,
        "not a date": None,
        None: None,
    }
    assert _apply(spark, clean_date, list(cases), ansi) == list(cases.values())


def test_int(spark, ansi):
    cases = {
        "12": 12,
        " 12 ": 12,
        "12.": 12,
        "+12": 12,
        "12.7": 12,
        "-12.7": -12,
        "-0.9": 0,
        ".5": 0,
        "-.5": 0,
        ".": None,
        "1e3": None,
        "3000000000": None,
        "2147483647": 2147483647,
        "-2147483648": -2147483648,
        "TCK-123": None,
        "abc": None,
        "": None,
        "n/a": None,
        None: None,
    }
    assert _apply(spark, clean_int, list(cases), ansi) == list(cases.values())


def test_hours(spark, ansi):
    cases = {
        "-1.5": 1.5,
        "0.1": 0.10000000149011612,
        "1e1": 10.0,
        "1.5f": 1.5,
        "2.5D": 2.5,
        "-Infinity": math.inf,
        " 3 ": 3.0,
        "1,5": None,
        "~2": None,
        "2.5h": None,
        "inf": None,
        "0x1p3": None,
        "": None,
        None: None,
    }
    got = _apply(spark, clean_hours, list(cases) + ["NaN"], ansi)
    assert got[:-1] == list(cases.values())
    assert math.isnan(got[-1])


def test_name(spark, ansi):
    values = ["aLEX", "o'NEIL", "mary-JANE", " alex ", "éMILE", "dana  LEE", "SØREN", None]
    expected = ["Alex", "O'neil", "Mary-jane", " Alex ", "Émile", "Dana  Lee", "Søren", None]
    assert _apply(spark, clean_name, values, ansi) == expected
