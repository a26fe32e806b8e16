"""Comparing Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, dict):
        return ("map", tuple(sorted((_norm(k), _norm(x)) for k, x in v.items())))
    if hasattr(v, "asDict"):
        # Structs compare by field name, as DuckDB returns them as dicts.
        return _norm(v.asDict(recursive=False))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def rows_of(records) -> collections.Counter:
    return collections.Counter(tuple(_norm(x) for x in r) for r in records)


def assert_same_rows(spark_rows, duck_rows, label: str = "") -> None:
    a, b = rows_of(spark_rows), rows_of(duck_rows)
    if a != b:
        only_a = list((a - b).items())[:5]
        only_b = list((b - a).items())[:5]
        raise AssertionError(
            f"{label}: {sum(a.values())} spark rows vs {sum(b.values())} reference rows\n"
            f"spark only: {only_a}\nreference only: {only_b}"
        )
