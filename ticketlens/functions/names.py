"""Matching cleaned engineer names against the roster."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def roster_key(c: Column | str) -> Column:
    """Comparison key for a name: surrounding spaces removed, inner runs of
    spaces made single, lower-cased."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(F.trim(c), " +", " "))
