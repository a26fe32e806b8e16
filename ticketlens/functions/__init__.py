"""Column-level rules: each takes and returns a ``pyspark.sql.Column``.

All rules are built from Spark's own expressions, so they run inside
whole-stage code generation with no Python evaluation.
"""

from ticketlens.functions.cleaning import (
    clean_date,
    clean_flag,
    clean_hours,
    clean_int,
    clean_name,
)
from ticketlens.functions.nested import (
    entries_of,
    lines_to_maps,
    narrow_kpis,
    narrow_lines,
)
from ticketlens.functions.names import roster_key

__all__ = [
    "clean_date",
    "clean_flag",
    "clean_hours",
    "clean_int",
    "clean_name",
    "entries_of",
    "lines_to_maps",
    "narrow_kpis",
    "narrow_lines",
    "roster_key",
]
