"""Repository elements as maps, JSON-object detection, and roster matching."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from ticketlens.functions import lines_to_maps
from ticketlens.operators import roster


def test_map_elements_keep_smallest_positive_key(spark):
    df = spark.createDataFrame(
        [([{"B": 3, "A": -1, "C": 5}, {}, {"Z": 0}, None],), ([],), (None,), ([{"a": 2, "A": 1}],)],
        "l array<map<string,bigint>>",
    )
    got = [r[0] for r in df.select(lines_to_maps("l", df.schema["l"].dataType)).collect()]
    assert got == [[{"B": 3}], None, None, [{"A": 1}]]


def test_other_element_types_are_rejected():
    with pytest.raises(TypeError):
        lines_to_maps("l", ArrayType(StringType()))
    with pytest.raises(TypeError):
        lines_to_maps("l", StringType())


def test_roster_name_key_matches_each_row_once(spark):
    # Made-up roster: two entries whose names differ only in case.
    engineers = spark.createDataFrame(
        [(1, "Ana Lee", "Data", dt.date(2020, 1, 1), True), (2, "ANA LEE", "Search", dt.date(2021, 1, 1), True)],
        "engineer_id bigint, full_name string, team string, joined_on date, active boolean",
    )
    clean = spark.createDataFrame(
        [(" Ana  Lee ", 2.0), ("Ana Lee", 1.0), ("Bo Sun", 4.0), (None, 8.0)],
        "engineer string, num_hours float",
    )
    teams = {r["team"]: (r["rows"], r["total_hours"]) for r in roster.hours_by_team(clean, engineers).collect()}
    assert teams == {"Data": (2, 3.0), None: (2, 12.0)}
    unknown = {r["engineer"]: r["rows"] for r in roster.unknown_engineers(clean, engineers).collect()}
    assert unknown == {"Bo Sun": 1}
    assert roster.idle_roster_engineers(clean, engineers).count() == 0
    assert roster.idle_roster_engineers(clean.where(F.col("engineer") == "Bo Sun"), engineers).count() == 2
