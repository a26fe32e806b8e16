"""Column order and the raw, clean and documented ticket schemas."""

from __future__ import annotations

import string

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Repository codes are the single letters A to Z, the field names of a raw
# lines_per_repo element.
REPO_CODES: list[str] = list(string.ascii_uppercase)

# The nine clean ticket columns, in their standard order.
CLEAN_COLUMNS: list[str] = [
    "jira_ticket_id",
    "date",
    "completed",
    "num_slack_messages",
    "num_hours",
    "engineer",
    "ticket_description",
    "KPIs",
    "lines_per_repo",
]

# The seven scalar ticket fields, raw text before cleaning.
SCALAR_COLUMNS: list[str] = CLEAN_COLUMNS[:7]

KPI_TYPE = ArrayType(
    StructType(
        [
            StructField("initiative", StringType()),
            StructField("new_revenue", DoubleType()),
        ]
    )
)

RAW_LINES_TYPE = ArrayType(StructType([StructField(c, LongType()) for c in REPO_CODES]))

LINES_MAP_TYPE = ArrayType(MapType(StringType(), LongType()))

# Raw tickets as a JSON reader with inference delivers them: mixed-type
# scalars as text, nested objects as structs.
RAW_TICKET_SCHEMA = StructType(
    [StructField(c, StringType()) for c in SCALAR_COLUMNS]
    + [
        StructField("KPIs", KPI_TYPE),
        StructField("lines_per_repo", RAW_LINES_TYPE),
    ]
)

# Raw tickets as parsed from landed JSON lines: repository elements are kept
# as maps so that any repository name can appear.
FEED_TICKET_SCHEMA = StructType(
    [StructField(c, StringType()) for c in SCALAR_COLUMNS]
    + [
        StructField("KPIs", KPI_TYPE),
        StructField("lines_per_repo", LINES_MAP_TYPE),
    ]
)

CLEAN_TICKET_SCHEMA = StructType(
    [
        StructField("jira_ticket_id", IntegerType()),
        StructField("date", DateType()),
        StructField("completed", BooleanType()),
        StructField("num_slack_messages", IntegerType()),
        StructField("num_hours", FloatType()),
        StructField("engineer", StringType()),
        StructField("ticket_description", StringType()),
        StructField("KPIs", KPI_TYPE),
        StructField("lines_per_repo", LINES_MAP_TYPE),
    ]
)

# The documented target schema: revenue as 32-bit float, line counts as int.
DOCUMENTED_TICKET_SCHEMA = StructType(
    CLEAN_TICKET_SCHEMA.fields[:7]
    + [
        StructField(
            "KPIs",
            ArrayType(
                StructType(
                    [
                        StructField("initiative", StringType()),
                        StructField("new_revenue", FloatType()),
                    ]
                )
            ),
        ),
        StructField("lines_per_repo", ArrayType(MapType(StringType(), IntegerType()))),
    ]
)

# Landed feed lines.
FEED_LINE_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", IntegerType()),
        StructField("arrived_at", TimestampType()),
        StructField("payload", StringType()),
    ]
)
