"""Jobs over the landed ticket feed."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ticketlens.operators import feed as feed_ops
from ticketlens.plans.reference_sql import FEED_FIELDS, FEED_GOOD, with_feed
from ticketlens.sources import output_path, read_if_written, read_table

_LINE_KEY = feed_ops.LINE_KEY


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ticket_feed")


def append_new_lines(spark: SparkSession, rows: DataFrame, table_path: str) -> None:
    """Append ``rows`` to the Parquet table at ``table_path``, skipping file
    lines (file_name, line_no) the table already holds, so a rerun on the
    same input adds nothing. The anti-join reads only the key columns."""
    table = read_if_written(spark, table_path)
    if table is not None:
        rows = rows.join(table.select(*_LINE_KEY), _LINE_KEY, "left_anti")
    rows.write.mode("append").parquet(table_path)


def ingest_feed(spark: SparkSession, feed: DataFrame, table_path: str, quarantine_path: str) -> None:
    """The whole batch feed job: quarantine bad lines, drop redeliveries,
    clean, and append new lines to the clean ticket table. Both tables take
    a file line once, so running the job again on the same input adds
    nothing to either."""
    append_new_lines(spark, feed_ops.feed_quarantine(feed), quarantine_path)
    append_new_lines(spark, feed_ops.feed_to_clean_tickets(feed), table_path)


def parse_ticket_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered line parsed into raw ticket fields."""
    return feed_ops.parse_feed(_feed(spark, tables_dir))


def feed_to_clean_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the batch feed job into a new clean table and return the table."""
    table = output_path(spark, "feed_clean_tickets")
    quarantine = output_path(spark, "feed_quarantine")
    ingest_feed(spark, _feed(spark, tables_dir), table, quarantine)
    return spark.read.parquet(table)


def feed_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the quarantine of lines that are not JSON objects."""
    path = output_path(spark, "feed_quarantine")
    feed_ops.feed_quarantine(_feed(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def feed_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File lines delivered more than once."""
    return feed_ops.feed_redeliveries(_feed(spark, tables_dir))


FEED_REDELIVERIES_SQL = (
    "SELECT file_name, line_no, count(*)::BIGINT AS deliveries, timezone('UTC', min(arrived_at)) AS first_arrived_at, "
    "timezone('UTC', max(arrived_at)) AS last_arrived_at FROM ticket_feed GROUP BY 1, 2 HAVING count(*) >= 2"
)


def feed_late_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines landing more than seven days after their work date."""
    return feed_ops.feed_late_lines(_feed(spark, tables_dir), 7)


def feed_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unknown and missing top-level payload fields."""
    return feed_ops.feed_schema_drift(_feed(spark, tables_dir))


def infer_schema(spark: SparkSession, feed: DataFrame) -> StructType:
    """Infer the raw ticket schema from object payloads with Spark's JSON
    reader, a distributed pass whose per-partition schemas merge. JSON keys
    differ by case, so a session of its own reads them that way."""
    by_case = spark.newSession()
    by_case.conf.set("spark.sql.caseSensitive", "true")
    # The reader takes a dataset of strings, which Python offers only as an RDD.
    strings = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    payloads = getattr(feed_ops.object_payloads(feed)._jdf, "as")(strings)
    return StructType.fromJson(json.loads(by_case._jsparkSession.read().json(payloads).schema().json()))


def infer_feed_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per top-level payload key with its inferred type as DDL."""
    schema = infer_schema(spark, _feed(spark, tables_dir))
    fields = [(f.name, f.dataType.simpleString()) for f in schema.fields if f.name != "_corrupt_record"]
    return spark.createDataFrame(fields, "field string, data_type string")


__all__ = [
    "append_new_lines",
    "ingest_feed",
    "parse_ticket_feed",
    "feed_to_clean_tickets",
    "feed_quarantine",
    "feed_redeliveries",
    "feed_late_lines",
    "feed_schema_drift",
    "infer_feed_schema",
]


# --- reference SQL --------------------------------------------------------------

PARSE_TICKET_FEED_SQL = (
    "SELECT file_name, line_no, timezone('UTC', arrived_at) AS arrived_at, "
    + ", ".join(f"CASE WHEN good THEN {expr} END AS {name}" for expr, name in (f.rsplit(" AS ", 1) for f in FEED_FIELDS.split(",\n    ")))
    + ", CASE WHEN NOT good THEN payload END AS corrupt_record FROM ("
    f"SELECT file_name, line_no, arrived_at, payload, {FEED_GOOD} AS good FROM ticket_feed)"
)

FEED_TO_CLEAN_TICKETS_SQL = with_feed(
    "SELECT file_name, line_no, jira_ticket_id, date, completed, num_slack_messages, num_hours, engineer, "
    "ticket_description, KPIs, lines_per_repo FROM feed_clean"
)

FEED_QUARANTINE_SQL = (
    "SELECT file_name, line_no, timezone('UTC', min(arrived_at)) AS first_arrived_at, count(*)::BIGINT AS deliveries, "
    f"min(payload) AS payload FROM ticket_feed WHERE NOT ({FEED_GOOD}) GROUP BY file_name, line_no"
)

FEED_LATE_LINES_SQL = with_feed(
    "SELECT file_name, line_no, date, timezone('UTC', first_arrived_at) AS first_arrived_at, "
    "(floor(epoch(first_arrived_at) / 86400) - datediff('day', DATE '1970-01-01', date))::INTEGER AS delay_days "
    "FROM feed_clean WHERE date IS NOT NULL "
    "AND epoch(first_arrived_at) > datediff('day', DATE '1970-01-01', date) * 86400 + 7 * 86400"
)

_EXPECTED = "[" + ", ".join(f"'{c}'" for c in feed_ops.EXPECTED_FIELDS) + "]"
FEED_SCHEMA_DRIFT_SQL = with_feed(
    "SELECT field, kind, count(*)::BIGINT AS lines, timezone('UTC', min(first_arrived_at)) AS first_arrived_at FROM ("
    f"SELECT first_arrived_at, unnest(list_filter(list_distinct(json_keys(payload)), lambda k: NOT list_contains({_EXPECTED}, k))) AS field, "
    "'unknown' AS kind FROM feed_lines UNION ALL "
    f"SELECT first_arrived_at, unnest(list_filter({_EXPECTED}, lambda k: NOT list_contains(json_keys(payload), k))) AS field, "
    "'missing' AS kind FROM feed_lines) GROUP BY field, kind"
)
