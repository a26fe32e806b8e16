"""Jobs on the state of tickets over time, and on what to do about it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketlens.operators import history, profiling, repos, revenue
from ticketlens.operators.cleaning import clean_tickets
from ticketlens.operators.feed import feed_quarantine
from ticketlens.plans.analytics import QUARANTINE_BAD_VALUES_SQL
from ticketlens.plans.reference_sql import (
    CLEAN_COLUMN_LIST,
    CLEAN_DATE,
    CLEAN_HOURS,
    CLEAN_ID,
    CLEAN_TICKETS_CTE,
    FEED_CLEAN_CTE,
    roster_key_sql,
    with_clean,
    with_feed,
)
from ticketlens.sources import output_path, read_table, read_tickets, write_table


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_tickets(read_tickets(spark, tables_dir))


def current_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the current ticket table of export and feed; feed
    lines that are no JSON objects go to a quarantine table. Both are new
    tables, so a rerun gives the same rows again."""
    feed = read_table(spark, tables_dir, "ticket_feed")
    write_table(feed_quarantine(feed), output_path(spark, "current_tickets_quarantine"))
    return spark.read.parquet(
        write_table(history.current_tickets(read_tickets(spark, tables_dir), feed), output_path(spark, "current_tickets"))
    )


_SHARE = f"jira_ticket_id, {roster_key_sql('engineer')}"
CURRENT_TICKETS_SQL = f"""WITH {CLEAN_TICKETS_CTE.replace("FROM tickets", "FROM (SELECT DISTINCT * FROM tickets)")},
{FEED_CLEAN_CTE}
SELECT 'feed' AS source, {CLEAN_COLUMN_LIST} FROM feed_clean
QUALIFY jira_ticket_id IS NULL OR engineer IS NULL
  OR row_number() OVER (PARTITION BY {_SHARE} ORDER BY first_arrived_at DESC, file_name DESC, line_no DESC) = 1
UNION ALL
SELECT 'tickets', {CLEAN_COLUMN_LIST} FROM clean
WHERE jira_ticket_id IS NULL OR engineer IS NULL OR ({_SHARE}) NOT IN (
  SELECT ({_SHARE}) FROM feed_clean WHERE jira_ticket_id IS NOT NULL AND engineer IS NOT NULL)"""


def ticket_backlog_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets started, finished and open per day."""
    return history.ticket_backlog_by_day(_clean(spark, tables_dir))


TICKET_BACKLOG_BY_DAY_SQL = with_clean(
    """SELECT d.date, count(*) FILTER (t.start = d.date) AS started, count(*) FILTER (t.finish = d.date) AS finished,
  count(*) FILTER (t.start <= d.date AND (t.finish IS NULL OR t.finish > d.date)) AS open_tickets
FROM (SELECT start AS date FROM lives UNION SELECT finish FROM lives WHERE finish IS NOT NULL) d, lives t GROUP BY d.date""",
    "lives AS (SELECT min(date) AS start, min(date) FILTER (completed) AS finish FROM clean "
    "WHERE jira_ticket_id IS NOT NULL AND date IS NOT NULL GROUP BY jira_ticket_id)",
)


def month_end_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours per work month as known at its end, and now."""
    return history.month_end_restatement(read_table(spark, tables_dir, "ticket_feed"))


MONTH_END_RESTATEMENT_SQL = with_feed(
    """SELECT strftime(date, '%Y-%m') AS month, count(*) FILTER (in_time) AS lines_at_close, count(*) AS lines_final,
  sum(num_hours::DOUBLE) FILTER (in_time) AS hours_at_close, sum(num_hours::DOUBLE) AS hours_final
FROM (SELECT *, timezone('UTC', first_arrived_at) < date_trunc('month', date) + INTERVAL 1 MONTH AS in_time
  FROM feed_clean WHERE date IS NOT NULL) GROUP BY 1"""
)


def repo_bus_factor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How few engineers wrote half of each repository."""
    return repos.repo_bus_factor(_clean(spark, tables_dir))


REPO_BUS_FACTOR_SQL = with_clean(
    """SELECT repo, count(*) AS engineers, sum(lines)::BIGINT AS total_lines,
  min(place) FILTER (2 * running >= total) AS bus_factor
FROM (SELECT *, row_number() OVER w AS place, sum(lines) OVER w AS running, sum(lines) OVER (PARTITION BY repo) AS total
  FROM written WINDOW w AS (PARTITION BY repo ORDER BY lines DESC, person ROWS UNBOUNDED PRECEDING)) GROUP BY repo""",
    f"written AS (SELECT repo, {roster_key_sql('engineer')} AS person, sum(lines) AS lines FROM entries "
    "WHERE engineer IS NOT NULL GROUP BY ALL)",
)


def initiative_revenue_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and hours of every catalog initiative."""
    return revenue.initiative_revenue_per_hour(_clean(spark, tables_dir), read_table(spark, tables_dir, "initiatives"))


INITIATIVE_REVENUE_PER_HOUR_SQL = with_clean(
    """SELECT i.initiative, r.total AS total_revenue, h.total AS total_hours,
  CASE WHEN h.total <> 0 THEN r.total / h.total END AS revenue_per_hour
FROM initiatives i
LEFT JOIN (SELECT lower(trim(initiative)) AS name, sum(new_revenue) AS total FROM kpis GROUP BY 1) r ON r.name = lower(trim(i.initiative))
LEFT JOIN (SELECT name, sum(num_hours::DOUBLE) AS total FROM (
    SELECT num_hours, unnest(list_distinct(list_transform(KPIs, lambda k: lower(trim(k.initiative))))) AS name FROM clean) GROUP BY 1) h
  ON h.name = lower(trim(i.initiative))"""
)


def repair_bad_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the table of corrections for unreadable values."""
    corrections = profiling.repair_bad_values(read_tickets(spark, tables_dir))
    return spark.read.parquet(write_table(corrections, output_path(spark, "corrections")))


# Values that read like dates, ids or hours after a change of form; the last
# step cleans each of them by its column's rule.
REPAIR_BAD_VALUES_SQL = f"""WITH bad AS (
  SELECT column_name, raw_value, count(*) AS rows, trim(raw_value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS v
  FROM ({QUARANTINE_BAD_VALUES_SQL}) GROUP BY ALL
), fixed AS (
  SELECT *, CASE
    WHEN column_name = 'date' AND regexp_full_match(v, '\\d\\d/\\d\\d/\\d{{4}}') THEN v[7:10] || '-' || v[1:2] || '-' || v[4:5]
    WHEN column_name = 'date' AND regexp_full_match(v, '\\d{{8}}') THEN v[1:4] || '-' || v[5:6] || '-' || v[7:8]
    WHEN column_name = 'jira_ticket_id' AND regexp_full_match(v, 'TCK-\\d+') THEN v[5:]
    WHEN column_name = 'num_hours' AND regexp_full_match(v, '~\\d+(\\.\\d+)?') THEN v[2:]
    WHEN column_name = 'num_hours' AND regexp_full_match(v, '\\d+(\\.\\d+)?h') THEN v[:-2]
    WHEN column_name = 'num_hours' AND regexp_full_match(v, '\\d+,\\d+') THEN replace(v, ',', '.')
  END AS fix FROM bad
), reread AS (SELECT *, fix AS date, fix AS num_hours FROM fixed)
SELECT column_name, raw_value, rows, CASE
  WHEN column_name = 'date' AND ({CLEAN_DATE}) IS NOT NULL THEN fix
  WHEN column_name = 'jira_ticket_id' AND ({CLEAN_ID.format(c='fix')}) IS NOT NULL THEN fix
  WHEN column_name = 'num_hours' AND ({CLEAN_HOURS}) IS NOT NULL THEN fix
END AS repaired_value FROM reread"""
