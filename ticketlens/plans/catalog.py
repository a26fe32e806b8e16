"""Jobs checking ticket work against the catalogs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketlens.operators import catalog
from ticketlens.operators.cleaning import clean_tickets
from ticketlens.plans.reference_sql import roster_key_sql, with_clean
from ticketlens.sources import read_table, read_tickets


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_tickets(read_tickets(spark, tables_dir))


def lines_before_repo_creation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repositories with work dated before their creation."""
    return catalog.lines_before_repo_creation(_clean(spark, tables_dir), read_table(spark, tables_dir, "repositories"))


LINES_BEFORE_REPO_CREATION_SQL = with_clean(
    "SELECT e.repo, count(*)::BIGINT AS entries, sum(e.lines)::BIGINT AS total_lines, min(e.date) AS earliest_date "
    "FROM entries e JOIN repositories r ON r.repo = e.repo WHERE e.date < r.created_on GROUP BY e.repo"
)


def archived_repo_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Work landing in archived repositories."""
    return catalog.archived_repo_lines(_clean(spark, tables_dir), read_table(spark, tables_dir, "repositories"))


ARCHIVED_REPO_LINES_SQL = with_clean(
    "SELECT r.repo, r.repo_name, count(*)::BIGINT AS entries, sum(e.lines)::BIGINT AS total_lines, "
    "max(e.date) AS last_date FROM entries e JOIN repositories r ON r.repo = e.repo WHERE r.archived "
    "GROUP BY r.repo, r.repo_name"
)


def cross_team_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines by engineer team and owning repository team."""
    return catalog.cross_team_lines(
        _clean(spark, tables_dir),
        read_table(spark, tables_dir, "engineers"),
        read_table(spark, tables_dir, "repositories"),
    )


CROSS_TEAM_LINES_SQL = with_clean(
    "SELECT t.team AS engineer_team, r.team AS repo_team, sum(e.lines)::BIGINT AS total_lines FROM entries e "
    "LEFT JOIN (SELECT key, arg_min(team, engineer_id) AS team FROM ("
    f"SELECT {roster_key_sql('full_name')} AS key, team, engineer_id FROM engineers) GROUP BY key) t "
    f"ON t.key = {roster_key_sql('e.engineer')} "
    "LEFT JOIN repositories r ON r.repo = e.repo GROUP BY 1, 2"
)


def work_before_joining(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster engineers with work dated before they joined."""
    return catalog.work_before_joining(_clean(spark, tables_dir), read_table(spark, tables_dir, "engineers"))


WORK_BEFORE_JOINING_SQL = with_clean(
    "SELECT g.engineer_id, g.full_name, g.joined_on, count(*)::BIGINT AS rows, min(c.date) AS first_date "
    f"FROM engineers g JOIN clean c ON {roster_key_sql('c.engineer')} = {roster_key_sql('g.full_name')} "
    "WHERE c.date IS NOT NULL AND c.date < g.joined_on GROUP BY 1, 2, 3"
)


def revenue_by_owner_team(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per initiative owner team."""
    return catalog.revenue_by_owner_team(_clean(spark, tables_dir), read_table(spark, tables_dir, "initiatives"))


REVENUE_BY_OWNER_TEAM_SQL = with_clean(
    "SELECT i.owner_team, count(*)::BIGINT AS elements, sum(k.new_revenue) AS total_revenue FROM kpis k "
    "LEFT JOIN initiatives i ON i.initiative = k.initiative GROUP BY i.owner_team"
)
