"""Jobs on effort, code lines, revenue, the roster, text and statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketlens.operators import (
    collaboration,
    effort,
    profiling,
    questions,
    repos,
    revenue,
    roster,
    stats,
    text,
)
from ticketlens.operators.cleaning import clean_tickets
from ticketlens.plans.reference_sql import (
    CLEAN_DATE,
    CLEAN_FLAG,
    CLEAN_HOURS,
    CLEAN_ID,
    CLEAN_LINES,
    CLEAN_NAME,
    roster_key_sql,
    with_clean,
)
from ticketlens.schema import REPO_CODES
from ticketlens.sources import output_path, read_table, read_tickets, write_table


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_tickets(read_tickets(spark, tables_dir))


def _written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return spark.read.parquet(write_table(df, output_path(spark, name)))


_MONTH = "strftime(date, '%Y-%m')"

# --- effort ------------------------------------------------------------------


def hours_per_ticket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, engineers, hours and date range per clean id."""
    return effort.hours_per_ticket(_clean(spark, tables_dir))


HOURS_PER_TICKET_SQL = with_clean(
    "SELECT jira_ticket_id, count(*)::BIGINT AS rows, count(DISTINCT engineer)::BIGINT AS engineers, "
    "sum(num_hours::DOUBLE) AS total_hours, min(date) AS first_date, max(date) AS last_date "
    "FROM clean GROUP BY jira_ticket_id"
)


def mean_hours_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean summed hours per ticket for every month."""
    return effort.mean_hours_by_month(_clean(spark, tables_dir))


MEAN_HOURS_BY_MONTH_SQL = with_clean(
    "SELECT month, count(*)::BIGINT AS tickets, avg(h)::DOUBLE AS mean_hours FROM ("
    f"SELECT {_MONTH} AS month, jira_ticket_id, sum(num_hours::DOUBLE) AS h FROM clean "
    "WHERE date IS NOT NULL AND engineer IS NOT NULL GROUP BY 1, 2) WHERE h IS NOT NULL GROUP BY month"
)


def engineer_monthly_effort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, tickets, hours and messages per engineer and month."""
    return effort.engineer_monthly_effort(_clean(spark, tables_dir))


ENGINEER_MONTHLY_EFFORT_SQL = with_clean(
    f"SELECT engineer, {_MONTH} AS month, count(*)::BIGINT AS rows, "
    "count(DISTINCT jira_ticket_id)::BIGINT AS tickets, sum(num_hours::DOUBLE) AS total_hours, "
    "sum(num_slack_messages)::BIGINT AS total_messages FROM clean "
    "WHERE engineer IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2"
)


def engineer_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile row per engineer."""
    return effort.engineer_summary(_clean(spark, tables_dir))


ENGINEER_SUMMARY_SQL = with_clean(
    "SELECT b.engineer, b.rows, b.tickets, b.completed_rows, b.total_hours, b.max_messages, "
    "l.total_lines, r.total_revenue FROM ("
    "SELECT engineer, count(*)::BIGINT AS rows, count(DISTINCT jira_ticket_id)::BIGINT AS tickets, "
    "count(*) FILTER (WHERE completed)::BIGINT AS completed_rows, sum(num_hours::DOUBLE) AS total_hours, "
    "max(num_slack_messages) AS max_messages FROM clean WHERE engineer IS NOT NULL GROUP BY engineer) b "
    "LEFT JOIN (SELECT engineer, sum(lines)::BIGINT AS total_lines FROM entries GROUP BY engineer) l "
    "ON l.engineer = b.engineer "
    "LEFT JOIN (SELECT engineer, sum(new_revenue) AS total_revenue FROM kpis GROUP BY engineer) r "
    "ON r.engineer = b.engineer"
)


def completion_rate_by_engineer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed share of each engineer's flagged rows."""
    return effort.completion_rate_by_engineer(_clean(spark, tables_dir))


COMPLETION_RATE_BY_ENGINEER_SQL = with_clean(
    "SELECT engineer, count(completed)::BIGINT AS flagged_rows, count(*) FILTER (WHERE completed)::BIGINT AS completed_rows, "
    "CASE WHEN count(completed) > 0 THEN count(*) FILTER (WHERE completed) / count(completed) END::DOUBLE AS completion_rate "
    "FROM clean WHERE engineer IS NOT NULL GROUP BY engineer"
)


def engineer_cumulative_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily and running hours per engineer."""
    return effort.engineer_cumulative_hours(_clean(spark, tables_dir))


ENGINEER_CUMULATIVE_HOURS_SQL = with_clean(
    "SELECT engineer, date, daily_hours, sum(daily_hours) OVER (PARTITION BY engineer ORDER BY date "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_hours FROM ("
    "SELECT engineer, date, sum(num_hours::DOUBLE) AS daily_hours FROM clean "
    "WHERE engineer IS NOT NULL AND date IS NOT NULL AND num_hours IS NOT NULL GROUP BY 1, 2)"
)


def engineer_hours_rank_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engineers ranked by hours within each month."""
    return effort.engineer_hours_rank_by_month(_clean(spark, tables_dir))


ENGINEER_HOURS_RANK_BY_MONTH_SQL = with_clean(
    "SELECT month, engineer, total_hours, "
    "rank() OVER (PARTITION BY month ORDER BY total_hours DESC)::INTEGER AS hours_rank FROM ("
    f"SELECT {_MONTH} AS month, engineer, sum(num_hours::DOUBLE) AS total_hours FROM clean "
    "WHERE engineer IS NOT NULL AND date IS NOT NULL AND num_hours IS NOT NULL GROUP BY 1, 2)"
)


def engineer_work_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive work days per engineer."""
    return effort.engineer_work_streaks(_clean(spark, tables_dir))


ENGINEER_WORK_STREAKS_SQL = with_clean(
    "SELECT engineer, min(date) AS streak_start, max(date) AS streak_end, "
    "(datediff('day', min(date), max(date)) + 1)::INTEGER AS days FROM ("
    "SELECT engineer, date, date - (row_number() OVER (PARTITION BY engineer ORDER BY date))::INTEGER AS island "
    "FROM (SELECT DISTINCT engineer, date FROM clean WHERE engineer IS NOT NULL AND date IS NOT NULL)) "
    "GROUP BY engineer, island"
)


def multi_engineer_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids with two or more distinct engineers."""
    return effort.multi_engineer_tickets(_clean(spark, tables_dir))


MULTI_ENGINEER_TICKETS_SQL = with_clean(
    "SELECT jira_ticket_id, len(engineers)::INTEGER AS engineer_count, engineers FROM ("
    "SELECT jira_ticket_id, list_sort(list_distinct(list(engineer))) AS engineers FROM clean "
    "WHERE jira_ticket_id IS NOT NULL AND engineer IS NOT NULL GROUP BY 1) WHERE len(engineers) >= 2"
)


def daily_ticket_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, tickets, completed rows and hours per work day."""
    return effort.daily_ticket_activity(_clean(spark, tables_dir))


DAILY_TICKET_ACTIVITY_SQL = with_clean(
    "SELECT date, count(*)::BIGINT AS rows, count(DISTINCT jira_ticket_id)::BIGINT AS tickets, "
    "count(*) FILTER (WHERE completed)::BIGINT AS completed_rows, sum(num_hours::DOUBLE) AS total_hours "
    "FROM clean WHERE date IS NOT NULL GROUP BY date"
)


def hours_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows more than three standard deviations above their engineer's mean."""
    return effort.hours_outliers(_clean(spark, tables_dir))


HOURS_OUTLIERS_SQL = with_clean(
    "SELECT c.jira_ticket_id, c.engineer, c.date, c.num_hours, s.m AS engineer_mean, s.sd AS engineer_stddev "
    "FROM clean c JOIN (SELECT engineer, avg(num_hours::DOUBLE) AS m, stddev_samp(num_hours::DOUBLE) AS sd "
    "FROM clean WHERE engineer IS NOT NULL AND num_hours IS NOT NULL GROUP BY engineer HAVING count(*) >= 2) s "
    "ON s.engineer = c.engineer WHERE c.num_hours IS NOT NULL AND c.num_hours > s.m + 3 * s.sd"
)


def ticket_date_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids whose rows disagree on the work date."""
    return effort.ticket_date_conflicts(_clean(spark, tables_dir))


TICKET_DATE_CONFLICTS_SQL = with_clean(
    "SELECT jira_ticket_id, len(dates)::INTEGER AS date_count, "
    "datediff('day', dates[1], dates[len(dates)])::INTEGER AS span_days, dates FROM ("
    "SELECT jira_ticket_id, list_sort(list_distinct(list(date))) AS dates FROM clean "
    "WHERE jira_ticket_id IS NOT NULL AND date IS NOT NULL GROUP BY 1) WHERE len(dates) >= 2"
)

# --- repositories ------------------------------------------------------------


def lines_per_repo_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries and lines per repository."""
    return questions.lines_per_repo_totals(_clean(spark, tables_dir))


LINES_PER_REPO_TOTALS_SQL = with_clean(
    "SELECT repo, count(*)::BIGINT AS entries, sum(lines)::BIGINT AS total_lines FROM entries GROUP BY repo"
)


def completed_lines_per_repo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of completed tickets per repository."""
    return repos.completed_lines_per_repo(_clean(spark, tables_dir))


COMPLETED_LINES_PER_REPO_SQL = with_clean(
    "SELECT repo, sum(lines)::BIGINT AS total_lines FROM entries WHERE completed GROUP BY repo"
)


def top_repos_by_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five repositories with the most lines, ties kept."""
    return repos.top_repos_by_lines(_clean(spark, tables_dir), 5)


TOP_REPOS_BY_LINES_SQL = with_clean(
    "SELECT * FROM (SELECT repo, sum(lines)::BIGINT AS total_lines, "
    "rank() OVER (ORDER BY sum(lines) DESC)::INTEGER AS repo_rank FROM entries GROUP BY repo) "
    "WHERE repo_rank <= 5"
)


def lines_by_engineer_repo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per engineer and repository."""
    return repos.lines_by_engineer_repo(_clean(spark, tables_dir))


LINES_BY_ENGINEER_REPO_SQL = with_clean(
    "SELECT engineer, repo, sum(lines)::BIGINT AS total_lines FROM entries "
    "WHERE engineer IS NOT NULL GROUP BY 1, 2"
)


def top_engineer_per_repo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engineers tied for the most lines in each repository."""
    return repos.top_engineer_per_repo(_clean(spark, tables_dir))


TOP_ENGINEER_PER_REPO_SQL = with_clean(
    "SELECT repo, engineer, total_lines FROM (SELECT repo, engineer, sum(lines)::BIGINT AS total_lines, "
    "max(sum(lines)) OVER (PARTITION BY repo) AS best FROM entries WHERE engineer IS NOT NULL GROUP BY 1, 2) "
    "WHERE total_lines = best"
)


def lines_by_team(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per owning team of the repository catalog."""
    return repos.lines_by_team(_clean(spark, tables_dir), read_table(spark, tables_dir, "repositories"))


LINES_BY_TEAM_SQL = with_clean(
    "SELECT r.team, count(*)::BIGINT AS repos, sum(t.lines)::BIGINT AS total_lines FROM "
    "(SELECT repo, sum(lines) AS lines FROM entries GROUP BY repo) t "
    "LEFT JOIN repositories r ON r.repo = t.repo GROUP BY r.team"
)


def repo_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows changing both repositories of a pair."""
    return repos.repo_cooccurrence(_clean(spark, tables_dir))


REPO_COOCCURRENCE_SQL = with_clean(
    "SELECT x.repo AS repo_a, y.repo AS repo_b, count(*)::BIGINT AS rows FROM row_repos x "
    "JOIN row_repos y ON x.rid = y.rid AND x.repo < y.repo GROUP BY 1, 2",
    "row_sets AS (SELECT row_number() OVER () AS rid, "
    "list_distinct(list_transform(lines_per_repo, lambda m: map_keys(m)[1])) AS s FROM clean)",
    "row_repos AS (SELECT rid, unnest(s) AS repo FROM row_sets)",
)


def repo_monthly_lines_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly lines, one column per repository A to Z."""
    return repos.repo_monthly_lines_pivot(_clean(spark, tables_dir))


REPO_MONTHLY_LINES_PIVOT_SQL = with_clean(
    "SELECT month, "
    + ", ".join(f"(sum(lines) FILTER (WHERE repo = '{c}'))::BIGINT AS {c}" for c in REPO_CODES)
    + f" FROM (SELECT {_MONTH} AS month, repo, lines FROM entries WHERE date IS NOT NULL) GROUP BY month"
)


def repo_entry_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw repository elements with no field, several fields, or a value of
    0 or less, written as a report table."""
    return _written(spark, profiling.repo_entry_anomalies(read_tickets(spark, tables_dir)), "repo_entry_anomalies")


_SET_FIELDS = " + ".join(f"(e.{c} IS NOT NULL)::INTEGER" for c in REPO_CODES)
_ANY_FIELD = ", ".join(f"e.{c}" for c in REPO_CODES)
REPO_ENTRY_ANOMALIES_SQL = (
    "SELECT jira_ticket_id_raw, position, issue FROM ("
    "SELECT jira_ticket_id_raw, pos::INTEGER AS position, CASE "
    f"WHEN ({_SET_FIELDS}) = 0 THEN 'no_field' WHEN ({_SET_FIELDS}) >= 2 THEN 'several_fields' "
    f"WHEN coalesce({_ANY_FIELD}) <= 0 THEN 'non_positive' END AS issue FROM ("
    "SELECT jira_ticket_id AS jira_ticket_id_raw, unnest(lines_per_repo) AS e, "
    "generate_subscripts(lines_per_repo, 1) AS pos FROM tickets)) WHERE issue IS NOT NULL"
)


def repo_line_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flat fact table of cleaned repository entries, written."""
    return _written(spark, repos.repo_line_entries(_clean(spark, tables_dir)), "repo_line_entries")


REPO_LINE_ENTRIES_SQL = with_clean(
    "SELECT jira_ticket_id, engineer, date, completed, pos::INTEGER AS position, "
    "map_keys(m)[1] AS repo, map_values(m)[1] AS lines FROM ("
    "SELECT jira_ticket_id, engineer, date, completed, unnest(lines_per_repo) AS m, "
    "generate_subscripts(lines_per_repo, 1) AS pos FROM clean)"
)

# --- revenue -------------------------------------------------------------------


def revenue_by_initiative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elements and revenue per initiative."""
    return revenue.revenue_by_initiative(_clean(spark, tables_dir))


REVENUE_BY_INITIATIVE_SQL = with_clean(
    "SELECT initiative, count(*)::BIGINT AS elements, sum(new_revenue) AS total_revenue FROM kpis GROUP BY initiative"
)


def revenue_by_initiative_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per month and initiative."""
    return revenue.revenue_by_initiative_month(_clean(spark, tables_dir))


REVENUE_BY_INITIATIVE_MONTH_SQL = with_clean(
    f"SELECT {_MONTH} AS month, initiative, sum(new_revenue) AS total_revenue FROM kpis "
    "WHERE date IS NOT NULL GROUP BY 1, 2"
)


def revenue_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per engineer and initiative, per engineer and overall."""
    return revenue.revenue_rollup(_clean(spark, tables_dir))


REVENUE_ROLLUP_SQL = with_clean(
    "SELECT (CASE grouping(engineer, initiative) WHEN 0 THEN 2 WHEN 1 THEN 1 ELSE 0 END)::INTEGER AS level, "
    "engineer, initiative, sum(new_revenue) AS total_revenue FROM kpis GROUP BY ROLLUP (engineer, initiative)"
)


def engineer_revenue_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engineers ranked by total revenue."""
    return revenue.engineer_revenue_rank(_clean(spark, tables_dir))


ENGINEER_REVENUE_RANK_SQL = with_clean(
    "SELECT engineer, total_revenue, rank() OVER (ORDER BY total_revenue DESC)::INTEGER AS revenue_rank FROM ("
    "SELECT engineer, sum(new_revenue) AS total_revenue FROM kpis WHERE engineer IS NOT NULL GROUP BY engineer) "
    "WHERE total_revenue IS NOT NULL"
)


def revenue_unknown_initiatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPI initiative texts missing from the catalog."""
    return revenue.revenue_unknown_initiatives(
        _clean(spark, tables_dir), read_table(spark, tables_dir, "initiatives")
    )


REVENUE_UNKNOWN_INITIATIVES_SQL = with_clean(
    "SELECT initiative, count(*)::BIGINT AS elements, sum(new_revenue) AS total_revenue FROM kpis "
    "WHERE initiative IS NOT NULL AND initiative NOT IN (SELECT initiative FROM initiatives) GROUP BY initiative"
)


def revenue_within_initiative_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog initiatives' revenue inside, outside and without a date window."""
    return revenue.revenue_within_initiative_window(
        _clean(spark, tables_dir), read_table(spark, tables_dir, "initiatives")
    )


_INSIDE = "k.date >= i.started_on AND (i.ended_on IS NULL OR k.date <= i.ended_on)"
REVENUE_WITHIN_INITIATIVE_WINDOW_SQL = with_clean(
    f"SELECT i.initiative, sum(CASE WHEN k.date IS NOT NULL AND {_INSIDE} THEN k.new_revenue END) AS in_window, "
    f"sum(CASE WHEN k.date IS NOT NULL AND NOT ({_INSIDE}) THEN k.new_revenue END) AS out_of_window, "
    "sum(CASE WHEN k.date IS NULL THEN k.new_revenue END) AS undated "
    "FROM initiatives i LEFT JOIN kpis k ON k.initiative = i.initiative GROUP BY i.initiative"
)


def kpi_elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flat KPI table with the rows' clean keys, written."""
    flat = questions.kpi_elements(_clean(spark, tables_dir), "jira_ticket_id", "engineer", "date", with_position=True)
    return _written(spark, flat, "kpi_elements")


KPI_ELEMENTS_SQL = with_clean(
    "SELECT jira_ticket_id, engineer, date, pos::INTEGER AS position, k.initiative AS initiative, "
    "k.new_revenue AS new_revenue FROM (SELECT jira_ticket_id, engineer, date, unnest(KPIs) AS k, "
    "generate_subscripts(KPIs, 1) AS pos FROM clean)"
)

# --- roster ----------------------------------------------------------------------


def hours_by_team(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and hours per roster team."""
    return roster.hours_by_team(_clean(spark, tables_dir), read_table(spark, tables_dir, "engineers"))


HOURS_BY_TEAM_SQL = with_clean(
    "SELECT r.team, count(*)::BIGINT AS rows, sum(c.num_hours::DOUBLE) AS total_hours FROM clean c "
    "LEFT JOIN (SELECT key, arg_min(team, engineer_id) AS team FROM ("
    f"SELECT {roster_key_sql('full_name')} AS key, team, engineer_id FROM engineers) GROUP BY key) r "
    f"ON r.key = {roster_key_sql('c.engineer')} GROUP BY r.team"
)


def unknown_engineers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned names matching nobody on the roster."""
    return roster.unknown_engineers(_clean(spark, tables_dir), read_table(spark, tables_dir, "engineers"))


UNKNOWN_ENGINEERS_SQL = with_clean(
    "SELECT engineer, count(*)::BIGINT AS rows FROM clean WHERE engineer IS NOT NULL AND "
    f"{roster_key_sql('engineer')} NOT IN (SELECT {roster_key_sql('full_name')} FROM engineers) GROUP BY engineer"
)


def idle_roster_engineers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster entries without any ticket row."""
    return roster.idle_roster_engineers(_clean(spark, tables_dir), read_table(spark, tables_dir, "engineers"))


IDLE_ROSTER_ENGINEERS_SQL = with_clean(
    "SELECT engineer_id, full_name, team, active FROM engineers WHERE "
    f"{roster_key_sql('full_name')} NOT IN (SELECT {roster_key_sql('engineer')} FROM clean WHERE engineer IS NOT NULL)"
)

# --- profiling -------------------------------------------------------------------


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs before and after cleaning per column, written as a table."""
    return _written(spark, profiling.column_null_profile(read_tickets(spark, tables_dir)), "column_null_profile")


_CLEAN_EXPRS = {
    "jira_ticket_id": CLEAN_ID.format(c="jira_ticket_id"),
    "date": CLEAN_DATE,
    "completed": CLEAN_FLAG,
    "num_slack_messages": CLEAN_ID.format(c="num_slack_messages"),
    "num_hours": CLEAN_HOURS,
    "engineer": CLEAN_NAME,
    "ticket_description": "ticket_description",
    "KPIs": "KPIs",
    "lines_per_repo": CLEAN_LINES,
}
COLUMN_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*)::BIGINT AS rows, count_if({c} IS NULL)::BIGINT AS raw_nulls, "
    f"count_if(({e}) IS NULL)::BIGINT AS clean_nulls, "
    f"count_if({c} IS NOT NULL AND ({e}) IS NULL)::BIGINT AS coerced_to_null FROM tickets"
    for c, e in _CLEAN_EXPRS.items()
)


def quarantine_bad_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw scalars the cleaning could not read, written as a table."""
    return _written(spark, profiling.quarantine_bad_values(read_tickets(spark, tables_dir)), "quarantine_bad_values")


QUARANTINE_BAD_VALUES_SQL = " UNION ALL ".join(
    f"SELECT jira_ticket_id AS jira_ticket_id_raw, '{c}' AS column_name, {c} AS raw_value FROM tickets "
    f"WHERE {c} IS NOT NULL AND ({_CLEAN_EXPRS[c]}) IS NULL"
    for c in ("jira_ticket_id", "date", "num_slack_messages", "num_hours")
)


def flag_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw flag spelling, its count and clean value."""
    return profiling.flag_value_profile(read_tickets(spark, tables_dir))


FLAG_VALUE_PROFILE_SQL = (
    f"SELECT completed AS completed_raw, count(*)::BIGINT AS rows, {CLEAN_FLAG} AS completed "
    "FROM tickets GROUP BY completed"
)


def engineer_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw spellings behind each cleaned name."""
    return profiling.engineer_name_variants(read_tickets(spark, tables_dir))


ENGINEER_NAME_VARIANTS_SQL = (
    "SELECT cleaned AS engineer, count(DISTINCT raw)::BIGINT AS variants, count(*)::BIGINT AS rows, "
    "list_sort(list_distinct(list(raw))) AS raw_spellings FROM ("
    f"SELECT engineer AS raw, {CLEAN_NAME} AS cleaned FROM tickets WHERE engineer IS NOT NULL) GROUP BY cleaned"
)


def description_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case-insensitive word frequencies over descriptions."""
    return text.description_word_counts(read_tickets(spark, tables_dir))


DESCRIPTION_WORD_COUNTS_SQL = (
    "SELECT word, count(*)::BIGINT AS occurrences FROM ("
    "SELECT unnest(regexp_split_to_array(lower(ticket_description), '[ \\t\\n\\r\\f]+')) AS word FROM tickets) "
    "WHERE word <> '' GROUP BY word"
)

# --- statistics and collaboration ---------------------------------------------------


def approx_distinct_tickets_per_engineer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch estimate of distinct tickets per engineer."""
    return stats.approx_distinct_tickets_per_engineer(_clean(spark, tables_dir))


def approx_hours_quantiles_per_engineer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate hour percentiles per engineer."""
    return stats.approx_hours_quantiles_per_engineer(_clean(spark, tables_dir))


def hours_percentiles_per_engineer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median and 90th percentile of hours per engineer."""
    return stats.hours_percentiles_per_engineer(_clean(spark, tables_dir))


HOURS_PERCENTILES_PER_ENGINEER_SQL = with_clean(
    "SELECT engineer, count(*)::BIGINT AS n, quantile_cont(num_hours::DOUBLE, 0.5) AS median_hours, "
    "quantile_cont(num_hours::DOUBLE, 0.9) AS p90_hours FROM clean "
    "WHERE engineer IS NOT NULL AND num_hours IS NOT NULL GROUP BY engineer"
)


def engineer_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engineer pairs and their shared tickets."""
    return collaboration.engineer_pairs(_clean(spark, tables_dir))


ENGINEER_PAIRS_SQL = with_clean(
    "SELECT a.engineer AS engineer_a, b.engineer AS engineer_b, count(*)::BIGINT AS shared_tickets "
    "FROM pairs a JOIN pairs b ON a.jira_ticket_id = b.jira_ticket_id AND a.engineer < b.engineer GROUP BY 1, 2",
    "pairs AS (SELECT DISTINCT jira_ticket_id, engineer FROM clean "
    "WHERE jira_ticket_id IS NOT NULL AND engineer IS NOT NULL)",
)


def engineer_collaboration_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of engineers connected through shared tickets."""
    return collaboration.engineer_collaboration_components(_clean(spark, tables_dir))


ENGINEER_COLLABORATION_COMPONENTS_SQL = (
    "WITH RECURSIVE "
    + with_clean(
        "SELECT engineer, component, count(*) OVER (PARTITION BY component)::BIGINT AS component_size FROM ("
        "SELECT engineer, min(reached) AS component FROM reach GROUP BY engineer)",
        "pairs AS (SELECT DISTINCT jira_ticket_id, engineer FROM clean "
        "WHERE jira_ticket_id IS NOT NULL AND engineer IS NOT NULL)",
        "links AS (SELECT DISTINCT a.engineer AS src, b.engineer AS dst FROM pairs a "
        "JOIN pairs b ON a.jira_ticket_id = b.jira_ticket_id)",
        "reach(engineer, reached) AS (SELECT src, dst FROM links "
        "UNION SELECT r.engineer, l.dst FROM reach r JOIN links l ON l.src = r.reached)",
    )[len("WITH "):]
)


# --- added checks ---------------------------------------------------------------


def ticket_flag_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids whose rows disagree on the done flag."""
    return effort.ticket_flag_conflicts(_clean(spark, tables_dir))


TICKET_FLAG_CONFLICTS_SQL = with_clean(
    "SELECT jira_ticket_id, count(*) FILTER (WHERE completed)::BIGINT AS completed_rows, "
    "count(*) FILTER (WHERE NOT completed)::BIGINT AS open_rows FROM clean "
    "WHERE jira_ticket_id IS NOT NULL AND completed IS NOT NULL GROUP BY jira_ticket_id "
    "HAVING count(*) FILTER (WHERE completed) > 0 AND count(*) FILTER (WHERE NOT completed) > 0"
)


def overtime_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engineer days with more than twelve hours logged."""
    return effort.overtime_days(_clean(spark, tables_dir), 12.0)


OVERTIME_DAYS_SQL = with_clean(
    "SELECT engineer, date, sum(num_hours::DOUBLE) AS total_hours, count(*)::BIGINT AS rows FROM clean "
    "WHERE engineer IS NOT NULL AND date IS NOT NULL AND num_hours IS NOT NULL GROUP BY 1, 2 "
    "HAVING sum(num_hours::DOUBLE) > 12"
)


def repo_first_contribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last contribution of each engineer to each repository."""
    return repos.repo_first_contribution(_clean(spark, tables_dir))


REPO_FIRST_CONTRIBUTION_SQL = with_clean(
    "SELECT engineer, repo, min(date) AS first_date, max(date) AS last_date, count(*)::BIGINT AS entries "
    "FROM entries WHERE engineer IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2"
)
