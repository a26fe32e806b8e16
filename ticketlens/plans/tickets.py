"""Jobs that clean the ticket table and answer the six fixed questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.functions import (
    clean_date,
    clean_flag,
    clean_hours,
    clean_int,
    clean_name,
    lines_to_maps,
)
from ticketlens.operators import cleaning, profiling, questions
from ticketlens.plans.reference_sql import (
    CLEAN_COLUMN_LIST,
    CLEAN_DATE,
    CLEAN_FLAG,
    CLEAN_HOURS,
    CLEAN_ID,
    CLEAN_LINES,
    CLEAN_NAME,
    with_clean,
)
from ticketlens.sources import output_path, read_tickets, write_partitioned, write_table

# The window of the mean-hours question: June 2023, inclusive.
JUNE_2023 = ("2023-06-01", "2023-06-30")


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_tickets(read_tickets(spark, tables_dir))


# --- the clean table -------------------------------------------------------


def clean_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean every raw ticket row and write the nine-column clean table."""
    path = write_table(_clean(spark, tables_dir), output_path(spark, "clean_tickets"))
    return spark.read.parquet(path)


CLEAN_TICKETS_SQL = with_clean(f"SELECT {CLEAN_COLUMN_LIST} FROM clean")


def clean_tickets_merged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean table with each id's rows sharing all of its repository
    entries, written as a table."""
    merged = cleaning.clean_tickets(read_tickets(spark, tables_dir), merge_by_key=True)
    path = write_table(merged, output_path(spark, "clean_tickets_merged"))
    return spark.read.parquet(path)


def clean_tickets_documented_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean table with revenue as float and line counts as int."""
    return cleaning.clean_tickets(read_tickets(spark, tables_dir), narrow_types=True)


_MERGED_LIST = (
    "list_transform(list_sort(list_transform(flatten(list(lines_per_repo)), "
    "lambda m: struct_pack(key := map_keys(m)[1], value := map_values(m)[1]))), lambda e: map_from_entries([e]))"
)
_MERGED_CTE = (
    f"merged AS (SELECT jira_ticket_id, {_MERGED_LIST} AS lines_per_repo FROM clean "
    "WHERE lines_per_repo IS NOT NULL GROUP BY jira_ticket_id)"
)
CLEAN_TICKETS_MERGED_SQL = with_clean(
    "SELECT c.jira_ticket_id, c.date, c.completed, c.num_slack_messages, c.num_hours, c.engineer, "
    "c.ticket_description, c.KPIs, CASE WHEN c.jira_ticket_id IS NOT NULL THEN m.lines_per_repo END AS lines_per_repo "
    "FROM clean c LEFT JOIN merged m ON m.jira_ticket_id = c.jira_ticket_id "
    "UNION ALL SELECT NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, lines_per_repo FROM merged "
    "WHERE jira_ticket_id IS NULL",
    _MERGED_CTE,
)

CLEAN_TICKETS_DOCUMENTED_SCHEMA_SQL = with_clean(
    "SELECT jira_ticket_id, date, completed, num_slack_messages, num_hours, engineer, ticket_description, "
    "list_transform(KPIs, lambda k: struct_pack(initiative := k.initiative, new_revenue := k.new_revenue::FLOAT)) AS KPIs, "
    "list_transform(lines_per_repo, lambda m: map_from_entries(list_transform(map_entries(m), lambda e: "
    "struct_pack(key := e.key, value := CASE WHEN e.value BETWEEN -2147483648 AND 2147483647 THEN e.value::INTEGER END)))) "
    "AS lines_per_repo FROM clean"
)


def write_clean_tickets_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean table partitioned by work month (yyyy-MM, NULL dates
    in their own partition) and return it read back."""
    clean = _clean(spark, tables_dir).withColumn("month", F.date_format("date", "yyyy-MM"))
    path = write_partitioned(clean, output_path(spark, "clean_tickets_by_month"), "month")
    return spark.read.parquet(path)


WRITE_CLEAN_TICKETS_BY_MONTH_SQL = with_clean(
    f"SELECT {CLEAN_COLUMN_LIST}, strftime(date, '%Y-%m') AS month FROM clean"
)


def ticket_questions_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load, clean, then answer the six fixed questions in one run: one row
    per question, the answer rows as JSON text. The clean table is written
    once and every question reads only its own columns from it."""
    path = write_table(_clean(spark, tables_dir), output_path(spark, "report_clean_tickets"))
    clean = spark.read.parquet(path)
    answers = {
        "longest_description": questions.longest_description(clean),
        "repo_with_most_lines": questions.repo_with_most_lines(clean),
        "max_messages_per_engineer": questions.max_messages_per_engineer(clean),
        "mean_hours": questions.mean_hours(clean, *JUNE_2023, ignore_null_engineers=False),
        "completed_lines_for_repo": questions.completed_lines_for_repo(clean, "A"),
        "revenue_by_engineer_initiative": questions.revenue_by_engineer_initiative(clean),
    }
    parts = [
        df.select(F.lit(name).alias("question"), F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("answer"))
        for name, df in answers.items()
    ]
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report


# --- single-column rules ---------------------------------------------------


def _rule(spark: SparkSession, tables_dir: str, column: str, rule) -> DataFrame:
    raw = read_tickets(spark, tables_dir)
    return raw.select(F.col(column).alias(f"{column}_raw"), rule(F.col(column)).alias(column))


def clean_flag_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw done flag next to its boolean value."""
    return _rule(spark, tables_dir, "completed", clean_flag)


CLEAN_FLAG_VALUES_SQL = f"SELECT completed AS completed_raw, {CLEAN_FLAG} AS completed FROM tickets"


def clean_date_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw date text next to its parsed date."""
    return _rule(spark, tables_dir, "date", clean_date)


CLEAN_DATE_VALUES_SQL = f"SELECT date AS date_raw, {CLEAN_DATE} AS date FROM tickets"


def clean_name_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw engineer text next to its normalised name."""
    return _rule(spark, tables_dir, "engineer", clean_name)


CLEAN_NAME_VALUES_SQL = f"SELECT engineer AS engineer_raw, {CLEAN_NAME} AS engineer FROM tickets"


def clean_name_drop_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised names with NULL-name rows removed."""
    raw = read_tickets(spark, tables_dir)
    return raw.where(F.col("engineer").isNotNull()).select(
        F.col("jira_ticket_id").alias("jira_ticket_id_raw"),
        F.col("engineer").alias("engineer_raw"),
        clean_name("engineer").alias("engineer"),
    )


CLEAN_NAME_DROP_NULLS_SQL = (
    f"SELECT jira_ticket_id AS jira_ticket_id_raw, engineer AS engineer_raw, {CLEAN_NAME} AS engineer "
    "FROM tickets WHERE engineer IS NOT NULL"
)


def clean_ticket_id_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw id text next to its 32-bit integer."""
    return _rule(spark, tables_dir, "jira_ticket_id", clean_int)


CLEAN_TICKET_ID_VALUES_SQL = (
    f"SELECT jira_ticket_id AS jira_ticket_id_raw, {CLEAN_ID.format(c='jira_ticket_id')} AS jira_ticket_id "
    "FROM tickets"
)


def clean_message_count_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw message count text next to its 32-bit integer."""
    return _rule(spark, tables_dir, "num_slack_messages", clean_int)


CLEAN_MESSAGE_COUNT_VALUES_SQL = (
    "SELECT num_slack_messages AS num_slack_messages_raw, "
    f"{CLEAN_ID.format(c='num_slack_messages')} AS num_slack_messages FROM tickets"
)


def clean_hours_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw hours text next to its absolute 32-bit float."""
    return _rule(spark, tables_dir, "num_hours", clean_hours)


CLEAN_HOURS_VALUES_SQL = f"SELECT num_hours AS num_hours_raw, {CLEAN_HOURS} AS num_hours FROM tickets"


def sparse_structs_to_maps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row's sparse repository elements as one-entry maps."""
    raw = read_tickets(spark, tables_dir)
    return raw.select(
        F.col("jira_ticket_id").alias("jira_ticket_id_raw"),
        lines_to_maps("lines_per_repo", raw.schema["lines_per_repo"].dataType).alias("lines_per_repo"),
    )


SPARSE_STRUCTS_TO_MAPS_SQL = (
    f"SELECT jira_ticket_id AS jira_ticket_id_raw, {CLEAN_LINES} AS lines_per_repo FROM tickets"
)


def merge_entries_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All repository entries of each clean id in one list."""
    return cleaning.merge_entries_by_key(_clean(spark, tables_dir))


MERGE_ENTRIES_BY_KEY_SQL = with_clean(
    f"SELECT jira_ticket_id, {_MERGED_LIST} AS lines_per_repo FROM clean "
    "WHERE lines_per_repo IS NOT NULL GROUP BY jira_ticket_id"
)


def ticket_repo_entry_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The repository entries of each clean id with how often each occurs."""
    return cleaning.count_entries_by_key(_clean(spark, tables_dir))


TICKET_REPO_ENTRY_COUNTS_SQL = with_clean(
    "SELECT jira_ticket_id, map_keys(m)[1] AS repo, map_values(m)[1] AS lines, count(*) AS entries "
    "FROM (SELECT jira_ticket_id, unnest(lines_per_repo) AS m FROM clean) GROUP BY ALL"
)


def conform_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean table projected to engineer, jira_ticket_id, num_hours."""
    return cleaning.conform_columns(_clean(spark, tables_dir), ["engineer", "jira_ticket_id", "num_hours"])


CONFORM_COLUMNS_SQL = with_clean("SELECT engineer, jira_ticket_id, num_hours FROM clean")


def passthrough_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Description and KPIs, unchanged by cleaning."""
    raw = read_tickets(spark, tables_dir)
    clean = cleaning.clean_tickets(raw, keep=[F.col("jira_ticket_id").alias("jira_ticket_id_raw")])
    return clean.select("jira_ticket_id_raw", "ticket_description", "KPIs")


PASSTHROUGH_COLUMNS_SQL = (
    "SELECT jira_ticket_id AS jira_ticket_id_raw, ticket_description, KPIs FROM tickets"
)


# --- profiling and the six questions ----------------------------------------


def distinct_engineers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct cleaned engineer names, NULL included."""
    return profiling.distinct_values(_clean(spark, tables_dir), "engineer")


DISTINCT_ENGINEERS_SQL = with_clean("SELECT DISTINCT engineer FROM clean")


def count_unique_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct clean ids, NULL counting as one."""
    return profiling.count_unique(_clean(spark, tables_dir), "jira_ticket_id", "unique_tickets")


COUNT_UNIQUE_TICKETS_SQL = with_clean(
    "SELECT count(*)::BIGINT AS unique_tickets FROM (SELECT DISTINCT jira_ticket_id FROM clean)"
)


def longest_description(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with the longest description."""
    return questions.longest_description(_clean(spark, tables_dir))


LONGEST_DESCRIPTION_SQL = with_clean(
    "SELECT ticket_description FROM clean "
    "WHERE length(ticket_description) = (SELECT max(length(ticket_description)) FROM clean)"
)


def repo_with_most_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repositories tied for the most lines."""
    return questions.repo_with_most_lines(_clean(spark, tables_dir))


REPO_WITH_MOST_LINES_SQL = with_clean(
    "SELECT repo FROM (SELECT repo, sum(lines) AS t FROM entries GROUP BY repo) "
    "WHERE t = (SELECT max(t) FROM (SELECT sum(lines) AS t FROM entries GROUP BY repo))"
)


def max_messages_per_engineer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest message count per named engineer, by name."""
    return questions.max_messages_per_engineer(_clean(spark, tables_dir))


MAX_MESSAGES_PER_ENGINEER_SQL = with_clean(
    "SELECT engineer, max(num_slack_messages) AS max_messages FROM clean "
    "WHERE engineer IS NOT NULL GROUP BY engineer ORDER BY engineer"
)


def max_messages_with_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest message count per engineer, the NULL-name group first."""
    return questions.max_messages_per_engineer(_clean(spark, tables_dir), exclude_null=False)


MAX_MESSAGES_WITH_NULLS_SQL = with_clean(
    "SELECT engineer, max(num_slack_messages) AS max_messages FROM clean "
    "GROUP BY engineer ORDER BY engineer NULLS FIRST"
)


def _mean_hours_sql(where: str) -> str:
    return with_clean(
        "SELECT avg(h)::DOUBLE AS mean_hours FROM ("
        "SELECT jira_ticket_id, sum(num_hours::DOUBLE) AS h FROM clean "
        f"WHERE {where} GROUP BY jira_ticket_id)"
    )


_IN_JUNE = "date BETWEEN DATE '2023-06-01' AND DATE '2023-06-30'"


def mean_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean hours per ticket in June 2023, dated and named rows only."""
    return questions.mean_hours(_clean(spark, tables_dir), *JUNE_2023)


MEAN_HOURS_SQL = _mean_hours_sql(f"{_IN_JUNE} AND engineer IS NOT NULL")


def mean_hours_null_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean hours per ticket in June 2023 plus undated rows, named rows only."""
    return questions.mean_hours(_clean(spark, tables_dir), *JUNE_2023, filter_null_dates=False)


MEAN_HOURS_NULL_DATES_SQL = _mean_hours_sql(f"({_IN_JUNE} OR date IS NULL) AND engineer IS NOT NULL")


def mean_hours_all_engineers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean hours per ticket in June 2023 with or without an engineer."""
    return questions.mean_hours(_clean(spark, tables_dir), *JUNE_2023, ignore_null_engineers=False)


MEAN_HOURS_ALL_ENGINEERS_SQL = _mean_hours_sql(_IN_JUNE)


def completed_lines_for_repo_a(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines completed tickets added to repository A."""
    return questions.completed_lines_for_repo(_clean(spark, tables_dir), "A")


COMPLETED_LINES_FOR_REPO_A_SQL = with_clean(
    "SELECT sum(lines)::BIGINT AS total FROM entries WHERE completed AND repo = 'A'"
)


def revenue_by_engineer_initiative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per engineer and initiative, nested per engineer, ascending."""
    return questions.revenue_by_engineer_initiative(_clean(spark, tables_dir))


def _revenue_nested_sql(direction: str, nulls: str) -> str:
    return with_clean(
        "SELECT engineer, list(struct_pack(initiative := initiative, total_revenue := total_revenue) "
        f"ORDER BY initiative {direction} NULLS {nulls}) AS KPIs FROM ("
        "SELECT engineer, initiative, sum(new_revenue) AS total_revenue FROM kpis "
        "WHERE engineer IS NOT NULL GROUP BY engineer, initiative) "
        f"GROUP BY engineer ORDER BY engineer {direction}"
    )


REVENUE_BY_ENGINEER_INITIATIVE_SQL = _revenue_nested_sql("ASC", "FIRST")


def revenue_by_engineer_initiative_desc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per engineer and initiative, both orders descending."""
    return questions.revenue_by_engineer_initiative(
        _clean(spark, tables_dir), initiatives_ascending=False, engineers_ascending=False
    )


REVENUE_BY_ENGINEER_INITIATIVE_DESC_SQL = _revenue_nested_sql("DESC", "LAST")
