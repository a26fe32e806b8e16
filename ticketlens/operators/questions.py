"""The six fixed questions about a clean ticket table.

Each is one lazy plan. "Top with ties" is a filter against a scalar
subquery over the aggregate, so no step sorts or windows the whole table
into one partition and nothing is collected mid-query.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.functions import entries_of


def longest_description(
    clean: DataFrame, column: str = "ticket_description", output: str = "ticket_description"
) -> DataFrame:
    """Every row whose text is the longest (in code points); ties and
    repeats kept, NULL never qualifies, empty input gives no rows."""
    longest = clean.select(F.max(F.length(column))).scalar()
    return clean.where(F.length(column) == longest).select(F.col(column).alias(output))


def repo_entries(clean: DataFrame, *keep: str, lines: str = "lines_per_repo") -> DataFrame:
    """One row per cleaned repository entry: ``keep`` columns, repo, lines."""
    return clean.select(*keep, F.inline(entries_of(lines)))


def lines_per_repo_totals(clean: DataFrame) -> DataFrame:
    """Entry count and summed lines per repository (map-side combined)."""
    return (
        repo_entries(clean)
        .groupBy("repo")
        .agg(F.count(F.lit(1)).alias("entries"), F.sum("lines").alias("total_lines"))
    )


def repo_with_most_lines(clean: DataFrame) -> DataFrame:
    """Every repository tied for the largest total of lines."""
    totals = repo_entries(clean).groupBy("repo").agg(F.sum("lines").alias("total"))
    top = totals.select(F.max("total")).scalar()
    return totals.where(F.col("total") == top).select("repo")


def max_messages_per_engineer(
    clean: DataFrame,
    *,
    engineer: str = "engineer",
    messages: str = "num_slack_messages",
    output: str = "max_messages",
    exclude_null: bool = True,
    ascending: bool = True,
) -> DataFrame:
    """Largest message count per engineer, ordered by engineer; NULL first
    ascending and last descending."""
    rows = clean.where(F.col(engineer).isNotNull()) if exclude_null else clean
    order = F.col(engineer).asc_nulls_first() if ascending else F.col(engineer).desc_nulls_last()
    return rows.groupBy(engineer).agg(F.max(messages).alias(output)).orderBy(order)


def mean_hours(
    clean: DataFrame,
    start: dt.date | str = "2023-06-01",
    end: dt.date | str = "2023-06-30",
    *,
    filter_null_dates: bool = True,
    ignore_null_engineers: bool = True,
    output: str = "mean_hours",
) -> DataFrame:
    """Average over tickets of each ticket's summed hours, for rows dated in
    [start, end]. ``filter_null_dates=False`` adds undated rows;
    ``ignore_null_engineers=False`` keeps unnamed rows. NULL ids form one
    ticket; a ticket with only NULL hours is skipped. Always one row."""
    start, end = F.lit(start).cast("date"), F.lit(end).cast("date")
    in_range = F.col("date").between(start, end)
    if not filter_null_dates:
        in_range = in_range | F.col("date").isNull()
    keep = in_range
    if ignore_null_engineers:
        keep = keep & F.col("engineer").isNotNull()
    per_ticket = clean.where(keep).groupBy("jira_ticket_id").agg(F.sum("num_hours").alias("h"))
    return per_ticket.agg(F.avg("h").alias(output))


def completed_lines_for_repo(clean: DataFrame, repo: str = "A", output: str = "total") -> DataFrame:
    """Total lines completed tickets added to ``repo`` (case-sensitive).
    Always one row; NULL when the repository has no such entry."""
    return (
        repo_entries(clean.where(F.col("completed")))
        .where(F.col("repo") == F.lit(repo))
        .agg(F.sum("lines").alias(output))
    )


def kpi_elements(clean: DataFrame, *keep: str, with_position: bool = False) -> DataFrame:
    """One row per KPI element: ``keep`` columns, initiative, new_revenue."""
    if with_position:
        return clean.select(*keep, F.posexplode("KPIs").alias("pos", "kpi")).select(
            *keep,
            (F.col("pos") + 1).cast("int").alias("position"),
            F.col("kpi.initiative").alias("initiative"),
            F.col("kpi.new_revenue").alias("new_revenue"),
        )
    return clean.select(*keep, F.inline("KPIs"))


def revenue_by_engineer_initiative(
    clean: DataFrame,
    *,
    initiatives_ascending: bool = True,
    engineers_ascending: bool = True,
    filter_null_engineers: bool = True,
) -> DataFrame:
    """Revenue per (engineer, initiative), nested as one list per engineer
    sorted by initiative; rows sorted by engineer.

    The list is ordered with ``sort_array`` per group, so its order does not
    depend on shuffle order, and each list holds one struct per initiative of
    that engineer, never one per row.
    """
    rows = clean.where(F.col("engineer").isNotNull()) if filter_null_engineers else clean
    per_pair = (
        kpi_elements(rows, "engineer")
        .groupBy("engineer", "initiative")
        .agg(F.sum("new_revenue").alias("total_revenue"))
    )
    nested = per_pair.groupBy("engineer").agg(
        F.sort_array(
            F.collect_list(F.struct("initiative", "total_revenue")), asc=initiatives_ascending
        ).alias("KPIs")
    )
    order = F.col("engineer").asc_nulls_first() if engineers_ascending else F.col("engineer").desc_nulls_last()
    return nested.orderBy(order)
