"""Effort per ticket, engineer, day and month.

Every per-engineer result is aggregated first (map-side combine), so a hot
engineer costs one partial row per input partition, not a hot task. Windows
only ever run over already-aggregated rows (days or months per engineer).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.functions import entries_of


def _rows() -> F.Column:
    return F.count(F.lit(1)).alias("rows")


def month_of(date_col: str = "date"):
    return F.date_format(date_col, "yyyy-MM")


def hours_per_ticket(clean: DataFrame) -> DataFrame:
    """Per clean id (NULL being one): rows, distinct engineers, hours, and
    first and last work date."""
    return clean.groupBy("jira_ticket_id").agg(
        _rows(),
        F.count_distinct("engineer").alias("engineers"),
        F.sum("num_hours").alias("total_hours"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def mean_hours_by_month(clean: DataFrame) -> DataFrame:
    """Per month: tickets with summed hours and the mean of those sums."""
    per_ticket = (
        clean.where(F.col("date").isNotNull() & F.col("engineer").isNotNull())
        .groupBy(month_of().alias("month"), "jira_ticket_id")
        .agg(F.sum("num_hours").alias("h"))
        .where(F.col("h").isNotNull())
    )
    return per_ticket.groupBy("month").agg(
        F.count(F.lit(1)).alias("tickets"), F.avg("h").alias("mean_hours")
    )


def engineer_monthly_effort(clean: DataFrame) -> DataFrame:
    """Rows, distinct tickets, hours and messages per (engineer, month)."""
    return (
        clean.where(F.col("engineer").isNotNull() & F.col("date").isNotNull())
        .groupBy("engineer", month_of().alias("month"))
        .agg(
            _rows(),
            F.count_distinct("jira_ticket_id").alias("tickets"),
            F.sum("num_hours").alias("total_hours"),
            F.sum("num_slack_messages").alias("total_messages"),
        )
    )


def row_lines() -> F.Column:
    entries = entries_of("lines_per_repo")
    return F.when(
        F.size(entries) > 0,
        F.aggregate(entries, F.lit(0).cast("bigint"), lambda acc, e: acc + e.getField("lines")),
    )


def row_revenue() -> F.Column:
    known = F.filter("KPIs", lambda k: k.getField("new_revenue").isNotNull())
    return F.when(
        F.size(known) > 0,
        F.aggregate(known, F.lit(0.0), lambda acc, k: acc + k.getField("new_revenue")),
    )


def engineer_summary(clean: DataFrame) -> DataFrame:
    """One profile row per named engineer, in a single aggregation: per-row
    line and revenue totals are folded inside the row, with no explode or
    join."""
    return (
        clean.where(F.col("engineer").isNotNull())
        .groupBy("engineer")
        .agg(
            _rows(),
            F.count_distinct("jira_ticket_id").alias("tickets"),
            F.count_if(F.col("completed")).alias("completed_rows"),
            F.sum("num_hours").alias("total_hours"),
            F.max("num_slack_messages").alias("max_messages"),
            F.sum(row_lines()).alias("total_lines"),
            F.sum(row_revenue()).alias("total_revenue"),
        )
    )


def completion_rate_by_engineer(clean: DataFrame) -> DataFrame:
    """Share of an engineer's flagged rows that are completed."""
    counts = (
        clean.where(F.col("engineer").isNotNull())
        .groupBy("engineer")
        .agg(
            F.count("completed").alias("flagged_rows"),
            F.count_if(F.col("completed")).alias("completed_rows"),
        )
    )
    return counts.withColumn(
        "completion_rate",
        F.when(F.col("flagged_rows") > 0, F.col("completed_rows") / F.col("flagged_rows")),
    )


def engineer_cumulative_hours(clean: DataFrame) -> DataFrame:
    """Daily hours per engineer and their running total by day."""
    daily = (
        clean.where(
            F.col("engineer").isNotNull() & F.col("date").isNotNull() & F.col("num_hours").isNotNull()
        )
        .groupBy("engineer", "date")
        .agg(F.sum("num_hours").alias("daily_hours"))
    )
    running = Window.partitionBy("engineer").orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.withColumn("cumulative_hours", F.sum("daily_hours").over(running))


def engineer_hours_rank_by_month(clean: DataFrame) -> DataFrame:
    """Engineers ranked within each month by hours; ties share a rank."""
    monthly = (
        clean.where(
            F.col("engineer").isNotNull() & F.col("date").isNotNull() & F.col("num_hours").isNotNull()
        )
        .groupBy(month_of().alias("month"), "engineer")
        .agg(F.sum("num_hours").alias("total_hours"))
    )
    by_month = Window.partitionBy("month").orderBy(F.col("total_hours").desc())
    return monthly.withColumn("hours_rank", F.rank().over(by_month).cast("int"))


def engineer_work_streaks(clean: DataFrame) -> DataFrame:
    """Maximal runs of consecutive work days per engineer (gaps and
    islands: a day minus its rank is constant within a run)."""
    days = (
        clean.where(F.col("engineer").isNotNull() & F.col("date").isNotNull())
        .select("engineer", "date")
        .distinct()
    )
    by_engineer = Window.partitionBy("engineer").orderBy("date")
    islands = days.withColumn(
        "island", F.date_sub("date", F.row_number().over(by_engineer).cast("int"))
    )
    return (
        islands.groupBy("engineer", "island")
        .agg(F.min("date").alias("streak_start"), F.max("date").alias("streak_end"))
        .select(
            "engineer",
            "streak_start",
            "streak_end",
            (F.datediff("streak_end", "streak_start") + 1).cast("int").alias("days"),
        )
    )


def multi_engineer_tickets(clean: DataFrame) -> DataFrame:
    """Ids worked on by at least two distinct engineers, with the sorted
    names. ``collect_set`` de-duplicates on the map side, so one shuffle by
    id carries distinct names, never rows."""
    return (
        clean.where(F.col("jira_ticket_id").isNotNull() & F.col("engineer").isNotNull())
        .groupBy("jira_ticket_id")
        .agg(F.array_sort(F.collect_set("engineer")).alias("engineers"))
        .withColumn("engineer_count", F.size("engineers"))
        .where(F.col("engineer_count") >= 2)
        .select("jira_ticket_id", "engineer_count", "engineers")
    )


def daily_ticket_activity(clean: DataFrame) -> DataFrame:
    """Rows, distinct tickets, completed rows and hours per work day."""
    return (
        clean.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(
            _rows(),
            F.count_distinct("jira_ticket_id").alias("tickets"),
            F.count_if(F.col("completed")).alias("completed_rows"),
            F.sum("num_hours").alias("total_hours"),
        )
    )


def hours_outliers(clean: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Rows whose hours exceed their engineer's mean by more than ``sigmas``
    sample standard deviations.

    The statistics are a grouped aggregate (one row per engineer) joined
    back to the rows, rather than a window, so the hot engineer's rows are
    never gathered into one task; the join side is one row per engineer.
    """
    rows = clean.where(F.col("engineer").isNotNull() & F.col("num_hours").isNotNull())
    stats = rows.groupBy("engineer").agg(
        F.avg("num_hours").alias("engineer_mean"),
        F.stddev_samp("num_hours").alias("engineer_stddev"),
        F.count(F.lit(1)).alias("n"),
    ).where(F.col("n") >= 2)
    return (
        rows.join(stats, "engineer")
        .where(F.col("num_hours") > F.col("engineer_mean") + sigmas * F.col("engineer_stddev"))
        .select("jira_ticket_id", "engineer", "date", "num_hours", "engineer_mean", "engineer_stddev")
    )


def ticket_date_conflicts(clean: DataFrame) -> DataFrame:
    """Ids whose rows carry at least two distinct dates (one shuffle by id;
    dates are de-duplicated on the map side)."""
    return (
        clean.where(F.col("jira_ticket_id").isNotNull() & F.col("date").isNotNull())
        .groupBy("jira_ticket_id")
        .agg(F.array_sort(F.collect_set("date")).alias("dates"))
        .where(F.size("dates") >= 2)
        .select(
            "jira_ticket_id",
            F.size("dates").alias("date_count"),
            F.datediff(F.element_at("dates", -1), F.element_at("dates", 1)).alias("span_days"),
            "dates",
        )
    )


def ticket_flag_conflicts(clean: DataFrame) -> DataFrame:
    """Ids whose rows disagree on the done flag: counts of completed and
    not-completed rows (NULL flags are not counted)."""
    return (
        clean.where(F.col("jira_ticket_id").isNotNull() & F.col("completed").isNotNull())
        .groupBy("jira_ticket_id")
        .agg(
            F.count_if(F.col("completed")).alias("completed_rows"),
            F.count_if(~F.col("completed")).alias("open_rows"),
        )
        .where((F.col("completed_rows") > 0) & (F.col("open_rows") > 0))
    )


def overtime_days(clean: DataFrame, limit: float = 12.0) -> DataFrame:
    """(engineer, day) pairs whose logged hours exceed ``limit``."""
    return (
        clean.where(F.col("engineer").isNotNull() & F.col("date").isNotNull() & F.col("num_hours").isNotNull())
        .groupBy("engineer", "date")
        .agg(F.sum("num_hours").alias("total_hours"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("total_hours") > limit)
    )
