"""Code lines per repository, engineer, team and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.functions import entries_of, roster_key
from ticketlens.operators.effort import month_of
from ticketlens.operators.questions import repo_entries
from ticketlens.schema import REPO_CODES


def completed_lines_per_repo(clean: DataFrame) -> DataFrame:
    """Lines completed tickets added, for every repository."""
    return (
        repo_entries(clean.where(F.col("completed")))
        .groupBy("repo")
        .agg(F.sum("lines").alias("total_lines"))
    )


def top_repos_by_lines(clean: DataFrame, k: int = 5) -> DataFrame:
    """Repositories ranked by total lines, rank at most ``k``; ties at the
    boundary kept. The rank runs over one row per repository."""
    totals = repo_entries(clean).groupBy("repo").agg(F.sum("lines").alias("total_lines"))
    ranked = totals.withColumn(
        "repo_rank", F.rank().over(Window.orderBy(F.col("total_lines").desc())).cast("int")
    )
    return ranked.where(F.col("repo_rank") <= k)


def lines_by_engineer_repo(clean: DataFrame) -> DataFrame:
    """Lines per (engineer, repository), named engineers only."""
    return (
        repo_entries(clean.where(F.col("engineer").isNotNull()), "engineer")
        .groupBy("engineer", "repo")
        .agg(F.sum("lines").alias("total_lines"))
    )


def top_engineer_per_repo(clean: DataFrame) -> DataFrame:
    """For each repository, the engineers tied for the most lines."""
    totals = lines_by_engineer_repo(clean)
    best = totals.groupBy("repo").agg(F.max("total_lines").alias("best"))
    return (
        totals.join(best, "repo")
        .where(F.col("total_lines") == F.col("best"))
        .select("repo", "engineer", "total_lines")
    )


def lines_by_team(clean: DataFrame, repositories: DataFrame) -> DataFrame:
    """Lines per owning team. Entries are summed per repository before the
    join, so the join sees one row per repository on each side."""
    per_repo = repo_entries(clean).groupBy("repo").agg(F.sum("lines").alias("lines"))
    owners = repositories.select("repo", "team")
    return (
        per_repo.join(owners, "repo", "left")
        .groupBy("team")
        .agg(F.count(F.lit(1)).alias("repos"), F.sum("lines").alias("total_lines"))
    )


def repo_cooccurrence(clean: DataFrame) -> DataFrame:
    """Rows whose set of repositories holds both of a pair.

    Rows are first reduced to their distinct sorted repository sets and
    counted per set; pairs are then formed once per distinct set (weighted by
    its count), so the pair step's size depends on the number of distinct
    sets, not on rows.
    """
    sets = (
        clean.select(
            F.array_sort(F.array_distinct(F.transform(entries_of("lines_per_repo"), lambda e: e.getField("repo")))).alias("repos")
        )
        .where(F.size("repos") >= 2)
        .groupBy("repos")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    pairs = sets.select(
        "n",
        F.inline(
            F.flatten(
                F.transform(
                    "repos",
                    lambda a, i: F.transform(
                        F.slice("repos", i + 2, F.size("repos")),
                        lambda b: F.struct(a.alias("repo_a"), b.alias("repo_b")),
                    ),
                )
            )
        ),
    )
    return pairs.groupBy("repo_a", "repo_b").agg(F.sum("n").alias("rows"))


def repo_monthly_lines_pivot(clean: DataFrame, repos: list[str] = REPO_CODES) -> DataFrame:
    """Monthly lines with one column per repository. The pivot values are
    given, so Spark needs no extra pass to find them."""
    dated = clean.where(F.col("date").isNotNull())
    return (
        repo_entries(dated, month_of().alias("month"))
        .groupBy("month")
        .pivot("repo", repos)
        .agg(F.sum("lines"))
    )


def repo_line_entries(clean: DataFrame) -> DataFrame:
    """One row per cleaned repository entry with the row's clean keys."""
    return clean.select(
        "jira_ticket_id",
        "engineer",
        "date",
        "completed",
        F.posexplode(entries_of("lines_per_repo")).alias("pos", "entry"),
    ).select(
        "jira_ticket_id",
        "engineer",
        "date",
        "completed",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("entry.repo").alias("repo"),
        F.col("entry.lines").alias("lines"),
    )


def repo_first_contribution(clean: DataFrame) -> DataFrame:
    """First and last dated entry, and entry count, per (engineer, repo)."""
    dated = clean.where(F.col("engineer").isNotNull() & F.col("date").isNotNull())
    return (
        repo_entries(dated, "engineer", "date")
        .groupBy("engineer", "repo")
        .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("entries"))
    )


def repo_bus_factor(clean: DataFrame) -> DataFrame:
    """Per repository: its engineers, its lines, and the smallest number of
    engineers who wrote half of them together. The running sums go over one
    row per engineer and repository."""
    named = clean.where(F.col("engineer").isNotNull()).withColumn("person", roster_key("engineer"))
    written = repo_entries(named, "person").groupBy("repo", "person").agg(F.sum("lines").alias("lines"))
    most_first = Window.partitionBy("repo").orderBy(F.col("lines").desc(), "person").rowsBetween(Window.unboundedPreceding, -1)
    ranked = written.select(
        "repo",
        "lines",
        F.coalesce(F.sum("lines").over(most_first), F.lit(0)).alias("before"),
        F.sum("lines").over(Window.partitionBy("repo")).alias("total"),
    )
    return ranked.groupBy("repo").agg(
        F.count(F.lit(1)).alias("engineers"),
        F.sum("lines").alias("total_lines"),
        F.count_if(2 * F.col("before") < F.col("total")).alias("bus_factor"),
    )
