"""Checks and rollups of ticket work against the repository, roster and
initiative catalogs. Ticket rows are always reduced to per-(key, day) or
per-key aggregates before they meet a catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.functions import roster_key
from ticketlens.operators.questions import kpi_elements, repo_entries
from ticketlens.operators.roster import roster_by_key


def lines_before_repo_creation(clean: DataFrame, repositories: DataFrame) -> DataFrame:
    """Repositories with entries dated before the repository was created:
    entry count, lines and the earliest such date."""
    per_day = (
        repo_entries(clean.where(F.col("date").isNotNull()), "date")
        .groupBy("repo", "date")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("lines").alias("lines"))
    )
    early = per_day.join(repositories.select("repo", "created_on"), "repo").where(
        F.col("date") < F.col("created_on")
    )
    return early.groupBy("repo").agg(
        F.sum("n").alias("entries"), F.sum("lines").alias("total_lines"), F.min("date").alias("earliest_date")
    )


def archived_repo_lines(clean: DataFrame, repositories: DataFrame) -> DataFrame:
    """Work still landing in archived repositories: entries, lines and the
    latest dated entry per archived repository."""
    per_repo = repo_entries(clean, "date").groupBy("repo").agg(
        F.count(F.lit(1)).alias("entries"), F.sum("lines").alias("total_lines"), F.max("date").alias("last_date")
    )
    archived = repositories.where(F.col("archived")).select("repo", "repo_name")
    return archived.join(per_repo, "repo").select("repo", "repo_name", "entries", "total_lines", "last_date")


def cross_team_lines(clean: DataFrame, engineers: DataFrame, repositories: DataFrame) -> DataFrame:
    """Lines per (engineer's roster team, repository's owning team); NULL
    stands for an unmatched or unnamed engineer or an uncatalogued repo."""
    per_pair = repo_entries(clean, "engineer").groupBy("engineer", "repo").agg(F.sum("lines").alias("lines"))
    teams = roster_by_key(engineers).select("key", F.col("team").alias("engineer_team"))
    owners = repositories.select("repo", F.col("team").alias("repo_team"))
    return (
        per_pair.withColumn("key", roster_key("engineer"))
        .join(teams, "key", "left")
        .join(owners, "repo", "left")
        .groupBy("engineer_team", "repo_team")
        .agg(F.sum("lines").alias("total_lines"))
    )


def work_before_joining(clean: DataFrame, engineers: DataFrame) -> DataFrame:
    """Roster engineers with ticket rows dated before their start date."""
    per_day = (
        clean.where(F.col("engineer").isNotNull() & F.col("date").isNotNull())
        .groupBy(roster_key("engineer").alias("key"), "date")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    roster = engineers.withColumn("key", roster_key("full_name")).select("key", "engineer_id", "full_name", "joined_on")
    early = roster.join(per_day, "key").where(F.col("date") < F.col("joined_on"))
    return early.groupBy("engineer_id", "full_name", "joined_on").agg(
        F.sum("n").alias("rows"), F.min("date").alias("first_date")
    )


def revenue_by_owner_team(clean: DataFrame, initiatives: DataFrame) -> DataFrame:
    """Revenue per owning team of the initiative; elements whose initiative
    is not in the catalog (or is NULL) form the NULL team."""
    per_initiative = (
        kpi_elements(clean)
        .groupBy("initiative")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("new_revenue").alias("revenue"))
    )
    owners = initiatives.select("initiative", "owner_team")
    return (
        per_initiative.join(owners, "initiative", "left")
        .groupBy("owner_team")
        .agg(F.sum("n").alias("elements"), F.sum("revenue").alias("total_revenue"))
    )
