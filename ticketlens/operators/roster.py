"""Joining ticket engineers to the roster by a case- and space-insensitive
name key. Ticket rows are aggregated per cleaned name before the join, so
the join sees one row per distinct name on the ticket side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.functions import roster_key


def roster_by_key(engineers: DataFrame) -> DataFrame:
    """One roster row per name key; if several entries share a key, the one
    with the smallest engineer_id wins, so each ticket row matches once."""
    return (
        engineers.withColumn("key", roster_key("full_name"))
        .groupBy("key")
        .agg(F.min_by(F.struct("engineer_id", "full_name", "team"), "engineer_id").alias("entry"))
        .select("key", "entry.*")
    )


def _per_name(clean: DataFrame) -> DataFrame:
    return clean.groupBy("engineer").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("num_hours").alias("hours")
    )


def hours_by_team(clean: DataFrame, engineers: DataFrame) -> DataFrame:
    """Rows and hours per roster team; unmatched or unnamed rows and
    entries without a team form the NULL team."""
    names = _per_name(clean).withColumn("key", roster_key("engineer"))
    teams = roster_by_key(engineers).select("key", "team")
    return (
        names.join(teams, "key", "left")
        .groupBy("team")
        .agg(F.sum("rows").alias("rows"), F.sum("hours").alias("total_hours"))
    )


def unknown_engineers(clean: DataFrame, engineers: DataFrame) -> DataFrame:
    """Cleaned names that match nobody on the roster, with their row count."""
    names = _per_name(clean.where(F.col("engineer").isNotNull())).withColumn(
        "key", roster_key("engineer")
    )
    keys = engineers.select(roster_key("full_name").alias("key"))
    return names.join(keys, "key", "left_anti").select("engineer", "rows")


def idle_roster_engineers(clean: DataFrame, engineers: DataFrame) -> DataFrame:
    """Roster entries that no ticket row matches."""
    used = clean.where(F.col("engineer").isNotNull()).select(roster_key("engineer").alias("key")).distinct()
    return (
        engineers.withColumn("key", roster_key("full_name"))
        .join(used, "key", "left_anti")
        .select("engineer_id", "full_name", "team", "active")
    )
