"""Engineers linked through shared tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.sources.sinks import shared_dir


def team_sets(clean: DataFrame) -> DataFrame:
    """Distinct sorted engineer sets of tickets, with how many tickets have
    each set. ``collect_set`` de-duplicates names on the map side, so a set
    holds names, never rows, and tickets sharing a team collapse to one row."""
    per_ticket = (
        clean.where(F.col("jira_ticket_id").isNotNull() & F.col("engineer").isNotNull())
        .groupBy("jira_ticket_id")
        .agg(F.array_sort(F.collect_set("engineer")).alias("team"))
    )
    return per_ticket.groupBy("team").agg(F.count(F.lit(1)).alias("tickets"))


def engineer_pairs(clean: DataFrame) -> DataFrame:
    """Pairs of distinct engineers and the number of ids they share. Pairs
    are formed once per distinct engineer set, weighted by its ticket count."""
    sets = team_sets(clean).where(F.size("team") >= 2)
    pairs = sets.select(
        "tickets",
        F.inline(
            F.flatten(
                F.transform(
                    "team",
                    lambda a, i: F.transform(
                        F.slice("team", i + 2, F.size("team")),
                        lambda b: F.struct(a.alias("engineer_a"), b.alias("engineer_b")),
                    ),
                )
            )
        ),
    )
    return pairs.groupBy("engineer_a", "engineer_b").agg(F.sum("tickets").alias("shared_tickets"))


def engineer_collaboration_components(clean: DataFrame) -> DataFrame:
    """Connected components of engineers linked by shared ids.

    Minimum-label propagation over the bipartite graph of engineers and
    distinct engineer sets (hyperedges), so no pair of engineers is ever
    materialised. Each round gives a set the smallest label among its
    members and an engineer the smallest label among its sets; it stops when
    no label changes (the Spark driver only sees that count). Lineage is cut with
    ``checkpoint()`` into ``spark.checkpoint.dir`` each round.
    """
    shared_dir(clean.sparkSession)
    sets = team_sets(clean).select(F.xxhash64("team").alias("set_id"), "team")
    membership = sets.select("set_id", F.explode("team").alias("engineer"))
    membership = membership.checkpoint()
    engineers = (
        clean.where(F.col("engineer").isNotNull() & F.col("jira_ticket_id").isNotNull())
        .select("engineer")
        .distinct()
    )
    labels = engineers.withColumn("component", F.col("engineer"))
    rounds = 0
    while True:
        set_label = (
            membership.join(labels, "engineer")
            .groupBy("set_id")
            .agg(F.min("component").alias("set_component"))
        )
        proposed = (
            membership.join(set_label, "set_id")
            .groupBy("engineer")
            .agg(F.min("set_component").alias("proposed"))
        )
        updated = (
            labels.join(proposed, "engineer", "left")
            .select(
                "engineer",
                F.least("component", F.coalesce("proposed", "component")).alias("component"),
                (F.col("proposed") < F.col("component")).alias("changed"),
            )
        )
        rounds += 1
        # One row per engineer: writing it each round keeps lineage short.
        updated = updated.checkpoint()
        changed = updated.where(F.col("changed")).count()
        labels = updated.drop("changed")
        if changed == 0:
            break
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("engineer", "component", "component_size")
