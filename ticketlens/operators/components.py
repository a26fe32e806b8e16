"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.sources.sinks import discard, stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """One row ``(node, component)`` per node of ``links``, the component
    being its smallest node.

    In each round every node merges into the neighbour that a random order
    puts first, and the links are drawn anew between the merged nodes. The
    number of nodes falls by a constant share per round, also along chains,
    so that the rounds grow with the logarithm of the table. Each round's
    tables are written to the shared folder, which cuts lineage; only their
    row counts reach the Spark driver. Links from a node to itself and NULL
    ends are ignored."""
    edges = stored(
        links.where(F.col(a) != F.col(b))
        .select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
        .distinct(),
        "components",
    )
    members = None
    seed = 0
    while members is None or not edges.isEmpty():
        seed += 1
        ends = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).union(edges.select("b", "a"))
        order = lambda c: F.struct(F.xxhash64(c, F.lit(seed)).alias("first"), F.col(c).alias("id"))
        merged = stored(
            ends.groupBy("node")
            .agg(F.min(order("other")).alias("near"))
            .select("node", F.least("near", order("node"))["id"].alias("into")),
            "components",
        )
        if members is None:
            members = stored(merged.select("node", F.col("into").alias("at")), "components")
        else:
            step = merged.select(F.col("node").alias("at"), "into")
            last, members = members, stored(
                members.join(step, "at", "left").select("node", F.coalesce("into", "at").alias("at")),
                "components",
            )
            discard(last)
        left = merged.select(F.col("node").alias("a"), F.col("into").alias("new_a"))
        right = merged.select(F.col("node").alias("b"), F.col("into").alias("new_b"))
        last, edges = edges, stored(
            edges.join(left, "a")
            .join(right, "b")
            .where(F.col("new_a") != F.col("new_b"))
            .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
            .distinct(),
            "components",
        )
        discard(last, merged)
    smallest = stored(members.groupBy("at").agg(F.min("node").alias("component")), "components")
    return members.join(smallest, "at").select("node", "component")
