"""Revenue per initiative, engineer and month, and checks against the
initiative catalog. Elements are summed before any join with the catalog,
so the joins see one row per initiative (or initiative and day)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.operators.effort import month_of
from ticketlens.operators.questions import kpi_elements


def revenue_by_initiative(clean: DataFrame) -> DataFrame:
    """Element count and summed revenue per initiative (NULL its own)."""
    return (
        kpi_elements(clean)
        .groupBy("initiative")
        .agg(F.count(F.lit(1)).alias("elements"), F.sum("new_revenue").alias("total_revenue"))
    )


def revenue_by_initiative_month(clean: DataFrame) -> DataFrame:
    """Summed revenue per (month, initiative), dated rows only."""
    return (
        kpi_elements(clean.where(F.col("date").isNotNull()), month_of().alias("month"))
        .groupBy("month", "initiative")
        .agg(F.sum("new_revenue").alias("total_revenue"))
    )


def revenue_rollup(clean: DataFrame) -> DataFrame:
    """Revenue per (engineer, initiative), per engineer and overall in one
    ROLLUP; ``level`` is 2, 1 and 0 for the three grains."""
    grouped = (
        kpi_elements(clean, "engineer")
        .rollup("engineer", "initiative")
        .agg(F.sum("new_revenue").alias("total_revenue"), F.grouping_id().alias("gid"))
    )
    level = F.when(F.col("gid") == 0, 2).when(F.col("gid") == 1, 1).otherwise(0)
    return grouped.select(level.cast("int").alias("level"), "engineer", "initiative", "total_revenue")


def engineer_revenue_rank(clean: DataFrame) -> DataFrame:
    """Named engineers ranked by total revenue; ties share a rank. The rank
    runs over one row per engineer."""
    totals = (
        kpi_elements(clean.where(F.col("engineer").isNotNull()), "engineer")
        .groupBy("engineer")
        .agg(F.sum("new_revenue").alias("total_revenue"))
        .where(F.col("total_revenue").isNotNull())
    )
    return totals.withColumn(
        "revenue_rank", F.rank().over(Window.orderBy(F.col("total_revenue").desc())).cast("int")
    )


def revenue_unknown_initiatives(clean: DataFrame, initiatives: DataFrame) -> DataFrame:
    """Initiative texts that match no catalog name exactly, with revenue."""
    per_text = revenue_by_initiative(clean).where(F.col("initiative").isNotNull())
    return per_text.join(initiatives.select("initiative"), "initiative", "left_anti")


def revenue_within_initiative_window(clean: DataFrame, initiatives: DataFrame) -> DataFrame:
    """Per catalog initiative: revenue dated inside its active period,
    outside it, and undated."""
    per_day = (
        kpi_elements(clean, "date")
        .groupBy("initiative", "date")
        .agg(F.sum("new_revenue").alias("revenue"))
    )
    catalog = initiatives.select("initiative", "started_on", "ended_on")
    joined = catalog.join(per_day, "initiative", "left")
    dated = F.col("date").isNotNull()
    inside = dated & (F.col("date") >= F.col("started_on")) & (
        F.col("ended_on").isNull() | (F.col("date") <= F.col("ended_on"))
    )
    return joined.groupBy("initiative").agg(
        F.sum(F.when(inside, F.col("revenue"))).alias("in_window"),
        F.sum(F.when(dated & ~inside, F.col("revenue"))).alias("out_of_window"),
        F.sum(F.when(~dated, F.col("revenue"))).alias("undated"),
    )


def initiative_revenue_per_hour(clean: DataFrame, initiatives: DataFrame) -> DataFrame:
    """Revenue, hours and revenue per hour of every catalog initiative. Names
    match without regard to case and surrounding spaces. A ticket row gives its
    hours once to each initiative it has elements for."""
    key = lambda name: F.lower(F.trim(name))
    names = F.array_distinct(F.transform("KPIs", lambda k: key(k["initiative"])))

    def revenue(name: Column) -> Column:
        own = F.filter("KPIs", lambda k: (key(k["initiative"]) == name) & k["new_revenue"].isNotNull())
        return F.when(F.size(own) > 0, F.aggregate(own, F.lit(0.0), lambda total, k: total + k["new_revenue"]))

    earned = clean.select("num_hours", F.inline(F.transform(names, lambda n: F.struct(n.alias("name"), revenue(n).alias("revenue")))))
    totals = earned.groupBy("name").agg(F.sum("revenue").alias("total_revenue"), F.sum("num_hours").alias("total_hours"))
    return initiatives.join(totals, key(F.col("initiative")) == F.col("name"), "left").select(
        "initiative",
        "total_revenue",
        "total_hours",
        F.when(F.col("total_hours") != 0, F.col("total_revenue") / F.col("total_hours")).alias("revenue_per_hour"),
    )
