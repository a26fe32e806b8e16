"""Distinct counts and percentiles per engineer.

All are mergeable aggregates: theta sketches, quantile summaries,
and for exact percentiles a value-to-count map, whose size follows the
number of distinct values rather than rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_tickets_per_engineer(clean: DataFrame, log_size: int = 14) -> DataFrame:
    """Distinct ids per engineer from theta sketches of up to 2**log_size
    hashes: exact up to that many ids, within about 1% beyond."""
    return (
        clean.where(F.col("jira_ticket_id").isNotNull() & F.col("engineer").isNotNull())
        .groupBy("engineer")
        .agg(F.theta_sketch_estimate(F.theta_sketch_agg("jira_ticket_id", log_size)).alias("approx_tickets"))
    )


def _hours_rows(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("num_hours").isNotNull() & F.col("engineer").isNotNull())


def approx_hours_quantiles_per_engineer(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of hours from a quantile summary
    with rank error at most n / ``accuracy``."""
    q = F.percentile_approx("num_hours", [0.5, 0.9, 0.99], accuracy)
    return (
        _hours_rows(clean)
        .groupBy("engineer")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "engineer",
            "n",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def hours_percentiles_per_engineer(clean: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of hours (linear interpolation at
    p * (n - 1))."""
    q = F.percentile(F.col("num_hours").cast("double"), [0.5, 0.9])
    return (
        _hours_rows(clean)
        .groupBy("engineer")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("engineer", "n", F.col("q")[0].alias("median_hours"), F.col("q")[1].alias("p90_hours"))
    )
