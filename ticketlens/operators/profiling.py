"""Profiling the raw and clean ticket tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.functions import clean_date, clean_flag, clean_hours, clean_int, clean_name
from ticketlens.operators.cleaning import clean_columns
from ticketlens.schema import CLEAN_COLUMNS


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """The distinct values of one column, NULL included."""
    return df.select(column).distinct()


def count_unique(df: DataFrame, column: str, output: str = "unique_tickets") -> DataFrame:
    """Number of distinct values of ``column``, NULL counting as one value
    (unlike ``count_distinct``). One row; the distinct step is a partial
    aggregation, so no single task sees every row."""
    return df.select(column).distinct().agg(F.count(F.lit(1)).alias(output))


def column_null_profile(raw: DataFrame) -> DataFrame:
    """Per ticket column: rows, NULLs before and after cleaning, and values
    the cleaning turned into NULL. One pass over the raw table."""
    clean = clean_columns(raw)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in CLEAN_COLUMNS:
        raw_null = F.col(c).isNull()
        clean_null = clean[c].isNull()
        aggs += [
            F.count_if(raw_null).alias(f"{c}__raw"),
            F.count_if(clean_null).alias(f"{c}__clean"),
            F.count_if(~raw_null & clean_null).alias(f"{c}__coerced"),
        ]
    totals = raw.agg(*aggs)
    stacked = ", ".join(
        f"'{c}', `{c}__raw`, `{c}__clean`, `{c}__coerced`" for c in CLEAN_COLUMNS
    )
    return totals.selectExpr(
        f"stack({len(CLEAN_COLUMNS)}, {stacked}) AS (column_name, raw_nulls, clean_nulls, coerced_to_null)",
        "rows",
    ).select("column_name", "rows", "raw_nulls", "clean_nulls", "coerced_to_null")


def quarantine_bad_values(
    raw: DataFrame, columns: tuple[str, ...] = ("jira_ticket_id", "date", "num_slack_messages", "num_hours")
) -> DataFrame:
    """Every raw scalar that is not NULL but cleans to NULL, one row per bad
    value per ticket row."""
    clean = clean_columns(raw)
    bad = F.array(
        *[
            F.when(F.col(c).isNotNull() & clean[c].isNull(), F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("raw_value")))
            for c in columns
        ]
    )
    return raw.select(
        F.col("jira_ticket_id").cast("string").alias("jira_ticket_id_raw"),
        F.inline(F.filter(bad, lambda s: s.isNotNull())),
    )


#: Readable forms per column that the cleaning rejects, and what they become.
REPAIRS = {
    "date": [(r"(\d{2})/(\d{2})/(\d{4})", "$3-$1-$2"), (r"(\d{4})(\d{2})(\d{2})", "$1-$2-$3")],
    "jira_ticket_id": [(r"TCK-(\d+)", "$1")],
    "num_hours": [(r"~(\d+(?:\.\d+)?)", "$1"), (r"(\d+(?:\.\d+)?)h", "$1"), (r"(\d+),(\d+)", "$1.$2")],
}
_READERS = {"date": clean_date, "jira_ticket_id": clean_int, "num_hours": clean_hours}


def repair_bad_values(raw: DataFrame) -> DataFrame:
    """Every distinct value that the cleaning can't read, with its number of
    rows and a ``repaired_value`` that it can, NULL where none is known. Each
    repair is cleaned again and kept only if that succeeds."""
    values = quarantine_bad_values(raw).groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))
    repaired = F.lit(None).cast("string")
    for column, forms in REPAIRS.items():
        for form, becomes in forms:
            whole = rf"^\s*{form}\s*$"
            found = F.regexp_replace("raw_value", whole, becomes)
            fits = (F.col("column_name") == column) & F.col("raw_value").rlike(whole) & _READERS[column](found).isNotNull()
            repaired = F.when(fits, found).otherwise(repaired)
    return values.withColumn("repaired_value", repaired)


def flag_value_profile(raw: DataFrame) -> DataFrame:
    """Every raw spelling of the done flag, its row count and clean value."""
    return (
        raw.groupBy(F.col("completed").alias("completed_raw"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("completed", clean_flag("completed_raw"))
    )


def engineer_name_variants(raw: DataFrame) -> DataFrame:
    """Per cleaned engineer name: the distinct raw spellings and row count.

    Rows first collapse to (raw spelling, count), so the per-name list only
    holds distinct spellings, never rows.
    """
    spellings = (
        raw.where(F.col("engineer").isNotNull())
        .groupBy(F.col("engineer").alias("raw"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("engineer", clean_name("raw"))
    )
    return spellings.groupBy("engineer").agg(
        F.count(F.lit(1)).alias("variants"),
        F.sum("rows").alias("rows"),
        F.sort_array(F.collect_list("raw")).alias("raw_spellings"),
    )


def repo_entry_anomalies(raw: DataFrame) -> DataFrame:
    """Raw repository elements that break the one-positive-field shape:
    no field set, several fields set, or one field set to 0 or less."""
    fields = raw.schema["lines_per_repo"].dataType.elementType.names
    elements = raw.select(
        F.col("jira_ticket_id").cast("string").alias("jira_ticket_id_raw"),
        F.posexplode("lines_per_repo").alias("pos", "e"),
    )
    set_count = sum(F.col("e").getField(n).isNotNull().cast("int") for n in fields)
    single_value = F.coalesce(*[F.col("e").getField(n) for n in fields])
    issue = (
        F.when(set_count == 0, "no_field")
        .when(set_count >= 2, "several_fields")
        .when(single_value <= 0, "non_positive")
    )
    return (
        elements.select(
            "jira_ticket_id_raw",
            (F.col("pos") + 1).cast("int").alias("position"),
            issue.alias("issue"),
        )
        .where(F.col("issue").isNotNull())
    )


__all__ = [
    "distinct_values",
    "count_unique",
    "column_null_profile",
    "quarantine_bad_values",
    "repair_bad_values",
    "flag_value_profile",
    "engineer_name_variants",
    "repo_entry_anomalies",
]
