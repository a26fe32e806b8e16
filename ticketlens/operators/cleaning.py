"""Cleaning raw tickets into the typed nine-column table.

``clean_tickets`` is one projection over the raw rows: no shuffle, no
filter, no Python. The keyed merge of repository entries is a separate,
opt-in step because it needs a shuffle by ticket id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ticketlens.functions import (
    clean_date,
    clean_flag,
    clean_hours,
    clean_int,
    clean_name,
    entries_of,
    lines_to_maps,
    narrow_kpis,
    narrow_lines,
)
from ticketlens.schema import CLEAN_COLUMNS


def _as_text(df: DataFrame, name: str) -> Column:
    """A raw scalar as text; numbers from an inferring reader become their
    string form so one rule covers both."""
    c = F.col(name)
    return c if isinstance(df.schema[name].dataType, StringType) else c.cast("string")


def clean_columns(raw: DataFrame) -> dict[str, Column]:
    """Clean expressions for the nine ticket columns, keyed by name."""
    return {
        "jira_ticket_id": clean_int(_as_text(raw, "jira_ticket_id")),
        "date": clean_date(_as_text(raw, "date")),
        "completed": clean_flag(_as_text(raw, "completed")),
        "num_slack_messages": clean_int(_as_text(raw, "num_slack_messages")),
        "num_hours": clean_hours(_as_text(raw, "num_hours")),
        "engineer": clean_name(_as_text(raw, "engineer")),
        "ticket_description": F.col("ticket_description"),
        "KPIs": F.col("KPIs"),
        "lines_per_repo": lines_to_maps(
            F.col("lines_per_repo"), raw.schema["lines_per_repo"].dataType
        ),
    }


def clean_tickets(
    raw: DataFrame,
    *,
    merge_by_key: bool = False,
    narrow_types: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """The clean ticket table: one row per raw row, columns in standard order.

    ``keep`` names raw columns to carry in front of the clean ones (for
    example ``file_name``). ``merge_by_key`` gives every row of an id all of
    that id's repository entries; ``narrow_types`` casts the nested numbers to
    the documented 32-bit types.
    """
    exprs = clean_columns(raw)
    clean = raw.select(*keep, *[exprs[c].alias(c) for c in CLEAN_COLUMNS])
    if merge_by_key:
        clean = merge_lines_by_key(clean)
    if narrow_types:
        clean = clean.withColumns(
            {"KPIs": narrow_kpis("KPIs"), "lines_per_repo": narrow_lines("lines_per_repo")}
        )
    return clean


def conform_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Select ``columns`` in that order and drop the rest; an empty or missing
    list means the nine clean columns."""
    return df.select(*(list(columns) if columns else CLEAN_COLUMNS))


def sorted_entries(lists: Column) -> Column:
    """Concatenate a list of entry lists and order the entries by repository
    then lines, as one-entry maps; maps cannot be sorted directly, so they
    are sorted as (key, value) structs and turned back."""
    entries = F.array_sort(
        F.transform(entries_of(F.flatten(lists)), lambda e: F.struct(e.getField("repo").alias("key"), e.getField("lines").alias("value")))
    )
    return F.transform(entries, lambda e: F.map_from_entries(F.array(e)))


def merge_entries_by_key(clean: DataFrame, key: str = "jira_ticket_id", lines: str = "lines_per_repo") -> DataFrame:
    """One row per key, NULL being one, among rows that had any raw repository
    element, holding the concatenation of all their entries, ordered by
    repository then lines.

    A list holds all entries of its key and so must fit in one task. Where a
    key can have any number of rows, use ``count_entries_by_key``, which keeps
    the same information in flat rows."""
    with_lines = clean.where(F.col(lines).isNotNull())
    return with_lines.groupBy(key).agg(sorted_entries(F.collect_list(lines)).alias(lines))


def count_entries_by_key(clean: DataFrame, key: str = "jira_ticket_id", lines: str = "lines_per_repo") -> DataFrame:
    """How often each repository entry occurs per key, NULL being one key."""
    entries = clean.select(key, F.explode(entries_of(lines)).alias("entry"))
    return entries.groupBy(key, F.col("entry.repo").alias("repo"), F.col("entry.lines").alias("lines")).agg(
        F.count(F.lit(1)).alias("entries")
    )


def merge_lines_by_key(
    clean: DataFrame,
    key: str = "jira_ticket_id",
    lines: str = "lines_per_repo",
) -> DataFrame:
    """Give each row of a non-NULL key the entries of all rows with that key.

    Rows with a NULL key lose their entries; if any of them had raw elements,
    an extra row, NULL but for ``lines``, carries their concatenation. The NULL-key rows never enter the shuffle by
    key, so a hot NULL key cannot skew it; non-NULL keys take one shuffle (a
    window by key, no join).
    """
    columns = clean.columns
    by_key = Window.partitionBy(key)
    keyed = clean.where(F.col(key).isNotNull()).withColumn(
        lines,
        F.when(
            F.count(lines).over(by_key) > 0,
            sorted_entries(F.collect_list(lines).over(by_key)),
        ),
    )
    nulls = clean.where(F.col(key).isNull())
    unkeyed = nulls.withColumn(lines, F.lit(None).cast(clean.schema[lines].dataType))
    orphan_lists = merge_entries_by_key(nulls, key, lines).where(F.col(key).isNull())
    extra = orphan_lists.select(
        *[
            F.col(lines) if c == lines else F.lit(None).cast(clean.schema[c].dataType).alias(c)
            for c in columns
        ]
    )
    return keyed.select(columns).unionByName(unkeyed).unionByName(extra)
