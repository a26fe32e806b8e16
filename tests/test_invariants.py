"""Invariants of the clean table on the given tables."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.conftest import data_root
from ticketlens.operators.cleaning import clean_tickets, merge_lines_by_key
from ticketlens.sources import read_tickets


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cleaning_keeps_every_row(spark, folder):
    raw = read_tickets(spark, str(data_root() / folder))
    assert clean_tickets(raw).count() == raw.count()


def test_merge_changes_nothing_for_unique_ids(spark, sf001):
    clean = clean_tickets(read_tickets(spark, sf001))
    # Keep ids that occur exactly once, so the keyed merge has nothing to add.
    once = (
        clean.where(F.col("jira_ticket_id").isNotNull())
        .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("jira_ticket_id")))
        .where(F.col("n") == 1)
        .drop("n")
    )
    merged = merge_lines_by_key(once)

    def sorted_lists(rows):
        out = []
        for r in rows:
            r = list(r)
            if r[-1] is not None:
                r[-1] = sorted(tuple(m.items())[0] for m in r[-1])
            out.append(tuple(r))
        return out

    assert once.count() > 0
    assert_same_rows(sorted_lists(merged.collect()), sorted_lists(once.collect()), "merge on unique ids")
