"""Queries whose result is not fixed by one SQL statement: checked against
brute-force computations, exact round trips or stated accuracy bounds."""

from __future__ import annotations

import collections
import json

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.conftest import duck_for
from ticketlens.operators.cleaning import clean_tickets
from ticketlens.plans import analytics, feed, tickets
from ticketlens.plans.reference_sql import with_clean
from ticketlens.sources import output_path, read_if_written, read_table, read_tickets, write_partitioned


def test_approx_distinct_within_five_percent(spark, sf001):
    got = {r[0]: r[1] for r in analytics.approx_distinct_tickets_per_engineer(spark, sf001).collect()}
    exact = dict(
        duck_for_dir(sf001).execute(
            with_clean(
                "SELECT engineer, count(DISTINCT jira_ticket_id) FROM clean "
                "WHERE engineer IS NOT NULL AND jira_ticket_id IS NOT NULL GROUP BY engineer"
            )
        ).fetchall()
    )
    assert got.keys() == exact.keys()
    for name, n in exact.items():
        assert abs(got[name] - n) <= max(0.05 * n, 1), name


def test_approx_quantiles_rank_error(spark, sf001):
    got = analytics.approx_hours_quantiles_per_engineer(spark, sf001).collect()
    hours = collections.defaultdict(list)
    clean = clean_tickets(read_tickets(spark, sf001)).where(F.col("engineer").isNotNull() & F.col("num_hours").isNotNull())
    for e, h in clean.select("engineer", "num_hours").collect():
        hours[e].append(h)
    assert {r["engineer"] for r in got} == set(hours)
    for r in got:
        xs = sorted(hours[r["engineer"]])
        n = len(xs)
        assert r["n"] == n
        for col, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = r[col]
            lo = sum(1 for x in xs if x < v)
            hi = sum(1 for x in xs if x <= v)
            # Some rank of the value must lie within 0.01 * n of p * n.
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1, (r["engineer"], col)


def duck_for_dir(path: str):
    from pathlib import Path

    return duck_for(Path(path))


def _infer(value):
    """Brute-force type of one JSON value, by the documented rules."""
    if value is None:
        return None
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, int):
        return "bigint" if -(2**63) <= value < 2**63 else "decimal"
    if isinstance(value, float):
        return "double"
    if isinstance(value, str):
        return "string"
    if isinstance(value, list):
        t = None
        for v in value:
            t = _merge(t, _infer(v))
        return ("array", t)
    fields: dict = {}
    for k, v in value.items():
        fields[k] = _merge(fields.get(k), _infer(v))
    return ("struct", fields)


def _merge(a, b):
    if a is None:
        return b
    if b is None or a == b:
        return a
    if isinstance(a, str) and isinstance(b, str) and {a, b} == {"bigint", "double"}:
        return "double"
    if isinstance(a, tuple) and isinstance(b, tuple) and a[0] == b[0] == "array":
        return ("array", _merge(a[1], b[1]))
    if isinstance(a, tuple) and isinstance(b, tuple) and a[0] == b[0] == "struct":
        keys = set(a[1]) | set(b[1])
        return ("struct", {k: _merge(a[1].get(k), b[1].get(k)) for k in keys})
    return "string"


def _ddl(t):
    if t is None:
        return "string"
    if isinstance(t, str):
        return t
    if t[0] == "array":
        return f"array<{_ddl(t[1])}>"
    return "struct<" + ",".join(f"{k}:{_ddl(v)}" for k, v in sorted(t[1].items())) + ">"


def test_inferred_keys_differ_by_case(spark):
    payloads = ['{"Date": 1, "date": "2024-01-01"}', '{"Date": 2.5, "o": {"A": true, "a": null}}']
    schema = feed.infer_schema(spark, spark.createDataFrame([(p,) for p in payloads], "payload string"))
    got = {f.name: f.dataType.simpleString() for f in schema.fields}
    assert got == {"Date": "double", "date": "string", "o": "struct<A:boolean,a:string>"}
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_only_a_missing_table_reads_as_none(spark, tmp_path):
    assert read_if_written(spark, str(tmp_path / "none")) is None
    assert read_if_written(spark, str(tmp_path)) is None
    (tmp_path / "broken.parquet").write_text("no Parquet file")
    with pytest.raises(Exception, match="(?i)footer|parquet"):
        read_if_written(spark, str(tmp_path))


def test_month_partitions_rewrite_only_present_months(spark, sf0001):
    clean = clean_tickets(read_tickets(spark, sf0001)).withColumn("month", F.date_format("date", "yyyy-MM"))
    path = output_path(spark, "month_rewrite_test")
    write_partitioned(clean, path, "month")
    first = spark.read.parquet(path)
    assert first.count() == clean.count()
    months = [r[0] for r in clean.select("month").distinct().where(F.col("month").isNotNull()).orderBy("month").collect()]
    target, untouched = months[0], months[1]
    # Rewrite one month with its rows doubled; every other month must stay.
    doubled = clean.where(F.col("month") == target).unionByName(clean.where(F.col("month") == target))
    write_partitioned(doubled, path, "month")
    after = spark.read.parquet(path)
    n = clean.where(F.col("month") == target).count()
    assert after.where(F.col("month") == target).count() == 2 * n
    assert after.where(F.col("month") == untouched).count() == clean.where(F.col("month") == untouched).count()
    assert after.where(F.col("month").isNull()).count() == clean.where(F.col("month").isNull()).count()


def test_feed_job_rerun_adds_nothing(spark, sf001):
    feed_rows = read_table(spark, sf001, "ticket_feed")
    table, quarantine = output_path(spark, "feed_rerun_table"), output_path(spark, "feed_rerun_quarantine")
    feed.ingest_feed(spark, feed_rows, table, quarantine)
    counts = (spark.read.parquet(table).count(), spark.read.parquet(quarantine).count())
    assert counts[0] > 0 and counts[1] > 0
    feed.ingest_feed(spark, feed_rows, table, quarantine)
    assert (spark.read.parquet(table).count(), spark.read.parquet(quarantine).count()) == counts


def _as_multisets(records):
    out = []
    for r in records:
        r = list(r)
        r[-1] = None if r[-1] is None else sorted(json.dumps(m, sort_keys=True) for m in r[-1])
        out.append(tuple(r))
    return out


MERGED_LISTS_SQL = with_clean(
    "SELECT jira_ticket_id, flatten(list(lines_per_repo)) AS lines_per_repo FROM clean "
    "WHERE lines_per_repo IS NOT NULL GROUP BY jira_ticket_id"
)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merge_entries_by_key_as_multisets(spark, folder):
    from tests.conftest import data_root

    tables = data_root() / folder
    got = tickets.merge_entries_by_key(spark, str(tables)).collect()
    expected = duck_for(tables).execute(MERGED_LISTS_SQL).fetchall()
    assert_same_rows(_as_multisets(got), _as_multisets(expected), "merge_entries_by_key")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clean_tickets_merged_as_multisets(spark, folder):
    from tests.conftest import data_root

    tables = data_root() / folder
    got = tickets.clean_tickets_merged(spark, str(tables)).collect()
    sql = with_clean(
        "SELECT c.jira_ticket_id, c.date, c.completed, c.num_slack_messages, c.num_hours, c.engineer, "
        "c.ticket_description, c.KPIs, CASE WHEN c.jira_ticket_id IS NOT NULL THEN m.lines_per_repo END "
        "FROM clean c LEFT JOIN merged m ON m.jira_ticket_id = c.jira_ticket_id "
        "UNION ALL SELECT NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, lines_per_repo FROM merged "
        "WHERE jira_ticket_id IS NULL",
        "merged AS (SELECT jira_ticket_id, flatten(list(lines_per_repo)) AS lines_per_repo FROM clean "
        "WHERE lines_per_repo IS NOT NULL GROUP BY jira_ticket_id)",
    )
    expected = duck_for(tables).execute(sql).fetchall()
    assert_same_rows(_as_multisets(got), _as_multisets(expected), "clean_tickets_merged")


def test_report_answers_all_six(spark, sf0001):
    questions = {r["question"] for r in tickets.ticket_questions_report(spark, sf0001).collect()}
    assert questions == {
        "longest_description",
        "repo_with_most_lines",
        "max_messages_per_engineer",
        "mean_hours",
        "completed_lines_for_repo",
        "revenue_by_engineer_initiative",
    }
