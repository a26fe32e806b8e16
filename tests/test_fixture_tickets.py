"""The clean table, the keyed merge and the six questions on small
hand-written tickets read from line-delimited JSON."""

from __future__ import annotations

import datetime as dt
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ticketlens.operators import cleaning, profiling, questions
from ticketlens.sources import json_scan

# Six made-up dirty tickets covering every cleaning rule.
SIX_TICKETS = r"""
{"jira_ticket_id":1,"date":"2023-06-01","completed":"Yes","num_slack_messages":10,"num_hours":2.5,"engineer":"ALEX","ticket_description":"fix login","KPIs":[{"initiative":"Growth","new_revenue":100.5},{"initiative":"Churn","new_revenue":20.0}],"lines_per_repo":[{"A":100},{"B":50}]}
{"jira_ticket_id":"2","date":"2023-06-30T23:00:00","completed":true,"num_slack_messages":"12.7","num_hours":-4.0,"engineer":"alex","ticket_description":"tune caching","KPIs":[{"initiative":"Growth","new_revenue":9.5}],"lines_per_repo":[{"A":-5},{"A":20,"C":999}]}
{"jira_ticket_id":3,"date":"2023-07-01","completed":"y","num_slack_messages":"n/a","num_hours":8.0,"engineer":"dana LEE","ticket_description":"add indexing","KPIs":[],"lines_per_repo":[{"A":30},{"B":100}]}
{"jira_ticket_id":4,"date":"06/15/2023","completed":"No","num_slack_messages":7,"num_hours":2.0,"engineer":"o'NEIL","ticket_description":null,"KPIs":[{"initiative":null,"new_revenue":5.0},{"initiative":"Churn","new_revenue":null}],"lines_per_repo":[]}
{"jira_ticket_id":5,"date":"2023-6-9","completed":null,"num_slack_messages":99,"num_hours":"5.5","engineer":null,"ticket_description":"docs","KPIs":[{"initiative":"Growth","new_revenue":1.0}],"lines_per_repo":[{"C":0}]}
{"jira_ticket_id":6,"date":"2023-06-10","completed":"TRUE","num_slack_messages":3,"num_hours":null,"engineer":"O'neil","ticket_description":"","KPIs":null,"lines_per_repo":null}
""".strip()


@pytest.fixture(scope="module")
def raw(spark):
    folder = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    (folder / "tickets.jsonl").write_text(SIX_TICKETS + "\n")
    return json_scan(spark, str(folder / "tickets.jsonl"))


@pytest.fixture(scope="module")
def clean(raw):
    return cleaning.clean_tickets(raw)


def test_inferred_schema_needs_cleaning(raw):
    assert raw.schema["completed"].dataType.simpleString() == "string"
    assert raw.schema["lines_per_repo"].dataType.simpleString() == "array<struct<A:bigint,B:bigint,C:bigint>>"


def test_clean_rows(clean):
    rows = {r["jira_ticket_id"]: r for r in clean.collect()}
    d = dt.date
    assert [rows[i]["date"] for i in range(1, 7)] == [d(2023, 6, 1), d(2023, 6, 30), d(2023, 7, 1), None, d(2023, 6, 9), d(2023, 6, 10)]
    assert [rows[i]["completed"] for i in range(1, 7)] == [True, True, False, False, None, True]
    assert [rows[i]["num_slack_messages"] for i in range(1, 7)] == [10, 12, None, 7, 99, 3]
    assert [rows[i]["num_hours"] for i in range(1, 7)] == [2.5, 4.0, 8.0, 2.0, 5.5, None]
    assert [rows[i]["engineer"] for i in range(1, 7)] == ["Alex", "Alex", "Dana Lee", "O'neil", None, "O'neil"]
    assert [rows[i]["lines_per_repo"] for i in range(1, 7)] == [
        [{"A": 100}, {"B": 50}],
        [{"A": 20}],
        [{"A": 30}, {"B": 100}],
        None,
        [],
        None,
    ]
    assert clean.columns == [
        "jira_ticket_id", "date", "completed", "num_slack_messages", "num_hours",
        "engineer", "ticket_description", "KPIs", "lines_per_repo",
    ]


def test_cleaning_is_one_projection(clean):
    plan = clean._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_questions(clean):
    assert profiling.count_unique(clean, "jira_ticket_id").first()[0] == 6
    assert sorted(r[0] for r in questions.longest_description(clean).collect()) == ["add indexing", "tune caching"]
    assert sorted(r[0] for r in questions.repo_with_most_lines(clean).collect()) == ["A", "B"]
    assert [tuple(r) for r in questions.max_messages_per_engineer(clean).collect()] == [
        ("Alex", 12), ("Dana Lee", None), ("O'neil", 7)
    ]
    assert [tuple(r) for r in questions.max_messages_per_engineer(clean, exclude_null=False).collect()][0] == (None, 99)
    june = ("2023-06-01", "2023-06-30")
    assert questions.mean_hours(clean, *june).first()[0] == 3.25
    assert questions.mean_hours(clean, *june, ignore_null_engineers=False).first()[0] == 4.0
    assert questions.mean_hours(clean, *june, filter_null_dates=False).first()[0] == pytest.approx(2.8333333333333335)
    assert questions.mean_hours(clean, *june, filter_null_dates=False, ignore_null_engineers=False).first()[0] == 3.5
    assert questions.mean_hours(clean, "2030-01-01", "2030-01-31").first()[0] is None
    assert questions.completed_lines_for_repo(clean, "A").first()[0] == 120
    assert questions.completed_lines_for_repo(clean, "Z").first()[0] is None


def test_revenue_nesting_and_order(clean):
    asc = [(r["engineer"], [tuple(k) for k in r["KPIs"]]) for r in questions.revenue_by_engineer_initiative(clean).collect()]
    assert asc == [
        ("Alex", [("Churn", 20.0), ("Growth", 110.0)]),
        ("O'neil", [(None, 5.0), ("Churn", None)]),
    ]
    desc = questions.revenue_by_engineer_initiative(clean, initiatives_ascending=False, engineers_ascending=False).collect()
    assert [r["engineer"] for r in desc] == ["O'neil", "Alex"]
    assert [tuple(k) for k in desc[0]["KPIs"]] == [("Churn", None), (None, 5.0)]
    with_null = questions.revenue_by_engineer_initiative(clean, filter_null_engineers=False).collect()
    assert with_null[0]["engineer"] is None and [tuple(k) for k in with_null[0]["KPIs"]] == [("Growth", 1.0)]


def test_longest_description_of_empty_input(clean):
    assert questions.longest_description(clean.where(F.lit(False))).count() == 0


def test_same_answers_after_repartition(clean):
    shuffled = clean.repartition(5, "engineer")
    assert questions.max_messages_per_engineer(shuffled).collect() == questions.max_messages_per_engineer(clean).collect()
    assert questions.revenue_by_engineer_initiative(shuffled).collect() == questions.revenue_by_engineer_initiative(clean).collect()


def test_documented_types(raw):
    narrow = cleaning.clean_tickets(raw, narrow_types=True)
    assert narrow.schema["KPIs"].dataType.simpleString() == "array<struct<initiative:string,new_revenue:float>>"
    assert narrow.schema["lines_per_repo"].dataType.simpleString() == "array<map<string,int>>"


# Duplicate and NULL ids, made up for the keyed merge.
DUPLICATES = r"""
{"jira_ticket_id":1,"ticket_description":"a","lines_per_repo":[{"A":1}]}
{"jira_ticket_id":1,"ticket_description":"b","lines_per_repo":[{"B":2}]}
{"jira_ticket_id":null,"ticket_description":"c","lines_per_repo":[{"A":4}]}
""".strip()


def test_keyed_merge(spark):
    folder = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    (folder / "dups.jsonl").write_text(DUPLICATES + "\n")
    raw = json_scan(spark, str(folder / "dups.jsonl"))
    for c in ("date", "completed", "num_slack_messages", "num_hours", "engineer"):
        raw = raw.withColumn(c, F.lit(None).cast("string"))
    raw = raw.withColumn("KPIs", F.lit(None).cast("array<struct<initiative:string,new_revenue:double>>"))
    alone = {r["ticket_description"]: r["lines_per_repo"] for r in cleaning.clean_tickets(raw).collect()}
    assert alone == {"a": [{"A": 1}], "b": [{"B": 2}], "c": [{"A": 4}]}
    merged = [(r["jira_ticket_id"], r["ticket_description"], r["lines_per_repo"]) for r in cleaning.clean_tickets(raw, merge_by_key=True).collect()]
    as_sets = sorted(
        repr((i, d, sorted(tuple(m.items())[0] for m in ls) if ls is not None else None)) for i, d, ls in merged
    )
    assert as_sets == sorted(
        repr(row)
        for row in [
            (1, "a", [("A", 1), ("B", 2)]),
            (1, "b", [("A", 1), ("B", 2)]),
            (None, "c", None),
            (None, None, [("A", 4)]),
        ]
    )
    assert len(merged) == 4
    lists = {r[0]: r[1] for r in cleaning.merge_entries_by_key(cleaning.clean_tickets(raw)).collect()}
    assert sorted(tuple(m.items())[0] for m in lists[1]) == [("A", 1), ("B", 2)]
    assert lists[None] == [{"A": 4}]


def test_json_source_keeps_broken_lines(spark):
    from pyspark.sql.types import StringType, StructField, StructType

    from ticketlens.schema import RAW_TICKET_SCHEMA

    folder = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    broken = '{"jira_ticket_id": "9", "date": '  # made-up truncated line
    (folder / "mixed.jsonl").write_text(SIX_TICKETS.splitlines()[0] + "\n" + broken + "\n")
    schema = StructType(RAW_TICKET_SCHEMA.fields + [StructField("_corrupt_record", StringType())])
    rows = json_scan(spark, str(folder / "mixed.jsonl"), schema).collect()
    assert len(rows) == 2
    good, bad = sorted(rows, key=lambda r: r["_corrupt_record"] is not None)
    assert good["jira_ticket_id"] == "1" and good["_corrupt_record"] is None
    assert bad["jira_ticket_id"] is None and bad["_corrupt_record"] == broken
    clean = cleaning.clean_tickets(json_scan(spark, str(folder / "mixed.jsonl"), schema))
    assert clean.count() == 2
