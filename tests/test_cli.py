"""The command-line entry point lists the jobs and runs one."""

from __future__ import annotations

import tempfile

from ticketlens.__main__ import available_jobs, main


def test_lists_jobs(capsys):
    main(["--list"])
    listed = capsys.readouterr().out.split()
    assert "mean_hours" in listed and "feed_to_clean_tickets" in listed
    assert listed == sorted(available_jobs())


def test_runs_one_job(spark, sf0001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/mean_hours"
    main(["mean_hours", sf0001, out, "--format", "parquet"])
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 1 and rows[0]["mean_hours"] is not None
