"""Tickets over time: the current state from two sources, the backlog, and
what was known at the end of each month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.functions import roster_key
from ticketlens.operators.cleaning import clean_tickets
from ticketlens.operators.effort import month_of
from ticketlens.operators.feed import LINE_KEY, clean_lines, first_deliveries
from ticketlens.schema import CLEAN_COLUMNS

_SHARE = ["jira_ticket_id", "person"]


def current_tickets(raw: DataFrame, feed: DataFrame) -> DataFrame:
    """One clean ticket table from the export ``raw`` and the landed ``feed``,
    with the ``source`` of each row.

    An engineer's share of a ticket is named by clean id and engineer. The
    latest feed line of a share replaces its other lines and its export rows;
    equal export rows count once. Rows without an id or engineer belong to no
    share: they replace nothing and stay."""
    has_share = F.col("jira_ticket_id").isNotNull() & F.col("person").isNotNull()
    lines = clean_lines(first_deliveries(feed), keep=("first_arrived_at",)).withColumn("person", roster_key("engineer"))
    latest = (
        lines.where(has_share)
        .groupBy(*_SHARE)
        .agg(F.max_by(F.struct(*CLEAN_COLUMNS), F.struct("first_arrived_at", *LINE_KEY)).alias("line"))
    )
    from_feed = latest.select("line.*").union(lines.where(~has_share).select(*CLEAN_COLUMNS))
    exported = clean_tickets(raw.select(*CLEAN_COLUMNS).distinct()).withColumn("person", roster_key("engineer"))
    # The shares need no payload. Rows without one match nothing, and adaptive
    # execution splits them if they are many.
    rest = exported.join(lines.where(has_share).select(*_SHARE).distinct(), _SHARE, "left_anti").select(*CLEAN_COLUMNS)
    with_source = lambda rows, name: rows.select(F.lit(name).alias("source"), *CLEAN_COLUMNS)
    return with_source(from_feed, "feed").union(with_source(rest, "tickets"))


def ticket_backlog_by_day(clean: DataFrame) -> DataFrame:
    """Tickets started, finished and still open, for every day on which one
    starts or finishes. A ticket starts on its earliest date and finishes on
    the earliest date of a completed row."""
    tickets = (
        clean.where(F.col("jira_ticket_id").isNotNull() & F.col("date").isNotNull())
        .groupBy("jira_ticket_id")
        .agg(F.min("date").alias("start"), F.min(F.when(F.col("completed"), F.col("date"))).alias("finish"))
    )
    event = lambda day, started, finished: F.struct(
        F.col(day).alias("date"), F.lit(started).cast("long").alias("started"), F.lit(finished).cast("long").alias("finished")
    )
    days = (
        tickets.select(F.inline(F.array(event("start", 1, 0), event("finish", 0, 1))))
        .where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(F.sum("started").alias("started"), F.sum("finished").alias("finished"))
    )
    # One row per calendar day, however many tickets there are.
    balance = F.sum(F.col("started") - F.col("finished")).over(Window.orderBy("date"))
    return days.withColumn("open_tickets", balance)


def month_end_restatement(feed: DataFrame) -> DataFrame:
    """Lines and hours per work month: those that had arrived when the month
    ended (UTC), and all."""
    lines = clean_lines(first_deliveries(feed), keep=("first_arrived_at",)).where(F.col("date").isNotNull())
    close = F.unix_date(F.add_months(F.trunc("date", "month"), 1)).cast("long") * 86_400_000_000
    in_time = F.unix_micros("first_arrived_at") < close
    return lines.groupBy(month_of("date").alias("month")).agg(
        F.count_if(in_time).alias("lines_at_close"),
        F.count(F.lit(1)).alias("lines_final"),
        F.sum(F.when(in_time, F.col("num_hours"))).alias("hours_at_close"),
        F.sum("num_hours").alias("hours_final"),
    )
