"""What each filter of a chain removes, in every order of the chain.

Filters overlap: what one removes depends on those before it. A document's
failures form a bit mask, so the whole corpus shrinks to at most 2**n counts
per part, from which the removals of every set of filters (coalition) follow.
The step of a filter in some order removes the difference of two coalitions.

A filter's fair share of all removals is its Shapley value: the least-squares
fit of one number per filter to all coalitions, weighted by the Shapley kernel
and forced to add up to the removals of the whole chain. Its normal equations
are the same for every part, so they are solved once, in exact fractions, and
the solution is applied to the counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.sources.sinks import stored

WORD = r"[^\x20\x09-\x0D]+"


def text_failures(text: Column) -> dict[str, Column]:
    """The text filters: A short, B repetitive, C many capitals, D symbols."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)).cast("long") < 50 * F.size(words).cast("long"),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")).cast("long") > 2 * F.length(text).cast("long"),
        "D": text.rlike("[#$%&*|]"),
    }


def failed_filters(docs: DataFrame, labels: DataFrame, part: str = "source", key: str = "doc_id") -> DataFrame:
    """One row per document: its ``part``, the bit mask ``fails`` of the filters
    A to E that it fails, and whether it is labelled ``good`` or ``toxic``.

    Filter E fails a document whose text a smaller key has too. Every text
    has one smallest key, so only these are joined back, by key: no task sees
    all copies of a text. NULL texts and parts count as empty; rows that
    repeat the smallest key pass E, as do rows without a key. A document with
    several label rows has every label that one of them gives."""
    text = F.coalesce(docs["text"].cast("string"), F.lit(""))
    bits = [F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(text_failures(F.col("text")).values())]
    rows = docs.select(
        docs[key].alias("id"), F.coalesce(docs[part].cast("string"), F.lit("")).alias("part"), text.alias("text")
    )
    judged = stored(
        rows.select("id", "part", sum(bits[1:], bits[0]).alias("fails"), F.unhex(F.sha2("text", 256)).alias("digest")),
        "filter-failures",
    )
    first = judged.groupBy("digest").agg(F.min("id").alias("first_id")).select("first_id", F.col("digest").alias("first_digest"))
    labelled = labels.groupBy(labels[key].alias("label_id")).agg(
        F.max(F.coalesce(labels["quality"] == 1, F.lit(False))).alias("good"),
        F.max(F.coalesce(labels["toxic"] == 1, F.lit(False))).alias("toxic"),
    )
    copied = F.col("first_id").isNull() & F.col("id").isNotNull()
    return (
        judged.join(first, (F.col("id") == F.col("first_id")) & (F.col("digest") == F.col("first_digest")), "left")
        .join(labelled, F.col("id") == F.col("label_id"), "left")
        .select(
            "part",
            (F.col("fails") + F.when(copied, 1 << len(bits)).otherwise(0)).alias("fails"),
            F.coalesce("good", F.lit(False)).alias("good"),
            F.coalesce("toxic", F.lit(False)).alias("toxic"),
        )
    )


def shapley_weights(n: int) -> list[list[int]]:
    """For each of ``n`` filters, the weights of all coalitions' removals in
    the filter's Shapley value, times ``n!``, which makes them whole.

    Solves the normal equations ``sum k(S) z z' phi + lambda = sum k(S) z v(S)``
    with ``sum phi = v(all)`` for every ``v`` at once: the right-hand side has
    one column per coalition."""
    everyone = (1 << n) - 1
    rows = [[Fraction(0)] * (n + 1 + (1 << n)) for _ in range(n + 1)]
    for coalition in range(1, everyone):
        size = coalition.bit_count()
        kernel = Fraction(n - 1, comb(n, size) * size * (n - size))
        members = [i for i in range(n) if coalition >> i & 1]
        for i in members:
            rows[i][n + 1 + coalition] += kernel
            for j in members:
                rows[i][j] += kernel
    for i in range(n):
        rows[i][n] = rows[n][i] = Fraction(1)
    rows[n][n + 1 + everyone] = Fraction(1)
    for i in range(n + 1):
        pivot = next(r for r in range(i, n + 1) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(n + 1):
            if r != i and rows[r][i]:
                factor = rows[r][i]
                rows[r] = [x - factor * y for x, y in zip(rows[r], rows[i])]
    return [[int(factorial(n) * x) for x in rows[i][n + 1 :]] for i in range(n)]


def audit_orders(failed: DataFrame, filters: Sequence[str], labels: Sequence[str] = ("good", "toxic")) -> DataFrame:
    """One row per part, order of ``filters`` and step, with what the step's
    filter does there. ``failed`` has ``part``, the bit mask ``fails`` (first
    filter lowest) and the boolean ``labels``.

    ``kept``, ``removed``: documents after this step and taken by it;
    ``redundant``: failing this filter, but removed earlier; ``unique_fails``:
    failing no other filter; ``<label>_lost``: removed documents with a label;
    ``shapley``: removals of this filter summed over all orders. An empty
    table has no parts and gives no rows."""
    n = len(filters)
    everyone = (1 << n) - 1
    counts = failed.groupBy("part", "fails").agg(
        F.count(F.lit(1)).alias("documents"), *(F.count_if(label).alias(label) for label in labels)
    )
    measures = ["documents", *labels]
    coalition = F.explode(F.sequence(F.lit(0), F.lit(everyone))).alias("coalition")
    hit = F.col("fails").bitwiseAND(F.col("coalition")) != 0
    removals = (
        counts.select("*", coalition)
        .groupBy("part", "coalition")
        .agg(F.sum("documents").alias("total"), *(F.sum(F.when(hit, F.col(m)).otherwise(0)).alias(m) for m in measures))
    )
    # Exactly one entry per coalition.
    per_part = removals.groupBy("part").agg(
        F.first("total").alias("total"), F.sort_array(F.collect_list(F.struct("coalition", *measures))).alias("by_coalition")
    )

    def removed(coalition: Column, measure: str = "documents") -> Column:
        return F.element_at("by_coalition", coalition + 1)[measure]

    shares = [
        sum((F.lit(weight) * removed(F.lit(c)) for c, weight in enumerate(weights) if weight), F.lit(0))
        for weights in shapley_weights(n)
    ]
    steps = []
    for order in permutations(range(n)):
        before = 0
        for step, i in enumerate(order, 1):
            steps.append(f"named_struct('filter_order', '{''.join(filters[j] for j in order)}', 'step', {step}, 'filter', {i}, 'own', {1 << i}, 'before', {before})")
            before |= 1 << i
    before, own = F.col("at.before"), F.col("at.own")
    after = before.bitwiseOR(own)
    taken = removed(after) - removed(before)
    return (
        per_part.select("part", "total", "by_coalition", F.array(*shares).alias("shares"))
        .select("*", F.explode(F.expr(f"array({', '.join(steps)})")).alias("at"))
        .select(
            "part",
            "at.filter_order",
            "at.step",
            (F.col("total") - removed(after)).alias("kept"),
            taken.alias("removed"),
            (removed(own) - taken).alias("redundant"),
            (removed(F.lit(everyone)) - removed(F.lit(everyone).bitwiseXOR(own))).alias("unique_fails"),
            *((removed(after, label) - removed(before, label)).alias(f"{label}_lost") for label in labels),
            F.element_at("shares", F.col("at.filter") + 1).alias("shapley"),
        )
    )
