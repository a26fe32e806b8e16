"""Mixing the sources of a corpus to target weights.

Each source gets a share of the mix by its weight. Its documents are ordered
by a random key, and the mix takes whole passes over them and then the first
words in this order, up to the rest of the budget. The place of that cut is found with
prefix sums: first over ranges of keys, then inside the one range where the
budget ends. A document's part in the mix then follows from its own key, so
nothing but one small row per source is joined to the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.sources.sinks import stored

WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
#: Keys are cut into 2**RANGE_BITS ranges.
RANGE_BITS = 14


def count_words(text: str) -> Column:
    """Runs of characters other than space and ASCII control spaces; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _keyed(docs: DataFrame, key: str, source: str, seed: int) -> DataFrame:
    return docs.withColumn("mix_source", docs[source].cast("string")).withColumn(
        "mix_key", F.struct(F.xxhash64(docs[key], F.lit(seed)).alias("random"), docs[key].alias("id"))
    )


def _targets(sizes: DataFrame, share: float) -> DataFrame:
    """Words that each source gives to the mix.

    Weights repeat over the sources in code-point order, NULL last. A source
    stops at MAX_EPOCHS times its size; what it can't give goes to the others
    by weight. That makes each target the smaller of this limit and the
    source's weight times one common level. Sources are taken in the order in
    which they reach their limit, and the level is fixed at the first one
    that doesn't. There is one row per source here."""
    all_rows = Window.partitionBy()
    by_name = Window.orderBy(F.col("mix_source").asc_nulls_last())
    weights = F.array(*map(F.lit, WEIGHTS))
    rows = (
        sizes.withColumn("weight", F.element_at(weights, F.pmod(F.row_number().over(by_name) - 1, F.lit(len(WEIGHTS))) + 1))
        .withColumn("limit", F.lit(float(MAX_EPOCHS)) * F.col("source_size"))
        .withColumn("limit_level", F.col("limit") / F.col("weight"))
    )
    filled = Window.orderBy("limit_level", F.col("mix_source").asc_nulls_last())
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    after = filled.rowsBetween(0, Window.unboundedFollowing)
    budget = share * F.sum("source_size").over(all_rows) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    rows = rows.withColumn("level", budget / F.sum("weight").over(after))
    open_level = F.min(F.when(F.col("level") <= F.col("limit_level"), F.struct("limit_level", "level"))).over(all_rows)
    target = F.least("limit", F.coalesce(open_level["level"] * F.col("weight"), F.col("limit")))
    return rows.select("mix_source", "source_size", target.alias("target"))


def plan_mix(sized: DataFrame, share: float) -> DataFrame:
    """One row per source: size, target, full passes, and the key of the
    document where the mix ends, with the words it still gives. Documents before
    it are taken once more. ``sized`` has mix_source, mix_key and size."""
    ranges = stored(
        sized.groupBy("mix_source", F.shiftright("mix_key.random", 64 - RANGE_BITS).alias("range")).agg(
            F.sum("size").alias("words")
        ),
        "mix-ranges",
    )
    sizes = ranges.groupBy("mix_source").agg(F.sum("words").alias("source_size"))
    full = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = stored(
        _targets(sizes, share)
        .withColumn("epochs", full.cast("long"))
        .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
        .withColumnRenamed("mix_source", "of"),
        "mix-targets",
    )
    same = F.col("mix_source").eqNullSafe(F.col("of"))
    in_order = Window.partitionBy("mix_source").orderBy("range")
    last_range = (
        ranges.withColumn("end", F.sum("words").over(in_order))
        .join(targets.select("of", "rest"), same)
        .where((F.col("end") > F.col("rest")) & (F.col("end") - F.col("words") <= F.col("rest")))
        .select("of", F.col("range").alias("last"), (F.col("end") - F.col("words")).alias("start"), "rest")
    )
    in_range = Window.partitionBy("mix_source").orderBy("mix_key").rowsBetween(Window.unboundedPreceding, 0)
    crossing = (
        sized.join(
            stored(last_range, "mix-last-range"),
            same & (F.shiftright("mix_key.random", 64 - RANGE_BITS) == F.col("last")),
        )
        .withColumn("end", F.col("start") + F.sum("size").over(in_range))
        .where(F.col("end") > F.col("rest"))
        .groupBy("of")
        .agg(F.min(F.struct("mix_key", F.round(F.col("rest") - F.col("end") + F.col("size")).cast("long").alias("part"))).alias("cut"))
        .withColumnRenamed("of", "cut_of")
    )
    joined = targets.join(crossing, F.col("of").eqNullSafe(F.col("cut_of")), "left")
    return stored(joined.select("of", "source_size", "target", "epochs", "cut"), "mix-plan")


def _copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    joined = rows.join(plan, F.col("mix_source").eqNullSafe(F.col("of")))
    once_more = F.coalesce(F.col("mix_key") < F.col("cut.mix_key"), F.lit(False)).cast("long")
    at_cut = F.when(F.col("mix_key") == F.col("cut.mix_key"), F.col("cut.part"))
    return joined.withColumn("copies", F.col("epochs") + once_more).withColumn("part", F.coalesce(at_cut, F.lit(0)))


def mix_sizes(docs: DataFrame, share: float = 1.0, key: str = "doc_id", source: str = "source", seed: int = 0) -> DataFrame:
    """How much of each document the mix takes: ``id``, ``size`` in words,
    ``source_size`` and ``target`` of its source, ``copies``, how often the
    whole document is in the mix, and ``part``, how many of its first words
    come on top; only the document where a source's budget ends has a part.

    ``share`` is the mix's size as a share of all words. A NULL source is a
    source of its own, a NULL text has no words, and rows that repeat a key
    are taken alike. Reruns agree."""
    sized = _keyed(docs.select(key, source, "text"), key, source, seed).select(
        "mix_source", "mix_key", count_words("text").alias("size")
    )
    sized = stored(sized, "mix-sizes")
    return _copies(sized, plan_mix(sized, share)).select(
        F.col("mix_key.id").alias("id"), "size", "source_size", "target", "copies", "part"
    )


def mix_documents(docs: DataFrame, share: float = 1.0, key: str = "doc_id", source: str = "source", seed: int = 0) -> DataFrame:
    """The mix itself: every document as often as the mix takes it, with the
    columns of ``docs``. The document where a source's budget ends comes once
    more with its first words only; ``n_chars``, if there, then counts those."""
    slim = _keyed(docs.select(key, source, "text"), key, source, seed)
    sized = stored(slim.select("mix_source", "mix_key", count_words("text").alias("size")), "mix-sizes")
    rows = _keyed(docs.select(F.struct("*").alias("doc"), key, source), key, source, seed).select("doc", "mix_source", "mix_key")
    taken = _copies(rows, plan_mix(sized, share))
    words = F.regexp_extract_all("doc.text", F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    first_words = F.array_join(F.slice(words, F.lit(1), F.col("part").cast("int")), "")
    # One entry per copy: NULL for the whole text.
    whole = F.array_repeat(F.lit(None).cast("string"), F.col("copies").cast("int"))
    entries = F.when(F.col("part") > 0, F.concat(whole, F.array(first_words))).otherwise(whole)
    copies = taken.select("doc", F.explode(entries).alias("cut_text"))
    text = F.coalesce("cut_text", "doc.text")
    anew = {"text": text}
    if "n_chars" in docs.columns:
        anew["n_chars"] = F.when(F.col("cut_text").isNull(), F.col("doc.n_chars")).otherwise(F.length("cut_text"))
    return copies.select(*(anew.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns))
