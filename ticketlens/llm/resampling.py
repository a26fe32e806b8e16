"""Drawing the documents that look most like a target collection.

Words and runs of words are hashed into buckets. A bucket's gain says how much
more often the target has it than the corpus; a document's weight is the sum
of its gains. Adding Gumbel noise to the weights and taking the highest draws
documents without replacement in proportion to their importance. The noise is
a hash of the key, so reruns draw the same documents.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.llm import words as w
from ticketlens.llm.exchange import schema_of
from ticketlens.sources.sinks import stored

BUCKETS = 10_000
MIN_WORDS = 20
DRAWN_PERCENT = 10
SEED = 2024

#: ASCII characters other than digits and letters part words.
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _features(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every run of 1 to ``longest`` words, the text it stands
    in, and each text's number of words."""
    split = pc.split_pattern_regex(pc.ascii_lower(texts), _BETWEEN_WORDS)
    text_of = pc.list_parent_indices(split).to_numpy()
    encoded = pc.list_flatten(split).dictionary_encode()
    word, known = encoded.indices.to_numpy(), encoded.dictionary
    full = pc.binary_length(known).to_numpy()[word] > 0  # a separator at an end of a text leaves an empty word there
    word, text_of = word[full], text_of[full]
    spelled = [x.encode() for x in known.to_pylist()]
    crc = np.array([zlib.crc32(x) for x in spelled], np.uint32)
    run, start = word, np.arange(len(word))
    found, texts_of = [crc[run] % buckets], [text_of]
    for length in range(2, longest + 1):
        # A run and the word after it form the next longer run.
        inside = start + length - 1 < len(word)
        start, run = start[inside], run[inside]
        inside = text_of[start] == text_of[start + length - 1]
        start, run = start[inside], run[inside]
        pairs, run = np.unique(run.astype(np.int64) * len(spelled) + word[start + length - 1], return_inverse=True)
        before, after = np.divmod(pairs, max(len(spelled), 1))
        crc = np.array([zlib.crc32(b" " + spelled[b], int(crc[a])) for a, b in zip(before, after)], np.uint32)
        found.append(crc[run] % buckets)
        texts_of.append(text_of[start])
    return np.concatenate(found), np.concatenate(texts_of), np.bincount(text_of, minlength=len(texts))


def _slices(column: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    texts = column.cast(pa.large_string()).fill_null("")
    for low, high, _ in w.slices(texts, find=False):
        yield low, texts.slice(low, high - low)


def _count(longest: int, buckets: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(buckets, np.int64)
    for batch in batches:
        for _, texts in _slices(batch.column("text")):
            total += np.bincount(_features(texts, longest, buckets)[0], minlength=buckets)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])


def count_features(texts: DataFrame, longest: int = 2, buckets: int = BUCKETS) -> np.ndarray:
    """How often each bucket's features occur in the column ``text``: one
    number per bucket, added up on the executors."""
    counts = texts.select(F.col("text").cast("string").alias("text")).mapInArrow(
        partial(_count, longest, buckets), "bucket long, n long"
    )
    total = np.zeros(buckets, np.int64)
    for row in counts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row["bucket"]] = row["n"]
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's smoothed share of target and corpus, in
    whole thousandths."""
    whole, aimed, n = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array(
        [
            math.floor(1000 * math.log((t + 1) * (whole + n) / ((s + 1) * (aimed + n))))
            for s, t in zip(corpus.tolist(), target.tolist())
        ],
        np.int64,
    )


def _weigh(longest: int, gains: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, texts in _slices(batch.column("text")):
            found, text_of, n_words = _features(texts, longest, len(gains))
            order = np.argsort(text_of, kind="stable") if longest > 1 else slice(None)
            n_features = np.bincount(text_of, minlength=len(texts))
            bounds = np.concatenate([[0], np.cumsum(n_features)])
            sums = np.concatenate([[0], np.cumsum(gains.take(found[order]))])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").slice(low, len(texts)),
                    pa.array(n_words.astype(np.int64)),
                    pa.array(n_features.astype(np.int64)),
                    pa.array(np.diff(sums[bounds]).astype(np.int64)),
                ],
                names=["id", "n_words", "n_features", "weight"],
            )


def rank_highest(scored: DataFrame, percent: int) -> DataFrame:
    """Add ``rank`` to the rows with the highest ``score``: 1, 2, 3, ..., ties
    by ``id``; NULL for all rows below the given share. Rows are sorted by ranges
    of scores, and each range starts at the count of those before it."""
    order = [F.col("score").desc(), F.col("id").asc()]
    placed = stored(
        scored.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()),
        "ranges-of-scores",
    )
    # The upper bits of the place are the range, the lower ones the row in it.
    ranges = placed.groupBy(F.shiftright("place", 33).alias("range")).agg(F.count(F.lit(1)).alias("n"))
    starts = ranges.select(
        "range",
        (F.sum("n").over(Window.orderBy("range")) - F.col("n")).alias("before"),
        F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100).alias("drawn"),
    )
    rank = F.col("before") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return placed.join(starts, F.shiftright("place", 33) == F.col("range")).select(
        *scored.columns, F.when(rank <= F.col("drawn"), rank).alias("rank")
    )


def resample(
    docs: DataFrame,
    target: DataFrame,
    longest: int = 2,
    buckets: int = BUCKETS,
    percent: int = DRAWN_PERCENT,
    key: str = "doc_id",
    seed: int = SEED,
) -> DataFrame:
    """Every document's ``id``, ``n_words``, ``n_features``, ``weight``,
    ``score`` and, if it is drawn, ``rank``.

    ``percent`` of the documents with at least MIN_WORDS words are drawn. Words
    are compared without regard to ASCII case; texts that are NULL or have no
    words weigh 0. Repeated rows score alike and take one rank each; other
    columns are ignored."""
    rows = docs.select(docs[key].alias("id"), docs["text"].cast("string").alias("text"))
    gains = bucket_gains(count_features(rows, longest, buckets), count_features(target, longest, buckets))
    weighed = rows.mapInArrow(partial(_weigh, longest, gains), schema_of(rows, "id", "n_words long, n_features long, weight long"))
    digits = F.substring(F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string")), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("long") + F.lit(0.5)) / F.lit(float(1 << 32))
    noise = F.floor(-1000 * F.log(-F.log(share)))
    scored = stored(weighed.withColumn("score", F.col("weight") + noise), "importance-scores")
    long_enough = F.col("n_words") >= MIN_WORDS
    rest = scored.where(~long_enough).withColumn("rank", F.lit(None).cast("long"))
    return rank_highest(scored.where(long_enough), percent).unionByName(rest)
