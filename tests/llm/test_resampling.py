"""Importance resampling against a plain computation, on made-up rows."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from ticketlens.llm import resampling


def buckets_of(text, longest, n):
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = [" ".join(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]
    return len(words), [zlib.crc32(r.encode()) % n for r in runs]


@pytest.mark.parametrize("longest", [1, 2, 3])
def test_weights_and_ranks(spark, longest):
    texts = [None, "", " -- ", "Jo says: jo, JO!", "é漢 " * 30, "x" * 100_000] + [
        " ".join(f"w{(i * k) % 17}" for k in range(15 + i % 20)) + "." * (i % 3) for i in range(60)
    ]
    rows = list(enumerate(texts)) + [(70, texts[40]), (71, texts[40])]
    aim = ["w1 w2 w3 w4", "w5, w6", None]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, weight int").repartition(3)
    target = spark.createDataFrame([(t,) for t in aim], "text string")
    got = {r.id: r for r in resampling.resample(docs, target, longest=longest, buckets=50, percent=30).collect()}

    all_of = Counter(b for _, t in rows for b in buckets_of(t, longest, 50)[1])
    aimed = Counter(b for t in aim for b in buckets_of(t, longest, 50)[1])
    gain = lambda b: math.floor(
        1000 * math.log((aimed[b] + 1) * (all_of.total() + 50) / ((all_of[b] + 1) * (aimed.total() + 50)))
    )
    scores = {}
    for i, text in rows:
        n_words, found = buckets_of(text, longest, 50)
        noise = (int(hashlib.sha256(b"2024:%d" % i).hexdigest()[:8], 16) + 0.5) / 4294967296
        weight = sum(map(gain, found))
        scores[i] = weight + math.floor(-1000 * math.log(-math.log(noise)))
        assert (got[i].n_words, got[i].n_features, got[i].weight, got[i].score) == (n_words, len(found), weight, scores[i])
    long_enough = sorted((i for i in scores if got[i].n_words >= 20), key=lambda i: (-scores[i], i))
    drawn = {i: place for place, i in enumerate(long_enough[: 30 * len(long_enough) // 100], 1)}
    assert {i: r.rank for i, r in got.items() if r.rank} == drawn


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(docs, docs).count() == 0
    one = spark.createDataFrame([(None, None)], "doc_id long, text string")
    assert [tuple(r)[1:4] for r in resampling.resample(one, docs).collect()] == [(0, 0, 0)]
