"""Removing passages that repeat earlier ones word for word.

A window of WINDOW words is a repeat if the same words stand earlier, in a
document with a smaller id or further up in the same one. Every window holds
one of the non-overlapping blocks of half its length into which its document
is cut. So:

1. The blocks of all documents form an index, and every rolling window of a
   block's length probes it. Blocks found elsewhere are anchors.
2. Around each anchor, the windows that hold it are compared in full. Those
   that repeat run together to the longest exact repeats.

The first occurrence always stays. Windows are judged on the texts as given,
not on what is left of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm import words as w
from ticketlens.llm.exchange import bucket_count, bucket_of, pack, unpack
from ticketlens.sources.sinks import stored

WINDOW = 20
BLOCK = WINDOW // 2
_SLICE_BYTES = 4 << 20
#: In a slice of texts, a window met this often is taken for an anchor unseen,
#: so that no bucket grows with the number of its copies. This only adds
#: windows to the comparison that follows.
_COMMON = 32
_PACKED = "bucket int, key binary, doc binary"


def _groups(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by the keys, the last one first, and where a new value of the
    last key begins in that order."""
    order = np.lexsort(keys)
    last = keys[-1][order]
    fresh = np.ones(len(order), bool)
    fresh[1:] = last[1:] != last[:-1]
    return order, fresh


def _short(hashes: np.ndarray) -> np.ndarray:
    """31 bits of a hash, with a free lowest bit."""
    return (hashes << np.uint64(1)).astype(np.uint32)


def _probe(buckets: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deal all rolling windows to buckets, marked where they are blocks.
    Those known to be anchors go to negative buckets, by document."""
    for batch in batches:
        ids = batch.column("doc_id").to_numpy()
        for low, _, words in w.slices(batch.column("text"), size=_SLICE_BYTES):
            starts, hashes = words.windows(words.hashes(), BLOCK)
            if not len(starts):
                continue
            text = words.text_of_word()[starts]
            is_block = (starts - words.offsets[text]) % BLOCK == 0
            order, fresh = _groups(hashes)
            hashes, text, is_block = hashes[order], text[order], is_block[order]
            heads = np.flatnonzero(fresh)
            size = np.diff(heads, append=len(hashes))
            blocks = np.add.reduceat(is_block.astype(np.int64), heads)
            anchor = (size > 1) & (blocks > 0) | (size >= _COMMON)
            known = np.repeat(anchor, size)
            # One of a known group goes on, as others may need it.
            sent = ~known | fresh
            flag = np.where(known, np.repeat(blocks > 0, size), is_block)
            docs, keys = ids[low + text], _short(hashes) | flag.astype(np.uint32)
            where = np.concatenate(
                [bucket_of(hashes[sent], buckets), -1 - bucket_of(w.mix(docs[known]), buckets)]
            )
            yield pack(where, key=np.concatenate([keys[sent], keys[known]]), doc=np.concatenate([docs[sent], docs[known]]))


def _anchors(buckets: int, table: pa.Table) -> pa.Table:
    """Entries of windows that are a block somewhere and occur twice or more,
    dealt by document."""
    keys, docs = unpack(table, "key", np.uint32), unpack(table, "doc", np.int64)
    if table.column("bucket")[0].as_py() >= 0:
        order = np.argsort(keys)
        keys, docs = keys[order], docs[order]
        heads = np.flatnonzero(np.diff(keys >> np.uint32(1), prepend=np.uint32(0xFFFFFFFF)))
        size = np.diff(heads, append=len(keys))
        found = np.repeat((size > 1) & (np.bitwise_or.reduceat(keys & np.uint32(1), heads) > 0), size)
        keys, docs = keys[found], docs[found]
    return pa.Table.from_batches([pack(bucket_of(w.mix(docs), buckets), key=keys, doc=docs)])


def _by_document(dtype: type, table: pa.Table) -> pa.Table:
    """One row per document with its distinct entries."""
    keys, docs = unpack(table, "key", dtype), unpack(table, "doc", np.int64)
    order, fresh = _groups(keys, docs)
    keys, docs = keys[order], docs[order]
    heads = np.flatnonzero(fresh)
    ends = np.append(heads[1:], len(docs))
    lists = [np.unique(keys[a:b]).tobytes() for a, b in zip(heads, ends)]
    return pa.table({"of": pa.array(docs[heads], pa.int64()), "entries": pa.array(lists, pa.binary())})


def _extend(buckets: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deal the full windows around each anchor to buckets."""
    for batch in batches:
        ids, entries = batch.column("doc_id").to_numpy(), batch.column("entries")
        for low, high, words in w.slices(batch.column("text"), size=_SLICE_BYTES):
            hashes = words.hashes()
            starts, probes = words.windows(hashes, BLOCK)
            short = _short(probes) >> np.uint32(1)
            cuts = np.searchsorted(starts, words.offsets)
            hit = np.zeros(len(starts), bool)
            for i in range(high - low):
                listed = np.frombuffer(entries[low + i].as_py(), np.uint32) >> np.uint32(1)
                hit[cuts[i] : cuts[i + 1]] = np.isin(short[cuts[i] : cuts[i + 1]], listed)
            # Windows that begin up to BLOCK words before an anchor hold it.
            near = w.covered(np.maximum(starts[hit] - BLOCK, 0), BLOCK + 1, len(hashes))
            starts, windows = words.windows(hashes, WINDOW)
            starts, windows = starts[near[starts]], windows[near[starts]]
            if not len(starts):
                continue
            text = words.text_of_word()[starts]
            docs, places = ids[low + text], (starts - words.offsets[text]).astype(np.uint32)
            order, first = _groups(places, docs, windows)
            docs, places, windows = docs[order], places[order], windows[order]
            # All but the first of this slice are repeats already.
            where = np.where(first, bucket_of(windows, buckets), -1 - bucket_of(w.mix(docs), buckets))
            yield pack(where, window=windows, key=places, doc=docs)


def _repeated(buckets: int, table: pa.Table) -> pa.Table:
    """Places of windows that are not the first of their kind, by document."""
    windows = unpack(table, "window", np.uint64)
    places, docs = unpack(table, "key", np.uint32), unpack(table, "doc", np.int64)
    if table.column("bucket")[0].as_py() >= 0:
        order, first = _groups(places, docs, windows)
        places, docs = places[order][~first], docs[order][~first]
    return pa.Table.from_batches([pack(bucket_of(w.mix(docs), buckets), key=places, doc=docs)])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entries = batch.column("entries")
        for low, high, words in w.slices(batch.column("text")):
            starts = [
                np.frombuffer(e.as_py(), np.uint32) + words.offsets[i]
                for i in range(high - low)
                if (e := entries[low + i]).is_valid
            ]
            n = len(words.starts)
            removed = w.covered(np.concatenate(starts), WINDOW, n) if starts else np.zeros(n, bool)
            counts = w.per_text(removed, words.offsets)
            # Each kept word and one space, without the last space of a text.
            kept = np.flatnonzero(~removed)
            last = np.cumsum(words.counts - counts)[words.counts > counts] - 1
            sizes = words.ends[kept] - words.starts[kept] + 1
            ends = np.cumsum(sizes)
            where = np.repeat(words.starts[kept] - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)
            data = np.append(words.data, np.uint8(32))[where]
            data[ends - 1] = 32
            stay = np.ones(len(data), bool)
            stay[ends[last] - 1] = False
            word_bounds = np.concatenate([[0], np.cumsum(sizes)])
            bounds = word_bounds[np.concatenate([[0], np.cumsum(words.counts - counts)])]
            offsets = np.concatenate([[0], np.cumsum(w.per_text(stay, bounds))]).astype(np.int32)
            rest = pa.StringArray.from_buffers(high - low, pa.py_buffer(offsets), pa.py_buffer(data[stay]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(low, high - low), pa.array(words.counts), pa.array(counts), rest],
                names=["doc_id", "n_words", "n_removed", "kept"],
            )


def remove_repeats(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row ``(doc_id, n_words, n_removed, kept)`` per document, ``kept``
    being the words that no repeated window covers, joined by single spaces.

    Words are compared as they are. A NULL text has no words, and texts
    shorter than a window lose none. ``key`` must be a whole number, unique
    and not NULL; other columns are ignored."""
    slim = docs.select(F.col(key).cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    buckets = bucket_count(slim)
    anchors = stored(
        slim.mapInArrow(partial(_probe, buckets), _PACKED).groupBy("bucket").applyInArrow(lambda table: _anchors(buckets, table), _PACKED),
        "repeat-anchors",
    )
    listed = "of long, entries binary"
    anchored = stored(anchors.groupBy("bucket").applyInArrow(lambda table: _by_document(np.uint32, table), listed), "repeat-anchored")
    # Both lists grow with the corpus; joined by sorting, they do at any size.
    repeats = stored(
        slim.join(anchored.hint("merge"), F.col("doc_id") == F.col("of"))
        .select("doc_id", "text", "entries")
        .mapInArrow(partial(_extend, buckets), "bucket int, window binary, key binary, doc binary")
        .groupBy("bucket")
        .applyInArrow(lambda table: _repeated(buckets, table), _PACKED),
        "repeat-windows",
    )
    places = stored(repeats.groupBy("bucket").applyInArrow(lambda table: _by_document(np.uint32, table), listed), "repeat-places")
    return (
        slim.join(places.hint("merge"), F.col("doc_id") == F.col("of"), "left")
        .select("doc_id", "text", "entries")
        .mapInArrow(_remove, "doc_id long, n_words long, n_removed long, kept string")
    )
