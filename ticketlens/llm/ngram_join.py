"""Joining documents by the Jaccard similarity of their word n-grams.

Documents and n-grams form a sparse matrix; its product with its transpose
counts the n-grams that each two documents share. Computing all of it would
be quadratic, so it is computed in blocks that hold every pair that can reach
the threshold, and no link is lost:

1. Two similar documents of similar size differ in few n-grams. Deal the
   columns of the matrix into more groups than that, and the documents must
   agree in some whole groups. Documents with an equal group are candidates.
   As more than one group must be equal, each document can do without its
   weakest: those that hold only n-grams of passages common in the corpus.
   Most candidates already hang together by a few of their groups; all other
   groups then only link what these have left apart.
2. Candidates that hang together form a block. Large blocks are cut into
   tiles by size, and tiles too different in size are never compared.
3. In each block, overlap counts are accumulated over slices of columns, and
   pairs below the bound that their sizes set are dropped.

Documents with equal sets are one row of the matrix.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.llm import words as w
from ticketlens.llm.exchange import bucket_count, bucket_of, pack, schema_of, unpack
from ticketlens.sources.sinks import discard, stored
from ticketlens.operators.components import connected_components

NGRAM = 4
THRESHOLD = 85  # per cent
#: Documents of a tile, and their n-grams. A task compares two tiles at most.
TILE = 2000
TILE_NGRAMS = 1 << 20
#: Groups per document that link most candidates.
FIRST_GROUPS = 4
#: Most n-grams that are treated as common ones; they go to every task. The
#: number has no influence on results, only on how many candidates there are.
COMMON_NGRAMS = 1 << 19
#: N-grams of a part of the corpus that is counted at once, and in how many of
#: its documents an n-gram must be to count.
_PART = 1 << 22
_REPEATED = 3
#: Rows of a block whose links are looked at together.
_STRIP = 256
_COLUMNS = 1024


@cache
def _size_limits(threshold: int) -> np.ndarray:
    """Largest set size of each size class: similar sets are in the same class
    or in neighbouring ones."""
    limits = [1]
    while limits[-1] < 1 << 40:
        limits.append(max(limits[-1] + 1, limits[-1] * 100 // threshold))
    return np.array(limits)


def _sets(texts: pa.Array, ngram: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row and sorted distinct n-gram hashes of each text with words. Texts
    with fewer words than an n-gram have their whole sequence as one."""
    for low, high, words in w.slices(texts):
        hashes = words.hashes(w.LOWER_ASCII)
        starts, grams = words.windows(hashes, ngram)
        cuts = np.searchsorted(starts, words.offsets)
        whole = w.Rolling(hashes).hashes(words.offsets[:-1], words.offsets[1:])
        for i, count in enumerate(words.counts.tolist()):
            if count:
                yield low + i, np.unique(grams[cuts[i] : cuts[i + 1]]) if count >= ngram else whole[i : i + 1]


def _count_repeated(ngram: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sets = (grams for batch in batches for _, grams in _sets(batch.column("text"), ngram))
    for first in sets:
        part, size = [first], len(first)
        while size < _PART and (grams := next(sets, None)) is not None:
            part.append(grams)
            size += len(grams)
        grams, docs = np.unique(np.concatenate(part), return_counts=True)
        often = docs >= _REPEATED
        yield pa.RecordBatch.from_arrays([pa.array(grams[often].view(np.int64)), pa.array(docs[often])], names=["gram", "docs"])


def _common_grams(texts: DataFrame, ngram: int) -> np.ndarray:
    """The n-grams in most documents, sorted, at most ``COMMON_NGRAMS``."""
    counted = texts.mapInArrow(partial(_count_repeated, ngram), "gram long, docs long")
    counted = stored(
        counted.groupBy("gram").agg(F.floor(F.log2(F.sum("docs"))).cast("int").alias("level")), "ngram-common"
    )
    room, lowest = COMMON_NGRAMS, 64
    for level, n in sorted(counted.groupBy("level").count().collect(), reverse=True):
        room -= n
        if room < 0:
            break
        lowest = level
    common = counted.where(F.col("level") >= lowest).select("gram").toArrow().column("gram").to_numpy()
    discard(counted)
    return np.sort(common.view(np.uint64))


def _describe(ngram: int, threshold: int, common: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, sums = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.uint64)
        signatures = [b""] * len(batch)
        for row, grams in _sets(batch.column("text"), ngram):
            sizes[row], sums[row] = len(grams), w.mix(grams).sum()
            signatures[row] = np.unique(np.concatenate(list(_signatures(grams, common, threshold)))).tobytes()
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(sizes),
                pa.array(sums.view(np.int64)),
                pa.array(np.searchsorted(_size_limits(threshold), sizes).astype(np.int32)),
                pa.array(signatures, pa.binary()),
            ],
            names=["doc_id", "n_shingles", "set_hash", "size_class", "signatures"],
        )


def _signatures(grams: np.ndarray, common: np.ndarray, threshold: int) -> Iterator[np.ndarray]:
    """Hashes of column groups; similar sets have at least one in common.

    With a smaller set of at most ``limit`` n-grams, similar sets differ in at
    most ``differ`` of them, so of ``differ + 1 + spare`` groups at least
    ``spare + 1`` are equal. Put all groups in one order that depends only on
    what they hold: the last equal one has ``spare`` equal ones before it, so
    each set can leave out its first ``spare``. Empty groups come first, then
    those of ``common`` n-grams only, then those of a single one; others are
    never left out. A set with more than ``spare`` empty groups leaves out no
    other, and gives single n-grams too, the common ones last, as many as must
    include one of any similar set's."""
    size = len(grams)
    limits = _size_limits(threshold)
    own = int(np.searchsorted(limits, size))
    mixed, short = w.mix(grams), False
    often = np.zeros(size, bool)
    if len(common):
        often = common[np.minimum(np.searchsorted(common, grams), len(common) - 1)] == grams
    for size_class in {own, max(own - 1, 0)}:
        limit = int(limits[size_class])
        differ = limit * (100 - threshold) // threshold
        spare = -(-differ // 4)
        groups = differ + 1 + spare
        group = bucket_of(grams, groups)
        heads = np.flatnonzero(np.diff(group, prepend=-1))
        keys = w.mix(np.add.reduceat(mixed, heads) + w.mix(group[heads] + (size_class << 40)))
        left = spare - (groups - len(heads))
        if left > 0:
            stays = ~np.logical_and.reduceat(often, heads)
            several = np.diff(heads, append=size) > 1
            first = np.lexsort((keys, several, stays))[:left]
            keys = np.delete(keys, first[~(stays & several)[first]])
        short |= left < 0
        yield keys
    if short:
        yield mixed[np.argsort(often, kind="stable")[: size - -(-size * threshold // 100) + 1]]


def _deal_signatures(buckets: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = batch.column("signatures")
        keys = np.frombuffer(b"".join(packed.to_pylist()), np.uint64)
        docs = np.repeat(batch.column("label").to_numpy(), pc.binary_length(packed).to_numpy() // 8)
        if not len(keys):
            continue
        order = np.lexsort((docs, keys))
        keys, docs = keys[order], docs[order]
        first = np.diff(keys, prepend=keys[:1] + np.uint64(1)) != 0
        # Within the batch, documents with equal groups are linked to the
        # first, and only that one goes on: no group grows with its copies.
        leader = docs[np.flatnonzero(first)[np.cumsum(first) - 1]]
        apart = leader != docs
        links = np.unique(np.stack([leader[apart], docs[apart]]), axis=1)
        yield pack(bucket_of(keys[first], buckets), key=keys[first], doc=docs[first], other=docs[:0])
        if links.size:
            where = bucket_of(w.mix(links[1]), buckets)
            yield pack(where, key=keys[:0], doc=links[0], other=links[1])


def _candidates(table: pa.Table) -> pa.Table:
    """Links of documents with an equal column group to the first of them."""
    entries = pc.equal(pc.binary_length(table.column("other")), 0)
    links, table = table.filter(pc.invert(entries)), table.filter(entries)
    a, b = unpack(links, "doc", np.int64), unpack(links, "other", np.int64)
    keys, docs = unpack(table, "key", np.uint64), unpack(table, "doc", np.int64)
    order = np.argsort(keys, kind="stable")
    keys, docs = keys[order], docs[order]
    heads = np.flatnonzero(np.diff(keys, prepend=keys[:1] + np.uint64(1)) != 0)
    leader = np.repeat(docs[heads], np.diff(heads, append=len(keys)))
    linked = leader != docs
    root, node = _forest(np.concatenate([a, leader[linked]]), np.concatenate([b, docs[linked]]))
    return pa.table({"a": root, "b": node})


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same components with one link per node, to its smallest node."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while True:
        near = label.copy()
        np.minimum.at(near, a, label[b])
        np.minimum.at(near, b, label[a])
        near = near[near]
        if (near == label).all():
            break
        label = near
    linked = label != np.arange(len(nodes))
    return nodes[label[linked]], nodes[linked]


def _count_overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each two sets share: the product of the incidence
    matrix and its transpose, accumulated over slices of its columns."""
    sizes = [len(s) for s in sets]
    grams, rows = np.concatenate(sets), np.repeat(np.arange(len(sets), dtype=np.int32), sizes)
    order = np.argsort(grams)
    grams, rows = grams[order], rows[order]
    new = np.diff(grams, prepend=grams[:1] + np.uint64(1)) != 0
    shared = ~new
    shared[:-1] |= ~new[1:]
    rows, column = rows[shared], np.cumsum(new[shared]) - 1
    columns = int(column[-1]) + 1 if len(column) else 0
    total = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, columns, _COLUMNS):
        part = slice(*np.searchsorted(column, [low, low + _COLUMNS]))
        dense = np.zeros((len(sets), min(_COLUMNS, columns - low)), np.float32)
        dense[rows[part], column[part] - low] = 1
        for top in range(0, len(sets), _STRIP):
            total[top : top + _STRIP] += dense[top : top + _STRIP] @ dense.T
    return total


def _linked(overlap: np.ndarray, sizes: np.ndarray, side: np.ndarray, threshold: int) -> np.ndarray:
    """Which documents of a block are linked, strip by strip."""
    linked = np.zeros(overlap.shape, bool)
    for top in range(0, len(sizes), _STRIP):
        rows = slice(top, top + _STRIP)
        both = overlap[rows].astype(np.int64)
        linked[rows] = 100 * both >= threshold * (sizes[rows, None] + sizes - both)
        if side.any():  # a block of two tiles: pairs within a tile belong to another block
            linked[rows] &= side[rows, None] != side
    np.fill_diagonal(linked, False)
    return linked


def _parts(linked: np.ndarray, copies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first document that each one reaches by links, and the number of
    documents it is linked to, strip by strip."""
    n = len(linked)
    first, links = np.arange(n, dtype=np.int32), np.zeros(n, np.int64)
    strips = [slice(top, top + _STRIP) for top in range(0, n, _STRIP)]
    for rows in strips:
        links[rows] = linked[rows] @ copies
    while True:
        near = np.concatenate([np.minimum(first[rows], np.where(linked[rows], first, n).min(axis=1)) for rows in strips])
        near = near[near].astype(np.int32)
        if (near == first).all():
            return first, links
        first = near


def _compare(threshold: int, table: pa.Table) -> pa.Table:
    """Links within each block: per document the number of documents it is
    linked to and the smallest document of its part of the block."""
    blocks = table.column("block").to_numpy()
    order = np.lexsort((table.column("doc_id").to_numpy(), blocks))
    blocks = blocks[order]
    ids, right = table.column("doc_id").to_numpy()[order], table.column("right").to_numpy()[order]
    copies, packed = table.column("copies").to_numpy()[order], table.column("grams").combine_chunks()
    heads = np.flatnonzero(np.diff(blocks, prepend=blocks[0] - 1))
    found: list[tuple[np.ndarray, ...]] = []
    for low, high in zip(heads, np.append(heads[1:], len(blocks))):
        sets = [np.frombuffer(packed[i].as_buffer(), np.uint64) for i in order[low:high].tolist()]
        sizes = np.array([len(s) for s in sets])
        linked = _linked(_count_overlaps(sets), sizes, right[low:high], threshold)
        first, links = _parts(linked, copies[low:high])
        some = links > 0
        found.append((ids[low:high][some], ids[low:high][first[some]], links[some]))
    doc, root, links = map(np.concatenate, zip(*found))
    return pa.table({"doc": doc, "root": root, "links": links})


def _grams(ngram: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, sets = [], []
        for row, grams in _sets(batch.column("text"), ngram):
            rows.append(row)
            sets.append(grams.tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("member").take(pa.array(rows, pa.int64())), pa.array(sets, pa.binary())],
            names=["member", "grams"],
        )


def _with_blocks(members: DataFrame) -> DataFrame:
    """Say in which blocks each document is compared. A cluster that fits a
    tile is one block. Others are cut into tiles by size class, and each tile
    meets the tiles of its own and the neighbouring classes."""
    per_class = members.groupBy("cluster", "size_class").agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("ngrams"))
    tiles = F.ceil(F.greatest(F.col("n") / TILE, F.col("ngrams") / TILE_NGRAMS)).cast("int")
    clusters = stored(
        per_class.groupBy(F.col("cluster").alias("of"))
        .agg(F.sum("n").alias("size"), F.sum("ngrams").alias("ngrams"), F.map_from_entries(F.collect_list(F.struct("size_class", tiles))).alias("tiles"))
        .where("size > 1"),
        "ngram-clusters",
    )
    own = F.col("size_class")
    mine = F.pmod(F.xxhash64("doc_id"), F.element_at("tiles", own)).cast("int")

    def others(size_class: Column, make) -> Column:
        n = F.coalesce(F.try_element_at("tiles", size_class), F.lit(0))
        numbers = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(numbers, make)

    def block(a: Column, i: Column, b: Column, j: Column, right: Column) -> Column:
        return F.struct(F.xxhash64("cluster", a, i, b, j).alias("block"), right.cast("int").alias("right"))

    cut = F.concat(
        others(own, lambda j: block(own, F.least(mine, j), own, F.greatest(mine, j), j < mine)),
        others(own + 1, lambda j: block(own, mine, own + 1, j, F.lit(0))),
        others(own - 1, lambda j: block(own - 1, j, own, mine, F.lit(1))),
    )
    whole = F.array(F.struct(F.xxhash64("cluster").alias("block"), F.lit(0).alias("right")))
    joined = members.join(clusters, F.col("cluster") == F.col("of"))
    small = (F.col("size") <= TILE) & (F.col("ngrams") <= TILE_NGRAMS)
    return joined.select("doc_id", "copies", F.when(small, whole).otherwise(cut).alias("blocks"))


def _candidate_clusters(marked: DataFrame, sets: DataFrame, buckets: int) -> DataFrame:
    """Add to the distinct ``sets`` the ``cluster`` of candidates that hang
    together. A few groups of each document link most of them; with all groups,
    only documents of different clusters give new links."""

    def links(labelled: DataFrame) -> DataFrame:
        dealt = labelled.mapInArrow(partial(_deal_signatures, buckets), "bucket int, key binary, doc binary, other binary")
        return dealt.groupBy("bucket").applyInArrow(_candidates, "a long, b long")

    few = marked.select(F.col("doc_id").alias("label"), F.substring("signatures", 1, 8 * FIRST_GROUPS).alias("signatures"))
    near = connected_components(links(few.join(sets, F.col("label") == F.col("doc_id"), "left_semi")))
    near = near.select(F.col("node").alias("doc_id"), F.col("component").alias("label"))
    labelled = stored(sets.join(near, "doc_id", "left").withColumn("label", F.coalesce("label", "doc_id")), "ngram-labels")
    rest = connected_components(links(marked.select("doc_id", "signatures").join(labelled, "doc_id").select("label", "signatures")))
    rest = rest.select(F.col("node").alias("label"), "component")
    return stored(labelled.join(rest, "label", "left").withColumn("cluster", F.coalesce("component", "label")), "ngram-clustered")


def join_by_ngrams(docs: DataFrame, key: str = "doc_id", ngram: int = NGRAM, threshold: int = THRESHOLD) -> DataFrame:
    """Similar documents: one row ``(doc_id, n_shingles, component_id,
    n_links)`` per document.

    Words are compared without regard to ASCII case. Documents whose sets of
    distinct n-grams of ``ngram`` words have a Jaccard similarity of at least
    ``threshold`` per cent are linked; ``component_id`` is the smallest document reachable by links,
    ``n_links`` the number of documents linked directly. A text without words
    or NULL has an empty set and no links. ``key`` must be a whole number,
    unique and not NULL; other columns are ignored."""
    slim = docs.select(F.col(key).cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    marked = stored(
        slim.mapInArrow(
            partial(_describe, ngram, threshold, _common_grams(slim, ngram)), "doc_id long, n_shingles long, set_hash long, size_class int, signatures binary"
        ),
        "ngram-signatures",
    )
    info = stored(marked.drop("signatures"), "ngram-sets")
    same = ["n_shingles", "set_hash"]
    sets = stored(
        info.where("n_shingles > 0")
        .groupBy(*same)
        .agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"), F.first("size_class").alias("size_class")),
        "ngram-distinct-sets",
    )
    clusters = _candidate_clusters(marked, sets, bucket_count(slim))
    discard(marked)
    blocks = stored(_with_blocks(clusters), "ngram-blocks")
    member = F.struct("copies", "blocks", "doc_id").alias("member")
    tasks = (blocks.agg(F.sum(F.size("blocks")).alias("n")).first()["n"] or 0) // 500 + 1
    compared = stored(
        # The blocks grow with the corpus; joined by sorting, they do at any size.
        slim.join(blocks.hint("merge"), "doc_id")
        .select(member, "text")
        .mapInArrow(partial(_grams, ngram), schema_of(blocks.select(member), "member", "grams binary"))
        .select("member.doc_id", "member.copies", F.inline("member.blocks"), "grams")
        .groupBy(F.pmod(F.xxhash64("block"), F.lit(tasks)))
        .applyInArrow(lambda table: _compare(threshold, table), "doc long, root long, links long"),
        "ngram-links",
    )
    component = connected_components(compared, "doc", "root").withColumnRenamed("node", "doc_id")
    links = compared.groupBy(F.col("doc").alias("doc_id")).agg(F.sum("links").alias("links"))
    known = stored(sets.join(component, "doc_id", "left").join(links, "doc_id", "left"), "ngram-components")
    of_set = known.select(
        *same,
        F.coalesce("component", "doc_id").alias("component_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    empty = info.where("n_shingles = 0").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(0).cast("long").alias("n_links")
    )
    linked = info.where("n_shingles > 0").join(of_set, same)
    return linked.select("doc_id", "n_shingles", "component_id", "n_links").union(empty)


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", ngram: int = NGRAM, threshold: int = THRESHOLD) -> DataFrame:
    """The documents without those that have a similar one with a smaller
    key, directly or through others."""
    kept = stored(join_by_ngrams(docs, key, ngram, threshold).where("doc_id = component_id").select("doc_id"), "ngram-kept")
    return docs.join(kept, docs[key] == kept["doc_id"], "left_semi")
