"""Linking embeddings of nearly the same direction.

Each vector is turned by several random rotations and reduced to the signs of
its coordinates, one bit each. Runs of these bits name the cells in which
vectors meet. The bits of a rotation, turned back and scaled by a stored
correction factor, stand for the vector; since two vectors are compared by
different rotations, their errors are independent and the product is an
unbiased estimate of the inner product. Cells are first searched by codes alone.
Only vectors with a pair that may reach the threshold within the estimate's
error are then fetched and computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm import words as w
from ticketlens.operators.components import connected_components
from ticketlens.sources.sinks import stored

THRESHOLD = 0.98
#: Cells are named by BANDS runs of BAND_BITS sign bits. Two vectors at the
#: threshold share at least one with a probability above 0.998.
BANDS, BAND_BITS = 16, 16
#: Error bound of an estimate in standard deviations.
CONFIDENCE = 5.0
#: Vectors of a cell that one task compares with each other.
TILE = 2000
#: Vectors compared with a whole block at a time, which bounds memory.
STRIP = 250


@cache
def _rotations(size: int) -> np.ndarray:
    """Random rotations, two or more: rotation, direction, coordinate."""
    random = np.random.default_rng(size)
    count = max(2, -(-BANDS * BAND_BITS // size))
    return np.stack([np.linalg.qr(random.standard_normal((size, size)))[0] for _ in range(count)])


def _unit(vectors: list[np.ndarray]) -> np.ndarray:
    rows = np.array(vectors, np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # keeps squares in range
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    weights = np.uint64(1) << np.arange(BAND_BITS, dtype=np.uint64)
    for batch in batches:
        ids, labels = batch.column("vec_id").to_numpy(), batch.column("label_hash").to_numpy()
        vectors = [x.values.to_numpy() for x in batch.column("embedding")]
        sizes = np.array([len(v) for v in vectors])
        for size in np.unique(sizes).tolist():
            rows = np.flatnonzero(sizes == size)
            turned = _unit([vectors[i] for i in rows]) @ _rotations(size).reshape(-1, size).T
            bits = turned > 0
            # The inner products of the vector and its own codes.
            factors = np.abs(turned).reshape(len(rows), -1, size).sum(axis=2) / np.sqrt(size)
            bands = bits[:, : BANDS * BAND_BITS].reshape(len(rows), BANDS, BAND_BITS) @ weights
            band = np.arange(BANDS, dtype=np.uint64) << np.uint64(BAND_BITS)
            cells = w.mix(w.mix(bands + band) + w.mix(labels[rows].view(np.uint64) + np.uint64(size))[:, None])
            offsets = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * BANDS)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids[rows]),
                    pa.array(np.full(len(rows), size, np.int32)),
                    pa.array([c.tobytes() for c in np.packbits(bits, axis=1)], pa.binary()),
                    pa.array([f.tobytes() for f in factors.astype(np.float32)], pa.binary()),
                    pa.ListArray.from_arrays(offsets, pa.array(cells.reshape(-1).view(np.int64))),
                ],
                names=["vec_id", "size", "code", "factors", "cells"],
            )


def _near_pairs(block: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of a block whose codes allow the threshold. A pair counts
    in the first band of bits that it shares, and if the block joins two tiles,
    only between them, as pairs within a tile belong to another block."""
    size, count = block.column("size")[0].as_py(), block.num_rows
    rotations = _rotations(size).astype(np.float32)
    packed = np.frombuffer(b"".join(block.column("code").to_pylist()), np.uint8).reshape(count, -1)
    bits = np.unpackbits(packed, axis=1, count=len(rotations) * size)
    factors = np.frombuffer(b"".join(block.column("factors").to_pylist()), np.float32).reshape(count, -1)
    signs = (2 * bits.reshape(count, -1, size).astype(np.float32) - 1) / (np.sqrt(size) * factors[:, :, None])
    one, two = (np.einsum("nrd,rdk->nk", signs[:, i::2], rotations[i::2], optimize=True) / signs[:, i::2].shape[1] for i in (0, 1))
    # Variance of a code's error in any direction across the vector.
    spread = (1 / factors.astype(np.float64) ** 2 - 1).clip(0).mean(axis=1) / max(size - 1, 1) / (len(rotations) // 2)
    bands = np.packbits(bits[:, : BANDS * BAND_BITS], axis=1).view(np.uint16)
    band, right = block.column("band")[0].as_py(), block.column("right").to_numpy()
    joins_tiles = right.any()
    for low in range(0, count, STRIP):
        here = slice(low, low + STRIP)
        estimate = (one[here] @ two.T + two[here] @ one.T) / 2
        # Errors lie across their vectors, so near the threshold little of them counts.
        a, b = spread[here, None], spread[None]
        error = CONFIDENCE * np.sqrt(((1 - THRESHOLD**2) * (a + b) + size * a * b) / 2)
        maybe = np.triu(estimate + error >= THRESHOLD, low + 1)
        if joins_tiles:
            maybe &= right[here, None] != right[None]
        a, b = np.nonzero(maybe)
        a += low
        mine = np.argmax(bands[a] == bands[b], axis=1) == band
        yield a[mine], b[mine]


def _blocks(table: pa.Table) -> Iterator[pa.Table]:
    table = table.take(pa.array(np.argsort(table.column("block").to_numpy(), kind="stable")))
    blocks = table.column("block").to_numpy()
    starts = np.flatnonzero(np.diff(blocks, prepend=blocks[0] - 1))
    for low, high in zip(starts, np.append(starts[1:], len(blocks))):
        yield table.slice(low, high - low)


def _undecided(table: pa.Table) -> pa.Table:
    """The vectors of each block that have a pair to compute exactly."""
    found = []
    for block in _blocks(table):
        needed = np.zeros(block.num_rows, bool)
        for a, b in _near_pairs(block):
            needed[a] = needed[b] = True
        found.append(block.filter(pa.array(needed)).select(["block", "band", "right", "vec_id"]))
    return pa.concat_tables(found)


def _compare(table: pa.Table) -> pa.Table:
    """Exact links within blocks."""
    found = [(np.zeros(0, np.int64),) * 3]
    for block in _blocks(table):
        ids, copies = block.column("vec_id").to_numpy(), block.column("copies").to_numpy()
        units = _unit(block.column("embedding").to_pylist())
        for a, b in _near_pairs(block):
            if len(a):
                close = (units[a[0] : a[-1] + 1] @ units.T)[a - a[0], b] >= THRESHOLD
                a, b = a[close], b[close]
                found.append((ids[a], ids[b], copies[b]))
                found.append((ids[b], ids[a], copies[a]))
    node, other, links = map(np.concatenate, zip(*found))
    # Per vector: how many it is linked to, and one link per neighbour's part.
    nodes, at = np.unique(node, return_inverse=True)
    label = nodes.copy()
    while len(nodes):
        near = label.copy()
        np.minimum.at(near, at, label[np.searchsorted(nodes, other)])
        if (near == label).all():
            break
        label = near
    return pa.table({"node": nodes, "root": label, "links": np.bincount(at, links, len(nodes)).astype(np.int64)})


def link_vectors(table: DataFrame) -> DataFrame:
    """One row ``(vec_id, n_links, component_id, kept)`` per vector.

    Vectors with equal labels are linked if their cosine is 0.98 or more.
    ``component_id`` is the smallest ``vec_id`` reachable by links, and
    ``kept`` tells whether that is the vector itself. Vectors that are NULL,
    zero, or hold NULL or non-finite components, and those without a label,
    have no links. ``vec_id`` must be unique and not NULL; other columns than
    ``vec_id``, ``embedding`` and ``label`` are ignored."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    usable = F.col("label").isNotNull() & F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = table.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.xxhash64("label").alias("label_hash"),
        F.col("embedding").cast("array<double>").alias("embedding"),
        usable.alias("usable"),
    ).withColumn("vector_hash", F.xxhash64("embedding"))
    rows = stored(rows, "vectors")
    same = ["label_hash", "vector_hash"]
    # Equal vectors are compared once.
    distinct = stored(
        rows.where("usable")
        .groupBy(*same)
        .agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("embedding")),
        "distinct-vectors",
    )
    coded = stored(
        distinct.select("vec_id", "label_hash", "embedding").mapInArrow(
            _encode, "vec_id long, size int, code binary, factors binary, cells array<long>"
        ),
        "vector-codes",
    )
    met = coded.select("vec_id", F.posexplode("cells").alias("band", "cell"))
    shared = stored(
        met.groupBy(F.col("cell").alias("of")).agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "vector-cells"
    )
    tiles = F.ceil(F.col("n") / TILE).cast("int")
    mine = F.pmod(F.xxhash64("vec_id"), tiles).cast("int")
    block = lambda j: F.struct(
        F.xxhash64("cell", F.least(mine, j), F.greatest(mine, j)).alias("block"), (j < mine).cast("int").alias("right")
    )
    blocks = (
        met.join(shared, F.col("cell") == F.col("of"))
        .select("vec_id", "band", F.inline(F.transform(F.sequence(F.lit(0), tiles - 1), block)))
    )
    blocks = stored(blocks, "vector-blocks")
    codes = coded.drop("cells")
    dealt = lambda rows, count: rows.groupBy(F.pmod(F.xxhash64("block"), F.lit(count // 10_000 + 1)))
    undecided = stored(
        dealt(blocks.join(codes, "vec_id"), blocks.count()).applyInArrow(_undecided, "block long, band int, right int, vec_id long"),
        "undecided-vectors",
    )
    exact = undecided.join(codes, "vec_id").join(distinct.select("vec_id", "copies", "embedding"), "vec_id")
    compared = stored(
        dealt(exact, undecided.count()).applyInArrow(_compare, "node long, root long, links long"), "vector-links"
    )
    component = connected_components(compared, "node", "root").withColumnRenamed("node", "vec_id")
    links = compared.groupBy(F.col("node").alias("vec_id")).agg(F.sum("links").alias("links"))
    known = stored(
        distinct.select(*same, "vec_id", "copies").join(component, "vec_id", "left").join(links, "vec_id", "left"),
        "vector-components",
    ).select(
        *same,
        F.coalesce("component", "vec_id").alias("component_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    alone = rows.where("NOT usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    linked = rows.where("usable").join(known, same).select("vec_id", "n_links", "component_id")
    return linked.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
