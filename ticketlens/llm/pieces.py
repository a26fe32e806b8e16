"""Sampled SentencePiece segmentations that are reproducible per row, and
lossless decoding.

A segmentation is drawn from all ways to spell a text with pieces of the
model, by forward filtering and backward sampling: going forward, the total
weight of all segmentations up to each character is summed; going backward
from the end, each last piece is drawn by its share of that weight. No piece
of a SentencePiece model spans from a word into the space after it, so the
lattice of a text falls apart into those of its words. The
distinct words of a slice of texts are filtered, and all its words sampled,
together.

The random numbers are a hash of the row's key, the word's place and the
step, so a row gets the same pieces whatever the partitions or the retries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm import words as w
from ticketlens.llm.exchange import schema_of

#: Weight of a piece: its rank in the vocabulary to the power of -SHARPNESS.
#: Larger values come closer to the single best segmentation.
SHARPNESS = 1.0
#: Texts sampled together; distinct words are filtered once per slice.
SLICE_BYTES = 1 << 20


class Pieces:
    """A model's vocabulary as a trie, for looking up many texts at once."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size = model.get_piece_size()
        bytes_of: list[bytes] = []
        surfaces: dict[str, int] = {}
        self.byte_ids = [0] * 256
        for i in range(self.size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                bytes_of.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                bytes_of.append(b"")
            else:
                surfaces[piece.replace("▁", " ")] = i
                bytes_of.append(piece.replace("▁", " ").encode())
        self.lengths = np.array([len(b) for b in bytes_of])
        self.at = np.cumsum(self.lengths) - self.lengths
        self.all_bytes = np.frombuffer(b"".join(bytes_of), np.uint8)

        ranked = sorted(surfaces.values(), key=lambda i: -model.get_score(i))
        self.weights = np.full(self.size, -SHARPNESS * math.log(self.size + 2))
        self.weights[ranked] = -SHARPNESS * np.log(np.arange(len(ranked)) + 2)

        # A trie node's child by character: keys are node * characters + character.
        characters = sorted(set("".join(surfaces)))
        self.character = np.zeros(0x110000, np.int32)
        self.character[[ord(c) for c in characters]] = np.arange(1, len(characters) + 1)
        self.base = len(characters) + 1
        nodes, ids = {"": 0}, [-1]
        children = {}
        for surface, i in surfaces.items():
            for n in range(1, len(surface) + 1):
                if surface[:n] not in nodes:
                    nodes[surface[:n]] = len(ids)
                    children[nodes[surface[: n - 1]] * self.base + int(self.character[ord(surface[n - 1])])] = len(ids)
                    ids.append(-1)
            ids[nodes[surface]] = i
        self.keys = np.array(sorted(children))
        self.nodes = np.array([children[k] for k in self.keys])
        self.first_node = np.zeros(self.base, np.int64)
        self.first_node[self.keys[self.keys < self.base]] = self.nodes[self.keys < self.base]
        self.piece = np.array(ids)
        self.longest = max(map(len, surfaces))
        self.spelled: list[list[int]] = []  # characters written as several bytes, from id ``size`` on
        self.spelled_ids: dict[int, int] = {}

    def _single(self, code: int) -> int:
        """The piece for a character that the vocabulary lacks."""
        raw = chr(code).encode()
        if len(raw) == 1:
            return self.byte_ids[raw[0]]
        if code not in self.spelled_ids:
            self.spelled_ids[code] = self.size + len(self.spelled)
            self.spelled.append([self.byte_ids[b] for b in raw])
        return self.spelled_ids[code]

    def _edges(self, codes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All pieces that fit the words: first character, character after the
        last, piece and weight. ``ends`` holds each character's word's end."""
        known = self.character[codes]
        at = np.flatnonzero(known)
        node = self.first_node[known[at]]
        found, single = [], np.zeros(len(codes), bool)
        for length in range(1, self.longest + 1):
            if length > 1:
                key = node * self.base + known[at + length - 1]
                place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
                fits = self.keys[place] == key
                at, node = at[fits], self.nodes[place[fits]]
            piece = self.piece[node]
            whole = piece >= 0
            found.append((at[whole], at[whole] + length, piece[whole], self.weights[piece[whole]]))
            if length == 1:
                single[at[whole]] = True
            inside = at + length < ends[at]
            at, node = at[inside], node[inside]
            if not len(at):
                break
        lacking = np.flatnonzero(~single)
        if len(lacking):
            pieces = np.array([self._single(c) for c in codes[lacking].tolist()])
            found.append((lacking, lacking + 1, pieces, np.full(len(lacking), 3 * self.weights.min())))
        return tuple(map(np.concatenate, zip(*reversed(found))))

    def lattice(self, codes: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
        """Forward filtering of distinct words, given as the codes of all
        their characters and the end of each word.

        Nodes are numbered by the character before them. Returns each node's
        first edge, and for the edges the running share of their node's
        weight, the node they come from (-1 for the start) and their piece."""
        sizes = np.diff(last, prepend=0)
        first = np.repeat(last - sizes, sizes)
        start, end, piece, weight = self._edges(codes, np.repeat(last, sizes))
        # Long pieces come first within a node; they are drawn most often.
        order = np.argsort(end, kind="stable")
        node, start, piece, weight = end[order] - 1, start[order], piece[order], weight[order]
        begin = first[start]
        back = np.where(start == begin, -1, start - 1)
        depth = node - begin
        # Each character's total needs those before it, so words are filtered
        # together, character by character.
        by_depth = np.argsort(depth.astype(np.uint16) if depth.max() < 1 << 16 else depth, kind="stable")
        cuts = np.concatenate([[0], np.cumsum(np.bincount(depth))])
        total = np.zeros(len(codes) + 1)  # the last one is for the start
        for low, high in zip(cuts[:-1], cuts[1:]):
            edges = by_depth[low:high]
            weight[edges] += total[back[edges]]
            nodes = node[edges]
            heads = np.flatnonzero(np.diff(nodes, prepend=-1))
            total[nodes[heads]] = np.logaddexp.reduceat(weight[edges], heads)
        running = np.cumsum(np.exp(weight - total[node]))
        heads = np.flatnonzero(np.diff(node, prepend=-1))
        before = np.concatenate([[0.0], running])[heads]
        shares = running - np.repeat(before, np.diff(heads, append=len(node)))
        shares[np.append(heads[1:], len(node)) - 1] = 1.0
        return heads, shares, back, piece

    def sample(self, texts: list[str | None], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of all texts in one array, and each text's number of them."""
        # The model puts a space before a text.
        spaced = pa.array([" " + t if t else "" for t in texts], pa.large_string())
        bounds = np.frombuffer(spaced.buffers()[1], np.int64)
        if not bounds[-1]:
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        data = np.frombuffer(spaced.buffers()[2], np.uint8)[: bounds[-1]]
        # A word begins with its spaces; a line break stands alone.
        space, line = data == 32, data == 10
        begins = line.copy()
        begins[1:] |= line[:-1] | (space[1:] & ~space[:-1])
        begins[bounds[:-1][np.diff(bounds) > 0]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data))
        counts = w.per_text(begins, bounds)

        hashes = w.Rolling(w.BYTE_VALUES[data]).hashes(starts, ends)
        _, sample, which = np.unique(hashes, return_index=True, return_inverse=True)
        sizes = ends[sample] - starts[sample]
        total = np.cumsum(sizes)
        raw = data[np.repeat(starts[sample] - (total - sizes), sizes) + np.arange(total[-1])]
        characters = np.cumsum((raw & 0xC0) != 0x80)
        codes = np.frombuffer(raw.tobytes().decode().encode("utf-32-le"), np.uint32)
        last = characters[total - 1]
        first_edge, shares, back, piece = self.lattice(codes, last)

        node = (last - 1)[which]
        place = np.arange(len(node)) - np.repeat(np.cumsum(counts) - counts, counts)
        seeds = w.mix(np.repeat(keys.view(np.uint64), counts) + w.mix(place + 1))
        active, steps = np.arange(len(node)), []
        used = np.zeros(len(node), np.int64)
        while len(active):
            draw = (w.mix(seeds + np.uint64(len(steps) + 1)) >> np.uint64(12)) * 2.0**-52
            edge = first_edge[node]
            behind = np.flatnonzero(shares[edge] <= draw)
            while len(behind):
                edge[behind] += 1
                behind = behind[shares[edge[behind]] <= draw[behind]]
            steps.append((active, piece[edge]))
            used[active] += 1
            node = back[edge]
            more = node >= 0
            active, node, seeds = active[more], node[more], seeds[more]
        ends_at = np.cumsum(used)
        out = np.zeros(ends_at[-1], np.int32)
        for step, (words, drawn) in enumerate(steps):
            out[ends_at[words] - 1 - step] = drawn
        cuts = np.concatenate([[0], ends_at])[np.concatenate([[0], np.cumsum(counts)])]
        return self._spell(out, np.diff(cuts))

    def _spell(self, pieces: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Write characters without a piece as the pieces of their bytes."""
        virtual = np.flatnonzero(pieces >= self.size)
        if not len(virtual):
            return pieces, counts
        spelled = [self.spelled[i] for i in pieces[virtual] - self.size]
        sizes = np.ones(len(pieces), np.int64)
        sizes[virtual] = [len(s) for s in spelled]
        out = np.repeat(pieces, sizes)
        starts = np.cumsum(sizes) - sizes
        at = np.repeat(starts[virtual], sizes[virtual])
        at += np.arange(len(at)) - np.repeat(np.cumsum(sizes[virtual]) - sizes[virtual], sizes[virtual])
        out[at] = np.concatenate(spelled)
        return out, w.per_text(sizes, np.concatenate([[0], np.cumsum(counts)]))

    def text_bytes(self, pieces: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """UTF-8 bytes of all rows' texts, and the bounds of each text."""
        lengths = self.lengths[pieces]
        total = np.cumsum(lengths)
        where = np.repeat(self.at[pieces] - (total - lengths), lengths) + np.arange(total[-1] if len(total) else 0)
        bounds = np.concatenate([[0], total])[offsets]
        stay = np.ones(len(where), bool)
        stay[bounds[:-1][np.diff(bounds) > 0]] = False  # the space before a text
        return self.all_bytes[where][stay], np.concatenate([[0], np.cumsum(w.per_text(stay, bounds))])


_loaded = lru_cache(maxsize=2)(Pieces)


def _encode(model: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pieces = _loaded(SparkFiles.get(model))
    for batch in batches:
        keys = batch.column("key").to_numpy()
        for low, high, _ in w.slices(batch.column("text"), find=False, size=SLICE_BYTES):
            texts = batch.column("text").slice(low, high - low).to_pylist()
            ids, counts = pieces.sample(texts, keys[low:high])
            offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            missing = pa.array([t is None for t in texts])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc").slice(low, high - low),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids), mask=missing),
                ],
                names=["doc", "pieces"],
            )


def _decode(model: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pieces = _loaded(SparkFiles.get(model))
    for batch in batches:
        rows = batch.column("pieces")
        for low in range(0, len(rows), 256):
            part = rows.slice(low, 256)
            counts = part.value_lengths().fill_null(0).to_numpy()
            data, bounds = pieces.text_bytes(part.flatten().to_numpy(), np.concatenate([[0], np.cumsum(counts)]))
            valid = part.is_valid()
            texts = pa.StringArray.from_buffers(
                len(part), pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))
            )
            empty = pa.nulls(len(part), pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc").slice(low, 256), part, pc.if_else(valid, texts, empty)],
                names=["doc", "pieces", "decoded"],
            )


def _shipped(df: DataFrame, model_path: str) -> str:
    """Send the model file to all executors; returns its name there."""
    df.sparkSession.sparkContext.addFile(model_path)
    return model_path.rstrip("/").rpartition("/")[2]


def encode(docs: DataFrame, model_path: str, key: str = "doc_id") -> DataFrame:
    """The ``pieces`` of every document's text, and its other columns as the
    struct ``doc``.

    The pieces depend on the text and ``key`` alone. A NULL text has NULL
    pieces, an empty one none; a NULL key is a key like others, so repeated
    rows get equal pieces; other columns may have any names. Spaces, line
    breaks and characters unknown to the model are kept."""
    model = _shipped(docs, model_path)
    rows = docs.select(
        F.struct(*(docs[f"`{c}`"] for c in docs.columns if c != "text")).alias("doc"),
        F.xxhash64(docs[key]).alias("key"),
        docs["text"].cast("string").alias("text"),
    )
    return rows.mapInArrow(partial(_encode, model), schema_of(rows, "doc", "pieces array<int>"))


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """Add the ``decoded`` text to the rows of ``encode``."""
    return encoded.select("doc", "pieces").mapInArrow(
        partial(_decode, _shipped(encoded, model_path)), schema_of(encoded, "doc", "pieces array<int>, decoded string")
    )
