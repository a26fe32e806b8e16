"""Byte-level BPE: encoding texts to token ids and back.

A text is split by a pattern, and each match is encoded by itself. If the
tokens of a stretch of bytes are cut between two tokens, each side is the
encoding of its own bytes. So every prefix has one valid last token, and the
prefixes' last tokens follow from each other: the last token of a prefix is
the one that ends there and fits behind the last token of the rest. Storing
them makes appending exact without starting over, and a change in the middle
costs only the bytes around it.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm import words as w
from ticketlens.llm.exchange import schema_of

#: The split pattern that the vocabulary was made with.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Matches whose tokens a task remembers, and their longest length.
REMEMBERED, REMEMBERED_LENGTH = 1 << 19, 64
#: Texts encoded together.
SLICE_BYTES = 4 << 20


class Remembered(dict):
    """Results of a function by argument; starts over when there are many."""

    def __init__(self, function):
        self.function = function

    def __missing__(self, argument):
        result = self.function(argument)
        if len(self) >= REMEMBERED:
            self.clear()
        if not isinstance(argument, str) or len(argument) <= REMEMBERED_LENGTH:
            self[argument] = result
        return result


class Vocabulary:
    """Tokens by rank, as read from a file with a base64 token and its rank
    per line."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        #: What tokens end with: a stretch that no token ends with needs no longer look.
        self.endings = {token[i:] for token in self.ranks for i in range(len(token))}
        self.longest = max(map(len, self.ranks))
        self.known_edges: dict[int, tuple[list[int], list[int]]] = {}
        self.fitting = Remembered(lambda pair: self.fits(*pair))
        self.known = Remembered(self.encode_match)
        self.split = regex.compile(SPLIT).findall
        lengths = np.array([len(token) for token in self.tokens])
        self.lengths, self.starts = lengths, np.cumsum(lengths) - lengths
        self.all_bytes = np.frombuffer(b"".join(self.tokens), np.uint8)

    def merge(self, data: bytes, below: int | None = None) -> list[bytes]:
        """Join neighbours, the lowest rank first, while there are ranks
        ``below`` the given one (any rank if None)."""
        below = len(self.tokens) if below is None else below
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            ranks = [self.ranks.get(a + b, below) for a, b in zip(parts, parts[1:])]
            best = min(ranks)
            if best >= below:
                break
            i = ranks.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def edges(self, token: int) -> tuple[list[int], list[int]]:
        """What stands at the left and at the right end of a token while it is
        joined from single bytes, in the order of joining."""
        known = self.known_edges.get(token)
        if known is None:
            parts = self.merge(self.tokens[token], below=token)
            if len(parts) == 1:
                known = [token], [token]
            else:
                known = [*self.edges(self.ranks[parts[0]])[0], token], [*self.edges(self.ranks[parts[-1]])[1], token]
            self.known_edges[token] = known
        return known

    def fits(self, token: int, after: int) -> bool:
        """Whether the bytes of two tokens are encoded as these two.

        Ranks are joined in rising order. So what meets at the border at any
        time follows from both tokens' edges, and the tokens stay apart unless
        those two could be joined before either of them grows. Of equal ranks
        the one further left goes first."""
        lefts, rights = self.edges(token)[1], self.edges(after)[0]
        i = j = 0
        never = len(self.tokens)
        while True:
            grow_left = lefts[i + 1] if i + 1 < len(lefts) else never
            grow_right = rights[j + 1] if j + 1 < len(rights) else never
            across = self.ranks.get(self.tokens[lefts[i]] + self.tokens[rights[j]], never)
            if across < grow_left and across <= grow_right:
                return False
            if grow_left == grow_right == never:
                return True
            if grow_left <= grow_right:
                i += 1
            else:
                j += 1

    def encode_match(self, match: str) -> tuple[int, ...]:
        """Tokens of one match of the split pattern."""
        data = match.encode()
        whole = self.ranks.get(data)
        return (whole,) if whole is not None else PrefixTokens(self, data).tokens()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Tokens of all texts. Matches not seen before are taken in sorted
        order, so that each goes on from the bytes it shares with the last."""
        matches = list(map(self.split, texts))
        shared = PrefixTokens(self)
        for match in sorted(match for match in set(chain.from_iterable(matches)) if match not in self.known):
            if len(match) <= REMEMBERED_LENGTH and match.encode() not in self.ranks:
                self.known[match] = shared.change_to(match.encode())
        return [np.fromiter(chain.from_iterable(map(self.known.__getitem__, found)), np.int32) for found in matches]

    def encode_change(self, old: str, tokens: np.ndarray, new: str) -> np.ndarray:
        """The tokens of ``new``, given those of ``old``: only the matches
        around the changes are encoded. The pattern looks ahead by two
        characters at most, or to the end of a run of spaces, and never back.
        So matches that end further before the first change stay, and so do
        those behind the last change from the first common start on."""
        short = min(len(old), len(new))
        same = _common(old, new, short)
        tail = _common(old[::-1], new[::-1], short - same)
        old_ends = np.cumsum([0, *map(len, self.split(old))])
        stay = next((e for e in old_ends[old_ends <= same - 2][::-1].tolist() if not old[e - 1 : e].isspace()), 0)
        starts_again = set((old_ends[old_ends >= len(old) - tail] + len(new) - len(old)).tolist())
        found: list[int] = []
        at = stay
        for match in regex.compile(SPLIT).finditer(new, stay):
            if at in starts_again:
                break
            found.extend(self.known[match.group()])
            at = match.end()
        ends = np.concatenate([[0], np.cumsum(self.lengths[tokens])])
        head = np.searchsorted(ends, len(old[:stay].encode()))
        rest = np.searchsorted(ends, len(old[: at + len(old) - len(new)].encode()))
        return np.concatenate([tokens[:head], np.array(found, np.int32), tokens[rest:]])

    def decode(self, tokens: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all rows' tokens, and the bounds of each row's bytes."""
        lengths = self.lengths[tokens]
        total = np.concatenate([[0], np.cumsum(lengths)])
        where = np.repeat(self.starts[tokens] - total[:-1], lengths) + np.arange(total[-1])
        return self.all_bytes[where], total[offsets]


def _common(a: str, b: str, most: int) -> int:
    """Length of the common start of two texts, ``most`` at most."""
    low, high = 0, most
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class PrefixTokens:
    """Bytes with the last token of each of their prefixes."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", []
        self.append(data)

    def _last_tokens(self, first: int) -> Iterator[int]:
        """For each prefix from ``first`` bytes on, the token that ends it and
        fits behind the last token before."""
        data, last = self.data, self.last
        ranks, endings, fitting = self.vocabulary.ranks, self.vocabulary.endings, self.vocabulary.fitting
        for end in range(first, len(data) + 1):
            for start in range(end - 1, -1, -1):
                part = data[start:end]
                if part not in endings:
                    raise ValueError("the vocabulary lacks single bytes")
                token = ranks.get(part)
                if token is not None and (start == 0 or fitting[last[start - 1], token]):
                    yield token
                    break

    def append(self, more: bytes) -> None:
        """Add bytes at the end; known prefixes keep their tokens."""
        self.data += more
        for token in self._last_tokens(len(self.last) + 1):
            self.last.append(token)

    def replace(self, start: int, end: int, new: bytes) -> None:
        """Put other bytes in the place of ``[start, end)``. Behind them, tokens
        are looked up until as many in a row as the longest token has bytes are
        as before; all later ones follow from these."""
        before = self.last[end:]
        self.data = self.data[:start] + new + self.data[end:]
        del self.last[start:]
        same = 0
        for behind, token in enumerate(self._last_tokens(start + 1), -len(new)):
            self.last.append(token)
            same = same + 1 if behind >= 0 and token == before[behind] else 0
            if same == self.vocabulary.longest:
                self.last.extend(before[behind + 1 :])
                break

    def change_to(self, data: bytes) -> tuple[int, ...]:
        """The tokens of other bytes, which may begin as the present ones do."""
        same = len(commonprefix([self.data, data]))
        self.data = self.data[:same]
        del self.last[same:]
        self.append(data[same:])
        return self.tokens()

    def tokens(self) -> tuple[int, ...]:
        """The encoding, read backwards from the last token."""
        found, end = [], len(self.data)
        while end:
            found.append(self.last[end - 1])
            end -= len(self.vocabulary.tokens[found[-1]])
        return tuple(reversed(found))


_loaded = lru_cache(maxsize=2)(Vocabulary)


def _lists(tokens: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in tokens])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int32), *tokens])))


def _encode(file: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    vocabulary = _loaded(SparkFiles.get(file))
    for batch in batches:
        for low, high, _ in w.slices(batch.column("text"), find=False, size=SLICE_BYTES):
            texts = batch.column("text").slice(low, high - low).fill_null("").to_pylist()
            tokens = _lists(vocabulary.encode(texts))
            yield pa.RecordBatch.from_arrays([batch.column("doc").slice(low, high - low), tokens], names=["doc", "tokens"])


def _encode_changes(file: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    vocabulary = _loaded(SparkFiles.get(file))
    for batch in batches:
        rows = zip(*(batch.column(c).to_pylist() for c in ("old_text", "tokens", "text")))
        tokens = [vocabulary.encode_change(old or "", np.array(known or [], np.int32), new or "") for old, known, new in rows]
        yield pa.RecordBatch.from_arrays([batch.column("doc"), _lists(tokens)], names=["doc", "tokens"])


def _decode(file: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    vocabulary = _loaded(SparkFiles.get(file))
    for batch in batches:
        for low in range(0, len(batch), 256):
            part = batch.slice(low, 256)
            tokens = part.column("tokens")
            offsets = np.concatenate([[0], np.cumsum(tokens.value_lengths().fill_null(0).to_numpy())])
            data, bounds = vocabulary.decode(tokens.flatten().to_numpy(), offsets)
            decoded = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(part), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
            )
            yield pa.RecordBatch.from_arrays([part.column("doc"), tokens, decoded.cast(pa.binary())], names=["doc", "tokens", "decoded"])


def _mapped(rows: DataFrame, function, ranks_path: str, columns: str) -> DataFrame:
    """Run ``function`` where the vocabulary's file has been sent to."""
    rows.sparkSession.sparkContext.addFile(ranks_path)
    return rows.mapInArrow(partial(function, ranks_path.rstrip("/").rpartition("/")[2]), schema_of(rows, "doc", columns))


def _without(docs: DataFrame, *used: str):
    return F.struct(*(docs[f"`{c}`"] for c in docs.columns if c not in used)).alias("doc")


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """The ``tokens`` of every document's text, and its other columns as the
    struct ``doc``. Strings of special tokens are ordinary text. NULL and empty
    texts have no tokens; repeated rows are encoded alike."""
    rows = docs.select(_without(docs, "text"), docs["text"].cast("string").alias("text"))
    return _mapped(rows, _encode, ranks_path, "tokens array<int>")


def encode_changes(docs: DataFrame, ranks_path: str) -> DataFrame:
    """As ``encode``, for documents that have changed: ``docs`` also has the
    ``old_text`` and its ``tokens``, and only text near the changes is encoded."""
    used = "text", "old_text", "tokens"
    return _mapped(docs.select(_without(docs, *used), *used), _encode_changes, ranks_path, "tokens array<int>")


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add the ``decoded`` UTF-8 bytes to the rows of ``encode``."""
    return _mapped(encoded.select("doc", "tokens"), _decode, ranks_path, "tokens array<int>, decoded binary")
