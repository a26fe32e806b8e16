"""Words and word windows of many texts at once, as NumPy arrays.

A word is a run of characters other than space and the ASCII control spaces
``\\t \\n \\v \\f \\r``. Those bytes never occur inside a longer UTF-8
character, so words are found on the bytes of a whole column of texts without
making one Python object per word. Words and windows are compared by 64-bit
hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are handled in slices of about this many bytes, which bounds the
#: memory of a task; one longer text makes a slice of its own.
SLICE_BYTES = 1 << 20

SEPARATOR = np.zeros(256, bool)
SEPARATOR[[9, 10, 11, 12, 13, 32]] = True

LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_powers: dict[str, np.ndarray] = {}


def _power(kind: str, base: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    known = _powers.get(kind)
    if known is None or len(known) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        known = np.cumprod(steps, dtype=np.uint64)
        if n <= SLICE_BYTES + 1:
            _powers[kind] = known
    return known[:n]


class Rolling:
    """Hashes of any stretches ``[start, end)`` of one sequence of values."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values * _power("up", _BASE, n), out=self.sums[1:])
        self.back = _power("down", _INVERSE, n + 1)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        raw = (self.sums[ends] - self.sums[starts]) * self.back[starts]
        return mix(raw + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """Words of a slice of texts. Text ``i`` holds the words
    ``[offsets[i], offsets[i + 1])``; word ``w`` holds the bytes
    ``data[starts[w]:ends[w]]``; text ``i`` the bytes
    ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self, fold: np.ndarray | None = None) -> np.ndarray:
        """One hash per word; ``fold`` maps bytes first, as to lower case."""
        data = self.data if fold is None else fold[self.data]
        return Rolling(BYTE_VALUES[data]).hashes(self.starts, self.ends)

    def windows(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of all windows of ``size`` words that lie
        inside one text."""
        last = np.repeat(self.offsets[1:], self.counts) - size
        starts = np.flatnonzero(np.arange(len(hashes)) <= last)
        return starts, Rolling(hashes).hashes(starts, starts + size)


def slices(
    texts: pa.Array | pa.ChunkedArray, find: bool = True, size: int = SLICE_BYTES
) -> Iterator[tuple[int, int, Words | None]]:
    """Cut a column of texts into slices and find their words: yields the
    first row, the row after the last, and the words, or None unless ``find``.
    NULL counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, buffer = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(bounds, bounds[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        low, high = bounds[first], bounds[last]
        yield first, last, _words(data[low:high], bounds[first : last + 1] - low) if find else None
        first = last


def _words(data: np.ndarray, bounds: np.ndarray) -> Words:
    inside = ~SEPARATOR[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    before = np.ones(len(data), bool)
    before[1:] = ~inside[:-1]
    after = np.ones(len(data), bool)
    after[:-1] = ~inside[1:]
    starts = np.flatnonzero(inside & (before | edge[:-1]))
    ends = np.flatnonzero(inside & (after | edge[1:])) + 1
    return Words(data, bounds, starts, ends, np.searchsorted(starts, bounds))


def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set within each text's bounds."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def covered(starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of ``n`` words lie in a window of ``size`` words at ``starts``."""
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, np.minimum(starts + size, n), -1)
    return np.cumsum(steps[:-1]) > 0
