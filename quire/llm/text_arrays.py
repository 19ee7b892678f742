"""Words and word shingles of whole Arrow text columns as NumPy arrays.

A word is a run of bytes other than space and ``\\t \\n \\v \\f \\r``. Words are
identified by 64-bit hashes computed for a whole batch at once, so no Python
code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
# Text encoded at a time: a larger part repeats more of its words.
ENCODED_BYTES = 4 << 20
# Text hashed at a time. The tables of powers are as long and stay in memory.
HASHED_BYTES = 256 << 10
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A"):ord("Z") + 1] += 32
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_powers = {_BASE: np.ones(1, dtype=np.uint64), pow(_BASE, -1, 1 << 64): np.ones(1, dtype=np.uint64)}


def _power_table(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64, kept for the next call
    unless one long word needs more than the usual."""
    table = _powers[base]
    if len(table) < n:
        table = np.full(n, base, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if n <= HASHED_BYTES + 1:
            _powers[base] = table
    return table[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def offsets_of(texts: pa.Array) -> np.ndarray:
    """Byte offsets of a string column's values in its data buffer."""
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    buffer = texts.buffers()[1]
    if buffer is None or not len(texts):
        return np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(buffer, dtype=kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut a column into runs of at most ``limit`` bytes, or one longer text."""
    offsets, start = offsets_of(texts), 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1)
        yield texts.slice(start, stop - start)
        start = stop


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range; ranges are ascending and disjoint."""
    out = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        base = int(starts[first])
        last = max(first + 1, int(np.searchsorted(ends, base + HASHED_BYTES, side="right")))
        span = data[base:int(ends[last - 1])]
        sums = np.zeros(len(span) + 1, dtype=np.uint64)
        np.cumsum((span.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, len(span)), out=sums[1:])
        a, b = starts[first:last] - base, ends[first:last] - base
        out[first:last] = (sums[b] - sums[a]) * _power_table(pow(_BASE, -1, 1 << 64), len(span) + 1)[a]
        first = last
    return mix(out ^ (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """Words of a column slice: ``row`` is the text's position in the slice,
    ``start`` and ``end`` are byte positions in ``data``."""

    data: np.ndarray
    offsets: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    @property
    def texts(self) -> int:
        return len(self.offsets) - 1

    def per_text(self) -> np.ndarray:
        return np.bincount(self.row, minlength=self.texts)


def words_of(texts: pa.Array, fold_case: bool = False, between: np.ndarray = _SPACE) -> Words:
    """All words of a slice; NULL texts have none. ``fold_case`` lower-cases
    the letters A to Z first. ``between`` flags the bytes that belong to no word."""
    texts = texts.fill_null("") if texts.null_count else texts
    offsets = offsets_of(texts)
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8)[offsets[0]:offsets[-1]] if buffer else np.zeros(0, dtype=np.uint8)
    offsets = offsets - offsets[0]
    if fold_case:
        data = _FOLD[data]
    inside = ~between[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    # A text's first and last byte also bound words, whatever its neighbours hold.
    filled = np.flatnonzero(np.diff(offsets))
    starts[offsets[filled]] = inside[offsets[filled]]
    ends[offsets[filled + 1] - 1] = inside[offsets[filled + 1] - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    row = np.searchsorted(offsets, start, side="right") - 1
    return Words(data, offsets, row, start, end, hash_ranges(data, start, end))


def shingles_of(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every run of ``size`` words inside one text, in text order."""
    n = max(0, len(words.row) - size + 1)
    joined = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        joined = mix(joined * np.uint64(_BASE) + words.hash[k:n + k])
    same = words.row[:n] == words.row[size - 1:size - 1 + n]
    return words.row[:n][same], joined[same]


def shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text. A text with fewer than
    ``size`` words has its whole word sequence as its one shingle; a text
    without words has none."""
    row, hashes = shingles_of(words, size)
    bounds = np.searchsorted(row, np.arange(words.texts + 1))
    word_bounds = np.searchsorted(words.row, np.arange(words.texts + 1))
    for i in range(words.texts):
        if bounds[i] < bounds[i + 1]:
            yield np.unique(hashes[bounds[i]:bounds[i + 1]])
            continue
        whole = np.full(1, word_bounds[i + 1] - word_bounds[i], dtype=np.uint64)
        for h in words.hash[word_bounds[i]:word_bounds[i + 1]]:
            whole = mix(whole * np.uint64(_BASE) + h)
        yield whole[:word_bounds[i + 1] - word_bounds[i]]
