"""Counts that describe the writing in whole texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.llm.text_arrays import hash_ranges, mix, shingles_of, slices, words_of

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_marks", "n_lines")
_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_MARK = np.zeros(256, dtype=bool)  # printable one-byte characters that are no letters
_MARK[[b for b in range(0x21, 0x7F) if not chr(b).isalpha()]] = True


def _count(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Flagged bytes of each text."""
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def _seen(row: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags of values that occur more than once in their text, and of those
    that occur earlier in it."""
    keys = mix(hashes + row.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later = np.zeros(len(keys), dtype=bool)
    later[order[1:][same]] = True
    often = later.copy()
    often[order[:-1][same]] = True
    return often, later


def _statistics(texts: pa.Array) -> np.ndarray:
    words = words_of(texts)
    n = words.texts
    in_word = np.zeros(len(words.data) + 1, dtype=np.int8)
    in_word[words.start] += 1
    in_word[words.end] -= 1
    characters = (words.data & 0xC0) != 0x80  # a character's first byte
    word_chars = _count(characters & (np.cumsum(in_word[:-1], dtype=np.int8) > 0), words.offsets)
    # Lines of each text: bounded by line feeds and by the texts themselves.
    feeds = np.flatnonzero(words.data == 0x0A)
    starts = np.union1d(words.offsets[:-1], feeds + 1)
    starts = starts[starts < len(words.data)]
    ends = np.append(starts, len(words.data))[1:]
    ends = ends - (words.data[ends - 1] == 0x0A)
    filled = np.searchsorted(words.start, ends) > np.searchsorted(words.start, starts)
    starts, ends = starts[filled], ends[filled]
    line_row = np.searchsorted(words.offsets, starts, side="right") - 1
    _, repeated_lines = _seen(line_row, hash_ranges(words.data, starts, ends))
    # Words inside any three-word window that its text holds more than once.
    rows, windows = shingles_of(words, 3)
    often, _ = _seen(rows, windows)
    same_text = words.row[:-2] == words.row[2:] if len(words.row) > 2 else np.zeros(0, dtype=bool)
    first = np.flatnonzero(same_text)[often]
    covered = np.zeros(len(words.row), dtype=bool)
    for k in range(3):
        covered[first + k] = True
    return np.column_stack([
        words.per_text(), word_chars, _count(_SYMBOL[words.data], words.offsets),
        np.bincount(line_row[repeated_lines], minlength=n), np.bincount(words.row[covered], minlength=n),
        _count(_MARK[words.data], words.offsets), np.bincount(line_row, minlength=n)]).astype(np.int64)


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in STATISTICS]))
def text_statistics(texts: pa.Array) -> pa.Array:
    """Of each text (NULL: all 0), with words as runs of anything but space and
    ``\\t`` to ``\\r``: words, characters in words, characters of ``#*$%&|<>``,
    lines with a word that equal an earlier line, words in three-word windows
    that occur more than once, characters that are printable ASCII but no
    letters, and lines with a word."""
    found = [_statistics(part) for part in slices(texts)] or [np.zeros((0, len(STATISTICS)), dtype=np.int64)]
    return pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(found).T], names=list(STATISTICS))


# Spark would otherwise run it once for a filter on the counts and again for their values.
text_statistics = text_statistics.asNondeterministic()
