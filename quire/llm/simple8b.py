"""Simple-8b: variable numbers of integers packed into 64-bit words.

The top 4 bits of a word select how many values share its other 60 bits:

selector  0   1   2   3   4   5   6  7  8   9   10  11  12  13
values    60  30  20  15  12  10  8  7  6   5   4   3   2   1
bits      1   2   3   4   5   6   7  8  10  12  15  20  30  60

Selector 15 is an escape: the word holds the position, in a separate list, of
one value too large for 60 bits. Selector 14 is unused.
"""

from __future__ import annotations

import numpy as np

COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 0, 1])
BITS = 60 // np.maximum(COUNTS, 1)
ESCAPE = 15
_PAYLOAD = np.uint64((1 << 60) - 1)


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(words, escaped values) of unsigned integers. Each word takes as many of
    the next values as fit; zeros pad the last word."""
    n = len(values)
    padded = np.concatenate([values, np.zeros(60, dtype=values.dtype)])
    selector = np.full(len(padded), ESCAPE, dtype=np.uint8)
    for s in range(13, -1, -1):
        # Narrow values in a row as many as the word holds: the last selector that fits stays.
        narrow = np.flatnonzero(padded >> padded.dtype.type(BITS[s]) == 0) if BITS[s] < 8 * padded.itemsize \
            else np.arange(len(padded))
        last = COUNTS[s] - 1
        selector[narrow[:len(narrow) - last][narrow[last:] - narrow[:len(narrow) - last] == last]] = s
    selector = selector[:n]
    padded = padded.astype(np.uint64)
    steps, firsts, i = COUNTS[selector].tolist(), [], 0
    while i < n:
        firsts.append(i)
        i += steps[i]
    first = np.array(firsts, dtype=np.int64)
    chosen = selector[first]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for s in np.unique(chosen):
        at = np.flatnonzero(chosen == s)
        if s == ESCAPE:
            words[at] |= np.arange(len(at), dtype=np.uint64)
            continue
        for k in range(COUNTS[s]):
            words[at] |= padded[first[at] + k] << np.uint64(k * BITS[s])
    return words, values[first[chosen == ESCAPE]].astype(np.uint64)


def unpack(words: np.ndarray, escaped: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` values that :func:`pack` was given."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    payload = words & _PAYLOAD
    ends = np.cumsum(COUNTS[selector])
    starts = ends - COUNTS[selector]
    out = np.zeros(int(ends[-1]) if len(ends) else 0, dtype=np.uint64)
    for s in np.unique(selector):
        at = selector == s
        if s == ESCAPE:
            out[starts[at]] = escaped[payload[at].astype(np.int64)]
            continue
        mask = np.uint64((1 << int(BITS[s])) - 1)
        for k in range(COUNTS[s]):
            out[starts[at] + k] = (payload[at] >> np.uint64(k * BITS[s])) & mask
    return out[:n]
