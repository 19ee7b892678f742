"""Encoding of whole texts from their distinct words.

Byte-level BPE with the usual word pattern never builds a token across a space
that follows a non-space character: the space starts a new word. A text is cut
at those spaces, each distinct piece is encoded once, and a text's ids are the
ids of its pieces in a row. Natural text repeats its words, so most pieces need
no encoding.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MEMO_CHARS = 16_000_000
_SPACE_AFTER_SPACE = re.compile(r"\s ")
_WORD_START = re.compile(r"(?<=\S) ")


def pieces_of(text: str) -> list[str]:
    """Cut at every space after a non-space character. All pieces but the
    first stand for a space and the piece."""
    if _SPACE_AFTER_SPACE.search(text):
        return _WORD_START.split(text)
    return text.split(" ")


class WordMemo:
    """Ids of texts, by an encoder that is only asked for new pieces.

    ``encode`` takes a list of distinct strings and returns the ids of each as
    little-endian unsigned 32-bit integers. When the memo's pieces would hold over
    ``limit`` characters, it forgets those that the texts at hand do not have. That
    bounds its memory, which a worker keeps between tasks, and changes no result.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], limit: int = MEMO_CHARS):
        self.encode, self.limit = encode, limit
        self.known: dict[str, bytes] = {}
        self.chars = 0

    def forget(self) -> None:
        self.known, self.chars = {}, 0

    def ids(self, texts: list[str]) -> list[bytes]:
        cut = [pieces_of(t) for t in texts]
        heads = self.encode([c[0] for c in cut])
        rest = set().union(*(c[1:] for c in cut))
        new = [w for w in rest if w not in self.known]
        if self.chars + sum(map(len, new)) > self.limit:
            self.known = {w: self.known[w] for w in rest if w in self.known}
            self.chars = sum(map(len, self.known))
        self.chars += sum(map(len, new))
        self.known.update(zip(new, self.encode([" " + w for w in new])))
        look_up = self.known.__getitem__
        return [head + b"".join(map(look_up, c[1:])) for head, c in zip(heads, cut)]


# White space as the word pattern knows it, for Arrow's patterns.
_WHITE = r"\s\x0b\x1c-\x1f\x{85}\p{Z}"


class LibraryEncoder:
    """Ids of text columns from a byte-level BPE file of the ``tokenizers`` library.

    Each distinct word of a column is encoded once. Plain words (no white space or
    special string) are encoded many to a call: each starts with the only token
    that begins with a space, which shows where its ids start.
    """

    def __init__(self, model: bytes, words_per_call: int = 100):
        # Spark's tasks use all cores already. The library reads this at each call.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import tokenizers

        self.tokenizer = tokenizers.Tokenizer.from_str(model.decode("utf-8"))
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words_per_call = words_per_call
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.opens_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.opens_word[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True

    def _encode(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the strings in a row, and the number of each string's."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(strings, add_special_tokens=False)]
        return (np.concatenate([np.array(ids, dtype="<u4") for ids in found] or [np.zeros(0, dtype="<u4")]),
                np.fromiter(map(len, found), np.int64, len(found)))

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """As :meth:`_encode`, for words that a space precedes."""
        plain = pc.match_substring_regex(words, f"^[^{_WHITE}<]+$").to_numpy(zero_copy_only=False)
        joined = words.filter(pa.array(plain)).to_pylist()
        size = self.words_per_call
        ids, _ = self._encode([" " + " ".join(joined[i:i + size]) for i in range(0, len(joined), size)])
        starts = np.flatnonzero(self.opens_word[ids])
        if len(starts) != len(joined):
            raise ValueError("the vocabulary has no token of its own for the start of a word")
        other, other_counts = self._encode([" " + w for w in words.filter(pa.array(~plain)).to_pylist()])
        counts = np.empty(len(words), dtype=np.int64)
        counts[plain], counts[~plain] = np.diff(starts, append=len(ids)), other_counts
        return reorder(np.concatenate([ids, other]), np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)]), counts)

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a column's texts in a row, and the number of each text's."""
        # Where white space precedes a space, it depends on what follows how they are cut.
        plain = pc.invert(pc.match_substring_regex(texts, f"[{_WHITE}] ")).to_numpy(zero_copy_only=False)
        cut = pc.split_pattern(texts.filter(pa.array(plain)), " ")
        pieces, first = cut.flatten(), cut.offsets.to_numpy()[:-1] - cut.offsets[0].as_py()
        is_first = np.zeros(len(pieces), dtype=bool)
        is_first[first] = True
        words = pieces.filter(pa.array(~is_first)).dictionary_encode()
        word_ids, word_counts = self._encode_words(words.dictionary)
        # Whole texts and first pieces have no space before them.
        other_ids, other_counts = self._encode(pieces.filter(pa.array(is_first)).to_pylist()
                                               + texts.filter(pa.array(~plain)).to_pylist())
        # Which entry of (words, first pieces, whole texts) stands at each place.
        entry = np.empty(len(pieces), dtype=np.int32)
        entry[~is_first] = words.indices.to_numpy(zero_copy_only=False)
        entry[is_first] = len(word_counts) + np.arange(len(first))
        per_text = np.ones(len(texts), dtype=np.int64)
        per_text[plain] = np.diff(np.append(first, len(pieces)))
        entries = np.empty(len(entry) + int((~plain).sum()), dtype=np.int32)
        whole = (np.cumsum(per_text) - 1)[~plain]
        rest = np.ones(len(entries), dtype=bool)
        rest[whole] = False
        entries[rest], entries[whole] = entry, len(word_counts) + len(first) + np.arange(len(whole))
        counts = np.concatenate([word_counts, other_counts])
        sums = np.concatenate([[0], np.cumsum(counts[entries])])
        ends = np.cumsum(per_text)
        return take_runs(np.concatenate([word_ids, other_ids]), counts, entries), sums[ends] - sums[ends - per_text]


def take_runs(values: np.ndarray, counts: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """``values`` holds runs of ``counts`` values; the wanted runs in a row."""
    kind = np.int32 if max(len(values), int(counts[wanted].sum())) < 1 << 31 else np.int64
    starts, sizes = np.cumsum(counts) - counts, counts[wanted]
    place = np.repeat((starts[wanted] - (np.cumsum(sizes) - sizes)).astype(kind), sizes)
    place += np.arange(len(place), dtype=kind)
    return values[place]


def reorder(values: np.ndarray, owners: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of values that belong to ``owners``, in ascending order of owner;
    ``counts`` is by owner."""
    place = np.empty(len(owners), dtype=np.int64)
    place[owners] = np.arange(len(owners))
    return take_runs(values, counts[owners], place), counts


@lru_cache(maxsize=1)
def library_encoder(model: bytes) -> LibraryEncoder:
    """One encoder for all tasks that a Python worker runs."""
    return LibraryEncoder(model)
