"""Byte-level BPE encoding over a trie of distinct words, and decoding.

The last token of a prefix is the one vocabulary entry that ends the prefix and
may follow the last token of what comes before it. Two tokens may stand side by
side when encoding their joined bytes gives the same two tokens back. So the
last token of each trie node follows from its ancestors alone, and walking the
trie depth first computes the encoding of every shared prefix once. Sorted
words visit the trie in exactly that order, with the current path as a stack.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from quire.llm.text_arrays import ENCODED_BYTES, slices
from quire.llm.tokenizer_files import broadcast_file, tokenizer_path
from quire.llm.word_memo import MEMO_CHARS, WordMemo
from quire.tables import read_table


def byte_of_symbol() -> dict[str, int]:
    """Vocabulary files write bytes as printable characters: printable Latin-1
    bytes stand for themselves, the others follow from U+0100 on."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(0x100 + i): b for i, b in enumerate(other)}


class TrieEncoder:
    """Ids of strings, and bytes of ids, for one byte-level BPE vocabulary."""

    def __init__(self, model: bytes):
        spec = json.loads(model)
        symbol = byte_of_symbol()
        self.id_of = {bytes(symbol[c] for c in token): i for token, i in spec["model"]["vocab"].items()}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.rank = {tuple(bytes(symbol[c] for c in side) for side in pair): r for r, pair in enumerate(pairs)}
        self.bytes_of = dict(map(reversed, self.id_of.items()))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of |= {i: s.encode("utf-8") for s, i in self.special.items()}
        self.special_split = re.compile(
            "(" + "|".join(re.escape(s) for s in sorted(self.special, key=len, reverse=True)) + ")")
        # Lengths of the entries that end in given bytes (three, or all of a shorter entry), longest first.
        lengths = defaultdict(set)
        for token in self.id_of:
            lengths[token[-3:]].add(len(token))
        self.lengths = {tail: sorted(found, reverse=True) for tail, found in lengths.items()}
        self.follows: dict[tuple[int, int], bool] = {}
        # The library's own word splitter, so both agree on every character's class.
        self.splitter = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)

    def _split(self, text: str) -> list[bytes]:
        return [text[a:b].encode("utf-8") for _, (a, b) in self.splitter.pre_tokenize_str(text)]

    def _merged(self, word: bytes) -> list[bytes]:
        """The defining rule: join the neighbours of lowest rank until none can be."""
        parts = [word[i:i + 1] for i in range(len(word))]
        while len(parts) > 1:
            rank, at = min((self.rank.get(pair, len(self.rank)), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.rank):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _may_follow(self, left: int, right: int) -> bool:
        known = self.follows.get((left, right))
        if known is None:
            a, b = self.bytes_of[left] if left >= 0 else b"", self.bytes_of[right]
            known = self._merged(a + b) == ([a, b] if a else [b])
            if len(self.follows) > 2_000_000:
                self.follows.clear()
            self.follows[left, right] = known
        return known

    def words(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Ids of distinct words, in one depth-first walk of their trie."""
        out: dict[bytes, bytes] = {}
        id_of, follows, lengths = self.id_of, self.follows, self.lengths
        # Of every prefix on the path to the current word, its last token and where that starts.
        last, starts, before = [-1], [0], b""
        for word in sorted(words):
            depth, most = 0, min(len(word), len(before))
            while depth < most and word[depth] == before[depth]:
                depth += 1
            del last[depth + 1:], starts[depth + 1:]
            for end in range(depth + 1, len(word) + 1):
                for length in chain(*(lengths.get(word[end - k:end], ()) for k in range(min(3, end), 0, -1))):
                    start = end - length
                    token = id_of.get(word[start:end]) if start >= 0 else None
                    if token is None:
                        continue
                    ok = follows.get((last[start], token))
                    if ok or ok is None and self._may_follow(last[start], token):
                        break
                else:
                    raise ValueError("a byte is missing from the vocabulary")
                last.append(token)
                starts.append(start)
            ids, end = [], len(word)
            while end:
                ids.append(last[end])
                end = starts[end]
            out[word], before = np.array(ids[::-1], dtype="<u4").tobytes(), word
        return out

    def forget(self) -> None:
        """Drop what was learned from the texts."""
        self.follows = {}

    def __call__(self, strings: list[str]) -> list[bytes]:
        """Ids of each string; special strings inside it become their own id."""
        cut = []
        for s in strings:
            segments = self.special_split.split(s) if self.special and any(x in s for x in self.special) else [s]
            cut.append([x for k, part in enumerate(segments) for x in (
                [self.special[part]] if k % 2 else self._split(part))])
        ids = self.words(list({x for parts in cut for x in parts if isinstance(x, bytes)}))
        return [b"".join(ids[x] if isinstance(x, bytes) else x.to_bytes(4, "little") for x in parts) for parts in cut]

    def decode(self, ids: bytes) -> str:
        """Text of ids; bytes that are no UTF-8 become U+FFFD."""
        tokens = np.frombuffer(ids, dtype="<u4").tolist()
        return b"".join(map(self.bytes_of.__getitem__, tokens)).decode("utf-8", errors="replace")


@lru_cache(maxsize=1)
def _encoder(model: bytes, memo_chars: int = MEMO_CHARS) -> tuple[TrieEncoder, WordMemo]:
    """One encoder and memo for all tasks that a Python worker runs."""
    encoder = TrieEncoder(model)
    return encoder, WordMemo(encoder, memo_chars)


_RESULT = "n_tokens long, ids_sha256 string, decoded_sha256 string"


def encode_texts(text: str | Column, spark: SparkSession, tokenizer: str) -> Column:
    """Ids of each text as little-endian unsigned 32-bit integers (``binary``);
    NULL and empty texts have none."""
    model = broadcast_file(spark, tokenizer)

    @F.arrow_udf("binary")
    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _, memo = _encoder(model.value)
        for column in columns:
            yield pa.array([ids for part in slices(column, ENCODED_BYTES)
                            for ids in memo.ids(pc.fill_null(part, "").to_pylist())], pa.binary())

    return encode(text)


def decode_ids(ids: str | Column, spark: SparkSession, tokenizer: str) -> Column:
    """Text of each id sequence; NULL gives an empty text."""
    model = broadcast_file(spark, tokenizer)

    @F.arrow_udf("string")
    def decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, _ = _encoder(model.value)
        for column in columns:
            yield pa.array([encoder.decode(x.as_py() or b"") for x in column], pa.string())

    return decode(ids)


def encode_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                     keep: Sequence[str] = (), with_ids: bool = False,
                     slice_bytes: int = ENCODED_BYTES, memo_chars: int = MEMO_CHARS,
                     forget: bool = False) -> DataFrame:
    """One row per document: id, the columns to ``keep``, ``n_tokens``, and
    SHA-256 digests of the ids and of the text decoded from them. ``with_ids``
    adds the ``ids`` themselves, as :func:`encode_texts` returns them. NULL texts
    count as empty; other columns are not read; repeated rows give repeated results.
    Less text at a time (``slice_bytes``) and a smaller memo of words (``memo_chars``)
    take longer and leave a worker more memory. To ``forget`` the memo after each task
    leaves that memory to the worker's later tasks, also those of other jobs."""
    spark = docs.sparkSession
    model = broadcast_file(spark, tokenizer)

    @F.arrow_udf(_RESULT + ", ids binary" * with_ids)
    def round_trip(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, memo = _encoder(model.value, memo_chars)
        try:
            for column in columns:
                counts, id_sums, text_sums, held = [], [], [], []
                for part in slices(column, slice_bytes):
                    for ids in memo.ids(pc.fill_null(part, "").to_pylist()):
                        if with_ids:
                            held.append(ids)
                        counts.append(len(ids) // 4)
                        id_sums.append(hashlib.sha256(ids).hexdigest())
                        text_sums.append(hashlib.sha256(encoder.decode(ids).encode("utf-8")).hexdigest())
                columns_out = {"n_tokens": pa.array(counts, pa.int64()), "ids_sha256": pa.array(id_sums, pa.string()),
                               "decoded_sha256": pa.array(text_sums, pa.string())}
                if with_ids:
                    columns_out["ids"] = pa.array(held, pa.binary())
                yield pa.StructArray.from_arrays(list(columns_out.values()), names=list(columns_out))
        finally:
            if forget:
                memo.forget()
                encoder.forget()

    return docs.select(id_col, *keep, round_trip(text_col).alias("r")).select(id_col, *keep, "r.*")


def document_encodings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document; the digests show both are exact."""
    return encode_documents(read_table(spark, sf_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
