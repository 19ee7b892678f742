"""Token counts, token files and BPE against the tokenizer libraries."""

from __future__ import annotations

import hashlib
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from odd_texts import documents, empty
from pyspark.sql import functions as F

import corpus_pipeline
from quire.llm import text_arrays
from quire.llm.bpe import TrieEncoder, decode_ids, encode_documents, encode_texts
from quire.llm.simple8b import pack, unpack
from quire.llm.stored import stored
from quire.llm.token_counts import ChunkedCounter, count_tokens
from quire.llm.token_files import read_token_files, write_token_files
from quire.llm.tokenizer_files import tokenizer_path
from quire.llm.word_memo import LibraryEncoder, WordMemo

BYTE_BPE, PIECES = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library_ids():
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_file(BYTE_BPE)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def _raw(ids):
    return np.array(ids, dtype="<u4").tobytes()


def test_chunked_counts_match_whole_texts():
    import sentencepiece

    whole = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    rnd = random.Random(1)
    parts = [" ", "  ", "▁", "\n", "the", " and", "日", "本", "é", "Ġ", "😀", "x" * 30, "1", "\x00"]
    texts = ["".join(rnd.choices(parts, k=rnd.randint(0, 90))) for _ in range(1500)]
    for chunk, overlap in ((12, 3), (60, 10)):
        assert ChunkedCounter(Path(PIECES).read_bytes(), chunk, overlap).counts(texts) == [
            len(whole.encode(t)) for t in texts]


def test_token_counts_of_odd_documents(spark):
    import sentencepiece

    whole = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    docs = documents(spark)
    got = sorted(map(tuple, count_tokens(docs, PIECES).collect()), key=str)
    want = [(r["doc_id"], len((r["text"] or "").encode()), len(whole.encode(r["text"] or ""))) for r in docs.collect()]
    assert got == sorted([(*w, w[2] > 4096) for w in want], key=str)
    assert count_tokens(empty(spark), PIECES).count() == 0


def test_simple8b_round_trip():
    rnd = random.Random(2)
    for _ in range(300):
        bits = rnd.choices([1, 1, 2, 5, 10, 16, 20, 60, 61, 64], k=rnd.randint(0, 200))
        values = np.array([rnd.getrandbits(b) for b in bits], dtype=np.uint64)
        assert (unpack(*pack(values), len(values)) == values).all()


def test_token_files_hold_all_ids_in_order(spark, tmp_path, library_ids):
    docs, path = documents(spark), str(tmp_path / "ids")
    write_token_files(docs, path, BYTE_BPE)
    got = sorted(read_token_files(spark, path).collect(), key=lambda r: r["start"])
    rows = sorted(docs.collect(), key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0))
    assert [r["doc_id"] for r in got] == [r["doc_id"] for r in rows]
    want = [_raw(library_ids(r["text"]) + [0]) for r in rows]
    assert [zlib.crc32(r["ids"]) for r in got] == list(map(zlib.crc32, want))
    assert [r["start"] for r in got] == np.cumsum([0] + [len(w) // 4 for w in want])[:-1].tolist()
    write_token_files(empty(spark), str(tmp_path / "none"), BYTE_BPE)
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_columns_are_encoded_like_whole_texts(library_ids):
    """Words, white space of all kinds and special strings in any order."""
    rnd = random.Random(7)
    parts = [" ", " ", " ", "the", "river", "日本", "\u3000", "\xa0", "\n", "\x1c", "\t", "<", "<|endoftext|>", "'s", "12", "é", "."]
    texts = ["".join(rnd.choices(parts, k=rnd.randint(0, 40))) for _ in range(3000)]
    encoder = LibraryEncoder(Path(BYTE_BPE).read_bytes(), words_per_call=7)
    for column in (pa.array(texts), pa.array(texts).slice(11, 500), pa.array([], pa.string())):
        ids, counts = encoder.ids(column)
        want = [library_ids(t) for t in column.to_pylist()]
        assert counts.tolist() == list(map(len, want)) and ids.tolist() == [i for w in want for i in w]


def test_long_words_take_memory_by_their_length(library_ids):
    import tracemalloc

    encode, rnd = TrieEncoder(Path(BYTE_BPE).read_bytes()), random.Random(8)
    word = "".join(rnd.choices("acgt", k=100_000))
    assert encode([word[:3000]]) == [_raw(library_ids(word[:3000]))]
    tracemalloc.start()
    ids = encode([word])[0]
    assert tracemalloc.get_traced_memory()[1] < 200 * len(word)
    tracemalloc.stop()
    assert encode.decode(ids) == word


def test_trie_encoding_matches_the_library(spark, library_ids):
    docs = documents(spark)
    got = sorted(map(tuple, encode_documents(docs, BYTE_BPE).collect()), key=str)
    want = [(r["doc_id"], len(library_ids(r["text"])), hashlib.sha256(_raw(library_ids(r["text"]))).hexdigest(),
             hashlib.sha256((r["text"] or "").encode()).hexdigest()) for r in docs.collect()]
    assert got == sorted(want, key=str)
    there = docs.select("text", encode_texts("text", spark, BYTE_BPE).alias("ids"))
    back = there.select("text", decode_ids("ids", spark, BYTE_BPE).alias("decoded"))
    assert back.where(F.coalesce("text", F.lit("")) != F.col("decoded")).count() == 0
    assert encode_documents(empty(spark), BYTE_BPE).count() == 0


def test_training_sequence_has_ids_in_order(spark):
    rows = [(i, " ".join(f"w{i}" for _ in range(20 + i)), f"s{i % 3}") for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = stored(corpus_pipeline.source_mix(spark, docs, ""))
    want = [(r["doc_id"], r["text"]) for r in corpus_pipeline.source_mix(spark, docs, "").collect()]
    found = corpus_pipeline.bpe_encoding(spark, mixed, "").orderBy("position")
    got = found.select("position", "doc_id", decode_ids("ids", spark, BYTE_BPE).alias("text")).collect()
    assert [tuple(r) for r in got] == [(k, *row) for k, row in enumerate(want, 1)]
    assert {(r["doc_id"], r["text"]) for r in got} <= {row[:2] for row in rows}


def test_a_full_memo_keeps_the_words_in_use():
    asked = []

    def encode(strings):
        asked.extend(strings)
        return [s.encode() for s in strings]

    memo = WordMemo(encode, limit=12)
    for text in ("x often rare1", "x often rare2", "x often rare3"):
        assert memo.ids([text]) == [text.encode()]
        assert sum(map(len, memo.known)) == memo.chars <= 12
    assert asked.count(" often") == 1


def test_hashing_keeps_small_tables_and_does_not_depend_on_place():
    words = [b"one", b"two", b"x" * 1_000_000, b"three"] * 3
    text = b" ".join(words)
    found = text_arrays.words_of(pa.array([text.decode()]))
    assert found.hash.tolist() == [text_arrays.words_of(pa.array([w.decode()])).hash[0] for w in words]
    assert sum(table.nbytes for table in text_arrays._powers.values()) < 8_000_000
