"""Collocations against plain counting of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from odd_texts import documents, empty

from quire.llm.collocations import Summary, collocations, summed

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _expected(rows, threshold, top):
    counts, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(FOLD)):
            words = [w for w in re.split("[ \t]+", piece) if w]
            n[lang or "und"] += len(words)
            for k in range(1, 6):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if a >= threshold and len(p) > 1}
        covered = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                   if j - i < len(p) and a >= f[p[i:j]]}
        found = []
        for p, a in frequent.items():
            if p not in covered:
                score, k = min((1000 * a * n[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, n[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def test_phrases_match_plain_counting(spark):
    rnd = random.Random(1)
    words = ["the", "The", "old", "river", "é", "日本", "mill", "of", "x1", "New", "York"]
    gaps = [" "] * 12 + ["  ", "\t", ", ", ".", "\n", "\r\n", "\x0b", "! "]
    rows = [(rnd.choice(["en", "de", None, "und"]), "".join(w for _ in range(rnd.randint(0, 120)) for w in (rnd.choice(words), rnd.choice(gaps))))
            for _ in range(200)]
    rows += [("en", None), ("en", ""), ("fr", "once only"), ("en", "new york city hall " * 300)]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    for threshold, top in ((4, 2000), (9, 7)):
        got = sorted(map(tuple, collocations(docs, threshold, top=top).collect()))
        assert got == _expected(rows, threshold, top)


def test_odd_documents(spark):
    docs = documents(spark)
    got = sorted(map(tuple, collocations(docs, 3).collect()))
    assert got == _expected([(r["lang"], r["text"]) for r in docs.collect()], 3, 2000)
    assert collocations(empty(spark)).count() == 0


def test_merged_summaries_keep_every_frequent_key():
    rnd = np.random.default_rng(2)
    for threshold in (5, 40):
        values = np.concatenate([rnd.integers(0, 5000, 20_000), np.repeat(rnd.integers(0, 1 << 31, 60), threshold)])
        rnd.shuffle(values)
        summary = Summary(len(values) // threshold + 1)
        for part in np.array_split(values.astype(np.uint32), 37):
            summary.merge(*np.unique(part, return_counts=True))
        keys, counts = np.unique(values, return_counts=True)
        assert set(keys[counts >= threshold]) <= set(summary.reaching(threshold).tolist())
        assert len(summary.keys) <= summary.capacity and summary.error < threshold


def test_a_task_sends_each_phrase_once_while_it_can_hold_them():
    schema = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("size", pa.int32()), ("f", pa.int64())])
    rows = [("en", "a b", 2, 3), ("de", "a b", 2, 1), ("en", None, 0, 9), ("en", "c", 1, 2)]
    batches = [pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema=schema) for _ in range(50)]
    for limit, most in ((1000, 4), (20, 4), (4, 200)):
        out = [row for batch in summed(iter(batches), limit) for row in zip(*batch.to_pydict().values())]
        totals = Counter()
        for *key, f in out:
            totals[tuple(key)] += f
        assert totals == {tuple(key): 50 * f for *key, f in rows} and len(out) <= most
    assert list(summed(iter([]))) == []
