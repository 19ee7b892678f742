"""The n-gram join against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from pathlib import Path

import numpy as np
import pytest

from quire.llm import ngram_join
from quire.llm.ngram_join import drop_near_duplicates, near_duplicates, prefix_keys
from quire.session import checkpoint_root


def _shingles(text, size):
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", (text or "").translate(fold)) if w]
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def _components(rows, size, percent):
    sets = {i: _shingles(t, size) for i, t in rows}
    of = {i: i for i in sets}
    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            x, y = sets[a], sets[b]
            if x and y and 100 * len(x & y) >= percent * len(x | y) and of[a] != of[b]:
                low, high = sorted((of[a], of[b]))
                of = {i: low if c == high else c for i, c in of.items()}
    return {i: (len(sets[i]), of[i]) for i in ids}


def _texts(seed, families, copies):
    """Random texts in families of edited copies that also share passages."""
    rnd = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    passage = rnd.choices(words, k=30)
    texts = [None, "", " \n", "one", "One", "two words", "TWO words"]
    for _ in range(families):
        base = rnd.choices(words, k=rnd.choice([2, 8, 25, 60, 150]))
        if rnd.random() < 0.5:
            base += passage * 2
        for _ in range(rnd.randint(1, copies)):
            text = list(base)
            for _ in range(rnd.choice([0, 1, 1, 2, 5])):
                text[rnd.randrange(len(text))] = rnd.choice(words)
            texts.append(" ".join(text))
    rnd.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("size,percent,rare", [(3, 90, 32), (1, 70, 3)])
def test_components_match_all_pairs(spark, monkeypatch, size, percent, rare):
    monkeypatch.setattr(ngram_join, "RARE", rare)
    rows = _texts(size, 30, 12)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(docs, size, percent).collect()}
    assert got == _components(rows, size, percent)


@pytest.mark.parametrize("percent", [70, 80, 90])
def test_similar_sets_share_a_key(percent):
    rnd = np.random.default_rng(percent)
    for _ in range(400):
        n = int(rnd.integers(2, 900))
        universe = np.unique(rnd.integers(-2**62, 2**62, 4 * n))
        rare = set(rnd.choice(universe, len(universe) // 20).tolist())
        x = set(rnd.choice(universe, n, replace=False).tolist())
        y = set(x)
        while True:
            z = set(y)
            if rnd.random() < 0.6:
                z.discard(next(iter(z)))
            z.add(int(rnd.choice(universe)))
            if 100 * len(x & z) < percent * len(x | z):
                break
            y = z
            if rnd.random() < 0.01:
                break

        def keys(s, rare=rare):
            split = [np.array(sorted(v), dtype=np.int64).view(np.uint64) for v in (s - rare, s & rare)]
            return set(prefix_keys(split[0], split[1], 0, len(s), percent))

        assert x == y or keys(x) & keys(y)


def test_empty_table_and_clashing_columns(spark):
    schema = "doc_id long, text string, row string, node string, n int, component_id string"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    text = "a b c d e f g h i j k l m n o p q r s t"
    rows = [(2, text, "r", None, 1, "x"), (1, text + " u", "s", None, 2, "y"), (1, text + " u", "s", None, 2, "y"),
            (3, None, "t", None, 3, "z"), (4, None, "t", None, 3, "z")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, schema))
    assert kept.columns == ["doc_id", "text", "row", "node", "n", "component_id"]
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3, 4]


def test_different_texts_stay_whatever_their_ids(spark):
    texts = [" ".join(f"w{i}x{k}" for k in range(30)) for i in range(6)]
    rows = [*zip([None, None, None, 7, 7, 8], texts), (None, texts[5]), (None, texts[0])]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(rows[:6], key=str)


def test_texts_are_not_copied(spark):
    """What stays on disk after the search is far smaller than the texts."""
    root = Path(checkpoint_root(spark).removeprefix("file:"))

    def held():
        return sum(p.stat().st_size for p in root.rglob("*.parquet") if p.is_file())

    rnd = random.Random(4)
    rows = [(i, " ".join(f"{rnd.getrandbits(64):x}" for _ in range(300))) for i in range(400)]
    rows += [(i + 400, text + " more") for i, text in rows[:10]]
    docs, before = spark.createDataFrame(rows, "doc_id long, text string"), held()
    assert drop_near_duplicates(docs).count() == 400
    assert held() - before < sum(len(text) for _, text in rows) / 20
