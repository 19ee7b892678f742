"""Hard negatives against scoring all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quire.llm.hard_negatives import Block, mine_hard_negatives

SCHEMA = "id long, label int, vector array<float>, score string, slot int"


def _expected(rows, is_anchor):
    good = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v, *_ in rows
            if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for a, (label, v) in good.items():
        if not is_anchor(a):
            continue
        scored = sorted(((-sum(x * y for x, y in zip(v, w)), i, m) for i, (m, w) in good.items() if i != a))
        for p, i, m in [s for s in scored if s[2] == label][:5]:
            near = [(n, j) for n, j, k in scored if k != label and 50 * -p <= 100 * -n <= 95 * -p][:3]
            out += [(a, i, rank, j, -p, -n) for rank, (n, j) in enumerate(near, 1)]
    return sorted(out)


def _rows(spread, n=300, size=8):
    rnd = random.Random(spread)
    centres = [[rnd.uniform(-1, 1) for _ in range(size)] for _ in range(12)]
    rows = []
    for i in range(n):
        centre = rnd.choice(centres)
        rows.append((i, rnd.randrange(4), [float(np.float32(c + rnd.gauss(0, spread))) for c in centre], "x", 1))
    rows += [(n + i, 1, rows[5][2], "x", 1) for i in range(9)]  # ties
    rows += [(900, None, rows[0][2], None, None), (950, 1, None, None, None), (1000, 1, [0.5, None, 0.1], None, None),
             (1050, 2, [0.5, float("nan")], None, None), (1100, 2, [float("inf")] * size, None, None), (1150, 3, [], None, None)]
    return rows


@pytest.mark.parametrize("spread,block", [(0.01, 4096), (0.6, 7)])
def test_matches_all_pairs(spark, monkeypatch, spread, block):
    monkeypatch.setattr("quire.llm.hard_negatives.CELLS", 4000)
    rows = _rows(spread)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = mine_hard_negatives(docs, docs.where("id % 10 = 0"), block_size=block)
    assert sorted(map(tuple, got.collect())) == _expected(rows, lambda i: i % 10 == 0)
    assert mine_hard_negatives(docs.limit(0), docs.limit(0)).count() == 0


def test_bounds_leave_scores_out_but_never_wanted_ones():
    rnd = np.random.default_rng(3)
    centres = rnd.integers(-200, 200, (6, 16))
    vectors = (centres[rnd.integers(0, 6, 400)] + rnd.integers(-2, 3, (400, 16))).astype(float)
    block = Block(np.arange(100), np.zeros(100), vectors[:100])
    exact = vectors[:100] @ vectors.T
    low, high = np.quantile(exact, 0.97, axis=1), np.quantile(exact, 0.98, axis=1)
    found = block.scores(vectors, low, high)
    inside = (exact >= low[:, None]) & (exact <= high[:, None])
    assert (found[inside] == exact[inside]).all() and np.isnan(found).mean() > 0.3


def test_huge_components_are_exact(spark):
    rows = [(i, i % 2, [2.0 ** 21 + i, 3.0 * i], None, None) for i in range(40)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("vector", F.col("vector").cast("array<double>"))
    got = mine_hard_negatives(docs, docs.where("id = 10"))
    assert sorted(map(tuple, got.collect())) == _expected(rows, lambda i: i == 10)
