"""Exact grouped percentiles against a brute-force computation."""

from __future__ import annotations

import math
import random

from quire.functions.percentiles import discrete_percentiles, grouped_discrete_percentiles


def _brute(values, p):
    ordered = sorted(values)
    return ordered[max(1, math.ceil(round(p * len(ordered), 9))) - 1]


def test_grouped_percentiles_match_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    # One hot group with most rows, many small ones, repeated values and NULLs.
    for _ in range(3000):
        rows.append(("hot", rnd.choice([None, rnd.randint(0, 500)])))
    for g in range(40):
        for _ in range(rnd.randint(1, 30)):
            rows.append((f"g{g}", rnd.randint(0, 50)))
    rows.append((None, 5))
    rows.append((None, 9))
    df = spark.createDataFrame(rows, "g string, v long")
    got = {r["g"]: (r["n"], r["p95"], r["p99"]) for r in
           grouped_discrete_percentiles(df, ["g"], "v", [0.95, 0.99], ["p95", "p99"]).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    want = {g: (len(vs), _brute(vs, 0.95), _brute(vs, 0.99)) for g, vs in groups.items()}
    assert got == want


def test_percentiles_keep_large_integers_exact(spark):
    """Neighbouring values above 2**53 are one number as doubles."""
    values = spark.range(9007199254740990, 9007199254741000).toDF("v")
    row = discrete_percentiles(values, "v", [0.4, 0.95], ["a", "b"]).first()
    assert tuple(row) == (9007199254740993, 9007199254740999)
    assert tuple(discrete_percentiles(values.where("v < 0"), "v", [0.5], ["a"]).first()) == (None,)
