"""The literal paragraph search against a plain scan written from its rules."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from quire.functions import text as T


def _scan(text: str) -> list[str]:
    """Scan from the start: opener is the next <p>, or <P> when no <p>
    remains; closer is the next </p> after it, or </P> when none remains;
    resume after the closer; an opener without a closer ends the search."""
    out, pos = [], 0
    while True:
        o = text.find("<p>", pos)
        if o < 0:
            o = text.find("<P>", pos)
        if o < 0:
            return out
        start = o + 3
        c = text.find("</p>", start)
        if c < 0:
            c = text.find("</P>", start)
        if c < 0:
            return out
        out.append(text[start:c])
        pos = c + 4


def test_literal_search_matches_scan(spark):
    rnd = random.Random(11)
    pieces = ["<p>", "<P>", "</p>", "</P>", "a", "bb", "\n", "\r\n", '<p class="x">', "é", "語", "<b>", " ",
              "<img src=x>", "﷐", "P>"]
    rows = [(i, "".join(rnd.choice(pieces) for _ in range(rnd.randint(0, 30)))) for i in range(4000)]
    rows += [(5000, None), (5001, ""), (5002, "<P>" * 50 + "x" + "</P>" * 50),
             (5003, "".join(T.MARKS) + "<P>a</P><p>b</P>"), (5004, T.MARKS[0] + "<P>" * 100_000 + "x</P>")]
    df = spark.createDataFrame(rows, "id long, text string")
    got = {r["id"]: (r["b"], r["n"]) for r in
           df.select("id", T.literal_bodies(F.col("text")).alias("b"),
                     T.literal_count(F.col("text")).alias("n")).collect()}
    for i, text in rows:
        if text is None:
            assert got[i] == (None, None)
        else:
            want = _scan(text)
            assert got[i] == (want, len(want)), text
