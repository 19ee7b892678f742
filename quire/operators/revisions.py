"""What changed between two versions of a document's paragraphs."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from quire.functions import text as T
from quire.operators.paragraphs import MAX_CHARS, processable


def common_length(old: list, new: list) -> int:
    """Length of the longest common subsequence of two lists.

    Each bit of one long integer stands for an item of ``old``, so an item of ``new``
    costs a few integer operations, and memory grows with the length of the lists.
    """
    start, shorter = 0, min(len(old), len(new))
    while start < shorter and old[start] == new[start]:
        start += 1
    end = 0
    while end < shorter - start and old[-1 - end] == new[-1 - end]:
        end += 1
    shared = set(old[start:len(old) - end]) & set(new[start:len(new) - end])
    old = [item for item in old[start:len(old) - end] if item in shared]
    new = [item for item in new[start:len(new) - end] if item in shared]
    places: dict = {}
    for place, item in enumerate(old):
        places.setdefault(item, []).append(place)

    @lru_cache(maxsize=64)
    def bits_of(item) -> int:
        bits = np.zeros(len(old), np.uint8)
        bits[places[item]] = 1
        return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")

    # A zero bit marks an item of old at which the common subsequence grows by one.
    every = (1 << len(old)) - 1
    state = every
    for item in new:
        matches = state & bits_of(item)
        state = ((state + matches) | (state - matches)) & every
    return start + end + len(old) - state.bit_count()


@F.pandas_udf(LongType())
def _common_length(old: pd.Series, new: pd.Series) -> pd.Series:
    return pd.Series([0 if a is None or b is None else common_length(list(a), list(b)) for a, b in zip(old, new)], dtype="int64")


def _digest(fragment: Column) -> Column:
    """Stands for a paragraph of any length; NULL has a digest of its own."""
    return F.coalesce(F.sha2(fragment, 256), F.lit(""))


def paragraph_changes(headers: DataFrame, fragments: DataFrame, max_chars: int = MAX_CHARS) -> DataFrame:
    """Compare stored fragments with the paragraphs that the literal search finds now.

    Returns ``header_id, kept, removed, added, first_change`` for every document with a
    stored or a present paragraph. ``kept`` paragraphs are equal and in the same order in
    both versions, so an insertion doesn't turn all later ones into changes.
    ``first_change`` is the first position at which the versions differ, NULL if they
    don't. Repeated fragment rows count once; fragments without a document or a position
    are left out. Only digests are shuffled, and one task holds those of single documents.
    """
    stored = fragments.where("header_id IS NOT NULL AND no IS NOT NULL").groupBy("header_id").agg(F.array_sort(F.collect_set(
        F.struct("no", "id", _digest(F.col("fragment")).alias("digest"), "fragment_len", "memo"))).alias("rows")).select(
        "header_id", F.col("rows.digest").alias("old"))
    present = headers.where(processable(F.col("text"), max_chars)).select(
        F.col("id").alias("header_id"),
        F.transform(T.literal_bodies(F.col("text")), lambda body: _digest(F.nullif(body, F.lit("")))).alias("new"))
    none = F.array().cast("array<string>")
    both = stored.join(present, "header_id", "full").select(
        "header_id", F.coalesce("old", none).alias("old"), F.coalesce("new", none).alias("new")).where(
        "size(old) + size(new) > 0")
    changed = F.col("old") != F.col("new")
    n_old, n_new = F.size("old").cast("long"), F.size("new").cast("long")
    differs = F.array_position(F.zip_with("old", "new", lambda a, b: ~a.eqNullSafe(b)), F.lit(True))
    return both.select(
        "header_id", n_old.alias("n_old"), n_new.alias("n_new"), F.when(changed, differs).alias("first_change"), changed.alias("changed"),
        _common_length(F.when(changed, F.col("old")), F.when(changed, F.col("new"))).alias("common")).select(
        "header_id", F.when(F.col("changed"), F.col("common")).otherwise(F.col("n_old")).alias("kept"), "n_old", "n_new",
        "first_change").select("header_id", "kept", (F.col("n_old") - F.col("kept")).alias("removed"),
                               (F.col("n_new") - F.col("kept")).alias("added"), "first_change")
