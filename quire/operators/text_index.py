"""A word index over text columns, kept as a postings table.

Terms are maximal runs of Unicode letters and digits, each lower-cased
after it is cut out. The
index is ``(term, id, tf)``; building it is an explode and a count, with
partial aggregation before the shuffle on (term, id).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Maximal runs of Unicode letters and digits.
TERM_PATTERN = r"[\p{L}\p{Nd}]+"


def build_text_index(docs: DataFrame, id_col: str, text_col: str, keep: Sequence[str] = ()) -> DataFrame:
    """Postings ``(term, id, tf)`` for every term occurring in a document, with
    the columns to ``keep``, which hold one value per document."""
    words = docs.where(F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), *keep,
        F.explode(F.regexp_extract_all(F.col(text_col), F.lit(TERM_PATTERN), 0)).alias("word"),
    ).select("id", *keep, F.lower("word").alias("term"))
    return words.groupBy("term", "id", *keep).agg(F.count(F.lit(1)).alias("tf"))


def search_index(searches: DataFrame, index: DataFrame, search_col: str = "search_id",
                 terms_col: str = "terms") -> DataFrame:
    """``search_id, id, score`` of every text that holds all words of a search;
    ``score`` counts their occurrences. The strings of ``terms_col`` are cut into
    words as the index cuts texts. A search without words finds nothing."""
    words = searches.select(F.col(search_col).alias("search_id"), F.explode(terms_col).alias("__text")).select(
        "search_id", F.explode(F.regexp_extract_all("__text", F.lit(TERM_PATTERN), 0)).alias("term"),
    ).select("search_id", F.lower("term").alias("term")).distinct()
    wanted = words.groupBy("search_id").agg(F.count("*").alias("__wanted"))
    hits = index.join(words, "term").groupBy("search_id", "id").agg(F.sum("tf").alias("score"),
                                                                   F.count("*").alias("__found"))
    return hits.join(wanted, "search_id").where("__found = __wanted").select("search_id", "id", "score")


def sync_text_index(index: DataFrame, changed_docs: DataFrame, deleted_ids: DataFrame,
                    id_col: str = "id", text_col: str = "text") -> DataFrame:
    """Bring ``index`` up to date: postings of changed and deleted ids are
    removed, postings of the changed documents' new text are added, and all
    other postings pass through untouched."""
    touched = (changed_docs.select(F.col(id_col).alias("id"))
               .unionByName(deleted_ids.select(F.col(id_col).alias("id"))).distinct())
    kept = index.join(touched, on="id", how="left_anti")
    fresh = build_text_index(changed_docs, id_col, text_col)
    return kept.select("term", "id", "tf").unionByName(fresh.select("term", "id", "tf"))
