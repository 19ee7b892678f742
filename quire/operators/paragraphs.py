"""Paragraph extraction and per-document text measures.

Each document is handled inside the task that reads it: the pattern runs
once per text, ``posexplode`` generates one row per paragraph, and the
source text is dropped right after, so extraction needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions import text as T

MAX_CHARS = 10_000_000

FRAGMENT_COLUMNS = ["header_id", "no", "fragment", "fragment_len", "memo"]


def processable(text: Column, max_chars: int = MAX_CHARS) -> Column:
    """Documents the extraction jobs read: text present and not too long."""
    return text.isNotNull() & (F.length(text) <= max_chars)


def filter_by_length(docs: DataFrame, text_col: str = "text", max_chars: int = MAX_CHARS) -> DataFrame:
    """Keep documents whose text has at most ``max_chars`` characters; the
    limit itself is kept, NULL text drops out and empty text stays."""
    return docs.where(F.length(text_col) <= max_chars)


def _explode_bodies(docs: DataFrame, id_col: str, bodies: Column, memo: str,
                    empty_len) -> DataFrame:
    exploded = docs.select(F.col(id_col).alias("header_id"),
                           F.posexplode(bodies).alias("__pos", "__body"))
    fragment = F.nullif(F.col("__body"), F.lit(""))
    if empty_len is None:
        length = F.when(fragment.isNull(), F.lit(None)).otherwise(F.length(fragment))
    else:
        length = F.coalesce(F.length(fragment), F.lit(empty_len))
    return exploded.select(
        "header_id",
        (F.col("__pos") + 1).cast("long").alias("no"),
        fragment.alias("fragment"),
        length.cast("long").alias("fragment_len"),
        F.lit(memo).alias("memo"),
    )


def extract_fragments_literal(docs: DataFrame, id_col: str = "id", text_col: str = "text",
                              memo: str = "ADD3", max_chars: int = MAX_CHARS) -> DataFrame:
    """One row per paragraph found by the literal tag search.

    The lower-case opener ``<p>`` is used while one remains in the rest of
    the text, then ``<P>``; closers follow the same rule. Bodies are kept as
    they are, line breaks and inner markup included. An opener with no
    closer ends the document. Empty bodies give a NULL fragment of length 0.
    """
    kept = docs.where(processable(F.col(text_col), max_chars))
    return _explode_bodies(kept, id_col, T.literal_bodies(F.col(text_col)), memo, 0)


def extract_fragments_regex(docs: DataFrame, id_col: str = "id", text_col: str = "text",
                            memo: str = "ADD2", empty_len: int | None = 0,
                            max_chars: int = MAX_CHARS) -> DataFrame:
    """One row per case-insensitive, shortest ``<p>...</p>`` match that does
    not cross a line feed. ``empty_len=None`` reproduces the first method,
    which leaves the length of an empty paragraph NULL."""
    kept = docs.where(processable(F.col(text_col), max_chars))
    return _explode_bodies(kept, id_col, T.regex_bodies(F.col(text_col)), memo, empty_len)


def fragment_stats(docs: DataFrame, id_col: str = "id", text_col: str = "text",
                   max_chars: int = MAX_CHARS) -> DataFrame:
    """Character length and paragraph counts of every processable document,
    by the literal search and by the line-bound match, in one projection."""
    text = F.col(text_col)
    return docs.where(processable(text, max_chars)).select(
        F.col(id_col).alias("id"),
        F.length(text).cast("long").alias("text_len"),
        T.literal_count(text).cast("long").alias("fragment_count"),
        T.regex_count(text).cast("long").alias("regex_count"),
    )


def find_match(docs: DataFrame, pattern: str = T.REGEX_PARAGRAPH, id_col: str = "id",
               text_col: str = "text", start: int = 1, occurrence: int = 1,
               group: int = 1) -> DataFrame:
    """Count matches of ``pattern`` from character ``start``, locate the
    first (1-based position in the whole text, 0 if none) and return capture
    ``group`` of the ``occurrence``-th match (NULL if absent or empty)."""
    rest = F.substring(F.col(text_col), start, 2_147_483_647)
    # The position of the matched text: regexp_instr counts characters above U+FFFF twice.
    first = F.coalesce(F.instr(rest, F.regexp_substr(rest, F.lit(pattern))), F.lit(0))
    return docs.where(F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"),
        F.regexp_count(rest, F.lit(pattern)).cast("long").alias("n_matches"),
        F.when(first > 0, first + F.lit(start - 1)).otherwise(F.lit(0)).cast("long").alias("first_pos"),
        F.nullif(F.try_element_at(F.regexp_extract_all(rest, F.lit(pattern), group), F.lit(occurrence)),
                 F.lit("")).alias("value"),
    )


def slice_text(docs: DataFrame, amount: int, position: int, id_col: str = "id",
               text_col: str = "text") -> DataFrame:
    """1-based slice of ``amount`` characters from ``position``, cut short at
    the end of the text; NULL for non-positive arguments or a start past the
    end."""
    text = F.col(text_col)
    ok = F.lit(amount > 0 and position > 0) & (F.length(text) >= position)
    return docs.select(
        F.col(id_col).alias("id"),
        F.when(ok, F.substring(text, position, max(amount, 0))).alias("slice"),
    )


def text_lengths(docs: DataFrame, id_col: str = "id", text_col: str = "text") -> DataFrame:
    """Character length of every document (NULL for NULL text)."""
    return docs.select(F.col(id_col).alias("id"), F.length(text_col).cast("long").alias("text_len"))
