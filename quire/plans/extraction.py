"""The paragraph extraction job and the header statistics update.

A run reads the header table, writes a complete new version of the
fragment table (so the table is emptied and refilled in one published
step) and a new version of the header table whose processed rows carry
fresh ``text_len`` and ``fragment_count``. Skipped documents keep their old
values. Both outputs are deterministic, so a rerun after a stop publishes
the same tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions import text as T
from quire.operators.keys import assign_sequence_ids, running_total
from quire.operators.paragraphs import (FRAGMENT_COLUMNS, MAX_CHARS, extract_fragments_literal,
                                        extract_fragments_regex, processable)
from quire.session import checkpoint
from quire.tables import VersionedTable

HEADER_COLUMNS = ["id", "text", "text_len", "fragment_count"]


@dataclass
class ExtractionResult:
    fragments: DataFrame
    headers: DataFrame


def number_fragments(frags: DataFrame, start: int = 1) -> DataFrame:
    """Give fragments consecutive ids in (header_id, no) order."""
    return assign_sequence_ids(frags, ["header_id", "no"], id_col="id", start=start).select(
        "id", *FRAGMENT_COLUMNS)


def number_by_counts(frags: DataFrame, counts: DataFrame, start: int = 1) -> DataFrame:
    """Consecutive ids in (header_id, no) order when each document's
    fragments are numbered ``no`` = 1..n: a fragment's id is the number of
    fragments in all earlier documents plus its ``no``. ``counts`` holds one
    row per document (``header_id``, ``n``), so the running total is taken
    over documents rather than over fragments, and the fragments are never
    sorted."""
    totals = running_total(counts.select("header_id", "n"), ["header_id"], "n", out_col="__cum")
    before = checkpoint(totals.select(F.col("header_id").alias("__h"),
                                      (F.col("__cum") - F.col("n")).alias("__before")))
    joined = frags.join(before, frags["header_id"] == before["__h"], "inner")
    return joined.select((F.col("__before") + F.col("no") + F.lit(start - 1)).cast("long").alias("id"),
                         *FRAGMENT_COLUMNS)


def headers_with_stats(headers: DataFrame, count_expr, max_chars: int = MAX_CHARS) -> DataFrame:
    """Header rows with ``text_len`` and ``fragment_count`` recomputed from
    the text for processed documents; other rows keep their values."""
    text = F.col("text")
    done = processable(text, max_chars)
    return headers.select(
        "id", "text",
        F.when(done, F.length(text).cast("long")).otherwise(F.col("text_len")).alias("text_len"),
        F.when(done, count_expr(text).cast("long")).otherwise(F.col("fragment_count")).alias("fragment_count"),
    )


def run_literal_extraction(headers: DataFrame, fragment_table: VersionedTable,
                           header_table: VersionedTable, max_chars: int = MAX_CHARS) -> ExtractionResult:
    """The enabled extraction method: literal tag search, numbered fragments,
    header totals. The header table is written first, as its counts place each
    document's ids; a second search extracts the bodies. Neither the texts nor the
    fragments are shuffled or sorted."""
    header_table.publish(headers_with_stats(headers.select(*HEADER_COLUMNS), T.literal_count, max_chars))
    counts = header_table.read().where(processable(F.col("text"), max_chars)).select(
        F.col("id").alias("header_id"), F.col("fragment_count").alias("n"))
    fragment_table.publish(number_by_counts(extract_fragments_literal(headers, max_chars=max_chars), counts))
    return ExtractionResult(fragment_table.read(), header_table.read())


def run_regex_extraction(headers: DataFrame, fragment_table: VersionedTable,
                         header_table: VersionedTable, memo: str = "ADD2",
                         empty_len: int | None = 0, max_chars: int = MAX_CHARS) -> ExtractionResult:
    """The regex extraction methods (second by default; ``memo='ADD1',
    empty_len=None`` for the first)."""
    frags = extract_fragments_regex(headers, memo=memo, empty_len=empty_len, max_chars=max_chars)
    fragment_table.publish(frags)
    header_table.publish(headers_with_stats(headers.select(*HEADER_COLUMNS), T.regex_count, max_chars))
    return ExtractionResult(fragment_table.read(), header_table.read())


def update_header_stats(headers: DataFrame, fragments: DataFrame,
                        max_chars: int = MAX_CHARS) -> DataFrame:
    """Processed headers get their text length and the number of distinct
    (header_id, no) in the fragment table (0 if none); other headers keep
    their values. Fragments of absent headers are ignored.

    Counts are aggregated before the join, so only one row per document
    meets the header rows.
    """
    counts = (fragments.select("header_id", "no").distinct()
              .groupBy("header_id").agg(F.count(F.lit(1)).alias("__n"))
              .withColumnRenamed("header_id", "id"))
    joined = headers.join(counts, on="id", how="left")
    text = F.col("text")
    done = processable(text, max_chars)
    return joined.select(
        "id", "text",
        F.when(done, F.length(text).cast("long")).otherwise(F.col("text_len")).alias("text_len"),
        F.when(done, F.coalesce(F.col("__n"), F.lit(0)).cast("long"))
        .otherwise(F.col("fragment_count")).alias("fragment_count"),
    )
