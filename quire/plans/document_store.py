"""The document store: headers, fragments and word indexes that always agree.

All tables are partitioned by a hash of the document's id and published together. A
change of some documents rewrites only their partitions, in every table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions import text as T
from quire.operators.paragraphs import MAX_CHARS, extract_fragments_literal, processable
from quire.operators.text_index import build_text_index
from quire.plans.documents import DETAIL_COLUMNS
from quire.plans.extraction import HEADER_COLUMNS, number_by_counts
from quire.plans.loading import FILE_ROOT, MANIFEST_PREFIX
from quire.session import checkpoint, fresh_dir
from quire.sources.files import load_documents
from quire.store import Change, Snapshot, TableStore, touched_partitions
from quire.tables import read_table

HEADERS, FRAGMENTS, WORDS, FRAGMENT_WORDS = "lob_header", "lob_detail", "document_words", "fragment_words"
# Partitions of each table: enough that each holds what one task can write.
BUCKETS = 64
LAST_FRAGMENT = "last_fragment_id"


def _bucket(document: str) -> Column:
    return F.pmod(F.xxhash64(document), F.lit(BUCKETS)).cast("int").alias("bucket")


def _with_bucket(rows: DataFrame, document: str) -> DataFrame:
    return rows.select("*", _bucket(document))


def _change(rows: DataFrame, buckets: list | None = None) -> Change:
    # Each partition is written by few tasks, a large one by several.
    return Change(rows.hint("rebalance", "bucket"), "bucket", buckets)


def document_headers(texts: DataFrame) -> DataFrame:
    """Header rows of ``id, text``; both totals are NULL where extraction skips the text."""
    done = processable(F.col("text"))
    return texts.select("id", "text", F.when(done, F.length("text").cast("long")).alias("text_len"),
                        F.when(done, T.literal_count(F.col("text")).cast("long")).alias("fragment_count"))


def _fragments_of(headers: DataFrame, start: int) -> DataFrame:
    """Numbered paragraphs of header rows, in order of document and position."""
    counts = headers.where("fragment_count IS NOT NULL").select(F.col("id").alias("header_id"), F.col("fragment_count").alias("n"))
    return number_by_counts(extract_fragments_literal(headers, max_chars=MAX_CHARS), counts, start)


def fill_store(store: TableStore, headers: DataFrame, fragments: DataFrame) -> Snapshot:
    """Replace all tables by the given headers and stored fragments, and index both."""
    headers, fragments = (_with_bucket(headers.select(*HEADER_COLUMNS), "id"),
                          _with_bucket(fragments.select(*DETAIL_COLUMNS), "header_id"))
    return store.publish({
        HEADERS: _change(headers), FRAGMENTS: _change(fragments),
        WORDS: _change(build_text_index(headers, "id", "text", ["bucket"])),
        FRAGMENT_WORDS: _change(build_text_index(fragments, "id", "fragment", ["header_id", "bucket"]))})


def apply_changes(store: TableStore, changes: DataFrame) -> Snapshot:
    """Apply edits and deletions (``change_id, header_id, deleted, text``).

    Of a document's changes the one with the largest ``change_id`` counts, in
    whatever order they arrive. A deletion removes the document, its fragments and
    their postings; any other change stores the text and extracts its paragraphs
    anew. New fragments are numbered above all ids that the store ever gave out.
    Partitions without changed documents stay as they are.
    """
    before = store.snapshot()
    last = changes.groupBy("header_id").agg(F.max("change_id").alias("change_id"))
    latest = checkpoint(_with_bucket(changes.join(last, ["header_id", "change_id"]).select(
        F.col("header_id").alias("id"), F.coalesce("deleted", F.lit(False)).alias("deleted"), "text"), "id"))
    buckets, changed = touched_partitions(latest, "bucket"), latest.select("id")
    headers = checkpoint(document_headers(latest.where("NOT deleted")))
    top = max(before.counters.get(LAST_FRAGMENT, 0), before.read(FRAGMENTS).agg(F.max("id")).first()[0] or 0)
    fragments = checkpoint(_with_bucket(_fragments_of(headers, top + 1), "header_id"))
    headers = _with_bucket(headers, "id")

    def updated(name: str, document: str, new: DataFrame) -> Change:
        rows = before.read(name).where(F.col("bucket").isin(buckets))
        kept = rows.join(changed.select(F.col("id").alias(document)), document, "left_anti")
        return _change(kept.select(*rows.columns).unionByName(new), buckets)

    return store.publish({
        HEADERS: updated(HEADERS, "id", headers), FRAGMENTS: updated(FRAGMENTS, "header_id", fragments),
        WORDS: updated(WORDS, "id", build_text_index(headers, "id", "text", ["bucket"])),
        FRAGMENT_WORDS: updated(FRAGMENT_WORDS, "header_id", build_text_index(fragments, "id", "fragment", ["header_id", "bucket"])),
    }, {LAST_FRAGMENT: top + fragments.count()})


def apply_document_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fragment table after the feed of document changes was applied."""
    store = TableStore(spark, fresh_dir(spark, "document-store"))
    fill_store(store, read_table(spark, base_dir, "lob_header"), read_table(spark, base_dir, "lob_detail").distinct())
    return apply_changes(store, read_table(spark, base_dir, "doc_changes")).read(FRAGMENTS).select(*DETAIL_COLUMNS)


def refresh_store(store: TableStore, files: DataFrame, prefix: str = MANIFEST_PREFIX, root: str = FILE_ROOT) -> DataFrame:
    """Replace the store's documents by those that the manifests name, with their
    paragraphs, words and the rejected records. Returns what became of each record:
    ``path, line_no, id, status, text_len, fragment_count, terms``."""
    loaded = load_documents(files, prefix, root)
    headers = checkpoint(document_headers(loaded.rows))
    fragments = checkpoint(_with_bucket(_fragments_of(headers, 1), "header_id"))
    headers = _with_bucket(headers, "id")
    tables = store.publish({
        HEADERS: _change(headers), FRAGMENTS: _change(fragments),
        WORDS: _change(build_text_index(headers, "id", "text", ["bucket"])),
        FRAGMENT_WORDS: _change(build_text_index(fragments, "id", "fragment", ["header_id", "bucket"])),
        "rejects": Change(loaded.rejects)})
    terms = tables.read(WORDS).groupBy("id").agg(F.count("*").alias("terms"))
    totals = tables.read(HEADERS).select("id", "text_len", "fragment_count").join(terms, "id", "left").select(
        F.col("id").alias("__id"), "text_len", "fragment_count", F.coalesce("terms", F.lit(0)).alias("terms"))
    return loaded.judged.join(totals, (F.col("id") == F.col("__id")) & (F.col("status") == "loaded"), "left").select(
        "path", "line_no", "id", "status", "text_len", "fragment_count", "terms")


def refresh_document_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load, split and index all documents that the manifests name."""
    return refresh_store(TableStore(spark, fresh_dir(spark, "document-store")), read_table(spark, base_dir, "doc_files"))
