"""Exact deduplication of whole texts, safe against huge groups of copies.

Texts are equal when identical after lower-casing A to Z. Copies are merged in
three steps, each of which groups by the whole text and not only its digest:
inside each task, then per salt (so one group's rows meet in many tasks), then
over all salts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.stored import stored
from quire.tables import read_table

SALTS = 32
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def fold_case(text: Column) -> Column:
    """Lower-case A to Z only; NULL becomes empty. On texts of one-byte
    characters ``lower`` does just that, and faster."""
    text = F.coalesce(text, F.lit(""))
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def sha256_hex(text: Column) -> Column:
    return F.sha2(text, 256)


def copy_groups(docs: DataFrame, id_col: str, text_col: str, digest=sha256_hex, salts: int = SALTS) -> DataFrame:
    """One row per text that occurs more than once: its ``digest``, a second
    hash ``check``, the largest id (``keep_id``) and ``group_size``."""
    folded = docs.select(F.col(id_col).alias("id"), fold_case(F.col(text_col)).alias("content"),
                         (F.spark_partition_id() % salts).alias("salt"))
    # Spark sums each task's rows of a group before it shuffles them, so a
    # group of any size sends one row per task, spread over the salts.
    per_salt = (folded.groupBy(digest(F.col("content")).alias("digest"), "salt", "content")
                .agg(F.max("id").alias("id"), F.count("*").alias("n")))
    return (per_salt.groupBy("digest", "content").agg(F.max("id").alias("keep_id"), F.sum("n").alias("group_size"))
            .where("group_size > 1")
            .select("digest", F.xxhash64("content").alias("check"), "keep_id", "group_size"))


def deduplicate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                digest=sha256_hex, salts: int = SALTS) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id`` (the largest id among
    equal texts), ``group_size``, ``kept`` and ``text_sha256``.

    NULL and empty texts are equal. Ids sort with NULL lowest. Rows that
    repeat the kept id and text are all marked kept, as the id names them all.
    Other columns are not read.
    """
    content = fold_case(F.col(text_col))
    rows = docs.select(F.col(id_col).alias("doc_id"), digest(content).alias("digest"),
                       F.xxhash64(content).alias("check"))
    groups = copy_groups(docs, id_col, text_col, digest, salts)
    # Small rows on both sides; Spark splits the partition of a huge group.
    return rows.join(groups, ["digest", "check"], "left").select(
        "doc_id", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("group_size").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        F.col("digest").alias("text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents whose text occurs once, and of each group of equal texts
    one row with the largest id. All columns stay."""
    content = fold_case(F.col(text_col))
    groups = stored(copy_groups(docs, id_col, text_col), free_shuffles=True)
    marked = docs.select(F.struct("*").alias("document"), F.col(id_col).alias("id"), sha256_hex(content).alias("digest"),
                         F.xxhash64(content).alias("check")).join(groups, ["digest", "check"], "left")
    alone = F.col("group_size").isNull()
    # Several rows may have the id that stays, so one of them is taken.
    stays = marked.where(alone | F.col("id").eqNullSafe(F.col("keep_id")))
    return stays.where(alone).select("document.*").unionByName(
        stays.where(~alone).dropDuplicates(["digest", "check"]).select("document.*"))


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, which copy of its text stays."""
    return deduplicate(read_table(spark, sf_dir, "documents"))
