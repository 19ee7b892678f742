"""Loading jobs: staged manifests and files into the header table, and
record batches into the list table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import constraints as C
from quire.operators.keys import batch_boundaries as _boundaries
from quire.operators.keys import fill_identity
from quire.session import fresh_dir
from quire.sources import files as S
from quire.sources.sinks import bulk_insert, flatten_batches
from quire.tables import VersionedTable, read_table

# Staged layout: manifests under the manifest folder, file names relative to
# the file root.
FILE_ROOT = "file:/data/lobs/"
MANIFEST_PREFIX = "file:/data/lobs/manifest/"

# Column rules of the list table (limits in UTF-8 bytes).
LIST_ITEM_RULES = [
    C.not_null("id", "id_not_null"),
    C.max_bytes("item1", 100, "item1_bytes"),
    C.max_bytes("item2", 100, "item2_bytes"),
    C.max_bytes("item3", 4000, "item3_bytes"),
    C.max_bytes("created_by", 100, "created_by_bytes"),
    C.max_bytes("updated_by", 100, "updated_by_bytes"),
]
LIST_ITEM_FIELDS = ["id", "item1", "item2", "item3", "created_at", "created_by", "updated_at", "updated_by"]


def _files(spark, base_dir):
    return read_table(spark, base_dir, "doc_files")


def _batches(spark, base_dir):
    return read_table(spark, base_dir, "list_batches")


def load_manifest_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed manifest records; records whose id fails to parse are also
    written to a reject output with their raw line."""
    records = S.load_manifest_records(_files(spark, base_dir), MANIFEST_PREFIX)
    rejects = f"{fresh_dir(spark, 'manifest-rejects')}/rejects"
    records.where(~F.col("ok")).select("path", "line_no", "raw").write.parquet(rejects)
    return records.select("path", "line_no", "id", "file_name", "ok")


def load_text_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each parsed record with the text of the file it names and a status."""
    files = _files(spark, base_dir)
    records = S.load_manifest_records(files, MANIFEST_PREFIX)
    return S.load_text_files(records, files, FILE_ROOT).select("path", "line_no", "id", "status", "text")


def load_documents_from_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents named by the manifests replace the header table; rejected
    records go to their own output."""
    root = fresh_dir(spark, "load-documents")
    loaded = S.load_documents(_files(spark, base_dir), MANIFEST_PREFIX, FILE_ROOT)
    loaded.rejects.write.parquet(f"{root}/rejects")
    header = VersionedTable(spark, f"{root}/lob_header")
    header.publish(loaded.rows.select("id", "text", F.lit(None).cast("long").alias("text_len"),
                                      F.lit(None).cast("long").alias("fragment_count")))
    return header.read().select("id", "text")


def _items(spark, base_dir):
    return flatten_batches(_batches(spark, base_dir), "batch_id", "items")


def check_column_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every list item that breaks a column rule, one row per broken rule."""
    return C.check_columns(_items(spark, base_dir), LIST_ITEM_RULES, ["batch_id", "pos", "id"])


CHECK_COLUMN_RULES_SQL = """
WITH items AS (
  SELECT batch_id, CAST(generate_subscripts(items, 1) AS INTEGER) AS pos, unnest(items) AS it FROM list_batches
), r AS (
  SELECT batch_id, pos, it.id AS id, unnest([
    CASE WHEN it.id IS NULL THEN 'id_not_null' END,
    CASE WHEN octet_length(encode(it.item1)) > 100 THEN 'item1_bytes' END,
    CASE WHEN octet_length(encode(it.item2)) > 100 THEN 'item2_bytes' END,
    CASE WHEN octet_length(encode(it.item3)) > 4000 THEN 'item3_bytes' END,
    CASE WHEN octet_length(encode(it.created_by)) > 100 THEN 'created_by_bytes' END,
    CASE WHEN octet_length(encode(it.updated_by)) > 100 THEN 'updated_by_bytes' END]) AS rule
  FROM items
)
SELECT * FROM r WHERE rule IS NOT NULL
"""


def fill_identity_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """List items keep supplied ids; missing ids are generated above them."""
    items = _items(spark, base_dir).select("batch_id", "pos", "id")
    return fill_identity(items, "id", ["batch_id", "pos"]).select("batch_id", "pos", "id", "generated")


FILL_IDENTITY_IDS_SQL = """
WITH items AS (
  SELECT batch_id, CAST(generate_subscripts(items, 1) AS INTEGER) AS pos, unnest(items).id AS id FROM list_batches
), m AS (SELECT coalesce(max(id), 0) AS m FROM items)
SELECT batch_id, pos, id, false AS generated FROM items WHERE id IS NOT NULL
UNION ALL
SELECT batch_id, pos, CAST((SELECT m FROM m) + row_number() OVER (ORDER BY batch_id, pos) AS BIGINT), true
FROM items WHERE id IS NULL
"""


def batch_boundaries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of 100 items per submitted batch with first and last position."""
    return _boundaries(_batches(spark, base_dir), "batch_id", "items", 100)


BATCH_BOUNDARIES_SQL = """
WITH b AS (SELECT batch_id, len(items) AS n FROM list_batches WHERE len(items) > 0),
g AS (SELECT batch_id, n, unnest(range(1, CAST(ceil(n / 100.0) AS BIGINT) + 1)) AS g FROM b)
SELECT batch_id, CAST(g AS INTEGER) AS batch_no, CAST((g - 1) * 100 + 1 AS INTEGER) AS first_pos,
       CAST(least(g * 100, n) AS INTEGER) AS last_pos FROM g
"""


def bulk_insert_list_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Submitted batches applied to an empty list table, each all or
    nothing; failed batch ids are recorded with their first failed rule."""
    root = fresh_dir(spark, "list-insert")
    result = bulk_insert(_batches(spark, base_dir), "batch_id", "items", "id", LIST_ITEM_RULES,
                         target=f"{root}/list_items")
    result.failed.write.parquet(f"{root}/failed_batches")
    return result.inserted.select(*LIST_ITEM_FIELDS, "batch_id")
