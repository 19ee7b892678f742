"""Document and fragment jobs over the header and fragment tables.

Each function takes a session and the folder holding the input tables and
returns the job's result. Jobs that write tables publish them under a fresh
folder in the shared checkpoint root and return what they read back.
The ``*_SQL`` constants state the same results in SQL over tables of the
same names, for comparison with another engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import constraints as C
from quire.operators import paragraphs as P
from quire.operators import reconcile as V
from quire.operators.keys import assign_sequence_ids as _assign_ids
from quire.operators.revisions import paragraph_changes
from quire.operators.text_index import build_text_index, search_index, sync_text_index
from quire.plans import extraction as E
from quire.session import fresh_dir
from quire.sources.sinks import BulkInsertResult, bulk_insert, flatten_batches
from quire.tables import VersionedTable, read_table
from quire.tables import replace_table as _replace

DETAIL_COLUMNS = ["id", "header_id", "no", "fragment", "fragment_len", "memo"]


def _headers(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "lob_header")


def _details(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "lob_detail")


# ---------------------------------------------------------------- filters

def filter_documents_by_length(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents small enough to process (at most 10,000,000 characters)."""
    return P.filter_by_length(_headers(spark, base_dir)).select(*E.HEADER_COLUMNS)


FILTER_DOCUMENTS_BY_LENGTH_SQL = """
SELECT id, text, text_len, fragment_count FROM lob_header
WHERE length(text) <= 10000000
"""


def document_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Character length of every document."""
    return P.text_lengths(_headers(spark, base_dir))


DOCUMENT_LENGTHS_SQL = """
SELECT id, CAST(length(text) AS BIGINT) AS text_len FROM lob_header
"""


def slice_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """4,000 characters of each document from the second character."""
    return P.slice_text(_headers(spark, base_dir), amount=4000, position=2)


SLICE_TEXT_SQL = """
SELECT id, CASE WHEN length(text) >= 2 THEN substr(text, 2, 4000) END AS slice
FROM lob_header
"""


# ------------------------------------------------------------- extraction

def extract_paragraphs_literal(spark: SparkSession, base_dir: str) -> DataFrame:
    """The enabled extraction job: literal tag search into a freshly
    published fragment table with consecutive ids, and header totals."""
    root = fresh_dir(spark, "extract-literal")
    result = E.run_literal_extraction(
        _headers(spark, base_dir),
        VersionedTable(spark, f"{root}/lob_detail"),
        VersionedTable(spark, f"{root}/lob_header"),
    )
    return result.fragments


def extract_paragraphs_regex(spark: SparkSession, base_dir: str) -> DataFrame:
    """Second extraction method: either-case tags, no line feed in a body."""
    root = fresh_dir(spark, "extract-regex")
    result = E.run_regex_extraction(
        _headers(spark, base_dir),
        VersionedTable(spark, f"{root}/lob_detail"),
        VersionedTable(spark, f"{root}/lob_header"),
    )
    return result.fragments.select(*P.FRAGMENT_COLUMNS)


def extract_paragraphs_regex_v1(spark: SparkSession, base_dir: str) -> DataFrame:
    """First extraction method: as the second, empty bodies get NULL length."""
    return P.extract_fragments_regex(_headers(spark, base_dir), memo="ADD1", empty_len=None)


# DuckDB's regex engine (RE2) has no look-ahead, so the literal search is
# stated as a recursive scan over string positions.
EXTRACT_PARAGRAPHS_LITERAL_SQL = """
WITH RECURSIVE docs AS (
  SELECT id, text FROM lob_header WHERE text IS NOT NULL AND length(text) <= 10000000
), scan(id, text, pos, no, body) AS (
  SELECT id, text, 1, 0, CAST(NULL AS VARCHAR) FROM docs
  UNION ALL
  SELECT id, text, c + 4, no + 1, substr(text, o + 3, c - (o + 3))
  FROM (
    SELECT id, text, no, o,
           CASE WHEN strpos(substr(text, o + 3), '</p>') > 0
                THEN o + 3 + strpos(substr(text, o + 3), '</p>') - 1
                WHEN strpos(substr(text, o + 3), '</P>') > 0
                THEN o + 3 + strpos(substr(text, o + 3), '</P>') - 1 END AS c
    FROM (
      SELECT id, text, no,
             CASE WHEN strpos(substr(text, pos), '<p>') > 0
                  THEN pos + strpos(substr(text, pos), '<p>') - 1
                  WHEN strpos(substr(text, pos), '<P>') > 0
                  THEN pos + strpos(substr(text, pos), '<P>') - 1 END AS o
      FROM scan
    ) WHERE o IS NOT NULL
  ) WHERE c IS NOT NULL
), frags AS (
  SELECT id AS header_id, CAST(no AS BIGINT) AS no, nullif(body, '') AS fragment,
         CAST(coalesce(length(nullif(body, '')), 0) AS BIGINT) AS fragment_len, 'ADD3' AS memo
  FROM scan WHERE no > 0
)
SELECT CAST(row_number() OVER (ORDER BY header_id, no) AS BIGINT) AS id, * FROM frags
"""

_REGEX_FRAGMENTS_SQL = """
WITH m AS (
  SELECT id, regexp_extract_all(text, '(?i)<p>(.*?)</p>', 1) AS bodies
  FROM lob_header WHERE text IS NOT NULL AND length(text) <= 10000000
), f AS (
  SELECT id AS header_id, generate_subscripts(bodies, 1) AS no, unnest(bodies) AS body FROM m
)
SELECT header_id, CAST(no AS BIGINT) AS no, nullif(body, '') AS fragment,
       CAST({length} AS BIGINT) AS fragment_len, '{memo}' AS memo
FROM f
"""

EXTRACT_PARAGRAPHS_REGEX_SQL = _REGEX_FRAGMENTS_SQL.format(
    length="coalesce(length(nullif(body, '')), 0)", memo="ADD2")
EXTRACT_PARAGRAPHS_REGEX_V1_SQL = _REGEX_FRAGMENTS_SQL.format(
    length="length(nullif(body, ''))", memo="ADD1")


def fragment_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-document length and paragraph counts of both methods."""
    return P.fragment_stats(_headers(spark, base_dir))


FRAGMENT_STATS_SQL = """
WITH lit AS ({literal}), rx AS ({regex})
SELECT h.id, CAST(length(h.text) AS BIGINT) AS text_len,
       CAST(coalesce((SELECT count(*) FROM lit WHERE lit.header_id = h.id), 0) AS BIGINT) AS fragment_count,
       CAST(coalesce((SELECT count(*) FROM rx WHERE rx.header_id = h.id), 0) AS BIGINT) AS regex_count
FROM lob_header h WHERE h.text IS NOT NULL AND length(h.text) <= 10000000
""".format(literal=EXTRACT_PARAGRAPHS_LITERAL_SQL.strip(), regex=EXTRACT_PARAGRAPHS_REGEX_SQL.strip())


def find_tag_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paragraph matches per document: count, first position, third body."""
    return P.find_match(_headers(spark, base_dir), start=1, occurrence=3)


FIND_TAG_MATCH_SQL = """
WITH m AS (
  SELECT id, text, regexp_extract_all(text, '(?i)<p>(.*?)</p>', 1) AS bodies,
         regexp_extract_all(text, '(?i)(<p>.*?</p>)', 1) AS whole
  FROM lob_header WHERE text IS NOT NULL
)
SELECT id, CAST(len(bodies) AS BIGINT) AS n_matches,
       CAST(CASE WHEN len(whole) = 0 THEN 0 ELSE strpos(text, whole[1]) END AS BIGINT) AS first_pos,
       nullif(bodies[3], '') AS value
FROM m
"""


def update_header_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Header totals from the current fragment table, published as a new
    version of the header table."""
    table = VersionedTable(spark, f"{fresh_dir(spark, 'header-stats')}/lob_header")
    table.publish(E.update_header_stats(_headers(spark, base_dir), _details(spark, base_dir)))
    return table.read()


UPDATE_HEADER_STATS_SQL = """
WITH n AS (SELECT header_id, count(*) AS n FROM (SELECT DISTINCT header_id, no FROM lob_detail) GROUP BY 1)
SELECT h.id, h.text,
       CASE WHEN h.text IS NOT NULL AND length(h.text) <= 10000000 THEN CAST(length(h.text) AS BIGINT)
            ELSE h.text_len END AS text_len,
       CASE WHEN h.text IS NOT NULL AND length(h.text) <= 10000000 THEN CAST(coalesce(n.n, 0) AS BIGINT)
            ELSE h.fragment_count END AS fragment_count
FROM lob_header h LEFT JOIN n ON n.header_id = h.id
"""


# --------------------------------------------------------- reconciliation

def reconcile_extraction_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored second-method fragments against a fresh literal run."""
    stored = _details(spark, base_dir).where(F.col("memo") == "ADD2")
    fresh = P.extract_fragments_literal(_headers(spark, base_dir))
    return V.diff_fragments(stored, fresh, prefix=4000, labels=("left_only", "right_only"))


RECONCILE_EXTRACTION_RUNS_SQL = """
WITH lit AS ({literal}),
l AS (SELECT DISTINCT header_id, no, substr(fragment, 1, 4000) AS fragment, fragment_len
      FROM lob_detail WHERE memo = 'ADD2'),
r AS (SELECT DISTINCT header_id, no, substr(fragment, 1, 4000) AS fragment, fragment_len FROM lit)
SELECT 'left_only' AS side, * FROM (SELECT * FROM l EXCEPT SELECT * FROM r)
UNION ALL
SELECT 'right_only' AS side, * FROM (SELECT * FROM r EXCEPT SELECT * FROM l)
""".format(literal=EXTRACT_PARAGRAPHS_LITERAL_SQL.strip())


def diff_fragment_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored second-method fragments against stored literal-method ones."""
    d = _details(spark, base_dir)
    return V.diff_fragments(d.where(F.col("memo") == "ADD2"), d.where(F.col("memo") == "ADD3"),
                            prefix=4000, labels=("ADD2_only", "ADD3_only"))


DIFF_FRAGMENT_RUNS_SQL = """
WITH l AS (SELECT DISTINCT header_id, no, substr(fragment, 1, 4000) AS fragment, fragment_len
           FROM lob_detail WHERE memo = 'ADD2'),
r AS (SELECT DISTINCT header_id, no, substr(fragment, 1, 4000) AS fragment, fragment_len
      FROM lob_detail WHERE memo = 'ADD3')
SELECT 'ADD2_only' AS side, * FROM (SELECT * FROM l EXCEPT SELECT * FROM r)
UNION ALL
SELECT 'ADD3_only' AS side, * FROM (SELECT * FROM r EXCEPT SELECT * FROM l)
"""


def document_revision_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many paragraphs of each document were kept, removed and added since its
    stored extraction."""
    return paragraph_changes(_headers(spark, base_dir), _details(spark, base_dir))


def fragment_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored fragment rows per method and document."""
    return V.fragment_counts(_details(spark, base_dir))


FRAGMENT_COUNTS_SQL = """
SELECT memo, header_id, count(*) AS n FROM lob_detail GROUP BY ALL
ORDER BY memo NULLS LAST, header_id NULLS LAST
"""


def empty_fragment_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Empty fragments per method and document."""
    return V.empty_fragment_counts(_details(spark, base_dir))


EMPTY_FRAGMENT_COUNTS_SQL = """
SELECT memo, header_id, count(*) AS n FROM lob_detail WHERE fragment_len = 0 GROUP BY ALL
ORDER BY memo NULLS LAST, header_id NULLS LAST
"""


def null_fragments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored fragments whose body is NULL."""
    return V.null_fragments(_details(spark, base_dir)).select(*DETAIL_COLUMNS)


NULL_FRAGMENTS_SQL = """
SELECT id, header_id, no, fragment, fragment_len, memo FROM lob_detail WHERE fragment IS NULL
"""


def null_fragment_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL fragments per method and document."""
    return V.null_fragment_counts(_details(spark, base_dir))


NULL_FRAGMENT_COUNTS_SQL = """
SELECT memo, header_id, count(*) AS n FROM lob_detail WHERE fragment IS NULL GROUP BY ALL
ORDER BY memo NULLS LAST, header_id NULLS LAST
"""


# ------------------------------------------------------- keys and checks

def check_unique_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fragment keys (header_id, no) held by more than one row."""
    return C.check_unique(_details(spark, base_dir), ["header_id", "no"])


CHECK_UNIQUE_KEYS_SQL = """
SELECT header_id, no, count(*) AS n FROM lob_detail
WHERE NOT (header_id IS NULL AND no IS NULL) GROUP BY ALL HAVING count(*) > 1
"""


def check_foreign_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fragments whose document is missing from the header table."""
    orphans = C.check_foreign_key(_details(spark, base_dir), _headers(spark, base_dir),
                                  ["header_id"], ["id"])
    return orphans.select("id", "header_id", "no")


CHECK_FOREIGN_KEYS_SQL = """
SELECT d.id, d.header_id, d.no FROM lob_detail d
WHERE d.header_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM lob_header h WHERE h.id = d.header_id)
"""


def assign_sequence_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consecutive ids for all distinct stored fragments in document and
    position order."""
    rows = _details(spark, base_dir).distinct()
    order = [F.col("header_id").asc_nulls_first(), F.col("no").asc_nulls_first(),
             F.col("memo").asc_nulls_first(), F.col("fragment").asc_nulls_first(),
             F.col("fragment_len").asc_nulls_first(), F.col("id").asc_nulls_first()]
    numbered = _assign_ids(rows, order, id_col="new_id", start=1, step=1, max_value=9_999_999_999)
    return numbered.select("new_id", *DETAIL_COLUMNS)


ASSIGN_SEQUENCE_IDS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY header_id NULLS FIRST, no NULLS FIRST, memo NULLS FIRST,
                               fragment NULLS FIRST, fragment_len NULLS FIRST, id NULLS FIRST) AS BIGINT) AS new_id,
       id, header_id, no, fragment, fragment_len, memo
FROM (SELECT DISTINCT * FROM lob_detail)
"""


def replace_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reload a fragment table from the stored fragments twice; the second
    run replaces the first, so the table holds the source rows once."""
    target = VersionedTable(spark, f"{fresh_dir(spark, 'replace')}/lob_detail")
    source = _details(spark, base_dir).select(*DETAIL_COLUMNS)
    _replace(target, source)
    return _replace(target, source)


REPLACE_TABLE_SQL = """
SELECT id, header_id, no, fragment, fragment_len, memo FROM lob_detail
"""


# ------------------------------------------------------------ word index

def build_document_text_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Postings of the header texts, published as the index table."""
    table = VersionedTable(spark, f"{fresh_dir(spark, 'doc-index')}/text_index")
    table.publish(build_text_index(_headers(spark, base_dir), "id", "text"))
    return table.read()


BUILD_DOCUMENT_TEXT_INDEX_SQL = """
SELECT lower(w) AS term, id, count(*) AS tf
FROM (SELECT id, unnest(regexp_extract_all(text, '[\\pL\\p{Nd}]+')) AS w FROM lob_header WHERE text IS NOT NULL)
GROUP BY ALL
"""


def build_fragment_text_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Postings of the stored fragment bodies (repeated rows once)."""
    frags = _details(spark, base_dir).select("id", "fragment").distinct()
    return build_text_index(frags, "id", "fragment")


BUILD_FRAGMENT_TEXT_INDEX_SQL = """
SELECT lower(w) AS term, id, count(*) AS tf
FROM (SELECT id, unnest(regexp_extract_all(fragment, '[\\pL\\p{Nd}]+')) AS w
      FROM (SELECT DISTINCT id, fragment FROM lob_detail) WHERE fragment IS NOT NULL)
GROUP BY ALL
"""


def fragment_term_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents and fragments that hold all words of each stored search, ranked
    by how often the words occur. All hits are returned."""
    searches = read_table(spark, base_dir, "term_searches")
    documents = search_index(searches, build_document_text_index(spark, base_dir)).withColumn("kind", F.lit("document"))
    fragments = search_index(searches, build_fragment_text_index(spark, base_dir)).withColumn("kind", F.lit("fragment"))
    ranked = _assign_ids(documents.unionByName(fragments), [F.col("score").desc(), F.col("id").asc()], id_col="rank",
                     max_value=None, partition_by=["search_id", "kind"])
    return ranked.select("search_id", "kind", "id", "score", F.col("rank").cast("int"))


FRAGMENT_TERM_SEARCH_SQL = f"""
WITH words AS (
  SELECT DISTINCT search_id, lower(unnest(regexp_extract_all(term, '[\\pL\\p{{Nd}}]+'))) AS term
  FROM (SELECT search_id, unnest(terms) AS term FROM term_searches)
),
postings AS (
  SELECT 'document' AS kind, * FROM ({BUILD_DOCUMENT_TEXT_INDEX_SQL})
  UNION ALL SELECT 'fragment', * FROM ({BUILD_FRAGMENT_TEXT_INDEX_SQL})
),
hits AS (
  SELECT search_id, kind, id, CAST(sum(tf) AS BIGINT) AS score, count(*) AS found
  FROM words JOIN postings USING (term) GROUP BY ALL
)
SELECT search_id, kind, id, score,
       CAST(row_number() OVER (PARTITION BY search_id, kind ORDER BY score DESC, id) AS INTEGER) AS rank
FROM hits h WHERE found = (SELECT count(*) FROM words w WHERE w.search_id = h.search_id)
"""


def sync_document_index(index: VersionedTable, changed_docs: DataFrame, deleted_ids: DataFrame) -> DataFrame:
    """Publish a new version of the word index after documents changed
    (``changed_docs``: id and new text) or were deleted (``deleted_ids``).
    Only postings of those ids are removed or rebuilt; all others are copied
    unchanged into the new version, and readers of the old version are not
    disturbed."""
    index.publish(sync_text_index(index.read(), changed_docs, deleted_ids))
    return index.read()


# ------------------------------------------------------------ bulk insert

HEADER_FIELDS = ["id", "text", "text_len", "fragment_count"]
HEADER_RULES = [C.not_null("id")]


def insert_header_batches(batches: DataFrame, batch_col: str, target: str) -> BulkInsertResult:
    """Apply batches of header records (an ``items`` array of id, text,
    text_len, fragment_count) in ``batch_col`` order, each all or nothing:
    a NULL id or an id repeated inside the batch or already inserted fails
    the whole batch. Accepted items are appended to ``target``."""
    return bulk_insert(batches, batch_col, "items", "id", HEADER_RULES, target=target)


def append_header_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The header table after the submitted batches were added to it, each whole
    or not at all.

    A batch fails on an id that it repeats or that the table holds by then.
    Missing ids are filled in above all ids of the table and of all batches, in
    order of batch and position. The table and the failed batches with their
    errors are stored together.
    """
    root = fresh_dir(spark, "header-batches")
    headers = _headers(spark, base_dir).select(*HEADER_FIELDS)
    batches = read_table(spark, base_dir, "header_batches")
    failed = bulk_insert(batches, "batch_id", "items", "id", [], existing_keys=headers.select("id")).failed
    errors = VersionedTable(spark, f"{root}/failed")
    errors.publish(failed)
    items = flatten_batches(batches, "batch_id", "items")
    accepted = items.join(errors.read().select("batch_id"), "batch_id", "left_anti")
    top = headers.select("id").union(items.select("id")).agg(F.max("id")).first()[0] or 0
    filled = _assign_ids(accepted.where("id IS NULL").drop("id"), ["batch_id", "pos"], id_col="id", start=top + 1,
                     max_value=None)
    columns = [*HEADER_FIELDS, "batch_id"]
    table = VersionedTable(spark, f"{root}/lob_header")
    table.publish(headers.withColumn("batch_id", F.lit(None).cast("long")).select(*columns)
                  .unionByName(accepted.where("id IS NOT NULL").select(*columns)).unionByName(filled.select(*columns)))
    return table.read()
