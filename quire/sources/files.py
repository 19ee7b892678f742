"""Loading delimited manifests and the text files they name.

Input is a file table with Spark's ``binaryFile`` layout ``(path,
modificationTime, length, content)``: either ``read_files`` over a folder
or a staged copy of one. Manifests are comma-separated records
``id,file_name``, optionally double-quoted, ending in CRLF or LF. Records
keep their manifest path and 1-based line number so that every reject can
be traced back to its line.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.session import checkpoint
from quire.sources.delimited import raw_records

# Commas outside double quotes separate fields.
FIELD_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
WHOLE_NUMBER = r"^[+-]?[0-9]+$"


def read_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Whole files as rows ``(path, modificationTime, length, content)``."""
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.option("recursiveFileLookup", "true").load(path)


def _unquote(c: Column) -> Column:
    return F.when(c.rlike(r'(?s)^".*"$'), F.substring(c, F.lit(2), F.length(c) - 2)).otherwise(c)


def manifest_lines(files: DataFrame, prefix: str, suffix: str = ".dat") -> DataFrame:
    """Non-blank lines of the manifests under ``prefix``: ``(path, line_no,
    raw)``, with line numbers counted among all lines of the file."""
    manifests = files.where(F.col("path").startswith(prefix) & F.col("path").endswith(suffix))
    # Damaged bytes show as U+FFFD, so the record is rejected for what they hide.
    return raw_records(manifests).withColumn("raw", F.make_valid_utf8("raw"))


def parse_records(lines: DataFrame) -> DataFrame:
    """Typed records ``(path, line_no, raw, id, file_name, ok)``: fields are
    split on commas outside quotes, trimmed of spaces and unquoted; a missing
    trailing field is NULL and ``id`` is NULL unless it is a whole number."""
    fields = F.split(F.col("raw"), FIELD_SPLIT)
    f1 = F.btrim(_unquote(F.btrim(fields.getItem(0), F.lit(" "))), F.lit(" "))
    f2 = _unquote(F.btrim(F.try_element_at(fields, F.lit(2)), F.lit(" ")))
    rec = lines.select(
        "path", "line_no", "raw",
        F.when(f1.rlike(WHOLE_NUMBER), (f1).try_cast("bigint")).alias("id"),
        F.nullif(f2, F.lit("")).alias("file_name"),
    )
    return rec.withColumn("ok", F.col("id").isNotNull())


def load_manifest_records(files: DataFrame, prefix: str) -> DataFrame:
    return parse_records(manifest_lines(files, prefix))


@dataclass
class LoadedFiles:
    rows: DataFrame
    rejects: DataFrame
    judged: DataFrame


def attach_files(records: DataFrame, files: DataFrame, root: str) -> DataFrame:
    """Each record with the content of ``root + file_name`` and a status:
    ``loaded`` (text decoded; NULL when no file is named, '' for an empty
    file), ``missing`` or ``bad_encoding``.

    Unmatched records are found with an anti join on the small side.
    """
    wanted = records.withColumn(
        "__file", F.when(F.col("file_name").isNotNull(), F.concat(F.lit(root), F.col("file_name"))))
    content = files.select(F.col("path").alias("__file"), "content")
    named = wanted.where(F.col("__file").isNotNull())
    # Materialised once: the file table is scanned a single time, and the
    # matched rows serve both the output and the search for missing files.
    matched = checkpoint(content.join(named, on="__file", how="inner"))
    unmatched = wanted.join(matched.select("__file").distinct(), on="__file", how="left_anti") \
        .withColumn("content", F.lit(None).cast("binary"))
    both = matched.unionByName(unmatched)
    text = F.col("content").cast("string")
    valid = F.is_valid_utf8(text)
    status = (F.when(F.col("__file").isNull(), F.lit("loaded"))
              .when(F.col("content").isNull(), F.lit("missing"))
              .when(~valid, F.lit("bad_encoding"))
              .otherwise(F.lit("loaded")))
    return both.select(
        *[c for c in records.columns],
        status.alias("status"),
        F.when(F.col("__file").isNotNull() & F.col("content").isNotNull() & valid, text).alias("text"),
    )


def load_text_files(records: DataFrame, files: DataFrame, root: str) -> DataFrame:
    """``attach_files`` for the records whose id parsed."""
    return attach_files(records.where(F.col("ok")), files, root)


def judge_records(records: DataFrame, files: DataFrame, root: str) -> DataFrame:
    """``records`` with the path of the ``file`` they name and a ``status``: ``bad_id``,
    ``missing``, ``bad_encoding``, ``repeated_id`` (an earlier record, by manifest path
    and line, loads that id) or ``loaded``. File contents are only looked at where
    they are read."""
    readable = files.select(F.col("path").alias("file"), F.is_valid_utf8(F.col("content").cast("string")).alias("__valid"))
    named = records.withColumn("file", F.concat(F.lit(root), F.col("file_name")))
    found = named.join(readable, "file", "left").withColumn(
        "status", F.when(~F.col("ok"), "bad_id").when(F.col("file").isNull(), "loaded").when(F.col("__valid").isNull(), "missing")
        .when(~F.col("__valid"), "bad_encoding").otherwise("loaded"))
    place = F.struct("path", "line_no")
    first = found.where("status = 'loaded'").groupBy("id").agg(F.min(place).alias("__first"))
    repeated = (F.col("status") == "loaded") & (place != F.col("__first"))
    return found.join(first, "id", "left").select(
        *records.columns, "file", F.when(repeated, "repeated_id").otherwise(F.col("status")).alias("status"))


def loaded_texts(judged: DataFrame, files: DataFrame) -> DataFrame:
    """``id, text`` of the loaded records; without a file name the text is NULL."""
    loaded = judged.where("status = 'loaded'").select("id", "file")
    texts = files.select(F.col("path").alias("file"), F.col("content").cast("string").alias("text")).join(
        loaded.where("file IS NOT NULL"), "file").select("id", "text")
    return texts.unionByName(loaded.where("file IS NULL").select("id", F.lit(None).cast("string").alias("text")))


def load_documents(files: DataFrame, prefix: str, root: str) -> LoadedFiles:
    """Records of all manifests resolved to ``(id, text)`` rows and rejects
    ``(path, line_no, raw, reason)``; :func:`judge_records` lists the reasons. Each
    text is moved once, after all records are judged."""
    judged = checkpoint(judge_records(load_manifest_records(files, prefix), files, root))
    return LoadedFiles(rows=loaded_texts(judged, files), judged=judged, rejects=judged.where("status != 'loaded'").select(
        "path", "line_no", "raw", F.col("status").alias("reason")))
