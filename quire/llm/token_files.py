"""Token-id files: documents as packed ids in document order.

A file is a Parquet file whose rows hold runs of whole documents:

* ``part``, ``ids_before``: the range of ids the row belongs to, and how many
  ids of that range come before the row,
* ``doc_ids``, ``lengths``: the documents of the row and their number of ids,
* ``words``, ``escaped``: the ids in Simple-8b words, packed in blocks of
  ``BLOCK_IDS`` ids that decode on their own,
* ``word_offsets``, ``escape_offsets``: where each block starts in them.

Spark's writer commits the files, so a lost task is simply run again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.llm.simple8b import pack, unpack
from quire.llm.text_arrays import slices
from quire.llm.tokenizer_files import broadcast_file, tokenizer_path
from quire.llm.word_memo import library_encoder
from quire.session import fresh_dir
from quire.tables import read_table

BLOCK_IDS = 1 << 14
# Text that is encoded at once: the more, the more words repeat.
COLUMN_BYTES = 16 << 20
_ROW = ("part int, ids_before long, doc_ids array<long>, lengths array<long>, words binary, escaped binary, "
        "word_offsets array<long>, escape_offsets array<long>")


def _pack_row(part: int, before: int, doc_ids: list, lengths: list[int], ids: np.ndarray) -> dict:
    blocks = [pack(ids[i:i + BLOCK_IDS]) for i in range(0, len(ids), BLOCK_IDS)]
    return {"part": part, "ids_before": before, "doc_ids": doc_ids, "lengths": lengths,
            "words": b"".join(w.astype("<u8").tobytes() for w, _ in blocks),
            "escaped": b"".join(e.astype("<u8").tobytes() for _, e in blocks),
            "word_offsets": np.cumsum([0] + [len(w) for w, _ in blocks]).tolist(),
            "escape_offsets": np.cumsum([0] + [len(e) for _, e in blocks]).tolist()}


def _unpack_row(row: dict) -> bytes:
    words, escaped = np.frombuffer(row["words"], dtype="<u8"), np.frombuffer(row["escaped"], dtype="<u8")
    w, e, left, out = row["word_offsets"], row["escape_offsets"], sum(row["lengths"]), []
    for k in range(len(w) - 1):
        out.append(unpack(words[w[k]:w[k + 1]], escaped[e[k]:e[k + 1]], min(BLOCK_IDS, left)).astype("<u4"))
        left -= BLOCK_IDS
    return b"".join(block.tobytes() for block in out)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, add ``end_id`` and write the ids to the new folder
    ``path`` in ascending id order (NULL ids first; rows with equal ids in
    text order). NULL texts count as empty. Other columns are not read."""
    spark = docs.sparkSession
    model = broadcast_file(spark, tokenizer)
    arrow_row = pa.schema([("part", pa.int32()), ("ids_before", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                           ("lengths", pa.list_(pa.int64())), ("words", pa.binary()), ("escaped", pa.binary()),
                           ("word_offsets", pa.list_(pa.int64())), ("escape_offsets", pa.list_(pa.int64()))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before = library_encoder(model.value), 0
        for batch in batches:
            row = 0
            for texts in slices(batch.column(1), COLUMN_BYTES):
                ids, counts = encoder.ids(pc.fill_null(texts, ""))
                ids, counts = np.insert(ids, np.cumsum(counts), end_id), counts + 1
                doc_ids = batch.column(0).slice(row, len(texts)).to_pylist()
                packed = _pack_row(batch.column(2)[0].as_py(), before, doc_ids, counts.tolist(), ids)
                yield pa.RecordBatch.from_pylist([packed], schema=arrow_row)
                row, before = row + len(texts), before + len(ids)

    parts = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
               .repartitionByRange(parts, "id").sortWithinPartitions("id", "text")
               .withColumn("part", F.spark_partition_id()))
    ordered.mapInArrow(encode, _ROW).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens`` and the ``ids`` as little-endian
    unsigned 32-bit integers."""
    rows = spark.read.schema(_ROW).parquet(path)
    # One row per written range, so a table as small as the number of tasks.
    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("part").agg(F.sum(size).alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                ids, ends = _unpack_row(row), np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["part_start"] + row["ids_before"]),
                    pa.array(row["lengths"], pa.int64()),
                    pa.array([ids[4 * a:4 * b] for a, b in zip(starts, ends)], pa.binary()),
                ], names=["doc_id", "start", "n_tokens", "ids"])

    return rows.join(F.broadcast(offsets), "part").mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary")


def document_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every document's ids to token files and describe each document as
    read back from them: its place in the stream of ids, length and checksum."""
    path = f"{fresh_dir(spark, 'token-files')}/ids"
    write_token_files(read_table(spark, sf_dir, "documents"), path, tokenizer_path("byte_bpe_50k.json"))
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
