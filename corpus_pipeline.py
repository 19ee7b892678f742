"""A training corpus from raw documents, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame. Its result is
written before the next stage reads it, so a stage can be rerun on its own. All
stages take any columns beside ``doc_id, text, lang, source``, an empty table, and
NULL or repeated ids; a NULL language or source is a group of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.llm.bpe import encode_documents
from quire.llm.exact_dedup import drop_copies
from quire.llm.mixing import mixed_documents
from quire.llm.ngram_join import drop_near_duplicates
from quire.llm.quality import keep_good_documents
from quire.llm.stored import stored
from quire.llm.tokenizer_files import tokenizer_path
from quire.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that are too short, repetitive or unlike their source. NULL
    and empty texts are too short; texts of any length are read whole."""
    return keep_good_documents(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of equal texts, a row with the largest id."""
    return drop_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of near copies, a row with the smallest id. Documents
    without words have no copies."""
    return drop_near_duplicates(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out whole documents so that sources come near their target
    weights. ``position`` is the place in the training sequence and replaces a column
    of that name."""
    return mixed_documents(docs, position_col="position", whole=True)


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the training sequence, one row for each time that a document is
    trained on; ``position`` gives the order. Spark's workers also run other stages, so
    the encoder gets less memory than it could use and frees it after each task."""
    return encode_documents(docs, tokenizer_path("byte_bpe_50k.json"), keep=["position"], with_ids=True,
                            slice_bytes=1 << 20, memo_chars=8_000_000, forget=True)


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("source mix", source_mix),
    ("bpe encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
