"""The whole corpus pipeline on small tables."""

from __future__ import annotations

import gc
import random

import pyarrow as pa
from odd_texts import documents, empty
from pyspark.sql import functions as F

import corpus_pipeline
from quire.llm.word_memo import WordMemo


def test_documents_pass_all_stages(spark, tmp_path):
    """Clean texts, copies, near copies, odd rows, and columns named like the pipeline's own."""
    rnd = random.Random(9)
    words = [f"{a}{b}" for a in ("ri", "sto", "mor", "gar", "wal", "qui") for b in ("ver", "ne", "ning", "den", "k", "et", "lo")]
    clean = [" ".join(rnd.choices(words, k=120)) for _ in range(60)]
    texts = clean + [clean[0].upper(), clean[1], clean[2] + " once more", clean[3], None]
    rows = [(i if i % 9 else None, t, "en", "web", 1) for i, t in enumerate(texts)]
    made = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n int")
    docs = made.unionByName(documents(spark).drop("node", "row")).withColumns(
        {"position": F.lit("x"), "row_turn": F.lit(1), "turn": F.lit(2), "row": F.lit("r"), "a.b": F.lit(3)})
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r["position"] for r in got) == list(range(1, len(got) + 1))
    # One of each group of copies is left; all sources are one, so each is trained on once.
    assert len(got) == len({r["ids_sha256"] for r in got}) == len(clean)


def test_empty_table(spark, tmp_path):
    empty(spark).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_workers_keep_no_words_after_encoding(spark):
    """Spark reuses its Python workers, so what a task leaves there takes memory from all later ones."""
    rows = [(i, f"only{i} text{i} has{i} these{i}", i) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, position long").repartition(8)
    assert len(corpus_pipeline.bpe_encoding(spark, docs, "").collect()) == len(rows)

    def kept(batches):
        list(batches)
        memos = [x for x in gc.get_objects() if type(x) is WordMemo]
        yield pa.RecordBatch.from_pydict({"memos": [len(memos)], "words": [sum(len(m.known) + len(m.encode.follows) for m in memos)]})

    found = spark.range(0, 64, 1, 16).mapInArrow(kept, "memos long, words long").collect()
    assert sum(r["memos"] for r in found) > 0
    assert sum(r["words"] for r in found) == 0
