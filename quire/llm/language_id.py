"""Language identification by logistic regression on character n-grams.

Texts become TF-IDF vectors of hashed letter n-grams. A multinomial logistic
regression is trained on a bounded sample with follow-the-regularised-leader
updates and an elastic-net penalty, then its scores are calibrated with a
temperature on sampled documents that training left out. The n-gram document
frequencies cover all labelled documents, and every text is scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.tables import read_table

BUCKETS = 1 << 14
LONGEST = 3
BLOCK_CHARS = 1 << 20
# Documents that training may take, shared evenly between the languages.
SAMPLE_ROWS = 4000
UNDETERMINED = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Lower-case code point of every letter, 0 for all other characters."""
    table = np.zeros(0x110000, dtype=np.uint64)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            table[i] = ord(c.lower()[0])
    return table


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Counts of the hashed n-grams of 1 to 3 letters and word borders, or None
    if the text is NULL or has no letter. Long texts are read in blocks."""
    counts, any_letter = np.zeros(BUCKETS, dtype=np.int64), False
    for start in range(0, len(text or ""), BLOCK_CHARS):
        block = text[max(0, start - LONGEST + 1):start + BLOCK_CHARS]
        c = _letters()[np.frombuffer(block.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
        any_letter = any_letter or bool(c.any())
        c = np.concatenate([np.zeros(1, np.uint64), c, np.zeros(1, np.uint64)]) if len(block) == len(text) else c
        gram = np.zeros(len(c), dtype=np.uint64)
        for n in range(1, LONGEST + 1):
            # Runs of two borders say nothing about a language.
            gram = gram[:len(c) - n + 1] * np.uint64(0x110000) + c[n - 1:]
            told = gram[(c[:len(gram)] > 0) | (c[n - 1:] > 0)] * np.uint64(0x9E3779B97F4A7C15)
            counts += np.bincount((told >> np.uint64(50)).astype(np.int64), minlength=BUCKETS)
    return counts if any_letter else None


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray = field(default_factory=lambda: np.zeros((0, BUCKETS + 1)))
    temperature: float = 1.0

    def vector(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Buckets and TF-IDF values of length 1, with a constant term last."""
        at = np.flatnonzero(counts)
        values = np.log1p(counts[at]) * self.idf[at]
        return np.append(at, BUCKETS), np.append(values / np.sqrt(values @ values), 1.0)

    def logits(self, at: np.ndarray, values: np.ndarray) -> np.ndarray:
        return self.weights[:, at] @ values

    def predict(self, text: str | None) -> tuple[str, float]:
        counts = ngram_counts(text) if self.languages else None
        if counts is None:
            return UNDETERMINED, 0.0
        p = _softmax(self.logits(*self.vector(counts)) / self.temperature)
        return self.languages[int(p.argmax())], float(p.max())


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(model: LanguageModel, rows: list[tuple[np.ndarray, int]], epochs: int = 3, rate: float = 1.0,
          smooth: float = 1.0, l1: float = 0.02, l2: float = 0.01) -> None:
    """Fit the weights to (counts, language number) rows, of which each fifth
    is kept for the temperature."""
    vectors = [(*model.vector(counts), label) for counts, label in rows]
    fit, held = [v for i, v in enumerate(vectors) if i % 5], vectors[::5]
    z, n = np.zeros((2, len(model.languages), BUCKETS + 1))
    w = model.weights = np.zeros_like(z)
    for _ in range(epochs):
        for at, values, label in fit:
            # A weight is only worked out when a document uses it.
            za, na = z[:, at], n[:, at]
            w[:, at] = wa = np.where(np.abs(za) <= l1, 0.0, (np.sign(za) * l1 - za) / ((smooth + np.sqrt(na)) / rate + l2))
            error = _softmax(wa @ values)
            error[label] -= 1.0
            gradient = np.outer(error, values)
            squares = gradient * gradient
            z[:, at] = za + gradient - (np.sqrt(na + squares) - np.sqrt(na)) / rate * wa
            n[:, at] = na + squares
    w[:] = np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((smooth + np.sqrt(n)) / rate + l2))
    if held:
        scores, labels = np.array([model.logits(at, v) for at, v, _ in held]), [label for *_, label in held]
        losses = {t: -np.log(_softmax(scores / t)[range(len(held)), labels] + 1e-12).mean()
                  for t in np.geomspace(0.05, 20, 121)}
        model.temperature = float(min(losses, key=losses.get))


def fit_language_model(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                       sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Learn from the rows whose language is not NULL. Document frequencies are
    counted over all of them. Training takes about ``sample_rows`` documents,
    chosen by a hash of the id so that reruns agree."""
    rows = labelled.where(F.col(lang_col).isNotNull()).select(
        F.xxhash64(id_col, F.lit(3)).alias("order"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(BUCKETS + 1, dtype=np.int64), 0
        for batch in batches:
            for text in batch.column(0):
                counts = ngram_counts(text.as_py())
                if counts is not None:
                    total[:-1] += counts > 0
                    n += 1
        total[-1] = n
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS + 1)), pa.array(total)], names=["bucket", "n"])

    # One number for each bucket, whatever the size of the corpus.
    found = rows.select("text").mapInArrow(frequencies, "bucket long, n long").groupBy("bucket").agg(
        F.sum("n").alias("n")).collect()
    frequency = np.zeros(BUCKETS + 1)
    for r in found:
        frequency[r["bucket"]] = r["n"]
    idf = np.log((1 + frequency[-1]) / (1 + frequency[:-1])) + 1
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    model = LanguageModel(sorted(sizes), idf)
    if not sizes:
        return model
    share = F.lit(0.0)
    for lang, size in sizes.items():
        share = F.when(F.col("lang") == lang, min(1.0, sample_rows / len(sizes) / size)).otherwise(share)
    sample = rows.where((F.col("order") / 2.0 ** 64 + 0.5) < share).orderBy("order", "text").limit(2 * sample_rows)
    counted = [(ngram_counts(r["text"]), model.languages.index(r["lang"])) for r in sample.toLocalIterator()]
    train(model, [(counts, label) for counts, label in counted if counts is not None])
    return model


def predict_language(text: str | Column, model: LanguageModel, spark: SparkSession) -> Column:
    """``(lang_pred, score)`` of each whole text; ``und`` and 0 without letters."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([lang for lang, _ in found], pa.string()),
                                           pa.array([score for _, score in found], pa.float64())],
                                          names=["lang_pred", "score"])

    return predict(text)


def identify_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang") -> DataFrame:
    """One row per document: ``doc_id``, whether it was ``held_out`` of training
    (a third, by checksum of the id; a NULL id is not), predicted language and
    calibrated score. Repeated rows give repeated results."""
    spark = docs.sparkSession
    held_out = F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))
    model = fit_language_model(docs.where(~held_out), id_col, text_col, lang_col)
    return docs.select(F.col(id_col).alias("doc_id"), held_out.alias("held_out"),
                       predict_language(text_col, model, spark).alias("p")).select("doc_id", "held_out", "p.*")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, by a model of the labelled ones."""
    return identify_languages(read_table(spark, sf_dir, "documents"))
