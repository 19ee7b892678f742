"""Phrases whose words occur together more often than by chance.

A language's phrases are counted in two passes over the texts:

1. Phrases are hashed, and each range of hashes has a Misra-Gries summary. Every
   slice of text sends one compact summary per range; merging them keeps no more
   counters than the range's mass divided by the threshold, plus one. A phrase that
   reaches the threshold then keeps a counter, whatever the order of merging. The
   surviving counters become a bit map of fixed size.
2. Phrases in the bit map are counted exactly by their text. Each task sums the
   counts of its slices, and tasks are few, so a phrase is sent few times.

Single words are counted the same way, as a phrase's score compares it with its parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.llm.stored import stored
from quire.llm.text_arrays import mix, slices, words_of
from quire.tables import read_table

LONGEST = 5
THRESHOLD = 100
TOP = 2000
# Text for each range of hashes. A range's summary is held in one task and has one
# counter for about 100 bytes of text at the usual threshold.
RANGE_BYTES = 32 << 20
# Size of the bit map (16 MB), as a power of 2. More candidates than bits only
# mean that more phrases are counted in vain.
MAP_BITS = 27
SLICE_BYTES = 3 << 20
# Text that a task counts phrases in, unless that leaves cores idle.
TASK_BYTES = 256 << 20
# Counts that a task holds before it sums those of equal phrases.
HELD_COUNTS = 1_000_000

_BREAK = np.zeros(256, dtype=bool)  # ends a piece of text; no phrase goes across
_BREAK[list(b".,;:!?\n\v\f\r")] = True
_BETWEEN = _BREAK.copy()
_BETWEEN[list(b" \t")] = True


def _phrases(texts: pa.Array, seeds: np.ndarray, longest: int):
    """The words of a slice and, for each length, the first words of all phrases
    and the phrases' hashes. ``seeds`` has a value for each text's language."""
    words = words_of(texts, fold_case=True, between=_BETWEEN)
    piece = np.cumsum(_BREAK[words.data], dtype=np.int32)[words.start] if len(words.start) else words.start
    follows = (words.row[1:] == words.row[:-1]) & (piece[1:] == piece[:-1])
    found, first = [], np.arange(len(words.row))
    hashes = seeds[words.row]
    for size in range(1, longest + 1):
        if size > 1:
            keep = first + size - 1 < len(words.row)
            first, hashes = first[keep], hashes[keep]
            keep = follows[first + size - 2]
            first, hashes = first[keep], hashes[keep]
        hashes = mix(hashes * np.uint64(0x9E3779B97F4A7C15) + words.hash[first + size - 1])
        found.append((first, hashes))
    return words, found


def _texts_with_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.Array, np.ndarray]]:
    """Slices of (language, seed, text) batches."""
    for batch in batches:
        row, seeds = 0, batch.column(1).to_numpy().view(np.uint64)
        for texts in slices(batch.column(2), SLICE_BYTES):
            yield texts, batch.column(0).slice(row, len(texts)), seeds[row:row + len(texts)]
            row += len(texts)


class Summary:
    """A Misra-Gries summary: at most ``capacity`` counters, each too low by at
    most ``error``, which stays below ``mass / capacity``."""

    def __init__(self, capacity: int):
        self.capacity, self.error = capacity, 0
        self.keys, self.counts = np.zeros(0, dtype=np.uint32), np.zeros(0, dtype=np.int64)

    def merge(self, keys: np.ndarray, counts: np.ndarray) -> None:
        keys, counts = np.concatenate([self.keys, keys]), np.concatenate([self.counts, counts])
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, dtype=np.int64)
        self.keys, self.counts = keys[starts], np.add.reduceat(counts, starts) if len(starts) else counts
        if len(self.keys) > self.capacity:
            # Taking the next largest count off all counters leaves no more than the capacity.
            cut = int(np.partition(self.counts, -self.capacity - 1)[-self.capacity - 1])
            self.error += cut
            stays = self.counts > cut
            self.keys, self.counts = self.keys[stays], self.counts[stays] - cut

    def reaching(self, threshold: int) -> np.ndarray:
        """Keys that may have reached the threshold."""
        return self.keys[self.counts + self.error >= threshold]


def range_bits(size: int) -> int:
    """Ranges of hashes for so many bytes of text, as a power of 2."""
    return min(16, max(3, (size // RANGE_BYTES).bit_length()))


def _summarise(texts: DataFrame, longest: int, ranges: int) -> DataFrame:
    """For each slice and range of hashes one row with the number of phrases
    (``mass``) and one with the counted hashes."""
    schema = pa.schema([("range", pa.int32()), ("mass", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())])

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, seeds in _texts_with_language(batches):
            _, found = _phrases(part, seeds, longest)
            keys, counts = np.unique(np.concatenate([h for _, h in found]) >> np.uint64(32 - ranges), return_counts=True)
            bounds = np.searchsorted(keys, np.arange((1 << ranges) + 1, dtype=np.uint64) << np.uint64(32))
            rows = []
            for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                if a < b:
                    # Hashes that occur once come first and need no count.
                    order = np.argsort(counts[a:b] > 1, kind="stable")
                    several = counts[a:b][counts[a:b] > 1]
                    rows += [{"range": k, "mass": int(counts[a:b].sum())},
                             {"range": k, "keys": keys[a:b][order].astype("<u4").tobytes(),
                              "counts": several.astype("<u4").tobytes()}]
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return texts.mapInArrow(summarise, "range int, mass long, keys binary, counts binary")


def frequent_map(texts: DataFrame, size: int, threshold: int, longest: int = LONGEST) -> np.ndarray:
    """A bit map over hashes that holds every phrase with ``threshold`` or more
    occurrences; it has ``2 ** MAP_BITS`` bits whatever the ``size`` of the input in bytes."""
    ranges = range_bits(size)
    bits = MAP_BITS - ranges

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, mass, summary = None, 0, None

        def close():
            flags = np.zeros(1 << bits, dtype=bool)
            if summary:
                flags[summary.reaching(threshold) >> np.uint32(32 - bits)] = True
            return pa.RecordBatch.from_pydict({"range": pa.array([now], pa.int32()), "flags": [np.packbits(flags).tobytes()]})

        for batch in batches:
            for i in range(len(batch)):
                key, weight, keys, counts = (c[i].as_py() for c in batch.columns)
                if key != now:
                    if now is not None:
                        yield close()
                    now, mass, summary = key, 0, None
                if weight is not None:  # A range's masses come first and set its capacity.
                    mass += weight
                    continue
                summary = summary or Summary(mass // threshold + 1)
                hashes, several = np.frombuffer(keys, dtype="<u4"), np.frombuffer(counts, dtype="<u4")
                summary.merge(hashes, np.concatenate([np.ones(len(hashes) - len(several), dtype=np.int64), several]))
        if now is not None:
            yield close()

    found = np.zeros((1 << ranges, 1 << (bits - 3)), dtype=np.uint8)
    merged = (_summarise(texts, longest, ranges).repartitionById(1 << ranges, "range")
              .sortWithinPartitions("range", F.col("mass").isNull()).mapInArrow(merge, "range int, flags binary"))
    for row in merged.toLocalIterator():
        found[row["range"]] = np.frombuffer(row["flags"], dtype=np.uint8)
    return found.reshape(-1)


def summed(batches: Iterator[pa.RecordBatch], limit: int = HELD_COUNTS) -> Iterator[pa.RecordBatch]:
    """Batches of ``lang, phrase, size, f`` with the counts of equal phrases added up.
    About ``limit`` rows are held; where more phrases differ, some are sent again."""
    def total() -> pa.Table:
        table = pa.Table.from_batches(held).group_by(["lang", "phrase", "size"], use_threads=False).aggregate([("f", "sum")])
        return table.rename_columns({"f_sum": "f"}).select(["lang", "phrase", "size", "f"])

    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= limit:
            held = total().to_batches()
            rows = sum(map(len, held))
            if rows > limit // 2:
                yield from held
                held, rows = [], 0
    if held:
        yield from total().to_batches()


def phrase_counts(texts: DataFrame, threshold: int, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """``lang, phrase, size, f`` of every phrase with ``threshold`` or more
    occurrences, and ``lang, n``, the number of all words."""
    spark = texts.sparkSession
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    kept = spark.sparkContext.broadcast(frequent_map(texts, total, threshold, longest).tobytes())
    tasks = max(2 * spark.sparkContext.defaultParallelism, total // TASK_BYTES)
    schema = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("size", pa.int32()), ("f", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flags = np.frombuffer(kept.value, dtype=np.uint8)
        for part, languages, seeds in _texts_with_language(batches):
            words, found = _phrases(part, seeds, longest)
            data = words.data.tobytes()
            per_text, languages = words.per_text(), languages.dictionary_encode()
            kinds = languages.indices.to_numpy()
            totals = np.bincount(kinds, weights=per_text, minlength=len(languages.dictionary)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([languages.dictionary, pa.nulls(len(totals), pa.string()),
                                              pa.array(np.zeros(len(totals), dtype=np.int32)), pa.array(totals)], schema=schema)
            for size, (first, hashes) in enumerate(found, 1):
                place = hashes >> np.uint64(64 - MAP_BITS)
                hit = (flags[(place >> np.uint64(3)).astype(np.int64)] >> (7 - (place & np.uint64(7))).astype(np.uint8)) & 1 > 0
                _, one, counts = np.unique(hashes[hit], return_index=True, return_counts=True)
                one = first[hit][one]
                starts, ends = words.start[one], words.end[one + size - 1]
                texts_found = [data[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
                length = sum((words.end[one + k] - words.start[one + k] for k in range(size)), np.zeros(len(one), dtype=np.int64))
                for i in np.flatnonzero((ends - starts != length + size - 1) | np.array([b"\t" in t for t in texts_found], dtype=bool)):
                    texts_found[i] = b" ".join(texts_found[i].split())
                yield pa.RecordBatch.from_arrays([
                    languages.dictionary.take(pa.array(kinds[words.row[one]])), pa.array(texts_found, pa.binary()).cast(pa.string()),
                    pa.array(np.full(len(one), size, dtype=np.int32)), pa.array(counts.astype(np.int64))], schema=schema)

    counted = stored(texts.coalesce(tasks)
                     .mapInArrow(lambda batches: summed(count(batches)), "lang string, phrase string, size int, f long")
                     .groupBy("lang", "phrase", "size").agg(F.sum("f").alias("f"))
                     .where(F.col("phrase").isNull() | (F.col("f") >= threshold)))
    return (counted.where("phrase IS NOT NULL"),
            counted.where("phrase IS NULL").select("lang", F.col("f").alias("n")))


def _part(phrase: Column, first: Column | int, size: Column) -> Column:
    first = F.lit(first) if isinstance(first, int) else first
    return F.array_join(F.slice(F.split(phrase, " "), first, size), " ")


def collocations(docs: DataFrame, threshold: int = THRESHOLD, longest: int = LONGEST, top: int = TOP,
                 covered_percent: int = 100, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Letters A to Z are lower-cased. Words are separated by spaces and tabs, and no
    phrase goes across ``. , ; : ! ?`` or a line end. A phrase of 2 to ``longest``
    words with ``a >= threshold`` occurrences scores ``1000 * a * n / (l * r)``,
    rounded down, where ``l`` and ``r`` count its parts at the cut with the lowest
    score (ties: the first cut) and ``n`` all words of the language. Phrases that lie
    inside a longer one with ``covered_percent`` of their occurrences are left out.
    Equal scores rank by ``a``, then by phrase. NULL texts have no words; a NULL
    language is ``und``. Other columns are not read.
    """
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit("und"))
    counted, words = phrase_counts(docs.select(lang.alias("lang"), F.xxhash64(lang).alias("seed"), F.col(text_col).alias("text")),
                                   threshold, longest)
    # A longer phrase that covers this one also covers the phrases between them in length.
    longer = counted.where("size > 2").select("lang", "f", F.explode(F.array(
        _part(F.col("phrase"), 1, F.col("size") - 1), _part(F.col("phrase"), 2, F.col("size") - 1))).alias("phrase"))
    most = longer.groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    chosen = counted.where("size > 1").join(most, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("f")))
    cuts = chosen.select("lang", "phrase", F.col("f").alias("a"), "size",
                         F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    parts = cuts.select("lang", "phrase", "a", "cut", _part(F.col("phrase"), 1, F.col("cut")).alias("left"),
                        _part(F.col("phrase"), F.col("cut") + 1, F.col("size") - F.col("cut")).alias("right"))

    def side(name: str, count: str) -> DataFrame:
        return counted.select("lang", F.col("phrase").alias(name), F.col("f").alias(count))

    joined = parts.join(side("left", "l"), ["lang", "left"]).join(side("right", "r"), ["lang", "right"]).join(words, "lang")
    a, n, left, right = (F.col(c).cast("decimal(19,0)") for c in ("a", "n", "l", "r"))
    product = F.lit(1000).cast("decimal(4,0)") * a.cast("decimal(17,0)") * n.cast("decimal(17,0)")
    scored = joined.select("lang", "phrase", "a", "l", "r", "n", "cut",
                           F.call_function("div", product, left * right).cast("long").alias("score"))
    lowest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r", "n")).alias("best"))
    rows = lowest.select("lang", "phrase", "best.*")
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The strongest phrases of each language in the documents."""
    return collocations(read_table(spark, sf_dir, "documents"))
