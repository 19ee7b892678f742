"""Mixing sources to target weights along a training curriculum.

Each source has a target number of words and a schedule of relative weights
over training progress. The integral of the schedule, scaled to the target, is
the source's cumulative demand. The k-th word that a source supplies is trained
on at the progress where its demand reaches k, so inverting the demand places
every document, and sorting by that position gives the training order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.stored import every, numbered, stored, unused
from quire.operators.keys import assign_sequence_ids, running_total
from quire.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
# Relative weight of a source in equal phases of training, by its place in the
# cycle of weights: heavy sources lead, light sources come in later.
CURRICULUM = ((1.25, 1.0, 0.75), (1.0, 1.0, 1.0), (0.5, 1.0, 1.5))


def word_count(text: str | Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: float = MAX_REPEATS,
                   share: float = 1.0) -> DataFrame:
    """Targets of sources ``(source, source_size)``: ``share`` of all words is
    divided by weight; a source is held at ``max_repeats`` times its size and
    the excess goes to the others by weight.

    """
    place = F.col("__place") - 1
    weighted = stored(
        assign_sequence_ids(sizes, [F.col("source").asc_nulls_last()], "__place", max_value=None).select(
            "source", "source_size", (place % len(weights)).cast("int").alias("cycle"),
            F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).alias("weight")))
    limit = max_repeats * F.col("source_size")
    unit, before = 0.0, -1.0  # words for each unit of weight
    while unit > before:
        held = (limit <= unit * F.col("weight")) & F.lit(before >= 0)
        row = weighted.agg(F.sum("source_size").alias("words"), F.sum(F.when(held, limit)).alias("held"),
                           F.sum(F.when(~held, F.col("weight"))).alias("weight")).first()
        before = unit
        if row["weight"]:
            unit = (share * (row["words"] or 0) - (row["held"] or 0)) / row["weight"]
    return weighted.select("source", "source_size", "cycle",
                           F.least(limit.cast("double"), unit * F.col("weight")).alias("target"))


def progress_of(word: Column, target: Column, cycle: Column,
                curriculum: Sequence[Sequence[float]] = CURRICULUM) -> Column:
    """Training progress (0 to 1) at which a source's demand reaches ``word``."""
    result = F.lit(1.0)
    for k, phases in enumerate(curriculum):
        unit = F.nullif(target, F.lit(0.0)) / sum(phases)
        inverse = F.lit(1.0)
        for i in range(len(phases) - 1, -1, -1):
            if phases[i]:
                done = sum(phases[:i])
                inside = (i + (word - unit * done) / (unit * phases[i])) / len(phases)
                inverse = F.when(word < unit * (done + phases[i]), inside).otherwise(inverse)
        result = F.when(cycle % len(curriculum) == k, inverse).otherwise(result)
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), result))


def _placed(docs: DataFrame, weights, max_repeats, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """Each document with its source's target, the words of the source before
    it, and the words that full passes and the last pass take from it."""
    sized = stored(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                                   word_count(text_col).alias("size"), F.xxhash64(id_col, F.lit(7)).alias("order")))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(totals, weights, max_repeats).withColumnRenamed("source", "__source")
    # Running totals over ranges of documents: no source is gathered in one task.
    running = running_total(sized, ["order", "doc_id", "size"], "size", ["source"], out_col="words_to")
    joined = running.join(targets, F.col("source").eqNullSafe(F.col("__source")))
    passes = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    rest = F.round("target") - passes * F.col("source_size")
    before = F.col("words_to") - F.col("size")
    return joined.select(
        "doc_id", "size", "source_size", "target", "cycle", before.alias("before"), passes.alias("passes"),
        F.greatest(F.lit(0), F.least(F.col("size"), rest - before)).cast("long").alias("last"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS,
                curriculum: Sequence[Sequence[float]] = CURRICULUM, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often and when each document is trained on; one row per input row.

    ``size`` is the number of words (NULL text: 0), ``source_size`` and
    ``target`` belong to the source (a NULL source is a source of its own, last
    in order). ``taken`` counts the words that the mix takes: whole passes over
    the source, then a last pass that ends inside a document where the target is
    reached. ``position`` is the training progress of the document's first word
    (NULL if none is taken). Documents of a source are taken in an order that a
    hash of the id fixes, so reruns agree. Other columns are not read.
    """
    taken = (F.col("passes") * F.col("size") + F.col("last")).cast("long")
    return _placed(docs, weights, max_repeats, id_col, text_col, source_col).select(
        "doc_id", "size", "source_size", "target", taken.alias("taken"),
        F.when(taken > 0, progress_of(F.col("before"), F.col("target"), F.col("cycle"), curriculum)).alias("position"))


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its ``n``-th word, spacing unchanged."""
    return F.array_join(F.slice(F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"), F.lit(1), n), "")


def mixed_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS,
                    curriculum: Sequence[Sequence[float]] = CURRICULUM, id_col: str = "doc_id",
                    text_col: str = "text", source_col: str = "source", position_col: str | None = None,
                    whole: bool = False) -> DataFrame:
    """The training sequence itself: a document's row appears once for each
    time it is trained on, in training order, with all its columns. Where a
    source reaches its target inside a document, the text ends there, unless
    documents are to stay ``whole``. ``position_col`` names a new column with the place in the sequence (1, 2, ...),
    as tables of several files don't keep their order; it takes the place of a column of that name."""
    if position_col:
        docs = docs.drop(position_col)
    rows, row = numbered(docs)
    turn_name = unused(rows, "turn")
    placed = _placed(rows, weights, max_repeats, row, text_col, source_col)
    copies = placed.select(
        F.col("doc_id").alias(row), "size", "last", "source_size", "target", "cycle", "before", "passes",
        F.explode(F.sequence(F.lit(0), F.col("passes").cast("int"))).alias("pass"))
    words = F.when(F.col("pass") < F.col("passes"), F.col("size")).otherwise(F.col("last"))
    turns = copies.where(words > 0).select(row, "pass", F.struct(
        progress_of(F.col("before") + F.col("pass") * F.col("source_size"), F.col("target"), F.col("cycle"),
                    curriculum).alias("at"),
        F.when(F.lit(not whole) & (words < F.col("size")), words.cast("int")).alias("words")).alias(turn_name))
    turn = F.col(turn_name)
    order, added = [turn["at"], F.col(row)], []
    if position_col:
        turns = assign_sequence_ids(turns.withColumn("at", turn["at"]), ["at", row, "pass"], position_col, max_value=None)
        order = added = [F.col(position_col)]
    turns = turns.select(row, turn_name, *added)
    text = F.when(turn["words"].isNull(), F.col(text_col)).otherwise(first_words(F.col(text_col), turn["words"]))
    return (rows.join(turns, row).orderBy(*order)
            .select(*[text.alias(name) if name == text_col else c for name, c in zip(docs.columns, every(docs))], *added))


def training_order(mixed: DataFrame, position: str = "position") -> DataFrame:
    """Range-sort by position; documents that are not taken come last."""
    return mixed.orderBy(F.col(position).asc_nulls_last(), "doc_id")


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a curriculum over all sources takes, in
    training order."""
    return training_order(mix_sources(read_table(spark, sf_dir, "documents")))
