"""Hard negatives: for an anchor and one of its positives, the rows of other labels
that score nearly as high as the positive.

Anchors are linked into a spanning tree of short edges. If an anchor's score with a
row is known, the score of a neighbour in the tree differs by at most the edge's
length times the row's norm. So the scores of a parent bound those of its children,
and only rows whose bounds reach into a wanted range of scores are scored again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.llm.stored import stored
from quire.tables import read_table

SCALE = 256
POSITIVES, NEGATIVES = 5, 3
# A negative's score lies between these percentages of its positive's.
LOWEST, HIGHEST = 50, 95
# About as many anchors are served by one pass over the rows; they are sent to every task.
BLOCK = 4096
# Scores that a task holds at once.
CELLS = 2_000_000
# Above this share of rows within reach, scoring all at once is faster.
DENSE = 0.2


def whole_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors are complete (no NULL or infinite component), and these as
    rows of ``floor(SCALE * x)``; shorter ones end in zeros."""
    lists = vectors.fill_null([]) if vectors.null_count else vectors
    sizes = np.diff(lists.offsets.to_numpy())
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    good = vectors.is_valid().to_numpy(zero_copy_only=False).copy()
    good[row[~np.isfinite(values)]] = False
    out = np.zeros((len(sizes), int(sizes.max()) if len(sizes) else 0))
    inside = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    finite = np.isfinite(values)
    out[row[finite], inside[finite]] = np.floor(SCALE * values[finite])
    return good, out[good]


def _same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of whole numbers. Floating point is exact
    as long as no sum can pass its precision."""
    largest = np.linalg.norm(a, axis=1).max(initial=0) * np.linalg.norm(b, axis=1).max(initial=0)
    if largest < 1 << 23:
        return (a.astype(np.float32) @ b.astype(np.float32).T).astype(np.float64)
    if largest < 1 << 52:
        return a @ b.T
    whole = np.frompyfunc(int, 1, 1)
    return whole(a) @ whole(b).T


def spanning_tree(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The shortest spanning tree as levels of (nodes, their parents, lengths of
    the edges); the first level is the root, its own parent."""
    n = len(vectors)
    parent, depth = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64)
    length, squares = np.full(n, np.inf), (vectors * vectors).sum(axis=1)
    open_nodes, node = np.ones(n, dtype=bool), 0
    length[0] = 0
    for _ in range(n):
        open_nodes[node] = False
        apart = np.sqrt(np.maximum(squares + squares[node] - 2 * (vectors @ vectors[node]), 0))
        nearer = open_nodes & (apart < length)
        length[nearer], parent[nearer] = apart[nearer], node
        node = int(np.argmin(np.where(open_nodes, length, np.inf)))
        depth[node] = depth[parent[node]] + 1 if open_nodes[node] else depth[node]
    # Rounding must not make an edge too short.
    length = np.linalg.norm(vectors - vectors[parent], axis=1) * (1 + 1e-9)
    return [(level, parent[level], length[level]) for d in range(int(depth.max(initial=0)) + 1)
            for level in [np.flatnonzero(depth == d)]]


@dataclass
class Slots:
    """Wanted lists: the best ``size`` rows of each slot whose score is in its
    range. A slot belongs to an anchor (its position in the block)."""

    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray
    size: int
    same_label: bool


class Block:
    """A block of anchors with their spanning tree."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.levels = spanning_tree(vectors)

    def scores(self, rows: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Scores of all anchors (down) with ``rows`` (across). Those that can't
        lie between the anchor's ``low`` and ``high`` may be NaN."""
        vectors, rows = _same_width(self.vectors, rows)
        norms = np.linalg.norm(rows, axis=1)
        about, reach = np.empty((len(vectors), len(rows))), np.zeros((len(vectors), len(rows)), dtype=np.float32)
        for depth, (nodes, parents, lengths) in enumerate(self.levels):
            if depth:
                about[nodes] = about[parents]
                # Single precision rounds, so the bound is widened a little.
                reach[nodes] = (reach[parents] + lengths[:, None] * norms) * (1 + 1e-6)
                near = (about[nodes] + reach[nodes] >= low[nodes, None]) & (about[nodes] - reach[nodes] <= high[nodes, None])
            if not depth or near.mean() > DENSE:
                about[nodes], reach[nodes] = products(vectors[nodes], rows), 0
                continue
            for i in np.flatnonzero(near.any(axis=1)):
                again = np.flatnonzero(near[i])
                about[nodes[i], again] = products(vectors[nodes[i]][None], rows[again])[0]
                reach[nodes[i], again] = 0
        about[reach > 0] = np.nan
        return about

    def best(self, batches: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]], slots: Slots) -> tuple[np.ndarray, ...]:
        """(slot, id, score) of the best rows of each slot among batches of
        (ids, labels, vectors)."""
        low = slots.low.copy()
        found = [np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0)]
        step = max(1, CELLS // max(1, len(slots.anchor)))
        for ids, labels, vectors in batches:
            for at in range(0, len(ids), step):
                part = slice(at, at + step)
                lowest, highest = np.full(len(self.ids), np.inf), np.full(len(self.ids), -np.inf)
                np.minimum.at(lowest, slots.anchor, low)
                np.maximum.at(highest, slots.anchor, slots.high)
                scores = self.scores(vectors[part], lowest, highest)
                same = self.labels[:, None] == labels[part]
                scores[(same != slots.same_label) | (self.ids[:, None] == ids[part])] = np.nan
                wide = scores[slots.anchor]
                slot, row = np.nonzero((wide >= low[:, None]) & (wide <= slots.high[:, None]))
                found = [np.concatenate(x) for x in zip(found, (slot, ids[part][row], wide[slot, row]))]
                order = np.lexsort((found[1], -found[2], found[0]))
                found = [x[order] for x in found]
                first = np.searchsorted(found[0], np.arange(len(low)))
                found = [x[np.arange(len(found[0])) - first[found[0]] < slots.size] for x in found]
                # A full list only takes rows that score at least as high as its last.
                count = np.bincount(found[0], minlength=len(low))
                full = np.flatnonzero(count == slots.size)
                low[full] = found[2][(np.cumsum(count) - 1)[full]]
        return tuple(found)


def _arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        good, vectors = whole_vectors(batch.column(2))
        yield (batch.column(0).to_numpy(zero_copy_only=False)[good], batch.column(1).to_numpy(zero_copy_only=False)[good], vectors)


def _search(rows: DataFrame, block: Broadcast, slots: Broadcast, name: str, order: str = "rank") -> DataFrame:
    """The best rows of each slot over the whole table, ranked from 1."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slot, ids, scores = block.value.best(_arrays(batches), slots.value)
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(ids.astype(np.int64)),
                                          pa.array([int(s) for s in scores], pa.int64())], names=["slot", name, "score"])

    found = rows.mapInArrow(search, f"slot long, {name} long, score long")
    best = Window.partitionBy("slot").orderBy(F.col("score").desc(), name)
    return found.withColumn(order, F.row_number().over(best)).where(F.col(order) <= slots.value.size)


def mine_hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES,
                        lowest: int = LOWEST, highest: int = HIGHEST, block_size: int = BLOCK) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``rows`` and ``anchors`` (some of the rows) have ``id, label, vector``. Scores are
    inner products of the vectors in whole steps of 1 / ``SCALE``; they must fit in 64
    bits. An anchor's positives are its best other rows of its label. For each, the
    best rows of other labels are returned that score between ``lowest`` and
    ``highest`` percent of it; equal scores go by id. Rows with a NULL id or label,
    a NULL vector, or a NULL or infinite component take no part. A repeated anchor
    counts once, and a repeated row may fill several ranks.

    Anchors are taken in blocks, each with two passes over all rows, so no task and
    not the driver holds more than a block.
    """
    spark = rows.sparkSession
    rows = rows.select("id", "label", "vector").where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL")
    wanted = stored(anchors.select("id", "label", "vector").where(
        "id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL").dropDuplicates(["id"]))
    blocks = -(-wanted.count() // block_size)
    # Blocks of about the same size, by ranges of ids.
    bounds = wanted.stat.approxQuantile("id", [k / blocks for k in range(1, blocks)], 0.1 / blocks) if blocks > 1 else []
    parts, edges = [], [None, *sorted({int(b) for b in bounds}), None]
    for after, to in zip(edges[:-1], edges[1:]):
        table = wanted.where((F.lit(after is None) | (F.col("id") > F.lit(after))) & (F.lit(to is None) | (F.col("id") <= F.lit(to))))
        ids, labels, vectors = next(_arrays(iter(table.toArrow().combine_chunks().to_batches())), (np.zeros(0),) * 3)
        if not len(ids):
            continue
        block = spark.sparkContext.broadcast(Block(ids, labels, vectors))
        every = np.arange(len(ids))
        first = Slots(every, np.full(len(ids), -np.inf), np.full(len(ids), np.inf), positives, True)
        near = _search(rows, block, spark.sparkContext.broadcast(first), "positive_id").orderBy("slot", "rank").toArrow()
        anchor, chosen, score = (near.column(c).to_numpy() for c in ("slot", "positive_id", "score"))
        low, high = -(-lowest * score // 100), highest * score // 100
        slots = Slots(anchor, low.astype(float), high.astype(float), negatives, False)
        names = spark.createDataFrame(pa.table({"slot": np.arange(len(anchor)), "anchor_id": ids[anchor], "positive_id": chosen,
                                                "positive_score": score}))
        found = _search(rows, block, spark.sparkContext.broadcast(slots), "negative_id")
        parts.append(stored(found.join(F.broadcast(names), "slot").select(
            "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score",
            F.col("score").alias("negative_score"))))
    if not parts:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                         "positive_score long, negative_score long")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def embedding_hard_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding. Every seventh embedding gets the
    next label first, as noise that the search has to live with."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read_table(spark, sf_dir, "embeddings").select(
        F.col("vec_id").alias("id"), label.alias("label"), F.col("embedding").alias("vector"))
    return mine_hard_negatives(rows, rows.where("id % 50 = 0"))
