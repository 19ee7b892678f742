"""Near-duplicate documents by the Jaccard similarity of their word shingles.

The join is exact. Documents with equal shingle sets are one node. Then:

1. A node with more shingles of its own than a partner may lack has no partner.
   Counting part of the hash range shows this for most documents.
2. The shingles of the others are ordered: rare ones first, then frequent ones.
   A partner shares part of a node's first shingles (its prefix). Rare
   shingles are indexed one by one. Frequent ones are indexed as pairs, for
   which the prefix is extended by one shingle for each class they are paired in.
3. Nodes that share a key are compared, first by sketches: bits that tell whether a
   set has an odd number of shingles in each of some hash ranges. Sets differ in at
   least as many shingles as their sketches do in bits, so the join on keys leaves
   out most pairs that don't link. The others are compared by their whole sets.
   In each key's group all are first compared with one member, then with
   ever more. Pairs that are in one component already are left out, so a large
   group of near copies costs about one comparison for each member.

Texts are read from the given table in each step and never copied. A document is found
again by a hash of its id and text, as row numbers may change from one read to the next.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.llm.components import connected_components
from quire.llm.stored import every, stored, stored_alone, unused
from quire.llm.text_arrays import mix, shingle_sets, slices, words_of
from quire.tables import read_table

# A shingle in more nodes than this is frequent.
RARE = 32
# Frequent shingles of a prefix are paired in classes of about this many.
PAIRED = 8
# Members of a group that all others are compared with in the second round; each
# further round takes sixteen times as many.
FIRST_PIVOTS = 256
# A sketch has 64 bits in each of these columns.
SKETCH = [f"bits{k}" for k in range(8)]


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[np.ndarray, int]]:
    """(sorted shingles, set hash) of every text in the first column of the batches."""
    for batch in batches:
        for texts in slices(batch.column(0)):
            for shingles in shingle_sets(words_of(texts, fold_case=True), size):
                place = np.arange(1, len(shingles) + 1, dtype=np.uint64)
                yield shingles, int(mix(np.array([np.sum(mix(shingles ^ mix(place)))], dtype=np.uint64))[0])


def _signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def _batches(rows: Iterator[tuple], schema: pa.Schema, limit: int = 2000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == limit:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _signed_int(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def sketch(shingles: np.ndarray) -> list[int]:
    """For each of ``64 * len(SKETCH)`` hash ranges one bit: whether the set has
    an odd number of shingles there."""
    ranges = 64 * len(SKETCH)
    odd = np.bincount((shingles % np.uint64(ranges)).astype(np.int64), minlength=ranges) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()


def may_lack(n: int | Column, percent: int):
    """Shingles of a set of ``n`` that a partner can be without."""
    return n - (-(-percent * n // 100)) if isinstance(n, int) else n - F.ceil(percent * n / 100)


def prefix_keys(others: np.ndarray, rare: np.ndarray, alone: int, n: int, percent: int) -> list[int]:
    """Index keys of a set of ``n`` shingles: ``alone`` of them occur in no
    other set, ``rare`` in few, ``others`` are the rest (both sorted).

    Keys hold for sets of about one size. Sizes are cut into levels no wider
    than partners can differ, and each set has keys for its own level and the next.
    """
    need = may_lack(n, percent) + 1 - alone
    if need <= 0:
        return []
    level = int(log(n) / log(100 / percent) + 1e-9)
    keys = []
    for at in (level, level + 1):
        salt = mix(np.array([at], dtype=np.uint64))
        keys.append(mix(rare[:need] ^ salt))
        left = need - len(rare)
        if left <= 0:
            continue
        classes = max(1, int((100 / percent) ** (at + 1) * (100 - percent) / 100) // PAIRED)
        kind = (mix(others) % np.uint64(classes)).astype(np.int64)
        # Destroying all pairs of a class takes all but one of its shingles, so
        # the first of each class does not count towards the prefix.
        counts = np.ones(len(others), dtype=np.int64)
        counts[np.unique(kind, return_index=True)[1]] = 0
        end = int(np.searchsorted(np.cumsum(counts), left)) + 1
        order = np.argsort(kind[:end], kind="stable")
        for group in np.split(order, np.flatnonzero(np.diff(kind[:end][order])) + 1):
            if len(group) > 1:
                a, b = np.array(list(combinations(group, 2))).T
                keys.append(mix(mix(others[a] ^ salt) + others[b]))
    return np.unique(np.concatenate(keys)).view(np.int64).tolist()


def document_key(id_col: str, text_col: str) -> Column:
    """A hash of a document's id and whole text."""
    return F.xxhash64(F.col(id_col).isNull(), id_col, text_col)


class NgramJoin:
    """Finds links between documents whose shingle sets have a Jaccard
    similarity of at least ``percent`` / 100."""

    def __init__(self, size: int = 5, percent: int = 80):
        self.size, self.percent = size, percent
        # Shingles with a hash below this are counted: enough to fill a prefix two and a half times.
        self.counted = int(min(1.0, 2.5 * (100 - percent) / 100) * (1 << 64)) - (1 << 63) - (percent <= 60)

    def _described(self, docs: DataFrame) -> DataFrame:
        """``document, doc_id, row, n, node``: number of shingles and hash of the set.
        ``row`` gives the order of the rows in this read of the table."""
        size = self.size
        placed = docs.select("text", "document", "doc_id", F.monotonically_increasing_id().alias("row"))

        def describe(batches):
            for batch in batches:
                found = [(len(s), _signed_int(node)) for s, node in _sets([batch], size)]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[1:], *(pa.array([f[i] for f in found], pa.int64()) for i in range(2))],
                    names=["document", "doc_id", "row", "n", "node"])

        return placed.mapInArrow(describe, T.StructType(placed.schema.fields[1:]).add("n", "long").add("node", "long"))

    def _may_have_partner(self, docs: DataFrame, nodes: DataFrame) -> DataFrame:
        """Nodes without too many shingles that occur in no other set."""
        size, counted = self.size, self.counted

        def emit(batches):
            held, rows = [], 0
            for shingles, node in _sets(batches, size):
                values = _signed(mix(shingles))
                held.append((values[values < counted], _signed_int(node)))
                rows += len(held[-1][0])
                if rows > 100_000:
                    yield flat(held)
                    held, rows = [], 0
            yield flat(held)

        def flat(held):
            values = np.concatenate([v for v, _ in held]) if held else np.zeros(0, dtype=np.int64)
            owners = np.repeat(np.array([n for _, n in held], dtype=np.int64), [len(v) for v, _ in held])
            return pa.RecordBatch.from_arrays([pa.array(values), pa.array(owners)], names=["shingle", "node"])

        alone = (docs.select("text").mapInArrow(emit, "shingle long, node long")
                 .groupBy("shingle").agg(F.min("node").alias("node"), F.max("node").alias("last"))
                 .where("node = last").groupBy("node").agg(F.count("*").alias("alone")))
        return nodes.join(alone, "node", "left").where(
            F.coalesce("alone", F.lit(0)) <= may_lack(F.col("n"), self.percent)).drop("alone")

    def _whole_sets(self, docs: DataFrame, nodes: DataFrame) -> DataFrame:
        """``node, n, shingles`` and the sketch of the given nodes, from one
        document each."""
        size = self.size
        schema = pa.schema([("node", pa.int64()), ("n", pa.int64()), *((bits, pa.int64()) for bits in SKETCH),
                            ("shingles", pa.list_(pa.int64()))])

        def read(batches):
            return _batches(((_signed_int(node), len(s), *sketch(s), np.sort(_signed(mix(s))))
                             for s, node in _sets(batches, size)), schema, 200)

        # Rows that repeat an id and its text are one document.
        chosen = (docs.select("document", "text").join(nodes.select("document"), "document", "left_semi")
                  .dropDuplicates(["document"]).select("text"))
        columns = ", ".join(f"{bits} long" for bits in SKETCH)
        return chosen.mapInArrow(read, f"node long, n long, {columns}, shingles array<long>")

    def _index(self, sets: DataFrame) -> DataFrame:
        """``key, node, size, known, rank`` and the sketch: keys that partners share. ``known``
        is the number of the node's shingles that occur in another set, and
        ``rank`` orders nodes by how many do not."""
        percent = self.percent
        shingles = sets.select("node", F.explode("shingles").alias("shingle"))
        shared = shingles.groupBy("shingle").agg(F.count("*").alias("nodes")).where("nodes > 1")
        found = shingles.join(shared, "shingle").groupBy("node").agg(
            F.collect_list(F.when(F.col("nodes") <= RARE, F.col("shingle"))).alias("rare"),
            F.collect_list(F.when(F.col("nodes") > RARE, F.col("shingle"))).alias("frequent"))

        def keys(columns: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
            for sizes, rare, frequent in columns:
                yield pa.array([prefix_keys(*(np.sort(np.array(x.values)).view(np.uint64) for x in (f, r)),
                                            n.as_py() - len(r) - len(f), n.as_py(), percent)
                                for n, r, f in zip(sizes, rare, frequent)], pa.list_(pa.int64()))

        known = F.size("rare") + F.size("frequent")
        enough = F.col("n") - known <= may_lack(F.col("n"), percent)
        return found.join(sets.select("node", "n", *SKETCH), "node").where(enough).select(
            "node", *SKETCH, F.col("n").alias("size"), known.alias("known"),
            (F.shiftleft(F.col("n") - known, 32) + F.pmod(F.xxhash64("node"), F.lit(1 << 32))).alias("rank"),
            F.explode(F.arrow_udf(keys, "array<long>")("n", "rare", "frequent")).alias("key"))

    def _links(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """The pairs ``(a, b)`` that are similar, by their whole sets."""
        def side(name: str) -> DataFrame:
            return sets.select(F.col("node").alias(name), F.col("shingles").alias("s" + name))

        common = F.size(F.array_intersect("sa", "sb"))
        return (pairs.distinct().join(side("a"), "a").join(side("b"), "b")
                .where(100 * common >= self.percent * (F.size("sa") + F.size("sb") - common)).select("a", "b"))

    def components(self, sets: DataFrame) -> DataFrame:
        """``node, component`` of all nodes that have a link."""
        members = stored(self._index(sets), free_shuffles=True)
        members = stored(members.join(members.groupBy("key").agg(F.count("*").alias("n"), F.min("rank").alias("first"))
                                      .where("n > 1"), "key").withColumn("component", F.col("node")))
        # The first is the member most like the others: it has the fewest shingles of its own.
        pivot, links, pivots = F.col("rank") == F.col("first"), None, FIRST_PIVOTS
        # Two sets have no more in common than either shares with any set, nor
        # than the difference of their sketches leaves.
        apart = sum(F.bit_count(F.col(bits).bitwiseXOR(F.col("p" + bits))) for bits in SKETCH)
        common = F.least("known", "kp", F.floor((F.col("size") + F.col("np") - apart) / 2))
        may_link = 100 * common >= self.percent * (F.col("size") + F.col("np") - common)
        while True:
            chosen = members.where(pivot).select("key", F.col("node").alias("p"), F.col("component").alias("cp"),
                                                 F.col("size").alias("np"), F.col("known").alias("kp"),
                                                 *(F.col(bits).alias("p" + bits) for bits in SKETCH))
            pairs = members.join(chosen, "key").where(F.col("component") != F.col("cp")).where(may_link).select(
                F.least("node", "p").alias("a"), F.greatest("node", "p").alias("b"))
            found = self._links(pairs, sets)
            links = stored(found if links is None else links.unionByName(found), free_shuffles=True)
            named = connected_components(links)
            # Pivots have met their whole groups; groups of one component are done.
            rest = members.where(~pivot).drop("component").join(named, "node", "left").withColumn(
                "component", F.coalesce("component", "node"))
            apart = rest.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
            members = stored(rest.join(apart.where("low < high").select("key"), "key"))
            if members.isEmpty():
                return named
            # About the same number of members of each group, chosen by a hash of the node.
            place = F.xxhash64("node") / 2.0 ** 64 + 0.5
            pivot, pivots = place * F.col("n") < pivots, 16 * pivots

    def run(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """``document, doc_id, row, n_shingles, component, component_id`` for every
        row. ``document`` is its ``document_key``, and ``component`` tells components
        apart also where ids are NULL or repeated."""
        placed = docs.select(document_key(id_col, text_col).alias("document"), F.col(id_col).alias("doc_id"),
                             F.col(text_col).alias("text"))
        described = stored(self._described(placed))
        nodes = stored(described.where("n > 0").groupBy("node").agg(
            F.min("document").alias("document"), F.min("doc_id").alias("first"), F.max("n").alias("n")))
        # Stored between the two largest shuffles, of shingles and of texts.
        partners = stored(self._may_have_partner(placed, nodes), free_shuffles=True)
        named = self.components(stored(self._whole_sets(placed, partners), free_shuffles=True))
        first = named.join(nodes, "node").groupBy("component").agg(F.min("first").alias("component_id"))
        joined = stored(nodes.join(named.join(first, "component"), "node", "left").select(
            "node", F.coalesce("component", "node").alias("component"),
            F.when(F.col("component").isNull(), F.col("first")).otherwise(F.col("component_id")).alias("component_id")))
        columns = ["document", "doc_id", "row", "n", "component", "component_id"]
        filled = described.where("n > 0").join(joined, "node").select(*columns)
        empty = described.where("n = 0").withColumns(
            {"component": F.lit(None).cast("long"), "component_id": F.col("doc_id")}).select(*columns)
        return filled.unionByName(empty).withColumnRenamed("n", "n_shingles")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document; the component
    is named by the smallest id that links reach.

    Letters A to Z are lower-cased. A text with fewer than ``size`` words has
    its whole word sequence as its one shingle. NULL texts and texts without
    words have none and link with nothing. Other columns are not read.
    """
    return stored_alone(lambda: NgramJoin(size, percent).run(docs, id_col, text_col).select(
        "doc_id", "n_shingles", "component_id"))


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """One document of each component, the first with its smallest id, and all
    that link with nothing. All columns stay."""
    found = stored_alone(lambda: NgramJoin(size, percent).run(docs, id_col, text_col)).where("n_shingles > 0")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row", "document"))
    stays = found.groupBy("component").agg(first.alias("first")).select("first.document")
    dropped = found.join(stays, "document", "left_anti").select("document")
    # Rows that repeat the id and text that stay: one of them is taken.
    repeated = stored(found.join(stays, "document", "left_semi").groupBy("document").count().where("count > 1"))
    key = unused(docs, "document")
    placed = docs.withColumn(key, document_key(id_col, text_col))
    gone, several = (x.select(F.col("document").alias(key)) for x in (dropped, repeated))
    if repeated.isEmpty():
        return placed.join(gone, key, "left_anti").select(*every(docs))
    alone = placed.join(gone.unionByName(several), key, "left_anti")
    return alone.unionByName(placed.join(several, key, "left_semi").dropDuplicates([key])).select(*every(docs))


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_duplicates(read_table(spark, sf_dir, "documents"), size=3, percent=90)
