"""Generated keys and keyed updates.

``assign_sequence_ids`` numbers rows densely in a total order without
pulling them into one task: rows are range-partitioned on the order, sorted
inside each partition and tagged with Spark's per-partition row counter.
The per-partition counts (one row per partition, so their size is bounded
by the partition count) give each partition its starting offset, which is
broadcast back. The tagged rows are checkpointed first so that the counter
values are fixed even if a task is re-run on another executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.session import checkpoint

_PID = "__pid"
_ROW = "__row"


class SequenceOverflow(RuntimeError):
    """Raised when generated ids would pass the sequence's maximum."""


def _as_columns(order_by) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def _ordinals(df: DataFrame, order_by: list[Column], partition_by: list[str]) -> DataFrame:
    """Adds ``__ord`` (1-based rank within ``partition_by`` groups)."""
    keys = [F.col(c).asc_nulls_first() for c in partition_by] + order_by
    n = max(df.sparkSession.sparkContext.defaultParallelism,
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ranged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_ROW, F.monotonically_increasing_id() - F.shiftleft(F.col(_PID).cast("long"), 33))
    )
    ranged = checkpoint(ranged)
    group_cols = [_PID] + partition_by
    # Rows per (partition, group); groups may straddle partitions, so the
    # offset of a group inside a partition is the count of its rows in all
    # earlier partitions plus the rows of the partition before the group's
    # first row there.
    per_part = ranged.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("__n"), F.min(_ROW).alias("__first_row"))
    w = Window.partitionBy(*partition_by).orderBy(_PID) if partition_by else Window.orderBy(_PID)
    offsets = per_part.select(
        *group_cols, "__first_row",
        F.coalesce(F.sum("__n").over(w.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("__offset"),
    )
    # Without groups the offsets hold one row per partition, so they are
    # broadcast; with groups the table can grow, and the join is left to Spark.
    side = F.broadcast(offsets) if not partition_by else offsets
    side = side.select(*[F.col(c).alias(f"__o{c}") for c in group_cols], "__first_row", "__offset")
    cond = [ranged[c].eqNullSafe(side[f"__o{c}"]) for c in group_cols]
    joined = ranged.join(side, on=cond, how="inner").drop(*[f"__o{c}" for c in group_cols])
    return joined.withColumn(
        "__ord", F.col("__offset") + (F.col(_ROW) - F.col("__first_row")) + 1
    ).drop(_PID, _ROW, "__offset", "__first_row")


def assign_sequence_ids(df: DataFrame, order_by, id_col: str = "new_id", start: int = 1,
                        step: int = 1, max_value: int | None = 9_999_999_999,
                        partition_by: list[str] | None = None) -> DataFrame:
    """Number rows ``start, start + step, ...`` in ``order_by`` order, like a
    sequence. The order must be total, otherwise equal rows get arbitrary
    (but still distinct) numbers. With ``partition_by`` numbering restarts
    per group. Raises :class:`SequenceOverflow` before anything is written
    when the largest id would exceed ``max_value``.
    """
    partition_by = list(partition_by or [])
    ordered = _ordinals(df, _as_columns(order_by), partition_by)
    out = ordered.withColumn(id_col, F.lit(start) + F.lit(step) * (F.col("__ord") - 1)).drop("__ord")
    if max_value is not None:
        top = out.agg(F.max(id_col)).first()[0]
        if top is not None and top > max_value:
            raise SequenceOverflow(f"largest id {top} exceeds {max_value}")
    return out


def fill_identity(df: DataFrame, id_col: str, order_by, generated_col: str = "generated") -> DataFrame:
    """Keep supplied ids and give NULL ids ``m + 1, m + 2, ...`` in
    ``order_by`` order, where ``m`` is the largest supplied id (0 if none),
    so generated ids never collide with supplied ones."""
    top = df.agg(F.max(id_col)).first()[0] or 0
    supplied = df.where(F.col(id_col).isNotNull()).withColumn(generated_col, F.lit(False))
    missing = df.where(F.col(id_col).isNull()).drop(id_col)
    numbered = assign_sequence_ids(missing, order_by, id_col=id_col, start=top + 1,
                                   max_value=None).withColumn(generated_col, F.lit(True))
    return supplied.unionByName(numbered)


def batch_boundaries(batches: DataFrame, batch_col: str, items_col: str, size: int = 100) -> DataFrame:
    """Cut each batch's array into groups of ``size`` positions; the last
    group may be shorter. NULL or empty arrays give no groups."""
    n = F.size(items_col)
    return (
        batches.select(batch_col, n.alias("__n"))
        .where(F.col("__n") > 0)
        .select(batch_col, "__n",
                F.explode(F.sequence(F.lit(1), F.ceil(F.col("__n") / size).cast("int"))).alias("batch_no"))
        .select(
            batch_col,
            F.col("batch_no").cast("int"),
            ((F.col("batch_no") - 1) * size + 1).cast("int").alias("first_pos"),
            F.least(F.col("batch_no") * size, F.col("__n")).cast("int").alias("last_pos"),
        )
    )


def update_by_key(target: DataFrame, updates: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Overwrite ``cols`` on target rows whose ``key`` appears in ``updates``;
    other rows keep their values. ``updates`` must hold one row per key."""
    upd = updates.select(F.col(key), *[F.col(c).alias(f"__new_{c}") for c in cols],
                         F.lit(True).alias("__hit"))
    joined = target.join(upd, on=key, how="left")
    projected = [
        F.when(F.col("__hit"), F.col(f"__new_{c}")).otherwise(F.col(c)).alias(c)
        if c in cols else F.col(c)
        for c in target.columns
    ]
    return joined.select(*projected)


def running_total(df: DataFrame, order_by: list[str], weight_col: str,
                  partition_by: list[str] | None = None, out_col: str = "__cum") -> DataFrame:
    """Adds ``out_col``: the total ``weight_col`` of the rows in the same
    group at or before this row in ``order_by`` order (the order must be
    total within a group).

    Rows are range-partitioned on (group, order), so even a group holding a
    large share of the rows spreads over many tasks. Each partition sums its
    piece of every group (one row per partition and piece) and those sums
    give each piece its starting offset; the running sum inside a piece is a
    window over rows of one partition only.
    """
    partition_by = list(partition_by or [])
    spark = df.sparkSession
    n_parts = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    keys = [F.col(c).asc_nulls_first() for c in partition_by + order_by]
    ranged = checkpoint(df.repartitionByRange(n_parts, *keys).withColumn(_PID, F.spark_partition_id()))
    pieces = ranged.groupBy(_PID, *partition_by).agg(F.sum(weight_col).alias("__piece"))
    before = (Window.partitionBy(*partition_by).orderBy(_PID) if partition_by else Window.orderBy(_PID)) \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select(
        F.col(_PID).alias("__opid"), *[F.col(c).alias(f"__o_{c}") for c in partition_by],
        F.coalesce(F.sum("__piece").over(before), F.lit(0)).alias("__offset"))
    inside = Window.partitionBy(_PID, *partition_by).orderBy(*[F.col(c).asc_nulls_first() for c in order_by]) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("__local", F.sum(weight_col).over(inside))
    # One offset row per partition when there are no groups, else per piece of a group.
    side = F.broadcast(offsets) if not partition_by else offsets
    cond = [local[_PID] == side["__opid"]] + [local[c].eqNullSafe(side[f"__o_{c}"]) for c in partition_by]
    joined = local.join(side, on=cond, how="inner")
    return joined.select(*df.columns, (F.col("__offset") + F.col("__local")).alias(out_col))
