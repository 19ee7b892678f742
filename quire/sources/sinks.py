"""Sinks: range-partitioned tables and all-or-nothing batch inserts.

Parquet has no transactions, so "all or nothing" means validating every
batch completely before anything is written and then appending the
accepted rows in one write.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.operators.constraints import ColumnRule, first_broken_rule
from quire.session import checkpoint
from quire.tables import path_exists


# ------------------------------------------------------ range partitions

@dataclass
class PartitionedWrite:
    rows: DataFrame
    rejects: DataFrame


def range_partition_name(col: Column, bounds: list[tuple[str, str]]) -> Column:
    """Name of the first partition whose exclusive upper bound is above the
    value; NULL for NULL values and values at or past the last bound."""
    expr = F.lit(None).cast("string")
    for name, bound in reversed(bounds):
        expr = F.when(col < F.to_timestamp_ntz(F.lit(bound)), F.lit(name)).otherwise(expr)
    return expr


def write_range_partitioned(df: DataFrame, col: str, bounds: list[tuple[str, str]], target: str,
                            rejects_path: str, partition_col: str = "partition") -> PartitionedWrite:
    """Write rows into one folder per range partition and rejected rows to a
    separate output. Returns both read back, the rows with their partition
    name and the rejects with a NULL one."""
    tagged = df.withColumn(partition_col, range_partition_name(F.col(col), bounds))
    tagged.where(F.col(partition_col).isNotNull()).write.mode("errorifexists") \
        .partitionBy(partition_col).parquet(target)
    tagged.where(F.col(partition_col).isNull()).drop(partition_col).write.mode("errorifexists") \
        .parquet(rejects_path)
    spark = df.sparkSession
    rows = spark.read.schema(tagged.schema).parquet(target)
    rejects = spark.read.schema(df.schema).parquet(rejects_path)
    ordered = [partition_col] + df.columns
    return PartitionedWrite(rows.select(*ordered),
                            rejects.withColumn(partition_col, F.lit(None).cast("string")).select(*ordered))


def read_range(spark: SparkSession, target: str, schema, col: str, bounds: list[tuple[str, str]],
               low: str | None = None, high: str | None = None, partition_col: str = "partition") -> DataFrame:
    """Rows with ``low <= col < high`` from a table written by
    :func:`write_range_partitioned`. The time range is turned into a filter
    on the partition column, so only matching partition folders are listed
    and read."""
    return in_range(spark.read.schema(schema).parquet(target), col, bounds, low, high, partition_col)


def in_range(df: DataFrame, col: str, bounds: list[tuple[str, str]], low: str | None = None, high: str | None = None,
             partition_col: str = "partition") -> DataFrame:
    """Rows with ``low <= col < high`` of a table partitioned by range; other
    partitions than those that the range touches are left out by name."""
    names = []
    lower = None
    for name, bound in bounds:
        if (high is None or lower is None or lower < high) and (low is None or bound > low):
            names.append(name)
        lower = bound
    df = df.where(F.col(partition_col).isin(names))
    if low is not None:
        df = df.where(F.col(col) >= F.to_timestamp_ntz(F.lit(low)))
    if high is not None:
        df = df.where(F.col(col) < F.to_timestamp_ntz(F.lit(high)))
    return df


# ----------------------------------------------------------- bulk insert

@dataclass
class BulkInsertResult:
    inserted: DataFrame
    failed: DataFrame


def flatten_batches(batches: DataFrame, batch_col: str, items_col: str) -> DataFrame:
    """One row per array element: the batch key, 1-based ``pos`` and the
    element's fields."""
    return batches.select(batch_col, F.posexplode(items_col).alias("__pos", "__item")).select(
        batch_col, (F.col("__pos") + 1).cast("int").alias("pos"), "__item.*")


def _resolve_conflicts(occurrences: DataFrame, batch_col: str, key: str) -> DataFrame:
    """Statuses of intrinsically valid batches applied in ``batch_col`` order:
    a batch fails when one of its keys was inserted by an earlier batch that
    succeeded. Decided in rounds: a batch is decided once every earlier batch
    sharing a key with it is decided, so the rounds follow the longest chain
    of conflicting batches and the work per round is a few aggregations."""
    occ = checkpoint(occurrences.select(key, batch_col).distinct())
    status = checkpoint(occ.select(batch_col).distinct().withColumn("__s", F.lit("U")))
    while True:
        o = occ.join(status, on=batch_col, how="inner")
        per_key = o.groupBy(key).agg(
            F.min(F.when(F.col("__s") == "S", F.col(batch_col))).alias("__first_s"),
            F.min(F.when(F.col("__s") == "U", F.col(batch_col))).alias("__first_u"),
        )
        open_occ = o.where(F.col("__s") == "U").join(per_key, on=key, how="inner")
        taken = F.col("__first_s").isNotNull() & (F.col("__first_s") < F.col(batch_col))
        free = (F.col("__first_s").isNull() | (F.col("__first_s") > F.col(batch_col))) & \
               (F.col("__first_u") == F.col(batch_col))
        decided = open_occ.groupBy(batch_col).agg(
            F.max(taken.cast("int")).alias("__any_taken"),
            F.min(free.cast("int")).alias("__all_free"),
        ).select(batch_col, F.when(F.col("__any_taken") == 1, F.lit("F"))
                 .when(F.col("__all_free") == 1, F.lit("S")).otherwise(F.lit("U")).alias("__new"))
        status = checkpoint(status.join(decided, on=batch_col, how="left").select(
            batch_col, F.coalesce(F.col("__new"), F.col("__s")).alias("__s")))
        if status.where(F.col("__s") == "U").limit(1).count() == 0:
            return status


def bulk_insert(batches: DataFrame, batch_col: str, items_col: str, key: str,
                rules: list[ColumnRule], target: str | None = None,
                existing_keys: DataFrame | None = None) -> BulkInsertResult:
    """Apply batches in ``batch_col`` order, each all or nothing.

    A batch fails on its first broken item rule (by position, then rule
    order), on a key repeated inside it, on a key already in the table, or
    on a key inserted by an earlier successful batch. NULL or empty batches
    insert nothing and succeed. Every batch is judged before the accepted
    items are appended to ``target`` in a single write; ``failed`` lists the
    failed batches with their first failed rule.
    """
    if target is not None and existing_keys is None and path_exists(batches.sparkSession, target):
        existing_keys = batches.sparkSession.read.parquet(target).select(key)
    items = flatten_batches(batches, batch_col, items_col)
    repeated = F.count(F.lit(1)).over(Window.partitionBy(batch_col, key)) > 1
    judged = items.withColumn("__rule", F.coalesce(
        first_broken_rule(rules),
        F.when(F.col(key).isNotNull() & repeated, F.lit(f"{key}_repeated"))))
    if existing_keys is not None:
        present = existing_keys.select(F.col(key).alias("__k")).distinct().withColumn("__present", F.lit(True))
        judged = judged.join(present, judged[key] == present["__k"], "left").withColumn(
            "__rule", F.coalesce(F.col("__rule"), F.when(F.col("__present"), F.lit(f"{key}_exists"))))
    judged = checkpoint(judged)
    intrinsic = judged.where(F.col("__rule").isNotNull()).groupBy(batch_col).agg(
        F.min_by("__rule", F.struct("pos")).alias("rule"))
    candidates = judged.join(intrinsic.select(batch_col), on=batch_col, how="left_anti")
    status = _resolve_conflicts(candidates.where(F.col(key).isNotNull()), batch_col, key)
    conflict_failed = status.where(F.col("__s") == "F").select(batch_col, F.lit(f"{key}_exists").alias("rule"))
    failed = intrinsic.unionByName(conflict_failed)
    item_cols = [c for c in items.columns if c not in (batch_col, "pos")]
    inserted = candidates.join(conflict_failed.select(batch_col), on=batch_col, how="left_anti").select(*item_cols, batch_col)
    if target is not None:
        inserted.write.mode("append").parquet(target)
        inserted = batches.sparkSession.read.parquet(target)
    return BulkInsertResult(inserted=inserted, failed=failed)
