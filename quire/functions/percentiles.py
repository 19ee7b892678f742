"""Exact discrete percentiles that stay distributed.

The discrete percentile p of n values is the value of rank ceil(p * n) in
ascending order. Ranks are selected by range-partitioning the values, counting
each partition (one row per partition), and reading the wanted ranks from the
partitions that hold them, so no task merges all values.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.operators.keys import running_total
from quire.session import checkpoint


def discrete_rank(p: float, n: int) -> int:
    """ceil(p * n), computed in decimal so that 0.95 * 20 is exactly 19."""
    return max(1, math.ceil(Decimal(str(p)) * n))


def _select_ranks(values: DataFrame, col: str, ps: list[float]) -> list:
    """The value of each percentile's rank; NULLs when there are no values."""
    spark = values.sparkSession
    n_parts = max(spark.sparkContext.defaultParallelism,
                  int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = checkpoint(
        values.select(col).repartitionByRange(n_parts, F.col(col).asc())
        .sortWithinPartitions(F.col(col).asc())
        .withColumn("__pid", F.spark_partition_id())
        .withColumn("__row", F.monotonically_increasing_id()
                    - F.shiftleft(F.col("__pid").cast("long"), 33))
    )
    counts = sorted(tuple(r) for r in ranged.groupBy("__pid").count().collect())
    total = sum(n for _, n in counts)
    if not total:
        return [None] * len(ps)
    ranks = [discrete_rank(p, total) for p in ps]
    wanted = []
    offset = 0
    for pid, cnt in counts:
        for r in set(ranks):
            if offset < r <= offset + cnt:
                wanted.append((r, pid, r - offset - 1))
        offset += cnt
    cond = F.lit(False)
    for _, pid, row in wanted:
        cond = cond | ((F.col("__pid") == pid) & (F.col("__row") == row))
    found = {(r["__pid"], r["__row"]): r[col] for r in ranged.where(cond).collect()}
    by_rank = {r: found[(pid, row)] for r, pid, row in wanted}
    return [by_rank[r] for r in ranks]


def discrete_percentiles(values: DataFrame, col: str, ps: list[float], names: list[str],
                         cast: str = "bigint") -> DataFrame:
    """One row with the discrete percentile of ``col`` for each ``p``;
    NULLs when there are no values. NULL values are ignored."""
    spark: SparkSession = values.sparkSession
    picked = _select_ranks(values.where(F.col(col).isNotNull()).select(F.col(col).cast(cast)), col, ps)
    dtype = T.LongType() if cast == "bigint" else T.DoubleType()
    return spark.createDataFrame([tuple(picked)], T.StructType([T.StructField(name, dtype) for name in names]))


def grouped_discrete_percentiles(values: DataFrame, group_cols: list[str], value_col: str,
                                 ps: list[float], names: list[str], count_name: str = "n",
                                 cast: str = "bigint") -> DataFrame:
    """Per group: the number of non-NULL values and, for each ``p``, the
    smallest value with at least ceil(p * n) of the values at or below it.

    Equal values are first counted together (partial aggregation before the
    shuffle), then ranks are found from running counts that are computed
    over range partitions, so no group is gathered into a single task.
    """
    counted = (values.where(F.col(value_col).isNotNull())
               .groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("__w")))
    cum = running_total(counted, [value_col], "__w", group_cols)
    totals = counted.groupBy(*group_cols).agg(F.sum("__w").alias("__n"))
    ranks = totals.select(*[F.col(c).alias(f"__k_{c}") for c in group_cols], "__n", *[
        F.ceil(F.lit(Decimal(str(p))).cast("decimal(10,6)") * F.col("__n")).cast("long").alias(f"__r{i}")
        for i, p in enumerate(ps)])
    cond = [cum[c].eqNullSafe(ranks[f"__k_{c}"]) for c in group_cols]
    joined = cum.join(ranks, on=cond, how="inner")
    return joined.groupBy(*group_cols).agg(
        F.first("__n").cast("long").alias(count_name),
        *[F.min(F.when(F.col("__cum") >= F.col(f"__r{i}"), F.col(value_col))).cast(cast).alias(name)
          for i, name in enumerate(names)])
