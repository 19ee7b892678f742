"""One lasting sample history for all metrics, with a register of its series."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import series as T
from quire.operators.keys import assign_sequence_ids
from quire.session import checkpoint, fresh_dir
from quire.store import Change, TableStore, touched_partitions
from quire.tables import read_table

LAST_SERIES = "last_series_id"
COUNTERS = ["teq_enqueued_msgs", "teq_dequeued_msgs", "wait_class_total_waits"]


def label_list(columns: list[str]) -> Column:
    """Labels as an ascending list of texts like ``inst_id=1``, without NULLs."""
    return F.array_sort(F.array_compact(F.array(*[F.concat(F.lit(f"{c}="), F.col(c).cast("string")) for c in columns])))


def append_samples(store: TableStore, samples: DataFrame) -> None:
    """Add samples (``name, labels, ts, value``) to the tables ``history``
    (``series_id, ts, value, hour``) and ``series`` (``series_id, name, labels``).

    A series that the store does not know gets the next number, in order of its first
    hour, then name, then labels: the same as if each hour were added by a run of its
    own. Numbers never change. Per series and time the largest value is kept, so
    samples may come late or again. Only the hours they belong to are rewritten, and
    both tables and the last number are published together.
    """
    before = store.snapshot()
    rows = checkpoint(samples.where("value IS NOT NULL").groupBy("name", "labels", "ts").agg(F.max("value").alias("value"))
                      .withColumn("hour", F.floor(F.unix_seconds("ts") / 3600)))
    # Columns of their own: Spark fails to join a checkpoint with what derives from it otherwise.
    seen = rows.select(F.col("name").alias("name"), F.col("labels").alias("labels"), "hour").groupBy("name", "labels").agg(
        F.min("hour").alias("hour"))
    new = seen.join(before.read("series"), ["name", "labels"], "left_anti") if "series" in before else seen
    last = before.counters.get(LAST_SERIES, 0)
    numbered = checkpoint(assign_sequence_ids(new, ["hour", "name", "labels"], "series_id", start=last + 1, max_value=None)
                          .select(F.col("series_id").cast("long").alias("series_id"), "name", "labels"))
    register = before.read("series").unionByName(numbered) if "series" in before else numbered
    added = rows.join(register, ["name", "labels"]).select("series_id", "ts", "value", "hour")
    hours = touched_partitions(rows, "hour")
    if "history" in before:
        added = added.unionByName(before.read("history").where(F.col("hour").isin(hours))).groupBy(
            "series_id", "ts", "hour").agg(F.max("value").alias("value"))
    store.publish({"history": Change(added.select("series_id", "ts", "value", "hour").hint("rebalance", "hour"), "hour", hours),
                   "series": Change(register)}, {LAST_SERIES: last + numbered.count()})


def all_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Queue samples and system metrics as ``name, labels, ts, value``."""
    queues = read_table(spark, base_dir, "queue_samples").select(
        F.col("metric").alias("name"), label_list(T.LABELS).alias("labels"), "ts", "value")
    system = read_table(spark, base_dir, "sysmetric").select(
        F.col("metric_name").alias("name"), label_list(["inst_id", "con_id", "group_id", "metric_id"]).alias("labels"),
        T.utc_instant(F.col("begin_time")).alias("ts"), "value")
    return reduce(DataFrame.unionByName, [queues, system])


def build_metric_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The register of all series, with the time range and number of their samples."""
    store = TableStore(spark, fresh_dir(spark, "metric-history"))
    append_samples(store, all_samples(spark, base_dir))
    tables = store.snapshot()
    spans = tables.read("history").groupBy("series_id").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count("*").alias("samples"))
    return tables.read("series").join(spans, "series_id").select("series_id", "name", "labels", "first_ts", "last_ts", "samples")


def downsample_sample_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-minute and hourly values of every queue series. The table is partitioned by
    resolution, so that the finer values can be given up earlier."""
    store = TableStore(spark, fresh_dir(spark, "sample-rollups"))
    values = T.downsample(read_table(spark, base_dir, "queue_samples"), [300, 3600], COUNTERS)
    return store.publish({"rollups": Change(values, "resolution")}).read("rollups").select(*values.columns)


DOWNSAMPLE_SAMPLE_HISTORY_SQL = """
WITH s AS (
  SELECT metric, instance, inst_id, queue_name, subscriber_name, diskgroup, wait_class, ts, max(value) AS value
  FROM queue_samples WHERE value IS NOT NULL GROUP BY ALL),
d AS (
  SELECT *, lag(value) OVER (PARTITION BY metric, instance, inst_id, queue_name, subscriber_name, diskgroup, wait_class
                             ORDER BY ts) AS earlier FROM s),
r AS (SELECT *, unnest([300, 3600]) AS resolution FROM d)
SELECT metric, instance, inst_id, queue_name, subscriber_name, diskgroup, wait_class, resolution,
       make_timestamptz((epoch_us(ts) // 1000000 // resolution) * resolution * 1000000) AS t,
       count(*) AS samples, min(value) AS lowest, max(value) AS highest, sum(value) AS total, arg_max(value, ts) AS last,
       sum(CASE WHEN metric NOT IN ('teq_enqueued_msgs', 'teq_dequeued_msgs', 'wait_class_total_waits') THEN NULL
                WHEN earlier IS NULL THEN 0 WHEN value < earlier THEN value ELSE value - earlier END) AS increase
FROM r GROUP BY ALL
"""
