"""The sample history, exported metrics, the dashboard and the live overview."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quire.operators.series import LABELS, SERIES, downsample
from quire.plans import history, queues, workload
from quire.store import TableStore
from quire.streaming.overview import refresh_overview


def _expected(spark, base):
    """Series numbered hour by hour by a plain loop."""
    samples = defaultdict(dict)
    rows = [((r["metric"], tuple(sorted(f"{c}={r[c]}" for c in LABELS if r[c] is not None))), r["us"], r["value"])
            for r in spark.read.parquet(f"{base}/queue_samples.parquet").withColumn("us", F.unix_micros("ts")).collect()]
    keys = ["inst_id", "con_id", "group_id", "metric_id"]
    epoch = dt.datetime(1970, 1, 1)
    rows += [((r["metric_name"], tuple(sorted(f"{c}={r[c]}" for c in keys))), (r["begin_time"] - epoch) // dt.timedelta(microseconds=1), r["value"])
             for r in spark.read.parquet(f"{base}/sysmetric.parquet").collect()]
    for series, us, value in rows:
        if value is not None:
            samples[series][us] = max(value, samples[series].get(us, value))
    ids = {}
    for hour in sorted({us // 3_600_000_000 for s in samples.values() for us in s}):
        for series in sorted(s for s, values in samples.items() if s not in ids and min(values) // 3_600_000_000 == hour):
            ids[series] = len(ids) + 1
    return {i: (*s, min(samples[s]), max(samples[s]), len(samples[s])) for s, i in ids.items()}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_series_are_registered_in_order(spark, request, folder):
    base = request.getfixturevalue(folder)
    got = {r["series_id"]: (r["name"], tuple(r["labels"]), r["a"], r["b"], r["samples"]) for r in history.build_metric_history(
        spark, base).withColumn("a", F.unix_micros("first_ts")).withColumn("b", F.unix_micros("last_ts")).collect()}
    assert got == _expected(spark, base)


def test_later_runs_keep_ids_and_repeat_nothing(spark, small_dir, tmp_path):
    samples, store = history.all_samples(spark, small_dir), TableStore(spark, str(tmp_path))
    early = samples.where("ts < TIMESTAMP '2023-03-31 22:30:00Z'")
    history.append_samples(store, early)
    first = {r["series_id"]: (r["name"], r["labels"]) for r in store.read("series").collect()}
    size = store.read("history").count()
    history.append_samples(store, early)
    assert store.read("history").count() == size and store.read("series").count() == len(first)
    exported = workload.export_workload_metrics(spark, small_dir)
    history.append_samples(store, samples.unionByName(exported))
    last = {r["series_id"]: (r["name"], r["labels"]) for r in store.read("series").collect()}
    assert first.items() <= last.items() and sorted(last) == list(range(1, len(last) + 1))
    assert store.read("history").count() == samples.unionByName(exported).where("value IS NOT NULL").select("name", "labels", "ts").distinct().count()


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_exported_metrics_are_unique(spark, request, folder):
    rows = workload.export_workload_metrics(spark, request.getfixturevalue(folder)).collect()
    assert len({(r["name"], tuple(r["labels"]), r["ts"]) for r in rows}) == len(rows)
    assert len({r["name"] for r in rows}) >= 12


def test_dashboard_takes_patterns_and_fills_every_panel(spark, small_dir):
    rows = queues.queue_dashboard_refresh(spark, small_dir, inst_id="1|2").collect()
    panels = defaultdict(list)
    for r in rows:
        panels[r["panel"]].append(r)
    assert set(panels) == {"status", "queues and subscribers", "overall messages", "overall rate", "overview", "messages", "rate", "depth"}
    assert {r["inst_id"] for r in panels["status"]} == {"1", "2"} and all(r["status"] == "ACTIVE" for r in panels["status"])
    assert {r["queue_name"] for r in panels["messages"]} == {"ORDER_EVENTS_Q"} < {r["queue_name"] for r in panels["overview"]}
    want = {(r["metric"], r["t"]): r["rate"] for r in queues.total_throughput(spark, small_dir).collect()}
    assert all(abs(r["value"] - want[r["measure"], r["t"]]) < 1e-6 for r in panels["overall rate"])


def test_missing_labels_count_by_their_place(spark, tmp_path):
    """Series that are made up for the test and differ only in where a label is missing."""
    rows = [("m", None, None, q, s, None, None, None, 1.0) for i in range(200) for q, s in ((f"x{i}", None), (None, f"x{i}"))]
    schema = ", ".join(f"{c} string" for c in SERIES) + ", ts timestamp, value double"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/queue_samples.parquet")
    assert abs(queues.approx_distinct_series(spark, str(tmp_path)).first()["series"] - 400) <= 20


def _overview(rows):
    return sorted(((r["queue_name"] or "", *(None if v is None else round(v, 6) for v in tuple(r)[2:]), r["t"]) for r in rows), key=str)


def test_a_repeated_batch_changes_nothing(spark, small_dir, tmp_path):
    store, samples = TableStore(spark, str(tmp_path)), spark.read.parquet(f"{small_dir}/queue_samples.parquet")
    refresh_overview(store, samples, 0)
    before = store.snapshot().tables
    refresh_overview(store, samples, 0)
    assert store.snapshot().tables == before


def test_downsampled_counters_grow_across_days_and_restarts(spark):
    """A counter with a gap of two days, a restart and a repeated time; a level; a series without values."""
    day = 86_400
    points = [("c", day - 20, 5.0), ("c", day - 10, 9.0), ("c", 3 * day, 12.0), ("c", 3 * day + 299, 4.0), ("c", 3 * day + 299, 3.0),
              ("c", 3 * day + 300, 4.5), ("g", 10, 2.0), ("g", 20, None), ("n", 10, None)]
    samples = spark.createDataFrame(points[::-1], "metric string, s long, value double").select(
        "metric", F.timestamp_seconds("s").alias("ts"), "value")
    got = {(r["metric"], r["resolution"], r["s"]): tuple(r)[3:9] for r in downsample(samples, [300, 3600], ["c"], ["metric"]).withColumn(
        "s", F.unix_seconds("t")).collect()}
    assert got == {
        ("c", 300, day - 300): (2, 5.0, 9.0, 14.0, 9.0, 4.0), ("c", 3600, day - 3600): (2, 5.0, 9.0, 14.0, 9.0, 4.0),
        ("c", 300, 3 * day): (2, 4.0, 12.0, 16.0, 4.0, 7.0), ("c", 300, 3 * day + 300): (1, 4.5, 4.5, 4.5, 4.5, 0.5),
        ("c", 3600, 3 * day): (3, 4.0, 12.0, 20.5, 4.5, 7.5),
        ("g", 300, 0): (1, 2.0, 2.0, 2.0, 2.0, None), ("g", 3600, 0): (1, 2.0, 2.0, 2.0, 2.0, None)}
