"""Inputs at the edge of what the operators promise."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quire.functions import text as T
from quire.operators import series
from quire.operators.paragraphs import find_match
from quire.operators.series import resample_series, select_series
from quire.operators.workload import select_parameters
from quire.plans import queues
from quire.plans.documents import insert_header_batches
from quire.tables import VersionedTable


def test_match_position_counts_characters(spark):
    docs = spark.createDataFrame([(1, "😀😀<p>a</p>"), (2, "none")], "id long, text string")
    assert {r["id"]: r["first_pos"] for r in find_match(docs).collect()} == {1: 3, 2: 0}


def test_only_decimal_numbers_are_parameters(spark):
    texts = ["10d", "10F", "inf", "NaN", " 42 ", "1.5e3", "-.5", "12\n", None]
    rows = spark.createDataFrame([(1, "parameter", "p", t) for t in texts],
                                 "inst_id int, kind string, name string, value string")
    got = {r["raw"]: r["value"] for r in select_parameters(rows, ["p"]).collect()}
    assert got == dict.fromkeys(texts) | {" 42 ": 42.0, "1.5e3": 1500.0, "-.5": -0.5}


def test_label_pattern_covers_a_trailing_line_feed(spark):
    rows = spark.createDataFrame([("m", "a"), ("m", "a\n")], "metric string, queue_name string")
    assert [r["queue_name"] for r in select_series(rows, "m", matches={"queue_name": "a"}).collect()] == ["a"]


def test_short_lookback_and_uneven_end_invent_no_points(spark):
    at = [dt.datetime(2023, 1, 1, 0, m, tzinfo=dt.timezone.utc) for m in (3, 10, 24)]
    rows = spark.createDataFrame([("q", t, float(i)) for i, t in enumerate(at)], "s string, ts timestamp, value double")
    got = resample_series(rows, "2023-01-01 00:00:00", "2023-01-01 00:25:00", 600, 60, ["s"])
    assert [(r["t"].minute, r["value"]) for r in got.collect()] == [(10, 1.0)]


def test_unclosed_tags_take_linear_time(spark):
    text = "<p>a</p><P>b</p>" + "<p>x" * 100_000
    row = spark.createDataFrame([(text,)], "text string").select(
        T.literal_bodies(F.col("text")).alias("b"), T.literal_count(F.col("text")).alias("n")).first()
    assert row["n"] == len(row["b"]) and row["b"][0] == "a"


def test_repeated_header_batches_fail_the_second_time(spark, tmp_path):
    item = "array<struct<id long, text string, text_len long, fragment_count long>>"
    batches = spark.createDataFrame([(1, [(7, "a", 1, 0)]), (2, [(8, "b", 1, 0)])], f"batch long, items {item}")
    target = str(tmp_path / "headers")
    assert insert_header_batches(batches, "batch", target).failed.count() == 0
    again = insert_header_batches(batches, "batch", target)
    assert sorted(r["batch"] for r in again.failed.collect()) == [1, 2]
    assert sorted(r["id"] for r in again.inserted.collect()) == [7, 8]


def test_published_versions_replace_each_other(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    assert not table.exists()
    for n in (3, 5):
        before = table.current_version()
        table.publish(spark.range(n))
        assert table.current_version() != before and table.read().count() == n


@pytest.mark.parametrize("step,lookback", [(60, 300), (60, 90), (60, 20), (20, 300)])
def test_resample_series_over_several_blocks(spark, step, lookback):
    """Samples at uneven times, some at one time, some on the grid, and gaps."""
    start = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
    seconds = [k * k % 9973 - 200 for k in range(0, 900, 3)] + [0, 0, 60, 60, 6000, 12_000]
    samples = [(name, s, float(i % 7)) for i, s in enumerate(seconds) for name in ("a", None)[:1 + i % 2]]
    rows = spark.createDataFrame([(name, start + dt.timedelta(seconds=s), v) for name, s, v in samples],
                                 "s string, ts timestamp, value double")
    out = resample_series(rows, start, start + dt.timedelta(hours=3), step, lookback, ["s"])
    got = {(r["s"], r["t"]): r["value"] for r in out.select("s", F.unix_seconds("t").alias("t"), "value").collect()}
    want = {}
    for t in range(0, 3 * 3600 + 1, step):
        for name in ("a", None):
            near = [(s, v) for n, s, v in samples if n == name and t - lookback < s <= t]
            if near:
                want[name, int(start.timestamp()) + t] = max(near)[1]
    assert got == want and out.count() == len(want)


def test_resample_series_does_not_copy_samples_to_all_grid_times(spark):
    """Ten samples a minute: only the last before a grid time is written out for it."""
    rows = spark.range(6000).selectExpr("'a' AS s", "timestamp_seconds(1672531200 + 6 * id) AS ts", "double(id) AS value")
    out = resample_series(rows, "2023-01-01 00:00:00", "2023-01-01 10:00:00", 60, 300, ["s"])
    assert out.count() == 601
    assert "Aggregate" not in out._jdf.queryExecution().optimizedPlan().toString()


def test_resample_series_deals_many_samples_to_more_tasks(spark, monkeypatch):
    """What a task puts in order is bounded, however few partitions the session has."""
    monkeypatch.setattr(series, "TASK_SAMPLES", 200)
    rows = spark.range(6000).selectExpr("id % 100 AS s", "timestamp_seconds(1672531200 + 60 * (id div 100)) AS ts", "double(id) AS value")
    out = resample_series(rows, "2023-01-01 00:00:00", "2023-01-01 00:59:00", 60, 300, ["s"])
    assert out.count() == 6000
    assert out.groupBy(F.spark_partition_id()).count().count() > 16


def test_depth_and_latency_are_summed_over_series_without_grouping_samples(spark, tmp_path):
    """Two subscribers with four samples a minute; the plan sums grid values and groups nothing else."""
    spark.range(960).selectExpr(
        "IF(id % 2 = 0, 'teq_remained_msgs', 'teq_message_latency_1') AS metric", "'db' AS instance", "'1' AS inst_id",
        "'q' AS queue_name", "concat('s', id div 2 % 2) AS subscriber_name", "string(null) AS diskgroup",
        "string(null) AS wait_class", "timestamp_seconds(1680292800 + 15 * (id div 4)) AS ts", "double(id div 4) AS value",
    ).write.parquet(str(tmp_path / "queue_samples.parquet"))
    out = queues.queue_depth_and_latency(spark, str(tmp_path))
    got = {(r["metric"], r["s"]): r["total"] for r in out.select("metric", F.unix_seconds("t").alias("s"), "total").collect()}
    # The last samples are 15 seconds before the hour and serve five more grid times.
    want = {(m, 1680292800 + 60 * k): 2.0 * min(4 * k, 239) for k in range(65) for m in (queues.DEPTH, queues.LATENCY)}
    assert got == want
    assert out._jdf.queryExecution().optimizedPlan().toString().count("Aggregate") == 1
