"""The queue overview, kept current from the sample stream.

The overview at a time needs only the last minutes of samples. These are kept as a
table beside the overview and published with it and with the number of the
micro-batch. So late samples still count, a batch that runs again changes nothing, and
a restarted stream goes on where the tables stand.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.operators.series import SERIES
from quire.plans.queues import COUNTERS, DEPTH, LATENCY, LOOKBACK_SECONDS, overview_at
from quire.store import Change, TableStore

STEP_SECONDS = 15
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def refresh_overview(store: TableStore, batch: DataFrame, batch_id: int) -> None:
    """Add a micro-batch of samples to the recent ones and publish the overview at the
    first 15-second mark at or after the latest sample of the stream. Of samples of a
    series with equal times the largest value counts."""
    before = store.snapshot()
    if before.counters.get("batch", -1) >= batch_id:
        return
    newest = batch.agg(F.max(F.unix_micros("ts"))).first()[0]
    newest = max(x for x in (newest, before.counters.get("newest"), 0) if x is not None)
    step = STEP_SECONDS * 1_000_000
    at = -(-newest // step) * step
    rows = batch.where(F.col("metric").isin([DEPTH, LATENCY, *COUNTERS]) & F.col("value").isNotNull()).select(*SERIES, "ts", "value")
    if "recent" in before:
        rows = rows.unionByName(before.read("recent"))
    recent = rows.where(F.unix_micros("ts") > at - LOOKBACK_SECONDS * 1_000_000).groupBy(*SERIES, "ts").agg(F.max("value").alias("value"))
    after = store.publish({"recent": Change(recent)})
    overview = overview_at(after.read("recent"), _EPOCH + dt.timedelta(microseconds=at))
    store.publish({"overview": Change(overview.withColumn("t", F.timestamp_micros(F.lit(at))))}, {"batch": batch_id, "newest": newest})
