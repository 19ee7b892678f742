"""Sliding-window latency percentiles over a stream of statement rows.

Each statement (``sql_id``, ``child_number``) counts once per window with
its latest row. The stream keeps that per-window, per-statement state and,
in update mode, writes every changed (window, statement) row after each
micro-batch. The percentiles are then computed from the written rows with
exact, distributed ranks, so a crowded window is not gathered into one task
and windows still open when the input ends are included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.percentiles import grouped_discrete_percentiles

STATEMENT_KEY = ["sql_id", "child_number"]


def latest_per_window(stream: DataFrame, time_col: str = "last_active_time", value_col: str = "elapsed_time",
                      duration: str = "5 minutes", slide: str = "15 seconds",
                      delay: str = "10 seconds") -> DataFrame:
    """Per window and statement: the row with the largest time (ties: the
    largest value). Rows with no time are ignored; the time is read as UTC."""
    # The zone-less time is read as UTC whatever the session's time zone.
    utc = F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00")),
                                              F.col(time_col)))
    rows = (stream.where(F.col(time_col).isNotNull())
            .withColumn("__et", utc)
            .withWatermark("__et", delay))
    best = rows.groupBy(F.window("__et", duration, slide).alias("__w"), *STATEMENT_KEY).agg(
        F.max(F.struct(F.col("__et").alias("et"), F.col(value_col).alias("v"))).alias("__m"))
    return best.select(F.col("__w.start").alias("window_start"), F.col("__w.end").alias("window_end"),
                       *STATEMENT_KEY, F.col("__m.et").alias("et"), F.col("__m.v").alias("v"))


def window_percentiles(latest_rows: DataFrame, ps=(0.95, 0.99),
                       names=("p95_time_usecs", "p99_time_usecs")) -> DataFrame:
    """Discrete percentiles per window over the statements' latest rows.
    ``latest_rows`` may hold several updates of one (window, statement);
    the largest is kept, as the stream's state would."""
    keys = ["window_start", "window_end"] + STATEMENT_KEY
    final = latest_rows.groupBy(*keys).agg(F.max(F.struct("et", "v")).alias("__m")) \
        .select(*keys, F.col("__m.v").alias("v"))
    return grouped_discrete_percentiles(final, ["window_start", "window_end"], "v", list(ps), list(names))
