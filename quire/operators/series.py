"""Operators over labelled time series.

Samples are long-form rows ``(metric, label columns..., ts, value)``; a
series is a metric with one tuple of label values, NULL labels comparing
equal. Rates on a grid are written as explode-and-aggregate: each sample
emits the few grid times whose window it is in (at most range / step of
them), and rows are grouped by ``(series, t)``, which spreads even a very
large series over many tasks. For latest values only the last sample before
a grid time emits it.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.functions import counters as K
from quire.session import checkpoint

LABELS = ["instance", "inst_id", "queue_name", "subscriber_name", "diskgroup", "wait_class"]
SERIES = ["metric"] + LABELS
DAY = 86_400
# Length of the blocks in which samples are put in order, in lookbacks.
BLOCK_LOOKBACKS = 12
# Samples that one task puts in order, about 100 MB.
TASK_SAMPLES = 500_000


def utc(value) -> dt.datetime:
    """A UTC instant from ``'YYYY-MM-DD HH:MM:SS'`` or a datetime."""
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
    return dt.datetime.strptime(value, "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc)


def epoch_micros(value) -> int:
    """Microseconds since 1970-01-01 UTC of ``'YYYY-MM-DD HH:MM:SS'`` or a datetime."""
    delta = utc(value) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def utc_instant(time: Column) -> Column:
    """A time without zone read as UTC, whatever the session's time zone."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00")), time))


def _ts_lit(us: int) -> Column:
    return F.timestamp_micros(F.lit(us))


def whole_match(col: str, pattern: str) -> Column:
    """The label value (NULL as '') matches ``pattern`` as a whole."""
    return F.coalesce(F.col(col), F.lit("")).rlike(rf"^(?:{pattern})\z")


def select_series(samples: DataFrame, metric: str | list[str] | None = None,
                  equals: dict[str, str] | None = None, matches: dict[str, str] | None = None) -> DataFrame:
    """Samples of ``metric`` whose labels equal ``equals`` and wholly match
    the patterns in ``matches``; a missing label counts as ''."""
    out = samples
    if metric is not None:
        names = [metric] if isinstance(metric, str) else list(metric)
        out = out.where(F.col("metric").isin(names))
    for col, value in (equals or {}).items():
        out = out.where(F.col(col) == value)
    for col, pattern in (matches or {}).items():
        out = out.where(whole_match(col, pattern))
    return out


def _time_range(samples: DataFrame, low_us: int, high_us: int, include_low: bool) -> DataFrame:
    us = F.unix_micros("ts")
    low = us >= F.lit(low_us) if include_low else us > F.lit(low_us)
    # The bounds are also stated on ts itself so they reach the Parquet scan.
    lo_ts = F.col("ts") >= _ts_lit(low_us) if include_low else F.col("ts") > _ts_lit(low_us)
    return samples.where(lo_ts & (F.col("ts") <= _ts_lit(high_us)) & low & (us <= F.lit(high_us)))


def latest_in_range(samples: DataFrame, start, end, include_start: bool = False,
                    labels: list[str] = SERIES) -> DataFrame:
    """The latest non-NULL sample of each series with ts in ``(start, end]``
    (``[start, end]`` with ``include_start``): labels, ``ts`` and ``value``.
    Equal times keep the larger value, so the result is deterministic."""
    rows = _time_range(samples.where(F.col("value").isNotNull()), epoch_micros(start), epoch_micros(end),
                       include_start)
    latest = rows.groupBy(*labels).agg(F.max(F.struct("ts", "value")).alias("__m"))
    return latest.select(*labels, F.col("__m.ts").alias("ts"), F.col("__m.value").alias("value"))


def instant_values(samples: DataFrame, at, lookback_seconds: int = 300,
                   labels: list[str] = SERIES) -> DataFrame:
    """Each series' latest value in ``(at - lookback, at]``."""
    start = utc(at) - dt.timedelta(seconds=lookback_seconds)
    return latest_in_range(samples, start, at, include_start=False, labels=labels)


def last_not_null(samples: DataFrame, start, end, labels: list[str] = SERIES) -> DataFrame:
    """Each series reduced to its last non-NULL value in ``[start, end]``."""
    return latest_in_range(samples, start, end, include_start=True, labels=labels)


def _grid_points(start_us: int, end_us: int, step_s: int, reach_s: int) -> tuple[Column, Column, int]:
    """For a sample at ``us``: grid indexes k with start + k*step in
    [us, us + reach), clipped to the grid."""
    step = step_s * 1_000_000
    n_steps = (end_us - start_us) // step
    us = F.unix_micros("ts")
    k_min = F.greatest(F.lit(0), F.ceil((us - F.lit(start_us)) / F.lit(step)).cast("long"))
    k_max = F.least(F.lit(n_steps),
                    F.floor((us + F.lit(reach_s * 1_000_000 - 1) - F.lit(start_us)) / F.lit(step)).cast("long"))
    return k_min, k_max, step


def _on_grid(samples: DataFrame, start, end, step_s: int, reach_s: int) -> tuple[DataFrame, int, int]:
    start_us, end_us = epoch_micros(start), epoch_micros(end)
    rows = _time_range(samples.where(F.col("value").isNotNull()), start_us - reach_s * 1_000_000, end_us,
                       include_low=False)
    k_min, k_max, step = _grid_points(start_us, end_us, step_s, reach_s)
    # A sample between two grid times serves neither when the reach is short.
    exploded = rows.where(k_min <= k_max).withColumn("__k", F.explode(F.sequence(k_min, k_max)))
    return exploded, start_us, step


def spread(rows: DataFrame, n: int, keys: list[str]) -> DataFrame:
    """``n`` rows dealt out by ``keys`` to so many tasks that none gets more memory to
    hold as the table grows. Few rows are left to the session's settings."""
    if n <= TASK_SAMPLES:
        return rows
    least = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(least, -(-n // TASK_SAMPLES)), *keys)


def resample_series(samples: DataFrame, start, end, step_seconds: int = 60, lookback_seconds: int = 300,
                    labels: list[str] = SERIES) -> DataFrame:
    """Each series' latest non-NULL value in ``(t - lookback, t]`` at every
    grid time t from ``start`` to ``end``; gaps stay gaps (no row).

    A sample serves the grid times up to the series' next sample. Samples are put in
    order within blocks of grid times, so a series of any length spreads over many
    tasks; one near the end of a block is copied to the next.
    """
    start_us, end_us = epoch_micros(start), epoch_micros(end)
    rows = _time_range(samples.where(F.col("value").isNotNull()), start_us - lookback_seconds * 1_000_000, end_us,
                       include_low=False)
    k_min, k_max, step = _grid_points(start_us, end_us, step_seconds, lookback_seconds)
    block = BLOCK_LOOKBACKS * -(-lookback_seconds // step_seconds)
    placed = rows.where(k_min <= k_max).select(
        *labels, F.unix_micros("ts").alias("__us"), "value", k_min.alias("__first"), k_max.alias("__last")).withColumn(
        "__block", F.explode(F.sequence(F.floor(F.col("__first") / block), F.floor(F.col("__last") / block))))
    placed = spread(placed, rows.count(), [*labels, "__block"])
    # Of samples at one time the largest comes last and counts.
    following = F.lead("__us").over(Window.partitionBy(*labels, "__block").orderBy("__us", "value"))
    first = F.greatest(F.col("__first"), F.col("__block") * block)
    last = F.least(F.col("__last"), (F.col("__block") + 1) * block - 1,
                   F.ceil((F.col("__following") - F.lit(start_us)) / F.lit(step)) - 1)
    served = placed.withColumn("__following", following).select(*labels, "value", first.alias("__from"), last.alias("__to")) \
        .where("__from <= __to")
    return served.withColumn("__k", F.explode(F.sequence("__from", "__to"))).select(
        *labels, F.timestamp_micros(F.lit(start_us) + F.col("__k") * F.lit(step)).alias("t"), "value")


def counter_rate(samples: DataFrame, start, end, step_seconds: int = 60, range_seconds: int = 180,
                 labels: list[str] = SERIES) -> DataFrame:
    """Per-second increase of each counter series over ``(t - range, t]`` at
    every grid time t, corrected for resets and extrapolated to the window
    edges; windows with fewer than two samples give no row. Exact repeated
    samples count once. A window holds at most range / scrape interval
    samples of one series, which bounds the array built per group."""
    exploded, start_us, step = _on_grid(samples, start, end, step_seconds, range_seconds)
    windows = exploded.groupBy(*labels, "__k").agg(
        F.array_sort(F.collect_set(F.struct(F.unix_micros("ts").alias("us"), F.col("value")))).alias("__s"))
    t_us = F.lit(start_us) + F.col("__k") * F.lit(step)
    with_inc = windows.select(*labels, t_us.alias("__t"), "__s", K.increase(F.col("__s")).alias("__inc"))
    rated = with_inc.select(*labels, F.timestamp_micros("__t").alias("t"),
                            K.extrapolated_rate(F.col("__s"), F.col("__t"), range_seconds,
                                                F.col("__inc")).alias("rate"))
    return rated.where(F.col("rate").isNotNull())


def counter_increase(samples: DataFrame, labels: list[str] = SERIES, chunk_seconds: int = 3600) -> DataFrame:
    """Reset-corrected increase and reset count of each series over its
    whole history. Differences are taken inside time chunks (window ``lag``
    per series and chunk, so a long or very large series is split over many
    tasks) and the chunks are stitched together by their first and last
    samples; the result equals one pass over the series in time order."""
    chunk = F.floor(F.unix_micros("ts") / F.lit(chunk_seconds * 1_000_000)).cast("long")
    rows = samples.where(F.col("value").isNotNull()).select(*labels, "ts", "value").distinct() \
        .withColumn("__c", chunk)
    w = Window.partitionBy(*labels, "__c").orderBy("ts", "value")
    prev = F.lag("value").over(w)
    diffs = rows.select(*labels, "__c", "ts", "value", prev.alias("__p"))
    fell = F.col("__p").isNotNull() & (F.col("value") < F.col("__p"))
    per_chunk = diffs.groupBy(*labels, "__c").agg(
        F.sum(F.when(F.col("__p").isNull(), 0.0).when(fell, F.col("value"))
              .otherwise(F.col("value") - F.col("__p"))).alias("__inc"),
        F.sum(fell.cast("long")).alias("__resets"),
        F.min(F.struct("ts", "value")).alias("__first"),
        F.max(F.struct("ts", "value")).alias("__last"),
    )
    wc = Window.partitionBy(*labels).orderBy("__c")
    prev_last = F.lag(F.col("__last.value")).over(wc)
    stitched = per_chunk.select(*labels, "__inc", "__resets", F.col("__first.value").alias("__fv"),
                                prev_last.alias("__pl"))
    boundary_fell = F.col("__pl").isNotNull() & (F.col("__fv") < F.col("__pl"))
    boundary = F.when(F.col("__pl").isNull(), 0.0).when(boundary_fell, F.col("__fv")) \
        .otherwise(F.col("__fv") - F.col("__pl"))
    return stitched.groupBy(*labels).agg(
        F.sum(F.col("__inc") + boundary).cast("double").alias("increase"),
        F.sum(F.col("__resets") + boundary_fell.cast("long")).cast("long").alias("resets"),
    )


def sum_series(vector: DataFrame, value_col: str, by: list[str], out_col: str) -> DataFrame:
    """Sum a vector's values at each time, per ``by`` group."""
    return vector.groupBy(*by).agg(F.sum(value_col).alias(out_col))


def ratio_by(vector: DataFrame, key_cols: list[str], name_col: str, numerator: str, denominator: str,
             value_col: str, out_col: str = "ratio") -> DataFrame:
    """Numerator over denominator for keys present on both sides, NULL when
    the denominator is 0. Both sides come from one grouped pass with
    conditional sums, which matches an inner join on the keys without a
    second shuffle."""
    num = F.col(name_col) == numerator
    den = F.col(name_col) == denominator
    agg = vector.groupBy(*key_cols).agg(
        F.sum(F.when(num, F.col(value_col))).alias("__num"),
        F.sum(F.when(den, F.col(value_col))).alias("__den"),
        F.count(F.when(num, 1)).alias("__nn"),
        F.count(F.when(den, 1)).alias("__nd"),
    )
    return agg.where((F.col("__nn") > 0) & (F.col("__nd") > 0)).select(
        *key_cols, F.when(F.col("__den") == 0, F.lit(None).cast("double"))
        .otherwise(F.try_divide(F.col("__num"), F.col("__den"))).alias(out_col))


def backlog_periods(rates: DataFrame, inflow: str, outflow: str, step_seconds: int) -> DataFrame:
    """Longest runs of grid times at which a queue's ``outflow`` rate is below
    its ``inflow`` rate. A time without both rates, or without inflow, ends a run.

    Rates of one queue are ordered in one task; there is one for each grid time.
    """
    sides = rates.groupBy("queue_name", "t").agg(
        F.sum(F.when(F.col("metric") == inflow, F.col("rate"))).alias("__in"),
        F.sum(F.when(F.col("metric") == outflow, F.col("rate"))).alias("__out"))
    behind = sides.withColumn("__ratio", F.try_divide("__out", "__in")).where("__ratio < 1")
    place = F.row_number().over(Window.partitionBy("queue_name").orderBy("t"))
    runs = behind.withColumn("__run", F.floor(F.unix_seconds("t") / step_seconds) - place)
    return runs.groupBy("queue_name", "__run").agg(
        F.min("t").alias("start_t"), F.max("t").alias("end_t"), F.count("*").alias("steps"),
        F.min("__ratio").alias("lowest_ratio"),
        F.sum(step_seconds * (F.col("__in") - F.col("__out"))).alias("backlog")).drop("__run")


def classify_values(df: DataFrame, value_col: str = "value", ranges=((1, 9_999_999, "ACTIVE"), (0, 0, "INACTIVE")),
                    null_text: str = "N/A", threshold: float = 80, above: str = "red",
                    below: str = "green") -> DataFrame:
    """Text for values in the given inclusive ranges (NULL gets
    ``null_text``, others NULL) and a colour band by threshold (NULL is below)."""
    v = F.col(value_col)
    status = F.when(v.isNull(), F.lit(null_text))
    for lo, hi, text in ranges:
        status = status.when(v.between(lo, hi), F.lit(text))
    band = F.when(v >= threshold, F.lit(above)).otherwise(F.lit(below))
    return df.withColumn("status", status).withColumn("band", band)


def label_values(samples: DataFrame, metric: str, label: str, equals: dict[str, str] | None = None) -> DataFrame:
    """Distinct non-NULL values of ``label`` among ``metric``'s samples,
    sorted ascending."""
    rows = select_series(samples, metric, equals)
    return rows.where(F.col(label).isNotNull()).select(label).distinct().orderBy(label)


def downsample(samples: DataFrame, resolutions: list[int], counters: list[str], labels: list[str] = SERIES) -> DataFrame:
    """Each series' samples reduced to one row per window of every resolution:
    ``labels, resolution, t, samples, lowest, highest, total, last, increase``.

    Resolutions are seconds in ascending order, each a divisor of the next and of a day;
    windows start at whole multiples in UTC. NULL values are left out, and of samples at
    one time the largest counts. ``increase`` is the growth since the series' previous
    sample, also from an earlier window, where a fall counts as a restart from 0; it is
    NULL for all metrics but ``counters``.

    The order of samples is followed within single days. A day's last sample is copied
    to the next day that has any, so a series of any length spreads over many tasks.
    Coarse windows are made from the finer ones.
    """
    if any(b % a for a, b in zip(resolutions, [*resolutions[1:], DAY])):
        raise ValueError("each resolution must divide the next one and a day")
    day = F.floor(F.unix_seconds("ts") / DAY)
    counted = F.col("metric").isin(counters)
    valued = samples.where("value IS NOT NULL").withColumn("__day", day)
    rows = valued.groupBy(*labels, "ts", "__day").agg(F.max("value").alias("value"))
    ends = valued.where(counted).groupBy(*labels, "__day").agg(F.max(F.struct("ts", "value")).alias("__last"))
    carried = ends.withColumn("__next", F.lead("__day").over(Window.partitionBy(*labels).orderBy("__day"))) \
        .where("__next IS NOT NULL").select(*labels, "__last.ts", "__last.value", F.col("__next").alias("__day"))
    before = F.lag("value").over(Window.partitionBy(*labels, "__day").orderBy("ts"))
    grown = F.when(before.isNull(), 0.0).when(F.col("value") < before, F.col("value")).otherwise(F.col("value") - before)
    level = rows.unionByName(carried).withColumn("increase", F.when(counted, grown)).where(F.col("__day") == day).select(
        *labels, F.unix_seconds("ts").alias("__s"), F.lit(1).cast("long").alias("samples"), F.col("value").alias("lowest"),
        F.col("value").alias("highest"), F.col("value").alias("total"), F.struct("ts", "value").alias("__last"), "increase")
    levels = []
    for resolution in resolutions:
        start = F.floor(F.col("__s") / resolution) * resolution
        level = checkpoint(level.groupBy(*labels, start.alias("__s")).agg(
            F.sum("samples").alias("samples"), F.min("lowest").alias("lowest"), F.max("highest").alias("highest"),
            F.sum("total").alias("total"), F.max("__last").alias("__last"), F.sum("increase").alias("increase")))
        levels.append(level.select(*labels, F.lit(resolution).alias("resolution"), F.timestamp_seconds("__s").alias("t"), "samples",
                                   "lowest", "highest", "total", F.col("__last.value").alias("last"), "increase"))
    return reduce(DataFrame.unionByName, levels)
