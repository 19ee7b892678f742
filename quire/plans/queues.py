"""Queue-monitoring jobs: the dashboard's selections, panels and variables
evaluated over the scraped sample history.

Times are UTC. The history covers 2023-03-31 20:00 to 2023-04-01 00:00;
grids step every 60 s, rates look back 3 minutes and instant values 5.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import series as T
from quire.operators.keys import assign_sequence_ids
from quire.session import checkpoint
from quire.tables import read_table

HISTORY_START = "2023-03-31 20:00:00"
HISTORY_END = "2023-04-01 00:00:00"
RATE_START = "2023-03-31 20:03:00"
STEP_SECONDS = 60
RATE_RANGE_SECONDS = 180
LOOKBACK_SECONDS = 300
PANEL_RANGE_START = "2023-03-31 23:45:00"

ENQUEUED = "teq_enqueued_msgs"
DEQUEUED = "teq_dequeued_msgs"
COUNTERS = [ENQUEUED, DEQUEUED]
DEPTH = "teq_remained_msgs"
LATENCY = "teq_message_latency_1"
TOTAL_QUEUES = "teq_total_queues"
TOTAL_SUBSCRIBERS = "teq_total_subscribers"
INSTANCES = "1|2"

QUEUE_KEY = ["metric", "instance", "inst_id", "queue_name", "subscriber_name"]


def _samples(spark, base_dir) -> DataFrame:
    return read_table(spark, base_dir, "queue_samples")


# ------------------------------------------------------------ variables

def instance_label_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Instance ids that have enqueue samples."""
    return T.label_values(_samples(spark, base_dir), ENQUEUED, "inst_id")


def queue_label_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Queues of instance 1."""
    return T.label_values(_samples(spark, base_dir), ENQUEUED, "queue_name", {"inst_id": "1"})


def subscriber_label_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subscribers of the hot queue on instance 1."""
    return T.label_values(_samples(spark, base_dir), ENQUEUED, "subscriber_name",
                          {"inst_id": "1", "queue_name": "ORDER_EVENTS_Q"})


def diskgroup_label_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Disk groups with free-space samples, values taken exactly."""
    return T.label_values(_samples(spark, base_dir), "asm_diskgroup_free", "diskgroup")


def wait_class_label_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wait classes with wait samples."""
    return T.label_values(_samples(spark, base_dir), "wait_class_total_waits", "wait_class")


def _label_sql(label, metric, where=""):
    return f"""
SELECT DISTINCT {label} FROM queue_samples
WHERE metric = '{metric}' AND {label} IS NOT NULL {where} ORDER BY {label}
"""


INSTANCE_LABEL_VALUES_SQL = _label_sql("inst_id", ENQUEUED)
QUEUE_LABEL_VALUES_SQL = _label_sql("queue_name", ENQUEUED, "AND inst_id = '1'")
SUBSCRIBER_LABEL_VALUES_SQL = _label_sql("subscriber_name", ENQUEUED,
                                         "AND inst_id = '1' AND queue_name = 'ORDER_EVENTS_Q'")
DISKGROUP_LABEL_VALUES_SQL = _label_sql("diskgroup", "asm_diskgroup_free")
WAIT_CLASS_LABEL_VALUES_SQL = _label_sql("wait_class", "wait_class_total_waits")


def select_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enqueue samples selected as the dashboard variables select them."""
    rows = T.select_series(_samples(spark, base_dir), ENQUEUED,
                           matches={"inst_id": INSTANCES, "queue_name": "ORDER_EVENTS_Q|Q.*_A.*",
                                    "subscriber_name": ".*"})
    return rows.select(*QUEUE_KEY, "ts", "value").distinct()


SELECT_SERIES_SQL = """
SELECT DISTINCT metric, instance, inst_id, queue_name, subscriber_name, ts, value FROM queue_samples
WHERE metric = 'teq_enqueued_msgs'
  AND regexp_full_match(coalesce(inst_id, ''), '1|2')
  AND regexp_full_match(coalesce(queue_name, ''), 'ORDER_EVENTS_Q|Q.*_A.*')
  AND regexp_full_match(coalesce(subscriber_name, ''), '.*')
"""


# ----------------------------------------------------- instant and last

def instant_queue_depth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest queue depth of every series at the end of the history."""
    rows = T.instant_values(T.select_series(_samples(spark, base_dir), DEPTH), HISTORY_END, LOOKBACK_SECONDS)
    return rows.select("instance", "inst_id", "queue_name", "subscriber_name", "ts", "value")


_SERIES_SQL = "metric, instance, inst_id, queue_name, subscriber_name, diskgroup, wait_class"

INSTANT_QUEUE_DEPTH_SQL = f"""
SELECT instance, inst_id, queue_name, subscriber_name, arg_max(ts, struct_pack(ts, value)) AS ts,
       arg_max(value, struct_pack(ts, value)) AS value
FROM queue_samples
WHERE metric = 'teq_remained_msgs' AND value IS NOT NULL
  AND ts > TIMESTAMPTZ '2023-03-31 23:55:00+00' AND ts <= TIMESTAMPTZ '2023-04-01 00:00:00+00'
GROUP BY {_SERIES_SQL}
"""


def last_not_null_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Single-value panels: each series' last non-NULL value in the range."""
    rows = T.select_series(_samples(spark, base_dir), [TOTAL_QUEUES, TOTAL_SUBSCRIBERS, ENQUEUED, DEQUEUED],
                           matches={"inst_id": INSTANCES})
    return T.last_not_null(rows, PANEL_RANGE_START, HISTORY_END).select(*QUEUE_KEY, "ts", "value")


LAST_NOT_NULL_VALUES_SQL = f"""
SELECT metric, instance, inst_id, queue_name, subscriber_name,
       arg_max(ts, struct_pack(ts, value)) AS ts, arg_max(value, struct_pack(ts, value)) AS value
FROM queue_samples
WHERE metric IN ('teq_total_queues', 'teq_total_subscribers', 'teq_enqueued_msgs', 'teq_dequeued_msgs')
  AND regexp_full_match(coalesce(inst_id, ''), '1|2') AND value IS NOT NULL
  AND ts >= TIMESTAMPTZ '2023-03-31 23:45:00+00' AND ts <= TIMESTAMPTZ '2023-04-01 00:00:00+00'
GROUP BY {_SERIES_SQL}
"""


def classify_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each instance's queue count labelled ACTIVE, INACTIVE or N/A with a
    colour band; instances without a count get a NULL value."""
    samples = _samples(spark, base_dir)
    rows = T.select_series(samples, TOTAL_QUEUES, matches={"inst_id": INSTANCES})
    last = T.last_not_null(rows, PANEL_RANGE_START, HISTORY_END).select("instance", "inst_id", "value")
    instances = samples.select("instance", "inst_id").distinct()
    missing = instances.join(last.select("instance", "inst_id"), on=["instance", "inst_id"], how="left_anti") \
        .withColumn("value", F.lit(None).cast("double"))
    return T.classify_values(last.unionByName(missing))


CLASSIFY_STATUS_SQL = f"""
WITH last AS (
  SELECT instance, inst_id, arg_max(value, struct_pack(ts, value)) AS value FROM queue_samples
  WHERE metric = 'teq_total_queues' AND regexp_full_match(coalesce(inst_id, ''), '1|2') AND value IS NOT NULL
    AND ts >= TIMESTAMPTZ '2023-03-31 23:45:00+00' AND ts <= TIMESTAMPTZ '2023-04-01 00:00:00+00'
  GROUP BY {_SERIES_SQL}
), v AS (
  SELECT * FROM last
  UNION ALL
  SELECT DISTINCT instance, inst_id, CAST(NULL AS DOUBLE) FROM queue_samples q
  WHERE NOT EXISTS (SELECT 1 FROM last l WHERE l.instance = q.instance AND l.inst_id = q.inst_id)
)
SELECT instance, inst_id, value,
       CASE WHEN value IS NULL THEN 'N/A' WHEN value BETWEEN 1 AND 9999999 THEN 'ACTIVE'
            WHEN value = 0 THEN 'INACTIVE' END AS status,
       CASE WHEN value >= 80 THEN 'red' ELSE 'green' END AS band
FROM v
"""


# ------------------------------------------------------- grids and rates

def resample_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every series' latest value on the one-minute grid."""
    return T.resample_series(_samples(spark, base_dir), HISTORY_START, HISTORY_END, STEP_SECONDS,
                             LOOKBACK_SECONDS)


def _grid_sql(start, end, step):
    return (f"(SELECT unnest(range(TIMESTAMPTZ '{start}+00', TIMESTAMPTZ '{end}+00' + INTERVAL 1 SECOND, "
            f"INTERVAL {step} SECOND)) AS t)")


RESAMPLE_SERIES_SQL = f"""
SELECT {_SERIES_SQL}, g.t, arg_max(s.value, struct_pack(s.ts, s.value)) AS value
FROM {_grid_sql(HISTORY_START, HISTORY_END, STEP_SECONDS)} g
JOIN queue_samples s ON s.ts > g.t - INTERVAL 5 MINUTE AND s.ts <= g.t AND s.value IS NOT NULL
GROUP BY {_SERIES_SQL}, g.t
"""


def _rates(spark, base_dir, matches=None) -> DataFrame:
    rows = T.select_series(_samples(spark, base_dir), COUNTERS, matches=matches)
    return T.counter_rate(rows, RATE_START, HISTORY_END, STEP_SECONDS, RATE_RANGE_SECONDS)


def counter_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-second rate of every queue counter series on the one-minute grid."""
    return _rates(spark, base_dir).select(*QUEUE_KEY, "t", "rate")


# The rate in SQL: window samples, ordered differences with resets, then
# the edge extrapolation.
def counter_rate_sql(step_seconds: int) -> str:
    """The counter rate in SQL on a grid of ``step_seconds``."""
    return f"""
WITH g AS {_grid_sql(RATE_START, HISTORY_END, step_seconds)},
s AS (SELECT DISTINCT {_SERIES_SQL}, ts, value FROM queue_samples
      WHERE metric IN ('teq_enqueued_msgs', 'teq_dequeued_msgs') AND value IS NOT NULL),
w AS (
  SELECT {_SERIES_SQL}, g.t, s.ts, s.value,
         lag(s.value) OVER (PARTITION BY {_SERIES_SQL}, g.t ORDER BY s.ts, s.value) AS prev
  FROM g JOIN s ON s.ts > g.t - INTERVAL 180 SECOND AND s.ts <= g.t
), a AS (
  SELECT {_SERIES_SQL}, t, count(*) AS n,
         sum(CASE WHEN prev IS NULL THEN 0 WHEN value < prev THEN value ELSE value - prev END) AS inc,
         epoch_us(min(ts)) AS f_us, epoch_us(max(ts)) AS l_us,
         arg_min(value, struct_pack(ts, value)) AS fv, epoch_us(t) AS t_us
  FROM w GROUP BY ALL
), b AS (
  SELECT *, (l_us - f_us) / 1e6 AS span, (l_us - f_us) / 1e6 / (n - 1) AS gap,
         (f_us - (t_us - 180000000)) / 1e6 AS head0, (t_us - l_us) / 1e6 AS tail0
  FROM a WHERE n >= 2
), c AS (
  SELECT *, CASE WHEN head0 >= 1.1 * gap THEN gap / 2 ELSE head0 END AS head1,
            CASE WHEN tail0 >= 1.1 * gap THEN gap / 2 ELSE tail0 END AS tail
  FROM b
), d AS (
  SELECT *, CASE WHEN inc > 0 AND fv >= 0 AND span * fv / inc < head1 THEN span * fv / inc ELSE head1 END AS head
  FROM c
)
SELECT metric, instance, inst_id, queue_name, subscriber_name, t,
       inc * (span + head + tail) / span / 180 AS rate
FROM d WHERE span > 0
"""


COUNTER_RATE_SQL = counter_rate_sql(STEP_SECONDS)


def counter_increase(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reset-corrected increase of each queue counter over the whole history."""
    rows = T.select_series(_samples(spark, base_dir), COUNTERS)
    return T.counter_increase(rows).select(*QUEUE_KEY, "increase", "resets")


COUNTER_INCREASE_SQL = f"""
WITH s AS (SELECT DISTINCT {_SERIES_SQL}, ts, value FROM queue_samples
           WHERE metric IN ('teq_enqueued_msgs', 'teq_dequeued_msgs') AND value IS NOT NULL),
w AS (SELECT *, lag(value) OVER (PARTITION BY {_SERIES_SQL} ORDER BY ts, value) AS prev FROM s)
SELECT metric, instance, inst_id, queue_name, subscriber_name,
       CAST(sum(CASE WHEN prev IS NULL THEN 0 WHEN value < prev THEN value ELSE value - prev END) AS DOUBLE)
         AS increase,
       CAST(sum(CASE WHEN prev IS NOT NULL AND value < prev THEN 1 ELSE 0 END) AS BIGINT) AS resets
FROM w GROUP BY {_SERIES_SQL}
"""


def throughput_by_queue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enqueue and dequeue rate per queue: per-series rates, then summed."""
    return T.sum_series(_rates(spark, base_dir), "rate", ["metric", "queue_name", "t"], "rate")


THROUGHPUT_BY_QUEUE_SQL = f"""
SELECT metric, queue_name, t, sum(rate) AS rate FROM ({COUNTER_RATE_SQL}) GROUP BY ALL
"""


def total_throughput(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overall enqueue and dequeue rate of the selected instances."""
    rates = _rates(spark, base_dir, matches={"inst_id": INSTANCES})
    return T.sum_series(rates, "rate", ["metric", "t"], "rate")


TOTAL_THROUGHPUT_SQL = f"""
SELECT metric, t, sum(rate) AS rate FROM ({COUNTER_RATE_SQL})
WHERE regexp_full_match(coalesce(inst_id, ''), '1|2') GROUP BY ALL
"""


def dequeue_enqueue_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dequeue over enqueue rate per queue and time, NULL for a zero
    enqueue rate."""
    return T.ratio_by(throughput_by_queue(spark, base_dir), ["queue_name", "t"], "metric", DEQUEUED, ENQUEUED,
                      "rate")


DEQUEUE_ENQUEUE_RATIO_SQL = f"""
WITH r AS ({THROUGHPUT_BY_QUEUE_SQL})
SELECT d.queue_name, d.t, CASE WHEN e.rate = 0 THEN NULL ELSE d.rate / e.rate END AS ratio
FROM r d JOIN r e ON d.queue_name IS NOT DISTINCT FROM e.queue_name AND d.t = e.t
WHERE d.metric = 'teq_dequeued_msgs' AND e.metric = 'teq_enqueued_msgs'
"""


def queue_backlog_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each queue's consumers fell behind: unbroken periods on the grid with
    fewer messages dequeued than enqueued, and the backlog built up in each."""
    return T.backlog_periods(throughput_by_queue(spark, base_dir), ENQUEUED, DEQUEUED, STEP_SECONDS)


QUEUE_BACKLOG_PERIODS_SQL = f"""
WITH r AS ({THROUGHPUT_BY_QUEUE_SQL}),
behind AS (
  SELECT e.queue_name, e.t, d.rate / e.rate AS ratio, 60 * (e.rate - d.rate) AS backlog,
         epoch(e.t) // 60 - row_number() OVER (PARTITION BY e.queue_name ORDER BY e.t) AS period
  FROM r e JOIN r d ON d.queue_name IS NOT DISTINCT FROM e.queue_name AND d.t = e.t
  WHERE e.metric = 'teq_enqueued_msgs' AND d.metric = 'teq_dequeued_msgs' AND e.rate <> 0 AND d.rate / e.rate < 1
)
SELECT queue_name, min(t) AS start_t, max(t) AS end_t, count(*) AS steps, min(ratio) AS lowest_ratio,
       sum(backlog) AS backlog
FROM behind GROUP BY queue_name, period
"""


def _grid_totals(spark, base_dir, metrics, start=HISTORY_START, end=HISTORY_END) -> DataFrame:
    rows = T.select_series(_samples(spark, base_dir), metrics)
    values = T.resample_series(rows, start, end, STEP_SECONDS, LOOKBACK_SECONDS)
    return T.sum_series(values, "value", ["metric", "queue_name", "t"], "total")


def queue_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages enqueued and dequeued per queue at each step."""
    return _grid_totals(spark, base_dir, COUNTERS)


def queue_depth_and_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summed depth and summed latency per queue at each step."""
    return _grid_totals(spark, base_dir, [DEPTH, LATENCY])


def _totals_sql(metrics):
    names = ", ".join(f"'{m}'" for m in metrics)
    return f"""
SELECT metric, queue_name, t, sum(value) AS total FROM ({RESAMPLE_SERIES_SQL})
WHERE metric IN ({names}) GROUP BY ALL
"""


QUEUE_TOTALS_SQL = _totals_sql(COUNTERS)
QUEUE_DEPTH_AND_LATENCY_SQL = _totals_sql([DEPTH, LATENCY])


def overview_at(samples: DataFrame, at) -> DataFrame:
    """One row per queue at one instant: depth, latency, both rates, both
    totals and their ratio; a missing measure is NULL.

    Only samples of the last few minutes before ``at`` are read, and all
    measures are merged by one grouped pass over a tagged union, which is
    equivalent to a full outer join on the queue without one."""
    gauges = T.resample_series(T.select_series(samples, [DEPTH, LATENCY] + COUNTERS), at, at,
                               STEP_SECONDS, LOOKBACK_SECONDS)
    gauge_sums = T.sum_series(gauges, "value", ["metric", "queue_name"], "v")
    rates = T.counter_rate(T.select_series(samples, COUNTERS), at, at, STEP_SECONDS, RATE_RANGE_SECONDS)
    rate_sums = T.sum_series(rates, "rate", ["metric", "queue_name"], "v") \
        .withColumn("metric", F.concat(F.col("metric"), F.lit(":rate")))
    tagged = gauge_sums.unionByName(rate_sums)

    def pick(name):
        return F.max(F.when(F.col("metric") == name, F.col("v"))).alias

    merged = tagged.groupBy("queue_name").agg(
        pick(DEPTH)("depth"), pick(LATENCY)("latency"),
        pick(f"{ENQUEUED}:rate")("enqueue_rate"), pick(f"{DEQUEUED}:rate")("dequeue_rate"),
        pick(ENQUEUED)("enqueued"), pick(DEQUEUED)("dequeued"),
    )
    ratio = F.when(F.col("enqueue_rate") == 0, F.lit(None).cast("double")) \
        .otherwise(F.try_divide(F.col("dequeue_rate"), F.col("enqueue_rate")))
    return merged.withColumn("ratio", ratio)


def queue_overview(spark: SparkSession, base_dir: str, at: str = HISTORY_END) -> DataFrame:
    """The overview of all queues at the end of the history."""
    return overview_at(_samples(spark, base_dir), at)


QUEUE_OVERVIEW_SQL = f"""
WITH tot AS ({_totals_sql(COUNTERS + [DEPTH, LATENCY])}),
rt AS ({THROUGHPUT_BY_QUEUE_SQL}),
m AS (
  SELECT queue_name, metric, total AS v FROM tot WHERE t = TIMESTAMPTZ '2023-04-01 00:00:00+00'
  UNION ALL
  SELECT queue_name, metric || ':rate', rate FROM rt WHERE t = TIMESTAMPTZ '2023-04-01 00:00:00+00'
)
SELECT queue_name,
  max(v) FILTER (WHERE metric = 'teq_remained_msgs') AS depth,
  max(v) FILTER (WHERE metric = 'teq_message_latency_1') AS latency,
  max(v) FILTER (WHERE metric = 'teq_enqueued_msgs:rate') AS enqueue_rate,
  max(v) FILTER (WHERE metric = 'teq_dequeued_msgs:rate') AS dequeue_rate,
  max(v) FILTER (WHERE metric = 'teq_enqueued_msgs') AS enqueued,
  max(v) FILTER (WHERE metric = 'teq_dequeued_msgs') AS dequeued,
  CASE WHEN max(v) FILTER (WHERE metric = 'teq_enqueued_msgs:rate') = 0 THEN NULL
       ELSE max(v) FILTER (WHERE metric = 'teq_dequeued_msgs:rate')
            / max(v) FILTER (WHERE metric = 'teq_enqueued_msgs:rate') END AS ratio
FROM m GROUP BY queue_name
"""


def queue_dashboard_refresh(spark: SparkSession, base_dir: str, inst_id: str = "1",
                            queue_name: str = "ORDER_EVENTS_Q", subscriber: str = ".*",
                            start: str = PANEL_RANGE_START, end: str = HISTORY_END) -> DataFrame:
    """Every panel of the queue dashboard over a time range, as one long table
    ``panel, measure, instance, inst_id, queue_name, subscriber_name, t, value, status``.

    The selections are patterns for whole label values, such as ``1|2``. The single
    values at the top (status, queues, subscribers, messages) and the overall rates
    cover the chosen instances, the overview table all queues of all instances, and
    the lines below it each series of the chosen queues and subscribers."""
    samples = _samples(spark, base_dir)
    chosen = T.select_series(samples, matches={"inst_id": inst_id})
    by_queue = {"queue_name": queue_name, "subscriber_name": subscriber}
    labels = ["instance", "inst_id", "queue_name", "subscriber_name"]

    def panel(name: str, rows: DataFrame, measure: str = "metric", t: str = "t", value: str = "value") -> DataFrame:
        kept = [F.col(c) if c in rows.columns else F.lit(None).cast("string").alias(c) for c in labels]
        status = F.col("status") if "status" in rows.columns else F.lit(None).cast("string").alias("status")
        return rows.select(F.lit(name).alias("panel"), F.col(measure).alias("measure"), *kept, F.col(t).alias("t"),
                           F.col(value).cast("double").alias("value"), status)

    levels = T.last_not_null(T.select_series(chosen, [TOTAL_QUEUES, TOTAL_SUBSCRIBERS]), start, end)
    grid = T.resample_series(T.select_series(chosen, COUNTERS + [DEPTH]), start, end, STEP_SECONDS, LOOKBACK_SECONDS)
    rates = T.counter_rate(T.select_series(chosen, COUNTERS), start, end, STEP_SECONDS, RATE_RANGE_SECONDS)
    totals = T.sum_series(grid.where(F.col("metric").isin(COUNTERS)), "value", ["metric", "t"], "value")
    last = totals.groupBy("metric").agg(F.max(F.struct("t", "value")).alias("last")).select("metric", "last.*")
    measures = ["depth", "latency", "enqueue_rate", "dequeue_rate", "enqueued", "dequeued", "ratio"]
    overview = overview_at(samples, end).unpivot("queue_name", measures, "metric", "value").withColumn(
        "t", F.timestamp_micros(F.lit(T.epoch_micros(end))))
    lines = T.select_series(grid, matches=by_queue)
    parts = [
        panel("status", T.classify_values(levels.where(F.col("metric") == TOTAL_QUEUES)), t="ts"),
        panel("queues and subscribers", levels, t="ts"),
        panel("overall messages", last),
        panel("overall rate", T.sum_series(rates, "rate", ["metric", "t"], "value")),
        panel("overview", overview.where("value IS NOT NULL")),
        panel("messages", lines.where(F.col("metric").isin(COUNTERS))),
        panel("rate", T.select_series(rates, matches=by_queue), value="rate"),
        panel("depth", lines.where(F.col("metric") == DEPTH)),
    ]
    return reduce(DataFrame.unionByName, parts)


# ------------------------------------------------------- history shape

def hot_queue_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of samples and series per queue, ranked by sample count."""
    rows = _samples(spark, base_dir).where(F.col("queue_name").isNotNull())
    per_queue = rows.groupBy("queue_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct("metric", "instance", "inst_id", "subscriber_name")).alias("n_series"),
    )
    per_queue = checkpoint(per_queue)
    total = per_queue.agg(F.sum("n_rows")).first()[0]
    ranked = assign_sequence_ids(per_queue, [F.col("n_rows").desc(), F.col("queue_name").asc()], "rank", max_value=None)
    return ranked.select("queue_name", "n_rows", (F.col("n_rows") / F.lit(total)).alias("share"), "n_series",
                         F.col("rank").cast("int").alias("rank"))


HOT_QUEUE_SHARE_SQL = """
WITH q AS (
  SELECT queue_name, count(*) AS n_rows,
         count(DISTINCT struct_pack(metric, instance, inst_id, subscriber_name)) AS n_series
  FROM queue_samples WHERE queue_name IS NOT NULL GROUP BY queue_name
)
SELECT queue_name, n_rows, n_rows / sum(n_rows) OVER () AS share, n_series,
       CAST(row_number() OVER (ORDER BY n_rows DESC, queue_name ASC) AS INTEGER) AS rank
FROM q
"""


def approx_distinct_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate series and subscriber counts per metric (HyperLogLog,
    1% target error) with the exact row count."""
    rows = _samples(spark, base_dir)
    # The sketch skips NULL, so labels are marked: a missing one then differs by its place.
    labels = F.struct(*[F.coalesce(F.concat(F.lit("="), c), F.lit("")).alias(c) for c in T.LABELS])
    return rows.groupBy("metric").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(labels, 0.01).alias("series"),
        F.approx_count_distinct("subscriber_name", 0.01).alias("subscribers"),
    )
