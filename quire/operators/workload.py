"""Workload statistics over statement, storage, setting and metric tables.

These are the metric definitions a database exporter runs, written as
DataFrame functions over any tables of the same shape: recent latency
percentiles, largest segments, chosen settings, precomputed ratios and the
slowest statements, plus the step that turns a result into labelled
samples.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.percentiles import discrete_percentiles
from quire.functions.text import statement_tokens, utf8_prefix, without_repeated_literals


def _ntz(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.to_timestamp_ntz(F.lit(value))


def recent_statements(stmts: DataFrame, as_of, window_seconds: int = 300,
                      time_col: str = "last_active_time") -> DataFrame:
    """Statements active at or after ``as_of - window`` (later times, such as
    clock skew, included; NULL times excluded); exact repeats once."""
    since = _ntz(as_of) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(window_seconds))
    return stmts.where(F.col(time_col) >= since).distinct()


def latency_percentiles(stmts: DataFrame, as_of, window_seconds: int = 300,
                        ps=(0.95, 0.99), names=("p95_time_usecs", "p99_time_usecs"),
                        value_col: str = "elapsed_time") -> DataFrame:
    """Exact discrete percentiles of ``value_col`` over recent statements;
    one row, NULLs when none qualify."""
    recent = recent_statements(stmts, as_of, window_seconds)
    return discrete_percentiles(recent, value_col, list(ps), list(names))


def row_percentiles(stmts: DataFrame, as_of, window_seconds: int = 300, ps=(0.95, 0.99),
                    names=("p95_rows", "p99_rows"), rows_col: str | None = None) -> DataFrame:
    """Percentiles of the row ordinal 1..n over recent statements, which is
    ceil(p * n); with ``rows_col`` the percentiles of that column instead."""
    recent = recent_statements(stmts, as_of, window_seconds)
    if rows_col is not None:
        return discrete_percentiles(recent, rows_col, list(ps), list(names))
    n = F.count(F.lit(1))
    return recent.agg(*[
        F.when(n > 0, F.ceil(F.lit(p).cast("decimal(10,4)") * n)).cast("bigint").alias(name)
        for p, name in zip(ps, names)
    ])


def approx_percentiles(stmts: DataFrame, group_cols: list[str], value_col: str = "elapsed_time",
                       ps=(0.5, 0.95, 0.99), names=("p50", "p95", "p99"),
                       accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles per group from a mergeable sketch; the rank
    error is at most n / ``accuracy``. Exact repeats count once."""
    rows = stmts.distinct()
    return rows.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.percentile_approx(value_col, p, accuracy).cast("bigint").alias(name) for p, name in zip(ps, names)],
    )


def top_segments(segments: DataFrame, segment_type: str, value_name: str, k: int = 100,
                 owner: str | None = None) -> DataFrame:
    """Bytes summed by segment name for one segment type, the ``k`` largest
    first (NULL sums first, then name). With ``owner`` only that user's
    segments count; without, equal names under different owners add up.

    The filter reaches the scan, partial sums run before the shuffle, and the
    ordered limit is planned as a top-k that never sorts the whole table.
    """
    rows = segments.where(F.col("segment_type") == segment_type)
    if owner is not None:
        rows = rows.where(F.col("owner") == owner)
    sums = rows.groupBy("segment_name").agg(F.sum("bytes").cast("bigint").alias(value_name))
    return sums.orderBy(F.col(value_name).desc_nulls_first(), F.col("segment_name").asc()).limit(k)


DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def select_parameters(settings: DataFrame, names: list[str], kind: str = "parameter") -> DataFrame:
    """Name and numeric value of chosen settings; text that is not a number
    (after trimming spaces) gives NULL, and ``raw`` keeps the text."""
    rows = settings.where((F.col("kind") == kind) & F.col("name").isin(names))
    text = F.btrim(F.col("value"), F.lit(" "))
    return rows.select("inst_id", "name", F.col("value").alias("raw"),
                       F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double")).alias("value"))


def info_metric(df: DataFrame, label_cols: list[str]) -> DataFrame:
    """The constant 1 carrying descriptive labels, one row per distinct label set."""
    return df.select(*label_cols).distinct().withColumn("value", F.lit(1).cast("bigint"))


def platform_info(settings: DataFrame) -> DataFrame:
    rows = settings.where((F.col("kind") == "property") & (F.col("name") == "platform_name"))
    return info_metric(rows.select(F.col("value").alias("platform_name")), ["platform_name"])


def top_statements(stmts: DataFrame, k: int = 15, text_bytes: int = 55) -> DataFrame:
    """The ``k`` statements with the largest total elapsed time, in seconds,
    with the text cut to ``text_bytes`` UTF-8 bytes on a character boundary."""
    rows = stmts.select("sql_id", "child_number", "sql_text", "elapsed_time").distinct()
    top = rows.orderBy(F.col("elapsed_time").desc_nulls_first(), F.col("sql_id").asc(),
                       F.col("child_number").asc()).limit(k)
    return top.select("sql_id", "child_number",
                      utf8_prefix(F.col("sql_text"), text_bytes).alias("sql_text_short"),
                      (F.col("elapsed_time") / F.lit(1_000_000)).cast("double").alias("elapsed_seconds"))


def statement_shapes(stmts: DataFrame) -> DataFrame:
    """Work per kind of statement. Statements are of one kind if they differ only
    in literals, comments, letter case or layout. Repeated rows count once."""
    rows = stmts.select("sql_id", "child_number", "sql_text", "executions", "elapsed_time").distinct()
    # A statement's text is cut into tokens once, not once for each of its rows.
    each = rows.groupBy("sql_id", "sql_text").agg(F.sum("executions").alias("executions"),
                                                  F.sum("elapsed_time").alias("elapsed_time"))
    shaped = each.withColumn("__tokens", statement_tokens(F.col("sql_text"))).withColumn(
        "shape", F.array_join(without_repeated_literals(F.col("__tokens")), " "))
    return shaped.groupBy("shape").agg(
        F.count_distinct("sql_id").alias("statements"), F.sum("executions").alias("executions"),
        (F.sum("elapsed_time") / 1_000_000).alias("elapsed_seconds"), F.min("sql_id").alias("sql_id"))


def select_ratios(sysmetric: DataFrame, group_id: int = 2,
                  metric_ids=(2000, 2050, 2112, 2110)) -> DataFrame:
    """The precomputed hit ratios, with the metric name as the label."""
    rows = sysmetric.where((F.col("group_id") == group_id) & F.col("metric_id").isin(list(metric_ids)))
    return rows.select("inst_id", "con_id", "begin_time", "metric_id",
                       F.col("metric_name").alias("cache_hit_type"), "value")


def rows_to_samples(df: DataFrame, namespace: str, context: str, labels: list[str],
                    values: list[str]) -> DataFrame:
    """One sample per row and value column, named
    ``<namespace>_<context>_<column>``, carrying the label columns. An empty
    result gives no samples."""
    long = df.unpivot(labels, values, "__field", "__value") if values else df
    return long.select(
        F.concat_ws("_", F.lit(namespace), F.lit(context), F.col("__field")).alias("name"),
        *labels,
        F.col("__value").cast("double").alias("value"),
    )


def rows_to_labelled_samples(df: DataFrame, namespace: str, context: str, labels: list[str],
                             values: list[str], ts: Column) -> DataFrame:
    """As :func:`rows_to_samples` with the time ``ts`` and an ascending list of labels
    like ``inst_id=1`` (none for NULL), so that results with different labels can be
    stacked and added to a sample history."""
    texts = [F.concat(F.lit(f"{label}="), F.col(label).cast("string")) for label in labels]
    listed = F.array_sort(F.array_compact(F.array(*texts))) if texts else F.array().cast("array<string>")
    framed = df.select(listed.alias("__labels"), ts.alias("__ts"), *[F.col(v).cast("double") for v in values])
    long = framed.unpivot(["__labels", "__ts"], values, "__field", "__value")
    return long.select(
        F.concat_ws("_", F.lit(namespace), F.lit(context), F.col("__field")).alias("name"),
        F.col("__labels").alias("labels"), F.col("__ts").alias("ts"), F.col("__value").alias("value"))
