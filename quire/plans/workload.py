"""Workload metric jobs over one statement, storage, setting and metric snapshot.

The snapshot time and window are parameters of the operators; these jobs
pass the values of the snapshot in the input tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.text import clean_text
from quire.operators import workload as M
from quire.operators.series import utc_instant
from quire.sources.sinks import write_range_partitioned
from quire.session import fresh_dir
from quire.tables import read_table

SNAPSHOT_AS_OF = "2023-04-01 00:00:00"
RECENT_WINDOW_SECONDS = 300
CONNECTED_USER = "APPUSER"
# Settings reported as numbers.
PARAMETER_NAMES = ["sessions_max", "open_cursor_limit", "process_limit", "cache_size_bytes",
                   "pga_limit_bytes", "numeric_with_space", "numeric_decimal"]


def _stmts(spark, base_dir):
    return read_table(spark, base_dir, "sql_stats")


def _segments(spark, base_dir):
    return read_table(spark, base_dir, "segments")


def _settings(spark, base_dir):
    return read_table(spark, base_dir, "db_settings")


def slow_query_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact p95 and p99 of elapsed time over the last five minutes."""
    return M.latency_percentiles(_stmts(spark, base_dir), SNAPSHOT_AS_OF, RECENT_WINDOW_SECONDS)


_RECENT_SQL = """(SELECT DISTINCT * FROM sql_stats
  WHERE last_active_time >= TIMESTAMP '2023-04-01 00:00:00' - INTERVAL 5 MINUTE)"""

SLOW_QUERY_PERCENTILES_SQL = f"""
SELECT CAST(quantile_disc(elapsed_time, 0.95) AS BIGINT) AS p95_time_usecs,
       CAST(quantile_disc(elapsed_time, 0.99) AS BIGINT) AS p99_time_usecs
FROM {_RECENT_SQL}
"""


def big_query_row_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percentiles of the row ordinal over recent statements."""
    return M.row_percentiles(_stmts(spark, base_dir), SNAPSHOT_AS_OF, RECENT_WINDOW_SECONDS)


BIG_QUERY_ROW_PERCENTILES_SQL = f"""
SELECT CAST(CASE WHEN count(*) > 0 THEN ceil(0.95 * count(*)) END AS BIGINT) AS p95_rows,
       CAST(CASE WHEN count(*) > 0 THEN ceil(0.99 * count(*)) END AS BIGINT) AS p99_rows
FROM {_RECENT_SQL}
"""


def approx_latency_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate p50, p95 and p99 of elapsed time per parsing schema."""
    return M.approx_percentiles(_stmts(spark, base_dir), ["parsing_schema_name"])


def top_user_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """The connected user's 100 largest tables by summed bytes."""
    return M.top_segments(_segments(spark, base_dir), "TABLE", "table_bytes", 100, CONNECTED_USER)


def top_user_table_partitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The connected user's 100 largest partitioned tables."""
    return M.top_segments(_segments(spark, base_dir), "TABLE PARTITION", "table_partition_bytes", 100,
                          CONNECTED_USER)


def top_user_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """The connected user's 100 largest clusters."""
    return M.top_segments(_segments(spark, base_dir), "CLUSTER", "cluster_bytes", 100, CONNECTED_USER)


def top_dba_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 100 largest table names across all owners."""
    return M.top_segments(_segments(spark, base_dir), "TABLE", "table_bytes", 100, None)


def top_dba_table_partitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 100 largest partitioned table names across all owners."""
    return M.top_segments(_segments(spark, base_dir), "TABLE PARTITION", "table_partition_bytes", 100, None)


def _top_sql(segment_type, value_name, owner):
    where = f"segment_type = '{segment_type}'" + (f" AND owner = '{owner}'" if owner else "")
    return f"""
SELECT segment_name, CAST(sum(bytes) AS BIGINT) AS {value_name} FROM segments WHERE {where}
GROUP BY segment_name ORDER BY {value_name} DESC NULLS FIRST, segment_name ASC LIMIT 100
"""


TOP_USER_TABLES_SQL = _top_sql("TABLE", "table_bytes", CONNECTED_USER)
TOP_USER_TABLE_PARTITIONS_SQL = _top_sql("TABLE PARTITION", "table_partition_bytes", CONNECTED_USER)
TOP_USER_CLUSTERS_SQL = _top_sql("CLUSTER", "cluster_bytes", CONNECTED_USER)
TOP_DBA_TABLES_SQL = _top_sql("TABLE", "table_bytes", None)
TOP_DBA_TABLE_PARTITIONS_SQL = _top_sql("TABLE PARTITION", "table_partition_bytes", None)


def select_parameters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric values of the chosen instance parameters."""
    return M.select_parameters(_settings(spark, base_dir), PARAMETER_NAMES)


SELECT_PARAMETERS_SQL = """
SELECT inst_id, name, value AS raw, TRY_CAST(trim(value, ' ') AS DOUBLE) AS value FROM db_settings
WHERE kind = 'parameter' AND name IN ('sessions_max', 'open_cursor_limit', 'process_limit',
  'cache_size_bytes', 'pga_limit_bytes', 'numeric_with_space', 'numeric_decimal')
"""


def platform_info(spark: SparkSession, base_dir: str) -> DataFrame:
    """The constant 1 labelled with the database platform."""
    return M.platform_info(_settings(spark, base_dir))


PLATFORM_INFO_SQL = """
SELECT DISTINCT value AS platform_name, CAST(1 AS BIGINT) AS value FROM db_settings
WHERE kind = 'property' AND name = 'platform_name'
"""


def top_statements(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fifteen statements with the largest total elapsed time."""
    return M.top_statements(_stmts(spark, base_dir))


def statement_shapes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which kinds of statement cost most."""
    return M.statement_shapes(_stmts(spark, base_dir))


def cache_hit_ratios(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four precomputed cache hit ratios from the metric history."""
    return M.select_ratios(read_table(spark, base_dir, "sysmetric"))


CACHE_HIT_RATIOS_SQL = """
SELECT inst_id, con_id, begin_time, metric_id, metric_name AS cache_hit_type, value FROM sysmetric
WHERE group_id = 2 AND metric_id IN (2000, 2050, 2112, 2110)
"""


def rows_to_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """The connected user's largest tables as labelled samples."""
    return M.rows_to_samples(top_user_tables(spark, base_dir), "db", "size_user_segments_top100",
                             ["segment_name"], ["table_bytes"])


ROWS_TO_SAMPLES_SQL = """
SELECT 'db_size_user_segments_top100_table_bytes' AS name, segment_name, CAST(table_bytes AS DOUBLE) AS value
FROM ({top})
""".format(top=TOP_USER_TABLES_SQL.strip())


def export_workload_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """All eleven metric definitions over one snapshot, as labelled samples
    ``name, labels, ts, value``. No two share a name, labels and time, so they can be
    added to a sample history. All have the snapshot's time but the hit ratios, which
    have that of their interval."""
    stmts, segments, settings = _stmts(spark, base_dir), _segments(spark, base_dir), _settings(spark, base_dir)
    now = utc_instant(F.to_timestamp_ntz(F.lit(SNAPSHOT_AS_OF)))

    def largest(kind: str, value: str, owner: str | None) -> tuple:
        context = "size_user_segments_top100" if owner else "size_dba_segments_top100"
        return M.top_segments(segments, kind, value, 100, owner), context, ["segment_name"], [value], now

    results = [
        (M.latency_percentiles(stmts, SNAPSHOT_AS_OF, RECENT_WINDOW_SECONDS), "slow_queries", [],
         ["p95_time_usecs", "p99_time_usecs"], now),
        (M.row_percentiles(stmts, SNAPSHOT_AS_OF, RECENT_WINDOW_SECONDS), "big_queries", [], ["p95_rows", "p99_rows"], now),
        largest("TABLE", "table_bytes", CONNECTED_USER), largest("TABLE PARTITION", "table_partition_bytes", CONNECTED_USER),
        largest("CLUSTER", "cluster_bytes", CONNECTED_USER), largest("TABLE", "table_bytes", None),
        largest("TABLE PARTITION", "table_partition_bytes", None),
        (M.select_parameters(settings, PARAMETER_NAMES), "db_system", ["inst_id", "name"], ["value"], now),
        (M.platform_info(settings), "db_platform", ["platform_name"], ["value"], now),
        (M.top_statements(stmts).withColumnsRenamed({"sql_text_short": "sql_text", "elapsed_seconds": "elapsed"}), "top_sql",
         ["sql_id", "child_number", "sql_text"], ["elapsed"], now),
        (M.select_ratios(read_table(spark, base_dir, "sysmetric")), "cache_hit_ratio", ["inst_id", "con_id", "cache_hit_type"],
         ["value"], utc_instant(F.col("begin_time"))),
    ]
    return reduce(DataFrame.unionByName, [
        M.rows_to_labelled_samples(rows, "db", context, labels, values, ts) for rows, context, labels, values, ts in results])


def clean_statement_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statement text trimmed, stripped of control characters and double
    quotes, with sequence start values rewritten."""
    pairs = _stmts(spark, base_dir).select("sql_id", "sql_text").distinct()
    return pairs.select("sql_id", clean_text(F.col("sql_text")).alias("clean_text"))


CLEAN_STATEMENT_TEXT_SQL = """
SELECT sql_id, regexp_replace(regexp_replace(trim(sql_text, ' '), '[\\p{Cc}"]', '', 'g'),
                              'START WITH [0-9]+', 'START WITH 1', 'g') AS clean_text
FROM (SELECT DISTINCT sql_id, sql_text FROM sql_stats)
"""

# Exclusive upper bounds of the monthly partitions and their names.
MONTHLY_BOUNDS = [("p2023_01", "2023-02-01 00:00:00"), ("p2023_02", "2023-03-01 00:00:00"),
                  ("p2023_03", "2023-04-01 00:00:00")]


def write_monthly_partitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statement rows written into monthly range partitions by last active
    time; rows outside the bounds go to a reject output. Returns the
    partitioned table read back, plus the rejects with a NULL partition."""
    root = fresh_dir(spark, "monthly")
    result = write_range_partitioned(_stmts(spark, base_dir), "last_active_time", MONTHLY_BOUNDS,
                                     f"{root}/sql_stats", f"{root}/sql_stats_rejects")
    return result.rows.unionByName(result.rejects)


WRITE_MONTHLY_PARTITIONS_SQL = """
SELECT CASE WHEN last_active_time < TIMESTAMP '2023-02-01' THEN 'p2023_01'
            WHEN last_active_time < TIMESTAMP '2023-03-01' THEN 'p2023_02'
            WHEN last_active_time < TIMESTAMP '2023-04-01' THEN 'p2023_03' END AS partition,
       sql_id, child_number, parsing_schema_name, sql_text, executions, rows_processed, elapsed_time,
       cpu_time, last_active_time
FROM sql_stats
"""
