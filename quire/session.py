"""Session construction and the shared working folder.

Jobs that cut lineage or publish tables write under the folder named by
``spark.checkpoint.dir``. On a cluster that setting must point at shared
storage; only a local session without it gets a private scratch folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "quire", extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs are written for.

    Adaptive execution re-plans joins and coalesces partitions at run time,
    skew-join splitting handles hot keys, and a UTC session zone makes
    timestamp-without-zone columns compare as written.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and published tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set and the session is local, a private folder is made
    and registered; on a cluster a missing setting is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get(_CHECKPOINT_KEY, None)
    if not configured:
        configured = spark.conf.get(_CHECKPOINT_KEY, None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder before running quire jobs")
    local = tempfile.mkdtemp(prefix="quire-")
    sc.setCheckpointDir(local)
    return local


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of a job under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def checkpoint(df):
    """Reliable checkpoint: materialise to the shared folder and cut lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
