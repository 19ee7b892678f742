"""Reading input tables and publishing versioned output tables.

Parquet has no transactions, so a table that jobs replace is a folder of
versions plus small numbered pointer files. A job writes a complete new version
and then adds the next pointer with a single rename; readers follow the pointer
with the highest number, so they always find one complete version. Old versions
are left in place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

POINTER = "_CURRENT"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One Parquet input table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hpath, _ = _fs(spark, path)
    out = fs.create(hpath, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath, jvm = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    line = reader.readLine()
    reader.close()
    return line


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return fs.exists(hpath)


def _rename_new(spark: SparkSession, src: str, dst: str) -> None:
    """Rename to a name that is not taken; an existing file stays as it is."""
    fs, hsrc, jvm = _fs(spark, src)
    hdst = jvm.org.apache.hadoop.fs.Path(dst)
    if fs.exists(hdst) or not fs.rename(hsrc, hdst):
        raise RuntimeError(f"could not publish {dst}; another job may have published at the same time")


def latest_pointer(spark: SparkSession, root: str) -> int:
    """The highest pointer number under ``root``, 0 if there is none."""
    fs, hpath, _ = _fs(spark, f"{root}/{POINTER}-*")
    found = fs.globStatus(hpath)
    return max([int(f.getPath().getName().rpartition("-")[2]) for f in found or []], default=0)


def add_pointer(spark: SparkSession, root: str, text: str) -> None:
    """Publish ``text`` as the content of the next pointer under ``root``."""
    tmp = f"{root}/.{POINTER}.{uuid.uuid4().hex[:8]}"
    _write_text(spark, tmp, text)
    _rename_new(spark, tmp, f"{root}/{POINTER}-{latest_pointer(spark, root) + 1:09d}")


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made itself in the same run."""
    fs, hpath, _ = _fs(spark, path)
    fs.delete(hpath, True)


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``."""
    fs, hpath, _ = _fs(spark, path)
    return [f.getPath().getName() for f in fs.listStatus(hpath) if f.isDirectory()]


class VersionedTable:
    """A Parquet table at ``root`` replaced whole by publishing new versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def current_version(self) -> str | None:
        latest = latest_pointer(self.spark, self.root)
        return read_text(self.spark, f"{self.root}/{POINTER}-{latest:09d}") if latest else None

    def exists(self) -> bool:
        return self.current_version() is not None

    def publish(self, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as a new version, then point readers at it."""
        version = f"v-{uuid.uuid4().hex[:16]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.root}/{version}")
        add_pointer(self.spark, self.root, version)
        return version

    def path(self) -> str:
        version = self.current_version()
        if version is None:
            raise FileNotFoundError(f"no published version under {self.root}")
        return f"{self.root}/{version}"

    def read(self, schema=None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path())


def replace_table(target: VersionedTable, source: DataFrame) -> DataFrame:
    """Empty ``target`` and reload it from ``source`` in one published step.

    Re-running gives the same table, because each run replaces the whole
    content rather than appending to it.
    """
    target.publish(source)
    return target.read()
