"""Intermediate results as tables in the shared folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.session import fresh_dir
from quire.tables import remove_folder

# Folders of the tables stored on the way to the results that are being computed.
_passing: list[list[str]] = []


def stored(df: DataFrame, name: str = "step", free_shuffles: bool = False) -> DataFrame:
    """Write ``df`` under ``spark.checkpoint.dir`` and read it back.

    Like a checkpoint this cuts lineage and survives lost executors. Unlike
    one it gives Spark the table's true size, by which it chooses joins, and
    only the columns that a later step uses are read.

    Spark deletes a finished query's shuffle files when its driver collects garbage,
    which may be much later. ``free_shuffles`` asks for that at once, so that the
    files of large steps don't add up.
    """
    path = fresh_dir(df.sparkSession, name)
    if _passing:
        _passing[-1].append(path)
    df.write.parquet(path)
    if free_shuffles:
        df.sparkSession.sparkContext._jvm.System.gc()
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_alone(compute: Callable[[], DataFrame], name: str = "result") -> DataFrame:
    """Store the result of ``compute`` and remove the tables that it stored on the way."""
    _passing.append([])
    try:
        result = compute()
    finally:
        made = _passing.pop()
    kept = stored(result, name)
    for path in made:
        remove_folder(kept.sparkSession, path)
    return kept


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    while name.lower() in map(str.lower, df.columns):
        name += "_"
    return name


def every(df: DataFrame) -> list[Column]:
    """All columns of ``df``, also those with a dot or a backtick in their name."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in df.columns]


def numbered(df: DataFrame) -> tuple[DataFrame, str]:
    """``df`` with a number for each row, stored, and the new column's name.

    Spark may split files differently each time it reads them, and then numbers
    their rows differently. Steps that match rows by number must all read this table.
    """
    row = unused(df, "row")
    return stored(df.withColumn(row, F.monotonically_increasing_id()), "numbered"), row
