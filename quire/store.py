"""Tables that are published together and share unchanged partitions.

A store is a folder with one subfolder per table. A job writes only the partitions
that it changes, as new folders, and then publishes all changes at once: one small
numbered file lists the folders that make up every table. Readers follow the file
with the highest number, so they never see a mix of two runs. A job that stops before
publishing leaves the tables as they were.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quire.tables import POINTER, add_pointer, latest_pointer, list_folders, read_text

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass
class Change:
    """New rows of a table. With ``partition_by`` and ``partitions`` they replace the
    rows of those partitions, also of such that get no new row; without ``partitions``
    the whole table. Partition values are numbers or plain names."""

    rows: DataFrame
    partition_by: str | None = None
    partitions: Sequence | None = None


class Snapshot:
    """The tables as one run left them."""

    def __init__(self, spark: SparkSession, root: str, content: dict):
        self.spark, self.root, self.tables = spark, root, content.get("tables", {})
        self.counters: dict[str, int] = content.get("counters", {})

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str) -> DataFrame:
        """The table. A filter on its partition column keeps other folders unread."""
        table = self.tables[name]
        schema = StructType.fromJson(table["schema"])
        if not table["folders"]:
            return self.spark.createDataFrame([], schema)
        base = f"{self.root}/{name}"
        full = StructType([*schema, StructField("version", StringType())])
        return (self.spark.read.schema(full).option("basePath", base)
                .parquet(*(f"{base}/{folder}" for folder in sorted(table["folders"].values()))).select(*schema.names))


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def snapshot(self) -> Snapshot:
        """The latest published state; it stays readable while others publish."""
        latest = latest_pointer(self.spark, self.root)
        text = read_text(self.spark, f"{self.root}/{POINTER}-{latest:09d}") if latest else None
        return Snapshot(self.spark, self.root, json.loads(text) if text else {})

    def read(self, name: str) -> DataFrame:
        return self.snapshot().read(name)

    def publish(self, changes: Mapping[str, Change], counters: Mapping[str, int] | None = None) -> Snapshot:
        """Write all changes, then make them visible in one step. ``counters`` keeps
        numbers with the tables, such as the last id that was given out."""
        before = self.snapshot()
        tables, version = dict(before.tables), f"version=v{uuid.uuid4().hex[:16]}"
        for name, change in changes.items():
            by, folder = change.partition_by, f"{self.root}/{name}/{version}"
            rows = change.rows if by is None else change.rows.select(*[c for c in change.rows.columns if c != by], by)
            writer = rows.write.mode("errorifexists")
            (writer.partitionBy(by) if by else writer).parquet(folder)
            written = {part: f"{version}/{part}" for part in list_folders(self.spark, folder)} if by else {"": version}
            kept = {}
            if change.partitions is not None and name in tables:
                gone = {f"{by}={NULL_PARTITION if value is None else value}" for value in change.partitions}
                kept = {part: path for part, path in tables[name]["folders"].items() if part not in gone}
                if set(kept) & set(written):
                    raise ValueError(f"rows of {name} lie outside the replaced partitions")
            tables[name] = {"schema": rows.schema.jsonValue(), "folders": kept | written}
        content = {"tables": tables, "counters": before.counters | dict(counters or {})}
        add_pointer(self.spark, self.root, json.dumps(content))
        return Snapshot(self.spark, self.root, content)


def touched_partitions(rows: DataFrame, partition_col: str) -> list:
    """Partition values among ``rows``: one for each folder at most."""
    return [r[0] for r in rows.select(F.col(partition_col)).distinct().collect()]
