"""Sales jobs: delivered files into a table with monthly partitions, and reports on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.session import checkpoint, fresh_dir
from quire.sources.delimited import parse_records, raw_records
from quire.sources.sinks import in_range, range_partition_name
from quire.store import Change, TableStore, touched_partitions
from quire.tables import read_table

RECORD = ("sales_id decimal(10,0), product_id decimal(10,0), note string, sale_date timestamp_ntz, "
          "quantity_sold decimal(5,0), sale_amount decimal(10,2)")
# Exclusive upper bounds of the monthly partitions and their names.
MONTHS = [("sales_jan2023", "2023-02-01 00:00:00"), ("sales_feb2023", "2023-03-01 00:00:00"),
          ("sales_mar2023", "2023-04-01 00:00:00")]
COLUMNS = ["path", "line_no", "partition", "sales_id", "product_id", "sale_date", "quantity_sold", "sale_amount"]
REPORT_FROM, REPORT_TO = "2023-02-15 00:00:00", "2023-03-15 00:00:00"


def parse_sales(files: DataFrame) -> DataFrame:
    """Typed records of sales files with their month; ``reason`` tells why a record
    is rejected. A sale needs a date before the end of the last month."""
    records = parse_records(raw_records(files), RECORD, skip=["note"]).withColumn(
        "partition", range_partition_name(F.col("sale_date"), MONTHS))
    return records.withColumns({
        "sales_id": F.col("sales_id").cast("long"), "product_id": F.col("product_id").cast("long"),
        "quantity_sold": F.col("quantity_sold").cast("int"),
        "reason": F.coalesce("reason", F.when(F.col("partition").isNull(), F.lit("date_outside_table")))})


def _rejects(records: DataFrame) -> DataFrame:
    return records.where("reason IS NOT NULL").select("path", "line_no", "raw", "reason")


def replace_sales(store: TableStore, files: DataFrame) -> None:
    """Fill the tables ``sales`` and ``rejects`` from the files, replacing both."""
    records = checkpoint(parse_sales(files))
    store.publish({"sales": Change(records.where("reason IS NULL").select(*COLUMNS), "partition"),
                   "rejects": Change(_rejects(records))})


def merge_sales(store: TableStore, files: DataFrame) -> None:
    """Merge delivered files into the table ``sales``, which keeps each sale once.

    Of the records with one ``sales_id``, stored ones included, the one on the last
    line of the last file (by path) stays, so it doesn't matter if a file is merged
    again or late. Records without an id are all kept. Only months that lose or
    gain a record are written. ``repeats`` lists ids that a file holds more than once.
    """
    before = store.snapshot()
    records = checkpoint(parse_sales(files))
    new = records.where("reason IS NULL").select(*COLUMNS)
    place, changes = F.struct("path", "line_no"), {}
    if "sales" in before:
        current = before.read("sales").select(*COLUMNS)
        same_record = new.select("path", "line_no")
        # Rows that this delivery may replace are found in all months by their id.
        rivals = current.join(new.where("sales_id IS NOT NULL").select("sales_id").distinct(), "sales_id", "left_semi").select(*COLUMNS)
    else:
        current = rivals = new.limit(0)
        same_record = new.select("path", "line_no").limit(0)
    known = new.where("sales_id IS NOT NULL").unionByName(rivals)
    last = known.groupBy("sales_id").agg(F.max(place).alias("__last"))
    winners = known.join(last, "sales_id").where(place == F.col("__last")).dropDuplicates(["path", "line_no"]).select(*COLUMNS)
    arriving = checkpoint(winners.unionByName(new.where("sales_id IS NULL")))
    months = touched_partitions(new.select("partition").unionByName(rivals.select("partition")), "partition")
    kept = (current.where(F.col("partition").isin(months))
            .join(arriving.where("sales_id IS NOT NULL").select("sales_id"), "sales_id", "left_anti")
            .join(same_record, ["path", "line_no"], "left_anti").select(*COLUMNS))
    changes["sales"] = Change(kept.unionByName(arriving), "partition", months)
    repeats = new.where("sales_id IS NOT NULL").groupBy("path", "sales_id").agg(F.count("*").alias("n")).where("n > 1")
    for name, rows in (("rejects", _rejects(records)), ("repeats", repeats)):
        if name in before:
            rows = before.read(name).join(files.select("path").distinct(), "path", "left_anti").unionByName(rows)
        changes[name] = Change(rows)
    store.publish(changes)


def _sales_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sales_files").select("path", "content")


def load_sales_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sales table filled from all files, and the place of each rejected record
    with NULL in all other columns."""
    store = TableStore(spark, fresh_dir(spark, "sales"))
    replace_sales(store, _sales_files(spark, base_dir))
    tables = store.snapshot()
    return tables.read("sales").select(*COLUMNS).unionByName(
        tables.read("rejects").select("path", "line_no"), allowMissingColumns=True)


def merge_sales_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sale in its latest state after all delivered files were merged."""
    store = TableStore(spark, fresh_dir(spark, "merged-sales"))
    merge_sales(store, _sales_files(spark, base_dir))
    return store.read("sales").select(*COLUMNS)


def sales_by_product(sales: DataFrame, low: str = REPORT_FROM, high: str = REPORT_TO) -> DataFrame:
    """Sales per product from ``low`` up to ``high``, read from the months that the
    range touches. NULL is a product of its own."""
    return in_range(sales, "sale_date", MONTHS, low, high).groupBy("product_id").agg(
        F.count("*").alias("sales"), F.sum(F.col("quantity_sold").cast("long")).alias("quantity"),
        F.sum("sale_amount").cast("decimal(20,2)").alias("amount"))


def product_sales_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each product sold from mid-February to mid-March."""
    store = TableStore(spark, fresh_dir(spark, "sales-report"))
    replace_sales(store, _sales_files(spark, base_dir))
    return sales_by_product(store.read("sales"))
