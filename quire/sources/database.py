"""Reading a query's result from a relational database as a table.

Spark's JDBC source runs the query on the database; with a numeric
partition column it issues ``num_partitions`` range queries in parallel,
one per stride of ``[lower, upper]`` (rows outside the bounds go to the
first and last ranges, so nothing is lost). ``fetch_size`` sets the rows
per round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_query(spark: SparkSession, url: str, query: str, properties: dict[str, str] | None = None,
               partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
               num_partitions: int | None = None, fetch_size: int = 10_000) -> DataFrame:
    """The rows of ``query`` on the database at ``url``.

    Without a partition column the result is read by one task. With one,
    ``lower``, ``upper`` and ``num_partitions`` are required; pick a column
    whose values spread evenly, such as a key, so the range queries are
    balanced.
    """
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", fetch_size)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is None:
        return reader.option("query", query).load()
    if lower is None or upper is None or not num_partitions:
        raise ValueError("a partitioned read needs lower, upper and num_partitions")
    return (reader.option("dbtable", f"({query}) q")
            .option("partitionColumn", partition_column)
            .option("lowerBound", lower).option("upperBound", upper)
            .option("numPartitions", num_partitions).load())
