"""JDBC reader with optional parallel range partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_jdbc(spark: SparkSession, url: str, table: str,
              properties: dict[str, str] | None = None,
              column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a whole database table.

    Without bounds one task reads the table. Given a numeric ``column`` and its
    bounds, ``num_partitions`` tasks each read one stride of it, which is the
    only way a large table loads in parallel. Filters written on the result are
    pushed into the database query.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if column is not None:
        reader = (reader.option("partitionColumn", column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions or 1))
    return reader.load()
