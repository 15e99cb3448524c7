"""File readers. Each takes a path (local, HDFS or object store) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_table(spark: SparkSession, folder: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``folder``.

    With ``schema`` the declared types are applied (and checked) instead of
    trusting the file footer; unused columns are still pruned at the scan.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df`` with at least ``min_partitions`` partitions (default: the cluster's cores).

    Parsing-heavy jobs over a small input that arrived as one file or row
    group would otherwise run in a single task. Large inputs already have
    more partitions than cores and are returned untouched (no shuffle).
    """
    wanted = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= wanted:
        return df
    return df.repartition(wanted)


def scan_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a written Parquet report or table back."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files at ``path``, with the file it came from."""
    return (spark.read.text(path)
            .select(F.col("_metadata.file_path").alias("file_name"),
                    F.col("value").alias("line")))


def scan_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(file_name, line_no, line)`` for every line of the text files at ``path``.

    Large files are split across tasks; within a split lines come in file
    order, so a line's number is its position inside the split plus the
    number of lines in the earlier splits of the same file. Only one row per
    split goes through the small prefix step; lines themselves never leave
    their task.
    """
    lines = (spark.read.text(path)
             .select(F.col("_metadata.file_path").alias("file_name"),
                     F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("row_id"),
                     F.col("value").alias("line")))
    blocks = lines.groupBy("file_name", "block").agg(F.min("row_id").alias("first_id"),
                                                     F.count(F.lit(1)).alias("n"))
    earlier = (Window.partitionBy("file_name").orderBy("block")
               .rowsBetween(Window.unboundedPreceding, -1))
    blocks = blocks.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    return (lines.join(blocks.select("file_name", "block", "first_id", "before"),
                       ["file_name", "block"])
            .select("file_name",
                    (F.col("before") + F.col("row_id") - F.col("first_id") + 1).alias("line_no"),
                    "line"))


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """CSV with a header row; declared types when given, else inferred ones."""
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def scan_csv_raw(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Untyped landing of CSV: every column as text, names taken from the header.

    Header names may hold spaces (``Market Cap``); they are kept verbatim.
    With ``multi_line`` quoted values may hold line breaks, but then a file is
    read by one task. A quote inside a value is written twice (``""``).
    """
    return (spark.read.option("header", True).option("inferSchema", False).option("escape", '"')
            .option("lineSep", "\n").option("multiLine", multi_line).csv(path))


def scan_json_inferred(spark: SparkSession, path: str) -> DataFrame:
    """JSON lines with one schema inferred across the whole batch."""
    return spark.read.json(path)
