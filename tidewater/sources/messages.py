"""Message-log sources.

A topic is read either from a Kafka broker (when the connector is on the class
path) or from a folder of landed message files with the same columns
(``key, value, topic, partition, offset, timestamp, timestampType``). Both give
the same DataFrame, so every job downstream is source-agnostic.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidewater.schemas import MESSAGES
from tidewater.sources.files import spread


def _stream_path(path: str) -> str:
    """A path pattern a file stream can watch.

    File streams watch folders; a single landed file is matched through a
    one-item glob (files under a matched folder are found recursively), so the
    stream still starts from the first message.
    """
    head, tail = posixpath.split(path.rstrip("/"))
    if any(ch in tail for ch in "*?[{"):
        return path
    return posixpath.join(head, f"{{{tail}}}")


def read_messages(spark: SparkSession, path: str, schema: T.StructType = MESSAGES,
                  min_partitions: int | None = None) -> DataFrame:
    """The whole message log as a batch DataFrame, spread over the cores for parsing."""
    return spread(spark.read.schema(schema).parquet(path), min_partitions)


def stream_messages(spark: SparkSession, path: str | None = None,
                    kafka_options: dict[str, str] | None = None,
                    starting_offsets: str = "earliest",
                    max_files_per_trigger: int | None = None,
                    schema: T.StructType = MESSAGES) -> DataFrame:
    """The message log as a stream, from its earliest offset by default.

    With ``kafka_options`` (``kafka.bootstrap.servers``, ``subscribe``...) the
    broker is read directly; otherwise ``path`` names landed message files.
    """
    if kafka_options:
        reader = (spark.readStream.format("kafka").option("startingOffsets", starting_offsets)
                  .option("minPartitions", spark.sparkContext.defaultParallelism))
        for key, value in kafka_options.items():
            reader = reader.option(key, value)
        return reader.load()
    if starting_offsets != "earliest":
        raise ValueError("landed message files are always read from the first file; "
                         "starting at the latest offset needs a broker")
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_stream_path(path))


def stream_table_tail(spark: SparkSession, path: str, schema: T.StructType,
                      fmt: str = "parquet") -> DataFrame:
    """Stream a table's existing rows and then every later append.

    ``path`` is the table folder; for a folder written by a streaming file sink
    only committed files are read.
    """
    return spark.readStream.schema(schema).format(fmt).load(path)
