"""Continuous jobs over the customer change topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.change_capture import (STATE_ROW, base_state, change_state, current_rows,
                                            decode_changes, load_customers, merge_state)
from tidewater.session import new_work_dir
from tidewater.sinks.streams import run_to_completion, sink_stream_table
from tidewater.sources.messages import stream_messages
from tidewater.streaming.versioned import BucketedTable


def change_strings(messages: DataFrame) -> DataFrame:
    """Key and value bytes as UTF-8 text; tombstones keep a NULL value."""
    return messages.select(F.col("key").cast("string").alias("record_key"),
                           F.col("value").cast("string").alias("record_value"))


def _change_stream(spark: SparkSession, folder: str, kafka_options: dict | None = None) -> DataFrame:
    return stream_messages(spark, f"{folder.rstrip('/')}/change_messages.parquet",
                           kafka_options=kafka_options)


def change_feed_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the change topic from its earliest offset into a table of strings."""
    work = new_work_dir(spark, "change_feed_strings")
    strings = change_strings(_change_stream(spark, folder))
    run_to_completion(sink_stream_table(strings, f"{work}/table", f"{work}/checkpoint"))
    return spark.read.schema(strings.schema).parquet(f"{work}/table")


class StateTable:
    """The customer table with all changes so far, in buckets by customer id.

    Version 0 is the base table. Micro-batch N makes version N + 1, which rewrites
    only the buckets of customers that it changes.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 16):
        self.table = BucketedTable(spark, root, "id", buckets)

    def initialize(self, customers: DataFrame) -> None:
        self.table.write(base_state(customers), 0)

    def latest(self) -> DataFrame:
        return self.table.read(STATE_ROW)

    def upsert_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of change messages into a new state version.

        The merge reads the newest version older than this batch, so replaying
        a batch after a failure yields exactly the same version again.
        """
        version = int(batch_id) + 1
        changes = change_state(decode_changes(batch)).persist()
        try:
            self.table.write(merge_state(self.table.read(STATE_ROW, before=version, of=changes), changes), version)
        finally:
            changes.unpersist()


def run_upsert_stream(spark: SparkSession, state: StateTable, messages: DataFrame,
                      checkpoint: str, trigger: dict | None = None):
    """Start upserting the change stream into ``state``, one version per micro-batch."""
    return (messages.writeStream.foreachBatch(state.upsert_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def customer_state_upsert_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Customer state kept current from the change stream; returns its current rows."""
    work = new_work_dir(spark, "customer_state_stream")
    state = StateTable(spark, f"{work}/state")
    state.initialize(load_customers(spark, folder))
    run_to_completion(run_upsert_stream(spark, state, _change_stream(spark, folder),
                                        f"{work}/checkpoint"))
    return current_rows(state.latest())


# DuckDB statement stating the feed's rows.
CHANGE_FEED_STRINGS_SQL = """
SELECT decode(key) AS record_key, decode(value) AS record_value FROM change_messages
"""
