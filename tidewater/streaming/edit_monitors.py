"""Continuous jobs that watch the edit stream itself: its fields, its days and its restarts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.json_text import json_type
from tidewater.functions.time import floor_time
from tidewater.operators.edit_events import decode_value, human_events
from tidewater.plans.edit_activity import (BATCH_SECONDS, EDIT_EVENTS_SQL,
                                           HUMAN_EVENTS_SQL, load_edit_messages)
from tidewater.session import cut_lineage, new_work_dir
from tidewater.sinks.streams import run_to_completion, sink_console, sink_stream_table
from tidewater.sources.messages import stream_messages, stream_table_tail
from tidewater.streaming.edit_streams import closed_window_counts

# JSON type of a member by the start of its type text.
JSON_TYPE_NAMES = {"BOOLEAN": "boolean", "STRING": "string", "OBJECT": "object", "ARRAY": "array", "VOID": "null"}
# Without these members no edit of a batch can be counted.
COUNTING_FIELDS = ["bot", "type"]
DAILY_COUNTS = "arrival_date date, type string, events long"


def json_type_name(value: Column) -> Column:
    """``boolean``, ``number``, ``string``, ``object``, ``array`` or ``null``."""
    schema = F.coalesce(F.schema_of_variant(value), F.lit("VOID"))
    name = F.lit("number")
    for start, json_type in JSON_TYPE_NAMES.items():
        name = F.when(schema.startswith(start), json_type).otherwise(name)
    return name


def seen_fields(messages: DataFrame, seconds: int = BATCH_SECONDS) -> DataFrame:
    """One row per top-level member of every JSON object: its name, type and arrival interval."""
    members = decode_value(messages).where(F.col("doc").isNotNull()).select(
        floor_time(F.col("timestamp"), seconds).alias("batch"),
        F.explode(F.try_variant_get("doc", "$", "map<string,variant>")).alias("field", "value"))
    return members.select("field", json_type_name(F.col("value")).alias("json_type"), "batch")


def edit_schema_drift_stream(spark: SparkSession, folder: str) -> DataFrame:
    """When each field was seen with which JSON type, without a declared schema.

    The stream appends what it saw to a table, so a restart neither loses nor
    repeats a message, and the summary is the same however messages were batched.
    """
    work = new_work_dir(spark, "edit_schema_drift")
    fields = seen_fields(stream_messages(spark, f"{folder.rstrip('/')}/edit_messages.parquet"))
    run_to_completion(sink_stream_table(fields, f"{work}/fields", f"{work}/checkpoint"))
    per_batch = (spark.read.schema(fields.schema).parquet(f"{work}/fields")
                 .groupBy("field", "json_type", "batch").agg(F.count(F.lit(1)).alias("messages")))
    return per_batch.groupBy("field", "json_type").agg(
        F.min("batch").alias("first_batch"), F.max("batch").alias("last_batch"),
        F.count(F.lit(1)).alias("batches"), F.sum("messages").alias("messages"))


def batch_fields(messages: DataFrame, seconds: int = BATCH_SECONDS) -> DataFrame:
    """Per message its arrival interval, and whether it is a JSON object with each of ``COUNTING_FIELDS``."""
    present = [F.coalesce(json_type(F.col("doc"), f"$.{name}").isNotNull(), F.lit(False)).alias(name)
               for name in COUNTING_FIELDS]
    return decode_value(messages).select(floor_time(F.col("timestamp"), seconds).alias("batch_start"), *present)


def edit_batches_refused(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival intervals whose messages can't be counted, since a field is in none of them.

    The stream notes the fields of every message in a table and goes on, so that
    an interval is judged as a whole however its messages were read.
    """
    work = new_work_dir(spark, "edit_batches_refused")
    fields = batch_fields(stream_messages(spark, f"{folder.rstrip('/')}/edit_messages.parquet"))
    run_to_completion(sink_stream_table(fields, f"{work}/fields", f"{work}/checkpoint"))
    batches = spark.read.schema(fields.schema).parquet(f"{work}/fields").groupBy("batch_start").agg(
        F.count(F.lit(1)).alias("messages"), *[F.bool_or(name).alias(name) for name in COUNTING_FIELDS])
    missing = F.concat_ws(",", *[F.when(~F.col(name), F.lit(name)) for name in COUNTING_FIELDS])
    return batches.select("batch_start", "messages", missing.alias("missing_fields")).where("missing_fields != ''")


def edit_daily_counts_new_column(spark: SparkSession, folder: str) -> DataFrame:
    """Daily human edits per type in a table that gains ``minor_events`` after its first day.

    A second stream tails the table meanwhile and prints what arrives.
    """
    work = new_work_dir(spark, "edit_daily_counts")
    daily = cut_lineage(human_events(load_edit_messages(spark, folder))
                        .groupBy(F.to_date("msg_timestamp").alias("arrival_date"), "type")
                        .agg(F.count(F.lit(1)).alias("events"), F.count_if("minor").alias("minor_events")))
    table, schema = f"{work}/table", f"{DAILY_COUNTS}, minor_events long"
    days = sorted(r[0] for r in daily.select("arrival_date").distinct().collect())
    first = daily.where(F.col("arrival_date") == F.lit(days[0] if days else None))
    first.drop("minor_events").write.mode("errorifexists").parquet(table)
    tail = sink_console(stream_table_tail(spark, table, daily.schema), f"{work}/tail_checkpoint")
    try:
        for day in days[1:]:
            daily.where(F.col("arrival_date") == F.lit(day)).coalesce(1).write.mode("append").parquet(table)
        tail.processAllAvailable()
    finally:
        tail.stop()
    return spark.read.schema(schema).parquet(table)


def count_closed_windows(messages: DataFrame, root: str, step: int) -> None:
    """Drain ``messages`` into the window table under ``root`` and stop.

    The next call goes on from the checkpoint, with its windows and watermark.
    Rows carry the ``step`` that emitted them.
    """
    counts = closed_window_counts(messages).select(F.lit(step).alias("step"), "window", "type", "count")
    run_to_completion(sink_stream_table(counts, f"{root}/table", f"{root}/checkpoint"))


# ---------------------------------------------------------------- DuckDB statements
EDIT_SCHEMA_DRIFT_SQL = f"""
WITH o AS (SELECT to_timestamp((epoch_us(ts) // 5000000) * 5) AS batch, raw::JSON AS doc
           FROM ({EDIT_EVENTS_SQL}) WHERE kind IN ('event', 'wrapped')),
m AS (SELECT batch, unnest(json_keys(doc)) AS field, doc FROM o),
t AS (SELECT batch, field, json_type(doc -> field) AS t FROM m)
SELECT field, CASE WHEN t IN ('BOOLEAN', 'OBJECT', 'ARRAY', 'NULL') THEN lower(t) WHEN t = 'VARCHAR' THEN 'string'
                   ELSE 'number' END AS json_type, min(batch) AS first_batch, max(batch) AS last_batch,
       count(DISTINCT batch) AS batches, count(*) AS messages
FROM t GROUP BY 1, 2
"""

EDIT_BATCHES_REFUSED_SQL = f"""
WITH b AS (SELECT to_timestamp((epoch_us(ts) // 5000000) * 5) AS batch_start, count(*) AS messages,
                  coalesce(bool_or(list_contains(fields, 'bot')), false) AS bot,
                  coalesce(bool_or(list_contains(fields, 'type')), false) AS type
           FROM (SELECT ts, CASE WHEN kind IN ('event', 'wrapped') THEN json_keys(raw::JSON) END AS fields
                 FROM ({EDIT_EVENTS_SQL})) GROUP BY 1)
SELECT batch_start, messages, concat_ws(',', CASE WHEN NOT bot THEN 'bot' END, CASE WHEN NOT type THEN 'type' END)
       AS missing_fields FROM b WHERE NOT (bot AND type)
"""

EDIT_DAILY_COUNTS_NEW_COLUMN_SQL = f"""
WITH c AS (SELECT ts::DATE AS arrival_date, type, count(*) AS events, count_if(minor)::BIGINT AS minor
           FROM ({EDIT_EVENTS_SQL}) WHERE bot = false GROUP BY 1, 2)
SELECT arrival_date, type, events,
       CASE WHEN arrival_date > (SELECT min(arrival_date) FROM c) THEN minor END AS minor_events FROM c
"""

EDIT_WINDOWS_RESTART_SQL = f"""
WITH f AS (SELECT day, row_number() OVER (ORDER BY day)::INT AS step
           FROM (SELECT DISTINCT "timestamp"::DATE AS day FROM edit_messages)),
h AS (SELECT step, type, "timestamp" AS s FROM ({HUMAN_EVENTS_SQL}) JOIN f ON ts::DATE = day),
w AS (SELECT step, max(max(s)) OVER (ORDER BY step) - 600 AS mark FROM h GROUP BY step),
e AS (SELECT step, type, unnest([(s // 300) * 300 - 300, (s // 300) * 300]) AS opens FROM h),
c AS (SELECT opens, min(w.step) AS closed FROM (SELECT DISTINCT opens FROM e) JOIN w ON mark >= opens + 600 GROUP BY 1)
SELECT closed AS step, {{'start': to_timestamp(opens), 'end': to_timestamp(opens + 600)}} AS "window", type,
       count(*) AS count
FROM e JOIN c USING (opens) WHERE e.step <= closed GROUP BY closed, opens, type
"""
